"""Warehouse loads: restart after a stop, failures keep published data, audit rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import warehouse
from ledgerline.sources.feeds import read_feeds
from ledgerline.sources.store import Warehouse

AS_OF = dt.datetime(2026, 1, 1)


def _snapshot(store: Warehouse):
    out = {}
    for layer, tables in (("silver", warehouse.FEED_NAMES), ("gold", warehouse.GOLD_TABLES)):
        for t in tables:
            df = warehouse.read_gold_table(store, t) if layer == "gold" else store.read(layer, t)
            out[(layer, t)] = Counter(tuple(r) for r in df.drop("last_modified_date", "created_date").collect())
    return out


def test_resumed_refresh_equals_uninterrupted_run(spark, sf_small, tmp_path):
    feeds = read_feeds(spark, sf_small)
    clean = Warehouse(spark, str(tmp_path / "clean"))
    counts_clean = {tuple(r) for r in warehouse.warehouse_refresh(clean, feeds, AS_OF).collect()}

    resumed = Warehouse(spark, str(tmp_path / "resumed"))
    warehouse.load_bronze(resumed, feeds, "run-1")
    warehouse.load_silver(resumed, AS_OF, "run-1")   # stopped here, before gold
    counts = {tuple(r) for r in warehouse.warehouse_refresh(resumed, feeds, AS_OF, "run-1").collect()}
    assert counts == counts_clean and len(counts) == 16

    audit = warehouse.read_audit(resumed, "run-1")
    assert audit.filter("layer = 'bronze'").count() == 6      # bronze was not loaded again
    assert audit.filter("layer = 'gold'").count() == 4
    assert _snapshot(resumed) == _snapshot(clean)


def test_failed_gold_load_keeps_published_tables(spark, sf_small, tmp_path, monkeypatch):
    store = Warehouse(spark, str(tmp_path / "wh"))
    warehouse.warehouse_refresh(store, read_feeds(spark, sf_small), AS_OF, "good")
    before = store.current("gold")

    def broken(*args, **kwargs):
        raise RuntimeError("made-up failure while building facts")

    monkeypatch.setattr(warehouse, "fact_lines", broken)
    with pytest.raises(RuntimeError, match="made-up failure"):
        warehouse.load_gold(store, AS_OF, "bad")
    assert Warehouse(spark, store.root).current("gold") == before
    failed = warehouse.read_audit(store, "bad").filter("status = 'failed'").collect()
    assert [r["table_name"] for r in failed] == ["fact_sales"]
    assert "made-up failure" in failed[0]["error_message"]


def test_key_checks_block_publishing(spark):
    dims = {
        "dim_customer": spark.createDataFrame([(1,), (1,)], "customer_key bigint"),
        "dim_product": spark.createDataFrame([(1,)], "product_key bigint"),
        "dim_date": spark.createDataFrame([(20240101,)], "date_key int"),
        "fact_sales": spark.createDataFrame([(1, 1, 9, None)],
                                            "sale_key bigint, customer_key bigint, product_key bigint, date_key int"),
    }
    with pytest.raises(warehouse.KeyCheckFailed) as err:
        warehouse._check_keys(dims)
    assert "dim_customer.customer_key" in str(err.value) and "product_key" in str(err.value)
    assert "date_key has values" not in str(err.value)


def test_audit_rows_of_a_run(spark, sf_small, tmp_path):
    store = Warehouse(spark, str(tmp_path / "wh"))
    warehouse.warehouse_refresh(store, read_feeds(spark, sf_small), AS_OF, "r")
    rows = warehouse.read_audit(store, "r").collect()
    assert len(rows) == 16
    assert {r["status"] for r in rows} == {"success"}
    assert all(r["error_message"] is None and r["started_at"] <= r["ended_at"] and r["duration_seconds"] >= 0
               for r in rows)
    raw_sales = read_feeds(spark, sf_small)["crm_sales_details"].count()
    assert [r["row_count"] for r in rows if r["layer"] == "bronze" and r["table_name"] == "crm_sales_details"] == [raw_sales]


def test_calendar_is_reused_when_it_covers_the_years(spark, sf_small, tmp_path):
    store = Warehouse(spark, str(tmp_path / "wh"))
    warehouse.warehouse_refresh(store, read_feeds(spark, sf_small), AS_OF, "first")
    first = store.current("gold")["dim_date"].path
    warehouse.load_gold(store, AS_OF, "second")
    assert store.current("gold")["dim_date"].path == first
    assert store.current("gold")["fact_sales"].run_id == "second"
    assert spark.table("gold.dim_date").agg(F.min("year")).first()[0] is not None
    # The catalog table of the partitioned fact layout sees every fact.
    assert spark.table("gold.fact_sales").count() == store.current("gold")["fact_sales"].row_count


def test_bronze_from_csv_files_equals_bronze_from_parquet(spark, sf_small, tmp_path):
    from ledgerline.sources.feeds import read_csv_feed

    feeds = read_feeds(spark, sf_small)
    csv_feeds = dict(feeds)
    for name in ("crm_sales_details", "erp_px_cat_g1v2"):
        folder = str(tmp_path / name)
        (feeds[name].coalesce(2).write.option("header", True).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).option("quote", "\u0000").csv(folder))
        rows, rejects = read_csv_feed(spark, folder, name)
        assert rejects.count() == 0
        csv_feeds[name] = rows
    store = Warehouse(spark, str(tmp_path / "wh"))
    counts = {r["table_name"]: r["row_count"] for r in warehouse.load_bronze(store, csv_feeds).collect()}
    for name in ("crm_sales_details", "erp_px_cat_g1v2"):
        assert counts[name] == feeds[name].count()
        assert Counter(tuple(r) for r in store.read("bronze", name).collect()) == \
            Counter(tuple(r) for r in feeds[name].collect())


def test_failed_key_check_is_recorded_whole(spark, sf_small, tmp_path, monkeypatch):
    store = Warehouse(spark, str(tmp_path / "wh"))
    feeds = read_feeds(spark, sf_small)
    warehouse.load_bronze(store, feeds, "r")
    warehouse.load_silver(store, AS_OF, "r")
    message = "made-up key failure " * 500

    def failing(tables):
        raise warehouse.KeyCheckFailed(message)

    monkeypatch.setattr(warehouse, "_check_keys", failing)
    with pytest.raises(warehouse.KeyCheckFailed):
        warehouse.load_gold(store, AS_OF, "r")
    gold = warehouse.read_audit(store, "r").filter("layer = 'gold'").collect()
    assert len(gold) == 4 and {(r["status"], r["error_message"]) for r in gold} == {("failed", message)}
    assert not store.current("gold")


def test_resume_after_a_stop_between_manifest_and_catalog(spark, sf_small, tmp_path, monkeypatch):
    store = Warehouse(spark, str(tmp_path / "wh"))
    feeds = read_feeds(spark, sf_small)

    def stopped(self, layer):
        raise KeyboardInterrupt

    with monkeypatch.context() as stop:
        stop.setattr(Warehouse, "register", stopped)
        stop.setattr(warehouse._AuditLog, "flush", lambda self: None)
        with pytest.raises(KeyboardInterrupt):
            warehouse.warehouse_refresh(store, feeds, AS_OF, "r")
    for layer in ("bronze", "silver", "gold"):
        spark.sql(f"DROP DATABASE IF EXISTS {layer} CASCADE")
    warehouse.warehouse_refresh(Warehouse(spark, store.root), feeds, AS_OF, "r")
    assert warehouse.read_audit(store, "r").select("layer", "table_name").distinct().count() == 16
    assert warehouse.read_audit(store, "r").count() == 16
    assert sum(len(spark.catalog.listTables(layer)) for layer in ("bronze", "silver", "gold")) == 16


def test_tables_of_others_are_never_dropped(spark, sf_small, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS bronze")
    spark.sql("DROP VIEW IF EXISTS bronze.crm_sales_details")
    folder = str(tmp_path / "theirs")
    spark.range(3).write.option("path", folder).saveAsTable("bronze.crm_sales_details")
    with pytest.warns(UserWarning, match="left as it is"):
        warehouse.load_bronze(Warehouse(spark, str(tmp_path / "wh")), read_feeds(spark, sf_small), "r")
    assert spark.table("bronze.crm_sales_details").count() == 3
    spark.sql("DROP TABLE bronze.crm_sales_details")
