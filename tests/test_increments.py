"""Carrying exports and streams through the warehouse: stops, repeats, later batches, full reloads."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import increments, warehouse
from ledgerline.schemas import BRONZE
from ledgerline.sources.feeds import read_feed_export_lines, read_feeds, read_sales_csv_lines
from ledgerline.sources.incremental import load_files, pending_files
from ledgerline.sources.store import Warehouse
from ledgerline.streaming import customer_upsert_query, sales_ingest_query
from ledgerline.streaming.sales import _append_sales

AS_OF = dt.datetime(2026, 1, 1)


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def loaded(spark, sf_small, tmp_path):
    store = Warehouse(spark, str(tmp_path / "wh"))
    warehouse.warehouse_refresh(store, read_feeds(spark, sf_small), AS_OF, "full")
    return store


def test_facts_survive_stops_between_any_two_steps(spark, sf_small, loaded, monkeypatch):
    lines = read_sales_csv_lines(spark, sf_small)
    first = {r["sale_key"]: tuple(r) for r in warehouse.read_gold_table(loaded, "fact_sales").collect()}

    def stopped(*args, **kwargs):
        raise KeyboardInterrupt("made-up stop")

    store = Warehouse(spark, loaded.root)
    names = pending_files(store, lines)
    load_files(store, lines, names[:1])             # stopped after bronze was published
    store = Warehouse(spark, loaded.root)
    load_files(store, lines, names[1:2])
    increments.append_silver_sales(store, AS_OF)    # stopped after silver was published
    with monkeypatch.context() as stop:             # stopped while facts were published
        stop.setattr(increments, "_check_keys", stopped)
        with pytest.raises(KeyboardInterrupt):
            increments.incremental_fact_load(Warehouse(spark, loaded.root), lines, AS_OF)
    done = increments.incremental_fact_load(Warehouse(spark, loaded.root), lines, AS_OF)
    facts = {r["sale_key"]: tuple(r) for r in done.collect()}
    assert {k: facts[k] for k in first} == first and len(facts) > len(first)
    assert sorted(facts) == list(range(1, len(facts) + 1))

    # Files offered again add nothing, and a full rebuild over the same lines gives the same facts.
    again = Warehouse(spark, loaded.root)
    increments.incremental_fact_load(again, lines, AS_OF)
    assert again.current("gold")["fact_sales"].row_count == len(facts)
    warehouse.load_silver(again, AS_OF)
    warehouse.load_gold(again, AS_OF)
    assert rows(warehouse.read_gold_table(again, "fact_sales").drop("sale_key")) == Counter(f[1:] for f in facts.values())
    assert spark.table("gold.fact_sales").count() == len(facts)


def test_calendar_grows_with_new_facts(spark, sf_small, loaded):
    known = warehouse.read_gold_table(loaded, "fact_sales")
    line = loaded.read("bronze", "crm_sales_details").filter("sls_order_dt > 20230000 AND sls_quantity > 0 AND sls_price > 0") \
        .join(loaded.read("silver", "crm_prd_info").filter("prd_end_dt IS NULL").select(F.col("prd_key").alias("sls_prd_key")),
              "sls_prd_key", "left_semi") \
        .join(loaded.read("silver", "crm_cust_info").select(F.col("cst_id").alias("sls_cust_id")), "sls_cust_id", "left_semi").first()
    # A made-up export with one sale two years after the calendar ends.
    text = f"SO1,{line['sls_prd_key']},{line['sls_cust_id']},20280229,20280301,20280302,20,2,10"
    lines = spark.createDataFrame([("new.csv", 1, "header"), ("new.csv", 2, text)], "file_name string, line_no bigint, line string")
    count = known.count()
    facts = increments.incremental_fact_load(loaded, lines, AS_OF)
    new = facts.filter(F.col("sale_key") > count).collect()
    assert [(r["date_key"], r["quantity"], r["total_amount"]) for r in new] == [(20280229, 2, 20)]
    years = loaded.read("gold", "dim_date").groupBy("year").count().collect()
    assert {r["year"] for r in years} == set(range(min(r["year"] for r in years), 2029))
    assert all(r["count"] in (365, 366) for r in years)


def test_full_bronze_load_forgets_the_exports(spark, sf_small, loaded):
    lines = read_sales_csv_lines(spark, sf_small)
    expected = rows(increments.incremental_fact_load(loaded, lines, AS_OF).drop("sale_key"))
    warehouse.load_bronze(loaded, read_feeds(spark, sf_small))
    assert loaded.read("bronze", "crm_sales_details").count() == read_feeds(spark, sf_small)["crm_sales_details"].count()
    assert rows(increments.incremental_fact_load(loaded, lines, AS_OF).drop("sale_key")) == expected


def test_gold_reads_what_the_streams_wrote(spark, sf_small, loaded, tmp_path):
    # Made-up arrivals: one new customer, and one sale to them.
    known = loaded.read("bronze", "crm_sales_details").join(
        loaded.read("gold", "dim_product").select(F.col("product_number").alias("sls_prd_key")), "sls_prd_key", "left_semi").first()
    customer = spark.createDataFrame([(77, "CK77", " Ann ", "Example", "S", "F", dt.date(2025, 1, 1))], BRONZE["crm_cust_info"])
    sale = spark.createDataFrame([("SO77", known["sls_prd_key"], 77, 20250203, 0, 0, 20, 2, 10)], BRONZE["crm_sales_details"])
    queries = ((customer, customer_upsert_query), (sale, sales_ingest_query))
    for i, (df, start) in enumerate(queries):
        df.write.parquet(str(tmp_path / f"in{i}"))
        start(spark.readStream.schema(df.schema).parquet(str(tmp_path / f"in{i}")), loaded, str(tmp_path / f"ckpt{i}")).awaitTermination()
    before = loaded.current("gold")["fact_sales"].row_count
    warehouse.load_gold(loaded, AS_OF)
    dims = loaded.read("gold", "dim_customer").filter("customer_id = '77'").collect()
    assert [(r["first_name"], r["gender"]) for r in dims] == [("Ann", "Female")]
    sold = loaded.read("gold", "fact_sales").filter(F.col("customer_key") == dims[0]["customer_key"]).collect()
    assert [r["date_key"] for r in sold] == [20250203]
    assert loaded.current("gold")["fact_sales"].row_count == before + 1


def test_replayed_sales_batch_adds_nothing(spark, tmp_path):
    store = Warehouse(spark, str(tmp_path / "wh"))
    batch = spark.createDataFrame([("SO1", "P", 1, 20250203, 0, 0, 20, 2, 10)], BRONZE["crm_sales_details"])
    append = _append_sales(store)
    for batch_id in (0, 1, 1):
        append(batch, batch_id)
    assert store.read("silver", "crm_sales_details").count() == 2


def test_warehouse_from_exports_fails_whole(spark, sf_small, tmp_path):
    store = Warehouse(spark, str(tmp_path / "wh"))
    lines = read_feed_export_lines(spark, sf_small)
    first = warehouse.csv_warehouse_load(store, lines, AS_OF, "one").collect()
    assert sorted(warehouse.csv_warehouse_load(store, lines, AS_OF, "two").collect()) == sorted(first)
    before = {layer: store.current(layer) for layer in ("bronze", "silver", "gold")}
    # Made-up damage: a file with eleven broken lines.
    broken = spark.createDataFrame([("bad.csv", i, "erp_loc_a101", "a,b,c") for i in range(2, 13)],
                                   "file_name string, line_no bigint, feed string, line string")
    with pytest.raises(ValueError, match="bad.csv"):
        warehouse.csv_warehouse_load(store, lines.unionByName(broken), AS_OF, "three")
    assert {layer: Warehouse(spark, store.root).current(layer) for layer in before} == before
    audit = warehouse.read_audit(store, "three").collect()
    assert len(audit) == 6
    assert {(r["status"], r["error_condition"], r["error_state"]) for r in audit} == {("failed", "TOO_MANY_REJECTS", "22000")}
    reasons = store.read("bronze", warehouse.FEED_REJECTS).filter("feed = 'crm_cust_info'").collect()
    assert reasons and all(r["reason"] and r["line"] and r["file_name"] and r["line_no"] > 1 for r in reasons)


def test_overlong_gold_text_fails_the_load(spark, sf_small, tmp_path):
    store = Warehouse(spark, str(tmp_path / "wh"))
    feeds = read_feeds(spark, sf_small)
    feeds["crm_cust_info"] = feeds["crm_cust_info"].withColumn("cst_firstname", F.repeat(F.lit("x"), F.lit(101)))
    with pytest.raises(Exception, match="first_name"):
        warehouse.warehouse_refresh(store, feeds, AS_OF, "long")
    failed = warehouse.read_audit(store, "long").filter("table_name = 'dim_customer'").first()
    assert failed["status"] == "failed" and failed["error_condition"] and failed["error_state"]
    assert "dim_customer" not in store.current("gold")


def test_only_own_superseded_versions_are_removed(spark, sf_small, tmp_path):
    feeds = read_feeds(spark, sf_small)
    earlier = Warehouse(spark, str(tmp_path / "wh"))
    warehouse.load_bronze(earlier, feeds, "earlier")
    store = Warehouse(spark, earlier.root)
    for run in ("one", "two", "three"):
        warehouse.load_bronze(store, feeds, run)
    foreign = tmp_path / "wh" / "bronze" / "crm_cust_info" / "notes.txt"
    foreign.write_text("a made-up file of somebody else")
    before = rows(store.read("bronze", "crm_cust_info"))
    removed = {r.table_name: r for r in store.remove_old_versions(keep=2)}
    assert removed["crm_cust_info"].versions_removed == 1 and removed["crm_cust_info"].bytes_freed > 0
    assert {r.versions_removed for r in store.remove_old_versions(keep=1)} == {1}
    assert {(r.versions_removed, r.bytes_freed) for r in store.remove_old_versions()} == {(0, 0)}
    assert rows(Warehouse(spark, store.root).read("bronze", "crm_cust_info")) == before and foreign.exists()
    # The version of another process stays and is listed.
    theirs = earlier.current("bronze")["crm_cust_info"].path
    assert [p for p in store.superseded_folders("bronze") if "crm_cust_info" in p] == [theirs]


def test_views_of_a_session_come_from_one_run(spark, sf_small, loaded):
    names = loaded.session_views("gold")
    count = spark.table("gold_fact_sales").count()
    increments.incremental_fact_load(loaded, read_sales_csv_lines(spark, sf_small), AS_OF)
    assert spark.table("gold_fact_sales").count() == count < spark.table("gold.fact_sales").count()
    for name in names:
        spark.catalog.dropTempView(name)


def test_runs_are_compared_by_their_recorded_counts(spark, sf_small, loaded):
    feeds = read_feeds(spark, sf_small)
    feeds["crm_sales_details"] = feeds["crm_sales_details"].withColumn("sls_price", F.lit(None).cast("int"))
    warehouse.load_bronze(loaded, feeds, "second")
    compared = {r["rule"]: r for r in warehouse.compare_runs(loaded, "full", "second").collect()}
    assert compared["bad_price"]["failures_after"] == compared["bad_price"]["checked_after"] > compared["bad_price"]["failures_before"]
    assert compared["bad_order_date"]["failures_after"] == compared["bad_order_date"]["failures_before"]
