"""Versioned publishing, full refresh, failure safety and the fact layout."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.sources.store import Warehouse, full_refresh, read_fact_layout, read_fact_month, write_fact_layout


def test_full_refresh_twice_keeps_one_copy(spark, scratch):
    store = Warehouse(spark, scratch)
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, v string")
    full_refresh(store, df, "bronze", "t")
    full_refresh(store, df, "bronze", "t")
    assert sorted(tuple(r) for r in store.read("bronze", "t").collect()) == [(1, "a"), (1, "a"), (2, None)]
    assert spark.table("bronze.t").count() == 3


def test_failed_write_keeps_previous_contents(spark, scratch):
    store = Warehouse(spark, scratch)
    full_refresh(store, spark.createDataFrame([(1,), (2,)], "k int"), "silver", "t")
    failing = spark.range(0, 100).select(
        F.when(F.col("id") == 57, F.raise_error(F.lit("made-up failure for the test"))).otherwise(F.col("id")).alias("k"))
    with pytest.raises(Exception):
        full_refresh(store, failing, "silver", "t")
    assert sorted(r["k"] for r in store.read("silver", "t").collect()) == [1, 2]
    # A reader that starts afresh sees the same published version.
    assert Warehouse(spark, scratch).read("silver", "t").count() == 2


def test_tables_published_together(spark, scratch):
    store = Warehouse(spark, scratch)
    a = store.stage(spark.createDataFrame([(1,)], "x int"), "gold", "a", "r1")
    b = store.stage(spark.createDataFrame([(2,)], "x int"), "gold", "b", "r1")
    reader = Warehouse(spark, scratch)
    assert reader.current("gold") == {}
    store.publish("gold", [a, b])
    fresh = Warehouse(spark, scratch).current("gold")
    assert set(fresh) == {"a", "b"} and {v.run_id for v in fresh.values()} == {"r1"}


def test_fact_layout_round_trip_and_pruning(spark, scratch):
    facts = spark.createDataFrame(
        [(1, 10, 100, 20240105, 1), (2, 11, 101, 20240220, 2), (3, 12, 102, None, 3), (4, 10, 100, 20240107, 4)],
        "sale_key bigint, customer_key bigint, product_key bigint, date_key int, quantity int")
    path = f"{scratch}/facts"
    write_fact_layout(facts, path, ["date_key", "customer_key", "product_key"])
    back = read_fact_layout(spark, path)
    assert back.columns == facts.columns
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in facts.collect())
    month = read_fact_month(spark, path, 2024, 1)
    assert sorted(r["sale_key"] for r in month.collect()) == [1, 4]
    plan = month._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    filters = scan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "order_year" in filters and "order_month" in filters


def test_load_if_empty_writes_once(spark, scratch):
    from ledgerline.sources.store import load_if_empty

    store = Warehouse(spark, scratch)
    first = load_if_empty(store, spark.createDataFrame([(1,)], "x int"), "gold", "cal")
    second = load_if_empty(store, spark.createDataFrame([(2,), (3,)], "x int"), "gold", "cal")
    assert second.path == first.path
    assert [r["x"] for r in store.read("gold", "cal").collect()] == [1]


def test_csv_feed_reads_by_position_and_quarantines(spark, scratch):
    from ledgerline.sources.feeds import read_csv_feed

    # Made-up category export for the test: a header in other words, a quoted
    # value kept as text, padding kept, an empty field and one row too long.
    text = "ID,CAT,SUBCAT,MAINTENANCE\nAB_CD,\"Bikes\", Road ,Yes\nAB_EF,Parts,,No\nAB_GH,Parts,X,No,extra\n"
    path = f"{scratch}/px_cat.csv"
    with open(path, "w") as f:
        f.write(text)
    rows, rejects = read_csv_feed(spark, path, "erp_px_cat_g1v2")
    assert sorted(tuple(r) for r in rows.collect()) == [("AB_CD", '"Bikes"', " Road ", "Yes"), ("AB_EF", "Parts", None, "No")]
    assert [r["line"] for r in rejects.collect()] == ["AB_GH,Parts,X,No,extra"]


def test_published_versions_are_never_overwritten(spark, scratch):
    store = Warehouse(spark, scratch)
    full_refresh(store, spark.createDataFrame([(1,)], "x int"), "silver", "t", run_id="r1")
    with pytest.raises(ValueError, match="published"):
        store.stage(spark.createDataFrame([(2,)], "x int"), "silver", "t", "r1")
    assert [r["x"] for r in store.read("silver", "t").collect()] == [1]


def test_fact_layout_returns_what_it_wrote(spark, scratch):
    from ledgerline.sources.store import fact_layout

    facts = spark.createDataFrame([(1, 20240105), (2, None)], "sale_key bigint, date_key int")
    back = fact_layout(facts, f"{scratch}/f", ["date_key"])
    assert sorted(tuple(r) for r in back.collect()) == [(1, 20240105), (2, None)]
