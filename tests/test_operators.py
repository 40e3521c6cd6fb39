"""Table operators on small hand-made tables: dedup, keys, intervals, lookups, checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import (
    conform_to_schema,
    dense_index,
    distinct_rows,
    duplicate_report,
    foreign_key_violations,
    keyed_or_latest,
    latest_per_key,
    lookup_key,
    lookup_version_key,
    primary_key_violations,
    surplus_keys,
    surrogate_keys,
    surrogate_keys_by_group,
    validity_intervals,
)
from ledgerline.plans.gold import FACT_COLUMNS, FACT_ORDER, number_facts
from ledgerline.plans.quality import version_overlaps
from pyspark.sql import types as T

D = dt.date


def test_latest_per_key_and_literal_filter(spark):
    rows = [(1, "a", D(2020, 1, 1)), (1, "b", D(2021, 1, 1)), (None, "c", D(2019, 1, 1)), (None, "d", D(2022, 1, 1)),
            (2, "e", None), (2, "f", D(2000, 1, 1))]
    df = spark.createDataFrame(rows, "k bigint, v string, d date")
    latest = {tuple(r) for r in latest_per_key(df, ["k"], ["d"]).collect()}
    assert latest == {(1, "b", D(2021, 1, 1)), (2, "f", D(2000, 1, 1))}
    literal = keyed_or_latest(df, "k", ["d"]).collect()
    assert len(literal) == 5 and (None, "d", D(2022, 1, 1)) in {tuple(r) for r in literal}


def test_latest_per_key_ties_go_to_greatest_remaining_values(spark):
    rows = [(1, "a", None, D(2020, 1, 1)), (1, "b", "x", D(2020, 1, 1)), (1, "b", None, D(2020, 1, 1))]
    df = spark.createDataFrame(rows, "k bigint, v string, w string, d date")
    assert [tuple(r) for r in latest_per_key(df, ["k"], ["d"]).collect()] == [(1, "b", "x", D(2020, 1, 1))]


def test_latest_per_key_survives_a_hot_key(spark):
    # One key holds most of the rows; the result is still one row per key.
    df = spark.range(0, 20000).select(F.when(F.col("id") % 10 < 8, 0).otherwise(F.col("id")).alias("k"),
                                      F.col("id").alias("v")).repartition(8)
    out = latest_per_key(df, ["k"], ["v"])
    assert out.count() == 1 + 4000
    assert out.filter("k = 0").first()["v"] == 19997


def test_distinct_rows_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([("a", None), ("a", None), (None, None), (None, None), ("a", "b")], "x string, y string")
    assert distinct_rows(df).count() == 3


def test_surrogate_keys_are_dense_and_independent_of_partitioning(spark):
    base = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"), (F.col("id") % 3).alias("g"))
    with_copies = base.unionByName(base.filter("v < 100"))
    order = [F.col("v").asc(), F.col("g").asc()]
    a = surrogate_keys(with_copies.repartition(1), "key", order)
    b = surrogate_keys(with_copies.repartition(13), "key", order)
    rows_a = sorted(tuple(r) for r in a.collect())
    rows_b = sorted(tuple(r) for r in b.collect())
    assert rows_a == rows_b
    keys = sorted(r[0] for r in rows_a)
    assert keys == list(range(1, 5101))
    ordered = [r[1] for r in sorted(rows_a)]
    assert ordered == sorted(ordered)


def test_dense_index_numbers_every_row_once(spark, scratch):
    path = f"{scratch}/t"
    spark.range(0, 1234, numPartitions=7).write.parquet(path)
    out = dense_index(spark.read.parquet(path), "n")
    assert sorted(r["n"] for r in out.collect()) == list(range(1, 1235))


def test_validity_intervals_rules(spark):
    rows = [(1, "K1", dt.datetime(2023, 1, 1)), (2, "K1", dt.datetime(2024, 3, 1)),
            (3, "K2", dt.datetime(2024, 1, 1, 9)), (4, "K2", dt.datetime(2024, 1, 1, 8)),
            (5, "K3", dt.datetime(2020, 5, 5))]
    df = spark.createDataFrame(rows, "id int, k string, s timestamp_ntz")
    got = {r["id"]: (r["valid_from"], r["valid_to"]) for r in validity_intervals(df, "k", "s", "id").collect()}
    assert got[1] == (D(2023, 1, 1), D(2024, 2, 29))
    assert got[2] == (D(2024, 3, 1), None)
    assert got[4] == (D(2024, 1, 1), D(2023, 12, 31))
    assert got[3] == (D(2024, 1, 1), None)
    assert got[5] == (D(2020, 5, 5), None)


DIM = [
    (10, "P1", D(2020, 1, 1), D(2020, 12, 31)),
    (11, "P1", D(2021, 1, 1), None),
    (12, "P2", D(2019, 6, 1), D(2019, 12, 31)),
    (13, "P2", D(2019, 6, 1), D(2019, 5, 31)),   # empty interval
    (14, "P3", D(2018, 1, 1), None),
    (15, "P3", D(2018, 6, 1), None),              # overlaps 14, larger key
]


@pytest.mark.parametrize("max_broadcast_rows", [0, 1_000_000], ids=["shuffled", "broadcast"])
def test_version_lookup_rules(spark, max_broadcast_rows):
    dim = spark.createDataFrame(DIM, "product_key bigint, product_number string, valid_from date, valid_to date")
    facts = spark.createDataFrame([
        ("a", "P1", D(2020, 12, 31)),   # last day of the first version
        ("b", "P1", D(2010, 1, 1)),     # before all versions: the earliest
        ("c", "P1", None),              # no date: the open version
        ("d", "P1", D(2030, 1, 1)),     # far after: the open version
        ("e", "P2", D(2020, 1, 1)),     # after the only closed version: nothing
        ("f", "P2", None),              # no open version: nothing
        ("g", "P3", D(2019, 1, 1)),     # two versions qualify: the smaller key
        ("h", "P9", D(2019, 1, 1)),     # unknown product
        ("i", None, D(2019, 1, 1)),     # no product
        ("j", "P2", D(2019, 7, 1)),
    ], "id string, pn string, d date")
    looked_up = lookup_version_key(facts, dim, "pn", "d", max_broadcast_rows=max_broadcast_rows)
    got = {r["id"]: r["product_key"] for r in looked_up.collect()}
    assert got == {"a": 10, "b": 10, "c": 11, "d": 11, "g": 14, "j": 12}


def test_version_overlaps_counts_pairs(spark):
    rows = [(k, pn, f, t) for k, pn, f, t in DIM] + [(16, "P4", D(2020, 1, 1), D(2020, 1, 10)),
                                                     (17, "P4", D(2020, 1, 10), D(2020, 2, 1)),
                                                     (18, "P4", D(2020, 1, 5), None)]
    dim = spark.createDataFrame(rows, "product_key bigint, product_number string, valid_from date, valid_to date")
    got = {r["product_number"]: (r["versions"], r["open_versions"], r["overlapping_pairs"])
           for r in version_overlaps(dim).collect()}
    assert got == {"P2": (2, 0, 0), "P3": (2, 2, 1), "P4": (3, 1, 3)}


def test_lookup_key_matches_decimal_text_exactly(spark):
    facts = spark.createDataFrame([(1, "x"), (7, "y"), (None, "z"), (-1, "w")], "cid bigint, v string")
    dim = spark.createDataFrame([("1", 100), ("007", 200), ("-1", 300)], "customer_id string, customer_key bigint")
    got = sorted(tuple(r) for r in lookup_key(facts, dim, "cid", "customer_id", "customer_key").collect())
    assert got == [(100, "x"), (300, "w")]


def test_conform_to_schema_fails_on_overlong_text(spark):
    df = spark.createDataFrame([(1, "x" * 21)], "id bigint, g string")
    schema = T.StructType([T.StructField("customer_id", T.StringType()), T.StructField("gender", T.StringType())])
    ok = conform_to_schema(df.withColumn("g", F.lit("Male")), schema, {"gender": 20}, {"customer_id": "id", "gender": "g"})
    assert ok.collect()[0] == ("1", "Male")
    bad = conform_to_schema(df, schema, {"gender": 20}, {"customer_id": "id", "gender": "g"})
    with pytest.raises(Exception, match="gender"):
        bad.collect()


def test_key_checks(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c"), (3, "d"), (3, "e")], "k bigint, v string")
    assert {tuple(r) for r in primary_key_violations(df, ["k"]).collect()} == {(1, 2), (None, 1), (3, 2)}
    report = {r["k"]: (r["rows"], r["variants"], r["kind"]) for r in duplicate_report(df, ["k"]).collect()}
    assert report == {1: (2, 1, "copies"), 3: (2, 2, "conflict")}
    parent = spark.createDataFrame([(1,), (2,)], "id bigint")
    got = {tuple(r) for r in foreign_key_violations(df, parent, "k", "id", "chk").collect()}
    assert got == {("chk", "3", 2)}


def test_undated_facts_find_an_open_version_without_start_dates(spark):
    dim = spark.createDataFrame([(1, "P1", None, None), (2, "P2", None, D(2020, 1, 1))],
                                "product_key bigint, product_number string, valid_from date, valid_to date")
    facts = spark.createDataFrame([("a", "P1", None), ("b", "P1", D(2020, 1, 1)), ("c", "P2", None)],
                                  "id string, pn string, d date")
    assert [tuple(r) for r in lookup_version_key(facts, dim, "pn", "d").collect()] == [("a", 1, None)]


def test_rule_counts_stand_large_products(spark):
    from datetime import date

    from ledgerline.plans.quality import raw_rules, silver_rules

    line = spark.createDataFrame([(5, 100_000, 100_000)], "sls_sales int, sls_quantity int, sls_price int")
    for rules in (raw_rules(date(2026, 1, 1)), silver_rules(date(2026, 1, 1))):
        assert line.select(rules["crm_sales_details"]["bad_amount"]).first()[0] is True


def test_one_carriage_return_is_removed(spark):
    from ledgerline.sources.csv_lines import data_lines

    lines = spark.createDataFrame([("f", 2, "a,b\r"), ("f", 3, "a,b\r\r")], "file_name string, line_no long, line string")
    assert [r["line"] for r in data_lines(lines).orderBy("line_no").collect()] == ["a,b", "a,b\r"]


def test_late_arrivals_by_hand(spark):
    from ledgerline.plans.reports import late_arrivals

    first, second, third = "2024-01-08 02:00:00", "2024-01-15 02:00:00", "2024-01-22 02:00:00"
    rows = [(first, 20240105), (first, 20240101), (first, 0),
            *[(second, 20240110)] * 99, (second, 20240102), (third, None)]
    arrivals = spark.createDataFrame(rows, "batch_at string, sls_order_dt int").selectExpr(
        "cast(batch_at as timestamp_ntz) batch_at", "sls_order_dt")
    got = [tuple(r)[1:] for r in late_arrivals(arrivals).orderBy("batch_at").collect()]
    assert got == [(3, 2, 0, 0, 0), (100, 100, 1, 3, 0), (1, 0, 0, None, None)]


def test_surplus_keys_counts_nulls_and_repeats(spark):
    def surplus(*keys):
        return surplus_keys(spark.createDataFrame([(k,) for k in keys], "k bigint"), "k").first()["n"]

    assert surplus() == 0 and surplus(*range(-70, 200), 2**63 - 1, -2**63) == 0
    assert surplus(5, 69, 5, 5, None, None, -1, 63, 63) == 5


def test_fact_lookups_do_not_shuffle_the_facts(spark):
    # More segments over more years than a list per year could hold, yet few for each product.
    dim = spark.range(6_000).select(
        F.col("id").alias("product_key"), F.concat(F.lit("P"), F.col("id").cast("string")).alias("product_number"),
        F.make_date((F.col("id") % 30 + 1990).cast("int"), F.lit(1), F.lit(1)).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    customers = spark.range(6_000).select((F.col("id") + 1).alias("customer_key"), F.col("id").cast("string").alias("customer_id"))
    facts = spark.createDataFrame([(7, "P5", D(2020, 1, 1)), (8, "P6", None), (9_000, "P5", None)], "cid bigint, pn string, d date")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = lookup_version_key(lookup_key(facts, customers, "cid", "customer_id", "customer_key"), dim, "pn", "d")
        assert sorted(tuple(r) for r in found.collect()) == [(8, 5, D(2020, 1, 1)), (9, 6, None)]
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" not in plan


def test_facts_are_numbered_without_storing_them_first(spark):
    def some(column, n, kind):
        return F.pmod(F.hash("id", F.lit(column)), F.lit(n)).cast(kind).alias(column)

    # Repeated facts, facts without a date and days in any order.
    lines = spark.range(0, 4_000, 1, 5).select(
        F.when(F.col("id") % 9 > 0, F.col("id") % 28 + 20240101).cast("int").alias("date_key"),
        some("customer_key", 7, "bigint"), some("product_key", 3, "bigint"), some("quantity", 2, "int"),
        some("unit_price", 2, "decimal(10,2)"), some("total_amount", 2, "decimal(10,2)"), F.lit(None).cast("timestamp_ntz").alias("created_date"))
    order = [F.col(c).asc_nulls_first() for c in FACT_ORDER]
    expected = [tuple(r) for r in surrogate_keys(lines, "sale_key", order, 5).select(*FACT_COLUMNS).orderBy("sale_key").collect()]
    numbered = number_facts(lines, 5)
    assert [tuple(r) for r in numbered.orderBy("sale_key").collect()] == expected
    assert "Range (" in numbered._jdf.queryExecution().executedPlan().toString()  # still the lines themselves, no copy of them
    for limits in ({"task_rows": 300}, {"max_group_rows": 100}):
        found = surrogate_keys_by_group(lines, "sale_key", "date_key", order, 5, **limits).select(*FACT_COLUMNS)
        assert [tuple(r) for r in found.orderBy("sale_key").collect()] == expected
    assert number_facts(lines.limit(0)).count() == 0
