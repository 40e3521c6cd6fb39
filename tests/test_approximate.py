"""Approximate and clustering jobs checked against brute force."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans import customers as customer_plans
from ledgerline.plans import gold, reports


def _star(spark, source):
    return jobs._Star(spark, source)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_customers_within_five_percent(spark, folder):
    star = _star(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    approx = {(r["year"], r["month"]): (r["approx_customers"], r["lines"])
              for r in reports.approx_distinct_customers_monthly(star.facts).collect()}
    exact = {(r["y"], r["m"]): (r["c"], r["n"]) for r in star.facts.filter(F.col("date_key").isNotNull()).groupBy(
        (F.col("date_key") / 10000).cast("int").alias("y"), ((F.col("date_key") / 100).cast("int") % 100).alias("m"))
        .agg(F.count_distinct("customer_key").alias("c"), F.count(F.lit(1)).alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for k, (c, n) in exact.items():
        assert approx[k][1] == n
        assert abs(approx[k][0] - c) <= 0.05 * c


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_have_small_rank_error(spark, folder):
    star = _star(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    got = {r["category"]: r for r in reports.approx_amount_quantiles(star.facts, star.products).collect()}
    amounts = defaultdict(list)
    for r in star.facts.join(star.products.select("product_key", "category"), "product_key") \
            .filter(F.col("total_amount").isNotNull()).select("category", "total_amount").collect():
        amounts[r["category"]].append(r["total_amount"])
    assert got.keys() == amounts.keys()
    for cat, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[cat]["lines"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[cat][col]
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo <= q * n + 0.01 * n and hi >= q * n - 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_report_exactly_the_frequent_products(spark, folder):
    sales = jobs.silver_sales(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    got = {r["sls_prd_key"]: r["approx_lines"] for r in reports.heavy_hitter_products(sales).collect()}
    counts = {r[0]: r[1] for r in sales.filter(F.col("sls_prd_key").isNotNull()).groupBy("sls_prd_key").count().collect()}
    n = sum(counts.values())
    assert all(k in got for k, c in counts.items() if c >= 0.01 * n)
    assert all(counts[k] >= 0.005 * n and abs(v - counts[k]) <= 0.001 * n for k, v in got.items())


def test_segments_cover_every_buying_customer_once_and_are_stable(spark, sf_small):
    a = {r["cst_id"]: r["segment"] for r in jobs.customer_segments(spark, sf_small).collect()}
    b = {r["cst_id"]: r["segment"] for r in jobs.customer_segments(spark, sf_small).collect()}
    assert a == b and set(a.values()) <= {1, 2, 3, 4}
    s = jobs._silver(spark, sf_small)
    buyers = {r[0] for r in s["crm_sales_details"].filter(F.col("sls_order_dt").isNotNull())
              .join(s["crm_cust_info"], s["crm_sales_details"]["sls_cust_id"] == s["crm_cust_info"]["cst_id"])
              .select("cst_id").distinct().collect()}
    assert set(a) == buyers


def test_near_duplicates_link_same_person_under_two_ids(spark):
    # Made-up customers for the test: 2 and 3 repeat 1 with spelling noise, 4 is someone else.
    customers = spark.createDataFrame([
        (1, "K1", "Anna", "Berg"), (2, "K2", " anna", "BERG "), (3, "K3", "Ana", "Berg"), (4, "K4", "Anna", "Berg"),
        (5, "K5", "Zed", "Quux"),
    ], "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string")
    demo = spark.createDataFrame([
        ("K1", dt.date(1990, 5, 1), "Female"), ("K2", dt.date(1990, 5, 1), "Female"), ("K3", dt.date(1990, 5, 1), "n/a"),
        ("K4", dt.date(1971, 1, 1), "Female"), ("K5", dt.date(1990, 5, 1), "Male"),
    ], "cid string, bdate date, gen string")
    got = {r["cst_id"]: (r["duplicate_of"], r["rule"]) for r in
           customer_plans.near_duplicate_customers(customers, demo).collect()}
    assert got == {2: (1, "same_name_and_birth_date"), 3: (1, "similar_name_and_birth_date")}


def test_near_duplicates_allow_one_slip_in_name_or_date(spark):
    # Made-up customers for the test: each pair is one person typed in twice, the last two are others.
    rows = [(1, "Catherine", "Berg", (1990, 5, 1)), (2, "Katherine", "Berg", (1990, 5, 1)),
            (3, "Omar", "Lind", (1985, 3, 9)), (4, "Lind", "Omar", (1985, 3, 9)),
            (5, "Rosa", "Falk", (1979, 2, 11)), (6, "Rosa", "Falk", (1979, 11, 2)),
            (7, "Ivo", "Stern", (1966, 7, 20)), (8, "Ivo", "Stern", (1966, 7, 21)),
            (9, "Ivo", "Stern", (1971, 8, 2)), (10, None, "Berg", (1990, 5, 1)), (11, "Rosa", "Falk", None)]
    customers = spark.createDataFrame([(i, f"K{i}", a, b) for i, a, b, _ in rows],
                                      "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string")
    demo = spark.createDataFrame([(f"K{i}", dt.date(*d) if d else None, "n/a") for i, _, _, d in rows],
                                 "cid string, bdate date, gen string")
    got = {r["cst_id"]: (r["duplicate_of"], r["rule"]) for r in customer_plans.near_duplicate_customers(customers, demo).collect()}
    assert got == {2: (1, "other_initial_and_birth_date"), 4: (3, "swapped_names_and_birth_date"),
                   6: (5, "same_name_and_swapped_day_and_month"), 8: (7, "same_name_and_other_day")}


def test_facts_plus_drops_reconcile(spark, odd):
    star = _star(spark, odd)
    from ledgerline.plans.quality import dropped_sales_report

    drops = dropped_sales_report(star.silver["crm_sales_details"], star.customers, star.products)
    dropped = sum(r["lines"] for r in drops.collect())
    assert star.facts.count() + dropped == star.silver["crm_sales_details"].count()
    assert gold.fact_lines(star.silver["crm_sales_details"], star.customers, star.products,
                           jobs.AS_OF).count() <= star.silver["crm_sales_details"].count()
