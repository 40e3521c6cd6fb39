"""Reports on small tables whose answers are worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans import reports
from tests.compare import shuffled_rows

FACTS = "customer_key bigint, product_key bigint, date_key int, quantity int, total_amount decimal(10,2)"


def _facts(spark, rows):
    return spark.createDataFrame([(c, p, d, 1, None if a is None else Decimal(a)) for c, p, d, a in rows], FACTS)


def _products(spark):
    return spark.createDataFrame([(1, "Bikes"), (2, None), (3, "Helmets")], "product_key bigint, category string")


def test_cohorts_count_each_customer_once_a_month(spark):
    facts = _facts(spark, [(1, 1, 20231215, 5), (1, 1, 20231231, 5), (1, 1, 20240201, 5), (2, 1, 20231201, 5),
                           (3, 1, 20240229, 5), (3, 1, None, 5), (4, 1, None, 5)])
    got = sorted(tuple(r) for r in reports.cohort_retention(facts).collect())
    assert got == [(dt.date(2023, 12, 1), 0, 2, 2, 1.0), (dt.date(2023, 12, 1), 2, 2, 1, 0.5),
                   (dt.date(2024, 2, 1), 0, 1, 1, 1.0)]


def test_forecast_repeats_a_steady_season_and_ignores_later_sales(spark):
    season = [(1, 1, year * 10000 + month * 100 + 1, 10 * month) for year in range(2021, 2025) for month in range(1, 13)]
    later = [(1, 1, 20250310, 77), (1, 2, 20250101, 9), (1, 3, 20250101, 9)]
    rows = [*season, (1, 2, 20200101, None), (1, 1, None, 500), *later]
    got = {(r["category"], r["month"]): (r["actual_revenue"], r["forecast_revenue"])
           for r in reports.sales_forecast(_facts(spark, rows), _products(spark), dt.date(2024, 12, 31)).collect()}
    months = [dt.date(2025, m, 1) for m in range(1, 13)]
    assert got == {("Bikes", m): (Decimal(77 if m.month == 3 else 0), 10.0 * m.month) for m in months} | {
        (None, m): (Decimal(9 if m.month == 1 else 0), 0.0) for m in months}
    assert reports.sales_forecast(_facts(spark, later), _products(spark), dt.date(2024, 12, 31)).isEmpty()


def test_forecast_leaves_out_the_rest_of_the_last_known_month(spark):
    facts = _facts(spark, [(1, 1, 20240615, 12), (1, 1, 20240616, 500), (1, 1, 20240701, 7), (1, 2, 20240620, 9)])
    got = {(r["category"], r["month"]): r["actual_revenue"]
           for r in reports.sales_forecast(facts, _products(spark), dt.date(2024, 6, 15), 1).collect()}
    assert got == {("Bikes", dt.date(2024, 7, 1)): Decimal(7)}


def test_forecast_is_no_worse_than_last_year(spark, sf_mid):
    rows = jobs.sales_forecast(spark, sf_mid).collect()
    growth = {(r["category"], r["month"]): r for r in rows}
    star = jobs._Star(spark, sf_mid)
    last_year = {(r["category"], dt.date(2025, r["month"], 1)): float(r["revenue"] or 0) for r in
                 reports._category_year_month(star.facts, star.products).filter("year = 2024")
                 .groupBy("category", "month").agg({"revenue": "sum"}).withColumnRenamed("sum(revenue)", "revenue").collect()}
    missed = sum(abs(r["forecast_revenue"] - float(r["actual_revenue"])) for r in rows)
    naive = sum(abs(last_year.get(k, 0.0) - float(r["actual_revenue"])) for k, r in growth.items())
    assert missed <= naive


def _many_facts(spark):
    """40,000 facts of 1,000 customers and products, spread over 24 months and 28 days each."""
    n, period = F.col("id"), F.floor(F.col("id") / 1000)
    day = 20230101 + (period % 2) * 10000 + (period % 12) * 100 + n % 28
    return spark.range(40_000).select((n % 1000).alias("customer_key"), (n % 1000).alias("product_key"), day.cast("int").alias("date_key"),
                                      F.lit(1).alias("quantity"), F.lit(2).cast("decimal(10,2)").alias("total_amount"))


def _many_customers(spark):
    customers = spark.range(1000).select(F.col("id").alias("customer_key"), F.col("id").cast("string").alias("customer_id"))
    return customers, spark.range(1000).select(F.col("id").alias("cst_id"), F.lit(dt.date(1990, 6, 1)).alias("birth_date"),
                                               F.lit("Peru").alias("country"))


def test_age_bands_group_no_customer_days(spark):
    report = reports.age_band_revenue(_many_facts(spark), *_many_customers(spark))
    assert {r["age_band"]: (r["revenue"], r["lines"], r["customers"]) for r in report.collect()} == {"25-34": (80_000, 40_000, 1000)}
    assert max(shuffled_rows(report)) < 10_000


def _many_products(spark):
    return spark.range(1000).select(F.col("id").alias("product_key"), F.lit("Bikes").alias("category"))


def test_category_months_group_no_products(spark):
    report = reports.running_revenue(_many_facts(spark), _many_products(spark))
    assert sum(r["revenue"] for r in report.collect()) == 80_000
    assert max(shuffled_rows(report)) < 2_000


def test_growth_follows_the_year_before_and_reads_facts_once(spark):
    facts = _facts(spark, [(1, 1, 20200101, 10), (1, 1, 20210101, 15), (1, 1, 20230101, 5), (1, 2, 20200101, 1), (1, 2, 20210101, 2)])
    report = reports.yoy_category_growth(facts, _products(spark))
    assert {(r["category"], r["year"]): (r["prev_revenue"], r["growth"]) for r in report.collect()} == {
        ("Bikes", 2020): (None, None), ("Bikes", 2021): (10, 0.5), ("Bikes", 2023): (None, None), (None, 2020): (None, None), (None, 2021): (None, None)}
    assert len(shuffled_rows(report)) <= 3


def test_country_months_group_no_customers(spark):
    report = reports.revenue_by_month_country(_many_facts(spark), *_many_customers(spark))
    assert sum(r["lines"] for r in report.collect()) == 40_000
    assert max(shuffled_rows(report)) < 2_000


def test_order_lines_are_shuffled_once(spark):
    # Made-up lines: orders of three, one of them with repeated and missing values, and lines without an order.
    rows = [(str(i // 3), i // 3, f"p{i}", 2, 5, dt.date(2024, 1, 1 + i % 3)) for i in range(3_000)]
    rows += [("x", None, None, None, None, None), ("x", 1, "a", 1, 4, None), ("x", 2, "a", 1, 4, dt.date(2024, 1, 5)), ("x", 1, "b", 1, 4, None)]
    rows += [(None, 1, "a", 1, 1, None), (None, 1, "b", None, None, None), (None, None, "b", 1, 1, None)]
    report = reports.order_totals(spark.createDataFrame(
        rows, "sls_ord_num string, sls_cust_id bigint, sls_prd_key string, sls_quantity int, sls_sales bigint, sls_order_dt date"))
    got = {r[0]: tuple(r)[1:] for r in report.collect()}
    assert len(got) == 1_002 and got["7"] == (3, 6, 15, 1, 3, dt.date(2024, 1, 1))
    assert got["x"] == (4, 3, 12, 2, 2, dt.date(2024, 1, 5)) and got[None] == (3, 2, 2, 1, 2, None)
    assert sum(shuffled_rows(report)) < 3_100
