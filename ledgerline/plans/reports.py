"""Reports over the star schema and the silver sales lines.

Reports aggregate the fact table on its own keys (``product_key``,
``customer_key``, ``date_key``) before joining a dimension, so the join moves
one row per key and period instead of one row per sale.  Where a key and a short
period would give nearly as many groups as sales, the dimension is joined first and
only its few values are grouped.  Revenue is the
``DECIMAL(10,2)`` fact amount summed into ``DECIMAL(20,2)``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import parse_yyyymmdd, repaired_amount, whole_years_between
from ledgerline.operators import bounded_broadcast, date_literal, surrogate_keys
from ledgerline.session import checkpoint_dir

REVENUE = "decimal(20,2)"


def _year(date_key: str = "date_key") -> Column:
    return (F.col(date_key) / 10000).cast("int")


def _month(date_key: str = "date_key") -> Column:
    return ((F.col(date_key) / 100).cast("int") % 100).cast("int")


def _order_date(date_key: str = "date_key") -> Column:
    return parse_yyyymmdd(date_key)


def _revenue(c: str = "revenue") -> Column:
    return F.sum(c).cast(REVENUE)


def _revenue_or_zero(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(REVENUE)


def star_revenue(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units and lines by order year and product category.

    Facts without a ``date_key`` are left out.  The order year is read off
    the ``yyyyMMdd`` key, which is what joining the calendar would give, since
    the calendar covers every order year.
    """
    per_product = (facts.filter(F.col("date_key").isNotNull())
                   .groupBy(_year().alias("year"), "product_key")
                   .agg(F.sum("total_amount").alias("revenue"), F.sum("quantity").alias("units"),
                        F.count(F.lit(1)).alias("lines")))
    joined = per_product.join(products.select("product_key", "category"), "product_key")
    return (joined.groupBy("year", "category")
            .agg(_revenue("revenue").alias("revenue"), F.sum("units").cast("long").alias("units"),
                 F.sum("lines").cast("long").alias("lines")))


def _category_year_month(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per category and month; grouped only once the category is known, as products times months are many."""
    dated = facts.filter(F.col("date_key").isNotNull()).select(
        _year().alias("year"), _month().alias("month"), "product_key", "total_amount")
    return (dated.join(bounded_broadcast(products.select("product_key", "category")), "product_key")
            .groupBy("category", "year", "month").agg(F.sum("total_amount").alias("revenue")))


def running_revenue(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly revenue per category with its year-to-date running total."""
    monthly = (_category_year_month(facts, products)
               .groupBy("category", "year", "month")
               .agg(_revenue_or_zero("revenue").alias("revenue")))
    ytd = Window.partitionBy("category", "year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("category", "year", "month", "revenue",
                          F.sum("revenue").over(ytd).cast(REVENUE).alias("ytd_revenue"))


def revenue_rollup(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and lines per (category, sub_category), per category and in total."""
    per_product = facts.groupBy("product_key").agg(F.sum("total_amount").alias("revenue"),
                                                   F.count(F.lit(1)).alias("lines"))
    joined = per_product.join(products.select("product_key", "category", "sub_category"), "product_key")
    rolled = (joined.rollup("category", "sub_category")
              .agg(_revenue_or_zero("revenue").alias("revenue"), F.sum("lines").cast("long").alias("lines"),
                   F.grouping_id().alias("_ll_level")))
    level = (F.when(F.col("_ll_level") == 0, F.lit("sub_category"))
             .when(F.col("_ll_level") == 1, F.lit("category")).otherwise(F.lit("total")))
    return rolled.select(level.alias("level"), "category", "sub_category", "revenue", "lines")


def yoy_category_growth(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly revenue per category, the previous calendar year's, and the growth ratio."""
    yearly = (_category_year_month(facts, products).groupBy("category", "year")
              .agg(_revenue_or_zero("revenue").alias("revenue")))
    # One row per category and year is put in order, so the facts are read once.
    before = Window.partitionBy("category").orderBy("year")
    follows = F.col("category").isNotNull() & (F.lag("year").over(before) == F.col("year") - 1)
    joined = yearly.withColumn("prev_revenue", F.when(follows, F.lag("revenue").over(before)))
    growth = F.when(F.col("prev_revenue").isNull() | (F.col("prev_revenue") == 0), F.lit(None).cast("double")) \
        .otherwise((F.col("revenue") - F.col("prev_revenue")).cast("double") / F.col("prev_revenue").cast("double"))
    return joined.select("category", "year", "revenue", "prev_revenue", growth.alias("growth"))


def gross_margin_by_category(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, cost at the version's unit cost, margin and margin ratio per category and year."""
    per_product = (facts.filter(F.col("date_key").isNotNull())
                   .groupBy(_year().alias("year"), "product_key")
                   .agg(F.sum("total_amount").alias("revenue"), F.sum("quantity").alias("units")))
    joined = per_product.join(products.select("product_key", "category", "unit_price"), "product_key")
    cost = F.coalesce(F.col("units").cast("decimal(20,0)") * F.col("unit_price"), F.lit(0))
    summed = (joined.groupBy("category", "year")
              .agg(_revenue_or_zero("revenue").alias("revenue"),
                   F.sum(cost).cast(REVENUE).alias("cost")))
    margin = (F.col("revenue") - F.col("cost")).cast(REVENUE)
    ratio = F.when(F.col("revenue") == 0, F.lit(None).cast("double")).otherwise(
        margin.cast("double") / F.col("revenue").cast("double"))
    return summed.select("category", "year", "revenue", "cost", margin.alias("margin"), ratio.alias("margin_ratio"))


def revenue_by_month_country(facts: DataFrame, customers: DataFrame, profile: DataFrame) -> DataFrame:
    """Revenue and lines per order month and customer country ('n/a' when unknown)."""
    dated = facts.filter(F.col("date_key").isNotNull()).select(
        _year().alias("year"), _month().alias("month"), "customer_key", "total_amount")
    # Countries are few; a group per customer and month would be nearly as many as sales.
    joined = dated.join(bounded_broadcast(_customer_country(customers, profile)), "customer_key", "left")
    return (joined.groupBy("year", "month", F.coalesce("country", F.lit("n/a")).alias("country"))
            .agg(_revenue("total_amount").alias("revenue"), F.count(F.lit(1)).alias("lines")))


def _customer_country(customers: DataFrame, profile: DataFrame) -> DataFrame:
    ids = customers.select("customer_key", F.col("customer_id").try_cast("bigint").alias("cst_id"))
    return ids.join(profile.select("cst_id", "country"), "cst_id", "left").select("customer_key", "country")


def top_products_by_year(facts: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` product numbers with the highest revenue per order year.

    Revenue sums all versions of a product number; ties go to the smaller
    product number.  The rank filter lets Spark keep only the top rows of
    each partition before the final shuffle.
    """
    per_product = (facts.filter(F.col("date_key").isNotNull())
                   .groupBy(_year().alias("year"), "product_key")
                   .agg(F.sum(F.coalesce("total_amount", F.lit(0))).alias("revenue"),
                        F.sum("quantity").alias("units")))
    joined = per_product.join(products.select("product_key", "product_number"), "product_key")
    per_number = joined.groupBy("year", "product_number").agg(
        F.sum("revenue").cast(REVENUE).alias("revenue"), F.sum("units").cast("long").alias("units"))
    w = Window.partitionBy("year").orderBy(F.col("revenue").desc(), F.col("product_number").asc())
    return (per_number.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("year", F.col("rank").cast("int"), "product_number", "revenue", "units"))


def top_customers_by_country(facts: DataFrame, customers: DataFrame, profile: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` customers with the highest lifetime revenue per country; ties by numeric id."""
    per_customer = facts.groupBy("customer_key").agg(
        F.sum(F.coalesce("total_amount", F.lit(0))).cast(REVENUE).alias("revenue"),
        F.count(F.lit(1)).cast("long").alias("lines"))
    ids = customers.select("customer_key", "customer_id", F.col("customer_id").try_cast("bigint").alias("cst_id"))
    joined = (per_customer.join(ids, "customer_key")
              .join(profile.select("cst_id", "country"), "cst_id", "left")
              .withColumn("country", F.coalesce("country", F.lit("n/a"))))
    w = Window.partitionBy("country").orderBy(F.col("revenue").desc(), F.col("cst_id").asc())
    return (joined.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("country", F.col("rank").cast("int"), "customer_id", "revenue", "lines"))


def revenue_by_segment(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, lines and distinct customers by customer gender and marital status."""
    per_customer = facts.groupBy("customer_key").agg(F.sum("total_amount").alias("revenue"),
                                                     F.count(F.lit(1)).alias("lines"))
    joined = per_customer.join(customers.select("customer_key", "gender", "marital_status"), "customer_key")
    return (joined.groupBy("gender", "marital_status")
            .agg(_revenue_or_zero("revenue").alias("revenue"), F.sum("lines").cast("long").alias("lines"),
                 F.count(F.lit(1)).cast("long").alias("customers")))


AGE_BANDS = (("under 25", 0, 24), ("25-34", 25, 34), ("35-44", 35, 44), ("45-54", 45, 54),
             ("55-64", 55, 64), ("65 and over", 65, None))


def age_band(age: Column) -> Column:
    """Age band label; 'unknown' for a NULL or negative age."""
    out = F.when(age.isNull() | (age < 0), F.lit("unknown"))
    for label, lo, hi in AGE_BANDS:
        cond = age >= lo if hi is None else (age >= lo) & (age <= hi)
        out = out.when(cond, F.lit(label))
    return out


def age_band_revenue(facts: DataFrame, customers: DataFrame, profile: DataFrame) -> DataFrame:
    """Revenue, lines and customers by age band at order time, from ERP birth dates."""
    dated = facts.filter(F.col("date_key").isNotNull()).select("customer_key", "date_key", "total_amount")
    ids = customers.select("customer_key", F.col("customer_id").try_cast("bigint").alias("cst_id"))
    births = ids.join(profile.select("cst_id", "birth_date"), "cst_id", "left").select("customer_key", "birth_date")
    # Bands are known before anything is grouped, so no task holds a group per customer and day.
    joined = dated.join(bounded_broadcast(births), "customer_key", "left")
    band = age_band(whole_years_between(F.col("birth_date"), _order_date()))
    return (joined.groupBy(band.alias("age_band"))
            .agg(_revenue_or_zero("total_amount").alias("revenue"), F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("customer_key").cast("long").alias("customers")))


def version_sales(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Lines and revenue per product version, zero for versions that sold nothing."""
    per_product = facts.groupBy("product_key").agg(F.count(F.lit(1)).alias("lines"),
                                                   F.sum(F.coalesce("total_amount", F.lit(0))).alias("revenue"))
    joined = products.select("product_key", "product_number", "valid_from", "valid_to").join(
        per_product, "product_key", "left")
    return joined.select("product_key", "product_number", "valid_from", "valid_to",
                         F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                         F.coalesce("revenue", F.lit(0)).cast(REVENUE).alias("revenue"))


def approx_distinct_customers_monthly(facts: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per order month, with exact line counts."""
    return (facts.filter(F.col("date_key").isNotNull())
            .groupBy(_year().alias("year"), _month().alias("month"))
            .agg(F.approx_count_distinct("customer_key", relative_sd).cast("long").alias("approx_customers"),
                 F.count(F.lit(1)).cast("long").alias("lines")))


def approx_amount_quantiles(facts: DataFrame, products: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per category.

    ``percentile_approx`` returns amounts that occur, with rank error about
    ``1 / accuracy`` of the group size, using bounded memory per group.
    """
    joined = facts.select("product_key", "total_amount").filter(F.col("total_amount").isNotNull()).join(
        products.select("product_key", "category"), "product_key")
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (joined.groupBy("category").agg(F.count(F.lit(1)).cast("long").alias("lines"), q.alias("_ll_q"))
            .select("category", "lines", F.col("_ll_q")[0].cast("decimal(10,2)").alias("p50"),
                    F.col("_ll_q")[1].cast("decimal(10,2)").alias("p90"),
                    F.col("_ll_q")[2].cast("decimal(10,2)").alias("p99")))


def _month_number(date_key: str = "date_key") -> Column:
    """Months since year 0, so that differences count whole months."""
    return _year(date_key) * 12 + _month(date_key) - 1


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Customers of each first-purchase month still buying N whole months later.

    The facts are read and shuffled once: each customer's set of active months is no longer
    than the calendar, and a cohort's size is its number of customers active in month 0.
    """
    active = (facts.filter(F.col("date_key").isNotNull())
              .groupBy("customer_key").agg(F.collect_set(_month_number()).alias("months")))
    first = F.array_min("months")
    counted = (active.select(first.alias("cohort"), F.explode(F.transform("months", lambda m: m - first)).alias("months_since"))
               .groupBy("cohort", "months_since").agg(F.count(F.lit(1)).cast("long").alias("active_customers")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return (counted.withColumn("cohort_size", size)
            .select(F.make_date((F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
                    "months_since", "cohort_size", "active_customers",
                    (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention")))


def _forecasts(revenue: Callable[[int], Column], lead: int, age: int) -> list[Column]:
    """Candidate forecasts for ``lead`` months ahead, made when the month ``age`` months back was the last known one."""
    same = [revenue(age + 12 * year + 11 - (lead - 1) % 12) for year in range(3)]
    level = sum((revenue(age + i) for i in range(12)), F.lit(0.0)) / 12
    return [same[0], (same[0] + same[1]) / 2, (same[0] + same[1] + same[2]) / 3, (same[0] + level) / 2, level]


def sales_forecast(facts: DataFrame, products: DataFrame, last_known: dt.date, horizon: int = 12) -> DataFrame:
    """Monthly revenue of each category forecast for the months after ``last_known``, beside the actual revenue.

    Candidates are the revenue of the same month in the last one, two or three years, the
    mean of the last twelve months, and a blend.  The one that would have forecast the last
    twelve known months best, over all categories, is used.  Facts after ``last_known`` only
    enter ``actual_revenue``.  Categories without a fact up to that day have no rows; facts
    without a date are left out; months without revenue count as 0.
    """
    known = last_known.year * 12 + last_known.month - 1
    # Months count whole, so only the rest of the last known month has to be left out by day.
    dated = facts
    if (last_known + dt.timedelta(days=1)).month == last_known.month:
        day = last_known.year * 10000 + last_known.month * 100 + last_known.day
        dated = facts.filter(~F.col("date_key").between(day + 1, day - last_known.day + 31))
    checkpoint_dir(facts.sparkSession)
    # One row per category; its map has at most one entry per month of the calendar.
    history = (_category_year_month(dated, products)
               .groupBy("category", (F.lit(known) - F.col("year") * 12 - F.col("month") + 1).alias("age"))
               .agg(_revenue_or_zero("revenue").alias("revenue"))
               .groupBy("category").agg(F.max("age").alias("oldest"),
                                        F.map_from_entries(F.collect_list(F.struct("age", "revenue"))).alias("months"))
               .filter(F.col("oldest") >= 0).checkpoint())

    def actual(age: int) -> Column:
        return F.coalesce(F.try_element_at("months", F.lit(age)), F.lit(0)).cast(REVENUE)

    def revenue(age: int) -> Column:
        return actual(age).cast("double")

    trials = [_forecasts(revenue, lead, 12) for lead in range(1, 13)]
    misses = [sum((F.abs(trial[i] - revenue(12 - lead)) for lead, trial in enumerate(trials, 1)), F.lit(0.0))
              for i in range(len(trials[0]))]
    totals = history.agg(*[F.coalesce(F.sum(miss.cast(REVENUE)), F.lit(0)) for miss in misses]).first()
    best = min(range(len(totals)), key=lambda i: totals[i])
    months = [F.struct(F.lit(dt.date((known + lead) // 12, (known + lead) % 12 + 1, 1)).alias("month"),
                       actual(-lead).alias("actual_revenue"),
                       _forecasts(revenue, lead, 0)[best].alias("forecast_revenue")) for lead in range(1, horizon + 1)]
    return history.select("category", F.inline(F.array(*months)))


def _known_customer_lines(sales: DataFrame, customers: DataFrame) -> DataFrame:
    ids = customers.select(F.col("cst_id").alias("_ll_cid")).filter(F.col("_ll_cid").isNotNull()).distinct()
    return (sales.filter(F.col("sls_order_dt").isNotNull())
            .join(ids, sales["sls_cust_id"] == ids["_ll_cid"], "left_semi"))


def ntile_scores(df: DataFrame, order_by: list[Column], name: str, groups: int = 5) -> DataFrame:
    """``ntile(groups)`` over the whole table without a single-partition window.

    Rows get dense positions from ``surrogate_keys`` (range-partitioned), and
    the score follows from the position and the row count: the first
    ``n % groups`` groups take one extra row, like ``ntile``.
    """
    keyed = surrogate_keys(df, "_ll_pos", order_by, start=0)
    n = keyed.count()
    size, extra = divmod(n, groups)
    pos = F.col("_ll_pos")
    big = F.lit(extra * (size + 1))
    score = F.when(pos < big, (pos / F.lit(size + 1)).cast("int") + 1)
    if size > 0:
        score = score.otherwise(F.lit(extra) + ((pos - big) / F.lit(size)).cast("int") + 1)
    return keyed.withColumn(name, score.cast("int")).drop("_ll_pos")


def rfm_scores(sales: DataFrame, customers: DataFrame, as_of: dt.date | dt.datetime) -> DataFrame:
    """Recency, frequency and monetary value per customer with 1-to-5 quintile scores."""
    lines = _known_customer_lines(sales, customers)
    per_customer = lines.groupBy(F.col("sls_cust_id").alias("cst_id")).agg(
        F.date_diff(date_literal(as_of), F.max("sls_order_dt")).cast("int").alias("recency_days"),
        F.count_distinct("sls_ord_num").cast("long").alias("frequency"),
        F.sum(F.coalesce("sls_sales", F.lit(0))).cast("long").alias("monetary"))
    scored = ntile_scores(per_customer, [F.col("recency_days").desc(), F.col("cst_id").asc()], "r_score")
    scored = ntile_scores(scored, [F.col("frequency").asc(), F.col("cst_id").asc()], "f_score")
    scored = ntile_scores(scored, [F.col("monetary").asc(), F.col("cst_id").asc()], "m_score")
    return scored.select("cst_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def repeat_purchase_rate(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Per order year: buying customers, those with two or more orders, and their share."""
    lines = _known_customer_lines(sales, customers)
    per_buyer = (lines.groupBy(F.year("sls_order_dt").alias("year"), "sls_cust_id")
                 .agg(F.count_distinct("sls_ord_num").alias("orders")))
    return (per_buyer.groupBy("year")
            .agg(F.count(F.lit(1)).cast("long").alias("buyers"),
                 F.count_if(F.col("orders") >= 2).cast("long").alias("repeat_buyers"))
            .withColumn("rate", (F.col("repeat_buyers") / F.col("buyers")).cast("double")))


def ship_lag_by_month(sales: DataFrame) -> DataFrame:
    """Order-to-ship days per order month, with early shipments and missing ship dates."""
    dated = sales.filter(F.col("sls_order_dt").isNotNull())
    lag = F.date_diff("sls_ship_dt", "sls_order_dt")
    shipped = F.col("sls_ship_dt").isNotNull()
    summary = (dated.groupBy(F.year("sls_order_dt").alias("year"), F.month("sls_order_dt").alias("month"))
               .agg(F.count_if(shipped).cast("long").alias("lines"),
                    F.avg(F.when(shipped, lag)).cast("double").alias("avg_lag_days"),
                    F.max(F.when(shipped, lag)).cast("int").alias("max_lag_days"),
                    F.count_if(shipped & (lag < 0)).cast("long").alias("shipped_before_order"),
                    F.count_if(~shipped).cast("long").alias("missing_ship_date")))
    return summary.filter(F.col("lines") > 0)


def order_totals(sales: DataFrame) -> DataFrame:
    """One summary row per order number (NULL order numbers form one row).

    The lines of an order are brought together once; its distinct customers and products are
    then counted by their first lines.  Lines without an order number can be many, so they
    are summed up where they are read instead.
    """
    def summary(lines: DataFrame, customers: Column, products: Column) -> DataFrame:
        return (lines.groupBy("sls_ord_num")
                .agg(F.count(F.lit(1)).cast("long").alias("lines"),
                     F.sum("sls_quantity").cast("long").alias("units"),
                     F.sum("sls_sales").cast("long").alias("amount"),
                     customers.cast("long").alias("customers"),
                     products.cast("long").alias("products"),
                     F.min("sls_order_dt").alias("order_date")))

    def first(column: str) -> Column:
        place = F.row_number().over(Window.partitionBy("sls_ord_num", column).orderBy(column))
        return F.col(column).isNotNull() & (place == 1)

    numbered = (sales.filter(F.col("sls_ord_num").isNotNull())
                .select("sls_ord_num", "sls_cust_id", "sls_prd_key", "sls_quantity", "sls_sales", "sls_order_dt")
                .repartition("sls_ord_num")
                .withColumn("_ll_customer", first("sls_cust_id")).withColumn("_ll_product", first("sls_prd_key")))
    return summary(numbered, F.count_if("_ll_customer"), F.count_if("_ll_product")).unionByName(
        summary(sales.filter(F.col("sls_ord_num").isNull()), F.count_distinct("sls_cust_id"), F.count_distinct("sls_prd_key")))


def heavy_hitter_products(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Product numbers holding at least ``min_share`` of all lines with a product number.

    One scan: per-product counts come from a partial/final aggregate, and the
    total is a scalar subquery over those counts, which reuses the same
    aggregation instead of scanning the lines again.  Counts are exact, so
    every product at or above the share is reported and none below.
    """
    counts = (sales.filter(F.col("sls_prd_key").isNotNull())
              .groupBy("sls_prd_key").agg(F.count(F.lit(1)).alias("approx_lines")))
    total = counts.agg(F.sum("approx_lines")).scalar()
    return (counts.filter(F.col("approx_lines") >= F.lit(min_share) * total)
            .select("sls_prd_key", F.col("approx_lines").cast("long"),
                    (F.col("approx_lines") / total).cast("double").alias("share")))


def product_pairs(sales: DataFrame, min_orders: int = 3) -> DataFrame:
    """Unordered pairs of product numbers bought together in at least ``min_orders`` orders.

    A pair can only reach ``min_orders`` if each of its products does, so
    products below that support are removed before orders are paired.
    """
    baskets = (sales.filter(F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull())
               .select("sls_ord_num", "sls_prd_key").distinct())
    frequent = (baskets.groupBy("sls_prd_key").agg(F.count(F.lit(1)).alias("_ll_orders"))
                .filter(F.col("_ll_orders") >= min_orders).select("sls_prd_key"))
    items = baskets.join(frequent, "sls_prd_key", "left_semi")
    a = items.select("sls_ord_num", F.col("sls_prd_key").alias("product_a"))
    b = items.select("sls_ord_num", F.col("sls_prd_key").alias("product_b"))
    pairs = a.join(b, "sls_ord_num").filter(F.col("product_a") < F.col("product_b"))
    return (pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).cast("long").alias("orders"))
            .filter(F.col("orders") >= min_orders))


def calendar_coverage(sales: DataFrame, first: dt.date = dt.date(2020, 1, 1),
                      last: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Order years with lines outside a fixed calendar range, and how many lines they hold."""
    d = F.col("sls_order_dt")
    outside = d.isNotNull() & ((d < date_literal(first)) | (d > date_literal(last)))
    return (sales.filter(outside).groupBy(F.year(d).alias("year"))
            .agg(F.count(F.lit(1)).cast("long").alias("lines")))


def late_arrivals(arrivals: DataFrame) -> DataFrame:
    """How late sales lines arrive behind later-dated ones, per arrival batch.

    ``arrivals`` has ``batch_at`` and ``sls_order_dt``.  A dated line's delay is the number of
    days by which the latest order date of all earlier batches exceeds its own, or 0.
    A stream that waits for the greatest ``max_delay_days`` loses no dated line.  Lines are
    counted per batch and day first, so later steps handle no single lines; only one row
    per batch is put in order.
    """
    days = (arrivals.select("batch_at", parse_yyyymmdd("sls_order_dt").alias("day"))
            .groupBy("batch_at", "day").agg(F.count(F.lit(1)).alias("n")))
    earlier = Window.orderBy("batch_at").rowsBetween(Window.unboundedPreceding, -1)
    latest = (days.groupBy("batch_at").agg(F.max("day").alias("latest"))
              .select("batch_at", F.max("latest").over(earlier).alias("before")))
    delay = F.when(F.col("day").isNotNull(), F.greatest(F.coalesce(F.date_diff("before", "day"), F.lit(0)), F.lit(0)))
    delays = days.join(latest, "batch_at").groupBy("batch_at", delay.alias("delay")).agg(F.sum("n").alias("n"))
    batch = Window.partitionBy("batch_at")
    dated = F.when(F.col("delay").isNotNull(), F.col("n"))
    so_far = F.sum(dated).over(batch.orderBy(F.col("delay").asc_nulls_first()))
    covered = delays.withColumn("covers", so_far * 100 >= F.sum(dated).over(batch) * 99)
    return covered.groupBy("batch_at").agg(
        F.sum("n").alias("lines"), F.coalesce(F.sum(dated), F.lit(0)).alias("dated_lines"),
        F.coalesce(F.sum(F.when(F.col("delay") > 0, F.col("n"))), F.lit(0)).alias("late_lines"),
        F.max("delay").alias("max_delay_days"), F.min(F.when(F.col("covers"), F.col("delay"))).alias("p99_delay_days"))


def revenue_restatements(arrivals: DataFrame) -> DataFrame:
    """How the revenue of each order month grows with every batch of sales lines that arrives.

    ``arrivals`` holds raw sales lines with ``batch_at``.  ``revenue_to_date`` is what a report
    right after that batch showed for the month; the month is final once no further row follows.
    Lines without a valid order date belong to no month.  Lines are summed per month and batch
    before batches are put in order, so the running total handles one row per batch.
    """
    lines = arrivals.select("batch_at", F.trunc(parse_yyyymmdd("sls_order_dt"), "month").alias("month"),
                            repaired_amount("sls_sales", "sls_quantity", "sls_price").cast("long").alias("amount"))
    added = lines.filter(F.col("month").isNotNull()).groupBy("month", "batch_at").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("amount"), F.lit(0)).alias("revenue_added"))
    so_far = Window.partitionBy("month").orderBy("batch_at").rowsBetween(Window.unboundedPreceding, 0)
    return added.select("month", "batch_at", "lines", "revenue_added", F.sum("revenue_added").over(so_far).alias("revenue_to_date"))
