"""Gold layer: the sales star schema.

* ``dim_customer`` and ``dim_product`` get dense surrogate keys in a fixed
  order, so a rebuild from the same silver data gives the same keys.
* ``dim_date`` covers every whole year holding an order date.
* ``fact_lines`` resolves each cleansed sales line to a customer key and to the
  product version valid on its order date; ``fact_sales`` numbers the lines.

The fact build shuffles the sales lines once per dimension join (customer id,
then product number with a year bucket); everything else is projection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import date_key
from ledgerline.operators import (
    bounded_broadcast,
    date_literal,
    lookup_key,
    lookup_version_key,
    surrogate_keys,
    surrogate_keys_by_group,
    timestamp_literal,
)
from ledgerline.schemas import MONEY

FACT_COLUMNS = ("sale_key", "customer_key", "product_key", "date_key", "quantity", "unit_price",
                "total_amount", "created_date")


CUSTOMER_ATTRIBUTES = ("first_name", "last_name", "marital_status", "gender", "create_date")


def _customer_attributes(customers: DataFrame) -> DataFrame:
    return customers.select(
        "cst_id",
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cst_marital_status").alias("marital_status"),
        F.col("cst_gndr").alias("gender"),
        F.col("cst_create_date").alias("create_date"),
    ).distinct()


def _keyed_customers(attributes: DataFrame, as_of: dt.datetime, first_key: int = 1) -> DataFrame:
    order = [F.col(c).asc_nulls_first() for c in ("cst_id", *CUSTOMER_ATTRIBUTES)]
    keyed = surrogate_keys(attributes, "customer_key", order, first_key)
    return keyed.select(
        "customer_key",
        F.col("cst_id").cast("string").alias("customer_id"),
        *CUSTOMER_ATTRIBUTES,
        timestamp_literal(as_of).alias("last_modified_date"),
    )


def dim_customer(customers: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Customer dimension from silver customers, keyed 1..n by ascending numeric id.

    The customer id becomes decimal text; ``cst_key`` is not carried.
    """
    return _keyed_customers(_customer_attributes(customers), as_of)


def updated_dim_customer(stored: DataFrame, customers: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The stored customer dimension brought up to date with silver ``customers``, under its old keys.

    Known customers keep their key and take the new values; ``last_modified_date`` becomes
    ``as_of`` only where a value differs (NULL equals NULL).  New customers are numbered on from
    the highest key by ascending numeric id.  Customers that ``customers`` lacks stay as they are.
    """
    fresh = _customer_attributes(customers)
    delivered = fresh.select(F.col("cst_id").cast("string").alias("customer_id"), F.struct(*CUSTOMER_ATTRIBUTES).alias("_ll_new"))
    old, new = F.struct(*CUSTOMER_ATTRIBUTES), F.col("_ll_new")
    known = stored.join(delivered, "customer_id", "left").select(
        "customer_key", "customer_id", F.coalesce(new, old).alias("_ll_values"),
        F.when(new.isNull() | new.eqNullSafe(old), F.col("last_modified_date"))
        .otherwise(timestamp_literal(as_of)).alias("last_modified_date"))
    highest = stored.agg(F.max("customer_key")).first()[0] or 0
    unknown = fresh.join(stored.select(F.col("customer_id").alias("_ll_id")), F.col("cst_id").cast("string") == F.col("_ll_id"), "left_anti")
    return (known.select("customer_key", "customer_id", "_ll_values.*", "last_modified_date")
            .unionByName(_keyed_customers(unknown, as_of, highest + 1)))


def dim_customer_history(versions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Customer dimension with one row and key per version of a customer.

    ``versions`` is the history that ``customer_versions`` returns.  Keys run 1..n by
    numeric customer id, then version, so they do not depend on how the input is split.
    A fact finds the record valid on its order date by ``customer_id`` and the inclusive
    range from ``valid_from`` to ``valid_to`` (NULL while open).
    """
    keyed = surrogate_keys(versions, "customer_version_key", [F.col("cst_id"), F.col("version")])
    return keyed.select(
        "customer_version_key",
        F.col("cst_id").cast("string").alias("customer_id"),
        "version",
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cst_marital_status").alias("marital_status"),
        F.col("cst_gndr").alias("gender"),
        "valid_from", "valid_to", "is_current",
        timestamp_literal(as_of).alias("last_modified_date"),
    )


def dim_product(products: DataFrame, categories: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Product dimension: one row per product version that has a category.

    Versions join categories on ``cat_id = id`` exactly; the cost becomes the
    ``DECIMAL(10,2)`` unit price.  Keys follow numeric ``prd_id``, then
    ``valid_from``, then ``valid_to`` (NULL last), then the other columns.
    The category list is broadcast when its size allows.
    """
    cats = bounded_broadcast(categories.select("id", "cat", "subcat"))
    joined = products.join(cats, products["cat_id"] == cats["id"], "inner")
    base = joined.select(
        "prd_id",
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("sub_category"),
        F.col("prd_cost").cast(MONEY).alias("unit_price"),
        F.col("prd_start_dt").alias("valid_from"),
        F.col("prd_end_dt").alias("valid_to"),
    ).distinct()
    order = [F.col("prd_id").asc_nulls_first(), F.col("valid_from").asc_nulls_first(),
             F.col("valid_to").asc_nulls_last()] + [F.col(c).asc_nulls_first() for c in
                                                    ("product_number", "product_name", "category",
                                                     "sub_category", "unit_price")]
    keyed = surrogate_keys(base, "product_key", order)
    return keyed.select(
        "product_key",
        F.col("prd_id").cast("string").alias("product_id"),
        "product_number", "product_name", "category", "sub_category", "unit_price", "valid_from", "valid_to",
        timestamp_literal(as_of).alias("last_modified_date"),
    )


def calendar(days: DataFrame, column: str = "full_date") -> DataFrame:
    """Calendar attributes of each date: key, year, quarter, month, names, weekday, weekend.

    Weekday 1 is Sunday; month and day names are full English names.
    """
    d = F.col(column)
    weekday = F.dayofweek(d)
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day"),
        weekday.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        weekday.isin(1, 7).alias("is_weekend"),
    )


def days_between(bounds: DataFrame, first: str, last: str) -> DataFrame:
    """One row ``full_date`` per day from ``first`` to ``last`` of each row, both included; none if either is NULL."""
    return bounds.filter(F.col(first) <= F.col(last)).select(F.explode(F.sequence(first, last)).alias("full_date"))


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    return days_between(spark.range(1).select(date_literal(start).alias("first"), date_literal(end).alias("last")),
                        "first", "last")


def dim_date(sales: DataFrame, date_col: str = "sls_order_dt") -> DataFrame:
    """Calendar from 1 January of the first to 31 December of the last year with an order date.

    The year bounds come from one aggregate over the date column (pruned to
    that column at the scan); the days are generated from them.
    """
    years = sales.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi")).select(
        F.make_date(F.year("lo"), F.lit(1), F.lit(1)).alias("first"), F.make_date(F.year("hi"), F.lit(12), F.lit(31)).alias("last"))
    return calendar(days_between(years, "first", "last"))


def calendar_for_years(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """Calendar covering whole years ``first_year..last_year``."""
    return calendar(date_spine(spark, dt.date(first_year, 1, 1), dt.date(last_year, 12, 31)))


def fact_lines(sales: DataFrame, customers: DataFrame, products: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Fact rows without ``sale_key``: one per cleansed line with both keys resolved.

    A line is kept when its customer id matches a ``customer_id`` and its
    product number has a version for its order date (see
    ``lookup_version_key``).  ``total_amount = quantity * unit_price`` in
    ``DECIMAL(10,2)``; an overflow fails the job.
    """
    slim = sales.select("sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_quantity", "sls_price")
    with_customer = lookup_key(slim, customers, "sls_cust_id", "customer_id", "customer_key")
    with_product = lookup_version_key(with_customer, products, "sls_prd_key", "sls_order_dt")
    unit_price = F.col("sls_price").cast(MONEY)
    return with_product.select(
        "customer_key",
        "product_key",
        date_key("sls_order_dt").alias("date_key"),
        F.col("sls_quantity").alias("quantity"),
        unit_price.alias("unit_price"),
        (F.col("sls_quantity") * unit_price).cast(MONEY).alias("total_amount"),
        timestamp_literal(as_of).alias("created_date"),
    )


# Order in which facts are numbered: the lookup order of the fact layout
# first, then the measures, so identical keys follow from identical facts.
FACT_ORDER = ("date_key", "customer_key", "product_key", "quantity", "unit_price", "total_amount")


def number_facts(lines: DataFrame, start: int = 1) -> DataFrame:
    """Add ``sale_key`` from ``start`` on, without gaps, to fact rows in ``FACT_ORDER`` (NULL dates first).

    The rows come back range-partitioned and sorted by that order, so the
    fact layout can be written without another shuffle.
    """
    # Date and customer in one number settle nearly every comparison of the sort without reading the rows.
    customer = F.least(F.coalesce("customer_key", F.lit(0)), F.lit(2**36 - 1))
    both = F.col("date_key").cast("bigint") * F.lit(2**36) + customer
    order = [c.asc_nulls_first() for c in (both, *map(F.col, FACT_ORDER))]
    return surrogate_keys_by_group(lines, "sale_key", "date_key", order, start).select(*FACT_COLUMNS)


def fact_sales(sales: DataFrame, customers: DataFrame, products: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Sales fact table with ``sale_key`` numbered 1..n in ``FACT_ORDER``.

    Keys depend only on the facts, not on partitioning, so a rebuild from the
    same silver data gives the same table.
    """
    return number_facts(fact_lines(sales, customers, products, as_of))


def fact_lookup(facts: DataFrame, customer_key: int | None, product_key: int | None) -> DataFrame:
    """All facts of one customer and all of one product version, told apart by ``lookup``.

    A fact with both keys appears under each; a key without facts gives none.
    On stored facts each filter reaches the scan, where the key ranges and Bloom
    filters of the files (see ``sources.store``) skip those without the key.
    """
    columns = [c for c in FACT_COLUMNS if c not in ("sale_key", "created_date")]

    def found(lookup: str, key: str, value: int | None) -> DataFrame:
        return facts.filter(F.col(key) == F.lit(value)).select(F.lit(lookup).alias("lookup"), *columns)

    return found("customer", "customer_key", customer_key).unionByName(found("product", "product_key", product_key))
