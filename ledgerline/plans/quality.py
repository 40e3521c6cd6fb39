"""Data-quality jobs over the raw feeds and the warehouse layers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import parse_yyyymmdd
from ledgerline.operators import (
    canonical_id,
    count_rule_failures,
    date_literal,
    foreign_key_violations,
    lookup_version_key,
)
from ledgerline.schemas import BRONZE_TEXT_LENGTH
from ledgerline.sources.csv_lines import CSV_FIELDS, NUMBER_TYPES, csv_fields, integer_value
from ledgerline.sources.store import Warehouse, new_run_id


def _has_outer_space(c: Column) -> Column:
    return c.startswith(" ") | c.endswith(" ")


def raw_rules(as_of: dt.date | dt.datetime) -> dict[str, dict[str, Column]]:
    """Named failure predicates on the raw feeds, grouped by table.

    Each predicate is true for a failing row: exactly the conditions that the
    silver cleansing repairs.
    """
    a, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return {
        "crm_cust_info": {
            "name_outer_spaces": _has_outer_space(F.col("cst_firstname")) | _has_outer_space(F.col("cst_lastname")),
        },
        "crm_prd_info": {
            "end_before_start": F.col("prd_end_dt") < F.col("prd_start_dt"),
        },
        "crm_sales_details": {
            "bad_order_date": parse_yyyymmdd("sls_order_dt").isNull(),
            "bad_ship_date": parse_yyyymmdd("sls_ship_dt").isNull(),
            "bad_due_date": parse_yyyymmdd("sls_due_dt").isNull(),
            "bad_amount": a.isNull() | (a <= 0) | (a != q.cast("bigint") * F.abs(p.cast("bigint"))),
            "bad_price": p.isNull() | (p <= 0),
        },
        "erp_cust_az12": {
            "future_birth_date": F.col("bdate") > date_literal(as_of),
        },
    }


def silver_rules(as_of: dt.date | dt.datetime) -> dict[str, dict[str, Column]]:
    """The same rules read on the silver tables (dates already parsed)."""
    a, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return {
        "crm_cust_info": {
            "name_outer_spaces": _has_outer_space(F.col("cst_firstname")) | _has_outer_space(F.col("cst_lastname")),
        },
        "crm_prd_info": {"end_before_start": F.col("prd_end_dt") < F.col("prd_start_dt")},
        "crm_sales_details": {
            "bad_order_date": F.col("sls_order_dt").isNull(),
            "bad_ship_date": F.col("sls_ship_dt").isNull(),
            "bad_due_date": F.col("sls_due_dt").isNull(),
            "bad_amount": a.isNull() | (a <= 0) | (a != q.cast("bigint") * F.abs(p.cast("bigint"))),
            "bad_price": p.isNull() | (p <= 0),
        },
        "erp_cust_az12": {"future_birth_date": F.col("bdate") > date_literal(as_of)},
    }


def validate_rules(raw: dict[str, DataFrame], silver_sales: DataFrame,
                   as_of: dt.date | dt.datetime) -> DataFrame:
    """Rows checked and failing per rule; one pass per table.

    Besides the raw-feed rules, ``repair_disagrees`` counts silver sales
    lines whose repaired amount differs from quantity times repaired price
    (all present): amount and price are repaired independently, so they can.
    """
    parts = [count_rule_failures(raw[table], rules, table) for table, rules in raw_rules(as_of).items()]
    disagree = {"repair_disagrees": F.col("sls_sales") != F.col("sls_quantity").cast("bigint") * F.col("sls_price")}
    parts.append(count_rule_failures(silver_sales, disagree, "crm_sales_details"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def quality_monitor(raw: dict[str, DataFrame], silver: dict[str, DataFrame],
                    as_of: dt.date | dt.datetime) -> DataFrame:
    """Row counts and rule failures before (raw) and after (silver) cleansing."""
    before_parts, after_parts = [], []
    raw_r, silver_r = raw_rules(as_of), silver_rules(as_of)
    for table in raw_r:
        before_parts.append(_counts_as_values(raw[table], raw_r[table], table))
        after_parts.append(_counts_as_values(silver[table], silver_r[table], table))
    before = _union(before_parts).withColumnRenamed("value", "before_value")
    after = _union(after_parts).withColumnRenamed("value", "after_value")
    return (before.join(after, "rule", "full")
            .select("rule", "before_value", "after_value",
                    (F.col("after_value") - F.col("before_value")).alias("change")))


HISTORY_LAYER, HISTORY_TABLE = "monitoring", "sales_load_checks"


def quality_history(store: Warehouse, arrivals: DataFrame, as_of: dt.date | dt.datetime) -> DataFrame:
    """Rule failures of each sales load beside those of the load before.

    ``arrivals`` holds raw sales lines with ``batch_at``, the time their load
    arrived.  Loads not seen before are counted in one pass and their counts, five
    rows per load, join a lasting table; the comparison reads only that table.  A
    load offered again adds nothing.  Returns ``batch_at, rule, checked, failures``
    and the same counts of the previous load (NULL for the first).
    """
    known = store.current(HISTORY_LAYER).get(HISTORY_TABLE)
    if known is not None:
        arrivals = arrivals.join(store.read_version(known).select("batch_at").distinct(), "batch_at", "left_anti")
    rules = raw_rules(as_of)["crm_sales_details"]
    counted = arrivals.groupBy("batch_at").agg(
        F.count(F.lit(1)).alias("checked"),
        F.array(*[F.struct(F.lit(rule).alias("rule"), F.count_if(failed).alias("failures"))
                  for rule, failed in rules.items()]).alias("counts"))
    added = store.stage(counted.select("batch_at", "checked", F.inline("counts")), HISTORY_LAYER, HISTORY_TABLE, new_run_id())
    if added.row_count or known is None:
        store.publish(HISTORY_LAYER, [store.appended(HISTORY_LAYER, added)])
    before = Window.partitionBy("rule").orderBy("batch_at")
    return store.read(HISTORY_LAYER, HISTORY_TABLE).select(
        "batch_at", "rule", "checked", "failures", F.lag("checked").over(before).alias("previous_checked"),
        F.lag("failures").over(before).alias("previous_failures"))


def _counts_as_values(df: DataFrame, rules: dict[str, Column], table: str) -> DataFrame:
    counted = count_rule_failures(df, rules, table)
    rows = counted.select(F.concat(F.lit("row_count:"), F.col("table_name")).alias("rule"),
                          F.col("checked").alias("value")).limit(1)
    return counted.select("rule", F.col("failures").alias("value")).unionByName(rows)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def type_consistency(csv_lines: DataFrame, text_feeds: dict[str, DataFrame],
                     csv_table: str = "crm_sales_csv") -> DataFrame:
    """Values that do not fit their declared bronze type or length.

    CSV data lines with exactly nine fields are checked field by field: the
    seven number fields must be integers within their type (outer spaces
    allowed); text fields must fit 50 characters.  The text columns of
    ``text_feeds`` are checked for length.  ``checked`` counts non-empty,
    non-NULL values.
    """
    fields = csv_fields(csv_lines).filter(F.col("_ll_field_count") == len(CSV_FIELDS))
    aggs = []
    for i, name in enumerate(CSV_FIELDS):
        raw = F.col("_ll_fields")[i]
        present = raw.isNotNull() & (raw != F.lit(""))
        aggs.append(F.count_if(present).alias(f"{name}__checked"))
        if name in NUMBER_TYPES:
            fits = integer_value(raw, NUMBER_TYPES[name]).isNotNull()
            aggs.append(F.count_if(present & ~fits).alias(f"{name}__type"))
            aggs.append(F.lit(0).alias(f"{name}__length"))
        else:
            aggs.append(F.lit(0).alias(f"{name}__type"))
            aggs.append(F.count_if(present & (F.char_length(raw) > BRONZE_TEXT_LENGTH)).alias(f"{name}__length"))
    parts = [_field_rows(fields.agg(*aggs), csv_table, CSV_FIELDS)]
    for table, df in text_feeds.items():
        text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        taggs = []
        for name in text_cols:
            c = F.col(name)
            present = c.isNotNull() & (c != F.lit(""))
            taggs += [F.count_if(present).alias(f"{name}__checked"), F.lit(0).alias(f"{name}__type"),
                      F.count_if(present & (F.char_length(c) > BRONZE_TEXT_LENGTH)).alias(f"{name}__length")]
        parts.append(_field_rows(df.agg(*taggs), table, text_cols))
    return _union(parts)


def _field_rows(counted: DataFrame, table: str, names) -> DataFrame:
    structs = [F.struct(F.lit(table).alias("table_name"), F.lit(n).alias("column_name"),
                        F.col(f"{n}__checked").cast("long").alias("checked"),
                        F.col(f"{n}__type").cast("long").alias("type_failures"),
                        F.col(f"{n}__length").cast("long").alias("length_failures")) for n in names]
    return counted.select(F.explode(F.array(*structs)).alias("_ll_r")).select("_ll_r.*")


def foreign_key_report(sales: DataFrame, customers: DataFrame, products: DataFrame,
                       categories: DataFrame) -> DataFrame:
    """Child keys without a parent: sales to customers, sales to products, products to categories."""
    return _union([
        foreign_key_violations(sales, customers, "sls_cust_id", "cst_id", "sales_customer"),
        foreign_key_violations(sales, products, "sls_prd_key", "prd_key", "sales_product"),
        foreign_key_violations(products, categories, "cat_id", "id", "product_category"),
    ])


def dropped_sales_report(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Why cleansed sales lines do not become facts, with lines and amount per reason.

    Reasons, in order: ``unknown_customer`` (NULL or unmatched customer id),
    ``unknown_product`` (NULL or unmatched product number), and
    ``no_valid_version`` (the product number exists but no version covers the
    order date).  Lines are first reduced to one row per (customer, product,
    order date) with their line count and amount.  That reduced table meets the
    same lookups as the fact build, but keeps what finds no match; so one scan
    explains every line, and facts plus the lines reported here equal the silver
    lines.
    """
    grouped = (sales.groupBy("sls_cust_id", "sls_prd_key", "sls_order_dt")
               .agg(F.count(F.lit(1)).alias("lines"), F.sum("sls_sales").alias("amount")))
    ids = (customers.select(canonical_id(F.col("customer_id")).alias("_ll_id"))
           .filter(F.col("_ll_id").isNotNull()).distinct())
    numbers = products.select(F.col("product_number").alias("_ll_pn")).filter(F.col("_ll_pn").isNotNull()).distinct()
    known = (grouped.join(ids, grouped["sls_cust_id"] == ids["_ll_id"], "left")
             .join(numbers, grouped["sls_prd_key"] == numbers["_ll_pn"], "left")
             .select("_ll_id", "_ll_pn", "sls_prd_key", "sls_order_dt", "lines", "amount"))
    resolved = lookup_version_key(known, products, "sls_prd_key", "sls_order_dt", how="left")
    reason = (F.when(F.col("_ll_id").isNull(), "unknown_customer").when(F.col("_ll_pn").isNull(), "unknown_product")
              .when(F.col("product_key").isNull(), "no_valid_version"))
    return (resolved.select(reason.alias("reason"), "lines", "amount").filter(F.col("reason").isNotNull())
            .groupBy("reason")
            .agg(F.sum("lines").cast("long").alias("lines"), F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("amount")))


def version_overlaps(products: DataFrame) -> DataFrame:
    """Product numbers whose versions overlap or that do not have exactly one open version.

    Overlapping pairs are counted with a sweep instead of pairing versions:
    each version opens at ``valid_from`` and closes after ``valid_to``; at
    every opening, the versions already open are the ones it overlaps.  Empty
    intervals (``valid_to < valid_from``) are ignored.
    """
    v = products.select("product_number", "valid_from", "valid_to")
    summary = v.groupBy("product_number").agg(F.count(F.lit(1)).cast("long").alias("versions"),
                                              F.count_if(F.col("valid_to").isNull()).cast("long").alias("open_versions"))
    live = v.filter(F.col("valid_from").isNotNull() & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("valid_from"))))
    events = (live.select("product_number", F.col("valid_from").alias("at"), F.lit(1).alias("delta"))
              .unionByName(live.filter(F.col("valid_to").isNotNull())
                           .select("product_number", F.date_add("valid_to", 1).alias("at"), F.lit(-1).alias("delta"))))
    # Closings on a day come before openings on that day.
    w = Window.partitionBy("product_number").orderBy("at", "delta").rowsBetween(Window.unboundedPreceding, -1)
    swept = events.withColumn("open_before", F.coalesce(F.sum("delta").over(w), F.lit(0)))
    pairs = (swept.filter(F.col("delta") == 1).groupBy("product_number")
             .agg(F.sum("open_before").cast("long").alias("overlapping_pairs")))
    return (summary.join(pairs, "product_number", "left")
            .select("product_number", "versions", "open_versions",
                    F.coalesce("overlapping_pairs", F.lit(0)).cast("long").alias("overlapping_pairs"))
            .filter((F.col("open_versions") != 1) | (F.col("overlapping_pairs") > 0)))
