"""Silver layer: one cleansing job per raw feed.

Each job is a pure function of its bronze table.  Jobs that need no grouping
(sales, locations, categories) are single projections with no shuffle; the
customer job shuffles once on the customer id (after a map-side partial
aggregate), the product job once on the raw product key, and the
demographics job once for its distinct.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import (
    GENDER_CODES,
    GENDER_SYNONYMS,
    MARITAL_CODES,
    PRODUCT_LINE_CODES,
    decode_code,
    derived_price,
    normalize_country,
    normalize_synonym,
    null_after,
    parse_yyyymmdd,
    repaired_amount,
    split_category_id,
    split_product_number,
    strip_prefix,
    strip_separators,
    trim_spaces,
)
from ledgerline.operators import date_literal, distinct_rows, latest_per_key, validity_intervals

# Order in which customer records compete for "newest": create date, then the
# remaining raw columns, each descending with NULLs last.
CUSTOMER_RECENCY = ("cst_create_date",)
CUSTOMER_TIEBREAK = ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")


def cleanse_customer_columns(df: DataFrame, *keep: str) -> DataFrame:
    """Trim names and decode marital status and gender of raw customer rows; ``keep`` names further columns."""
    return df.select(
        "cst_id",
        "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode_code("cst_marital_status", MARITAL_CODES).alias("cst_marital_status"),
        decode_code("cst_gndr", GENDER_CODES).alias("cst_gndr"),
        "cst_create_date",
        *keep,
    )


def silver_customers(raw: DataFrame) -> DataFrame:
    """Newest record per non-NULL ``cst_id`` with trimmed names and decoded codes."""
    newest = latest_per_key(raw, ["cst_id"], CUSTOMER_RECENCY, CUSTOMER_TIEBREAK)
    return cleanse_customer_columns(newest)


def silver_products(raw: DataFrame) -> DataFrame:
    """Product versions with rebuilt end dates, split key, filled cost and decoded line.

    The end date is rebuilt over the raw key before it is split, and every
    version is kept.
    """
    dated = validity_intervals(raw, "prd_key", "prd_start_dt", "prd_id", "_ll_from", "_ll_to")
    return dated.select(
        "prd_id",
        split_category_id("prd_key").alias("cat_id"),
        split_product_number("prd_key").alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        decode_code("prd_line", PRODUCT_LINE_CODES).alias("prd_line"),
        F.col("_ll_from").alias("prd_start_dt"),
        F.col("_ll_to").alias("prd_end_dt"),
    )


def silver_sales_columns(raw: DataFrame) -> DataFrame:
    """The sales cleansing as one projection; usable on batch and streaming frames.

    Dates are parsed from ``yyyyMMdd`` integers; amount and price are both
    repaired from the raw values of the same row.
    """
    return raw.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        parse_yyyymmdd("sls_order_dt").alias("sls_order_dt"),
        parse_yyyymmdd("sls_ship_dt").alias("sls_ship_dt"),
        parse_yyyymmdd("sls_due_dt").alias("sls_due_dt"),
        repaired_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        derived_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
    )


def silver_sales(raw: DataFrame) -> DataFrame:
    """Sales lines with parsed dates and repaired amount and price; no row dropped."""
    return silver_sales_columns(raw)


def silver_demographics(raw: DataFrame, as_of: dt.date | dt.datetime) -> DataFrame:
    """ERP demographics with stripped id prefix, no future birth dates, normalized gender, deduplicated."""
    cleansed = raw.select(
        strip_prefix("cid").alias("cid"),
        null_after("bdate", date_literal(as_of)).alias("bdate"),
        normalize_synonym("gen", GENDER_SYNONYMS).alias("gen"),
    )
    return distinct_rows(cleansed)


def silver_locations(raw: DataFrame) -> DataFrame:
    """ERP locations with hyphen-free ids and country names; every row kept."""
    return raw.select(strip_separators("cid").alias("cid"), normalize_country("cntry").alias("cntry"))


def silver_categories(raw: DataFrame) -> DataFrame:
    """The category list, unchanged."""
    return raw.select("id", "cat", "subcat", "maintenance")


def build_silver(bronze: dict[str, DataFrame], as_of: dt.date | dt.datetime) -> dict[str, DataFrame]:
    """All six silver tables from the six bronze tables, keyed by feed name."""
    return {
        "crm_cust_info": silver_customers(bronze["crm_cust_info"]),
        "crm_prd_info": silver_products(bronze["crm_prd_info"]),
        "crm_sales_details": silver_sales(bronze["crm_sales_details"]),
        "erp_cust_az12": silver_demographics(bronze["erp_cust_az12"], as_of),
        "erp_loc_a101": silver_locations(bronze["erp_loc_a101"]),
        "erp_px_cat_g1v2": silver_categories(bronze["erp_px_cat_g1v2"]),
    }
