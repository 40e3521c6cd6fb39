"""Declared schemas of the bronze feeds, silver tables and gold star schema.

Every table has an explicit schema; nothing is inferred.  Integer ids are
64-bit.  Text columns are unbounded ``STRING`` in storage; the declared
character limits of the gold tables are enforced by ``conform_to_schema``.
"""

from __future__ import annotations

from pyspark.sql import types as T

BRONZE = {
    "crm_cust_info": T.StructType([
        T.StructField("cst_id", T.LongType()),
        T.StructField("cst_key", T.StringType()),
        T.StructField("cst_firstname", T.StringType()),
        T.StructField("cst_lastname", T.StringType()),
        T.StructField("cst_marital_status", T.StringType()),
        T.StructField("cst_gndr", T.StringType()),
        T.StructField("cst_create_date", T.DateType()),
    ]),
    "crm_prd_info": T.StructType([
        T.StructField("prd_id", T.LongType()),
        T.StructField("prd_key", T.StringType()),
        T.StructField("prd_nm", T.StringType()),
        T.StructField("prd_cost", T.IntegerType()),
        T.StructField("prd_line", T.StringType()),
        T.StructField("prd_start_dt", T.TimestampNTZType()),
        T.StructField("prd_end_dt", T.TimestampNTZType()),
    ]),
    "crm_sales_details": T.StructType([
        T.StructField("sls_ord_num", T.StringType()),
        T.StructField("sls_prd_key", T.StringType()),
        T.StructField("sls_cust_id", T.LongType()),
        T.StructField("sls_order_dt", T.IntegerType()),
        T.StructField("sls_ship_dt", T.IntegerType()),
        T.StructField("sls_due_dt", T.IntegerType()),
        T.StructField("sls_sales", T.IntegerType()),
        T.StructField("sls_quantity", T.IntegerType()),
        T.StructField("sls_price", T.IntegerType()),
    ]),
    "erp_cust_az12": T.StructType([
        T.StructField("cid", T.StringType()),
        T.StructField("bdate", T.DateType()),
        T.StructField("gen", T.StringType()),
    ]),
    "erp_loc_a101": T.StructType([
        T.StructField("cid", T.StringType()),
        T.StructField("cntry", T.StringType()),
    ]),
    "erp_px_cat_g1v2": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("cat", T.StringType()),
        T.StructField("subcat", T.StringType()),
        T.StructField("maintenance", T.StringType()),
    ]),
}

# The six feeds in load order.
FEED_NAMES = tuple(BRONZE)

# Raw lines of CSV exports of the sales feed.
SALES_CSV_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Raw lines of CSV exports of all feeds; ``feed`` names the table a line belongs to.
FEED_EXPORT_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("line", T.StringType()),
])

# The sales feed as parsed from CSV exports: the source line plus the nine fields.
SALES_CSV_ROWS = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + list(BRONZE["crm_sales_details"].fields)
)

MONEY = T.DecimalType(10, 2)

GOLD = {
    "dim_customer": T.StructType([
        T.StructField("customer_key", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("marital_status", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("create_date", T.DateType()),
        T.StructField("last_modified_date", T.TimestampNTZType()),
    ]),
    "dim_product": T.StructType([
        T.StructField("product_key", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_number", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("unit_price", MONEY),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
        T.StructField("last_modified_date", T.TimestampNTZType()),
    ]),
    "dim_date": T.StructType([
        T.StructField("date_key", T.IntegerType()),
        T.StructField("full_date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("day_name", T.StringType()),
        T.StructField("is_weekend", T.BooleanType()),
    ]),
    "fact_sales": T.StructType([
        T.StructField("sale_key", T.LongType()),
        T.StructField("customer_key", T.LongType()),
        T.StructField("product_key", T.LongType()),
        T.StructField("date_key", T.IntegerType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
        T.StructField("total_amount", MONEY),
        T.StructField("created_date", T.TimestampNTZType()),
    ]),
}

# Declared character limits of the text columns of the gold dimensions.
GOLD_LENGTHS = {
    "dim_customer": {"customer_id": 50, "first_name": 100, "last_name": 100, "marital_status": 20, "gender": 20},
    "dim_product": {"product_id": 50, "product_name": 200, "category": 100, "sub_category": 100},
}

# Character limit of every text column of the bronze feeds.
BRONZE_TEXT_LENGTH = 50
