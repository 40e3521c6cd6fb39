"""Runnable jobs: each takes a Spark session and the folder holding the raw feeds.

Every function here reads the feeds it needs from ``source_dir`` (one
Parquet dataset per feed, named after the feed), runs one job of the
warehouse and returns its result as a DataFrame.  Jobs that write tables
(loads, layouts, streams) write under a new folder below the session's
shared checkpoint folder and return what they wrote, read back.

Loads use the fixed load time ``AS_OF`` so that repeated runs give identical
results; production callers pass the current time to the ``plans`` functions
instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import (
    GENDER_CODES,
    GENDER_SYNONYMS,
    MARITAL_CODES,
    PRODUCT_LINE_CODES,
    decode_code,
    derived_price,
    normalize_country as normalize_country_expr,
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
from ledgerline.operators import (
    audit_stamp as audit_stamp_op,
    conform_to_schema as conform_to_schema_op,
    date_literal,
    distinct_rows as distinct_rows_op,
    duplicate_report as duplicate_report_op,
    keyed_or_latest as keyed_or_latest_op,
    latest_per_key as latest_per_key_op,
    lookup_key as lookup_key_op,
    lookup_version_key as lookup_version_key_op,
    missing_value_profile as missing_value_profile_op,
    primary_key_violations as primary_key_violations_op,
    surrogate_keys as surrogate_keys_op,
    validity_intervals as validity_intervals_op,
)
from ledgerline.plans import customers as customer_plans
from ledgerline.plans import backup, deliveries, gold, increments, quality, reports, segments, silver, warehouse
from ledgerline.schemas import BRONZE, GOLD, GOLD_LENGTHS
from ledgerline.session import scratch_path
from ledgerline.sources import incremental
from ledgerline.sources.feeds import feed_path, read_feed, read_feed_export_lines, read_feeds, read_sales_csv_lines
from ledgerline.sources.store import (
    Warehouse,
    full_refresh as publish_full_refresh,
    load_if_empty as publish_if_empty,
    read_fact_layout,
    write_fact_layout,
)
from ledgerline.streaming import customers as customer_stream
from ledgerline.streaming import sales as sales_stream

# Fixed load time of the jobs in this module.
AS_OF = dt.datetime(2026, 1, 1, 0, 0, 0)


# -- shared inputs -----------------------------------------------------------

def _silver(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return silver.build_silver(read_feeds(spark, source_dir), AS_OF)


class _Star:
    """Silver tables, keyed dimensions and fact lines of one feed folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.silver = _silver(spark, source_dir)
        self.customers = gold.dim_customer(self.silver["crm_cust_info"], AS_OF)
        self.products = gold.dim_product(self.silver["crm_prd_info"], self.silver["erp_px_cat_g1v2"], AS_OF)
        self.facts = gold.fact_lines(self.silver["crm_sales_details"], self.customers, self.products, AS_OF)

    def profile(self) -> DataFrame:
        return customer_plans.customer_profile(self.silver["crm_cust_info"], self.silver["erp_cust_az12"],
                                               self.silver["erp_loc_a101"])


# -- cleansing rules ----------------------------------------------------------

def latest_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest raw customer record per non-NULL id, values untouched."""
    raw = read_feed(spark, source_dir, "crm_cust_info")
    return latest_per_key_op(raw, ["cst_id"], silver.CUSTOMER_RECENCY, silver.CUSTOMER_TIEBREAK)


def keyed_or_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer record with an id plus the newest record without one."""
    raw = read_feed(spark, source_dir, "crm_cust_info")
    return keyed_or_latest_op(raw, "cst_id", silver.CUSTOMER_RECENCY, silver.CUSTOMER_TIEBREAK)


def trim_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer records with outer spaces removed from first and last names."""
    raw = read_feed(spark, source_dir, "crm_cust_info")
    return raw.withColumns({"cst_firstname": trim_spaces("cst_firstname"), "cst_lastname": trim_spaces("cst_lastname")})


def decode_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every marital status, gender and product line code with its decoded label."""
    cust = read_feed(spark, source_dir, "crm_cust_info")
    prod = read_feed(spark, source_dir, "crm_prd_info")

    def rows(df, source, column, mapping):
        return df.select(F.lit(source).alias("source"), F.lit(column).alias("code_column"),
                         F.col(column).alias("raw_value"), decode_code(column, mapping).alias("label"))

    return (rows(cust, "customer", "cst_marital_status", MARITAL_CODES)
            .unionByName(rows(cust, "customer", "cst_gndr", GENDER_CODES))
            .unionByName(rows(prod, "product", "prd_line", PRODUCT_LINE_CODES)))


def normalize_synonyms(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP demographics with gender spellings mapped to Female, Male or n/a."""
    raw = read_feed(spark, source_dir, "erp_cust_az12")
    return raw.withColumn("gen", normalize_synonym("gen", GENDER_SYNONYMS))


def normalize_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP locations with country codes turned into names."""
    raw = read_feed(spark, source_dir, "erp_loc_a101")
    return raw.withColumn("cntry", normalize_country_expr("cntry"))


def split_composite_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw product keys split into category id and product number."""
    raw = read_feed(spark, source_dir, "crm_prd_info")
    return raw.select("prd_id", "prd_key", split_category_id("prd_key").alias("cat_id"),
                      split_product_number("prd_key").alias("product_number"))


def fill_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product costs with NULL replaced by 0."""
    raw = read_feed(spark, source_dir, "crm_prd_info")
    return raw.select("prd_id", F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"))


def validity_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product version intervals rebuilt from the next version's start."""
    raw = read_feed(spark, source_dir, "crm_prd_info")
    return validity_intervals_op(raw, "prd_key", "prd_start_dt", "prd_id").select(
        "prd_id", "prd_key", "valid_from", "valid_to")


def parse_int_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines with their yyyyMMdd dates parsed."""
    raw = read_feed(spark, source_dir, "crm_sales_details")
    return raw.withColumns({c: parse_yyyymmdd(c) for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")})


def repair_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines with the amount repaired from quantity and price."""
    raw = read_feed(spark, source_dir, "crm_sales_details")
    return raw.withColumn("sls_sales", repaired_amount("sls_sales", "sls_quantity", "sls_price"))


def derive_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines with a missing or non-positive price derived from amount and quantity."""
    raw = read_feed(spark, source_dir, "crm_sales_details")
    return raw.withColumn("sls_price", derived_price("sls_sales", "sls_quantity", "sls_price"))


def strip_key_prefix(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP demographic ids without their 'NA' prefix."""
    raw = read_feed(spark, source_dir, "erp_cust_az12")
    return raw.withColumn("cid", strip_prefix("cid"))


def strip_key_separators(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP location ids without hyphens."""
    raw = read_feed(spark, source_dir, "erp_loc_a101")
    return raw.withColumn("cid", strip_separators("cid"))


def null_future_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP birth dates after the load date set to NULL."""
    raw = read_feed(spark, source_dir, "erp_cust_az12")
    return raw.withColumn("bdate", null_after("bdate", date_literal(AS_OF)))


def distinct_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw demographic rows."""
    return distinct_rows_op(read_feed(spark, source_dir, "erp_cust_az12"))


# -- silver tables ---------------------------------------------------------------

def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed CRM customers."""
    return silver.silver_customers(read_feed(spark, source_dir, "crm_cust_info"))


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed product versions."""
    return silver.silver_products(read_feed(spark, source_dir, "crm_prd_info"))


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed sales lines."""
    return silver.silver_sales(read_feed(spark, source_dir, "crm_sales_details"))


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed ERP demographics."""
    return silver.silver_demographics(read_feed(spark, source_dir, "erp_cust_az12"), AS_OF)


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed ERP locations."""
    return silver.silver_locations(read_feed(spark, source_dir, "erp_loc_a101"))


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """The category list."""
    return silver.silver_categories(read_feed(spark, source_dir, "erp_px_cat_g1v2"))


# -- gold ---------------------------------------------------------------------------

def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension."""
    return gold.dim_customer(silver_customers(spark, source_dir), AS_OF)


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension."""
    return gold.dim_product(silver_products(spark, source_dir), silver_categories(spark, source_dir), AS_OF)


def date_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every day from the first to the last order date."""
    ordered = silver_sales(spark, source_dir).agg(F.min("sls_order_dt").alias("first"), F.max("sls_order_dt").alias("last"))
    return gold.days_between(ordered, "first", "last")


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar covering every order year."""
    return gold.dim_date(silver_sales(spark, source_dir))


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact table."""
    return gold.number_facts(_Star(spark, source_dir).facts)


def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sales lines numbered 1..n in full column order."""
    sales = silver_sales(spark, source_dir)
    order = [F.col(c).asc_nulls_first() for c in sales.columns]
    return surrogate_keys_op(sales, "row_key", order)


def lookup_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sales lines with the customer id replaced by the customer key."""
    return lookup_key_op(silver_sales(spark, source_dir), dim_customer(spark, source_dir),
                         "sls_cust_id", "customer_id", "customer_key")


def lookup_version_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sales lines with the product number replaced by the valid version's key."""
    return lookup_version_key_op(silver_sales(spark, source_dir), dim_product(spark, source_dir),
                                 "sls_prd_key", "sls_order_dt")


def conform_to_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver customers cast to the gold customer types and lengths."""
    target = GOLD["dim_customer"]
    schema = type(target)([target[c] for c in ("customer_id", "first_name", "last_name", "marital_status",
                                                "gender", "create_date")])
    sources = {"customer_id": "cst_id", "first_name": "cst_firstname", "last_name": "cst_lastname",
               "marital_status": "cst_marital_status", "gender": "cst_gndr", "create_date": "cst_create_date"}
    return conform_to_schema_op(silver_customers(spark, source_dir), schema, GOLD_LENGTHS["dim_customer"], sources)


def audit_stamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """The category list with the run's load time."""
    return audit_stamp_op(read_feed(spark, source_dir, "erp_px_cat_g1v2"), "load_ts", AS_OF)


# -- storage and loads ----------------------------------------------------------------

def fact_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact table written by order year and month, read back."""
    path = scratch_path(spark, "fact-layout")
    write_fact_layout(fact_sales(spark, source_dir), path, warehouse.FACT_SORT, presorted=True)
    return read_fact_layout(spark, path)


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bronze sales table after being fully refreshed twice."""
    store = Warehouse(spark, scratch_path(spark, "warehouse"))
    sales = read_feed(spark, source_dir, "crm_sales_details")
    publish_full_refresh(store, sales, "bronze", "crm_sales_details")
    publish_full_refresh(store, sales, "bronze", "crm_sales_details")
    return store.read("bronze", "crm_sales_details")


def _fresh_store(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def load_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the six bronze tables after loading the feeds."""
    return warehouse.load_bronze(_fresh_store(spark), read_feeds(spark, source_dir))


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the six silver tables after loading bronze and silver."""
    store = _fresh_store(spark)
    warehouse.load_bronze(store, read_feeds(spark, source_dir))
    return warehouse.load_silver(store, AS_OF)


def load_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the four gold tables after a full load."""
    store = _fresh_store(spark)
    warehouse.load_bronze(store, read_feeds(spark, source_dir))
    warehouse.load_silver(store, AS_OF)
    return warehouse.load_gold(store, AS_OF)


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit rows of one full warehouse run."""
    store = _fresh_store(spark)
    run_id = "audit-run"
    warehouse.warehouse_refresh(store, read_feeds(spark, source_dir), AS_OF, run_id)
    return warehouse.load_audit(store, run_id).drop("run_id", "error_condition", "error_state")


def warehouse_refresh(spark: SparkSession, source_dir: str, root: str | None = None, as_of: dt.datetime = AS_OF,
                      run_id: str | None = None) -> DataFrame:
    """Layer, table and row count of every table of one warehouse refresh."""
    store = Warehouse(spark, root or scratch_path(spark, "warehouse"))
    return warehouse.warehouse_refresh(store, read_feeds(spark, source_dir), as_of, run_id)


def csv_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rows that the CSV export lines put into the bronze sales table (rejects quarantined)."""
    return incremental.incremental_sales_load(_fresh_store(spark), read_sales_csv_lines(spark, source_dir))


def csv_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export lines that do not parse, with file, line number, text and reason."""
    store = _fresh_store(spark)
    incremental.incremental_sales_load(store, read_sales_csv_lines(spark, source_dir))
    return incremental.read_rejects(store)


def incremental_sales_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export files loaded into the bronze sales table in two runs, the first stopped early."""
    store = _fresh_store(spark)
    lines = read_sales_csv_lines(spark, source_dir)
    incremental.incremental_sales_load(store, lines, batch_files=3, max_batches=1)
    return incremental.incremental_sales_load(store, lines)


def incremental_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact table after new sales exports were carried into a loaded warehouse in two runs."""
    store = _fresh_store(spark)
    warehouse.warehouse_refresh(store, read_feeds(spark, source_dir), AS_OF)
    lines = read_sales_csv_lines(spark, source_dir)
    increments.incremental_fact_load(store, lines, AS_OF, batch_files=3, max_batches=1)
    return increments.incremental_fact_load(store, lines, AS_OF)


#: Load time of the first of two customer deliveries; it holds the records created before that day.
FIRST_DELIVERY = dt.datetime(2025, 1, 1)


def _first_customers(records: DataFrame) -> DataFrame:
    created = F.col("cst_create_date")
    return records.filter(created.isNull() | (created < date_literal(FIRST_DELIVERY)))


def dim_customer_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension after a second delivery, in which earlier customers keep their keys."""
    store, records = _fresh_store(spark), read_feed(spark, source_dir, "crm_cust_info")
    deliveries.load_customer_delivery(store, _first_customers(records), FIRST_DELIVERY)
    deliveries.load_customer_delivery(store, records, AS_OF)
    return store.read("gold", "dim_customer")


def recover_dropped_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The facts added for sales lines whose customer came only with a second delivery."""
    store, feeds = _fresh_store(spark), read_feeds(spark, source_dir)
    records = feeds["crm_cust_info"]
    warehouse.warehouse_refresh(store, feeds | {"crm_cust_info": _first_customers(records)}, FIRST_DELIVERY)
    deliveries.load_customer_delivery(store, records, AS_OF)
    return deliveries.recover_dropped_sales(store, AS_OF)


def csv_warehouse_load(spark: SparkSession, source_dir: str, root: str | None = None, as_of: dt.datetime = AS_OF,
                       run_id: str | None = None) -> DataFrame:
    """Row and reject counts of the whole warehouse loaded from CSV exports of all feeds into ``root``."""
    store = Warehouse(spark, root or scratch_path(spark, "warehouse"))
    return warehouse.csv_warehouse_load(store, read_feed_export_lines(spark, source_dir), as_of, run_id)


def warehouse_backup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per table after a warehouse was backed up, dropped and restored, and how many differ from before."""
    store, folder = _fresh_store(spark), scratch_path(spark, "backup")
    counts = warehouse.warehouse_refresh(store, read_feeds(spark, source_dir), AS_OF)
    tables = [(r["layer"], r["table_name"]) for r in counts.collect()]
    before = backup.keep_tables({t: store.read(*t) for t in tables}, scratch_path(spark, "before"))
    backup.back_up(store, folder)
    backup.drop_backed_up(store, folder)
    backup.restore(store, folder)
    return backup.compare_tables(before, {t: store.read(*t) for t in tables})


def remove_old_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions and bytes removed per table after two refreshes, with the rows still readable."""
    store = _fresh_store(spark)
    for _ in range(2):
        warehouse.warehouse_refresh(store, read_feeds(spark, source_dir), AS_OF)
    return warehouse.remove_old_versions(store)


def load_if_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar after the order years and then the years 2020 to 2025 were offered to it."""
    store = _fresh_store(spark)
    for calendar in (dim_date(spark, source_dir), gold.calendar_for_years(spark, 2020, 2025)):
        publish_if_empty(store, calendar, "gold", "dim_date")
    return store.read("gold", "dim_date")


def fact_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored facts of the customer and of the product version with the greatest keys."""
    facts = fact_layout(spark, source_dir)
    keys = facts.agg(F.max("customer_key").alias("customer"), F.max("product_key").alias("product")).first()
    return gold.fact_lookup(facts, keys["customer"], keys["product"])


def _stream_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    # A stream takes folders or patterns only; this pattern matches the feed's own path alone.
    return spark.readStream.schema(BRONZE[name]).parquet(feed_path(source_dir, name).removesuffix("t") + "[t]")


def stream_sales_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The silver sales table filled by the streaming cleanser."""
    root = scratch_path(spark, "stream-sales")
    store = Warehouse(spark, f"{root}/tables")
    sales_stream.sales_ingest_query(_stream_feed(spark, source_dir, "crm_sales_details"), store,
                                    f"{root}/_checkpoint").awaitTermination()
    return store.read("silver", "crm_sales_details")


def streaming_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-day revenue maintained by the streaming aggregate, read back."""
    root = scratch_path(spark, "stream-daily")
    store = Warehouse(spark, f"{root}/tables")
    query = sales_stream.daily_revenue_query(_stream_feed(spark, source_dir, "crm_sales_details"),
                                             store, f"{root}/_checkpoint")
    query.awaitTermination()
    return sales_stream.read_daily_revenue(store)


def customer_upsert_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The silver customer table kept by the streaming upsert."""
    root = scratch_path(spark, "stream-customers")
    store = Warehouse(spark, f"{root}/tables")
    query = customer_stream.customer_upsert_query(_stream_feed(spark, source_dir, "crm_cust_info"),
                                                  store, f"{root}/_checkpoint")
    query.awaitTermination()
    return store.read("silver", "crm_cust_info")


# -- data quality ----------------------------------------------------------------------

def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delay of sales lines behind later-dated ones, per arrival batch."""
    return reports.late_arrivals(spark.read.parquet(feed_path(source_dir, "crm_sales_arrivals")))


def revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue of each order month as reported after every arrival batch."""
    return reports.revenue_restatements(spark.read.parquet(feed_path(source_dir, "crm_sales_arrivals")))


def quality_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule failures of each arriving sales load beside those of the load before."""
    return quality.quality_history(_fresh_store(spark), spark.read.parquet(feed_path(source_dir, "crm_sales_arrivals")), AS_OF)


def primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL or repeated customer ids in the raw customer feed."""
    return primary_key_violations_op(read_feed(spark, source_dir, "crm_cust_info"), ["cst_id"])


def foreign_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver child keys without a parent."""
    s = _silver(spark, source_dir)
    return quality.foreign_key_report(s["crm_sales_details"], s["crm_cust_info"], s["crm_prd_info"],
                                      s["erp_px_cat_g1v2"])


def duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated customer ids: copies or conflicting records."""
    return duplicate_report_op(read_feed(spark, source_dir, "crm_cust_info"), ["cst_id"])


def missing_value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL, blank and 'n/a' counts per column of every raw feed."""
    return missing_value_profile_op(read_feeds(spark, source_dir))


def type_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values that do not fit their declared type or length."""
    return quality.type_consistency(read_sales_csv_lines(spark, source_dir),
                                    {n: read_feed(spark, source_dir, n) for n in ("crm_cust_info", "crm_prd_info")})


def validate_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failures per cleansing rule in the raw feeds."""
    raw = read_feeds(spark, source_dir)
    return quality.validate_rules(raw, silver.silver_sales(raw["crm_sales_details"]), AS_OF)


def quality_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule failures and row counts before and after cleansing."""
    raw = read_feeds(spark, source_dir)
    return quality.quality_monitor(raw, silver.build_silver(raw, AS_OF), AS_OF)


def dropped_sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed sales lines that do not become facts, by reason."""
    star = _Star(spark, source_dir)
    return quality.dropped_sales_report(star.silver["crm_sales_details"], star.customers, star.products)


def calendar_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order years outside the fixed 2020-2025 calendar."""
    return reports.calendar_coverage(silver_sales(spark, source_dir))


def version_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product numbers with overlapping versions or not exactly one open version."""
    return quality.version_overlaps(dim_product(spark, source_dir))


def crm_erp_key_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well cleansed ERP ids match CRM customer keys."""
    s = _silver(spark, source_dir)
    return customer_plans.crm_erp_key_match(s["crm_cust_info"], {"demographics": s["erp_cust_az12"],
                                                                 "locations": s["erp_loc_a101"]})


# -- customers -----------------------------------------------------------------------------

def customer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per customer combining CRM and ERP attributes."""
    s = _silver(spark, source_dir)
    return customer_plans.customer_profile(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def customer_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Version history of every customer."""
    return customer_plans.customer_versions(read_feed(spark, source_dir, "crm_cust_info"))


def dim_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with a key per customer version."""
    return gold.dim_customer_history(customer_versions(spark, source_dir), AS_OF)


def near_duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers under different ids that are probably the same person."""
    s = _silver(spark, source_dir)
    return customer_plans.near_duplicate_customers(s["crm_cust_info"], s["erp_cust_az12"])


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Behavioural segments from recency, frequency and spend."""
    s = _silver(spark, source_dir)
    return segments.customer_segments(s["crm_sales_details"], s["crm_cust_info"], AS_OF)


# -- reports ---------------------------------------------------------------------------------

def star_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units and lines by order year and category."""
    star = _Star(spark, source_dir)
    return reports.star_revenue(star.facts, star.products)


def revenue_by_month_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and lines by order month and customer country."""
    star = _Star(spark, source_dir)
    return reports.revenue_by_month_country(star.facts, star.customers, star.profile())


def top_products_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten best-selling product numbers per year."""
    star = _Star(spark, source_dir)
    return reports.top_products_by_year(star.facts, star.products)


def top_customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five best customers per country."""
    star = _Star(spark, source_dir)
    return reports.top_customers_by_country(star.facts, star.customers, star.profile())


def running_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue per category with year-to-date totals."""
    star = _Star(spark, source_dir)
    return reports.running_revenue(star.facts, star.products)


def revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by category and subcategory with subtotals and total."""
    star = _Star(spark, source_dir)
    return reports.revenue_rollup(star.facts, star.products)


def yoy_category_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year revenue growth per category."""
    star = _Star(spark, source_dir)
    return reports.yoy_category_growth(star.facts, star.products)


def gross_margin_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, cost and margin per category and year."""
    star = _Star(spark, source_dir)
    return reports.gross_margin_by_category(star.facts, star.products)


def ship_lag_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-to-ship lag per order month."""
    return reports.ship_lag_by_month(silver_sales(spark, source_dir))


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """One summary per sales order."""
    return reports.order_totals(silver_sales(spark, source_dir))


def version_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per product version, unsold versions included."""
    star = _Star(spark, source_dir)
    return reports.version_sales(star.facts, star.products)


def approx_distinct_customers_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct buying customers per order month."""
    return reports.approx_distinct_customers_monthly(_Star(spark, source_dir).facts)


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate amount percentiles per category."""
    star = _Star(spark, source_dir)
    return reports.approx_amount_quantiles(star.facts, star.products)


def heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product numbers holding at least 1% of sales lines."""
    return reports.heavy_hitter_products(silver_sales(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention of first-purchase-month cohorts."""
    return reports.cohort_retention(_Star(spark, source_dir).facts)


def sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue of 2025 per category, forecast from the sales up to the end of 2024."""
    star = _Star(spark, source_dir)
    return reports.sales_forecast(star.facts, star.products, dt.date(2024, 12, 31))


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency, monetary value and quintile scores per customer."""
    s = _silver(spark, source_dir)
    return reports.rfm_scores(s["crm_sales_details"], s["crm_cust_info"], AS_OF)


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of yearly buyers with more than one order."""
    s = _silver(spark, source_dir)
    return reports.repeat_purchase_rate(s["crm_sales_details"], s["crm_cust_info"])


def product_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product pairs bought together in at least three orders."""
    return reports.product_pairs(silver_sales(spark, source_dir))


def age_band_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by customer age band at order time."""
    star = _Star(spark, source_dir)
    return reports.age_band_revenue(star.facts, star.customers, star.profile())


def revenue_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by customer gender and marital status."""
    star = _Star(spark, source_dir)
    return reports.revenue_by_segment(star.facts, star.customers)


__all__ = [name for name in dir() if not name.startswith("_") and callable(globals()[name])
           and getattr(globals()[name], "__module__", None) == __name__]

