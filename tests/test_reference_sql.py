"""Every job with a fixed result equals its reference SQL, on clean and odd data."""

from __future__ import annotations

import pytest

from ledgerline import jobs
from ledgerline import reference_sql as ref
from tests.compare import assert_same, duck

CASES = {
    "latest_per_key": ref.LATEST_CUSTOMER_PER_ID,
    "keyed_or_latest": ref.KEYED_OR_LATEST_CUSTOMERS,
    "trim_columns": ref.TRIMMED_CUSTOMER_NAMES,
    "decode_codes": ref.DECODED_CODES,
    "normalize_synonyms": ref.NORMALIZED_GENDER,
    "normalize_country": ref.NORMALIZED_COUNTRY,
    "split_composite_key": ref.SPLIT_PRODUCT_KEY,
    "fill_missing": ref.FILLED_PRODUCT_COST,
    "validity_intervals": ref.PRODUCT_VALIDITY_INTERVALS,
    "parse_int_dates": ref.PARSED_SALES_DATES,
    "repair_amount": ref.REPAIRED_SALES_AMOUNT,
    "derive_price": ref.DERIVED_SALES_PRICE,
    "strip_key_prefix": ref.DEMOGRAPHIC_IDS_WITHOUT_PREFIX,
    "strip_key_separators": ref.LOCATION_IDS_WITHOUT_HYPHENS,
    "null_future_dates": ref.BIRTH_DATES_NOT_IN_FUTURE,
    "distinct_rows": ref.DISTINCT_DEMOGRAPHIC_ROWS,
    "silver_customers": ref.SILVER_CUSTOMERS,
    "silver_products": ref.SILVER_PRODUCTS,
    "silver_sales": ref.SILVER_SALES,
    "silver_demographics": ref.SILVER_DEMOGRAPHICS,
    "silver_locations": ref.SILVER_LOCATIONS,
    "silver_categories": ref.SILVER_CATEGORIES,
    "dim_customer": ref.DIM_CUSTOMER,
    "dim_customer_history": ref.DIM_CUSTOMER_HISTORY,
    "dim_product": ref.DIM_PRODUCT,
    "dim_date": ref.DIM_DATE,
    "fact_sales": ref.FACT_SALES,
    "fact_layout": ref.FACT_SALES,
    "surrogate_keys": ref.SALES_ROW_KEYS,
    "lookup_key": ref.SALES_WITH_CUSTOMER_KEY,
    "lookup_version_key": ref.SALES_WITH_VERSION_KEY,
    "conform_to_schema": ref.CONFORMED_CUSTOMERS,
    "audit_stamp": ref.STAMPED_CATEGORIES,
    "full_refresh": ref.REFRESHED_BRONZE_SALES,
    "load_bronze": ref.BRONZE_ROW_COUNTS,
    "load_silver": ref.SILVER_ROW_COUNTS,
    "load_gold": ref.GOLD_ROW_COUNTS,
    "warehouse_backup": ref.RESTORED_ROW_COUNTS,
    "warehouse_refresh": ref.WAREHOUSE_ROW_COUNTS,
    "csv_ingest": ref.PARSED_SALES_CSV_ROWS,
    "incremental_sales_load": ref.PARSED_SALES_CSV_ROWS,
    "stream_sales_ingest": ref.SILVER_SALES,
    "streaming_daily_revenue": ref.DAILY_REVENUE,
    "customer_upsert_stream": ref.SILVER_CUSTOMERS,
    "primary_key_violations": ref.CUSTOMER_ID_VIOLATIONS,
    "foreign_key_violations": ref.FOREIGN_KEY_VIOLATIONS,
    "duplicate_report": ref.CUSTOMER_DUPLICATES,
    "missing_value_profile": ref.MISSING_VALUE_COUNTS,
    "type_consistency": ref.TYPE_FAILURE_COUNTS,
    "validate_rules": ref.RULE_FAILURE_COUNTS,
    "quality_monitor": ref.LAYER_QUALITY_CHANGES,
    "dropped_sales_report": ref.DROPPED_SALES_BY_REASON,
    "calendar_coverage": ref.ORDER_YEARS_OUTSIDE_CALENDAR,
    "version_overlaps": ref.OVERLAPPING_PRODUCT_VERSIONS,
    "crm_erp_key_match": ref.ERP_KEY_MATCH,
    "customer_profile": ref.CUSTOMER_PROFILES,
    "customer_versions": ref.CUSTOMER_VERSION_HISTORY,
    "star_revenue": ref.STAR_REVENUE,
    "revenue_by_month_country": ref.REVENUE_BY_MONTH_COUNTRY,
    "top_products_by_year": ref.TOP_PRODUCTS_BY_YEAR,
    "top_customers_by_country": ref.TOP_CUSTOMERS_BY_COUNTRY,
    "running_revenue": ref.RUNNING_CATEGORY_REVENUE,
    "revenue_rollup": ref.CATEGORY_REVENUE_ROLLUP,
    "yoy_category_growth": ref.CATEGORY_YEAR_GROWTH,
    "gross_margin_by_category": ref.CATEGORY_GROSS_MARGIN,
    "ship_lag_by_month": ref.SHIP_LAG_BY_ORDER_MONTH,
    "order_totals": ref.ORDER_SUMMARIES,
    "version_sales": ref.SALES_PER_VERSION,
    "heavy_hitter_products": ref.HEAVY_HITTER_PRODUCTS,
    "cohort_retention": ref.COHORT_RETENTION,
    "rfm_scores": ref.RFM_QUINTILES,
    "repeat_purchase_rate": ref.REPEAT_PURCHASE_RATE,
    "product_pairs": ref.PRODUCT_PAIRS_IN_THREE_ORDERS,
    "age_band_revenue": ref.AGE_BAND_REVENUE,
    "quality_history": ref.FAILURES_PER_SALES_LOAD,
    "date_spine": ref.DAYS_FROM_FIRST_TO_LAST_ORDER,
    "load_if_empty": ref.DIM_DATE,
    "fact_lookup": ref.FACTS_OF_GREATEST_KEYS,
    "csv_warehouse_load": ref.WAREHOUSE_ROW_COUNTS_FROM_EXPORTS,
    "revenue_restatements": ref.REVENUE_AFTER_EACH_ARRIVAL,
    "dim_customer_update": ref.DIM_CUSTOMER_AFTER_SECOND_DELIVERY,
    "recover_dropped_sales": ref.FACTS_OF_SECOND_DELIVERY,
    "revenue_by_segment": ref.REVENUE_BY_GENDER_AND_MARITAL_STATUS,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_on_odd_rows(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), duck(odd), CASES[name], name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, sf_small, name):
    assert_same(getattr(jobs, name)(spark, sf_small), duck(sf_small), CASES[name], name)


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_facts_with_exports_match_reference(spark, folder, request):
    source = request.getfixturevalue(folder)
    facts = jobs.incremental_fact_load(spark, source)
    assert sorted(r[0] for r in facts.select("sale_key").collect()) == list(range(1, facts.count() + 1))
    assert_same(facts.drop("sale_key"), duck(source), ref.FACTS_WITH_EXPORTS, "incremental_fact_load")
