"""Physical plans: pushdown, pruning, no Python evaluation, no pairing joins."""

from __future__ import annotations

from ledgerline import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def test_silver_sales_is_one_projection(spark, sf_small):
    plan = _plan(jobs.silver_sales(spark, sf_small))
    assert "Exchange" not in plan
    assert "*(" in plan or "WholeStageCodegen" in plan
    assert not any(f in plan for f in FORBIDDEN)


def test_star_revenue_prunes_columns_and_never_pairs_rows(spark, sf_small):
    plan = _plan(jobs.star_revenue(spark, sf_small))
    assert not any(f in plan for f in FORBIDDEN)
    sales_scan = next(line for line in plan.splitlines() if "crm_sales_details" in line and "FileScan" in line)
    read_schema = sales_scan.split("ReadSchema: ", 1)[1]
    assert "sls_ship_dt" not in read_schema and "sls_due_dt" not in read_schema and "sls_ord_num" not in read_schema


def test_newest_customer_uses_partial_aggregation_not_a_window(spark, sf_small):
    plan = _plan(jobs.silver_customers(spark, sf_small))
    assert "Window" not in plan
    assert "partial_max" in plan


def test_filters_reach_the_scan(spark, sf_small):
    plan = _plan(jobs.calendar_coverage(spark, sf_small))
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    # The date test runs inside the scan stage and only the one column is read.
    assert "DataFilters: [CASE WHEN" in scan
    assert "ReadSchema: struct<sls_order_dt:int>" in scan


def test_version_lookup_and_pairs_use_equi_joins(spark, sf_small):
    for df in (jobs.lookup_version_key(spark, sf_small), jobs.product_pairs(spark, sf_small),
               jobs.version_overlaps(spark, sf_small), jobs.near_duplicate_customers(spark, sf_small)):
        plan = _plan(df)
        assert not any(f in plan for f in FORBIDDEN), plan


def _single_partition_windows(plan: str) -> list[str]:
    """Window nodes fed by an ``Exchange SinglePartition`` (all rows moved into one task)."""
    lines = plan.splitlines()
    return [line for i, line in enumerate(lines)
            if "Window [" in line and any("Exchange SinglePartition" in nxt for nxt in lines[i + 1:i + 4])]


def test_single_partition_windows_are_detected(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert _single_partition_windows(_plan(df))


def test_no_single_partition_window_over_table_sized_data(spark, sf_small):
    for name in ("fact_sales", "surrogate_keys", "dim_customer", "rfm_scores", "customer_versions",
                 "validity_intervals", "top_products_by_year", "silver_products"):
        assert not _single_partition_windows(_plan(getattr(jobs, name)(spark, sf_small))), name
