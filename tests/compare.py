"""Helpers to compare a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

FEEDS = ("crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101",
         "erp_px_cat_g1v2", "crm_sales_csv", "crm_sales_arrivals", "feed_exports")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in FEEDS:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(result) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in result)


def assert_same(spark_df, con, sql: str, label: str = "") -> None:
    got_cols = spark_df.columns
    want = con.execute(sql)
    want_cols = [d[0] for d in want.description]
    want_rows = want.fetchall()
    assert got_cols == want_cols, f"{label}: columns {got_cols} != {want_cols}"
    got = rows_of(tuple(r) for r in spark_df.collect())
    exp = rows_of(want_rows)
    if got != exp:
        missing = list((exp - got).elements())[:5]
        extra = list((got - exp).elements())[:5]
        raise AssertionError(f"{label}: {sum(got.values())} rows vs {sum(exp.values())} expected; "
                             f"missing {missing}; unexpected {extra}")


def shuffled_rows(df) -> list[int]:
    """Rows written by each shuffle of a DataFrame that has been collected."""
    found, plans = [], [df._jdf.queryExecution().executedPlan()]
    while plans:
        plan = plans.pop()
        name = plan.nodeName()
        if name == "AdaptiveSparkPlan":
            plans.append(plan.executedPlan())
        elif name.endswith("QueryStage"):
            plans.append(plan.plan())
        else:
            if name == "Exchange":
                found.append(plan.metrics().apply("shuffleRecordsWritten").value())
            plans += [plan.children().apply(i) for i in range(plan.children().size())]
    return found
