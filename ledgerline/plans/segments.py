"""Behavioural customer segments by k-means clustering (Spark MLlib).

Each customer with dated sales is described by recency (days since the last
order), frequency (distinct orders) and monetary value (repaired amounts).
The three measures are log-scaled and standardised, then clustered with
distributed k-means (k-means|| initialisation, fixed seed).  Segments are
numbered 1..k by ascending mean spend, so numbering is stable across runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators import date_literal
from ledgerline.session import checkpoint_dir


def rfm_measures(sales: DataFrame, customers: DataFrame, as_of: dt.date | dt.datetime) -> DataFrame:
    """Recency, frequency and spend per known customer with dated sales."""
    ids = customers.select(F.col("cst_id").alias("_ll_cid")).filter(F.col("_ll_cid").isNotNull()).distinct()
    lines = (sales.filter(F.col("sls_order_dt").isNotNull())
             .join(ids, sales["sls_cust_id"] == ids["_ll_cid"], "left_semi"))
    return lines.groupBy(F.col("sls_cust_id").alias("cst_id")).agg(
        F.date_diff(date_literal(as_of), F.max("sls_order_dt")).cast("int").alias("recency_days"),
        F.count_distinct("sls_ord_num").cast("long").alias("frequency"),
        F.sum(F.coalesce("sls_sales", F.lit(0))).cast("long").alias("monetary"))


def customer_segments(sales: DataFrame, customers: DataFrame, as_of: dt.date | dt.datetime,
                      k: int = 4, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Cluster customers on log-scaled, standardised RFM measures; segment 1 spends least."""
    # Scaling, clustering and the result each read the measures; one row per customer is kept for them.
    checkpoint_dir(sales.sparkSession)
    measures = rfm_measures(sales, customers, as_of).checkpoint(eager=True)
    logged = measures.select(
        "*",
        F.log1p(F.greatest(F.col("recency_days"), F.lit(0)).cast("double")).alias("_ll_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_ll_f"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0)).cast("double")).alias("_ll_m"),
    )
    features = VectorAssembler(inputCols=["_ll_r", "_ll_f", "_ll_m"], outputCol="_ll_raw").transform(logged)
    scaled = StandardScaler(inputCol="_ll_raw", outputCol="_ll_features", withMean=True, withStd=True) \
        .fit(features).transform(features)
    clustered = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_ll_features",
                       predictionCol="_ll_cluster").fit(scaled).transform(scaled)
    spend = clustered.groupBy("_ll_cluster").agg(F.avg("monetary").alias("_ll_spend"))
    numbered = spend.select("_ll_cluster", F.row_number().over(
        Window.orderBy("_ll_spend", "_ll_cluster")).cast("int").alias("segment"))
    return (clustered.join(F.broadcast(numbered), "_ll_cluster")
            .select("cst_id", "recency_days", "frequency", "monetary", "segment"))
