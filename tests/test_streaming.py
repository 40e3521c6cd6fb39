"""Streaming jobs: arrival in several files, stops and restarts, replayed batches."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from ledgerline.plans.silver import silver_customers, silver_sales
from ledgerline.schemas import BRONZE
from ledgerline.sources.feeds import read_feed
from ledgerline.sources.store import Warehouse
from ledgerline.streaming import customer_upsert_query, daily_revenue_query, sales_ingest_query
from ledgerline.streaming.sales import daily_totals, read_daily_revenue


def _land(spark, df, folder: str, parts: int, order_col: str | None = None) -> None:
    """Write ``df`` as ``parts`` files arriving one after another into ``folder``."""
    bucketed = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        bucketed.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch_{i:03d}")


def _stream(spark, folder: str, name: str, first: int, last: int):
    paths = [f"{folder}/batch_{i:03d}" for i in range(first, last)]
    staged = f"{folder}_arrived"
    for p in paths:
        spark.read.parquet(p).write.mode("append").parquet(staged)
    return spark.readStream.schema(BRONZE[name]).option("maxFilesPerTrigger", 1).parquet(staged)


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_sales_ingest_restarts_without_loss_or_duplicates(spark, sf_small, tmp_path):
    raw = read_feed(spark, sf_small, "crm_sales_details")
    landing = str(tmp_path / "landing")
    _land(spark, raw, landing, 4)
    sink, ckpt = Warehouse(spark, str(tmp_path / "tables")), str(tmp_path / "ckpt")
    sales_ingest_query(_stream(spark, landing, "crm_sales_details", 0, 2), sink, ckpt).awaitTermination()
    # Restart with nothing new: nothing is added.
    sales_ingest_query(_stream(spark, landing, "crm_sales_details", 2, 2), sink, ckpt).awaitTermination()
    sales_ingest_query(_stream(spark, landing, "crm_sales_details", 2, 4), sink, ckpt).awaitTermination()
    assert rows(Warehouse(spark, sink.root).read("silver", "crm_sales_details")) == rows(silver_sales(raw))


def test_daily_revenue_counts_late_rows_once(spark, sf_small, tmp_path):
    raw = read_feed(spark, sf_small, "crm_sales_details")
    landing = str(tmp_path / "landing")
    _land(spark, raw, landing, 3)
    store, ckpt = Warehouse(spark, str(tmp_path / "tables")), str(tmp_path / "ckpt")
    daily_revenue_query(_stream(spark, landing, "crm_sales_details", 0, 1), store, ckpt).awaitTermination()
    daily_revenue_query(_stream(spark, landing, "crm_sales_details", 1, 3), store, ckpt).awaitTermination()
    expected = (silver_sales(raw).filter(F.col("sls_order_dt").isNotNull())
                .groupBy(F.col("sls_order_dt").alias("order_date"))
                .agg(F.count(F.lit(1)).alias("lines"), F.sum("sls_quantity").alias("units"),
                     F.sum("sls_sales").alias("revenue")))
    assert rows(read_daily_revenue(Warehouse(spark, store.root))) == rows(expected)


def test_daily_merge_skips_a_replayed_batch(spark, tmp_path):
    from ledgerline.streaming.sales import _merge_days

    store = Warehouse(spark, str(tmp_path / "tables"))
    merge = _merge_days(store)
    first = spark.createDataFrame([("2024-01-01", 1, 2, 3)], "order_date string, lines bigint, units bigint, revenue bigint") \
        .withColumn("order_date", F.col("order_date").cast("date"))
    merge(first, 0)
    second = first.withColumn("lines", F.lit(5).cast("bigint"))
    merge(second, 1)
    merge(first, 1)   # a replay of batch 1 after a restart must not change anything
    assert [r["lines"] for r in read_daily_revenue(store).collect()] == [5]


def test_customer_upserts_match_batch_cleansing_in_any_order(spark, odd, tmp_path):
    raw = read_feed(spark, odd, "crm_cust_info")
    landing = str(tmp_path / "landing")
    _land(spark, raw, landing, 5)
    store, ckpt = Warehouse(spark, str(tmp_path / "tables")), str(tmp_path / "ckpt")
    customer_upsert_query(_stream(spark, landing, "crm_cust_info", 0, 3), store, ckpt, buckets=8).awaitTermination()
    customer_upsert_query(_stream(spark, landing, "crm_cust_info", 3, 5), store, ckpt, buckets=8).awaitTermination()
    assert rows(Warehouse(spark, store.root).read("silver", "crm_cust_info")) == rows(silver_customers(raw))


def test_daily_totals_is_a_streaming_aggregate(spark, sf_small):
    stream = spark.readStream.schema(BRONZE["crm_sales_details"]).parquet(f"{sf_small}/crm_sales_details*.parquet")
    assert daily_totals(stream).isStreaming


def test_new_checkpoint_on_a_filled_store_loses_nothing(spark, sf_small, tmp_path):
    raw = read_feed(spark, sf_small, "crm_cust_info")
    landing, store = str(tmp_path / "landing"), Warehouse(spark, str(tmp_path / "tables"))
    _land(spark, raw, landing, 3)
    customer_upsert_query(_stream(spark, landing, "crm_cust_info", 0, 2), store, str(tmp_path / "first")).awaitTermination()
    last = spark.readStream.schema(BRONZE["crm_cust_info"]).parquet(f"{landing}/batch_002")
    customer_upsert_query(last, store, str(tmp_path / "second")).awaitTermination()
    assert rows(store.read("silver", "crm_cust_info")) == rows(silver_customers(raw))


def test_daily_revenue_with_a_new_checkpoint_keeps_all_days(spark, sf_small, tmp_path):
    raw = read_feed(spark, sf_small, "crm_sales_details")
    store = Warehouse(spark, str(tmp_path / "tables"))
    for year in (2021, 2022):
        folder = str(tmp_path / str(year))
        raw.filter(F.floor(F.col("sls_order_dt") / 10000) == year).coalesce(1).write.parquet(folder)
        stream = spark.readStream.schema(BRONZE["crm_sales_details"]).parquet(folder)
        daily_revenue_query(stream, store, str(tmp_path / f"checkpoint{year}")).awaitTermination()
    assert {r[0] for r in read_daily_revenue(store).select(F.year("order_date")).distinct().collect()} == {2021, 2022}
