"""Streaming sales: continuous cleansing into silver, and daily revenue kept current.

* ``sales_ingest_query`` applies the silver sales projection to every arriving
  row and appends it to the silver sales table.  Each micro-batch is published
  under its checkpoint and number, in the same step that makes its rows
  visible, so a batch repeated after a restart is recognised and adds nothing.
* ``daily_revenue_query`` keeps per-day totals in the state store (one row
  per order day; no watermark, so rows arriving months late still update
  their day) and merges each micro-batch's updated days into a published,
  versioned table.  A micro-batch that is repeated after a restart is
  recognised by its checkpoint and number, so restarts never count a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.plans.silver import silver_sales_columns
from ledgerline.sources.store import Warehouse

DAILY_TABLE = "daily_revenue"
DAILY_LAYER = "serving"
SILVER_SALES = "crm_sales_details"


def _batch_run(store: Warehouse, batch_id: int) -> tuple[str, str]:
    """The stream a micro-batch belongs to and the run id of the batch.

    Batches count from 0 for each checkpoint; the query id names the checkpoint.
    """
    stream = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "direct"
    return stream, f"{stream}-batch{batch_id:012d}"


def _append_sales(store: Warehouse):
    def append(batch: DataFrame, batch_id: int) -> None:
        _, run_id = _batch_run(store, batch_id)
        current = store.current("silver").get(SILVER_SALES)
        if current is None or run_id not in {p.run_id for p in current.parts}:
            staged = store.stage(silver_sales_columns(batch), "silver", SILVER_SALES, run_id)
            store.publish("silver", [store.appended("silver", staged)])
    return append


def sales_ingest_query(stream: DataFrame, store: Warehouse, checkpoint_path: str,
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start cleansing the raw sales ``stream`` into ``silver.crm_sales_details`` of ``store``.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it runs on ``processing_time`` triggers.  Every micro-batch is one
    folder of the table; a full load of the table puts its own rows in their place.
    """
    writer = (stream.writeStream.option("checkpointLocation", checkpoint_path)
              .foreachBatch(_append_sales(store)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def daily_totals(stream: DataFrame) -> DataFrame:
    """Per cleansed order day: lines, units and repaired revenue (undated rows left out)."""
    cleansed = silver_sales_columns(stream).filter(F.col("sls_order_dt").isNotNull())
    return (cleansed.groupBy(F.col("sls_order_dt").alias("order_date"))
            .agg(F.count(F.lit(1)).cast("long").alias("lines"),
                 F.sum("sls_quantity").cast("long").alias("units"),
                 F.sum("sls_sales").cast("long").alias("revenue")))


def _merge_days(store: Warehouse):
    def merge(updated: DataFrame, batch_id: int) -> None:
        stream, run_id = _batch_run(store, batch_id)
        current = store.current(DAILY_LAYER).get(DAILY_TABLE)
        if current is not None and current.run_id.startswith(f"{stream}-") and current.run_id >= run_id:
            return  # already published before a restart
        # The updated days are read twice (to drop their old totals, then as
        # new rows); they are kept for this batch only.
        updated = updated.persist()
        try:
            if current is None:
                merged = updated
            else:
                previous = store.read_version(current)
                merged = previous.join(updated.select("order_date"), "order_date", "left_anti").unionByName(updated)
            store.publish(DAILY_LAYER, [store.stage(merged, DAILY_LAYER, DAILY_TABLE, run_id)])
        finally:
            updated.unpersist()
    return merge


def daily_revenue_query(stream: DataFrame, store: Warehouse, checkpoint_path: str,
                        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start maintaining per-day totals of the raw sales ``stream`` in ``store``."""
    writer = (daily_totals(stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_path)
              .foreachBatch(_merge_days(store)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def read_daily_revenue(store: Warehouse) -> DataFrame:
    """The published per-day totals."""
    return store.read(DAILY_LAYER, DAILY_TABLE)
