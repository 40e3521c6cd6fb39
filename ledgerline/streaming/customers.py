"""Streaming upsert of CRM customer records into the silver customer table.

Arriving records are reduced to the newest record per id within the
micro-batch and merged with the stored newest record of each id under the
same ranking as the batch job (latest create date, NULL dates last, then the
tie rule).  That ranking is a maximum, so the result does not depend on
arrival order, batching or replays: the table always equals the batch
``silver_customers`` of everything seen so far.

The table is split into hash buckets of ``cst_id``, one folder each; a
micro-batch rewrites only the buckets its ids fall into and publishes them in
one manifest.  Ranking needs raw values, so the files hold the source record in
one more column, which readers of the table do not get.  A table that a full
load wrote is taken over from the bronze records behind it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators import latest_per_key
from ledgerline.plans.silver import CUSTOMER_RECENCY, CUSTOMER_TIEBREAK, cleanse_customer_columns
from ledgerline.schemas import BRONZE
from ledgerline.sources.store import Part, TableVersion, Warehouse, new_run_id

TABLE = "crm_cust_info"
DEFAULT_BUCKETS = 64
_RAW = BRONZE[TABLE]
_SOURCE = "source_record"


def _bucket_column(buckets: int) -> str:
    return f"bucket_of_{buckets}"


def _newest(records: DataFrame) -> DataFrame:
    return latest_per_key(records.select(*_RAW.names), ["cst_id"], CUSTOMER_RECENCY, CUSTOMER_TIEBREAK)


def _upsert(store: Warehouse, buckets: int):
    column = _bucket_column(buckets)
    bucket = F.pmod(F.xxhash64("cst_id"), F.lit(buckets)).cast("int").alias(column)

    def folder(part: Part) -> int | None:
        name, _, value = part.path.rpartition("/")[2].partition("=")
        return int(value) if name == column else None

    def merge(batch: DataFrame, batch_id: int) -> None:
        # A micro-batch repeated after a restart merges to the same rows, so none is ever skipped.
        current = store.current("silver").get(TABLE)
        stored = {} if current is None else {folder(p): p for p in current.parts}
        # Read twice below (bucket discovery, merge); kept for this batch only.
        incoming = _newest(batch).persist()
        try:
            if None in stored:
                # Written by a full load or with another number of buckets: start from the bronze records.
                records, kept = store.read("bronze", TABLE).select(*_RAW.names).unionByName(incoming), []
            else:
                touched = {r[0] for r in incoming.select(bucket).distinct().collect()}
                if not touched:
                    return
                old = store.read_version(current, [p for b, p in stored.items() if b in touched],
                                         T.StructType([T.StructField(_SOURCE, _RAW)])) if current else None
                records = incoming if old is None else old.select(f"{_SOURCE}.*").unionByName(incoming)
                kept = [p for b, p in stored.items() if b not in touched]
            _write(store, _newest(records), kept, column, bucket)
        finally:
            incoming.unpersist()
    return merge


def _write(store: Warehouse, newest: DataFrame, kept: list[Part], column: str, bucket: Column) -> None:
    """Write the buckets of ``newest``, one folder each, and publish them with the ``kept`` ones."""
    run_id = new_run_id()
    schema = cleanse_customer_columns(newest).schema
    rows = cleanse_customer_columns(newest.select("*", F.struct(*_RAW.names).alias(_SOURCE), bucket), _SOURCE, column)
    path = store.stage(rows, "silver", TABLE, run_id, [column]).path
    counts = store.spark.read.schema(f"{column} int").parquet(path).groupBy(column).count().collect()
    parts = [store.written(TABLE, f"{path}/{column}={r[column]}", r["count"], run_id, schema).parts[0] for r in counts]
    store.publish("silver", [TableVersion(TABLE, (*kept, *parts), run_id, schema.json())])


def upsert_customers(store: Warehouse, records: DataFrame, buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge one delivery of raw customer records into ``silver.crm_cust_info``, newest record per id winning."""
    _upsert(store, buckets)(records, 0)


def customer_upsert_query(stream: DataFrame, store: Warehouse, checkpoint_path: str,
                          buckets: int = DEFAULT_BUCKETS, available_now: bool = True,
                          processing_time: str | None = None) -> StreamingQuery:
    """Start upserting the raw customer ``stream`` into ``silver.crm_cust_info`` of ``store``."""
    writer = (stream.writeStream.option("checkpointLocation", checkpoint_path)
              .foreachBatch(_upsert(store, buckets)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()
