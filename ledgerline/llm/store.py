"""Intermediate tables in the shared folder, so that lost executors cost no recomputed lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.session import scratch_path


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder below ``spark.checkpoint.dir`` and read it back.

    The files are shared by all executors and hold each row once, so later steps
    see the same rows however often their tasks are repeated.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
