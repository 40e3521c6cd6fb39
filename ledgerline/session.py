"""Session helpers: the shared scratch folder and Spark settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that every job of this package assumes; ``configure`` applies them.
# ANSI arithmetic makes overflows fail instead of wrapping; adaptive execution
# sizes shuffle partitions from run-time statistics (aiming at the advisory
# size), turns joins with a small side into broadcasts and splits skewed join
# partitions; scans read splits of up to 256 MiB.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs assume (ANSI arithmetic, UTC, adaptive execution)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    The folder must be visible to every executor, because checkpoints and
    intermediate tables written there are read back by other tasks.  When the
    session has none (a bare local session) the warehouse folder is used and
    registered as the checkpoint folder, so ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared checkpoint folder for one run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/ledgerline/{purpose}-{uuid.uuid4().hex}"
