"""Reading the raw feeds with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.session import checkpoint_dir

from ledgerline.schemas import BRONZE, FEED_EXPORT_LINES, FEED_NAMES, SALES_CSV_LINES

# Column holding the raw text of a CSV row that does not fit the declared schema.
CORRUPT_RECORD = "_corrupt_record"


def feed_path(source_dir: str, name: str) -> str:
    """Location of feed ``name`` (one Parquet file or folder) under ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def _typed(df: DataFrame, schema) -> DataFrame:
    # Bind by name and cast to the declared type; a value that does not fit fails (ANSI).
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw feed with its declared bronze schema.

    The schema is given to the reader, so no job runs to infer it from the
    file footers.
    """
    schema = BRONZE[name]
    return _typed(spark.read.schema(schema).parquet(feed_path(source_dir, name)), schema)


def read_feeds(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All six raw feeds, in load order."""
    return {name: read_feed(spark, source_dir, name) for name in FEED_NAMES}


def read_sales_csv_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw lines of the CSV exports of the sales feed: ``file_name, line_no, line``."""
    return _typed(spark.read.schema(SALES_CSV_LINES).parquet(feed_path(source_dir, "crm_sales_csv")), SALES_CSV_LINES)


def read_feed_export_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw lines of the CSV exports of all feeds: ``file_name, line_no, feed, line``."""
    return _typed(spark.read.schema(FEED_EXPORT_LINES).parquet(feed_path(source_dir, "feed_exports")), FEED_EXPORT_LINES)


def read_csv_feed(spark: SparkSession, path: str, name: str, max_errors: int = 10) -> tuple[DataFrame, DataFrame]:
    """Read feed ``name`` from comma-separated files with one header line.

    Fields bind by position to the declared bronze schema (the header text is
    ignored); quotes are ordinary characters and spaces are kept; empty
    fields are NULL.  Rows that do not fit the schema are returned apart, as
    ``(rows, rejects)`` where ``rejects`` holds the raw text and the file.
    More than ``max_errors`` rejects fail the read.
    """
    schema = BRONZE[name]
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT_RECORD, T.StringType())])
    raw = (spark.read.schema(with_corrupt)
           .option("header", True)
           .option("enforceSchema", True)
           .option("quote", "\u0000")
           .option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False)
           .option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", CORRUPT_RECORD)
           .csv(path)
           .withColumn("_ll_file", F.input_file_name()))
    # Rejects are only reliable once every column has been parsed, so the
    # parsed rows are checkpointed before they are split.
    checkpoint_dir(spark)
    parsed = raw.checkpoint(eager=True)
    rejects = parsed.filter(F.col(CORRUPT_RECORD).isNotNull()).select(
        F.col("_ll_file").alias("file_name"), F.col(CORRUPT_RECORD).alias("line"))
    bad = rejects.limit(max_errors + 1).count()
    if bad > max_errors:
        raise ValueError(f"more than {max_errors} rows of {name} do not fit its schema")
    rows = parsed.filter(F.col(CORRUPT_RECORD).isNull()).select(*[f.name for f in schema.fields])
    return rows, rejects
