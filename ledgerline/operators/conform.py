"""Conforming a table to a target schema and stamping loads."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def timestamp_literal(as_of: dt.datetime | dt.date | str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal, independent of the session time zone."""
    if isinstance(as_of, dt.datetime):
        text = as_of.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(as_of, dt.date):
        text = f"{as_of.isoformat()} 00:00:00"
    else:
        text = str(as_of)
    return F.lit(text).cast("timestamp_ntz")


def date_literal(as_of: dt.datetime | dt.date | str) -> Column:
    """A ``DATE`` literal for the day of ``as_of``."""
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    return F.lit(str(as_of)).cast("date")


def audit_stamp(df: DataFrame, column: str, as_of: dt.datetime | dt.date | str) -> DataFrame:
    """Add ``column`` holding the run's load time on every row.

    ``as_of`` is read once per run by the caller and passed in, so every row
    of the run carries the same stamp.
    """
    return df.withColumn(column, timestamp_literal(as_of))


def conform_to_schema(df: DataFrame, schema: T.StructType, lengths: Mapping[str, int] | None = None,
                      sources: Mapping[str, str] | None = None) -> DataFrame:
    """Cast columns to ``schema`` and enforce maximum text lengths.

    ``sources`` maps a target column to the input column it comes from
    (default: the same name).  Casts run in ANSI mode, so a value that cannot
    be cast fails the job; a text value longer than its limit in ``lengths``
    fails it too, with an error naming the column.  Nothing is truncated.
    """
    lengths = dict(lengths or {})
    sources = dict(sources or {})
    out = []
    for field in schema.fields:
        src = sources.get(field.name, field.name)
        value = F.col(src).cast(field.dataType)
        limit = lengths.get(field.name)
        if limit is not None:
            too_long = F.char_length(value) > F.lit(limit)
            message = F.concat(F.lit(f"value too long for column {field.name} (max {limit} characters): it has "),
                               F.char_length(value).cast("string"))
            value = F.when(too_long, F.raise_error(message).cast(field.dataType)).otherwise(value)
        out.append(value.alias(field.name))
    return df.select(*out)
