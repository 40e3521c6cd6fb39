"""Deduplication operators.

"Newest row per key" is computed as ``max(struct(order columns..., rest...))``
grouped by the key rather than with a ``row_number`` window.  The aggregate is
planned as a partial aggregate on the map side followed by a final aggregate,
so a key holding a large share of all rows is reduced inside every input task
before anything is shuffled, and no task ever holds a whole key group.
Struct ordering compares fields left to right with NULL lowest, so ``max``
ranks each field descending with NULLs last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _ranking(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
             tiebreak: Sequence[str] | None) -> list[str]:
    if tiebreak is None:
        tiebreak = [c for c in df.columns if c not in keys and c not in order_by]
    ranked = list(order_by) + [c for c in tiebreak if c not in order_by]
    # Columns outside the ranking still travel in the struct, after it.
    ranked += [c for c in df.columns if c not in keys and c not in ranked]
    return ranked


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                   tiebreak: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per non-NULL key: the greatest ``order_by`` values, NULLs ranking last.

    Ties are broken by ``tiebreak`` (default: every remaining column in table
    order), each descending with NULLs last.  Rows with a NULL in any key are
    dropped.  Output columns and their order are those of ``df``.
    """
    keys = list(keys)
    ranked = _ranking(df, keys, order_by, tiebreak)
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    picked = (df.filter(has_key)
              .groupBy(*keys)
              .agg(F.max(F.struct(*[F.col(c) for c in ranked])).alias("_newest")))
    return picked.select(*[F.col(k) if k in keys else F.col(f"_newest.{k}").alias(k) for k in df.columns])


def keyed_or_latest(df: DataFrame, key: str, order_by: Sequence[str],
                    tiebreak: Sequence[str] | None = None) -> DataFrame:
    """Every row with a non-NULL ``key``, plus the single newest row whose key is NULL.

    This is the filter ``rank = 1 OR key IS NOT NULL`` over a window partitioned
    by the key: it removes no duplicate that has a key.  Rows with a key pass
    through without a shuffle; the newest keyless row comes from a global
    partial/final aggregate.
    """
    ranked = _ranking(df, [key], order_by, tiebreak)
    keyed = df.filter(F.col(key).isNotNull())
    newest = (df.filter(F.col(key).isNull())
              .agg(F.max(F.struct(*[F.col(c) for c in ranked])).alias("_newest"))
              .filter(F.col("_newest").isNotNull())
              .select(*[F.lit(None).cast(df.schema[key].dataType).alias(c) if c == key
                        else F.col(f"_newest.{c}").alias(c) for c in df.columns]))
    return keyed.unionByName(newest)


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows of the projection on ``columns``; NULLs compare equal.

    Planned as a partial aggregate per input task and a final one after the
    shuffle, so repeated copies collapse before they are moved.
    """
    return (df.select(*columns) if columns else df).distinct()
