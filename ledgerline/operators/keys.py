"""Dense surrogate keys and key lookups.

A window without ``partitionBy`` would move every row into one task.  Instead
rows are range-partitioned on the ordering (sampled bounds, so every task gets
a similar share), sorted within each partition and materialised with a
reliable checkpoint.  Each row then gets its position inside its partition
plus the number of rows in all earlier partitions; that offset table has one
row per partition, so broadcasting it is bounded by the partition count.

Rows ordered first by a column with few values, such as a date, need neither
samples nor a checkpoint: the rows per value say where each partition starts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.broadcast import NARROW_BROADCAST_ROWS, bounded_broadcast
from ledgerline.session import checkpoint_dir

_PART = "_ll_part"
_MONO = "_ll_mono"
_TIE = "_ll_tie"
_GROUP = "_ll_group"
# Most values of a leading column whose row counts are gathered, and most rows of one value sorted in one task.
_MAX_GROUPS = 100_000
_MAX_GROUP_ROWS = 8_000_000
# Rows that a task numbers, unless a single value has more.
_TASK_ROWS = 1_000_000


def dense_index(df: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Number the rows of ``df`` ``start, start+1, ...`` in their current partition order.

    ``df`` must be deterministic, for example a checkpoint or a table read
    from storage: one job counts the rows of each partition, and the numbers
    are then a projection (position in partition plus the rows of all earlier
    partitions).  Only one count per partition reaches the driver.  The new
    column comes first.
    """
    columns = df.columns
    base = df.select("*", F.spark_partition_id().alias(_PART), F.monotonically_increasing_id().alias(_MONO))
    counts = {r[_PART]: r["n"] for r in base.groupBy(_PART).agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = [], 0
    for part in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(part, 0)
    offsets.append(running)
    position = F.col(_MONO) - F.shiftleft(F.col(_PART).cast("long"), 33)
    offset = F.element_at(F.lit(offsets).cast("array<bigint>"), F.col(_PART) + 1)
    return base.select((offset + position + F.lit(start)).cast("long").alias(name), *columns)


def surrogate_keys(df: DataFrame, name: str, order_by: Sequence[Column], start: int = 1) -> DataFrame:
    """Add ``name`` numbering rows ``start..n`` without gaps in the given order.

    Rows equal in every ``order_by`` column take consecutive numbers in an
    arbitrary order; give a complete ordering when keys must not depend on the
    input partitioning.  Exact copies are spread over range partitions by a
    per-row tie breaker, so a large group of copies does not land in one task.
    """
    checkpoint_dir(df.sparkSession)
    order_by = list(order_by)
    ordered = (df.withColumn(_TIE, F.monotonically_increasing_id())
               .repartitionByRange(*order_by, F.col(_TIE))
               .sortWithinPartitions(*order_by, F.col(_TIE))
               .drop(_TIE).checkpoint(eager=True))
    return dense_index(ordered, name, start)


def surrogate_keys_by_group(df: DataFrame, name: str, group: str, order_by: Sequence[Column], start: int = 1,
                            max_group_rows: int = _MAX_GROUP_ROWS, task_rows: int = _TASK_ROWS) -> DataFrame:
    """Add ``name`` as ``surrogate_keys`` does, for rows that ``order_by`` sorts by ``group`` first (NULL first).

    One job counts the rows of each value of the number column ``group``.  Runs of
    neighbouring values with about ``task_rows`` rows then go to a task each, which
    sorts them and numbers them from the count of all earlier rows.  Rows are
    shuffled once and never stored in between, so ``df`` must be deterministic.
    If a value has more than ``max_group_rows`` rows, or there are very many
    values, ``surrogate_keys`` does the numbering.
    """
    counts = df.groupBy(group).agg(F.count(F.lit(1)).alias("n")).limit(_MAX_GROUPS + 1).collect()
    if len(counts) > _MAX_GROUPS or any(r["n"] > max_group_rows for r in counts):
        return surrogate_keys(df, name, order_by, start)
    parts, starts, total = [], [start], start
    for value, n in sorted(counts, key=lambda r: (r[0] is not None, r[0])):
        if total > starts[-1] and total + n - starts[-1] > task_rows:
            starts.append(total)
        parts.append((value, len(starts) - 1))
        total += n
    lookup = df.sparkSession.createDataFrame(parts, f"{_GROUP} bigint, {_PART} int")
    # NULL meets no value; its rows come first.
    placed = df.join(F.broadcast(lookup), F.col(group) == F.col(_GROUP), "left").withColumn(_PART, F.coalesce(_PART, F.lit(0)))
    ordered = placed.repartitionById(len(starts), F.col(_PART)).sortWithinPartitions(*order_by)
    position = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    first = F.element_at(F.lit(starts).cast("array<bigint>"), F.col(_PART) + 1)
    return ordered.select((first + position).alias(name), *df.columns)


def canonical_id(text: Column) -> Column:
    """The BIGINT a text id spells when it is in canonical decimal form, else NULL.

    Joining on this number is the same as comparing the decimal text of a
    number with the id exactly, but hashes a long instead of a string.
    """
    number = text.try_cast("bigint")
    return F.when(number.cast("string") == text, number)


def lookup_key(facts: DataFrame, dim: DataFrame, fact_col: str, dim_col: str, key_col: str) -> DataFrame:
    """Replace ``fact_col`` by the dimension's ``key_col`` where the values match.

    ``fact_col`` holds a number and ``dim_col`` its decimal text; a fact
    matches when the text of its number equals the dimension id exactly.
    Unmatched and NULL values drop the fact; repeats stay.  ``key_col`` takes
    the place of ``fact_col`` in the column order.  Up to
    ``NARROW_BROADCAST_ROWS`` dimension rows are broadcast, so the facts are
    neither shuffled nor sorted.
    """
    ids = dim.select(canonical_id(F.col(dim_col)).alias("_ll_id"), F.col(key_col)).filter(F.col("_ll_id").isNotNull())
    ids = bounded_broadcast(ids, NARROW_BROADCAST_ROWS)
    joined = facts.join(ids, facts[fact_col] == ids["_ll_id"], "inner")
    return joined.select(*[F.col(key_col) if c == fact_col else facts[c] for c in facts.columns])
