"""Data-quality checks: key violations, duplicates, missing values and rule counts.

Every check is an aggregate, planned with a partial aggregate per input task
before the shuffle, so the cost of a check grows with the number of distinct
keys rather than with the size of the largest key group.  Counting checks
evaluate all their predicates in a single pass over the table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.text import NOT_AVAILABLE


def primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that break uniqueness, with how many rows hold them.

    A key containing NULL is always a violation (all such rows form one
    group); a non-NULL key is one when two or more rows hold it.  An empty
    result means ``keys`` is a valid primary key.
    """
    keys = list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
            .filter(any_null | (F.col("row_count") > 1)))


def surplus_keys(df: DataFrame, key: str) -> DataFrame:
    """One row ``n``: how many rows have no ``key`` of their own, because it is NULL or another row has it.

    For whole numbers only.  Each group stands for 64 neighbouring keys, one bit each, so a
    table stored in the order of its keys sends a 64th of its rows through the shuffle.
    """
    number = F.col(key).cast("bigint")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), number.bitwiseAND(F.lit(63)).cast("int"))
    words = df.groupBy(F.shiftright(number, 6).alias("word")).agg(F.count(F.lit(1)).alias("rows"), F.bit_or(bit).alias("taken"))
    return words.agg(F.coalesce(F.sum(F.col("rows") - F.coalesce(F.bit_count("taken"), F.lit(0))), F.lit(0)).alias("n"))


def foreign_key_violations(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str,
                           check_name: str) -> DataFrame:
    """Child key values with no parent, with how many child rows hold each.

    NULL child keys are not violations.  Comparison is exact.  The child is
    first reduced to one row per key value, so a popular key costs one row in
    the anti-join instead of all of its rows.
    """
    counts = (child.filter(F.col(child_col).isNotNull())
              .groupBy(F.col(child_col).alias("_ll_child"))
              .agg(F.count(F.lit(1)).alias("rows")))
    parents = parent.select(F.col(parent_col).alias("_ll_parent")).filter(F.col("_ll_parent").isNotNull()).distinct()
    missing = counts.join(parents, counts["_ll_child"] == parents["_ll_parent"], "left_anti")
    return missing.select(F.lit(check_name).alias("check_name"),
                          F.col("_ll_child").cast("string").alias("child_key"), F.col("rows").cast("long"))


def duplicate_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For every non-NULL key held by two or more rows: rows, distinct variants and kind.

    ``variants`` counts distinct full rows (NULLs equal); ``kind`` is
    ``'copies'`` when all rows are identical and ``'conflict'`` otherwise.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    # Identical rows collapse in a partial aggregate before the key is counted.
    per_variant = df.filter(has_key).groupBy(*keys, *rest).agg(F.count(F.lit(1)).alias("_ll_n"))
    return (per_variant.groupBy(*keys)
            .agg(F.sum("_ll_n").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("variants"))
            .filter(F.col("rows") >= 2)
            .withColumn("kind", F.when(F.col("variants") == 1, F.lit("copies")).otherwise(F.lit("conflict"))))


def missing_value_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL, blank and ``'n/a'`` counts for every column of every table.

    Blank means a non-NULL text of spaces only (or empty); ``'n/a'`` is
    compared after trimming spaces, in any case.  Non-text columns count 0
    for both.  Each table is scanned once.
    """
    parts = []
    for table, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_ll_rows")]
        for field in df.schema.fields:
            c = F.col(field.name)
            aggs.append(F.count_if(c.isNull()).alias(f"{field.name}__null_count"))
            if isinstance(field.dataType, T.StringType):
                trimmed = F.trim(c)
                aggs.append(F.count_if(trimmed == F.lit("")).alias(f"{field.name}__blank_count"))
                aggs.append(F.count_if(F.lower(trimmed) == F.lit(NOT_AVAILABLE)).alias(f"{field.name}__na_count"))
            else:
                aggs.append(F.lit(0).alias(f"{field.name}__blank_count"))
                aggs.append(F.lit(0).alias(f"{field.name}__na_count"))
        counted = df.agg(*aggs)
        per_column = [F.struct(F.lit(n).alias("column_name"),
                               F.col("_ll_rows").cast("long").alias("row_count"),
                               F.col(f"{n}__null_count").cast("long").alias("null_count"),
                               F.col(f"{n}__blank_count").cast("long").alias("blank_count"),
                               F.col(f"{n}__na_count").cast("long").alias("na_count"))
                      for n in df.columns]
        parts.append(counted.select(F.explode(F.array(*per_column)).alias("_ll_r"))
                     .select(F.lit(table).alias("table_name"), "_ll_r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def count_rule_failures(df: DataFrame, rules: Mapping[str, Column], table_name: str) -> DataFrame:
    """Rows checked and rows failing each named predicate, in one pass over ``df``.

    A predicate marks a failing row when it is true; NULL counts as passing.
    """
    aggs = [F.count(F.lit(1)).alias("_ll_checked")]
    for name, failed in rules.items():
        aggs.append(F.count_if(F.coalesce(failed, F.lit(False))).alias(f"_ll_rule_{len(aggs)}"))
    counted = df.agg(*aggs)
    structs = [F.struct(F.lit(name).alias("rule"), F.lit(table_name).alias("table_name"),
                        F.col("_ll_checked").cast("long").alias("checked"),
                        F.col(f"_ll_rule_{i + 1}").cast("long").alias("failures"))
               for i, name in enumerate(rules)]
    return counted.select(F.explode(F.array(*structs)).alias("_ll_r")).select("_ll_r.*")
