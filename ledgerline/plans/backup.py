"""Backing up a whole warehouse, dropping it, and restoring it.

A backup folder holds a copy of every stored folder of the tables, the audit
logs, and a list of them that is written last: without it the backup does not
count.  The list gives the number of rows and a checksum of each copy, and a
backup is read and compared with them before anything is dropped or restored.
Copies are written by Spark jobs, one per stored folder and several at a time.

Restored tables go to new folders and appear by publishing them, so a restore
that stops midway leaves the warehouse as it was.  What tables record about
each other (which folders were carried on, which export files are loaded) is
restored too, so later loads go on where they stopped.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.plans.warehouse import FACT_SORT, audit_path, quality_path
from ledgerline.sources.store import LAYERS, LOOKUP_OPTIONS, Part, TableVersion, Warehouse, new_run_id

#: Folders copied or checked at the same time.
CONCURRENT = 8
LOGS: dict[str, Callable[[Warehouse], str]] = {"load_log": audit_path, "quality_log": quality_path}
PERIOD = ("order_year", "order_month")
#: Copies that are seldom read are packed more tightly than the tables themselves.
PACKED = {"compression": "zstd"}
#: Groups of rows whose digests are compared first; only rows of groups that differ are compared one by one.
DIGESTS = 4096

# ``copy`` is the place inside the backup folder, which may be moved as a whole; NULL for a folder without rows.
CONTENTS = """
    layer string, table_name string, run_id string, schema string, partitioned boolean, sources array<string>,
    parts array<struct<path: string, row_count: bigint, run_id: string, copy: string, checksum: string>>
"""


class UnusableBackup(RuntimeError):
    """Raised when a backup is missing, incomplete or damaged; nothing has been changed then."""


def tables_of_one_run(store: Warehouse) -> dict[str, dict[str, TableVersion]]:
    """The newest published tables of each layer that belong together.

    While a refresh runs, the lower layers are already new and the upper ones
    are not.  Tables record the folders they were made from, so the newest
    lower layer that still has those folders is taken.
    """
    chosen: dict[str, dict[str, TableVersion]] = {}
    made_from: dict[str, set[str]] = {}
    for layer in reversed(LAYERS):
        fits = (tables for tables in store.history(layer)
                if all(name in tables and paths <= set(tables[name].paths) for name, paths in made_from.items()))
        tables = next(fits, None)
        if tables is None and made_from:
            raise RuntimeError(f"no published {layer} tables fit the layer above; load the warehouse first")
        chosen[layer] = tables or {}
        below = {"fact_sales": "crm_sales_details"}
        made_from = {below.get(name, name): set(v.sources) for name, v in chosen[layer].items() if v.sources}
    return chosen


def _rows(spark: SparkSession, path: str, schema: str | None) -> DataFrame:
    """All columns in the files of a folder; ``schema`` is needed where some are in folder names."""
    reader = spark.read if schema is None else spark.read.schema(T.StructType.fromJson(json.loads(schema)))
    return reader.parquet(path)


def _measures(rows: DataFrame) -> list:
    return [F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*rows.columns).cast("decimal(20,0)")).alias("checksum")]


def _copy(spark: SparkSession, source: str, target: str, schema: str | None,
          options: Mapping[str, str] | None = None) -> tuple[int, str]:
    """Copy a folder; returns its number of rows and their checksum, taken while writing."""
    rows, taken = _rows(spark, source, schema), Observation()
    observed = rows.observe(taken, *_measures(rows))
    if schema is None:
        observed.write.options(**(options or {})).parquet(target)
    else:
        (observed.sortWithinPartitions(*PERIOD, *FACT_SORT)
         .write.options(**(options or LOOKUP_OPTIONS)).partitionBy(*PERIOD).parquet(target))
    return int(taken.get["rows"]), str(taken.get["checksum"])


def _at_once(work: Callable, items: Iterable) -> list:
    with ThreadPoolExecutor(max_workers=CONCURRENT, thread_name_prefix="backup") as pool:
        return list(pool.map(work, items))


def _layout(table) -> str | None:
    return table.schema if table.partitioned else None


def back_up(store: Warehouse, folder: str) -> None:
    """Copy all tables of one run, the audit logs and the record of loaded files into ``folder``.

    A backup that was stopped can be started again into the same folder; one
    that is complete is never overwritten.
    """
    spark, data = store.spark, f"data-{uuid.uuid4().hex}"
    tables = [(layer, v) for layer, found in tables_of_one_run(store).items() for v in found.values()]
    # A log is kept like a table with one folder, in a layer of its own.
    logs = [("audit", TableVersion(name, (Part(at(store), 1, ""),), "", "")) for name, at in LOGS.items()
            if store._fs(at(store))[0].exists(store._fs(at(store))[1])]
    parts = [(layer, v, i) for layer, v in [*tables, *logs] for i in range(len(v.parts))]

    def copied(item: tuple[str, TableVersion, int]) -> tuple:
        layer, version, i = item
        part = version.parts[i]
        if part.row_count == 0:
            return part.path, 0, part.run_id, None, None
        place = f"{data}/{layer}/{version.table_name}/{i}"
        count, checksum = _copy(spark, part.path, f"{folder}/{place}", _layout(version), PACKED)
        return part.path, count, part.run_id, place, checksum

    copies: dict[tuple[str, str], list[tuple]] = {}
    for (layer, version, _), copy in zip(parts, _at_once(copied, parts)):
        copies.setdefault((layer, version.table_name), []).append(copy)
    contents = [(layer, v.table_name, v.run_id, v.schema, v.partitioned, list(v.sources), copies[layer, v.table_name])
                for layer, v in [*tables, *logs]]
    spark.createDataFrame(contents, CONTENTS).coalesce(1).write.mode("errorifexists").json(f"{folder}/contents")


def check_backup(spark: SparkSession, folder: str) -> list[Row]:
    """Read a whole backup and compare it with its list; returns the list, one row per table.

    Raises ``UnusableBackup`` unless every copy is there with the rows it had.
    """
    try:
        contents = spark.read.schema(CONTENTS).json(f"{folder}/contents").collect()
    except PySparkException as exc:
        raise UnusableBackup(f"{folder} holds no complete backup") from exc
    if not contents:
        raise UnusableBackup(f"{folder} holds no complete backup")

    def problem(item: tuple[Row, Row]) -> str | None:
        table, part = item
        try:
            rows = _rows(spark, f"{folder}/{part.copy}", _layout(table))
            found = rows.agg(*_measures(rows)).first()
        except Exception as exc:  # whatever keeps a copy from being read makes the backup unusable
            return f"{table.layer}.{table.table_name} cannot be read: {str(exc).splitlines()[0]}"
        same = (found["rows"], str(found["checksum"])) == (part.row_count, part.checksum)
        return None if same else f"{table.layer}.{table.table_name} has other rows than were backed up"

    problems = [p for p in _at_once(problem, [(t, p) for t in contents for p in t.parts if p.copy is not None]) if p]
    if problems:
        raise UnusableBackup("; ".join(problems))
    return contents


def drop_backed_up(store: Warehouse, folder: str) -> None:
    """Drop the warehouse (see ``Warehouse.drop``) once the backup in ``folder`` has proved usable."""
    check_backup(store.spark, folder)
    store.drop()


def restore(store: Warehouse, folder: str) -> None:
    """Publish the tables of the backup in ``folder`` under their old names, in place of any that are there.

    Audit rows that the log still has are not added again.
    """
    contents = check_backup(store.spark, folder)
    spark, run_id = store.spark, new_run_id()
    tables = [t for t in contents if t.layer in LAYERS]
    parts = [(t, i) for t in tables for i in range(len(t.parts))]

    def restored(item: tuple[Row, int]) -> Part:
        table, i = item
        part = table.parts[i]
        # The last part of the name can carry a meaning, such as the bucket of a streamed table.
        path = f"{store.version_path(table.layer, table.table_name, run_id)}/{i}/{part.path.rpartition('/')[2]}"
        if part.copy is not None:
            _copy(spark, f"{folder}/{part.copy}", path, _layout(table))
        return store.written(table.table_name, path, part.row_count, part.run_id, T.StructType()).parts[0]

    moved = {t.parts[i].path: new for (t, i), new in zip(parts, _at_once(restored, parts))}
    store.create_databases()
    for layer in LAYERS:
        versions = [TableVersion(t.table_name, tuple(moved[p.path] for p in t.parts), t.run_id, t.schema,
                                 tuple(moved[s].path if s in moved else s for s in t.sources), t.partitioned)
                    for t in tables if t.layer == layer]
        store.publish(layer, versions, drop=tuple(store.current(layer)))
    for log in (t for t in contents if t.layer == "audit"):
        path, rows = LOGS[log.table_name](store), _rows(spark, f"{folder}/{log.parts[0].copy}", None)
        fs, place = store._fs(path)
        store.append_log(rows.exceptAll(spark.read.schema(rows.schema).parquet(path)) if fs.exists(place) else rows, path)


def keep_tables(tables: Mapping[tuple[str, str], DataFrame], folder: str) -> dict[tuple[str, str], DataFrame]:
    """Write packed copies of ``tables`` into ``folder`` and return them, to compare later contents with."""
    def kept(key: tuple[str, str]) -> DataFrame:
        rows, path = tables[key], f"{folder}/{'/'.join(key)}"
        rows.write.options(**PACKED).parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)
    return dict(zip(tables, _at_once(kept, tables)))


def compare_tables(before: Mapping[tuple[str, str], DataFrame], after: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    """Rows of each table ``after``, and how many rows (repeats included) only one of both versions has.

    Both versions are summed up first, in groups of rows by their hash.  Groups with the same
    number of rows and the same sums of two 64-bit hashes are equal; the rows of the others are
    compared whole.  Equal tables are thus read but not shuffled.
    """
    def compared(layer: str, table: str) -> DataFrame:
        old, new = before[layer, table], after[layer, table]
        columns, side = old.columns, F.col("_ll_side")
        both = old.withColumn("_ll_side", F.lit(-1)).unionByName(new.withColumn("_ll_side", F.lit(1)))
        # Hashes skip NULLs, so which columns are NULL is hashed as well.
        row = [*columns, *[F.col(c).isNull() for c in columns]]
        both = both.withColumn("_ll_group", F.pmod(F.xxhash64(*row), F.lit(DIGESTS)))
        halves = [half for h in (F.xxhash64(*row), F.xxhash64(F.lit(1), *row))
                  for half in (h.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(h, 32))]
        digests = both.groupBy("_ll_group").agg(F.count_if(side > 0).alias("rows"), F.array(
            F.sum(side), *[F.sum(side * half) for half in halves]).alias("surplus"))
        differ = digests.filter(F.exists("surplus", lambda n: n != 0)).select("_ll_group")
        surplus = both.join(F.broadcast(differ), "_ll_group", "left_semi").groupBy(*columns).agg(F.sum(side).alias("_ll_n"))
        rows = digests.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"))
        differing = surplus.agg(F.coalesce(F.sum(F.abs("_ll_n")), F.lit(0)).alias("differing_rows"))
        return rows.crossJoin(differing).select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "row_count", "differing_rows")
    return reduce(DataFrame.unionByName, [compared(*key) for key in after])
