"""Warehouse storage with atomic, versioned publishing.

Overwriting a Parquet folder in place deletes the old files before the new
ones exist, so a failed overwrite loses the table.  Instead every load writes
a new folder ``<root>/<layer>/<table>/v_<run>`` and then *publishes* it by
writing a manifest: a one-file JSON dataset under
``<root>/<layer>/manifests/seq=<n>`` listing the folders of every table of the
layer.  A full load replaces a table's folders by one new folder; an
incremental load adds a folder and leaves the others alone.  Readers use the
newest committed manifest.  Spark's job commit makes a manifest visible all at
once, so readers see the previous tables or the new ones, never a mix, and
several tables (the gold star schema, or rows with the list of files they came
from) are published together.

The catalog (``bronze``, ``silver``, ``gold`` databases) holds one view per table.
Publishing points each view at the new folders in one metastore update, so a
view is never missing.  Views change one after another; readers that join
tables and must not meet two runs take ``Warehouse.session_views``, which come
from one manifest per layer.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import time
import uuid
import warnings
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LAYERS = ("bronze", "silver", "gold")
#: Sales lines whose customer is unknown, kept until a later delivery brings the customer.
WAITING_SALES = "sales_without_customer"
#: Tables that are published with their layer but serve later loads only, so the catalog does not offer them.
WORKING_TABLES = frozenset({WAITING_SALES})
#: View property that marks the catalog entries a warehouse has registered, with its root folder.
OWNED = "ledgerline.warehouse"

MANIFEST_SCHEMA = """
    table_name string, run_id string, published_at string, schema string, partitioned boolean,
    sources array<string>, parts array<struct<path: string, row_count: bigint, run_id: string>>
"""


@dataclass(frozen=True)
class Part:
    """One folder of a table's rows and the run that wrote it."""

    path: str
    row_count: int
    run_id: str


@dataclass(frozen=True)
class TableVersion:
    """The contents of a table at one moment: the folders that hold its rows.

    ``schema`` (JSON) names the columns readers get; the files may hold more.
    ``partitioned`` says that some of them are in the names of subfolders.
    ``sources`` are the folders of another table whose rows have been carried
    into this one, which tells an incremental load what is still to be done.
    """

    table_name: str
    parts: tuple[Part, ...]
    run_id: str
    schema: str
    sources: tuple[str, ...] = ()
    partitioned: bool = False

    @property
    def path(self) -> str:
        """The first folder; the only one unless rows were appended."""
        return self.parts[0].path

    @property
    def paths(self) -> tuple[str, ...]:
        return tuple(p.path for p in self.parts)

    @property
    def row_count(self) -> int:
        return sum(p.row_count for p in self.parts)

    @property
    def struct(self) -> T.StructType:
        return T.StructType.fromJson(json.loads(self.schema))

    def plus(self, added: TableVersion) -> TableVersion:
        """This table with the rows of ``added`` appended."""
        return replace(self, parts=self.parts + added.parts, run_id=added.run_id, sources=self.sources + added.sources)


@dataclass(frozen=True)
class RemovedVersions:
    """What ``remove_old_versions`` gave back for one table."""

    layer: str
    table_name: str
    versions_removed: int
    bytes_freed: int


def new_run_id() -> str:
    """A sortable, unique run identifier."""
    return f"{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"


class Warehouse:
    """Versioned tables of the bronze, silver and gold layers under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Published manifests seen or written by this object, per layer.  A
        # warehouse root has a single writer; other readers see new manifests
        # through a fresh ``Warehouse``.
        self._published: dict[str, tuple[int, dict[str, TableVersion]]] = {}
        # Folders this object wrote, and the versions it saw of each table, oldest
        # first: only these are ever removed.
        self._written: set[str] = set()
        self._seen: dict[tuple[str, str], list[TableVersion]] = {}
        self._lock = threading.Lock()

    # -- paths ---------------------------------------------------------------
    def version_path(self, layer: str, table: str, run_id: str) -> str:
        return f"{self.root}/{layer}/{table}/v_{run_id}"

    def manifest_root(self, layer: str) -> str:
        return f"{self.root}/{layer}/manifests"

    # -- writing -------------------------------------------------------------
    def stage(self, df: DataFrame, layer: str, table: str, run_id: str, partition_by: Sequence[str] = (),
              schema: T.StructType | None = None, options: Mapping[str, str] | None = None,
              sources: Sequence[str] = (), metrics: Mapping[str, F.Column] | None = None,
              observed: dict | None = None) -> TableVersion:
        """Write ``df`` as a new, unpublished version and count its rows while writing.

        ``schema`` limits the columns that readers get.  ``metrics`` are further
        aggregates taken during the write; their values are put into ``observed``.
        A folder that is currently published is never overwritten; a rerun
        needs a new ``run_id``.
        """
        path = self.version_path(layer, table, run_id)
        published = self.current(layer).get(table)
        if published is not None and path in published.paths:
            raise ValueError(f"{layer}.{table} version {run_id} is published; stage with a new run id")
        obs = Observation(f"rows_{layer}_{table}_{uuid.uuid4().hex[:8]}")
        taken = [c.alias(name) for name, c in (metrics or {}).items()]
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows"), *taken).write.mode("overwrite").options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        counts = dict(obs.get)
        rows = int(counts.pop("rows"))
        if observed is not None:
            observed.update(counts)
        return self.written(table, path, rows, run_id, schema or df.schema, sources, bool(partition_by))

    def written(self, table: str, path: str, rows: int, run_id: str, schema: T.StructType,
                sources: Sequence[str] = (), partitioned: bool = False) -> TableVersion:
        """Describe a folder that the caller has just written for this warehouse."""
        with self._lock:
            self._written.add(path)
        return TableVersion(table, (Part(path, rows, run_id),), run_id, schema.json(), tuple(sources), partitioned)

    def append_log(self, rows: DataFrame, path: str) -> None:
        """Append ``rows`` to a log kept beside the layers."""
        fs, folder = self._fs(path)
        made = not fs.exists(folder)
        rows.write.mode("append").parquet(path)
        if made:
            with self._lock:
                self._written.add(path)

    def appended(self, layer: str, staged: TableVersion) -> TableVersion:
        """The published rows of the table with the staged ones after them (only those, if it has none yet)."""
        existing = self.current(layer).get(staged.table_name)
        return staged if existing is None else existing.plus(staged)

    def adopt(self, version: TableVersion, run_id: str) -> TableVersion:
        """Reuse an already published version unchanged in a new publish."""
        return replace(version, run_id=run_id)

    def publish(self, layer: str, versions: Sequence[TableVersion], drop: Sequence[str] = ()) -> None:
        """Make ``versions`` the current tables of ``layer`` in one step.

        Tables of the layer neither listed nor named in ``drop`` keep their
        current version.  Dropped tables lose their entry, not their files.
        """
        latest, current = self._load(layer)
        current = {name: v for name, v in current.items() if name not in drop} | {v.table_name: v for v in versions}
        stamp = dt.datetime.now(dt.timezone.utc).isoformat()
        rows = [(v.table_name, v.run_id, stamp, v.schema, v.partitioned, list(v.sources),
                 [(p.path, p.row_count, p.run_id) for p in v.parts]) for v in current.values()]
        seq = max(latest + 1, time.time_ns())
        (self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1)
         .write.mode("errorifexists").json(f"{self.manifest_root(layer)}/seq={seq:020d}"))
        self._remember(layer, seq, current)
        if layer in LAYERS:
            self.register(layer)

    def _remember(self, layer: str, seq: int, tables: dict[str, TableVersion]) -> None:
        self._published[layer] = (seq, tables)
        for name, version in tables.items():
            seen = self._seen.setdefault((layer, name), [])
            if not seen or seen[-1].paths != version.paths:
                seen.append(version)

    # -- reading -------------------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path

    def _committed(self, layer: str) -> Iterator[int]:
        """Manifests whose write committed (they have a ``_SUCCESS`` marker), newest first."""
        fs, root = self._fs(self.manifest_root(layer))
        if not fs.exists(root):
            return
        seqs = sorted((int(st.getPath().getName()[len("seq="):]) for st in fs.listStatus(root)
                       if st.isDirectory() and st.getPath().getName().startswith("seq=")), reverse=True)
        jvm = self.spark.sparkContext._jvm
        for seq in seqs:
            if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.manifest_root(layer)}/seq={seq:020d}/_SUCCESS")):
                yield seq

    def _latest_committed(self, layer: str) -> int | None:
        return next(self._committed(layer), None)

    def history(self, layer: str) -> Iterator[dict[str, TableVersion]]:
        """The published tables of ``layer`` after each publish, newest first."""
        return (self._read_manifest(layer, seq) for seq in self._committed(layer))

    def _read_manifest(self, layer: str, seq: int) -> dict[str, TableVersion]:
        rows = self.spark.read.schema(MANIFEST_SCHEMA).json(f"{self.manifest_root(layer)}/seq={seq:020d}").collect()
        return {r["table_name"]: TableVersion(r["table_name"],
                                              tuple(Part(p["path"], int(p["row_count"]), p["run_id"]) for p in r["parts"]),
                                              r["run_id"], r["schema"], tuple(r["sources"] or ()), bool(r["partitioned"]))
                for r in rows}

    def _load(self, layer: str) -> tuple[int, dict[str, TableVersion]]:
        if layer not in self._published:
            seq = self._latest_committed(layer)
            self._remember(layer, seq or 0, {} if seq is None else self._read_manifest(layer, seq))
        return self._published[layer]

    def current(self, layer: str) -> dict[str, TableVersion]:
        """The published version of every table of ``layer`` (empty before the first publish)."""
        return dict(self._load(layer)[1])

    def read_version(self, version: TableVersion, parts: Sequence[Part] | None = None,
                     schema: T.StructType | None = None) -> DataFrame:
        """The rows of a version, or of some of its parts, in its declared columns or in those of ``schema``."""
        # A folder without rows may hold no file at all.
        chosen = [p for p in (version.parts if parts is None else parts) if p.row_count > 0]
        schema = schema or version.struct
        if not chosen:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema)
        if not version.partitioned:
            return reader.parquet(*[p.path for p in chosen])
        # Folders that are partitioned each on their own cannot be read as one.
        return reduce(DataFrame.unionByName, [reader.parquet(p.path) for p in chosen])

    def read(self, layer: str, table: str) -> DataFrame:
        """The published contents of ``layer.table``."""
        versions = self.current(layer)
        if table not in versions:
            raise KeyError(f"{layer}.{table} has not been published under {self.root}")
        return self.read_version(versions[table])

    # -- catalog -------------------------------------------------------------
    def create_databases(self) -> None:
        """Create the ``bronze``, ``silver`` and ``gold`` databases if absent."""
        for layer in LAYERS:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")

    def _view_body(self, version: TableVersion) -> str:
        if version.row_count == 0:
            nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in version.struct.fields)
            return f"SELECT {nulls} WHERE false"
        columns = ", ".join(f"`{f.name}`" for f in version.struct.fields)
        filled = [p.path for p in version.parts if p.row_count > 0]
        if len(filled) > 1 and not version.partitioned:
            filled = [f"{self.root}/{{{','.join(p.removeprefix(f'{self.root}/') for p in filled)}}}"]
        return " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{path}`" for path in filled)

    def _owner(self, view: str) -> str | None:
        """Root folder of the warehouse that a catalog entry was last registered for, if any."""
        return {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {view}").collect()}.get(OWNED)

    def register(self, layer: str) -> None:
        """Point the catalog views of ``layer`` at their published versions.

        An existing view is altered, never dropped, so readers always find it.
        Only views that a warehouse of this library registered are changed; an
        entry of the same name from elsewhere stays as it is, with a warning.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
        for name, version in self.current(layer).items():
            if name in WORKING_TABLES:
                continue
            view, body = f"`{layer}`.`{name}`", self._view_body(version)
            if not self.spark.catalog.tableExists(f"{layer}.{name}"):
                self.spark.sql(f"CREATE VIEW {view} TBLPROPERTIES ('{OWNED}' = '{self.root}') AS {body}")
            elif owner := self._owner(view):
                self.spark.sql(f"ALTER VIEW {view} AS {body}")
                if owner != self.root:
                    self.spark.sql(f"ALTER VIEW {view} SET TBLPROPERTIES ('{OWNED}' = '{self.root}')")
            else:
                warnings.warn(f"{layer}.{name} exists and is not part of a warehouse; it is left as it is", stacklevel=2)

    def session_views(self, layer: str) -> list[str]:
        """Create temporary views ``<layer>_<table>`` of one published run in the session; returns their names.

        All come from one manifest, so queries that join them never meet two
        runs, whatever is published meanwhile.
        """
        names = []
        for name, version in Warehouse(self.spark, self.root).current(layer).items():
            names.append(f"{layer}_{name}")
            self.read_version(version).createOrReplaceTempView(names[-1])
        return names

    # -- storage -------------------------------------------------------------
    def remove_old_versions(self, keep: int = 1) -> list[RemovedVersions]:
        """Delete superseded versions that this object wrote; returns what was freed per table.

        The newest ``keep`` versions of each table stay, and so does every
        folder that the newest manifest in storage names.  Only folders that
        this ``Warehouse`` object has written itself are deleted: files of
        others and versions of earlier processes stay (``superseded_folders``
        lists the latter).  A version counts as removed when it lost rows.
        """
        if keep < 1:
            raise ValueError("at least the current version must be kept")
        for layer in {layer for layer, _ in self._seen}:
            seq = self._latest_committed(layer)
            if seq is not None and seq != self._published[layer][0]:
                self._remember(layer, seq, self._read_manifest(layer, seq))
        # A folder can serve several tables' versions, so all kept ones are gathered first.
        kept = {path for seen in self._seen.values() for v in seen[-keep:] for path in v.paths}
        removed = []
        for (layer, table), seen in self._seen.items():
            versions, freed = 0, 0
            for version in seen[:-keep]:
                mine = [p for p in version.paths if p in self._written and p not in kept]
                for path in mine:
                    fs, folder = self._fs(path)
                    freed += fs.getContentSummary(folder).getLength()
                    fs.delete(folder, True)
                    self._written.discard(path)
                versions += bool(mine)
            removed.append(RemovedVersions(layer, table, versions, freed))
        return removed

    def drop(self) -> None:
        """Drop the databases with all tables, and delete the files that this object wrote.

        Every layer is published without tables first, so readers find no table
        rather than one without files.  Files of earlier processes stay in
        storage (see ``superseded_folders``).  A database that holds anything
        else than this warehouse's views stays, with those entries.
        """
        for layer in reversed(LAYERS):
            self.publish(layer, [], drop=tuple(self.current(layer)))
            entries = [f"`{layer}`.`{r['tableName']}`" for r in self.spark.sql(f"SHOW TABLES IN `{layer}`").collect()
                       if r["namespace"] == layer]
            mine = [view for view in entries if self._owner(view) == self.root]
            for view in mine:
                self.spark.sql(f"DROP VIEW {view}")
            if len(mine) == len(entries):
                self.spark.sql(f"DROP DATABASE `{layer}`")
        for path in sorted(self._written):
            fs, folder = self._fs(path)
            fs.delete(folder, True)
        self._written.clear()
        self._seen.clear()

    def superseded_folders(self, layer: str) -> list[str]:
        """Folders that earlier manifests of ``layer`` name, the newest does not, and that still exist."""
        fs, root = self._fs(self.manifest_root(layer))
        if not fs.exists(root):
            return []
        manifests = self.spark.read.schema(MANIFEST_SCHEMA).json(self.manifest_root(layer))
        named = {r["path"] for r in manifests.select(F.explode("parts.path").alias("path")).distinct().collect()}
        current = {p for v in Warehouse(self.spark, self.root).current(layer).values() for p in v.paths}
        return sorted(p for p in named - current if self._fs(p)[0].exists(self._fs(p)[1]))


def full_refresh(store: Warehouse, df: DataFrame, layer: str, table: str, run_id: str | None = None) -> TableVersion:
    """Replace ``layer.table`` with ``df``: stage a new version, then publish it.

    Reruns never add rows, and a write that fails leaves the published
    version as it was.
    """
    version = store.stage(df, layer, table, run_id or new_run_id())
    store.publish(layer, [version])
    return version


def load_if_empty(store: Warehouse, df: DataFrame, layer: str, table: str,
                  run_id: str | None = None) -> TableVersion:
    """Publish ``df`` as ``layer.table`` only when that table is absent or has no rows.

    Returns the version that is current afterwards (the existing one when it
    already had rows).  A load that fails midway leaves the table empty.
    """
    existing = store.current(layer).get(table)
    if existing is not None and existing.row_count > 0:
        return existing
    return full_refresh(store, df, layer, table, run_id)


# Bloom filters on the keys that facts are looked up by, sized by the values each file holds; no dictionary of unique keys.
LOOKUP_OPTIONS = {
    "parquet.enable.dictionary#sale_key": "false",
    "parquet.bloom.filter.enabled#customer_key": "true",
    "parquet.bloom.filter.enabled#product_key": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


def order_period_columns(df: DataFrame, date_key: str = "date_key") -> DataFrame:
    """Add ``order_year`` and ``order_month`` derived from a ``yyyyMMdd`` key (NULL stays NULL)."""
    return df.withColumn("order_year", (F.col(date_key) / 10000).cast("int")) \
             .withColumn("order_month", ((F.col(date_key) / 100).cast("int") % 100).cast("int"))


def write_fact_layout(df: DataFrame, path: str, sort_by: list[str], date_key: str = "date_key",
                      max_records_per_file: int = 5_000_000, presorted: bool = False) -> None:
    """Write facts partitioned by order year and month, sorted within files by ``sort_by``.

    The options of ``LOOKUP_OPTIONS`` let lookups by customer or product skip files.

    Rows are range-partitioned on the sort columns first (skipped when
    ``presorted`` says ``df`` already is), so each task writes a contiguous
    slice of one or two months and a very busy month is spread over many
    tasks instead of one.  Facts without a date land in the
    ``order_year=__HIVE_DEFAULT_PARTITION__`` folder.
    """
    laid = order_period_columns(df, date_key)
    if not presorted:
        laid = laid.repartitionByRange(*[F.col(c) for c in sort_by])
    (laid.sortWithinPartitions("order_year", "order_month", *sort_by)
     .write.mode("overwrite")
     .option("maxRecordsPerFile", max_records_per_file).options(**LOOKUP_OPTIONS)
     .partitionBy("order_year", "order_month")
     .parquet(path))


def read_fact_layout(spark: SparkSession, path: str) -> DataFrame:
    """Facts written by ``write_fact_layout``, without the partition columns."""
    return spark.read.parquet(path).drop("order_year", "order_month")


def read_fact_month(spark: SparkSession, path: str, year: int, month: int) -> DataFrame:
    """Facts of one order month; only that month's folder is read."""
    df = spark.read.parquet(path)
    return (df.filter((F.col("order_year") == year) & (F.col("order_month") == month))
            .drop("order_year", "order_month"))


def fact_layout(df: DataFrame, path: str, sort_by: list[str], date_key: str = "date_key") -> DataFrame:
    """Write facts in the order-period layout (see ``write_fact_layout``) and return them read back."""
    write_fact_layout(df, path, sort_by, date_key)
    return read_fact_layout(df.sparkSession, path)
