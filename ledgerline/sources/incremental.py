"""Loading newly arrived sales export files into the bronze sales table exactly once.

Each run lists the files not yet loaded and takes them in file-name order.  A
batch of files is parsed and written in one pass, good rows and rejects side by
side.  One manifest then adds the good rows to ``bronze.crm_sales_details`` (the
table that full loads use), the rejects to the quarantine table and the file
names to the list of loaded files; that publish is the commit.  A run stopped
before it leaves nothing visible and the same files are picked up again; a run
stopped after it has loaded them exactly once.  So batches of any size, stops
and restarts always end with every source line loaded once.  Only file names
(not rows) reach the driver.

A full load of the bronze sales table replaces its contents and so also forgets
the files; the next incremental run loads them again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schemas import BRONZE, SALES_CSV_ROWS
from ledgerline.sources.csv_lines import DEFAULT_MAX_ERRORS, check_reject_limit, parse_sales_lines
from ledgerline.sources.store import TableVersion, Warehouse, new_run_id

SALES = "crm_sales_details"
LOADED_FILES = "sales_export_files"
REJECTS = "sales_export_rejects"

FILES_SCHEMA = T.StructType([T.StructField("file_name", T.StringType())])
REJECTS_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def _table(store: Warehouse, table: str, schema: T.StructType) -> DataFrame:
    version = store.current("bronze").get(table)
    return store.spark.createDataFrame([], schema) if version is None else store.read_version(version)


def loaded_files(store: Warehouse) -> DataFrame:
    """Names of the files already loaded."""
    return _table(store, LOADED_FILES, FILES_SCHEMA)


def read_rejects(store: Warehouse) -> DataFrame:
    """Every rejected line quarantined so far, with its reason."""
    return _table(store, REJECTS, REJECTS_SCHEMA)


def read_loaded_rows(store: Warehouse) -> DataFrame:
    """The rows of the bronze sales table that came from export files, with file and line number."""
    tables = store.current("bronze")
    if LOADED_FILES not in tables:
        return store.spark.createDataFrame([], SALES_CSV_ROWS)
    batches = {p.run_id for p in tables[LOADED_FILES].parts}
    return store.read_version(tables[SALES], [p for p in tables[SALES].parts if p.run_id in batches], SALES_CSV_ROWS)


def pending_files(store: Warehouse, lines: DataFrame) -> list[str]:
    """Names of the files in ``lines`` that have not been loaded, in order."""
    pending = lines.select("file_name").distinct().join(loaded_files(store), "file_name", "left_anti")
    return [r["file_name"] for r in pending.orderBy("file_name").collect()]


def load_files(store: Warehouse, lines: DataFrame, names: Sequence[str],
               max_errors: int = DEFAULT_MAX_ERRORS) -> TableVersion:
    """Append the good rows of the files ``names`` (sorted) to the bronze sales table; returns it."""
    run_id = new_run_id()
    listed = store.spark.createDataFrame([(n,) for n in names], FILES_SCHEMA)
    # The range reaches the scan and skips most other files; the join takes out the rest.
    batch = lines.filter(F.col("file_name").between(names[0], names[-1])).join(listed, "file_name", "left_semi")
    parsed = parse_sales_lines(batch).withColumn("rejected", F.col("reason").isNotNull())
    seen: dict[str, int] = {}
    written = store.stage(parsed, "bronze", SALES, run_id, ["rejected"],
                          metrics={"rejects": F.count_if("rejected")}, observed=seen)
    rejects = store.written(REJECTS, f"{written.path}/rejected=true", seen["rejects"], run_id, REJECTS_SCHEMA)
    check_reject_limit(store.read_version(rejects), max_errors)
    rows = store.written(SALES, f"{written.path}/rejected=false", written.row_count - seen["rejects"], run_id,
                         BRONZE[SALES])
    files = store.stage(listed.coalesce(1), "bronze", LOADED_FILES, run_id)
    tables = [store.appended("bronze", v) for v in (rows, rejects, files)]
    store.publish("bronze", tables)
    return tables[0]


def file_batches(store: Warehouse, lines: DataFrame, batch_files: int | None = None,
                 max_batches: int | None = None) -> Iterator[list[str]]:
    """The files still to be loaded, ``batch_files`` at a time (all at once by default)."""
    names = pending_files(store, lines)
    size = batch_files or max(1, len(names))
    for i, start in enumerate(range(0, len(names), size)):
        if max_batches is not None and i >= max_batches:
            return
        yield names[start:start + size]


def incremental_sales_load(store: Warehouse, lines: DataFrame, batch_files: int | None = None,
                           max_batches: int | None = None, max_errors: int = DEFAULT_MAX_ERRORS) -> DataFrame:
    """Load the export files not loaded yet; returns every row loaded from exports so far.

    ``batch_files`` commits after that many files (default: all pending files in one job);
    ``max_batches`` stops after that many commits and leaves the rest to a later run.
    """
    for names in file_batches(store, lines, batch_files, max_batches):
        load_files(store, lines, names, max_errors)
    return read_loaded_rows(store)
