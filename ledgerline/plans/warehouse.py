"""The bronze, silver and gold loads and the warehouse refresh that chains them.

Each load stages every table of its layer as a new version, checks it, and
publishes the layer in one step (see ``sources.store``), so a failed or
stopped load leaves the previously published tables untouched.  Every table
load appends one row to the audit table: layer, table, rows written, status,
error text and timing.  A refresh started again with the same ``run_id``
skips the layers that run already published, and produces the same tables
as one uninterrupted run, because every step is a deterministic function of
the feeds and ``as_of``.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import conform_to_schema, surplus_keys
from ledgerline.operators.keys import canonical_id
from ledgerline.plans.gold import calendar_for_years, dim_customer, dim_product, fact_lines, number_facts
from ledgerline.plans.quality import raw_rules
from ledgerline.plans.silver import build_silver
from ledgerline.schemas import BRONZE, FEED_NAMES, GOLD, GOLD_LENGTHS
from ledgerline.sources.csv_lines import DEFAULT_MAX_ERRORS, check_reject_limit, parse_feed_lines
from ledgerline.sources.incremental import LOADED_FILES, REJECTS, REJECTS_SCHEMA
from ledgerline.sources.store import (
    WAITING_SALES,
    TableVersion,
    Warehouse,
    new_run_id,
    order_period_columns,
    write_fact_layout,
)

AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()),
    T.StructField("duration_seconds", T.LongType()),
    T.StructField("error_condition", T.StringType()),
    T.StructField("error_state", T.StringType()),
])

GOLD_TABLES = ("dim_customer", "dim_product", "dim_date", "fact_sales")
FACT_SORT = ["date_key", "customer_key", "product_key"]
#: Few sales lines share an order number, so trying a dictionary of them only slows the write.
FEED_OPTIONS = {"crm_sales_details": {"parquet.enable.dictionary#sls_ord_num": "false"}}
#: Quarantine of the lines that a load from exports of all feeds rejected.
FEED_REJECTS = "feed_export_rejects"


class KeyCheckFailed(RuntimeError):
    """Raised when a gold table breaks a primary or foreign key; nothing is published."""

    condition, sql_state = "KEY_CHECK_FAILED", "23000"


def error_code(error: BaseException | None) -> tuple[str, str]:
    """The condition (Spark's name of the error) and the SQL state of a failed load.

    The first error of the chain of causes that has a condition decides; errors
    from outside Spark give their class name and the state of a general error.
    """
    cause = error
    while cause is not None:
        if hasattr(cause, "sql_state"):
            return cause.condition, cause.sql_state
        if isinstance(cause, PySparkException) and cause.getCondition():
            return cause.getCondition(), cause.getSqlState() or "HY000"
        cause = cause.__cause__
    return type(error).__name__, "HY000"


def audit_path(store: Warehouse) -> str:
    return f"{store.root}/audit/load_log"


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


class _AuditLog:
    """Audit rows of one layer load, appended to the audit table in one write."""

    def __init__(self, store: Warehouse, run_id: str, layer: str):
        self.store, self.run_id, self.layer = store, run_id, layer
        self.rows: list[tuple] = []
        self._lock = threading.Lock()

    def run_all(self, loads: dict[str, Callable[[], TableVersion]]) -> dict[str, TableVersion]:
        """Run independent table loads as concurrent Spark jobs; all are recorded.

        Small tables then share the cluster with the large one instead of
        waiting for it.  When any load fails, the others still finish and are
        recorded, and the first failure is raised.
        """
        with ThreadPoolExecutor(max_workers=max(1, len(loads)), thread_name_prefix=f"load-{self.layer}") as pool:
            futures = {name: pool.submit(self.run, name, load) for name, load in loads.items()}
        failures = [f.exception() for f in futures.values() if f.exception() is not None]
        if failures:
            raise failures[0]
        return {name: f.result() for name, f in futures.items()}

    def run(self, table: str, load: Callable[[], TableVersion]) -> TableVersion:
        """Run one table load and record it; a failure is recorded and re-raised."""
        started = _now()
        try:
            version = load()
        except Exception as exc:
            self.record(table, None, started, exc)
            raise
        self.record(table, version.row_count, started)
        return version

    def record(self, table: str, rows: int | None, started: dt.datetime, error: Exception | None = None) -> None:
        """Add the row of one table load that ends now."""
        ended = _now()
        outcome = ("success", None) if error is None else ("failed", str(error))
        code = (None, None) if error is None else error_code(error)
        with self._lock:
            self.rows.append((self.run_id, self.layer, table, rows, *outcome, started, ended,
                              max(0, int((ended - started).total_seconds())), *code))

    @contextmanager
    def until_published(self) -> Iterator[None]:
        """Write the rows at the end; if all tables loaded but a check or publishing failed, all have failed."""
        try:
            yield
        except Exception as exc:
            with self._lock:
                if all(r[4] == "success" for r in self.rows):
                    self.rows = [(*r[:3], None, "failed", str(exc), *r[6:9], *error_code(exc)) for r in self.rows]
            raise
        finally:
            self.flush()

    def flush(self) -> None:
        with self._lock:
            rows, self.rows = self.rows, []
        if rows:
            self.store.append_log(self.store.spark.createDataFrame(rows, AUDIT_SCHEMA).coalesce(1), audit_path(self.store))


def read_audit(store: Warehouse, run_id: str | None = None) -> DataFrame:
    """Audit rows of every load under ``store``, or of one run."""
    log = store.spark.read.schema(AUDIT_SCHEMA).parquet(audit_path(store))
    return log if run_id is None else log.filter(F.col("run_id") == run_id)


def load_audit(store: Warehouse, run_id: str | None = None) -> DataFrame:
    """The audit log of table loads: layer, table, rows written, status, error and timing.

    One row per table load of every run under ``store``, or of one run.
    """
    return read_audit(store, run_id)


QUALITY_SCHEMA = "run_id string, table_name string, rule string, checked bigint, failures bigint"


def quality_path(store: Warehouse) -> str:
    return f"{store.root}/audit/quality_log"


def compare_runs(store: Warehouse, before: str, after: str) -> DataFrame:
    """Rule failures of the raw feeds in two bronze loads, from the counts taken while they were written.

    Returns ``table_name, rule, checked_before, failures_before, checked_after, failures_after``; no
    table is read again.
    """
    log = store.spark.read.schema(QUALITY_SCHEMA).parquet(quality_path(store))

    def run(run_id: str, suffix: str) -> DataFrame:
        # A resumed run can have loaded a table more than once; its last rows agree with the first.
        return log.filter(F.col("run_id") == run_id).groupBy("table_name", "rule").agg(
            F.max("checked").alias(f"checked_{suffix}"), F.max("failures").alias(f"failures_{suffix}"))

    return run(before, "before").join(run(after, "after"), ["table_name", "rule"], "full")


def _counts(versions: list[TableVersion], spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(v.table_name, v.row_count) for v in versions],
                                 "table_name string, row_count bigint")


def load_bronze(store: Warehouse, feeds: dict[str, DataFrame], run_id: str | None = None) -> DataFrame:
    """Load the six raw feeds into typed bronze tables and publish them together.

    Values are stored unchanged under the declared bronze schema.  Failures of
    the quality rules are counted while the tables are written and kept per run
    (see ``compare_runs``).  Returns ``table_name, row_count`` per table.
    """
    run_id = run_id or new_run_id()
    store.create_databases()
    audit = _AuditLog(store, run_id, "bronze")
    loads, failures = {}, {name: {} for name in FEED_NAMES}
    rules = raw_rules(dt.date.today())
    for name in FEED_NAMES:
        checks = {rule: F.count_if(failed) for rule, failed in rules.get(name, {}).items()}
        typed = feeds[name].select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in BRONZE[name].fields])
        loads[name] = lambda df=typed, n=name, c=checks: store.stage(
            df, "bronze", n, run_id, options=FEED_OPTIONS.get(n), metrics=c, observed=failures[n])
    with audit.until_published():
        staged = audit.run_all(loads)
        versions = [staged[name] for name in FEED_NAMES]
        # The sales table starts anew, so exports appended to it before are to be loaded again.
        store.publish("bronze", versions, drop=(LOADED_FILES, REJECTS))
    quality = [(run_id, name, rule, staged[name].row_count, n) for name in FEED_NAMES for rule, n in failures[name].items()]
    store.append_log(store.spark.createDataFrame(quality, QUALITY_SCHEMA).coalesce(1), quality_path(store))
    return _counts(versions, store.spark)


def load_bronze_from_exports(store: Warehouse, lines: DataFrame, run_id: str | None = None,
                             max_errors: int = DEFAULT_MAX_ERRORS) -> DataFrame:
    """Load the six bronze tables from the lines of CSV exports and publish them together.

    ``lines`` has ``file_name, line_no, feed, line``.  All lines are parsed and
    written in one pass, a folder per feed, and those folders are the tables.
    Rejected lines go to the quarantine table ``bronze.feed_export_rejects``; a
    file with more than ``max_errors`` of them fails the load.  Returns
    ``table_name, row_count`` per table.
    """
    run_id = run_id or new_run_id()
    store.create_databases()
    audit, started = _AuditLog(store, run_id, "bronze"), _now()
    parsed = parse_feed_lines(lines).withColumn("rejected", F.col("reason").isNotNull())
    counts = {name: F.count_if((F.col("feed") == name) & ~F.col("rejected")) for name in FEED_NAMES}
    seen: dict[str, int] = {}
    with audit.until_published():
        try:
            written = store.stage(parsed, "bronze", FEED_REJECTS, run_id, ["rejected", "feed"], metrics=counts, observed=seen)
            rejects = store.written(FEED_REJECTS, f"{written.path}/rejected=true", written.row_count - sum(seen.values()),
                                    run_id, T.StructType([*REJECTS_SCHEMA.fields, T.StructField("feed", T.StringType())]))
            check_reject_limit(store.read_version(rejects), max_errors)
        except Exception as exc:
            for name in FEED_NAMES:
                audit.record(name, None, started, exc)
            raise
        versions = [store.written(name, f"{written.path}/rejected=false/feed={name}", seen[name], run_id, BRONZE[name])
                    for name in FEED_NAMES]
        for v in versions:
            audit.record(v.table_name, v.row_count, started)
        store.publish("bronze", [*versions, rejects], drop=(LOADED_FILES, REJECTS))
    return _counts(versions, store.spark)


def load_silver(store: Warehouse, as_of: dt.datetime, run_id: str | None = None) -> DataFrame:
    """Cleanse the published bronze tables into six silver tables and publish them together."""
    run_id = run_id or new_run_id()
    store.create_databases()
    bronze = {name: store.read("bronze", name) for name in FEED_NAMES}
    silver = build_silver(bronze, as_of)
    audit = _AuditLog(store, run_id, "silver")
    with audit.until_published():
        read = store.current("bronze")
        staged = audit.run_all({
            name: (lambda df=silver[name], n=name: store.stage(df, "silver", n, run_id, options=FEED_OPTIONS.get(n), sources=read[n].paths))
            for name in FEED_NAMES})
        versions = [staged[name] for name in FEED_NAMES]
        store.publish("silver", versions)
    return _counts(versions, store.spark)


def _calendar_years(sales: DataFrame) -> tuple[int, int] | None:
    row = sales.agg(F.min(F.year("sls_order_dt")).alias("lo"), F.max(F.year("sls_order_dt")).alias("hi")).first()
    return None if row["lo"] is None else (int(row["lo"]), int(row["hi"]))


PRIMARY_KEYS = {"dim_customer": "customer_key", "dim_product": "product_key", "dim_date": "date_key",
                "fact_sales": "sale_key"}


def _check_keys(staged: dict[str, DataFrame], changed: tuple[str, ...] = GOLD_TABLES) -> None:
    """Fail unless every primary key is non-NULL and unique and every fact key has its dimension row.

    All checks run in one job: each contributes one small count row.  Tables
    not in ``changed`` were checked when they were published.
    """
    checks = []
    for table in changed:
        key = PRIMARY_KEYS[table]
        checks.append(surplus_keys(staged[table], key).select(
            F.lit(f"{table}.{key} is NULL or repeated").alias("problem"), "n"))
    facts = staged["fact_sales"]
    for key, dim in (("customer_key", "dim_customer"), ("product_key", "dim_product"), ("date_key", "dim_date")):
        orphans = (facts.select(key).filter(F.col(key).isNotNull()).distinct()
                   .join(staged[dim].select(key), key, "left_anti"))
        checks.append(orphans.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(f"fact_sales.{key} has values missing from {dim}").alias("problem"), "n"))
    union = checks[0]
    for c in checks[1:]:
        union = union.unionByName(c)
    problems = [r["problem"] for r in union.filter(F.col("n") > 0).collect()]
    if problems:
        raise KeyCheckFailed("; ".join(problems))


def load_gold(store: Warehouse, as_of: dt.datetime, run_id: str | None = None) -> DataFrame:
    """Build the star schema from published silver tables, check keys, publish all four together.

    Dimensions are staged first and read back, so the facts resolve against
    exactly the keys that get published.  The calendar is rebuilt only when
    absent or when it does not cover every order year.  Facts are laid out
    by order year and month.  Lines of unknown customers are kept beside them
    for later deliveries (see ``plans.deliveries``).
    """
    run_id = run_id or new_run_id()
    spark = store.spark
    store.create_databases()
    silver = {name: store.read("silver", name) for name in FEED_NAMES}
    sales = silver["crm_sales_details"]
    audit = _AuditLog(store, run_id, "gold")

    def calendar_version() -> TableVersion:
        years = _calendar_years(sales)
        existing = store.current("gold").get("dim_date")
        if existing is not None:
            have = store.read_version(existing).agg(F.min("year").alias("lo"), F.max("year").alias("hi")).first()
            if years is None or (have["lo"] is not None and have["lo"] <= years[0] and have["hi"] >= years[1]):
                return store.adopt(existing, run_id)
        # Without a dated line there is no year to cover, and the calendar is empty.
        calendar = calendar_for_years(spark, *years) if years else calendar_for_years(spark, 2000, 2000).limit(0)
        return store.stage(calendar, "gold", "dim_date", run_id)

    with audit.until_published():
        staged = _stage_gold(store, audit, silver, as_of, run_id, calendar_version)
        _check_keys({name: store.read_version(v) for name, v in staged.items()})
        waiting = stage_waiting_sales(store, sales, store.read_version(staged["dim_customer"]), run_id)
        store.publish("gold", [*[staged[t] for t in GOLD_TABLES], waiting])
    return _counts([staged[t] for t in GOLD_TABLES], spark)


def _stage_gold(store: Warehouse, audit: _AuditLog, silver: dict[str, DataFrame], as_of: dt.datetime, run_id: str,
                calendar_version: Callable[[], TableVersion]) -> dict[str, TableVersion]:
    sales = silver["crm_sales_details"]
    dimensions = {
        "dim_customer": lambda: dim_customer(silver["crm_cust_info"], as_of),
        "dim_product": lambda: dim_product(silver["crm_prd_info"], silver["erp_px_cat_g1v2"], as_of),
    }

    def dimension(name: str) -> Callable[[], TableVersion]:
        # A text longer than its column allows fails the load.
        return lambda: store.stage(conform_to_schema(dimensions[name](), GOLD[name], GOLD_LENGTHS[name]), "gold", name, run_id)

    # The three dimensions are independent; the facts need the first two.
    staged: dict[str, TableVersion] = audit.run_all({
        **{name: dimension(name) for name in dimensions}, "dim_date": calendar_version})
    customers, products = (store.read_version(staged[name]) for name in dimensions)
    read = store.current("silver")["crm_sales_details"].paths
    staged["fact_sales"] = audit.run("fact_sales", lambda: write_facts(
        store, fact_lines(sales, customers, products, as_of), run_id, sources=read))
    return staged


def stage_waiting_sales(store: Warehouse, sales: DataFrame, customers: DataFrame, run_id: str) -> TableVersion:
    """Write the cleansed sales lines whose customer id the dimension lacks, unpublished.

    Lines without a customer id can never find one and are left out.
    """
    known = customers.select(canonical_id(F.col("customer_id")).alias("sls_cust_id"))
    waiting = sales.filter(F.col("sls_cust_id").isNotNull()).join(known, "sls_cust_id", "left_anti")
    return store.stage(waiting.select(*sales.columns), "gold", WAITING_SALES, run_id)


def write_facts(store: Warehouse, lines: DataFrame, run_id: str, first_key: int = 1,
                sources: tuple[str, ...] = ()) -> TableVersion:
    """Number fact lines from ``first_key`` on and write them by order month, unpublished."""
    numbered, written = number_facts(lines, first_key), Observation()
    path = store.version_path("gold", "fact_sales", run_id)
    write_fact_layout(numbered.observe(written, F.count(F.lit(1)).alias("rows")), path, FACT_SORT, presorted=True)
    return store.written("fact_sales", path, int(written.get["rows"]), run_id, order_period_columns(numbered).schema, sources,
                         partitioned=True)


def read_gold_table(store: Warehouse, table: str) -> DataFrame:
    """A published gold table (facts without their partition columns)."""
    return store.read("gold", table).drop("order_year", "order_month")


def _published_by(store: Warehouse, layer: str, run_id: str, tables) -> bool:
    current = store.current(layer)
    return all(t in current and current[t].run_id == run_id for t in tables)


def _finish_layer(store: Warehouse, layer: str, run_id: str, tables) -> None:
    """Register and audit a layer that a stopped run had published before it got to do so."""
    store.register(layer)
    fs, path = store._fs(audit_path(store))
    seen = set()
    if fs.exists(path):
        done = read_audit(store, run_id).filter((F.col("layer") == layer) & (F.col("status") == "success"))
        seen = {r[0] for r in done.select("table_name").collect()}
    audit = _AuditLog(store, run_id, layer)
    for table in tables:
        if table not in seen:
            audit.run(table, lambda t=table: store.current(layer)[t])
    audit.flush()


def _refresh(store: Warehouse, load_bronze_layer: Callable[[str], DataFrame], as_of: dt.datetime,
             run_id: str | None) -> DataFrame:
    run_id = run_id or new_run_id()
    store.create_databases()
    loads = (("bronze", FEED_NAMES, lambda: load_bronze_layer(run_id)),
             ("silver", FEED_NAMES, lambda: load_silver(store, as_of, run_id)),
             ("gold", GOLD_TABLES, lambda: load_gold(store, as_of, run_id)))
    for layer, tables, load in loads:
        if _published_by(store, layer, run_id, tables):
            _finish_layer(store, layer, run_id, tables)
        else:
            load()
    return store.spark.createDataFrame(
        [(layer, t, store.current(layer)[t].row_count) for layer, tables, _ in loads for t in tables],
        "layer string, table_name string, row_count bigint")


def warehouse_refresh(store: Warehouse, feeds: dict[str, DataFrame], as_of: dt.datetime,
                      run_id: str | None = None) -> DataFrame:
    """Create the databases and run the bronze, silver and gold loads in order.

    A layer starts only after the previous one published.  Pass the
    ``run_id`` of a stopped run to resume it: layers that run already
    published are completed in catalog and audit log, the rest are rebuilt.  Returns ``layer,
    table_name, row_count`` for the 16 published tables.
    """
    return _refresh(store, lambda run: load_bronze(store, feeds, run), as_of, run_id)


def csv_warehouse_load(store: Warehouse, lines: DataFrame, as_of: dt.datetime, run_id: str | None = None,
                       max_errors: int = DEFAULT_MAX_ERRORS) -> DataFrame:
    """Load bronze, silver and gold from CSV exports of all six feeds.

    Like ``warehouse_refresh``, but bronze comes from export lines (see
    ``load_bronze_from_exports``).  The result has the column
    ``rejected_lines`` besides: lines left out of a bronze table, 0 elsewhere.
    """
    counts = _refresh(store, lambda run: load_bronze_from_exports(store, lines, run, max_errors), as_of, run_id)
    rejected = (store.read("bronze", FEED_REJECTS).groupBy(F.lit("bronze").alias("layer"), F.col("feed").alias("table_name"))
                .agg(F.count(F.lit(1)).alias("rejected_lines")))
    return (counts.join(rejected, ["layer", "table_name"], "left")
            .select("layer", "table_name", "row_count", F.coalesce("rejected_lines", F.lit(0).cast("bigint")).alias("rejected_lines")))


def remove_old_versions(store: Warehouse, keep: int = 1) -> DataFrame:
    """Free the storage of superseded table versions; returns one row per warehouse table.

    Run it with the ``Warehouse`` object that did the loads: only versions this
    object wrote are deleted (see ``Warehouse.remove_old_versions``), whichever
    load, export or stream wrote them.  ``row_count`` is counted by reading the
    table afterwards.  The audit table is never touched.
    """
    removed = {(r.layer, r.table_name): r for r in store.remove_old_versions(keep)}
    rows = None
    for layer, tables in (("bronze", FEED_NAMES), ("silver", FEED_NAMES), ("gold", GOLD_TABLES)):
        for table in tables:
            r = removed[layer, table]
            counted = store.read(layer, table).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "row_count",
                F.lit(r.versions_removed).cast("bigint").alias("versions_removed"),
                F.lit(r.bytes_freed).cast("bigint").alias("bytes_freed"))
            rows = counted if rows is None else rows.unionByName(counted)
    return rows
