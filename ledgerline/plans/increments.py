"""Carrying new sales lines through the warehouse without reloading it.

Every table records which folders of the table below it holds (see
``sources.store``), so what is still to be carried on is the difference of two
lists, not a comparison of rows.  Each layer commits its new folder and that
record in one manifest.  A run stopped between any two steps is completed by
the next one, and no line is carried twice.

When the table below was replaced as a whole since (a full load), its rows
cannot be told apart from those already carried; the layer is then loaded in
full.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.plans.gold import calendar_for_years, fact_lines
from ledgerline.plans.silver import silver_sales
from ledgerline.plans.warehouse import (
    _AuditLog,
    _calendar_years,
    _check_keys,
    load_gold,
    load_silver,
    read_gold_table,
    stage_waiting_sales,
    write_facts,
)
from ledgerline.sources.csv_lines import DEFAULT_MAX_ERRORS
from ledgerline.sources.incremental import file_batches, load_files
from ledgerline.sources.store import Part, TableVersion, Warehouse, new_run_id

SALES = "crm_sales_details"


def _pending(below: TableVersion, above: TableVersion | None) -> list[Part] | None:
    """The folders of ``below`` that ``above`` does not hold yet; None if it must be loaded in full."""
    if above is None or not set(above.sources) <= set(below.paths):
        return None
    return [p for p in below.parts if p.path not in above.sources]


def append_silver_sales(store: Warehouse, as_of: dt.datetime, run_id: str | None = None) -> None:
    """Cleanse the bronze sales lines that silver does not hold yet and append them."""
    run_id = run_id or new_run_id()
    bronze = store.current("bronze")[SALES]
    pending = _pending(bronze, store.current("silver").get(SALES))
    if pending is None:
        load_silver(store, as_of, run_id)
    elif pending:
        audit = _AuditLog(store, run_id, "silver")
        with audit.until_published():
            staged = audit.run(SALES, lambda: store.stage(silver_sales(store.read_version(bronze, pending)), "silver", SALES,
                                                          run_id, sources=[p.path for p in pending]))
            store.publish("silver", [store.appended("silver", staged)])


def _missing_years(store: Warehouse, sales: DataFrame) -> list[tuple[int, int]]:
    """Year ranges that the calendar lacks to cover the order dates of ``sales`` without a gap."""
    needed = _calendar_years(sales)
    if needed is None:
        return []
    have = store.read("gold", "dim_date").agg(F.min("year").alias("lo"), F.max("year").alias("hi")).first()
    if have["lo"] is None:
        return [needed]
    return [(lo, hi) for lo, hi in ((needed[0], have["lo"] - 1), (have["hi"] + 1, needed[1])) if lo <= hi]


def append_facts(store: Warehouse, as_of: dt.datetime, run_id: str | None = None) -> None:
    """Turn the silver sales lines that the facts do not hold yet into facts and append them.

    Stored facts keep their keys; new ones are numbered on from the highest.
    Lines resolve against the stored dimensions.  The calendar gains the years
    that new facts need.  Keys are checked before facts and calendar are
    published together.
    """
    run_id = run_id or new_run_id()
    sales, gold = store.current("silver")[SALES], store.current("gold")
    pending = _pending(sales, gold.get("fact_sales"))
    if pending is None:
        load_gold(store, as_of, run_id)
        return
    if not pending:
        return
    added = store.read_version(sales, pending)
    audit = _AuditLog(store, run_id, "gold")
    with audit.until_published():
        changed: list[TableVersion] = []
        years = _missing_years(store, added)
        if years:
            days = calendar_for_years(store.spark, *years[0])
            for more in years[1:]:
                days = days.unionByName(calendar_for_years(store.spark, *more))
            changed.append(store.appended("gold", audit.run("dim_date", lambda: store.stage(days, "gold", "dim_date", run_id))))
        tables = gold | {v.table_name: v for v in changed}
        dims = {name: store.read_version(tables[name]) for name in ("dim_customer", "dim_product", "dim_date")}
        # Keys are dense, so the number of facts is also the highest key.
        facts = audit.run("fact_sales", lambda: write_facts(
            store, fact_lines(added, dims["dim_customer"], dims["dim_product"], as_of), run_id,
            first_key=gold["fact_sales"].row_count + 1, sources=tuple(p.path for p in pending)))
        _check_keys(dims | {"fact_sales": store.read_version(facts)},
                    changed=("fact_sales", *[v.table_name for v in changed]))
        waiting = stage_waiting_sales(store, added, dims["dim_customer"], run_id)
        store.publish("gold", [*changed, store.appended("gold", facts), store.appended("gold", waiting)])


def carry_sales(store: Warehouse, as_of: dt.datetime) -> None:
    """Bring silver and gold up to date with the bronze sales table."""
    append_silver_sales(store, as_of)
    append_facts(store, as_of)


def incremental_fact_load(store: Warehouse, lines: DataFrame, as_of: dt.datetime, batch_files: int | None = None,
                          max_batches: int | None = None, max_errors: int = DEFAULT_MAX_ERRORS) -> DataFrame:
    """Load the export files not loaded yet through all layers; returns the fact table.

    ``lines`` has ``file_name, line_no, line``.  ``batch_files`` files at a time
    (default: all pending ones together) join the bronze sales, are cleansed
    and become facts.  What a stopped run left behind is completed first.
    """
    carry_sales(store, as_of)
    for names in file_batches(store, lines, batch_files, max_batches):
        load_files(store, lines, names, max_errors)
        carry_sales(store, as_of)
    return read_gold_table(store, "fact_sales")

