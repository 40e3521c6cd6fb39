"""Later deliveries of customer records into a loaded warehouse.

A full gold load numbers customers anew, which is right only because it
rebuilds the facts with them.  A delivery instead keeps the keys that stored
facts point at and numbers new customers on from the highest.  Sales lines
whose customer was unknown wait in a table of their own; once their customer
is there, they become facts.  Each step publishes its tables in one manifest,
so a run stopped anywhere is completed by running it again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from ledgerline.operators import conform_to_schema, primary_key_violations
from ledgerline.plans.gold import dim_customer, fact_lines, updated_dim_customer
from ledgerline.plans.warehouse import (
    KeyCheckFailed,
    _AuditLog,
    _check_keys,
    stage_waiting_sales,
    write_facts,
)
from ledgerline.schemas import BRONZE, GOLD, GOLD_LENGTHS
from ledgerline.sources.store import WAITING_SALES, Warehouse, new_run_id
from ledgerline.streaming.customers import upsert_customers

CUSTOMERS = "crm_cust_info"


def update_dim_customer(store: Warehouse, as_of: dt.datetime, run_id: str | None = None) -> None:
    """Bring the published customer dimension up to date with the silver customers, keeping its keys.

    The first call builds the dimension.  A repeated key or customer id fails
    the load, and the published dimension stays as it was.
    """
    run_id = run_id or new_run_id()
    customers = store.read("silver", CUSTOMERS)
    known = "dim_customer" in store.current("gold")
    audit = _AuditLog(store, run_id, "gold")
    with audit.until_published():
        dimension = (updated_dim_customer(store.read("gold", "dim_customer"), customers, as_of) if known
                     else dim_customer(customers, as_of))
        typed = conform_to_schema(dimension, GOLD["dim_customer"], GOLD_LENGTHS["dim_customer"])
        staged = audit.run("dim_customer", lambda: store.stage(typed, "gold", "dim_customer", run_id))
        for key in ("customer_key", "customer_id"):
            if not primary_key_violations(store.read_version(staged).select(key), [key]).isEmpty():
                raise KeyCheckFailed(f"dim_customer.{key} is NULL or repeated")
        store.publish("gold", [staged])


def load_customer_delivery(store: Warehouse, records: DataFrame, as_of: dt.datetime) -> None:
    """Carry raw customer ``records`` through bronze and silver into the customer dimension.

    Bronze keeps every delivery, silver the newest record per id, so customers
    missing from a delivery stay and a delivery loaded twice changes nothing
    in silver and gold.
    """
    raw = records.select(*BRONZE[CUSTOMERS].names)
    store.create_databases()
    staged = store.stage(raw, "bronze", CUSTOMERS, new_run_id())
    store.publish("bronze", [store.appended("bronze", staged)])
    upsert_customers(store, store.read_version(staged))
    update_dim_customer(store, as_of)


def recover_dropped_sales(store: Warehouse, as_of: dt.datetime, run_id: str | None = None) -> DataFrame:
    """Turn waiting sales lines whose customer is known by now into facts; returns the facts added.

    Stored facts stay as they are and new ones are numbered on from the
    highest key.  The facts and the lines still waiting are published
    together, so no line is lost or added twice.  Only waiting lines are read,
    not the sales table.
    """
    run_id = run_id or new_run_id()
    gold, waiting = store.current("gold"), store.read("gold", WAITING_SALES)
    dims = {name: store.read("gold", name) for name in ("dim_customer", "dim_product", "dim_date")}
    audit = _AuditLog(store, run_id, "gold")
    with audit.until_published():
        # Keys are dense, so the number of facts is also the highest key.
        facts = audit.run("fact_sales", lambda: write_facts(
            store, fact_lines(waiting, dims["dim_customer"], dims["dim_product"], as_of), run_id,
            first_key=gold["fact_sales"].row_count + 1))
        added = store.read_version(facts)
        _check_keys(dims | {"fact_sales": added}, changed=("fact_sales",))
        left = stage_waiting_sales(store, waiting, dims["dim_customer"], run_id)
        store.publish("gold", [store.appended("gold", facts), left])
    return added.drop("order_year", "order_month")
