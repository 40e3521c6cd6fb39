"""Later customer deliveries: keys that stay, stamps that move only with changes, sales that waited."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import deliveries, increments, reports, warehouse
from ledgerline.schemas import BRONZE
from ledgerline.sources.feeds import read_feeds, read_sales_csv_lines
from ledgerline.sources.store import Warehouse

FIRST, SECOND, THIRD = (dt.datetime(year, 1, 1) for year in (2025, 2026, 2027))


def _records(spark, *rows):
    # Made-up customers: id, first name, day of creation in 2024 (None: undated).
    return spark.createDataFrame([(i, f"K{i}", name, "Lee", "S", "F", day and dt.date(2024, 1, day)) for i, name, day in rows],
                                 BRONZE["crm_cust_info"])


def _dimension(store):
    return {r["customer_id"]: (r["customer_key"], r["first_name"], r["last_modified_date"])
            for r in store.read("gold", "dim_customer").collect()}


def test_customers_keep_their_keys(spark, tmp_path):
    store = Warehouse(spark, str(tmp_path / "wh"))
    deliveries.load_customer_delivery(store, _records(spark, (20, "Ann", 1), (3, None, 1), (7, "Cy", None)), FIRST)
    assert _dimension(store) == {"3": (1, None, FIRST), "7": (2, "Cy", FIRST), "20": (3, "Ann", FIRST)}

    # 3 is delivered unchanged, 7 is missing, 20 has a newer name, the others are new; NULL ids are no customers.
    second = _records(spark, (3, None, 1), (20, "Anna", 2), (20, "Old", None), (100, "Di", 3), (5, "Ed", 3), (None, "X", 3))
    deliveries.load_customer_delivery(store, second, SECOND)
    expected = {"3": (1, None, FIRST), "7": (2, "Cy", FIRST), "20": (3, "Anna", SECOND),
                "5": (4, "Ed", SECOND), "100": (5, "Di", SECOND)}
    assert _dimension(store) == expected
    deliveries.load_customer_delivery(store, second, THIRD)
    deliveries.load_customer_delivery(store, _records(spark), THIRD)
    assert _dimension(store) == expected


def test_waiting_sales_become_facts_once(spark, sf_small, tmp_path, monkeypatch):
    store, feeds = Warehouse(spark, str(tmp_path / "wh")), read_feeds(spark, sf_small)
    records = feeds["crm_cust_info"]
    warehouse.warehouse_refresh(store, feeds | {"crm_cust_info": records.filter("cst_id % 3 = 0")}, FIRST)
    lines = read_sales_csv_lines(spark, sf_small)
    increments.incremental_fact_load(store, lines, FIRST)           # lines of later exports wait as well
    first = Counter(tuple(r) for r in warehouse.read_gold_table(store, "fact_sales").collect())
    deliveries.load_customer_delivery(store, records, SECOND)

    def stopped(*args, **kwargs):
        raise KeyboardInterrupt("made-up stop")

    with monkeypatch.context() as stop:                             # stopped before facts were published
        stop.setattr(deliveries, "_check_keys", stopped)
        with pytest.raises(KeyboardInterrupt):
            deliveries.recover_dropped_sales(Warehouse(spark, store.root), SECOND)
    store = Warehouse(spark, store.root)
    added = deliveries.recover_dropped_sales(store, SECOND)
    assert added.count() > 0 and {r[0] for r in added.select("created_date").distinct().collect()} == {SECOND}
    assert deliveries.recover_dropped_sales(store, THIRD).count() == 0

    facts = warehouse.read_gold_table(store, "fact_sales")
    stored = Counter(tuple(r) for r in facts.collect())
    assert first <= stored and sorted(r[0] for r in stored) == list(range(1, len(stored) + 1))

    def by_customer():
        named = warehouse.read_gold_table(store, "fact_sales").join(
            store.read("gold", "dim_customer").select("customer_key", "customer_id"), "customer_key")
        return Counter(tuple(r) for r in named.drop("customer_key", "sale_key", "created_date").collect())

    recovered = by_customer()
    warehouse.load_gold(store, THIRD)                               # a full rebuild
    assert by_customer() == recovered


def test_late_lines_restate_a_month(spark):
    batch = [dt.datetime(2024, 3, d) for d in (1, 2, 3)]
    rows = [(batch[0], 20240115, 10, 1, 10), (batch[0], 20240115, 10, 1, 10), (batch[0], 0, 99, 1, 99),
            (batch[1], 20240201, None, None, None), (batch[2], 20240131, 1, 2, 4), (batch[2], 20240201, 5, 1, 5)]
    arrivals = spark.createDataFrame(rows, "batch_at timestamp_ntz, sls_order_dt int, sls_sales int, sls_quantity int, sls_price int")
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert {tuple(r) for r in reports.revenue_restatements(arrivals).collect()} == {
        (january, batch[0], 2, 20, 20), (january, batch[2], 1, 8, 28),
        (february, batch[1], 1, 0, 0), (february, batch[2], 1, 5, 5)}
    assert reports.revenue_restatements(arrivals.filter(F.lit(False))).isEmpty()
