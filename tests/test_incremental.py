"""CSV exports: parsing rules, reject limit, exactly-once incremental loading."""

from __future__ import annotations

from collections import Counter

import pytest

from ledgerline.sources import csv_lines, incremental
from ledgerline.sources.feeds import read_sales_csv_lines
from ledgerline.sources.store import Warehouse

# Made-up export lines for the test, with the usual kinds of damage.
LINES = [
    ("f1.csv", 1, "SLS_ORD_NUM,SLS_PRD_KEY,SLS_CUST_ID,SLS_ORDER_DT,SLS_SHIP_DT,SLS_DUE_DT,SLS_SALES,SLS_QUANTITY,SLS_PRICE"),
    ("f1.csv", 2, "SO1,AB-1, 42,20240101,20240105,20240110,20,2,10\r"),
    ("f1.csv", 3, "SO2, AB-2 ,,0,,,,,"),
    ("f1.csv", 4, "SO3,AB-3,42,20240101,20240105,20240110,20,2"),
    ("f1.csv", 5, "SO4,AB-4,42,20240101,20240105,20240110,20,2,10,extra"),
    ("f1.csv", 6, "SO5,AB-5,x42,20240101,20240105,20240110,20,2,10"),
    ("f1.csv", 7, "SO6,AB-6,42,20240101,20240105,20240110,2147483648,2,10"),
    ("f1.csv", 8, "\"SO7\",AB-7,42,20240101,20240105,20240110,20,2,\"10\""),
    ("f1.csv", 9, ""),
    ("f1.csv", 10, "SO8,AB-8,9223372036854775807,20240101,20240105,20240110,5.0,1,5"),
    ("f2.csv", 1, "anything at all"),
    ("f2.csv", 2, "SO9,AB-9,7,20240101,20240105,20240110,+5,1,5"),
]


def test_parse_rules(spark):
    lines = spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")
    rows, rejects = csv_lines.parse_sales_csv(lines)
    good = {(r["file_name"], r["line_no"]): tuple(r)[2:] for r in rows.collect()}
    assert good == {
        ("f1.csv", 2): ("SO1", "AB-1", 42, 20240101, 20240105, 20240110, 20, 2, 10),
        ("f1.csv", 3): ("SO2", " AB-2 ", None, 0, None, None, None, None, None),
        ("f2.csv", 2): ("SO9", "AB-9", 7, 20240101, 20240105, 20240110, 5, 1, 5),
    }
    bad = {r["line_no"]: r["reason"] for r in rejects.collect()}
    assert set(bad) == {4, 5, 6, 7, 8, 10}
    assert "9 fields" in bad[4] and "sls_cust_id" in bad[6] and "sls_sales" in bad[7] and "sls_price" in bad[8]


def test_reject_limit(spark):
    many = [("f.csv", 1, "header")] + [("f.csv", i, "broken") for i in range(2, 14)]
    lines = spark.createDataFrame(many, "file_name string, line_no bigint, line string")
    with pytest.raises(csv_lines.TooManyRejects):
        csv_lines.csv_ingest(lines)
    csv_lines.csv_ingest(lines, max_errors=12)


def test_incremental_load_survives_stops_and_changing_batches(spark, sf_small, tmp_path, monkeypatch):
    lines = read_sales_csv_lines(spark, sf_small)
    expected = Counter(tuple(r) for r in csv_lines.csv_ingest(lines)[0].collect())
    root = str(tmp_path / "inc")
    incremental.incremental_sales_load(Warehouse(spark, root), lines, batch_files=3, max_batches=1)

    # A run that stops after staging a batch but before publishing it.
    store = Warehouse(spark, root)

    def stopped(*args, **kwargs):
        raise KeyboardInterrupt("made-up stop before publishing")

    monkeypatch.setattr(store, "publish", stopped)
    with pytest.raises(KeyboardInterrupt):
        incremental.incremental_sales_load(store, lines, batch_files=2)
    monkeypatch.undo()

    loaded = incremental.incremental_sales_load(Warehouse(spark, root), lines, batch_files=2)
    assert Counter(tuple(r) for r in loaded.collect()) == expected
    # Running again finds nothing new.
    again = incremental.incremental_sales_load(Warehouse(spark, root), lines, batch_files=5)
    assert again.count() == sum(expected.values())


def test_rows_and_rejects_account_for_every_data_line(spark, sf_mid):
    from ledgerline import jobs

    lines = read_sales_csv_lines(spark, sf_mid)
    data = csv_lines.data_lines(lines).count()
    rows = jobs.csv_ingest(spark, sf_mid)
    rejects = jobs.csv_rejects(spark, sf_mid)
    assert rows.count() + rejects.count() == data
    assert rejects.join(rows, ["file_name", "line_no"]).count() == 0
    assert rejects.filter("reason IS NULL").count() == 0
