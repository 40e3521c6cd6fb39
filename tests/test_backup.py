"""Backing up, dropping and restoring a warehouse; backups that must be refused."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import backup, increments, warehouse
from ledgerline.sources.feeds import read_feeds, read_sales_csv_lines
from ledgerline.sources.store import LAYERS, WORKING_TABLES, Warehouse
from tests.compare import shuffled_rows

AS_OF = dt.datetime(2026, 1, 1)


def _tables(store):
    return {(layer, t): Counter(tuple(r) for r in store.read(layer, t).collect())
            for layer in LAYERS for t in store.current(layer)}


def test_loads_go_on_after_a_restore(spark, sf_small, tmp_path):
    store, folder, lines = Warehouse(spark, str(tmp_path / "wh")), str(tmp_path / "backup"), read_sales_csv_lines(spark, sf_small)
    warehouse.warehouse_refresh(store, read_feeds(spark, sf_small), AS_OF, "full")
    increments.incremental_fact_load(store, lines, AS_OF, batch_files=1, max_batches=1)
    before, log = _tables(store), Counter(tuple(r) for r in warehouse.read_audit(store).collect())
    # A refresh that has got as far as bronze must not mix its tables with the older ones.
    warehouse.load_bronze(store, {n: df.limit(1) for n, df in read_feeds(spark, sf_small).items()}, "begun")
    begun = warehouse.read_audit(store, "begun").count()
    backup.back_up(store, folder)

    # Made-up damage: a missing backup, then one byte changed in a copied table.
    with pytest.raises(backup.UnusableBackup):
        backup.drop_backed_up(store, str(tmp_path / "nowhere"))
    copy = glob.glob(f"{folder}/data-*/silver/crm_cust_info/0/part-*.parquet")[0]
    whole = open(copy, "rb").read()
    crc = os.path.join(os.path.dirname(copy), f".{os.path.basename(copy)}.crc")
    assert os.path.exists(crc)
    with open(copy, "wb") as f:
        f.write(whole[:100] + bytes([whole[100] ^ 255]) + whole[101:])
    with pytest.raises(backup.UnusableBackup, match="crm_cust_info"):
        backup.drop_backed_up(store, folder)
    assert spark.table("gold.fact_sales").count() == sum(before["gold", "fact_sales"].values())
    with open(copy, "wb") as f:
        f.write(whole)

    (tmp_path / "wh" / "notes.txt").write_text("not of the warehouse")
    backup.drop_backed_up(store, folder)
    # Databases that other tests registered tables in stay with those.
    assert not any(spark.catalog.tableExists(".".join(table)) for table in before if table[1] not in WORKING_TABLES) \
        and not store.current("gold")
    assert not glob.glob(f"{store.root}/gold/fact_sales/*/*") and (tmp_path / "wh" / "notes.txt").exists()

    backup.restore(store, folder)
    fresh = Warehouse(spark, store.root)
    assert _tables(fresh) == before
    restored = Counter(tuple(r) for r in warehouse.read_audit(fresh).collect())
    assert log <= restored and sum(restored.values()) == sum(log.values()) + begun
    assert spark.table("gold.fact_sales").count() == sum(before["gold", "fact_sales"].values())

    # The remaining files are loaded, the first one is not loaded again.
    facts = increments.incremental_fact_load(fresh, lines, AS_OF)
    other = Warehouse(spark, str(tmp_path / "other"))
    warehouse.warehouse_refresh(other, read_feeds(spark, sf_small), AS_OF)
    whole_load = increments.incremental_fact_load(other, lines, AS_OF)
    assert Counter(tuple(r) for r in facts.drop("sale_key").collect()) == Counter(tuple(r) for r in whole_load.drop("sale_key").collect())


def test_compared_tables_count_every_differing_row(spark, tmp_path):
    def table(*rows):
        return spark.createDataFrame(rows, "a string, b string, n int")

    many = [(str(i % 50), None, i % 7) for i in range(2_000)]
    tables = {("x", "same"): table(*many), ("x", "changed"): table(*many, ("v", None, 1), ("w", "w", 1), ("w", "w", 1)), ("x", "empty"): table()}
    after = tables | {("x", "same"): table(*reversed(many)), ("x", "changed"): table(*many, (None, "v", 1), ("w", "w", 1), ("y", None, None))}
    got = backup.compare_tables(backup.keep_tables(tables, str(tmp_path / "kept")), after)
    assert {tuple(r) for r in got.collect()} == {("x", "same", 2_000, 0), ("x", "changed", 2_003, 4), ("x", "empty", 0, 0)}


def test_comparing_equal_tables_shuffles_no_rows(spark, tmp_path):
    rows = spark.range(200_000).select(F.sha2(F.col("id").cast("string"), 256).alias("text"))
    tables = {("x", "t"): rows}
    got = backup.compare_tables(backup.keep_tables(tables, str(tmp_path / "kept")), tables)
    assert [tuple(r) for r in got.collect()] == [("x", "t", 200_000, 0)]
    # Whatever is shuffled is at most a digest per group and task.
    assert 0 < max(shuffled_rows(got)) < 100_000
