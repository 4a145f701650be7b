"""Stored tables switch together or not at all. Ledger lines are made up."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from sudsworks.plans import expenses, receipts, stored, warehouse

TABLES = ("customers", "receipts", "expenses", "items")


def data_folder(spark, source: str, folder: Path, cost: str) -> str:
    """The raw tables of ``source``, with one expense line of the given cost."""
    for name in ("pos_receipts", "customer_exports", "catalog_items"):
        (folder / f"{name}.parquet").symlink_to(f"{source}/{name}.parquet")
    lines = spark.read.parquet(f"{source}/expense_sheets.parquet").limit(1)
    values = {"date_text": "1/31/2025", "quantity": "2", "total_cost": cost, "item": "Soap"}
    lines.withColumns({c: F.lit(v) for c, v in values.items()}).write.parquet(f"{folder}/expense_sheets.parquet")
    return str(folder)


def seen(spark) -> dict[str, tuple[int, str]]:
    return {t: (spark.table(t).count(), str(spark.table(t).inputFiles()[0]).rsplit("/", 2)[1]) for t in TABLES}


def versions(root: Path) -> list[Path]:
    return sorted(p for t in TABLES for p in (root / t).iterdir())


def test_refresh_switches_all_tables_or_none(spark, small_dir, tmp_path, monkeypatch):
    for name in ("good", "bad"):
        (tmp_path / name).mkdir()
    good, bad = data_folder(spark, small_dir, tmp_path / "good", "300.50"), data_folder(spark, small_dir, tmp_path / "bad", "1,200.50")
    root = tmp_path / "root"
    first = {r.table_name: r.row_count for r in receipts.refresh_warehouse(spark, good, str(root)).collect()}
    before, folders = seen(spark), versions(root)
    assert {t: n for t, (n, _) in before.items()} == first and first["expenses"] == 1 and min(first.values()) > 0

    with pytest.raises(PySparkException):  # one unreadable cost
        receipts.refresh_warehouse(spark, bad, str(root))
    assert (seen(spark), versions(root)) == (before, folders)

    def stops(self, path, *args, **kwargs):  # at the very moment of the switch, without time to clean up
        assert len({f.rsplit("/", 2)[1] for t in TABLES for f in spark.table(t).inputFiles()}) == 2
        assert {t: spark.table(t).count() for t in TABLES} == first
        raise InterruptedError

    with monkeypatch.context() as m, pytest.raises(InterruptedError):
        m.setattr(DataFrameWriter, "json", stops)
        m.setattr(warehouse, "open_tables", lambda *a: None)
        m.setattr(warehouse, "remove_folder", lambda *a: None)
        receipts.refresh_warehouse(spark, good, str(root))
    assert {t: spark.table(t).count() for t in TABLES} == first

    again = {r.table_name: r.row_count for r in receipts.refresh_warehouse(spark, good, str(root)).collect()}
    after = seen(spark)
    assert again == first and len({v for _, v in after.values()}) == 1 and after != before


def test_readers_switch_with_the_manifest(spark, tmp_path, monkeypatch):
    root, show = str(tmp_path), warehouse._show
    warehouse.publish_tables(spark, {"one": spark.range(1), "two": spark.range(1)}, root)
    shown = []

    def stops(session, name, query):  # after the switch, before the views are reduced
        shown.append(name)
        if len(shown) > 2:
            raise InterruptedError
        show(session, name, query)

    monkeypatch.setattr(warehouse, "_show", stops)
    with pytest.raises(InterruptedError):
        warehouse.publish_tables(spark, {"one": spark.range(5), "two": spark.range(7)}, root)
    assert (spark.table("one").count(), spark.table("two").count()) == (5, 7)


def test_one_table_is_scanned_by_name(spark, small_dir, tmp_path):
    root = str(tmp_path)
    warehouse.publish_tables(spark, {"items": spark.range(3)}, root)
    assert [r.id for r in stored.scan_table(spark, small_dir, "items", root).orderBy("id").collect()] == [0, 1, 2]
    with pytest.raises(ValueError):
        stored.scan_table(spark, small_dir, "no_such_table", root)


def test_itemized_expenses_leave_out_lines_without_an_item(spark, small_dir, tmp_path):
    values = {"date_text": "2/1/2025", "quantity": None, "total_cost": "5"}
    line = spark.read.parquet(f"{small_dir}/expense_sheets.parquet").limit(1).withColumns({c: F.lit(v).cast("string") for c, v in values.items()})
    line.withColumn("item", F.lit("Soap")).union(line.withColumn("item", F.lit(None).cast("string"))).write.parquet(f"{tmp_path}/expense_sheets.parquet")
    assert [(r.item_name, str(r.date), float(r.total_cost)) for r in expenses.itemized_expenses(spark, str(tmp_path)).collect()] == [("Soap", "2025-02-01", 5.0)]
