"""Customer versions, restated revenue, repaired ledgers, shared receipts and the dashboard's tables, on made-up rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sudsworks.operators import audit, cleaning, sharing
from sudsworks.plans import dashboard, expenses, receipts, warehouse
from sudsworks.plans.common import clean_customers, clean_receipts
from sudsworks.schemas import RAW_TABLES
from sudsworks.sources import read_customer_exports, read_expense_sheets


def table(spark, name: str, *rows: dict):
    """Raw rows with the given values; all other columns are null."""
    schema = RAW_TABLES[name]
    fields = spark.createDataFrame([], schema).schema.names
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], schema)


def test_a_value_that_returns_starts_a_new_version(spark):
    phones = [("1", "a", "ANA"), ("1", "b", "ana"), ("2", "c", "Ana"), ("1", "e", "Ana"), (None, "f", "Ana"), (None, "g", "Ana")]
    rows = [{"customer_id": 7, "phone": p, "export_file": f, "customer_name": n} for p, f, n in phones]
    got = cleaning.customer_history(table(spark, "customer_exports", *rows, rows[0], {"customer_id": 8, "export_file": "d"})).collect()
    assert {(r.customer_id, r.customer_name, r.phone, r.first_file, r.replaced_by) for r in got} == {
        ("7", "Ana", "1", "a", "c"), ("7", "Ana", "2", "c", "e"), ("7", "Ana", "1", "e", "f"), ("7", "Ana", None, "f", None), ("8", None, None, "d", None)}
    assert len(got) == 5


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_latest_versions_are_the_clean_customers(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    latest = cleaning.customer_history(read_customer_exports(spark, data_dir)).filter("replaced_by is null").drop("first_file", "replaced_by")
    expected = clean_customers(spark, data_dir)
    assert latest.count() == expected.count() and latest.exceptAll(expected).isEmpty()


def test_restatements_tell_late_cancelled_and_corrected_apart(spark):
    def line(receipt, file, exported, gross, status="Closed"):
        return {"receipt_number": receipt, "export_file": file, "exported_at": dt.datetime.fromisoformat(exported), "gross_sales": gross,
                "status": status, "store_id": 1, "date_text": "1/31/25 9:05 PM"}

    in_time, after = "2025-02-05T23:59:59", "2025-02-06T00:00:00"
    rows = [
        line("same", "a", in_time, "100.00"), line("same", "a", in_time, "100.00"), line("same", "b", after, "100.00"),
        line("late", "b", after, "20.00"),
        line("gone", "a", in_time, "7.00"), line("gone", "b", after, "7.00", "Cancelled"),
        line("fixed", "a", in_time, "50.00"), line("fixed", "b", after, "45.50"),
        line("back", "a", in_time, "3.00", "Cancelled"), line("back", "b", after, "3.00"),
        line("blank", "a", in_time, "1.00"), line("blank", "b", after, "1.00", None),
    ]
    got = audit.revenue_restatements(table(spark, "pos_receipts", *rows)).collect()
    # corrected: 45.50 - 50, a cancellation undone (+3) and a status lost (-1)
    assert [tuple(r) for r in got] == [(1, dt.date(2025, 1, 1), Decimal("158.00"), Decimal("20.00"), Decimal("-7.00"), Decimal("-2.50"), Decimal("168.50"))]


def test_ledger_lines_are_mended_or_set_aside(spark):
    rows = [
        ("2025-04-07", "2", "1,200.50"), ("07-APR-2025", None, " 300 "), ("04/07/2025", "1", None), (" 4/7/2025 ", " 3", "5"),
        ("see receipt", "1", "1"), ("2025-02-30", "1", "1"), ("4/7/2025", "two", "1"), ("4/7/2025", "1", ""), (None, None, None),
    ]
    lines = table(spark, "expense_sheets", *[{"line_no": i, "date_text": d, "quantity": q, "total_cost": c} for i, (d, q, c) in enumerate(rows)])
    good, bad = cleaning.repair_expenses(lines)
    values = "line_no", "date_text", "quantity", "total_cost"
    assert {tuple(r) for r in good.select(*values).collect()} == {
        (0, "4/7/2025", "2", "1200.50"), (1, "4/7/2025", None, "300"), (2, "04/07/2025", "1", None), (3, "4/7/2025", "3", "5"), (8, None, None, None)}
    assert {tuple(r) for r in bad.select(*values).collect()} == {(i, *rows[i]) for i in (4, 5, 6, 7)}
    assert good.columns == bad.columns == lines.columns
    again, none = cleaning.repair_expenses(good)
    assert none.isEmpty() and again.exceptAll(good).isEmpty() and again.count() == 5


def test_a_repaired_ledger_lets_the_rebuild_succeed(spark, odd_dir, tmp_path):
    root = str(tmp_path)
    with pytest.raises(PySparkException):
        receipts.refresh_warehouse(spark, odd_dir, root)
    repaired = expenses.repair_expense_ledger(spark, odd_dir, root)
    aside = warehouse.scan_table(spark, expenses.SET_ASIDE, root)
    lines = read_expense_sheets(spark, odd_dir)
    assert repaired.count() + aside.count() == lines.count() and not aside.isEmpty() and aside.exceptAll(lines).isEmpty()
    counts = {r.table_name: r.row_count for r in receipts.refresh_warehouse(spark, odd_dir, root, repaired=True).collect()}
    assert counts["expenses"] == repaired.count()
    assert expenses.load_expenses(spark, odd_dir, root, repaired=True).count() == repaired.count()


def test_shared_receipts_hide_names_and_keep_customers_together(spark, small_dir):
    names = ["ANA CRUZ", " Ana  Cruz ", "Ana Crux", "Jose\u0301", "JOS\u00c9", "", None]
    clean = clean_receipts(spark, small_dir).limit(1).drop("customer_name").crossJoin(spark.createDataFrame([(n,) for n in names], "customer_name string"))

    def keys(secret):
        got = sharing.shareable_receipts(clean.withColumn("receipt_id", F.coalesce("customer_name", F.lit("none"))), clean.select("customer_name"), secret)
        assert not {"customer_name", "cashier_name", "description", "status"} & set(got.columns)
        return {r.receipt_id: r.customer_key for r in got.collect()}

    for secret in ("made-up secret", "long " * 20):
        got = keys(secret)
        expected = {n: hmac.new(secret.encode(), plain.encode(), hashlib.sha256).hexdigest()
                    for n, plain in zip(names, ["ana cruz", "ana cruz", "ana crux", "jos\u00e9", "jos\u00e9", ""], strict=False)}
        assert got == expected | {"none": None}
    whole, named = receipts.shareable_receipts(spark, small_dir), clean_receipts(spark, small_dir)
    assert whole.count() == named.count() and whole.filter("customer_key is null").count() == named.filter("customer_name is null").count()


def test_dashboard_tables_equal_their_reports(spark, small_dir, tmp_path, monkeypatch):
    counts = {r.table_name: r.row_count for r in dashboard.publish_dashboard_tables(spark, small_dir, str(tmp_path)).collect()}
    assert len(counts) == 22
    for report in dashboard.REPORTS:
        stored, expected = spark.table(report.__name__), report(spark, small_dir)
        assert stored.columns == expected.columns and stored.count() == expected.count() == counts[report.__name__]
    for name in ("daily_summary", "client_directory", "lifetime_net"):
        stored = spark.table(name)
        assert stored.exceptAll(next(r for r in dashboard.REPORTS if r.__name__ == name)(spark, small_dir)).isEmpty()

    def fails(*args):
        return spark.range(1).select(F.raise_error(F.lit("no result")).alias("x"))

    before = spark.table("sales_totals").inputFiles()
    monkeypatch.setattr(dashboard, "REPORTS", (*dashboard.REPORTS[4:6], fails))
    with pytest.raises(PySparkException):
        dashboard.publish_dashboard_tables(spark, small_dir, str(tmp_path))
    assert spark.table("sales_totals").inputFiles() == before


def test_dashboard_reports_share_one_cleaning(spark, small_dir, tmp_path, monkeypatch):
    plans = []

    def totals(session, folder):
        report = dashboard.revenue.sales_totals(session, folder)
        plans.append(report._jdf.queryExecution().optimizedPlan().toString())
        return report

    monkeypatch.setattr(dashboard, "REPORTS", (totals,))
    dashboard.publish_dashboard_tables(spark, small_dir, str(tmp_path))
    assert "gross_sales" in plans[0] and "date_text" not in plans[0] and "Window" not in plans[0]
