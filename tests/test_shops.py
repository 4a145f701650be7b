"""Machine, service and store reports on small made-up tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from sudsworks.operators import cleaning, customers, machines, services, stores
from sudsworks.plans import warehouse

RECEIPT = "store_id long, timestamp timestamp_ntz, gross_sales decimal(18,2), n_wash int, n_dry int, n_fold int, is_full_load boolean, is_titan boolean, customer_name string, receipt_id string, description string"


def at(day: str, time: str = "10:00") -> dt.datetime:
    return dt.datetime.fromisoformat(f"{day} {time}")


def receipts(spark, *rows):
    usual = {"n_wash": 0, "n_dry": 0, "n_fold": 0, "is_full_load": False, "is_titan": False, "customer_name": None, "receipt_id": None, "description": None}
    return spark.createDataFrame([usual | {"store_id": s, "timestamp": t, "gross_sales": Decimal(g)} | more for s, t, g, more in rows], RECEIPT)


CYCLE = "cycle_id long, store_id long, machine_code string, receipt_number string, started_at timestamp_ntz, ended_at timestamp_ntz"


def cycles(spark):
    day = "2026-01-05"
    return spark.createDataFrame([
        (1, 1, "W01", "a", at(day, "08:00"), at(day, "09:00")),
        (1, 1, "W01", "a", at(day, "08:00"), at(day, "09:00")),  # sent twice
        (2, 1, "W01", "a", at(day, "08:30"), at(day, "09:30")),  # overlaps the first
        (3, 1, "D01", "b", at(day, "11:00"), at(day, "12:00")),
        (4, 1, "D01", "b", at(day, "13:00"), None),  # power cut
        (5, 1, "D01", None, at(day, "15:00"), at(day, "14:00")),  # ends before it starts
        (6, 1, "D01", None, at("2026-01-06", "23:00"), at("2026-01-07", "01:00")),
    ], CYCLE)


def test_overlapping_runs_count_once(spark):
    rows = {r.machine_code: r for r in machines.machine_utilization(cycles(spark)).collect()}
    assert rows["W01"][2:] == (dt.date(2026, 1, 1), 2, 1.5, 6.0, 0.25)
    assert rows["D01"][2:] == (dt.date(2026, 1, 1), 2, 3.0, 6.0, 0.5)


def test_busy_time_ignores_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        log = spark.createDataFrame([(1, 1, "W01", None, at("2026-03-08", "01:30"), at("2026-03-08", "03:30"))], CYCLE)
        assert machines.machine_utilization(log).first().busy_hours == 2.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_waits_are_never_negative(spark):
    day = "2026-01-05"
    sold = receipts(spark, (1, at(day, "08:10"), "1", {"receipt_id": "a"}), (1, at(day, "08:50"), "1", {"receipt_id": "b"}), (1, at(day), "1", {"receipt_id": "c"}))
    assert [tuple(r) for r in machines.service_times(sold, cycles(spark)).collect()] == [(1, 8, 2, 65.0, 130.0, 135.0)]


def test_items_take_the_price_of_their_day(spark):
    version = "id string, name string, cost decimal(18,2), created_at timestamp_ntz, deleted_at timestamp_ntz"
    catalog = spark.createDataFrame([
        ("1", "Regular Wash", Decimal(60), at("2025-01-01"), at("2026-03-01")),
        ("2", "Regular Wash", Decimal(70), at("2026-03-01"), None),
        ("3", "Extra TITAN Dry", Decimal(30), at("2025-01-01"), None),
    ], version)
    sold = receipts(
        spark,
        (1, at("2026-03-01", "09:59"), "130", {"description": "2 x Wash, 1 x Gift | NOTE: 9 x Wash"}),
        (1, at("2026-03-01"), "100", {"description": "1 x Wash,1 x Extra Dry", "is_titan": True}),
        (1, at("2026-03-02"), "-70", {"description": "1 x Wash"}),
        (1, at("2026-04-02"), "5", {}),
    )
    rows = {(r.month.month, r.service): (r.quantity, float(r.revenue)) for r in services.service_revenue(sold, catalog).collect()}
    assert rows == {(3, "Regular Wash"): (2, 120.0), (3, "Extra TITAN Dry"): (1, 30.0), (3, "Unexplained"): (0, 10.0), (4, "Unexplained"): (0, 5.0)}


def sales(spark):
    full = {"is_full_load": True, "n_wash": 1, "n_dry": 1, "n_fold": 2}
    return receipts(
        spark,
        (1, at("2026-02-01"), "100", full | {"is_titan": True}),
        (1, at("2026-02-01", "12:00"), "-20", {"customer_name": ""}),
        (1, at("2026-03-03"), "60", full),
        (2, at("2026-02-01"), "10", {}),
    )


def test_stores_by_month(spark):
    feb, mar = dt.date(2026, 2, 1), dt.date(2026, 3, 1)
    assert [tuple(r) for r in stores.store_comparison(sales(spark)).collect()] == [(feb, 1, 1, 80.0, 1.0, 0.5), (feb, 2, 1, 10.0, None, 1.0), (mar, 1, 1, 60.0, 0.0, 1.0)]


def test_price_change_compares_with_the_months_before(spark):
    rows = {(r.store_id, r.months_from_change): r for r in stores.price_change_effect(sales(spark)).collect()}
    assert rows[1, 0][3:] == (1, 60.0, 0.5, 0.25, 0.25, 0.5, 1.0, 0.0)
    assert rows[1, -1][3:] == (2, 40.0, 0.0, 0.25, 0.25, 0.5, 0.5, 1.0)
    assert rows[2, -1].wash_share is None


def test_period_totals_count_a_shared_day_once(spark):
    def totals(**chosen):
        return {r.store_id: (float(r.total_revenue), *r[2:]) for r in stores.period_totals(sales(spark), **chosen).collect()}

    assert totals() == {1: (140.0, 4, 3, 2, 70.0, 2.0), 2: (10.0, 0, 1, 1, 10.0, 0.0), None: (150.0, 4, 4, 2, 75.0, 2.0)}
    assert totals(start=dt.date(2026, 2, 2), stores=[1]) == {1: (60.0, 2, 1, 1, 60.0, 2.0), None: (60.0, 2, 1, 1, 60.0, 2.0)}
    assert totals(end=dt.date(2026, 1, 1)) == {None: (0.0, 0, 0, 0, None, None)}


def test_payback_needs_a_month_with_sales(spark):
    ledger = spark.createDataFrame([
        (1, "capital_expenses", None, Decimal(70)),
        (1, "Mar2026", dt.date(2026, 3, 9), Decimal(500)),
        (2, "capital_expenses", None, Decimal(11)),
    ], "store_id long, sheet string, date date, total_cost decimal(18,2)")
    known = spark.createDataFrame([(3,), (1,)], "store_id long")
    rows = {r.store_id: (*map(float, r[1:5]), r.payback_month) for r in stores.store_payback(sales(spark), ledger, known).collect()}
    assert rows == {1: (70.0, 140.0, 570.0, -430.0, dt.date(2026, 2, 1)), 2: (11.0, 10.0, 11.0, -1.0, None), 3: (0.0, 0.0, 0.0, 0.0, None)}


def test_first_card_decides_the_source(spark):
    cards = spark.createDataFrame([
        (2, 10, dt.date(2026, 1, 5), "  Old   FRIEND", 11),
        (1, 10, dt.date(2026, 1, 6), "Flyer", None),
        (3, 11, dt.date(2026, 1, 7), "old friend", 11),  # names themselves
        (4, 12, dt.date(2026, 1, 8), " ", 99),  # an unknown referrer
        (5, 13, dt.date(2026, 1, 8), None, None),
    ], "card_id long, customer_id long, signed_on date, source string, referrer_id long")
    known = spark.createDataFrame([(10,), (11,), (11,)], "customer_id long")
    rows = {r.source: r[2:] for r in customers.customer_acquisition(cards, known).collect()}
    assert rows == {"old friend": (2, 0.5, 1, 0.5), None: (2, 0.5, 0, 0.0)}


def test_listed_ledger_values_are_those_that_fail_the_load(spark):
    line = "store_id long, sheet string, line_no int, date_text string, item string, note string, category string, subcategory string, quantity string, unit string, total_cost string"

    def ledger(*rows):
        return spark.createDataFrame([(1, "Jan2025", n, date, None, None, None, None, quantity, None, cost) for n, (date, quantity, cost) in enumerate(rows, 2)], line)

    bad = ledger(("2/30/2025", "1", "1,200.50"), ("2025-03-04", " 2", ""), ("1/2/2025", "1.5", "7 "))
    found = {(r.line_no, r.column_name): r.value for r in cleaning.expense_violations(bad).collect()}
    assert found == {(2, "date_text"): "2/30/2025", (2, "total_cost"): "1,200.50", (3, "date_text"): "2025-03-04", (3, "quantity"): " 2",
                     (3, "total_cost"): "", (4, "quantity"): "1.5", (4, "total_cost"): "7 "}
    for n in (2, 3, 4):
        with pytest.raises(Exception, match="unreadable expense"):
            cleaning.type_expenses(bad.filter(f"line_no = {n}")).collect()
    good = ledger(("1/2/2025", "-1", "300."), (None, None, None), ("12/31/2025", "+4", ".5"))
    assert cleaning.expense_violations(good).count() == 0
    assert [r.total_cost for r in cleaning.type_expenses(good).collect()] == [Decimal(300), None, Decimal("0.5")]


def test_stored_tables_are_listed_with_their_rows(spark, tmp_path):
    root = str(tmp_path)
    assert warehouse.stored_tables(spark, root).count() == 0
    warehouse.publish_tables(spark, {"listed_full": spark.range(3), "listed_empty": spark.range(0)}, root)
    warehouse.publish_tables(spark, {"listed_full": spark.range(5)}, root)
    assert [tuple(r) for r in warehouse.stored_tables(spark, root).collect()] == [("listed_empty", 0), ("listed_full", 5)]
