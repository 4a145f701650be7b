"""Runs matched to sales, machines running at once, recent spend and popular sets, on made-up rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from sudsworks.operators import customers, services, usage
from sudsworks.plans import customers as jobs
from sudsworks.plans.common import clean_receipts
from test_shops import CYCLE, at, receipts

DAY = "2026-01-05"


def test_runs_take_the_latest_sale_within_the_gap(spark):
    sold = receipts(
        spark, (1, at(DAY, "08:00"), "1", {"receipt_id": "1-9"}), (1, at(DAY, "08:00"), "1", {"receipt_id": "1-10"}),
        (1, at(DAY, "09:00"), "1", {"receipt_id": "1-11"}), (2, at(DAY, "10:00"), "1", {"receipt_id": "2-1"}),
        (1, at(DAY, "11:55"), "1", {"receipt_id": "1-12"}),
    ).withColumn("receipt_type", F.when(F.col("receipt_id") == "1-12", "Refund").otherwise("Sale"))
    starts = {1: "08:30", 2: "09:00", 3: "10:00", 4: "10:01", 5: "07:59", 6: "12:00"}
    runs = [(i, 1, "W01", None, at(DAY, t), None) for i, t in starts.items()]
    log = spark.createDataFrame([*runs, runs[0], (7, 1, "W01", "1-9", at(DAY, "08:10"), None), (8, 3, "W01", None, at(DAY, "08:10"), None)], CYCLE)
    got = {r.cycle_id: (r.receipt_id, r.gap_minutes) for r in usage.unkeyed_machine_runs(log, sold).collect()}
    none = (None, None)
    assert got == {1: ("1-9", 30.0), 2: ("1-11", 0.0), 3: ("1-11", 60.0), 4: none, 5: none, 6: none, 8: none}
    assert usage.unkeyed_machine_runs(log.limit(0), sold).count() == 0


def test_peaks_count_machines_not_runs(spark):
    log = spark.createDataFrame([
        (1, 1, "W01", None, at(DAY, "08:00"), at(DAY, "08:40")),
        (2, 1, "W01", None, at(DAY, "08:30"), at(DAY, "09:10")),  # the same machine: counts once
        (3, 1, "TW01", None, at(DAY, "08:20"), at(DAY, "08:30")),
        (4, 1, "W02", None, at(DAY, "08:30"), at(DAY, "09:00")),  # begins as another ends, and ends with the hour
        (5, 1, "D01", None, at(DAY, "10:59"), at(DAY, "12:01")),
        (6, 1, "D02", None, at(DAY, "08:00"), at(DAY, "08:00")),
        (7, 1, "X01", None, at(DAY, "08:00"), at(DAY, "09:00")),
    ], CYCLE)
    got = sorted(tuple(r) for r in usage.peak_machines_in_use(log).collect())
    assert got == [(1, at(DAY, t), w, d, 3, 1) for t, w, d in (("08:00", 2, 0), ("09:00", 1, 0), ("10:00", 0, 1), ("11:00", 0, 1), ("12:00", 0, 1))]


def test_spend_counts_days_before(spark):
    sold = [("2026-01-01", "10", "A"), ("2026-01-01", "5", "A"), ("2026-04-01", "-7", "A"), ("2026-04-02", "1", "A"), ("2026-04-02", "9", None)]
    got = customers.recent_customer_spend(receipts(spark, *[(1, at(d), g, {"customer_name": n}) for d, g, n in sold])).orderBy("visit_day").collect()
    day = dt.date.fromisoformat
    assert [tuple(r) for r in got] == [
        ("A", day("2026-01-01"), Decimal(15), Decimal(0), 0), ("A", day("2026-04-01"), Decimal(-7), Decimal(15), 1), ("A", day("2026-04-02"), Decimal(1), Decimal(-7), 1)]


def test_sets_of_items_ignore_order_and_quantity(spark):
    texts = ["1 x Wash, 2 x Dry", "12 x Dry,1 x Wash | NOTE: 1 x Fold", "1 x Wash, 1 x Wash, tip", "tip", None, ""]
    got = services.popular_item_combinations(receipts(spark, *[(1, at(DAY), "1", {"description": t}) for t in texts])).collect()
    assert {(r["items"], r.n_receipts_est) for r in got} == {("Dry, Wash", 2), ("Wash", 1)}


def test_popular_sets_are_close_to_exact_counts(spark, small_dir):
    sold = clean_receipts(spark, small_dir)
    counts = defaultdict(Counter)
    for r in sold.select("store_id", F.trunc("timestamp", "month").alias("m"), "description").collect():
        labels = {p.strip(" ").split(" x ", 1)[1] for p in (r.description or "").split(" | NOTE:")[0].split(",") if " x " in p}
        if labels:
            counts[r.store_id, r.m][", ".join(sorted(labels))] += 1
    found = defaultdict(dict)
    for r in services.popular_item_combinations(sold, tracked=1000).collect():
        found[r.store_id, r.month][r["items"]] = r.n_receipts_est
    assert set(found) == set(counts)
    for key, true in counts.items():
        slack, tenth = true.total() / 100, ([*sorted(true.values(), reverse=True), *[0] * 10])[9]
        assert len(found[key]) <= 10 and all(abs(true[i] - n) <= slack and true[i] >= tenth - slack for i, n in found[key].items())
        assert all(i in found[key] for i, n in true.items() if n > tenth + slack)


def test_active_customers_come_month_by_month(spark, small_dir):
    months = [r.month for r in jobs.monthly_active_customers(spark, small_dir).collect()]
    assert months == sorted(months) and len(set(months)) > 1
