"""Estimates and models checked against brute force and held-out outcomes."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sudsworks.operators import analytics, customers
from sudsworks.operators.cleaning import clean_customers
from sudsworks.plans.common import clean_receipts
from sudsworks.schemas import CUSTOMER_EXPORTS
from sudsworks.sources import read_holiday_calendar


@pytest.fixture(scope="module")
def receipts(spark, mid_dir):
    return clean_receipts(spark, mid_dir).cache()


def test_approx_unique_customers_within_bounds(receipts):
    exact = {r.month: r.n_customers for r in customers.monthly_unique_customers(receipts).collect()}
    est = {r.month: r.n_customers_est for r in analytics.approx_monthly_unique_customers(receipts).collect()}
    assert set(est) == set(exact)
    for m, n in exact.items():
        if n < 100:
            assert est[m] == n
        assert abs(est[m] - n) <= 0.05 * n


def test_approx_unique_customers_on_large_months(spark):
    # made-up names, more than a sketch holds, each seen twice, and walk-ins
    names = F.when(F.col("id") > 0, F.concat(F.lit("Guest "), F.col("id") % 60_000))
    visits = spark.range(120_000).select(names.alias("customer_name"), F.lit("2025-03-05 10:00:00").cast("timestamp_ntz").alias("timestamp"))
    row = analytics.approx_monthly_unique_customers(visits).first()
    assert abs(row.n_customers_est - 60_001) <= 0.05 * 60_001


def test_ticket_quantiles_rank_error(receipts):
    got = {r.month: (r.p50, r.p90) for r in analytics.approx_ticket_quantiles(receipts).collect()}
    values = {}
    for r in receipts.select(F.trunc(F.to_date("timestamp"), "month").alias("m"), "gross_sales").collect():
        values.setdefault(r.m, []).append(r.gross_sales)
    for m, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, est in zip((0.5, 0.9), got[m]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks, f"{est} is not a value of {m}"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n


def brute_force_clusters(records):
    """Union-find over records linked by equal normalised name or phone."""
    import re
    import unicodedata

    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def norm_name(s):
        if s is None:
            return None
        return re.sub(" {2,}", " ", unicodedata.normalize("NFC", s).lower().strip(" "))

    def norm_phone(s):
        if s is None:
            return None
        d = "".join(ch for ch in s if ch.isdigit())
        return "0" + d[2:] if d.startswith("63") else d

    by_key = {}
    for cid, name, phone in records:
        parent[cid] = cid
        for key in (("n", norm_name(name)), ("p", norm_phone(phone))):
            if key[1]:
                by_key.setdefault(key, []).append(cid)
    for ids in by_key.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b, key=int)] = min(a, b, key=int)
    return {cid: find(cid) for cid in parent}


def test_identity_clusters_match_union_find(spark):
    # made-up customer records: a chain A-B by name, B-C by phone, plus odd spacing and accents
    rows = [
        (1, "Ana Cruz", "09171234567"), (2, "ana  cruz ", "+63 917 000 0000"), (3, "Bea Lim", "09170000000"),
        (4, "Carlo Tan", None), (5, "José Rizal", "09991112222"), (6, "José Rizal", None),
        (7, None, "09991112222"), (8, "Dina Yu", ""), (9, "  ", None), (10, "Eli Go", "0917 555 0000"),
    ]
    data = [(cid, name, None, phone, *([None] * 12), "customers_2025-01.csv") for cid, name, phone in rows]
    recs = clean_customers(spark.createDataFrame(data, CUSTOMER_EXPORTS))
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in analytics.customer_identity_clusters(recs).collect()}
    expect = brute_force_clusters([(r.customer_id, r.customer_name, r.phone) for r in recs.collect()])
    sizes = {}
    for root in expect.values():
        sizes[root] = sizes.get(root, 0) + 1
    assert got == {cid: (root, sizes[root]) for cid, root in expect.items()}
    assert got["3"][0] == "1" and got["6"][0] == "5" and got["7"][0] == "5"


def test_identity_clusters_on_odd_table(spark, odd_dir):
    from sudsworks.plans.common import clean_customers as load

    recs = load(spark, odd_dir)
    got = {r.customer_id: r.cluster_id for r in analytics.customer_identity_clusters(recs).collect()}
    expect = brute_force_clusters([(r.customer_id, r.customer_name, r.phone) for r in recs.collect()])
    assert got == expect


def test_segments_cover_every_named_customer(receipts):
    seg = analytics.customer_segments(receipts)
    named = receipts.filter(F.col("customer_name").isNotNull()).select("customer_name").distinct().count()
    assert seg.count() == named
    rows = seg.collect()
    assert {r.segment for r in rows} <= set(analytics.SEGMENTS)
    assert all(1 <= s <= 5 for r in rows for s in (r.r_score, r.f_score, r.m_score))


def test_churn_model_beats_chance_on_held_out_period(receipts):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    days = analytics.visit_days(receipts).cache()
    last = days.agg(F.max("day")).first()[0]
    test_cutoff = last + dt.timedelta(days=1) - dt.timedelta(days=60)
    model = analytics.fit_churn_model(analytics.churn_states(days, [test_cutoff - dt.timedelta(days=60)]))
    held_out = analytics.churn_states(days, [test_cutoff])
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(held_out))
    assert auc > 0.7
    scores = analytics.churn_risk_scores(receipts).collect()
    assert scores and all(0.0 <= r.churn_risk <= 1.0 for r in scores)


def test_churn_features_stop_at_the_cutoff(spark):
    rows = [("Ana", dt.date(2025, 3, 1), 2, 50.0), ("Ana", dt.date(2025, 3, 11), 1, 20.0), ("Ana", dt.date(2025, 4, 1), 1, 9.0),
            ("Bo", dt.date(2025, 3, 30), 1, 5.0), ("Cy", dt.date(2025, 4, 2), 1, 5.0), (None, dt.date(2025, 3, 1), 9, 1.0)]
    days = spark.createDataFrame(rows, "customer_name string, day date, n long, spent double")
    found = {r.customer_name: r for r in analytics.churn_states(days, [dt.date(2025, 4, 1)]).collect()}
    assert found.keys() == {"Ana", "Bo"}
    ana = found["Ana"]
    assert (ana.recency_days, ana.frequency, ana.tenure_days, ana.mean_gap_days, ana.recent_visits, ana.label) == (21, 3, 10, 5, 3, 0)
    assert found["Bo"].label == 1


def test_forecast_beats_overall_mean_on_held_out_weeks(spark, mid_dir, receipts):
    daily = analytics.daily_store_revenue(receipts)
    last = daily.agg(F.max("day")).first()[0]
    start = last - dt.timedelta(days=27)
    fc = analytics.daily_revenue_forecast(receipts, read_holiday_calendar(spark, mid_dir), 28, until=start)
    actual = daily.filter(F.col("day") >= F.lit(start))
    joined = fc.join(actual, ["store_id", "day"]).collect()
    assert len(joined) >= 20
    mean = daily.filter(F.col("day") < F.lit(start)).agg(F.avg("revenue")).first()[0]
    err_model = sum(abs(r.forecast_revenue - r.revenue) for r in joined)
    err_mean = sum(abs(mean - r.revenue) for r in joined)
    assert err_model < err_mean


def test_forecast_knows_holidays_after_the_calendar(spark):
    days = [dt.date(2026, 12, 1) + dt.timedelta(days=i) for i in range(31)]
    sales = [(dt.datetime(d.year, d.month, d.day, 9), "s1", 50.0 if d.day == 25 else 100.0) for d in days]
    calendar = [(dt.date(y, m, d),) for y in (2025, 2026) for m, d in ((1, 1), (12, 25))] + [(dt.date(2026, 1, 9),)]
    fc = analytics.daily_revenue_forecast(
        spark.createDataFrame(sales, "timestamp timestamp, store_id string, gross_sales double"),
        spark.createDataFrame(calendar, "holiday_date date"), 10)
    got = {r.day: (r.is_holiday, round(r.forecast_revenue, 6)) for r in fc.collect()}
    assert got[dt.date(2027, 1, 1)] == (True, 50.0)
    assert got[dt.date(2027, 1, 2)] == (False, 100.0) and got[dt.date(2027, 1, 9)] == (False, 100.0)


def test_old_customers_are_not_new(spark):
    # made-up visits: "old" first came long ago, "fresh" last week, the others come often
    visits = [("old", dt.datetime(2025, 1, 1)), ("old", dt.datetime(2026, 6, 29)), ("fresh", dt.datetime(2026, 6, 28)), ("fresh", dt.datetime(2026, 6, 29))]
    visits += [(f"c{i}", dt.datetime(2026, 1 + m, 1 + i)) for i in range(8) for m in range(5)]
    got = {r.customer_name: r.segment for r in analytics.customer_segments(
        spark.createDataFrame([(n, t, 10.0) for n, t in visits], "customer_name string, timestamp timestamp, gross_sales double")).collect()}
    assert got["fresh"] == "new" and got["old"] == "regular"


def test_empty_name_is_a_customer_in_the_estimate(spark):
    rows = [(dt.datetime(2025, 3, 1), n) for n in ("Ana", "", None, "Ana")]
    got = analytics.approx_monthly_unique_customers(spark.createDataFrame(rows, "timestamp timestamp_ntz, customer_name string")).first()
    assert got.n_customers_est == 3


@pytest.mark.parametrize("days", [0, 20])
def test_no_churn_scores_without_a_past(spark, days):
    rows = [(dt.datetime(2025, 3, 1) + dt.timedelta(days=i), "Ana", Decimal(5)) for i in range(days)]
    receipts = spark.createDataFrame(rows, "timestamp timestamp_ntz, customer_name string, gross_sales decimal(18,2)")
    assert analytics.churn_risk_scores(receipts).count() == 0
