"""Small hand-built inputs with known answers, including the tricky cases.

All names, receipts and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sudsworks.operators import cleaning, customers, finance, revenue
from sudsworks.schemas import CATALOG_ITEMS, CUSTOMER_EXPORTS, EXPENSE_SHEETS, POS_RECEIPTS

# file, time, id, type, gross, discounts, description, customer, status
RECEIPT_ROWS = [
    ("a", "1/18/25 8:05 PM", "TX1", "Sale", "195.00", "0.00",
     "1 x Wash, 1 x Dry, 1 x Fold, 1 x Ariel Liquid Detergent, 1 x Downy Fabcon", "Ana Cruz", "Closed"),
    ("a", "1/18/25 9:5 AM", "TX2", "Sale", "100.00", "0.00", "1 x TITAN Wash, 1 x Zonrox Colorsafe Bleach",
     "Mary-Ann O'Neil", "Closed"),
    ("a", "1/19/25 8:00 AM", "TX3", "Sale", "420.00", "20.00", "12 x Fold", "Ana Cruz", "Closed"),
    ("a", "1/19/25 12:05 AM", "TX4", "Sale", "45.00", "0.00", "1 x Hand Wash", None, "Closed"),
    ("a", "2/3/25 12:30 PM", "TX5", "Sale", "350.00", "0.00", "10 x Fold, 2 x Ariel Liquid Detergent", "ben uy",
     "Closed"),
    ("a", "2/3/25 1:00 PM", "TX6", "Refund", "-65.00", "0.00", None, None, "Closed"),
    ("a", "2/4/25 9:00 AM", "TX7", "Sale", "65.00", "0.00", "1 x Wash", "Ana Cruz", "Cancelled"),
    ("a", "2/5/25 9:00 AM", "TX8", "Sale", "65.00", "0.00", "1 x Wash", "Ana Cruz", None),
    ("b", "4/1/25 10:00 AM", "TX9", "Sale", "225.00", "0.00", "1 x Wash, 2 x TITAN Wash", "Mary-Ann O'Neil", "Closed"),
    ("b", "1/18/25 8:05 PM", "TX1", "Sale", "195.00", "0.00",
     "1 x Wash, 1 x Dry, 1 x Fold, 1 x Ariel Liquid Detergent, 1 x Downy Fabcon", "Ana Cruz", "Closed"),
    ("b", "2/3/25 12:30 PM", "TX5", "Sale", "350.00", "0.00", "10 x Fold, 2 x Ariel Liquid Detergent", "ben uy",
     "Cancelled"),
]


def raw_receipts(spark, rows=RECEIPT_ROWS):
    out = []
    for f, t, rid, typ, gross, disc, desc, cust, status in rows:
        out.append((rid, t, typ, gross, disc, gross, "0.00", gross, "Cash", desc, None, "POS 1", "Shop", "Lea",
                    cust, None, None, status, 1, f"receipts_1_{f}.csv", dt.datetime(2025, 5, 1)))
    return spark.createDataFrame(out, POS_RECEIPTS)


@pytest.fixture(scope="module")
def golden(spark):
    return cleaning.clean_receipts(raw_receipts(spark)).cache()


def test_cleaning_keeps_seven_receipts(golden):
    ids = sorted(r.receipt_id for r in golden.collect())
    assert ids == ["TX1", "TX2", "TX3", "TX4", "TX5", "TX6", "TX9"]


def test_item_counts_and_flags(golden):
    got = {r.receipt_id: r for r in golden.collect()}
    expect = {
        "TX1": (1, 1, 1, 1, 1, 0, False, True, False),
        "TX2": (1, 0, 0, 0, 0, 1, True, False, True),
        "TX3": (0, 0, 2, 0, 0, 0, False, False, False),
        "TX4": (0, 0, 0, 0, 0, 0, False, False, False),
        "TX5": (0, 0, 0, 2, 0, 0, False, False, True),
        "TX6": (0, 0, 0, 0, 0, 0, None, False, False),
        "TX9": (1, 0, 0, 0, 0, 0, True, False, False),
    }
    for rid, want in expect.items():
        r = got[rid]
        assert (r.n_wash, r.n_dry, r.n_fold, r.n_detergent, r.n_fabcon, r.n_bleach, r.is_titan, r.is_full_load,
                r.has_extra) == want, rid
    assert got["TX2"].timestamp == dt.datetime(2025, 1, 18, 9, 5)


def test_two_digit_years_before_1970(spark):
    rows = [("a", "3/7/95 9:05 PM", "OLD", "Sale", "10.00", "0.00", "1 x Fold", "Ana", "Closed"),
            ("a", "3/7/69 9:05 PM", "NEW", "Sale", "10.00", "0.00", "1 x Fold", "Ana", "Closed")]
    got = {r.receipt_id: r.timestamp for r in cleaning.clean_receipts(raw_receipts(spark, rows)).collect()}
    assert got["OLD"] == dt.datetime(1995, 3, 7, 21, 5)
    assert got["NEW"] == dt.datetime(2069, 3, 7, 21, 5)


def test_bad_amount_fails_the_load(spark):
    rows = [("a", "3/7/25 9:05 PM", "BAD", "Sale", "ten", "0.00", "1 x Fold", "Ana", "Closed")]
    with pytest.raises(Exception, match="unreadable gross_sales"):
        cleaning.clean_receipts(raw_receipts(spark, rows)).collect()


def test_daily_summary_and_moving_mean(golden):
    ds = revenue.daily_summary(golden, dt.date(2025, 1, 18), dt.date(2025, 4, 2)).collect()
    assert [r.day for r in ds] == [dt.date(2025, 4, 1), dt.date(2025, 2, 3), dt.date(2025, 1, 19), dt.date(2025, 1, 18)]
    first = {r.day: r for r in ds}
    jan18 = first[dt.date(2025, 1, 18)]
    assert jan18.total_gross == Decimal("295.00")
    assert jan18.hours_with_customer == 39600
    assert jan18.titan_usage == 1.0
    assert jan18.receipts == ["TX1", "TX2"]
    assert first[dt.date(2025, 2, 3)].receipts == ["TX6", "TX5"]
    assert first[dt.date(2025, 1, 19)].customers == [None, "Ana Cruz"]
    assert first[dt.date(2025, 4, 1)].titan_usage is None
    mm = {r.day: r.moving_mean for r in revenue.rolling_revenue(golden, 3, dt.date(2025, 1, 18),
                                                                dt.date(2025, 4, 2)).collect()}
    assert mm[dt.date(2025, 4, 1)] == pytest.approx(255)
    assert mm[dt.date(2025, 2, 3)] == pytest.approx(325)
    assert mm[dt.date(2025, 1, 19)] == pytest.approx(317.5)
    assert mm[dt.date(2025, 1, 18)] == pytest.approx(348.333333, rel=1e-6)


def test_headline_numbers(golden):
    tot = revenue.sales_totals(golden).first()
    assert (tot.total_revenue, tot.total_loads) == (Decimal("1270.00"), 3)
    avg = revenue.daily_averages(golden).first()
    assert avg.avg_daily_revenue == pytest.approx(317.5) and avg.avg_daily_loads == pytest.approx(0.75)
    latest = revenue.latest_day_totals(golden).first()
    assert (latest.revenue, latest.loads) == (Decimal("225.00"), 0)
    d = revenue.latest_day_deltas(golden).first()
    assert d.revenue_delta == pytest.approx(-0.291339, abs=1e-6) and d.loads_delta == pytest.approx(-1)
    assert customers.returning_customer_count(golden).first().n_returning == 1
    med = {r.month: r.value for r in revenue.monthly_metric(golden, "gross_sales", "median").collect()}
    assert med == {dt.date(2025, 1, 1): 147.5, dt.date(2025, 2, 1): 142.5, dt.date(2025, 4, 1): 225.0}
    with pytest.raises(ValueError):
        revenue.monthly_metric(golden, "gross_sales", "mode")


def test_profiles(golden):
    prof = {r.customer_name: r for r in customers.customer_profiles(golden).collect()}
    ana, mary, ben, walk = prof["Ana Cruz"], prof["Mary-Ann O'Neil"], prof["ben uy"], prof[None]
    assert (ana.total_spent, ana.lifetime_value, ana.tenure, ana.loads_until_promo) == (
        Decimal("615.00"), Decimal("595.00"), 0, 7)
    assert (mary.total_spent, mary.tenure, mary.loads_until_promo) == (Decimal("325.00"), 73, 10)
    assert (ben.total_spent, ben.loads_until_promo) == (Decimal("350.00"), 10)
    assert (walk.total_spent, walk.tenure) == (Decimal("-20.00"), 15)


def test_churn_skips_empty_months(golden):
    active = customers.monthly_active_customers(golden)
    uniq = {r.month: r.n_customers for r in customers.monthly_unique_customers(golden).collect()}
    assert uniq == {dt.date(2025, 1, 1): 3, dt.date(2025, 2, 1): 2, dt.date(2025, 4, 1): 1}
    churn = {r.month: r for r in customers.monthly_churn(active).collect()}
    feb, apr = churn[dt.date(2025, 2, 1)], churn[dt.date(2025, 4, 1)]
    assert (feb.lost_customers, feb.active_customers) == (2, 2)
    assert feb.churn_rate == pytest.approx(2 / 3)
    assert (apr.lost_customers, apr.active_customers, apr.churn_rate) == (2, 1, 1.0)
    lost = customers.lost_customers(active).filter(F.col("month") == dt.date(2025, 4, 1)).collect()
    assert {r.previous_month for r in lost} == {dt.date(2025, 2, 1)}
    assert {r.customer_name for r in lost} == {"ben uy", None}


def test_cohorts(golden):
    counts = customers.cohort_counts(customers.monthly_active_customers(golden))
    ret = {(r.cohort_period, r.cohort_index): (r.n_customers, r.retention)
           for r in customers.cohort_retention(counts).collect()}
    assert ret == {(dt.date(2025, 1, 1), 0): (2, 1.0), (dt.date(2025, 1, 1), 3): (1, 0.5),
                   (dt.date(2025, 2, 1), 0): (1, 1.0)}
    m = {r.cohort_period: r for r in customers.cohort_matrix(customers.cohort_retention(counts)).collect()}
    jan = m[dt.date(2025, 1, 1)]
    assert (jan.m0, jan.m1, jan.m2, jan.m3) == (1.0, None, None, 0.5)
    sizes = customers.cohort_sizes(counts).collect()
    assert [(r.cohort_label, r.new_customers) for r in sizes] == [("Jan 2025", 2), ("Feb 2025", 1)]


def test_search_transactions_end_is_midnight(golden):
    got = revenue.search_transactions(golden, [], dt.date(2025, 1, 18), dt.date(2025, 1, 19)).collect()
    assert [r.receipt_id for r in got] == ["TX1", "TX2"]


CUSTOMER_ROWS = [("a", 1, "ANA CRUZ", "09000000001"), ("a", 2, "mary-ann o'neil", None),
                 ("a", 3, "ben uy", "09000000003"), ("a", 4, "ana cruz", "09000000004"),
                 ("b", 1, "ANA CRUZ", "09000000001")]


def raw_customers(spark, rows=CUSTOMER_ROWS):
    data = [(cid, name, None, phone, None, None, None, None, None, None, None, None, None, None, None, None,
             f"customers_{f}.csv") for f, cid, name, phone in rows]
    return spark.createDataFrame(data, CUSTOMER_EXPORTS)


def test_customers_title_case_and_directory(spark, golden):
    custs = cleaning.clean_customers(raw_customers(spark))
    names = sorted(r.customer_name for r in custs.collect())
    assert names == ["Ana Cruz", "Ana Cruz", "Ben Uy", "Mary-Ann O'Neil"]
    assert customers.customer_count(custs).first().n_customers == 3
    directory = customers.client_directory(customers.customer_profiles(golden), custs)
    assert sorted(r.customer_id for r in directory.collect()) == ["1", "2", "4"]
    phone = {r.customer_id: r.phone for r in custs.collect()}
    assert phone["1"] == "09000000001"


EXPENSE_ROWS = [
    ("12/15/2024", "Washer", None, "Equipment", "Machines", "1", "pc", "1,200.50"),
    ("1/20/2025", "Detergent", None, "Supplies", "Soap", None, "pack", "300"),
    ("1/25/2025", None, "unlabelled", "Supplies", None, "1", None, "60"),
    ("2/10/2025", "Power", None, "Utilities", None, "1", "bill", "400"),
    ("3/5/2025", "Bags", None, "Supplies", None, "2", "pack", None),
]


def raw_expenses(spark, rows=EXPENSE_ROWS):
    data = [(1, "Jan2025", i + 2, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, EXPENSE_SHEETS)


def test_expense_paths(spark, golden):
    page = cleaning.clean_expenses(raw_expenses(spark))
    assert page.count() == 4
    tot = finance.expense_totals(page).first()
    assert (tot.total_cost, tot.latest_month, tot.latest_month_name, tot.latest_month_cost) == (
        Decimal("1900.50"), dt.date(2025, 3, 1), "March", Decimal("0.00"))
    by_cat = {r.category: r.total_cost for r in finance.cost_by_category(page).collect()}
    assert by_cat == {"Equipment": Decimal("1200.50"), "Supplies": Decimal("300.00"), "Utilities": Decimal("400.00")}
    since = finance.monthly_cost_by_category(page).collect()
    assert dt.date(2024, 12, 1) not in {r.month for r in since}
    with pytest.raises(Exception, match="unreadable expense"):
        cleaning.type_expenses(raw_expenses(spark)).collect()
    strict = cleaning.type_expenses(raw_expenses(spark, [r if r[7] != "1,200.50" else (*r[:7], "1200.50")
                                                          for r in EXPENSE_ROWS]))
    net = finance.lifetime_net(golden, strict).first()
    assert (net.total_revenue, net.total_cost, net.net) == (Decimal("1270.00"), Decimal("1960.50"), Decimal("-690.50"))
    flow = {r.month: r for r in finance.monthly_cash_flow(golden, strict).collect()}
    assert set(flow) == {dt.date(2025, 1, 1), dt.date(2025, 2, 1)}
    assert flow[dt.date(2025, 1, 1)].net_gross_pct == pytest.approx(400 / 360)
    assert flow[dt.date(2025, 2, 1)].net_gross_pct == pytest.approx(-0.2875)


def test_expense_tab_caps(spark):
    raw = raw_expenses(spark)
    assert cleaning.read_expense_tabs(raw, {"Jan2025": 2}).count() == 2
    assert cleaning.read_expense_tabs(raw, {"Jan2025": None, "Missing": 3}).count() == 5
    assert cleaning.read_expense_tabs(raw, {"jan2025": None}).count() == 0


def catalog(spark):
    prices = [("Ariel Detergent", "soap", "18"), ("Downey Fabcon", "soap", "12"),
              ("Zonrox Colorsafe Bleach", "soap", "6"), ("Regular Wash", "service", "65"),
              ("TITAN Wash", "service", "80"), ("Hand Wash", "service", "45"), ("Regular Dry", "service", "65"),
              ("TITAN Dry", "service", "90"), ("Extra Regular Dry", "service", "17"),
              ("Extra TITAN Dry", "service", "17"), ("Fold", "service", "35")]
    t = dt.datetime(2025, 1, 10)
    rows = [(f"id-{i}", n, c, Decimal(p), t, t, None) for i, (n, c, p) in enumerate(prices)]
    rows.append(("id-old", "Fold", "service", Decimal("30"), t, t, t))  # a deleted older version
    return spark.createDataFrame(rows, CATALOG_ITEMS)
