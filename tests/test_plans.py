"""Properties of the physical plans and of the results that must hold at any scale."""

from __future__ import annotations

import datetime as dt
import io
import re
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from sudsworks.functions.items import ITEM_LABELS, first_item_count
from sudsworks.operators import cleaning, customers, revenue
from sudsworks.plans import receipts as receipt_jobs
from sudsworks.plans.common import clean_receipts
from sudsworks.sources import read_pos_receipts


def plan_of(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_receipt_cleaning_stays_in_the_jvm(spark, small_dir):
    plan = plan_of(clean_receipts(spark, small_dir))
    assert "EvalPython" not in plan
    # duplicates are dropped map-side before the shuffle on the receipt key
    assert "row_number(), 1, Partial" in plan
    assert "PushedFilters: [IsNotNull(status), Not(EqualTo(status,Cancelled))]" in plan


def test_projection_reaches_the_scan(spark, small_dir):
    plan = plan_of(revenue.sales_totals(clean_receipts(spark, small_dir)))
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    for unused in ("payment_type", "cashier_name", "customer_name", "date_text", "exported_at"):
        assert unused not in read_schema


def test_descriptions_are_counted_before_the_shuffle(spark, small_dir):
    plan = plan_of(revenue.sales_totals(clean_receipts(spark, small_dir)))
    shuffled = [part.split("\n\n")[0] for part in plan.split(") Exchange\n")[1:]]
    assert shuffled and not any("description" in part for part in shuffled)


def test_busy_customers_spread_over_their_months(spark, small_dir):
    plan = plan_of(customers.assign_cohorts(clean_receipts(spark, small_dir)))
    joins = [line for line in plan.splitlines() if line.startswith("Left keys")]
    assert any("customer_name" in line and "order_period" in line for line in joins)


def test_date_filter_reaches_the_stored_table_scan(spark, small_dir, tmp_path):
    receipt_jobs.load_receipts(spark, small_dir, str(tmp_path))
    stored = spark.table("receipts")
    plan = plan_of(revenue.filter_by_date(stored, dt.datetime(2025, 3, 1), dt.datetime(2025, 4, 1)))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan


def test_customer_metrics_aggregate_map_side(spark, small_dir):
    plan = plan_of(customers.customer_profiles(clean_receipts(spark, small_dir)))
    assert "partial_sum" in plan and "partial_collect_set" in plan


def test_daily_sums_add_up_and_survive_repartition(spark, odd_dir):
    r = clean_receipts(spark, odd_dir)
    total = revenue.sales_totals(r).first().total_revenue
    daily = revenue.daily_summary(r, start=None).agg(F.sum("total_gross")).first()[0]
    monthly = sum(row.value for row in revenue.monthly_metric(r).collect())
    assert daily == total and abs(monthly - float(total)) < 1e-6
    shuffled = clean_receipts(spark, odd_dir).repartition(13, "customer_name")
    a = customers.customer_profiles(r).drop("visits")
    b = customers.customer_profiles(shuffled).drop("visits")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_lost_plus_kept_equals_previous_active(spark, odd_dir):
    active = customers.monthly_active_customers(clean_receipts(spark, odd_dir)).cache()
    churn = {r.month: r for r in customers.monthly_churn(active).collect()}
    sizes = {r.month: r.n for r in active.groupBy("month").agg(F.count(F.lit(1)).alias("n")).collect()}
    months = sorted(sizes)
    for prev, cur in zip(months, months[1:]):
        kept = active.filter(F.col("month") == cur).join(
            active.filter(F.col("month") == prev).select("customer_name").withColumnRenamed("customer_name", "n"),
            F.col("customer_name").eqNullSafe(F.col("n")), "left_semi").count()
        assert churn[cur].lost_customers + kept == sizes[prev]


def test_item_counts_are_short_enough_for_the_jvm_to_compile(spark, small_dir, capsys):
    cleaning.count_items(read_pos_receipts(spark, small_dir)).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_first_item_counts(spark):
    # made-up notes: the first label counts, with the one digit before it, else the first one that has a digit
    notes = {"1 x TITAN Wash, 2 x Wash": 1, "2 x Wash, 1 x TITAN Wash": 2, "12 x Wash": 2, "a x Wash, 3 x Wash": 3, " x Wash": 0, "4 x Hand Wash": 0,
             "\u0663 x Wash, 5 x Wash": 5, "": 0, None: 0}
    rows = spark.createDataFrame([(n,) for n in notes], "note string").select("note", first_item_count(F.col("note"), ITEM_LABELS["n_wash"]).alias("n"))
    assert {r.note: r.n for r in rows.collect()} == notes
