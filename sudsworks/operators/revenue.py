"""Revenue, load and trading-day metrics over clean receipts.

Every metric is an aggregate with a partial (map-side) step, so a shop or
customer that holds a large share of the receipts never lands in one task as
raw rows. Windows run only over already-aggregated series with one row per day
or month (a few hundred rows per store over years of trading), optionally
partitioned by store.

"Loads" means two things in the shop's reports: the sum of folded loads
(``n_fold``) in totals, averages, peak hours and calendars, and the number of
full-load receipts in the daily summary and its trend line.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sudsworks.functions import count_distinct_with_null, month_of, round_half_even, sum_or_zero

TOTAL = "decimal(28,2)"

# The first shop opened on this day; the daily summary starts there by default.
OPENING_DAY = dt.date(2025, 1, 18)


def _ts_bound(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        return F.lit(value).cast("timestamp_ntz")
    if isinstance(value, dt.date):
        return F.lit(value).cast("timestamp_ntz")
    return F.lit(value).cast("timestamp_ntz")


def filter_by_date(receipts: DataFrame, start=None, end=None, column: str = "timestamp") -> DataFrame:
    """Rows with ``start <= column < end``; a ``None`` bound is unbounded.

    The comparison is on the raw timestamp, so it reaches the scan of a stored table.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= _ts_bound(start))
    if end is not None:
        cond = cond & (F.col(column) < _ts_bound(end))
    return receipts.filter(cond) if (start is not None or end is not None) else receipts


def search_transactions(receipts: DataFrame, names: Sequence[str] = (), start=None, end=None) -> DataFrame:
    """Transaction list for chosen customers and a closed date range, newest first.

    ``start`` and ``end`` are dates meaning midnight, so receipts later on the end
    date are left out. An empty ``names`` means every customer.
    """
    df = receipts
    if start is not None:
        df = df.filter(F.col("timestamp") >= _ts_bound(start))
    if end is not None:
        df = df.filter(F.col("timestamp") <= _ts_bound(end))
    if names:
        df = df.filter(F.col("customer_name").isin(list(names)))
    return df.select(
        "timestamp", "receipt_id", "gross_sales", "discounts", "total_collected",
        "customer_name", "description", "payment_type", "cashier_name",
    ).orderBy(F.col("timestamp").desc_nulls_first(), "receipt_id")


def daily_summary(receipts: DataFrame, start=OPENING_DAY, end=None, by: Sequence[str] = ()) -> DataFrame:
    """Per trading day in ``[start, end)``, newest day first.

    ``customers`` holds the day's distinct names (NULL first); ``visits`` and
    ``receipts`` hold the day's times and ids newest first. These lists grow with
    a day's receipts; jobs that only need the sums (the trend lines) select the
    sums, and the optimizer drops the lists from the plan.
    """
    df = filter_by_date(receipts, start, end)
    keys = [*by, F.to_date("timestamp").alias("day")]
    # newest first, ties by receipt id: sort ascending on (-time, id) with the built-in struct order
    newest_first = F.sort_array(F.collect_list(F.struct(
        (-F.unix_micros(F.col("timestamp").cast("timestamp"))).alias("k"),
        F.col("receipt_id").alias("r"),
        F.col("timestamp").alias("t"),
    )))
    out = df.groupBy(*keys).agg(
        F.sum("gross_sales").cast(TOTAL).alias("total_gross"),
        # a struct keeps the walk-ins' NULL name as one member of the set
        F.sort_array(F.collect_set(F.struct(F.col("customer_name").alias("n")))).alias("_names"),
        F.count_if(F.col("is_full_load")).cast("bigint").alias("full_loads"),
        F.count_if(F.col("is_titan")).cast("bigint").alias("titan_runs"),
        F.timestamp_diff("SECOND", F.min("timestamp"), F.max("timestamp")).cast("bigint").alias("hours_with_customer"),
        sum_or_zero(F.col("n_detergent"), "bigint").alias("n_detergent"),
        sum_or_zero(F.col("n_fabcon"), "bigint").alias("n_fabcon"),
        sum_or_zero(F.col("n_bleach"), "bigint").alias("n_bleach"),
        newest_first.alias("_visits"),
    )
    return out.select(
        *by,
        "day", "total_gross", F.size("_names").cast("bigint").alias("unique_customers"),
        F.transform("_names", lambda s: s["n"]).alias("customers"), "full_loads", "titan_runs",
        "hours_with_customer", "n_detergent", "n_fabcon", "n_bleach",
        F.transform("_visits", lambda v: v["t"]).alias("visits"),
        F.transform("_visits", lambda v: v["r"]).alias("receipts"),
        round_half_even(F.try_divide(F.col("titan_runs").cast("double"), F.col("full_loads").cast("double")), 3)
        .alias("titan_usage"),
    ).orderBy(*by, F.col("day").desc())


def centred_moving_mean(series: DataFrame, value: str, w: int = 60, order: str = "day",
                        by: Sequence[str] = ()) -> DataFrame:
    """Mean of ``value`` over ``floor(w/2)`` rows before to ``ceil(w/2)`` rows after.

    Rows are counted, not calendar days, so closed days are skipped, and the
    frame shrinks at the ends. ``series`` must hold one row per ``order`` (and
    ``by``) value, which keeps even the unpartitioned window small.
    """
    if not 1 <= w:
        raise ValueError("window size must be positive")
    frame = Window.partitionBy(*by).orderBy(order).rowsBetween(-(w // 2), (w + 1) // 2)
    return series.select(*by, order, value, F.avg(F.col(value).cast("double")).over(frame).alias("moving_mean"))


def rolling_revenue(receipts: DataFrame, w: int = 60, start=OPENING_DAY, end=None,
                    by: Sequence[str] = ()) -> DataFrame:
    """Centred moving mean of daily revenue over trading days."""
    daily = daily_summary(receipts, start, end, by).select(*by, "day", "total_gross")
    return centred_moving_mean(daily, "total_gross", w, by=by)


def rolling_loads(receipts: DataFrame, w: int = 60, start=OPENING_DAY, end=None,
                  by: Sequence[str] = ()) -> DataFrame:
    """Centred moving mean of daily full-load receipts over trading days."""
    daily = daily_summary(receipts, start, end, by).select(*by, "day", "full_loads")
    return centred_moving_mean(daily, "full_loads", w, by=by)


def daily_totals(receipts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Revenue and folded loads per trading day."""
    return receipts.groupBy(*by, F.to_date("timestamp").alias("day")).agg(
        F.sum("gross_sales").cast(TOTAL).alias("revenue"),
        sum_or_zero(F.col("n_fold"), "bigint").alias("loads"),
    )


def sales_totals(receipts: DataFrame) -> DataFrame:
    """Total revenue (gross, before discounts, refunds negative) and folded loads."""
    return receipts.agg(
        sum_or_zero(F.col("gross_sales"), TOTAL).alias("total_revenue"),
        sum_or_zero(F.col("n_fold"), "bigint").alias("total_loads"),
    )


def daily_averages(receipts: DataFrame) -> DataFrame:
    """Mean daily revenue and folded loads over days that have receipts."""
    return daily_totals(receipts).agg(
        F.avg(F.col("revenue").cast("double")).alias("avg_daily_revenue"),
        F.avg(F.col("loads").cast("double")).alias("avg_daily_loads"),
    )


def latest_day_totals(receipts: DataFrame) -> DataFrame:
    """Revenue and folded loads of the latest day present in the data."""
    daily = daily_totals(receipts)
    return daily.agg(
        F.max("day").alias("day"),
        F.max_by("revenue", "day").alias("revenue"),
        F.max_by("loads", "day").alias("loads"),
    ).filter(F.col("day").isNotNull())


def latest_day_deltas(receipts: DataFrame) -> DataFrame:
    """(latest - mean) / mean of the daily sums; the mean includes the latest day."""
    daily = daily_totals(receipts)
    one = daily.agg(
        F.max("day").alias("day"),
        F.avg(F.col("revenue").cast("double")).alias("mean_revenue"),
        F.avg(F.col("loads").cast("double")).alias("mean_loads"),
        F.max_by(F.col("revenue").cast("double"), "day").alias("latest_revenue"),
        F.max_by(F.col("loads").cast("double"), "day").alias("latest_loads"),
    ).filter(F.col("day").isNotNull())
    return one.select(
        F.try_divide(F.col("latest_revenue") - F.col("mean_revenue"),
                     F.when(F.col("mean_revenue") != 0, F.col("mean_revenue"))).alias("revenue_delta"),
        F.try_divide(F.col("latest_loads") - F.col("mean_loads"),
                     F.when(F.col("mean_loads") != 0, F.col("mean_loads"))).alias("loads_delta"),
    )


def date_bounds(receipts: DataFrame) -> DataFrame:
    """First and last receipt time and their dates."""
    return receipts.agg(F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time")).select(
        "first_time", "last_time",
        F.to_date("first_time").alias("first_day"), F.to_date("last_time").alias("last_day"),
    )


def peak_hours(receipts: DataFrame) -> DataFrame:
    """Folded loads per ISO weekday (1 = Monday) and hour, with the group's latest time cut to the hour."""
    out = receipts.groupBy(
        (F.weekday("timestamp") + 1).cast("int").alias("weekday"),
        F.hour("timestamp").cast("int").alias("hour"),
    ).agg(
        sum_or_zero(F.col("n_fold"), "bigint").alias("loads"),
        F.max("timestamp").alias("_latest"),
    )
    return out.select(
        "weekday", "hour", "loads",
        F.make_timestamp_ntz(F.year("_latest"), F.month("_latest"), F.dayofmonth("_latest"),
                             F.hour("_latest"), F.lit(0), F.lit(0)).alias("sample_time"),
    ).orderBy("weekday", "hour")


def calendar_totals(receipts: DataFrame) -> DataFrame:
    """Daily revenue and folded loads, with their overall bounds on every row.

    The bounds come from a window over the daily series (one row per day), not
    from a second pass over the receipts.
    """
    daily = daily_totals(receipts)
    everything = Window.partitionBy()
    return daily.select(
        "day",
        F.date_format("day", "yyyy-MM-dd").alias("day_label"),
        "revenue",
        "loads",
        F.min("revenue").over(everything).alias("min_revenue"),
        F.max("revenue").over(everything).alias("max_revenue"),
        F.min("loads").over(everything).alias("min_loads"),
        F.max("loads").over(everything).alias("max_loads"),
    )


METRICS = ("sum", "mean", "median")


def monthly_metric(receipts: DataFrame, column: str = "gross_sales", metric: str = "sum") -> DataFrame:
    """Monthly sum, mean or exact median of a numeric receipt column, oldest month first."""
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}, not {metric!r}")
    value = F.col(column).cast("double")
    agg = {
        "sum": F.coalesce(F.sum(value), F.lit(0.0)),
        "mean": F.avg(value),
        "median": F.median(value),
    }[metric]
    return (
        receipts.groupBy(month_of(F.col("timestamp")).alias("month"))
        .agg(agg.cast("double").alias("value"))
        .orderBy("month")
    )


def monthly_daily_series(receipts: DataFrame) -> DataFrame:
    """Per month, its daily revenue totals as a list of (day, revenue) sorted by day."""
    daily = daily_totals(receipts).select("day", "revenue")
    return (
        daily.groupBy(F.trunc("day", "month").alias("month"))
        .agg(F.sort_array(F.collect_list(F.struct("day", "revenue"))).alias("daily"))
        .orderBy("month")
    )


def weekly_revenue(receipts: DataFrame) -> DataFrame:
    """Revenue and receipts per week starting Monday, oldest week first."""
    day = F.to_date("timestamp")
    return (
        receipts.groupBy(F.date_sub(day, F.weekday(day)).alias("week_start"))
        .agg(F.sum("gross_sales").cast(TOTAL).alias("revenue"), F.count(F.lit(1)).alias("n_receipts"))
        .orderBy("week_start")
    )


def payment_mix(receipts: DataFrame) -> DataFrame:
    """Receipts and revenue per month and payment method, with the method's share of the month."""
    per = receipts.groupBy(month_of(F.col("timestamp")).alias("month"), "payment_type").agg(
        F.count(F.lit(1)).alias("n_receipts"),
        F.sum("gross_sales").cast(TOTAL).alias("revenue"),
    )
    month = Window.partitionBy("month")
    return per.select(
        "month", "payment_type", "n_receipts", "revenue",
        (F.col("n_receipts") / F.sum("n_receipts").over(month)).cast("double").alias("share"),
    )


def service_mix(receipts: DataFrame) -> DataFrame:
    """Monthly service and supply counts, TITAN and full-load receipts."""
    counts = ("n_wash", "n_dry", "n_fold", "n_detergent", "n_fabcon", "n_bleach")
    return receipts.groupBy(month_of(F.col("timestamp")).alias("month")).agg(
        *[sum_or_zero(F.col(c), "bigint").alias(c) for c in counts],
        F.count_if(F.col("is_titan")).cast("bigint").alias("titan_receipts"),
        F.count_if(F.col("is_full_load")).cast("bigint").alias("full_load_receipts"),
        F.count(F.lit(1)).alias("n_receipts"),
    )


def revenue_per_transaction(receipts: DataFrame) -> DataFrame:
    """Monthly revenue per transaction and per customer (walk-ins count as one customer)."""
    per = receipts.groupBy(month_of(F.col("timestamp")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.sum("gross_sales").cast(TOTAL).alias("revenue"),
        count_distinct_with_null(F.col("customer_name")).alias("n_customers"),
    )
    rev = F.col("revenue").cast("double")
    return per.select(
        "month", "n_transactions", "revenue", "n_customers",
        F.try_divide(rev, F.col("n_transactions").cast("double")).alias("revenue_per_transaction"),
        F.try_divide(rev, F.col("n_customers").cast("double")).alias("revenue_per_customer"),
    )


def discount_effect(receipts: DataFrame) -> DataFrame:
    """Discounted against full-price receipts per month: counts, revenue, discount and ticket size."""
    return receipts.groupBy(
        month_of(F.col("timestamp")).alias("month"),
        F.coalesce(F.col("discounts") > 0, F.lit(False)).alias("discounted"),
    ).agg(
        F.count(F.lit(1)).alias("n_receipts"),
        F.sum("gross_sales").cast(TOTAL).alias("revenue"),
        F.sum("discounts").cast(TOTAL).alias("total_discount"),
        F.avg(F.col("gross_sales").cast("double")).alias("mean_gross"),
    )


def holiday_revenue(receipts: DataFrame, holidays: DataFrame) -> DataFrame:
    """Revenue on public holidays against ordinary trading days.

    The calendar has a handful of dates per year and is reduced to distinct
    dates before the join, so it is broadcast.
    """
    daily = daily_totals(receipts).select("day", "revenue")
    dates = holidays.select(F.col("holiday_date").alias("day")).distinct().withColumn("_holiday", F.lit(True))
    typed = daily.join(F.broadcast(dates), "day", "left").select(
        F.when(F.col("_holiday"), F.lit("holiday")).otherwise(F.lit("ordinary")).alias("day_type"), "revenue")
    return typed.groupBy("day_type").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.sum("revenue").cast(TOTAL).alias("revenue"),
    ).select("day_type", "n_days", "revenue",
             (F.col("revenue").cast("double") / F.col("n_days")).alias("mean_daily_revenue"))


def store_monthly_summary(receipts: DataFrame) -> DataFrame:
    """Per store and month: revenue, receipts, customers, full loads and discounts."""
    return receipts.groupBy("store_id", month_of(F.col("timestamp")).alias("month")).agg(
        F.sum("gross_sales").cast(TOTAL).alias("revenue"),
        F.count(F.lit(1)).alias("n_receipts"),
        count_distinct_with_null(F.col("customer_name")).alias("n_customers"),
        F.count_if(F.col("is_full_load")).cast("bigint").alias("full_loads"),
        F.sum("discounts").cast(TOTAL).alias("discounts"),
    )


def cashier_daily_totals(receipts: DataFrame) -> DataFrame:
    """Per store, day and cashier: receipts and money collected per payment method."""
    def collected(cond: Column) -> Column:
        return sum_or_zero(F.when(cond, F.col("total_collected")), TOTAL)

    pay = F.col("payment_type")
    return receipts.groupBy("store_id", F.to_date("timestamp").alias("day"), "cashier_name").agg(
        F.count(F.lit(1)).alias("n_receipts"),
        collected(pay == "Cash").alias("cash"),
        collected(pay == "Card").alias("card"),
        collected(pay == "Gcash").alias("gcash"),
        collected(pay.isNull()).alias("other"),
    )
