"""Stores compared: by month, around a price change, over a chosen period, and against what they cost.

Receipts are first summed per store and day or month, so everything after that works on
a few rows for each store.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sudsworks.functions import month_of, sum_or_zero
from sudsworks.operators.revenue import OPENING_DAY, TOTAL, filter_by_date

# Service prices rose on this day.
PRICE_RISE = dt.date(2026, 3, 1)


def _month() -> Column:
    return month_of(F.col("timestamp")).alias("month")


def _share(part: Column, whole: Column) -> Column:
    """``part / whole`` as a double; NULL when ``whole`` is 0 or missing."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def store_comparison(receipts: DataFrame) -> DataFrame:
    """Revenue per trading day, TITAN share of full loads and share of walk-ins, per month and store."""
    days = receipts.groupBy(F.to_date("timestamp").alias("day"), "store_id").agg(
        F.sum("gross_sales").alias("gross"),
        F.count("*").alias("n"),
        F.count_if("is_full_load").alias("full"),
        F.count_if(F.col("is_full_load") & F.col("is_titan")).alias("titan"),
        F.count_if(F.col("customer_name").isNull()).alias("walk_ins"),
    )
    return days.groupBy(month_of(F.col("day")).alias("month"), "store_id").agg(
        F.count("*").alias("trading_days"),
        _share(F.sum("gross"), F.count("*")).alias("revenue_per_day"),
        _share(F.sum("titan"), F.sum("full")).alias("titan_share"),
        _share(F.sum("walk_ins"), F.sum("n")).alias("walk_in_share"),
    ).orderBy("month", "store_id")


def price_change_effect(receipts: DataFrame, change_date: dt.date = PRICE_RISE) -> DataFrame:
    """Revenue per receipt and load mix per store and month, against the store's mean before ``change_date``'s month."""
    change = F.trunc(F.lit(change_date), "month")
    months = receipts.groupBy("store_id", _month()).agg(
        F.count("*").alias("n_receipts"),
        F.sum("gross_sales").alias("gross"),
        *[F.sum(c).alias(c) for c in ("n_wash", "n_dry", "n_fold")],
        F.count_if("is_full_load").alias("full"),
        F.count_if(F.col("is_full_load") & F.col("is_titan")).alias("titan"),
    )
    store, before = Window.partitionBy("store_id"), F.col("month") < change
    usual = _share(F.sum(F.when(before, F.col("gross"))).over(store), F.sum(F.when(before, F.col("n_receipts"))).over(store))
    loads = F.col("n_wash") + F.col("n_dry") + F.col("n_fold")
    return months.withColumn("revenue_per_receipt", _share(F.col("gross"), F.col("n_receipts"))).withColumn("usual", usual).select(
        "store_id",
        "month",
        F.months_between("month", change).cast("int").alias("months_from_change"),
        "n_receipts",
        "revenue_per_receipt",
        (_share(F.col("revenue_per_receipt"), F.col("usual")) - 1).alias("change"),
        _share(F.col("n_wash"), loads).alias("wash_share"),
        _share(F.col("n_dry"), loads).alias("dry_share"),
        _share(F.col("n_fold"), loads).alias("fold_share"),
        _share(F.col("full"), F.col("n_receipts")).alias("full_load_share"),
        _share(F.col("titan"), F.col("full")).alias("titan_share"),
    )


def period_totals(receipts: DataFrame, start=OPENING_DAY, end=None, stores: Sequence[int] = ()) -> DataFrame:
    """Headline totals of ``[start, end)`` for each chosen store, and for all of them together (``store_id`` NULL).

    An empty ``stores`` means every store. The joint row is there even if nothing matches.
    """
    chosen = filter_by_date(receipts, start, end)
    if stores:
        chosen = chosen.filter(F.col("store_id").isin(list(stores)))
    day, store = F.to_date("timestamp"), F.col("store_id")
    days = chosen.select(store, day.alias("day"), "gross_sales", "n_fold").groupingSets([["store_id", "day"], ["day"]], "store_id", "day").agg(
        F.grouping("store_id").alias("joint"), F.sum("gross_sales").alias("revenue"), F.sum("n_fold").alias("loads"), F.count("*").alias("n"))
    nothing = receipts.sparkSession.range(1).select(*[F.lit(None).alias(c) for c in ("store_id", "day")], F.lit(1).alias("joint"), *[F.lit(None).alias(c) for c in ("revenue", "loads", "n")])
    n_days = F.count("day")
    return days.union(nothing).groupBy("joint", "store_id").agg(
        sum_or_zero(F.col("revenue"), TOTAL).alias("total_revenue"),
        sum_or_zero(F.col("loads"), "bigint").alias("total_loads"),
        sum_or_zero(F.col("n"), "bigint").alias("n_receipts"),
        n_days.alias("trading_days"),
        _share(F.sum("revenue"), n_days).alias("avg_daily_revenue"),
        _share(F.sum("loads"), n_days).alias("avg_daily_loads"),
    ).drop("joint")


def store_payback(receipts: DataFrame, ledger: DataFrame, stores: DataFrame) -> DataFrame:
    """What each store earned and cost, and the first month with sales at whose end it had earned all of it back.

    ``ledger`` has ``sheet`` beside the typed expense columns; undated costs count as spent before
    opening. ``stores`` lists ids (``store_id``) that get a row even without money on either side.
    """
    none = F.lit(0).cast(TOTAL)
    money = receipts.groupBy("store_id", _month()).agg(F.sum("gross_sales").cast(TOTAL).alias("revenue")).select(
        "store_id", "month", "revenue", none.alias("cost"), none.alias("capital"), F.lit(True).alias("sales"))
    spent = ledger.groupBy("store_id", F.trunc("date", "month").alias("month")).agg(
        F.sum("total_cost").cast(TOTAL).alias("cost"), F.sum(F.when(F.col("sheet") == "capital_expenses", F.col("total_cost"))).cast(TOTAL).alias("capital"))
    spent = spent.select("store_id", "month", none, "cost", F.coalesce("capital", none), F.lit(False))
    idle = stores.select("store_id").distinct().select("store_id", F.lit(None).cast("date"), none, none, none, F.lit(False))
    months = money.union(spent).union(idle).groupBy("store_id", "month").agg(
        *[F.sum(c).cast(TOTAL).alias(c) for c in ("revenue", "cost", "capital")], F.bool_or("sales").alias("sales"))
    so_far = Window.partitionBy("store_id").orderBy(F.col("month").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    repaid = F.col("sales") & (F.sum(F.col("revenue") - F.col("cost")).over(so_far) >= 0)
    return months.withColumn("repaid", repaid).groupBy("store_id").agg(
        F.sum("capital").cast(TOTAL).alias("capital_cost"),
        F.sum("revenue").cast(TOTAL).alias("revenue"),
        F.sum("cost").cast(TOTAL).alias("total_cost"),
        F.sum(F.col("revenue") - F.col("cost")).cast(TOTAL).alias("net"),
        F.min(F.when(F.col("repaid"), F.col("month"))).alias("payback_month"),
    )
