"""Expense breakdowns and cash flow: revenue against the ledgers.

Expenses meet receipts only by month. Both sides are summed per month before
the join, so the join is between two series with one row per month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sudsworks.functions import month_of, sum_or_zero

TOTAL = "decimal(28,2)"

# Expense charts start here by default.
DEFAULT_SINCE = dt.date(2025, 1, 1)


def monthly_revenue(receipts: DataFrame) -> DataFrame:
    return receipts.groupBy(month_of(F.col("timestamp")).alias("month")).agg(
        sum_or_zero(F.col("gross_sales"), TOTAL).alias("revenue"))


def monthly_cost(expenses: DataFrame) -> DataFrame:
    return expenses.filter(F.col("date").isNotNull()).groupBy(F.trunc("date", "month").alias("month")).agg(
        sum_or_zero(F.col("total_cost"), TOTAL).alias("total_cost"))


def monthly_cash_flow(receipts: DataFrame, expenses: DataFrame, how: str = "inner") -> DataFrame:
    """Monthly revenue against monthly cost, net amount and net as a share of cost.

    ``how='inner'`` keeps months with both sides; ``'outer'`` fills a missing side with 0.
    The ratio is divided by cost, not revenue, and is NULL when cost is 0.
    """
    if how not in ("inner", "outer"):
        raise ValueError("how must be 'inner' or 'outer'")
    joined = monthly_revenue(receipts).join(monthly_cost(expenses), "month", how)
    rev = F.coalesce(F.col("revenue"), F.lit(0).cast(TOTAL))
    cost = F.coalesce(F.col("total_cost"), F.lit(0).cast(TOTAL))
    net = (rev - cost).cast(TOTAL)
    return joined.select(
        "month",
        rev.cast(TOTAL).alias("revenue"),
        cost.cast(TOTAL).alias("total_cost"),
        (-cost).cast(TOTAL).alias("total_cost_neg"),
        net.alias("net_gross_amt"),
        F.try_divide(net.cast("double"), F.when(cost != 0, cost.cast("double"))).alias("net_gross_pct"),
    ).orderBy("month")


def balance_sheet(cash_flow: DataFrame, daily_series: DataFrame) -> DataFrame:
    """Cash flow with each month's daily revenue list and the sign of its net, newest month first."""
    net = F.col("net_gross_amt")
    return cash_flow.join(daily_series, "month").select(
        "month", "revenue", "total_cost", "total_cost_neg", "net_gross_amt", "net_gross_pct", "daily",
        F.when(net > 0, "positive").when(net < 0, "negative").otherwise("zero").alias("net_sign"),
    ).orderBy(F.col("month").desc())


def lifetime_net(receipts: DataFrame, expenses: DataFrame) -> DataFrame:
    """Total revenue, total cost and their difference over all rows."""
    rev = receipts.agg(sum_or_zero(F.col("gross_sales"), TOTAL).alias("total_revenue"))
    cost = expenses.agg(sum_or_zero(F.col("total_cost"), TOTAL).alias("total_cost"))
    return rev.select("total_revenue", cost.scalar().alias("total_cost")).select(
        "total_revenue", "total_cost", (F.col("total_revenue") - F.col("total_cost")).cast(TOTAL).alias("net"))


def monthly_cost_by_category(expenses: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Cost per month and category from ``since`` on; categories compared exactly."""
    return expenses.filter(F.col("date") >= F.lit(since)).groupBy(
        F.trunc("date", "month").alias("month"), "category"
    ).agg(sum_or_zero(F.col("total_cost"), TOTAL).alias("total_cost"))


def cost_by_category(expenses: DataFrame) -> DataFrame:
    """Cost per category over all dates; a NULL category is one group."""
    return expenses.groupBy("category").agg(sum_or_zero(F.col("total_cost"), TOTAL).alias("total_cost"))


def expense_totals(expenses: DataFrame) -> DataFrame:
    """Total cost, the latest month with a dated line, its full name and its cost."""
    month = F.trunc("date", "month")
    one = expenses.agg(
        sum_or_zero(F.col("total_cost"), TOTAL).alias("total_cost"),
        F.max(month).alias("latest_month"),
    )
    latest_cost = expenses.filter(F.col("date").isNotNull()).groupBy(month.alias("latest_month")).agg(
        sum_or_zero(F.col("total_cost"), TOTAL).alias("latest_month_cost"))
    return one.join(latest_cost, "latest_month", "left").select(
        "total_cost", "latest_month",
        F.date_format("latest_month", "MMMM").alias("latest_month_name"),
        F.when(F.col("latest_month").isNotNull(), F.coalesce("latest_month_cost", F.lit(0).cast(TOTAL)))
        .cast(TOTAL).alias("latest_month_cost"),
    )


def newest_first(expenses: DataFrame) -> DataFrame:
    """Expense rows ordered newest date first, undated rows leading."""
    return expenses.orderBy(F.col("date").desc_nulls_first())
