"""Revenue and trading-day reports over the clean receipts of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sudsworks.operators import revenue as ops
from sudsworks.plans.common import clean_receipts
from sudsworks.sources import read_holiday_calendar


def daily_summary(spark: SparkSession, data_dir: str, start=ops.OPENING_DAY, end=None) -> DataFrame:
    """Per-day revenue, customers, loads, TITAN use, opening span and supplies, newest day first."""
    return ops.daily_summary(clean_receipts(spark, data_dir), start, end)


def rolling_revenue(spark: SparkSession, data_dir: str, w: int = 60, start=ops.OPENING_DAY,
                    end=None) -> DataFrame:
    """Centred moving mean of daily revenue, for the revenue trend line."""
    return ops.rolling_revenue(clean_receipts(spark, data_dir), w, start, end)


def rolling_loads(spark: SparkSession, data_dir: str, w: int = 60, start=ops.OPENING_DAY,
                  end=None) -> DataFrame:
    """Centred moving mean of daily full-load receipts."""
    return ops.rolling_loads(clean_receipts(spark, data_dir), w, start, end)


def sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue and total folded loads."""
    return ops.sales_totals(clean_receipts(spark, data_dir))


def daily_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily revenue and folded loads over trading days."""
    return ops.daily_averages(clean_receipts(spark, data_dir))


def latest_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and folded loads of the latest trading day in the data."""
    return ops.latest_day_totals(clean_receipts(spark, data_dir))


def latest_day_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest trading day against the average day, for revenue and folded loads."""
    return ops.latest_day_deltas(clean_receipts(spark, data_dir))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last receipt time and date."""
    return ops.date_bounds(clean_receipts(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folded loads by weekday and hour."""
    return ops.peak_hours(clean_receipts(spark, data_dir))


def calendar_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue and folded loads with their overall bounds, for the calendar heatmaps."""
    return ops.calendar_totals(clean_receipts(spark, data_dir))


def monthly_metric(spark: SparkSession, data_dir: str, column: str = "gross_sales",
                   metric: str = "sum") -> DataFrame:
    """Monthly sum, mean or exact median of a receipt column."""
    return ops.monthly_metric(clean_receipts(spark, data_dir), column, metric)


def monthly_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the list of its daily revenue totals."""
    return ops.monthly_daily_series(clean_receipts(spark, data_dir))


def weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and receipt count per Monday-started week."""
    return ops.weekly_revenue(clean_receipts(spark, data_dir))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts, revenue and share per payment method and month."""
    return ops.payment_mix(clean_receipts(spark, data_dir))


def service_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly service and supply counts."""
    return ops.service_mix(clean_receipts(spark, data_dir))


def revenue_per_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per transaction and per customer."""
    return ops.revenue_per_transaction(clean_receipts(spark, data_dir))


def discount_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discounted against full-price receipts per month."""
    return ops.discount_effect(clean_receipts(spark, data_dir))


def holiday_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue on public holidays against ordinary trading days."""
    return ops.holiday_revenue(clean_receipts(spark, data_dir), read_holiday_calendar(spark, data_dir))


def store_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and month: revenue, receipts, customers, full loads and discounts."""
    return ops.store_monthly_summary(clean_receipts(spark, data_dir))


def cashier_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, day and cashier: receipts and money per payment method, for closing the till."""
    return ops.cashier_daily_totals(clean_receipts(spark, data_dir))
