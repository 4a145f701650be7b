"""Estimates, segments, churn risk, forecasts and identity clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sudsworks.operators import analytics as ops
from sudsworks.plans.common import clean_customers, clean_receipts
from sudsworks.sources import read_holiday_calendar


def approx_monthly_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per month (exact for small months)."""
    return ops.approx_monthly_unique_customers(clean_receipts(spark, data_dir))


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of receipt gross per month."""
    return ops.approx_ticket_quantiles(clean_receipts(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer records that are probably one person, by shared normalised name or phone."""
    return ops.customer_identity_clusters(clean_customers(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Recency, frequency and spend scores and a behaviour segment per named customer."""
    return ops.customer_segments(clean_receipts(spark, data_dir), as_of)


def churn_risk_scores(spark: SparkSession, data_dir: str, horizon_days: int = 60) -> DataFrame:
    """Chance that each active customer does not return within the horizon."""
    return ops.churn_risk_scores(clean_receipts(spark, data_dir), horizon_days)


def daily_revenue_forecast(spark: SparkSession, data_dir: str, horizon_days: int = 28) -> DataFrame:
    """Each store's daily revenue for the next ``horizon_days`` days."""
    return ops.daily_revenue_forecast(clean_receipts(spark, data_dir), read_holiday_calendar(spark, data_dir),
                                      horizon_days)
