"""Customer, retention and cohort reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sudsworks.operators import cleaning, names
from sudsworks.operators import customers as ops
from sudsworks.plans.common import clean_customers, clean_receipts
from sudsworks.sources import read_customer_exports, read_signup_cards


def _active(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.active_customers(clean_receipts(spark, data_dir))


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer spend, visits, tenure, lifetime value and loads until the next reward."""
    return ops.customer_profiles(clean_receipts(spark, data_dir))


def promo_due_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers one folded load away from their loyalty reward."""
    return ops.promo_due_customers(customer_profiles(spark, data_dir))


def client_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer profiles joined to customer records by name."""
    return ops.client_directory(customer_profiles(spark, data_dir), clean_customers(spark, data_dir))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions of each customer record over the snapshots, to see what was on file at a given time."""
    return cleaning.customer_history(read_customer_exports(spark, data_dir))


def customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer names in the customer list."""
    return ops.customer_count(clean_customers(spark, data_dir))


def returning_customer_count(spark: SparkSession, data_dir: str, threshold: float = 100,
                             min_count: int = 2) -> DataFrame:
    """Customers with at least ``min_count`` receipts above ``threshold``."""
    return ops.returning_customer_count(clean_receipts(spark, data_dir), threshold, min_count)


def global_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returning customers over all customer names, and churn."""
    return ops.global_retention(returning_customer_count(spark, data_dir), customer_count(spark, data_dir))


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who bought in each month, oldest month first."""
    return ops.monthly_active_customers(clean_receipts(spark, data_dir))


def monthly_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per month."""
    return ops.monthly_unique_customers(clean_receipts(spark, data_dir))


def lost_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers active in the previous observed month but absent this month."""
    return ops.lost_customers(_active(spark, data_dir))


def monthly_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn and retention between consecutive observed months."""
    return ops.monthly_churn(_active(spark, data_dir))


def churn_rates_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly churn and retention as label and rate rows."""
    return ops.churn_rates_long(monthly_churn(spark, data_dir))


def assign_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each named receipt with its month, its customer's first month and the months between."""
    return ops.assign_cohorts(clean_receipts(spark, data_dir))


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per cohort and month index."""
    return ops.cohort_counts(_active(spark, data_dir))


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """New customers per month."""
    return ops.cohort_sizes(cohort_counts(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each cohort still buying at each month index."""
    return ops.cohort_retention(cohort_counts(spark, data_dir))


def cohort_matrix(spark: SparkSession, data_dir: str, indexes=range(24)) -> DataFrame:
    """Cohort retention pivoted to one column per month index."""
    return ops.cohort_matrix(cohort_retention(spark, data_dir), indexes)


def new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and returning customers per month, plus walk-in receipts."""
    return ops.new_vs_returning(ops.monthly_activity(clean_receipts(spark, data_dir)))


def customer_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per province and city, from each customer's latest snapshot."""
    raw = read_customer_exports(spark, data_dir)
    latest = cleaning.keep_latest(
        raw, "customer_id",
        [F.col("export_file").desc(), F.col("customer_name"), F.col("phone"), F.col("email"), F.col("address")],
    )
    return ops.customer_geography(latest)


def customer_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer names in ascending order, for the order form's customer picker."""
    return ops.customer_roster(clean_customers(spark, data_dir))


def customer_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer records with a missing id or name."""
    return cleaning.customer_violations(clean_customers(spark, data_dir))


def distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer names on clean receipts, walk-ins (NULL) included."""
    return clean_receipts(spark, data_dir).select("customer_name").distinct()


def visit_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between each named customer's visits: count, mean, median and longest gap."""
    return ops.visit_intervals(clean_receipts(spark, data_dir))


def customer_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """New customers per month and source, and how many of them another customer referred."""
    return ops.customer_acquisition(read_signup_cards(spark, data_dir), read_customer_exports(spark, data_dir))


def recent_customer_spend(spark: SparkSession, data_dir: str, span: int = 90) -> DataFrame:
    """What each customer had spent in the ``span`` days before every visit day."""
    return ops.recent_customer_spend(clean_receipts(spark, data_dir), span)


def misspelt_customer_names(spark: SparkSession, data_dir: str, max_distance: int = 2) -> DataFrame:
    """The customer records probably meant by names on receipts that no record has."""
    return names.misspelt_customer_names(clean_receipts(spark, data_dir), clean_customers(spark, data_dir), max_distance)
