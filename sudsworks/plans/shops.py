"""Reports on the shops themselves: machines, services sold, and stores compared."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sudsworks.operators import cleaning, machines, services, usage
from sudsworks.operators import stores as ops
from sudsworks.operators.revenue import OPENING_DAY
from sudsworks.plans.common import clean_receipts
from sudsworks.sources import read_catalog_items, read_expense_sheets, read_machine_cycles, read_pos_receipts


def service_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month by service, each item at the catalog price valid when it was sold."""
    return services.service_revenue(clean_receipts(spark, data_dir), read_catalog_items(spark, data_dir))


def machine_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """How busy each washer and dryer is per month, as a share of its shop's working time."""
    return machines.machine_utilization(read_machine_cycles(spark, data_dir))


def service_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long customers wait for a machine and for finished laundry, by shop and hour of sale."""
    return machines.service_times(clean_receipts(spark, data_dir), read_machine_cycles(spark, data_dir))


def unkeyed_machine_runs(spark: SparkSession, data_dir: str, max_gap_minutes: int = 60) -> DataFrame:
    """Machine runs without a keyed receipt, and the sale each one probably belongs to."""
    return usage.unkeyed_machine_runs(read_machine_cycles(spark, data_dir), clean_receipts(spark, data_dir), max_gap_minutes)


def peak_machines_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most washers and dryers running at once, per shop and hour."""
    return usage.peak_machines_in_use(read_machine_cycles(spark, data_dir))


def popular_item_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten item combinations sold most often per shop and month, estimated."""
    return services.popular_item_combinations(clean_receipts(spark, data_dir))


def store_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stores month by month: revenue per trading day, TITAN loads and walk-ins."""
    return ops.store_comparison(clean_receipts(spark, data_dir))


def price_change_effect(spark: SparkSession, data_dir: str, change_date=ops.PRICE_RISE) -> DataFrame:
    """Revenue per receipt and load mix per store in the months around a price change."""
    return ops.price_change_effect(clean_receipts(spark, data_dir), change_date)


def period_totals(spark: SparkSession, data_dir: str, start=OPENING_DAY, end=None, stores: Sequence[int] = ()) -> DataFrame:
    """Headline revenue and loads of a chosen period, for the chosen stores together and for each one."""
    return ops.period_totals(clean_receipts(spark, data_dir), start, end, stores)


def store_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each store has earned back all that was spent on it, its opening outlay included."""
    ledger = cleaning.clean_expenses(read_expense_sheets(spark, data_dir), keep_null_items=True, extra=["sheet"])
    return ops.store_payback(clean_receipts(spark, data_dir), ledger, read_pos_receipts(spark, data_dir))
