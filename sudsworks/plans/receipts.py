"""Receipt loading, lookups and export audits."""

from __future__ import annotations

from collections.abc import Sequence
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sudsworks.operators import audit, cleaning, sharing
from sudsworks.operators import revenue as revenue_ops
from sudsworks.plans.common import clean_customers, clean_receipts
from sudsworks.plans.warehouse import publish_tables
from sudsworks.sources import read_holiday_calendar, read_pos_receipts, read_receipt_csv_folder


def load_receipts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Clean every receipt export line and write the ``receipts`` table, replacing the old one.

    Rows are sorted by time within each file, so date filters on the stored
    table skip whole row groups.
    """
    publish_tables(spark, {"receipts": clean_receipts(spark, data_dir)}, root,
                   sort_within={"receipts": ["timestamp"]})
    return spark.table("receipts")


def import_receipt_csvs(spark: SparkSession, folder: str) -> DataFrame:
    """Clean receipts from a folder of the till's CSV export files; these do not name their store."""
    return cleaning.clean_receipts(read_receipt_csv_folder(spark, folder)).drop("store_id")


def load_customers(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Clean every customer snapshot and write the ``customers`` table, replacing the old one."""
    publish_tables(spark, {"customers": clean_customers(spark, data_dir)}, root)
    return spark.table("customers")


def refresh_warehouse(spark: SparkSession, data_dir: str, root: str | None = None, repaired: bool = False) -> DataFrame:
    """Rebuild customers, receipts, expenses and items together; report their row counts.

    All four tables are written before any is switched, so a failing job (for
    example a ledger value the strict expense load cannot read) leaves every
    stored table as it was. ``repaired`` takes the expenses from the stored, repaired ledger.
    """
    from sudsworks.plans.expenses import typed_expenses
    from sudsworks.plans.orders import current_catalog

    frames = {
        "expenses": typed_expenses(spark, data_dir, root, repaired),  # first, as its strict checks are the likeliest to fail
        "items": current_catalog(spark, data_dir),
        "customers": clean_customers(spark, data_dir),
        "receipts": clean_receipts(spark, data_dir),
    }
    return publish_tables(spark, frames, root, sort_within={"receipts": ["timestamp"]})


def filter_by_date(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Clean receipts with ``start <= timestamp < end``; ``None`` bounds are open."""
    return revenue_ops.filter_by_date(clean_receipts(spark, data_dir), start, end).select(
        "timestamp", "receipt_id", "gross_sales", "customer_name", "store_id")


def search_transactions(spark: SparkSession, data_dir: str, names: Sequence[str] = (), start=None,
                        end=None) -> DataFrame:
    """Transactions of chosen customers in a closed date range, newest first."""
    return revenue_ops.search_transactions(clean_receipts(spark, data_dir), names, start, end)


def receipt_domain_violations(spark: SparkSession, data_dir: str, payments=cleaning.DEFAULT_PAYMENTS,
                              cashiers: Sequence[str] = ()) -> DataFrame:
    """Receipt lines with a payment type or cashier outside the allowed values."""
    return cleaning.receipt_domain_violations(read_pos_receipts(spark, data_dir), payments, cashiers)


def receipt_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts whose export lines disagree across files."""
    return audit.receipt_conflicts(read_pos_receipts(spark, data_dir))


def revenue_restatements(spark: SparkSession, data_dir: str, close_days: int = 5) -> DataFrame:
    """How each month's revenue has changed since its books closed, ``close_days`` days into the next month."""
    return audit.revenue_restatements(read_pos_receipts(spark, data_dir), close_days)


def shareable_receipts(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Clean receipts for outside analysts, with a keyed code in place of the customer's name.

    Keep ``secret`` to give customers the same codes again; without one, each call makes its own.
    """
    names = read_pos_receipts(spark, data_dir).select("customer_name")
    return sharing.shareable_receipts(clean_receipts(spark, data_dir), names, secret or token_hex(32))


def late_receipts(spark: SparkSession, data_dir: str, max_lag_days: int = 35) -> DataFrame:
    """Receipts first exported more than ``max_lag_days`` after the sale."""
    return audit.late_receipts(read_pos_receipts(spark, data_dir), max_lag_days)


def receipt_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt names matched to customer records, exactly or after normalisation."""
    return audit.receipt_name_resolution(clean_receipts(spark, data_dir), clean_customers(spark, data_dir))


def read_holidays(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """One year's public holidays."""
    cal = read_holiday_calendar(spark, data_dir)
    return cal.filter(F.col("year") == year).select(F.col("holiday_date").alias("date"), "name")


def overview_counts(spark: SparkSession, data_dir: str, as_of=None, opened=revenue_ops.OPENING_DAY) -> DataFrame:
    """Days open, customer records and receipts, for the overview page.

    ``as_of`` stands in for today. When it is not given, the date of the latest
    receipt (the data's "last updated" mark) is used, so reruns agree.
    """
    receipts = clean_receipts(spark, data_dir)
    counts = receipts.agg(
        F.count(F.lit(1)).alias("n_receipts"), F.max(F.to_date("timestamp")).alias("_last_day"))
    customers = clean_customers(spark, data_dir).agg(F.count(F.lit(1)).alias("n_customers"))
    today = F.lit(as_of).cast("date") if as_of is not None else F.col("_last_day")
    return counts.select("*", customers.scalar().alias("n_customers")).select(
        F.datediff(today, F.lit(opened).cast("date")).cast("int").alias("days_open"),
        F.col("n_customers").cast("bigint"),
        F.col("n_receipts").cast("bigint"),
    )
