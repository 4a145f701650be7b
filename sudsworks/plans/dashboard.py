"""The nightly run that stores the results behind the dashboard's pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sudsworks.plans import customers, expenses, receipts, revenue
from sudsworks.plans.common import SettledFolder, clean_receipts
from sudsworks.plans.warehouse import new_run_folder, publish_tables, remove_folder
from sudsworks.sources import read_customer_exports, read_expense_sheets

REPORTS = (
    receipts.overview_counts, expenses.lifetime_net, expenses.balance_sheet, customers.client_directory,
    revenue.sales_totals, revenue.daily_averages, revenue.latest_day_totals, revenue.latest_day_deltas,
    revenue.daily_summary, revenue.rolling_revenue, revenue.rolling_loads, revenue.calendar_totals,
    customers.global_retention, customers.monthly_churn, customers.monthly_unique_customers, revenue.peak_hours,
    customers.cohort_sizes, customers.cohort_retention, expenses.clean_expenses, expenses.expense_totals,
    expenses.monthly_cost_by_category, expenses.cost_by_category,
)


#: What the reports read of the clean receipts. Other columns are not computed, so a bad value there fails no report.
RECEIPT_COLUMNS = (
    "timestamp", "receipt_id", "gross_sales", "discounts", "customer_name",
    "n_fold", "n_detergent", "n_fabcon", "n_bleach", "is_titan", "is_full_load",
)


def settled_inputs(spark: SparkSession, data_dir: str) -> SettledFolder:
    """A new folder with the clean receipts and all customer and ledger lines.

    Reports give the same from it as from ``data_dir``. The receipts are cleaned once, not for each report, and exports
    that arrive meanwhile do not reach them.
    """
    folder = SettledFolder(new_run_folder(spark, "dashboard-inputs"))
    inputs = {
        "clean_receipts": clean_receipts(spark, data_dir).select(*RECEIPT_COLUMNS),
        "customer_exports": read_customer_exports(spark, data_dir),
        "expense_sheets": read_expense_sheets(spark, data_dir),
    }
    for name, df in inputs.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def publish_dashboard_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Compute every report of the dashboard and store each as a table of its name, all or none; returns their row counts."""
    folder = settled_inputs(spark, data_dir)
    try:
        return publish_tables(spark, {report.__name__: report(spark, folder) for report in REPORTS}, root)
    finally:
        remove_folder(spark, folder)
