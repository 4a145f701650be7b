"""Expense loading and the finance reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sudsworks.operators import cleaning, finance
from sudsworks.operators import revenue as revenue_ops
from sudsworks.plans.common import clean_receipts, ledger_lines, page_expenses
from sudsworks.plans.warehouse import publish_tables, scan_table
from sudsworks.sources import read_expense_sheets


#: Stored tables of a repaired ledger: the lines that can be loaded, and those to correct by hand.
REPAIRED, SET_ASIDE = "repaired_ledger", "ledger_lines_set_aside"


def typed_expenses(spark: SparkSession, data_dir: str, root: str | None = None, repaired: bool = False) -> DataFrame:
    """Strictly typed expense lines (lazy): computing a bad value fails the job. ``repaired`` reads the stored, repaired ledger."""
    lines = scan_table(spark, REPAIRED, root) if repaired else read_expense_sheets(spark, data_dir)
    return cleaning.type_expenses(lines)


def load_expenses(spark: SparkSession, data_dir: str, root: str | None = None, repaired: bool = False) -> DataFrame:
    """Strict load of every ledger line into the ``expenses`` table.

    Every line is validated before anything is written; one unreadable date,
    quantity or cost fails the whole load and leaves the stored table as it was.
    With ``repaired`` the lines come from the ledger that ``repair_expense_ledger`` stored.
    """
    publish_tables(spark, {"expenses": typed_expenses(spark, data_dir, root, repaired)}, root)
    return spark.table("expenses")


def repair_expense_ledger(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store the ledger with its values mended so that the strict load can read it; returns the lines.

    Lines beyond repair are stored as they are in a table of their own, for correction by hand. Afterwards
    ``load_expenses`` and ``refresh_warehouse`` succeed with ``repaired=True``.
    """
    good, bad = cleaning.repair_expenses(read_expense_sheets(spark, data_dir))
    publish_tables(spark, {REPAIRED: good, SET_ASIDE: bad}, root)
    return spark.table(REPAIRED)


def expense_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger values that make the strict load fail, so that they can be corrected."""
    return cleaning.expense_violations(read_expense_sheets(spark, data_dir))


def itemized_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly typed expense rows that name an item."""
    return typed_expenses(spark, data_dir).filter(F.col("item_name").isNotNull())


def clean_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient typing for the expenses page, newest date first."""
    return finance.newest_first(page_expenses(spark, data_dir))


def read_expense_tabs(spark: SparkSession, data_dir: str, caps: dict[str, int | None] | None = None) -> DataFrame:
    """Chosen ledger tabs, each up to a cap of data lines; ``None`` reads every tab uncapped."""
    return cleaning.read_expense_tabs(read_expense_sheets(spark, data_dir), caps)


def monthly_cash_flow(spark: SparkSession, data_dir: str, how: str = "inner") -> DataFrame:
    """Monthly revenue against monthly expenses."""
    return finance.monthly_cash_flow(clean_receipts(spark, data_dir), ledger_lines(spark, data_dir), how)


def balance_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cash flow with daily revenue series and the sign of the net, newest month first."""
    receipts = clean_receipts(spark, data_dir)
    flow = finance.monthly_cash_flow(receipts, ledger_lines(spark, data_dir), "inner")
    return finance.balance_sheet(flow, revenue_ops.monthly_daily_series(receipts))


def lifetime_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, cost and their difference over all time."""
    return finance.lifetime_net(clean_receipts(spark, data_dir), ledger_lines(spark, data_dir))


def monthly_cost_by_category(spark: SparkSession, data_dir: str, since=finance.DEFAULT_SINCE) -> DataFrame:
    """Expense cost per month and category since a cut-off date."""
    return finance.monthly_cost_by_category(page_expenses(spark, data_dir), since)


def cost_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expense cost per category over all dates."""
    return finance.cost_by_category(page_expenses(spark, data_dir))


def expense_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total expenses, the latest month, its name and its cost."""
    return finance.expense_totals(page_expenses(spark, data_dir))
