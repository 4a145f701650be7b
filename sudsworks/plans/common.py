"""Inputs shared by the jobs: the clean tables derived from the raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sudsworks.operators import cleaning
from sudsworks.sources import (
    read_customer_exports,
    read_expense_sheets,
    read_pos_receipts,
)


class SettledFolder(str):
    """A data folder that holds clean receipts in place of the raw lines, for a run of many reports."""


def clean_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean receipts: one typed row per receipt, as the load job writes them."""
    if isinstance(data_dir, SettledFolder):
        return spark.read.parquet(f"{data_dir}/clean_receipts.parquet")
    return cleaning.clean_receipts(read_pos_receipts(spark, data_dir))


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean customer records: one row per customer id, names title-cased."""
    return cleaning.clean_customers(read_customer_exports(spark, data_dir))


def ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every expense line, typed leniently with null-item lines kept (the cash-flow input)."""
    return cleaning.clean_expenses(read_expense_sheets(spark, data_dir), keep_null_items=True)


def page_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expense lines as the expenses page shows them: lenient typing, lines with an item."""
    return cleaning.clean_expenses(read_expense_sheets(spark, data_dir))
