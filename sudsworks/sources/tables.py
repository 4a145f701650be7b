"""Parquet landing tables of the raw exports.

Each raw input lands as a Parquet table named after it inside one data folder
(``<data_dir>/<name>.parquet``). Reading through the declared schema keeps the
scan's column pruning and filter pushdown, and fails fast if a column changed type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sudsworks.schemas import RAW_TABLES


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw table ``name`` from ``data_dir`` with its declared schema."""
    schema = RAW_TABLES[name]
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_pos_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "pos_receipts")


def read_customer_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "customer_exports")


def read_expense_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "expense_sheets")


def read_order_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "order_requests")


def read_catalog_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "catalog_items")


def read_holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "holiday_calendar")


def read_machine_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "machine_cycles")


def read_signup_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "signup_cards")
