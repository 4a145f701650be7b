"""Browsing the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sudsworks.plans.warehouse import list_tables, open_tables, scan_table as _scan


def _loaders():
    from sudsworks.plans.expenses import load_expenses
    from sudsworks.plans.orders import build_catalog
    from sudsworks.plans.receipts import load_customers, load_receipts

    return {"receipts": load_receipts, "customers": load_customers, "expenses": load_expenses,
            "items": build_catalog}


def scan_table(spark: SparkSession, data_dir: str, name: str = "receipts", root: str | None = None) -> DataFrame:
    """List the stored tables and return the rows of the one called ``name``.

    A table of the warehouse that was never stored is loaded from ``data_dir``
    first by its own load job.
    """
    stored = open_tables(spark, root) or list_tables(spark)
    loaders = _loaders()
    if name not in stored and name in loaders:
        loaders[name](spark, data_dir, root)
    return _scan(spark, name, root)
