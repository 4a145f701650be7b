"""Payment types and cashiers outside the allowed values, on made-up lines."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sudsworks.operators import cleaning
from sudsworks.sources import read_pos_receipts


def lines(spark, small_dir, *rows):
    one = read_pos_receipts(spark, small_dir).filter("status = 'Closed'").limit(1)
    made = spark.createDataFrame(rows, "receipt_number string, payment_type string, cashier_name string, status string")
    return made.crossJoin(one.drop(*made.columns)).select(*one.columns)


def test_bad_values_are_listed_and_fail_the_load(spark, small_dir):
    raw = lines(spark, small_dir, ("1", "Cash", "Ana", "Closed"), ("2", "Cheque", "Eve", "Closed"), ("3", None, None, "Closed"), ("4", "Cheque", "Eve", "Cancelled"))
    found = {tuple(r)[::2] + (r["value"],) for r in cleaning.receipt_domain_violations(raw, cashiers=["Ana"]).select("receipt_number", "export_file", "column_name", "value").collect()}
    assert found == {("2", "payment_type", "Cheque"), ("2", "cashier_name", "Eve")}
    assert cleaning.receipt_domain_violations(raw).count() == 1
    with pytest.raises(PySparkException):
        cleaning.clean_receipts(raw).collect()
    assert cleaning.clean_receipts(raw.filter(F.col("receipt_number") != "2")).count() == 2
