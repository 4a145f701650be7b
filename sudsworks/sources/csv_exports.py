"""Readers for the shop's CSV exports, landing them in the raw table layouts.

The POS writes one receipt CSV per store and month and one customer CSV per
snapshot; the ledger is exported as one CSV per tab. These readers turn a
folder of such files into the same columns as the Parquet landing tables, so
every job downstream works on either.

Spark's CSV source applies one header to all files by position. Receipt exports may
order their columns differently from file to file, so they are read by header text instead.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sudsworks.schemas import CUSTOMER_EXPORT_COLUMNS

# Header of the POS receipt export -> raw column name.
RECEIPT_HEADERS: dict[str, str] = {
    "Date": "date_text",
    "Receipt number": "receipt_number",
    "Receipt type": "receipt_type",
    "Gross sales": "gross_sales",
    "Discounts": "discounts",
    "Net sales": "net_sales",
    "Taxes": "taxes",
    "Total collected": "total_collected",
    "Payment type": "payment_type",
    "Description": "description",
    "Dining option": "dining_option",
    "POS": "pos_name",
    "Store": "store_name",
    "Cashier name": "cashier_name",
    "Customer name": "customer_name",
    "Customer contacts": "customer_contacts",
    "Comment": "comment",
    "Status": "status",
}

# Headers that every receipt export must have.
NEEDED_HEADERS = (
    "Date", "Receipt number", "Receipt type", "Gross sales", "Discounts", "Total collected",
    "Payment type", "Description", "Cashier name", "Customer name", "Status",
)

# Ledger tab columns, by position.
EXPENSE_TAB_COLUMNS = ("date_text", "item", "note", "category", "subcategory", "quantity", "unit", "total_cost")


def read_receipt_csv_folder(spark: SparkSession, folder: str, store_id: int | None = None) -> DataFrame:
    """Read every receipt CSV in ``folder`` into the ``pos_receipts`` layout.

    Columns are found by each file's own header texts, so their order may differ from file to file
    and further ones are ignored. A file without one of ``NEEDED_HEADERS`` fails the job. An
    empty field is NULL; all others come back as written, line breaks and outer spaces included.
    A file holds one store's month and is read by one task.
    """

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        for name, written, content in ((r["name"], r["written"], r["content"]) for b in batches for r in b.to_pylist()):
            reader = csv.reader(io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", newline=""))
            place = {header: i for i, header in enumerate(next(reader, []))}
            if lacking := [h for h in NEEDED_HEADERS if h not in place]:
                raise ValueError(f"{name} lacks the columns {', '.join(lacking)}")
            filled = filter(None, reader)  # blank lines are no receipts
            while rows := list(islice(filled, 10_000)):
                columns = [[r[place[h]] or None if h in place and place[h] < len(r) else None for r in rows] for h in RECEIPT_HEADERS]
                arrays = [pa.array(c, pa.string()) for c in columns] + [pa.array([v] * len(rows), t) for v, t in ((name, pa.string()), (written, pa.timestamp("us")))]
                yield pa.RecordBatch.from_arrays(arrays, [*RECEIPT_HEADERS.values(), "export_file", "exported_at"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder).select(
        F.col("_metadata.file_name").alias("name"), F.col("modificationTime").cast("timestamp_ntz").alias("written"), "content")
    texts = ", ".join(f"{c} string" for c in RECEIPT_HEADERS.values())
    return files.mapInArrow(lines, f"{texts}, export_file string, exported_at timestamp_ntz").withColumn("store_id", F.lit(store_id).cast("bigint"))


def read_customer_csv_folder(spark: SparkSession, folder: str, multi_line: bool = True) -> DataFrame:
    """Read every customer snapshot CSV in ``folder``; the 16 columns are taken by position."""
    schema = StructType([StructField(c, StringType()) for c in CUSTOMER_EXPORT_COLUMNS])
    df = (
        spark.read.schema(schema).option("header", True).option("escape", '"')
        .option("multiLine", multi_line).option("pathGlobFilter", "*.csv").csv(folder)
    )
    return df.select(
        F.col("customer_id").try_cast("bigint").alias("customer_id"),
        *CUSTOMER_EXPORT_COLUMNS[1:],
        F.col("_metadata.file_name").alias("export_file"),
    )


def read_expense_csv_folder(spark: SparkSession, folder: str, store_id: int | None = None) -> DataFrame:
    """Read one CSV per ledger tab (``<tab>.csv``) into the ``expense_sheets`` layout.

    The first eight columns are taken by position. ``line_no`` is the line's
    position in its tab, the header being line 1; it is read from the file
    offsets of a single-partition-per-file scan, so it does not depend on task order.
    """
    schema = StructType([StructField(c, StringType()) for c in EXPENSE_TAB_COLUMNS])
    df = (
        spark.read.schema(schema).option("header", True).option("escape", '"')
        .option("multiLine", True).option("pathGlobFilter", "*.csv").csv(folder)
        .withColumn("_file", F.col("_metadata.file_name"))
        .withColumn("_start", F.col("_metadata.file_block_start"))
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    from pyspark.sql import Window

    order = Window.partitionBy("_file").orderBy("_start", "_seq")
    return df.select(
        F.lit(store_id).cast("bigint").alias("store_id"),
        F.regexp_replace("_file", r"\.csv$", "").alias("sheet"),
        (F.row_number().over(order) + 1).cast("int").alias("line_no"),
        *EXPENSE_TAB_COLUMNS,
    )


def read_holiday_csv(spark: SparkSession, folder: str, year: int) -> DataFrame:
    """Read ``<folder>/<year>.csv`` (columns ``date``, ``name``, ``kind``) as holiday rows."""
    schema = StructType([StructField(c, StringType()) for c in ("date", "name", "kind")])
    df = spark.read.schema(schema).option("header", True).csv(f"{folder.rstrip('/')}/{year}.csv")
    return df.select(
        F.to_date("date").alias("holiday_date"),
        "name",
        "kind",
        F.lit(year).cast("int").alias("year"),
    )
