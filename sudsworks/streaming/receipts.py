"""Structured Streaming ingest of receipt exports, with derived tables kept current.

Export files land in a folder as they are produced, in the raw ``pos_receipts`` layout. A
file-source stream reads them with the declared schema; each micro-batch is cleaned exactly as
the full load cleans it, and ``foreachBatch`` upserts it into the stored receipts. These lie by month of
sale, and so do the tables derived from them: an upsert reads and rewrites only the months
whose receipts arrived, and a late line simply takes part in the upsert of its month.

Spark's checkpoint records which files were read, so a restart resumes where the stream stopped; a batch
that runs again changes nothing. A line that fails validation (an unreadable time or amount,
an unknown payment type) fails the batch and so stops the stream; it is never skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sudsworks.functions import count_distinct_with_null
from sudsworks.operators import cleaning
from sudsworks.operators.customers import add_up_visits, described_profiles, monthly_visits
from sudsworks.plans.incremental import clean_receipt_batch, receipts_table
from sudsworks.schemas import POS_RECEIPTS

TOTAL = "decimal(28,2)"


def receipt_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw receipt export lines from the Parquet files landing in ``landing_dir``."""
    reader = spark.readStream.schema(POS_RECEIPTS).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def store_daily_revenue(receipts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per store and day: revenue, receipts and customers (walk-ins as one)."""
    return receipts.groupBy(*by, "store_id", F.to_date("timestamp").alias("day")).agg(
        F.sum("gross_sales").cast(TOTAL).alias("revenue"),
        F.count(F.lit(1)).alias("n_receipts"),
        count_distinct_with_null(F.col("customer_name")).alias("n_customers"),
    )


class ReceiptIngest:
    """Clean receipts, revenue per store and day, and customer profiles, all kept under ``state_dir``.

    Profiles are stored as one row per customer and month, and added up when they are read.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark, self.state_dir = spark, state_dir.rstrip("/")
        self.receipts = receipts_table(spark, f"{self.state_dir}/receipts", {
            "store_days": lambda rows: store_daily_revenue(rows, by=["part"]),
            "customer_months": lambda rows: monthly_visits(rows, month="part"),
        })

    def upsert(self, batch: DataFrame, epoch: int) -> None:
        """``foreachBatch`` body: merge the lines of one micro-batch.

        Streams plan their queries without adaptive execution. The union makes this one of the session's own, so that
        the number of tasks and files follows from the size of the batch.
        """
        batch = self.spark.createDataFrame([], batch.schema).union(batch)
        self.receipts.merge(clean_receipt_batch(batch), batch)

    def start(self, landing_dir: str, files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
        """Start the stream; with ``available_now`` it stops once every landed file is processed."""
        writer = receipt_stream(self.spark, landing_dir, files_per_trigger).writeStream.foreachBatch(self.upsert).option(
            "checkpointLocation", f"{self.state_dir}/checkpoint")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def receipts_table(self) -> DataFrame | None:
        stored = self.receipts.table()
        return None if stored is None else stored.select(*cleaning.RECEIPT_COLUMNS)

    def daily_table(self) -> DataFrame | None:
        stored = self.receipts.table("store_days")
        return None if stored is None else stored.drop("part")

    def profiles_table(self) -> DataFrame | None:
        stored = self.receipts.table("customer_months")
        return None if stored is None else described_profiles(add_up_visits(stored))
