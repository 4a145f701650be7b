"""Incremental upserts of newly arrived export files into stored, partitioned tables.

Receipts are stored by month of sale, customers by a hash of their id. A merge cleans all new
files in one pass, reads only the partitions that they touch, keeps each key's row from the
greatest export file, and writes those partitions anew. There is room for two versions of each partition: the one that
readers see, and the next. A merge takes three steps:

1. the new rows go to a folder of their own, then the names of their files,
2. the next versions of the touched partitions are written, those of derived tables too,
3. the file names join the list of merged files, which also says which versions are to be read from now on.

A merge stopped in the first step has changed nothing; one stopped later is finished, from what the
first step wrote, before the next begins. Each step can run again without harm.

New rows are dealt out by their key before anything else is done with them, so the work is spread evenly, however few files hold
them. Of the stored rows only the keys are dealt out, to find those that new rows replace; the rest of a touched partition is
copied once, as it lies.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sudsworks.functions import month_of
from sudsworks.operators import cleaning
from sudsworks.plans.warehouse import merged_folder
from sudsworks.sources import read_customer_exports, read_pos_receipts

CUSTOMER_PARTS = 16
#: So many keys, some tens of MB, may be copied to every executor.
FEW_KEYS = 1_000_000
PENDING_FILES = "export_file string, batch string"
#: ``number`` counts the merges. Partitions named in ``second`` are to be read in their second version, all others in their first.
MERGED_FILES = f"{PENDING_FILES}, number long, second array<string>"


def _part_in(values: set[str | None]) -> Column:
    """Whether the row's partition is one of ``values``, NULL included."""
    found = F.col("part").cast("string").isin([v for v in values if v is not None])
    return F.coalesce(found, F.lit(None in values))


class UpsertTable:
    """A stored table with one row for each ``key``, in partitions named by the column ``part``.

    ``derived`` names further tables kept beside it: each function takes the rows of some
    partitions and returns what its own partitions of the same names hold.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, part: Column,
                 derived: dict[str, Callable[[DataFrame], DataFrame]] | None = None):
        self.spark, self.path, self.key, self.part = spark, path.rstrip("/"), key, part
        self.derived = derived or {}

    def _read(self, name: str, schema: str | None = None) -> DataFrame | None:
        """The files under ``name``; None if there are none."""
        try:
            return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(f"{self.path}/{name}")
        except AnalysisException as e:
            if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return None

    def _state(self) -> tuple[int, set[str | None]]:
        """How many merges there were, and the partitions to be read in their second version."""
        done = self._read("merged_files", MERGED_FILES)
        if done is None:
            return 0, set()
        last = done.agg(F.count(F.lit(1)).alias("files"), F.max("number").alias("number"), F.max_by("second", "number").alias("second")).first()
        if last.files and last.number is None:
            raise ValueError(f"{self.path} was written by an earlier version of this library: merge into a new folder")
        return last.number or 0, set(last.second or [])

    def _version(self, name: str, second: set[str | None]) -> DataFrame | None:
        """The rows of a table, with the partitions ``second`` in their second version and all others in their first."""
        stored = self._read(name)
        return None if stored is None else stored.filter((F.col("version") == F.when(_part_in(second), 2).otherwise(1)) & F.col("live")).drop("version", "live")

    def table(self, name: str = "rows") -> DataFrame | None:
        """The rows of the table, or of a derived one; None before the first merge."""
        number, second = self._state()
        return self._version(name, second) if number else None

    def unmerged(self, raw: DataFrame) -> DataFrame:
        """The lines of ``raw`` whose export file was not merged yet."""
        self.finish()
        done = self._read("merged_files", MERGED_FILES)
        return raw if done is None else raw.join(done, "export_file", "left_anti")

    def merge(self, rows: DataFrame, files: DataFrame) -> None:
        """Upsert ``rows`` (one for each key, with their ``export_file``); ``files`` lists the export files they come from."""
        self.finish()
        batch = files.select("export_file").distinct().coalesce(1).withColumn("batch", F.lit(uuid.uuid4().hex)).persist()
        if not batch.isEmpty():
            new = rows.withColumn("part", self.part)
            new.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("part").parquet(f"{self.path}/pending")
            batch.write.mode("overwrite").parquet(f"{self.path}/pending_files")
        batch.unpersist()
        self.finish()

    def finish(self) -> None:
        """Take in the new rows of a merge that is prepared but not listed yet, if there is one."""
        batch, done = self._read("pending_files", PENDING_FILES), self._read("merged_files", MERGED_FILES)
        if batch is not None and done is not None:
            batch = batch.join(done, "batch", "left_anti")
        if batch is None or batch.isEmpty():
            return
        new, (number, second) = self._read("pending"), self._state()
        if new is not None:
            second = second ^ self._write_next(new, second)
        versions = F.array(*[F.lit(p) for p in second]).cast("array<string>")
        listed = batch.select("export_file", "batch", F.lit(number + 1).cast("long").alias("number"), versions.alias("second"))
        listed.coalesce(1).write.mode("append").parquet(f"{self.path}/merged_files")

    def _write_next(self, new: DataFrame, second: set[str | None]) -> set[str | None]:
        """Write the next version of the partitions that ``new`` touches, in all tables, and return their names."""
        name, stored, content = F.col("part").cast("string").alias("part"), self._version("rows", second), new
        parts = {r.part for r in new.select(name).distinct().collect()}  # months of trading, or hash values
        if stored is not None:
            met = self._met(stored, new).persist()
            # a receipt whose date was corrected may leave another partition
            met_in = met.groupBy(name).agg(F.count_if("newer").alias("replaced"), F.count_if(~F.col("newer")).alias("outdated")).collect()
            parts |= {r.part for r in met_in if r.replaced}
            kept = self._without(stored.filter(_part_in(parts)), met.filter("newer"), sum(r.replaced for r in met_in))
            content = kept.unionByName(self._without(new, met.filter("not newer"), sum(r.outdated for r in met_in)))
        self._write("rows", content, parts, second)
        if stored is not None:
            met.unpersist()
        rows = self._version("rows", second ^ parts).filter(_part_in(parts))
        for table, derive in self.derived.items():
            self._write(table, derive(rows), parts, second)
        return parts

    def _write(self, name: str, rows: DataFrame, parts: set[str | None], second: set[str | None]) -> None:
        """Write ``rows`` as the partitions ``parts`` of a table, in the version that is not read now."""
        # a row that is not live stands in each partition, so that one left empty is overwritten as well
        names = F.array(*[F.lit(p).cast(rows.schema["part"].dataType) for p in parts])
        marks = self.spark.range(1).coalesce(1).select(F.explode(names).alias("part"), F.lit(False).alias("live"))
        marked = rows.withColumn("live", F.lit(True)).unionByName(marks, allowMissingColumns=True)
        marked = marked.withColumn("version", F.when(_part_in(second), 1).otherwise(2))
        marked.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("version", "part").parquet(f"{self.path}/{name}")

    def _met(self, stored: DataFrame, new: DataFrame) -> DataFrame:
        """The keys that are both stored and new, the partition they are stored in, and whether the new row is the ``newer`` one."""
        file = F.coalesce("export_file", F.lit(""))
        old = stored.select(F.col(self.key).alias("met"), "part", file.alias("old_file"))
        come = new.select(F.col(self.key).alias("come"), file.alias("new_file"))
        return old.join(come, F.col("met").eqNullSafe(F.col("come"))).select("met", "part", (F.col("new_file") >= F.col("old_file")).alias("newer"))

    def _without(self, rows: DataFrame, met: DataFrame, count: int) -> DataFrame:
        """``rows`` without the ``count`` keys in ``met``. Up to ``FEW_KEYS`` go to the rows, which then stay where they are."""
        if not count:
            return rows
        keys = met.select("met")
        return rows.join(F.broadcast(keys) if count <= FEW_KEYS else keys, F.col(self.key).eqNullSafe(F.col("met")), "left_anti")


def clean_receipt_batch(raw: DataFrame) -> DataFrame:
    """Clean receipt lines as the full load does, keeping the winning export file."""
    lines = cleaning.latest_receipt_lines(cleaning.drop_cancelled(raw).repartition("receipt_number"))
    return cleaning.type_receipt_lines(cleaning.count_items(lines), extra=["export_file"])


def receipts_table(spark: SparkSession, path: str, derived: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> UpsertTable:
    """Clean receipts by month of sale."""
    return UpsertTable(spark, path, "receipt_id", month_of(F.col("timestamp")), derived)


def merge_receipt_exports(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Upsert the receipt export files not yet merged into the stored receipts, and return these.

    ``store`` is the merged table's folder. By default it lies in the warehouse, one for each ``data_dir``.
    """
    table = receipts_table(spark, store or merged_folder(spark, "receipts", data_dir))
    raw = table.unmerged(read_pos_receipts(spark, data_dir))
    table.merge(clean_receipt_batch(raw), raw)
    stored = table.table()
    return (clean_receipt_batch(raw).limit(0) if stored is None else stored).select(*cleaning.RECEIPT_COLUMNS)


def merge_customer_exports(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Upsert the customer snapshots not yet merged into the stored customers, and return these.

    ``store`` works as in ``merge_receipt_exports``.
    """
    path = store or merged_folder(spark, "customers", data_dir)
    table = UpsertTable(spark, path, "customer_id", F.pmod(F.hash("customer_id"), F.lit(CUSTOMER_PARTS)))
    raw = table.unmerged(read_customer_exports(spark, data_dir))
    clean = cleaning.clean_customers(raw.repartition("customer_id"), extra=["export_file"])
    table.merge(clean, raw)
    stored = table.table()
    return (clean.limit(0) if stored is None else stored).select(*cleaning.CUSTOMER_COLUMNS)
