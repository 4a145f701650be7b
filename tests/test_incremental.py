"""Batch upserts and the receipt stream equal the full load, through restarts."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from sudsworks.operators import cleaning
from sudsworks.operators.customers import customer_profiles
from sudsworks.plans import incremental
from sudsworks.plans.common import clean_customers, clean_receipts
from sudsworks.sources import read_pos_receipts
from sudsworks.streaming import ReceiptIngest, store_daily_revenue


def same_rows(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def land(raw, folder, condition):
    raw.filter(condition).write.parquet(folder)


def early_exports(spark, small_dir, folder):
    """A data folder with only those receipt exports made before 2026."""
    raw = read_pos_receipts(spark, small_dir)
    land(raw, f"{folder}/early/pos_receipts.parquet", "exported_at < '2026-01-01'")
    return f"{folder}/early"


@pytest.mark.parametrize("stop_at", ["pending_files", "rows", "merged_files"])
def test_interrupted_merge_is_finished(spark, small_dir, tmp_path, monkeypatch, stop_at):
    early, store = early_exports(spark, small_dir, tmp_path), f"{tmp_path}/store"
    incremental.merge_receipt_exports(spark, early, store)
    write = DataFrameWriter.parquet

    def stops(self, path, *args, **kwargs):
        if path.endswith(f"store/{stop_at}"):
            raise InterruptedError
        return write(self, path, *args, **kwargs)

    with monkeypatch.context() as m, pytest.raises(InterruptedError):
        m.setattr(DataFrameWriter, "parquet", stops)
        incremental.merge_receipt_exports(spark, small_dir, store)
    assert same_rows(incremental.merge_receipt_exports(spark, small_dir, store), clean_receipts(spark, small_dir))


def test_second_merge_writes_no_rows(spark, small_dir, tmp_path, monkeypatch):
    first = incremental.merge_customer_exports(spark, small_dir, f"{tmp_path}/store").count()
    write = DataFrameWriter.parquet

    def only_lists(self, path, *args, **kwargs):
        assert path.endswith("_files")
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", only_lists)
    assert incremental.merge_customer_exports(spark, small_dir, f"{tmp_path}/store").count() == first


def test_customer_merge_equals_full_load(spark, odd_dir, tmp_path):
    assert same_rows(incremental.merge_customer_exports(spark, odd_dir, str(tmp_path)), clean_customers(spark, odd_dir))


def test_receipt_moved_to_another_month_is_not_doubled(spark, small_dir, tmp_path):
    line = read_pos_receipts(spark, small_dir).filter("status = 'Closed'").limit(1)
    ingest = ReceiptIngest(spark, str(tmp_path))
    for file, date in (("a_1", "1/31/25 9:00 PM"), ("a_2", "2/1/25 9:00 PM"), ("a_1", "1/31/25 9:00 PM")):
        ingest.upsert(line.withColumn("export_file", F.lit(file)).withColumn("date_text", F.lit(date)), 0)
    assert [str(r.timestamp) for r in ingest.receipts_table().collect()] == ["2025-02-01 21:00:00"]
    assert [str(r.day) for r in ingest.daily_table().collect()] == ["2025-02-01"]
    assert [r.n_transactions for r in ingest.profiles_table().collect()] == [1]


def test_stream_survives_restarts(spark, small_dir, tmp_path):
    raw, landing = read_pos_receipts(spark, small_dir), f"{tmp_path}/landing"
    ingest = ReceiptIngest(spark, f"{tmp_path}/state")
    land(raw, f"{landing}/early", "exported_at < '2026-01-01'")
    ingest.start(landing).awaitTermination()
    # a restart on the same checkpoint with more files resumes where it stopped
    land(raw, f"{landing}/late", "exported_at >= '2026-01-01'")
    ingest.start(landing).awaitTermination()
    ingest.start(landing).awaitTermination()
    expected = cleaning.clean_receipts(raw)
    assert same_rows(ingest.receipts_table(), expected)
    assert same_rows(ingest.daily_table(), store_daily_revenue(expected))
    assert same_rows(ingest.profiles_table(), customer_profiles(expected))


def test_stream_fails_on_a_bad_line(spark, small_dir):
    raw = read_pos_receipts(spark, small_dir)
    # a made-up corrupted line: the amount text cannot be read
    bad = raw.limit(1).withColumn("gross_sales", F.lit("twelve")).withColumn("status", F.lit("Closed"))
    run = tempfile.mkdtemp(prefix="stream-")
    bad.write.parquet(f"{run}/landing/bad")
    q = ReceiptIngest(spark, f"{run}/state").start(f"{run}/landing")
    try:
        q.awaitTermination()
        failed = False
    except Exception:
        failed = True
    assert failed


def test_merges_sort_only_what_was_dealt_out(spark, small_dir, capsys):
    incremental.clean_receipt_batch(read_pos_receipts(spark, small_dir)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Sort" in plan and "Sort" not in plan.split("Exchange")[1]


def test_merges_copy_stored_rows_without_dealing_them_out(spark, small_dir, tmp_path, monkeypatch):
    early, store = early_exports(spark, small_dir, tmp_path), f"{tmp_path}/store"
    incremental.merge_receipt_exports(spark, early, store)
    write, plans = DataFrameWriter.parquet, {}

    def notes_plan(self, path, *args, **kwargs):
        plans[path.rsplit("/", 1)[1]] = self._df._jdf.queryExecution().optimizedPlan().toString()
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", notes_plan)
    monkeypatch.setattr(incremental, "FEW_KEYS", 0)  # replaced keys are joined, not copied, here
    assert same_rows(incremental.merge_receipt_exports(spark, small_dir, store), clean_receipts(spark, small_dir))
    assert "Rebalance" not in plans["pending"] + plans["rows"]


def test_merges_prepare_only_new_rows(spark, small_dir, tmp_path):
    early, store = early_exports(spark, small_dir, tmp_path), f"{tmp_path}/store"
    incremental.merge_receipt_exports(spark, early, store)
    incremental.merge_receipt_exports(spark, small_dir, store)
    late = read_pos_receipts(spark, small_dir).filter("exported_at >= '2026-01-01'")
    assert spark.read.parquet(f"{store}/pending").count() == cleaning.clean_receipts(late).count()


def test_items_are_counted_after_lines_are_dealt_out(spark, small_dir, capsys):
    incremental.clean_receipt_batch(read_pos_receipts(spark, small_dir)).explain()
    after, before = capsys.readouterr().out.split("Exchange")
    assert "TITAN" in after and "TITAN" not in before


def test_store_of_an_earlier_version_is_refused(spark, small_dir, tmp_path):
    spark.createDataFrame([("made-up", "a")], "batch string, export_file string").write.parquet(f"{tmp_path}/merged_files")
    with pytest.raises(ValueError, match="earlier version"):
        incremental.merge_receipt_exports(spark, small_dir, str(tmp_path))
