"""CSV exports, sale times in zones with clock changes, and long chains of linked records."""

import csv
import random

import pytest
from pyspark.sql import functions as F

from sudsworks.functions import parse_pos_time
from sudsworks.operators.graph import connected_components, spread_join
from sudsworks.sources.csv_exports import NEEDED_HEADERS, RECEIPT_HEADERS, read_receipt_csv_folder


def write_csv(path, headers, *rows):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([headers, *[[r.get(RECEIPT_HEADERS.get(h), "") for h in headers] for r in rows]])


def test_receipt_csv_files_are_read_by_header(spark, tmp_path):
    # made-up receipt lines
    first = {"receipt_number": "3-1", "customer_name": ' Ana "Nan" Cruz\\ ', "description": "1 x Wash, 2 x Dry\r\n | NOTE: señora", "comment": "late"}
    second = {"receipt_number": "3-2", "customer_name": "Bo"}
    write_csv(tmp_path / "receipts_3_2025-03.csv", list(RECEIPT_HEADERS), first)
    write_csv(tmp_path / "receipts_3_2025-04.csv", ["Till version", *reversed(NEEDED_HEADERS)], second)
    a, b = read_receipt_csv_folder(spark, str(tmp_path), store_id=3).orderBy("receipt_number").collect()
    assert {c: a[c] for c in first} == first
    assert (a.store_id, a.export_file, a.status) == (3, "receipts_3_2025-03.csv", None)
    assert (b.receipt_number, b.customer_name, b.comment, b.export_file) == ("3-2", "Bo", None, "receipts_3_2025-04.csv")


def test_receipt_csv_without_a_column_fails(spark, tmp_path):
    write_csv(tmp_path / "receipts_3_2025-03.csv", NEEDED_HEADERS[1:], {"receipt_number": "3-1"})
    with pytest.raises(Exception, match="lacks the columns Date"):
        read_receipt_csv_folder(spark, str(tmp_path)).collect()


def test_sale_times_ignore_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("3/9/25 2:30 AM",), ("no time",)], "t string")
        rows = df.select(parse_pos_time(F.col("t"), strict=False).cast("string").alias("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r.t for r in rows] == ["2025-03-09 02:30:00", None]


def test_long_chain_is_one_group(spark):
    ids = random.Random(4).sample(range(1000), 300)
    links = spark.createDataFrame(list(zip(ids, ids[1:])) + [(2000, 2001)], "a long, b long")
    assert {(r.id, r.component) for r in connected_components(links).collect()} == {(i, min(ids)) for i in ids} | {(2000, 2000), (2001, 2000)}


def test_copies_for_a_spread_join_are_never_broadcast(spark, capsys):
    rows = spark.createDataFrame([(1, 5), (1, 6), (2, 7)], "key long, row long")
    facts = spark.createDataFrame([(1, "a")], "key long, fact string")
    joined = spread_join(rows, facts, "key", "row", "left")
    joined.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert {tuple(r) for r in joined.select("key", "row", "fact").collect()} == {(1, 5, "a"), (1, 6, "a"), (2, 7, None)}
