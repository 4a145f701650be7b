"""Token ids in files of length-delimited binary records, with an offset index beside each file.

A data file (`.rec`) is a sequence of records: the payload's length (unsigned 64-bit), that field's
masked checksum (32-bit), the payload (token ids, unsigned, of 16 bits each if the vocabulary allows it
and else of 32), and the payload's masked checksum. All numbers are little-endian. A checksum is CRC-32, rotated right by 15 bits, plus a constant,
so that checksums of data that hold checksums stay useful. The index (`.idx`) has for each record the
key, the byte offset and the number of ids, 8 bytes each: a reader can shuffle the index and seek.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sudsworks.llm.common import new_folder, read, stored
from sudsworks.llm.tokens import encoder, tokenizer_file

MASK = 0xA282EAD8
NO_KEY = -(2**63)
INDEX = np.dtype([("key", "<i8"), ("offset", "<u8"), ("ids", "<u8")])


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + MASK) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_checksum(length)), payload, struct.pack("<I", masked_checksum(payload))))


def read_record(file, offset: int) -> bytes:
    """The payload of the record at `offset`; raises `ValueError` if a checksum does not fit."""
    file.seek(offset)
    head = file.read(12)
    if len(head) < 12 or struct.unpack("<I", head[8:])[0] != masked_checksum(head[:8]):
        raise ValueError(f"damaged record length at byte {offset}")
    size = struct.unpack("<Q", head[:8])[0]
    body = file.read(size + 4)
    if len(body) < size + 4 or struct.unpack("<I", body[size:])[0] != masked_checksum(body[:size]):
        raise ValueError(f"damaged record at byte {offset}")
    return body[:size]


def write_records(df: DataFrame, key: str, text: str, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Write the ids of every text, each followed by `end_id`, in ascending order of `key`; return the list of files.

    The list has `part` (files in order), `path` without ending, `records` and `ids`. A null text is an empty
    one; a null key comes first; rows with equal keys follow each other in any order. A task that runs
    again writes new files, and the list names those of the run that counted.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context, words, end = TaskContext.get(), encoder(tokenizer), struct.pack("<I", end_id)
        width = "<u2" if max(words.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        path = f"{folder}/part-{context.partitionId():06d}-{context.taskAttemptId()}"
        store, at = fs.FileSystem.from_uri(path)
        store.create_dir(at.rpartition("/")[0], recursive=True)
        index, offset, total = [], 0, 0
        with store.open_output_stream(f"{at}.rec", buffer_size=1 << 20) as out:
            batch = first
            while batch is not None:
                for k, t in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    ids = np.frombuffer(words.encode(t.as_py()) + end, "<u4").astype(width)
                    record, n = frame(ids.tobytes()), len(ids)
                    out.write(record)
                    index.append((NO_KEY if k is None else k, offset, n))
                    offset, total = offset + len(record), total + n
                batch = next(batches, None)
        with store.open_output_stream(f"{at}.idx") as out:
            out.write(np.array(index, dtype=INDEX).tobytes())
        yield pa.RecordBatch.from_pydict({"part": [context.partitionId()], "path": [path], "records": [len(index)], "ids": [total]})

    ordered = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key")
    return stored(ordered.mapInArrow(write, "part long, path string, records long, ids long"), "record-files")


def read_records(files: DataFrame) -> DataFrame:
    """Every record of the listed files: `key`, `start` (ids in all records before it) and `ids` (binary, 32 bits each), checksums verified."""

    def whole(payload: bytes, n: int) -> bytes:
        return np.frombuffer(payload, f"<u{len(payload) // n}").astype("<u4").tobytes()

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            store, at = fs.FileSystem.from_uri(row["path"])
            with store.open_input_stream(f"{at}.idx") as file:
                index = np.frombuffer(file.read(), dtype=INDEX)
            starts = row["before"] + np.cumsum(index["ids"]).astype("i8") - index["ids"].astype("i8")
            with store.open_input_file(f"{at}.rec") as file:
                for i in range(0, len(index), 500):
                    part = index[i : i + 500]
                    keys = pa.array(part["key"], mask=part["key"] == NO_KEY)
                    payloads = pa.array([whole(read_record(file, int(r["offset"])), int(r["ids"])) for r in part], pa.binary())
                    yield pa.RecordBatch.from_arrays([keys, pa.array(starts[i : i + 500]), payloads], ["key", "start", "ids"])

    before = F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # one row for each file
    listed = files.select("path", F.coalesce(before, F.lit(0)).alias("before"))
    return listed.repartition(max(1, files.count())).mapInArrow(load, "key long, start long, ids binary")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records in `doc_id` order, read them back, and report each one's place and checksum."""
    documents = read(spark, data_dir, "documents")
    files = write_records(documents, "doc_id", "text", tokenizer_file(), 2, new_folder(spark, "records"))
    return read_records(files).select(F.col("key").alias("doc_id"), "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
