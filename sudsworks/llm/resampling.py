"""Drawing documents that resemble a target collection, by importance resampling.

Runs of words are hashed into buckets. A bucket's gain is the logarithm of how much more frequent it is in the target
texts than in all documents; a document's weight is the sum over its runs. Random noise of the Gumbel
distribution on top of the weights makes the highest scores a sample without replacement.

A bucket is the CRC-32 of a run's bytes. This checksum is linear over XOR: each byte contributes a number that depends only on
the byte and its distance from the end, and the length adds a constant. So the contributions of a whole batch of texts come
from one table, and one XOR over each run's span gives all checksums at once. Runs longer than
the table are folded block by block.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sudsworks.llm.common import read, stored
from sudsworks.llm.ordered import ranked

#: Distances from the end that the table covers, and so the length of a block.
REACH = 64
#: Bytes of text that are hashed at a time.
PIECE = 1 << 22
LETTERS = np.arange(256, dtype=np.uint8)
LETTERS[65:91] += 32
IN_WORD = np.zeros(256, bool)  # ASCII digits and letters, and every byte of other characters
for _a, _b in ((48, 58), (97, 123), (128, 256)):
    IN_WORD[_a:_b] = True


def _contributions() -> np.ndarray:
    """For each distance from the end and each byte, what it adds (by XOR) to the checksum of zeros of the same length."""
    table = np.zeros((REACH + 1, 256), np.uint32)
    for distance in range(REACH + 1):
        zeros = bytes(distance)
        none = zlib.crc32(b"\0" + zeros)
        table[distance] = [zlib.crc32(bytes([b]) + zeros) ^ none for b in range(256)]
    return table


TABLE = _contributions()
#: Checksums of zeros, by length.
ZEROS = np.array([zlib.crc32(bytes(n)) for n in range(REACH + 1)], np.uint32)
#: A checksum's four bytes act like the first bytes of what follows, so the table also moves it on by a block.
_MOVE = [TABLE[REACH - 1 - i].tolist() for i in range(4)]


def span_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of `data` (bytes). Spans are not empty; they may overlap."""
    out, n = np.empty(len(starts), np.uint32), ends - starts
    for i in np.flatnonzero(n > REACH):
        out[i] = _folded(data[starts[i] : ends[i]])
    short = np.flatnonzero(n <= REACH)
    upto = np.cumsum(n[short])
    for own in np.split(short, np.searchsorted(upto, np.arange(PIECE, upto[-1], PIECE)) if len(short) else []):
        if len(own):
            lengths, stop = n[own], ends[own]
            first = np.cumsum(lengths) - lengths
            distance = np.repeat(first + lengths, lengths) - np.arange(1, lengths.sum() + 1)
            out[own] = np.bitwise_xor.reduceat(TABLE[distance, data[np.repeat(stop - 1, lengths) - distance]], first) ^ ZEROS[lengths]
    return out


def _folded(span: np.ndarray) -> int:
    """The checksum of a long span: one XOR over each block, and the blocks folded from first to last."""
    head = len(span) % REACH
    state = 0xFFFFFFFF ^ int(np.bitwise_xor.reduce(TABLE[np.arange(head)[::-1], span[:head]]) ^ ZEROS[head])
    for i in range(head, len(span), PIECE):
        blocks = span[i : i + PIECE].reshape(-1, REACH)
        for part in np.bitwise_xor.reduce(TABLE[np.arange(REACH)[::-1], blocks], axis=1).tolist():
            state = _MOVE[0][state & 255] ^ _MOVE[1][state >> 8 & 255] ^ _MOVE[2][state >> 16 & 255] ^ _MOVE[3][state >> 24] ^ part
    return state ^ 0xFFFFFFFF


@dataclass(frozen=True)
class Features:
    """Runs of one to `longest` words, joined by a space and hashed into `buckets`."""

    longest: int = 1
    buckets: int = 10_000

    def hashed(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The text (its number in `texts`) and the bucket of every run; repeated runs count each time."""
        parts = [(t or "").encode() for t in texts]
        data = LETTERS[np.frombuffer(b"\0".join(parts) + b"\0", np.uint8)]
        edges = np.flatnonzero(np.diff(IN_WORD[data], prepend=False))
        starts, ends = edges[::2], edges[1::2]
        text = np.searchsorted(np.cumsum([len(p) + 1 for p in parts]), starts, "right")
        if self.longest > 1:  # one space between words
            keep = IN_WORD[data]
            keep[ends] = True
            data[ends] = 32
            data, lengths = data[keep], ends - starts
            ends = np.cumsum(lengths + 1) - 1
            starts = ends - lengths
        owners, found = [], []
        for more in range(min(self.longest, len(starts))):
            inside = text[: len(text) - more] == text[more:]
            owners.append(text[: len(text) - more][inside])
            found.append(span_checksums(data, starts[: len(starts) - more][inside], ends[more:][inside]) % self.buckets)
        return (np.concatenate(owners), np.concatenate(found)) if owners else (np.empty(0, np.int64), np.empty(0, np.int64))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Rows with their texts (the last column), about PIECE characters at a time."""
    for batch in batches:
        texts, first, size = batch.column(batch.num_columns - 1).to_pylist(), 0, 0
        for i, text in enumerate(texts, 1):
            size += len(text or "")
            if size >= PIECE or i == len(texts):
                yield batch.slice(first, i - first), texts[first:i]
                first, size = i, 0


def bucket_counts(df: DataFrame, text: str, features: Features) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(features.buckets, np.int64)
        for _, texts in _pieces(batches):
            total += np.bincount(features.hashed(texts)[1], minlength=features.buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": some, "n": total[some]})

    out = np.zeros(features.buckets, np.int64)
    for r in df.select(F.col(text)).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r.bucket] = r.n
    return out


def gains(ours: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over its share in all documents, one added to every count."""
    size, all_, wanted = len(ours), float(ours.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (all_ + size) / ((s + 1.0) * (wanted + size)))) for s, t in zip(ours.tolist(), target.tolist(), strict=True)], np.int64)


def weighted(df: DataFrame, key: str, text: str, gain: np.ndarray, features: Features) -> DataFrame:
    """`id` (the whole-number `key`), `n_words`, `n_features` and `weight` (sum of the gains of its runs) of every row."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in _pieces(batches):
            owner, bucket = features.hashed(texts)
            n, weight = np.bincount(owner, minlength=len(texts)), np.bincount(owner, gain[bucket], len(texts)).astype(np.int64)
            # n words have n + (n - 1) + ... runs
            words = n if features.longest == 1 else np.bincount(Features(1, features.buckets).hashed(texts)[0], minlength=len(texts))
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(words), pa.array(n), pa.array(weight)], ["id", "n_words", "n_features", "weight"])

    return df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(weigh, "id long, n_words long, n_features long, weight long")


def noise(key: Column, seed: int) -> Column:
    """Thousandths of a draw from the Gumbel distribution, fixed by `seed` and `key`."""
    digits = F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), key.cast("string")), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(share)))


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 10, least_words: int = 20, seed: int = 2024, features: Features | None = None) -> DataFrame:
    """Draw `percent` of the documents with at least `least_words` words, preferring those like the texts of `target`.

    Returns `id`, `n_features`, `weight`, `score` and `rank` of every row of `docs`. Drawn ones are ranked from 1 by score, ties by
    the smaller id; others have no rank. A null or empty text has no runs and weighs 0. Rows with one id share their
    noise and are drawn by themselves; null ids do, too, and come first among ties. Without target texts all
    gains are near 0. `docs` is read twice.
    """
    features = features or Features()
    gain = gains(bucket_counts(docs, text, features), bucket_counts(target, text, features))
    rows = weighted(docs, key, text, gain, features).withColumn("score", F.col("weight") + noise(F.col("id"), seed))
    able = F.col("n_words") >= least_words
    places = ranked(stored(rows, "weights"), F.when(able, 0).otherwise(1), F.desc("score"), "id", into="rank")
    drawn = places.where(able).count() * percent // 100
    return places.select("id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts: every document's weight, score and rank."""
    docs, items = read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    return resample(docs.select("doc_id", "text"), items.select("text")).withColumnRenamed("id", "doc_id")
