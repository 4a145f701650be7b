"""Near-duplicate documents: MinHash bands propose, Bayesian bounds prune, full sets decide.

Two documents are linked if their sets of word shingles overlap by at least a given percentage of their union.
Documents with equal sets are first taken as one. The rest meet in buckets, one for each band of
their MinHash signatures in which they agree. In a bucket, signatures are compared batch by batch; a pair goes
as soon as its matches so far leave less than a chosen chance that it is similar enough. The survivors'
whole sets are compared. A bucket yields the links of a spanning forest, not all its pairs.

A large bucket is dealt into blocks. All its documents first meet those of one block. Most near copies are then
in one group, and need no look at each other; only the documents outside it still meet all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import groupby
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sudsworks.llm.common import free_name, read, stored
from sudsworks.operators.graph import connected_components, spread_join

SHINGLE, PERCENT = 5, 85
#: A pair at the least similarity misses all bands with at most this chance.
UNMET = 4e-7
ROWS, BATCH = 4, 16
MISS = 1e-6
#: Documents of a bucket that are compared with each other at a time.
BLOCK = 512

_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


class _Words(dict):
    """64-bit hashes of words, the frequent ones remembered."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(self) < 500_000 and len(word) < 50:
            self[word] = value
        return value


_WORDS = _Words()


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles. ASCII letters count in either case; only ASCII white space separates words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    w = np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE, len(w))
    h = np.full(len(w) - width + 1, width, np.uint64)
    for i in range(width):
        h = (h ^ w[i : len(w) - width + 1 + i]) * _STEP
        h ^= h >> np.uint64(29)
    return np.unique((h ^ (h >> np.uint64(32))) * _MIX)


@cache
def bands_for(percent: int) -> int:
    return ceil(log(UNMET) / log(max(1 - (percent / 100) ** ROWS, UNMET)))


@cache
def _factors(n: int) -> np.ndarray:
    return np.random.default_rng(7).integers(1, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(hashes: np.ndarray, bands: int) -> np.ndarray:
    factors = _factors(bands * ROWS)
    least = np.full(len(factors), 2**32 - 1, np.uint32)
    for i in range(0, len(hashes), 4096):
        least = np.minimum(least, ((hashes[i : i + 4096, None] * factors) >> np.uint64(32)).min(0).astype(np.uint32))
    return least


@cache
def least_matches(n: int, percent: int) -> int:
    """Of `n` compared hashes, the fewest matches that leave a posterior chance of at least MISS for enough similarity.

    With a uniform prior the posterior is Beta(m + 1, n - m + 1); its upper tail is a binomial sum.
    """
    p = percent / 100
    tail = 0.0
    for m in range(n + 1):
        tail += comb(n + 1, m) * p**m * (1 - p) ** (n + 1 - m)
        if tail >= MISS:
            return m
    return n


def linked(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all similar documents of one block, as positions. If both sides are present, only pairs across them count."""
    marks, n = np.stack([signature(s, bands_for(percent)) for s in sets]), len(sets)
    across = side.min() != side.max()
    a, b = np.nonzero((side[:, None] < side[None, :]) if across else np.tri(n, k=-1, dtype=bool).T)
    matches = np.zeros(len(a), np.int32)
    for i in range(0, marks.shape[1], BATCH):
        for j in range(0, len(a), 1 << 18):
            own = slice(j, j + (1 << 18))
            matches[own] += (marks[a[own], i : i + BATCH] == marks[b[own], i : i + BATCH]).sum(1)
        keep = matches >= least_matches(min(i + BATCH, marks.shape[1]), percent)
        a, b, matches = a[keep], b[keep], matches[keep]
    sizes = np.array([len(s) for s in sets])
    common = _common(sets, a, b)
    true = 100 * common >= percent * (sizes[a] + sizes[b] - common)
    parent, out = list(range(n)), []

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for x, y in zip(a[true].tolist(), b[true].tolist(), strict=True):
        if (p := root(x)) != (q := root(y)):
            parent[max(p, q)] = min(p, q)
            out.append((x, y))
    return out


def _common(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of the pairs (a, b)."""
    if len(a) <= 4 * len(sets):
        return np.array([len(np.intersect1d(sets[x], sets[y], assume_unique=True)) for x, y in zip(a, b, strict=True)], np.int64)
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), count > 1
    number = np.cumsum(shared) - 1
    row, column = row[shared[column]], number[column[shared[column]]]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for i in range(0, int(shared.sum()), 4096):
        own = (column >= i) & (column < i + 4096)
        part = np.zeros((len(sets), 4096), np.float32)
        part[row[own], column[own] - i] = 1
        total += part @ part.T
    return total[a, b].astype(np.int64)


def _describe(batches: Iterator[pa.RecordBatch], n_bands: int) -> Iterator[pa.RecordBatch]:
    number = np.arange(n_bands, dtype=np.uint64)
    for batch in batches:
        rows = []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            own, bands = shingles(text.as_py()), None
            if len(own):
                marks = signature(own, n_bands).reshape(n_bands, ROWS).astype(np.uint64)
                h = number + np.uint64(1)
                for i in range(ROWS):
                    h = (h ^ marks[:, i]) * _STEP
                    h ^= h >> np.uint64(31)
                bands = h.view(np.int64)
            rows.append((key, len(own), xxhash.xxh128_digest(own.tobytes()) if len(own) else None, bands))
        if rows:
            key, n, same, bands = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(key, pa.int64()), pa.array(n, pa.int64()), pa.array(same, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], ["id", "n_shingles", "same", "bands"])


def _links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links of each block; the rows of a block follow each other."""
    rows = (r for b in batches for r in b.to_pylist())
    for _, block in groupby(rows, key=lambda r: (r["bucket"], r["low"], r["high"])):
        ids, sides, sets = [], [], []
        for r in block:
            ids.append(r["id"])
            sides.append(r["side"])
            sets.append(shingles(r["text"]))
        if len(ids) > 1 and (found := linked(sets, np.array(sides), percent)):
            yield pa.RecordBatch.from_pydict({"a": [ids[x] for x, _ in found], "b": [ids[y] for _, y in found]})


def _compare(placed: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) of the documents of `placed` (id, bucket, side) to those of the same bucket on the sides that `others` lists."""
    placed = placed.withColumn("other", F.explode("others"))
    placed = placed.select("id", "bucket", "side", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
    met = placed.join(docs, "id").repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high", "id")
    return met.mapInArrow(lambda rows: _links(rows, percent), "a long, b long")


def _to(first: Column | int, last: Column | int) -> Column:
    return F.sequence(*[(F.lit(x) if isinstance(x, int) else x).cast("long") for x in (first, last)])


def _outsiders(large: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of large buckets that must still meet, with their sides: those outside the bucket's largest group, and all that they have to meet."""
    members = large.where("side > 0").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = members.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    main = sizes.groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("main"), (F.sum("n") - F.max("n")).alias("out")).where("out > 0")
    placed = spread_join(members, main.withColumn("sides", F.ceil(F.col("out") / BLOCK)), "bucket", "id")
    outside = F.col("component") != F.col("main")
    side = F.when(outside, F.pmod(F.xxhash64("id"), "sides")).otherwise(F.col("sides") + F.col("side"))
    others = F.when(outside, _to(0, F.col("sides") + F.col("blocks") - 1)).otherwise(_to(0, F.col("sides") - 1))
    return placed.select("id", "bucket", side.alias("side"), others.alias("others"))


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """`id`, `n_shingles` and `component_id` (the least id it is linked with, through others too) of every row.

    Rows are linked from `percent` of common shingles on. Texts without words (or null) are linked with nothing. Fewer than five words make one shingle. `key` is a
    whole number; rows that share one are taken as one document in links, but each gets its row.
    """
    docs = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    described = stored(docs.mapInArrow(lambda rows: _describe(rows, bands_for(percent)), "id long, n_shingles long, same binary, bands array<long>"), "signatures")
    sets = described.where("same is not null and id is not null").groupBy("same").agg(F.min("id").alias("first"), F.any_value("bands").alias("bands"))
    entries = sets.select(F.col("first").alias("id"), F.explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("members")).where("n > 1")
    # buckets with the same members need one look only
    buckets = stored(buckets.groupBy("n", "members").agg(F.min("bucket").alias("bucket")).withColumn("blocks", F.ceil(F.col("n") / BLOCK)).drop("members", "n"), "buckets")

    def placed(own: DataFrame) -> DataFrame:
        return spread_join(entries, own, "bucket", "id").withColumn("side", F.pmod(F.xxhash64("id"), "blocks"))

    others = F.when(F.col("side") == 0, _to(0, F.col("blocks") - 1)).otherwise(_to(0, 0))
    groups = connected_components(_compare(placed(buckets).withColumn("others", others), docs, percent))
    large = buckets.where("blocks > 1")
    if not large.isEmpty():
        # written first, so that Spark knows how few they are and leaves the texts in place
        more = _compare(stored(_outsiders(placed(large), groups), "outsiders"), docs, percent)
        groups = connected_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))
    found = sets.select("same", "first").join(groups.withColumnRenamed("id", "first"), "first", "left").select("same", F.coalesce("component", "first").alias("component"))
    return spread_join(described.select("id", "n_shingles", "same"), found, "same", "id", "left").select("id", "n_shingles", F.coalesce("component", "id").alias("component_id"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to; the first of each group is kept."""
    found = near_duplicates(read(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def first_of_each_group(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """`docs` without near copies: of each group, one row with the least id stays. Ids may be missing or repeated."""
    row = free_name(docs, "row")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "rows")
    ids = rows.select(F.col(row).alias("id"), "doc_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "id")).alias("first")
    kept = near_duplicates(rows, row, percent=percent).join(ids, "id").groupBy("component_id").agg(first).select(F.col("first.id").alias(free_name(rows, "kept")))
    return rows.join(kept, rows[row] == kept[kept.columns[0]], "left_semi").drop(row)
