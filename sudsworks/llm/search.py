"""Exact search for the vectors with the largest inner products, in three phases.

The dimensions are dealt to segments; a score is the sum of its partial scores, one for each segment. First, some
blocks of vectors give every query the leaders of each segment's list; the k-th best of their full scores is a
safe cutoff. A vector that reaches the cutoff must reach its even share of it in some segment, so the
second phase collects just those entries, from all blocks. The third adds up their full scores and keeps the exact best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sudsworks.llm.common import read, stored

SEGMENTS, BLOCK, QUERIES = 2, 4096, 512
NO_CUTOFF = -(2**62)


def usable(vector: Column) -> Column:
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _blocks(df: DataFrame, rows: int) -> DataFrame:
    """Rows of (id, whole-number vector, cutoff) packed into blocks of at most `rows`; shorter vectors end in zeros."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, rows):
                part = batch.slice(i, rows)
                vectors = part.column(1).to_pylist()
                matrix = np.zeros((len(vectors), max(map(len, vectors))), "<i8")
                for row, v in zip(matrix, vectors, strict=True):
                    row[: len(v)] = v
                yield pa.RecordBatch.from_pydict({"ids": [np.array(part.column(0), "<i8").tobytes()], "matrix": [matrix.tobytes()], "cutoffs": [np.array(part.column(2), "<i8").tobytes()]})

    return df.mapInArrow(pack, "ids binary, matrix binary, cutoffs binary")


def _partial_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products by segment: (segments, queries, vectors)."""
    width = max(queries.shape[1], vectors.shape[1])
    queries, vectors = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (queries, vectors))
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(1, width)
    kind = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64  # all exact
    cuts = np.linspace(0, width, SEGMENTS + 1).astype(int)
    return np.stack([queries[:, a:b].astype(kind) @ vectors[:, a:b].astype(kind).T for a, b in zip(cuts, cuts[1:], strict=False)])


def _leaders(partial: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (query, vector) of the k best of each segment's list, none twice."""
    mask = np.full(partial.shape[1:], partial.shape[2] <= k)
    if mask.all():
        return np.nonzero(mask)
    for scores in partial:
        np.put_along_axis(mask, np.argpartition(-scores, k - 1, axis=1)[:, :k], True, axis=1)
    return np.nonzero(mask)


def _entries(pairs: DataFrame, k: int, cut: bool) -> DataFrame:
    """Scores of leaders (`cut` false), or of all entries that can reach the query's cutoff."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            q, v, cutoffs = (np.frombuffer(row[c], "<i8") for c in ("q_ids", "ids", "q_cutoffs"))
            queries, vectors = (np.frombuffer(row[c], "<i8").reshape(len(i), -1) for c, i in (("q_matrix", q), ("matrix", v)))
            partial = _partial_scores(queries, vectors)
            # a query may lead its own list, but is no candidate
            a, b = np.nonzero((partial >= (cutoffs / SEGMENTS)[:, None]).any(0)) if cut else _leaders(partial, k + 1)
            scores = partial[:, a, b].sum(0).astype("<i8")
            keep = (q[a] != v[b]) & (scores >= cutoffs[a])
            a, b, scores = a[keep], b[keep], scores[keep]
            best = np.lexsort((v[b], -scores, a))
            a, b, scores = a[best], b[best], scores[best]
            place = np.arange(len(a)) - np.searchsorted(a, a)
            top = place < k  # of one block, no more can count
            yield pa.RecordBatch.from_pydict({"query_id": q[a[top]], "vec_id": v[b[top]], "score": scores[top]})

    return pairs.mapInArrow(score, "query_id long, vec_id long, score long")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The `k` best-scoring `vectors` (vec_id, whole-number `v`) of each of `queries`; ties go to the smaller id.

    Returns query_id, rank from 1, vec_id, score. A query never finds its own id; with fewer candidates it gets them all.
    Rows that share an id are candidates each by itself; as queries they get one list, with the best scores of any of them.
    Every query block meets every vector block, one pair at a time in memory.
    """
    spark = vectors.sparkSession
    none = F.lit(NO_CUTOFF)
    blocks = stored(_blocks(vectors.select("vec_id", "v", none), BLOCK), "vector-blocks")
    groups = max(1, min(blocks.count(), int(spark.conf.get("spark.sql.shuffle.partitions"))))
    blocks = blocks.withColumn("at", F.pmod(F.xxhash64("ids"), F.lit(groups)))

    def meet(blocks: DataFrame, asked: DataFrame) -> DataFrame:
        # vector blocks stay in place; each group of them is sent all query blocks
        own = _blocks(asked, QUERIES).select(*[F.col(c).alias(f"q_{c}") for c in ("ids", "matrix", "cutoffs")], F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("at"))
        return blocks.repartition(groups, "at").join(own.repartition(groups, "at"), "at").drop("at")

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    some = blocks.dropDuplicates(["at"])  # the k-th best of any vectors is a safe cutoff
    first = _entries(meet(some, queries.select("vec_id", "v", none)), k, False).withColumn("rank", F.row_number().over(best))
    cutoffs = first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff"))
    asked = queries.join(cutoffs, "vec_id", "left").select("vec_id", "v", F.coalesce("cutoff", none))
    found = _entries(meet(blocks, asked), k, True).withColumn("rank", F.row_number().over(best))
    return found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product of components in steps of 1/64."""
    table = read(spark, data_dir, "embeddings").where(usable(F.col("embedding")))
    whole = table.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("v"))
    return nearest(whole, whole.where(F.col("vec_id") % 20 == 0))
