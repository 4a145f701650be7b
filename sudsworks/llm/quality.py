"""Text quality by a factorisation machine.

A text is a sparse vector: hashed words, and the quantile bins of statistics of its structure (shares
of kinds of characters, word lengths, repetition). Each entry has a weight, each pair of entries
the inner product of two short vectors. All pairs together cost linear time, since
`sum(i<j) <v_i, v_j> x_i x_j = (|sum v_i x_i|^2 - sum |v_i|^2 x_i^2) / 2`.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from sudsworks.llm.common import free_name, read

WORDS, BINS, RANK = 1024, 8, 6
#: Labelled rows of each class that the model learns from, at most.
SAMPLE = 4000
THRESHOLD = 0.3

_BYTES = [(65, 91), (97, 123), (48, 58), (32, 33), (10, 11), (44, 45), (46, 47), (33, 34), (128, 256)]
KINDS = np.zeros((256, len(_BYTES) + 1), dtype=np.float32)  # of bytes: upper, lower, digits, space, line end, comma, full stop, "!", not ASCII, others
for _i, (_a, _b) in enumerate(_BYTES):
    KINDS[_a:_b, _i] = 1
KINDS[:, -1] = KINDS.sum(1) == 0
STATS = KINDS.shape[1] + 6


def describe(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Statistics of a text, and its hashed words as buckets and values. Null is an empty text."""
    data = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)[:256]
    words, lines = Counter(data.lower().split()), (text or "").split("\n")
    n = max(1, words.total())
    letters = sum(map(len, words))
    stats = np.empty(STATS, np.float32)
    stats[:-6] = counts @ KINDS / max(1, len(data))
    stats[-6:] = np.log1p(len(data)), (len(data) - counts[32]) / n, len(words) / n, letters / max(1, len(words)), max(words.values(), default=0) / n, len(set(lines)) / len(lines)
    buckets = np.fromiter((zlib.crc32(w) % WORDS for w in words), np.int64, len(words))
    values = np.log1p(np.fromiter(words.values(), np.float32, len(words)))
    return stats, buckets, values / max(1e-6, float(np.sqrt((values**2).sum())))


@dataclass
class FactorisationMachine:
    edges: np.ndarray  #: borders of the bins of each statistic
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def entries(self, stats: np.ndarray, buckets: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bins = (stats[:, None] > self.edges).sum(1) + np.arange(STATS) * BINS + WORDS
        return np.concatenate([buckets, bins]), np.concatenate([values, np.full(STATS, STATS**-0.5, np.float32)])

    def score(self, text: str | None) -> float:
        """Chance of label 1, from 0 to 1."""
        at, x = self.entries(*describe(text))
        v = self.factors[at] * x[:, None]
        return float(_chance(self.bias + self.weights[at] @ x + 0.5 * ((v.sum(0) ** 2).sum() - (v**2).sum())))


def _chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit(described: list[tuple], labels: np.ndarray, importance: np.ndarray, epochs: int = 12, batch: int = 128, rate: float = 0.02, decay: float = 1e-4) -> FactorisationMachine:
    """Learn from described texts by Adam on the weighted log loss. Without two classes, all texts get the same score."""
    stats = np.array([d[0] for d in described], np.float32).reshape(-1, STATS)
    edges = np.quantile(stats, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T.astype(np.float32) if len(stats) else np.zeros((STATS, BINS - 1), np.float32)
    size, rng = WORDS + STATS * BINS, np.random.default_rng(1)
    share = float(np.clip((labels * importance).sum() / max(1e-9, importance.sum()), 0.01, 0.99)) if len(labels) else 0.5
    model = FactorisationMachine(edges, float(np.log(share / (1 - share))), np.zeros(size, np.float32), rng.normal(0, 0.1, (size, RANK)).astype(np.float32))
    if len(set(labels.tolist())) < 2:
        model.factors[:] = 0
        return model
    x = np.zeros((len(labels), size), np.float32)
    for row, d in zip(x, described, strict=True):
        np.add.at(row, *model.entries(*d))
    theta = np.concatenate([[model.bias], model.weights, model.factors.ravel()]).astype(np.float64)
    first, second, step = np.zeros_like(theta), np.zeros_like(theta), 0
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for i in range(0, len(order), batch):
            own, step = order[i : i + batch], step + 1
            part, v = x[own], theta[1 + size :].reshape(size, RANK)
            pv = part @ v
            margin = theta[0] + part @ theta[1 : 1 + size] + 0.5 * ((pv**2).sum(1) - (part**2 @ v**2).sum(1))
            g = (_chance(margin) - labels[own]) * importance[own] / importance[own].sum()
            slope = np.concatenate([[g.sum()], part.T @ g, (part.T @ (g[:, None] * pv) - v * ((part**2).T @ g)[:, None]).ravel()]) + decay * theta
            first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
            theta -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    model.bias, model.weights, model.factors = float(theta[0]), theta[1 : 1 + size].astype(np.float32), theta[1 + size :].reshape(size, RANK).astype(np.float32)
    return model


def held_out(key: Column) -> Column:
    """One fifth of all keys, by checksum; never learned from."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FactorisationMachine:
    """A model of `labels.quality` from at most `sample` documents of each class, weighted back to the classes' true shares."""

    @pandas_udf("stats binary, buckets binary, values binary")
    def described(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([[part.tobytes() for part in describe(t)] for t in texts], columns=["stats", "buckets", "values"])

    usable = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "quality").distinct()
    counts = {r.quality: r["count"] for r in usable.groupBy("quality").count().collect()}
    picked = [usable.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for q in (0, 1)]
    texts = docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
    rows = texts.select("doc_id", "quality", described("text").alias("d")).collect()
    rows.sort(key=lambda r: (r.doc_id, r.quality))
    y = np.array([r.quality for r in rows], np.float64)
    weight = np.array([counts[r.quality] / min(counts[r.quality], sample) for r in rows])
    parts = [(np.frombuffer(r.d.stats, np.float32), np.frombuffer(r.d.buckets, np.int64), np.frombuffer(r.d["values"], np.float32)) for r in rows]
    return fit(parts, y, weight)


def score_quality(df: DataFrame, model: FactorisationMachine, text: str = "text", into: str = "score") -> DataFrame:
    """`df` with the chance that a text is good. Every row gets one, null and empty texts too; a column `into` is replaced."""

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return df.withColumn(into, score(F.col(text)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it passes; `held_out` marks those never learned from."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, learn(docs, read(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    score = free_name(docs, "score")
    return score_quality(docs, learn(docs, labels), into=score).where(F.col(score) >= THRESHOLD).drop(score)
