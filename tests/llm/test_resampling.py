"""Table-made checksums against the plain function, and the draw against a plain version of its rule."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sudsworks.llm import resampling
from sudsworks.llm.ordered import ranked


def test_checksums_of_spans(monkeypatch):
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 60_000, dtype=np.uint8)
    starts = rng.integers(0, 30_000, 400)
    lengths = np.concatenate([[1, 63, 64, 65, 127, 128, 129], rng.integers(1, 65, 300), rng.integers(65, 30_000, 93)])
    want = [zlib.crc32(data[a : a + n].tobytes()) for a, n in zip(starts, lengths, strict=True)]
    for piece in (1 << 22, 640):  # hashed at once, and in many pieces
        monkeypatch.setattr(resampling, "PIECE", piece)
        assert resampling.span_checksums(data, starts, starts + lengths).tolist() == want


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


TEXTS = [None, "", "...", "One two, ONE", "one-two one", "É é 東京 İx", "x" * 700, "a b c " * 30, "wash dry fold " * 9, "wash dry fold " * 9, *(f"w{i} w{i % 7} " * 12 + "wash " * (i % 5) for i in range(40))]


@pytest.mark.parametrize("longest", [1, 3])
def test_runs_are_counted_by_text(longest):
    owner, bucket = resampling.Features(longest, 997).hashed(TEXTS)
    got = Counter(zip(owner.tolist(), bucket.tolist(), strict=True))
    want = Counter((k, zlib.crc32(" ".join(w[i : i + n]).encode()) % 997) for k, t in enumerate(TEXTS) for w in [split(t)] for n in range(1, longest + 1) for i in range(len(w) - n + 1))
    assert got == want


def test_draw_matches_the_plain_rule(spark, tmp_path):
    rows, items = [(i * 3, t) for i, t in enumerate(TEXTS)], [(1, "wash and dry, wash and fold"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").withColumn("rank", F.lit("clash")).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    hashed = {k: [zlib.crc32(w.encode()) % 10_000 for w in split(t)] for k, t in rows}
    ours, target = Counter(b for f in hashed.values() for b in f), Counter(zlib.crc32(w.encode()) % 10_000 for _, t in items for w in split(t))
    gain = lambda b: math.floor(1000 * math.log((target[b] + 1) * (ours.total() + 10_000) / ((ours[b] + 1) * (target.total() + 10_000))))
    want = {}
    for key, found in hashed.items():
        share = (int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        weight = sum(map(gain, found))
        want[key] = [key, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(share))), None]
    able = sorted((v for v in want.values() if v[1] >= 20), key=lambda v: (-v[3], v[0]))
    for place, v in enumerate(able[: len(able) // 10], 1):
        v[4] = place
    out = resampling.resample_documents(spark, str(tmp_path))
    assert out.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(list, out.collect()), key=lambda v: v[0]) == list(want.values())
    assert sum(v[4] is not None for v in want.values()) == 4


def test_documents_like_the_target_are_preferred(spark):
    docs = spark.createDataFrame([(i, ("soap bubble " if i % 10 == 0 else f"plain{i % 50} word{i % 30} ") * 20) for i in range(1000)], "doc_id long, text string")
    drawn = resampling.resample(docs, spark.createDataFrame([("soap and bubble " * 3000,)], "text string")).where("rank is not null")
    assert drawn.count() == 100 and drawn.where("id % 10 = 0").count() == 100


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, None), (5, "a"), (5, "a")], "doc_id long, text string")
    none = docs.limit(0)
    assert resampling.resample(none, docs).count() == 0
    got = resampling.resample(docs, none, percent=50, least_words=1).collect()
    assert len(got) == 4 and sum(r.rank is not None for r in got) == 1


def test_places_have_no_gaps_over_many_ranges(spark):
    df = spark.range(5000).select(F.when(F.col("id") % 3 > 0, F.col("id") % 700).alias("k"), "id", F.lit(1).alias("at"), F.lit("x").alias("Place")).repartition(7)
    got = ranked(df, F.desc("k"), "id").orderBy("place").collect()
    want = sorted(((r.k, r.id) for r in df.collect()), key=lambda v: (v[0] is None, -(v[0] or 0), v[1]))
    assert [(r.k, r.id, r.place) for r in got] == [(*v, i) for i, v in enumerate(want, 1)]
