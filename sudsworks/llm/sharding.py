"""Shards of equal bytes by histogram sort.

The key range is cut into cells. Each pass counts the exact bytes and rows of the cells still too
large and cuts those finer, until no cell holds more than a small share. The splitters between
shards are then cell borders, known exactly, and the rows move once, straight to their place.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sudsworks.llm.common import lookup, read, stored

FIRST_BITS, MORE_BITS, TIE_BITS = 11, 4, 11
#: Bytes that one task may have to sort.
CELL = 4 << 30


def _cells(narrow: DataFrame, share: float, cell: int) -> list[dict]:
    """Cells (level, prefix, tie, bytes, rows) in key order, none above `share` of all bytes or rows, nor above `cell` bytes.

    A level is the number of low key bits that its cells leave out; level -1 cuts one key by its rows' hashes.
    """
    ends = narrow.agg(F.min("k"), F.max("k"), F.sum("b"), F.count("*")).first()
    if not ends[3]:
        return []
    big = F.sum("b") > F.lit(min(cell, int(ends[2] * share)))
    large = big | (F.count("*") > F.lit(int(ends[3] * share) + 1))
    shift = max(0, (ends[1] - ends[0]).bit_length() - FIRST_BITS)
    cells, rows = [], narrow
    while True:
        level = rows.groupBy(F.shiftright("k", shift).alias("p")).agg(F.sum("b").alias("b"), F.count("*").alias("n"), (large & (F.count("*") > 1)).alias("cut")).collect()
        cells += [{"level": shift, "p": r.p, "t": 0, "b": r.b, "n": r.n} for r in level if not r.cut]
        cut = lookup(narrow.sparkSession, [{"p": r.p} for r in level if r.cut], "p long")
        if not any(r.cut for r in level):
            break
        rows = narrow.join(F.broadcast(cut), F.shiftright("k", shift) == cut.p, "left_semi")
        if shift == 0:
            ties = rows.groupBy("k", F.shiftright("t", 64 - TIE_BITS).alias("t")).agg(F.sum("b").alias("b"), F.count("*").alias("n")).collect()
            cells += [{"level": -1, "p": r.k, "t": r.t, "b": r.b, "n": r.n} for r in ties]
            break
        shift = max(0, shift - MORE_BITS)
    return sorted(cells, key=lambda c: (c["p"] << max(0, c["level"]), c["t"]))


def shard_by_bytes(df: DataFrame, key: str, size: Column, n_shards: int = 8, share: float = 0.0005, cell: int = CELL) -> DataFrame:
    """`df` with `shard` (0 to n_shards - 1) and `slot` (place in the shard, from 0 without gaps).

    Shards are ranges of the whole-number column `key`; their sums of `size` differ by about `share` of
    the whole at most, or by one row where that is larger. A task sorts `cell` bytes at most, unless one key has thousands of times as many. A null key sorts first. One key with very many
    rows is split by a hash of the whole row; rows equal in every column stay in one cell, in any order.
    An empty table gives an empty result. `df` must not have columns named `shard` or `slot`; a row's
    place depends on its values only, so a lost task comes back the same.
    """
    spark = df.sparkSession
    row = F.struct(F.coalesce(df[key].cast("long"), F.lit(-(2**63))).alias("k"), F.xxhash64(*[df[c] for c in df.columns]).alias("t"))
    keyed = df.select(F.struct(*[df[c] for c in df.columns]).alias("row"), row.alias("at"), size.cast("long").alias("b"))
    cells = _cells(stored(keyed.select("at.k", "at.t", "b"), "shard-keys"), share, cell)
    total, before, rows, last = max(1, sum(c["b"] for c in cells)), 0, 0, -1
    for i, c in enumerate(cells):
        shard = min(n_shards - 1, (2 * before + c["b"]) * n_shards // (2 * total))
        rows = rows if shard == last else 0
        c |= {"cell": i, "shard": shard, "base": rows}
        before, rows, last = before + c["b"], rows + c["n"], shard
    placed, found = keyed, []
    for level, group in groupby(sorted(cells, key=lambda c: c["level"]), key=lambda c: c["level"]):
        own = lookup(spark, [{k: c[k] for k in ("p", "t", "cell", "shard", "base")} for c in group], "p long, t long, cell int, shard int, base long")
        name = f"c{len(found)}"
        own = own.select(F.col("p").alias(f"{name}p"), F.col("t").alias(f"{name}t"), F.struct("cell", "shard", "base").alias(name))
        tie = F.shiftright("at.t", 64 - TIE_BITS) if level < 0 else F.lit(0)
        placed = placed.join(F.broadcast(own), (F.shiftright("at.k", max(0, level)) == own[f"{name}p"]) & (tie == own[f"{name}t"]), "left")
        found.append(F.col(name))
    to = F.coalesce(*found) if found else F.lit(None).cast("struct<cell:int,shard:int,base:long>")
    order = Window.partitionBy("to.cell").orderBy("at.k", "at.t")
    placed = placed.select("row", "at", to.alias("to")).withColumn("n", F.row_number().over(order))
    return placed.select("row.*", "to.shard", (F.col("to.base") + F.col("n") - 1).alias("slot"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of equal bytes, in `doc_id` order: where each went, with its size and checksum."""
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + 1
    placed = shard_by_bytes(read(spark, data_dir, "documents").select("doc_id", "text"), "doc_id", size)
    return placed.select("doc_id", size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
