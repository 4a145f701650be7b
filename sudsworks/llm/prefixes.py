"""The trie of shared beginnings of conversations, measured along an Euler tour.

Conversations that begin with the same turns share nodes, so a cache of prefixes has to hold each node once. Every
node gives two arcs, one entered before its children and one left after them; each arc knows the next one. Ranking this list gives
every arc its place in the tour, and sums up to a place give each subtree's leaves and savings as a difference
of two values. No task walks the tree, holds all children of a node, or reads a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sudsworks.llm.common import stored
from sudsworks.llm.ordered import ranked
from sudsworks.operators.graph import spread_join

#: Odd numbers whose powers weigh the turns of a conversation by position.
WEIGHTS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
WORD = 1 << 64
#: Arcs that one task links at a time, about.
CHUNK = 100_000
IDS = 4096
NODE = ["depth", "a", "b"]


def _turn_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Depth and fingerprint of the turns so far, and of those before, counted from the first row of each conversation in this partition."""
    key, n, sums = None, 0, [0, 0]
    for batch in batches:
        if not batch.num_rows:
            continue
        conv, at = np.asarray(batch.column("conv")), np.arange(batch.num_rows)
        new = np.concatenate([[key is None or conv[0] != key], conv[1:] != conv[:-1]])
        start = np.maximum.accumulate(np.where(new, at, -1))
        carried, first = start < 0, np.maximum(start, 0)
        out = {"part": batch.column("part"), "conv": conv, "size": batch.column("size"), "depth": at - first + 1 + np.where(carried, n, 0)}
        for i, (name, weight) in enumerate(zip("ab", WEIGHTS, strict=True)):
            powers = np.cumprod(np.full(batch.num_rows, weight, np.uint64))
            term = np.asarray(batch.column(name)).view(np.uint64) * powers[at - first] * np.where(carried, np.uint64(pow(weight, n, WORD)), np.uint64(1))
            total = np.concatenate([[np.uint64(0)], np.cumsum(term)])
            upto = total[1:] - total[first] + np.where(carried, np.uint64(sums[i]), np.uint64(0))
            out[name], out[f"under_{name}"] = upto.view(np.int64), (upto - term).view(np.int64)
            sums[i] = int(upto[-1])
        key, n = conv[-1], int(out["depth"][-1])
        yield pa.RecordBatch.from_pydict(out)


def _continued(rows: DataFrame) -> DataFrame:
    """Add to each partition's first conversation what the partitions before hold of it."""
    last = F.max(F.struct("conv", *[F.col(c) for c in NODE])).alias("last")
    carry, before = {}, None
    for r in rows.groupBy("part").agg(F.min("conv").alias("first"), last).orderBy("part").collect():  # one row for each partition
        own = (r.last.conv, r.last.depth, r.last.a % WORD, r.last.b % WORD)
        if before and before[0] == r.first:
            carry[r.part] = before
            if r.last.conv == r.first:
                own = (r.first, before[1] + own[1], *((h + pow(w, before[1], WORD) * o) % WORD for h, o, w in zip(before[2:], own[2:], WEIGHTS, strict=True)))
        before = own

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {c: np.array(batch.column(c)) for c in batch.schema.names}
            for part in np.unique(out["part"]).tolist():
                if part in carry:
                    conv, n, *sums = carry[part]
                    own = (out["part"] == part) & (out["conv"] == conv)
                    out["depth"][own] += n
                    for name, weight, value in zip("ab", WEIGHTS, sums, strict=True):
                        for c in (name, f"under_{name}"):
                            out[c][own] = (np.uint64(value) + np.uint64(pow(weight, n, WORD)) * out[c][own].view(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_pydict(out)

    return rows.mapInArrow(add, rows.schema)


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """For every turn its conversation (`conv`), `depth` from 1, a 128-bit fingerprint of all turns up to it (`a`, `b`) and of those before, and its text's bytes."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    marks = F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), text, role).alias("b")
    slim = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv"), "turn", *marks, F.octet_length(text).cast("long").alias("size"))
    order = ["conv", F.asc_nulls_first("turn"), "a", "b"]
    rows = slim.repartitionByRange(*order).sortWithinPartitions(*order).select(F.spark_partition_id().cast("long").alias("part"), "conv", "a", "b", "size")
    names = ["part", "conv", "size", "depth", "a", "under_a", "b", "under_b"]
    return _continued(stored(rows.mapInArrow(_turn_prefixes, ", ".join(f"{n} long" for n in names)), "turns"))


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the list elements that follow each other in this partition: each gets the first of its run (`head`) and its place behind it."""
    rows = pa.Table.from_batches(batches) if (batches := [b for b in batches if b.num_rows]) else None
    if rows is None:
        return
    rows = rows.sort_by("id")
    ids, after, sizes = (rows.column(c).to_numpy() for c in ("id", "next", "n"))
    at = np.minimum(np.searchsorted(ids, after), len(ids) - 1)
    follows = np.where(ids[at] == after, at, -1)
    first = np.ones(len(ids), bool)
    first[follows[follows >= 0]] = False
    follow, size, head, place = follows.tolist(), sizes.tolist(), np.empty(len(ids), np.int64), np.empty(len(ids), np.int64)
    after, total = after.copy(), sizes.copy()
    for h in np.flatnonzero(first).tolist():
        i = last = h
        done = 0
        while i >= 0:
            head[i], place[i] = h, done
            done += size[i]
            last, i = i, follow[i]
        after[h], total[h] = after[last], done
    yield pa.RecordBatch.from_pydict({"id": ids, "next": after, "n": total, "head": ids[head], "place": place})


def list_places(links: DataFrame) -> DataFrame:
    """`id` and `place` (from 0) of every element of linked lists, given as `id` and `next` (-1 at an end).

    Each round cuts the ids into ranges and joins what lies together, so elements that follow each other should have
    near ids. Half of the ids, drawn anew each round, send an element before them to their own range, so that at least every
    fourth one goes whatever the ids are. Then places are handed back, round by round.
    """
    rounds, rest = [], links.withColumn("n", F.lit(1).cast("long"))
    while True:
        coin = [F.pmod(F.xxhash64(F.lit(len(rounds)), c), F.lit(2)) for c in ("id", "next")]
        to = F.when((F.col("next") >= 0) & (coin[0] == 1) & (coin[1] == 0), F.col("next")).otherwise(F.col("id"))
        n = rest.count()
        dealt = rest.repartitionByRange(n // CHUNK + 1, to) if n > CHUNK else rest.coalesce(1)
        done = stored(dealt.mapInArrow(_contract, "id long, next long, n long, head long, place long"), "runs")
        rounds.append(done.select("id", "head", "place"))
        rest = done.where("id = head").select("id", "next", "n")
        if rest.where("next >= 0").isEmpty():
            break
    places = rounds.pop().select("id", "place")
    while rounds:
        heads = places.select(F.col("id").alias("head"), F.col("place").alias("before"))
        places = rounds.pop().join(heads, "head").select("id", (F.col("before") + F.col("place")).alias("place"))
    return places


def _branches(nodes: DataFrame, width: int) -> DataFrame:
    """The first node of each conversation in the table: its `parent`, that one's conversation, and the next such child of the parent (`sibling`)."""
    first = nodes.groupBy("conv").agg(F.min(F.struct("node", F.struct(F.col("depth") - 1, "under_a", "under_b").alias("at"))).alias("x")).select("x.*")
    shared = nodes.where("n_convs > 1").select(F.struct(*NODE).alias("at"), F.col("node").alias("parent"), F.col("conv").alias("parent_conv"))
    found = stored(spread_join(first, shared, "at", "node").select("node", "parent", "parent_conv", F.expr(f"node div {width}").alias("span")), "branches")
    # a parent may have any number of children: they are put in line span by span, and each span is told where the next one begins
    spans = found.groupBy("parent", "span").agg(F.min("node").alias("node"))
    following = spans.select("parent", "span", F.lead("node").over(Window.partitionBy("parent").orderBy("span")).alias("node")).where("node is not null")
    line = found.unionByName(following, allowMissingColumns=True)
    line = line.withColumn("sibling", F.lead("node").over(Window.partitionBy("parent", "span").orderBy("node")))
    return line.where("parent_conv is not null").drop("span")


def _linked(nodes: DataFrame, width: int) -> DataFrame:
    """`nodes` with `parent` (null for the root), `parent_conv`, `n_children`, and the `child` and `sibling` that come next in the tour.

    Nodes are numbered by conversation and depth, so a node's parent is the number before, unless the node is its conversation's first.
    """
    branches = stored(_branches(nodes, width), "branch-order")
    of_parent = branches.groupBy("parent").agg(F.min("node").alias("branch"), F.count("*").alias("n_branches"))
    facts = branches.withColumn("begins", F.lit(True)).unionByName(of_parent.withColumnRenamed("parent", "node"), allowMissingColumns=True)
    facts = facts.unionByName(branches.select((F.col("node") - 1).alias("node"), F.lit(True).alias("cut")), allowMissingColumns=True)
    facts = facts.unionByName(of_parent.select((F.col("parent") + 1).alias("node"), F.col("branch").alias("uncle")), allowMissingColumns=True)
    facts = facts.groupBy("node").agg(*[F.max(c).alias(c) for c in facts.columns if c != "node"])
    chain = ~F.coalesce("cut", F.lit(False)) & (F.col("node") < F.lit(nodes.count()))
    begins, root = F.coalesce("begins", F.lit(False)), F.col("node") == 1
    return nodes.join(facts, "node", "left").select(
        "node", "conv", *NODE, "n_convs", "size",
        F.when(~root, F.when(begins, F.col("parent")).otherwise(F.col("node") - 1)).alias("parent"),
        F.when(~root, F.when(begins, F.col("parent_conv")).otherwise(F.col("conv"))).alias("parent_conv"),
        (F.coalesce("n_branches", F.lit(0)) + chain.cast("long")).alias("n_children"),
        F.when(chain, F.col("node") + 1).otherwise(F.col("branch")).alias("child"),
        F.when(~root, F.when(begins, F.col("sibling")).otherwise(F.col("uncle"))).alias("sibling"),
    )


def _subtree_sums(tree: DataFrame, width: int) -> DataFrame:
    """`node`, `n_leaves` and `saved` of each subtree, by sums up to the places of a node's two arcs."""
    enter, leave = F.col("node") * 2, F.col("node") * 2 + 1
    down = F.struct(enter.alias("id"), F.coalesce(F.col("child") * 2, leave).alias("next"))
    up = F.struct(leave.alias("id"), F.coalesce(F.col("sibling") * 2, F.col("parent") * 2 + 1, F.lit(-1)).alias("next"))
    places = list_places(tree.select(F.inline(F.array(down, up))))
    own = [(F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("size")).alias("saving")]
    arcs = places.join(tree.select(enter.alias("id"), *own), "id", "left").na.fill(0).withColumn("span", F.expr(f"place div {width}"))
    arcs = stored(arcs, "arcs")
    spans = arcs.groupBy("span").agg(F.sum("leaf").alias("leaves"), F.sum("saving").alias("savings"))
    earlier = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)  # as many rows as the root of the number of arcs
    spans = spans.select("span", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("leaves", "savings")])
    within = Window.partitionBy("span").orderBy("place")
    upto = arcs.select("id", "span", "leaf", "saving", F.sum("leaf").over(within).alias("l"), F.sum("saving").over(within).alias("s")).join(spans, "span")
    entered = F.col("id") % 2 == 0
    sums = [F.sum(F.when(entered, F.col(v) - F.col(t) - F.col(u)).otherwise(F.col(t) + F.col(u))).alias(n) for v, t, u, n in (("leaf", "leaves", "l", "n_leaves"), ("saving", "savings", "s", "saved"))]
    return upto.groupBy(F.expr("id div 2").alias("node")).agg(*sums)


def _listed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of one node that follow each other, as texts of up to IDS ids."""
    for batch in batches:
        rows = []
        for at, own in groupby(zip(*(c.to_pylist() for c in batch.columns), strict=True), key=lambda r: r[:3]):
            ids = [r[3] for r in own]
            rows += [(*at, ids[i], ",".join(map(str, ids[i : i + IDS]))) for i in range(0, len(ids), IDS)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], [*NODE, "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, joined by commas. Texts pass through one by one."""
    rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True))
    done: list[tuple] = []
    for at, own in groupby(rows, key=lambda r: r[:3]):
        digest, comma = hashlib.sha256(), b""
        for r in own:
            digest.update(comma + r[4].encode())
            comma = b","
        done.append((*at, digest.hexdigest()))
        if len(done) == IDS:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], [*NODE, "ends_sha256"])
            done = []
    if done:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], [*NODE, "ends_sha256"])


def _ends(prefixes: DataFrame) -> DataFrame:
    """For each node where conversations end, a digest of their ids in ascending order."""
    last = prefixes.groupBy("conv").agg(F.max(F.struct(*NODE)).alias("at")).select("at.*", "conv")
    key = "depth long, a long, b long"
    listed = last.repartitionByRange(*NODE, "conv").sortWithinPartitions(*NODE, "conv").mapInArrow(_listed_ids, f"{key}, first long, ids string")
    return listed.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(_digests, f"{key}, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    `turns` has `conv_id` (a whole number), `turn` (their order, null first; ties in a fixed order by content), `role` and `text`, of which
    missing ones are empty. `conversations` lists the ids of all conversations where some have no turns. Turns without an id are left out;
    without any conversation there is no row.

    A node is named by `conv_id`, the least conversation that begins so, and `depth`, its number of turns. `n_convs` begin so, `n_children` nodes continue it,
    `n_leaves` nodes at or below it have no children. `saved_bytes` is what storing the nodes at and below once saves in text.
    `ends_sha256` is the digest of the ids of conversations that end here, ascending and joined by commas.
    """
    taken = turn_prefixes(turns)
    ids = turns.select("conv_id").union(conversations.select("conv_id")) if conversations is not None else turns.select("conv_id")
    roots = ids.where("conv_id is not null").distinct().select(F.col("conv_id").cast("long").alias("conv"), *[F.lit(0).cast("long").alias(c) for c in taken.columns if c not in ("part", "conv")])
    prefixes = stored(taken.drop("part").unionByName(roots), "prefixes")
    grouped = prefixes.groupBy(*NODE).agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs"), *[F.max(c).alias(c) for c in ("size", "under_a", "under_b")])
    nodes = ranked(grouped, "conv", "depth", into="node")
    width = isqrt(nodes.count()) + 1
    tree = stored(_linked(nodes, width), "tree")
    done = tree.join(_subtree_sums(tree, width), "node").join(_ends(prefixes), NODE, "left")
    return done.select(
        F.col("conv").alias("conv_id"), "depth", F.col("parent_conv").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_bytes"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
