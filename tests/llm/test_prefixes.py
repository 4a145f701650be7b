"""The trie of conversations against one built in plain Python, and the ranking of linked lists. All turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from sudsworks.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture
def many_ranges(spark):
    """Sorted rows stay in many small partitions, so that conversations run across them."""
    names = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "13"}
    before = {k: spark.conf.get(k) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def plain_trie(turns: list[tuple], ids: list[int]) -> list[tuple]:
    own = {c: [] for c in ids}
    for c, turn, role, text in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        own[c].append((role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for c, path in sorted(own.items()):
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(c)
        ends[tuple(path)].append(c)
    out = []
    for p, m in members.items():
        below = [q for q in members if q[: len(p)] == p]
        children = [q for q in below if len(q) == len(p) + 1]
        leaves = [q for q in below if not any(r[:-1] == q for r in members if r)]
        saved = sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in below if q)
        out.append((m[0], len(p), members[p[:-1]][0] if p else -1, len(m), len(children), len(leaves), saved, hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest()))
    return sorted(out)


def rows(df) -> list[tuple]:
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


def test_trie_matches_a_plain_one(spark, many_ranges):
    rng = random.Random(1)
    turns = [(c, t, rng.choice(["user", "assistant"]), rng.choice(["hi", "é", "", "bye now"])) for c in range(60) for t in range(rng.randint(0, 6))]
    turns += [(c, t, "user", f"go on {t}") for c in (100, 101) for t in range(90)]  # long ones, equal
    turns += [(200, None, None, None), (200, 1, "user", "hi"), (201, 5, "", ""), (-3, 0, "user", "hi")]
    df = spark.createDataFrame([*turns, (None, 1, "user", "x")], SCHEMA).repartition(5)
    ids = [*range(60), 100, 101, 200, 201, 300, -3]
    assert rows(prefixes.prefix_trie(df, spark.createDataFrame([(i,) for i in [*ids, 300]], "conv_id long"))) == plain_trie(turns, ids)


def test_one_beginning_shared_by_most(spark, many_ranges):
    turns = [(c, t, "user", "same" if t == 0 and c % 3 else f"{c % 40} {t}") for c in range(300) for t in range(2)]
    assert rows(prefixes.prefix_trie(spark.createDataFrame(turns, SCHEMA))) == plain_trie(turns, list(range(300)))


def test_no_conversations(spark):
    assert prefixes.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("mixed", [False, True])
def test_places_in_linked_lists(spark, monkeypatch, mixed):
    monkeypatch.setattr(prefixes, "CHUNK", 300)
    order = list(range(2000))
    if mixed:  # neighbours in the list have ids far apart
        random.Random(4).shuffle(order)
    lists = [order[:1500], order[1500:1999], order[1999:]]
    links = [(a, b) for own in lists for a, b in zip(own, [*own[1:], -1], strict=True)]
    got = {r.id: r.place for r in prefixes.list_places(spark.createDataFrame(links, "id long, next long")).collect()}
    assert got == {a: i for own in lists for i, a in enumerate(own)}
