"""Suggestions for misspelt names against a comparison of all names with all records. The names are made up."""

from __future__ import annotations

import random
import unicodedata

import pytest

from sudsworks.operators.names import misspelt_customer_names


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def normal(name: str) -> str:
    return " ".join(w for w in unicodedata.normalize("NFC", name).lower().split(" ") if w)


def garbled(rng: random.Random, name: str) -> str:
    out = list(name)
    for _ in range(rng.randint(1, 3)):
        i = rng.randrange(len(out) + 1)
        out[i : i + rng.randint(0, 1)] = rng.choice(["", "é", "x", "a"])
    return "".join(out)


@pytest.mark.parametrize("edits", [1, 2])
def test_suggestions_equal_a_full_comparison(spark, edits):
    rng = random.Random(edits)
    parts = ["Ana", "José", "Mara", "Li", "Nuñez", "Go", "Santos-Reyes", "O'Neil", "de la Cruz y Montemayor Villanueva"]
    records = [(str(i), " ".join(rng.choices(parts, k=rng.randint(1, 3)))) for i in range(60)]
    records += [("90", None), ("91", ""), ("92", "A"), ("93", "Q" * 39), ("94", "R" * 42), ("95", "Ana"), ("96", "ana")]
    typed = [garbled(rng, n) for _, n in records[:60] for _ in range(3)] + ["", " ", None, "B", "AB", "Q" * 41, "R" * 40, "ANA  ", "josé go", "z" * 3000]
    names = {}
    for n in typed:
        if n and normal(n):
            names[normal(n)] = names.get(normal(n), 0) + 1
    known = [(i, n, normal(n)) for i, n in records if n]
    want = set()
    for name, count in names.items():
        if len(name) < 100 and all(name != k for *_, k in known):
            near = [(distance(name, k), i, n) for i, n, k in known]
            least = min(near)[0]
            want |= {(name, i, n, d, count) for d, i, n in near if d == least <= edits}
    got = misspelt_customer_names(spark.createDataFrame([(n,) for n in typed], "customer_name string"), spark.createDataFrame(records, "customer_id string, customer_name string"), edits)
    assert {tuple(r) for r in got.collect()} == want
    assert len({w[0] for w in want}) > 20 and any(len(w[0]) > 40 for w in want)


def test_shortened_forms_are_never_broadcast(spark, capsys):
    receipts = spark.createDataFrame([("Ana Gp",)], "customer_name string")
    records = spark.createDataFrame([("1", "Ana Go")], "customer_id string, customer_name string")
    misspelt_customer_names(receipts, records).explain()
    forms = [line for line in capsys.readouterr().out.splitlines() if "Join [key" in line]
    assert len(forms) == 2 and all("SortMergeJoin" in line for line in forms)
