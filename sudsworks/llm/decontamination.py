"""Passages of benchmark items in documents, by runs of ten words.

The runs of words of all items are hashed into a set that goes to every task inside the plan. Each
document's runs are hashed the same way and looked up, and a hit counts only if its words are those of an item's run.
All of it is array functions on one row at a time; documents are not exploded into words.

Most documents are done sooner: a run of ten words holds three words that start at a multiple of eight, so if
no such three words of a document occur in any item, none of its runs does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sudsworks.llm.common import free_name, read, stored

RUN = 10
#: Words looked up at regular distances before all runs of a document are hashed.
PROBE = 3
#: Runs in one set. More runs make further sets, which all take part.
SET_SIZE = 50_000
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all other non-ASCII characters; A to Z in lower case, other letters as they are."""
    touched = text.rlike(r"[\p{IsUppercase}\p{Lt}&&[^\x00-\x7F]]")  # lower() would change these as well
    lower = F.when(touched, F.translate(text, UPPER, UPPER.lower())).otherwise(F.lower(text))
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def run_hashes(hashes: str, length: int) -> str:
    """SQL for the hash of each run of `length` elements, from hashes of runs half as long."""

    def joined(left: str, right: str, by: int) -> str:
        return f"zip_with({left}, slice({right}, {by + 1}, greatest(size({right}) - {by}, 0)), (x, y) -> xxhash64(x, y))"

    done, size, power, width = "", 0, hashes, 1
    while True:
        if length & width:
            done, size = (joined(done, power, size) if done else power), size + width
        if size == length:
            return done
        power, width = joined(power, power, width), 2 * width


def _with_words(df: DataFrame, text: str) -> DataFrame:
    """The row as `_row`, and beside it its words."""
    return df.select(F.struct(*[df[c] for c in df.columns]).alias("_row"), words(df[text]).alias("_words"))


def _probe(length: int) -> int:
    return min(PROBE, length)


def _probe_hash(array: str, at: str, length: int) -> str:
    return f"xxhash64({', '.join(f'{array}[{at} + {i}]' for i in range(_probe(length)))})"


def _may_hold(runs: DataFrame, length: int) -> str:
    """SQL that is false only for documents without any run of `length` words."""
    probes = runs.where(F.col("len") == length).select(F.split("run", " ").alias("w")).select(F.explode(F.expr(f"transform(sequence(0, size(w) - {_probe(length)}), i -> {_probe_hash('w', 'i', length)})")).alias("h"))
    known = ", ".join(f"{r.h}L" for r in probes.distinct().orderBy("h").collect())
    places = f"sequence(0, size(_words) - {_probe(length)}, {length - _probe(length) + 1})"
    return f"if(size(_words) >= {length}, exists({places}, i -> {_probe_hash('_words', 'i', length)} in ({known})), false)"


def benchmark_runs(items: DataFrame) -> DataFrame:
    """Each distinct run of the items' words: its length, words, hash, and the items that hold it. Items shorter than a run are one run."""
    split = _with_words(items.select("item_id", "text"), "text").where("size(_words) > 0").withColumn("len", F.least(F.size("_words"), F.lit(RUN)))
    runs = split.select("_row.item_id", "len", F.explode(F.expr("transform(sequence(1, size(_words) - len + 1), i -> slice(_words, i, len))")).alias("_words"))
    grouped = runs.groupBy("len", F.array_join("_words", " ").alias("run")).agg(F.collect_set("item_id").alias("items"))
    hashed = grouped.withColumn("_hashes", F.expr("transform(split(run, ' '), w -> xxhash64(w))"))
    each = [F.when(F.col("len") == n, F.expr(f"({run_hashes('_hashes', n)})[0]")) for n in range(1, RUN + 1)]
    return hashed.select("len", "run", F.coalesce(*each).alias("hash"), "items")


def find_runs(docs: DataFrame, runs: DataFrame, text: str = "text", into: str = "hits", count: str = "n_words") -> DataFrame:
    """`docs` with its number of words, and `into`: where item runs occur (`at` from 0, `len`, `run`), in order.

    Every row is kept. A null text has no words. Without items there are no hits.
    """
    known = runs.select("len", "hash", "run").orderBy("len", "run").collect()
    found = []
    split = _with_words(docs, text)
    lengths = sorted({r.len for r in known})
    maybe = " or ".join(_may_hold(runs, n) for n in lengths) or "false"
    split = split.withColumn("_hashes", F.expr(f"if({maybe}, transform(_words, w -> xxhash64(w)), null)"))
    for length in lengths:
        name, own = f"_runs{length}", [r for r in known if r.len == length]
        split = split.withColumn(name, F.expr(run_hashes("_hashes", length)))
        for i in range(0, len(own), SET_SIZE):
            part = own[i : i + SET_SIZE]
            places = f"array_compact(transform({name}, (h, i) -> if(h in ({', '.join(f'{r.hash}L' for r in part)}), i, null)))"
            hits = f"transform({places}, i -> struct(i as at, {length} as len, array_join(slice(_words, i + 1, {length}), ' ') as run))"
            found.append(f"filter({hits}, x -> x.run in ({', '.join(f"'{r.run}'" for r in part)}))")
    hits = F.expr(f"coalesce(array_sort(concat({', '.join(found)})), array())" if found else "cast(array() as array<struct<at: int, len: int, run: string>>)")
    kept = [F.col("_row")[c].alias(c) for c in docs.columns if c.lower() not in (into.lower(), count.lower())]
    return split.select(*kept, F.size("_words").cast("long").alias(count), hits.alias(into))


COVERED = "aggregate({hits}, struct(0 as upto, 0L as n), (a, x) -> struct(greatest(a.upto, x.at + x.len) as upto, a.n + greatest(0, x.at + x.len - greatest(a.upto, x.at)) as n), a -> a.n)"


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which. Each row counts by itself, also if ids are missing or repeated."""
    runs = stored(benchmark_runs(read(spark, data_dir, "benchmark")), "benchmark-runs")
    hits = find_runs(read(spark, data_dir, "documents").select("doc_id", "text"), runs).withColumn("row", F.monotonically_increasing_id())
    each = hits.select("row", "doc_id", "n_words", F.expr(COVERED.format(hits="hits")).alias("n_hit"), F.explode_outer(F.expr("array_distinct(hits.run)")).alias("run"))
    named = each.join(runs.select("run", "items"), "run", "left")  # small enough to broadcast unless the benchmark is very large
    items = F.array_sort(F.transform(F.array_distinct(F.flatten(F.collect_set("items"))), lambda x: x.cast("string")))
    done = named.groupBy("row", "doc_id", "n_words", "n_hit").agg(items.alias("items"))
    return done.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def clean_of_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """`docs` without those that hold a run of any item; columns unchanged."""
    hits, count, row = (free_name(docs, n) for n in ("hits", "n_words", "row"))
    runs = stored(benchmark_runs(items), "benchmark-runs")
    # the row number keeps the filter above the search; below it, Spark would write out the search once for each use of its parts
    found = find_runs(docs, runs, into=hits, count=count).withColumn(row, F.monotonically_increasing_id())
    return found.where((F.size(hits) == 0) & (F.col(row) >= 0)).drop(hits, count, row)
