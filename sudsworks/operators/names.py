"""Misspelt customer names: the records that were probably meant.

Two names a few edits apart share a shortened form, each with at most as many characters left out. So both
sides are listed by the hashes of their shortened forms, and only names that meet there are compared. Long names
have too many such forms; they are cut into one piece more than the edits allowed, one of which must be
unharmed and hardly moved.

A name has some hundred shortened forms, which Spark's estimates of sizes leave out. So these joins are sort-merge joins;
else Spark would send all forms of all records to every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sudsworks.functions import normalise_name

#: Records with longer names are found by pieces.
LONG = 40


def _shortened(name: Column, edits: int) -> Column:
    """``name`` and all forms of it with up to ``edits`` characters left out."""
    forms = F.array(name)
    for _ in range(edits):
        less = F.transform(forms, lambda v: F.transform(F.sequence(F.lit(1), F.greatest(F.length(v), F.lit(1))), lambda i: F.concat(F.left(v, i - 1), F.substr(v, i + 1))))
        forms = F.array_distinct(F.concat(forms, F.flatten(less)))
    return forms


def _piece(name: Column, length: Column, i: int, edits: int, shift: int = 0) -> Column:
    """Piece ``i`` of ``edits + 1`` of a name of the given length, read from ``name`` with a shift."""
    start, end = (F.floor(length * k / (edits + 1)).cast("int") for k in (i, i + 1))
    return F.xxhash64(length, F.lit(i), F.when(start + shift >= 0, F.substr(name, start + shift + 1, end - start)))


def _record_keys(name: Column, edits: int) -> Column:
    short = F.transform(_shortened(name, edits), lambda v: F.xxhash64(v))
    return F.when(F.length(name) <= LONG, short).otherwise(F.array(*[_piece(name, F.length(name), i, edits) for i in range(edits + 1)]))


def _typed_keys(name: Column, edits: int) -> Column:
    none, around = F.array().cast("array<bigint>"), range(-edits, edits + 1)
    short = F.when(F.length(name) <= LONG + edits, F.transform(_shortened(name, edits), lambda v: F.xxhash64(v))).otherwise(none)
    pieces = F.array(*[_piece(name, F.length(name) + more, i, edits, shift) for more in around for i in range(edits + 1) for shift in around])
    return F.concat(short, F.when(F.length(name) > LONG - edits, F.array_distinct(pieces)).otherwise(none))


def misspelt_customer_names(receipts: DataFrame, customers: DataFrame, max_distance: int = 2) -> DataFrame:
    """For each name on receipts that no record has, the nearest records, at most ``max_distance`` edits away.

    Names are compared in normalised form. Equally near records and namesakes all get a row.
    """
    names = receipts.groupBy("customer_name").agg(F.count("*").alias("n")).select(normalise_name(F.col("customer_name")).alias("typed_name"), "n")
    names = names.filter("typed_name != ''").groupBy("typed_name").agg(F.sum("n").alias("n_receipts"))
    records = customers.select("customer_id", "customer_name", normalise_name(F.col("customer_name")).alias("name")).filter("name != ''")
    known = records.select("name").distinct()
    unknown = names.join(known.hint("merge"), names.typed_name == known.name, "left_anti")
    keyed = known.select("name", F.explode(_record_keys(F.col("name"), max_distance)).alias("key"))
    pairs = unknown.select("typed_name", F.explode(_typed_keys(F.col("typed_name"), max_distance)).alias("key")).join(keyed.hint("merge"), "key").select("typed_name", "name").distinct()
    near = pairs.withColumn("distance", F.levenshtein("typed_name", "name", max_distance)).filter("distance >= 0")
    best = near.groupBy("typed_name").agg(F.min("distance").alias("distance"))
    meant = near.join(best, ["typed_name", "distance"]).join(records.hint("merge"), "name")
    return meant.join(unknown, "typed_name").select("typed_name", "customer_id", "customer_name", "distance", "n_receipts")
