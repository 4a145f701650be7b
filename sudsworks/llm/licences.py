"""Licences of documents, by digests of canonical texts.

A text is brought to a canonical form: lower case, no punctuation, no copyright lines, one spelling for each word.
Its digest then equals that of the known licence text, however it was typed. Whole documents are
looked up, and each run of their lines that begins like a known text and is as long, so a licence is also found in a
longer document or a file header.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from sudsworks.llm.common import lookup, read
from sudsworks.llm.licence_digests import DIGESTS

#: Common notices and the SPDX identifiers of their licences.
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the MIT License.": "MIT",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0-only",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "This work is licensed under the Mozilla Public License, version 2.0.": "MPL-2.0",
}
#: Equivalent spellings.
SPELLINGS = {"licence": "license", "licenced": "licensed", "sub license": "sublicense", "organisation": "organization", "non commercial": "noncommercial", "copyright holder": "copyright owner"}
#: A line that names who holds the copyright; in licences themselves, other words follow "copyright" at the start of a line.
COPYRIGHT = r"(?m)^[^\p{L}\p{N}\n(©]*(?:\(c\)|©|copyright(?!ed|able|s\b|[^\p{L}\p{N}\n]+(?:notice|holder|owner|law|licen|interest|statement|treat|permission|disclaimer|and\b|or\b|in\b|to\b|on\b|the software\b)))[^\n]*$"
KNOWN = "licence string, length int, opening string, digest string"


def _spelled(text: Column) -> Column:
    for other, usual in SPELLINGS.items():
        text = F.replace(text, F.lit(f" {other} "), F.lit(f" {usual} "))
    return text


def canonical_lines(text: Column) -> Column:
    """The lines of a text in lower case, words with single spaces between them; copyright lines are empty. Null is an empty text."""
    out = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), COPYRIGHT, "")
    out = F.replace(F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " "), F.lit("\n"), F.lit(" \n "))
    out = _spelled(F.concat(F.lit(" "), out, F.lit(" ")))
    for other, usual in SPELLINGS.items():
        if " " in other:  # broken over two lines
            out = F.replace(out, F.lit(f" {other} ".replace(" ", " \n ", 2).replace(" \n ", " ", 1)), F.lit(f" {usual} \n "))
    return F.split(F.trim(out), " *\n *")


def canonical(lines: Column) -> Column:
    """A whole text, however it is broken into lines."""
    words = F.array_join(F.array_remove(lines, ""), " ")
    return F.trim(_spelled(F.concat(F.lit(" "), words, F.lit(" "))))


def known_digests(known: DataFrame) -> DataFrame:
    """Of each text in `known` (`licence`, `text`): length, first five words and digest of its canonical form."""
    texts = known.select("licence", canonical(canonical_lines(F.col("text"))).alias("text")).where("text != ''")
    return texts.select("licence", F.length("text").alias("length"), F.substring_index("text", " ", 5).alias("opening"), F.sha2("text", 256).alias("digest"))


def known_runs(text: str, openings: dict[str, dict[str, list[int]]]) -> list[str]:
    """Digests of the runs of lines that begin like a known text and are as long."""
    lines = [line for line in text.split("\n") if line]
    starts = [(at, line.partition(" ")[0]) for at, line in zip(_places(lines), lines, strict=True)]
    joined, found = " ".join(lines), set()
    ends = {at - 1 for at, _ in starts} | {len(joined)}
    for at, word in starts:
        for opening, lengths in openings.get(word, {}).items():
            if joined.startswith(opening, at):
                found.update(hashlib.sha256(joined[at : at + n].encode()).hexdigest() for n in lengths if at + n in ends)
    return sorted(found)


def _places(lines: list[str]) -> list[int]:
    out, at = [], 0
    for line in lines:
        out.append(at)
        at += len(line) + 1
    return out


def find_licences(df: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`id`, `text_sha256` (digest of the canonical text), `licence` of the whole text (or null), and `licences` found, sorted.

    `known` has `licence` and `text`, or the columns of `known_digests`. Rows equal in `key` and text give one row; empty texts match nothing.
    """
    known = known if "digest" in known.columns else known_digests(known)
    openings: dict[str, dict[str, list[int]]] = {}
    for row in known.select("opening", "length").distinct().collect():
        openings.setdefault(row.opening.partition(" ")[0], {}).setdefault(row.opening, []).append(row["length"])
    runs = pandas_udf(lambda texts: texts.map(lambda t: known_runs(t, openings)), "array<string>")
    digests = known.groupBy("digest").agg(F.min("licence").alias("found"))
    texts = df.select(F.col(key).alias("id"), canonical_lines(F.col(text)).alias("lines"))
    texts = texts.select("id", F.sha2(canonical(F.col("lines")), 256).alias("text_sha256"), runs(F.array_join("lines", "\n")).alias("runs"))
    parts = texts.select("id", "text_sha256", F.explode(F.array_union(F.array("text_sha256"), "runs")).alias("digest"))
    whole = F.col("digest") == F.col("text_sha256")
    # past the join, only the whole texts and the runs that match go on
    matched = parts.join(digests, "digest", "left").where(whole | F.col("found").isNotNull())
    return matched.groupBy("id", "text_sha256").agg(F.max(F.when(whole, F.col("found"))).alias("licence"), F.array_sort(F.collect_set("found")).alias("licences"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document."""
    known = lookup(spark, [{"licence": name, "text": text} for text, name in NOTICES.items()], "licence string, text string")
    texts = lookup(spark, [dict(zip(("licence", "length", "opening", "digest"), row, strict=True)) for row in DIGESTS], KNOWN)
    known = known_digests(known).union(texts)
    return find_licences(read(spark, data_dir, "documents"), known).withColumnRenamed("id", "doc_id")
