"""Personal data in texts: fixed forms, and further candidates that boosted trees accept.

E-mail addresses, IP addresses, payment cards and phone numbers in their usual forms always count. Beside
them, generous patterns propose spans that may overlap: any long group of digits, and addresses spelled out to
fool robots. Gradient-boosted trees judge these by their format and the words around them. They learn from the
whole corpus, without labels: its phone numbers and addresses rewritten without `+` and `@` are true examples, its numbers that
cannot be dialled false ones. A few made-up examples of both kinds are always there. What may be either teaches nothing. The
threshold is precise on examples set aside. Examples that look the same to the trees are counted, not repeated, so learning
takes no longer on a large corpus. All of it is column expressions and Spark's own trees.
"""

from __future__ import annotations

import random

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sudsworks.llm.common import free_name, lookup, read, stored

#: Patterns never go back into a run that failed: their work grows with the length of the text, not its square.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "number": r"[+(]?[0-9](?:[ ().-]{0,3}[0-9]){6,}+",
    "spelled": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++ ?[\[(]at[\])] ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++",
}
KINDS = list(FORMS)
BASE = KINDS[:4]
#: What a text must hold for a pattern to be worth trying.
NEEDS = {"email": "@", "phone": "+", "spelled": "at"}
CONTEXT = 24
MATCH = "struct<kind: string, i: int, match: string, gap: int, before: string, after: string>"
#: Examples from the corpus for each made-up one, at most; where there are more, the made-up ones weigh more.
CORPUS_SHARE = 30
PRECISION = 0.95

DATED = "^(19|20)[0-9]{2}[-./ ][0-9]{1,2}[-./ ][0-9]{1,2}|^[0-9]{1,2}[-./][0-9]{1,2}[-./](19|20)[0-9]{2}"
OCTET = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
FEATURES = {
    "length": "length(match)",
    "digits": "length(digits)",
    "groups": "size(split(match, '[^0-9]+'))",
    "plus": "int(match like '+%')",
    "bracket": "int(contains(match, '('))",
    "dots": "length(match) - length(replace(match, '.', ''))",
    "distinct": "size(array_distinct(split(digits, '')))",
    "letter_before": "int(before rlike '[A-Za-z]$')",
    "letter_after": "int(after rlike '^[A-Za-z]')",
    "assigned": "int(before rlike '[=:\"] ?$')",
    "named": "int(lower(before) rlike 'tel|phone|call|mobile|cell|fax|contact|reach|dial|whatsapp|text ')",
    "counted": "int(lower(before) rlike 'order|invoice|total|no[.]|item|id|sum|date|since|until')",
    "dated": f"int(match rlike '{DATED}')",
    "thousands": "int(match rlike '^[0-9]{1,3}([ .][0-9]{3})+$')",
    "zero": "int(digits like '0%')",
    "last": "length(regexp_extract(match, '[0-9]+$', 0))",
    "number": "1",  # the rest says nothing about spelled-out addresses
}
#: Numbers that cannot be dialled: parts of codes, dates, and as many digits as a card has.
NO_PHONE = f"kind = 'number' and (before rlike '[A-Za-z]$' or after rlike '^[A-Za-z]' or length(digits) > 13 or match rlike '{DATED}')"
#: The same things as other forms would write them.
REWRITTEN = {
    "phone": "array(substr(match, 2), regexp_replace(match, '^[+][0-9]{1,2}[ -]?', ''), regexp_replace(match, '^[+][0-9]{1,2}[ -]?', '0'))",
    "email": "array(replace(replace(match, '@', ' [at] '), '.', ' [dot] '), replace(match, '@', ' (at) '))",
}

#: Shapes of made-up examples (9 is any digit), and what stands before them.
PHONES = ["0999 999 9999", "0999-999-9999", "0999 9999999", "(999) 999-9999", "999-999-9999", "999 999 9999", "999.999.9999", "(09) 9999 9999", "99 9999 9999", "9 999 999 9999", "09999999999"]
NUMBERS = ["9999-99-99 99", "99.99.9999 99", "9999/99", "9 999 999", "99 999 999", "9.9999999", "99999999", "999999999", "9999999999", "9999 9999 9999 9999", "9999999999999999", "999-9-99-999999-9"]
BEFORE_PHONES = ["call me on ", "phone: ", "tel. ", "my mobile is ", "reach us at ", "text ", "", "and then ", "for more. "]
BEFORE_NUMBERS = ["order ", "invoice no. ", "total ", "id ", "on ", "since ", "", "and then ", "for more. "]
ADDRESSES = ["jo [at] example [dot] com", "a.smith (at) mail.example.org", "info [at] example.net"]
EXAMPLE = "kind string, match string, before string, after string, label double"


def made_up_examples() -> list[dict]:
    """Phone numbers, spelled-out addresses and other numbers with random digits, the same ones each time."""
    rng, out = random.Random(1), []
    for label, shapes, contexts in ((1.0, PHONES, BEFORE_PHONES), (0.0, NUMBERS, BEFORE_NUMBERS)):
        for shape in shapes:
            for before in contexts:
                for after in ("", " and so on", ". Then"):
                    match = "".join(str(rng.randint(0, 9)) if c == "9" else c for c in shape)
                    out.append({"kind": "number", "match": match, "before": before, "after": after, "label": label})
    return out + [{"kind": "spelled", "match": a, "before": b, "after": "", "label": 1.0} for a in ADDRESSES for b in BEFORE_PHONES]


def _matches(text: Column, kind: str) -> Column:
    """All matches of one form, in order: the match, the text since the one before, and what follows."""
    pattern = FORMS[kind]
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    follow = F.slice(gaps, F.lit(2), F.size(gaps))
    each = F.transform(
        F.arrays_zip(found.alias("m"), gaps.alias("g"), follow.alias("f")),
        lambda x, i: F.struct(F.lit(kind).alias("kind"), i.alias("i"), x["m"].alias("match"), F.length(x["g"]).alias("gap"), F.right(x["g"], F.lit(CONTEXT)).alias("before"), F.left(x["f"], F.lit(CONTEXT)).alias("after")),
    )
    there = F.contains(text, F.lit(NEEDS[kind])) if kind in NEEDS else text.rlike("[0-9]")
    none = F.expr(f"cast(array() as array<{MATCH}>)")
    return F.when(there, F.filter(each, lambda x: x["match"].isNotNull())).otherwise(none)


def _valid() -> Column:
    """Whether a match of a fixed form holds what it should. What fails is dropped; there is no second try inside it."""
    size = F.length("digits")
    return (
        F.when(F.col("kind") == "ip", F.col("match").rlike(rf"^{OCTET}(\.{OCTET}){{3}}$"))
        .when(F.col("kind") == "card", size.between(12, 19) & F.expr("luhn_check(digits)"))
        .when(F.col("kind") == "phone", size.between(9, 15))
        .otherwise(F.lit(True))
    )


def candidate_spans(df: DataFrame, key: str, text: str) -> DataFrame:
    """One row for each valid match and each proposed span (`start`, `end` in characters), and one without span for every text."""
    texts = df.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = texts.select("id", F.xxhash64("text").alias("version"), F.explode(F.concat(F.expr(f"array(cast(null as {MATCH}))"), *[_matches(F.col("text"), k) for k in KINDS])).alias("x")).select("id", "version", "x.*")
    rows = rows.repartition("id", "version").dropDuplicates(["id", "version", "kind", "i"])
    so_far = F.sum(F.col("gap") + F.length("match")).over(Window.partitionBy("id", "version", "kind").orderBy("i"))
    placed = rows.withColumn("end", so_far).withColumn("start", F.col("end") - F.length("match")).withColumn("digits", F.regexp_replace("match", "[^0-9]", ""))
    placed = placed.withColumn("base", F.col("kind").isin(BASE)).where(F.col("kind").isNull() | _valid())
    order = Window.partitionBy("id", "version").orderBy("start", "end")
    ends = F.max(F.when(F.col("base"), F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.min(F.when(F.col("base"), F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    over = (F.coalesce(ends, F.lit(-1)) > F.col("start")) | (F.coalesce(starts, F.lit(2**62)) < F.col("end"))
    return placed.withColumn("covers", over)


def _measured(spans: DataFrame) -> DataFrame:
    """Spans with the figures that the trees judge them by."""
    return spans.withColumn("digits", F.regexp_replace("match", "[^0-9]", "")).select("*", *[F.expr(f"double(if(kind = 'number', {e}, 0))").alias(f"f_{n}") for n, e in FEATURES.items()])


def _as_vectors(measured: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=[f"f_{n}" for n in FEATURES], outputCol="features").transform(measured)


def examples(spans: DataFrame) -> DataFrame:
    """What the trees learn from: one row for all examples with the same figures and `label`, and their number `n`.

    A fifth of the examples is for the `test` that sets the threshold.
    """
    true = [spans.where(F.col("kind") == k).select(F.lit(to).alias("kind"), F.explode(F.expr(REWRITTEN[k])).alias("match"), "before", "after", F.lit(1.0).alias("label")) for k, to in (("phone", "number"), ("email", "spelled"))]
    false = spans.where(f"not base and not covers and {NO_PHONE}").select("kind", "match", "before", "after", F.lit(0.0).alias("label"))
    made_up = lookup(spans.sparkSession, made_up_examples(), EXAMPLE).withColumn("made_up", F.lit(True))
    found = true[0].union(true[1]).union(false).withColumn("made_up", F.lit(False)).union(made_up)
    test = F.pmod(F.xxhash64("match", "before", "after"), F.lit(5)) == 0
    return _measured(found).groupBy(*[f"f_{n}" for n in FEATURES], "label", "made_up", test.alias("test")).agg(F.count("*").alias("n"))


def accept_candidates(spans: DataFrame) -> DataFrame:
    """The proposed spans beside the fixed forms that the trees accept."""
    counted = stored(examples(spans), "privacy-examples")
    total = counted.agg(F.sum(F.when(F.col("made_up"), F.col("n"))).alias("made_up"), F.sum("n").alias("all")).first()
    more = max(1.0, (total["all"] - total.made_up) / (CORPUS_SHARE * total.made_up))
    weighed = _as_vectors(counted).select("features", "label", "test", (F.col("n") * F.when(F.col("made_up"), more).otherwise(1.0)).alias("weight"))
    model = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=1, weightCol="weight").fit(weighed.where("not test"))
    chance = F.round(vector_to_array("probability")[1], 2)
    bins = model.transform(weighed.where("test")).groupBy(chance.alias("p")).agg(F.sum(F.col("label") * F.col("weight")).alias("true"), F.sum("weight").alias("n")).orderBy(F.desc("p")).collect()
    threshold, true, n = 2.0, 0.0, 0.0
    for b in bins:
        true, n = true + b["true"], n + b.n
        threshold = b.p if true >= PRECISION * n else threshold
    proposed = spans.where(f"kind is not null and not base and not covers and not ({NO_PHONE})")
    return model.transform(_as_vectors(_measured(proposed))).where(chance >= F.lit(max(threshold, 0.5))).select(*spans.columns)


def find_personal_data(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text's spans of personal data: `id`, `version` (hash of the text) and `spans` (start, end, kind, base), in order.

    A null text is an empty one and has no spans. Rows equal in `key` and text give one row.
    """
    spans = stored(candidate_spans(df, key, text), "privacy-spans")
    chosen = spans.where("kind is null or base").union(accept_candidates(spans))
    number = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    span = F.when(F.col("kind").isNotNull(), F.struct("start", number.alias("order"), "end", "kind", "base"))
    return chosen.select("id", "version", span.alias("s")).groupBy("id", "version").agg(F.array_sort(F.collect_list("s")).alias("spans"))


def redact_personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """`df` with `[PRIVATE]` in place of all personal data in `text`; all rows and columns stay. Spans that overlap are hidden as one."""
    row, spans = free_name(df, "row"), free_name(df, "spans")
    rows = stored(df.withColumn(row, F.monotonically_increasing_id()), "rows")
    found = find_personal_data(rows, row, text).select(F.col("id").alias(row), F.col("spans").alias(spans))
    step = f"""aggregate({spans}, struct('' as done, 0L as at), (a, s) -> if(s.end <= a.at, a, struct(
        concat(a.done, substr(`{text}`, int(a.at) + 1, int(greatest(s.start - a.at, 0))), if(s.start >= a.at, '[PRIVATE]', '')) as done, bigint(s.end) as at)),
        a -> concat(a.done, substr(`{text}`, int(a.at) + 1)))"""
    return rows.join(found, row).withColumn(text, F.when(F.size(spans) > 0, F.expr(step)).otherwise(F.col(text))).select(*df.columns)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: how much of each kind, and where."""
    found = find_personal_data(read(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["base"])
    counts = [F.expr(f"bigint(size(filter(spans, s -> s.kind = '{k}')))").alias(f"n_{k}") for k in BASE]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
