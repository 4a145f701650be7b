"""Connected groups of linked records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sudsworks.plans.warehouse import new_run_folder

SPREAD = 8


def spread_join(rows: DataFrame, facts: DataFrame, on: str, by: str, how: str = "inner") -> DataFrame:
    """Join `rows` to `facts` (one row for each value of `on`), with the rows of one value dealt to several tasks by `by`.

    Spark's estimate of `facts` knows nothing of its copies, so it is told not to send them whole to every task.
    """
    dealt = rows.withColumn("_at", F.pmod(F.xxhash64(by), F.lit(SPREAD)))
    copies = facts.withColumn("_at", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SPREAD - 1).cast("bigint"))))
    return dealt.join(copies.hint("merge"), [on, "_at"], how).drop("_at")


def connected_components(links: DataFrame) -> DataFrame:
    """`id` and `component` (the least id reachable) of every id that `links` (columns `a` and `b`) join to another.

    Each round, every id takes the least label among its neighbours, hands that offer on to the id that
    its own label names, and then takes over the label of the id its new label names. So labels cross a chain in
    leaps, and a chain of thousands takes about ten rounds. It ends when a round changes nothing.
    Every round is written to shared storage, which cuts the plan and survives lost executors. All joins are
    sort-merge joins: the written files are far smaller than their rows in memory, and Spark would broadcast them.
    """
    spark = links.sparkSession
    folder = new_run_folder(spark, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")
    edges = stored(links.where("a != b").select(both).select("e.*").distinct(), "links")
    labels = edges.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("id"), F.least("a", "b").alias("label"))
    turn = 0
    while True:
        turn += 1
        near = spread_join(edges, labels.withColumnRenamed("id", "b"), "b", "a").groupBy(F.col("a").alias("id")).agg(F.min("label").alias("offer"))
        now = labels.join(near.hint("merge"), "id", "left").withColumn("offer", F.coalesce("offer", "label"))
        moves = now.select("id", F.least("label", "offer").alias("label"), F.col("label").alias("old")).union(now.select("label", "offer", F.lit(None)))
        moved = moves.groupBy("id").agg(F.min("label").alias("label"), F.max("old").alias("old"))
        named = moved.select(F.col("id").alias("label"), F.col("label").alias("next")).where("label != next")
        jumped = spread_join(moved, named, "label", "id", "left").select("id", F.coalesce("next", "label").alias("label"), "old")
        jumped = stored(jumped, f"labels-{turn}")
        labels = jumped.select("id", "label")
        if jumped.where("label != old").isEmpty():
            return labels.withColumnRenamed("label", "component")
