"""Machine runs next to sales and to each other: which sale a run belongs to, and how many machines run at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sudsworks.operators.machines import usable_cycles

def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` with fractions, by the shop's clock."""
    return (end - start).cast("interval second").cast("decimal(18,6)")


def hour_of(ts: Column) -> Column:
    """The start of the clock hour of a zone-free time."""
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(ts), F.extract(F.lit("SECOND"), ts))


def unkeyed_machine_runs(log: DataFrame, receipts: DataFrame, max_gap_minutes: int = 60) -> DataFrame:
    """Each run without a keyed receipt, with the latest sale of its shop at or before its start, if not too long before.

    Of sales rung up at the same time, the one with the greatest ``receipt_id`` counts. Runs without a
    sale within ``max_gap_minutes`` keep nulls: they may be unpaid.

    Time is cut into slots as long as the gap. A sale stands in its own slot and the next, so a run finds it
    in the run's own slot by carrying the last sale forward; no task holds more than a shop's two slots.
    """
    gap = max_gap_minutes * 60
    slot = lambda ts: F.floor(seconds_between(F.expr("TIMESTAMP_NTZ'1970-01-01'"), ts) / gap)
    runs = log.filter("receipt_number IS NULL").dropDuplicates(["cycle_id"]).select(
        "cycle_id", "store_id", "machine_code", "started_at", F.col("started_at").alias("at"), slot(F.col("started_at")).alias("slot"))
    sales = receipts.filter("receipt_type = 'Sale'").select(
        "store_id", F.col("timestamp").alias("at"), F.struct("receipt_id", "timestamp").alias("sale"),
        F.explode(F.array(slot(F.col("timestamp")), slot(F.col("timestamp")) + 1)).alias("slot"))
    in_time = Window.partitionBy("store_id", "slot").orderBy("at", F.col("cycle_id").isNotNull(), "sale.receipt_id")
    matched = runs.unionByName(sales, allowMissingColumns=True).withColumn("last", F.last("sale", ignorenulls=True).over(in_time))
    seconds = seconds_between(F.col("last.timestamp"), F.col("started_at"))
    near = matched.filter("cycle_id IS NOT NULL").withColumn("near", F.when(seconds <= gap, F.col("last")))
    return near.select(
        "cycle_id", "store_id", "machine_code", "started_at", "near.receipt_id", F.col("near.timestamp").alias("sale_time"),
        F.when(F.col("near").isNotNull(), seconds.cast("double") / 60).alias("gap_minutes"))


def peak_machines_in_use(log: DataFrame) -> DataFrame:
    """Per shop and clock hour, the most washers and the most dryers that ran at one moment, next to how many the shop has.

    A machine whose runs overlap counts once. Runs are cut at full hours, then each hour is swept from start to
    end with a running count, so no task holds more than one shop's hour.
    """
    code, hour = F.col("machine_code"), F.col("hour_start")
    kind = F.when(code.rlike("^T?W"), "washer").when(code.rlike("^T?D"), "dryer")
    runs = usable_cycles(log).select("store_id", "machine_code", kind.alias("kind"), "started_at", "ended_at").filter("kind IS NOT NULL")
    shops = runs.groupBy("store_id").agg(*[F.count_distinct(F.when(F.col("kind") == k, code)).alias(f"n_{k}s") for k in ("washer", "dryer")])
    last_hour = hour_of(F.col("ended_at") - F.expr("INTERVAL '0.000001' SECOND"))
    cut = runs.withColumn("hour_start", F.explode(F.sequence(hour_of(F.col("started_at")), last_hour, F.expr("INTERVAL '1' HOUR")))).select(
        "store_id", "machine_code", "kind", "hour_start",
        F.greatest("started_at", "hour_start").alias("begins"), F.least(F.col("ended_at"), hour + F.expr("INTERVAL '1' HOUR")).alias("ends"))
    earlier = Window.partitionBy("store_id", "hour_start", "machine_code").orderBy("begins", "ends").rowsBetween(Window.unboundedPreceding, -1)
    apart = cut.withColumn("begins", F.greatest("begins", F.max("ends").over(earlier))).filter("begins < ends")
    changes = apart.select("store_id", "hour_start", "kind", F.inline(F.array(
        F.struct(F.col("begins").alias("at"), F.lit(1).alias("change")), F.struct(F.col("ends").alias("at"), F.lit(-1).alias("change")))))
    so_far = Window.partitionBy("store_id", "hour_start").orderBy("at", "change").rowsBetween(Window.unboundedPreceding, 0)
    counts = [F.sum(F.when(F.col("kind") == k, F.col("change")).otherwise(0)).over(so_far).alias(k) for k in ("washer", "dryer")]
    peaks = changes.select("store_id", "hour_start", *counts).groupBy("store_id", "hour_start").agg(
        F.max("washer").alias("peak_washers"), F.max("dryer").alias("peak_dryers"))
    return peaks.join(shops, "store_id").select("store_id", "hour_start", "peak_washers", "peak_dryers", "n_washers", "n_dryers")
