"""Washers and dryers: how busy they are, and how long customers wait for them.

Both reports start from usable runs: lines sent twice count once, and runs without an
end, or that end before they start, are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sudsworks.functions import month_of


def usable_cycles(log: DataFrame) -> DataFrame:
    """Runs of a machine with a sensible end, each once."""
    return log.filter(F.col("ended_at") > F.col("started_at")).dropDuplicates(["cycle_id"])


def _between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` with fractions, 0 instead of less."""
    seconds = (end - start).cast("interval second").cast("decimal(18,6)").cast("double")
    return F.greatest(seconds, F.lit(0.0))


def machine_utilization(log: DataFrame) -> DataFrame:
    """Busy hours of each machine and month, and their share of its shop's working hours.

    A run belongs to the day it starts on. A shop works from the first start to the last
    end among the runs of a day; time covered by several runs of one machine counts once.
    No window holds more than one machine's runs of one day.
    """
    one_day = ["store_id", "machine_code", "day"]
    earlier = Window.partitionBy(*one_day).orderBy("started_at", "cycle_id").rowsBetween(Window.unboundedPreceding, -1)
    runs = usable_cycles(log).withColumn("day", F.to_date("started_at")).withColumn("covered", F.max("ended_at").over(earlier))
    machine_days = runs.groupBy(*one_day).agg(
        F.count("*").alias("n"),
        F.sum(_between(F.greatest("started_at", "covered"), F.col("ended_at"))).alias("busy"),
        F.min("started_at").alias("first"),
        F.max("ended_at").alias("last"),
    )
    shop_days = machine_days.groupBy("store_id", "day").agg(_between(F.min("first"), F.max("last")).alias("open"))
    shops = shop_days.groupBy("store_id", month_of(F.col("day")).alias("month")).agg((F.sum("open") / 3600).alias("shop_hours"))
    machines = machine_days.groupBy("store_id", "machine_code", month_of(F.col("day")).alias("month")).agg(
        F.sum("n").alias("n_cycles"), (F.sum("busy") / 3600).alias("busy_hours"))
    return machines.join(shops, ["store_id", "month"]).select(
        "store_id", "machine_code", "month", "n_cycles", "busy_hours", "shop_hours",
        F.least(F.col("busy_hours") / F.col("shop_hours"), F.lit(1.0)).alias("utilization"))


def service_times(receipts: DataFrame, log: DataFrame) -> DataFrame:
    """Minutes from a sale to its first machine start and to its last machine end, by shop and hour of sale.

    Some sales are rung up after the machine has started; their wait is 0.
    """
    runs = usable_cycles(log.filter(F.col("receipt_number").isNotNull())).groupBy(F.col("receipt_number").alias("receipt_id")).agg(
        F.min("started_at").alias("first"), F.max("ended_at").alias("last"))
    sold = F.col("timestamp")
    served = receipts.select("receipt_id", "store_id", "timestamp").join(runs, "receipt_id").select(
        "store_id", F.hour(sold).alias("hour"),
        (_between(sold, F.col("first")) / 60).alias("wait"), (_between(sold, F.col("last")) / 60).alias("duration"))
    return served.groupBy("store_id", "hour").agg(
        F.count("*").alias("n_receipts"), F.median("wait").alias("median_wait"), F.max("wait").alias("longest_wait"),
        F.median("duration").alias("median_duration"))
