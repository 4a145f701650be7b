"""Places in a total order, and running values of sorted groups, without a task that holds a whole group or all rows.

Rows are sorted into ranges. A range counts for itself, and what the ranges before it add up to is one row for each range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sudsworks.llm.common import free_name, lookup, stored

ROW_BITS = 33  #: of a monotonically increasing id, those that count the rows of a partition


def ranked(df: DataFrame, *order: Column | str, into: str = "place") -> DataFrame:
    """`df` in a new column `into`: each row's place in `order`, from 1 without gaps. Rows equal in `order` follow each other in any order.

    The sorted rows are written once, so places stay the same if an executor is lost. `df` should be slim.
    """
    at = free_name(df, "at")
    rows = stored(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(at, F.monotonically_increasing_id()), "ranked")
    part = F.shiftright(at, ROW_BITS)
    before, offsets = 0, []
    for r in rows.groupBy(part.alias("part")).count().orderBy("part").collect():  # one row for each range
        offsets.append({"part": r.part, "before": before})
        before += r["count"]
    own = lookup(df.sparkSession, offsets, "part long, before long").select(F.col("part").alias(f"{at}part"), F.col("before").alias(f"{at}before"))
    in_part = F.col(at).bitwiseAND((1 << ROW_BITS) - 1)
    placed = rows.join(F.broadcast(own), part == own[f"{at}part"])
    return placed.select(*[rows[c] for c in df.columns if c.lower() != into.lower()], (F.col(f"{at}before") + in_part + 1).alias(into))
