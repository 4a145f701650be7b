"""Machines whose run has not ended in time, reported while the messages of washers and dryers stream in."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from sudsworks.streaming.tables import append_to, to_clock, to_instant, written

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
NEVER = np.iinfo("int64").max
MESSAGE = "cycle_id bigint, store_id bigint, machine_code string, kind string, at timestamp_ntz"


class OpenRuns(StatefulProcessor):
    """The open runs of one machine: usually one, more only where several started at the same moment.

    Times are microseconds. A timer is set for each run's limit; a message after the limit does the same earlier.
    """

    def __init__(self, limit: int):
        self.limit = limit

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.runs = handle.getListState("runs", "cycle_id bigint, begun bigint")

    def _remember(self, runs: list[tuple[int, int]]) -> None:
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        if runs:
            self.runs.put(runs)
            for due in {begun + self.limit for _, begun in runs}:
                self.handle.registerTimer(due // 1000 + 1)  # timers count milliseconds; this one rings after the limit, not at it
        else:
            self.runs.clear()

    def _overdue(self, key: tuple, runs: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"cycle_id": runs["cycle_id"], "store_id": key[0], "machine_code": key[1], "begun": runs["at"]})

    def _open(self) -> pd.DataFrame:
        runs = [(r[0], r[1]) for r in self.runs.get()] if self.runs.exists() else []
        return pd.DataFrame(runs, columns=["cycle_id", "at"], dtype="int64")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        came = pd.concat([r[["cycle_id", "at", "starts"]] for r in rows]).sort_values(["at", "starts"])
        # open runs as if they had just started, then the messages in their order; an end comes before a start of the same moment
        log = pd.concat([self._open().assign(starts=True), came], ignore_index=True)
        place = log.index.to_series().where(~log["starts"].astype(bool))
        log["end"] = place.groupby(log["cycle_id"]).bfill()
        runs = log[log["starts"].astype(bool)]
        begun, due, times = runs["at"].to_numpy(), runs["at"].to_numpy() + self.limit, log["at"].to_numpy()
        starts = np.append(np.sort(begun), NEVER)
        next_start = starts[np.searchsorted(starts, begun, side="right")]
        ended = np.where(runs["end"].notna(), times[runs["end"].fillna(0).astype("int64")], NEVER)
        still = np.minimum(next_start, ended) > due
        late = still & (came["at"].max() > due)
        self._remember(list(runs.loc[still & ~late, ["cycle_id", "at"]].itertuples(index=False, name=None)))
        yield self._overdue(key, runs[late])

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        runs = self._open()
        late = runs["at"] + self.limit < expiredTimerInfo.getExpiryTimeInMs() * 1000
        self._remember(list(runs[~late].itertuples(index=False, name=None)))
        yield self._overdue(key, runs[late])

    def close(self) -> None:
        pass


class OverdueMachines:
    """Runs that were not over ``limit`` minutes after their start, each reported once, in a table under ``folder``.

    A run is over when its end message comes or a later run starts on the machine. Messages (``cycle_id``, ``store_id``,
    ``machine_code``, ``kind``, ``at``) must come in order of time; those of one micro-batch may be mixed. Any message moves the
    clock for all machines, also one of a kind other than ``start`` and ``end``.
    """

    FOUND = "cycle_id bigint, store_id bigint, machine_code string, started_at timestamp_ntz, overdue_at timestamp_ntz"

    def __init__(self, spark: SparkSession, folder: str, limit_minutes: int = 60):
        self.spark, self.found, self.limit = spark, f"{folder}/overdue", limit_minutes * 60_000_000

    def watch(self, messages: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Start watching. Timers need Spark's RocksDB state store, which this stream uses whatever the session's setting is."""
        timed = messages.withColumn("instant", to_instant(F.col("at"))).withWatermark("instant", "1 second")
        moments = timed.select("store_id", "machine_code", "cycle_id", "instant", F.unix_micros("instant").alias("at"), F.col("kind").eqNullSafe("start").alias("starts"))
        runs = moments.groupBy("store_id", "machine_code").transformWithStateInPandas(
            OpenRuns(self.limit), "cycle_id bigint, store_id bigint, machine_code string, begun bigint", "Append", "EventTime")
        times = [to_clock(F.timestamp_micros(F.col("begun") + more)).alias(name) for name, more in (("started_at", 0), ("overdue_at", self.limit))]
        before = self.spark.conf.get(STATE_STORE)
        self.spark.conf.set(STATE_STORE, ROCKSDB)
        try:
            return append_to(runs.select("cycle_id", "store_id", "machine_code", *times), self.found, available_now=available_now)
        finally:
            self.spark.conf.set(STATE_STORE, before)

    def reported(self) -> DataFrame:
        return written(self.spark, self.found, self.FOUND)
