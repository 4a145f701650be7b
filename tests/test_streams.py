"""Streams that publish once: made-up lines and messages arrive in steps of different sizes, and the stream is restarted for each."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from unittest.mock import Mock

import pandas as pd
import pytest
from sudsworks.streaming import OverdueMachines
from sudsworks.streaming.machines import MESSAGE, OpenRuns

NEVER = "2060-01-01 12:00"


def time(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def steps(items: list, size: int) -> list[list]:
    return [items[i : i + size] for i in range(0, len(items), size)]


def landing(spark, folder, schema):
    """A function that adds rows to a folder, and the stream over it."""
    names = schema.fieldNames() if hasattr(schema, "fieldNames") else [c.split()[0] for c in schema.split(", ")]
    number = iter(range(100))

    def land(rows: list[dict]):
        spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema).write.parquet(f"{folder}/{next(number):03}")
        return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(str(folder))

    return land


def line(receipt: str, sold: str, arrived: str, gross: str = "10.00", **more) -> dict:
    when = time(sold)
    text = f"{when.month}/{when.day}/{when:%y} {when.hour % 12 or 12}:{when:%M} {when:%p}"
    return {"receipt_number": receipt, "date_text": text, "exported_at": time(arrived), "export_file": arrived, "gross_sales": gross, "status": "Closed",
            "receipt_type": "Sale", "store_id": 1, "description": "1 x Wash"} | more


@pytest.mark.parametrize("size", [2, 100])
def test_overdue_runs_are_reported_once(spark, tmp_path, size):
    start = lambda cycle, at, machine="W01": {"cycle_id": cycle, "store_id": 1, "machine_code": machine, "kind": "start", "at": time(f"2026-01-05 {at}")}
    end = lambda cycle, at, machine="W01": start(cycle, at, machine) | {"kind": "end"}
    messages = [
        start(1, "08:00"), start(10, "08:00", "D01"), start(11, "08:00", "D01"), end(10, "08:30", "D01"), end(1, "09:00"),  # ends just in time
        start(2, "09:00"), start(3, "09:30"),  # a later start ends run 2
        end(2, "10:29"), end(3, "10:31"), start(4, "11:00"), start(5, "13:00"), end(5, "13:10"),
        {"kind": "clock", "at": time(NEVER)},
    ]
    job, land = OverdueMachines(spark, str(tmp_path)), landing(spark, tmp_path / "in", MESSAGE)
    for part in steps(messages, size):
        job.watch(land(part)).awaitTermination()
    got = {r.cycle_id: (r.machine_code, str(r.overdue_at)[11:16]) for r in job.reported().collect()}
    assert got == {11: ("D01", "09:00"), 3: ("W01", "10:30"), 4: ("W01", "12:00")} and job.reported().count() == 3


def test_open_runs_take_messages_by_the_frame():
    runs, handle = Mock(), Mock(listTimers=lambda: [])
    runs.exists.return_value, runs.get.return_value = True, [(1, 0), (2, 0)]
    handle.getListState.return_value = runs
    machine = OpenRuns(limit=10)
    machine.init(handle)
    frames = [pd.DataFrame(rows, columns=["cycle_id", "at", "starts"]) for rows in ([(4, 25, True), (3, 12, True)], [(1, 10, False), (3, 22, False)])]
    assert [f.to_dict("records") for f in machine.handleInputRows((7, "W01"), iter(frames), None)] == [[{"cycle_id": 2, "store_id": 7, "machine_code": "W01", "begun": 0}]]
    runs.put.assert_called_once_with([(4, 25)])
