"""Merging messages into the history: once per id, also after an interrupted run. All messages
are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from telemetry_lake.feeds import FRAME_SCHEMA, feed
from telemetry_lake.sources.history import append_missing, merge_messages

T0 = dt.datetime(2026, 4, 1)


def _frames(spark, values):
    """values: topic, offset, minutes, payload (text, or an object to encode)."""
    rows = [(None, None if v is None else (v if isinstance(v, str) else json.dumps(v)).encode(), topic, 0, offset,
             T0 + dt.timedelta(minutes=minutes), 0) for topic, offset, minutes, v in values]
    return spark.createDataFrame(rows, FRAME_SCHEMA)


MESSAGES = [
    ("gps_data", 1, 5, {"id": "new", "speed": 2.0, "timestamp": "2026-04-01T00:00:00"}),
    ("gps_data", 2, 1, {"id": "new", "speed": 1.0, "timestamp": "2026-03-31T23:59:59"}),    # reached the broker first
    ("gps_data", 3, 1, {"id": "old", "speed": 9.0}), ("gps_data", 4, 1, {"id": "no time"}),
    ("gps_data", 5, 1, '{"id": "cut off'), ("gps_data", 6, 1, {"speed": 1.0}), ("gps_data", 7, 1, None),
    ("vehicle_data", 3, 1, {"id": "old"}), ("other", 1, 1, {"id": "x"})]


def _landed(spark):
    old = ("old", "d", dt.datetime(2026, 3, 31), 5.0, None, None)
    return {"gps_data": spark.createDataFrame([old, old, (None, "d", None, None, None, None)], feed("gps").landed_schema())}


def _report(df):
    return sorted((r.table_name, str(r.event_date), r.n_before, r.n_added, r.n_after) for r in df.collect())


def _rows(spark, root, table):
    return sorted(map(tuple, spark.read.parquet(f"{root}/{table}").drop("merge_run").collect()), key=str)


def test_first_delivery_joins_and_rejects_are_set_aside(spark, scratch):
    report = merge_messages(spark, scratch, _frames(spark, MESSAGES), _landed(spark))
    assert _report(report) == [("gps_data", "2026-03-31", 1, 1, 2), ("gps_data", "None", 0, 1, 1), ("vehicle_data", "None", 0, 1, 1)]
    speeds = {r.id: r.speed for r in spark.read.parquet(f"{scratch}/gps_data").collect()}
    assert speeds == {"old": 5.0, "new": 1.0, "no time": None}
    rejected = spark.read.parquet(f"{scratch}/_rejected").collect()
    assert sorted((r.offset, r.reason) for r in rejected) == [(5, "malformed"), (6, "no_id"), (7, "null")]


def test_merging_again_adds_nothing(spark, scratch):
    merge_messages(spark, scratch, _frames(spark, MESSAGES), _landed(spark))
    before = [_rows(spark, scratch, t) for t in ("gps_data", "vehicle_data", "_rejected")]
    report = merge_messages(spark, scratch, _frames(spark, MESSAGES), _landed(spark))
    assert all(r[3] == 0 for r in _report(report))
    assert [_rows(spark, scratch, t) for t in ("gps_data", "vehicle_data", "_rejected")] == before


def test_an_interrupted_merge_is_completed(spark, scratch):
    merge_messages(spark, f"{scratch}/whole", _frames(spark, MESSAGES), _landed(spark))
    # Stopped in the middle: one table holds some of its new rows, the others none, and files
    # of an unfinished write are left behind.
    part = spark.read.parquet(f"{scratch}/whole/gps_data").where("id = 'new'").drop("merge_run")
    append_missing(part, f"{scratch}/cut/gps_data", ("id",))
    part.write.parquet(f"{scratch}/cut/gps_data/_temporary/0/task")
    merge_messages(spark, f"{scratch}/cut", _frames(spark, MESSAGES), _landed(spark))
    for table in ("gps_data", "vehicle_data", "_rejected"):
        assert _rows(spark, f"{scratch}/cut", table) == _rows(spark, f"{scratch}/whole", table)
