"""Missing parts of records filled in from other feeds, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from telemetry_lake.operators.repair import repair_records

T0 = dt.datetime(2026, 3, 1, 12, 0)
SCHEMA = "id string, deviceId string, timestamp timestamp, location string, note string"


def _table(spark, *rows):
    return spark.createDataFrame([(i, d, None if s is None else T0 + dt.timedelta(seconds=s), loc, f"note {i}") for i, d, s, loc in rows], SCHEMA)


def test_parts_are_taken_from_agreeing_feeds(spark, scratch):
    feeds = {
        "a": _table(spark, ("a1", None, 0, "[1,2]"), ("a1", None, 0, "[1,2]"), ("a2", "d1", 60, "[7.5]"), ("a3", "d2", None, "[3,4]"),
                    ("a4", "d3", 0, "[5,5]"), ("a5", None, None, "[1,2]"), ("a6", "d4", 0, None)),
        "b": _table(spark, ("b1", "d1", 0, "[1.0, 2.0]"), ("b2", "d1", 60, "[1.5,2]"), ("b3", "d2", 5, "[3,4]"), ("b4", None, 0, "[5,5]"),
                    ("b5", "d4", 0, None)),
        "c": _table(spark, ("c1", "d1", 0, "[1,2]"), ("c2", "d1", 60, None), ("c3", "d2", 6, "[3,4]"), ("c4", "d9", 0, "[5,5]"))}
    report = repair_records(spark, feeds, scratch).collect()
    got = {(r.table_name, r.id): (r.n_missing, r.repaired, r.deviceId, r.timestamp and (r.timestamp - T0).seconds, r.latitude, r.longitude) for r in report}
    assert len(report) == len(got) and got == {
        ("a", "a1"): (1, True, "d1", 0, 1, 2),
        ("a", "a2"): (1, True, "d1", 60, 1.5, 2),
        ("a", "a3"): (1, False, "d2", None, 3, 4),       # two times are possible
        ("a", "a5"): (2, False, None, None, 1, 2),
        ("a", "a6"): (1, False, "d4", 0, None, None),    # nobody knows
        ("b", "b4"): (1, False, None, 0, 5, 5),          # two devices were there
        ("b", "b5"): (1, False, "d4", 0, None, None),
        ("c", "c2"): (1, True, "d1", 60, 1.5, 2)}
    table = {r.id: r for r in spark.read.parquet(f"{scratch}/a").collect()}
    assert len(table) == 6 and all(r.note == f"note {i}" for i, r in table.items())
    assert (table["a2"].location, table["a1"].location, table["a6"].location) == ("[1.5,2.0]", "[1,2]", None)
