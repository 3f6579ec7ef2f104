"""Positions at whole minutes and vehicles near incidents, on rows made up for the tests with
results worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from telemetry_lake.feeds import feed
from telemetry_lake.operators.replay import nearest_vehicles, positions_by_minute

T0 = dt.datetime(2026, 3, 1, 8, 0)


def _vehicles(spark, rows):
    """rows: id, device, seconds after T0 (None: no time), location."""
    full = [(i, d, None if s is None else T0 + dt.timedelta(seconds=s), loc, None, None, None, None, None, None) for i, d, s, loc in rows]
    return spark.createDataFrame(full, feed("vehicle").landed_schema())


def _incidents(spark, rows):
    """rows: id, device, incident, seconds, location, status, type."""
    full = [(i, d, inc, typ, T0 + dt.timedelta(seconds=s), loc, status, None) for i, d, inc, s, loc, status, typ in rows]
    return spark.createDataFrame(full, feed("emergency").landed_schema())


def _minutes(df):
    return sorted((r.deviceId, (r.minute - T0).total_seconds() / 60, round(r.latitude, 9), round(r.longitude, 9), r.reported)
                  for r in df.collect())


def test_minutes_between_records(spark):
    v = _vehicles(spark, [
        ("a", "d1", 30, "[0.0,10.0]"), ("b", "d1", 150, "[12.0,22.0]"), ("b", "d1", 150, "[12.0,22.0]"),
        ("c", "d1", 180, "[13.0,23.0]"), ("x", "d1", 170, "[1.0]"), (None, "d1", None, "[1.0,1.0]"), ("n", None, 60, "[1.0,1.0]")])
    assert _minutes(positions_by_minute(v)) == [
        ("d1", 1.0, 3.0, 13.0, False), ("d1", 2.0, 9.0, 19.0, False), ("d1", 3.0, 13.0, 23.0, True)]


def test_gaps_equal_times_and_first_records(spark):
    v = _vehicles(spark, [
        ("a", "d1", 0, "[1.0,1.0]"), ("b", "d1", 0, "[2.0,2.0]"),       # one time: the greater id counts
        ("c", "d1", 600, "[12.0,2.0]"),                                  # exactly 600 s: filled in
        ("d", "d1", 1200.000001, "[0.0,0.0]"),                           # a microsecond more: not
        ("e", "d2", 59, "[5.0,5.0]")])                                   # no whole minute
    got = _minutes(positions_by_minute(v))
    assert got == [("d1", float(m), 2.0 + m, 2.0, m in (0, 10)) for m in range(11)]


def test_minutes_across_midnight(spark):
    before = 16 * 3600 - 30  # half a minute before midnight
    v = _vehicles(spark, [("a", "d1", before, "[0.0,0.0]"), ("b", "d1", before + 60, "[2.0,4.0]")])
    assert _minutes(positions_by_minute(v)) == [("d1", 960.0, 1.0, 2.0, False)]


def test_nearest_by_hand(spark):
    e = _incidents(spark, [
        ("e2", "r", "i1", 1000, "[0.0,179.95]", "Active", "Fire"), ("e1", "r", "i1", 2000, "[50.0,0.0]", "Active", "Fire"),
        ("e0", "r", "i1", 10, "[0.0,0.0]", "Resolved", "Fire"), ("e3", "r", "i2", 1000, "[0.0,0.0]", "Active", "None"),
        ("e4", "r", "i3", 90000, "[0.0,0.0]", "Active", "Police")])
    v = _vehicles(spark, [
        ("a", "east", 900, "[0.0,-179.95]"),                            # across the 180-degree meridian: 0.1 degrees away
        ("b", "moved", 500, "[0.0,179.95]"), ("c", "moved", 950, "[0.0,170.0]"),  # counts where it was last
        ("d", "late", 1000.000001, "[0.0,179.95]"), ("f", "old", 399.999999, "[0.0,179.95]"),
        ("g", "edge", 400, "[0.0,179.0]"), ("h", "r", 1000, "[0.0,179.95]"), ("i", "far", 1000, "[0.0,90.0]"),
        ("j", "edge", 1000, "[9.0]")])
    rows = sorted((r.incidentId, r["rank"] or 0, r.deviceId, r.distance_km and round(r.distance_km / (6371 * math.pi / 180), 6))
                  for r in nearest_vehicles(e, v).collect())
    assert rows == [("i1", 1, "east", 0.1), ("i1", 2, "edge", 0.95), ("i1", 3, "moved", 9.95), ("i3", 0, None, None)]


def test_search_radius_never_changes_the_result(spark):
    draw = random.Random(5)
    v = _vehicles(spark, [(f"v{i}", f"d{i % 40}", draw.uniform(0, 3000), f"[{draw.gauss(40, 1)},{draw.gauss(-100, 1)}]") for i in range(400)])
    e = _incidents(spark, [(f"e{i}", f"d{i}", f"i{i}", draw.uniform(0, 3600), f"[{draw.gauss(40, 1)},{draw.gauss(-100, 1)}]", "Active", "Fire")
                           for i in range(30)])
    results = [sorted(map(tuple, nearest_vehicles(e, v, reach_km=reach).select("incidentId", "rank", "deviceId").collect()), key=str)
               for reach in (5.0, 100.0, 5000.0)]
    assert len(results[0]) > 60
    assert results[0] == results[1] == results[2]


def test_minutes_equal_their_neighbours_on_a_straight_line(spark):
    """A vehicle that moves evenly is on its line at every minute."""
    v = _vehicles(spark, [(f"v{i:03}", "d1", 47.3 * i, f"[{47.3 * i / 1000},{-47.3 * i / 500}]") for i in range(200)])
    off = positions_by_minute(v).select(F.max(F.abs(F.col("latitude") + F.col("longitude") / 2)), F.count("*")).first()
    assert off[0] < 1e-9 and off[1] == 157
