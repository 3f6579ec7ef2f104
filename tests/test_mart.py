"""The fleet mart: hand-made rows, and days replaced one at a time."""

from __future__ import annotations

import datetime as dt
import uuid

from telemetry_lake.feeds import FEEDS, feed
from telemetry_lake.operators.mart import build_mart, fleet_hours, refresh_mart

T0 = dt.datetime(2026, 3, 1, 23, 30)
ROUTES = "deviceId string, make string, vehicleType string"


def _feeds(spark, **rows):
    """Per feed rows of some columns, made up for the test; the others are null."""
    out = {}
    for f in FEEDS:
        out[f.label] = spark.createDataFrame([tuple(r.get(c) for c in f.columns) for r in rows.get(f.label, [])], feed(f.label).landed_schema())
    return out


def _vehicle(i, minutes, speed, device="d1"):
    return {"id": i, "deviceId": device, "timestamp": T0 + dt.timedelta(minutes=minutes), "speed": speed}


def _incident(i, minutes, incident, type_):
    return {"id": i, "deviceId": "d1", "timestamp": T0 + dt.timedelta(minutes=minutes), "incidentId": incident, "type": type_}


def test_feeds_count_on_their_own(spark):
    feeds = _feeds(spark, vehicle=[_vehicle("a", 0, 10.0), _vehicle("a", 0, 10.0), _vehicle("b", 29, 20.0), _vehicle("c", 30, None),
                                   _vehicle("d", 0, 1.0, device=None)],
                   emergency=[_incident("e", 0, "i1", "Fire"), _incident("f", 1, "i1", "Fire"), _incident("g", 2, "i2", "None"),
                              _incident("h", 3, "i3", None)])
    hours = fleet_hours(feeds, spark.createDataFrame([("d1", "Made", "taxi")], ROUTES))
    rows = sorted((r.hour_start.hour, r.make, r.n_vehicle, r.n_gps, r.n_emergency, r.avg_speed, r.avg_aqi, r.n_incidents) for r in hours.collect())
    assert rows == [(0, "Made", 1, 0, 0, None, None, 0), (23, "Made", 2, 0, 4, 15.0, None, 1)]


def test_a_day_is_replaced_and_others_stay(spark):
    table, routes = f"mart_{uuid.uuid4().hex[:8]}", spark.createDataFrame([], ROUTES)
    build_mart(spark, table, _feeds(spark, vehicle=[_vehicle("a", 0, 10.0), _vehicle("b", 60, 20.0), _vehicle("c", 1500, 30.0)]), routes)

    def state():
        rows = spark.table(table).selectExpr("event_date", "avg_speed", "_metadata.file_path AS file").collect()
        return {r.event_date.day: (r.avg_speed, r.file) for r in rows}

    before = state()
    assert {day: speed for day, (speed, _) in before.items()} == {1: 10.0, 2: 20.0, 3: 30.0}
    changed = _feeds(spark, vehicle=[_vehicle("a", 0, 99.0), _vehicle("b", 60, 50.0)])
    refresh_mart(spark, table, changed, routes, [dt.date(2026, 3, 2)])
    after = state()
    assert after[2][0] == 50.0 and after[1] == before[1] and after[3] == before[3]
    refresh_mart(spark, table, changed, routes, [dt.date(2026, 3, 3)])  # no row is left on that day
    assert state().keys() == {1, 2} and state()[1] == before[1]
