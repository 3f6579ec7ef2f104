"""Continuous jobs on made-up streams: heartbeats, restarts on the same checkpoint,
deduplication within the watermark, state kept across restarts."""

from __future__ import annotations

import datetime as dt

import pytest

from telemetry_lake.feeds import feed
from telemetry_lake.plans.streams import run_to_table
from telemetry_lake.streaming import continuous as cont
from telemetry_lake.streaming.landing import ONE_SHOT, LandingRefused

# Every row written by these tests is made up for the test.
T0 = dt.datetime(2026, 3, 1, 8, 0)


def _schema(label):
    return feed(label).landed_schema().add(cont.HEARTBEAT, "boolean")


def _write(spark, folder, label, rows):
    rows = [r if len(r) == len(_schema(label)) else (*r, None) for r in rows]
    spark.createDataFrame(rows, _schema(label)).write.mode("append").parquet(folder)


def _emergency(i, minutes, type_="Fire", status="Active", incident="inc1"):
    return (f"e{i}", "d1", incident, type_, T0 + dt.timedelta(minutes=minutes), "[34.0,-118.0]", status, "made up")


def _heartbeat(label, when):
    return tuple({"timestamp": when, cont.HEARTBEAT: True}.get(c) for c in _schema(label).fieldNames())


def test_closed_days_are_emitted_once_and_restart_adds_nothing(spark, scratch):
    src = f"{scratch}/emergency"
    _write(spark, src, "emergency", [_emergency(1, 0), _emergency(2, 10, status="Resolved"),
                                     _emergency(2, 10, status="Resolved"), _emergency(3, 60 * 24, incident="inc2"),
                                     _emergency(4, 5, type_="None")])
    _write(spark, src, "emergency", [_heartbeat("emergency", T0 + dt.timedelta(days=30))])

    def stream():
        return spark.readStream.schema(_schema("emergency")).parquet(src)

    first = run_to_table(spark, cont.incident_counts_stream(stream()), "counts", f"{scratch}/job").collect()
    again = run_to_table(spark, cont.incident_counts_stream(stream()), "counts", f"{scratch}/job").collect()
    rows = sorted((r.window_start.day, r.type, r.n_reports, r.n_active, r.n_resolved, r.n_incidents) for r in first)
    assert rows == [(1, "Fire", 2, 1, 1, 1), (2, "Fire", 1, 1, 0, 1)]
    assert sorted(map(tuple, again)) == sorted(map(tuple, first))


def test_dedupe_and_alerts_once_per_id(spark, scratch):
    src = f"{scratch}/emergency"
    _write(spark, src, "emergency", [_emergency(1, 0), _emergency(1, 0), _emergency(2, 1, type_="None"),
                                     _emergency(3, 2, status="Resolved"), _emergency(4, 3)])
    routes = spark.createDataFrame([("d1", "private")], "deviceId string, vehicleType string")
    stream = spark.readStream.schema(feed("emergency").landed_schema()).parquet(src)
    alerts = run_to_table(spark, cont.alerts_stream(stream, routes), "alerts", f"{scratch}/job").collect()
    assert sorted((a.id, a.vehicleType, a.latitude) for a in alerts) == [("e1", "private", 34.0), ("e4", "private", 34.0)]


def test_heartbeats_are_dropped_and_records_without_id_stay(spark, scratch):
    src = f"{scratch}/vehicle"
    _write(spark, src, "vehicle", [("v1", "d1", T0, None, 1.0, None, None, None, None, None),
                                   (None, "d1", T0, None, 2.0, None, None, None, None, None),
                                   (None, "d2", T0, None, 3.0, None, None, None, None, None),
                                   _heartbeat("vehicle", T0 + dt.timedelta(days=1))])
    stream = spark.readStream.schema(_schema("vehicle")).parquet(src)
    out = run_to_table(spark, cont.dedupe_stream(stream), "once", f"{scratch}/job")
    assert sorted(r.speed for r in out.collect()) == [1.0, 2.0, 3.0]
    assert out.columns == feed("vehicle").landed_schema().fieldNames()


def test_a_new_checkpoint_over_old_output_is_refused(spark, scratch):
    src = f"{scratch}/vehicle"
    _write(spark, src, "vehicle", [("v1", "d1", T0, None, 1.0, None, None, None, None, None)])
    stream = spark.readStream.schema(_schema("vehicle")).parquet(src)
    cont.append_to_table(stream, f"{scratch}/out", f"{scratch}/ck1", "first", ONE_SHOT).awaitTermination()
    with pytest.raises(LandingRefused):
        cont.append_to_table(stream, f"{scratch}/out", f"{scratch}/ck2", "second", ONE_SHOT)


def test_silent_vehicles_alert_once(spark, scratch):
    src = f"{scratch}/vehicle"
    routes = spark.createDataFrame([(d, 0.0, 0.0, 10.0, 10.0) for d in ("d1", "d2", "d3")],
                                   "deviceId string, origin_lat double, origin_lon double, dest_lat double, dest_lon double")

    def v(i, device, seconds, loc):
        return (i, device, T0 + dt.timedelta(seconds=seconds), loc, None, None, None, None, None, None)

    def run():
        stream = spark.readStream.schema(_schema("vehicle")).parquet(src)
        rows = run_to_table(spark, cont.silence_alerts_stream(stream, routes), "silent", f"{scratch}/job").collect()
        return sorted((r.deviceId, (r.last_seen - T0).total_seconds(), r.position_time and (r.position_time - T0).total_seconds(),
                       r.latitude, r.remaining_km and round(r.remaining_km)) for r in rows)

    _write(spark, src, "vehicle", [
        v("a", "d1", 0, "[1.0,10.0]"), v("b", "d1", 600, "[2.0]"), v("b", "d1", 600, "[2.0]"),  # exactly 600 s: one trip
        v("c", "d1", 1200.000001, "[9.0,10.0]"),                                                # a microsecond more: the next
        v("d", "d2", 0, "[1.0,1.0]"), v("e", "d2", 60, "[11.0,10.0]"), v("f", "d2", 120, "[1.0,1.0]"),  # arrived on the way
        v("g", "d3", 0, None), v("h", "unknown", 0, "[1.0,1.0]")])
    over = ("d3", 0.0, None, None, None)
    assert run() == [over]  # nothing shows yet that the trip of d1 is over
    _write(spark, src, "vehicle", [_heartbeat("vehicle", T0 + dt.timedelta(seconds=1500))])
    first = [("d1", 600.0, 0.0, 1.0, 1001), over]
    assert run() == first
    assert run() == first  # a restart raises none again
    _write(spark, src, "vehicle", [v("i", "d1", 1750, "[9.5,10.0]"), _heartbeat("vehicle", T0 + dt.timedelta(days=1))])
    assert run() == [first[0], ("d1", 1750.0, 1750.0, 9.5, 56), first[1]]
