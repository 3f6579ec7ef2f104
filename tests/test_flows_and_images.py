"""Flows between areas, camera images and a caller's own SQL, on rows made up for the tests with
results worked out by hand."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import random
import statistics

from telemetry_lake.feeds import FEEDS, ROUTES_SCHEMA, feed
from telemetry_lake.operators.dedupe import dedupe_by_id
from telemetry_lake.operators.flows import _medians, trip_flows
from telemetry_lake.operators.snapshots import extract_images
from telemetry_lake.operators.tracks import device_daily_activity, trip_summary
from telemetry_lake.plans.lake import adhoc_sql

T0 = dt.datetime(2026, 3, 1, 23, 50)


def _vehicles(spark, rows):
    full = [(i, d, T0 + dt.timedelta(seconds=s), loc, None, None, None, None, None, None) for i, d, s, loc in rows]
    return spark.createDataFrame(full, feed("vehicle").landed_schema())


def test_trips_by_hand(spark):
    v = _vehicles(spark, [
        ("a", "d1", 0, "[0.05,0.05]"), ("b", "d1", 500, None), ("c", "d1", 1000, "[0.15,0.05]"), ("d", "d1", 1300, "[0.25,0.05]"),  # over midnight
        ("e", "d1", 2000, "[0.25,0.05]"), ("f", "d1", 2100, "[1.0]"),                         # one valid position: no trip
        ("g", "d2", 0, "[0.01,0.01]"), ("g", "d2", 0, "[0.01,0.01]"), ("h", "d2", 600, "[0.21,0.01]"),
        ("i", "d3", 0, "[0.21,0.01]"), ("j", "d3", 60, "[0.01,0.01]")])                       # the way back
    degree = 6371 * 3.141592653589793 / 180
    rows = sorted((r.start_lat, r.start_lon, r.end_lat, r.end_lon, r.n_trips, r.n_devices, round(r.median_minutes, 6), round(r.avg_km / degree, 6))
                  for r in trip_flows(v).collect())
    assert rows == [(0, 0, 2, 0, 2, 2, round((1300 + 600) / 120, 6), 0.2), (2, 0, 0, 0, 1, 1, 1.0, 0.2)]


def test_distance_starts_with_the_second_position(spark):
    v = _vehicles(spark, [("a", "d1", 0, "[0.0,0.0]"), ("b", "d1", 60, None), ("c", "d1", 120, "[0.0,1.0]"), ("d", "d2", 0, "[5.0,5.0]")])
    degree = 6371 * 3.141592653589793 / 180
    assert {r.deviceId: round(r.distance_km / degree, 9) for r in trip_summary(v).collect()} == {"d1": 1.0, "d2": 0.0}
    assert sorted(round(r.distance_km / degree, 9) for r in device_daily_activity(v).collect()) == [0.0, 1.0]


def test_medians_are_exact(spark):
    rng = random.Random(8)
    groups = {"one": [7], "two": [5, 10**9], "equal": [3] * 50, "many": [rng.randrange(10**9) for _ in range(501)],
              "close": [rng.randrange(1000) for _ in range(400)]}
    rows = spark.createDataFrame([(g, x) for g, xs in groups.items() for x in xs], "g string, x long")
    assert {r.g: r.median for r in _medians(rows, ["g"], "x").collect()} == {g: statistics.median(xs) for g, xs in groups.items()}


def test_images_can_be_looked_up_again(spark, scratch):
    one, other = b"made-up image", bytes(range(256)) * 40
    coded = [base64.b64encode(x).decode() for x in (one, other)]
    same = coded[0][:-3] + "R=="  # other left-over bits, the same bytes
    assert base64.b64decode(same) == one and same != coded[0]
    snapshots = [coded[0], same, coded[1], None, "", "no image!", coded[0] + "\n", "abc", "ab=c", "===="]
    rows = [(f"t{i}", "d", None, None, T0 + dt.timedelta(minutes=i), s) for i, s in enumerate(snapshots)]
    traffic = spark.createDataFrame([*rows, rows[0]], feed("traffic").landed_schema())
    found = {r.image_sha256: (r.n_bytes, r.n_records, r.first_seen, r.last_seen) for r in extract_images(spark, traffic, f"{scratch}/out").collect()}
    assert found == {hashlib.sha256(one).hexdigest(): (13, 2, T0, T0 + dt.timedelta(minutes=1)),
                     hashlib.sha256(other).hexdigest(): (len(other), 1, *[T0 + dt.timedelta(minutes=2)] * 2)}
    back = spark.read.parquet(f"{scratch}/out/traffic").join(spark.read.parquet(f"{scratch}/out/images"), "image_sha256", "left")
    got = {r.id: (bytes(r.image) if r.image else None, r.snapshot) for r in back.collect()}
    assert got == {f"t{i}": (base64.b64decode(s), None) if i < 3 else (None, s) for i, s in enumerate(snapshots)}


def test_own_sql_over_the_tables(spark, scratch):
    for f in FEEDS:
        rows = [("v1", "d1"), ("v2", "d1"), ("v3", "d2")] if f.label == "vehicle" else []
        spark.createDataFrame([(*r, *[None] * (len(f.columns) - 2)) for r in rows], f.landed_schema()).write.parquet(f"{scratch}/{f.topic}.parquet")
    spark.createDataFrame([("d1", *[None] * 10)], ROUTES_SCHEMA).write.parquet(f"{scratch}/device_routes.parquet")
    sql = "SELECT r.deviceId, count(v.id) AS n FROM device_routes r JOIN vehicle_data v USING (deviceId) GROUP BY ALL"
    assert [tuple(r) for r in adhoc_sql(spark, scratch, sql).collect()] == [("d1", 2)]


def test_records_without_an_id_are_not_merged(spark):
    rows = spark.createDataFrame([(None, "d", T0, 1), (None, "d", T0 + dt.timedelta(minutes=1), 1), ("a", "d", T0, 1), ("a", "d", T0, 1)],
                                 "id string, deviceId string, timestamp timestamp, x int")
    assert sorted(map(tuple, dedupe_by_id(rows, "x").collect()), key=str) == [("a", 1), (None, 1), (None, 1)]
