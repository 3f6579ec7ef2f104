"""Track operators: per-device sequences, arrival and cuts, on made-up routes and on
the test tables. Busy devices are cut into time segments; results must not depend
on the cut."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from telemetry_lake.feeds import feed
from telemetry_lake.operators import sequence, tracks

from .compare import assert_same_rows, spark_rows
from .conftest import tables_dir

T0 = dt.datetime(2026, 3, 1)


def vehicle_rows(spark, rows):
    """Made-up vehicle rows: (id, device, seconds after T0 or None, location text)."""
    data = [(i, d, None if s is None else T0 + dt.timedelta(seconds=s), loc, 20.0, "North-East", "M", "X", 2020, "E")
            for i, d, s, loc in rows]
    return spark.createDataFrame(data, feed("vehicle").landed_schema())


def routes(spark, rows):
    data = [(d, "M", "X", 2020, "E", "private", olat, olon, dlat, dlon, T0) for d, olat, olon, dlat, dlon in rows]
    return spark.createDataFrame(data, "deviceId string, make string, model string, year int, fuelType string, "
                                       "vehicleType string, origin_lat double, origin_lon double, dest_lat double, "
                                       "dest_lon double, registered_at timestamp")


@pytest.mark.parametrize("segment_s", [600, 86_400])
def test_previous_row_does_not_depend_on_segments(spark, segment_s):
    v = spark.read.parquet(f"{tables_dir('odd')}/vehicle_data.parquet").where("deviceId is not null and timestamp is not null")
    cols = ["id", "deviceId", "timestamp", "prev_timestamp", "prev_id"]
    base = sequence.with_previous(v, ["timestamp", "id"], dedupe_id="id", segment_s=10**9).select(*cols)
    cut = sequence.with_previous(v, ["timestamp", "id"], dedupe_id="id", segment_s=segment_s).select(*cols)
    assert_same_rows(spark_rows(cut), spark_rows(base), cols)


def test_previous_row_matches_pandas(spark):
    v = spark.read.parquet(f"{tables_dir('odd')}/vehicle_data.parquet").where("deviceId is not null and timestamp is not null")
    got = sequence.with_previous(v, ["id"], dedupe_id="id", segment_s=500).select("id", "prev_id")
    pdf = v.select("id", "deviceId", "timestamp").dropDuplicates(["id"]).toPandas()
    pdf = pdf.sort_values(["deviceId", "timestamp", "id"])
    pdf["prev_id"] = pdf.groupby("deviceId")["id"].shift(1)
    want = [(r.id, None if pd.isna(r.prev_id) else r.prev_id) for r in pdf.itertuples()]
    assert_same_rows(spark_rows(got), want, ["id", "prev_id"])


@pytest.mark.parametrize("segment_s", [600, 86_400])
def test_running_count_does_not_depend_on_segments(spark, segment_s):
    v = spark.read.parquet(f"{tables_dir('sf0.01')}/vehicle_data.parquet").where("deviceId is not null and timestamp is not null")
    v = v.dropDuplicates(["id"]).withColumn("flag", F.col("speed") > 25)
    base = sequence.with_running_count(v, "flag", "n", segment_s=10**9).select("id", "n")
    cut = sequence.with_running_count(v, "flag", "n", segment_s=segment_s).select("id", "n")
    assert_same_rows(spark_rows(cut), spark_rows(base), ["id", "n"])


def test_trip_sessions_and_gaps(spark):
    v = vehicle_rows(spark, [("a", "d1", 0, None), ("b", "d1", 30, None), ("c", "d1", 130, None),
                             ("d", "d1", 2000, None), ("e", "d1", 2000, None), ("f", "d2", 0, None),
                             ("g", None, 5, None), ("b", "d1", 30, None)])
    trips = {(r.deviceId, r.trip_no): (r.n_ticks, r.duration_s) for r in tracks.trip_sessions(v).collect()}
    assert trips == {("d1", 1): (3, 130.0), ("d1", 2): (2, 0.0), ("d2", 1): (1, 0.0)}
    gaps = [(r.deviceId, r.gap_s) for r in tracks.tick_gaps(v).collect()]
    assert gaps == [("d1", 100.0)]


def test_zero_gap_step_has_no_speed(spark):
    v = vehicle_rows(spark, [("a", "d1", 0, "[34.0,-118.0]"), ("b", "d1", 0, "[34.1,-118.0]"),
                             ("c", "d1", 60, "[34.1,-118.0]"), ("d", "d1", 120, "[34.05]")])
    steps = {r.id: r for r in tracks.step_deltas(v).collect()}
    assert steps["a"].elapsed_s is None and steps["a"].distance_km is None
    assert steps["b"].elapsed_s == 0.0 and steps["b"].implied_kmh is None
    assert steps["b"].distance_km == pytest.approx(11.119, abs=1e-3)
    assert steps["b"].heading_deg == pytest.approx(0.0, abs=1e-9)
    assert steps["c"].distance_km == 0.0 and steps["c"].heading_deg is None and steps["c"].implied_kmh == 0.0
    assert steps["d"].elapsed_s == 60.0 and steps["d"].distance_km is None and steps["d"].dlat is None


@pytest.mark.parametrize("olat,olon,dlat,dlon", [(34.0, -118.0, 33.0, -117.0), (33.0, -117.0, 34.0, -118.0),
                                                 (34.0, -117.0, 33.0, -118.0), (33.0, -118.0, 34.0, -117.0)])
def test_arrival_in_every_diagonal_direction(spark, olat, olon, dlat, dlon):
    pts = [(olat + (dlat - olat) * k / 4, olon + (dlon - olon) * k / 4) for k in range(6)]
    v = vehicle_rows(spark, [(f"r{k}", "d", 60 * k, f"[{lat},{lon}]") for k, (lat, lon) in enumerate(pts)])
    r = routes(spark, [("d", olat, olon, dlat, dlon)])
    flags = {x.id: x.arrived for x in tracks.arrival_flags(v, r).collect()}
    assert flags == {"r0": False, "r1": False, "r2": False, "r3": False, "r4": True, "r5": True}
    kept = sorted(x.id for x in tracks.cut_at_arrival(v, r).collect())
    assert kept == ["r0", "r1", "r2", "r3"]
    done = tracks.journey_completion(v, r).first()
    assert done.arrived and done.ticks_before_arrival == 4 and done.minutes_to_arrival == 4.0


def test_device_that_stops_short_keeps_every_row(spark):
    v = vehicle_rows(spark, [("a", "d", 0, "[34.0,-118.0]"), ("b", "d", 60, "[33.9,-117.9]"),
                             ("c", "d", 120, None), ("x", "other", 0, "[33.0,-117.0]")])
    r = routes(spark, [("d", 34.0, -118.0, 33.0, -117.0)])
    assert sorted(x.id for x in tracks.cut_at_arrival(v, r).collect()) == ["a", "b", "c"]
    done = tracks.journey_completion(v, r).first()
    assert (done.arrived, done.arrival_ts, done.ticks_before_arrival, done.minutes_to_arrival) == (False, None, 3, None)


def test_latest_position_ties_go_to_greater_id(spark):
    v = vehicle_rows(spark, [("a", "d", 60, "[1.0,2.0]"), ("b", "d", 60, "[3.0,4.0]"), ("c", "d", 120, "[5.0]")])
    r = tracks.latest_position(v).first()
    assert (r.id, r.latitude, r.longitude) == ("b", 3.0, 4.0)


@pytest.mark.parametrize("segment_s", [900, 10**9])
def test_track_jobs_do_not_depend_on_segments(spark, monkeypatch, segment_s):
    v = spark.read.parquet(f"{tables_dir('odd')}/vehicle_data.parquet")
    jobs = {"trips": tracks.trip_sessions, "summary": tracks.trip_summary, "daily": tracks.device_daily_activity,
            "gaps": tracks.tick_gaps, "implied": tracks.reported_vs_implied_speed,
            "stops": tracks.stationary_periods}
    base = {name: (job(v).columns, spark_rows(job(v))) for name, job in jobs.items()}
    monkeypatch.setattr(sequence, "SEGMENT_S", segment_s)
    for name, job in jobs.items():
        cols, want = base[name]
        assert_same_rows(spark_rows(job(v)), want, cols)


def test_a_wrong_clock_leaves_the_other_rows_spread(spark):
    # Made-up rows: five days of one device, and one row stamped 1970.
    rows = [(f"r{i}", "d", i * 43_200, None) for i in range(10)]
    v = vehicle_rows(spark, [*rows, ("old", "d", -int((T0 - dt.datetime(1970, 1, 1)).total_seconds()), None)])
    sizes = [r["count"] for r in sequence.segment(v).groupBy(sequence.SEG).count().collect()]
    assert max(sizes) <= 2 and sum(sizes) == 11
    got = {r.id: r.prev_id for r in sequence.with_previous(v, ["id"], dedupe_id="id").collect()}
    assert got == {"old": None, "r0": "old", **{f"r{i}": f"r{i - 1}" for i in range(1, 10)}}


def test_stationary_periods_on_made_up_stops(spark):
    # Made-up track: drive, stop 15 minutes (jitter under 50 m), drive, short 5-minute
    # halt, an invalid position during the stop, then a second device parked all along.
    rows = [("a", "d1", 0, "[34.0000,-118.0000]"), ("b", "d1", 60, "[34.0100,-118.0000]"),
            ("c", "d1", 120, "[34.0200,-118.0000]"), ("d", "d1", 420, "[34.0201,-118.0001]"),
            ("e", "d1", 600, "[34.0]"), ("f", "d1", 1020, "[34.0202,-118.0000]"),
            ("g", "d1", 1080, "[34.0300,-118.0000]"), ("h", "d1", 1380, "[34.0301,-118.0000]"),
            ("i", "d1", 1440, "[34.0400,-118.0000]"),
            ("p1", "d2", 0, "[35.0,-117.0]"), ("p2", "d2", 900, "[35.0,-117.0]"), ("p3", "d2", 1800, "[35.0,-117.0]")]
    stops = sorted((r.deviceId, r.duration_s, r.n_records, r.latitude) for r in
                   tracks.stationary_periods(vehicle_rows(spark, rows)).collect())
    assert stops == [("d1", 900.0, 3, 34.02), ("d2", 1800.0, 3, 35.0)]


def test_stationary_periods_match_sql_on_made_up_track(spark, scratch):
    from telemetry_lake.plans import result_sql
    from telemetry_lake.plans import tracks as track_jobs

    from .compare import duckdb_rows, pandas_rows
    # Made-up track with two stops and a parked device, written as a table folder.
    rows = [("a", "d1", 0, "[34.0000,-118.0000]"), ("b", "d1", 60, "[34.0200,-118.0000]"),
            ("c", "d1", 420, "[34.0201,-118.0001]"), ("d", "d1", 1020, "[34.0202,-118.0000]"),
            ("e", "d1", 1080, "[34.0300,-118.0000]"), ("f", "d1", 1900, "[34.0300,-118.0002]"),
            ("p1", "d2", 0, "[35.0,-117.0]"), ("p2", "d2", 900, "[35.0,-117.0]")]
    vehicle_rows(spark, rows).write.parquet(f"{scratch}/vehicle_data.parquet")
    got = track_jobs.stationary_periods(spark, scratch)
    want = duckdb_rows(result_sql("stationary_periods"), scratch)
    assert got.count() == 3
    assert_same_rows(spark_rows(got), pandas_rows(want, got.columns), got.columns)
