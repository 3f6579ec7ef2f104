"""Minutes until arrival: trips worked out by hand, and a model that must learn a made-up rule."""

from __future__ import annotations

import datetime as dt

import pytest

from telemetry_lake.feeds import feed
from telemetry_lake.operators.arrival_model import arrival_times, load_model, predict, rows_before_arrival

T0 = dt.datetime(2026, 3, 1, 23, 50, tzinfo=dt.timezone.utc)
ROUTES = "deviceId string, origin_lat double, origin_lon double, dest_lat double, dest_lon double"


def _vehicles(spark, rows):
    full = [(i, d, T0 + dt.timedelta(minutes=m), loc, None, None, None, None, None, None) for i, d, m, loc in rows]
    return spark.createDataFrame(full, feed("vehicle").landed_schema())


def test_rows_up_to_the_arrival(spark):
    routes = spark.createDataFrame([("d1", 0.0, 0.0, 10.0, -10.0), ("d2", 0.0, 0.0, 10.0, 10.0)], ROUTES)
    v = _vehicles(spark, [
        ("a", "d1", 0, "[0.0,0.0]"), ("a", "d1", 0, "[0.0,0.0]"), ("b", "d1", 8, "[5.0,-2.0]"), ("c", "d1", 9, None),
        ("d", "d1", 16, "[11.0,-10.0]"), ("e", "d1", 17, "[5.0,-5.0]"),         # arrives after midnight; what follows doesn't count
        ("f", "d1", 40, "[6.0,-5.0]"),                                           # the next trip never arrives
        ("g", "unknown", 0, "[0.0,0.0]")])
    rows = rows_before_arrival(v, routes).collect()
    assert sorted((r.id, r.actual_min, r.share_left) for r in rows) == [("a", 16.0, 1.0), ("b", 8.0, 0.8), ("f", None, 0.5)]
    ends = {r.id: (r.trip_end.replace(tzinfo=dt.timezone.utc) - T0).total_seconds() / 60 for r in rows}
    assert ends == {"a": 17.0, "b": 17.0, "f": 40.0}


def test_a_rule_is_learnt_saved_and_loaded(spark, scratch):
    """Made-up vehicles that take a minute for each hundredth of their way."""
    routes = spark.createDataFrame([(f"d{k}", 0.0, 0.0, 1.0 + k, 1.0) for k in range(6)], ROUTES)
    rows = [(f"{k}-{m}", f"d{k}", 1500 * k + m, f"[{(1.0 + k) * m / 100},{m / 100}]") for k in range(6) for m in range(0, 101, 5)]
    split = T0 + dt.timedelta(minutes=1500 * 4 - 1)
    found = arrival_times(spark, _vehicles(spark, rows), routes, split, f"{scratch}/model").collect()
    assert len(found) == 2 * 20 and {r.deviceId for r in found} == {"d4", "d5"}
    assert all(r.predicted_min == pytest.approx(r.actual_min, abs=0.1) for r in found)
    model = load_model(spark, f"{scratch}/model")
    again = predict(rows_before_arrival(_vehicles(spark, rows), routes), model).where("deviceId = 'd5'").collect()
    assert {r.id: r.predicted_min for r in again} == {r.id: r.predicted_min for r in found if r.deviceId == "d5"}


def test_nothing_to_learn_from(spark, scratch):
    routes = spark.createDataFrame([("d1", 0.0, 0.0, 1.0, 1.0)], ROUTES)
    found = arrival_times(spark, _vehicles(spark, [("a", "d1", 0, "[0.0,0.0]")]), routes, T0, f"{scratch}/model").collect()
    assert [(r.id, r.actual_min, r.predicted_min) for r in found] == [("a", None, None)]
