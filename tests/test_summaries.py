"""Summaries whose result is approximate or solved on the driver, checked against
exact or brute-force answers; stable keys and previews."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from telemetry_lake.operators import summaries
from telemetry_lake.operators.ticks import assemble_ticks
from telemetry_lake.plans import analytics, quality

from .conftest import tables_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_speed_quantiles_within_rank_error(spark, folder):
    d = tables_dir(folder)
    got = {r.weatherCondition: r for r in analytics.approx_speed_quantiles(spark, d).collect()}
    ticks = assemble_ticks({"vehicle": spark.read.parquet(f"{d}/vehicle_data.parquet"),
                            "weather": spark.read.parquet(f"{d}/weather_data.parquet")},
                           columns={"vehicle": {"speed": "speed"}, "weather": {"weatherCondition": "weatherCondition"}})
    exact = {}
    for r in ticks.where("speed is not null").select("weatherCondition", "speed").collect():
        exact.setdefault(r.weatherCondition, []).append(r.speed)
    assert got.keys() == exact.keys()
    for cond, values in exact.items():
        values.sort()
        n = len(values)
        assert got[cond].n == n
        for q, v in ((0.5, got[cond].p50), (0.9, got[cond].p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n


def test_device_counts_within_five_percent(spark):
    d = tables_dir("sf0.01")
    got = {r.activity_date: r for r in quality.approx_device_counts(spark, d).collect()}
    parts = [spark.read.parquet(f"{d}/{t}.parquet") for t in
             ("vehicle_data", "gps_data", "traffic_data", "weather_data", "emergency_data")]
    rows = parts[0].select("deviceId", "timestamp")
    for p in parts[1:]:
        rows = rows.unionByName(p.select("deviceId", "timestamp"))
    rows = rows.where("deviceId is not null and timestamp is not null").withColumn("d", F.to_date("timestamp"))
    exact = {r.d: r for r in rows.groupBy("d").agg(F.count("*").alias("n"), F.countDistinct("deviceId").alias("k")).collect()}
    assert got.keys() == exact.keys()
    for k, e in exact.items():
        assert got[k].n_rows == e.n and abs(got[k].n_devices_approx - e.k) <= 0.05 * e.k


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_regression_matches_least_squares(spark, folder):
    d = tables_dir(folder)
    got = {r.term: r for r in analytics.weather_speed_regression(spark, d).collect()}
    ticks = assemble_ticks({"vehicle": spark.read.parquet(f"{d}/vehicle_data.parquet"),
                            "weather": spark.read.parquet(f"{d}/weather_data.parquet")},
                           columns={"vehicle": {"speed": "speed"}, "weather": {c: c for c in summaries.REGRESSORS}})
    pdf = ticks.select("speed", *summaries.REGRESSORS).dropna().toPandas()
    x = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy() for c in summaries.REGRESSORS])
    beta, *_ = np.linalg.lstsq(x, pdf["speed"].to_numpy(), rcond=None)
    for term, b in zip(["intercept", *summaries.REGRESSORS], beta):
        assert got[term].n_rows == len(pdf)
        assert got[term].coefficient == pytest.approx(b, rel=1e-6, abs=1e-9)


def test_regression_on_singular_design_is_null(spark):
    schema_v = "id string, deviceId string, timestamp timestamp, location string, speed double, direction string, " \
               "make string, model string, year int, fuelType string"
    schema_w = "id string, deviceId string, location string, timestamp timestamp, temperature double, " \
               "weatherCondition string, precipitation double, windSpeed double, humidity int, airQualityIndex double"
    import datetime as dt
    # Made-up ticks for the test.
    t = [dt.datetime(2026, 3, 1, 0, i) for i in range(8)]
    v = spark.createDataFrame([(f"v{i}", "d", t[i], None, 10.0 + i, None, None, None, None, None) for i in range(8)], schema_v)
    # windSpeed is twice the temperature in every row: the design has rank 4.
    w = spark.createDataFrame([(f"w{i}", "d", None, t[i], float(i), "Rain", float(i * i), 2.0 * i, None, 5.0 + i % 3)
                               for i in range(8)], schema_w)
    rows = summaries.weather_speed_regression(spark, v, w).collect()
    assert all(r.coefficient is None for r in rows) and all(r.n_rows == 8 for r in rows)


def test_record_keys_are_stable_and_distinct(spark):
    d = tables_dir("odd")
    a = quality.stable_record_ids(spark, d)
    b = quality.stable_record_ids(spark, d)
    rows = a.collect()
    assert rows == b.collect()
    pattern = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")
    by_triple = {}
    for r in rows:
        if r.deviceId is None or r.timestamp is None:
            assert r.record_key is None
            continue
        assert pattern.match(r.record_key)
        by_triple.setdefault((r.feed, r.deviceId, r.timestamp), set()).add(r.record_key)
    assert all(len(k) == 1 for k in by_triple.values())
    assert len({next(iter(k)) for k in by_triple.values()}) == len(by_triple)


def test_preview_repeats(spark):
    d = tables_dir("odd")
    first = quality.table_preview(spark, d).collect()
    assert [r.row_no for r in first] == list(range(1, 21))
    assert first == quality.table_preview(spark, d).collect()


def test_latency_quantiles_within_rank_error(spark):
    from telemetry_lake.operators import wire
    from telemetry_lake.feeds import TOPICS
    d = tables_dir("sf0.01")
    frames = spark.read.parquet(f"{d}/feed_messages.parquet")
    got = {(r.topic, r.broker_date): r for r in wire.latency_quantiles(frames).collect()}
    schema = "timestamp string"
    m = (frames.where(F.col("topic").isin(*TOPICS))
               .select("topic", F.col("timestamp").alias("b"),
                       wire.parse_event_time(F.from_json(wire.payload_text(F.col("value")), schema).getField("timestamp")).alias("e"))
               .where("e is not null and b is not null"))
    exact = {}
    for r in m.collect():
        exact.setdefault((r.topic, r.b.date()), []).append((r.b - r.e).total_seconds())
    assert got.keys() == exact.keys()
    for k, values in exact.items():
        values.sort()
        n = len(values)
        assert got[k].n_timed == n
        for q, v in ((0.5, got[k].p50_delay_s), (0.99, got[k].p99_delay_s)):
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-6]
            assert ranks and min(abs(j - math.ceil(q * n)) for j in ranks) <= max(1, 0.01 * n)
