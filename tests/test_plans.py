"""Plan checks: every batch job plans without Python evaluation, without cross or
nested-loop joins, and with its Parquet scans pruned to the columns it uses."""

from __future__ import annotations

import re

import pytest

from telemetry_lake.feeds import feed
from telemetry_lake.operators import  tracks, traffic, weather
from telemetry_lake.sources.tables import TableFolder

from .conftest import tables_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonMapInArrow")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def test_command_line_ingests_once(spark, scratch):
    from telemetry_lake.__main__ import main
    frames = f"{tables_dir('sf0.001')}/{{feed_messages.parquet}}"
    assert main(["ingest", "--lake", f"{scratch}/lake", "--frames", frames, "--once"]) == 0
    landed = sum(spark.read.parquet(f"{scratch}/lake/data/{t}").count()
                 for t in ("vehicle_data", "gps_data", "traffic_data", "weather_data", "emergency_data"))
    assert landed == spark.read.parquet(f"{tables_dir('sf0.001')}/feed_messages.parquet").count()


def test_a_new_report_supersedes_without_deleting(spark, scratch):
    import os

    from telemetry_lake.sources.reports import read_csv_report, replace_report
    # Made-up summaries: a null and an empty condition, and padded text.
    schema = "weatherCondition string, n_ticks bigint, avg_speed double"
    first = spark.createDataFrame([(None, 1, 24.850344123456789), ("", 2, None), (" Cloudy", 3, 1 / 3)], schema)
    second = spark.createDataFrame([("Rain\t", 4, 2.0)], schema)
    replace_report(first, f"{scratch}/summary")
    rows = sorted(read_csv_report(spark, f"{scratch}/summary", first.schema).collect(), key=lambda r: r.n_ticks)
    assert [(r.weatherCondition, r.avg_speed) for r in rows] == [(None, 24.850344123456789), ("", None), (" Cloudy", 1 / 3)]
    replace_report(second, f"{scratch}/summary")
    assert [r.weatherCondition for r in read_csv_report(spark, f"{scratch}/summary", second.schema).collect()] == ["Rain\t"]
    [earlier] = [name for name in os.listdir(scratch) if name != "summary"]
    assert read_csv_report(spark, f"{scratch}/{earlier}", first.schema).count() == 3


def test_a_busy_device_is_spread_when_the_registry_is_too_big_to_broadcast(spark):
    from telemetry_lake.operators import quality
    t = TableFolder(spark, tables_dir("sf0.001"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for df in (tracks.arrival_flags(t.vehicle(), t.routes()), tracks.cut_at_arrival(t.vehicle(), t.routes()),
                   tracks.route_deviation(t.vehicle(), t.routes()), quality.registry_mismatch(t.vehicle(), t.routes())):
            plan = df._jdf.queryExecution().executedPlan().toString()
            by_device = re.findall(r"Exchange hashpartitioning\(deviceId#\d+, \d+\).*\n(.*)", plan)
            # Only rows that are summed per device before the shuffle may go by device alone.
            assert all("partial_" in below for below in by_device), by_device
            assert re.search(r"hashpartitioning\(deviceId#\d+, _part#\d+", plan)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
