"""Jobs over the vehicle feed's tracks: positions, steps, trips, gaps, arrival."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from telemetry_lake.operators import flows, replay, tracks
from telemetry_lake.operators.arrival_model import arrival_times
from telemetry_lake.session import new_work_dir
from telemetry_lake.sources.tables import TableFolder


def position_unpack(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracks.position_unpack(TableFolder(spark, tables_dir).vehicle())


def latest_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracks.latest_position(TableFolder(spark, tables_dir).vehicle())


def step_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracks.step_deltas(TableFolder(spark, tables_dir).vehicle())


def trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracks.trip_summary(TableFolder(spark, tables_dir).vehicle())


def trip_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracks.trip_sessions(TableFolder(spark, tables_dir).vehicle())


def device_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracks.device_daily_activity(TableFolder(spark, tables_dir).vehicle())


def tick_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracks.tick_gaps(TableFolder(spark, tables_dir).vehicle())


def reported_vs_implied_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracks.reported_vs_implied_speed(TableFolder(spark, tables_dir).vehicle())


def arrival_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return tracks.arrival_flags(t.vehicle(), t.routes())


def cut_at_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return tracks.cut_at_arrival(t.vehicle(), t.routes())


def journey_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return tracks.journey_completion(t.vehicle(), t.routes())


def route_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each registered device strays from its straight origin-destination route."""
    t = TableFolder(spark, tables_dir)
    return tracks.route_deviation(t.vehicle(), t.routes())


def stationary_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops longer than ten minutes within 50 m, from the vehicle feed."""
    return tracks.stationary_periods(TableFolder(spark, tables_dir).vehicle())


def positions_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vehicle at each whole minute, filled in between its records."""
    return replay.positions_by_minute(TableFolder(spark, tables_dir).vehicle())


def nearest_vehicles_to_incident(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three vehicles nearest to each incident when it was first reported active."""
    t = TableFolder(spark, tables_dir)
    return replay.nearest_vehicles(t.emergency(), t.vehicle())


def trip_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips between areas with their typical travel time and distance."""
    return flows.trip_flows(TableFolder(spark, tables_dir).vehicle())


def arrival_time_model(spark: SparkSession, tables_dir: str, split: dt.datetime = dt.datetime(2026, 3, 22, tzinfo=dt.timezone.utc),
                       model_path: str | None = None) -> DataFrame:
    """Minutes left to the destination for records of trips since ``split``, by a model learnt
    from the trips before it and saved at ``model_path``."""
    t = TableFolder(spark, tables_dir)
    return arrival_times(spark, t.vehicle(), t.routes(), split, model_path or f"{new_work_dir(spark, 'arrival_model')}/weights")
