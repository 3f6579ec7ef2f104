"""Jobs that summarise by place, time and type: map cells, cameras, incidents and
weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetry_lake.operators import clusters, incidents, traffic, weather
from telemetry_lake.sources.tables import TableFolder


def grid_cell_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.grid_cell_traffic(TableFolder(spark, tables_dir).vehicle())


def camera_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.camera_coverage(TableFolder(spark, tables_dir).traffic())


def incident_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents.incident_counts(TableFolder(spark, tables_dir).emergency())


def incident_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents.incident_duration(TableFolder(spark, tables_dir).emergency())


def incident_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents.incident_hotspots(TableFolder(spark, tables_dir).emergency())


def weather_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.weather_exposure(TableFolder(spark, tables_dir).weather())


def air_quality_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.air_quality_daily(TableFolder(spark, tables_dir).weather())


def hourly_weather_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.hourly_weather_profile(TableFolder(spark, tables_dir).weather())


def incident_hotspot_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recurring trouble spots: connected groups of 0.1-degree cells that each saw at
    least three distinct incidents."""
    return clusters.incident_clusters(TableFolder(spark, tables_dir).emergency())


def incidents_by_vehicle_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which kinds of registered vehicle report which active incidents, per day."""
    t = TableFolder(spark, tables_dir)
    return incidents.incidents_by_vehicle_type(t.emergency(), t.routes())
