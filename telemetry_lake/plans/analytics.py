"""Jobs over assembled ticks: the conditions summary (the flagship), tick assembly,
traffic, GPS agreement, incident-weather mix, speed quantiles and regression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetry_lake.operators import summaries
from telemetry_lake.operators.ticks import assemble_ticks
from telemetry_lake.sources.lake import publish_table
from telemetry_lake.sources.tables import TableFolder


def _feeds(t: TableFolder) -> dict[str, DataFrame]:
    return {"vehicle": t.vehicle(), "gps": t.gps(), "traffic": t.traffic(), "weather": t.weather(),
            "emergency": t.emergency()}


def conditions_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How tick counts, devices, vehicle speed and active incidents vary with the
    weather condition. The summary is published as the table ``conditions_summary``."""
    t = TableFolder(spark, tables_dir)
    summary = summaries.conditions_summary(t.vehicle(), t.weather(), t.emergency())
    return publish_table(spark, summary, "conditions_summary")


def tick_assembly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete ticks: one wide row per match present in all five feeds."""
    return assemble_ticks(_feeds(TableFolder(spark, tables_dir)), how="inner")


def tick_assembly_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vehicle record with whatever the other feeds hold for its tick."""
    return assemble_ticks(_feeds(TableFolder(spark, tables_dir)), how="left")


def traffic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return summaries.traffic_summary(t.traffic(), t.vehicle())


def gps_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return summaries.gps_agreement(t.gps(), t.vehicle())


def incident_weather_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return summaries.incident_weather_mix(t.emergency(), t.weather())


def approx_speed_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return summaries.approx_speed_quantiles(t.vehicle(), t.weather())


def weather_speed_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return summaries.weather_speed_regression(spark, t.vehicle(), t.weather())
