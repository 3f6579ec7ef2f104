"""Landing jobs: stream each topic of the message frames into the lake, and the
five-feed ingest. Each job lands into a fresh lake under the work root and returns
what landed, read through the sink's commit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetry_lake.feeds import FEEDS, feed
from telemetry_lake.session import new_work_dir
from telemetry_lake.sources.lake import LakeLayout
from telemetry_lake.sources.messages import MessageSource
from telemetry_lake.sources.tables import TableFolder
from telemetry_lake.streaming.landing import ONE_SHOT, drain, ingest_once, land_feed, landing_report, read_landed


def _source(spark: SparkSession, tables_dir: str) -> MessageSource:
    return MessageSource(path=TableFolder(spark, tables_dir).glob("feed_messages"))


def land_one(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    """Land one topic of the folder's message frames into a fresh lake, draining the
    input once, and return the landed table read through the sink's commit log."""
    f = feed(topic)
    lake = LakeLayout(new_work_dir(spark, "lake"))
    drain({f.topic: land_feed(spark, _source(spark, tables_dir), f, lake, ONE_SHOT)})
    return read_landed(spark, lake, f)


def land_vehicle_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return land_one(spark, tables_dir, "vehicle_data")


def land_gps_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return land_one(spark, tables_dir, "gps_data")


def land_traffic_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return land_one(spark, tables_dir, "traffic_data")


def land_weather_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return land_one(spark, tables_dir, "weather_data")


def land_emergency_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return land_one(spark, tables_dir, "emergency_data")


def ingest_all_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land all five topics concurrently (one-shot mode) and report per topic."""
    lake = LakeLayout(new_work_dir(spark, "lake"))
    ingest_once(spark, _source(spark, tables_dir), lake, FEEDS)
    return landing_report(spark, lake, FEEDS)
