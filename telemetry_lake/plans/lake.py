"""Lake jobs: ad-hoc SQL over the tables, the conditions report as CSV, and a
date-partitioned rewrite of a landed table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_lake.feeds import FEEDS, TOPICS
from telemetry_lake.functions.timeparts import utc_date
from telemetry_lake.operators import summaries
from telemetry_lake.operators.mart import COLUMNS, build_mart
from telemetry_lake.operators.repair import repair_records
from telemetry_lake.operators.snapshots import extract_images
from telemetry_lake.session import new_work_dir
from telemetry_lake.sources.history import merge_messages
from telemetry_lake.sources.lake import register_tables
from telemetry_lake.sources.reports import read_csv_report, replace_report
from telemetry_lake.sources.tables import TableFolder

# Example question for ad-hoc SQL: per device, ticks with weather and the worst air.
EXAMPLE_SQL = """
SELECT v.deviceId, count(*) AS n_ticks, avg(v.speed) AS avg_speed, max(w.airQualityIndex) AS max_aqi
FROM vehicle_data v JOIN weather_data w ON v.deviceId = w.deviceId AND v.timestamp = w.timestamp
GROUP BY v.deviceId
"""


def adhoc_sql(spark: SparkSession, tables_dir: str, sql: str = EXAMPLE_SQL) -> DataFrame:
    """Register the landed tables and the device registry as views and run ``sql``."""
    register_tables(spark, TableFolder(spark, tables_dir), [*TOPICS, "device_routes"])
    return spark.sql(sql)


def export_conditions_report(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the weather-conditions summary as the CSV report at ``path``, in place of an earlier
    one, and return it as read back."""
    t = TableFolder(spark, tables_dir)
    summary = summaries.conditions_summary(t.vehicle(), t.weather(), t.emergency())
    path = path or f"{new_work_dir(spark, 'reports')}/conditions_summary"
    replace_report(summary, path)
    return read_csv_report(spark, path, summary.schema)


def partition_by_event_date(df: DataFrame, path: str) -> None:
    """Rewrite a landed table under ``path`` partitioned by ``event_date``, the UTC date
    of its timestamp (NULL timestamps go to the NULL partition). Rows are range
    partitioned by (date, time) first, so a busy date is spread over many tasks while
    each task writes to few date folders. Rows without a time are spread by the task that
    read them."""
    dated = df.withColumn("event_date", utc_date(F.col("timestamp"))).withColumn("_task", F.spark_partition_id())
    dated.repartitionByRange("event_date", "timestamp", "_task").drop("_task").write.partitionBy("event_date").parquet(path)


def partition_lake_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the vehicle table by event date; report rows per partition as read back."""
    path = f"{new_work_dir(spark, 'by_date')}/vehicle_data"
    partition_by_event_date(TableFolder(spark, tables_dir).vehicle(), path)
    return spark.read.parquet(path).groupBy("event_date").agg(F.count(F.lit(1)).alias("n_rows"))


def merge_message_batch(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge the raw messages into the history of the landed tables and report per table and
    day. With the ``root`` of an earlier run only what it lacks is added."""
    t = TableFolder(spark, tables_dir)
    return merge_messages(spark, root or new_work_dir(spark, "history"), t.messages(), {f.topic: t.read(f.topic) for f in FEEDS})


def hourly_fleet_mart(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Build the fleet mart as a catalog table (a new one without a name) and return its rows."""
    t = TableFolder(spark, tables_dir)
    table = table or f"fleet_hours_{uuid.uuid4().hex[:12]}"
    build_mart(spark, table, {f.label: t.read(f.topic) for f in FEEDS}, t.routes())
    return spark.table(table).select(*COLUMNS)


def extract_snapshots(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Move camera images out of the traffic table into a table of their own; report per image."""
    return extract_images(spark, TableFolder(spark, tables_dir).traffic(), root or new_work_dir(spark, "snapshots"))


def repair_landed_records(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Rewrite the feeds that carry a position with missing devices, times and positions filled
    in from each other; report every record that lacked one."""
    t = TableFolder(spark, tables_dir)
    return repair_records(spark, {f.topic: t.read(f.topic) for f in FEEDS if f.label != "gps"}, root or new_work_dir(spark, "repaired"))
