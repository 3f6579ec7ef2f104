"""The fleet mart: what each vehicle did in each hour, on all five feeds, for dashboards."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_lake.functions.timeparts import utc_date, utc_hour_start
from telemetry_lake.operators.incidents import real_incident

KEY = ("deviceId", "hour_start")
COLUMNS = {"deviceId": "string", "hour_start": "timestamp", "make": "string", "vehicleType": "string", "n_vehicle": "bigint",
           "n_gps": "bigint", "n_traffic": "bigint", "n_weather": "bigint", "n_emergency": "bigint", "avg_speed": "double",
           "avg_temperature": "double", "avg_aqi": "double", "n_incidents": "bigint"}


def _measures() -> dict[str, dict[str, Column]]:
    """Per feed its measures; each also counts its rows."""
    return {"vehicle": {"avg_speed": F.avg("speed")}, "gps": {}, "traffic": {},
            "weather": {"avg_temperature": F.avg("temperature"), "avg_aqi": F.avg("airQualityIndex")},
            "emergency": {"n_incidents": F.countDistinct(F.when(real_incident(), F.col("incidentId")))}}


_READS = {"vehicle": ["speed"], "gps": [], "traffic": [], "weather": ["temperature", "airQualityIndex"], "emergency": ["type", "incidentId"]}


def fleet_hours(feeds: Mapping[str, DataFrame], routes: DataFrame) -> DataFrame:
    """Per device and UTC hour with a row in any feed (by label: vehicle, gps, traffic, weather,
    emergency) the rows of each feed, means of speed, temperature and air quality, and distinct
    incidents, with make and type of the registered vehicle.

    Each feed is summed on its own, so a record missing in one never changes another's figures.
    Its rows go by device and hour once, and copies are dropped and rows summed there: the
    busiest device is spread over its hours.
    """
    parts = []
    for label, measures in _measures().items():
        rows = feeds[label].where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
        rows = rows.select("id", "deviceId", "timestamp", utc_hour_start(F.col("timestamp")).alias("hour_start"), *_READS[label])
        parts.append(rows.repartition(*KEY).distinct().groupBy(*KEY).agg(
            F.count(F.lit(1)).alias(f"n_{label}"), *[m.alias(name) for name, m in measures.items()]))
    # A figure comes from one feed only, so the greatest value is that feed's.
    figures = [c for c in COLUMNS if c.startswith(("n_", "avg_"))]
    hours = (reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy(*KEY)
             .agg(*[F.max(c).alias(c) for c in figures]).fillna(0, [c for c in figures if c.startswith("n_")]))
    return hours.join(routes.select("deviceId", "make", "vehicleType"), "deviceId", "left").select(*COLUMNS)


def _of_day(rows: DataFrame, day: dt.date) -> DataFrame:
    """Rows of one UTC day. The bounds are plain timestamps, which the Parquet scan skips by."""
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    return rows.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(start + dt.timedelta(days=1))))


def build_mart(spark: SparkSession, table: str, feeds: Mapping[str, DataFrame], routes: DataFrame) -> None:
    """Create the mart as a new catalog table, partitioned by ``event_date`` (the UTC date)."""
    hours = fleet_hours(feeds, routes).withColumn("event_date", utc_date(F.col("hour_start")))
    # A day's rows go to a few tasks, so each day gets a few files.
    hours.repartitionByRange("event_date", "deviceId").write.partitionBy("event_date").format("parquet").saveAsTable(table)


def refresh_mart(spark: SparkSession, table: str, feeds: Mapping[str, DataFrame], routes: DataFrame, days: Iterable[dt.date]) -> None:
    """Compute the given days anew and replace their rows in the mart, also by none. Other
    days' files are neither read nor written."""
    for day in days:
        fleet_hours({label: _of_day(rows, day) for label, rows in feeds.items()}, routes).createOrReplaceTempView("_fleet_hours_of_day")
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (event_date = DATE'{day.isoformat()}') SELECT * FROM _fleet_hours_of_day")
        spark.catalog.dropTempView("_fleet_hours_of_day")
