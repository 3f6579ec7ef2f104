"""Traffic operators: camera coverage and vehicle density on a map grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_lake.functions.geo import grid_cell
from telemetry_lake.functions.positions import with_position
from telemetry_lake.functions.timeparts import utc_date
from telemetry_lake.operators.dedupe import dedupe_by_id


def camera_coverage(traffic: DataFrame) -> DataFrame:
    """Per camera id (exact text): sightings, devices, first and last sighting, and
    sightings with a snapshot."""
    # Snapshots are images: only whether there is one goes on.
    seen = traffic.where(F.col("cameraId").isNotNull()).withColumn("has_snapshot", F.col("snapshot").isNotNull())
    t = dedupe_by_id(seen, "cameraId", "deviceId", "timestamp", "has_snapshot")
    return t.groupBy("cameraId").agg(
        F.count(F.lit(1)).alias("n_sightings"),
        F.countDistinct("deviceId").alias("n_devices"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count_if("has_snapshot").alias("n_snapshots"))


def grid_cell_traffic(vehicle: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    """Per map cell (1/cells_per_degree degree) and UTC date: records, devices, speed."""
    v = with_position(dedupe_by_id(vehicle.where(F.col("timestamp").isNotNull()),
                                   "deviceId", "timestamp", "location", "speed"))
    v = v.where(F.col("latitude").isNotNull())
    return (v.groupBy(grid_cell(F.col("latitude"), cells_per_degree).alias("cell_lat"),
                      grid_cell(F.col("longitude"), cells_per_degree).alias("cell_lon"),
                      utc_date(F.col("timestamp")).alias("activity_date"))
             .agg(F.count(F.lit(1)).alias("n_ticks"),
                  F.countDistinct("deviceId").alias("n_devices"),
                  F.avg("speed").alias("avg_speed")))
