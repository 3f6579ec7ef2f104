"""Emergency-feed operators. The producer marks "no incident" with the type text
``'None'``; such reports still carry an incident id and a status, and incident
operators leave them out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetry_lake.functions.geo import grid_cell
from telemetry_lake.functions.positions import with_position
from telemetry_lake.functions.timeparts import elapsed_seconds, utc_day_start
from telemetry_lake.operators.dedupe import dedupe_by_id

def real_incident() -> Column:
    return F.col("type").isNotNull() & (F.col("type") != "None")


def active() -> Column:
    return F.col("status") == "Active"


def resolved() -> Column:
    return F.col("status") == "Resolved"


def incident_counts(emergency: DataFrame) -> DataFrame:
    """Per UTC day and incident type: reports, active, resolved, distinct incidents."""
    e = dedupe_by_id(emergency.where(F.col("timestamp").isNotNull() & real_incident()),
                     "timestamp", "type", "status", "incidentId")
    return (e.groupBy(utc_day_start(F.col("timestamp")).alias("window_start"), "type")
             .agg(F.count(F.lit(1)).alias("n_reports"),
                  F.count_if(active()).alias("n_active"),
                  F.count_if(resolved()).alias("n_resolved"),
                  F.countDistinct("incidentId").alias("n_incidents")))


def incident_duration(emergency: DataFrame) -> DataFrame:
    """Per incident with an active report: first active time, first resolution at or
    after it, minutes open, and all its reports.

    A per-incident aggregate finds the first active time; one join brings it to the
    incident's reports and a second aggregate finds the first resolution after it. Both
    aggregates combine per task first, so a heavily reported incident is no hot spot.
    """
    keep = F.col("incidentId").isNotNull() & F.col("timestamp").isNotNull() & real_incident()
    # The first active time is a minimum, which copies cannot change: it is taken from
    # the raw rows, so only the reports themselves are deduplicated (one shuffle).
    first = (emergency.where(keep & active()).groupBy("incidentId")
                      .agg(F.min("timestamp").alias("first_active")))
    e = dedupe_by_id(emergency.where(keep), "incidentId", "timestamp", "status")
    after = F.when(resolved() & (F.col("timestamp") >= F.col("first_active")), F.col("timestamp"))
    out = (e.join(first, "incidentId")
            .groupBy("incidentId")
            .agg(F.first("first_active").alias("first_active"), F.min(after).alias("first_resolved"),
                 F.count(F.lit(1)).alias("n_reports")))
    return out.select("incidentId", "first_active", "first_resolved",
                      (elapsed_seconds(F.col("first_active"), F.col("first_resolved")) / 60.0).alias("minutes_open"),
                      "n_reports")


def incident_hotspots(emergency: DataFrame, top: int = 10, cells_per_degree: int = 10) -> DataFrame:
    """The ``top`` map cells with the most distinct incidents, ranked; ties go to the
    lower cell_lat, then cell_lon. ``orderBy().limit()`` is a per-task top-k, never a
    global sort."""
    e = with_position(dedupe_by_id(emergency.where(F.col("incidentId").isNotNull() & real_incident()), "incidentId", "location"))
    e = e.where(F.col("latitude").isNotNull())
    cells = (e.groupBy(grid_cell(F.col("latitude"), cells_per_degree).alias("cell_lat"),
                       grid_cell(F.col("longitude"), cells_per_degree).alias("cell_lon"))
              .agg(F.countDistinct("incidentId").alias("n_incidents"), F.count(F.lit(1)).alias("n_reports")))
    ranked = cells.orderBy(F.col("n_incidents").desc(), "cell_lat", "cell_lon").limit(top)
    # At most ``top`` rows remain, so this window is over a bounded set.
    w = Window.orderBy(F.col("n_incidents").desc(), "cell_lat", "cell_lon")
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "cell_lat", "cell_lon",
                         "n_incidents", "n_reports")


def active_alerts(emergency: DataFrame, routes: DataFrame) -> DataFrame:
    """Active real incident reports with position and the registered vehicle type.
    Works on a stream as well as a table (stream-static left join)."""
    e = with_position(emergency.where(active() & real_incident()))
    r = routes.select("deviceId", "vehicleType")
    return (e.join(r, "deviceId", "left")
             .select("id", "incidentId", "deviceId", "timestamp", "type", "latitude", "longitude", "vehicleType"))


def incidents_by_vehicle_type(emergency: DataFrame, routes: DataFrame) -> DataFrame:
    """Active real incident reports per UTC day, registered vehicle type (NULL when the
    device is unregistered or has none) and incident type, with distinct incidents.
    The registry side is one row per device; adaptive execution broadcasts it when
    small."""
    e = dedupe_by_id(emergency.where(active() & real_incident() & F.col("timestamp").isNotNull()),
                     "deviceId", "timestamp", "type", "incidentId")
    r = routes.select("deviceId", "vehicleType")
    return (e.join(r, "deviceId", "left")
             .groupBy(utc_day_start(F.col("timestamp")).alias("window_start"), "vehicleType", "type")
             .agg(F.count(F.lit(1)).alias("n_reports"), F.countDistinct("incidentId").alias("n_incidents"),
                  F.countDistinct("deviceId").alias("n_devices")))
