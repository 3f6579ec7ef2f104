"""Trips between areas: how many, how long and how far."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetry_lake.functions.geo import grid_cell, haversine_km
from telemetry_lake.functions.positions import with_position
from telemetry_lake.functions.timeparts import elapsed_seconds
from telemetry_lake.operators.sequence import SEG, drop_segments, with_previous, with_running_count
from telemetry_lake.operators.tracks import TRIP_GAP_S

AREAS = ["start_lat", "start_lon", "end_lat", "end_lon"]
#: Travel times are first counted by the minute (microseconds).
BIN = 60_000_000


def _distance(a: str, b: str):
    return haversine_km(F.col(f"{a}.latitude"), F.col(f"{a}.longitude"), F.col(f"{b}.latitude"), F.col(f"{b}.longitude"))


def located_trips(vehicle: DataFrame, gap_s: float = TRIP_GAP_S) -> DataFrame:
    """Every trip with at least two valid positions: deviceId, the first and last of them as
    structs (timestamp, id, latitude, longitude), and the distance along all of them.

    Trips are cut at silences of any record. They are first summed within each day of a
    device, then joined over midnight by the last position before it."""
    rows = vehicle.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull()).select("id", "deviceId", "timestamp", "location")
    rows = with_previous(with_position(rows), ["timestamp"], dedupe_id="id")
    order = ["timestamp", "id"]
    silent = F.coalesce(elapsed_seconds(F.col("prev_timestamp"), F.col("timestamp")) > gap_s, F.lit(True))
    place = F.when(F.col("latitude").isNotNull(), F.struct(*order, "latitude", "longitude"))
    so_far = Window.partitionBy("deviceId", SEG).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_local", F.sum(silent.cast("int")).over(so_far)).withColumn("_here", place)
    earlier = Window.partitionBy("deviceId", SEG, "_local").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_before", F.last("_here", ignorenulls=True).over(earlier))
    parts = (rows.groupBy("deviceId", F.col(SEG).alias("_part"), "_local")
             .agg(F.min("timestamp").alias("start_ts"), F.min("_here").alias("first"), F.max("_here").alias("last"),
                  F.count("_here").alias("n"), F.sum(_distance("_before", "_here")).alias("km"))
             .withColumn("_opens", F.col("_local") >= 1).checkpoint())
    parts = drop_segments(with_running_count(parts, "_opens", "trip", order=("start_ts", "_part", "_local")))
    days = Window.partitionBy("deviceId", "trip").orderBy("start_ts").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.last("last", ignorenulls=True).over(days)).withColumn("_joint", _distance("_before", "first"))
    trips = parts.groupBy("deviceId", "trip").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"),
        (F.coalesce(F.sum("km"), F.lit(0.0)) + F.coalesce(F.sum("_joint"), F.lit(0.0))).alias("km"))
    return trips.where("n >= 2").select("deviceId", "first", "last", "km")


def _medians(values: DataFrame, group: list[str], value: str) -> DataFrame:
    """Exact median of whole numbers per group (the mean of the middle two for an even number).

    Equal values are counted together, and counts by bin tell which bins hold the middle; only
    values of those are put in order. So no task orders or holds a whole group."""
    counted = values.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_bin", F.floor(F.col(value) / BIN))
    by_bin = Window.partitionBy(*group).orderBy("_bin")
    bins = counted.groupBy(*group, "_bin").agg(F.sum("_n").alias("_m")).withColumns(
        {"_to": F.sum("_m").over(by_bin.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
         "_all": F.sum("_m").over(Window.partitionBy(*group))})
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    middle = bins.withColumns({"_low": low, "_high": high}).where("_to >= _low and _to - _m < _high").withColumn("_from", F.col("_to") - F.col("_m"))
    within = Window.partitionBy(*group, "_bin").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (counted.join(middle.select(*group, "_bin", "_from", "_low", "_high"), [*group, "_bin"])
              .withColumn("_to", F.col("_from") + F.sum("_n").over(within)))
    times = sum((F.col(rank).between(F.col("_to") - F.col("_n") + 1, F.col("_to"))).cast("int") for rank in ("_low", "_high"))
    return placed.groupBy(*group).agg((F.sum(F.col(value) * times) / 2).alias("median"))


def trip_flows(vehicle: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    """Per pair of start and end area (cells of a tenth of a degree) the trips, their devices,
    the exact median travel time in minutes and the mean distance. Direction matters."""
    def cell(place: str, axis: str):
        return grid_cell(F.col(f"{place}.{axis}"), cells_per_degree)

    took = F.unix_micros("last.timestamp") - F.unix_micros("first.timestamp")
    trips = located_trips(vehicle).select(
        cell("first", "latitude").alias("start_lat"), cell("first", "longitude").alias("start_lon"),
        cell("last", "latitude").alias("end_lat"), cell("last", "longitude").alias("end_lon"), "deviceId", took.alias("took"), "km").checkpoint()
    flows = trips.groupBy(*AREAS).agg(F.count(F.lit(1)).alias("n_trips"), F.countDistinct("deviceId").alias("n_devices"), F.avg("km").alias("avg_km"))
    return flows.join(_medians(trips, AREAS, "took"), AREAS).select(
        *AREAS, "n_trips", "n_devices", (F.col("median") / BIN).alias("median_minutes"), "avg_km")
