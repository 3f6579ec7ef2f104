"""How long vehicles still take to their destination, learnt from finished trips.

The remaining minutes are a linear function of the share of the route that is left and of the
distance left. Both are known at each record, so a prediction never looks ahead. Fitting sums a
few products over all learning rows; the driver solves for three numbers.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetry_lake.functions.geo import arrived, haversine_km
from telemetry_lake.functions.positions import with_position
from telemetry_lake.functions.timeparts import elapsed_seconds
from telemetry_lake.operators.registry import join_devices
from telemetry_lake.operators.sequence import SEG, with_previous, with_running_count
from telemetry_lake.operators.tracks import TRIP_GAP_S

FEATURES = ["one", "share_left", "km_left"]
PLACE = ["latitude", "longitude", "origin_lat", "origin_lon", "dest_lat", "dest_lon"]


def _share_left(here: str, origin: str, dest: str) -> Column:
    return F.coalesce(F.try_divide(F.col(dest) - F.col(here), F.col(dest) - F.col(origin)), F.lit(0.0))


def rows_before_arrival(vehicle: DataFrame, routes: DataFrame, gap_s: float = TRIP_GAP_S) -> DataFrame:
    """Records of registered vehicles with a valid position, up to the trip's arrival if it has
    one: id, deviceId, timestamp, trip_start, trip_end, actual_min (until arrival) and the
    model's features."""
    rows = vehicle.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull()).select("id", "deviceId", "timestamp", "location")
    rows = with_previous(with_position(rows).drop("location"), ["timestamp"], dedupe_id="id")
    silent = F.coalesce(elapsed_seconds(F.col("prev_timestamp"), F.col("timestamp")) > gap_s, F.lit(True))
    so_far = Window.partitionBy("deviceId", SEG).orderBy("timestamp", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_local", F.sum(silent.cast("int")).over(so_far))
    rows = join_devices(rows, routes.select("deviceId", *PLACE[2:])).withColumnRenamed(SEG, "_day").checkpoint()
    # Trips are summed within days, numbered, and summed over midnight; records learn theirs by day.
    here = F.when(arrived(*map(F.col, PLACE)), F.struct("timestamp", "id"))
    parts = (rows.groupBy("deviceId", "_day", "_local").agg(F.min("timestamp").alias("start_ts"), F.max("timestamp").alias("end_ts"), F.min(here).alias("_arrival"))
             .withColumn("_opens", F.col("_local") >= 1).checkpoint())
    parts = with_running_count(parts, "_opens", "trip", order=("start_ts", "_day", "_local"))
    trip = Window.partitionBy("deviceId", "trip")
    trips = parts.select("deviceId", "_day", "_local", F.min("start_ts").over(trip).alias("trip_start"), F.max("end_ts").over(trip).alias("trip_end"),
                         F.min("_arrival").over(trip).alias("_arrival"))
    rows = rows.where(F.col("latitude").isNotNull()).join(trips, ["deviceId", "_day", "_local"])
    rows = rows.where(F.col("_arrival").isNull() | (F.struct("timestamp", "id") < F.col("_arrival")))
    share = F.greatest(_share_left("latitude", "origin_lat", "dest_lat"), _share_left("longitude", "origin_lon", "dest_lon"), F.lit(0.0))
    return rows.select("id", "deviceId", "timestamp", "trip_start", "trip_end",
                       (elapsed_seconds(F.col("timestamp"), F.col("_arrival.timestamp")) / 60.0).alias("actual_min"),
                       F.lit(1.0).alias("one"), share.alias("share_left"),
                       haversine_km(F.col("latitude"), F.col("longitude"), F.col("dest_lat"), F.col("dest_lon")).alias("km_left"))


def fit_arrival_model(rows: DataFrame) -> dict[str, float] | None:
    """Least-squares weights of the features for ``actual_min``; None without rows to learn from."""
    known = rows.where(F.col("actual_min").isNotNull())
    products = [F.sum(F.col(a) * F.col(b)) for a in FEATURES for b in [*FEATURES, "actual_min"]]
    sums = known.agg(F.count(F.lit(1)), *products).first()
    if not sums[0]:
        return None
    table = np.array(sums[1:], float).reshape(len(FEATURES), -1)
    return dict(zip(FEATURES, np.linalg.lstsq(table[:, :-1], table[:, -1], rcond=1e-10)[0].tolist()))


def save_model(spark: SparkSession, model: dict[str, float] | None, path: str) -> None:
    spark.createDataFrame(list((model or {}).items()), "feature string, weight double").coalesce(1).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> dict[str, float] | None:
    return {r.feature: r.weight for r in spark.read.parquet(path).limit(len(FEATURES)).collect()} or None


def predict(rows: DataFrame, model: dict[str, float] | None) -> DataFrame:
    """Add ``predicted_min``, never negative; NULL without a model."""
    value = F.greatest(F.lit(0.0), sum(F.col(f) * F.lit(w) for f, w in model.items())) if model else F.lit(None).cast("double")
    return rows.withColumn("predicted_min", value)


def arrival_times(spark: SparkSession, vehicle: DataFrame, routes: DataFrame, split: dt.datetime, model_path: str) -> DataFrame:
    """Learn from trips that arrived and ended before ``split``, save the model, and predict the
    minutes left for every record of trips that start at or after it: id, deviceId, timestamp,
    actual_min, predicted_min."""
    rows = rows_before_arrival(vehicle, routes).checkpoint()
    save_model(spark, fit_arrival_model(rows.where(F.col("trip_end") < F.lit(split))), model_path)
    later = predict(rows.where(F.col("trip_start") >= F.lit(split)), load_model(spark, model_path))
    return later.select("id", "deviceId", "timestamp", "actual_min", "predicted_min")
