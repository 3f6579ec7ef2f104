"""Weather-feed operators: exposure per device, air quality per map cell and day,
and an hour-of-day profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_lake.functions.geo import grid_cell
from telemetry_lake.functions.positions import with_position
from telemetry_lake.functions.timeparts import utc_date, utc_hour_of_day
from telemetry_lake.operators.dedupe import dedupe_by_id

# The four conditions producers report.
CONDITIONS = ("Sunny", "Cloudy", "Rain", "Snow")
# Air-quality index above which a reading counts as hazardous.
AQI_HAZARD = 300.0


def weather_exposure(weather: DataFrame) -> DataFrame:
    """Per device: readings under each known condition (trimmed, any case) and other."""
    w = dedupe_by_id(weather.where(F.col("deviceId").isNotNull()), "deviceId", "weatherCondition")
    norm = F.lower(F.regexp_replace(F.col("weatherCondition"), r"^\s+|\s+$", ""))
    counts = [F.count_if(norm == c.lower()).alias(f"n_{c.lower()}") for c in CONDITIONS]
    known = norm.isin(*[c.lower() for c in CONDITIONS])
    out = w.groupBy("deviceId").agg(F.count(F.lit(1)).alias("n_readings"), *counts,
                                    F.count_if(~F.coalesce(known, F.lit(False))).alias("n_other"))
    return out.withColumn("p_bad", (F.col("n_rain") + F.col("n_snow")) / F.col("n_readings"))


def air_quality_daily(weather: DataFrame) -> DataFrame:
    """Per one-degree cell and UTC date: readings, mean and top AQI, hazardous readings."""
    w = with_position(dedupe_by_id(weather.where(F.col("timestamp").isNotNull() & F.col("airQualityIndex").isNotNull()),
                                   "timestamp", "location", "airQualityIndex"))
    w = w.where(F.col("latitude").isNotNull())
    return (w.groupBy(grid_cell(F.col("latitude")).alias("cell_lat"), grid_cell(F.col("longitude")).alias("cell_lon"),
                      utc_date(F.col("timestamp")).alias("reading_date"))
             .agg(F.count(F.lit(1)).alias("n_readings"),
                  F.avg("airQualityIndex").alias("avg_aqi"),
                  F.max("airQualityIndex").alias("max_aqi"),
                  F.count_if(F.col("airQualityIndex") > AQI_HAZARD).alias("n_over_300")))


def hourly_weather_profile(weather: DataFrame) -> DataFrame:
    """Mean weather measures per UTC hour of day and condition as landed."""
    w = dedupe_by_id(weather.where(F.col("timestamp").isNotNull()), "timestamp", "weatherCondition", "temperature",
                     "precipitation", "windSpeed", "humidity", "airQualityIndex")
    return (w.groupBy(utc_hour_of_day(F.col("timestamp")).alias("hour_of_day"), "weatherCondition")
             .agg(F.count(F.lit(1)).alias("n_readings"),
                  F.avg("temperature").alias("avg_temperature"),
                  F.avg("precipitation").alias("avg_precipitation"),
                  F.avg("windSpeed").alias("avg_wind_speed"),
                  F.avg("humidity").alias("avg_humidity"),
                  F.avg("airQualityIndex").alias("avg_air_quality")))
