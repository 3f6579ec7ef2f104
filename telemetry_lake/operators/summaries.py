"""Summaries over assembled ticks: conditions, traffic, GPS agreement, incident and
weather mix, speed quantiles and a speed-on-weather regression."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetry_lake.functions.timeparts import utc_day_start
from telemetry_lake.operators.ticks import assemble_ticks

def _active() -> Column:
    return (F.col("status") == "Active") & F.col("type").isNotNull() & (F.col("type") != "None")


def conditions_summary(vehicle: DataFrame, weather: DataFrame, emergency: DataFrame) -> DataFrame:
    """Per weather condition as landed: ticks, devices, active incidents, mean speed.

    Input ticks join the three feeds on (deviceId, timestamp) after deduplication.
    """
    ticks = assemble_ticks(
        {"vehicle": vehicle, "weather": weather, "emergency": emergency},
        columns={"vehicle": {"speed": "speed"}, "weather": {"weatherCondition": "weatherCondition"},
                 "emergency": {"type": "type", "status": "status"}})
    return ticks.groupBy("weatherCondition").agg(
        F.count(F.lit(1)).alias("n_ticks"),
        F.countDistinct("deviceId").alias("n_devices"),
        F.count_if(_active()).alias("n_active"),
        F.avg("speed").alias("avg_speed"))


def traffic_summary(traffic: DataFrame, vehicle: DataFrame) -> DataFrame:
    """Per UTC day and camera: sightings, distinct devices, mean vehicle speed."""
    ticks = assemble_ticks({"vehicle": vehicle, "traffic": traffic},
                           columns={"vehicle": {"speed": "speed"}, "traffic": {"cameraId": "cameraId"}})
    return (ticks.where(F.col("cameraId").isNotNull())
                 .groupBy(utc_day_start(F.col("timestamp")).alias("window_start"), "cameraId")
                 .agg(F.count(F.lit(1)).alias("n_sightings"),
                      F.countDistinct("deviceId").alias("n_devices"),
                      F.avg("speed").alias("avg_speed")))


def gps_agreement(gps: DataFrame, vehicle: DataFrame) -> DataFrame:
    """Per device: how far GPS speed strays from the vehicle's reported speed."""
    ticks = assemble_ticks({"vehicle": vehicle, "gps": gps},
                           columns={"vehicle": {"speed": "speed"}, "gps": {"speed": "gps_speed"}})
    pairs = ticks.where(F.col("speed").isNotNull() & F.col("gps_speed").isNotNull())
    gap = F.col("gps_speed") - F.col("speed")
    return pairs.groupBy("deviceId").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(F.abs(gap)).alias("mean_abs_gap"),
        F.max(F.abs(gap)).alias("max_abs_gap"),
        F.avg(gap).alias("mean_gap"))


def incident_weather_mix(emergency: DataFrame, weather: DataFrame) -> DataFrame:
    """Active incident reports by type and the weather condition at the same tick,
    with each cell's share of its type's reports."""
    ticks = assemble_ticks(
        {"weather": weather, "emergency": emergency},
        columns={"weather": {"weatherCondition": "weatherCondition"},
                 "emergency": {"incidentId": "incidentId", "type": "type", "status": "status"}})
    counts = (ticks.where(_active()).groupBy("type", "weatherCondition")
                   .agg(F.count(F.lit(1)).alias("n_reports"),
                        F.countDistinct("incidentId").alias("n_incidents")))
    # Type totals come from the grouped counts (one row per type and condition) in the
    # same pass, by a window over that small result.
    total = F.sum("n_reports").over(Window.partitionBy("type"))
    return counts.withColumn("share", F.col("n_reports") / total)


def approx_speed_quantiles(vehicle: DataFrame, weather: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of vehicle speed per weather condition.

    ``percentile_approx`` keeps a mergeable sketch per group, so the cost does not grow
    with group size; with ``accuracy`` a the rank error is at most n / a.
    """
    ticks = assemble_ticks({"vehicle": vehicle, "weather": weather},
                           columns={"vehicle": {"speed": "speed"},
                                    "weather": {"weatherCondition": "weatherCondition"}})
    q = F.percentile_approx("speed", [0.5, 0.9], accuracy)
    return (ticks.where(F.col("speed").isNotNull()).groupBy("weatherCondition")
                 .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
                 .select("weatherCondition", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


REGRESSORS = ("temperature", "precipitation", "windSpeed", "airQualityIndex")


def weather_speed_regression(spark: SparkSession, vehicle: DataFrame, weather: DataFrame) -> DataFrame:
    """Ordinary least squares of vehicle speed on an intercept and four weather
    measures at the same tick.

    The cross-product sums (X'X and X'y, 21 numbers) are one distributed aggregate;
    only that one row reaches the driver, where the 5x5 system is solved. With fewer
    than five rows or a rank-deficient design the coefficients are NULL.
    """
    ticks = assemble_ticks(
        {"vehicle": vehicle, "weather": weather},
        columns={"vehicle": {"speed": "speed"}, "weather": {c: c for c in REGRESSORS}})
    cols = ["speed", *REGRESSORS]
    rows = ticks.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    xs = [F.lit(1.0), *[F.col(c) for c in REGRESSORS]]
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(5):
        aggs.append(F.sum(xs[i] * F.col("speed")).alias(f"xy{i}"))
        for j in range(i, 5):
            aggs.append(F.sum(xs[i] * xs[j]).alias(f"xx{i}{j}"))
    s = rows.agg(*aggs).first()
    n = int(s["n"])
    coef: list[float | None] = [None] * 5
    if n >= 5:
        xtx = np.empty((5, 5))
        for i in range(5):
            for j in range(i, 5):
                xtx[i, j] = xtx[j, i] = s[f"xx{i}{j}"]
        xty = np.array([s[f"xy{i}"] for i in range(5)])
        # Scale columns to unit diagonal so the rank test is not fooled by units.
        d = np.sqrt(np.diag(xtx))
        if np.all(d > 0):
            scaled = xtx / np.outer(d, d)
            if np.linalg.matrix_rank(scaled, tol=1e-10) == 5:
                beta = np.linalg.solve(scaled, xty / d) / d
                coef = [float(b) for b in beta]
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("coefficient", T.DoubleType()),
                           T.StructField("n_rows", T.LongType())])
    terms = ["intercept", *REGRESSORS]
    return spark.createDataFrame([(t, c, n) for t, c in zip(terms, coef)], schema)
