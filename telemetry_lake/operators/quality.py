"""Data-quality operators over landed tables: freshness, orphans, registry
disagreements, incomplete ticks and distinct-device estimates."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_lake.functions.timeparts import utc_date
from telemetry_lake.operators.registry import join_devices
from telemetry_lake.operators.dedupe import TICK_KEY, dedupe_by_id

_LABELS = {"vehicle_data": "has_vehicle", "gps_data": "has_gps", "traffic_data": "has_traffic",
           "weather_data": "has_weather", "emergency_data": "has_emergency"}


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def lake_freshness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct ids and devices, event-time range, rows without time."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows"),
                    F.countDistinct("id").alias("n_ids"),
                    F.countDistinct("deviceId").alias("n_devices"),
                    F.min("timestamp").alias("min_timestamp"),
                    F.max("timestamp").alias("max_timestamp"),
                    F.count_if(F.col("timestamp").isNull()).alias("n_null_timestamp"))
               .select(F.lit(name).alias("table_name"), "*")
             for name, df in tables.items()]
    return _union_all(parts)


def orphan_device_records(tables: Mapping[str, DataFrame], routes: DataFrame) -> DataFrame:
    """Per table and unregistered (or NULL) device id: rows and event-time range.

    The registry side of the anti-join is one row per device; adaptive execution
    broadcasts it when it is small and shuffles otherwise.
    """
    known = routes.select("deviceId").distinct()
    parts = []
    for name, df in tables.items():
        rows = df.select("deviceId", "timestamp")
        orphans = rows.join(known, "deviceId", "left_anti")  # NULL ids never match, so they stay
        parts.append(orphans.select(F.lit(name).alias("table_name"), "deviceId", "timestamp"))
    return (_union_all(parts).groupBy("table_name", "deviceId")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("timestamp").alias("first_timestamp"),
                 F.max("timestamp").alias("last_timestamp")))


def registry_mismatch(vehicle: DataFrame, routes: DataFrame) -> DataFrame:
    """Reported vehicle attributes that disagree with the registry (both non-NULL)."""
    fields = ("make", "model", "year", "fuelType")
    v = dedupe_by_id(vehicle, "deviceId", *fields)
    r = routes.select("deviceId", *[F.col(f).alias(f"reg_{f}") for f in fields])
    joined = join_devices(v, r, spread_by="id")
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("reported"),
                               F.col(f"reg_{f}").cast("string").alias("registered")) for f in fields])
    long = joined.select("deviceId", F.explode(pairs).alias("p")).select("deviceId", "p.*")
    diff = long.where(F.col("reported").isNotNull() & F.col("registered").isNotNull()
                      & (F.col("reported") != F.col("registered")))
    return diff.groupBy("deviceId", "field", "reported", "registered").agg(F.count(F.lit(1)).alias("n_rows"))


def incomplete_ticks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Ticks (device and exact event time) that lack at least one feed's record.

    One union and one aggregate on the tick key, pre-aggregated per task, instead of
    four full outer joins.
    """
    parts = []
    for name, df in tables.items():
        flags = [F.lit(col == _LABELS[name]).alias(col) for col in _LABELS.values()]
        parts.append(df.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
                       .select(*TICK_KEY, *flags))
    ticks = _union_all(parts).groupBy(*TICK_KEY).agg(*[F.max(c).alias(c) for c in _LABELS.values()])
    n = reduce(lambda a, b: a + b, [F.col(c).cast("int") for c in _LABELS.values()])
    return ticks.withColumn("n_feeds", n).where(F.col("n_feeds") < len(_LABELS))


def approx_device_counts(tables: Mapping[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Per UTC date: exact row count and a HyperLogLog estimate of distinct devices
    across all feeds (relative standard deviation ``rsd``)."""
    parts = [df.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
               .select("deviceId", utc_date(F.col("timestamp")).alias("activity_date"))
             for df in tables.values()]
    return (_union_all(parts).groupBy("activity_date")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.approx_count_distinct("deviceId", rsd).alias("n_devices_approx")))
