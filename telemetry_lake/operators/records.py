"""Record-level operators over landed tables: stable keys, deterministic previews and
redelivery removal."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetry_lake.functions.keys import record_key
from telemetry_lake.operators.dedupe import dedupe_by_id


def stable_record_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every row of every table with a key derived from (feed, device, event time)."""
    parts = [df.select(F.lit(name).alias("feed"), "deviceId", "timestamp") for name, df in tables.items()]
    rows = reduce(lambda a, b: a.unionByName(b), parts)
    return rows.withColumn("record_key", record_key(F.col("feed"), F.col("deviceId"), F.col("timestamp")))


def table_preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows by timestamp (NULLs first), then id, then every other
    column, numbered from 1. A per-task top-n, never a global sort."""
    rest = [c for c in df.columns if c not in ("timestamp", "id")]
    order = [F.col(c).asc_nulls_first() for c in ("timestamp", "id", *rest)]
    top = df.orderBy(*order).limit(n)
    # At most n rows remain; numbering them in one task is bounded.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("row_no"), *df.columns)


def dedupe_table(spark: SparkSession, df: DataFrame, out_path: str) -> DataFrame:
    """Write ``df`` with one row per id to ``out_path`` (Parquet) and read it back."""
    dedupe_by_id(df).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)
