"""Redelivery handling.

A redelivered message lands again as a row equal in every column to the first and
sharing its ``id``. Joins and counts must see each record once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TICK_KEY = ("deviceId", "timestamp")


def dedupe_by_id(df: DataFrame, *columns: str) -> DataFrame:
    """One row per distinct ``id`` with ``columns`` (all when none is named); rows of
    different ids are never merged. Name the columns in use: others are then neither
    read nor shuffled.

    Copies are equal in every column, so dropping whole-row duplicates is the same as
    keeping one row per id, and it stays a hash aggregate with map-side combine
    (keeping "the first" of each other column per id would force a sort-based
    aggregate for text columns). Rows without an id are told apart by their device and time,
    also when those are not named.
    """
    if not columns:
        return df.distinct()
    no_id = F.when(F.col("id").isNull(), F.struct(*TICK_KEY)).alias("_no_id")
    return df.select("id", *columns, no_id).distinct().drop("_no_id")


def dedupe_on_tick_key(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Rows with a complete tick key, one per ``id``, hash-partitioned on the tick key.

    Copies share their tick key (they are equal in every column), so dropping whole-row
    duplicates after partitioning on (deviceId, timestamp) is the same as keeping one
    row per ``id_col``, and a following join on the tick key reuses the partitioning:
    each table is shuffled once. Partitioning on both key parts spreads a busy device over many tasks.
    """
    keyed = df.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
    return keyed.repartition(*TICK_KEY).distinct()
