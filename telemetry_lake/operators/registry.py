"""Joins of records with one row per device."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks that a device's records are spread over when they are shuffled for such a join.
PARTS = 16


def join_devices(records: DataFrame, devices: DataFrame, how: str = "inner", spread_by: str = "timestamp") -> DataFrame:
    """``records`` with the columns of ``devices`` (one row per deviceId).

    A small registry is broadcast. One that is too big meets the records in a shuffle, where a
    busy device would go to a single task; so records are dealt out by a hash of ``spread_by``
    as well, and the device's row is there for each part."""
    dealt = records.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(PARTS)).cast("int"))
    copies = devices.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return dealt.join(copies, ["deviceId", "_part"], how).drop("_part")
