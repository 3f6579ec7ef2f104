"""Deterministic record keys.

A landed record's own ``id`` is random, so a producer retry yields a new one. The
record key here is a pure function of (feed, device, event time): the same triple
gives the same key in every run, and the triple is encoded unambiguously (the
device id is length-prefixed) before hashing, so different triples give different
keys up to a 128-bit hash collision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def record_key(feed: Column, device_id: Column, ts: Column) -> Column:
    """Lower-case hex key in the 8-4-4-4-12 UUID layout; NULL if device or time is NULL."""
    text = F.format_string("%s|%d|%s|%d", feed, F.length(device_id), device_id, F.unix_micros(ts))
    h = F.sha2(text, 256)
    parts = [F.substring(h, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    key = F.concat_ws("-", *parts)
    return F.when(device_id.isNotNull() & ts.isNotNull(), key)


def with_record_ids(df: DataFrame, feed: str) -> DataFrame:
    """Give rows without an ``id`` the record key of (feed, device, event time), so a
    retried record gets the same id; rows that have an id keep it."""
    return df.withColumn("id", F.coalesce(F.col("id"), record_key(F.lit(feed), F.col("deviceId"), F.col("timestamp"))))
