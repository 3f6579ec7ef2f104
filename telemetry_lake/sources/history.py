"""The record history: one table per feed that holds each record once, however often its
messages are merged.

A merge only appends rows whose key the table does not hold yet, so after an interrupted run
the same merge adds what is missing and nothing twice; there is no state beside the rows
themselves. Each write has a partition of its own (``merge_run``): in a shared folder Spark's
commit would also take up what finished tasks of an interrupted run left behind. One writer at
a time.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_lake import fs
from telemetry_lake.feeds import FEEDS
from telemetry_lake.functions.timeparts import utc_date
from telemetry_lake.operators.dedupe import dedupe_by_id
from telemetry_lake.operators.wire import first_deliveries, rejected

REJECTED = "_rejected"
FRAME_KEY = ("topic", "partition", "offset")


def append_missing(rows: DataFrame, path: str, key: tuple[str, ...], partition_by: str | None = None) -> None:
    """Append the rows whose ``key`` no row of the Parquet table at ``path`` has. The keys of
    ``rows`` are unique and not NULL. ``partition_by`` names a column of the key to partition
    each write by.

    The table is searched for the keys at hand, not the other way round: a batch that fits a
    broadcast never makes the whole history move."""
    spark = rows.sparkSession
    if fs.has_entries(spark, path):
        held = spark.read.schema(rows.schema).parquet(path).select(*key).join(rows.select(*key), list(key), "left_semi")
        rows = rows.join(held, list(key), "left_anti").select(rows.columns)
    if partition_by:
        # Ranges, so that a busy partition is written by several tasks.
        rows = rows.repartitionByRange(*key)
    rows.write.partitionBy(*([partition_by] if partition_by else [])).parquet(f"{path}/merge_run={uuid.uuid4().hex}")


def _per_day(spark: SparkSession, root: str) -> DataFrame:
    tables = [spark.read.schema(f.landed_schema()).parquet(f"{root}/{f.topic}")
              .select(F.lit(f.topic).alias("table_name"), utc_date(F.col("timestamp")).alias("event_date")) for f in FEEDS]
    return reduce(DataFrame.unionByName, tables).groupBy("table_name", "event_date").agg(F.count(F.lit(1)).alias("n"))


def merge_messages(spark: SparkSession, root: str, frames: DataFrame, landed: dict[str, DataFrame] | None = None) -> DataFrame:
    """Merge raw messages of the five feeds into the history under ``root`` (one table per
    topic) and report, per table and UTC date of the records (NULL for those without a time),
    the rows before, added and after: table_name, event_date, n_before, n_added, n_after.

    ``landed`` tables, by topic, join the history first. Of several messages with one id the
    first delivery counts. Messages that are not one JSON object or have no id go to the table
    ``_rejected``, with the reason. Landed rows without an id are such messages and stay out.
    """
    root = root.rstrip("/")
    for f in FEEDS:
        known = (landed or {}).get(f.topic, spark.createDataFrame([], f.landed_schema()))
        append_missing(dedupe_by_id(known.where(F.col("id").isNotNull())).select(f.columns), f"{root}/{f.topic}", ("id",))
    before = _per_day(spark, root).withColumnRenamed("n", "n_before").checkpoint()
    for f in FEEDS:
        append_missing(first_deliveries(frames, f), f"{root}/{f.topic}", ("id",))
    append_missing(rejected(frames).dropDuplicates(list(FRAME_KEY)), f"{root}/{REJECTED}", FRAME_KEY)
    after = _per_day(spark, root).withColumnRenamed("n", "n_after")
    # One row per table and day on either side; a NULL day matches itself.
    a, b = after.alias("a"), before.alias("b")
    same = (F.col("a.table_name") == F.col("b.table_name")) & F.col("a.event_date").eqNullSafe(F.col("b.event_date"))
    n_before = F.coalesce("b.n_before", F.lit(0))
    return a.join(b, same, "left").select("a.table_name", "a.event_date", n_before.alias("n_before"),
                                          (F.col("a.n_after") - n_before).alias("n_added"), "a.n_after")
