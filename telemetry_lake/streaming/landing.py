"""Landing: one streaming query per feed, from message frames to a Parquet table.

Each feed's query reads its topic (from the earliest offset on first start),
decodes every message by the feed's rules, sets the 2-minute event-time watermark
and appends to ``<lake>/data/<topic>`` with its own checkpoint in
``<lake>/checkpoints/<topic>``. No stateful operator follows, so the watermark
drops nothing: late rows land. A restart resumes from the committed offsets, and
the file sink's commit log makes a replayed batch add no rows.

A new checkpoint over an existing output folder would silently lose data (the sink
skips batch numbers it already committed), so ``land_feed`` refuses that start.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemetry_lake import fs
from telemetry_lake.feeds import EVENT_TIME, FEEDS, WATERMARK_DELAY, Feed
from telemetry_lake.functions.timeparts import utc_date
from telemetry_lake.operators.wire import decode_records, quarantine
from telemetry_lake.sources.lake import LakeLayout
from telemetry_lake.sources.messages import MessageSource

ONE_SHOT = {"availableNow": True}
#: Partition column of tables laid out by date.
EVENT_DATE = "event_date"
#: Seconds between looks at running queries.
POLL_S = 0.2


class LandingRefused(RuntimeError):
    """Starting would attach a new checkpoint to an existing output folder."""


def check_checkpoint(spark: SparkSession, output: str, checkpoint: str) -> None:
    """Refuse an output folder that already holds data when the checkpoint is new."""
    if fs.has_entries(spark, output) and not fs.has_entries(spark, f"{checkpoint}/offsets"):
        raise LandingRefused(
            f"{output} already holds landed data but {checkpoint} has no progress; restore the "
            "original checkpoint or land into a new folder")


def landing_stream(frames: DataFrame, feed: Feed) -> DataFrame:
    """Decoded records of a frame stream, with the event-time watermark set."""
    return decode_records(frames, feed).withWatermark(EVENT_TIME, WATERMARK_DELAY)


def _start(df: DataFrame, output: str, checkpoint: str, name: str, trigger: Mapping | None,
           partition_by: Iterable[str] = ()) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", checkpoint).option("path", output).queryName(name))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def land_feed(spark: SparkSession, source: MessageSource, feed: Feed, lake: LakeLayout,
              trigger: Mapping | None = None, by_date: bool = False) -> StreamingQuery:
    """Start the landing query of one feed. ``trigger`` is passed to
    ``DataStreamWriter.trigger``: ``ONE_SHOT`` drains the input in batches of the source's
    limit and stops, ``{"processingTime": "30 seconds"}`` starts a batch every 30 seconds.
    With ``by_date`` the table is laid out by ``event_date``, the UTC date of the event time
    (rows without one have a partition of their own)."""
    output, checkpoint = lake.data(feed.topic), lake.checkpoint(feed.topic)
    check_checkpoint(spark, output, checkpoint)
    records = landing_stream(source.stream(spark, [feed.topic]), feed)
    if by_date:
        records = records.withColumn(EVENT_DATE, utc_date(F.col(EVENT_TIME)))
    return _start(records, output, checkpoint, f"land_{feed.topic}", trigger, [EVENT_DATE] if by_date else ())


def land_quarantine(spark: SparkSession, source: MessageSource, lake: LakeLayout,
                    topics: Iterable[str], trigger: Mapping | None = None) -> StreamingQuery:
    """Side stream of messages that are not one JSON object, with the reason, into
    ``<lake>/data/_quarantine``. Landing still lands every message."""
    output, checkpoint = lake.data("_quarantine"), lake.checkpoint("_quarantine")
    check_checkpoint(spark, output, checkpoint)
    return _start(quarantine(source.stream(spark, list(topics))), output, checkpoint, "land_quarantine", trigger)


def start_ingest(spark: SparkSession, source: MessageSource, lake: LakeLayout,
                 feeds: Iterable[Feed] = FEEDS, trigger: Mapping | None = None,
                 with_quarantine: bool = False, by_date: bool = False) -> dict[str, StreamingQuery]:
    """Start one landing query per feed, all in this session and running concurrently.
    Each keeps its own checkpoint, so one feed's progress never holds another back."""
    feeds = list(feeds)
    started: dict[str, StreamingQuery] = {}
    try:
        for f in feeds:
            started[f.topic] = land_feed(spark, source, f, lake, trigger, by_date)
        if with_quarantine:
            started["_quarantine"] = land_quarantine(spark, source, lake, [f.topic for f in feeds], trigger)
    except Exception:
        stop_all(started.values())
        raise
    return started


def stop_all(queries: Iterable[StreamingQuery]) -> None:
    for q in queries:
        if q.isActive:
            q.stop()


def _wait(queries: Mapping[str, StreamingQuery], until: Callable[[Iterable[bool]], bool],
          timeout_s: float | None = None) -> None:
    """Block until ``until`` (``any`` or ``all``) of these queries ended; other queries of
    the session don't count. If one fails, stop the others and raise its failure."""
    deadline = None if timeout_s is None else time.monotonic() + timeout_s
    while True:
        ended = [not q.isActive for q in queries.values()]
        failed = [q for q, e in zip(queries.values(), ended) if e and q.exception() is not None]
        if failed:
            stop_all(queries.values())
            raise failed[0].exception()
        if until(ended) or deadline is not None and time.monotonic() >= deadline:
            return
        time.sleep(POLL_S)


def supervise(queries: Mapping[str, StreamingQuery], timeout_s: float | None = None) -> None:
    """Run until stopped: block while the queries run. When any of them ends, by failure
    or by being stopped, stop the rest; re-raise a failure. After ``timeout_s`` they go on."""
    _wait(queries, any, timeout_s)
    if any(not q.isActive for q in queries.values()):
        stop_all(queries.values())


def drain(queries: Mapping[str, StreamingQuery]) -> None:
    """Wait for one-shot queries to finish; if one fails, stop the others and raise."""
    _wait(queries, all)


def ingest_once(spark: SparkSession, source: MessageSource, lake: LakeLayout,
                feeds: Iterable[Feed] = FEEDS, with_quarantine: bool = False, by_date: bool = False) -> None:
    """One-shot ingest: land everything available on every feed, then stop."""
    drain(start_ingest(spark, source, lake, feeds, ONE_SHOT, with_quarantine, by_date))


def read_landed(spark: SparkSession, lake: LakeLayout, feed: Feed) -> DataFrame:
    """A landed table read through its sink's commit log (folder read, fixed schema)."""
    return spark.read.schema(feed.landed_schema()).parquet(lake.data(feed.topic))


def landed_by_date(spark: SparkSession, lake: LakeLayout, feeds: Iterable[Feed] = FEEDS) -> DataFrame:
    """Rows per topic and event date of a lake laid out by date: topic, event_date, n_rows.
    Only the partitions' row counts are read, no columns."""
    parts = [spark.read.schema(f.landed_schema().add(EVENT_DATE, "date")).parquet(lake.data(f.topic))
             .select(F.lit(f.topic).alias("topic"), EVENT_DATE) for f in feeds]
    return reduce(DataFrame.unionByName, parts).groupBy("topic", EVENT_DATE).agg(F.count(F.lit(1)).alias("n_rows"))


def landing_report(spark: SparkSession, lake: LakeLayout, feeds: Iterable[Feed] = FEEDS) -> DataFrame:
    """Per landed topic with rows: rows landed and rows whose every column is NULL."""
    parts = []
    for f in feeds:
        df = read_landed(spark, lake, f)
        all_null = reduce(lambda a, b: a & b, [F.col(c).isNull() for c in df.columns])
        parts.append(df.agg(F.count(F.lit(1)).alias("n_landed"), F.count_if(all_null).alias("n_all_null"))
                       .select(F.lit(f.topic).alias("topic"), "n_landed", "n_all_null"))
    report = reduce(lambda a, b: a.unionByName(b), parts)
    return report.where(F.col("n_landed") > 0)
