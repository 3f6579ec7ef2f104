"""Landing streams: every message lands once, late rows are kept, a restart adds
nothing, a new checkpoint over old output is refused, and a failing feed stops the
others."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from telemetry_lake.feeds import FEEDS, FRAME_SCHEMA, feed
from telemetry_lake.sources.lake import LakeLayout, register_lake
from telemetry_lake.sources.messages import MessageSource
from telemetry_lake.streaming import continuous as cont
from telemetry_lake.streaming.landing import (ONE_SHOT, LandingRefused, drain, ingest_once, land_feed, read_landed,
                                              supervise)

T0 = dt.datetime(2026, 3, 1, 10, 0)


def write_frames(spark, folder, topic, stamps):
    """Write made-up message frames (one record per event-time offset in minutes)."""
    rows = [(f"k{i}".encode(), f'{{"id":"r{i}-{s}","deviceId":"d","timestamp":"{(T0 + dt.timedelta(minutes=s)).isoformat()}"}}'.encode(),
             topic, 0, i, T0, 0) for i, s in enumerate(stamps)]
    spark.createDataFrame(rows, FRAME_SCHEMA).write.mode("append").parquet(folder)


def test_late_rows_land_and_restart_adds_nothing(spark, scratch):
    inbox, lake = f"{scratch}/inbox", LakeLayout(f"{scratch}/lake")
    src = MessageSource(path=f"{inbox}/*")
    write_frames(spark, f"{inbox}/b1", "vehicle_data", [0, 60])          # 10:00 and 11:00
    drain({"v": land_feed(spark, src, feed("vehicle"), lake, ONE_SHOT)})
    write_frames(spark, f"{inbox}/b2", "vehicle_data", [1, 120])         # 10:01 is an hour late
    drain({"v": land_feed(spark, src, feed("vehicle"), lake, ONE_SHOT)})
    assert read_landed(spark, lake, feed("vehicle")).count() == 4
    drain({"v": land_feed(spark, src, feed("vehicle"), lake, ONE_SHOT)})
    assert read_landed(spark, lake, feed("vehicle")).count() == 4


def test_windowed_count_drops_the_late_row(spark, scratch):
    """The landing keeps the late row, a stateful windowed count does not."""
    folder = f"{scratch}/landed"
    schema = feed("vehicle").landed_schema()

    def batch(name, minutes):
        rows = [(f"{name}{m}", "d", None if m is None else T0 + dt.timedelta(minutes=m), None, None, None, None,
                 None, None, None) for m in minutes]
        # One file, so that its rows are read together.
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")

    batch("a", [0, 60])
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")
    counts = (cont.watermarked(stream).groupBy(F.window("timestamp", "5 minutes")).count()
              .select(F.col("window.start").alias("start"), "count"))
    def run():
        (counts.writeStream.format("parquet").outputMode("append").option("path", f"{scratch}/counts")
               .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start().awaitTermination())

    run()
    batch("b", [1, 120])
    run()
    got = sorted((r.start.hour, r.start.minute, r["count"]) for r in spark.read.parquet(f"{scratch}/counts").collect())
    # 10:00 closed before the late 10:01 arrived; 12:00 is still open.
    assert got == [(10, 0, 1), (11, 0, 1)]


def test_new_checkpoint_over_old_output_is_refused(spark, scratch):
    inbox = f"{scratch}/inbox"
    write_frames(spark, f"{inbox}/b1", "gps_data", [0, 1])
    src = MessageSource(path=f"{inbox}/*")
    lake = LakeLayout(f"{scratch}/lake")
    drain({"g": land_feed(spark, src, feed("gps"), lake, ONE_SHOT)})

    class LostCheckpoint(LakeLayout):
        def checkpoint(self, table):
            return f"{scratch}/fresh-checkpoints/{table}"

    with pytest.raises(LandingRefused):
        land_feed(spark, src, feed("gps"), LostCheckpoint(lake.root), ONE_SHOT)


def test_failed_feed_stops_the_others(spark, scratch):
    inbox = f"{scratch}/inbox"
    write_frames(spark, f"{inbox}/b1", "gps_data", [0])
    src = MessageSource(path=f"{inbox}/*")
    good = (src.stream(spark, ["gps_data"]).writeStream.format("noop").queryName("runs_forever")
                .option("checkpointLocation", f"{scratch}/ck1").trigger(processingTime="1 second").start())
    bad = (src.stream(spark, ["gps_data"]).select(F.raise_error(F.lit("feed broke"))).writeStream.format("noop")
               .queryName("fails").option("checkpointLocation", f"{scratch}/ck2").start())
    with pytest.raises(StreamingQueryException):
        supervise({"good": good, "bad": bad}, timeout_s=120)
    assert not good.isActive and not bad.isActive


def _endless(spark, name, scratch):
    return (spark.readStream.format("rate").load().writeStream.format("noop").queryName(name)
                 .option("checkpointLocation", f"{scratch}/{name}").start())


def _failed(spark, name, scratch):
    query = (spark.readStream.format("rate").load().select(F.raise_error(F.lit("feed broke"))).writeStream.format("noop")
                  .queryName(name).option("checkpointLocation", f"{scratch}/{name}").start())
    with pytest.raises(StreamingQueryException):
        query.awaitTermination(60)
    return query


@pytest.mark.parametrize("wait", [lambda q: supervise(q, timeout_s=60), drain])
def test_a_feed_that_failed_before_the_wait_stops_the_others(spark, scratch, wait):
    good, bad = _endless(spark, "good", scratch), _failed(spark, "bad", scratch)
    with pytest.raises(StreamingQueryException):
        wait({"good": good, "bad": bad})
    assert not good.isActive


def test_other_queries_of_the_session_do_not_end_the_ingest(spark, scratch):
    ours, other = _endless(spark, "ours", scratch), _endless(spark, "other", scratch)
    other.stop()
    started = time.monotonic()
    supervise({"ours": ours}, timeout_s=2)
    assert time.monotonic() - started >= 2 and ours.isActive
    ours.stop()


def test_register_lake_ignores_copies_and_logs(spark, scratch):
    inbox, lake = f"{scratch}/inbox", LakeLayout(f"{scratch}/lake")
    for f in FEEDS[:2]:
        write_frames(spark, f"{inbox}/{f.label}", f.topic, [0, 1, 2])
    ingest_once(spark, MessageSource(path=f"{inbox}/*"), lake, FEEDS[:2])
    data = lake.data("vehicle_data")
    part = next(p for p in os.listdir(data) if p.startswith("part-"))
    with open(os.path.join(data, part), "rb") as src, open(os.path.join(data, "part-copy.parquet"), "wb") as dst:
        dst.write(src.read())
    first = {r.table_name: (r.n_rows, r.n_columns) for r in register_lake(spark, lake.root).collect()}
    again = {r.table_name: (r.n_rows, r.n_columns) for r in register_lake(spark, lake.root).collect()}
    assert first == again == {"vehicle_data": (3, 10), "gps_data": (3, 6)}
    assert spark.table("vehicle_data").count() == 3


def test_jobs_run_over_a_landed_lake(spark, scratch):
    from telemetry_lake.plans import analytics, quality
    from .conftest import tables_dir
    d = tables_dir("sf0.001")
    lake = LakeLayout(f"{scratch}/lake")
    ingest_once(spark, MessageSource(path=f"{d}/{{feed_messages.parquet}}"), lake, FEEDS)
    # The lake's data folder is a table folder: every job runs over it unchanged.
    fresh = {r.table_name: r.n_rows for r in quality.lake_freshness(spark, f"{lake.root}/data").collect()}
    frames = spark.read.parquet(f"{d}/feed_messages.parquet")
    want = {r.topic: r["count"] for r in frames.groupBy("topic").count().collect()}
    assert fresh == want
    assert analytics.conditions_summary(spark, f"{lake.root}/data").count() >= 0


def test_published_messages_land_back_as_rows(spark, scratch):
    from functools import reduce

    from telemetry_lake.functions.positions import parse_position
    from telemetry_lake.operators.wire import encode_records
    from telemetry_lake.sources.messages import write_messages

    from .conftest import tables_dir
    d = tables_dir("odd")
    msgs = reduce(lambda a, b: a.unionByName(b),
                  [encode_records(spark.read.parquet(f"{d}/{f.topic}.parquet"), f) for f in FEEDS])
    write_messages(msgs, f"{scratch}/outbox")
    lake = LakeLayout(f"{scratch}/lake")
    ingest_once(spark, MessageSource(path=f"{scratch}/outbox"), lake, FEEDS)
    for f in FEEDS:
        want = spark.read.parquet(f"{d}/{f.topic}.parquet")
        back = read_landed(spark, lake, f)
        if "location" in f.columns:
            pos = parse_position(F.col("location"))
            norm = F.when(pos.latitude.isNotNull(), F.to_json(F.array(pos.latitude, pos.longitude)))
            want, back = want.withColumn("location", norm), back.withColumn("location", norm)
        assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0, f.topic


def test_register_lake_as_catalog_tables(spark, scratch):
    inbox, lake = f"{scratch}/inbox", LakeLayout(f"{scratch}/lake")
    write_frames(spark, f"{inbox}/w", "weather_data", [0, 1])
    ingest_once(spark, MessageSource(path=f"{inbox}/*"), lake, [feed("weather")])
    db = "lake_" + os.path.basename(scratch).replace("-", "_").lower()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    first = register_lake(spark, lake.root, as_tables=True, database=db).collect()
    again = register_lake(spark, lake.root, as_tables=True, database=db).collect()
    assert [(r.table_name, r.n_rows) for r in first] == [(r.table_name, r.n_rows) for r in again] == [("weather_data", 2)]
    assert spark.table(f"{db}.weather_data").count() == 2
