"""How messages are read from a broker, checked on a stand-in reader: no broker is needed."""

from __future__ import annotations

import datetime as dt
import json

from telemetry_lake.feeds import FRAME_SCHEMA, feed
from telemetry_lake.sources.lake import LakeLayout
from telemetry_lake.sources.messages import MessageSource
from telemetry_lake.streaming.landing import ONE_SHOT, drain, ingest_once, land_feed, landed_by_date


class Reader:
    """Stands in for a session and its readers; remembers the options."""

    def __init__(self):
        self.options = {}

    read = readStream = property(lambda self: self)

    def format(self, name):
        self.options["format"] = name
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        return self.options


def test_broker_options():
    source = MessageSource(brokers="b1:9092,b2:9092", options={"failOnDataLoss": "false"}, max_messages_per_trigger=500)
    common = {"format": "kafka", "kafka.bootstrap.servers": "b1:9092,b2:9092", "failOnDataLoss": "false"}
    assert source.stream(Reader(), ["gps_data", "vehicle_data"]) == {
        **common, "subscribe": "gps_data,vehicle_data", "startingOffsets": "earliest", "maxOffsetsPerTrigger": "500"}
    assert source.read(Reader(), ["gps_data"]) == {
        **common, "subscribe": "gps_data", "startingOffsets": "earliest", "endingOffsets": "latest"}
    got = source.read_range(Reader(), "gps_data", 2, 10, 20)
    assert {k: json.loads(got[k]) for k in ("assign", "startingOffsets", "endingOffsets")} == {
        "assign": {"gps_data": [2]}, "startingOffsets": {"gps_data": {"2": 10}}, "endingOffsets": {"gps_data": {"2": 20}}}


def _inbox(spark, folder, first, days):
    """One file of two messages for each day, made up for the test; day None has no event time."""
    for i, day in enumerate(days, first):
        stamp = {} if day is None else {"timestamp": f"2026-04-{day:02}T10:00:00"}
        rows = [(None, json.dumps({"id": f"{i}-{k}", **stamp}).encode(), "gps_data", 0, 2 * i + k, dt.datetime(2026, 4, 2), 0) for k in (0, 1)]
        spark.createDataFrame(rows, FRAME_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_offsets_of_message_files(spark, scratch):
    _inbox(spark, f"{scratch}/inbox", 0, [1, 1, 1])
    rows = MessageSource(path=f"{scratch}/inbox").read_range(spark, "gps_data", 0, 1, 4).collect()
    assert sorted(r.offset for r in rows) == [1, 2, 3]


def test_batch_limits_and_restarts_do_not_change_a_dated_lake(spark, scratch):
    _inbox(spark, f"{scratch}/inbox", 0, [1, 2, None, 1])
    lake, gps = LakeLayout(f"{scratch}/lake"), feed("gps")
    source = MessageSource(path=f"{scratch}/inbox", max_files_per_trigger=1)
    query = land_feed(spark, source, gps, lake, ONE_SHOT, by_date=True)
    drain({"gps": query})
    assert len([p for p in query.recentProgress if p["numInputRows"]]) == 4
    _inbox(spark, f"{scratch}/inbox", 4, [2])
    for limit in (2, None):
        ingest_once(spark, MessageSource(path=f"{scratch}/inbox", max_files_per_trigger=limit), lake, [gps], by_date=True)
    rows = landed_by_date(spark, lake, [gps]).collect()
    assert sorted((r.topic, str(r.event_date), r.n_rows) for r in rows) == [
        ("gps_data", "2026-04-01", 4), ("gps_data", "2026-04-02", 4), ("gps_data", "None", 2)]
