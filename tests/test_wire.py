"""Decoding and encoding of messages: the decode rules case by case, the original
declared schemas, payload classification, and encode-then-decode round trips."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from telemetry_lake.feeds import FEEDS, FRAME_SCHEMA, feed
from telemetry_lake.functions.positions import with_position
from telemetry_lake.operators import wire

from .conftest import tables_dir

UTC = dt.timezone.utc


def frames(spark, topic, payloads):
    """Message frames around the given payloads; every payload in this module is made
    up for the test, broken ones on purpose."""
    rows = [(None if p is None else (p.encode() if isinstance(p, str) else p), None, topic, 0, i, None, 0)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "value binary, key binary, topic string, partition int, offset bigint, "
                                       "timestamp timestamp, timestampType int").select(*FRAME_SCHEMA.fieldNames())


def decode(spark, label, payloads, declared=False):
    f = feed(label)
    return [r.asDict() for r in wire.decode_records(frames(spark, f.topic, payloads), f, declared).collect()]


def test_weather_temperature_spellings(spark):
    rows = decode(spark, "weather", ['{"id":"w1","temperation":12.5}',
                                     '{"id":"w2","temperation":1.0,"temperature":2.0}',
                                     '{"id":"w3","temperature":"hot","temperation":3.5}'])
    assert [r["temperature"] for r in rows] == [12.5, 2.0, 3.5]
    assert all(r["humidity"] is None for r in rows)
    declared = decode(spark, "weather", ['{"id":"w1","temperation":12.5}'], declared=True)
    assert declared[0]["temperature"] is None and declared[0]["id"] == "w1"


def test_camera_id_is_text(spark):
    assert decode(spark, "traffic", ['{"id":"t1","cameraId":"cam-3"}'])[0]["cameraId"] == "cam-3"
    as_declared = decode(spark, "traffic", ['{"id":"t1","cameraId":"cam-3"}', '{"id":"t2","cameraId":7}'], True)
    assert [r["cameraId"] for r in as_declared] == [None, 7]
    assert as_declared[0]["id"] == "t1"


def test_location_text_keeps_numbers(spark):
    rows = decode(spark, "vehicle", ['{"id":"v1","location":[34.05, -118.24]}', '{"id":"v2","location":[34.05]}'])
    assert rows[0]["location"] == "[34.05,-118.24]"
    assert rows[1]["location"] == "[34.05]"


def test_event_time_rules(spark):
    rows = decode(spark, "vehicle", [
        '{"id":"v3","timestamp":"2024-01-01T00:00:07"}',
        '{"id":"v4","timestamp":"2024-01-01T00:00:07.179575"}',
        '{"id":"v5","timestamp":"soon"}',
        '{"id":"v6","timestamp":"2024-01-01 25:61:00"}',
        '{"id":"v7","timestamp":1700000000}',
        '{"id":"v8","timestamp":"2024-01-01T00:00:07+02:00"}',
        '{"id":"v9","timestamp":"2024-01-01T00:00:07.5"}'])
    ts = [r["timestamp"] for r in rows]
    assert ts[0] == dt.datetime(2024, 1, 1, 0, 0, 7)
    assert ts[1] == dt.datetime(2024, 1, 1, 0, 0, 7, 179575)
    assert ts[2:6] == [None, None, None, None]
    assert ts[6] == dt.datetime(2024, 1, 1, 0, 0, 7, 500000)
    assert [r["id"] for r in rows] == ["v3", "v4", "v5", "v6", "v7", "v8", "v9"]


def test_event_time_ignores_session_zone(spark):
    f = frames(spark, "vehicle_data", ['{"id":"v","timestamp":"2024-01-01T00:00:07"}'])
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        micros = wire.decode_records(f, feed("vehicle")).select(F.unix_micros("timestamp")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2024, 1, 1, 0, 0, 7, tzinfo=UTC).timestamp()) * 1_000_000


def test_types_and_keys(spark):
    rows = decode(spark, "vehicle", ['{"id":"v6","year":"2023","speed":12}',
                                     '{"id":"v7","year":2023.0,"speed":"12"}',
                                     '{"id":"v8","year":3000000000,"make":{"a":1},"model":true}',
                                     '{"id":"v9","deviceid":"x","DeviceId":"y","firmware":"1.4.2"}'])
    assert [r["year"] for r in rows] == [None, None, None, None]
    assert [r["speed"] for r in rows] == [12.0, None, None, None]
    assert rows[2]["make"] == '{"a":1}' and rows[2]["model"] == "true"
    assert rows[3]["deviceId"] is None and rows[3]["id"] == "v9"


@pytest.mark.parametrize("payload", ['{bad', '[{"id":"x"}]', '', '   ', None, '5', '"text"', b"\xff\xfe{}"])
def test_not_an_object_gives_all_null_row(spark, payload):
    rows = decode(spark, "emergency", [payload])
    assert len(rows) == 1 and all(v is None for v in rows[0].values())


def test_none_incident_lands_unchanged(spark):
    rows = decode(spark, "emergency", ['{"id":"e1","type":"None","status":"Active"}'])
    assert rows[0]["type"] == "None" and rows[0]["status"] == "Active"


def test_payload_problems(spark):
    payloads = [None, "", " \t\n", "[1,2]", "5", '"s"', "null", "{bad", b"\xff\xfe", '{"id":"x"}', '{}',
                '{"id": 1, "year": "x"}']
    got = [r.reason for r in frames(spark, "gps_data", payloads)
           .select(wire.payload_problem(F.col("value")).alias("reason")).collect()]
    assert got == ["null", "empty", "empty", "not_object", "not_object", "not_object", "not_object",
                   "malformed", "malformed", None, None, None]


def test_quarantine_keeps_frames_unchanged(spark):
    f = frames(spark, "gps_data", ["{bad", '{"id":"g"}', None])
    q = wire.quarantine(f).collect()
    assert [(r.offset, r.value, r.reason) for r in q] == [(0, b"{bad", "malformed"), (2, None, "null")]


def test_audit_counts_made_up_messages(spark):
    f = frames(spark, "vehicle_data", ['{"id":"v1","year":"2023","timestamp":"soon","firmware":null}',
                                       '{"id":"v2","deviceid":"x","year":2020}', "{bad"])
    rows = {r.field: r for r in wire.feed_audit(f).collect() if r.topic == "vehicle_data"}
    assert (rows["*"].n_present, rows["*"].n_missing) == (2, 1)
    assert (rows["year"].n_present, rows["year"].n_mistyped, rows["year"].n_missing) == (2, 1, 0)
    assert (rows["timestamp"].n_present, rows["timestamp"].n_mistyped) == (1, 1)
    assert rows["deviceId"].n_missing == 2
    assert not rows["deviceid"].declared and rows["deviceid"].n_present == 1
    assert rows["firmware"].n_present == 0


@pytest.mark.parametrize("f", FEEDS, ids=[f.label for f in FEEDS])
def test_encode_then_decode_returns_rows(spark, f):
    t = spark.read.parquet(f"{tables_dir('odd')}/{f.topic}.parquet")
    msgs = wire.encode_records(t, f)
    back = wire.decode_records(msgs.withColumn("partition", F.lit(0)), f)
    want = t
    if "location" in f.columns:
        from telemetry_lake.functions.positions import parse_position
        pos = parse_position(F.col("location"))
        want = t.withColumn("location", F.when(pos.latitude.isNotNull(), F.to_json(F.array(pos.latitude, pos.longitude))))
        back = back.withColumn("location", F.when(F.col("location").isNotNull(),
                                                  F.to_json(F.from_json("location", "array<double>"))))
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    keys = msgs.select(F.col("key").cast("string").alias("k")).collect()
    assert [r.k for r in keys] == [r.id for r in t.select("id").collect()]


def test_encode_writes_six_fraction_digits_and_nulls(spark):
    f = feed("gps")
    t = spark.createDataFrame([("g1", "dev", dt.datetime(2024, 1, 1, 0, 0, 7), None, "Nördlich", None)],
                              f.landed_schema())
    value = wire.encode_records(t, f).first().value.decode()
    assert '"timestamp":"2024-01-01T00:00:07.000000"' in value
    assert '"speed":null' in value and "Nördlich" in value


def test_fan_out_of_ticks_lands_back_as_the_feeds(spark):
    from telemetry_lake.operators.ticks import assemble_ticks
    d = tables_dir("sf0.01")
    t = {f.label: spark.read.parquet(f"{d}/{f.topic}.parquet") for f in FEEDS}
    ticks = assemble_ticks(t, how="inner")
    msgs = wire.fan_out(ticks)
    assert msgs.count() == 5 * ticks.count()
    for f in FEEDS:
        back = wire.decode_records(msgs.where(F.col("topic") == f.topic), f)
        ids = ticks.select(F.col(f"{f.label}_id").alias("id")).distinct()
        want = t[f.label].distinct().join(ids, "id")
        shared = [c for c in f.columns if c not in ("location", "make", "model", "year", "fuelType", "snapshot",
                                                    "description", "humidity")]
        if f.label == "gps":
            shared = ["id", "deviceId", "timestamp", "speed", "vehicleType"]
        if f.label == "vehicle":
            shared = ["id", "deviceId", "timestamp", "speed", "direction"]
        got = back.select(*shared)
        assert got.exceptAll(want.select(*shared)).count() == 0
        assert want.select(*shared).exceptAll(got).count() == 0


def test_streamed_messages_land_back(spark, scratch):
    from telemetry_lake.sources.messages import MessageSource, stream_messages
    from telemetry_lake.sources.lake import LakeLayout
    from telemetry_lake.streaming.landing import ONE_SHOT, drain, land_feed, read_landed
    d = tables_dir("sf0.001")
    spark.read.parquet(f"{d}/gps_data.parquet").write.parquet(f"{scratch}/gps")
    rows = spark.readStream.schema(feed("gps").landed_schema()).parquet(f"{scratch}/gps")
    msgs = wire.encode_records(rows, feed("gps")).select(
        "key", "value", "topic", F.lit(0).alias("partition"), F.lit(None).cast("long").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"))
    stream_messages(msgs, f"{scratch}/ck", path=f"{scratch}/outbox", trigger=ONE_SHOT).awaitTermination()
    lake = LakeLayout(f"{scratch}/lake")
    drain({"g": land_feed(spark, MessageSource(path=f"{scratch}/outbox"), feed("gps"), lake, ONE_SHOT)})
    back = read_landed(spark, lake, feed("gps"))
    want = spark.read.parquet(f"{d}/gps_data.parquet")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_missing_ids_get_stable_record_keys(spark):
    from telemetry_lake.functions.keys import with_record_ids
    # Made-up rows: one with an id, two retries of one record without.
    rows = [("keep", "d", dt.datetime(2024, 1, 1)), (None, "d", dt.datetime(2024, 1, 2)),
            (None, "d", dt.datetime(2024, 1, 2)), (None, None, dt.datetime(2024, 1, 3))]
    df = with_record_ids(spark.createDataFrame(rows, "id string, deviceId string, timestamp timestamp"), "gps_data")
    ids = [r.id for r in df.collect()]
    assert ids[0] == "keep" and ids[1] == ids[2] and len(ids[1]) == 36 and ids[3] is None


def test_text_after_a_json_value_makes_it_malformed(spark):
    # Made-up broken payloads: one whole object, then text or a second object after one.
    values = ['{"id":"x"} ', '{"id":"x"} junk', '{"id":"x"}{"id":"y"}', '{"a":1}] x', '[1] x', '{"a":1},{"b":2}]', '[1]']
    sent = frames(spark, "gps_data", values)
    assert [r.id for r in wire.decode_records(sent, feed("gps"), keep=["offset"]).orderBy("offset").collect()] == ["x"] + [None] * 6
    reasons = {r.offset: r.reason for r in wire.quarantine(sent).collect()}
    assert reasons == {1: "malformed", 2: "malformed", 3: "malformed", 4: "malformed", 5: "malformed", 6: "not_object"}
    places = spark.createDataFrame([("[1.0,2.0]",), ("[1.0,2.0] x",), ("[1.0,2.0][3.0]",)], "location string")
    assert [r.latitude for r in with_position(places).collect()] == [1.0, None, None]


def test_audit_counts_undeclared_keys_of_any_spelling(spark):
    sent = frames(spark, "gps_data", ["""{"id":"x","it's":1,"*":{"a":2},"none":null}"""])
    found = {r.field: r.n_present for r in wire.feed_audit(sent).where("not declared").collect()}
    assert found == {"it's": 1, "*": 1, "none": 0}
