"""The wire format: keyed JSON messages to typed records and back.

A message frame carries ``key`` and ``value`` as bytes. The value is one UTF-8 JSON
object per record. Decoding follows these rules:

- Key names match exactly (case counts); undeclared keys are ignored.
- A value that is not one JSON object (broken, empty, NULL, an array, a scalar, or
  not valid UTF-8) gives a row whose fields are all NULL, never an error.
- A field that is absent, JSON null or of the wrong type is NULL; the other fields
  survive. DOUBLE takes any JSON number; INT only a JSON integer in range; text
  takes a JSON string, and any other JSON value lands as its JSON text.
- ``timestamp`` is ISO-8601 text without an offset, read as UTC, with an optional
  fraction of up to six digits; anything else is NULL. (Spark's JSON reader would
  also take epoch numbers and other layouts, so the text is parsed here.)

The JSON text is parsed once per message: the record struct is produced in one
projection and its fields are read in the next.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetry_lake.feeds import FEEDS, TOPICS, Feed
from telemetry_lake.functions.json_text import single_json
from telemetry_lake.functions.positions import parse_position
from telemetry_lake.functions.timeparts import elapsed_seconds, utc_date, utc_hour_start

# Event-time layout on the wire: ISO-8601 date and time, optional 1-6 fraction
# digits, no offset. A literal 'Z' is appended before parsing so the text is read as
# UTC whatever the session time zone.
EVENT_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
# Layout written by the encoder: always six fraction digits, UTC, no offset.
EVENT_TIME_OUT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Standard JSON only: unquoted or quoted NaN and Infinity are not numbers.
JSON_OPTIONS = {"allowNonNumericNumbers": "false"}
# Name of the column that keeps the text of a payload that is not one JSON object.
_CORRUPT = "_corrupt_payload_"
# Lateness beyond which a message missed the landing watermark (seconds).
LATE_AFTER_S = 120.0

_SPARK_TYPES = {"string": T.StringType(), "double": T.DoubleType(), "int": T.IntegerType(),
                "timestamp": T.StringType()}


def payload_text(value: Column) -> Column:
    """The value bytes as text; NULL unless they are valid UTF-8 and one JSON object with
    nothing after it."""
    text = value.cast("string")
    return single_json(F.when(F.is_valid_utf8(text), text))


def parse_event_time(text: Column) -> Column:
    """ISO-8601 text without offset to a UTC timestamp; NULL when it does not fit."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(EVENT_TIME_PATTERN))


def _json_schema(fields: Iterable[tuple[str, str]]) -> T.StructType:
    seen: dict[str, T.DataType] = {}
    for key, type_ in fields:
        seen.setdefault(key, _SPARK_TYPES[type_])
    return T.StructType([T.StructField(k, t, True) for k, t in seen.items()])


def _wire_fields(feed: Feed, declared: bool) -> list[tuple[str, str, tuple[str, ...]]]:
    """(column, type, JSON keys in priority order) for each field of the feed."""
    if declared:
        return [(f.name, f.declared, (f.name,)) for f in feed.fields]
    return [(f.name, f.type, f.json_keys) for f in feed.fields]


def decode_records(frames: DataFrame, feed: Feed, declared: bool = False,
                   keep: Iterable[str] = ()) -> DataFrame:
    """Decode message frames into the feed's records, one row per message.

    With ``declared`` the original declared types are used instead of the landed
    ones (``cameraId`` as INT, ``temperature`` only from its own key). ``keep`` names
    frame columns to carry along in front.
    """
    keep = list(keep)
    fields = _wire_fields(feed, declared)
    schema = _json_schema((k, t) for _, t, keys in fields for k in keys)
    parsed = frames.select(*keep, F.from_json(payload_text(F.col("value")), schema, JSON_OPTIONS).alias("_rec"))
    cols = []
    for name, type_, keys in fields:
        values = [F.col("_rec").getField(k) for k in keys]
        v = values[0] if len(values) == 1 else F.coalesce(*values)
        if type_ == "timestamp":
            v = parse_event_time(v)
        cols.append(v.alias(name))
    return parsed.select(*keep, *cols)


def decode_as_declared(frames: DataFrame, topics: Iterable[str] = ("weather_data", "traffic_data")) -> DataFrame:
    """Decode topics exactly as the original declared schemas do, so their output can
    be reproduced: ``cameraId`` INT (text ids give NULL), ``temperature`` only from
    its own key (the sent spelling is ignored), ``humidity`` INT. Columns that do not
    apply to a topic are NULL."""
    out_cols = [("id", "string"), ("deviceId", "string"), ("timestamp", "timestamp"),
                ("cameraId", "int"), ("temperature", "double"), ("humidity", "int")]
    parts = []
    for topic in topics:
        feed = next(f for f in FEEDS if f.topic == topic)
        rec = decode_records(frames.where(F.col("topic") == topic), feed, declared=True, keep=["topic"])
        parts.append(rec.select("topic", *[
            (F.col(c) if c in feed.columns else F.lit(None)).cast(t).alias(c) for c, t in out_cols]))
    return reduce(lambda a, b: a.unionByName(b), parts)


def payload_problem(value: Column) -> Column:
    """Why a value is not one JSON object: 'null', 'empty' (no bytes or only white
    space), 'not_object' (valid JSON of another kind) or 'malformed' (including
    invalid UTF-8); NULL for a JSON object."""
    text = value.cast("string")
    return (F.when(value.isNull(), F.lit("null"))
             .when(~F.is_valid_utf8(text), F.lit("malformed"))
             .when(F.regexp_like(text, F.lit(r"^\s*$")), F.lit("empty"))
             .when(F.json_object_keys(single_json(text)).isNotNull(), F.lit(None))
             .when(F.try_parse_json(single_json(text)).isNotNull(), F.lit("not_object"))
             .otherwise(F.lit("malformed")))


def quarantine(frames: DataFrame) -> DataFrame:
    """Messages whose value is not one JSON object, unchanged, with the reason."""
    return (frames.select("topic", "partition", "offset", "key", "value",
                          payload_problem(F.col("value")).alias("reason"))
                  .where(F.col("reason").isNotNull()))


def rejected(frames: DataFrame) -> DataFrame:
    """Messages of the feeds that give no record, unchanged, with the reason: that of
    ``payload_problem``, or 'no_id' for an object without an id."""
    record = F.from_json(payload_text(F.col("value")), "id string", JSON_OPTIONS)
    return (frames.where(F.col("topic").isin(*TOPICS)).where(record["id"].isNull())
                  .select("topic", "partition", "offset", "timestamp", "key", "value",
                          F.coalesce(payload_problem(F.col("value")), F.lit("no_id")).alias("reason")))


def first_deliveries(frames: DataFrame, feed: Feed) -> DataFrame:
    """The feed's records with an id, one per id: that of the message which the broker took
    first (of equal times the lower partition, then the lower offset)."""
    sent = frames.where(F.col("topic") == feed.topic).select(
        "value", F.struct("timestamp", "partition", "offset").alias("_sent"))
    records = decode_records(sent, feed, keep=["_sent"]).where(F.col("id").isNotNull())
    return (records.groupBy("id").agg(F.min_by(F.struct(*feed.columns), "_sent").alias("_first"))
                   .select("_first.*"))


def replay(frames: DataFrame, topic: str) -> DataFrame:
    """One topic's messages for inspection: key and value as text (invalid UTF-8
    replaced, never an error), nothing dropped."""
    return (frames.where(F.col("topic") == topic)
                  .select("partition", "offset",
                          F.make_valid_utf8(F.col("key").cast("string")).alias("key_text"),
                          F.make_valid_utf8(F.col("value").cast("string")).alias("value_text"),
                          F.col("timestamp").alias("broker_time")))


def delivery_counts(frames: DataFrame) -> DataFrame:
    """Messages per topic and partition with offset and broker-time ranges."""
    return frames.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_broker_time"), F.max("timestamp").alias("last_broker_time"))


def hourly_message_volume(frames: DataFrame) -> DataFrame:
    """Messages, payload bytes and distinct keys per topic and UTC broker hour."""
    return (frames.where(F.col("timestamp").isNotNull())
                  .groupBy("topic", utc_hour_start(F.col("timestamp")).alias("hour_start"))
                  .agg(F.count(F.lit(1)).alias("n_messages"),
                       F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("long").alias("n_bytes"),
                       F.countDistinct("key").alias("n_keys")))


def late_messages(frames: DataFrame, late_after_s: float = LATE_AFTER_S) -> DataFrame:
    """Per topic: messages whose broker time trails their event time by more than
    ``late_after_s``. Every feed shares the ``timestamp`` key, so one scan and one
    parse of that key serve all topics."""
    schema = T.StructType([T.StructField("timestamp", T.StringType())])
    m = frames.where(F.col("topic").isin(*TOPICS)).select(
        "topic", F.col("timestamp").alias("broker_time"),
        parse_event_time(F.from_json(payload_text(F.col("value")), schema, JSON_OPTIONS)
                         .getField("timestamp")).alias("event_time"))
    m = m.where(F.col("event_time").isNotNull() & F.col("broker_time").isNotNull())
    lateness = elapsed_seconds(F.col("event_time"), F.col("broker_time"))
    return (m.groupBy("topic")
             .agg(F.count(F.lit(1)).alias("n_timed"),
                  F.count_if(lateness > late_after_s).alias("n_late"),
                  F.max(lateness).alias("max_lateness_s"))
             .withColumn("p_late", F.col("n_late") / F.col("n_timed")))


def _declared_keys_by_topic() -> Column:
    return F.create_map(*[x for f in FEEDS for x in (F.lit(f.topic), F.array(*[F.lit(k) for k in f.declared_keys()]))])


def json_key_inventory(frames: DataFrame) -> DataFrame:
    """Per topic and top-level key (exact text): messages carrying it, and whether the
    topic's declared schema has it."""
    keys = F.json_object_keys(payload_text(F.col("value")))
    m = frames.select("topic", F.explode(F.array_distinct(keys)).alias("json_key"))
    declared = F.coalesce(F.array_contains(_declared_keys_by_topic()[F.col("topic")], F.col("json_key")),
                          F.lit(False))
    return (m.groupBy("topic", "json_key").agg(F.count(F.lit(1)).alias("n_messages"))
             .withColumn("declared", declared))


def feed_audit(frames: DataFrame) -> DataFrame:
    """Per topic and field: present, missing and mistyped counts against the declared
    schemas, over messages that are one JSON object; undeclared keys are listed with
    their presence; field '*' counts object and other payloads.

    All five topics are audited in one scan: each message is parsed once as text and
    once with the declared types, over the union of the declared fields.
    """
    frames = frames.where(F.col("topic").isin(*TOPICS))
    declared = {}
    for f in FEEDS:
        for fld in f.fields:
            declared.setdefault(fld.name, fld.declared)
    # Every field as text, plus the corrupt-record column: with text fields nothing is
    # mistyped, so the payload is one JSON object exactly when the struct is not NULL
    # and no corrupt text was kept. That spares a separate parse for the object test.
    as_text = T.StructType([T.StructField(k, T.StringType()) for k in declared]
                           + [T.StructField(_CORRUPT, T.StringType())])
    as_typed = _json_schema(declared.items())
    text = payload_text(F.col("value"))
    m = frames.select("topic", text.alias("_t"))
    m = m.select("topic",
                 F.from_json("_t", as_text, {**JSON_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT}).alias("_s"),
                 F.from_json("_t", as_typed, JSON_OPTIONS).alias("_v"))
    m = m.withColumn("_obj", F.col("_s").isNotNull() & F.col("_s").getField(_CORRUPT).isNull())
    aggs = [F.count_if(F.col("_obj")).alias("_n_obj"), F.count_if(~F.col("_obj")).alias("_n_other")]
    for name, type_ in declared.items():
        present = F.col("_obj") & F.col("_s").getField(name).isNotNull()
        typed = F.col("_v").getField(name)
        if type_ == "timestamp":
            typed = parse_event_time(typed)
        aggs.append(F.count_if(present).alias(f"p_{name}"))
        aggs.append(F.count_if(present & typed.isNull() & F.lit(type_ != "string")).alias(f"m_{name}"))
    per_topic = m.groupBy("topic").agg(*aggs)
    # One row per topic: expand it into that topic's field rows in a single pass.
    rows_of = None
    for f in FEEDS:
        rows = [F.struct(F.lit(fld.name).alias("field"), F.lit(True).alias("declared"),
                         F.col(f"p_{fld.name}").alias("n_present"),
                         (F.col("_n_obj") - F.col(f"p_{fld.name}")).alias("n_missing"),
                         F.col(f"m_{fld.name}").alias("n_mistyped")) for fld in f.fields]
        rows.append(F.struct(F.lit("*").alias("field"), F.lit(True).alias("declared"),
                             F.col("_n_obj").alias("n_present"), F.col("_n_other").alias("n_missing"),
                             F.lit(0).cast("long").alias("n_mistyped")))
        cond = F.col("topic") == f.topic
        rows_of = F.when(cond, F.array(*rows)) if rows_of is None else rows_of.when(cond, F.array(*rows))
    declared_rows = per_topic.select("topic", F.explode(rows_of).alias("r")).select("topic", "r.*")
    # Undeclared keys (one more parse, of all members): present when not JSON null.
    members = F.map_entries(F.from_json(text, "map<string,string>", JSON_OPTIONS))
    undeclared = F.filter(members, lambda m: ~F.array_contains(_declared_keys_by_topic()[F.col("topic")], m["key"]))
    keys = frames.select("topic", F.array_distinct(F.transform(undeclared, lambda m: F.struct(
        m["key"].alias("field"), m["value"].isNotNull().alias("present")))).alias("_keys"))
    extra = (keys.select("topic", F.inline("_keys")).groupBy("topic", "field")
                 .agg(F.count_if("present").alias("n_present"))
                 .select("topic", "field", F.lit(False).alias("declared"), "n_present",
                         F.lit(0).cast("long").alias("n_missing"), F.lit(0).cast("long").alias("n_mistyped")))
    return declared_rows.unionByName(extra)


def encode_records(df: DataFrame, feed: Feed) -> DataFrame:
    """Rows of a landed table to keyed JSON messages: (topic, key, value).

    The key is the id's UTF-8 bytes. The value holds every column under its name,
    NULLs as JSON null, the timestamp as UTC ISO-8601 with six fraction digits, and
    the position as a JSON array of two numbers when valid (else null). Landing the
    messages gives the rows back.
    """
    members = []
    for col in feed.columns:
        if col == "location":
            pos = parse_position(F.col("location"))
            members.append(F.when(pos.latitude.isNotNull(), F.array(pos.latitude, pos.longitude)).alias(col))
        else:
            members.append(F.col(col))
    options = {"ignoreNullFields": "false", "timestampFormat": EVENT_TIME_OUT, "timeZone": "UTC"}
    return df.select(F.lit(feed.topic).alias("topic"), F.col("id").cast("binary").alias("key"),
                     F.to_json(F.struct(*members), options).cast("binary").alias("value"))


def fan_out(readings: DataFrame, columns: dict[str, dict[str, str]] | None = None) -> DataFrame:
    """Split wide readings (one row per tick, as tick assembly builds them) into one
    keyed JSON message per feed record, tagged with its topic, in a single scan.

    ``columns`` maps feed label -> {feed field: readings column}; by default the tick
    assembly's names. A feed's message is emitted when its id column is not NULL;
    feed fields missing from the readings are sent as JSON null, and the position
    (``latitude``/``longitude``) is sent as a ``[lat, lon]`` array.
    """
    from telemetry_lake.operators.ticks import TICK_COLUMNS
    mapping = columns or {lbl: {src: dst for src, dst in cols.items()} for lbl, cols in TICK_COLUMNS.items()}
    options = {"ignoreNullFields": "false", "timestampFormat": EVENT_TIME_OUT, "timeZone": "UTC"}
    available = set(readings.columns)
    records = []
    for f in FEEDS:
        cols = mapping.get(f.label)
        if not cols:
            continue
        members = []
        for fld in f.fields:
            if fld.name in ("deviceId", "timestamp"):
                members.append(F.col(fld.name))
            elif fld.name == "location" and {"latitude", "longitude"} <= available and "latitude" in cols:
                lat, lon = F.col(cols["latitude"]), F.col(cols["longitude"])
                members.append(F.when(lat.isNotNull() & lon.isNotNull(), F.array(lat, lon)).alias("location"))
            elif fld.name in cols and cols[fld.name] in available:
                members.append(F.col(cols[fld.name]).alias(fld.name))
            else:
                members.append(F.lit(None).cast(fld.type).alias(fld.name))
        id_col = F.col(cols["id"])
        records.append(F.struct(F.lit(f.topic).alias("topic"), id_col.cast("binary").alias("key"),
                                F.when(id_col.isNotNull(), F.to_json(F.struct(*members), options).cast("binary"))
                                 .alias("value")))
    out = readings.select(F.inline(F.array(*records)))
    return out.where(F.col("value").isNotNull())


def latency_quantiles(frames: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per topic and UTC day of broker time: messages with an event time, and the
    approximate median and 99th percentile of broker time minus event time (seconds).
    The sketches merge across tasks, so a busy topic costs no more per task."""
    schema = T.StructType([T.StructField("timestamp", T.StringType())])
    m = frames.where(F.col("topic").isin(*TOPICS)).select(
        "topic", F.col("timestamp").alias("broker_time"),
        parse_event_time(F.from_json(payload_text(F.col("value")), schema, JSON_OPTIONS)
                         .getField("timestamp")).alias("event_time"))
    m = m.where(F.col("event_time").isNotNull() & F.col("broker_time").isNotNull())
    lag = elapsed_seconds(F.col("event_time"), F.col("broker_time"))
    q = F.percentile_approx(lag, [0.5, 0.99], accuracy)
    return (m.groupBy("topic", utc_date(F.col("broker_time")).alias("broker_date"))
             .agg(F.count(F.lit(1)).alias("n_timed"), q.alias("_q"))
             .select("topic", "broker_date", "n_timed", F.col("_q")[0].alias("p50_delay_s"),
                     F.col("_q")[1].alias("p99_delay_s")))
