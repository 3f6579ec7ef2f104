"""Feed registry.

A feed is a declaration: its topic (also the landed table's name), its fields in
landed column order, the JSON keys each field is read from, and the field types. A
sixth feed needs a new entry here and no new code elsewhere.

Two schemas are kept per feed:

- ``declared``: the types the original consumer declared for every field. They are
  reproduced by ``decode_as_declared`` and used by the feed audit.
- ``landed``: the types we land. They differ in two places: ``cameraId`` is text
  (producers send ids such as ``cam-01234``, which an integer column turns into
  NULL), and the weather ``temperature`` also accepts the misspelt key
  ``temperation`` that producers actually send.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Event-time column shared by every feed, and the watermark delay of the landing
# streams (the original consumer's setting).
EVENT_TIME = "timestamp"
WATERMARK_DELAY = "2 minutes"

_TYPES = {
    "string": T.StringType(),
    "double": T.DoubleType(),
    "int": T.IntegerType(),
    "timestamp": T.TimestampType(),
}


@dataclass(frozen=True)
class Field:
    """One record field: landed name and type, declared type, JSON keys read."""

    name: str
    type: str
    declared: str
    keys: tuple[str, ...] = ()

    @property
    def json_keys(self) -> tuple[str, ...]:
        return self.keys or (self.name,)


@dataclass(frozen=True)
class Feed:
    topic: str
    label: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(f"{self.topic} has no field {name!r}")

    def landed_schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, _TYPES[f.type], True) for f in self.fields])

    def declared_schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, _TYPES[f.declared], True) for f in self.fields])

    def declared_keys(self) -> list[str]:
        """JSON keys of the declared schema (one per field, its own name)."""
        return [f.name for f in self.fields]


def _f(name: str, type_: str = "string", declared: str | None = None, keys: tuple[str, ...] = ()) -> Field:
    return Field(name, type_, declared or type_, keys)


# The five feeds, fields in landed column order (the producer's order). Types are
# the original consumer's declarations except for the two noted departures.
FEEDS: tuple[Feed, ...] = (
    Feed("vehicle_data", "vehicle", (
        _f("id"), _f("deviceId"), _f("timestamp", "timestamp"), _f("location"),
        _f("speed", "double"), _f("direction"), _f("make"), _f("model"),
        _f("year", "int"), _f("fuelType"),
    )),
    Feed("gps_data", "gps", (
        _f("id"), _f("deviceId"), _f("timestamp", "timestamp"), _f("speed", "double"),
        _f("direction"), _f("vehicleType"),
    )),
    Feed("traffic_data", "traffic", (
        _f("id"), _f("deviceId"), _f("cameraId", "string", declared="int"), _f("location"),
        _f("timestamp", "timestamp"), _f("snapshot"),
    )),
    Feed("weather_data", "weather", (
        _f("id"), _f("deviceId"), _f("location"), _f("timestamp", "timestamp"),
        _f("temperature", "double", keys=("temperature", "temperation")),
        _f("weatherCondition"), _f("precipitation", "double"), _f("windSpeed", "double"),
        _f("humidity", "int"), _f("airQualityIndex", "double"),
    )),
    Feed("emergency_data", "emergency", (
        _f("id"), _f("deviceId"), _f("incidentId"), _f("type"), _f("timestamp", "timestamp"),
        _f("location"), _f("status"), _f("description"),
    )),
)

TOPICS: tuple[str, ...] = tuple(f.topic for f in FEEDS)

# Columns of a message frame, as a topic source delivers them.
FRAME_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

# Device registry columns.
ROUTES_SCHEMA = T.StructType([
    T.StructField("deviceId", T.StringType(), True),
    T.StructField("make", T.StringType(), True),
    T.StructField("model", T.StringType(), True),
    T.StructField("year", T.IntegerType(), True),
    T.StructField("fuelType", T.StringType(), True),
    T.StructField("vehicleType", T.StringType(), True),
    T.StructField("origin_lat", T.DoubleType(), True),
    T.StructField("origin_lon", T.DoubleType(), True),
    T.StructField("dest_lat", T.DoubleType(), True),
    T.StructField("dest_lon", T.DoubleType(), True),
    T.StructField("registered_at", T.TimestampType(), True),
])


def feed(name: str) -> Feed:
    """Look a feed up by topic (``vehicle_data``) or label (``vehicle``)."""
    for f in FEEDS:
        if name in (f.topic, f.label):
            return f
    raise KeyError(f"unknown feed {name!r}; known: {', '.join(TOPICS)}")
