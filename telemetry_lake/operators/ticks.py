"""Tick assembly: one wide row per tick, a device at one event time.

Every feed record of a tick shares ``deviceId`` and ``timestamp`` (exact to the
microsecond), while each record has its own random id, so ticks are joined on that
pair. Each feed is deduplicated by id first; a NULL key part never matches.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_lake.functions.positions import with_position
from telemetry_lake.operators.dedupe import TICK_KEY, dedupe_on_tick_key

# Per feed: landed column -> column of the assembled tick. Clashing names get the
# feed as prefix; every feed's id becomes <label>_id.
TICK_COLUMNS: dict[str, dict[str, str]] = {
    "vehicle": {"id": "vehicle_id", "latitude": "latitude", "longitude": "longitude",
                "speed": "speed", "direction": "direction"},
    "gps": {"id": "gps_id", "speed": "gps_speed", "vehicleType": "vehicleType"},
    "traffic": {"id": "traffic_id", "cameraId": "cameraId"},
    "weather": {"id": "weather_id", "temperature": "temperature", "weatherCondition": "weatherCondition",
                "precipitation": "precipitation", "windSpeed": "windSpeed", "humidity": "humidity",
                "airQualityIndex": "airQualityIndex"},
    "emergency": {"id": "emergency_id", "incidentId": "incidentId", "type": "type", "status": "status"},
}
FEED_ORDER = ("vehicle", "gps", "traffic", "weather", "emergency")


def _prepare(label: str, df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    if label == "vehicle" and ("latitude" in columns or "longitude" in columns):
        # Parsed before the shuffle: two doubles travel instead of the text.
        df = with_position(df)
    return df.select(*TICK_KEY, *[F.col(src).alias(dst) for src, dst in columns.items()])


def tick_side(label: str, df: DataFrame, columns: Mapping[str, str] | None = None) -> DataFrame:
    """One feed reduced to the tick key and the named columns, deduplicated by id and
    partitioned on the tick key (rows with a NULL key part are dropped)."""
    cols = _with_id(label, columns if columns is not None else TICK_COLUMNS[label])
    return dedupe_on_tick_key(_prepare(label, df, cols), id_col=cols["id"])


def join_ticks(sides: list[DataFrame], how: str = "inner") -> DataFrame:
    """Chain joins on the tick key. All sides share one partitioning, so no side is
    shuffled again; adaptive execution may still turn a small side into a broadcast."""
    out = sides[0]
    for side in sides[1:]:
        out = out.join(side, list(TICK_KEY), how)
    return out


def assemble_ticks(feeds: Mapping[str, DataFrame], how: str = "inner",
                   columns: Mapping[str, Mapping[str, str]] | None = None) -> DataFrame:
    """Join the given feeds (by label) into ticks.

    ``how='inner'`` keeps ticks present in every given feed. ``how='left'`` keeps every
    deduplicated vehicle row once per combination of matches, with NULLs where a
    feed has no record; vehicle rows with a NULL key part appear once, unmatched.
    """
    labels = [lbl for lbl in FEED_ORDER if lbl in feeds]
    if how == "left" and labels[0] != "vehicle":
        raise ValueError("a left tick assembly is driven by the vehicle feed")
    cols = {lbl: dict((columns or {}).get(lbl, TICK_COLUMNS[lbl])) for lbl in labels}
    sides = [tick_side(lbl, feeds[lbl], cols[lbl]) for lbl in labels]
    joined = join_ticks(sides, how)
    out_cols = [*TICK_KEY, *[dst for lbl in labels for dst in _with_id(lbl, cols[lbl]).values()]]
    joined = joined.select(*out_cols)
    if how == "left":
        # Rows whose key is incomplete cannot match; they bypass the join (and its
        # key-partitioned shuffle, where they would all meet in one task).
        vcols = _with_id("vehicle", cols["vehicle"])
        unkeyed = feeds["vehicle"].where(F.col("deviceId").isNull() | F.col("timestamp").isNull())
        unkeyed = _prepare("vehicle", unkeyed, vcols).dropDuplicates([vcols["id"]])
        for col in out_cols:
            if col not in unkeyed.columns:
                unkeyed = unkeyed.withColumn(col, F.lit(None).cast(joined.schema[col].dataType))
        joined = joined.unionByName(unkeyed.select(*out_cols))
    return joined


def _with_id(label: str, cols: Mapping[str, str]) -> dict[str, str]:
    out = dict(cols)
    out.setdefault("id", f"{label}_id")
    # Keep the id first, as the assembled row lists it.
    return {"id": out.pop("id"), **out}
