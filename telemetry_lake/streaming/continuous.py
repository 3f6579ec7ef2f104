"""Continuous jobs over landed feeds read as streams.

Every input stream gets the 2-minute event-time watermark first. State stays
bounded: redeliveries are dropped with ``dropDuplicatesWithinWatermark``, joins
match on the event time itself (so join state is evicted by the watermark), and
day windows are emitted once, in append mode, when the watermark passes their end.

Heartbeats: an input may have a boolean column ``heartbeat``. Rows in which it is true
carry only an event time. They advance their stream's watermark and are dropped right
after, so a quiet feed (or the end of a backfill) can still close windows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemetry_lake.feeds import EVENT_TIME, WATERMARK_DELAY
from telemetry_lake.functions.geo import arrived, haversine_km
from telemetry_lake.functions.positions import with_position
from telemetry_lake.operators.dedupe import TICK_KEY
from telemetry_lake.operators.incidents import active_alerts
from telemetry_lake.operators.state import POSITIONS, DeviceStateTable, IncidentTable, latest_positions
from telemetry_lake.operators.ticks import FEED_ORDER
from telemetry_lake.operators.tracks import TRIP_GAP_S
from telemetry_lake.streaming.landing import check_checkpoint

DAY = "1 day"
HEARTBEAT = "heartbeat"


def watermarked(stream: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Set the event-time watermark, then drop heartbeat rows and their column.

    The optimizer moves a filter below the watermark unless it mentions the event
    time, and heartbeats must pass the watermark first; the predicate therefore names
    the event time.
    """
    timed = stream.withWatermark(EVENT_TIME, delay)
    if HEARTBEAT not in stream.columns:
        return timed
    return timed.where(~F.coalesce(HEARTBEAT, F.lit(False)) | F.col(EVENT_TIME).isNull()).drop(HEARTBEAT)


def dedupe_stream(stream: DataFrame) -> DataFrame:
    """First copy of each record; copies arriving within the watermark are dropped.
    Records without an id are told apart by their device and time."""
    return watermarked(stream).dropDuplicatesWithinWatermark(["id", *TICK_KEY])


# Columns each feed contributes to a streamed tick.
STREAM_TICK_COLUMNS = {
    "vehicle": {"id": "vehicle_id", "speed": "speed"},
    "gps": {"id": "gps_id"},
    "traffic": {"id": "traffic_id"},
    "weather": {"id": "weather_id", "weatherCondition": "weatherCondition"},
    "emergency": {"id": "emergency_id", "type": "type", "status": "status"},
}


def tick_assembly_stream(streams: Mapping[str, DataFrame],
                         columns: Mapping[str, Mapping[str, str]] = STREAM_TICK_COLUMNS) -> DataFrame:
    """Complete ticks from streams of the given feeds (by label), emitted once matched.

    Joins are inner stream-stream joins on (deviceId, timestamp). Because the event
    time is part of the join key, each side's state is dropped once the watermark
    passes it. Redelivered copies are equal in every column, so they can only repeat
    a joined row: one deduplication of the joined rows on their ids (within the
    watermark) replaces one per input and keeps the number of stateful operators low.
    """
    labels = [lbl for lbl in FEED_ORDER if lbl in streams]
    sides = []
    for lbl in labels:
        cols = columns[lbl]
        s = watermarked(streams[lbl]).where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
        sides.append(s.select(*TICK_KEY, *[F.col(src).alias(dst) for src, dst in cols.items()]))
    out = sides[0]
    for side in sides[1:]:
        out = out.join(side, list(TICK_KEY), "inner")
    ids = [dst for lbl in labels for dst in columns[lbl].values() if dst.endswith("_id")]
    rest = [dst for lbl in labels for dst in columns[lbl].values() if not dst.endswith("_id")]
    return out.dropDuplicatesWithinWatermark(ids).select(*TICK_KEY, *ids, *rest)


def traffic_summary_stream(traffic: DataFrame, vehicle: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day window and camera: exact sightings and mean speed, and a HyperLogLog
    estimate of distinct devices (exact distinct counts are not incremental).

    Each input is deduplicated before the join: with the deduplication between the
    join and the window aggregation, the last open window closes one micro-batch
    later than the watermark allows."""
    t = dedupe_stream(traffic).select(*TICK_KEY, "cameraId")
    v = dedupe_stream(vehicle).select(*TICK_KEY, "speed")
    joined = t.join(v, list(TICK_KEY), "inner").where(F.col("cameraId").isNotNull())
    return (joined.groupBy(F.window(EVENT_TIME, DAY), "cameraId")
                  .agg(F.count(F.lit(1)).alias("n_sightings"),
                       F.approx_count_distinct("deviceId", rsd).alias("n_devices_approx"),
                       F.avg("speed").alias("avg_speed"))
                  .select(F.col("window.start").alias("window_start"), "cameraId", "n_sightings",
                          "n_devices_approx", "avg_speed"))


def incident_counts_stream(emergency: DataFrame) -> DataFrame:
    """Per day window and type: reports, active, resolved and distinct incidents.

    Distinct incidents are counted exactly with two chained window aggregations:
    first per (day, type, incident), then per (day, type) over those rows.
    """
    e = dedupe_stream(emergency).where(F.col("type").isNotNull() & (F.col("type") != "None"))
    per_incident = (e.groupBy(F.window(EVENT_TIME, DAY), "type", "incidentId")
                     .agg(F.count(F.lit(1)).alias("n"),
                          F.count_if(F.col("status") == "Active").alias("a"),
                          F.count_if(F.col("status") == "Resolved").alias("r")))
    return (per_incident.groupBy(F.window(F.window_time("window"), DAY), "type")
                        .agg(F.sum("n").alias("n_reports"), F.sum("a").alias("n_active"),
                             F.sum("r").alias("n_resolved"), F.count("incidentId").alias("n_incidents"))
                        .select(F.col("window.start").alias("window_start"), "type", "n_reports", "n_active",
                                "n_resolved", "n_incidents"))


def alerts_stream(emergency: DataFrame, routes: DataFrame) -> DataFrame:
    """An alert per active real incident report (copies alert once), with position and
    the registered vehicle type from the static registry."""
    return active_alerts(dedupe_stream(emergency), routes)


def silence_alerts_stream(vehicle: DataFrame, routes: DataFrame, silent_s: int = int(TRIP_GAP_S)) -> DataFrame:
    """An alert for every trip of a registered vehicle that ends, by more than ``silent_s`` of
    silence, before the vehicle arrives: deviceId, last_seen, its last valid position with its
    time, and the distance left to the destination.

    A trip is a session window per device. Its state is one row (last time, last position,
    arrived or not), to which copies and late rows can be added in any order. Once the
    watermark shows that no record can continue the trip, the alert is appended and the state
    goes; the checkpoint keeps a restart from raising it again.
    """
    r = routes.select("deviceId", "origin_lat", "origin_lon", "dest_lat", "dest_lon")
    # The device depends on the event time here, or the join's filter on it would move below
    # the watermark and take the heartbeats away before they are seen.
    device = F.when(F.col("timestamp").isNotNull(), F.col("deviceId")).alias("deviceId")
    v = with_position(watermarked(vehicle).select("id", device, "timestamp", "location")).join(r, "deviceId")
    valid = F.col("latitude").isNotNull()
    there = arrived(*[F.col(c) for c in ("latitude", "longitude", "origin_lat", "origin_lon", "dest_lat", "dest_lon")])
    # A record that follows after exactly the gap still belongs to the session.
    trips = v.groupBy("deviceId", F.session_window("timestamp", f"{silent_s} seconds")).agg(
        F.max("timestamp").alias("last_seen"),
        F.max(F.when(valid, F.struct("timestamp", "id", "latitude", "longitude", "dest_lat", "dest_lon"))).alias("_p"),
        F.max(F.coalesce(there, F.lit(False))).alias("_arrived"))
    left = haversine_km(F.col("_p.latitude"), F.col("_p.longitude"), F.col("_p.dest_lat"), F.col("_p.dest_lon"))
    return trips.where(~F.col("_arrived")).select(
        "deviceId", "last_seen", F.col("_p.timestamp").alias("position_time"), "_p.latitude", "_p.longitude",
        left.alias("remaining_km"))


def latest_position_updates(vehicle: DataFrame) -> DataFrame:
    """Per device, the latest valid position seen so far; emitted as updates."""
    return latest_positions(watermarked(vehicle))


def append_to_table(df: DataFrame, output: str, checkpoint: str, name: str,
                    trigger: Mapping | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder with a checkpoint; a restart adds no rows. A new
    checkpoint over a folder that holds data is refused: its first batches would be lost."""
    check_checkpoint(df.sparkSession, output, checkpoint)
    writer = (df.writeStream.format("parquet").outputMode("append").queryName(name)
                .option("checkpointLocation", checkpoint).option("path", output))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def merge_rows(batch: DataFrame, merge: Callable[[DataFrame], object]) -> None:
    """Merge a micro-batch unless it is empty. It is computed once for both."""
    rows = batch.checkpoint()
    if not rows.isEmpty():
        merge(rows)


def update_device_positions(spark: SparkSession, vehicle: DataFrame, state_root: str, checkpoint: str,
                            name: str = "latest_positions", trigger: Mapping | None = None) -> StreamingQuery:
    """Keep the device-state table's positions current: each micro-batch's updated
    devices are merged into the table (an older row never replaces a newer one).
    The aggregation state lives in the checkpoint, so a restart keeps it."""
    table = DeviceStateTable(spark, state_root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_rows(batch, lambda rows: table.merge(positions=rows.select(*POSITIONS.fieldNames())))

    writer = (latest_position_updates(vehicle).writeStream.outputMode("update").queryName(name)
                .option("checkpointLocation", checkpoint).foreachBatch(merge))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def update_incident_table(spark: SparkSession, emergency: DataFrame, table_root: str, checkpoint: str,
                          name: str = "incident_table", trigger: Mapping | None = None) -> StreamingQuery:
    """Merge each micro-batch of emergency reports into the incident table. Merges are
    idempotent, so a micro-batch replayed after a failure changes nothing."""
    table = IncidentTable(spark, table_root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_rows(batch, table.merge)

    writer = (watermarked(emergency).writeStream.queryName(name).option("checkpointLocation", checkpoint)
                                    .foreachBatch(merge))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def update_device_state(spark: SparkSession, vehicle: DataFrame, weather: DataFrame, table_root: str,
                        checkpoint: str, name: str = "device_state", trigger: Mapping | None = None) -> StreamingQuery:
    """Merge vehicle and weather micro-batches into the device-state table. Both feeds
    travel in one query (a tagged union), so every batch is one merge and the table
    has a single writer."""
    table = DeviceStateTable(spark, table_root)
    v = watermarked(vehicle).select(F.lit("vehicle").alias("_feed"), "id", "deviceId", "timestamp", "location",
                                    "speed", F.lit(None).cast("string").alias("weatherCondition"),
                                    F.lit(None).cast("double").alias("temperature"))
    w = watermarked(weather).select(F.lit("weather").alias("_feed"), "id", "deviceId", "timestamp",
                                    F.lit(None).cast("string").alias("location"), F.lit(None).cast("double").alias("speed"),
                                    "weatherCondition", "temperature")

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_rows(batch, lambda rows: table.merge(vehicle=rows.where(F.col("_feed") == "vehicle"),
                                                   weather=rows.where(F.col("_feed") == "weather")))

    writer = (v.unionByName(w).writeStream.queryName(name).option("checkpointLocation", checkpoint)
                               .foreachBatch(merge))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
