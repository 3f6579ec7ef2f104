"""Movement operators over the vehicle feed: positions, steps, trips, arrival.

Per-device ordering is by (timestamp, id). Every operator that needs a device's
previous record goes through ``sequence.with_previous``, so a busy device is spread
over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetry_lake.functions.geo import arrived, bearing_deg, haversine_km, route_offset
from telemetry_lake.functions.positions import with_position
from telemetry_lake.functions.timeparts import elapsed_seconds, utc_date
from telemetry_lake.operators.dedupe import dedupe_by_id
from telemetry_lake.operators.registry import join_devices
from telemetry_lake.operators.sequence import SEG, drop_segments, with_previous, with_running_count

# A device silent for longer than this starts a new trip (seconds).
TRIP_GAP_S = 600.0
# The producer sends a tick at most this long after the previous one (seconds).
TICK_INTERVAL_S = 60.0


def _valid() -> Column:
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def _keyed() -> Column:
    return F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull()


def position_unpack(vehicle: DataFrame) -> DataFrame:
    """Every row with its position text as latitude and longitude (NULL if invalid)."""
    return with_position(vehicle.select("id", "deviceId", "timestamp", "location")).drop("location")


def latest_position(vehicle: DataFrame) -> DataFrame:
    """Per device, the valid-position row with the greatest (timestamp, id).

    ``max_by`` is a plain aggregate, so each task pre-aggregates its rows before the
    shuffle and a busy device costs one row per task.
    """
    v = with_position(vehicle.where(_keyed())).where(_valid())
    best = F.max_by(F.struct("id", "timestamp", "latitude", "longitude", "speed"), F.struct("timestamp", "id"))
    return v.groupBy("deviceId").agg(best.alias("r")).select("deviceId", "r.*")


def step_deltas(vehicle: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Each record against the device's previous one: elapsed seconds, displacement,
    haversine distance, implied speed and initial bearing.

    Position values are NULL unless both positions are valid; implied speed is NULL
    when no time elapsed and the bearing is NULL when the distance is 0. The first
    row of a device has all of them NULL.
    """
    v = with_position(vehicle.where(_keyed()).select("id", "deviceId", "timestamp", "location", *extra))
    v = with_previous(v, ["timestamp", "latitude", "longitude"], dedupe_id="id")
    both = (_valid() & F.col("prev_latitude").isNotNull() & F.col("prev_longitude").isNotNull())
    elapsed = elapsed_seconds(F.col("prev_timestamp"), F.col("timestamp"))
    dist = haversine_km(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude"))
    out = (v.withColumn("elapsed_s", elapsed)
            .withColumn("dlat", F.when(both, F.col("latitude") - F.col("prev_latitude")))
            .withColumn("dlon", F.when(both, F.col("longitude") - F.col("prev_longitude")))
            .withColumn("distance_km", F.when(both, dist))
            .withColumn("implied_kmh", F.when(F.col("elapsed_s") != 0,
                                              F.try_divide(F.col("distance_km"), F.col("elapsed_s") / 3600.0)))
            .withColumn("heading_deg", F.when(both & (F.col("distance_km") != 0),
                                              bearing_deg(F.col("prev_latitude"), F.col("prev_longitude"),
                                                          F.col("latitude"), F.col("longitude")))))
    return out.select("id", "deviceId", "timestamp", "elapsed_s", "dlat", "dlon", "distance_km",
                      "implied_kmh", "heading_deg", *extra)


def _valid_legs(vehicle: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split deduplicated keyed rows into valid-position rows, each with the distance
    from the device's previous valid-position row, and the other rows."""
    v = with_position(vehicle.where(_keyed()))
    legs = with_previous(v.where(_valid()), ["latitude", "longitude"], dedupe_id="id")
    legs = drop_segments(legs).withColumn(
        "leg_km", haversine_km(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude")))
    rest = dedupe_by_id(v.where(~_valid())).withColumn("leg_km", F.lit(None).cast("double"))
    cols = ["id", "deviceId", "timestamp", "speed", "leg_km"]
    return legs.select(*cols), rest.select(*cols)


def trip_summary(vehicle: DataFrame) -> DataFrame:
    """Per device: ticks, first and last time, distance over consecutive valid
    positions, mean and top reported speed."""
    legs, rest = _valid_legs(vehicle)
    return (legs.unionByName(rest).groupBy("deviceId").agg(
        F.count(F.lit(1)).alias("n_ticks"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.coalesce(F.sum("leg_km"), F.lit(0.0)).alias("distance_km"),
        F.avg("speed").alias("avg_speed"),
        F.max("speed").alias("max_speed")))


def device_daily_activity(vehicle: DataFrame) -> DataFrame:
    """Per device and UTC day: ticks, first and last time, and the distance of legs
    (between consecutive valid positions) that end on that day."""
    legs, rest = _valid_legs(vehicle)
    return (legs.unionByName(rest)
                .groupBy("deviceId", utc_date(F.col("timestamp")).alias("activity_date"))
                .agg(F.count(F.lit(1)).alias("n_ticks"),
                     F.min("timestamp").alias("first_ts"),
                     F.max("timestamp").alias("last_ts"),
                     F.coalesce(F.sum("leg_km"), F.lit(0.0)).alias("distance_km")))


def _with_gap(vehicle: DataFrame) -> DataFrame:
    v = vehicle.where(_keyed()).select("id", "deviceId", "timestamp")
    v = with_previous(v, ["timestamp"], dedupe_id="id")
    return v.withColumn("gap_s", elapsed_seconds(F.col("prev_timestamp"), F.col("timestamp")))


def _runs(v: DataFrame, starts: Column, carry: tuple[str, ...] = ()) -> DataFrame:
    """Group each device's rows (already windowed by ``with_previous``) into runs that
    begin where ``starts`` holds, and number the runs per device in time order.

    Rows stay on their (device, segment) partitioning: runs are first combined per
    segment (rows before a segment's first start continue the previous segment's last
    run), then the partial runs, one per run and segment, are checkpointed, numbered
    and merged. Returns deviceId, run_no, start_ts, end_ts, n and, for each carried
    column, its value on the run's first row.
    """
    w = (Window.partitionBy("deviceId", SEG).orderBy("timestamp", "id")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    v = v.withColumn("_local", F.sum(F.when(starts, 1).otherwise(0)).over(w))
    first = [F.min_by(F.struct(*carry), F.struct("timestamp", "id")).alias("_first")] if carry else []
    partials = (v.groupBy("deviceId", F.col(SEG).alias("_part"), "_local")
                 .agg(F.min("timestamp").alias("start_ts"), F.max("timestamp").alias("end_ts"),
                      F.count(F.lit(1)).alias("n"), *first)
                 .withColumn("_opens", F.col("_local") >= 1)
                 .checkpoint())
    # Partials of a device cover disjoint time ranges, so their start times order them.
    numbered = drop_segments(with_running_count(partials, "_opens", "run_no", order=("start_ts", "_part", "_local")))
    firsts = [F.min_by(F.col("_first"), F.col("start_ts")).alias("_first")] if carry else []
    runs = (numbered.groupBy("deviceId", F.col("run_no").cast("int").alias("run_no"))
                    .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
                         F.sum("n").alias("n"), *firsts))
    return runs.select("deviceId", "run_no", "start_ts", "end_ts", "n", *[F.col(f"_first.{c}").alias(c) for c in carry])


def trip_sessions(vehicle: DataFrame, gap_s: float = TRIP_GAP_S) -> DataFrame:
    """Cut each device's records into trips at silences longer than ``gap_s``.

    Rows are shuffled once, by (device, time segment); trips are runs that start at a
    device's first record and after every silence (see ``_runs``).
    """
    v = _with_gap(vehicle)
    trips = _runs(v, F.col("prev_timestamp").isNull() | (F.col("gap_s") > gap_s))
    return trips.select("deviceId", F.col("run_no").alias("trip_no"), "start_ts", "end_ts",
                        F.col("n").alias("n_ticks"),
                        elapsed_seconds(F.col("start_ts"), F.col("end_ts")).alias("duration_s"))


# A vehicle that moves less than this between records stands still (kilometres).
STILL_KM = 0.05
# A stop lasts longer than this (seconds).
STOP_S = 600.0


def stationary_periods(vehicle: DataFrame, still_km: float = STILL_KM, min_s: float = STOP_S) -> DataFrame:
    """Stops: stretches longer than ``min_s`` in which consecutive valid positions of a
    device stay within ``still_km`` of each other.

    Among a device's valid-position records, a new group starts at its first record
    and at every record that moved more than ``still_km``; each group is an arrival
    followed by records that stayed put, and groups lasting longer than ``min_s`` are
    the stops, with the position where the device arrived.
    """
    v = with_position(vehicle.where(_keyed())).where(_valid())
    v = with_previous(v.select("id", "deviceId", "timestamp", "latitude", "longitude"),
                      ["latitude", "longitude"], dedupe_id="id")
    moved = haversine_km(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude"))
    groups = _runs(v, F.col("prev_latitude").isNull() | (moved > still_km), carry=("latitude", "longitude"))
    duration = elapsed_seconds(F.col("start_ts"), F.col("end_ts"))
    return (groups.where(duration > min_s)
                  .select("deviceId", "start_ts", "end_ts", duration.alias("duration_s"),
                          F.col("n").alias("n_records"), "latitude", "longitude"))


def tick_gaps(vehicle: DataFrame, min_s: float = TICK_INTERVAL_S, max_s: float = TRIP_GAP_S) -> DataFrame:
    """Consecutive records of a device more than ``min_s`` and at most ``max_s`` apart."""
    v = _with_gap(vehicle)
    return (v.where((F.col("gap_s") > min_s) & (F.col("gap_s") <= max_s))
             .select("deviceId", F.col("prev_timestamp").alias("gap_start"),
                     F.col("timestamp").alias("gap_end"), "gap_s"))


def reported_vs_implied_speed(vehicle: DataFrame) -> DataFrame:
    """Per device, reported speed (taken as km/h) against the speed implied by steps."""
    steps = step_deltas(vehicle, extra=("speed",))
    s = steps.where(F.col("implied_kmh").isNotNull() & F.col("speed").isNotNull())
    diff = F.abs(F.col("speed") - F.col("implied_kmh"))
    return s.groupBy("deviceId").agg(
        F.count(F.lit(1)).alias("n_steps"),
        F.avg("implied_kmh").alias("mean_implied_kmh"),
        F.avg("speed").alias("mean_reported_kmh"),
        F.avg(diff).alias("mean_abs_diff"),
        F.max(diff).alias("max_abs_diff"))


def arrival_flags(vehicle: DataFrame, routes: DataFrame) -> DataFrame:
    """Valid-position rows of registered devices, flagged when they have reached or
    passed the device's destination on both axes (copies kept)."""
    v = with_position(vehicle.select("id", "deviceId", "timestamp", "location")).where(_valid())
    r = routes.select("deviceId", "origin_lat", "origin_lon", "dest_lat", "dest_lon")
    flag = arrived(F.col("latitude"), F.col("longitude"), F.col("origin_lat"), F.col("origin_lon"),
                   F.col("dest_lat"), F.col("dest_lon"))
    return join_devices(v, r).select("id", "deviceId", "timestamp", "latitude", "longitude", flag.alias("arrived"))


def _with_first_arrival(vehicle: DataFrame, routes: DataFrame) -> DataFrame:
    """Deduplicated, timed rows of registered devices, each with ``_before``: true when
    it comes strictly before the device's first arriving row (or none arrives).

    The first arrival is a per-device minimum over the raw rows (copies cannot change
    a minimum): an aggregate combined per task, not a device-wide window, and it does
    not need the deduplicated rows, which are shuffled once.
    """
    r = routes.select("deviceId", "origin_lat", "origin_lon", "dest_lat", "dest_lon")

    def registered(df: DataFrame) -> DataFrame:
        return with_position(join_devices(df.where(F.col("timestamp").isNotNull()), r))

    hit = _valid() & arrived(F.col("latitude"), F.col("longitude"), F.col("origin_lat"), F.col("origin_lon"),
                             F.col("dest_lat"), F.col("dest_lon"))
    first = (registered(vehicle.select("id", "deviceId", "timestamp", "location")).where(hit)
             .groupBy("deviceId").agg(F.min(F.struct("timestamp", "id")).alias("_first")))
    v = join_devices(registered(dedupe_by_id(vehicle)), first, "left")
    before = F.col("_first").isNull() | (F.struct("timestamp", "id") < F.col("_first"))
    return v.withColumn("_before", before)


def cut_at_arrival(vehicle: DataFrame, routes: DataFrame) -> DataFrame:
    """Each registered device's rows strictly before its first arrival; a device that
    never arrives keeps every row. Columns are the vehicle feed's, unchanged."""
    cols = vehicle.columns
    return _with_first_arrival(vehicle, routes).where("_before").select(*cols)


def journey_completion(vehicle: DataFrame, routes: DataFrame) -> DataFrame:
    """Per registered device with rows: start, whether and when it arrived, rows kept
    before arrival, and minutes from start to arrival."""
    v = _with_first_arrival(vehicle, routes)
    out = v.groupBy("deviceId").agg(
        F.min("timestamp").alias("first_ts"),
        F.first("_first", ignorenulls=True).alias("_first"),
        F.count_if(F.col("_before")).alias("ticks_before_arrival"))
    arrival = F.col("_first.timestamp")
    return out.select(
        "deviceId", "first_ts",
        F.col("_first").isNotNull().alias("arrived"),
        arrival.alias("arrival_ts"),
        "ticks_before_arrival",
        (elapsed_seconds(F.col("first_ts"), arrival) / 60.0).alias("minutes_to_arrival"))


# A position this far from the straight route counts as a detour (kilometres).
DETOUR_KM = 5.0


def route_deviation(vehicle: DataFrame, routes: DataFrame, detour_km: float = DETOUR_KM) -> DataFrame:
    """Per registered device: how far its valid positions stray from the straight
    route between registered origin and destination, and the furthest progress
    along it."""
    r = routes.select("deviceId", "origin_lat", "origin_lon", "dest_lat", "dest_lon")
    v = with_position(join_devices(dedupe_by_id(vehicle.where(F.col("timestamp").isNotNull())), r))
    v = v.where(_valid()).withColumn("_o", route_offset(F.col("latitude"), F.col("longitude"), F.col("origin_lat"),
                                                          F.col("origin_lon"), F.col("dest_lat"), F.col("dest_lon")))
    return v.groupBy("deviceId").agg(
        F.count(F.lit(1)).alias("n_positions"),
        F.avg("_o.off_route_km").alias("mean_off_route_km"),
        F.max("_o.off_route_km").alias("max_off_route_km"),
        F.count_if(F.col("_o.off_route_km") > detour_km).alias("n_detour"),
        F.max("_o.progress").alias("max_progress"))
