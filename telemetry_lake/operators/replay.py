"""Where vehicles are between their records: positions at whole minutes, and the vehicles
nearest to an incident when it was reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetry_lake.functions.geo import EARTH_RADIUS_KM, haversine_km
from telemetry_lake.functions.positions import with_position
from telemetry_lake.operators.incidents import active, real_incident
from telemetry_lake.operators.sequence import SEG, with_next, with_previous
from telemetry_lake.operators.tracks import TRIP_GAP_S

MINUTE = 60_000_000
#: Vehicles and incidents meet in time slots of this length (microseconds).
SLOT = 300_000_000
#: Distance within which an incident's vehicles are looked for first (kilometres).
REACH_KM = 50.0
#: Vehicles of a time slot are dealt out over so many tasks for incidents far from any.
PARTS = 16


def _located(vehicle: DataFrame) -> DataFrame:
    """Records with a device, a time and a valid position."""
    keyed = vehicle.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
    located = with_position(keyed.select("id", "deviceId", "timestamp", "location")).drop("location")
    return located.where(F.col("latitude").isNotNull())


def positions_by_minute(vehicle: DataFrame, max_gap_s: float = TRIP_GAP_S) -> DataFrame:
    """Every vehicle at each whole UTC minute on which it reported a position, or that lies
    between two of its records at most ``max_gap_s`` apart: deviceId, minute, latitude,
    longitude, reported.

    Between records the position is interpolated over time, to the microsecond. Of a
    device's records at one time the one with the greatest id counts. A record yields the
    minutes since the one before it, so minutes are made where the records are and the
    output is not shuffled again.
    """
    def one_a_time(rows: DataFrame) -> DataFrame:
        latest = F.max(F.struct("id", "latitude", "longitude")).alias("_l")
        return rows.groupBy("deviceId", SEG, "timestamp").agg(latest).select("deviceId", SEG, "timestamp", "_l.*")

    rows = with_previous(_located(vehicle), ["timestamp", "latitude", "longitude"], within=one_a_time)
    now, before = F.unix_micros("timestamp"), F.unix_micros("prev_timestamp")
    joined = (now - before) <= F.lit(int(max_gap_s * 1_000_000))
    last = F.floor(now / MINUTE)
    first = F.when(joined, F.floor(before / MINUTE) + 1).otherwise(F.ceil(now / MINUTE))
    minutes = rows.withColumns({"_first": first, "_last": last}).where("_first <= _last")
    minutes = minutes.withColumn("_minute", F.explode(F.sequence("_first", "_last"))).withColumn("_at", F.col("_minute") * MINUTE)
    reported = F.col("_at") == now
    share = (F.col("_at") - before) / (now - before)

    def between(c: str) -> Column:
        return F.when(reported, F.col(c)).otherwise(F.col(f"prev_{c}") + (F.col(c) - F.col(f"prev_{c}")) * share).alias(c)

    return minutes.select("deviceId", F.timestamp_micros("_at").alias("minute"), between("latitude"), between("longitude"),
                          reported.alias("reported"))


def _first_reports(emergency: DataFrame) -> DataFrame:
    """Per incident its earliest active report with a time and a valid position."""
    e = emergency.where(F.col("incidentId").isNotNull() & F.col("timestamp").isNotNull() & active() & real_incident())
    e = with_position(e.select("id", "deviceId", "incidentId", "timestamp", "location")).where(F.col("latitude").isNotNull())
    report = F.struct(F.unix_micros("timestamp").alias("at"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                      F.col("deviceId").alias("reporter"))
    return e.groupBy("incidentId").agg(F.min_by(report, F.struct("timestamp", "id")).alias("_r")).select("incidentId", "_r.*")


def _current_positions(vehicle: DataFrame, within_s: float) -> DataFrame:
    """Each position with the time span (microseconds, both ends included) in which it is the
    device's latest one and no older than ``within_s``, once for every time slot it reaches."""
    rows = with_next(_located(vehicle), ["timestamp"], dedupe_id="id")
    since = F.unix_micros("timestamp")
    until = F.least(since + int(within_s * 1_000_000), F.unix_micros("next_timestamp") - 1)
    spans = rows.select("deviceId", "latitude", "longitude", since.alias("since"), until.alias("until")).where("since <= until")
    return spans.withColumn("slot", F.explode(F.sequence(F.floor(F.col("since") / SLOT), F.floor(F.col("until") / SLOT))))


def _cell(lat: str, lon: str, size_km: float) -> list[Column]:
    """The cube of this size that holds a place on the globe. Cubes have no poles and no date
    line: places in cubes that don't touch are further apart than a cube is wide."""
    up, round_ = F.radians(lat), F.radians(lon)
    axes = (F.cos(up) * F.cos(round_), F.cos(up) * F.sin(round_), F.sin(up))
    return [F.floor(axis * EARTH_RADIUS_KM / size_km).cast("int") for axis in axes]


def _nearest(pairs: DataFrame, count: int) -> DataFrame:
    """The ``count`` nearest devices of each incident. Each task passes on no more than that
    many rows an incident."""
    pairs = pairs.where((F.col("since") <= F.col("at")) & (F.col("at") <= F.col("until")) & ~F.col("deviceId").eqNullSafe(F.col("reporter")))
    far = pairs.select("incidentId", "deviceId", F.timestamp_micros("since").alias("position_time"),
                       haversine_km(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude")).alias("distance_km"))
    order = Window.partitionBy("incidentId").orderBy("distance_km", "deviceId")
    return far.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def nearest_vehicles(emergency: DataFrame, vehicle: DataFrame, count: int = 3, within_s: float = TRIP_GAP_S,
                     reach_km: float = REACH_KM) -> DataFrame:
    """For each incident the ``count`` vehicles nearest to its first active report, however
    far: incidentId, reported_at, rank, deviceId, position_time, distance_km.

    A vehicle counts at its latest position within ``within_s`` before the report; the
    reporting one does not. Incidents without any have one row with NULLs.

    Vehicles and incidents meet by time slot and by cube of the globe, so an incident is held
    against the vehicles around it only. Where that finds too few within ``reach_km``, all
    vehicles of the time slot are searched, dealt out over several tasks.
    """
    incidents = _first_reports(emergency).withColumn("slot", F.floor(F.col("at") / SLOT)).checkpoint()
    spans = _current_positions(vehicle, within_s).checkpoint()
    cube = ["_x", "_y", "_z"]
    around = incidents.withColumns(dict(zip(cube, _cell("lat", "lon", reach_km))))
    for axis in cube:
        around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    placed = spans.withColumns(dict(zip(cube, _cell("latitude", "longitude", reach_km))))
    near = _nearest(placed.join(around, ["slot", *cube]), count).checkpoint()
    # Nothing outside the cubes searched is nearer than their width; leave room for rounding.
    settled = near.where((F.col("rank") == count) & (F.col("distance_km") <= 0.999 * reach_km)).select("incidentId")
    rest = incidents.join(settled, "incidentId", "left_anti").withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    dealt = spans.withColumn("_part", F.pmod(F.xxhash64("deviceId"), F.lit(PARTS)).cast("int"))
    found = near.join(settled, "incidentId", "left_semi").unionByName(_nearest(dealt.join(rest, ["slot", "_part"]), count))
    return (incidents.select("incidentId", F.timestamp_micros("at").alias("reported_at")).join(found, "incidentId", "left")
            .select("incidentId", "reported_at", F.col("rank").cast("int").alias("rank"), "deviceId", "position_time", "distance_km"))
