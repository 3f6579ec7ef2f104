"""Continuous jobs run over the landed tables read as streams. Each run uses a fresh
output and checkpoint folder under the work root, drains the available input
(``availableNow``) and returns what the sink holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetry_lake.feeds import FEEDS
from telemetry_lake.operators.state import DeviceStateTable
from telemetry_lake.session import new_work_dir
from telemetry_lake.sources.tables import TableFolder
from telemetry_lake.streaming import continuous as cont
from telemetry_lake.streaming.landing import ONE_SHOT


def run_to_table(spark: SparkSession, stream: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Append ``stream`` to ``<root>/data/<name>`` until the input is drained and
    return the table. Rerunning with the same root resumes from the checkpoint."""
    root = root or new_work_dir(spark, name)
    out, ckpt = f"{root}/data/{name}", f"{root}/checkpoints/{name}"
    cont.append_to_table(stream, out, ckpt, name, ONE_SHOT).awaitTermination()
    return spark.read.schema(stream.schema).parquet(out)


def streaming_tick_assembly(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    streams = {f.label: t.stream(f.topic) for f in FEEDS}
    return run_to_table(spark, cont.tick_assembly_stream(streams), "ticks")


def streaming_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return run_to_table(spark, cont.dedupe_stream(t.stream("vehicle_data")), "vehicle_once")


def active_incident_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return run_to_table(spark, cont.alerts_stream(t.stream("emergency_data"), t.routes()), "incident_alerts")


def streaming_latest_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the vehicle feed into the device-state table's positions and return them."""
    t = TableFolder(spark, tables_dir)
    root = new_work_dir(spark, "device_state")
    q = cont.update_device_positions(spark, t.stream("vehicle_data"), f"{root}/table", f"{root}/checkpoint",
                                     trigger=ONE_SHOT)
    q.awaitTermination()
    return DeviceStateTable(spark, f"{root}/table").positions().select(
        "deviceId", "id", "timestamp", "latitude", "longitude", "speed")
