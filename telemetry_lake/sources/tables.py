"""Landed tables in a folder.

A table folder holds one Parquet dataset per table, named ``<table>.parquet`` (a
file or a folder) or, as in a lake's ``data`` folder, just ``<table>``. ``TableFolder``
reads them as batch or streaming DataFrames with their declared schemas, so every job
names tables, never paths. A folder written by a streaming sink is read as a folder,
through the sink's commit log.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from telemetry_lake import fs
from telemetry_lake.feeds import FRAME_SCHEMA, ROUTES_SCHEMA, feed


@dataclass(frozen=True)
class TableFolder:
    spark: SparkSession
    root: str
    suffix: str = ".parquet"

    def path(self, name: str) -> str:
        root = self.root.rstrip("/")
        named = f"{root}/{name}{self.suffix}"
        if self.suffix and not fs.exists(self.spark, named) and fs.exists(self.spark, f"{root}/{name}"):
            return f"{root}/{name}"
        return named

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def glob(self, name: str) -> str:
        """The table as a one-name brace glob, which a file stream accepts for a
        single file as well as for a folder of part files."""
        root, _, leaf = self.path(name).rpartition("/")
        return f"{root}/{{{leaf}}}"

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """The table as a file stream with its declared schema."""
        schema = _schema_of(name)
        reader = self.spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(self.glob(name))

    # Named accessors for the tables jobs use.
    def vehicle(self) -> DataFrame:
        return self.read("vehicle_data")

    def gps(self) -> DataFrame:
        return self.read("gps_data")

    def traffic(self) -> DataFrame:
        return self.read("traffic_data")

    def weather(self) -> DataFrame:
        return self.read("weather_data")

    def emergency(self) -> DataFrame:
        return self.read("emergency_data")

    def routes(self) -> DataFrame:
        return self.read("device_routes")

    def messages(self) -> DataFrame:
        return self.read("feed_messages")


def _schema_of(name: str):
    if name == "feed_messages":
        return FRAME_SCHEMA
    if name == "device_routes":
        return ROUTES_SCHEMA
    return feed(name).landed_schema()
