"""Jobs that check the landed tables: freshness, orphans, registry disagreements,
incomplete ticks, device estimates, stable keys, redeliveries and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetry_lake.feeds import TOPICS
from telemetry_lake.operators import quality
from telemetry_lake.operators.records import dedupe_table, stable_record_ids as stable_ids, table_preview as preview
from telemetry_lake.session import new_work_dir
from telemetry_lake.sources.tables import TableFolder


def _landed(t: TableFolder) -> dict[str, DataFrame]:
    return {name: t.read(name) for name in TOPICS}


def lake_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.lake_freshness(_landed(TableFolder(spark, tables_dir)))


def orphan_device_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return quality.orphan_device_records(_landed(t), t.routes())


def registry_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return quality.registry_mismatch(t.vehicle(), t.routes())


def incomplete_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.incomplete_ticks(_landed(TableFolder(spark, tables_dir)))


def approx_device_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_device_counts(_landed(TableFolder(spark, tables_dir)))


def stable_record_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stable_ids(_landed(TableFolder(spark, tables_dir)))


def table_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return preview(TableFolder(spark, tables_dir).vehicle(), n)


def dedupe_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the vehicle table without redelivered copies and return what was written."""
    out = f"{new_work_dir(spark, 'deduplicated')}/vehicle_data"
    return dedupe_table(spark, TableFolder(spark, tables_dir).vehicle(), out)
