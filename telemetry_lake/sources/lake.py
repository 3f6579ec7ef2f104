"""The lake: landed feed folders under one root, their registration as tables, and
published result tables.

Layout, as the landing jobs write it::

    <root>/data/<topic>/          Parquet part files and the sink's _spark_metadata log
    <root>/checkpoints/<topic>/   the streaming query's offsets and commits

A landed folder is always read as a folder, never by glob, so Spark reads it through
the sink's commit log: part files of uncommitted batches and stray copies are not
counted.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_lake import fs
from telemetry_lake.session import new_work_dir
from telemetry_lake.sources.tables import TableFolder


@dataclass(frozen=True)
class LakeLayout:
    root: str

    def data(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/data/{table}"

    def checkpoint(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/checkpoints/{table}"

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(self.data(table))


def discover_tables(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """(table name, folder) for every data sub-folder of the lake, skipping hidden and
    log folders (names starting with ``_`` or ``.``)."""
    return [(name, path) for name, path in fs.list_dirs(spark, f"{root.rstrip('/')}/data")
            if not name.startswith(("_", "."))]


def register_lake(spark: SparkSession, root: str, as_tables: bool = False, database: str | None = None) -> DataFrame:
    """Register each data sub-folder under its name and report (table_name, n_rows,
    n_columns). By default the names are temporary views; with ``as_tables`` they are
    external catalog tables over the folders (``CREATE TABLE IF NOT EXISTS ... USING
    parquet LOCATION``), optionally in ``database``. Re-running registers nothing twice.
    Either way the folders are read through the sink's commit log."""
    parts = []
    for name, path in discover_tables(spark, root):
        if as_tables:
            qualified = f"`{database}`.`{name}`" if database else f"`{name}`"
            location = path.replace("'", "\\'")
            spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} USING parquet LOCATION '{location}'")
            spark.catalog.refreshTable(qualified)  # an earlier registration remembers its files
            df = spark.table(qualified)
        else:
            df = spark.read.parquet(path)
            df.createOrReplaceTempView(name)
        parts.append(df.agg(F.count(F.lit(1)).alias("n_rows"))
                       .select(F.lit(name).alias("table_name"), "n_rows",
                               F.lit(len(df.columns)).cast("int").alias("n_columns")))
    if not parts:
        return spark.createDataFrame([], "table_name string, n_rows bigint, n_columns int")
    return reduce(lambda a, b: a.unionByName(b), parts)


def register_tables(spark: SparkSession, tables: TableFolder, names: list[str]) -> None:
    """Register tables of a table folder as temporary views under their names."""
    for name in names:
        tables.read(name).createOrReplaceTempView(name)


def publish_table(spark: SparkSession, df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Write a result as a new Parquet table, register it as a view and return it as
    read back. Without ``root`` the table goes to a fresh folder under the work root;
    an existing table folder is never replaced."""
    path = f"{root.rstrip('/')}/{name}" if root else f"{new_work_dir(spark, 'published')}/{name}"
    df.write.mode("errorifexists").parquet(path)
    out = spark.read.parquet(path)
    out.createOrReplaceTempView(name)
    return out
