"""Intermediate tables whose size the planner should know."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from telemetry_lake import fs

#: Folders of the tables written in this process and not removed yet, oldest first.
_tables: list[str] = []


def written(rows: DataFrame) -> DataFrame:
    """Write rows as Parquet to a new folder under the session's checkpoint folder and read
    them back: joins then choose by the true size, and lost executors lose nothing."""
    spark = rows.sparkSession
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir")
    path = f"{folder.rstrip('/')}/table-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    _tables.append(path)
    return spark.read.schema(rows.schema).parquet(path)


def tables_so_far() -> int:
    """A mark for `remove_tables`."""
    return len(_tables)


def remove_tables(spark: SparkSession, since: int, keep: int = 0) -> None:
    """Remove the tables written after the mark, but for the last `keep`. What was computed from
    them must be written or checkpointed by then."""
    for path in _tables[since:len(_tables) - keep]:
        fs.remove_own(spark, path)
    del _tables[since:len(_tables) - keep]
