"""Report export: results written where reporting tools can read them.

CSV reports are UTF-8 with a header line. A NULL is written as an empty unquoted
field and an empty text as ``""``, so the two stay apart; leading and trailing white
space is kept (Spark's CSV writer trims it unless told otherwise). Doubles are
written in their shortest exact form (at least 15 significant digits).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from telemetry_lake import fs

CSV_OPTIONS = {"header": "true", "encoding": "UTF-8", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}
# On reading, only an unquoted empty field is NULL; a quoted "" stays empty text.
_READ_NULL = "\u0000"


def export_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write ``df`` as one CSV report folder at ``path``, which must not exist yet.

    ``single_file`` writes one part file; use it for summaries, whose size is bounded
    by their grouping keys, not by the data.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def replace_report(df: DataFrame, path: str) -> None:
    """Write ``df`` as the one CSV report at ``path``. An earlier report there is set aside as
    ``<path>.until-<UTC time>``, not deleted, and stays in place until the new one is whole."""
    spark, path = df.sparkSession, path.rstrip("/")
    stamp = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    export_csv(df, f"{path}.new-{stamp}")
    if fs.exists(spark, path):
        fs.rename(spark, path, f"{path}.until-{stamp}")
    fs.rename(spark, f"{path}.new-{stamp}", path)


def read_csv_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    # Texts may hold line breaks.
    return spark.read.schema(schema).options(**CSV_OPTIONS, multiLine="true").option("nullValue", _READ_NULL).csv(path)
