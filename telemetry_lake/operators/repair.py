"""Landed records that lack their device, time or position, completed from the other feeds.

The records of one tick share device, time and position. A record that lacks one of the three
takes it from the records of other feeds that equal it in the other two, if those agree.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_lake.functions.positions import with_position
from telemetry_lake.operators.dedupe import dedupe_by_id

#: What ticks share, and the columns that hold it.
SHARED = {"device": ["deviceId"], "time": ["timestamp"], "position": ["latitude", "longitude"]}
COLUMNS = [c for columns in SHARED.values() for c in columns]


def _lacks(part: str) -> Column:
    return F.col(SHARED[part][0]).isNull()


def _known_by(part: str) -> list[str]:
    """The columns that tell a record's tick when it lacks one part."""
    return [c for other, columns in SHARED.items() if other != part for c in columns]


def _with_missing(rows: DataFrame) -> DataFrame:
    """Add coordinates and the number of missing parts."""
    return with_position(rows).withColumn("n_missing", reduce(lambda a, b: a + b, [_lacks(p).cast("int") for p in SHARED]))


def _found(feeds: Mapping[str, DataFrame], part: str) -> DataFrame:
    """For each tick that a record lacking one part belongs to, the least and greatest value of
    that part in each feed. Values combine before they are shuffled, so a place where a vehicle
    stood all day is one row for each feed."""
    rows = reduce(DataFrame.unionByName, [
        _with_missing(rows.select("deviceId", "timestamp", "location")).select(F.lit(name).alias("feed"), *COLUMNS, "n_missing")
        for name, rows in feeds.items()])
    wanted = rows.where((F.col("n_missing") == 1) & _lacks(part)).select(*_known_by(part)).distinct()
    value = [F.when(F.col("feed") == name, F.struct(*SHARED[part])) for name in feeds]
    return (rows.where("n_missing = 0").join(wanted, _known_by(part), "left_semi").groupBy(*_known_by(part))
            .agg(*[f(v).alias(f"{end}_{name}") for name, v in zip(feeds, value) for f, end in ((F.min, "least"), (F.max, "greatest"))]))


def _completed(rows: DataFrame, part: str, found: DataFrame, others: list[str]) -> DataFrame:
    """Rows that lack one part with the value that the other feeds agree on."""
    least, greatest = F.least(*[f"least_{o}" for o in others]), F.greatest(*[f"greatest_{o}" for o in others])
    out = (rows.where((F.col("n_missing") == 1) & _lacks(part)).drop(*SHARED[part]).join(found, _known_by(part), "left")
           .withColumn("value", F.when(least == greatest, least)))
    out = out.withColumns({c: F.col(f"value.{c}") for c in SHARED[part]}).withColumn("repaired", F.col("value").isNotNull())
    if part == "position":
        out = out.withColumn("location", F.when(F.col("repaired"), F.to_json(F.array(*SHARED[part]))).otherwise(F.col("location")))
    return out


def repair_records(spark: SparkSession, feeds: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Write each table of ``feeds`` (by name; three or more, with id, deviceId, timestamp and
    location) to ``<root>/<name>``, copies dropped and missing parts filled in where they are
    known. Each row also tells ``n_missing`` (parts missing before) and whether it was
    ``repaired``; other values stay. Only values as landed count, never restored ones.

    Returns every record that lacked something: table_name, id, n_missing, repaired, and its
    device, time and coordinates as they are now."""
    found = {part: _found(feeds, part).checkpoint() for part in SHARED}
    report = []
    for name, landed in feeds.items():
        rows = _with_missing(dedupe_by_id(landed))
        others = [other for other in feeds if other != name]
        columns = [*landed.columns, "n_missing", "repaired"]
        # Complete rows pass through; only the others are joined.
        parts = [rows.where("n_missing <> 1").withColumn("repaired", F.lit(False)),
                 *[_completed(rows, part, found[part], others) for part in SHARED]]
        path = f"{root.rstrip('/')}/{name}"
        reduce(DataFrame.unionByName, [p.select(*columns) for p in parts]).write.parquet(path)
        report.append(with_position(spark.read.parquet(path).where("n_missing > 0"))
                      .select(F.lit(name).alias("table_name"), "id", "n_missing", "repaired", *COLUMNS))
    return reduce(DataFrame.unionByName, report)
