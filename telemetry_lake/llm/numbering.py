"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTS = 256


def number_in_group(rows: DataFrame, group: str, order: list[str], number: str, weight: str | None = None,
                    running: str | None = None) -> DataFrame:
    """Add `number`, counting the rows of each group from 0, and, with a `weight`, its sum
    over the earlier rows of the group as `running`.

    A group is dealt out over 256 parts by a hash of the `order` columns; parts are
    numbered on their own and start where the parts before them end, so no task holds a
    whole group. `rows` is read twice: pass a table or a checkpoint."""
    amount = F.col(weight) if weight else F.lit(0)
    parted = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(PARTS)).cast("int"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (parted.groupBy(group, "_part").agg(F.count("*").alias("_n"), F.sum(amount).alias("_sum"))
              .select(group, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rows_before"),
                      F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_sum_before")))
    within = Window.partitionBy(group, "_part").orderBy(*order)
    out = (parted.withColumn("_row", F.row_number().over(within) - 1)
           .withColumn("_run", F.sum(amount).over(within.rowsBetween(Window.unboundedPreceding, 0)) - amount)
           .join(starts, [group, "_part"])
           .withColumn(number, F.col("_rows_before") + F.col("_row")))
    if running:
        out = out.withColumn(running, F.col("_sum_before") + F.col("_run"))
    return out.drop("_part", "_row", "_run", "_rows_before", "_sum_before")
