"""Per-device sequences without one task per device.

Step, trip and gap operators compare each record with the device's previous record
in (timestamp, id) order. A plain ``Window.partitionBy('deviceId')`` sends a whole
device to one task, and one busy device may hold a third of all rows. Here every
device is cut into fixed time segments (UTC days), the window runs per (device,
segment), and each segment's first row takes its predecessor from a small table of
the last rows of segments.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Length of a segment: a UTC day.
SEGMENT_S = 86_400
SEG = "_seg"


def segment(df: DataFrame, ts: str = "timestamp", segment_s: int | None = None) -> DataFrame:
    """Add the segment number ``_seg``. Segments are contiguous time ranges, so segment
    order is time order and rows with equal timestamps share a segment."""
    if SEG in df.columns:
        return df
    return df.withColumn(SEG, F.floor(F.unix_seconds(ts) / (segment_s or SEGMENT_S)))


def _order_cols(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc() for c in order]


def with_previous(df: DataFrame, carry: Sequence[str], key: str = "deviceId",
                  order: Sequence[str] = ("timestamp", "id"), dedupe_id: str | None = None,
                  segment_s: int | None = None,
                  within: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Add ``prev_<c>`` for each carried column: its value on the key's previous row.

    Rows are ordered by ``order`` within ``key``; the key's first row gets NULLs.
    With ``dedupe_id`` the rows are also deduplicated on that id inside the same
    shuffle (copies are whole-row equal, so they share key, time and segment), which
    saves a shuffle. ``within`` may reduce rows there in another way; the last row of a
    segment in ``order`` must be one that it keeps.

    The hand-over between segments (each segment's last row) is an aggregate over the
    rows before the shuffle, pre-aggregated per task, so the full data is
    shuffled once. Copies do not disturb it: they are equal.
    """
    return _with_neighbour(df, carry, key, order, within or (DataFrame.distinct if dedupe_id else None), segment_s, ahead=False)


def with_next(df: DataFrame, carry: Sequence[str], key: str = "deviceId",
              order: Sequence[str] = ("timestamp", "id"), dedupe_id: str | None = None) -> DataFrame:
    """As ``with_previous``, with ``next_<c>`` from the key's following row."""
    return _with_neighbour(df, carry, key, order, DataFrame.distinct if dedupe_id else None, None, ahead=True)


def _with_neighbour(df: DataFrame, carry: Sequence[str], key: str, order: Sequence[str],
                    within: Callable[[DataFrame], DataFrame] | None, segment_s: int | None, ahead: bool) -> DataFrame:
    seg = segment(df, order[0], segment_s)
    rows = within(seg.repartition(key, SEG)) if within else seg
    name, nearest = ("next", F.min_by) if ahead else ("prev", F.max_by)
    # Looking ahead is looking back in reversed order.
    w = Window.partitionBy(key, SEG).orderBy(*[F.col(c).desc() if ahead else F.col(c).asc() for c in order])
    segments = Window.partitionBy(key).orderBy(F.col(SEG).desc() if ahead else F.col(SEG).asc())
    lagged = rows.select("*", F.row_number().over(w).alias("_rn"),
                         *[F.lag(c).over(w).alias(f"{name}_{c}") for c in carry])
    edge = seg.groupBy(key, SEG).agg(nearest(F.struct(*carry), F.struct(*order)).alias("_edge"))
    handover = edge.select(key, SEG, F.lag("_edge").over(segments).alias("_beyond"))
    out = lagged.join(handover, [key, SEG], "left")
    for c in carry:
        out = out.withColumn(f"{name}_{c}", F.when(F.col("_rn") == 1, F.col(f"_beyond.{c}")).otherwise(F.col(f"{name}_{c}")))
    return out.drop("_rn", "_beyond")


def with_running_count(df: DataFrame, flag: str, out_col: str, key: str = "deviceId",
                       order: Sequence[str] = ("timestamp", "id"),
                       segment_s: int | None = None) -> DataFrame:
    """Add ``out_col``: how many rows of the key up to and including this one have
    ``flag`` true, in ``order``. Earlier segments contribute their totals, taken from
    the same windowed rows (the flag may depend on window results). Adaptive
    execution does not reuse the rows' shuffle for these totals, so a busy input is
    shuffled twice here: use it on reduced tables (such as partial trips), not on
    raw records."""
    seg = segment(df, order[0], segment_s)
    ones = F.when(F.col(flag), F.lit(1)).otherwise(F.lit(0))
    w = Window.partitionBy(key, SEG).orderBy(*_order_cols(order))
    counted = seg.select("*", F.row_number().over(w).alias("_rn"),
                         F.sum(ones).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(out_col),
                         F.sum(ones).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
                          .alias("_in_seg"))
    heads = counted.where(F.col("_rn") == 1).select(key, SEG, "_in_seg")
    before = Window.partitionBy(key).orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    offsets = heads.select(key, SEG, F.sum("_in_seg").over(before).alias("_offset"))
    return (counted.join(offsets, [key, SEG], "left")
                   .withColumn(out_col, F.col(out_col) + F.coalesce(F.col("_offset"), F.lit(0)))
                   .drop("_offset", "_rn", "_in_seg"))


def drop_segments(df: DataFrame) -> DataFrame:
    return df.drop(SEG)
