"""UTC calendar parts of timestamps, independent of the session time zone.

Spark's ``to_date`` and ``hour`` follow the session zone. These helpers work on the
instant's microseconds since the epoch instead, so a job gives UTC days and hours
whatever zone the session is in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _floor_div(ts: Column, unit: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(unit))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(_floor_div(ts, MICROS_PER_DAY).cast("int"))


def utc_day_start(ts: Column) -> Column:
    """Midnight UTC that starts the timestamp's day."""
    return F.timestamp_micros(_floor_div(ts, MICROS_PER_DAY) * MICROS_PER_DAY)


def utc_hour_start(ts: Column) -> Column:
    """First instant of the timestamp's UTC hour."""
    return F.timestamp_micros(_floor_div(ts, MICROS_PER_HOUR) * MICROS_PER_HOUR)


def utc_hour_of_day(ts: Column) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.pmod(_floor_div(ts, MICROS_PER_HOUR), F.lit(24)).cast("int")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, with the microsecond fraction."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_SECOND))
