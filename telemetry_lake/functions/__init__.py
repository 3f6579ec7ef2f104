"""Column expressions shared by the operators. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from telemetry_lake.functions.geo import arrived, bearing_deg, grid_cell, haversine_km
from telemetry_lake.functions.keys import record_key, with_record_ids
from telemetry_lake.functions.positions import parse_position, with_position
from telemetry_lake.functions.timeparts import (
    elapsed_seconds,
    utc_date,
    utc_day_start,
    utc_hour_of_day,
    utc_hour_start,
)

__all__ = [
    "arrived", "bearing_deg", "grid_cell", "haversine_km", "record_key", "with_record_ids", "parse_position",
    "with_position", "elapsed_seconds", "utc_date", "utc_day_start", "utc_hour_of_day",
    "utc_hour_start",
]
