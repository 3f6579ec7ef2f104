"""Geodesy on a sphere: great-circle distance, initial bearing, grid cells and the
arrival test. Inputs are degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for every distance, in kilometres.
EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance by the haversine formula; NULL if any input is NULL."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    # Rounding can push a a hair above 1 for antipodal points; asin gives NaN then.
    return 2 * EARTH_RADIUS_KM * F.nanvl(F.asin(F.sqrt(a)), F.lit(math.pi / 2))


def bearing_deg(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Initial great-circle bearing from point 1 to point 2, in [0, 360), 0 = north."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlmb = F.radians(lon2 - lon1)
    y = F.sin(dlmb) * F.cos(p2)
    x = F.cos(p1) * F.sin(p2) - F.sin(p1) * F.cos(p2) * F.cos(dlmb)
    return F.pmod(F.degrees(F.atan2(y, x)), F.lit(360.0))


def grid_cell(coord: Column, cells_per_degree: int = 1) -> Column:
    """Integer index of the map cell holding ``coord``: floor(coord * cells_per_degree)."""
    scaled = coord if cells_per_degree == 1 else coord * cells_per_degree
    return F.floor(scaled).cast("int")


def arrived(lat: Column, lon: Column, origin_lat: Column, origin_lon: Column,
            dest_lat: Column, dest_lon: Column) -> Column:
    """True when a position has reached or passed the destination on both axes.

    The direction of travel on each axis (sign of destination minus origin) decides
    which side of the destination counts as "passed", so the test works for routes
    in any of the four diagonal directions.
    """
    on_lat = (lat - dest_lat) * F.signum(dest_lat - origin_lat) >= 0
    on_lon = (lon - dest_lon) * F.signum(dest_lon - origin_lon) >= 0
    return on_lat & on_lon


# Kilometres per degree of latitude on the sphere used for distances.
KM_PER_DEGREE = EARTH_RADIUS_KM * 3.141592653589793 / 180.0


def route_offset(lat: Column, lon: Column, origin_lat: Column, origin_lon: Column,
                 dest_lat: Column, dest_lon: Column) -> Column:
    """Struct (off_route_km, progress) of a position against the straight route from
    origin to destination, in a local plane (equirectangular at the route's mean
    latitude): the distance to the nearest point of the route segment, and how far
    along the route that point lies (0 at the origin, 1 at the destination)."""
    scale = F.cos(F.radians((origin_lat + dest_lat) / 2)) * KM_PER_DEGREE
    px, py = (lon - origin_lon) * scale, (lat - origin_lat) * KM_PER_DEGREE
    dx, dy = (dest_lon - origin_lon) * scale, (dest_lat - origin_lat) * KM_PER_DEGREE
    length2 = dx * dx + dy * dy
    t = F.when(length2 > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), (px * dx + py * dy) / length2))) \
         .otherwise(F.lit(0.0))
    ex, ey = px - t * dx, py - t * dy
    return F.struct(F.sqrt(ex * ex + ey * ey).alias("off_route_km"), t.alias("progress"))
