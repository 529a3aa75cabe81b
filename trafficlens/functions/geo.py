"""Map-grid and distance expressions.

Cells are bins of 10,000 millionths of a degree (0.01 degree). Binning works
on integer microdegrees with ``floor`` so negative longitudes fall into the
lower cell, and two engines agree exactly at cell edges.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CELL_E6 = 10_000
EARTH_RADIUS_M = 6_371_008.8


def cell(e6: Column, cell_e6: int = CELL_E6) -> Column:
    """Grid index of a coordinate given in millionths of a degree."""
    return F.floor(e6 / F.lit(cell_e6)).cast("long")


def to_e6(degrees: Column) -> Column:
    return F.round(degrees * F.lit(1_000_000)).cast("long")


def own_point(geo: Column, coordinates: Column) -> Column:
    """The point a post carries, as struct<lat, lon>, or null.

    ``coordinates`` is [lon, lat] and wins when it has two numbers; else
    ``geo`` ([lat, lon]) when it has two. Points off the globe are dropped.
    """
    c = coordinates["coordinates"]
    g = geo["coordinates"]
    c_ok = F.coalesce(F.size(c) == 2, F.lit(False)) & F.get(c, 0).isNotNull() & F.get(c, 1).isNotNull()
    g_ok = F.coalesce(F.size(g) == 2, F.lit(False)) & F.get(g, 0).isNotNull() & F.get(g, 1).isNotNull()
    lat = F.when(c_ok, F.get(c, 1)).when(g_ok, F.get(g, 0))
    lon = F.when(c_ok, F.get(c, 0)).when(g_ok, F.get(g, 1))
    on_globe = (F.abs(lat) <= 90) & (F.abs(lon) <= 180)
    return F.when(lat.isNotNull() & lon.isNotNull() & on_globe, F.struct(lat.alias("lat"), lon.alias("lon")))


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres on a sphere of mean Earth radius."""
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dp = F.radians(lat2 - lat1)
    dl = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(a))
