"""The nearest place to each point, by a search that widens until it is certain.

Positions on the globe are points in space, so neither the date line nor the
poles are special. Space is cut into cubes. A point looks for places in its own
cube and the 26 around it; every place farther away than a cube's side lies
outside these, so a place found within that distance is the nearest one. Points
without such a place search again in cubes eight times as wide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.geo import EARTH_RADIUS_M, haversine_m
from trafficlens.session import small_side, write_new_table

FIRST_SIDE_M = 1_000.0
WIDEN = 8
# Rows with the same point are dealt into this many groups, so that a common point is not one task's work.
SALTS = 32


def _cube_steps(lat: Column, lon: Column, side_m: float) -> list[Column]:
    """The cube of a position, as three whole numbers."""
    up, round_ = F.radians(lat), F.radians(lon)
    axes = [F.cos(up) * F.cos(round_), F.cos(up) * F.sin(round_), F.sin(up)]
    return [F.floor(axis * F.lit(EARTH_RADIUS_M / side_m)).cast("long") for axis in axes]


def nearest_place(points: DataFrame, places: DataFrame, key: str) -> DataFrame:
    """Add the nearest of ``places (place_id, lat, lon)`` to ``points (key, lat, lon)``.

    Returns ``key``, ``place_id`` and ``distance_m``, the great-circle distance;
    of equally near places the lowest id. Equal points are searched once. Without
    any place, both columns are null.
    """
    at = ["lat", "lon", "salt"]
    salted = points.withColumn("salt", F.pmod(F.xxhash64(key), F.lit(SALTS)))
    left, found, side = write_new_table(salted.select(*at).distinct(), "points"), [], FIRST_SIDE_M
    places = places.select("place_id", F.col("lat").alias("place_lat"), F.col("lon").alias("place_lon"))
    around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    while True:
        here = left.select(*at, *[c.alias(f"c{i}") for i, c in enumerate(_cube_steps(F.col("lat"), F.col("lon"), side))])
        there = places.select("*", *[c.alias(f"c{i}") for i, c in enumerate(_cube_steps(F.col("place_lat"), F.col("place_lon"), side))])
        for i in range(3):  # each place also stands in the cubes around its own
            there = there.withColumn("step", F.explode(around)).withColumn(f"c{i}", F.col(f"c{i}") + F.col("step")).drop("step")
        distance = haversine_m(F.col("lat"), F.col("lon"), F.col("place_lat"), F.col("place_lon"))
        near = here.join(small_side(there), ["c0", "c1", "c2"], "left").select(*at, distance.alias("distance_m"), "place_id")
        best = near.groupBy(*at).agg(F.min(F.when(F.col("place_id").isNotNull(), F.struct("distance_m", "place_id"))).alias("best"))
        best = write_new_table(best, "nearest")
        # Distances along the globe are longer than straight ones, so this side errs on the safe side of rounding.
        sure = F.coalesce(F.col("best.distance_m") < side * 0.999, F.lit(False)) | F.lit(side > 2 * EARTH_RADIUS_M)
        found.append(best.where(sure))
        left = best.where(~sure).select(*at)
        if side > 2 * EARTH_RADIUS_M or left.isEmpty():
            break
        side *= WIDEN
    nearest = found[0]
    for more in found[1:]:
        nearest = nearest.unionByName(more)
    return salted.join(nearest, at).select(key, "best.place_id", "best.distance_m")
