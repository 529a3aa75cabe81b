"""The widening search for the nearest place against all distances."""

import math
import random

from trafficlens.functions.geo import EARTH_RADIUS_M
from trafficlens.operators.nearest import nearest_place


def distance(a, b):
    up, to = math.radians(a[0]), math.radians(b[0])
    h = math.sin((to - up) / 2) ** 2 + math.cos(up) * math.cos(to) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(h))


def test_equals_all_distances_everywhere_on_the_globe(spark):
    random.seed(3)
    places = [(i, 41 + random.random() / 5, -73 - random.random() / 5) for i in range(200)]
    places += [(300, 10.0, 179.99), (301, 89.9, 20.0), (302, 41.5, -73.5), (303, 41.5, -73.5)]
    points = [(41 + random.random() / 4, -73 - random.random() / 4) for _ in range(300)]
    points += [(0.0, 0.0)] * 50 + [(10.0, -179.99), (10.0, 180.0), (10.0, -180.0), (89.9, -160.0), (-90.0, 0.0), (41.5, -73.5), (-41.1, 107.0)]
    keyed = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "status_id long, lat double, lon double")
    got = nearest_place(keyed, spark.createDataFrame(places, "place_id long, lat double, lon double"), "status_id").collect()
    assert len(got) == len(points)
    for row in got:
        point = points[row["status_id"]]
        least = min(distance(point, p[1:]) for p in places)
        assert math.isclose(row["distance_m"], least, rel_tol=1e-9, abs_tol=1e-6)
        chosen = next(p for p in places if p[0] == row["place_id"])
        assert math.isclose(distance(point, chosen[1:]), least, rel_tol=1e-9, abs_tol=1e-6)
    assert next(r["place_id"] for r in got if points[r["status_id"]] == (41.5, -73.5)) == 302


def test_without_places_every_point_keeps_its_row(spark):
    points = spark.createDataFrame([(1, 0.0, 0.0)], "status_id long, lat double, lon double")
    none = spark.createDataFrame([], "place_id long, lat double, lon double")
    assert [tuple(r) for r in nearest_place(points, none, "status_id").collect()] == [(1, None, None)]
