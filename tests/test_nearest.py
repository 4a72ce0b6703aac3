"""Nearest zones against distances to every edge."""

import random
from math import hypot

import pytest

from tessera.operators.nearest import nearest_zones

from shapes import DONUT, ring, zones


def distance(x, y, shape):
    found = []
    for points in (points for polygon in shape for points in polygon):
        for a, b in zip(points, points[1:] + points[:1]):
            dx, dy = b["x"] - a["x"], b["y"] - a["y"]
            length = dx * dx + dy * dy
            t = min(1, max(0, ((x - a["x"]) * dx + (y - a["y"]) * dy) / length)) if length else 0
            found.append(hypot(x - a["x"] - t * dx, y - a["y"] - t * dy))
    return min(found)


def test_nearest_zone_like_brute_force(spark):
    chance = random.Random(7)
    shapes = {}
    for k in range(40):
        x, y, size = chance.uniform(0, 600_000), chance.uniform(0, 900_000), chance.choice([50, 3_000, 40_000])
        shapes[f"Z{k}"] = [[ring((x, y), (x + size, y), (x + size / 2, y + size))]]
    # Close to zones, between them, and far beyond all of them.
    points = [(f"p{k}", chance.uniform(-100_000, 700_000), chance.uniform(-100_000, 1_000_000)) for k in range(300)] + [("far", 9e6, -4e6)]
    found = nearest_zones(spark.createDataFrame(points, "postcode string, x double, y double"), zones(spark, **shapes), "postcode").collect()
    assert len(found) == len(points)
    rows = {row.postcode: row for row in found}
    for name, x, y in points:
        expected = min((distance(x, y, shape), zone) for zone, shape in shapes.items())
        assert (rows[name].distance, rows[name].id) == (pytest.approx(expected[0], abs=1e-6), expected[1])


def test_borders_holes_ties_and_repeats(spark):
    shapes = {"b": [[ring((20, 0), (30, 0), (30, 10), (20, 10))]], "a": DONUT}
    points = [("edge", 10.0, 5.0), ("hole", 5.0, 4.5), ("tie", 15.0, 5.0), ("two", 90.0, 5.0), ("two", 13.0, 5.0), ("two", 13.0, 5.0)]
    points = spark.createDataFrame(points, "postcode string, x double, y double")
    rows = {row.postcode: (row.id, row.distance) for row in nearest_zones(points, zones(spark, **shapes), "postcode").collect()}
    assert rows == {"edge": ("a", 0.0), "hole": ("a", 0.5), "tie": ("a", 5.0), "two": ("a", 3.0)}
    assert nearest_zones(points.limit(0), zones(spark, **shapes), "postcode").count() == 0
