import math

import pytest
from pyspark.sql import functions as F

from tessera.operators import overlay as O
from tessera.operators.crosswalk import self_crossing_rings
from tessera.operators.geometry import geometry_moments
from tessera.operators.spatial_join import assign_points, zone_index
from tessera.operators.validation import clean_boundaries

from shapes import BOWTIE, DONUT, ELL, SQ, TOUCH, TRI, TWO, ring, zones


def test_area_and_centroid(spark):
    df = zones(spark, TRI=TRI, ELL=ELL, DONUT=DONUT, TWO=TWO, TOUCH=TOUCH)
    got = {r.id: r for r in df.select("id", geometry_moments(F.col("geometry")).alias("m")).select("id", "m.*").collect()}
    assert got["TRI"].area == pytest.approx(150) and got["TRI"].cx == pytest.approx(20 / 3) and got["TRI"].cy == pytest.approx(5)
    assert got["ELL"].area == pytest.approx(64) and got["ELL"].cx == pytest.approx(3.875)
    assert got["DONUT"].area == pytest.approx(96) and got["DONUT"].cx == pytest.approx(5)
    assert got["TWO"].area == pytest.approx(20) and got["TWO"].cy == pytest.approx(8.2)


def test_area_ignores_orientation_repeats_and_closure(spark):
    # Clockwise, unclosed, with a doubled vertex: still the 10 x 10 square.
    messy = [[ring((0, 0), (0, 10), (0, 10), (10, 10), (10, 0))]]
    df = zones(spark, M=messy)
    assert df.select(geometry_moments(F.col("geometry"))["area"]).first()[0] == pytest.approx(100)


def test_intersection_area_hand_worked(spark):
    left = zones(spark, SQ=SQ)
    right = zones(spark, TRI=TRI, ELL=ELL, DONUT=DONUT, TWO=TWO, TOUCH=TOUCH)
    got = {r.b: r.overlap_area for r in O.intersection_area(left, right).collect()}
    assert got == pytest.approx({"TRI": 575 / 6, "ELL": 64, "DONUT": 96, "TWO": 8, "TOUCH": 0})
    back = {r.a: r.overlap_area for r in O.intersection_area(right, left).collect()}
    assert back == pytest.approx(got)


def test_intersecting_pairs_include_touching_and_containment(spark):
    left = zones(spark, SQ=SQ)
    inner = [[ring((1, 1), (2, 1), (2, 2), (1, 2))]]
    far = [[ring((30, 30), (31, 30), (31, 31))]]
    right = zones(spark, TOUCH=TOUCH, INNER=inner, FAR=far)
    pairs = {(r.a, r.b) for r in O.intersecting_pairs(left, right).collect()}
    assert pairs == {("SQ", "TOUCH"), ("SQ", "INNER")}


def test_clip_to_hull_mask(spark):
    left = zones(spark, SQ=SQ)
    mask = O.coverage_mask(O.convex_hulls(zones(spark, ELL=ELL)), tile=4.0, cell=3.0)
    assert O.clipped_area(left, mask, tile=4.0).first().clipped_area == pytest.approx(82)


def test_even_odd_interior_of_a_bow_tie(spark):
    found = O.even_odd_interiors(zones(spark, BOW=BOWTIE, DONUT=DONUT), strip=3.0, cell=4.0)
    moments = {r.id: r.m for r in found.select("id", geometry_moments(F.col("geometry")).alias("m")).collect()}
    assert moments["BOW"].area == pytest.approx(50) and moments["BOW"].cx == pytest.approx(5)
    assert moments["DONUT"].area == pytest.approx(96)
    shared = {r.b: r.overlap_area for r in O.intersection_area(zones(spark, LEFT=[[ring((0, 0), (5, 0), (5, 10), (0, 10))]]), found).collect()}
    assert shared == pytest.approx({"BOW": 25, "DONUT": 48})


def test_mask_of_overlapping_hulls_is_their_union(spark):
    a = [[ring((0, 0), (10, 0), (10, 10), (0, 10))]]
    b = [[ring((5, 5), (15, 5), (15, 15), (5, 15))]]
    mask = O.coverage_mask(O.convex_hulls(zones(spark, A=a, B=b)), tile=7.0, cell=4.0)
    pieces = O.mask_pieces(mask)
    assert pieces.agg(F.sum("area")).first()[0] == pytest.approx(175)


def test_convex_hull(spark):
    hulls = {r.id: r for r in O.convex_hulls(zones(spark, ELL=ELL, TWO=TWO)).collect()}
    ell = [(v.x, v.y) for v in hulls["ELL"].hull]
    assert ell == [(0, 0), (10, 0), (10, 4), (4, 10), (0, 10), (0, 0)]
    assert hulls["ELL"].hull_area == pytest.approx(82)
    assert hulls["TWO"].hull_area == pytest.approx(64)


def test_containment_in_donut(spark):
    pts = spark.createDataFrame(
        [(1, 1.0, 1.0), (2, 2.0, 4.0), (3, 5.0, 5.0), (4, 0.0, 5.0), (5, 4.0, 4.0), (6, 11.0, 5.0), (7, None, None)],
        "pid int, x double, y double",
    )
    got = {r.pid: r.zone for r in assign_points(pts, zones(spark, DONUT=DONUT), cell=3.0).collect()}
    assert got == {1: "DONUT", 2: "DONUT", 3: None, 4: None, 5: None, 6: None, 7: None}


def test_self_crossing_reported_and_left_unchanged(spark):
    df = zones(spark, BOW=BOWTIE, SQ=SQ)
    assert [r.id for r in self_crossing_rings(df).collect()] == ["BOW"]
    cleaned = {r.id: r for r in clean_boundaries(df).collect()}
    assert cleaned["BOW"].self_crossing and cleaned["BOW"].geometry == df.filter("id = 'BOW'").first().geometry
    sq = [(v.x, v.y) for v in cleaned["SQ"].geometry[0][0]]
    assert sq == [(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)]


def test_clean_orients_rings(spark):
    # Clockwise shell and anticlockwise hole, unclosed.
    cw = [[ring((0, 0), (0, 10), (10, 10), (10, 0)), ring((4, 4), (6, 4), (6, 6), (4, 6))]]
    g = clean_boundaries(zones(spark, C=cw)).first().geometry
    shell = [(v.x, v.y) for v in g[0][0]]
    hole = [(v.x, v.y) for v in g[0][1]]
    assert shell == [(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)]
    assert hole == [(4, 4), (4, 6), (6, 6), (6, 4), (4, 4)]


def test_crowded_cells_are_split_without_changing_containment(spark):
    turns = [2 * math.pi * k / 300 for k in range(300)]
    star = [(50 + (45 if k % 2 else 20) * math.cos(t), 50 + (45 if k % 2 else 20) * math.sin(t)) for k, t in enumerate(turns)]
    layer = zones(spark, STAR=[[ring(*star)]], DONUT=DONUT)
    assert len(zone_index(layer, 40.0).levels) > 1
    places = [(x * 1.7, y * 1.3) for x in range(60) for y in range(60)]

    def inside(x, y, corners):
        sides = zip(corners, corners[1:] + corners[:1])
        return sum((y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1) for (x1, y1), (x2, y2) in sides) % 2 == 1

    points = spark.createDataFrame([(k, *place) for k, place in enumerate(places)], "pid int, x double, y double")
    found = {r.pid for r in assign_points(points, layer, cell=40.0).collect() if r.zone == "STAR"}
    assert found == {k for k, (x, y) in enumerate(places) if inside(x, y, star)}
