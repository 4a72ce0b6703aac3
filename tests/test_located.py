"""Postcodes located once, and rows of postcode points checked against each other."""

from collections import Counter

from pyspark.sql import functions as F

from shapes import ring, zones
from tessera.functions.postcodes import WHITESPACE, clean_postcode
from tessera.operators import validation as V
from tessera.operators.lookups import located_postcodes, with_layer_hits
from tessera.operators.spatial_join import layer_hits
from tessera.session import BROADCAST_LIMIT_KEY
from tessera.sources.layers import read_boundaries


def box(left, right):
    return [[ring((left, 0), (right, 0), (right, 10), (left, 10))]]


# Made-up points: one postcode moves, one repeats, one has no position at all.
POINTS = [("A1 1AA", 5, 5), ("a11aa", 5, 5), ("A1 1AB", 5, 5), ("A1 1AB", 15, 5), ("A1 1AB", None, 5), ("A1 1AC", None, None), ("A1 1AD", 50, 5), (None, 5, 5), (None, 15, 5)]


def test_every_postcode_is_located_in_one_row(spark):
    layer = read_boundaries(zones(spark, L=box(0, 10), R=box(10, 20)), "id", "side")
    rows = located_postcodes(spark.createDataFrame(POINTS, "postcode string, eastings long, northings long"), [layer]).collect()
    assert {r.postcode: sorted(r.side) for r in rows} == {"A1 1AA": ["L"], "A1 1AB": ["L", "R"], "A1 1AC": [], "A1 1AD": [], None: ["L", "R"]}
    assert len(rows) == 5


def test_points_are_located_in_all_layers_in_one_pass(spark):
    layers = [read_boundaries(zones(spark, L=box(0, 10)), "id", alias) for alias in ("one", "two", "three")]
    points = spark.range(20).selectExpr("id", "cast(id as double) AS x", "cast(5 as double) AS y")
    plan = with_layer_hits(points, layers)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "Join" not in plan


def test_large_and_small_indexes_find_the_same_zones(spark):
    star = [[ring((0, 0), (9000, 2000), (18000, 0), (15000, 9000), (18000, 18000), (9000, 15000), (0, 18000), (3000, 9000)), ring((8000, 8000), (10000, 8000), (9000, 10000))]]
    layer = zones(spark, star=star, box=[[ring((9000, 0), (40000, 0), (40000, 20000), (9000, 20000))]], tiny=[[ring((1, 1), (30, 1), (1, 30))]])
    points = spark.range(21 * 42).selectExpr("cast(id % 42 * 1000 - 1000 as double) AS x", "cast(id div 42 * 1000 as double) AS y")
    points = points.unionByName(spark.createDataFrame([(5.0, 5.0), (None, 5.0), (5.0, None), (float("nan"), 5.0)], "x double, y double"))

    def found():
        return Counter((str(r.x), str(r.y), tuple(sorted(r.hit))) for r in layer_hits(points, {"hit": layer}).collect())

    small = found()
    spark.conf.set(BROADCAST_LIMIT_KEY, "1")
    try:
        assert found() == small
    finally:
        spark.conf.unset(BROADCAST_LIMIT_KEY)
    # Inside two zones; in a hole and on an edge; without a position.
    assert {("5.0", "5.0", ("star", "tiny")), ("9000.0", "9000.0", ()), ("None", "5.0", ()), ("nan", "5.0", ())} <= set(small)
    assert {hit for *_, hit in small} == {(), ("star",), ("box",), ("box", "star"), ("star", "tiny")}


def test_postcodes_are_grouped_once(spark):
    rows = spark.createDataFrame(POINTS, "postcode string, eastings long, northings long")
    located = located_postcodes(rows, [read_boundaries(zones(spark, L=box(0, 10), R=box(10, 20)), "id", "side")])
    # Jobs that read the located postcodes several times do not locate them again.
    plan = located._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan and "MapInArrow" not in plan


def test_reasons_of_repeated_points(spark):
    many = V.PIECE + 5
    rows = [("A1 1AA", 10, 1, 1)] * many + [("A1 1AB", 10, 1, 1), ("A11AB", 10, 1, 1), ("A1 1AC", 10, 1, 1), ("A1 1AC", 20, 1, 1), ("A1 1AC", 20, 1, 1),
            ("A1 1AD", 10, 1, 1), ("A1 1AD", 10, None, 1), ("A1 1AE", 90, 0, 0), ("A1 1AE", 90, 0, 0), ("x", 10, 1, 1), ("x", 10, 1, 1), (None, 10, 1, 1)]
    points = spark.createDataFrame(rows, "postcode string, positional_quality_indicator int, eastings long, northings long")
    checked = V.point_row_reasons(points)
    assert Counter((r.postcode, r.reason) for r in checked.collect()) == {
        ("A1 1AA", None): 1, ("A1 1AA", "repeated_row"): many - 1, ("A1 1AB", None): 1, ("A11AB", None): 1,
        ("A1 1AC", "conflicting_repeat"): 2, ("A1 1AC", "repeated_row"): 1, ("A1 1AD", "conflicting_repeat"): 1, ("A1 1AD", "missing_coordinates"): 1,
        ("A1 1AE", "no_position"): 2, ("x", "malformed_postcode"): 2, (None, "malformed_postcode"): 1,
    }
    # Rows are not sorted or moved to be compared, except those of repeated postcodes.
    assert "SortMergeJoin" not in checked._jdf.queryExecution().executedPlan().toString()


def test_all_white_space_is_removed(spark):
    texts = spark.range(1, 0xD800).select(F.concat(F.lit("a"), F.decode(F.unhex(F.lpad(F.hex("id"), 4, "0")), "UTF-16BE")).alias("t"))
    assert texts.where(clean_postcode(F.col("t")) != F.upper(F.regexp_replace("t", WHITESPACE, ""))).count() == 0
