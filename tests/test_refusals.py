"""Changed inputs, and layers that must not be overlaid."""

import pytest

from tessera.operators.components import connected_components
from tessera.operators.crosswalk import RefusedOverlay, area_overlap, check_overlay
from tessera.plans.quality import validate_boundary_layers
from tessera.session import remember
from tessera.sources.layers import read_boundaries
from tessera.sources.tables import read_table


def square(x):
    ring = [(x, 0.0), (x + 1.0, 0.0), (x + 1.0, 1.0), (x, 1.0), (x, 0.0)]
    return [[[{"x": a, "y": b} for a, b in ring]]]


def bow_tie(x):
    ring = [(x, 0.0), (x + 1.0, 1.0), (x + 1.0, 0.0), (x, 1.0), (x, 0.0)]
    return [[[{"x": a, "y": b} for a, b in ring]]]


SCHEMA = "zone_code string, layer string, srid int, geometry array<array<array<struct<x:double,y:double>>>>"


def layer(spark, rows):
    return read_boundaries(spark.createDataFrame(rows, SCHEMA), "zone_code")


def test_overlay_refuses_other_srids_repeats_and_every_crossing_zone(spark):
    good = layer(spark, [("a", "L", 27700, square(0.0))])
    check_overlay(good, good)
    with pytest.raises(RefusedOverlay, match="4326"):
        check_overlay(good, layer(spark, [("b", "L", 4326, square(0.0))]))
    with pytest.raises(RefusedOverlay, match="repeated"):
        check_overlay(good, layer(spark, [("b", "L", 27700, square(0.0)), ("b", "L", 27700, square(5.0))]))
    with pytest.raises(RefusedOverlay) as refused:
        check_overlay(good, layer(spark, [(f"z{k}", "L", 27700, bow_tie(3.0 * k)) for k in range(7)]))
    assert refused.value.zones == [f"z{k}" for k in range(7)]


def test_crossing_zones_take_part_with_their_even_odd_interior(spark):
    left = layer(spark, [("tie", "L", 27700, bow_tie(0.0)), ("box", "L", 27700, square(1.0))])
    right = layer(spark, [("all", "R", 27700, [[[{"x": x, "y": y} for x, y in ((-1.0, -1.0), (9.0, -1.0), (9.0, 9.0), (-1.0, 9.0))]]])])
    found = {row.a: row for row in area_overlap(left, right, allow_crossing=True).collect()}
    assert found["tie"].overlap_area == pytest.approx(0.5) and found["tie"].percentage_overlap_area == pytest.approx(1)
    assert found["box"].overlap_area == pytest.approx(1)


def test_every_layer_and_row_is_validated(spark, tmp_path):
    rows = [("a", "NEW", 27700, square(0.0)), (None, "NEW", 27700, bow_tie(4.0)), ("a", "NEW", 27700, bow_tie(8.0))]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "boundary_layers.parquet"))
    areas = spark.createDataFrame([("s", square(0.0))], "area_code string, geometry array<array<array<struct<x:double,y:double>>>>")
    areas.write.parquet(str(tmp_path / "small_areas.parquet"))
    found = {(row.layer, row.zone_id, row.problem) for row in validate_boundary_layers(spark, str(tmp_path)).collect()}
    assert {("NEW", None, "self_crossing"), ("NEW", "a", "self_crossing"), ("NEW", "a", "repeated_id")} <= found


def test_a_rewritten_table_is_read_anew(spark, tmp_path):
    def total():
        table = read_table(spark, str(tmp_path), "t")
        return remember(table, "count", table.count)

    for rows in (3, 7):
        spark.range(rows).write.mode("overwrite").parquet(str(tmp_path / "t.parquet"))
        assert total() == rows


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(200, 200)]
    found = {row.id: row.component for row in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 41), 1), **dict.fromkeys(range(100, 130), 100)}
