"""Crosswalk reports on hand-worked shares, and derived tables shared between jobs."""

import pytest
from pyspark.sql import functions as F

from tessera.operators import analysis as A
from tessera.operators.crosswalk import area_overlap, combine_overlaps
from tessera.operators.geometry import edge_table
from tessera.session import content_key, stored_table
from tessera.sources.layers import read_boundaries

from shapes import SCHEMA, ring, zones

AREA = "a string, b string, overlap_area double, original_area double, percentage_overlap_area double"
POPULATION = "a string, b string, percentage_overlap_pop double, overlap_pop double, original_pop double"


def box(x0, y0, x1, y1):
    return [[ring((x0, y0), (x1, y0), (x1, y1), (x0, y1))]]


def test_combined_crosswalk_follows_the_area_rows(spark):
    area = spark.createDataFrame([("A", "x", 10.125, 20.0, 0.545), ("A", "y", 9.0, 20.0, 0.45), ("B", "x", 1.015, 4.0, 0.25)], AREA)
    population = spark.createDataFrame([("A", "x", 0.756, 75.6, 100.0), ("A", "z", 0.2, 20.0, 100.0), ("B", None, 1.0, 5.0, 5.0)], POPULATION)
    rows = {(row.a, row.b): tuple(row)[2:] for row in combine_overlaps(area, population).collect()}
    # A pair without a population row gets 0 everywhere; a population row without shared area is left out.
    assert rows == {
        ("A", "x"): (10.12, 20.0, 0.55, 0.76, 75.6, 100.0),
        ("A", "y"): (9.0, 20.0, 0.45, 0.0, 0.0, 0.0),
        ("B", "x"): (1.01, 4.0, 0.25, 0.0, 0.0, 0.0),
    }


def shares(spark):
    rows = [("A", "x", 0.95, 95.0), ("A", "y", 0.05, 5.0), ("B", "x", 0.5, 50.0), ("B", "y", 0.44, 44.0), ("B", "z", 0.06, 6.0), ("C", "z", None, None), ("D", "z", 1.0, 10.0)]
    return spark.createDataFrame(rows, "a string, b string, percentage_overlap_pop double, overlap_pop double")


def test_only_material_shares_count_as_splits(spark):
    kept = A.filter_overlaps(shares(spark))
    assert {(row.a, row.b) for row in kept.collect()} == {("A", "x"), ("B", "x"), ("B", "y"), ("B", "z"), ("D", "z")}
    assert A.filter_overlaps(shares(spark), threshold=0.05, strict=False).count() == 6
    splits = A.split_counts(shares(spark))
    assert {row.a: row.splits for row in splits.collect()} == {"A": 1, "B": 3, "D": 1}
    assert {row.splits: row.zones for row in A.split_distribution(splits).collect()} == {1: 2, 3: 1}


def test_split_distributions_side_by_side(spark):
    old = spark.createDataFrame([(1, 5), (2, 3)], "splits long, zones long")
    new = spark.createDataFrame([(1, 7), (3, 1)], "splits long, zones long")
    rows = sorted(map(tuple, A.compare_splits(old, new, 8).collect()))
    # 5 of 8 are 62.5 %, which rounds to the even 62.
    assert rows == [(1, 5, 7, "62%", "88%"), (2, 3, 0, "38%", "0%"), (3, 0, 1, "0%", "12%")]


def test_population_in_minority_pieces(spark):
    rows = A.minority_population(shares(spark).withColumn("crosswalk", F.lit("A_B")), [0.5, 0.06]).collect()
    found = {row.threshold: (row.minority_pop, row.majority_pop, row.total_pop, row.minority_share) for row in rows}
    # A share equal to the threshold is no minority.
    assert found[0.5] == (55.0, 155.0, 210.0, pytest.approx(55 / 210))
    assert found[0.06] == (5.0, 205.0, 210.0, pytest.approx(5 / 210))


def test_area_crosswalk_of_boxes(spark):
    left = read_boundaries(zones(spark, A=box(0, 0, 10, 10), B=box(10, 0, 20, 10)), "id")
    right = read_boundaries(zones(spark, X=box(0, 0, 10.05, 10), Y=box(10.05, 0, 15, 10)), "id")
    rows = {(row.a, row.b): (row.overlap_area, row.original_area, row.percentage_overlap_area) for row in area_overlap(left, right).collect()}
    # B is measured inside the right side only; its sliver of X, 1 % of that, stays.
    assert rows == {("A", "X"): pytest.approx((100, 100, 1)), ("B", "X"): pytest.approx((0.5, 50, 0.01)), ("B", "Y"): pytest.approx((49.5, 50, 0.99))}
    whole = {(row.a, row.b) for row in area_overlap(left, right, clip=False).collect()}
    assert whole == {("A", "X"), ("B", "Y")}


def test_derived_tables_are_shared_by_content(spark, tmp_path):
    path, built = str(tmp_path / "layer.parquet"), []

    def edges(**shapes):
        """A job of its own: the layer is written, read and its edges counted."""
        zones(spark, **shapes).write.mode("overwrite").parquet(path)
        layer = spark.read.schema(SCHEMA).parquet(path)
        table = stored_table(layer, "edges-of-test", lambda: built.append(1) or edge_table(layer))
        return table.count()

    # The name makes the content new to the shared folder.
    name = tmp_path.name + str(tmp_path.stat().st_mtime_ns)
    first = {name: box(0, 0, 1, 1), "B": box(1, 0, 2, 1)}
    assert edges(**first) == 8 and len(built) == 1
    assert edges(**dict(reversed(first.items()))) == 8 and len(built) == 1
    assert edges(**{name: box(0, 0, 1, 1)}) == 4 and len(built) == 2
    assert edges(**first, C=box(5, 5, 6, 6)) == 12 and len(built) == 3


def test_content_keys_tell_rows_and_columns_apart(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "x long, y string")
    assert content_key(rows) == content_key(rows.orderBy(F.desc("x")).repartition(3))
    others = [rows.distinct(), rows.fillna(""), rows.withColumnRenamed("y", "z"), rows.limit(0), rows.select("y", "x")]
    assert len({content_key(rows), *map(content_key, others)}) == 6
