"""Changes between catalogue releases, successors, carried-over electorates and lookups without gaps."""

import os
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tessera.plans.converter import published_lookup
from tessera.plans.releases import catalogue_changes, publish_resource

from shapes import  zones


def test_every_kind_of_catalogue_change(spark):
    old = spark.createDataFrame(
        [("A", "Aber", None, 73000.0, "final"), ("B", "Brig", "", 10.0, "final"), ("C", "Coed", "x", 1.0, "final")],
        "short_code string, name string, name_cy string, electorate double, review_status string",
    )
    new = spark.createDataFrame(
        [("A", "aber", None, 73001.5, 1.0), ("B", "Brig", None, 10.0, 1.0), ("D", "Dun", None, 5.0, 1.0), ("D", "Dun Fach", None, 5.0, 1.0), (None, "Esk", None, 5.0, 1.0)],
        "short_code string, name string, name_cy string, electorate double, area double",
    )
    assert {tuple(row) for row in catalogue_changes(old, new).collect()} == {
        ("field_added", None, "area", None, None), ("field_removed", None, "review_status", None, None),
        ("zone_added", "D", None, None, None), ("zone_removed", "C", None, None, None),
        ("value_changed", "A", "name", "Aber", "aber"), ("value_changed", "A", "electorate", "73000", "73001.5"),
        ("value_changed", "B", "name_cy", "", None),
        ("zone_unmatched", "D", None, None, "Dun"), ("zone_unmatched", "D", None, None, "Dun Fach"), ("zone_unmatched", None, None, None, "Esk"),
    }


def test_stand_ins_are_not_published(spark, small, tmp_path):
    for table in os.listdir(small):
        if not table.startswith("postcode_points"):
            os.symlink(os.path.join(small, table), tmp_path / table)
    points = spark.read.parquet(os.path.join(small, "postcode_points.parquet"))
    zone = spark.read.parquet(os.path.join(small, "boundary_layers.parquet")).where("layer = 'LAD23'").first().zone_code
    area = spark.read.parquet(os.path.join(small, "small_areas.parquet")).first().area_code
    place = points.where("eastings > 0 AND eastings % 1000 <> 0").limit(1)
    extra = [place.withColumn("postcode", F.lit(name)) for name in (zone, area, "ZZ9 9ZZ")]
    reduce(DataFrame.unionByName, [place, *extra]).write.parquet(str(tmp_path / "postcode_points.parquet"))
    assert {row.postcode.replace(" ", "") for row in published_lookup(spark, str(tmp_path)).collect()} - {place.first().postcode.replace(" ", "")} == {"ZZ99ZZ"}


SHARES = "a string, b string, percentage_overlap_pop double, overlap_pop double"


def test_resource_fields_describe_what_was_written(spark, tmp_path):
    table = spark.createDataFrame([("a", 1.0, None), ("b", 1.0, "x")], "code string, area double, note string")
    fields, _ = publish_resource(table, "zones", str(tmp_path))
    assert [tuple(row) for row in fields.orderBy("position").collect()] == [
        ("zones", "code", 1, "string", 2, True), ("zones", "area", 2, "number", 2, False), ("zones", "note", 3, "string", 2, False)]
    assert spark.read.option("header", True).csv(str(tmp_path / "zones.csv")).count() == 2
