"""Quality jobs: validation of inputs, checks and profiles of published tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import quality as Q
from tessera.operators import validation as V
from tessera.operators.spatial_join import DEFAULT_CELL, attach_index, boundary_hit, containing_zones, zone_index
from tessera.plans.catalogue import catalogue
from tessera.sources.layers import load_layer
from tessera.sources.tables import read_table
from tessera.session import work_dir

# Declared value sets of the catalogue's enumerated columns.
ALLOWED_VALUES = {
    "nation": ["England", "Northern Ireland", "Scotland", "Wales"],
    "region": [
        "East Midlands", "Eastern", "London", "North East", "North West", "Northern Ireland", "Scotland",
        "South East", "South West", "Wales", "West Midlands", "Yorkshire and the Humber",
    ],
    "con_type": ["borough", "county"],
}


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Identifier checks of the boundary layers and small areas."""
    b = Q.check_unique_columns(read_table(spark, root, "boundary_layers"), ["zone_code"], "boundary_layers")
    s = Q.check_unique_columns(read_table(spark, root, "small_areas"), ["area_code"], "small_areas")
    return b.unionByName(s)


def check_allowed(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue values outside the declared nation, region and type sets."""
    return Q.check_allowed(catalogue(spark, root), ALLOWED_VALUES)


def validate_boundary_layers(spark: SparkSession, root: str) -> DataFrame:
    """ID, CRS and ring faults of every boundary layer and the small areas."""
    bl = read_table(spark, root, "boundary_layers")
    layers = [row.layer for row in bl.select("layer").distinct().orderBy("layer").collect()]
    frames = [V.validate_layer(bl.filter(F.col("layer").eqNullSafe(F.lit(layer))), layer, "zone_code", "srid") for layer in layers]
    frames.append(V.validate_layer(read_table(spark, root, "small_areas"), "SA", "area_code", None))
    return reduce(DataFrame.unionByName, frames)


def clean_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Small areas with cleaned rings and a self-crossing flag."""
    sa = load_layer(spark, root, "SA").zones()
    return V.clean_boundaries(sa).select(F.col("id").alias("area_code"), "geometry", "self_crossing")


def validate_postcode_points(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Point rows with the first reason they fail; clean and quarantined rows are written apart."""
    checked = V.point_row_reasons(read_table(spark, root, "postcode_points"))
    base = output or work_dir(spark, "point-validation")
    checked.write.mode("overwrite").parquet(f"{base}/checked.parquet")
    back = spark.read.parquet(f"{base}/checked.parquet")
    back.filter(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{base}/clean.parquet")
    back.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{base}/quarantine.parquet")
    return back.select(*checked.columns)


def profile_published_table(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Profile of the boundary-layer table without geometry, written beside the table."""
    table = read_table(spark, root, "boundary_layers").drop("geometry")
    base = output or work_dir(spark, "profile")
    table.write.mode("overwrite").parquet(f"{base}/boundary_layers.parquet")
    prof = Q.profile_table(spark.read.parquet(f"{base}/boundary_layers.parquet"))
    prof.write.mode("overwrite").parquet(f"{base}/boundary_layers.profile.parquet")
    return spark.read.parquet(f"{base}/boundary_layers.profile.parquet")


def unassigned_points_report(spark: SparkSession, root: str, cell=DEFAULT_CELL) -> DataFrame:
    """Points in no zone per layer, by reason (no coordinates, no position, on a boundary, outside)."""
    pts = read_table(spark, root, "postcode_points")
    pts = pts.select(
        F.col("eastings").cast("double").alias("x"), F.col("northings").cast("double").alias("y"), "positional_quality_indicator"
    )
    frames = []
    for layer in ("SA", "PARL10", "LAD23"):
        j = attach_index(pts, zone_index(load_layer(spark, root, layer).zones(), cell), "x", "y")
        has_zone = F.when(F.col("zones").isNull(), F.lit(False)).otherwise(
            F.size(containing_zones(F.col("zones"), F.col("x"), F.col("y"))) > 0
        )
        on_edge = F.when(F.col("zones").isNull(), F.lit(False)).otherwise(boundary_hit(F.col("zones"), F.col("x"), F.col("y")))
        reason = (
            F.when(F.col("x").isNull() | F.col("y").isNull(), F.lit("no_coordinates"))
            .when(F.col("positional_quality_indicator") == 90, F.lit("no_position"))
            .when(on_edge, F.lit("on_boundary"))
            .otherwise(F.lit("outside"))
        )
        counted = j.filter(~has_zone).groupBy(reason.alias("reason")).agg(F.count("*").alias("points"))
        frames.append(counted.select(F.lit(layer).alias("layer"), "reason", "points"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Independent statement of the identifier checks in DuckDB SQL over the same tables.
CHECK_UNIQUE_SQL = """
SELECT 'boundary_layers' AS "table", 'zone_code' AS "column", count(*) AS rows, count(DISTINCT zone_code) AS distinct_non_null,
       count(*) = count(DISTINCT zone_code) AS passed
FROM boundary_layers
UNION ALL
SELECT 'small_areas', 'area_code', count(*), count(DISTINCT area_code), count(*) = count(DISTINCT area_code) FROM small_areas
"""
