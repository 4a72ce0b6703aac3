"""The zone nearest to each point, by distance to its rings.

Points lie in square cells.  For a cell with centre c and half diagonal h, the
nearest edge of every point inside is at most 2h further from c than the edge
nearest to c.  Cells are refined from coarse to fine, and each keeps only the
edges of its parent that may still be nearest, so a point is compared with the
few edges left for its finest cell, however far away they are.  Only cells that
hold points are refined; their number follows the land and not the points.
"""

from __future__ import annotations

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage

# Cell widths in metres; each is a multiple of the next.
WIDTHS = (256_000, 32_000, 4_000)

# Distances in metres below which two zones are equally near.
TIE = 1e-6


def ring_edges(zones: DataFrame) -> DataFrame:
    """``id, ax, ay, bx, by``: every edge of every ring, the closing one included."""
    rings = zones.select("id", F.explode(F.flatten("geometry")).alias("ring")).where(F.size("ring") > 0)
    following = F.concat(F.slice("ring", 2, F.size("ring")), F.slice("ring", 1, 1))
    pairs = rings.select("id", F.explode(F.arrays_zip(F.col("ring").alias("a"), following.alias("b"))).alias("e"))
    return pairs.select("id", *[F.col(f"e.{end}.{axis}").alias(f"{end}{axis}") for end in "ab" for axis in "xy"]).distinct()


def edge_distance(x: Column, y: Column) -> Column:
    """Distance of a point from the edge in ``ax, ay, bx, by``."""
    dx, dy = F.col("bx") - F.col("ax"), F.col("by") - F.col("ay")
    length = dx * dx + dy * dy
    along = F.when(length > 0, ((x - F.col("ax")) * dx + (y - F.col("ay")) * dy) / length).otherwise(0.0)
    along = F.greatest(F.lit(0.0), F.least(F.lit(1.0), along))
    return F.hypot(x - F.col("ax") - along * dx, y - F.col("ay") - along * dy)


def cell(width: int) -> list[Column]:
    return [F.floor(F.col(axis) / width).alias(f"{axis}{width}") for axis in "xy"]


def edges_by_cell(points: DataFrame, edges: DataFrame) -> DataFrame:
    """The edges that may be nearest to a point of each finest cell holding points."""
    cells = cut_lineage(points.select(*[c for width in WIDTHS for c in cell(width)]).distinct())
    # The few coarsest cells begin with all edges.
    held, shared = edges.withColumn("_all", F.lit(0)), ["_all"]
    for width in WIDTHS:
        own = [f"x{width}", f"y{width}"]
        children = cells.withColumn("_all", F.lit(0)).select(*shared, *own).distinct()
        centre = [(F.col(c) + 0.5) * width for c in own]
        near = held.join(children, shared).withColumn("_d", edge_distance(*centre))
        closest = near.groupBy(*own).agg(F.min("_d").alias("_closest"))
        # One metre more than needed, against rounding.
        kept = near.join(closest, own).where(F.col("_d") <= F.col("_closest") + sqrt(2) * width + 1)
        held, shared = cut_lineage(kept.select(*edges.columns, *own)), own
    return held


def nearest_zones(points: DataFrame, zones: DataFrame, key: str) -> DataFrame:
    """``key, id, distance``: the zone nearest to any point of each key; of equally near ones the first by name.

    ``points`` holds ``key, x, y`` without NULLs, ``zones`` holds ``id, geometry``.
    """
    finest = WIDTHS[-1]
    located = points.select(key, "x", "y", *cell(finest))
    met = located.join(edges_by_cell(points, ring_edges(zones)), [f"x{finest}", f"y{finest}"])
    per_zone = met.groupBy(key, "id").agg(F.min(edge_distance(F.col("x"), F.col("y"))).alias("distance"))
    # Few zones are left for each key.
    found = per_zone.groupBy(key).agg(F.min("distance").alias("_closest"), F.collect_list(F.struct("id", "distance")).alias("_zones"))
    first = F.array_min(F.filter("_zones", lambda zone: zone["distance"] <= F.col("_closest") + TIE))
    distance = F.when(F.col("_z.distance") >= TIE, F.col("_z.distance")).otherwise(0.0)
    return found.withColumn("_z", first).select(key, "_z.id", distance.alias("distance"))
