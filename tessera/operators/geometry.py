"""Geometry as column expressions and edge tables.

A geometry is ``array<array<array<struct<x,y>>>>``: polygons, rings, vertices.
Everything here is built from Spark's own array functions, so the work stays
in the JVM and one zone's geometry never leaves the row that holds it.

Rings are read leniently: consecutive repeated vertices are ignored and a ring
is closed implicitly.  An *open ring* below is the vertex list with repeats
removed and without the closing vertex, so edge ``i`` joins vertex ``i`` to
vertex ``(i + 1) % m``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import stored_table


def _get(arr: Column, i) -> Column:
    return F.get(arr, i)


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a lambda), even inside other lambdas.

    Expressions that use an array several times would otherwise repeat the
    whole computation of that array at each use.
    """
    return F.get(F.transform(F.array(value), body), 0)


def dedupe_ring(ring: Column) -> Column:
    """Ring with consecutive repeated vertices removed."""
    return F.filter(ring, lambda v, i: (i == 0) | (v != _get(ring, i - 1)))


def open_ring(deduped: Column) -> Column:
    """Drop the closing vertex of a de-duplicated ring when it repeats the first."""

    def body(d):
        n = F.size(d)
        return F.when((n > 1) & (_get(d, n - 1) == _get(d, 0)), F.slice(d, 1, n - 1)).otherwise(d)

    return let(deduped, body)


def next_vertices(ring: Column) -> Column:
    """The ring rotated by one vertex, so position ``i`` holds vertex ``i + 1``."""
    return F.concat(F.slice(ring, 2, F.greatest(F.size(ring) - 1, F.lit(0))), F.slice(ring, 1, 1))


def ring_edges(ring: Column) -> Column:
    """Edges ``struct(x1, y1, x2, y2)`` of an open ring, closing edge included."""

    def body(r):
        return F.zip_with(
            r,
            next_vertices(r),
            lambda a, b: F.struct(a["x"].alias("x1"), a["y"].alias("y1"), b["x"].alias("x2"), b["y"].alias("y2")),
        )

    return let(ring, body)


def ring_moments(ring: Column, ox: Column, oy: Column) -> Column:
    """``struct(a2, mx, my)`` of an open ring about origin ``(ox, oy)``.

    ``a2`` is twice the signed area (positive when anticlockwise); ``mx`` and
    ``my`` are the first moments times six, so the centroid is
    ``(ox + mx / (3 a2), oy + my / (3 a2))``.
    """
    zero = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))

    def step(acc, e):
        x1 = e["x1"] - ox
        y1 = e["y1"] - oy
        x2 = e["x2"] - ox
        y2 = e["y2"] - oy
        c = x1 * y2 - x2 * y1
        return F.struct(
            (acc["a2"] + c).alias("a2"),
            (acc["mx"] + (x1 + x2) * c).alias("mx"),
            (acc["my"] + (y1 + y2) * c).alias("my"),
        )

    return F.aggregate(ring_edges(ring), zero, step)


def clean_rings(geometry: Column) -> Column:
    """Every ring of a geometry as an open ring (repeats and closing vertex removed)."""
    return F.transform(geometry, lambda poly: F.transform(poly, lambda r: open_ring(dedupe_ring(r))))


def geometry_moments(geometry: Column) -> Column:
    """``struct(area, cx, cy)`` of the even-odd interior of a geometry.

    Shells count positive and holes negative whatever their stored
    orientation, so a clockwise shell or an anticlockwise hole is read as
    intended.  Moments are taken about the first vertex to limit cancellation.
    """
    rings = clean_rings(geometry)
    first = _get(_get(_get(geometry, 0), 0), 0)
    ox = F.coalesce(first["x"], F.lit(0.0))
    oy = F.coalesce(first["y"], F.lit(0.0))
    zero = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))

    def add_poly(acc, poly):
        def add_ring(acc2, r, i):
            m = ring_moments(r, ox, oy)
            sign = F.when(i == 0, F.lit(1.0)).otherwise(F.lit(-1.0)) * F.signum(m["a2"])
            return F.struct(
                (acc2["a2"] + sign * m["a2"]).alias("a2"),
                (acc2["mx"] + sign * m["mx"]).alias("mx"),
                (acc2["my"] + sign * m["my"]).alias("my"),
            )

        indexed = F.transform(poly, lambda r, i: F.struct(r.alias("r"), i.alias("i")))
        return F.aggregate(indexed, acc, lambda a, ri: add_ring(a, ri["r"], ri["i"]))

    total = F.aggregate(rings, zero, add_poly)
    a2 = total["a2"]
    return F.struct(
        (a2 / 2.0).alias("area"),
        F.when(a2 != 0, ox + total["mx"] / (3.0 * a2)).alias("cx"),
        F.when(a2 != 0, oy + total["my"] / (3.0 * a2)).alias("cy"),
    )


def geometry_area(geometry: Column) -> Column:
    """Planar area of the even-odd interior, holes subtracted, in squared units."""
    return geometry_moments(geometry)["area"]


def edge_table(zones: DataFrame, id_col: str = "id", oriented: bool = False) -> DataFrame:
    """One row per ring edge: ``id, part, ring, seq, nedges, x1, y1, x2, y2``.

    Zero-length edges never occur (repeats are removed first).  With
    ``oriented`` the edges of each shell run anticlockwise and those of each
    hole clockwise, which makes the winding number the even-odd indicator; the
    area and overlay integrals need that, containment tests do not.
    """
    return stored_table(zones, f"edges-{id_col}-{oriented}", lambda: build_edges(zones, id_col, oriented))


def build_edges(zones: DataFrame, id_col: str = "id", oriented: bool = False) -> DataFrame:
    parts = zones.select(F.col(id_col).alias("id"), F.posexplode("geometry").alias("part", "poly"))
    rings = parts.select("id", "part", F.posexplode("poly").alias("ring", "r"))
    rings = rings.select("id", "part", "ring", open_ring(dedupe_ring(F.col("r"))).alias("v"))
    if oriented:
        first = _get(F.col("v"), 0)
        a2 = ring_moments(F.col("v"), first["x"], first["y"])["a2"]
        flip = ((F.col("ring") == 0) & (a2 < 0)) | ((F.col("ring") > 0) & (a2 > 0))
        rings = rings.withColumn("flip", flip)
    else:
        rings = rings.withColumn("flip", F.lit(False))
    edges = rings.select(
        "id", "part", "ring", "flip", F.size("v").alias("nedges"), F.posexplode(ring_edges(F.col("v"))).alias("seq", "e")
    )
    e = F.col("e")
    out = edges.select(
        "id",
        "part",
        "ring",
        "seq",
        "nedges",
        F.when(F.col("flip"), e["x2"]).otherwise(e["x1"]).alias("x1"),
        F.when(F.col("flip"), e["y2"]).otherwise(e["y1"]).alias("y1"),
        F.when(F.col("flip"), e["x1"]).otherwise(e["x2"]).alias("x2"),
        F.when(F.col("flip"), e["y1"]).otherwise(e["y2"]).alias("y2"),
    ).filter((F.col("x1") != F.col("x2")) | (F.col("y1") != F.col("y2")))
    return out
