"""Polygon overlay as joins and aggregations over edge rows.

* **Intersecting pairs.** Two closed regions meet when an edge of one meets
  an edge of the other, or, failing any contact, when one contains a ring's
  first vertex of the other.  Edges are paired by a grid-cell equi-join on
  their bounding boxes, never by a nested loop.
* **Intersection area.** With both zones' edges oriented (shells
  anticlockwise, holes clockwise), the area of ``a ∩ b`` is the sum, over
  every pair of non-vertical edges ``e`` of ``a`` and ``f`` of ``b`` sharing an
  x range, of ``sign(dx_e) * sign(dx_f) * ∫ min(y_e(x), y_f(x)) dx`` over that
  range.  No output polygon is built; concave, holed and multipart zones need
  no special case.  Edge pairs are found by an equi-join on ``(zone, x bucket)``
  and each is counted only in the bucket where the shared range starts.
* **Coverage mask.** The union of the convex hulls of one layer, as oriented
  boundary pieces inside the vertical slabs of square tiles: hull edges are cut
  at every vertex and crossing of their tile, ordered by height within each
  slab, and a running winding sum keeps the pieces where coverage starts or stops.  The pieces are an
  edge set like any zone's, so clipping a zone to the mask is again the
  edge-pair integral.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.geometry import build_edges, edge_table, geometry_area
from tessera.operators.spatial_join import DEFAULT_CELL, attach_index, containing_zones, zone_index
from tessera.session import cut_lineage

# Width of the x buckets of the area integral and of the contact grid, in grid metres.
DEFAULT_BUCKET = 5000.0
DEFAULT_CONTACT_CELL = 5000.0
# Side of the square tiles in which the coverage mask is swept.
DEFAULT_TILE = 20000.0
# An area below this share of the terms it was summed from is rounding residue and reported as 0.
AREA_EPSILON = 1e-14


# ---------------------------------------------------------------- contact

def _orient(ax: Column, ay: Column, bx: Column, by: Column, cx: Column, cy: Column) -> Column:
    return F.signum((bx - ax) * (cy - ay) - (by - ay) * (cx - ax))


def segments_meet(p: str, q: str) -> Column:
    """Closed segments ``p`` and ``q`` (column prefixes) touch or cross; bounding boxes must overlap."""
    px1, py1, px2, py2 = (F.col(f"{p}{c}") for c in ("x1", "y1", "x2", "y2"))
    qx1, qy1, qx2, qy2 = (F.col(f"{q}{c}") for c in ("x1", "y1", "x2", "y2"))
    o1 = _orient(px1, py1, px2, py2, qx1, qy1)
    o2 = _orient(px1, py1, px2, py2, qx2, qy2)
    o3 = _orient(qx1, qy1, qx2, qy2, px1, py1)
    o4 = _orient(qx1, qy1, qx2, qy2, px2, py2)
    boxes = (
        (F.least(px1, px2) <= F.greatest(qx1, qx2))
        & (F.least(qx1, qx2) <= F.greatest(px1, px2))
        & (F.least(py1, py2) <= F.greatest(qy1, qy2))
        & (F.least(qy1, qy2) <= F.greatest(py1, py2))
    )
    return boxes & (o1 * o2 <= 0) & (o3 * o4 <= 0)


def celled_edges(edges: DataFrame, cell: float, prefix: str, keep: list[str]) -> DataFrame:
    """Edges with a ``cell`` key for every grid cell their bounding box meets."""
    x1, y1, x2, y2 = (F.col(c) for c in ("x1", "y1", "x2", "y2"))
    cx = F.sequence(F.floor(F.least(x1, x2) / cell), F.floor(F.greatest(x1, x2) / cell))
    cy = F.sequence(F.floor(F.least(y1, y2) / cell), F.floor(F.greatest(y1, y2) / cell))
    out = edges.select(
        *[F.col(k).alias(f"{prefix}{k}") for k in keep],
        *[F.col(c).alias(f"{prefix}{c}") for c in ("x1", "y1", "x2", "y2")],
        F.explode(cx).alias("_cx"),
        cy.alias("_cys"),
    )
    return out.select("*", F.explode("_cys").alias("_cy")).drop("_cys")


def _first_in_cell(p: str, q: str, cell: float) -> Column:
    """True in exactly one of the cells shared by two edges: the one holding the corner
    ``(max of the two x minima, max of the two y minima)``."""
    x = F.greatest(F.least(F.col(f"{p}x1"), F.col(f"{p}x2")), F.least(F.col(f"{q}x1"), F.col(f"{q}x2")))
    y = F.greatest(F.least(F.col(f"{p}y1"), F.col(f"{p}y2")), F.least(F.col(f"{q}y1"), F.col(f"{q}y2")))
    return (F.floor(x / cell) == F.col("_cx")) & (F.floor(y / cell) == F.col("_cy"))


def edge_contacts(left: DataFrame, right: DataFrame, cell: float = DEFAULT_CONTACT_CELL) -> DataFrame:
    """Distinct ``a, b`` where an edge of zone ``a`` meets an edge of zone ``b``."""
    l = celled_edges(left, cell, "l_", ["id"])
    r = celled_edges(right, cell, "r_", ["id"])
    j = l.join(r, ["_cx", "_cy"]).filter(segments_meet("l_", "r_") & _first_in_cell("l_", "r_", cell))
    return j.select(F.col("l_id").alias("a"), F.col("r_id").alias("b")).distinct()


def ring_first_vertices(zones: DataFrame) -> DataFrame:
    """``id, x, y``: the first vertex of every ring."""
    parts = zones.select("id", F.explode("geometry").alias("poly"))
    rings = parts.select("id", F.explode("poly").alias("r")).filter(F.size("r") > 0)
    return rings.select("id", F.get(F.col("r"), 0)["x"].alias("x"), F.get(F.col("r"), 0)["y"].alias("y"))


def vertex_containment(inner: DataFrame, outer: DataFrame, cell=DEFAULT_CELL) -> DataFrame:
    """``inner_id, outer_id`` where a ring's first vertex of ``inner`` lies inside ``outer``."""
    pts = ring_first_vertices(inner).withColumnRenamed("id", "inner_id")
    joined = attach_index(pts, zone_index(outer, cell), "x", "y")
    hits = F.when(F.col("zones").isNull(), F.array().cast("array<string>")).otherwise(
        containing_zones(F.col("zones"), F.col("x"), F.col("y"))
    )
    return joined.select("inner_id", F.explode(hits).alias("outer_id")).distinct()


def intersecting_pairs(left: DataFrame, right: DataFrame, cell: float = DEFAULT_CONTACT_CELL) -> DataFrame:
    """``a, b`` for every pair of zones whose closed regions intersect, touching included."""
    contact = edge_contacts(edge_table(left), edge_table(right), cell)
    a_in_b = vertex_containment(left, right).select(F.col("inner_id").alias("a"), F.col("outer_id").alias("b"))
    b_in_a = vertex_containment(right, left).select(F.col("outer_id").alias("a"), F.col("inner_id").alias("b"))
    return contact.unionByName(a_in_b).unionByName(b_in_a).distinct()


# ---------------------------------------------------------------- area integral

def sloped_edges(edges: DataFrame) -> DataFrame:
    """Oriented non-vertical edges as ``id, xl, yl, xr, yr, s`` (left to right, ``s`` = x direction)."""
    left_first = F.col("x1") < F.col("x2")
    return edges.filter(F.col("x1") != F.col("x2")).select(
        "id",
        F.when(left_first, F.col("x1")).otherwise(F.col("x2")).alias("xl"),
        F.when(left_first, F.col("y1")).otherwise(F.col("y2")).alias("yl"),
        F.when(left_first, F.col("x2")).otherwise(F.col("x1")).alias("xr"),
        F.when(left_first, F.col("y2")).otherwise(F.col("y1")).alias("yr"),
        F.when(left_first, F.lit(1.0)).otherwise(F.lit(-1.0)).alias("s"),
    )


def bucketed(edges: DataFrame, width: float, prefix: str) -> DataFrame:
    cols = [F.col(c).alias(f"{prefix}{c}") for c in edges.columns]
    return edges.select(*cols, F.explode(F.sequence(F.floor(F.col(f"xl") / width), F.floor(F.col("xr") / width))).alias("_bx"))


def _y_at(p: str, x: Column) -> Column:
    xl, yl, xr, yr = (F.col(f"{p}{c}") for c in ("xl", "yl", "xr", "yr"))
    return yl + F.try_divide((yr - yl) * (x - xl), xr - xl)


def pair_integral(p: str, q: str, width: float) -> tuple[Column, Column]:
    """(keep, value): whether this bucket counts the edge pair, and its signed integral."""
    x0 = F.greatest(F.col(f"{p}xl"), F.col(f"{q}xl"))
    x1 = F.least(F.col(f"{p}xr"), F.col(f"{q}xr"))
    keep = (x1 > x0) & (F.floor(x0 / width) == F.col("_bx"))
    ye0, ye1, yf0, yf1 = _y_at(p, x0), _y_at(p, x1), _y_at(q, x0), _y_at(q, x1)
    d0, d1 = ye0 - yf0, ye1 - yf1
    lo0, lo1 = F.least(ye0, yf0), F.least(ye1, yf1)
    straight = (x1 - x0) * (lo0 + lo1) / 2.0
    xc = x0 + F.try_divide((x1 - x0) * d0, d0 - d1)
    yc = ye0 + F.try_divide((ye1 - ye0) * (xc - x0), x1 - x0)
    crossed = (xc - x0) * (lo0 + yc) / 2.0 + (x1 - xc) * (yc + lo1) / 2.0
    integral = F.when(d0 * d1 < 0, crossed).otherwise(straight)
    return keep, F.col(f"{p}s") * F.col(f"{q}s") * integral


def edge_pair_area(left: DataFrame, right: DataFrame, pairs: DataFrame, width: float = DEFAULT_BUCKET) -> DataFrame:
    """``a, b, overlap_area`` for the given pairs, from oriented sloped edges of each side."""
    l = bucketed(left, width, "l_")
    r = bucketed(right, width, "r_")
    lp = l.join(pairs.select(F.col("a").alias("l_id"), F.col("b").alias("r_id")), "l_id")
    j = lp.join(r, ["r_id", "_bx"])
    keep, value = pair_integral("l_", "r_", width)
    sums = j.filter(keep).groupBy(F.col("l_id").alias("a"), F.col("r_id").alias("b")).agg(
        F.sum(value).alias("_area"), F.sum(F.abs(value)).alias("_terms")
    )
    out = pairs.join(sums, ["a", "b"], "left")
    area = F.coalesce(F.col("_area"), F.lit(0.0))
    return out.select("a", "b", F.when(F.abs(area) <= AREA_EPSILON * F.col("_terms"), F.lit(0.0)).otherwise(area).alias("overlap_area"))


def intersection_area(left: DataFrame, right: DataFrame, pairs: DataFrame | None = None, width: float = DEFAULT_BUCKET) -> DataFrame:
    """Shared area of every intersecting pair (0 for pairs that only touch)."""
    if pairs is None:
        pairs = intersecting_pairs(left, right)
    return edge_pair_area(
        sloped_edges(edge_table(left, oriented=True)), sloped_edges(edge_table(right, oriented=True)), pairs, width
    )


# ---------------------------------------------------------------- hulls and mask

def _hull_udf():
    # Defined in here so that Spark ships the code itself and executors need no copy of this package.
    def hull_xy(xs, ys):
        """Convex hull (anticlockwise, from the lowest-then-leftmost vertex, no collinear points, closed)."""
        pts = sorted(set(zip(xs.tolist(), ys.tolist())))
        if len(pts) < 3:
            ring = pts + pts[:1]
            return np.array([c for p in ring for c in p], dtype=float)

        def cross(o, a, b):
            return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])

        lower, upper = [], []
        for p in pts:
            while len(lower) >= 2 and cross(lower[-2], lower[-1], p) <= 0:
                lower.pop()
            lower.append(p)
        for p in reversed(pts):
            while len(upper) >= 2 and cross(upper[-2], upper[-1], p) <= 0:
                upper.pop()
            upper.append(p)
        hull = lower[:-1] + upper[:-1]
        start = min(range(len(hull)), key=lambda i: (hull[i][1], hull[i][0]))
        hull = hull[start:] + hull[:start]
        hull.append(hull[0])
        return np.array([c for p in hull for c in p], dtype=float)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def hull_coords(xs: pd.Series, ys: pd.Series) -> pd.Series:
        return pd.Series([hull_xy(x, y) for x, y in zip(xs, ys)])

    return hull_coords


def convex_hulls(zones: DataFrame) -> DataFrame:
    """``id, hull array<struct<x,y>>, hull_area``: one hull per zone row.

    Each zone's vertices already sit in one row, so the hull is computed per
    row (monotone chain on the row's coordinate arrays) with no regrouping.
    """
    vs = F.flatten(F.flatten(F.col("geometry")))
    xs = F.transform(vs, lambda v: v["x"])
    ys = F.transform(vs, lambda v: v["y"])
    flat = zones.select("id", _hull_udf()(xs, ys).alias("_h"))
    n = F.size("_h") / 2
    hull = F.transform(
        F.sequence(F.lit(0), (n - 1).cast("int")),
        lambda i: F.struct(F.get(F.col("_h"), i * 2).alias("x"), F.get(F.col("_h"), i * 2 + 1).alias("y")),
    )
    out = flat.select("id", F.when(F.size("_h") > 0, hull).otherwise(F.array()).alias("hull"))
    return out.withColumn("hull_area", geometry_area(F.array(F.array(F.col("hull")))))


def hull_edges(hulls: DataFrame) -> DataFrame:
    """Anticlockwise hull edges ``id, x1, y1, x2, y2``."""
    geo = hulls.select("id", F.array(F.array(F.col("hull"))).alias("geometry"))
    return cut_lineage(build_edges(geo, oriented=True).select("id", "x1", "y1", "x2", "y2"))


def coverage_mask(hulls: DataFrame, tile: float = DEFAULT_TILE, cell: float = DEFAULT_CONTACT_CELL) -> DataFrame:
    """Boundary pieces of the union of hulls per square tile: ``tx, ty, xl, yl, xr, yr, s``.

    A hull takes part in the tiles that its bounding box meets, with its height
    held to the tile's, so a vertex only cuts edges of its own surroundings.
    Within each slab (between consecutive event x positions of a tile) a piece
    with ``s = 1`` is where coverage begins going up, ``s = -1`` where it ends;
    consecutive pieces bound disjoint trapezoids of the union.
    """
    edges = hull_edges(hulls)
    sides = _sides_in_tiles(sloped_edges(edges), hulls, tile)
    keys = ["tx", "ty"]
    ends = sides.select(*keys, F.explode(F.array("xl", "xr")).alias("x"))
    bounds = sides.select(*keys).distinct().select(*keys, F.explode(F.array(F.col("tx") * tile, (F.col("tx") + 1) * tile)).alias("x"))
    crossings = crossing_points(edges, cell, F.col("l_id") < F.col("r_id"), ["id"]).select(
        F.floor(F.col("x") / tile).alias("tx"), F.floor(F.col("y") / tile).alias("ty"), "x"
    )
    pieces = slab_pieces(sides, ends.unionByName(bounds).unionByName(crossings), keys)
    # Boundaries at one height cancel or add up before the running sum.
    pieces = pieces.groupBy(*keys, "sx0", "sx1", "y0", "y1").agg(F.sum("s").alias("s")).filter(F.col("s") != 0)
    ws = Window.partitionBy(*keys, "sx0").orderBy((F.col("y0") + F.col("y1")).asc(), F.col("s").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    pieces = pieces.withColumn("after", F.sum("s").over(ws)).withColumn("before", F.col("after") - F.col("s"))
    starts = (F.col("before") <= 0) & (F.col("after") > 0)
    stops = (F.col("before") > 0) & (F.col("after") <= 0)
    return pieces.filter(starts | stops).select(
        *keys,
        F.col("sx0").alias("xl"),
        F.col("y0").alias("yl"),
        F.col("sx1").alias("xr"),
        F.col("y1").alias("yr"),
        F.when(starts, F.lit(1.0)).otherwise(F.lit(-1.0)).alias("s"),
    )


def _tiles(box: dict[str, Column], tile: float) -> tuple[Column, Column]:
    """Tile columns and rows that a bounding box meets."""
    return (
        F.sequence(F.floor(box["xmin"] / tile), F.floor(box["xmax"] / tile)),
        F.sequence(F.floor(box["ymin"] / tile), F.floor(box["ymax"] / tile)),
    )


def _in_tiles(df: DataFrame, vertices: Column, tile: float) -> DataFrame:
    """``id, tx, ty`` for every tile that the bounding box of a row's vertices meets."""
    xs, ys = F.transform(vertices, lambda v: v["x"]), F.transform(vertices, lambda v: v["y"])
    boxes = df.filter(F.size(vertices) > 0).select(
        "id", F.array_min(xs).alias("xmin"), F.array_max(xs).alias("xmax"), F.array_min(ys).alias("ymin"), F.array_max(ys).alias("ymax")
    )
    tx, ty = _tiles({c: F.col(c) for c in ("xmin", "xmax", "ymin", "ymax")}, tile)
    return boxes.select("id", F.explode(tx).alias("tx"), ty.alias("_ty")).select("id", "tx", F.explode("_ty").alias("ty"))


def _sides_in_tiles(sides: DataFrame, hulls: DataFrame, tile: float) -> DataFrame:
    """Hull sides cut to the width of each tile and held to its height: ``tx, ty, xl, yl, xr, yr, s``."""
    left, right = F.col("tx") * tile, (F.col("tx") + 1) * tile
    bottom, top = F.col("ty") * tile, (F.col("ty") + 1) * tile
    met = sides.join(_in_tiles(hulls, F.col("hull"), tile), "id").filter((F.col("xl") < right) & (F.col("xr") > left))
    x0, x1 = F.greatest(F.col("xl"), left), F.least(F.col("xr"), right)

    def reaches(height: Column) -> Column:
        x = F.col("xl") + F.try_divide((height - F.col("yl")) * (F.col("xr") - F.col("xl")), F.col("yr") - F.col("yl"))
        return F.when((x > x0) & (x < x1), x)

    cuts = met.withColumn("_x", F.array_sort(F.array_compact(F.array(x0, reaches(bottom), reaches(top), x1))))
    spans = F.zip_with(F.slice("_x", 1, F.size("_x") - 1), F.slice("_x", 2, F.size("_x") - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    parts = cuts.select("*", F.explode(spans).alias("_p")).filter(F.col("_p.a") < F.col("_p.b"))

    def held(x: Column) -> Column:
        return F.greatest(bottom, F.least(top, _y_at("", x)))

    return parts.select(
        "tx", "ty", F.col("_p.a").alias("xl"), held(F.col("_p.a")).alias("yl"), F.col("_p.b").alias("xr"), held(F.col("_p.b")).alias("yr"), "s"
    )


def slab_pieces(edges: DataFrame, events: DataFrame, keys: list[str]) -> DataFrame:
    """Sloped edges cut at the event x positions of their group: ``keys, sx0, sx1, y0, y1, s``."""
    after = F.lead("x").over(Window.partitionBy(*keys).orderBy("x"))
    slabs = events.distinct().select(*keys, F.col("x").alias("sx0"), after.alias("sx1")).filter(F.col("sx1").isNotNull())
    cut = edges.join(slabs, keys).filter((F.col("sx0") >= F.col("xl")) & (F.col("sx1") <= F.col("xr")))
    return cut.select(*keys, "sx0", "sx1", _y_at("", F.col("sx0")).alias("y0"), _y_at("", F.col("sx1")).alias("y1"), "s")


def crossing_points(edges: DataFrame, cell: float, pair: Column, keep: list[str]) -> DataFrame:
    """``id, x, y`` where two edges meet that satisfy ``pair`` (over columns ``l_*`` and ``r_*``)."""
    l = celled_edges(edges, cell, "l_", keep)
    r = celled_edges(edges, cell, "r_", keep)
    j = l.join(r, ["_cx", "_cy"]).filter(pair & segments_meet("l_", "r_") & _first_in_cell("l_", "r_", cell))
    px1, py1, px2, py2 = (F.col(f"l_{c}") for c in ("x1", "y1", "x2", "y2"))
    qx1, qy1, qx2, qy2 = (F.col(f"r_{c}") for c in ("x1", "y1", "x2", "y2"))
    den = (px2 - px1) * (qy2 - qy1) - (py2 - py1) * (qx2 - qx1)
    t = F.try_divide((qx1 - px1) * (qy2 - qy1) - (qy1 - py1) * (qx2 - qx1), den)
    return j.filter(den != 0).select(F.col("l_id").alias("id"), (px1 + t * (px2 - px1)).alias("x"), (py1 + t * (py2 - py1)).alias("y"))


def even_odd_interiors(zones: DataFrame, strip: float = DEFAULT_TILE, cell: float = DEFAULT_CONTACT_CELL) -> DataFrame:
    """``id, geometry``: the even-odd interior of each zone as disjoint trapezoids.

    For zones whose rings cross: in the result no ring does, so areas, centres
    and overlays hold without a special case.  Zones without interior drop out.
    """
    edges = edge_table(zones).withColumn("edge", F.struct("part", "ring", "seq"))
    sides = sloped_edges(edges)
    spans = F.explode(F.sequence(F.floor(F.col("xl") / strip), F.floor(F.col("xr") / strip)))
    sides = sides.select("*", spans.alias("strip"))
    keys = ["id", "strip"]
    crossings = crossing_points(edges, cell, (F.col("l_id") == F.col("r_id")) & (F.col("l_edge") < F.col("r_edge")), ["id", "edge"])
    ends = sides.select("id", F.explode(F.array("xl", "xr")).alias("x")).unionByName(crossings.select("id", "x"))
    events = ends.select("id", F.floor(F.col("x") / strip).alias("strip"), "x").unionByName(
        sides.select(*keys).distinct().select(*keys, F.explode(F.array(F.col("strip") * strip, (F.col("strip") + 1) * strip)).alias("x"))
    )
    up = Window.partitionBy(*keys, "sx0").orderBy((F.col("y0") + F.col("y1")).asc(), "y0")
    ranked = slab_pieces(sides, events, keys).select(
        "id", F.col("sx0").alias("xl"), F.col("sx1").alias("xr"), F.col("y0").alias("bl"), F.col("y1").alias("br"),
        F.lead("y0").over(up).alias("tl"), F.lead("y1").over(up).alias("tr"), F.row_number().over(up).alias("_n"),
    )
    inside = ranked.filter((F.col("_n") % 2 == 1) & ((F.col("tl") > F.col("bl")) | (F.col("tr") > F.col("br"))))
    return inside.groupBy("id").agg(F.collect_list(F.array(_trapezoid())).alias("geometry"))


def _vertex(x: str, y: str) -> Column:
    return F.struct(F.col(x).alias("x"), F.col(y).alias("y"))


def _trapezoid() -> Column:
    """Closed anticlockwise ring of the columns ``xl, xr`` and the heights ``bl, br`` below and ``tl, tr`` above."""
    return F.array(*[_vertex(x, y) for x, y in (("xl", "bl"), ("xr", "br"), ("xr", "tr"), ("xl", "tl"), ("xl", "bl"))])


def mask_pieces(mask: DataFrame) -> DataFrame:
    """Disjoint trapezoids of a coverage mask as polygons: ``tx, ty, xl, xr, geometry, area``."""
    w = Window.partitionBy("tx", "ty", "xl").orderBy((F.col("yl") + F.col("yr")).asc(), F.col("s").desc())
    t = mask.select(
        "tx", "ty", "xl", "xr", "s", F.col("yl").alias("bl"), F.col("yr").alias("br"),
        F.lead("yl").over(w).alias("tl"), F.lead("yr").over(w).alias("tr"),
    ).filter(F.col("s") > 0)
    area = (F.col("xr") - F.col("xl")) * ((F.col("tl") - F.col("bl")) + (F.col("tr") - F.col("br"))) / 2.0
    return t.select("tx", "ty", "xl", "xr", F.array(F.array(_trapezoid())).alias("geometry"), area.alias("area"))


def clipped_area(zones: DataFrame, mask: DataFrame, width: float = DEFAULT_BUCKET, tile: float = DEFAULT_TILE) -> DataFrame:
    """``id, clipped_area``: area of each zone inside the mask (zones outside get 0).

    ``tile`` is the tile size that the mask was built with.
    """
    name = F.concat_ws(":", "tx", "ty")
    zone_edges = sloped_edges(edge_table(zones, oriented=True))
    mask_edges = mask.select(name.alias("id"), "xl", "yl", "xr", "yr", "s")
    met = _in_tiles(zones, F.flatten(F.flatten("geometry")), tile).join(mask.select("tx", "ty").distinct(), ["tx", "ty"])
    parts = edge_pair_area(zone_edges, mask_edges, met.select(F.col("id").alias("a"), name.alias("b")), width)
    sums = parts.groupBy(F.col("a").alias("id")).agg(F.sum("overlap_area").alias("_inside"))
    return zones.select("id").join(sums, "id", "left").select("id", F.coalesce("_inside", F.lit(0.0)).alias("clipped_area"))
