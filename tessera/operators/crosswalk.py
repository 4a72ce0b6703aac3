"""Area crosswalks and their combination with population crosswalks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.measures import round_measures
from tessera.model import Geography
from tessera.operators import overlay as O
from tessera.operators.geometry import edge_table, geometry_area
from tessera.session import content_key, cut_lineage, stored_table


class RefusedOverlay(ValueError):
    """The two layers cannot be overlaid; ``zones`` lists the IDs of all zones concerned."""

    def __init__(self, reason: str, zones: list[str] | None = None):
        super().__init__(reason)
        self.zones = zones or []


def self_crossing_rings(zones: DataFrame, cell: float = O.DEFAULT_CONTACT_CELL) -> DataFrame:
    """``id, part, ring`` of every ring with two non-adjacent edges that meet.

    Edges of one ring are paired by an equi-join on ``(zone, part, ring, cell)``
    and tested exactly; adjacent edges (consecutive, or last and first) are
    not compared since they share a vertex by construction.
    """
    e = edge_table(zones)
    keep = ["id", "part", "ring", "seq", "nedges"]
    l = O.celled_edges(e, cell, "l_", keep)
    r = O.celled_edges(e, cell, "r_", keep)
    on = (
        (l["l_id"] == r["r_id"]) & (l["l_part"] == r["r_part"]) & (l["l_ring"] == r["r_ring"])
        & (l["_cx"] == r["_cx"]) & (l["_cy"] == r["_cy"]) & (l["l_seq"] < r["r_seq"])
    )
    j = l.join(r, on).drop(r["_cx"]).drop(r["_cy"])
    adjacent = (F.col("r_seq") == F.col("l_seq") + 1) | ((F.col("l_seq") == 0) & (F.col("r_seq") == F.col("l_nedges") - 1))
    hit = j.filter(~adjacent & O.segments_meet("l_", "r_") & O._first_in_cell("l_", "r_", cell))
    return hit.select(F.col("l_id").alias("id"), F.col("l_part").alias("part"), F.col("l_ring").alias("ring")).distinct()


def crossing_zones(zones: DataFrame) -> DataFrame:
    """``id`` of every zone with a ring that crosses itself."""
    return stored_table(zones, "self-crossing", lambda: self_crossing_rings(zones).select("id").distinct())


def check_overlay(left: Geography, right: Geography, allow_crossing: bool = False) -> None:
    """Refuse different CRS, repeated zone IDs or (unless allowed) self-crossing rings; names every such zone."""
    srids = {g.srid for g in (left, right)}
    for g in (left, right):
        if "srid" in g.df.columns:
            srids |= {row.srid for row in g.df.select("srid").distinct().collect()}
    if len(srids) > 1:
        zones = [row.id for g in (left, right) for row in g.df.where(~F.col("srid").eqNullSafe(F.lit(left.srid))).select("id").collect()]
        raise RefusedOverlay(f"{left.alias} and {right.alias} mix the SRIDs {sorted(srids, key=str)}", zones)
    for g in (left, right):
        repeated = [row.id for row in g.zones().groupBy("id").count().where("count > 1").orderBy("id").collect()]
        if repeated:
            raise RefusedOverlay(f"{g.alias} has repeated zone IDs {repeated}", repeated)
        crossing = [] if allow_crossing else [row.id for row in crossing_zones(g.zones()).orderBy("id").collect()]
        if crossing:
            raise RefusedOverlay(f"{g.alias} has self-crossing rings in zones {crossing}", crossing)


def without_crossings(zones: DataFrame) -> DataFrame:
    """The zones, those with a self-crossing ring given by disjoint pieces of their even-odd interior."""
    crossing = crossing_zones(zones)
    if crossing.isEmpty():
        return zones
    return stored_table(zones, "even-odd", lambda: zones.join(crossing, "id", "left_anti").select("id", "geometry").unionByName(
        O.even_odd_interiors(zones.join(crossing, "id", "left_semi"))))


def pair_overlaps(left: DataFrame, right: DataFrame) -> DataFrame:
    """``a, b, overlap_area`` of every meeting pair.

    The intersection is symmetric, so both directions share one table.
    """
    if content_key(left) > content_key(right):
        return pair_overlaps(right, left).select(F.col("b").alias("a"), F.col("a").alias("b"), "overlap_area")
    return stored_table(left, "overlaps", lambda: O.intersection_area(left, right, cut_lineage(O.intersecting_pairs(left, right))), right)


def hull_mask(zones: DataFrame) -> DataFrame:
    """Coverage mask of a layer's convex hulls."""
    return stored_table(zones, "hull-mask", lambda: O.coverage_mask(O.convex_hulls(zones)))


def zone_areas(zones: DataFrame) -> DataFrame:
    return zones.select("id", geometry_area(F.col("geometry")).alias("area"))


def area_overlap(left: Geography, right: Geography, min_share: float = 0.01, clip: bool = True,
                 allow_crossing: bool = False) -> DataFrame:
    """``a, b, overlap_area, original_area, percentage_overlap_area``.

    One row per touching or overlapping pair whose share of the left zone is
    at least ``min_share``.  With ``clip`` the left zone's area is measured
    inside the union of the right layer's convex hulls.  Zones with a
    self-crossing ring are refused, or with ``allow_crossing`` measured by
    their even-odd interior.
    """
    check_overlay(left, right, allow_crossing)
    lz, rz = (without_crossings(g.zones()) if allow_crossing else g.zones() for g in (left, right))
    overlap = pair_overlaps(lz, rz)
    if clip:
        clipped = O.clipped_area(lz, hull_mask(rz))
        original = clipped.select(F.col("id").alias("a"), F.col("clipped_area").alias("original_area"))
    else:
        original = zone_areas(lz).select(F.col("id").alias("a"), F.col("area").alias("original_area"))
    j = overlap.join(original, "a", "left")
    share = F.try_divide(F.col("overlap_area"), F.when(F.col("original_area") != 0, F.col("original_area")))
    out = j.withColumn("percentage_overlap_area", share)
    out = out.filter(F.col("percentage_overlap_area") >= F.lit(min_share))
    return out.select("a", "b", "overlap_area", "original_area", "percentage_overlap_area")


POP_MEASURES = ["percentage_overlap_pop", "overlap_pop", "original_pop"]
MEASURES = ["overlap_area", "original_area", "percentage_overlap_area"] + POP_MEASURES


def combine_overlaps(area: DataFrame, population: DataFrame) -> DataFrame:
    """Area rows with population measures joined on ``(a, b)`` (0 when absent), rounded."""
    pop = population.select("a", "b", *POP_MEASURES)
    j = area.join(pop, (area["a"] == pop["a"]) & area["b"].eqNullSafe(pop["b"]), "left").select(
        area["a"], area["b"], *[area[c] for c in MEASURES[:3]], *[F.coalesce(pop[c], F.lit(0.0)).alias(c) for c in POP_MEASURES]
    )
    return round_measures(j, ["a", "b"])
