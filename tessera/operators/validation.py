"""Row-level validation of boundary layers and raw point rows, and ring cleaning."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.postcodes import clean_postcode, is_valid_postcode
from tessera.model import GRID_SRID
from tessera.operators.crosswalk import self_crossing_rings
from tessera.operators.geometry import dedupe_ring, let, open_ring, ring_moments
from tessera.session import broadcast_if_small, cut_lineage

# Bytes per postcode in a broadcast table.
_POSTCODE_BYTES = 96

# Most copies of a row that are written out in one go.
PIECE = 4096


def _ring_flags(ring: Column) -> dict[str, Column]:
    n = F.size(ring)
    first, last = F.get(ring, 0), F.get(ring, n - 1)
    repeated = F.exists(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))), lambda i: (i < n) & (F.get(ring, i) == F.get(ring, i - 1)))
    a2 = let(open_ring(dedupe_ring(ring)), lambda o: ring_moments(o, F.get(o, 0)["x"], F.get(o, 0)["y"])["a2"])
    return {
        "unclosed_ring": (n > 0) & (first != last),
        "repeated_vertex": repeated,
        "empty_ring": F.size(F.array_distinct(ring)) < 3,
        "_a2": a2,
    }


def ring_problems(zones: DataFrame) -> DataFrame:
    """``id, problem`` for ring faults: unclosed, repeated vertex, clockwise shell, empty, self-crossing."""
    parts = zones.select("id", F.posexplode("geometry").alias("part", "poly"))
    rings = parts.select("id", "part", F.posexplode("poly").alias("ring", "r"))
    flags = _ring_flags(F.col("r"))
    rows = rings.select(
        "id",
        F.array_compact(
            F.array(
                F.when(flags["unclosed_ring"], F.lit("unclosed_ring")),
                F.when(flags["repeated_vertex"], F.lit("repeated_vertex")),
                F.when((F.col("ring") == 0) & (flags["_a2"] < 0), F.lit("clockwise_shell")),
                F.when(flags["empty_ring"], F.lit("empty_ring")),
            )
        ).alias("problems"),
    )
    faults = rows.select("id", F.explode("problems").alias("problem"))
    crossing = self_crossing_rings(zones).select("id", F.lit("self_crossing").alias("problem"))
    return faults.unionByName(crossing).distinct()


def id_problems(df: DataFrame, id_col: str, srid_col: str | None) -> DataFrame:
    """``id, problem`` for missing IDs, IDs on more than one row, and a CRS other than the grid."""
    # Row counts per ID come from a grouped count joined back, so a very frequent ID
    # is pre-aggregated map-side instead of gathered into one window partition.
    per_id = df.groupBy(F.col(id_col).alias("_id")).agg(F.count("*").alias("_n"))
    counted = df.join(per_id, df[id_col].eqNullSafe(per_id["_id"]), "left").drop("_id")
    probs = F.array_compact(
        F.array(
            F.when(F.col(id_col).isNull(), F.lit("null_id")),
            F.when(F.col(id_col).isNotNull() & (F.col("_n") > 1), F.lit("repeated_id")),
            F.when(F.coalesce(F.col(srid_col), F.lit(-1)) != GRID_SRID, F.lit("srid")) if srid_col else F.lit(None),
        )
    )
    return counted.select(F.col(id_col).alias("id"), F.explode(probs).alias("problem")).distinct()


def validate_layer(df: DataFrame, layer: str, id_col: str, srid_col: str | None) -> DataFrame:
    """``layer, zone_id, problem`` for one boundary layer."""
    ids = id_problems(df, id_col, srid_col)
    # Every row is checked under a number of its own, whether or not its ID is missing or repeated.
    rows = cut_lineage(df.select(F.monotonically_increasing_id().cast("string").alias("row"), F.col(id_col).alias("id"), "geometry"))
    found = ring_problems(rows.select(F.col("row").alias("id"), "geometry")).withColumnRenamed("id", "row")
    rings = found.join(rows.select("row", "id"), "row").select("id", "problem")
    return ids.unionByName(rings).distinct().select(F.lit(layer).alias("layer"), F.col("id").alias("zone_id"), "problem")


def clean_geometry(geometry: Column) -> Column:
    """Rings de-duplicated, closed, oriented (shells anticlockwise, holes clockwise), empty rings dropped.

    The first vertex of every ring is kept where it was.
    """

    def fix_open(opened, i):
        a2 = ring_moments(opened, F.get(opened, 0)["x"], F.get(opened, 0)["y"])["a2"]
        want_positive = i == 0
        flip = (want_positive & (a2 < 0)) | (~want_positive & (a2 > 0))
        n = F.size(opened)
        reversed_ring = F.concat(F.slice(opened, 1, 1), F.reverse(F.slice(opened, 2, F.greatest(n - 1, F.lit(0)))))
        closed = let(F.when(flip, reversed_ring).otherwise(opened), lambda o: F.concat(o, F.slice(o, 1, 1)))
        return F.struct(closed.alias("r"), (F.size(F.array_distinct(opened)) >= 3).alias("keep"))

    def fix_ring(r, i):
        return let(open_ring(dedupe_ring(r)), lambda o: fix_open(o, i))

    def fix_poly(poly):
        fixed = F.transform(poly, fix_ring)
        return F.transform(F.filter(fixed, lambda s: s["keep"]), lambda s: s["r"])

    return F.filter(F.transform(geometry, fix_poly), lambda p: F.size(p) > 0)


def clean_boundaries(zones: DataFrame) -> DataFrame:
    """``id, geometry, self_crossing``: cleaned geometry; self-crossing zones pass unchanged."""
    bad = self_crossing_rings(zones).select("id").distinct().withColumn("self_crossing", F.lit(True))
    j = zones.join(bad, "id", "left").withColumn("self_crossing", F.coalesce("self_crossing", F.lit(False)))
    geom = F.when(F.col("self_crossing"), F.col("geometry")).otherwise(clean_geometry(F.col("geometry")))
    return j.select("id", geom.alias("geometry"), "self_crossing")


def point_row_reasons(points: DataFrame) -> DataFrame:
    """Every point row with ``reason`` (first that applies) or NULL when clean.

    Most reasons show in the row itself.  Only postcodes that occur on several
    rows need more: their rows are counted by content, so that a very frequent
    row arrives as one, and all copies but one are marked.  All other rows stay
    where they are.
    """
    cols = points.columns
    place = ["eastings", "northings", "positional_quality_indicator"]
    clean = clean_postcode(F.col("postcode"))
    own = (
        F.when(~is_valid_postcode(clean), F.lit("malformed_postcode"))
        .when(F.col("eastings").isNull() | F.col("northings").isNull(), F.lit("missing_coordinates"))
        .when(F.col("positional_quality_indicator") == 90, F.lit("no_position"))
    )
    per_postcode = points.groupBy(clean.alias("_clean")).agg(
        F.count("*").alias("_rows"), *[f(c).alias(f"_{n}_{c}") for c in place for n, f in (("min", F.min), ("max", F.max), ("count", F.count))]
    )
    moved = reduce(lambda a, b: a | b, [
        F.coalesce(F.col(f"_min_{c}") < F.col(f"_max_{c}"), F.lit(False)) | ((F.col(f"_count_{c}") > 0) & (F.col(f"_count_{c}") < F.col("_rows"))) for c in place
    ])
    several = cut_lineage(per_postcode.where((F.col("_rows") > 1) & is_valid_postcode(F.col("_clean"))).select("_clean", moved.alias("_moved")))
    rows = points.select(*cols, own.alias("reason"), clean.alias("_clean")).join(broadcast_if_small(several, _POSTCODE_BYTES), "_clean", "left")
    compared = F.col("reason").isNull() & F.col("_moved").isNotNull()
    counted = rows.where(compared).groupBy(*cols, "_moved").agg(F.count("*").alias("_copies"))
    # Copies are written out in pieces, so that no array is as long as the number of copies.
    pieces = counted.withColumn("_start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1, F.lit(PIECE).cast("long"))))
    numbers = F.sequence(F.col("_start"), F.least(F.col("_start") + PIECE, F.col("_copies")) - 1)
    reason = F.when(F.col("_copy") > 0, F.lit("repeated_row")).when(F.col("_moved"), F.lit("conflicting_repeat"))
    copies = pieces.withColumn("_copy", F.explode(numbers)).select(*cols, reason.alias("reason"))
    return rows.where(~compared).select(*cols, "reason").unionByName(copies)
