"""Postcode lookups: points made from coordinates, assigned to every layer, merged.

The point table is the large input.  Each layer's zone index is broadcast
(zones are few compared with points), so a point is assigned to all layers in
one go where it is; the only shuffle is the one that groups rows by normalised
postcode.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.postcodes import normalise_postcode
from tessera.model import GRID_SRID, Geography
from tessera.operators.spatial_join import DEFAULT_CELL, layer_hits
from tessera.session import broadcast_if_small, cut_lineage, keep_table

# Most rows that one combination of a merged lookup writes in one go.
PIECE = 4096

# Bytes per postcode in a broadcast table.
_POSTCODE_BYTES = 96


def make_points(points: DataFrame, x_col: str = "eastings", y_col: str = "northings", srid: int = GRID_SRID) -> DataFrame:
    """``postcode, x, y, srid``: coordinates as doubles, NULL kept, one row per input row."""
    return points.select(
        "postcode",
        F.col(x_col).cast("double").alias("x"),
        F.col(y_col).cast("double").alias("y"),
        F.lit(srid).alias("srid"),
    )


def distinct_points(points: DataFrame) -> DataFrame:
    """Normalised postcode with coordinates; exactly repeated locations once."""
    return points.select(
        normalise_postcode(F.col("postcode")).alias("postcode"),
        F.col("eastings").cast("double").alias("x"),
        F.col("northings").cast("double").alias("y"),
    ).dropDuplicates()


def with_layer_hits(points: DataFrame, geographies: list[Geography], cell=DEFAULT_CELL) -> DataFrame:
    """Add one array column per geography (named by its alias) of containing zone IDs."""
    for g in geographies:
        if g.srid != GRID_SRID:
            raise ValueError(f"layer {g.alias} is in SRID {g.srid}; points are in {GRID_SRID}")
    return layer_hits(points, {g.alias: g.zones() for g in geographies}, "x", "y", cell)


def layer_lookup(hits: DataFrame, alias: str) -> DataFrame:
    """Per-layer lookup ``postcode, <alias>`` from a hits table: one row per point row and zone."""
    return hits.select("postcode", F.explode_outer(alias).alias(alias))


def wide_lookup(points: DataFrame, geographies: list[Geography], cell=DEFAULT_CELL) -> DataFrame:
    """One row per distinct normalised postcode and combination of its layer values.

    For each layer the postcode's values are the zones containing any of its
    points, or NULL when no point lies in a zone of that layer; the rows are
    every combination of those values.  Exactly repeated points count once.
    """
    return zone_combinations(located_postcodes(points, geographies, cell), [g.alias for g in geographies])


def located_postcodes(points: DataFrame, geographies: list[Geography], cell=DEFAULT_CELL) -> DataFrame:
    """One row per distinct normalised postcode, with an array of the zones of each layer that hold any of its points.

    The extent of a postcode's points tells whether they all lie in one place.
    Such a postcode is located once and is complete; only the zones of
    postcodes with several places are gathered from their points.  The rows are
    stored, so jobs may read them more than once.
    """
    aliases = [g.alias for g in geographies]
    x, y = F.col("eastings").cast("double"), F.col("northings").cast("double")
    placed = x.isNotNull() & y.isNotNull()  # other points lie in no zone
    spots = points.select(normalise_postcode(F.col("postcode")).alias("postcode"), F.when(placed, x).alias("x"), F.when(placed, y).alias("y"))
    extent = spots.groupBy("postcode").agg(F.min("x").alias("x"), F.max("x").alias("_right"), F.min("y").alias("y"), F.max("y").alias("_top"))
    spread = F.coalesce((F.col("x") < F.col("_right")) | (F.col("y") < F.col("_top")), F.lit(False))
    once = with_layer_hits(extent.select("postcode", "x", "y", spread.alias("_spread")), geographies, cell)
    once = keep_table(once.select("postcode", "_spread", *[F.when(F.size(a) > 1, F.array_distinct(a)).otherwise(F.col(a)).alias(a) for a in aliases]), "located-once")
    several = once.where("_spread").select(F.col("postcode").alias("_several"))
    again = spots.join(broadcast_if_small(several, _POSTCODE_BYTES), F.col("postcode").eqNullSafe(F.col("_several")), "left_semi").dropDuplicates()
    gathered = keep_table(merge_hits(with_layer_hits(again, geographies, cell), aliases), "located-again")
    return once.where("NOT _spread").drop("_spread").unionByName(gathered)


def layer_hits_table(points: DataFrame, geographies: list[Geography], cell=DEFAULT_CELL) -> DataFrame:
    """Distinct points with their zone arrays in every layer, materialised for jobs that read them more than once."""
    return cut_lineage(with_layer_hits(distinct_points(points), geographies, cell))


def merge_hits(hits: DataFrame, aliases: list[str]) -> DataFrame:
    """One row per postcode with the distinct zones of all its points, an array per layer."""
    # collect_set of per-point arrays keeps one copy of each distinct array, so a
    # postcode repeated many times holds at most one entry per distinct zone set.
    return hits.groupBy("postcode").agg(*[F.array_distinct(F.flatten(F.collect_set(a))).alias(a) for a in aliases])


def zone_combinations(located: DataFrame, aliases: list[str]) -> DataFrame:
    """Every combination of the zones in the arrays ``aliases``; NULL stands for an empty array."""
    for a in aliases:
        located = located.withColumn(a, F.explode_outer(a))
    return located


def combine_hits(hits: DataFrame, aliases: list[str]) -> DataFrame:
    """Group per-point hit arrays by postcode and expand every combination."""
    return zone_combinations(merge_hits(hits, aliases), aliases)


def merge_lookups(lookups: list[DataFrame], key: str = "postcode") -> DataFrame:
    """N-way full outer join on ``key``; repeated keys multiply, NULL keys never match.

    Equal rows of a lookup are counted before they move, so a key that holds a
    large part of all rows arrives as its few different rows.  All lookups then
    meet in one grouping.  Combinations that stand for many rows are cut into
    pieces, which are spread over all tasks before the rows are written out.
    """
    if not lookups:
        raise ValueError("merge_lookups needs at least one lookup")
    sides = range(len(lookups))
    others = [[c for c in lookup.columns if c != key] for lookup in lookups]

    def counted(k: int) -> DataFrame:
        names = [F.col(c).alias(f"_c{n}") for n, c in enumerate(others[k])]
        rows = lookups[k].groupBy(F.col(key).alias("_key"), *names).agg(F.count("*").alias("_copies"))
        row = F.struct(*[f"_c{n}" for n in range(len(names))], "_copies").alias(f"_{k}")
        # Rows without a key meet only rows of their own lookup, which never multiply each other.
        return rows.select("_key", F.when(F.col("_key").isNull(), F.lit(k)).alias("_alone"), row)

    tagged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), map(counted, sides))
    merged = tagged.groupBy("_key", "_alone").agg(*[F.collect_list(f"_{k}").alias(f"_{k}") for k in sides])
    for k in sides:
        merged = merged.withColumn(f"_{k}", F.explode_outer(f"_{k}"))
    copies = reduce(lambda a, b: a * b, [F.coalesce(f"_{k}._copies", F.lit(1).cast("long")) for k in sides])
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1, F.lit(PIECE).cast("long")))
    pieces = merged.withColumn("_copies", copies).withColumn("_start", starts)
    spread = pieces.repartition(int(merged.sparkSession.conf.get("spark.sql.shuffle.partitions")), *pieces.columns)
    repeats = F.explode(F.array_repeat(F.lit(0), F.least(F.col("_copies") - F.col("_start"), F.lit(PIECE)).cast("int")))
    columns = [F.col(f"_{k}._c{n}").alias(c) for k in sides for n, c in enumerate(others[k])]
    return spread.withColumn("_row", repeats).select(F.col("_key").alias(key), *columns)
