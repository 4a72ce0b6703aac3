"""Crosswalk jobs: area, population and combined tables between two geographies,
and the nesting reports built from them."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.measures import percent_label, round_measures as round_cols
from tessera.model import Geography
from tessera.operators import analysis as A
from tessera.operators import crosswalk as X
from tessera.operators import overlay as O
from tessera.plans.population import PopulationInputs, population_crosswalk, population_inputs
from tessera.sources.layers import load_layer
from tessera.sources.tables import read_table
from tessera.session import work_dir

log = logging.getLogger(__name__)

# Directed layer pairs published by default.
DEFAULT_PAIRS = [("PARL10", "PARL25"), ("PARL25", "PARL10"), ("PARL25", "LAD23"), ("PARL10", "LAD23"), ("SA", "PARL25")]
# Number of constituencies the nesting report's percentages refer to.
CONSTITUENCIES = 650


def area_overlap(spark: SparkSession, root: str, a: str = "PARL10", b: str = "LAD23", min_share: float = 0.01,
                 clip: bool = True) -> DataFrame:
    """Area crosswalk from layer ``a`` to layer ``b``."""
    return X.area_overlap(load_layer(spark, root, a), load_layer(spark, root, b), min_share, clip)


def write_crossing_zones(geographies: dict[str, Geography], path: str) -> None:
    """Write ``layer, zone_id`` of every zone whose ring crosses itself."""
    found = [X.crossing_zones(g.zones()).select(F.lit(layer).alias("layer"), F.col("id").alias("zone_id")) for layer, g in geographies.items()]
    reduce(DataFrame.unionByName, found).write.mode("overwrite").parquet(path)


def build_area_crosswalk(spark: SparkSession, root: str, a: str = "SA", b: str = "PARL25", min_share: float = 0.01,
                         output: str | None = None) -> DataFrame:
    """Clipped area crosswalk, written and returned as read back.

    Zones with a self-crossing ring take part with their even-odd interior and
    are listed in a table ``self_crossing`` beside the crosswalk.
    """
    base = output or work_dir(spark, f"area-{a}-{b}".lower())
    geos = {layer: load_layer(spark, root, layer) for layer in (a, b)}
    write_crossing_zones(geos, f"{base}/self_crossing.parquet")
    out = X.area_overlap(geos[a], geos[b], min_share, clip=True, allow_crossing=True)
    out.orderBy("percentage_overlap_area", "a", "b").write.mode("overwrite").parquet(f"{base}/crosswalk.parquet")
    return spark.read.parquet(f"{base}/crosswalk.parquet")


def round_measures(spark: SparkSession, root: str) -> DataFrame:
    """Area crosswalk of old constituencies to districts, measures rounded to two places."""
    return round_cols(area_overlap(spark, root), ["a", "b"])


def crosswalk_share_totals(spark: SparkSession, root: str) -> DataFrame:
    """Sum of unclipped area shares per old constituency over all districts (1 on a tiling)."""
    xw = area_overlap(spark, root, "PARL10", "LAD23", min_share=0.0, clip=False)
    return xw.groupBy(F.col("a").alias("zone_code")).agg(
        F.sum("percentage_overlap_area").alias("share_total"), F.count("*").alias("pairs")
    )


def intersecting_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Old constituency and district pairs whose closed regions meet."""
    return O.intersecting_pairs(load_layer(spark, root, "PARL10").zones(), load_layer(spark, root, "LAD23").zones())


def intersection_area(spark: SparkSession, root: str) -> DataFrame:
    """Shared area of every meeting pair of old and new constituencies."""
    return O.intersection_area(load_layer(spark, root, "PARL10").zones(), load_layer(spark, root, "PARL25").zones())


def convex_hulls(spark: SparkSession, root: str) -> DataFrame:
    """Convex hull and its area for every distinct boundary-layer zone."""
    df = boundary_layer_all(spark, root)
    hulls = O.convex_hulls(df.select(F.concat_ws("\u0000", "layer", "zone_code").alias("id"), "geometry"))
    parts = F.split(F.col("id"), "\u0000")
    return hulls.select(parts[1].alias("zone_code"), parts[0].alias("layer"), "hull", "hull_area")


def boundary_layer_all(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct zone of the boundary-layer table, both layers."""
    return read_table(spark, root, "boundary_layers").dropDuplicates(["layer", "zone_code"])


def coverage_mask(spark: SparkSession, root: str, layer: str = "LAD23") -> DataFrame:
    """Union of the district hulls as disjoint trapezoids per strip."""
    hulls = O.convex_hulls(load_layer(spark, root, layer).zones())
    return O.mask_pieces(O.coverage_mask(hulls))


def clip_to_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Area of each old constituency inside the union of district hulls, with its full area."""
    left = load_layer(spark, root, "PARL10").zones()
    clipped = O.clipped_area(left, X.hull_mask(load_layer(spark, root, "LAD23").zones()))
    full = X.zone_areas(left)
    out = clipped.join(full, "id").filter(F.col("clipped_area") > 0)
    return out.select(F.col("id").alias("zone_code"), F.least("clipped_area", "area").alias("clipped_area"), F.col("area").alias("full_area"))


def combined_crosswalks(spark: SparkSession, root: str, pairs=DEFAULT_PAIRS, output: str | None = None,
                        inputs: PopulationInputs | None = None) -> DataFrame:
    """Combined, rounded crosswalk rows for every directed pair, labelled ``A_B``, sorted by ``a`` then ``b``.

    The shared lookup and weights are built and checkpointed once for all
    pairs.  Each pair writes its area, population and combined tables below
    ``output``.  A pair that the overlay refuses (unequal SRIDs, repeated zone
    IDs) is recorded in the table ``refused`` with the reason and all zones
    concerned; the others are still published.
    """
    layers = tuple(dict.fromkeys([p for ab in pairs for p in ab]))
    base = output or work_dir(spark, "crosswalks")
    geos = {layer: load_layer(spark, root, layer) for layer in layers}
    inputs = inputs or population_inputs(spark, root, list(geos.values()))
    write_crossing_zones(geos, f"{base}/self_crossing.parquet")
    labels, refused = [], []
    for a, b in pairs:
        label = f"{a}_{b}"
        try:
            area = X.area_overlap(geos[a], geos[b], 0.01, clip=True, allow_crossing=True)
        except X.RefusedOverlay as exc:
            log.warning("pair %s refused: %s", label, exc)
            refused.append((label, str(exc), exc.zones))
            continue
        area.write.mode("overwrite").parquet(f"{base}/{label}/area.parquet")
        pop = population_crosswalk(inputs, a, b)
        pop.orderBy(F.col("percentage_overlap_pop").asc_nulls_last(), "a", "b").write.mode("overwrite").parquet(
            f"{base}/{label}/population.parquet"
        )
        area_back = spark.read.parquet(f"{base}/{label}/area.parquet")
        pop_back = spark.read.parquet(f"{base}/{label}/population.parquet")
        combined = X.combine_overlaps(area_back, pop_back).orderBy("a", "b")
        combined.write.mode("overwrite").parquet(f"{base}/{label}/combined.parquet")
        labels.append(label)
    spark.createDataFrame(refused, "pair string, reason string, zones array<string>").write.mode("overwrite").parquet(f"{base}/refused.parquet")
    if not labels:
        raise X.RefusedOverlay("every pair was refused", sorted({z for _, _, zones in refused for z in zones}))
    parts = [spark.read.parquet(f"{base}/{label}/combined.parquet").withColumn("pair", F.lit(label)) for label in labels]
    return reduce(DataFrame.unionByName, parts).select("pair", "a", "b", *X.MEASURES).orderBy("pair", "a", "b")


def build_combined_crosswalks(spark: SparkSession, root: str) -> DataFrame:
    """Area, population and combined crosswalks for the default directed pairs."""
    return combined_crosswalks(spark, root, DEFAULT_PAIRS)


def combined(spark: SparkSession, root: str, a: str, b: str) -> DataFrame:
    return combined_crosswalks(spark, root, [(a, b)]).drop("pair")


def combine_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Rounded combined crosswalk of old to new constituencies."""
    return combined(spark, root, "PARL10", "PARL25")


def filter_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Material overlaps (population share above 5%) of new constituencies with districts."""
    return A.filter_overlaps(combined(spark, root, "PARL25", "LAD23"))


def split_counts(spark: SparkSession, root: str) -> DataFrame:
    """Districts holding a material share of each new constituency."""
    return A.split_counts(combined(spark, root, "PARL25", "LAD23"))


def split_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How many new constituencies are split one, two, three or more ways by districts."""
    return A.split_distribution(A.split_counts(combined(spark, root, "PARL25", "LAD23")))


def nesting_table(spark: SparkSession, root: str) -> DataFrame:
    both = combined_crosswalks(spark, root, [("PARL10", "LAD23"), ("PARL25", "LAD23")])
    old = A.split_distribution(A.split_counts(both.filter(F.col("pair") == "PARL10_LAD23")))
    new = A.split_distribution(A.split_counts(both.filter(F.col("pair") == "PARL25_LAD23")))
    return A.compare_splits(old, new, CONSTITUENCIES)


def compare_splits(spark: SparkSession, root: str) -> DataFrame:
    """Split distributions of old and new constituencies by districts, side by side."""
    return nesting_table(spark, root)


def nesting_report(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The nesting table, also written as a headed CSV."""
    table = nesting_table(spark, root).orderBy("splits")
    path = output or f"{work_dir(spark, 'nesting')}/overlap.csv"
    table.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return spark.read.schema(table.schema).option("header", True).csv(path)


def minority_population_report(spark: SparkSession, root: str) -> DataFrame:
    """Population in minority pieces (share under half) of old and new constituencies by districts."""
    both = combined_crosswalks(spark, root, [("PARL10", "LAD23"), ("PARL25", "LAD23")])
    return A.minority_population(both.withColumnRenamed("pair", "crosswalk"), [0.5])


def minority_population(spark: SparkSession, root: str) -> DataFrame:
    """Minority population between old and new constituencies at three thresholds."""
    both = combined_crosswalks(spark, root, [("PARL10", "PARL25"), ("PARL25", "PARL10")])
    return A.minority_population(both.withColumnRenamed("pair", "crosswalk"), [0.25, 0.5, 0.75])


def percent_labels(spark: SparkSession, root: str) -> DataFrame:
    """Zones per boundary layer as whole percentages of all 1010 zones."""
    df = boundary_layer_all(spark, root).groupBy("layer").agg(F.count("*").alias("zones"))
    return df.select("layer", "zones", percent_label(F.col("zones"), 1010).alias("label"))


# Independent statement of the layer labels in DuckDB SQL over the same tables.
PERCENT_LABELS_SQL = """
WITH z AS (SELECT layer, count(*) AS zones FROM (SELECT DISTINCT layer, zone_code FROM boundary_layers) GROUP BY layer)
SELECT layer, zones, CAST(CAST(round_even(zones / 1010.0 * 100, 0) AS BIGINT) AS VARCHAR) || '%' AS label FROM z
"""
