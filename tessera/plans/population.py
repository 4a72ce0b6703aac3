"""Population crosswalk jobs.

All of them rest on one lookup: distinct normalised postcodes with their
small area and the zones of the two layers compared.  Small-area population
is shared equally among the area's postcodes and summed per zone pair.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.model import Geography
from tessera.operators import population as P
from tessera.operators.lookups import located_postcodes, wide_lookup, zone_combinations
from tessera.sources.layers import load_layer
from tessera.sources.points import population_rows
from tessera.sources.tables import read_table
from tessera.session import cut_lineage, work_dir


@dataclass
class PopulationInputs:
    """The shared lookup, counted, and the per-small-area weights.

    ``counts`` has one row per set of zones that postcodes share: an array of
    zones per layer and the number of ``postcodes``.  Its size depends on the
    layers, not on the number of postcodes.
    """

    counts: DataFrame
    weights: DataFrame


def weigh_postcodes(spark: SparkSession, root: str, located: DataFrame, aliases: list[str]) -> PopulationInputs:
    """Count located postcodes once for all crosswalks, and share out the population of the small areas."""
    named = F.count("postcode").alias("named")
    counts = cut_lineage(located.groupBy(*aliases).agg(F.count("*").alias("postcodes"), named))
    per_area = counts.select(F.explode("sa").alias("area_code"), "named").where("area_code IS NOT NULL")
    per_area = per_area.groupBy("area_code").agg(F.sum("named").alias("postcodes"))
    return PopulationInputs(counts, cut_lineage(P.point_weights(per_area, population_rows(read_table(spark, root, "population")))))


def population_inputs(spark: SparkSession, root: str, geographies: list[Geography]) -> PopulationInputs:
    """The lookup over small areas and the given layers, stored and counted, and the weights of the small areas."""
    others = [g for g in geographies if g.alias != "sa"]
    small = next((g for g in geographies if g.alias == "sa"), None) or load_layer(spark, root, "SA")
    lookup = located_postcodes(read_table(spark, root, "postcode_points"), [small, *others])
    return weigh_postcodes(spark, root, lookup, [g.alias for g in (small, *others)])


def load_layers(spark: SparkSession, root: str, *layers: str) -> list[Geography]:
    return [load_layer(spark, root, layer) for layer in dict.fromkeys(layers)]


def layer_lookup(inputs: PopulationInputs, a: str, b: str) -> DataFrame:
    """``sa, a, b, postcodes``: how many postcodes have each combination of zones, as in the lookup of those layers alone."""
    cols = list(dict.fromkeys(["sa", a.lower(), b.lower()]))
    return zone_combinations(inputs.counts.select(*cols, "postcodes"), cols)


def points_per_area(spark: SparkSession, root: str) -> DataFrame:
    """Distinct normalised postcodes per small area holding at least one point."""
    geos = [load_layer(spark, root, "SA")]
    lookup = wide_lookup(read_table(spark, root, "postcode_points"), geos)
    return P.points_per_area(lookup, "sa")


def point_weights(spark: SparkSession, root: str) -> DataFrame:
    """Population carried by each postcode of a small area."""
    inputs = population_inputs(spark, root, [])
    return inputs.weights


def zone_population(spark: SparkSession, root: str) -> DataFrame:
    """Population of each old constituency (sum of its postcodes' weights).

    The lookup holds one row per combination of small area, old
    constituency and district, as the wide lookup does.
    """
    inputs = population_inputs(spark, root, load_layers(spark, root, "PARL10", "LAD23"))
    return P.zone_population(layer_lookup(inputs, "parl10", "lad23"), inputs.weights, "parl10", rows="postcodes")


def pair_population(spark: SparkSession, root: str, a: str = "PARL10", b: str = "LAD23") -> DataFrame:
    """Population per (a, b) zone pair, NULL zones included."""
    inputs = population_inputs(spark, root, load_layers(spark, root, a, b))
    return P.pair_population(layer_lookup(inputs, a, b), inputs.weights, a.lower(), b.lower(), rows="postcodes")


def population_crosswalk(inputs: PopulationInputs, a: str, b: str) -> DataFrame:
    pairs = P.pair_population(layer_lookup(inputs, a, b), inputs.weights, a.lower(), b.lower(), rows="postcodes")
    return P.population_overlap(pairs)


def population_overlap(spark: SparkSession, root: str, a: str = "PARL10", b: str = "LAD23") -> DataFrame:
    """Share of each ``a`` zone's population falling in each ``b`` zone."""
    return population_crosswalk(population_inputs(spark, root, load_layers(spark, root, a, b)), a, b)


def build_population_crosswalk(
    spark: SparkSession, root: str, a: str = "PARL10", b: str = "PARL25", output: str | None = None
) -> DataFrame:
    """Population crosswalk written sorted by share; returned as read back."""
    out = population_crosswalk(population_inputs(spark, root, load_layers(spark, root, a, b)), a, b)
    path = output or f"{work_dir(spark, f'population-{a}-{b}'.lower())}/crosswalk.parquet"
    out.orderBy(F.col("percentage_overlap_pop").asc_nulls_last(), "a", "b").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
