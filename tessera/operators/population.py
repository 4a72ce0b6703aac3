"""Population apportionment over postcode points.

Each small area's population is shared equally among its distinct postcodes
(weight = pop / postcodes, or 1 when that is exactly 0).  Zone and pair
populations are sums of the weights of the lookup rows that fall in them.

The lookup is the large table.  It is first reduced to row counts per
``(small area, a, b)`` with map-side partial aggregation; only then is the
small weight table joined (broadcast when its checked size allows), so the
weighted sum never touches the full lookup again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import broadcast_if_small

# Bytes per weight row (code plus double), used for the broadcast size bound.
_WEIGHT_ROW_BYTES = 64


def points_per_area(lookup: DataFrame, small: str = "sa", key: str = "postcode") -> DataFrame:
    """``area_code, postcodes``: exact distinct postcodes per small area."""
    return (
        lookup.filter(F.col(small).isNotNull())
        .groupBy(F.col(small).alias("area_code"))
        .agg(F.count_distinct(key).alias("postcodes"))
    )


def point_weights(counts: DataFrame, population: DataFrame) -> DataFrame:
    """``area_code, weight``; areas without a population row drop out."""
    joined = counts.join(population, counts["area_code"] == population["lsoa"])
    w = F.col("pop").cast("double") / F.col("postcodes").cast("double")
    return joined.select("area_code", F.when(w == 0, F.lit(1.0)).otherwise(w).alias("weight"))


def weighted_counts(lookup: DataFrame, weights: DataFrame, small: str, keys: list[str], rows: str | None = None) -> DataFrame:
    """Sum of weights per ``keys`` over lookup rows whose small area has a weight.

    A lookup that was counted before names the column with its numbers of ``rows``.
    """
    counted = lookup.groupBy(small, *keys).agg((F.sum(rows) if rows else F.count("*")).alias("_n"))
    w = broadcast_if_small(weights, _WEIGHT_ROW_BYTES)
    joined = counted.join(w, counted[small] == w["area_code"])
    return joined.groupBy(*keys).agg(F.sum(F.col("_n") * F.col("weight")).alias("population"))


def zone_population(lookup: DataFrame, weights: DataFrame, a: str, small: str = "sa", rows: str | None = None) -> DataFrame:
    """``zone, population`` for every non-NULL zone of column ``a``."""
    out = weighted_counts(lookup, weights, small, [a], rows)
    return out.filter(F.col(a).isNotNull()).select(F.col(a).alias("zone"), "population")


def pair_population(lookup: DataFrame, weights: DataFrame, a: str, b: str, small: str = "sa", rows: str | None = None) -> DataFrame:
    """``a, b, population`` per zone pair; NULL ``a`` or ``b`` kept as their own rows."""
    out = weighted_counts(lookup, weights, small, [a, b], rows)
    return out.select(F.col(a).alias("a"), F.col(b).alias("b"), "population")


def population_overlap(pairs: DataFrame) -> DataFrame:
    """Shares of each left zone's population: ``a, b, percentage_overlap_pop, overlap_pop, original_pop``.

    ``original_pop`` counts every ``b`` including NULL; rows with NULL ``a``
    take part in the weights but are not reported.
    """
    total = F.sum("population").over(Window.partitionBy("a"))
    out = pairs.withColumn("original_pop", total).filter(F.col("a").isNotNull())
    return out.select(
        "a",
        "b",
        F.try_divide(F.col("population"), F.when(F.col("original_pop") != 0, F.col("original_pop"))).alias(
            "percentage_overlap_pop"
        ),
        F.col("population").alias("overlap_pop"),
        "original_pop",
    )


def population_counts(lookup: DataFrame, a: str, b: str, small: str = "sa") -> DataFrame:
    """``small, a, b, rows, postcodes``: all that the population of zone pairs needs to know of a lookup.

    ``rows`` counts lookup rows.  ``postcodes`` counts each postcode once per
    small area, under the first of its zone pairs, so it adds up to the
    distinct postcodes of the area.  Both are sums over postcodes: what changed
    postcodes held can be taken out and what they hold now put in.
    """
    pairs = F.array_sort(F.collect_set(F.struct(F.col(a).alias("a"), F.col(b).alias("b"))))
    placed = lookup.where(F.col(small).isNotNull()).groupBy("postcode", F.col(small).alias("small")).agg(pairs.alias("_pairs"))
    rows = placed.select("small", F.posexplode("_pairs").alias("_n", "_pair"))
    return rows.groupBy("small", "_pair.a", "_pair.b").agg(F.count("*").alias("rows"), F.count_if(F.col("_n") == 0).alias("postcodes"))


def update_counts(counts: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """``counts`` once the postcodes counted in ``before`` hold what is counted in ``after``."""
    out = before.withColumns({"rows": -F.col("rows"), "postcodes": -F.col("postcodes")})
    summed = counts.unionByName(out).unionByName(after).groupBy("small", "a", "b").agg(F.sum("rows").alias("rows"), F.sum("postcodes").alias("postcodes"))
    return summed.where("rows <> 0")


def pair_population_from_counts(counts: DataFrame, population: DataFrame) -> DataFrame:
    """``a, b, population`` per zone pair, equal to ``pair_population`` over the lookup that was counted."""
    postcodes = counts.groupBy(F.col("small").alias("area_code")).agg(F.sum("postcodes").alias("postcodes"))
    weighted = counts.join(point_weights(postcodes, population), F.col("small") == F.col("area_code"))
    return weighted.groupBy("a", "b").agg(F.sum(F.col("rows") * F.col("weight")).alias("population"))
