"""Keeping published tables up to date from a change file, at the cost of the changed postcodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import population as P
from tessera.operators.lookups import wide_lookup
from tessera.operators.updates import changed_entries, latest_updates, points_of, update_points, updated_positions
from tessera.plans.converter import published_codes, published_lookup
from tessera.plans.population import load_layers
from tessera.session import cut_lineage, work_dir
from tessera.sources.points import population_rows
from tessera.sources.tables import read_table


def apply_postcode_updates(spark: SparkSession, root: str, output: str | None = None, published: str | None = None) -> DataFrame:
    """Every postcode whose published constituency changes through the change file.

    Writes the updated points, the updated lookup and the changed entries.
    ``published`` names the lookup published before; it is built from the
    points where it is not given.  Only updated postcodes are located anew.
    """
    base = output or work_dir(spark, "postcode-updates")
    points = read_table(spark, root, "postcode_points")
    latest = cut_lineage(latest_updates(read_table(spark, root, "postcode_updates")))
    update_points(points, latest).write.mode("overwrite").parquet(f"{base}/points.parquet")
    before = spark.read.parquet(published) if published else cut_lineage(published_lookup(spark, root))
    after = cut_lineage(published_codes(spark, root, updated_positions(latest)))
    untouched = before.join(latest, "postcode", "left_anti")
    untouched.unionByName(after).write.mode("overwrite").parquet(f"{base}/lookup.parquet")
    changed_entries(before.join(latest, "postcode", "left_semi"), after).write.mode("overwrite").parquet(f"{base}/changes.parquet")
    return spark.read.parquet(f"{base}/changes.parquet")


def update_population_crosswalk(
    spark: SparkSession, root: str, a: str = "PARL10", b: str = "PARL25", output: str | None = None, counts: str | None = None
) -> DataFrame:
    """Population crosswalk after the change file, from stored counts and the changed postcodes alone.

    ``counts`` names the counts stored with the crosswalk before; they are
    taken from the points where it is not given.  The new counts are written
    for the next change file.
    """
    base = output or work_dir(spark, "population-update")
    layers = load_layers(spark, root, "SA", a, b)
    points = read_table(spark, root, "postcode_points")
    latest = cut_lineage(latest_updates(read_table(spark, root, "postcode_updates")))

    def count(rows: DataFrame) -> DataFrame:
        return P.population_counts(wide_lookup(rows, layers), a.lower(), b.lower())

    stored = spark.read.parquet(counts) if counts else count(points)
    updated = P.update_counts(stored, count(points_of(points, latest)), count(updated_positions(latest)))
    updated.write.mode("overwrite").parquet(f"{base}/counts.parquet")
    pairs = P.pair_population_from_counts(spark.read.parquet(f"{base}/counts.parquet"), population_rows(read_table(spark, root, "population")))
    return P.population_overlap(pairs)
