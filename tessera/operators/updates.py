"""Changes to the postcode points: new, moved and terminated postcodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.postcodes import normalise_postcode


def latest_updates(updates: DataFrame) -> DataFrame:
    """``postcode, terminated, eastings, northings``: the update with the greatest ``update_id`` of each normalised postcode."""
    latest = F.max_by(F.struct(F.coalesce("terminated", F.lit(False)).alias("terminated"), "eastings", "northings"), "update_id")
    known = updates.groupBy(normalise_postcode(F.col("postcode")).alias("postcode")).agg(latest.alias("_u"))
    return known.where("postcode IS NOT NULL").select("postcode", "_u.*")


def updated_positions(latest: DataFrame) -> DataFrame:
    """``postcode, eastings, northings``: the only point of each updated postcode that is still in use."""
    return latest.where(~F.col("terminated")).select("postcode", "eastings", "northings")


def points_of(points: DataFrame, latest: DataFrame, updated: bool = True) -> DataFrame:
    """The points whose postcode has an update, or those whose postcode has none."""
    names = latest.select(F.col("postcode").alias("_updated"))
    return points.join(names, normalise_postcode(points["postcode"]) == F.col("_updated"), "left_semi" if updated else "left_anti")


def update_points(points: DataFrame, latest: DataFrame) -> DataFrame:
    """The point table after the updates; columns that an update does not give are NULL in its rows."""
    return points_of(points, latest, updated=False).unionByName(updated_positions(latest), allowMissingColumns=True)


def changed_entries(before: DataFrame, after: DataFrame) -> DataFrame:
    """``postcode, old_code, new_code`` of postcodes whose entry differs between two lookups; NULL where there is none."""
    old, new = before.withColumnRenamed("short_code", "old_code"), after.withColumnRenamed("short_code", "new_code")
    return old.join(new, "postcode", "full").where(~F.col("old_code").eqNullSafe(F.col("new_code"))).select("postcode", "old_code", "new_code")
