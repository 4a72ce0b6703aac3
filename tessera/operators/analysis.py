"""Nesting analysis of crosswalks: split counts, their distribution and minority population."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.measures import percent_label


def filter_overlaps(df: DataFrame, measure: str = "percentage_overlap_pop", threshold: float = 0.05, strict: bool = True) -> DataFrame:
    """Keep rows whose measure passes the threshold (``>`` when strict, else ``>=``); NULL fails."""
    c = F.col(measure)
    return df.filter(c > threshold if strict else c >= threshold)


def split_counts(crosswalk: DataFrame, threshold: float = 0.05) -> DataFrame:
    """``a, splits``: number of right zones holding a material population share of each left zone."""
    return filter_overlaps(crosswalk, threshold=threshold).groupBy("a").agg(F.count("b").alias("splits"))


def split_distribution(splits: DataFrame) -> DataFrame:
    """``splits, zones``: how many left zones are split each number of ways."""
    return splits.groupBy("splits").agg(F.count("*").alias("zones"))


def compare_splits(old: DataFrame, new: DataFrame, total: int) -> DataFrame:
    """Two distributions side by side, 0 where absent, with whole-percent labels of ``total``."""
    o = old.select("splits", F.col("zones").alias("old_zones"))
    n = new.select("splits", F.col("zones").alias("new_zones"))
    j = o.join(n, "splits", "full").fillna(0, ["old_zones", "new_zones"])
    return j.select(
        F.col("splits").cast("long").alias("splits"),
        F.col("old_zones").cast("long").alias("old_zones"),
        F.col("new_zones").cast("long").alias("new_zones"),
        percent_label(F.col("old_zones"), total).alias("old_share"),
        percent_label(F.col("new_zones"), total).alias("new_share"),
    )


def minority_population(crosswalks: DataFrame, thresholds: list[float]) -> DataFrame:
    """Per crosswalk and threshold: population in pairs below the share threshold, the rest and shares.

    ``crosswalks`` has a ``crosswalk`` label column; each row is repeated once
    per threshold by a generator, so every crosswalk is scanned once for all.
    """
    th = F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold")
    j = crosswalks.select("crosswalk", "percentage_overlap_pop", "overlap_pop", th)
    below = F.col("percentage_overlap_pop") < F.col("threshold")
    agg = j.groupBy("crosswalk", "threshold").agg(
        F.sum(F.when(below, F.col("overlap_pop")).otherwise(0.0)).alias("minority_pop"),
        F.sum(F.when(below, 0.0).otherwise(F.col("overlap_pop"))).alias("majority_pop"),
    )
    total = F.col("minority_pop") + F.col("majority_pop")
    return agg.select(
        "crosswalk",
        "threshold",
        "minority_pop",
        "majority_pop",
        total.alias("total_pop"),
        F.try_divide(F.col("minority_pop"), F.when(total != 0, total)).alias("minority_share"),
        F.try_divide(F.col("majority_pop"), F.when(total != 0, total)).alias("majority_share"),
    )
