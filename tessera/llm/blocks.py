"""Comparing the members of buckets block by block."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_blocks(rows: DataFrame, keys: list[str], member: str, size: int) -> DataFrame:
    """Deal the rows of each bucket into blocks in which every two members meet exactly once.

    Buckets of one row vanish.  A bucket of more than ``size`` rows is cut into
    parts, and each pair of parts becomes a block of its own, so no task holds
    a whole large bucket.  Adds ``part`` (of the row) and the block's parts
    ``low`` and ``high``; where these differ, only pairs across them are new.
    """
    counts = rows.groupBy(*keys).agg(F.count("*").alias("_n")).where("_n > 1")
    parts = counts.select(*keys, F.ceil(F.col("_n") / size).cast("int").alias("_parts"))
    placed = rows.join(parts, keys).withColumn("part", F.pmod(F.xxhash64(member), F.col("_parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    return placed.withColumn("_other", other).withColumns({"low": F.least("part", "_other"), "high": F.greatest("part", "_other")}).drop("_parts", "_other")
