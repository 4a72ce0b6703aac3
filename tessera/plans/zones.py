"""Zone structure jobs: adjacency and connected pieces of land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.adjacency import shared_boundaries
from tessera.operators.components import connected_components
from tessera.sources.layers import load_layer


def zone_adjacency_components(spark: SparkSession, root: str, layer: str = "LAD23") -> DataFrame:
    """Each zone's connected piece of land (smallest zone code in it) and its number of parts."""
    zones = load_layer(spark, root, layer).zones()
    pieces = connected_components(shared_boundaries(zones))
    parts = zones.select("id", F.size("geometry").cast("int").alias("parts"))
    return parts.join(pieces, "id", "left").select(F.col("id").alias("zone_code"), F.coalesce("component", "id").alias("component"), "parts")
