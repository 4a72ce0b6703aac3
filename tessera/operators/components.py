"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def _hook(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Attach the neighbours of every node to the smallest node among them and itself.

    ``larger_only`` moves the neighbours above the node; otherwise the node
    itself and the neighbours below it move.
    """
    pairs = edges.where("a <> b")
    if larger_only:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = both.join(lowest, "a")
    if larger_only:
        links = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        links = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(lowest.select("a", F.col("low").alias("b")))
    return links.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``edges`` (``a, b``); the component is its smallest node.

    Neighbourhoods are attached to their smallest node, alternately upwards
    and downwards, until every edge points to the root of its component.  The
    number of steps grows with the logarithm of the component size, and a node
    with very many neighbours is only ever a join key that Spark can split.
    """
    links = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        links = cut_lineage(_hook(_hook(links, True), False))
    roots = links.select(F.col("b").alias("id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots.select("id", F.col("id").alias("component")))
