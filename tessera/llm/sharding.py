"""Dealing documents into shards of equal size while equal texts stay together.

Groups of equal texts are indivisible items for best-fit-decreasing bin
packing.  Spark sorts and numbers the groups by size and counts how many have
each size; the packing sees those counts only, and places whole runs of equal
groups at once.  It is a small job on the driver: n different sizes take more
than n²/2 bytes of text, so even 100 TB hold fewer than 15 million, and usual
corpora some thousands.  No text is ever shuffled.
"""

from __future__ import annotations

from collections import deque
from itertools import accumulate
from random import Random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage


class CapacityTree:
    """Open bins ordered by remaining capacity, as a treap: a search tree that random priorities keep balanced."""

    def __init__(self) -> None:
        self.root = None
        self.random = Random(0)

    def _split(self, node, key):
        """Nodes below ``key``, and the others."""
        if node is None:
            return None, None
        at, priority, left, right = node
        if at < key:
            low, high = self._split(right, key)
            return (at, priority, left, low), high
        low, high = self._split(left, key)
        return low, (at, priority, high, right)

    def _merge(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] < high[1]:
            return low[0], low[1], low[2], self._merge(low[3], high)
        return high[0], high[1], self._merge(low, high[2]), high[3]

    def add(self, remaining: int, number: int) -> None:
        low, high = self._split(self.root, (remaining, number))
        self.root = self._merge(self._merge(low, ((remaining, number), self.random.random(), None, None)), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Removes and returns (remaining, number) of the fullest bin that still holds ``size``."""
        node, best = self.root, None
        while node:
            if node[0][0] >= size:
                best, node = node[0], node[2]
            else:
                node = node[3]
        if best:
            low, high = self._split(self.root, best)
            self.root = self._merge(low, self._split(high, (best[0], best[1] + 1))[1])
        return best


def pack_best_fit(runs: list[tuple[int, int]], capacity: int) -> list[tuple[int, int, int]]:
    """``(size, items, bin)`` for runs ``(size, items)`` of equal items, largest first, in the same order.

    Every item enters the tightest bin that holds it, and one above the capacity
    a bin of its own.  A bin that took an item is still the tightest for the
    next of that size, so it takes as many of the run as fit.
    """
    placed, tree, opened = [], CapacityTree(), 0
    for size, items in runs:
        while items:
            remaining, number = tree.take_tightest(size) or (max(capacity, size), opened)
            opened = max(opened, number + 1)
            fit = min(items, remaining // size)
            placed.append((size, fit, number))
            tree.add(remaining - fit * size, number)
            items -= fit
    return placed


def pack_into(runs: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int]]:
    """Bins below ``shards`` as from ``pack_best_fit``, with the smallest capacity that needs no further bin.

    Items above the fair share take a shard each before the others are packed.
    """
    rest, alone = deque(runs), []
    left = sum(size * items for size, items in runs)
    while rest and shards - len(alone) > 1 and rest[0][0] * (shards - len(alone)) > left:
        size, items = rest.popleft()
        alone.append((size, 1, len(alone)))
        left -= size
        if items > 1:
            rest.appendleft((size, items - 1))
    free = shards - len(alone)
    low = -(-left // free)
    high = low + (rest[0][0] if rest else 0)
    while low < high:
        middle = (low + high) // 2
        if max((number for _, _, number in pack_best_fit(rest, middle)), default=0) < free:
            high = middle
        else:
            low = middle + 1
    return alone + [(size, items, len(alone) + number) for size, items, number in pack_best_fit(rest, low)]


def deal_groups(groups: DataFrame, shards: int) -> DataFrame:
    """``groups`` (key, text_crc32, size, bytes) with the ``shard`` of each."""
    spark = groups.sparkSession
    order = [F.desc("bytes"), F.asc("key"), F.asc("text_crc32"), F.asc("size")]
    ranked = cut_lineage(groups.repartitionByRange(*order).sortWithinPartitions(*order))
    ranked = ranked.withColumns({"task": F.spark_partition_id(), "row": F.monotonically_increasing_id().bitwiseAND(2**33 - 1)})
    tasks = sorted(ranked.groupBy("task").count().collect())
    first_ranks = [0, *accumulate(count for _, count in tasks)]
    offsets = spark.createDataFrame([(task, first) for (task, _), first in zip(tasks, first_ranks)], "task int, first_rank long")
    runs = sorted(map(tuple, ranked.groupBy("bytes").count().collect()), reverse=True)
    pieces = pack_into(runs, shards)
    # Each size knows the ranks at which its groups change to the next shard.
    ends: dict[int, tuple[list[int], list[int]]] = {}
    for (size, _, number), end in zip(pieces, accumulate(items for _, items, _ in pieces)):
        of_size = ends.setdefault(size, ([], []))
        of_size[0].append(end)
        of_size[1].append(number)
    places = spark.createDataFrame([(size, *lists) for size, lists in ends.items()], "bytes long, ends array<long>, shards array<int>")
    rank = F.col("first_rank") + F.col("row")
    passed = F.size(F.filter("ends", lambda end: end <= rank))
    return ranked.join(F.broadcast(offsets), "task").join(places, "bytes").select("key", "text_crc32", "size", F.get("shards", passed).alias("shard"))


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard, and slot (gapless from 0 in its shard).

    ``size`` is the text's UTF-8 bytes plus one; a NULL text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    ledger = cut_lineage(
        docs.select("doc_id", (F.octet_length(text) + F.lit(1).cast("long")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key"))
    )
    identity = ["key", "text_crc32", "size"]
    groups = ledger.groupBy(*identity).agg(F.sum("size").alias("bytes"))
    rows = ledger.withColumns({"task": F.spark_partition_id(), "row": F.monotonically_increasing_id()})
    dealt = rows.join(deal_groups(groups, shards), identity)
    counts = dealt.groupBy("shard", "task").count()
    earlier = F.sum("count").over(Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("shard", "task", F.coalesce(earlier, F.lit(0)).alias("first_slot"))
    within = F.row_number().over(Window.partitionBy("shard", "task").orderBy("row")) - 1
    return dealt.withColumn("within", within).join(F.broadcast(offsets), ["shard", "task"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("within")).alias("slot")
    )
