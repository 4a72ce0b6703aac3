"""Ranked lexical search: the best documents for every query, exactly.

A document is a sparse vector of term scores, a query one of term weights, and
a document's score is their inner product, in whole numbers.  Each task holds
its documents in ball trees: a node knows the mean of its vectors and how far
the farthest lies from it, which bounds the score of everything below.  The
most promising node is opened first, and what cannot reach the best scores
found so far is never looked at.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.texts import map_slices
from tessera.session import work_dir

# Bytes of a text that end a term become a space, capitals their small letters; all of non-ASCII belongs to terms.
_FOLD = bytes(k + 32 if 65 <= k <= 90 else k if 48 <= k <= 57 or 97 <= k <= 122 or k >= 128 else 32 for k in range(256))

# Query terms that are sent to the tasks at once; more queries are searched block by block.
BLOCK_TERMS = 100_000
# Documents in one tree, and at most how many stay together in a leaf.
TREE, LEAF = 8192, 48


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, in UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all ``documents`` contain."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def term_score(count: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """Share of a term that occurs ``count`` times in the score of its document."""
    return 1_000_000_000 * count // (1000 * count + 8 * damping)


@dataclass(frozen=True)
class Rows:
    """Sparse vectors without empty ones: row ``k`` holds ``terms`` and ``values`` from ``starts[k]`` on."""

    ids: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Rows:
        sizes = np.diff(np.append(self.starts, len(self.terms)))[rows]
        starts = np.cumsum(sizes) - sizes
        at = np.repeat(self.starts[rows] - starts, sizes) + np.arange(sizes.sum())
        return Rows(self.ids[rows], starts, self.terms[at], self.values[at])

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """Inner product of every row with one vector; whole numbers stay exact."""
        return np.add.reduceat(self.values * dense[self.terms], self.starts)


@dataclass(frozen=True)
class Queries:
    """Weights of all queries: entry ``k`` gives ``terms[k]`` the weight ``weights[k]`` in query ``owners[k]``."""

    count: int
    size: int
    owners: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def bounds(self, mean: np.ndarray, radius: float) -> np.ndarray:
        """No document within ``radius`` of ``mean`` scores higher than this, for every query.

        Terms that no document below the node holds add nothing to the distance.
        The result is raised by more than all rounding errors of the sums.
        """
        near = mean[self.terms]
        middle = np.bincount(self.owners, self.weights * near, self.count)
        reach = np.sqrt(np.bincount(self.owners, np.where(near > 0, self.weights * self.weights, 0.0), self.count))
        return (middle + reach * radius) * (1 + 1e-9) + 1


@dataclass(frozen=True)
class Node:
    """A ball of documents: its parts, or the rows of a leaf, and each query's bound."""

    bounds: np.ndarray
    parts: tuple
    rows: Rows | None


def grow(rows: Rows, queries: Queries) -> Node:
    """The ball tree of some documents, halved along the line between two that lie far apart."""
    count = len(rows.ids)
    squares = np.add.reduceat(rows.values.astype(float) ** 2, rows.starts)

    def distances(point: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(squares - 2 * rows.dot(point) + point @ point, 0))

    def dense(row: int) -> np.ndarray:
        one = rows.take(np.array([row]))
        return np.bincount(one.terms, one.values, queries.size)

    mean = np.bincount(rows.terms, rows.values, queries.size) / count
    away = distances(mean)
    # The square of a distance is a difference of large sums, whose rounding error is added to the radius.
    radius = math.sqrt(away.max() ** 2 + 1e-9 * (squares.max() + mean @ mean))
    bounds = queries.bounds(mean, radius)
    if count <= LEAF:
        return Node(bounds, (), rows)
    first = dense(int(away.argmax()))
    second = dense(int(distances(first).argmax()))
    order = np.argsort(rows.dot(second - first), kind="stable")
    return Node(bounds, tuple(grow(rows.take(np.sort(half)), queries) for half in (order[: count // 2], order[count // 2 :])), None)


class Finder:
    """The best documents of every query among all trees searched so far."""

    def __init__(self, queries: Queries, best: int) -> None:
        self.queries, self.size = queries, best
        self.found: list[list[tuple[int, int]]] = [[] for _ in range(queries.count)]
        self.needed = np.ones(queries.count)
        ends = np.searchsorted(queries.owners, np.arange(queries.count + 1))
        self.spans = list(zip(ends, ends[1:]))

    def search(self, root: Node) -> None:
        weights = np.zeros(self.queries.size, np.int64)
        for query in np.flatnonzero(root.bounds >= self.needed):
            terms = slice(*self.spans[query])
            weights[self.queries.terms[terms]] = self.queries.weights[terms]
            self._descend(root, query, weights)
            weights[self.queries.terms[terms]] = 0

    def _descend(self, root: Node, query: int, weights: np.ndarray) -> None:
        waiting = [(-root.bounds[query], 0, root)]
        number = 1
        while waiting and -waiting[0][0] >= self.needed[query]:
            node = heapq.heappop(waiting)[2]
            for part in node.parts:
                if part.bounds[query] >= self.needed[query]:
                    heapq.heappush(waiting, (-part.bounds[query], number, part))
                    number += 1
            if node.rows:
                self._add(query, node.rows, node.rows.dot(weights))

    def _add(self, query: int, rows: Rows, scores: np.ndarray) -> None:
        found = self.found[query]
        for k in np.flatnonzero(scores >= self.needed[query]):
            # Of equal scores the document with the smaller number is the better one.
            entry = (int(scores[k]), -int(rows.ids[k]))
            if len(found) < self.size:
                heapq.heappush(found, entry)
            else:
                heapq.heappushpop(found, entry)
        if len(found) == self.size:
            self.needed[query] = found[0][0]


def _vectors(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id, length, terms, counts``: how often each document with terms holds the numbered ones."""

    def build():
        def one(batch: pa.RecordBatch) -> Iterator[dict]:
            ids, lengths, terms, counts = [], [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                words = terms_of(text)
                if words:
                    found = Counter(map(numbers.get, words))
                    found.pop(None, None)
                    ids.append(doc_id)
                    lengths.append(len(words))
                    terms.append(list(found))
                    counts.append(list(found.values()))
            yield {"doc_id": ids, "length": lengths, "terms": terms, "counts": counts}

        return one

    return map_slices(docs.select("doc_id", "text"), build, "doc_id long, length long, terms array<int>, counts array<long>")


def _search(vectors: DataFrame, queries: Queries, documents: int, total: int, best: int) -> DataFrame:
    """``query, doc_id, score``: the best documents of each task for every query."""
    schema = pa.schema([("query", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(queries, best)
        for batch in _gathered(batches, TREE):
            terms, counts = batch.column("terms").combine_chunks(), batch.column("counts").combine_chunks()
            sizes = np.diff(terms.offsets.to_numpy())
            damping = np.array([10 + 90 * length * documents // total for length in batch.column("length").to_pylist()], np.int64)
            values = term_score(counts.flatten().to_numpy(), np.repeat(damping, sizes))
            rows = Rows(batch.column("doc_id").to_numpy(), np.cumsum(sizes) - sizes, terms.flatten().to_numpy(), values)
            finder.search(grow(rows, queries))
        found = [(query, -negative, score) for query, entries in enumerate(finder.found) for score, negative in entries]
        yield pa.RecordBatch.from_arrays([pa.array(column, f.type) for column, f in zip(zip(*found) if found else [()] * 3, schema)], schema=schema)

    return vectors.where("size(terms) > 0").mapInArrow(run, "query int, doc_id long, score long")


def _gathered(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The same rows in tables of ``size`` rows, the last one smaller."""
    waiting: list[pa.RecordBatch] = []
    held = 0
    for batch in batches:
        while held + batch.num_rows >= size:
            yield pa.Table.from_batches([*waiting, batch.slice(0, size - held)])
            batch, waiting, held = batch.slice(size - held), [], 0
        if batch.num_rows:
            waiting.append(batch)
            held += batch.num_rows
    if held:
        yield pa.Table.from_batches(waiting)


def _search_block(docs: DataFrame, items: list, best: int) -> DataFrame:
    """Results of one block of queries, given as rows ``item_id, terms``."""
    spark = docs.sparkSession
    numbers = {term: k for k, term in enumerate(sorted({bytes(term) for item in items for term in item.terms}))}
    path = f"{work_dir(spark, 'term-vectors')}/vectors.parquet"
    _vectors(docs, numbers).write.parquet(path)
    vectors = spark.read.parquet(path)
    documents, total = vectors.agg(F.count("*"), F.sum("length")).first()
    holding = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*")).collect())
    entries = [
        (owner, term, term_weight(documents, holding[term]))
        for owner, item in enumerate(items)
        for term in sorted(numbers[bytes(term)] for term in item.terms)
        if term in holding
    ]
    owners, terms, weights = np.array(entries, np.int64).reshape(-1, 3).T.copy()
    found = _search(vectors, Queries(len(items), len(numbers), owners, terms, weights), documents, total, best)
    names = spark.createDataFrame([(k, item.item_id) for k, item in enumerate(items)], "query int, item_id long")
    return found.join(F.broadcast(names), "query")


def search(docs: DataFrame, items: DataFrame, best: int = 10, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``best`` documents of every item with a score above 0, best first.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``.  Equal scores rank by ``doc_id``.  A NULL text has no terms;
    rows of ``items`` that share an id are one query with the terms of all.
    Items without terms and items whose terms occur nowhere get no row.
    """

    def build():
        def one(batch: pa.RecordBatch) -> Iterator[dict]:
            yield {"item_id": batch.column("item_id"), "terms": [sorted(set(terms_of(text))) for text in batch.column("text").to_pylist()]}

        return one

    queries = map_slices(items.select(F.col("item_id").cast("long"), "text"), build, "item_id long, terms array<binary>")
    queries = queries.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).where("size(terms) > 0")
    blocks = math.ceil((queries.agg(F.sum(F.size("terms"))).first()[0] or 0) / block_terms)
    results = docs.sparkSession.createDataFrame([], "query int, doc_id long, score long, item_id long")
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").collect()
        if rows:
            results = results.unionByName(_search_block(docs, rows, best))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = results.select("item_id", F.row_number().over(order).alias("rank"), "doc_id", "score")
    return ranked.where(F.col("rank") <= best)
