"""A classifier of document quality on random-indexing word vectors.

Every word bucket has a fixed sparse random index vector.  A word's context
vector is the sum of the index vectors of its neighbours over the whole
corpus.  A document is the mean of its words' vectors; a two-layer network
turns it into a probability, calibrated by one temperature on held-back rows.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import SLICE, map_slices, per_text

# Word buckets, dimensions of a vector, non-zero entries of an index vector, and neighbours on each side.
BUCKETS, DIMENSIONS, ENTRIES, WINDOW = 8192, 32, 2, 2
# Rows of the context matrix that travel together while task results are added up.
BLOCK = 512
# Upper bound of the labelled documents that the network is fitted on.
TRAINING_ROWS = 20_000

LETTERS = re.compile(r"[^\W\d_]+")
MARKS = re.compile(r"[^\w\s]{2,}|[^\w\s.,;:!?'\"()-]")


def bucket(unit: str) -> int:
    return zlib.crc32(unit.encode("utf-8", "surrogatepass")) % BUCKETS


# Stands for a word that repeats the one before it.
AGAIN = bucket("<again>")


def word_units(word: str) -> tuple[int, int]:
    """Buckets of a written word: its lower-case letters, and its shape (symbols, capitals or plain)."""
    core = LETTERS.search(word)
    if MARKS.search(word):
        shape = "<marks>"
    elif len(word) > 2 and word.isupper():
        shape = "<capitals>"
    else:
        shape = "<plain>"
    return bucket(core[0].lower() if core else "<none>"), bucket(shape)


def word_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of each distinct word, the word numbers of all texts in a row, and where each text starts."""
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
    words = split.flatten().dictionary_encode()
    distinct = words.dictionary.to_pylist()
    units = np.array([word_units(word) for word in distinct] + [(AGAIN, AGAIN)], np.int64)
    numbers = words.indices.to_numpy().astype(np.int64)
    real = np.array([*map(bool, distinct), True])[numbers]
    starts = np.append(0, np.cumsum(real))[split.offsets.to_numpy() - split.offsets[0].as_py()]
    numbers = numbers[real]
    again = np.flatnonzero(numbers[1:] == numbers[:-1]) + 1
    numbers[np.setdiff1d(again, starts)] = len(units) - 1
    return units, numbers, starts


def index_positions() -> np.ndarray:
    """The non-zero dimensions of every bucket's index vector."""
    return np.random.default_rng(7).integers(0, DIMENSIONS, (BUCKETS, ENTRIES))


def context_counts(texts: pa.Array, positions: np.ndarray) -> np.ndarray:
    """How often each dimension occurs in the neighbourhood of each bucket, as one flat array."""
    units, numbers, starts = word_rows(texts)
    text_of = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    counts = np.zeros(BUCKETS * DIMENSIONS, np.int64)
    for distance in range(1, WINDOW + 1):
        near = np.flatnonzero(text_of[distance:] == text_of[:-distance])
        for centre, neighbour in ((near, near + distance), (near + distance, near)):
            words, others = units[numbers[centre]], units[numbers[neighbour], 0]
            for entry in range(ENTRIES):
                dimension = positions[others, entry]
                for part in range(2):
                    counts += np.bincount(words[:, part] * DIMENSIONS + dimension, minlength=len(counts))
    return counts


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, values in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist()):
            values = np.frombuffer(values, np.int64)
            sums[block] = sums[block] + values if block in sums else values
    if sums:
        yield pa.RecordBatch.from_pydict({"block": pa.array(sums, pa.int32()), "counts": [v.tobytes() for v in sums.values()]})


def fit_word_vectors(docs: DataFrame) -> np.ndarray:
    """Vectors of all word buckets from every text of the corpus.

    Each task sends one partial matrix of fixed size; the partial matrices are
    added up in two steps, so no task receives all of them at once.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        positions, total = index_positions(), np.zeros(BUCKETS * DIMENSIONS, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                total += context_counts(batch.column(0).slice(start, SLICE), positions)
        blocks = total.reshape(-1, BLOCK * DIMENSIONS)
        yield pa.RecordBatch.from_pydict({"block": pa.array(range(len(blocks)), pa.int32()), "counts": [b.tobytes() for b in blocks]})

    schema = "block int, counts binary"
    partial = docs.select("text").mapInArrow(count, schema)
    salted = partial.repartition(F.col("block"), F.pmod(F.spark_partition_id(), F.lit(64)))
    rows = salted.mapInArrow(_add_up, schema).repartition("block").mapInArrow(_add_up, schema).collect()
    counts = np.zeros((BUCKETS // BLOCK, BLOCK * DIMENSIONS))
    for row in rows:
        counts[row.block] = np.frombuffer(row.counts, np.int64)
    contexts = counts.reshape(BUCKETS, DIMENSIONS)
    seen = contexts.sum(1, keepdims=True)
    shares = contexts / np.maximum(seen, 1)
    common = contexts.sum(0) / max(contexts.sum(), 1)
    vectors = np.where(seen > 0, shares - common, 0)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    own = np.zeros_like(vectors)
    np.add.at(own, (np.repeat(np.arange(BUCKETS), ENTRIES), index_positions().ravel()), np.tile([1.0, -1.0], BUCKETS))
    return (vectors + own).astype(np.float32)


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean vector of each text; a text without words has the zero vector."""
    units, numbers, starts = word_rows(texts)
    words = vectors[units].sum(1)
    sums = np.zeros((len(texts), vectors.shape[1]), np.float64)
    for row, (start, end) in enumerate(zip(starts, starts[1:])):
        if end > start:
            sums[row] = words[numbers[start:end]].mean(0)
    return sums


@dataclass
class QualityModel:
    """Word vectors, input scaling, the weights of both layers and the temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        first, first_bias, second, second_bias = self.weights
        return np.tanh((pooled - self.centre) / self.scale @ first + first_bias) @ second + second_bias

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.logits(pool(texts, self.vectors)) / self.temperature)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_network(vectors: np.ndarray, pooled: np.ndarray, labels: np.ndarray, hidden: int = 24, epochs: int = 60) -> QualityModel:
    """Fits the network by Adam and its temperature on a fifth of the rows that training does not see.

    Both classes weigh the same in training; the temperature search also
    shifts the output so that probabilities follow the true class shares.
    Without rows of both classes the model gives the share of label 1.
    """
    random = np.random.default_rng(11)
    size = pooled.shape[1]
    scale = pooled.std(0) + 1e-3 if len(pooled) else np.ones(size)
    centre = pooled.mean(0) if len(pooled) else np.zeros(size)
    weights = [random.normal(0, size**-0.5, (size, hidden)), np.zeros(hidden), np.zeros(hidden), np.zeros(())]
    model = QualityModel(vectors, centre, scale, weights)
    if len(set(labels.tolist())) < 2:
        share = labels.mean() if len(labels) else 0.5
        weights[3] = np.log((share + 0.01) / (1.01 - share))
        return model
    order = random.permutation(len(labels))
    held, used = order[::5], np.setdiff1d(order, order[::5])
    inputs = (pooled - centre) / scale
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(max(epochs, 3000 * 64 // max(len(used), 1))):
        for batch in np.array_split(random.permutation(used), max(1, len(used) // 64)):
            step += 1
            x, y = inputs[batch], labels[batch]
            inner = np.tanh(x @ weights[0] + weights[1])
            error = (sigmoid(inner @ weights[2] + weights[3]) - y) / len(batch)
            back = np.outer(error, weights[2]) * (1 - inner**2)
            gradients = [x.T @ back + 1e-4 * weights[0], back.sum(0), inner.T @ error + 1e-4 * weights[2], error.sum()]
            for k, gradient in enumerate(gradients):
                first[k] = 0.9 * first[k] + 0.1 * gradient
                second[k] = 0.999 * second[k] + 0.001 * gradient**2
                weights[k] = weights[k] - 0.005 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    logits, truth = model.logits(pooled[held]), labels[held]

    def loss(temperature: float) -> float:
        p = np.clip(sigmoid(logits / temperature), 1e-7, 1 - 1e-7)
        return -(truth * np.log(p) + (1 - truth) * np.log(1 - p)).mean()

    model.temperature = float(min(np.geomspace(0.5, 20, 60), key=loss))
    return model


def fit_quality_model(corpus: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Word vectors from all texts of ``corpus``; the network from at most ``rows`` of its documents with a label.

    ``labels`` has doc_id and quality (0 or 1).  Documents are chosen in the
    order of a hash of their id; ids with contradicting labels are left out.
    """
    vectors = fit_word_vectors(corpus)
    agreed = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("label"), F.max("quality").alias("other"))
    chosen = agreed.where("label = other").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).select("doc_id", "label")

    def build() -> Callable[[pa.RecordBatch], Iterator[dict]]:
        return lambda batch: iter([{"doc_id": batch.column(0), "label": batch.column(1), "pooled": pool(batch.column(2), vectors).tolist()}])

    texts = corpus.join(F.broadcast(chosen), "doc_id").select(F.col("doc_id").cast("long"), F.col("label").cast("int"), "text")
    pooled = map_slices(texts, build, "doc_id long, label int, pooled array<double>")
    sample = pooled.groupBy("doc_id").agg(F.min("label").alias("label"), F.min("pooled").alias("pooled")).orderBy("doc_id").collect()
    features = np.array([row.pooled for row in sample]).reshape(-1, DIMENSIONS)
    return fit_network(vectors, features, np.array([row.label for row in sample], float))


def score(model: QualityModel) -> Callable[[Column], Column]:
    """Column function giving the probability that a text is of good quality; NULL counts as empty."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [model.probabilities(batch.slice(start, SLICE)) for start in range(0, len(batch), SLICE)]
            yield pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "double").asNondeterministic()
