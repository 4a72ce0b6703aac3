"""Near-duplicate vectors by randomly rotated binary codes.

A random rotation spreads a vector evenly over all dimensions; the signs of
the rotated vector are its code, and its inner product with its own code is
the stored correction factor.  Code and factor give an unbiased estimate of a
pair's cosine with a known error, so the exact cosine is only computed for
pairs whose confidence interval reaches the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.blocks import pair_blocks
from tessera.llm.texts import map_slices
from tessera.operators.components import connected_components
from tessera.session import cut_lineage

# Standard errors that a pair's estimate may lie below the threshold and still be computed exactly.
CONFIDENCE = 4.5
# Share of links at the threshold that may miss every common bucket.
MISSED = 1e-4
# Vectors compared with one another in one block, and the wanted number in a bucket.
BLOCK, BUCKET = 1024, 256
# Pairs whose exact cosine is computed at a time.
PAIRS = 50_000


def rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every process."""
    q, r = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def bucket_plan(rows: int, size: int, threshold: float) -> tuple[int, int]:
    """Bits of a bucket key, and number of tables.

    More rows take more bits a key, and more tables so that two vectors at the
    threshold share a bucket of some table with probability 1 - ``MISSED``.
    """
    bits = min(size, max(1, math.ceil(math.log2(max(2, rows / BUCKET)))))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - agree))


def bucket_planes(size: int, bits: int, tables: int) -> np.ndarray:
    """Random directions whose signs are the key bits, the same in every process.

    Every bit of every table has a direction of its own, drawn independently:
    a pair that differs in one table is as likely as any other to meet in the next.
    """
    return np.random.default_rng([size, bits]).normal(size=(size, tables * bits))


def bucket_keys(vectors: np.ndarray, planes: np.ndarray, tables: int) -> np.ndarray:
    """The bucket key of each vector in each table, as bytes: vectors x tables x bytes."""
    return np.packbits((vectors @ planes > 0).reshape(len(vectors), tables, -1), axis=2)


def encode_vectors(vectors: DataFrame, plan: dict[int, tuple[int, int]]) -> DataFrame:
    """One row per vector and table: id, n, label, vector, size, table, bucket, and the vector's keys in all tables."""

    def build():
        planes = {size: bucket_planes(size, *shape) for size, shape in plan.items()}

        def one(batch: pa.RecordBatch) -> Iterator[dict]:
            rows = batch.to_pydict()
            for size, (_, tables) in plan.items():
                at = [k for k, vector in enumerate(rows["vector"]) if len(vector) == size]
                if not at:
                    continue
                keys = bucket_keys(np.array([rows["vector"][k] for k in at], float), planes[size], tables)
                columns = {name: [rows[name][k] for k in at] for name in ("id", "n", "label", "vector")}
                columns |= {"size": [size] * len(at), "keys": [key.tobytes() for key in keys]}
                for table in range(tables):
                    yield columns | {"table": [table] * len(at), "bucket": [key.tobytes() for key in keys[:, table]]}

        return one

    schema = "id long, n long, label string, vector array<double>, size int, keys binary, table int, bucket binary"
    return map_slices(vectors, build, schema)


def link_block(vectors: np.ndarray, weights: np.ndarray, parts: np.ndarray, earlier: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Weight of the vectors linked with each vector of a block, and the first row of its local component.

    ``earlier`` has the vectors' keys in the tables before this one; pairs that
    share one of them were counted there.
    """
    size = vectors.shape[1]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    turned = unit @ rotation(size)
    codes = np.where(turned > 0, 1.0, -1.0) / math.sqrt(size)
    factor = (codes * turned).sum(1)
    error = np.sqrt(np.maximum(0, 1 - factor**2) / factor**2 / max(1, size - 1))
    reaches = (turned @ codes.T) / factor + CONFIDENCE * error >= threshold
    across = parts[:, None] != parts[None, :] if len(set(parts.tolist())) > 1 else True
    first, second = np.nonzero(np.triu(reaches | reaches.T, 1) & across)
    links, roots = np.zeros(len(vectors), np.int64), np.arange(len(vectors))
    kept = []
    for start in range(0, len(first), PAIRS):
        a, b = first[start : start + PAIRS], second[start : start + PAIRS]
        near = (unit[a] * unit[b]).sum(1) >= threshold
        a, b = a[near], b[near]
        for table in range(earlier.shape[1]):
            new = (earlier[a, table] != earlier[b, table]).any(1)
            a, b = a[new], b[new]
        kept.append((a, b))
    if kept:
        a, b = map(np.concatenate, zip(*kept))
        np.add.at(links, a, weights[b])
        np.add.at(links, b, weights[a])
        while True:
            before = roots.copy()
            np.minimum.at(roots, a, roots[b])
            np.minimum.at(roots, b, roots[a])
            roots = roots[roots]
            if (roots == before).all():
                break
    return links, roots


def link_vectors(embeddings: DataFrame, threshold: float = 0.98) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Only vectors of the same label are compared.  Rows with a NULL label, and
    vectors that are NULL, zero or hold NULL or non-finite components, link
    with nothing.  Equal vectors are compared once and counted as often as
    they occur.
    """
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("vector")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = F.coalesce(F.col("label").isNotNull() & finite, F.lit(False))
    rows = cut_lineage(rows.withColumn("usable", usable))
    same = rows.where("usable").groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("n"))
    classes = cut_lineage(same)
    sizes = classes.groupBy("label", F.size("vector").alias("size")).count().groupBy("size").agg(F.max("count").alias("rows")).collect()
    plan = {row["size"]: bucket_plan(row["rows"], row["size"], threshold) for row in sizes}
    bucketed = encode_vectors(classes.select("id", "n", "label", "vector"), plan)
    keys = ["label", "size", "table", "bucket"]

    def compare(block: pa.Table) -> pa.Table:
        ids = block["id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        vectors = block["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[order]
        size, table = block["size"][0].as_py(), block["table"][0].as_py()
        earlier = np.frombuffer(b"".join(block["keys"].to_pylist()), np.uint8).reshape(len(ids), plan[size][1], -1)[order, :table]
        links, roots = link_block(vectors, block["n"].to_numpy()[order], block["part"].to_numpy()[order], earlier, threshold)
        found = links > 0
        return pa.table({"a": ids[order][found], "b": ids[order][roots[found]], "links": links[found]})

    blocks = pair_blocks(bucketed, keys, "id", BLOCK)
    found = cut_lineage(blocks.groupBy(*keys, "low", "high").applyInArrow(compare, "a long, b long, links long"))
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    summary = classes.join(counts, "id", "left").join(connected_components(found.select("a", "b")), "id", "left")
    summary = summary.select(
        "label", "vector", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    alone = rows.where("NOT usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    linked = rows.where("usable").join(summary, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
