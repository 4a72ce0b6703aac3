"""Near-duplicate documents by similarity sketches of their word shingles.

The sketch throws every shingle into bins, round after round, until each bin
holds a value: a long text fills all bins in one or two rounds, and a last
series of rounds fills any bin that is still empty.  Documents that agree on a
band of bins are candidates, and links are confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.blocks import pair_blocks
from tessera.llm.texts import SLICE, map_slices
from tessera.operators.components import connected_components
from tessera.session import cut_lineage, work_dir

# Bins of a sketch, in bands of so many bins: a pair at 80 % similarity shares a band with probability 0.99995.
BINS, BAND = 125, 5
# Bins of the finer sketches that decide which remaining pairs are worth a full comparison, and how far such an
# estimate may lie below the threshold: four standard errors.
FINE_BINS, SLACK = 1000, 0.05
# Documents verified against one copy of their pivot, and compared with one another in one block.
STAR, BLOCK = 256, 512
# Pivots that each document of a large group is compared with.
PIVOTS = 3

EMPTY = np.uint64(2**64 - 1)
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit integers evenly over their range."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of every text's runs of ``words`` words, with A-Z in lower case.

    A shorter text is one shingle; a text without words has none.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    offsets = split.offsets.to_numpy()
    coded = split.flatten().dictionary_encode()
    hashes = pd.util.hash_array(np.array(coded.dictionary.to_pylist(), object), categorize=False) if len(coded.dictionary) else np.zeros(0, np.uint64)
    numbers = coded.indices.to_numpy()
    all_words = hashes[numbers]
    real = np.array([word != "" for word in coded.dictionary.to_pylist()], bool)[numbers] if len(numbers) else np.zeros(0, bool)
    sets = []
    for start, end in zip(offsets - offsets[0], offsets[1:] - offsets[0]):
        own = all_words[start:end][real[start:end]]
        if not len(own):
            sets.append(own)
            continue
        width = min(words, len(own))
        total = own[: len(own) - width + 1].copy()
        for k in range(1, width):
            total = total * FACTOR + own[k : len(own) - width + 1 + k]
        sets.append(np.unique(mix(total + np.uint64(width))))
    return sets


def sketch(sets: list[np.ndarray], bins: int = BINS) -> np.ndarray:
    """One row of ``bins`` values per set; two sets agree on a value with the probability of their similarity.

    Empty sets keep empty rows.
    """
    table = np.full((len(sets), bins), EMPTY, np.uint64)
    flat = table.reshape(-1)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    items = np.concatenate([*sets, np.zeros(0, np.uint64)])
    for turn in range(2 * bins):
        if not len(items):
            break
        value = mix(items + np.uint64((turn + 1) * int(FACTOR) % 2**64))
        if turn < bins:
            place = (value >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)
        else:
            place = np.full(len(items), turn - bins, np.uint64)
        ranked = (np.uint64(turn) << np.uint64(32)) | (value & np.uint64(0xFFFFFFFF))
        np.minimum.at(flat, owner * bins + place.astype(np.int64), ranked)
        waiting = (table == EMPTY).any(1)[owner]
        owner, items = owner[waiting], items[waiting]
    return table


def sketch_documents(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, digest of the shingle set, and band keys."""

    def build():
        def one(batch: pa.RecordBatch) -> Iterator[dict]:
            sets = shingle_sets(batch.column(1), words)
            table = sketch(sets)
            bands = np.zeros((len(sets), BINS // BAND), np.uint64)
            for k in range(BAND):
                bands = mix(bands * FACTOR + table[:, k::BAND])
            yield {
                "doc_id": batch.column(0),
                "n_shingles": [len(s) for s in sets],
                "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                "bands": list(bands.view(np.int64)),
            }

        return one

    schema = "doc_id long, n_shingles long, digest binary, bands array<long>"
    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), build, schema)


def confirm(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose shingle sets overlap by at least ``percent`` of their union.

    The texts of all ``b`` with the same ``a`` travel to tasks in groups of
    about ``STAR``, each led by one copy of the text of ``a``.
    """
    stars = pairs.groupBy("a").agg(F.ceil(F.count("*") / STAR).cast("int").alias("groups"))
    members = pairs.join(stars, "a").select("a", F.pmod(F.xxhash64("b"), F.col("groups")).cast("int").alias("part"), F.col("b").alias("id"), F.lit(1).alias("place"))
    leaders = stars.select("a", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("part"), F.col("a").alias("id"), F.lit(0).alias("place"))
    wanted = members.unionByName(leaders).join(texts.withColumnRenamed("doc_id", "id"), "id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, leader = None, []
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                rows = batch.slice(start, SLICE)
                a, part, ids, place = (rows.column(k).to_pylist() for k in range(4))
                found = []
                for k, own in enumerate(shingle_sets(rows.column(4), words)):
                    if (a[k], part[k]) != key:
                        key, leader = (a[k], part[k]), []
                    if place[k] == 0:
                        leader.append(own)
                        continue
                    for other in leader:
                        common = len(np.intersect1d(own, other, assume_unique=True))
                        if common and 100 * common >= percent * (len(own) + len(other) - common):
                            found.append((a[k], ids[k]))
                yield pa.RecordBatch.from_pydict({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})

    led = wanted.repartition("a", "part").sortWithinPartitions("a", "part", "place").select("a", "part", "id", "place", "text")
    return led.mapInArrow(compare, "a long, b long")


def fine_sketches(texts: DataFrame, words: int) -> DataFrame:
    """id, n_shingles and a sketch of ``FINE_BINS`` bytes of each text."""

    def build():
        def one(batch: pa.RecordBatch) -> Iterator[dict]:
            sets = shingle_sets(batch.column(1), words)
            short = mix(sketch(sets, FINE_BINS)).astype(np.uint8)
            yield {"id": batch.column(0), "n_shingles": [len(s) for s in sets], "sketch": [row.tobytes() for row in short]}

        return one

    return map_slices(texts.select("doc_id", "text"), build, "id long, n_shingles long, sketch binary")


def open_pairs(members: DataFrame, bands: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs that share a band but no component yet, and whose sketches allow the wanted similarity.

    ``bands`` has all band keys of each id, so that a pair only comes from the first band it shares.
    """
    keys = ["band", "key"]
    mixed = members.groupBy(*keys).agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select(*keys)
    unsettled = cut_lineage(members.join(mixed, keys))
    compared = texts.join(unsettled.select(F.col("id").alias("doc_id")).distinct(), "doc_id")
    details = fine_sketches(compared, words).join(bands, "id")
    blocks = pair_blocks(unsettled.join(details, "id"), keys, "id", BLOCK)

    def compare(block: pa.Table) -> pa.Table:
        ids, component, sizes, parts = (block[name].to_numpy() for name in ("id", "component", "n_shingles", "part"))
        sketches = np.frombuffer(b"".join(block["sketch"].to_pylist()), np.uint8).reshape(len(ids), -1)
        across = len(set(parts.tolist())) > 1
        earlier = block["bands"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[:, : block["band"][0].as_py()]
        a, b = [], []
        for k in range(len(ids) - 1):
            rest = slice(k + 1, None)
            near = (component[rest] != component[k]) & (100 * np.minimum(sizes[rest], sizes[k]) >= percent * np.maximum(sizes[rest], sizes[k]))
            near &= (parts[rest] != parts[k]) | (not across)
            at = np.flatnonzero(near) + k + 1
            at = at[(sketches[at] == sketches[k]).mean(1) >= percent / 100 - SLACK]
            at = at[(earlier[at] != earlier[k]).all(1)]
            a.append(np.minimum(ids[at], ids[k]))
            b.append(np.maximum(ids[at], ids[k]))
        return pa.table({"a": np.concatenate([*a, np.zeros(0, np.int64)]), "b": np.concatenate([*b, np.zeros(0, np.int64)])})

    return blocks.groupBy(*keys, "low", "high").applyInArrow(compare, "a long, b long")


def link_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked where their sets of ``words``-word shingles overlap by
    at least ``percent`` of their union; ``component_id`` is the smallest id
    reachable by links.  NULL texts and texts without words link with nothing.

    Documents with equal sets are joined first.  The others are compared with
    a few pivots of each band they share, which settles groups of copies
    without comparing all their pairs; only pairs that still lie in different
    components are then looked at one by one.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "sketches")
    sketch_documents(docs, words).write.parquet(path)
    sketches = spark.read.parquet(path)
    classes = sketches.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("id"), F.min("bands").alias("bands"))
    members = classes.select("id", F.posexplode("bands").alias("band", "key"))
    shared = members.groupBy("band", "key").count().where("count > 1").select("band", "key")
    members = cut_lineage(members.join(shared, ["band", "key"]))

    series = F.pmod("band", F.lit(PIVOTS))
    pivots = members.groupBy("band", "key").agg(F.min_by("id", F.struct(F.when(series == 0, F.lit(0)).otherwise(F.xxhash64("id", series)), F.col("id"))).alias("pivot"))
    stars = members.join(pivots, ["band", "key"]).where("id <> pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct()
    texts_path = work_dir(spark, "candidates")
    wanted = members.select(F.col("id").alias("doc_id")).distinct()
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(wanted, "doc_id").write.parquet(texts_path)
    texts = spark.read.parquet(texts_path)

    links = cut_lineage(confirm(cut_lineage(stars), texts, words, percent))
    components = connected_components(links)
    settled = members.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    rest = cut_lineage(open_pairs(settled, classes.select("id", "bands"), texts, words, percent))
    if not rest.isEmpty():
        components = connected_components(links.unionByName(confirm(rest, texts, words, percent)))

    joined = sketches.select("doc_id", "n_shingles", "digest").join(classes.select("digest", "id"), "digest", "left").join(components, "id", "left")
    component = F.coalesce("component", "id", "doc_id")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns: the one with the smallest doc_id.

    Rows are told apart by a key of their own, which is written with them, so
    repeated and NULL ids neither save a copy nor drop another text.
    """
    path = work_dir(docs.sparkSession, "rows")
    row = "_row" + "_" * max(map(len, docs.columns))
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    groups = link_documents(rows.select(F.col(row).alias("doc_id"), "text"), words, percent).select(F.col("doc_id").alias(row), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row))
    kept = rows.select(row, "doc_id").join(groups, row).groupBy("component_id").agg(first.alias("first")).select(F.col("first")[row].alias(row))
    return rows.join(kept, row, "left_semi").select(*docs.columns)
