"""Packing of tokenised documents into training sequences of a fixed length.

All documents form one long token stream that is cut every ``length`` tokens,
so only the last sequence can be short.  Each task counts the tokens before
each of its documents; a running sum over the task totals then gives every
document its place in the stream without sorting or moving token data.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.texts import map_slices
from tessera.llm.word_bpe import byte_characters, read_spec
from tessera.session import work_dir

SEQUENCE_LENGTH = 2048
# Marks the end of every document.
END_OF_DOCUMENT = 1

# The split of a text into pieces that byte-level vocabularies of this family were made with.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_bpe(spec: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a ``tokenizers`` JSON file, whose ids are also its merge ranks."""
    data = json.loads(spec)
    special = {token["content"]: token["id"] for token in data["added_tokens"]}
    byte_of = {char: byte for byte, char in enumerate(byte_characters())}
    ranks = {bytes(map(byte_of.__getitem__, token)): number for token, number in data["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def tokenise(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every document with its place among the documents of its task.

    Columns: doc_id, ids (little-endian 32-bit, closed by ``END_OF_DOCUMENT``),
    n_tokens, task, and before: tokens of earlier documents of the same task.
    A NULL text counts as empty.
    """
    spec = read_spec(vocabulary)

    def build():
        bpe, end = byte_bpe(spec), END_OF_DOCUMENT.to_bytes(4, "little")
        task, total = TaskContext.get().partitionId(), 0

        def one(batch: pa.RecordBatch) -> Iterator[dict]:
            nonlocal total
            ids = [bpe.encode_to_numpy(text or "", allowed_special="all").astype("<u4").tobytes() + end for text in batch.column(1).to_pylist()]
            lengths = [len(value) // 4 for value in ids]
            before = []
            for length in lengths:
                before.append(total)
                total += length
            yield {"doc_id": batch.column(0), "ids": ids, "n_tokens": lengths, "task": [task] * len(ids), "before": before}

        return one

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), build, "doc_id long, ids binary, n_tokens long, task int, before long")


def cut_into_pieces(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """One row per piece of a document: where it starts there, and its sequence and offset.

    Columns: doc_id, start, length, ids, doc_tokens, sequence_id, offset.  The
    tokens are written once to the shared work folder, so texts are tokenised
    only once.  The table of task totals has one small row per task and is
    broadcast.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "tokens")
    tokenise(docs, vocabulary).write.option("compression", "zstd").parquet(path)
    tokens = spark.read.parquet(path)
    totals = tokens.groupBy("task").agg(F.sum("n_tokens").alias("total"))
    earlier = F.sum("total").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("task", F.coalesce(earlier, F.lit(0)).alias("task_start"))
    placed = tokens.join(F.broadcast(offsets), "task").withColumn("at", F.col("task_start") + F.col("before"))
    pieces = F.expr(
        f"""transform(sequence(at div {length}, (at + n_tokens - 1) div {length}), s -> named_struct(
            'start', greatest(0L, s * {length} - at),
            'length', least(n_tokens, (s + 1) * {length} - at) - greatest(0L, s * {length} - at),
            'ids', substring(ids, cast(4 * greatest(0L, s * {length} - at) + 1 as int), cast(4 * (least(n_tokens, (s + 1) * {length} - at) - greatest(0L, s * {length} - at)) as int)),
            'sequence_id', s,
            'offset', greatest(0L, at - s * {length})))"""
    )
    cut = placed.select("doc_id", F.col("n_tokens").alias("doc_tokens"), F.explode(pieces).alias("piece"))
    return cut.select("doc_id", "piece.start", "piece.length", "piece.ids", "doc_tokens", "piece.sequence_id", "piece.offset")


def pack(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """One row per sequence: sequence_id, n_tokens, its doc_ids in order, its pieces, and its ids.

    ``pieces`` tells where each document lies: doc_id, start (in the document),
    offset (in the sequence) and length, in tokens.  The ids alone cannot tell,
    as ``END_OF_DOCUMENT`` may also be an ordinary token.  A sequence holds at most ``length`` pieces, which bounds each group.
    """
    pieces = cut_into_pieces(docs, vocabulary, length)
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), F.sort_array(F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))).alias("pieces")
    )
    return grouped.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.transform("pieces", lambda piece: F.struct(*(piece[name].alias(name) for name in ("doc_id", "start", "offset", "length")))).alias("pieces"),
        F.unhex(F.array_join(F.transform("pieces.ids", F.hex), "")).alias("ids"),
    )
