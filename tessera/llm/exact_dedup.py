"""Exact deduplication as a stream whose memory of texts never expires.

Documents arrive as files.  For every text seen, the stream keeps one entry on
disk, under the text's digest: which copy stays, where its content lies and
how many copies there are.  A run reads only files that are new since the one
before it.  Copies are combined inside each task before they travel, so a text
that makes up a third of all documents is no burden to anyone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.session import cut_lineage, state_on_disk


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _kept_copy() -> list[Column]:
    return [F.col("keep.doc_id").alias("keep_id"), F.col("keep.file").alias("keep_file"), F.col("keep.row").alias("keep_row")]


def remember_texts(
    spark: SparkSession, source: str, schema: StructType, store: str, digest: Callable[[Column], Column] = sha256, files_per_batch: int | None = None
) -> DataFrame:
    """Take in all files below ``source`` that earlier runs have not seen; returns the entries of all texts.

    ``store`` is a folder shared by the cluster; the next run continues from
    it.  An entry has ``digest, group_size, keep_id`` (the largest ``doc_id``)
    and ``keep_file, keep_row`` (where that document lies).
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A pattern, since a stream does not take the path of a single file.
    rows = reader.parquet(source + "*").select(
        digest(F.coalesce("text", F.lit(""))).alias("digest"),
        F.struct("doc_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("copy"),
    )
    entries = rows.groupBy("digest").agg(F.count("*").alias("group_size"), F.max("copy").alias("keep"))

    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{store}/entries/batch={batch}")

    with state_on_disk(spark):
        stream = entries.writeStream.outputMode("update").option("checkpointLocation", f"{store}/progress").trigger(availableNow=True)
        stream.foreachBatch(write).start().awaitTermination()
    # An entry that changed in several batches counts as it was last.
    written = spark.read.parquet(f"{store}/entries").groupBy("digest").agg(F.max("group_size").alias("group_size"), F.max_by("keep", "group_size").alias("keep"))
    return written.select("digest", "group_size", *_kept_copy())


def deduplicate(spark: SparkSession, source: str, store: str, digest: Callable[[Column], Column] = sha256, files_per_batch: int | None = None) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256, keep_file, keep_row`` of every document in ``source``.

    Of equal texts the document with the largest ``doc_id`` stays; of repeated
    rows one stays.  A NULL text counts as empty, and a NULL ``doc_id`` as
    smaller than any other.  Equal digests alone decide nothing: the whole
    texts of all copies are compared, and texts that only share a digest stay
    apart.
    """
    table = spark.read.parquet(source)
    entries = remember_texts(spark, source, table.schema, store, digest, files_per_batch)
    whole = F.coalesce("text", F.lit(""))
    docs = table.select(
        "doc_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"),
        whole.alias("text"), digest(whole).alias("digest"), F.sha2(whole, 256).alias("text_sha256"),
    )
    # One copy of each text leaves a task, however many it holds.
    texts = docs.select("digest", "text").distinct().groupBy("digest").agg(F.count("*").alias("texts"))
    shared = cut_lineage(texts.where("texts > 1").select("digest"))
    found = docs.drop("text").join(entries, "digest", "left")
    if not shared.isEmpty():
        apart = docs.join(shared, "digest", "left_semi")
        groups = apart.groupBy("text").agg(F.count("*").alias("group_size"), F.max(F.struct("doc_id", "file", "row")).alias("keep"))
        groups = groups.select("text", "group_size", *_kept_copy())
        found = found.join(shared, "digest", "left_anti").unionByName(apart.join(groups, "text").drop("text"))
    kept = (F.col("file") == F.col("keep_file")) & (F.col("row") == F.col("keep_row"))
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256", "keep_file", "keep_row")
