"""Jobs over a folder of tables: each applies one operator to its whole table.

Every function takes the session and the folder that holds ``documents``,
``embeddings``, ``conversations`` and ``labels`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import exact_dedup, lexical_search, licenses, packing, pii, quality_classifier, quality_rules, sharding, spelling, text_dedup, vector_dedup, word_bpe
from tessera.session import work_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for evaluation: a third of all ids, by their checksum."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality of every document, from labels of documents that are not held out."""
    docs = read(spark, folder, "documents")
    labels = read(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    model = quality_classifier.fit_quality_model(docs, labels)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_classifier.score(model)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal bytes in which equal texts stay together."""
    sharded = sharding.shard_documents(read(spark, folder, "documents"), shards=8)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in training sequences of 2048 tokens."""
    pieces = packing.cut_into_pieces(read(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def assess_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, divergence from the language's histograms and verdict of every document."""
    return quality_rules.assess_documents(read(spark, folder, "documents"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence of every document's whole text and of its notice lines."""
    return licenses.scan_licenses(read(spark, folder, "documents"), licenses.known_licenses(spark))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's word-level token ids and of the text they decode to."""
    coded = word_bpe.encode_and_decode(read(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Number and position of personal data in every document."""
    found = pii.find_personal_data(read(spark, folder, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def link_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicate vectors of the same label."""
    return vector_dedup.link_vectors(read(spark, folder, "embeddings"), threshold=0.98)


def link_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return text_dedup.link_documents(read(spark, folder, "documents"), words=4, percent=80)


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return lexical_search.search(read(spark, folder, "documents"), read(spark, folder, "benchmark"), best=10)


def drop_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Of equal texts, which document stays."""
    found = exact_dedup.deduplicate(spark, f"{folder}/documents.parquet", work_dir(spark, "exact-dedup"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def group_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The usual form of every word and the number of words near it."""
    return spelling.group_variants(read(spark, folder, "documents"))
