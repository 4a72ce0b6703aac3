"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the input tables.  Its result is written as Parquet and read
again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import packing, pii, quality_classifier, quality_rules, queries, text_dedup
from tessera.session import work_dir


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop word lists, symbol soup, repeated text and texts of a few words."""
    return quality_rules.keep_prose(docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, fitted on the labelled input documents, holds for bad."""
    labels = queries.read(spark, sf_dir, "labels").where(~queries.held_out(F.col("doc_id")))
    model = quality_classifier.fit_quality_model(queries.read(spark, sf_dir, "documents"), labels)
    return docs.where(quality_classifier.score(model)(F.col("text")) >= 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return text_dedup.keep_one_of_each(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return pii.redact_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and cut them into training sequences."""
    return packing.pack(docs, queries.vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_prose),
    ("quality classifier", keep_good_quality),
    ("near-duplicates", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed sequences."""
    base = work_dir(spark, "corpus")
    docs = queries.read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
