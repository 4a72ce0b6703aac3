"""Whole jobs over a folder of tables."""

import corpus_pipeline
from tessera.llm import queries
from pyspark.sql import functions as F


def test_jobs_cover_all_documents(spark, small):
    docs = queries.read(spark, small, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    copies = queries.drop_exact_copies(spark, small)
    assert copies.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    expected = docs.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    both = copies.join(docs, "doc_id").join(expected, ["text", "keep_id", "group_size"])
    assert both.where("kept = (doc_id = keep_id)").count() == docs.count() == copies.count()
    found = queries.search_documents(spark, small)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert found.agg(F.max("rank")).first()[0] == 10
    assert queries.group_spelling_variants(spark, small).where("form IS NULL AND root <> word").count() == 0


def test_pipeline_packs_what_its_stages_keep(spark, small):
    packed = corpus_pipeline.run(spark, small)
    kept = packed.select(F.explode("pieces.doc_id").alias("doc_id")).distinct()
    docs = queries.read(spark, small, "documents")
    assert 0 < kept.count() < docs.count() and kept.join(docs, "doc_id", "left_anti").count() == 0
