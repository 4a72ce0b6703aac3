"""Licence lookup by canonical digest.

A text is brought into a canonical form in which spelling, punctuation,
layout and copyright lines no longer matter; the digest of that form is
hash-joined with the digests of known licence texts.  Both whole documents and
single lines (short notices) are looked up, always as entire texts.
"""

from __future__ import annotations

from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Notices that are used on a line of their own, by licence.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Released under the MIT License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
]

# Spellings that licence texts use for the same thing, and the form that replaces them; a gap may be a line break.
EQUIVALENT = [
    ("licence", "license"),
    ("acknowledgement", "acknowledgment"),
    (r"\bnon([ \n]+)infringement", "$1noninfringement"),
    (r"\bsub([ \n]+)license", "$1sublicense"),
    (r"\bcopyright([ \n]+)holder", "copyright$1owner"),
    (r"\bversion([ \n]+)([0-9]+)[ \n]+0\b", "version$1$2"),
    (r"\bhttps\b", "http"),
]

# A line that says who holds the copyright: after the word comes a sign, a year, a placeholder or a name.  Lines of a
# licence that merely begin with the word, such as "copyright notice", are none, nor are list items marked (c).
STATEMENT = (
    r"(?m)^[ \t/*#;-]*(?:"
    r"(?i:copyright)[ \t:]*(?:(?i:by)[ \t]+)?(?:\([cC]\)|©|[<\[{]|[0-9]{4}|"
    r"(?!(?i:and|or|in|of|on|to|is|as|the[ \t]+(?:above|work|software)|notices?|holders?|owners?|owned|ownership|licen[sc]\w*|laws?|acts?|treat\w+|"
    r"interests?|permissions?|statements?|rights?|protect\w*|disclaimers?|infring\w*|claims?|doctrines?|status|for|from|with|by)\b)\p{Lu})"
    r"|(?:\([cC]\)|©)[ \t]*(?:(?i:copyright)\b|[<\[{]|[^\n]*\b(?:19|20)[0-9]{2}\b)"
    r"|©|(?i:all rights reserved)[. \t\r]*$"
    r").*$"
)

# Ends the terms of the licences that go on with advice on how to use them, which many copies leave out.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def canonical(text: Column) -> Column:
    """Lower-case words separated by single spaces, line by line, without copyright statements; NULL counts as empty."""
    plain = F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), STATEMENT, ""))
    plain = F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " ")
    return reduce(lambda done, pair: F.regexp_replace(done, *pair), EQUIVALENT, plain)


def digest(canonical_text: Column) -> Column:
    """Digest of a canonical text whatever its line breaks; NULL where nothing is left."""
    words = F.trim(F.regexp_replace(canonical_text, r"[ \n]+", " "))
    return F.when(words != "", F.md5(words))


def known_licenses(spark: SparkSession, more: list[tuple[str, str]] = ()) -> DataFrame:
    """license_id and digest of the licence texts and notices shipped here and of ``more`` (license_id, text) pairs."""
    folder = Path(__file__).with_name("license_texts")
    texts = [(path.stem, path.read_text(encoding="utf-8")) for path in sorted(folder.glob("*.txt"))]
    texts += [(name, text[: text.index(END_OF_TERMS) + len(END_OF_TERMS)]) for name, text in texts if END_OF_TERMS in text]
    table = spark.createDataFrame([*texts, *NOTICES, *more], "license_id string, text string")
    return table.select("license_id", digest(canonical(F.col("text"))).alias("digest")).groupBy("digest").agg(F.min("license_id").alias("license_id"))


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_digest, license_id of the whole text, and notice_ids of its lines.

    ``known`` comes from :func:`known_licenses`; it holds one short row per
    licence text and is broadcast, so documents are not shuffled.  A text that
    is NULL, empty or without words has a NULL digest and no licence.
    """
    notices = F.create_map(*(F.lit(value) for row in known.collect() for value in (row.digest, row.license_id)))
    plain = docs.select("doc_id", canonical(F.col("text")).alias("plain"))
    lines = F.transform(F.split("plain", r"\n[ \n]*"), digest)
    found = F.transform(F.filter(lines, lambda line: line.isNotNull()), lambda line: F.try_element_at(notices, line))
    return (
        plain.withColumn("digest", digest(F.col("plain")))
        .join(F.broadcast(known), "digest", "left")
        .select(
            "doc_id",
            F.col("digest").alias("text_digest"),
            "license_id",
            F.sort_array(F.array_distinct(F.filter(found, lambda name: name.isNotNull()))).alias("notice_ids"),
        )
    )
