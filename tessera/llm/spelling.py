"""Grouping of spelling variants: words that differ by one letter, found exactly.

All words form two tries, one read forwards and one backwards, whose nodes are
numbered.  A pair of a forward and a backward node stands for a beginning and
an ending.  Every word is filed under the pairs that leave out one of its
letters, and under those that leave out none.  Two words differ by one
replaced letter if they meet with one letter left out each, and by one
inserted letter if one of them leaves out none.  Words that meet share all
letters but one, so no more of them meet than there are letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage

LETTERS = r"[A-Za-zÀ-ÿ]"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Numbers of words and nodes start anew in every part of the sorted words, this far apart.
_PART = 1 << 40


def shared_length(a: str, b: str) -> int:
    """Number of letters with which both words begin."""
    length = min(len(a), len(b))
    return next((k for k in range(length) if a[k] != b[k]), length)


class TrieNumbers:
    """Numbers the nodes on the path of each word, given in sorted order; words share the nodes of a common beginning."""

    def __init__(self, first_number: int) -> None:
        self.next, self.word, self.path = first_number, "", []

    def path_of(self, word: str, known: tuple[str, list[int]] = ("", [])) -> list[int]:
        """Nodes of all beginnings of ``word``, the empty one first; ``known`` is a later word whose path is numbered already."""
        path = self.path[: shared_length(self.word, word) + 1]
        later = known[1][: shared_length(known[0], word) + 1]
        path = max(path, later, key=len)
        fresh = len(word) + 1 - len(path)
        path = path + list(range(self.next, self.next + fresh))
        self.next += fresh
        self.word, self.path = word, path
        return path


def number_trie(words: DataFrame) -> DataFrame:
    """``number, word, path``: each word's place in the order of all words, and the trie nodes on its path.

    ``words`` holds distinct strings in the column ``word``.  They are sorted
    into parts, each numbered by one task.  Nodes that reach across parts lie
    on the path of the first word of a part; these few paths are numbered
    before and known to all tasks.
    """
    parts = cut_lineage(words.select("word").repartitionByRange("word").sortWithinPartitions("word"))
    firsts = parts.groupBy(F.spark_partition_id().alias("part")).agg(F.min("word").alias("word")).orderBy("part").collect()
    across = TrieNumbers(0)
    paths = {row.part: (row.word, across.path_of(row.word)) for row in firsts}
    following = {row.part: paths[after.part] for row, after in zip(firsts, firsts[1:])}
    schema = pa.schema([("number", pa.int64()), ("word", pa.string()), ("path", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        start = (part + 1) * _PART
        trie = TrieNumbers(start)
        known = following.get(part, ("", []))
        for batch in batches:
            values = batch.column("word").to_pylist()
            if trie.word == "" and values:
                trie.word, trie.path = paths[part]
            columns = [range(start, start + len(values)), values, [trie.path_of(word, known) for word in values]]
            start += len(values)
            yield pa.RecordBatch.from_arrays([pa.array(column, f.type) for column, f in zip(columns, schema)], schema=schema)

    return parts.mapInArrow(run, "number long, word string, path array<long>")


def count_words(docs: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """``word, n``: how often each word occurs in all texts.

    One occurrence in 31, chosen by document and word, lacks a letter, as typing
    slips do; so variants of every common word are known.
    """
    runs = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc"), F.explode(F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{min_length},}}"), F.lit(0))).alias("run"))
    runs = runs.select("doc", F.translate("run", CAPITALS, SMALL).alias("run"))
    runs = runs.withColumn("h", F.crc32(F.concat("doc", F.lit(":"), "run").cast("binary")))
    at = (F.col("h") % F.length("run")).cast("int")
    shorter = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    words = runs.select(F.when(F.col("h") % 31 == 0, shorter).otherwise(F.col("run")).alias("word"))
    return words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def near_words(words: DataFrame) -> DataFrame:
    """``number, n_near, best``: of each word with near words, how many there are and the most frequent one.

    ``words`` has ``number, n, word, forward, backward`` with the paths of the
    word and of its reverse.  ``best`` is ``struct<less, number>`` with the
    negative frequency; of equally frequent words the smaller number wins.
    """
    length = F.length("word")
    ends = F.reverse("backward")  # now at place k: the ending that follows the first k letters

    def letter(k: Column) -> Column:
        return F.substring("word", k + 1, F.lit(1))

    def filed(pair_end: Column, k: Column, whole: bool, first: Column) -> Column:
        return F.struct(F.get("forward", k).alias("begin"), pair_end.alias("end"), F.lit(whole).alias("whole"), first.alias("first"))

    # Leaving out any of several equal letters in a row gives the same word; only the first counts.
    missing = F.transform(F.sequence(F.lit(0), length - 1), lambda k: filed(F.get(ends, k + 1), k, False, (k == 0) | (letter(k) != letter(k - 1))))
    complete = F.transform(F.sequence(F.lit(0), length), lambda k: filed(F.get(ends, k), k, True, F.lit(False)))
    places = words.select("number", (-F.col("n")).alias("less"), F.explode(F.concat(missing, complete)).alias("_p")).select("number", "less", "_p.*")
    met = places.groupBy("begin", "end").agg(F.sort_array(F.collect_list(F.struct("less", "number", "whole", "first"))).alias("met")).where("size(met) > 1")
    counts = met.select(
        "met",
        F.size(F.filter("met", lambda m: ~m["whole"])).alias("missing"),
        F.size(F.filter("met", lambda m: m["first"])).alias("firsts"),
        F.exists("met", lambda m: m["whole"]).alias("complete"),
    )
    each = counts.select("*", F.explode("met").alias("m"))
    others = F.when(F.col("m.whole"), F.col("firsts")).otherwise(F.col("missing") - 1 + (F.col("complete") & F.col("m.first")).cast("int"))
    best = F.when(F.get("met", F.lit(0))["number"] == F.col("m.number"), F.get("met", F.lit(1))).otherwise(F.get("met", F.lit(0)))
    found = each.select("m.number", others.alias("others"), F.struct(best["less"].alias("less"), best["number"].alias("number")).alias("best"))
    return found.groupBy("number").agg(F.sum("others").alias("n_near"), F.min("best").alias("best"))


def follow(forms: DataFrame) -> DataFrame:
    """``number, root``: the last word reached from each word of ``forms`` (``number, form``) by going from form to form.

    Every step doubles the distance covered.  Forms grow in frequency by a
    constant factor, so few steps suffice.
    """
    reached = cut_lineage(forms.select("number", F.col("form").alias("root")))
    while True:
        onward = reached.select(F.col("number").alias("root"), F.col("root").alias("_next"))
        moved = cut_lineage(reached.join(onward, "root", "left").select("number", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")))
        reached = moved.drop("_moved")
        if moved.where("_moved").isEmpty():
            return reached


def group_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, factor: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word of the texts.

    Words are runs of Latin letters of at least ``min_length`` letters that
    occur ``min_count`` times or more.  A word's ``form`` is the most frequent
    word that differs by one letter, if it is at least ``factor`` times as
    frequent; else NULL.  ``root`` is the last word reached from form to form.
    A NULL text has no words.
    """
    counted = cut_lineage(count_words(docs, min_length, min_count))
    forward = number_trie(counted).withColumnRenamed("path", "forward")
    backward = number_trie(counted.select(F.reverse("word").alias("word"))).select(F.reverse("word").alias("word"), F.col("path").alias("backward"))
    words = cut_lineage(counted.join(forward, "word").join(backward, "word"))
    near = cut_lineage(words.select("number", "word", "n").join(near_words(words), "number", "left"))
    has_form = -F.col("best.less") >= factor * F.col("n")
    roots = follow(near.where(has_form).select("number", F.col("best.number").alias("form")))
    names = near.select("number", "word", "n")

    def named(number: str, *columns: Column) -> DataFrame:
        return names.select(F.col("number").alias(number), *columns)

    out = near.select("number", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("best.number")).alias("_form"))
    out = out.join(named("_form", F.col("word").alias("form"), F.col("n").alias("form_n")), "_form", "left").join(roots, "number", "left")
    out = out.join(named("root", F.col("word").alias("_root")), "root", "left")
    return out.select("word", "form", F.coalesce("_root", "word").alias("root"), "n", "n_near", "form_n")
