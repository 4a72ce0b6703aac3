"""Ranked search, exact copies and spelling variants against plain versions of the same rules."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import exact_dedup, lexical_search, spelling

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def small_letters(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def plain_search(texts, items, best):
    docs = {k: Counter(TERM.findall(small_letters(text))) for k, text in enumerate(texts, 1)}
    docs = {k: words for k, words in docs.items() if words}
    total, holding = sum(sum(words.values()) for words in docs.values()), Counter(word for words in docs.values() for word in words)
    found = []
    for item_id, text in items:
        weights = {t: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * holding[t] + 1))) for t in set(TERM.findall(small_letters(text)))}
        scores = []
        for k, words in docs.items():
            damping = 10 + 90 * sum(words.values()) * len(docs) // total
            score = sum(w * (1_000_000_000 * words[t] // (1000 * words[t] + 8 * damping)) for t, w in weights.items())
            scores.append((-score, k))
        found += [(item_id, rank, k, -score) for rank, (score, k) in enumerate(sorted(s for s in scores if s[0] < 0)[:best], 1)]
    return sorted(found)


def made_up_texts(seed, count):
    """Made-up texts of few different words, so that scores tie and words recur."""
    pick = random.Random(seed)
    words = [*(f"w{k}" for k in range(60)), "Äpfel", "ÄPFEL", "naïve", "東京", "x_y", "A.b", "7"]
    return [" ".join(pick.choices(words, range(len(words), 0, -1), k=pick.choice((1, 5, 40, 200)))) for _ in range(count)]


def test_search_equals_scoring_every_document(documents, spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "TREE", 128)
    texts = [*made_up_texts(1, 500), *made_up_texts(1, 40), None, "", "... ---", "w1 " * 30_000]
    items = [*enumerate(made_up_texts(2, 30)), (90, "w1"), (91, None), (92, "unheard of"), (93, "!"), (94, "東京 Äpfel")]
    table = spark.createDataFrame(items, "item_id long, text string").withColumn("score", F.lit("x"))
    expected = plain_search(texts, items, 10)
    assert len(expected) > 250
    for block_terms in (100_000, 200):
        rows = lexical_search.search(documents(texts).repartition(3), table, 10, block_terms).collect()
        assert sorted(map(tuple, rows)) == expected


def test_search_skips_documents_that_cannot_win():
    pick = np.random.default_rng(3)
    terms = np.concatenate([np.sort(pick.choice(50, 10, replace=False)) + 50 * (k // 500) for k in range(4000)]).astype(np.int64)
    rows = lexical_search.Rows(np.arange(4000), np.arange(4000) * 10, terms, pick.integers(1, 1000, terms.size))
    queries = lexical_search.Queries(1, 400, np.zeros(5, np.int64), np.arange(60, 65), np.full(5, 7))
    finder, opened = lexical_search.Finder(queries, 3), []
    add = finder._add
    finder._add = lambda query, leaf, scores: (opened.append(len(leaf.ids)), add(query, leaf, scores))
    finder.search(lexical_search.grow(rows, queries))
    weights = np.zeros(400, np.int64)
    weights[60:65] = 7
    assert sorted((s for s, _ in finder.found[0]), reverse=True) == sorted(rows.dot(weights), reverse=True)[:3]
    assert sum(opened) < 1000


def test_search_without_rows(documents, spark):
    items = spark.createDataFrame([(1, "w1"), (1, "w2 w1"), (None, "w2")], "item_id long, text string")
    assert lexical_search.search(documents([]), items).count() == 0
    assert lexical_search.search(documents(["w1"]), items.limit(0)).count() == 0
    rows = lexical_search.search(documents(["w1 w2", "w3", "w4"]), items).collect()
    assert sorted((row.item_id or 0, row.rank, row.doc_id) for row in rows) == [(0, 1, 1), (1, 1, 1)]


def copies_of(texts):
    groups = defaultdict(list)
    for k, text in enumerate(texts, 1):
        groups[text or ""].append(k)
    return sorted((k, ks[-1], len(ks), k == ks[-1], hashlib.sha256(text.encode()).hexdigest()) for text, ks in groups.items() for k in ks)


def deduplicated(spark, folder, store, **options):
    found = exact_dedup.deduplicate(spark, str(folder), str(store), **options)
    return sorted(map(tuple, found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()))


def test_largest_copy_stays(documents, spark, tmp_path):
    texts = ["a", "b", "a", "A", "a ", None, "", "ß", "x" * 300_000, "x" * 300_000, "x" * 299_999 + "y", *["copy"] * 50]
    documents(texts).repartition(4).write.parquet(str(tmp_path / "docs"))
    assert deduplicated(spark, tmp_path / "docs", tmp_path / "all") == copies_of(texts)
    assert deduplicated(spark, tmp_path / "docs", tmp_path / "by-file", files_per_batch=1) == copies_of(texts)


def test_texts_that_share_a_digest_stay_apart(documents, spark, tmp_path):
    texts = ["ab", "cd", "ab", "cd", "e", "", None]
    documents(texts).write.parquet(str(tmp_path / "docs"))
    assert deduplicated(spark, tmp_path / "docs", tmp_path / "store", digest=lambda text: F.length(text)) == copies_of(texts)


def test_later_files_join_earlier_groups(documents, spark, tmp_path):
    texts = ["a", "b", "a", "c"]
    docs = documents([*texts, "a", "c", "d"])
    docs.where("doc_id <= 4").write.parquet(str(tmp_path / "docs"))
    assert deduplicated(spark, tmp_path / "docs", tmp_path / "store") == copies_of(texts)
    docs.where("doc_id > 4").write.mode("append").parquet(str(tmp_path / "docs"))
    assert deduplicated(spark, tmp_path / "docs", tmp_path / "store") == copies_of([*texts, "a", "c", "d"])


def test_one_of_repeated_rows_stays(documents, spark, tmp_path):
    docs = documents(["a", "b"])
    docs.union(docs).union(docs.selectExpr("null", "text", "lang", "n_chars", "score", "kept")).write.parquet(str(tmp_path / "docs"))
    rows = exact_dedup.deduplicate(spark, str(tmp_path / "docs"), str(tmp_path / "store")).collect()
    assert len(rows) == 6 and sum(row.kept for row in rows) == 2 and {row.group_size for row in rows} == {3}
    documents([]).write.parquet(str(tmp_path / "none"))
    assert exact_dedup.deduplicate(spark, str(tmp_path / "none"), str(tmp_path / "store-of-none")).count() == 0


def plain_variants(texts):
    counts = Counter()
    for k, text in enumerate(texts, 1):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = small_letters(run)
            h = zlib.crc32(f"{k}:{word}".encode())
            at = h % len(word)
            counts[word[:at] + word[at + 1 :] if h % 31 == 0 else word] += 1
    words = {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))

    forms, found = {}, {}
    for word, n in words.items():
        others = [other for other in words if near(word, other)]
        form = min(others, key=lambda other: (-words[other], other), default=None)
        forms[word] = form if form and words[form] >= 10 * n else None
        found[word] = len(others)

    def root(word):
        return root(forms[word]) if forms[word] else word

    return sorted((word, forms[word] or "", root(word), n, found[word], words.get(forms[word], 0)) for word, n in words.items())


def variants_of(docs):
    rows = spelling.group_variants(docs).collect()
    return sorted((row.word, row.form or "", row.root, row.n, row.n_near, row.form_n or 0) for row in rows)


def test_variants_equal_a_comparison_of_all_words(documents):
    pick = random.Random(4)
    bases = ["".join(pick.choices("abé", k=pick.randint(7, 9))) for _ in range(60)] + ["aaaaaaaa", "aaaaaaa", "ÄÖÜäöüÿ", "Mississippi", "k" * 3000]
    weights = [3 ** (k % 7) for k in range(len(bases))]
    texts = [" ".join(pick.choices(bases, weights, k=200)) + " 1short, x-y" for _ in range(40)] + [None, "", "only-short w0rds"]
    texts += ["wonderful " * 900, "wonderfal " * 40, "wonderfals wonderfals"]
    expected = plain_variants(texts)
    assert any(form and root != form for _, form, root, *_ in expected)
    assert variants_of(documents(texts).repartition(3)) == expected


def test_trie_numbers_across_parts(spark):
    words = sorted({"".join(random.Random(k).choices("ab", k=k % 9 + 1)) for k in range(400)})
    numbered = spelling.number_trie(spark.createDataFrame([(word,) for word in words], "word string").repartition(7)).collect()
    nodes = {}
    for row in numbered:
        for length, node in enumerate(row.path):
            assert nodes.setdefault(row.word[:length], node) == node
    assert len(set(nodes.values())) == len(nodes)
    assert [row.word for row in sorted(numbered, key=lambda row: row.number)] == words


def test_variants_without_words(documents):
    assert variants_of(documents([])) == []
    assert variants_of(documents([None, "short words only"])) == []
