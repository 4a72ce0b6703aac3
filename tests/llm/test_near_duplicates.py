"""Near-duplicate texts and vectors against comparisons of all pairs."""

import random

import numpy as np

from tessera.llm import text_dedup, vector_dedup


def components(nodes, links):
    """Smallest node reachable from each node."""
    root = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_texts_match_all_pairs(documents):
    pick = random.Random(2)
    texts = [None, "", " \n", "one two", "ONE two", "one three"]
    for _ in range(12):
        base = ["".join(pick.choices("abcdefgh", k=5)) for _ in range(pick.choice([6, 40, 300]))]
        for edits in range(6):
            copy = list(base)
            for _ in range(pick.randint(0, 2 * edits)):
                copy[pick.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    pairs = [(a + 1, b + 1) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = components(range(1, len(texts) + 1), pairs)
    rows = {row.doc_id: row for row in text_dedup.link_documents(documents(texts), words=4).collect()}
    assert {k: row.component_id for k, row in rows.items()} == expected
    assert {k: row.n_shingles for k, row in rows.items()} == {k: len(s) for k, s in enumerate(sets, 1)}
    assert all(row.kept == (row.component_id == k) for k, row in rows.items())


def test_one_of_each_group_stays(documents):
    text = " ".join(map(str, range(200)))
    kept = text_dedup.keep_one_of_each(documents([text, text, text + " 7", "other words here", None, None]))
    assert sorted(row.doc_id for row in kept.collect()) == [1, 4, 5, 6]
    assert kept.columns == documents([]).columns
    assert text_dedup.link_documents(documents([])).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    text, other = " ".join(map(str, range(200))), " ".join(map(str, range(500, 700)))
    rows = [(2, text), (1, text), (2, other), (3, "same row twice"), (3, "same row twice"), (None, text), (None, "no id"), (None, "no id"), (None, None)]
    kept = text_dedup.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, text), (2, other), (3, "same row twice"), (None, "no id"), (None, None)], key=str)


def test_sketches_estimate_similarity():
    values = np.random.default_rng(1).integers(0, 2**63, 1500).astype(np.uint64)
    a, b, single, none = text_dedup.sketch([values[:1000], values[500:], values[:1], values[:0]], 1000)
    assert abs((a == b).mean() - 1 / 3) < 0.06
    assert (single != text_dedup.EMPTY).all() and (none == text_dedup.EMPTY).all()


def test_close_vectors_meet_however_many_there_are():
    random_numbers = np.random.default_rng(7)
    a, other = random_numbers.normal(size=(2, 50_000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    other -= (a * other).sum(1, keepdims=True) * a
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    b = 0.98 * a + np.sqrt(1 - 0.98**2) * other
    for rows in (2_000, 10_000_000):
        bits, tables = vector_dedup.bucket_plan(rows, 64, 0.98)
        planes = vector_dedup.bucket_planes(64, bits, tables)
        met = (vector_dedup.bucket_keys(a, planes, tables) == vector_dedup.bucket_keys(b, planes, tables)).all(2).any(1)
        assert (~met).mean() <= 5 * vector_dedup.MISSED


def test_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 16)
    random_numbers = np.random.default_rng(4)
    rows = []
    for group in range(12):
        base = random_numbers.normal(size=32)
        for copy in range(10):
            rows.append(((base + 0.14 * random_numbers.normal(size=32) * (copy > 2)).tolist(), group % 2))
    rows += [(rows[0][0], None), (None, 1), ([0.0] * 32, 1), ([float("nan")] * 32, 1), ([1.0, None] * 16, 1), ([1.0] * 3, 1), ([2.0] * 3, 1)]
    table = spark.createDataFrame([(k, vector, label) for k, (vector, label) in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    links = []
    for a, (x, label) in enumerate(rows):
        for b, (y, other) in enumerate(rows[:a]):
            if label is None or label != other or x is None or y is None or len(x) != len(y) or None in x or None in y:
                continue
            norm = np.linalg.norm(x) * np.linalg.norm(y)
            if norm > 0 and np.dot(x, y) / norm >= 0.98:
                links.append((a, b))
    expected = components(range(len(rows)), links)
    found = {row.vec_id: row for row in vector_dedup.link_vectors(table).collect()}
    assert {k: row.component_id for k, row in found.items()} == expected
    assert {k: row.n_links for k, row in found.items()} == {k: sum(k in link for link in links) for k in expected}
    assert vector_dedup.link_vectors(table.limit(0)).count() == 0
