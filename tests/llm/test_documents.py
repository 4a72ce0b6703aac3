"""Quality, personal data, licences and sharding on small documents."""

import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paragraphs import PARAGRAPHS
from tessera.llm import licenses, pii, quality_classifier, quality_rules, sharding


# Function words from which made-up sentences are built.
FUNCTION_WORDS = {
    "en": "the of and a to in is that it was for on are as with at be this have from or by not but what".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o".split(),
}


def prose(seed, words=300, common=0.5, language="en"):
    """Made-up sentences of common and invented words."""
    pick = random.Random(seed)
    text = [pick.choice(FUNCTION_WORDS[language]) if pick.random() < common else "".join(pick.choices("aeinorst", k=6)) for _ in range(words)]
    return re.sub(r"((?:\S+ ){11}\S+)", lambda m: m[0].capitalize() + ".", " ".join(text))


def test_prose_is_kept_and_junk_is_not(documents):
    good = [prose(seed) for seed in range(30)]
    junk = ["".join(f"{word}$$$ " for word in prose(99).split()), prose(98).upper().replace(" ", "!! "), "spam and eggs " * 80, "too short", "", None]
    rows = {row.doc_id: row for row in quality_rules.assess_documents(documents(good + junk)).collect()}
    assert all(rows[k].kept for k in range(1, 31))
    assert not any(rows[k].kept for k in range(31, 37))
    assert [rows[k].base_failed for k in range(31, 37)] == [False, False, True, True, True, True]
    kept = quality_rules.keep_prose(documents(good + junk))
    assert kept.columns == documents([]).columns and kept.count() == 30


def test_lists_without_function_words_are_not_prose(documents):
    lists = [prose(seed, words, common=0) for seed, words in enumerate((55, 80, 300))]
    only_the = re.sub(r"(\S+ \S+ \S+) ", r"\1 the ", prose(3, 400, common=0))
    # Made-up keywords of a shop.
    shop = ", ".join(f"{colour} {size} {thing}" for colour in ("red", "blue", "green") for size in ("small", "large") for thing in ("lamp", "chair", "table shelf", "wardrobe"))
    short = [" ".join(prose(seed).split()[:60]) for seed in range(50, 60)]
    rows = quality_rules.assess_documents(documents([*map(prose, range(30)), *short, *lists, only_the, shop])).orderBy("doc_id").collect()
    assert all(row.kept for row in rows[:40])
    assert not any(row.kept or row.base_failed for row in rows[40:])


@pytest.mark.parametrize("label", ["own", "en", None])
def test_prose_of_languages_without_a_reference_is_kept(documents, label):
    texts = list(PARAGRAPHS.values())
    own = F.get(F.array(*map(F.lit, PARAGRAPHS)), (F.col("doc_id") - 1).cast("int"))
    lang = F.when(F.col("doc_id") <= len(texts), own if label == "own" else F.lit(label)).otherwise("en")
    rows = quality_rules.assess_documents(documents([*texts, *map(prose, range(30))]).withColumn("lang", lang)).orderBy("doc_id").collect()
    assert [name for name, row in zip(PARAGRAPHS, rows) if not row.kept] == []


def test_every_language_of_the_corpus_has_its_reference(documents):
    docs = documents([*map(prose, range(25)), *(prose(seed, language="es") for seed in range(25)), "short"])
    references = quality_rules.fit_references(docs.withColumn("lang", F.when(F.col("doc_id") <= 25, "EN").when(F.col("doc_id") <= 50, "es").otherwise("xx")))
    assert set(references) == {"en", "es"}
    for lang, reference in references.items():
        assert set(reference.common) <= {word.encode() for word in FUNCTION_WORDS[lang]}
        assert reference.words.sum() == pytest.approx(1) and 0.3 < reference.words[-1] < 0.7


def test_assessment_of_very_long_texts_and_without_a_language(documents):
    docs = documents([prose(1, 200_000), "x" * 1_000_000, None]).drop("lang")
    assert [row.kept for row in quality_rules.assess_documents(docs).orderBy("doc_id").collect()] == [True, False, False]


def test_counts_of_a_text():
    text = "a b c d\n\na b c d\nx #% a b\t"
    assert quality_rules.count_text(text, text.encode().split()) == (12, 13, 2, 1, 8)
    assert quality_rules.repeated_words("a a a a".split()) == 4
    assert quality_rules.repeated_words("a b a b".split()) == 0


def test_rules_without_documents(documents):
    assert quality_rules.assess_documents(documents([])).count() == 0


def test_classifier_on_held_out_documents(documents, spark):
    texts = [prose(seed) if seed % 3 else " ".join(f"{word}&&&" for word in prose(seed).split()) for seed in range(120)]
    docs = documents([*texts, "", None])
    labels = spark.createDataFrame([(k, int((k - 1) % 3 > 0)) for k in range(1, 81)] + [(1, None), (500, 1)], "doc_id long, quality int")
    model = quality_classifier.fit_quality_model(docs, labels)
    scores = {row.doc_id: row.p for row in docs.select("doc_id", quality_classifier.score(model)(F.col("text")).alias("p")).collect()}
    assert all((scores[k] >= 0.5) == ((k - 1) % 3 > 0) for k in range(81, 121))
    assert 0 <= scores[121] == scores[122] <= 1


def test_classifier_without_labels(documents, spark):
    model = quality_classifier.fit_quality_model(documents(["a b"]), spark.createDataFrame([], "doc_id long, quality int"))
    assert documents(["a b"]).select(quality_classifier.score(model)(F.col("text"))).first()[0] == pytest.approx(0.5, abs=0.01)


# The personal data below is made up for the tests.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(?:\.[0-9]+){3}",
    "card": r"[0-9](?:[ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and pii.luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def test_spans_equal_a_plain_pattern_search():
    anchors, pick = pii.build_anchors(), random.Random(5)
    parts = ["1", "23", "4", ".", "-", " ", "@", "+", "a.b", "x", "(", ")", "é", "255", "4111111111111111", "::"]
    for _ in range(20_000):
        text = "".join(pick.choices(parts, k=pick.randint(1, 16)))
        found = pii.find_spans(text, anchors)
        for kind, pattern in PATTERNS.items():
            assert found[kind] == [m.span() for m in re.finditer(pattern, text) if valid(kind, m[0])], (kind, text)


@pytest.mark.parametrize(
    "text, account",
    [
        ("IBAN: DE89 3704 0044 0532 0130 00.", "DE89 3704 0044 0532 0130 00"),
        ("IBAN DE89370400440532013000", "DE89370400440532013000"),
        ("iban=DE893704 0044 0532 0130 00", "DE893704 0044 0532 0130 00"),
        ("pay to GB82 WEST 1234 5698 7654 32 today", "GB82 WEST 1234 5698 7654 32"),
        ("DE88 3704 0044 0532 0130 00", None),
        ("XDE89370400440532013000", None),
        ("Account number: 12345678", "12345678"),
        ("account no. 1234 5678 90", "1234 5678 90"),
        ("ACCOUNT 12345678, please", "12345678"),
        ("account: ab12cd34ef", "ab12cd34ef"),
        ("account: 12345678-XY9", "12345678-XY9"),
        ("takes into account 10 000 000 people", None),
    ],
)
def test_account_numbers_in_their_written_forms(text, account):
    spans = pii.find_spans(text, pii.build_anchors())["account"]
    assert [text[start:end] for start, end in spans] == ([account] if account else [])


def test_redaction_keeps_the_columns(documents):
    docs = documents(['Ask a.b@c.de or +1 (499) 555-6503: password="abc12345"', None, ""])
    rows = pii.redact_documents(docs).orderBy("doc_id").collect()
    assert [row.text for row in rows] == ['Ask [EMAIL] or [PHONE]: password="[ACCOUNT]"', None, ""]
    assert rows[0].n_chars == len(rows[0].text) and rows[0].kept == "x"


def test_licence_texts_match_whatever_their_layout(documents, spark):
    mit = (licenses.Path(licenses.__file__).with_name("license_texts") / "MIT.txt").read_text()
    rewritten = mit.replace("<year> <copyright holders>", "2031 A. Writer").upper().replace(", ", " ,\n")
    docs = documents([mit, rewritten, mit + " More words.", "Intro\n  released under the MIT licence\nEnd", "", None])
    rows = licenses.scan_licenses(docs, licenses.known_licenses(spark)).orderBy("doc_id").collect()
    assert [row.license_id for row in rows] == ["MIT", "MIT", None, None, None, None]
    assert rows[3].notice_ids == ["MIT"] and rows[5].text_digest is None


def test_licence_texts_match_in_their_usual_spellings(documents, spark):
    texts = {path.stem: path.read_text() for path in licenses.Path(licenses.__file__).with_name("license_texts").glob("*.txt")}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT"} <= set(texts)
    isc = texts["ISC"].replace("<year> <copyright holders>", "2031, A. Writer")
    wrapped = isc.replace("above copyright notice", "above\ncopyright notice")
    cases = [
        ("ISC", wrapped),
        ("Apache-2.0", texts["Apache-2.0"].replace("http:", "https:")),
        ("Apache-2.0", texts["Apache-2.0"].split("APPENDIX:")[0]),
        ("GPL-3.0", texts["GPL-3.0"].replace("\n", " \r\n")),
        ("MPL-2.0", " ".join(texts["MPL-2.0"].split())),
        ("BSD-2-Clause", texts["BSD-2-Clause"].replace("<year>, <owner>. All rights reserved.", "The Writers\nAll rights reserved.")),
        ("BSD-3-Clause", texts["BSD-3-Clause"].replace("COPYRIGHT HOLDER ", "COPYRIGHT\nOWNER ")),
        (None, isc.replace("copyright notice and this", "copyright notice or this")),
    ]
    notices = ["This work is licensed under the GNU General Public License, version 2.0", "Licensed under the Apache License, Version 2"]
    rows = licenses.scan_licenses(documents([*(text for _, text in cases), *notices]), licenses.known_licenses(spark)).orderBy("doc_id").collect()
    assert [row.license_id for row in rows[: len(cases)]] == [name for name, _ in cases]
    assert [row.notice_ids for row in rows[len(cases) :]] == [["GPL-2.0"], ["Apache-2.0"]]


def test_licence_scan_of_a_million_blank_lines(documents, spark):
    known = licenses.known_licenses(spark)
    licenses.scan_licenses(documents(["warm up"]), known).collect()
    began = time.monotonic()
    row = licenses.scan_licenses(documents(["Released under the MIT License." + "\n" * 1_000_000 + "End"]), known).first()
    assert row.notice_ids == ["MIT"] and time.monotonic() - began < 5


def runs(sizes):
    return sorted(Counter(sizes).items(), reverse=True)


def bins(placed):
    """Bin of each item, largest first."""
    return [number for _, items, number in placed for _ in range(items)]


def test_best_fit_takes_the_tightest_bin():
    assert bins(sharding.pack_best_fit(runs([6, 5, 4, 3, 2]), 10)) == [0, 1, 0, 1, 1]
    assert bins(sharding.pack_best_fit(runs([12, 1]), 10)) == [0, 1]
    sizes = [random.Random(k).randint(1, 100) for k in range(500)]
    packed = sharding.pack_into(runs(sizes), 8)
    totals = [sum(size * items for size, items, number in packed if number == k) for k in range(8)]
    assert max(totals) - min(totals) <= 8 and sum(totals) == sum(sizes)
    assert set(bins(sharding.pack_into(runs([1000, *sizes[:5]]), 2))) == {0, 1}


@pytest.mark.parametrize("seed", range(20))
def test_runs_are_packed_like_single_items(seed):
    chance = random.Random(seed)
    sizes = sorted((chance.choice([1, 2, 3, 5, 8, 13, 40]) for _ in range(200)), reverse=True)
    capacity, left, expected = chance.randint(20, 90), [], []
    for size in sizes:
        fitting = [(free, k) for k, free in enumerate(left) if free >= size]
        if not fitting:
            left.append(max(capacity, size))
        k = min(fitting)[1] if fitting else len(left) - 1
        left[k] -= size
        expected.append(k)
    assert bins(sharding.pack_best_fit(runs(sizes), capacity)) == expected


def test_every_group_lies_where_it_was_packed(documents):
    texts = ["x" * (k % 17) + str(k) for k in range(400)] + ["copy"] * 300
    rows = sharding.shard_documents(documents(texts).repartition(7), shards=5).collect()
    sizes = Counter()
    for row in rows:
        sizes[texts[row.doc_id - 1]] += row.size
    found, packed = Counter(), Counter()
    for text, shard in {(texts[row.doc_id - 1], row.shard) for row in rows}:
        found[sizes[text], shard] += 1
    for size, items, shard in sharding.pack_into(runs(sizes.values()), 5):
        packed[size, shard] += items
    assert found == packed


def test_shards_keep_equal_texts_together(documents):
    texts = [None, "", *["copy"] * 40, *("x" * k for k in range(1, 60))]
    rows = sharding.shard_documents(documents(texts).repartition(5), shards=4).collect()
    assert len(rows) == len(texts)
    assert len({row.shard for row in rows if texts[row.doc_id - 1] == "copy"}) == 1
    for shard in range(4):
        assert sorted(row.slot for row in rows if row.shard == shard) == list(range(sum(row.shard == shard for row in rows)))
    assert sharding.shard_documents(documents([])).count() == 0
