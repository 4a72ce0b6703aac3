"""Rules that keep prose and reject word lists, symbol soup and repeated text.

Every text gets plain counts (words, symbols, repeated lines and passages) and
two histograms: shares of character classes, and of the most common words of
its language with one more cell for all other words.  Both are compared with
reference histograms of that language by Jensen-Shannon distance.  The
references, common words included, are learned from the corpus itself, so every
language that it holds enough of has its own.  Texts of other languages are
judged by counts and character classes.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.texts import SLICE, per_text, with_fields

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
# Scripts without capitals have letters only.  The last class is left out of the histograms: numbers say little about how a short text reads.
CLASSES = ("letter", "capital", "white space", "punctuation", "symbol", "other", "digit")
EVERYDAY_PUNCTUATION = ".,;:!?'\"()-¿¡«»“”‘’„–—…،؛؟।。、"

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class RuleLimits:
    """Limits of the rules.

    min_words: fewer words fail.  max_repeat_percent: a larger share of words
    inside repeated three-word passages fails.  min_chars: the class histogram
    is only judged from this much text on.  max_class_distance: Jensen-Shannon
    distance (0 to 1) above which a text does not read like its language.
    common_words: how many words of a language its histogram has.  min_texts:
    a language with fewer long enough texts gets no reference.
    word_spread, word_noise: good prose of n words stays within a word distance
    of sqrt(word_spread² + word_noise² / n), as texts differ and short ones
    hold few of the words.  min_common_percent: fewer common words, in percent
    of what the language's texts usually hold, fail.  min_particles: a text
    that is unlike its language passes as one of another language if it uses
    this many different words of at most three letters twice or more, as
    connected text does everywhere.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_chars: int = 200
    max_class_distance: float = 0.15
    common_words: int = 24
    min_texts: int = 20
    word_spread: float = 0.2
    word_noise: float = 2.6
    min_common_percent: int = 25
    min_particles: int = 3

    def max_word_distance(self, n_words: int) -> float:
        return math.sqrt(self.word_spread**2 + self.word_noise**2 / n_words)


@dataclass(frozen=True)
class Reference:
    """What texts of a language usually look like: its common words, and the shares of character classes and of these words."""

    common: list[bytes]
    classes: np.ndarray
    words: np.ndarray


def _class_table() -> np.ndarray:
    """Character class of every code point below 0x3100; higher ones count as letters."""
    table = np.full(0x3101, CLASSES.index("letter"), np.uint8)
    for point in range(0x3100):
        char, category = chr(point), unicodedata.category(chr(point))
        if char.isspace():
            name = "white space"
        elif char in EVERYDAY_PUNCTUATION:
            name = "punctuation"
        elif category[0] in "LM":
            name = "capital" if category == "Lu" else "letter"
        elif category[0] == "N":
            name = "digit"
        else:
            name = "symbol" if category[0] in "PS" else "other"
        table[point] = CLASSES.index(name)
    return table


def repeated_words(words: list) -> int:
    """How many words lie in a three-word passage that the text holds twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    total = covered = 0
    for start, window in enumerate(windows):
        if seen[window] > 1:
            total += start + 3 - max(start, covered)
            covered = start + 3
    return total


def count_text(text: str, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """The values of ``COUNTS``; ``words`` are the text's UTF-8 words."""
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def js_distance(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms that each add up to one (0 equal, 1 disjoint)."""
    mean = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        gap = np.where(p > 0, p * np.log2(p / mean), 0).sum() + np.where(q > 0, q * np.log2(q / mean), 0).sum()
    return math.sqrt(max(0.0, gap / 2))


def class_shares(text: str, table: np.ndarray) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    counts = np.bincount(table[np.minimum(points, 0x3100)], minlength=len(CLASSES))[:-1]
    return counts / max(1, counts.sum())


def plain_words(text: str) -> list[bytes]:
    """Lower-case words without the punctuation around them."""
    return [word.strip(b".,;:!?()\"'") for word in text.lower().encode("utf-8", "surrogatepass").split()]


def word_shares(words: Counter, common: list[bytes]) -> np.ndarray:
    """Shares of each common word and of all other words."""
    total = max(1, words.total())
    shares = [words.get(word, 0) / total for word in common]
    return np.array([*shares, 1 - sum(shares)])


def base_failed(counts: tuple, limits: RuleLimits) -> bool:
    n_words, n_repeat_words = counts[0], counts[4]
    return n_words < limits.min_words or 100 * n_repeat_words > limits.max_repeat_percent * n_words


def _language_and_text(docs: DataFrame) -> Column:
    language = F.lower("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    return F.struct(language.alias("lang"), F.coalesce("text", F.lit("")).alias("text"))


def common_words(docs: DataFrame, limits: RuleLimits = RuleLimits()) -> dict[str, list[bytes]]:
    """The words that most texts of each language hold, most common first.

    Tasks count their own texts first, so what is shuffled grows with the
    vocabulary.  The result has ``common_words`` entries per language.
    """
    schema = pa.schema([("lang", pa.string()), ("word", pa.binary()), ("texts", pa.int64())])
    held = 500_000

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}

        def counted() -> pa.RecordBatch:
            rows = [(lang, word, n) for lang, words in counts.items() for word, n in words.items()]
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(column, f.type) for column, f in zip(zip(*rows) if rows else [()] * 3, schema)], schema=schema)

        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                for row in batch.slice(start, SLICE).to_pylist():
                    words = plain_words(row["text"])
                    if len(row["text"]) >= limits.min_chars and len(words) >= limits.min_words:
                        # The empty word stands for the text itself.
                        counts.setdefault(row["lang"], Counter()).update({b"", *words})
                if sum(map(len, counts.values())) > held:
                    yield counted()
        yield counted()

    texts = docs.select(_language_and_text(docs).alias("_t")).select("_t.*").where("lang IS NOT NULL")
    counts = texts.mapInArrow(run, "lang string, word binary, texts long").groupBy("lang", "word").agg(F.sum("texts").alias("texts"))
    order = Window.partitionBy("lang").orderBy(F.desc("texts"), "word")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= limits.common_words + 1).orderBy("lang", "place").collect()
    enough = {row.lang for row in top if row.place == 1 and row.texts >= limits.min_texts}
    return {lang: [bytes(row.word) for row in top if row.lang == lang and row.word] for lang in sorted(enough)}


def fit_references(docs: DataFrame, limits: RuleLimits = RuleLimits()) -> dict[str, Reference]:
    """Reference histograms of each language: the middle value of every share over all long enough texts.

    Middle values ignore the minority of texts that are junk.  The result has
    one small row per language and cell, whatever the number of documents.
    """
    common = common_words(docs, limits)

    def build():
        table = _class_table()

        def one(row: dict) -> tuple:
            text, lang = row["text"], row["lang"]
            words = plain_words(text) if lang in common and len(text) >= limits.min_chars else ()
            if len(words) < limits.min_words:
                return None, None
            return lang, [*map(float, class_shares(text, table)), *map(float, word_shares(Counter(words), common[lang]))]

        return one

    profiles = with_fields(docs, per_text(build, "lang string, shares array<double>")(_language_and_text(docs)))
    cells = profiles.where("lang IS NOT NULL").select("lang", F.posexplode("shares").alias("cell", "share"))
    middle = cells.groupBy("lang", "cell").agg(F.percentile_approx("share", 0.5, 1000).alias("share")).orderBy("lang", "cell").collect()
    references = {}
    for lang, words in common.items():
        shares = np.array([row.share for row in middle if row.lang == lang])
        parts = shares[: len(CLASSES) - 1], shares[len(CLASSES) - 1 :]
        references[lang] = Reference(words, *(part / max(part.sum(), 1e-12) for part in parts))
    return references


def particles(words: Counter) -> int:
    """How many different words of one to three letters a text uses twice or more."""
    return sum(n > 1 and 0 < len(word) <= 6 and len(text := word.decode("utf-8", "replace")) <= 3 and text.isalpha() for word, n in words.items())


def assess(references: dict[str, Reference], limits: RuleLimits = RuleLimits()):
    """Column function giving the counts, the distances and the verdict ``kept`` of a ``struct<lang, text>``.

    An empty or NULL text has zero counts and fails.  ``class_distance`` is
    NULL where the text is too short to judge, ``word_distance`` also where its
    language has no reference.
    """

    def build():
        table = _class_table()

        def one(row: dict) -> tuple:
            text, reference = row["text"], references.get(row["lang"])
            counts = count_text(text, text.encode("utf-8", "surrogatepass").split())
            failed = base_failed(counts, limits)
            class_distance = word_distance = None
            reads = True
            if len(text) >= limits.min_chars and references:
                classes = class_shares(text, table)
                class_distance = min(js_distance(classes, known.classes) for known in ([reference] if reference else references.values()))
            if counts[0] >= limits.min_words and reference:
                words = Counter(plain_words(text))
                shares = word_shares(words, reference.common)
                word_distance = js_distance(shares, reference.words)
                enough = 100 * (1 - shares[-1]) >= limits.min_common_percent * (1 - reference.words[-1])
                reads = enough and word_distance <= limits.max_word_distance(counts[0]) or particles(words) >= limits.min_particles
            kept = not failed and (class_distance is None or class_distance <= limits.max_class_distance) and bool(reads)
            return *counts, failed, kept, class_distance, word_distance

        return one

    return per_text(build, COUNTS + ", base_failed boolean, kept boolean, class_distance double, word_distance double")


def assess_documents(docs: DataFrame, limits: RuleLimits = RuleLimits()) -> DataFrame:
    """One row per document with its counts, distances and verdict.

    The column ``lang`` names a text's language; where it is NULL or absent,
    counts and character classes decide.
    """
    return with_fields(docs, assess(fit_references(docs, limits), limits)(_language_and_text(docs)), "doc_id")


def keep_prose(docs: DataFrame, limits: RuleLimits = RuleLimits()) -> DataFrame:
    """The documents that pass, with all their columns."""
    verdict = assess(fit_references(docs, limits), limits)(_language_and_text(docs))
    name = "_verdict" + "_" * max(map(len, docs.columns))
    return docs.withColumn(name, verdict).where(F.col(name)["kept"]).drop(name)
