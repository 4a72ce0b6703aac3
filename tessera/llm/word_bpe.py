"""Encoding and decoding with a lower-casing, word-end BPE vocabulary.

The most frequent words of the corpus are encoded once and compiled into a
lexicon file that every worker maps into memory.  All other words are merged
exactly by the vocabulary's merge ranks.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import tempfile
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.lexicon import Lexicon, write_lexicon
from tessera.llm.texts import map_slices
from tessera.session import cut_lineage

# Upper bounds of the words in the lexicon, and of other words that a worker remembers.
LEXICON_WORDS = 400_000
CACHED_WORDS = 400_000
# Steps in which word counts are told apart when the most frequent are chosen, for each doubling.
COUNT_STEPS = 16

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{L}\p{N}]+")
# str.split also splits at these four control characters, which the vocabulary treats as text.
SEPARATOR_CONTROLS = re.compile("[\x1c-\x1f]")
# Unicode white space by code point.
SPACES = "".join(map(chr, (*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
NOT_SPACE = re.compile(f"[^{SPACES}]+")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves; the others take the characters from U+0100 on, in order.
    """
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(byte) if byte in printable else chr(next(others)) for byte in range(256)]


class WordBpe:
    """The vocabulary of a ``tokenizers`` JSON file with a word-end suffix."""

    def __init__(self, spec: str) -> None:
        data = json.loads(spec)
        model = data["model"]
        self.suffix = model["end_of_word_suffix"]
        self.vocab: dict[str, int] = model["vocab"]
        self.coded = {token: number.to_bytes(4, "little") for token, number in self.vocab.items()}
        merges = (tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"])
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.special = {token["content"]: token["id"] for token in data["added_tokens"]}
        self.tokens = {number: token for token, number in {**self.vocab, **self.special}.items()}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.characters = byte_characters()
        self.merge = lru_cache(100_000)(self._merge)

    def words(self, text: str) -> list[str]:
        """Normalised words between white space; a special token is a word of its own."""
        if self.special_pattern and self.special_pattern.search(text):
            parts = self.special_pattern.split(text)
            return [word for part in parts for word in ([part] if part in self.special else self._words(part))]
        return self._words(text)

    def _words(self, text: str) -> list[str]:
        if not text.isascii():
            # Lower-casing goes character by character, so a final sigma gets no form of its own.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        return NOT_SPACE.findall(text) if SEPARATOR_CONTROLS.search(text) else text.split()

    def encode_word(self, word: str) -> bytes:
        """Token ids of one normalised word as little-endian 32-bit integers."""
        if word in self.special:
            return self.special[word].to_bytes(4, "little")
        return b"".join(map(self.merge, PIECES.findall(word)))

    def _merge(self, piece: str) -> bytes:
        """Joins the neighbouring symbols of lowest rank, leftmost first, until no pair has a rank."""
        symbols = [self.characters[byte] for byte in piece.encode("utf-8", "surrogatepass")]
        symbols[-1] += self.suffix
        left, right = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
        ranks = self.ranks
        queue = [(ranks[pair], at, pair) for at, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapq.heapify(queue)
        while queue:
            _, at, pair = heapq.heappop(queue)
            after = right[at]
            if after >= len(symbols) or (symbols[at], symbols[after]) != pair:
                continue
            symbols[at] += symbols[after]
            symbols[after] = ""
            right[at] = right[after]
            if right[at] < len(symbols):
                left[right[at]] = at
                if (new := (symbols[at], symbols[right[at]])) in ranks:
                    heapq.heappush(queue, (ranks[new], at, new))
            if left[at] >= 0 and (new := (symbols[left[at]], symbols[at])) in ranks:
                heapq.heappush(queue, (ranks[new], left[at], new))
        return b"".join([self.coded[symbol] for symbol in symbols if symbol in self.coded])


def read_spec(path: str) -> str:
    with open(path, encoding="utf-8") as spec:
        return spec.read()


def frequent_words(docs: DataFrame, spec: str, limit: int = LEXICON_WORDS) -> list[str]:
    """The most frequent normalised words of all texts, at most ``limit``.

    Words are counted over the whole table.  Their counts fall into a few
    hundred steps, and as many of the top steps are taken as fit the limit.
    """

    def build():
        bpe = WordBpe(spec)

        def one(batch: pa.RecordBatch) -> Iterator[dict]:
            counts = Counter(chain.from_iterable(bpe.words(text or "") for text in batch.column(0).to_pylist()))
            yield {"word": list(counts), "n": list(counts.values())}

        return one

    counts = map_slices(docs.select("text"), build, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counted = cut_lineage(counts.select("word", F.floor(F.log2("n") * COUNT_STEPS).cast("int").alias("step")))
    lowest, total = None, 0
    for step, words in sorted(counted.groupBy("step").count().collect(), reverse=True):
        total += words
        if total > limit:
            break
        lowest = step
    return [row.word for row in counted.where(F.col("step") >= lowest).select("word").collect()] if lowest is not None else []


@lru_cache(1)
def word_coder(spec: str, lexicon: str) -> tuple[WordBpe, Lexicon, dict[str, bytes]]:
    """Vocabulary, lexicon and remembered words, kept while a worker runs tasks of the same job."""
    return WordBpe(spec), Lexicon(SparkFiles.get(lexicon)), {}


def ship_lexicon(docs: DataFrame, spec: str, limit: int = LEXICON_WORDS) -> str:
    """Compile the lexicon of a corpus, send it to all workers and return its file name."""
    bpe = WordBpe(spec)
    handle, path = tempfile.mkstemp(prefix="lexicon-", suffix=".bin")
    os.close(handle)
    write_lexicon(((word.encode("utf-8", "surrogatepass"), bpe.encode_word(word)) for word in frequent_words(docs, spec, limit)), path)
    docs.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def encode(docs: DataFrame, vocabulary: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian 32-bit token ids) of every text.

    ``vocabulary`` is the path of the vocabulary file.  A NULL or empty text has no ids.
    """
    return _encode(docs, vocabulary, lexicon_words, with_text=False)


def encode_and_decode(docs: DataFrame, vocabulary: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Like :func:`encode`, with the text that the ids decode to in column ``decoded``."""
    return _encode(docs, vocabulary, lexicon_words, with_text=True)


def _encode(docs: DataFrame, vocabulary: str, lexicon_words: int, with_text: bool) -> DataFrame:
    spec = read_spec(vocabulary)
    name = ship_lexicon(docs, spec, lexicon_words)

    def build():
        bpe, lexicon, known = word_coder(spec, name)

        def one(batch: pa.RecordBatch) -> Iterator[dict]:
            texts = [bpe.words(text or "") for text in batch.column(1).to_pylist()]
            if len(known) > CACHED_WORDS:
                known.clear()
            new = list(set(chain.from_iterable(texts)) - known.keys())
            for word, ids in zip(new, lexicon.find([word.encode("utf-8", "surrogatepass") for word in new])):
                known[word] = bpe.encode_word(word) if ids is None else ids
            ids = [b"".join(map(known.__getitem__, words)) for words in texts]
            columns = {"doc_id": batch.column(0), "ids": ids}
            yield columns | ({"decoded": [decode_ids(bpe, value) for value in ids]} if with_text else {})

        return one

    schema = "doc_id long, ids binary" + (", decoded string" if with_text else "")
    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), build, schema)


def decode_ids(bpe: WordBpe, ids: bytes) -> str:
    """The tokens of little-endian 32-bit ids, separated by spaces, as this vocabulary's files decode."""
    return " ".join(map(bpe.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``text`` from ``doc_id`` and ``ids``; NULL ids give an empty text."""
    spec = read_spec(vocabulary)

    def build():
        bpe = WordBpe(spec)
        return lambda batch: iter(
            [{"doc_id": batch.column(0), "text": [decode_ids(bpe, ids or b"") for ids in batch.column(1).to_pylist()]}]
        )

    return map_slices(encoded.select(F.col("doc_id").cast("long"), "ids"), build, "doc_id long, text string")
