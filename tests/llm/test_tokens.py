"""Tokenising, lexicon lookups and packing, checked against the tokenizers library."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import lexicon, packing, word_bpe

TEXTS = [
    None,
    "",
    "The quick brown fox, it's 42!",
    "ΟΔΥΣΣΕΥΣ İstanbul ½ 12345",
    "a<|endoftext|>B <|startoftext|>",
    "tab\x1cseparator \x85 next",
    "don't WE'LL 's ''",
    "x" * 5000,
    "word " * 3000,
    "The quick brown fox, it's 42!",
    "🎉🎉 中文 テスト",
]


def numbers(ids):
    return np.frombuffer(ids, "<u4").tolist()


def test_word_encoding_and_decoding_match_the_library(documents, vocabularies):
    path = os.path.join(vocabularies, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for limit in (3, word_bpe.LEXICON_WORDS):
        rows = {row.doc_id: row for row in word_bpe.encode_and_decode(documents(TEXTS), path, limit).collect()}
        for number, text in enumerate(TEXTS, 1):
            ids = library.encode(text or "", add_special_tokens=False).ids
            assert numbers(rows[number].ids) == ids
            assert rows[number].decoded == library.decode(ids, skip_special_tokens=False)


def test_decode_reads_encoded_ids(documents, vocabularies):
    path = os.path.join(vocabularies, "word_bpe_49k.json")
    decoded = word_bpe.decode(word_bpe.encode(documents(["Hello there", None]), path), path)
    assert {row.doc_id: row.text for row in decoded.collect()} == {1: "hello</w> there</w>", 2: ""}


def test_lexicon_finds_exactly_its_words(tmp_path):
    words = [b"a", b"ab", b"abc", b"tab", b"tabs", b"stabs", "é".encode(), b"q" * 200]
    entries = {word: np.arange(k, 2 * k, dtype="<u4").tobytes() for k, word in enumerate(words)}
    lexicon.write_lexicon(entries.items(), tmp_path / "words.bin")
    found = lexicon.Lexicon(tmp_path / "words.bin").find([*words, b"", b"t", b"abcd", b"zz"])
    assert found == [*(entries[word] for word in words[:-1]), None, None, None, None, None]


def test_empty_lexicon(tmp_path):
    lexicon.write_lexicon([], tmp_path / "none.bin")
    assert lexicon.Lexicon(tmp_path / "none.bin").find([b"a"]) == [None]


@pytest.mark.parametrize("length", [16, 2048])
def test_pieces_hold_every_token_once(documents, vocabularies, length):
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.cut_into_pieces(documents(TEXTS).repartition(3), path, length).collect()
    of_document, of_sequence = defaultdict(list), defaultdict(list)
    for piece in pieces:
        assert len(piece.ids) == 4 * piece.length
        of_document[piece.doc_id].append(piece)
        of_sequence[piece.sequence_id].append(piece)
    for number, text in enumerate(TEXTS, 1):
        own = sorted(of_document[number], key=lambda piece: piece.start)
        expected = [*library.encode(text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
        assert numbers(b"".join(piece.ids for piece in own)) == expected
        assert own[0].doc_tokens == len(expected)
        assert [piece.start for piece in own] == np.cumsum([0, *(piece.length for piece in own)])[:-1].tolist()
    sizes = []
    for sequence in range(len(of_sequence)):
        own = sorted(of_sequence[sequence], key=lambda piece: piece.offset)
        assert [piece.offset for piece in own] == np.cumsum([0, *(piece.length for piece in own)])[:-1].tolist()
        sizes.append(sum(piece.length for piece in own))
    assert set(sizes[:-1]) <= {length} and sizes[-1] <= length


def test_packed_sequences_join_their_pieces(documents, vocabularies):
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    sequences = packing.pack(documents(["one two three", "four"]), path, 4).orderBy("sequence_id").collect()
    ids = numbers(b"".join(row.ids for row in sequences))
    assert ids.count(packing.END_OF_DOCUMENT) == 2
    assert [row.n_tokens for row in sequences] == [4, len(ids) - 4]
    assert {number for row in sequences for number in row.doc_ids} == {1, 2}


def test_packed_sequences_tell_where_documents_lie(documents, vocabularies):
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    library, texts = Tokenizer.from_file(path), ['" "quoted" "', "one two three", None, 'x "']
    own = {number: [] for number in range(1, 5)}
    for row in packing.pack(documents(texts), path, 4).orderBy("sequence_id").collect():
        assert [piece.doc_id for piece in row.pieces] == row.doc_ids
        for piece in row.pieces:
            assert piece.start == len(own[piece.doc_id])
            own[piece.doc_id] += numbers(row.ids)[piece.offset : piece.offset + piece.length]
    for number, text in enumerate(texts, 1):
        assert own[number] == [*library.encode(text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]


def test_no_documents(documents, vocabularies):
    assert packing.pack(documents([]), os.path.join(vocabularies, "byte_bpe_50k.json")).count() == 0
    assert word_bpe.encode(documents([]), os.path.join(vocabularies, "word_bpe_49k.json")).count() == 0
