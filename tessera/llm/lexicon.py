"""A minimal acyclic transducer from words to rows of token ids, held in one memory-mapped file.

Words that share endings share states.  The outputs along a word's path add up
to its row number, and the row holds its token ids.  Lookups walk all words of
a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

# Longer words are never stored; a lookup reports them as unknown.
MAX_BYTES = 48


class _State:
    __slots__ = ("edges", "final", "number", "words")

    def __init__(self) -> None:
        self.edges: dict[int, _State] = {}
        self.final = False
        self.number = -1
        self.words = 0

    def signature(self) -> tuple:
        return self.final, *((byte, id(target)) for byte, target in self.edges.items())


def _minimal_automaton(words: list[bytes]) -> _State:
    """Adds sorted words one by one and shares each finished ending with an equal earlier one."""
    root, known, path = _State(), {}, []
    previous = b""

    def share(down_to: int) -> None:
        while len(path) > down_to:
            parent, byte, child = path.pop()
            parent.edges[byte] = known.setdefault(child.signature(), child)

    for word in words:
        common = 0
        while common < min(len(word), len(previous)) and word[common] == previous[common]:
            common += 1
        share(common)
        state = path[-1][2] if path else root
        for byte in word[common:]:
            child = _State()
            state.edges[byte] = child
            path.append((state, byte, child))
            state = child
        state.final = True
        previous = word
    share(0)
    return root


def write_lexicon(entries: Iterable[tuple[bytes, bytes]], path: str) -> None:
    """Write ``(word, token ids as little-endian 32-bit integers)`` entries; words that are empty or long are left out."""
    rows = sorted((word, ids) for word, ids in dict(entries).items() if 0 < len(word) <= MAX_BYTES)
    root = _minimal_automaton([word for word, _ in rows])
    states: list[_State] = []

    def number(state: _State) -> None:
        """Gives states their numbers and counts the words that end at or beyond each."""
        stack = [(state, False)]
        while stack:
            at, done = stack.pop()
            if done:
                at.words = at.final + sum(target.words for target in at.edges.values())
            elif at.number < 0:
                at.number = len(states)
                states.append(at)
                stack.append((at, True))
                stack += [(target, False) for target in at.edges.values() if target.number < 0]

    number(root)
    edges = []
    for state in states:
        skipped = int(state.final)
        for byte, target in sorted(state.edges.items()):
            edges.append((state.number * 256 + byte, target.number, skipped))
            skipped += target.words
    edges.sort()
    keys, targets, outputs = np.array(edges, np.int32).reshape(-1, 3).T
    lengths = np.array([len(ids) // 4 for _, ids in rows], np.int32)
    ids = np.frombuffer(b"".join(ids for _, ids in rows), np.int32)
    parts = [keys, targets, outputs, np.array([s.final for s in states], np.int32), np.cumsum([0, *lengths], dtype=np.int32), ids]
    with open(path, "wb") as out:
        np.array([len(part) for part in parts], np.int32).tofile(out)
        for part in parts:
            np.ascontiguousarray(part).tofile(out)


class Lexicon:
    """Read-only view of a written lexicon; processes of one machine share its pages."""

    def __init__(self, path: str) -> None:
        data = np.memmap(path, np.int32, "r")
        bounds = np.cumsum([6, *data[:6]])
        self.keys, self.targets, self.outputs, self.final, self.starts, self.ids = (
            data[a:b] for a, b in zip(bounds, bounds[1:])
        )

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """Token ids of each word, or None where the lexicon lacks it."""
        if not words or not len(self.keys):
            return [None] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        text = np.frombuffer(b"".join(words), np.uint8)
        state = np.zeros(len(words), np.int64)
        row = np.zeros(len(words), np.int64)
        alive = np.flatnonzero((lengths > 0) & (lengths <= MAX_BYTES))
        found = np.zeros(len(words), bool)
        for at in range(MAX_BYTES):
            key = state[alive] * 256 + text[starts[alive] + at]
            edge = np.minimum(np.searchsorted(self.keys, key.astype(np.int32)), len(self.keys) - 1)
            known = self.keys[edge] == key
            alive, edge = alive[known], edge[known]
            state[alive] = self.targets[edge]
            row[alive] += self.outputs[edge]
            ended = lengths[alive] == at + 1
            found[alive[ended]] = self.final[state[alive[ended]]] == 1
            alive = alive[~ended]
            if not len(alive):
                break
        return [self.ids[self.starts[r] : self.starts[r + 1]].tobytes() if ok else None for r, ok in zip(row.tolist(), found.tolist())]
