"""Words of many texts at once, as numpy arrays over an Arrow string column.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Texts are read as UTF-8 bytes in slices of
bounded size, so memory does not grow with the length of a batch; a single text
longer than a slice is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
SLICE_TEXTS = 4096

_SPACES = [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]
_IN_WORD = np.ones(256, bool)
_IN_WORD[_SPACES] = False

_RANDOM = np.random.default_rng(20_240_229)
_BYTE_HASH = _RANDOM.integers(0, 2**64, 256, np.uint64)
_BYTE_HASH_FOLDED = _BYTE_HASH.copy()
_BYTE_HASH_FOLDED[65:91] = _BYTE_HASH[97:123]
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... n - 1 modulo 2 ** 64."""
    if base not in _POWERS or len(_POWERS[base]) < n:
        grown = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        grown[0] = 1
        _POWERS[base] = np.multiply.accumulate(grown)
    return _POWERS[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values spread so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class RunHashes:
    """Hashes of any run of a sequence, from prefix sums of a polynomial."""

    sums: np.ndarray
    inverse: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> RunHashes:
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_BASE, len(values)), out=sums[1:])
        return cls(sums, _powers(pow(_BASE, -1, 2**64), len(values) + 1))

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverse[start])


@dataclass
class Words:
    """The words of some texts, in order.

    ``data`` holds the texts' bytes end to end and ``bounds`` where each begins,
    with the end last; ``start``, ``end`` and ``text`` give each word's bytes and
    the number of its text, and ``first`` the number of each text's first word.
    """

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first: np.ndarray
    in_word: np.ndarray

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; A-Z count as a-z if ``fold_case``."""
        values = (_BYTE_HASH_FOLDED if fold_case else _BYTE_HASH)[self.data]
        return RunHashes.of(values).between(self.start, self.end)

    def per_text(self, marks: np.ndarray) -> np.ndarray:
        """How many of the marked bytes each text has."""
        sums = np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]


def _buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), bounds


def sliced_words(column: pa.Array, letters: np.ndarray = _IN_WORD) -> Iterator[tuple[slice, Words]]:
    """The words of a string column, slice by slice; null counts as empty.

    ``letters`` says for each of the 256 bytes whether it belongs to a word.
    """
    if not len(column):
        return
    data, bounds = _buffers(column)
    at = 0
    while at < len(column):
        to = int(np.searchsorted(bounds, bounds[at] + SLICE_BYTES, "right")) - 1
        to = min(max(to, at + 1), at + SLICE_TEXTS, len(column))
        yield slice(at, to), _words(
            data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at], letters)
        at = to


def _words(data: np.ndarray, bounds: np.ndarray, letters: np.ndarray) -> Words:
    in_word = letters[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.concatenate(([False], in_word[:-1])) if len(data) else in_word
    after = np.concatenate((in_word[1:], [False])) if len(data) else in_word
    start = np.flatnonzero(in_word & (~before | edge[:-1]))
    end = np.flatnonzero(in_word & (~after | edge[1:])) + 1
    text = np.searchsorted(bounds, start, "right") - 1
    first = np.searchsorted(start, bounds)
    return Words(data, bounds, start, end, text, first, in_word)


def shingles(words: Words, size: int, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ``size`` words of each text: text numbers and hashes, sorted.

    A text with fewer words has its whole sequence as its one run; a text
    without words has none. Hashes keep 52 bits within a text.
    """
    counts = np.diff(words.first)
    runs = RunHashes.of(words.hashes(fold_case))
    start = np.arange(len(words.start))
    whole = start + size <= words.first[words.text + 1]
    short = (counts > 0) & (counts < size)
    start = np.concatenate((start[whole], words.first[:-1][short]))
    end = np.concatenate((start[: whole.sum()] + size, words.first[1:][short]))
    text = np.concatenate((words.text[whole], np.flatnonzero(short))).astype(np.uint64)
    keys = np.sort(text << np.uint64(52) | runs.between(start, end) >> np.uint64(12))
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys
    return (keys >> np.uint64(52)).astype(np.int64), keys & np.uint64(2**52 - 1)
