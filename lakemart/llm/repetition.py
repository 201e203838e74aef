"""Quality rules for repetitive text, from a suffix array over each text's words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.texts import with_measures
from lakemart.llm.words import RunHashes, Words, mixed, sliced_words

WINDOW = 8
SYMBOLS = "#*$%&|<>"
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in SYMBOLS]] = True

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "longest_repeat long"
)


def _suffix_array(values: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and the slot where each slot's group begins.

    Prefix doubling: suffixes that agree on 1, 2, 4, ... values share a group,
    and each step sorts only groups that still hold several suffixes. It stops
    at ``least`` values (a power of two), so the suffixes left in one group
    share a prefix of ``least`` or more.
    """
    n = len(values)
    order = np.argsort(values, kind="stable")
    fresh = np.concatenate(([True], values[order[1:]] != values[order[:-1]]))
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    slots = np.arange(n)
    group = np.maximum.accumulate(np.where(fresh, slots, 0))
    rank[order] = group
    length = 1
    while True:
        size = np.bincount(group, minlength=n)
        tied = np.flatnonzero(size[group] > 1)
        if length >= least or not len(tied):
            return order, group
        member = order[tied]
        key = group[tied] * (n + 1) + rank[np.minimum(member + length, n)] + 1
        by = np.argsort(key, kind="stable")
        key, member = key[by], member[by]
        order[tied] = member
        fresh = np.concatenate(([True], key[1:] != key[:-1]))
        group[tied] = tied[np.maximum.accumulate(np.where(fresh, np.arange(len(tied)), 0))]
        rank[order[tied]] = group[tied]
        length *= 2


def _repeats(words: Words, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text in repeated runs of ``least`` words, and its longest repeat."""
    texts, n = len(words.bounds) - 1, len(words.start)
    covered, longest = np.zeros(texts, np.int64), np.zeros(texts, np.int64)
    if not n:
        return covered, longest
    own = mixed(words.hashes() ^ mixed(words.text.astype(np.uint64) + np.uint64(1)))
    order, group = _suffix_array(own, least)
    pair = np.flatnonzero(group[1:] == group[:-1])
    if not len(pair):
        return covered, longest
    a, b = order[pair], order[pair + 1]
    # Longest common prefix of neighbours: the most values that still hash alike.
    runs, low, end = RunHashes.of(own), np.full(len(pair), least), words.first[words.text[a] + 1]
    high = end - np.maximum(a, b)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = runs.between(a, a + middle) == runs.between(b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    change = np.zeros(n + 1, np.int64)
    for start in (a, b):
        np.add.at(change, start, 1)
        np.add.at(change, start + low, -1)
    inside = np.cumsum(change[:-1]) > 0
    covered = np.bincount(words.text[inside], minlength=texts)
    np.maximum.at(longest, words.text[a], low)
    return covered, longest


def _duplicate_lines(text: str | None) -> int:
    if not text or "\n" not in text:
        return 0
    lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def _measures(texts: pa.Array) -> Iterator[tuple[slice, list[np.ndarray]]]:
    for part, words in sliced_words(texts):
        characters = (words.data & 0xC0) != 0x80
        covered, longest = _repeats(words, WINDOW)
        lines = texts[part.start : part.stop].to_pylist()
        yield part, [
            np.diff(words.first), words.per_text(characters & words.in_word),
            words.per_text(_SYMBOL[words.data]), np.array([_duplicate_lines(x) for x in lines]),
            covered, longest,
        ]


def repetition_rules(
    docs: DataFrame, text: str = "text", carry_text: bool = True, min_words: int = 20,
    max_repeated_percent: int = 30, max_repeat_words: int = 100,
) -> DataFrame:
    """Measure every text and judge whether it is fit to train on.

    A suffix array over a text's words puts equal runs side by side, and the
    longest common prefixes of neighbouring suffixes give its maximal repeated
    runs of 8 words or more. ``n_repeat_words`` is the number of words that
    their spans cover together, ``longest_repeat`` the length of the longest.

    ``base_failed`` is true for a text of fewer than ``min_words`` words or with
    more than ``max_repeated_percent`` of them repeated. ``kept`` is false then,
    and also if one run longer than ``max_repeat_words`` words occurs twice.

    Every row is returned with its own columns and the measures; an input column
    with the name of a measure is replaced. Null and empty texts have no words,
    so they are not kept. Repeated rows are judged alike, each on its own.
    """
    measured = with_measures(docs, text, carry_text, MEASURES, _measures)
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (F.col("longest_repeat") <= max_repeat_words))
