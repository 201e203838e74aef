"""Near-duplicate documents by SuperMinHash, banding and exact confirmation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.jaccard_join import FEATURES, set_hash, set_points, similar_groups
from lakemart.llm.storage import saved
from lakemart.llm.texts import with_measures, without
from lakemart.llm.words import mixed, shingles, sliced_words

SIGNATURE = 512
BAND_ROWS = 8
BANDS = SIGNATURE // BAND_ROWS
_FRACTION = np.uint64(48)
# A shingle visits positions at even spacing, so bands take theirs in random order.
_BANDED = np.random.default_rng(512).permutation(SIGNATURE)


def super_minhash(text: np.ndarray, values: np.ndarray, texts: int) -> np.ndarray:
    """SuperMinHash signatures, one row of 64-bit values for each text.

    Each element visits the signature's positions in an order of its own, a
    permutation, and leaves its visit number plus a random fraction; a position
    keeps the least value. Visits are made in rounds for all elements together.
    A text is done once none of its positions holds more than the round's
    number, as no later visit can lower one.
    """
    least = np.full((texts, SIGNATURE), np.iinfo(np.uint64).max, np.uint64)
    flat, mask = least.reshape(-1), np.uint64(SIGNATURE - 1)
    spread = mixed(values + np.uint64(1))
    step, at = spread | np.uint64(1), spread >> np.uint64(32)
    is_open = np.bincount(text, minlength=texts) > 0
    open_texts = np.flatnonzero(is_open)
    for visit in range(SIGNATURE):
        if not len(text):
            break
        number = np.uint64(visit)
        fraction = mixed(spread + np.uint64(visit << 32)) >> (np.uint64(64) - _FRACTION)
        position = text * SIGNATURE + ((at + number * step) & mask).astype(np.int64)
        np.minimum.at(flat, position, number << _FRACTION | fraction)
        # Short texts stay open for many rounds, so only open ones are looked at.
        rows = least if len(open_texts) == texts else least[open_texts]
        more = rows.max(axis=1) >= (number + np.uint64(1)) << _FRACTION
        if not more.all():
            is_open[open_texts[~more]] = False
            open_texts, left = open_texts[more], is_open[text]
            text, spread, step, at = text[left], spread[left], step[left], at[left]
    return least


def banded(least: np.ndarray) -> np.ndarray:
    """A hash for each band of every signature."""
    band, shuffled = np.zeros((len(least), BANDS), np.uint64), least[:, _BANDED]
    for row in range(BAND_ROWS):
        band = mixed(band * np.uint64(31) + shuffled[:, row * BANDS : (row + 1) * BANDS])
    return mixed(band + np.arange(BANDS, dtype=np.uint64))


def _lists(rows: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(rows.reshape(-1).view(np.int64)))


def _features(size: int):
    def measure(texts: pa.Array) -> Iterator[tuple[slice, list]]:
        for part, words in sliced_words(texts):
            n = part.stop - part.start
            text, values = shingles(words, size)
            count = np.bincount(text, minlength=n)
            least = super_minhash(text, values, n)
            band = banded(least)
            some = count > 0
            yield part, [count, set_hash(text, values, n), set_points(text, values, n),
                         _lists(band[some], some * BANDS)]

    return measure


def near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Group documents whose sets of word shingles are ``percent`` similar or more.

    Words are compared with A-Z as a-z. Adds ``n_shingles`` (the size of a
    document's set), ``component_id`` (the least id that can be reached over
    links, its own included) and ``kept`` (true for the document with that id).

    Equal sets are one class from the start. Classes meet where a band of their
    SuperMinHash signatures agrees: in crowded buckets first with a few leaders,
    which ties copies together without comparing all their pairs, then with the
    members of the other groups left there. Every such pair is confirmed on the
    full sets. Two documents at 0.8 fail to meet with odds of
    under 1 in 100,000.

    A text of fewer words than a shingle has its whole sequence as one shingle.
    Null texts, and texts without words, have empty sets and are linked with
    nothing. A null id is never the least unless a group has no other. Repeated
    rows are returned as often as they came. Other columns pass through, without
    the text; input columns with the names of the added ones are replaced.
    """
    rest = without(docs, [text, *(x.split()[0] for x in FEATURES.split(", ")),
                          "component_id", "kept"])
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    rows = docs.select(*(docs[f"`{c}`"] for c in rest.columns), F.col(text).alias("_text"),
                       F.monotonically_increasing_id().alias("_row"))
    features = saved(with_measures(rows, "_text", False, FEATURES, _features(shingle_words)),
                     "features")
    named = similar_groups(features, texts, id, shingle_words, percent)
    alone = F.col("n_shingles") == 0
    return features.join(named, "_class", "left").select(
        *(features[f"`{c}`"] for c in rest.columns), "n_shingles",
        F.when(alone, F.col(id)).otherwise(F.col("component_id")).alias("component_id")
    ).withColumn("kept", F.col(id).eqNullSafe(F.col("component_id")))
