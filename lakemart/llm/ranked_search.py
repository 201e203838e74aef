"""Ranked search: the documents whose words say most about each item's text.

A document matters to the items only through the words it shares with them and its
length, and many documents (copies, short notices) agree in all of that. Such documents
form one class, which is scored once. Only the classes that reach an item's best list
are opened again into their documents, smallest ids first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.llm.storage import saved
from lakemart.llm.texts import with_measures, without
from lakemart.llm.words import sliced_words

# Words of this many items' texts are looked up in one pass over the documents.
BLOCK_TERMS = 500_000
# Values held at once while scoring.
SCORED_VALUES = 2_000_000

# A term is a run of ASCII letters and digits and of all characters beyond ASCII.
_TERM = np.array([x >= 0x80 or chr(x).isalnum() for x in range(256)])
_BEST = "item long, score long, first long, class long"


def _lists(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(values, kind))


def _term_sets(texts: pa.Array) -> Iterator[tuple[slice, list]]:
    """A hash of each distinct term of every text."""
    for part, words in sliced_words(texts, _TERM):
        found = np.unique(np.stack([words.text.astype(np.uint64), words.hashes(True)]), axis=1)
        count = np.bincount(found[0].astype(np.int64), minlength=part.stop - part.start)
        yield part, [_lists(found[1].view(np.int64), count, pa.int64())]


def _bags(vocabulary: np.ndarray):
    """Each text's number of terms, and how often it has each term of the vocabulary."""
    def measure(texts: pa.Array) -> Iterator[tuple[slice, list]]:
        for part, words in sliced_words(texts, _TERM):
            hashes, n = words.hashes(True), part.stop - part.start
            at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = vocabulary[at] == hashes
            found, times = np.unique(words.text[known] * len(vocabulary) + at[known],
                                     return_counts=True)
            count = np.bincount(found // len(vocabulary), minlength=n)
            yield part, [np.diff(words.first), _lists(found % len(vocabulary), count, pa.int32()),
                         _lists(times, count, pa.int32())]

    return measure


def _best_classes(weight: np.ndarray, items: np.ndarray, first: np.ndarray, n: int, top: int):
    """The best classes of a task for each of ``n`` items.

    The items with term ``t`` are ``items[first[t] : first[t + 1]]``. Of equal scores the
    class with the smaller first id counts as better.
    """
    holders = np.diff(first)

    def scores(terms: np.ndarray, times: np.ndarray, row: np.ndarray, m: np.ndarray) -> np.ndarray:
        gain = weight[terms] * (1_000_000_000 * times // (1000 * times + 8 * m[row]))
        each = holders[terms]
        start = np.repeat(first[terms] - np.concatenate(([0], np.cumsum(each)[:-1])), each)
        item = items[start + np.arange(len(start))]
        # Sums stay below 2 ** 53, where doubles are exact.
        return np.bincount(np.repeat(row, each) * n + item, np.repeat(gain, each),
                           len(m) * n).astype(np.int64).reshape(len(m), n)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((4, 0), np.int64)
        for batch in batches:
            ids, firsts, m = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            lengths = batch.column(3).value_lengths().to_numpy()
            terms, times = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (3, 4))
            row = np.repeat(np.arange(len(ids)), lengths)
            held = n + np.bincount(row, holders[terms], len(ids))
            chunk = (np.cumsum(held) // SCORED_VALUES).astype(np.int64)
            for number in np.unique(chunk):
                a, b = np.searchsorted(chunk, [number, number + 1])
                x, y = np.searchsorted(row, [a, b])
                score = scores(terms[x:y], times[x:y], row[x:y] - a, m[a:b])
                least = np.ones(n, np.int64)
                if b - a > top:
                    least = np.maximum(least, np.partition(score, b - a - top, axis=0)[b - a - top])
                at, item = np.nonzero(score >= least)
                best = np.concatenate(
                    [best, [item, score[at, item], firsts[a:b][at], ids[a:b][at]]], axis=1)
                best = best[:, np.lexsort((best[2], -best[1], best[0]))]
                rank = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
                best = best[:, rank < top]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best],
                                         ["item", "score", "first", "class"])

    return run


def _block_results(docs: DataFrame, items: list, top: int) -> DataFrame | None:
    """The best documents for a block of items (row, terms): row, rank, id, score."""
    sets = [np.array(x["terms"], np.int64).view(np.uint64) for x in items]
    vocabulary, term = np.unique(np.concatenate(sets), return_inverse=True)
    if not len(vocabulary):
        return None
    bags = saved(with_measures(docs, "text", False, "n long, terms array<int>, times array<int>",
                               _bags(vocabulary)), "bags")
    texts, total = bags.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    if not texts:
        return None
    # One count for each word of the block's items.
    held = dict(bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * held.get(t, 0) + 1)))
                       for t in range(len(vocabulary))], np.int64)
    known = bags.where(F.size("terms") > 0).select(
        "id", "terms", "times", F.expr(f"10 + (90 * n * {texts}L) div {total}L").alias("m"))
    known = known.withColumn("bag", F.xxhash64("terms", "times", "m"))
    same = ["bag", "m", "terms", "times"]
    classes = saved(known.groupBy(*same).agg(F.min("id").alias("first")).withColumn(
        "class", F.monotonically_increasing_id()), "classes")

    order = np.argsort(term, kind="stable")
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])[order]
    bounds = np.searchsorted(term[order], np.arange(len(vocabulary) + 1))
    latest = F.lit(2**63 - 1)
    best = classes.select("class", F.coalesce("first", latest), "m", "terms", "times").mapInArrow(
        _best_classes(weight, owner, bounds, len(sets), top), _BEST)
    by_item = Window.partitionBy("item").orderBy(F.desc("score"), "first", "class")
    best = saved(best.withColumn("place", F.row_number().over(by_item)).where(
        F.col("place") <= top), "best")

    # Equal hashes are no proof, so members must agree with their class in full.
    picked = classes.join(best.select("class").distinct(), "class")
    members = known.join(picked.drop("first"), same).select("class", "id")
    by_class = Window.partitionBy("class").orderBy(F.asc_nulls_last("id"))
    members = members.withColumn("member", F.row_number().over(by_class)).where(
        F.col("member") <= top)
    by_rank = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = members.join(best, "class").withColumn("rank", F.row_number().over(by_rank))
    number = F.element_at(F.lit([x["row"] for x in items]), (F.col("item") + 1).cast("int"))
    return saved(ranked.where(F.col("rank") <= top).select(
        number.alias("row"), "rank", F.col("id"), "score"), "ranked")


def ranked_search(
    items: DataFrame, docs: DataFrame, item_text: str = "text", id: str = "doc_id",
    text: str = "text", top: int = 10,
) -> DataFrame:
    """The ``top`` best documents for each item, by the terms they share.

    Terms are runs of ASCII letters and digits and of characters beyond ASCII, with A-Z as
    a-z. A rare term weighs more than a common one, repeats count with falling effect, and
    long documents need more of them. Scores are whole numbers, so ranks never depend on
    how the work was dealt out.

    Returns the item's columns but its text, with ``rank`` (from 1), the document's id and
    ``score``; input columns with these names are replaced. Equal scores go to the smaller
    id, null ids last. Documents with no term in common with an item are not ranked for it,
    so an item may have fewer rows or none. Null texts have no terms. Repeated items and
    documents count as often as they come.
    """
    rest = without(items, [item_text, "rank", "score", id])
    rows = saved(with_measures(
        items.select(F.struct(*(items[f"`{c}`"] for c in rest.columns)).alias("rest"),
                     F.monotonically_increasing_id().alias("row"),
                     F.col(f"`{item_text}`").alias("text")),
        "text", False, "terms array<long>", _term_sets), "items")
    docs = docs.select(docs[f"`{id}`"].cast("long").alias("id"), docs[f"`{text}`"].alias("text"))
    terms = rows.agg(F.sum(F.size("terms"))).first()[0] or 0
    blocks, found = terms // BLOCK_TERMS + 1, []
    for block in range(blocks):
        # Hashing deals the items out evenly, so no block outgrows a worker's memory.
        some = rows.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == block).select("row", "terms")
        result = _block_results(docs, some.collect(), top) if terms else None
        found += [result] if result is not None else []
    if not found:
        return rest.limit(0).select(*(rest[f"`{c}`"] for c in rest.columns), F.lit(0).alias("rank"),
                                    F.lit(0).cast("long").alias(id), F.lit(0).cast("long").alias("score"))
    ranked = found[0]
    for more in found[1:]:
        ranked = ranked.union(more)
    return rows.join(ranked, "row").select("rest.*", "rank", F.col("id").alias(id), "score")
