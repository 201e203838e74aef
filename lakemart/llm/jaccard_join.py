"""Join documents whose sets of word n-grams overlap, without comparing all of them.

Each set is hashed into groups of n-grams, and how many it has in each group makes it a
point. Two sets share at most the sum of the smaller counts, so points and boxes of
points rule out most pairs before any set is read.

The points of random text fill every box, so one tree over a whole corpus would rule out
nothing. Documents are therefore first dealt into cells. A cell is an n-gram among the
rarest of a set; two sets that are similar enough always have one of these in common.
Every cell gets a tree of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.cells import teams_of_cells
from lakemart.llm.storage import saved
from lakemart.llm.texts import ship_code, with_measures, without
from lakemart.llm.vector_codes import hilbert_places
from lakemart.llm.words import mixed, shingles, sliced_words

GROUPS = 256
LEAF_SETS = 64
# N-grams are counted in this many buckets; those in crowded buckets count as common.
_BUCKET_BITS = 16
_HIGH_BITS = 36

FEATURES = "n_shingles long, _class long, _counts binary, _cells array<long>"
_SETS = "class long, shingles array<long>"
_LEAF = ("cell long, leaf long, least int, first_team long, last_team long, high array<int>, "
         "sets array<long>, teams array<long>, sizes array<int>, points binary, "
         "earlier array<long>, earlier_counts array<int>")

_LEAF_LISTS = ("sets", "teams", "sizes", "points", "earlier", "earlier_counts")


def _lists(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(values, kind))


def _packed(counts: np.ndarray) -> bytes:
    """Counts in a byte each if they all fit, otherwise in four."""
    return counts.astype("u1" if counts.max(initial=0) < 256 else "<i4").tobytes()


def _unpacked(packed: bytes, rows: int = 1) -> np.ndarray:
    kind = "u1" if len(packed) == rows * GROUPS else "<i4"
    return np.frombuffer(packed, kind).astype(np.int32).reshape(rows, GROUPS)


def _matrix(column: pa.Array) -> np.ndarray:
    """The packed counts of a column, a row for each."""
    return np.concatenate([np.zeros((0, GROUPS), np.int32), *map(_unpacked, column.to_pylist())])


def _loads(size: int):
    """How many n-grams of a task's texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load = np.zeros(1 << _BUCKET_BITS, np.int64)
        for batch in batches:
            for _, words in sliced_words(batch.column(0)):
                _, values = shingles(words, size)
                load += np.bincount(values & np.uint64(len(load) - 1), minlength=len(load))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(load))), pa.array(load)], ["bucket", "load"])

    return run


def _bucket_ranks(docs: DataFrame, size: int) -> np.ndarray:
    """The place of each bucket from emptiest to fullest; one number for each bucket."""
    ship_code(docs.sparkSession)
    loads = docs.select(F.col("text").cast("string")).mapInArrow(
        _loads(size), "bucket long, load long").groupBy("bucket").agg(F.sum("load")).collect()
    load = np.zeros(1 << _BUCKET_BITS, np.int64)
    for bucket, total in loads:
        load[bucket] = total
    rank = np.empty(len(load), np.uint64)
    rank[np.argsort(load, kind="stable")] = np.arange(len(load), dtype=np.uint64)
    return rank


def set_hash(text: np.ndarray, values: np.ndarray, texts: int) -> np.ndarray:
    """A 64-bit hash of each text's set of values."""
    total = np.zeros(texts, np.uint64)
    np.add.at(total, text, mixed(values ^ np.uint64(0x2545F4914F6CDD1D)))
    return mixed(total).view(np.int64)


def rarest(text: np.ndarray, values: np.ndarray, rank: np.ndarray, count: np.ndarray,
           percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The cells of each text and how many it has.

    A set of ``n`` shares at least ``percent`` of its n-grams with any similar set. All
    sets sort theirs alike, so one of the first ``n`` less that share, plus one, is shared.
    """
    bucket = values & np.uint64(len(rank) - 1)
    # Rank and remaining bits hold the whole hash, so different n-grams stay different.
    order = rank[bucket] << np.uint64(_HIGH_BITS) | values >> np.uint64(_BUCKET_BITS)
    keys = np.sort(text.astype(np.uint64) << np.uint64(52) | order)
    wanted = np.where(count > 0, count + (-percent * count) // 100 + 1, 0)
    first = np.concatenate(([0], np.cumsum(count)))[:-1]
    place = np.arange(len(keys)) - np.repeat(first, count)
    chosen = keys[place < np.repeat(wanted, count)]
    return (chosen & np.uint64(2**52 - 1)).view(np.int64), wanted


def _features(size: int, percent: int, rank: np.ndarray):
    def measure(texts: pa.Array) -> Iterator[tuple[slice, list]]:
        for part, words in sliced_words(texts):
            n = part.stop - part.start
            text, values = shingles(words, size)
            count = np.bincount(text, minlength=n)
            cells, cell_count = rarest(text, values, rank, count, percent)
            yield part, [count, set_hash(text, values, n), set_points(text, values, n),
                         _lists(cells, cell_count, pa.int64())]

    return measure


def set_points(text: np.ndarray, values: np.ndarray, texts: int) -> pa.Array:
    """How many values each text has in each group."""
    group = (mixed(values) % np.uint64(GROUPS)).astype(np.int64)
    points = np.bincount(text * GROUPS + group, minlength=texts * GROUPS)
    return pa.array([_packed(x) for x in points.reshape(texts, GROUPS)], pa.binary())


def _sets(size: int):
    """Each text's whole set of n-grams."""
    def measure(texts: pa.Array) -> Iterator[tuple[slice, list]]:
        for part, words in sliced_words(texts):
            text, values = shingles(words, size)
            n = part.stop - part.start
            yield part, [set_hash(text, values, n), _lists(
                values.view(np.int64), np.bincount(text, minlength=n), pa.int64())]

    return measure


def _leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the sorted points of each cell into leaves, each with its box."""
    for batch in batches:
        cell, number, team, size = (batch.column(i).to_numpy() for i in range(4))
        points = _matrix(batch.column(4))
        edge = np.flatnonzero(np.diff(cell, prepend=cell[:1] - 1)) if len(cell) else cell
        cuts = [np.arange(a, b, LEAF_SETS) for a, b in zip(edge, [*edge[1:], len(cell)])]
        start = np.concatenate(cuts) if cuts else np.zeros(0, np.int64)
        if not len(start):
            continue
        lengths = np.diff(np.append(start, len(cell)))
        earlier = batch.column(5).value_lengths().to_numpy()
        yield pa.RecordBatch.from_arrays([
            pa.array(cell[start]), pa.array(number[start]),
            pa.array(np.minimum.reduceat(size, start)),
            pa.array(team[start]), pa.array(team[start + lengths - 1]),
            _lists(np.maximum.reduceat(points, start).reshape(-1), np.full(len(start), GROUPS), pa.int32()),
            _lists(number, lengths, pa.int64()), _lists(team, lengths, pa.int64()),
            _lists(size, lengths, pa.int32()), pa.array([_packed(points[x : x + n]) for x, n in zip(start, lengths)]),
            _lists(batch.column(5).flatten().to_numpy(), np.add.reduceat(earlier, start), pa.int64()),
            _lists(earlier, lengths, pa.int32()),
        ], [x.split()[0] for x in _LEAF.split(", ")])


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each point's place on a Hilbert curve through eight wider groups."""
    for batch in batches:
        points = _matrix(batch.column("counts")).reshape(len(batch), 8, GROUPS // 8).sum(axis=2)
        bits = np.minimum(points * 64 // (points.max(initial=0) + 1), 63)
        place = hilbert_places(bits, 6) if len(batch) else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place)],
                                         [*batch.schema.names, "place"])


def _met_earlier(a: dict, b: dict) -> np.ndarray:
    """Which members of two leaves share an earlier cell, as a matrix."""
    cells, at = np.unique(np.concatenate((a["earlier"], b["earlier"])), return_inverse=True)
    held = np.zeros((len(a["sets"]) + len(b["sets"]), len(cells)), np.float32)
    held[np.repeat(np.arange(len(held)), np.concatenate((a["earlier_counts"], b["earlier_counts"]))), at] = 1
    return held[: len(a["sets"])] @ held[len(a["sets"]) :].T > 0


def _near_points(percent: int):
    """Pairs from two leaves whose counts leave room for the overlap asked for.

    Near copies share many cells; a pair is listed in the first of these only.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            for i in range(len(batch)):
                row = {c: batch.column(c)[i] for c in names}
                row = {c: _unpacked(x.as_py(), len(row[f"{c[0]}_sets"])) if c.endswith("points")
                       else x.values.to_numpy() for c, x in row.items()}
                a, b = ({k: row[f"{side}_{k}"] for k in _LEAF_LISTS} for side in "ab")
                shared = np.minimum(a["points"][:, None], b["points"][None]).sum(axis=2)
                enough = (100 + percent) * shared >= percent * (a["sizes"][:, None] + b["sizes"])
                enough &= a["teams"][:, None] != b["teams"]
                if a["sets"][0] == b["sets"][0]:  # A leaf with itself.
                    enough = np.triu(enough)
                if enough.any():
                    enough &= ~_met_earlier(a, b)
                x, y = np.nonzero(enough)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a["sets"][x]), pa.array(b["sets"][y])], ["a", "b"])

    return run


def tree_pairs(members: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """Pairs of different teams in a cell that its tree does not rule out."""
    columns = ["cell", "class", "team", "size", "counts", "earlier"]
    # Counts are wide and near copies share dozens of cells, so each class is joined once.
    held = members.groupBy("class", "team").agg(F.collect_set("cell").alias("cells"))
    placed = points.join(held, "class").select(
        "class", "team", "size", "counts", "cells").mapInArrow(
        _places, "class long, team long, size int, counts binary, cells array<long>, place long"
    ).withColumn("cell", F.explode("cells")).withColumn(
        "earlier", F.expr("filter(cells, x -> x < cell)"))
    # Most leaves hold one team only, and two leaves of the same team need not meet.
    order = ["cell", "team", "place", "class"]
    leaves = saved(placed.repartitionByRange(*order).sortWithinPartitions(*order).select(
        *columns).mapInArrow(_leaves, _LEAF), "leaves")
    a, b = (leaves.select("cell", *(F.col(c).alias(f"{side}_{c}") for c in leaves.columns[1:]))
            for side in "ab")
    corners = F.aggregate(F.zip_with("a_high", "b_high", lambda x, y: F.least(x, y)), F.lit(0),
                          lambda x, y: x + y)
    one_team = F.expr("a_first_team = b_last_team AND a_last_team = b_first_team")
    met = a.join(b, "cell").where("a_leaf <= b_leaf").where(~one_team).where(
        (100 + percent) * corners >= percent * (F.col("a_least") + F.col("b_least")))
    names = [f"{side}_{c}" for side in "ab" for c in _LEAF_LISTS]
    return met.select(*names).mapInArrow(_near_points(percent), "a long, b long")


def _close_pairs(percent: int):
    """The pairs whose own counts leave room for the overlap asked for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Counts are wide, so few rows at a time keep memory low.
        for batch in (x.slice(at, 1024) for x in batches for at in range(0, len(x), 1024)):
            a, b = (_matrix(batch.column(f"{x}_counts")) for x in "ab")
            shared, sizes = np.minimum(a, b).sum(axis=1), a.sum(axis=1) + b.sum(axis=1)
            enough = pa.array((100 + percent) * shared >= percent * sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column(x).filter(enough) for x in "ab"], ["a", "b"])

    return run


def similar_sets(
    pairs: DataFrame, classes: DataFrame, texts: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """The pairs whose full sets are similar enough.

    Sets are larger than their texts, so they are built only for pairs that the counts in
    ``classes`` (class, id, counts) do not rule out. ``texts`` has the columns id and text.
    """
    for side in "ab":
        pairs = pairs.join(classes.select(F.col("class").alias(side),
                                          F.col("counts").alias(f"{side}_counts")), side)
    close = saved(pairs.mapInArrow(_close_pairs(percent), "a long, b long"), "close")
    ends = close.select(F.col("a").alias("class")).union(close.select("b")).distinct()
    met = saved(classes.join(ends, "class", "left_semi").select(F.col("id").alias("met")), "ids")
    sets = with_measures(texts.join(met, F.col("id").eqNullSafe(F.col("met")), "left_semi"),
                         "text", False, _SETS, _sets(shingle_words))
    sets = saved(sets.groupBy("class").agg(F.any_value("shingles").alias("shingles")), "sets")
    for side in "ab":
        close = close.join(sets.select(F.col("class").alias(side),
                                       F.col("shingles").alias(f"{side}_set")), side)
    both = F.size(F.array_intersect("a_set", "b_set"))
    either = F.size("a_set") + F.size("b_set") - both
    return close.where(100 * both >= percent * either).select("a", "b")


def similar_groups(
    features: DataFrame, texts: DataFrame, id: str, shingle_words: int, percent: int
) -> DataFrame:
    """The least id of each set's group over links: _class, component_id.

    ``features`` has the columns of ``FEATURES`` and a row number ``_row``.
    """
    # Equal sets are one class, described by one of its rows.
    first = saved(features.where("n_shingles > 0").groupBy(F.col("_class").alias("class")).agg(
        F.min(id).alias("id"), F.min("_row").alias("_row")), "classes")
    described = features.join(first.select("_row"), "_row", "left_semi").select(
        F.col("_class").alias("class"), F.col("n_shingles").cast("int").alias("size"),
        F.col("_counts").alias("counts"), F.col("_cells").alias("cells"))
    points = described.drop("cells")
    classes = saved(first.drop("_row").join(points, "class"), "points")
    teams = teams_of_cells(
        described, percent,
        lambda pairs: similar_sets(pairs, classes, texts, shingle_words, percent),
        lambda left: tree_pairs(left, classes.drop("id"), percent))
    named = classes.join(teams, "class", "left").select(
        "class", "id", F.coalesce("team", "class").alias("component"))
    least = named.groupBy("component").agg(F.min("id").alias("component_id"))
    return named.join(least, "component").select(F.col("class").alias("_class"), "component_id")


def jaccard_groups(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``percent`` or more.

    The similarity is that of their sets of ``shingle_words``-word n-grams, with A-Z as a-z.
    No link is missed: cells, boxes and counts only rule out pairs that cannot be similar
    enough, and all others are compared on their full sets.

    Adds ``n_shingles`` (the size of a document's set) and ``component_id`` (the least id
    that can be reached over links, its own included).

    A text of fewer words than an n-gram has its whole sequence as its only one. Null texts,
    and texts without words, have empty sets and are linked with nothing. A null id is never
    the least unless a group has no other. Repeated rows are returned as often as they came.
    Other columns pass through, without the text; input columns with the names of the added
    ones are replaced.
    """
    added = [x.split()[0] for x in FEATURES.split(", ")]
    rest = without(docs, [text, *added, "component_id"])
    texts = docs.select(docs[f"`{id}`"].alias("id"), docs[f"`{text}`"].alias("text"))
    rank = _bucket_ranks(texts, shingle_words)
    rows = docs.select(*(docs[f"`{c}`"] for c in rest.columns), docs[f"`{text}`"].alias("_text"),
                       F.monotonically_increasing_id().alias("_row"))
    features = saved(with_measures(rows, "_text", False, FEATURES,
                                   _features(shingle_words, percent, rank)), "features")
    named = similar_groups(features, texts, id, shingle_words, percent)
    return features.join(named, "_class", "left").select(
        *(features[f"`{c}`"] for c in rest.columns), "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col(id)).otherwise(F.col("component_id")).alias(
            "component_id"))
