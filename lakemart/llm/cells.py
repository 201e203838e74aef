"""Groups of similar classes, found through cells that similar ones are likely to share.

A class stands for equal texts. Comparing all classes of a cell would take time with the
square of its size, and a cell of near copies can hold a large part of a corpus. Only
their connected groups are asked for, though, and those need far fewer comparisons.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.components import connected_components
from lakemart.llm.storage import saved

# Classes of a cell that all others meet first, and the size from which a cell is crowded.
LEADERS = 2
CROWD = 32
# A cell of more rows than this is passed on in portions.
_HELD_ROWS = 1_000_000

# What a cell gives: a pair with a leader, another pair, or (cell, class) of a crowded cell.
_LED, _PAIR, _MEMBER = range(3)

Pairs = Callable[[DataFrame], DataFrame]


def _meetings(percent: int, leaders: int, crowd: int):
    """Who meets whom, from rows (cell, class, size) sorted by cell and class."""
    def rows(cell: np.ndarray, klass: np.ndarray, size: np.ndarray) -> Iterator[pa.RecordBatch]:
        start = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
        n = np.diff(np.append(start, len(cell)))
        first, number = np.repeat(start, n), np.repeat(n, n)
        at = np.arange(len(cell))

        def batch(kind: int, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(a), kind, np.int32)), pa.array(a), pa.array(b)], ["kind", "a", "b"])

        for place in range(min(crowd, int(n.max())) - 1):
            later = at[(at - first > place) & ((number < crowd) | (place < leaders))]
            if not len(later):
                break
            a, b = size[first[later] + place], size[later]
            later = later[100 * np.minimum(a, b) >= percent * np.maximum(a, b)]
            yield batch(_LED if place < leaders else _PAIR, klass[first[later] + place], klass[later])
        crowded = number >= crowd
        yield batch(_MEMBER, cell[crowded], klass[crowded])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            held = [np.concatenate((x, y.to_numpy())) for x, y in zip(held, batch.columns)]
            # The last cell may go on in the next batch.
            done = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            if done:
                yield from rows(*(x[:done] for x in held))
                held = [x[done:] for x in held]
            elif len(held[0]) > max(_HELD_ROWS, 2 * crowd):
                yield from rows(*held)
                held = [x[:crowd] for x in held]
        if len(held[0]):
            yield from rows(*held)

    return run


def teams_of_cells(
    classes: DataFrame, percent: int, similar: Pairs, crowded_pairs: Pairs
) -> DataFrame:
    """The connected group (``team``) of each class that is linked to another: class, team.

    ``classes`` has a row (class, size, cells) for each class. ``similar`` keeps the pairs
    (a, b) that are links. The classes of a cell meet a few leaders first, which ties copies
    together. After that only classes of different teams are compared: all pairs in small
    cells, and in crowded ones those that ``crowded_pairs`` lists from rows (cell, class,
    team); it may leave out pairs that cannot be links.
    """
    rows = classes.select(F.explode("cells").alias("cell"), "class", F.col("size").cast("long"))
    met = saved(rows.repartition("cell").sortWithinPartitions("cell", "class").mapInArrow(
        _meetings(percent, LEADERS, CROWD), "kind int, a long, b long").distinct(), "met")
    led = similar(met.where(F.col("kind") == _LED).select("a", "b"))
    found = connected_components(led)

    def with_team(pairs: DataFrame, side: str) -> DataFrame:
        named = found.select(F.col("node").alias(side), F.col("component").alias(f"{side}_team"))
        return pairs.join(named, side, "left").withColumn(f"{side}_team", F.coalesce(f"{side}_team", side))

    others = with_team(with_team(met.where(F.col("kind") == _PAIR), "a"), "b").where("a_team != b_team")
    members = with_team(met.where(F.col("kind") == _MEMBER), "b").select(
        F.col("a").alias("cell"), F.col("b").alias("class"), F.col("b_team").alias("team"))
    pairs = others.select("a", "b").union(crowded_pairs(members).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))).distinct()
    found = connected_components(similar(pairs).union(found.select("node", "component")))
    return found.select(F.col("node").alias("class"), F.col("component").alias("team"))
