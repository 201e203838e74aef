"""Nearest neighbours among many vectors: a graph built by descent, and greedy search."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.llm.storage import saved
from lakemart.llm.texts import ship_code

BLOCK = 128
CELL = 48
PROJECTIONS = 4


def _sound(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _distance(a: Column, b: Column) -> Column:
    squares = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def _close_pairs(nodes: np.ndarray, vectors: np.ndarray, within: np.ndarray) -> tuple:
    """Ordered pairs of a small group whose distance is below the first one's limit."""
    squares = (vectors * vectors).sum(axis=1)
    apart = np.sqrt(np.maximum(squares[:, None] + squares - 2 * vectors @ vectors.T, 0))
    np.fill_diagonal(apart, np.inf)
    a, b = np.nonzero(apart < within[:, None])
    return nodes[a], nodes[b], apart[a, b]


def _pairs_batch(found: list[tuple]) -> pa.RecordBatch:
    columns = [np.concatenate(x) for x in zip(*found)]
    return pa.RecordBatch.from_arrays(
        [pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int64(), pa.float32()))],
        ["node", "other", "distance"])


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _block_pairs(batches: Iterator[pa.RecordBatch], degree: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, vectors, found = batch.column(0).to_numpy(), _matrix(batch.column(1)), []
        for at in range(0, len(nodes), BLOCK):
            own, block = nodes[at : at + BLOCK], vectors[at : at + BLOCK]
            a, b, apart = _close_pairs(own, block, np.full(len(own), np.inf))
            others = len(own) - 1
            if others > degree:
                apart = apart.reshape(-1, others)
                near = np.argpartition(apart, degree, axis=1)[:, :degree]
                at_near = (near + np.arange(len(own))[:, None] * others).ravel()
                a, b, apart = a[at_near], b[at_near], apart.ravel()[at_near]
            found.append((a, b, apart))
        if found:
            yield _pairs_batch(found)


def _cell_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = batch.column(0)
        members, bounds = cells.flatten(), cells.offsets.to_numpy() - cells.offsets[0].as_py()
        nodes, within = (members.field(x).to_numpy() for x in (0, 1))
        vectors = _matrix(members.field(2))
        yield _pairs_batch([_close_pairs(nodes[a:b], vectors[a:b], within[a:b])
                            for a, b in zip(bounds[:-1], bounds[1:])])


def _first(rows: DataFrame, by: list[str], order: list[str], n: int) -> DataFrame:
    """The first ``n`` rows of each group."""
    place = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("place", place).where(F.col("place") <= n)


def _nearest(pairs: DataFrame, degree: int) -> DataFrame:
    """Each node's nearest others: node, near (structs of distance and other), reach."""
    once = pairs.groupBy("node", "other").agg(F.min("distance").alias("distance"))
    near = _first(once, ["node"], ["distance", "other"], degree).groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("distance", "other"))).alias("near"))
    full = F.size("near") == degree
    return near.withColumn("reach", F.when(full, F.element_at("near.distance", -1)).otherwise(
        F.lit(float("inf")).cast("float")))


def neighbour_graph(nodes: DataFrame, degree: int = 24, rounds: int = 5) -> DataFrame:
    """A graph of near neighbours among distinct vectors, by NN-descent.

    ``nodes`` has ``node`` (long) and ``vector``, all of one length. First neighbours
    are the nearest in blocks along a few random directions. Then, in each round, the
    neighbours of a node, in either direction, are compared with one another, since a
    neighbour's neighbour is likely to be a neighbour. A node with many of them has
    them dealt into cells of bounded size, anew each round.

    Returns ``node``, ``near`` (up to ``degree`` structs of distance and other node,
    nearest first) and ``reach``, the distance of the last of them.
    """
    nodes = nodes.select("node", F.col("vector").cast("array<float>").alias("vector"))
    pair = "node long, other long, distance float"
    first = nodes.select(F.size("vector")).first()
    directions = np.random.default_rng(7).normal(size=(PROJECTIONS, first[0] if first else 1))
    ship_code(nodes.sparkSession)

    def blocks(direction: np.ndarray) -> DataFrame:
        weights = F.array(*(F.lit(float(x)) for x in direction))
        products = F.zip_with("vector", weights, lambda x, y: x * y)
        along = F.aggregate(products, F.lit(0.0), lambda total, x: total + x)
        ordered = nodes.withColumn("along", along).repartitionByRange("along").sortWithinPartitions("along")
        return ordered.select("node", "vector").mapInArrow(lambda x: _block_pairs(x, degree), pair)

    graph = saved(_nearest(reduce(DataFrame.union, map(blocks, directions)), degree), "graph")
    for turn in range(rounds):
        edges = graph.select("node", F.explode("near").alias("n")).select("node", "n.*")
        links = edges.select("node", "other").union(edges.select("other", "node")).distinct()
        cells = links.groupBy("node").agg(F.ceil(F.count("*") / CELL).alias("cells"))
        cell = F.pmod(F.xxhash64("other", F.lit(turn)), F.col("cells"))
        known = nodes.join(graph, "node").select(F.col("node").alias("other"), "reach", "vector")
        members = links.join(cells, "node").select("node", "other", cell.alias("cell")).join(
            known, "other").groupBy("node", "cell").agg(
            F.collect_list(F.struct("other", "reach", "vector")).alias("members"))
        found = members.select("members").mapInArrow(_cell_pairs, pair)
        graph = saved(_nearest(edges.select("node", "other", "distance").union(found), degree), "graph")
    return graph


def _greedy(graph: DataFrame, nodes: DataFrame, starts: DataFrame, beam: int) -> DataFrame:
    """Nodes near each start (query, node, vector), found by walking the graph.

    All queries walk together. Each keeps its nearest nodes so far, and visits the
    neighbours of those not yet left, until no nearer nodes turn up.
    """
    queries = saved(starts.select("query", F.col("node").alias("start"), F.col("vector").alias("own")), "queries")
    key = ["query", "start"]
    seen = queries.select(*key, F.col("start").alias("node"), F.lit(0.0).alias("distance"), F.lit(False).alias("left"))
    while True:
        edges = seen.where("not left").join(graph, "node").select(*key, F.explode("near.other").alias("node")).distinct()
        fresh = edges.join(seen.select(*key, "node"), [*key, "node"], "left_anti").join(
            nodes, "node").join(queries, key).select(
            *key, "node", _distance(F.col("own"), F.col("vector")).alias("distance"), F.lit(False).alias("left"))
        seen = saved(_first(seen.withColumn("left", F.lit(True)).union(fresh), key, ["distance", "node"], beam)
                     .drop("place"), "seen")
        if seen.where("not left").isEmpty():
            return seen


def nearest_neighbours(
    vectors: DataFrame, queries: Column, id: str = "vec_id", vector: str = "embedding", k: int = 10,
    degree: int = 24, rounds: int = 5, beam: int = 384,
) -> DataFrame:
    """The ``k`` rows nearest to each row that ``queries`` selects, by Euclidean distance.

    Every vector is in the index. Equal vectors are one node of its graph, so copies
    cost nothing and are all found. The search is approximate; its distances are exact,
    in double precision. ``beam`` is the number of nodes that a search keeps in view:
    more find more.

    Returns ``query_id``, ``rank`` from 1, the id found and ``score``, the distance. Ties
    go to the smaller id. The query's own row is no candidate. Rows whose id or vector
    is null, and vectors with null or non-finite components or only zeros, take no part,
    nor do those of another length than most. Repeated rows count once.
    """
    body = F.col(vector).cast("array<double>")
    sound = vectors.select(F.col(id).alias("id"), body.alias("vector"), queries.alias("asked")).where(
        F.col("id").isNotNull() & _sound(F.col("vector")))
    sound = saved(sound.withColumn("node", F.xxhash64("vector")), "vectors")
    lengths = sound.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    sound = sound.where(F.size("vector") == (lengths["n"] if lengths else 0))
    nodes = saved(sound.groupBy("node").agg(F.first("vector").alias("vector")), "nodes")
    starts = sound.where("asked").select(F.col("id").alias("query"), "node", "vector").distinct()
    near = _greedy(neighbour_graph(nodes, degree, rounds), nodes, starts, beam)
    members = _first(sound.select("node", "id").distinct(), ["node"], ["id"], k + 1).drop("place")
    found = near.join(members, "node").where("id != query")
    return _first(found, ["query", "start"], ["distance", "id"], k).select(
        F.col("query").alias("query_id"), F.col("place").alias("rank"), F.col("id").alias(id),
        F.col("distance").alias("score"))
