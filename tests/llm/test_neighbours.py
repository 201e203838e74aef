"""Neighbour search against a comparison with every vector."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakemart.llm.neighbours import nearest_neighbours


def exact(vectors: dict[int, np.ndarray], query: int, k: int = 10) -> list[tuple[float, int]]:
    own = vectors[query]
    return sorted((float(np.sqrt(((v - own) ** 2).sum())), i) for i, v in vectors.items() if i != query)[:k]


def found(table, queries) -> dict[int, list[tuple[float, int]]]:
    out: dict[int, list] = {}
    for r in sorted(nearest_neighbours(table, queries).collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def sound(rows) -> dict[int, np.ndarray]:
    return {r["vec_id"]: np.array(r["embedding"]) for r in rows
            if r["embedding"] and all(x is not None and np.isfinite(x) for x in r["embedding"]) and any(r["embedding"])}


@pytest.mark.parametrize("folder", ["sf001"])
def test_recall_on_a_whole_table(spark, request, folder):
    table = spark.read.parquet(f"{request.getfixturevalue(folder)}/embeddings.parquet")
    vectors = sound(table.collect())
    got = found(table, F.col("vec_id") % 10 == 0)
    assert set(got) == {i for i in vectors if i % 10 == 0}
    hits = sum(len({i for _, i in got[q]} & {i for _, i in exact(vectors, q)}) for q in got)
    assert hits >= 9 * len(got)


def test_copies_ties_and_unusable_vectors(spark):
    rows = [(i, [1.0, 0.0], "x") for i in range(40)] + [(100 + i, [float(i), 2.0], "y") for i in range(5)]
    unusable = [None, [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [], [1.0]]
    table = spark.createDataFrame(
        rows + rows[:3] + [(200 + i, v, "z") for i, v in enumerate(unusable)] + [(None, [1.0, 1.0], "n")],
        "vec_id long, embedding array<double>, score string")
    got = found(table, F.lit(True))
    vectors = {i: np.array(v) for i, v, _ in rows}
    assert {q: [(pytest.approx(d), i) for d, i in exact(vectors, q)] for q in vectors} == got
    assert found(table.limit(0), F.lit(True)) == {}
    assert found(table.where("vec_id = 7"), F.lit(True)) == {}
