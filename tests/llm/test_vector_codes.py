"""Vector codes against a plain k-means over all entries."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from lakemart.llm import jobs
from lakemart.llm.vector_codes import compress_vectors, hilbert_places, possible_entries


def plain_codes(rows: list[tuple], parts=4, entries=256, rounds=4) -> tuple[dict, str]:
    """Codes and errors by id, and the codebooks as text."""
    kept = [(i, x) for i, x in rows if x is not None and all(
        v is not None and math.isfinite(v) for v in x)]
    kept.sort()
    points = np.array([[math.floor(1024 * v) for v in x] for _, x in kept], np.int64)
    points = points.reshape(len(kept), parts, -1)
    codes, errors, text = [], 0, []
    for part in range(parts):
        x, book = points[:, part], points[:entries, part].copy()
        for turn in range(rounds + 1):
            away = ((x[:, None, :] - book[None]) ** 2).sum(axis=2)
            near = away.argmin(axis=1)
            if turn < rounds:
                for e in set(near.tolist()):
                    book[e] = x[near == e].sum(axis=0) // (near == e).sum()
        codes.append(near)
        errors = errors + away.min(axis=1)
        text += map(str, book.reshape(-1).tolist())
    found = {i: ("".join(f"{c[k]:02x}" for c in codes), int(errors[k]))
             for k, (i, _) in enumerate(kept)}
    return found, ",".join(text)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_codes_of_whole_tables(spark, request, folder):
    root = request.getfixturevalue(folder)
    table = pq.read_table(f"{root}/embeddings.parquet").to_pylist()
    want, text = plain_codes([(r["vec_id"], r["embedding"]) for r in table])
    got = jobs.vector_codes(spark, root).collect()
    assert {r["vec_id"]: (r["code"], r["error"]) for r in got} == want
    assert {r["codebooks_sha256"] for r in got} == {hashlib.sha256(text.encode()).hexdigest()}
    labels = {r["vec_id"]: r["label"] for r in table}
    sums: dict = {}
    for i, (_, error) in want.items():
        sums[labels[i]] = sums.get(labels[i], 0) + error
    assert all(r["label_error"] == sums[labels[r["vec_id"]]] for r in got)


def test_odd_vectors(spark):
    rows = [(i, [float(i % 7), -0.5, i / 1000, 1e-9]) for i in range(300)]
    rows += [(300, None), (301, [0.0, float("nan"), 0.0, 0.0]), (302, [0.0, None, 0.0, 0.0]),
             (303, [float("inf")] * 4), (304, [1.0, 2.0]), (305, [3000.25, -3000.5, 90000.0, 0.0])]
    df = spark.createDataFrame([(i, x, 1.5, "a") for i, x in rows],
                               "vec_id long, embedding array<double>, error double, code string")
    coded, books = compress_vectors(df)
    want, text = plain_codes([r for r in rows if r[0] != 304])
    assert {r["vec_id"]: ("".join(f"{c:02x}" for c in r["code"]), r["error"])
            for r in coded.collect()} == want
    assert books.text() == text
    none, books = compress_vectors(df.limit(0))
    assert none.collect() == [] and books.text() == ""


def test_repeated_rows_and_few_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [0.0, 0.0])],
                               "vec_id long, embedding array<float>")
    coded, books = compress_vectors(df, parts=2, rounds=1)
    assert sorted((r["vec_id"] or 0, r["code"], r["error"]) for r in coded.collect()) == [
        (0, [0, 0], 0), (1, [1, 1], 0), (1, [1, 1], 0)]
    assert books.entries.shape == (2, 3, 1)


def test_neighbours_on_the_curve_are_neighbours_in_space():
    side = np.arange(8)
    points = np.stack(np.meshgrid(side, side, side), axis=-1).reshape(-1, 3)
    place = hilbert_places(points, 3)
    assert sorted(place.tolist()) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_shortlists_hold_every_nearest_entry():
    random = np.random.default_rng(3)
    for _ in range(50):
        points = random.integers(-40, 40, 3) + random.integers(-9, 9, (20, 3))
        entries = random.integers(-99, 99, (30, 3))
        some = possible_entries(points.min(axis=0), points.max(axis=0), entries)
        away = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
        assert set(away.argmin(axis=1)) <= set(some)
        assert len(some) < 30
