"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column

from lakemart.llm.near_duplicates import banded, near_duplicates, super_minhash
from tests.llm.rows import ODD_TEXTS, documents, sentence


def shingle_set(text: str | None, size: int) -> frozenset:
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^ \t-\r]+", folded)
    if 0 < len(words) < size:
        return frozenset([tuple(words)])
    return frozenset(tuple(words[i : i + size]) for i in range(len(words) - size + 1))


def all_pairs(texts: dict[int, str | None], size: int = 4) -> dict[int, tuple[int, int]]:
    """Set size and least reachable id of each text."""
    sets = {i: shingle_set(x, size) for i, x in texts.items()}
    root = {i: i for i in texts}

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    holders: dict[tuple, list[int]] = {}
    for i in sorted(sets):
        near = {j for s in sets[i] for j in holders.get(s, ())}
        for j in near:
            both = len(sets[i] & sets[j])
            if 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((top(i), top(j)))
                root[b] = a
        for s in sets[i]:
            holders.setdefault(s, []).append(i)
    return {i: (len(sets[i]), top(i)) for i in texts}


def found(docs) -> dict[int, tuple[int, int]]:
    rows = near_duplicates(docs, shingle_words=4).collect()
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_groups_of_whole_tables(spark, request, folder):
    path = f"{request.getfixturevalue(folder)}/documents.parquet"
    texts = {r["doc_id"]: r["text"] for r in pq.read_table(path).to_pylist()}
    assert found(spark.read.parquet(path)) == all_pairs(texts)


def test_chains_copies_and_odd_texts(spark):
    words = sentence(3, 120).split()
    chain = [" ".join([*(f"new{i}" for i in range(5 * k)), *words[5 * k :]]) for k in range(9)]
    texts = [*ODD_TEXTS, *chain, *reversed(chain), *[sentence(4, 60)] * 30, "one two three", "One two three"]
    assert found(documents(spark, texts)) == all_pairs(dict(enumerate(texts)))
    assert found(documents(spark, texts).limit(0)) == {}


def test_small_similar_sets_always_share_a_band():
    pairs = 5000
    values = np.random.default_rng(5).integers(0, 2**52, (pairs, 5), np.uint64)
    number = np.repeat(np.arange(pairs), 5)
    five = banded(super_minhash(number, values.reshape(-1), pairs))
    four = banded(super_minhash(np.repeat(np.arange(pairs), 4),
                                values[:, :4].reshape(-1), pairs))
    assert (five == four).any(axis=1).all()


def test_a_signature_does_not_depend_on_the_texts_beside_it():
    sizes = [0, 1, 700, 0, 3, 5000, 40, 0]
    text, values = np.repeat(np.arange(len(sizes)), sizes), np.arange(sum(sizes), dtype=np.uint64)
    together = super_minhash(text, values, len(sizes))
    for i, size in enumerate(sizes):
        alone = super_minhash(np.zeros(size, np.int64), values[text == i], 1)
        assert (together[i] == alone[0]).all()


def test_near_copies_are_not_joined_one_by_one(spark, monkeypatch):
    """Members of a crowded cell meet in blocks, so joins on cells stay short."""
    words, copies, joined = sentence(6, 150).split(), 200, []
    texts = [" ".join(f"new{k}" if i == k % 150 else w for i, w in enumerate(words))
             for k in range(copies)]
    docs = documents(spark, texts)
    join = type(docs).join

    def watched(self, other, on=None, how=None):
        out = join(self, other, on, how)
        if not isinstance(on, Column) and "cell" in (on or []):
            joined.append(out)
        return out

    monkeypatch.setattr(type(docs), "join", watched)
    assert found(docs) == all_pairs(dict(enumerate(texts)))
    assert sum(x.count() for x in joined) < 10 * copies
