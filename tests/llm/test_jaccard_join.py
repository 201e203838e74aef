"""Groups of similar n-gram sets against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakemart.llm import jobs
from lakemart.llm import cells as cells_module
from lakemart.llm import jaccard_join as module
from lakemart.llm.jaccard_join import jaccard_groups, rarest
from tests.llm.rows import ODD_TEXTS, documents, sentence
from tests.llm.test_near_duplicates import all_pairs


def found(df) -> dict[int, tuple[int, int]]:
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_groups_of_whole_tables(spark, request, folder):
    root = request.getfixturevalue(folder)
    texts = {r["doc_id"]: r["text"] for r in pq.read_table(f"{root}/documents.parquet").to_pylist()}
    assert found(jobs.similar_documents(spark, root)) == all_pairs(texts, 5)


@pytest.mark.parametrize("crowd", [4, 10**6])
def test_loose_copies_chains_and_odd_texts(spark, monkeypatch, crowd):
    """The same groups whether leaders meet the others first or not."""
    monkeypatch.setattr(cells_module, "CROWD", crowd)
    monkeypatch.setattr(cells_module, "LEADERS", 2)
    monkeypatch.setattr(module, "LEAF_SETS", 4)
    words = sentence(3, 120).split()
    chain = [" ".join([*(f"new{i}" for i in range(5 * k)), *words[5 * k :]]) for k in range(9)]
    loose = [" ".join(f"odd{k}" if i == 7 * (k % 17) else w for i, w in enumerate(words))
             for k in range(40)]
    texts = [*ODD_TEXTS, *chain, *loose, *[sentence(4, 60)] * 9, "one two three", "One two three"]
    docs = documents(spark, texts)
    assert found(jaccard_groups(docs)) == all_pairs(dict(enumerate(texts)), 5)
    assert jaccard_groups(docs).columns == ["doc_id", "source", "kept", "spans", "n_shingles",
                                            "component_id"]
    assert found(jaccard_groups(docs.limit(0))) == {}


def test_similar_sets_always_share_a_cell():
    random = np.random.default_rng(8)
    rank = random.permutation(1 << 16).astype(np.uint64)
    for size in range(1, 60):
        whole = random.integers(0, 2**52, 2 * size, np.uint64)
        changed = size // 9
        a, b = whole[:size], np.concatenate([whole[changed:size], whole[size : size + changed]])
        both = size - changed
        assert 100 * both >= 80 * (2 * size - both)
        text = np.repeat([0, 1], size)
        cells, count = rarest(text, np.concatenate([a, b]), rank, np.array([size, size]), 80)
        assert set(cells[: count[0]]) & set(cells[count[0] :])


def test_whole_sets_are_built_only_for_close_pairs(spark, monkeypatch):
    """Texts that share no more than some rare passages are told apart by their counts."""
    built = []

    def saved(df, label, *rest):
        table = keep(df, label, *rest)
        if label == "sets":
            built.append(table.count())
        return table

    keep = module.saved
    monkeypatch.setattr(module, "saved", saved)
    texts = [" ".join(sentence(k + i, 20) for i in range(4)) for k in range(10, 40)]
    copy = sentence(90, 80)
    texts += [copy, f"{copy} end"]
    assert found(jaccard_groups(documents(spark, texts))) == all_pairs(dict(enumerate(texts)), 5)
    assert 2 <= sum(built) <= 4


def test_a_crowded_cell_in_portions_loses_no_class(monkeypatch):
    monkeypatch.setattr(cells_module, "_HELD_ROWS", 50)
    cell, klass = np.repeat([3, 7, 9], [2, 300, 3]), np.arange(305)
    table = pa.table({"cell": cell, "class": klass, "size": np.full(305, 10)})
    out = pa.Table.from_batches(cells_module._meetings(80, 2, 8)(iter(table.to_batches(40)))).to_pylist()
    assert {r["b"] for r in out if r["kind"] == 2 and r["a"] == 7} == set(range(2, 302))
    assert {r["b"] for r in out if r["kind"] == 0 and r["a"] == 2} == set(range(3, 302))
    small = {(r["a"], r["b"]) for r in out if r["kind"] < 2 and (r["a"] < 2 or r["a"] > 301)}
    assert small == {(0, 1), (302, 303), (302, 304), (303, 304)}


def test_a_pair_that_shares_many_cells_is_listed_once(spark, monkeypatch):
    monkeypatch.setattr(module, "LEAF_SETS", 4)
    members = spark.range(60).selectExpr("id div 10 AS cell", "id % 10 AS class", "id % 10 AS team")
    points = spark.range(10).selectExpr("id AS class", "256 AS size", "unhex(repeat('01', 256)) AS counts")
    pairs = [tuple(sorted(x)) for x in module.tree_pairs(members, points, 80).collect()]
    assert sorted(pairs) == [(a, b) for a in range(10) for b in range(a + 1, 10)]


def test_a_set_in_many_cells_is_joined_with_its_counts_once(spark, monkeypatch):
    members = spark.range(600).selectExpr("id div 10 AS cell", "id % 10 AS class", "id % 10 AS team")
    points = spark.range(10).selectExpr("id AS class", "256 AS size", "unhex(repeat('01', 256)) AS counts")
    join, joined = type(members).join, []

    def watched(self, other, on=None, how=None):
        out = join(self, other, on, how)
        if on == "class":
            joined.append(out)
        return out

    monkeypatch.setattr(type(members), "join", watched)
    assert module.tree_pairs(members, points, 80).count() == 45
    assert joined and all(x.count() == 10 for x in joined)


def test_packed_counts_keep_large_values():
    counts = np.arange(2 * module.GROUPS).reshape(2, -1)
    for rows in (counts[:1], counts):
        assert (module._unpacked(module._packed(rows), len(rows)) == rows).all()
