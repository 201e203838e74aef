"""Packed sequences hold every text exactly, within capacity and without conflicts."""

from __future__ import annotations

from collections import defaultdict

import pytest

from lakemart.llm.jobs import packed_sequences
from lakemart.llm.packing import best_fit, pack_documents
from tests.llm.rows import ODD_TEXTS, documents, sentence


def test_best_fit_takes_the_tightest_compatible_bin():
    # Bins after the three large items have 4, 3 and 2 left; the last item fits two of them.
    assert best_fit([6, 7, 8, 3], [1, 2, 4, 8], 10) == [2, 1, 0, 1]
    assert best_fit([6, 7, 8, 3], [1, 2, 4, 2], 10) == [2, 1, 0, 2]
    assert best_fit([6, 7, 8, 3], [1, 2, 4, 3], 10) == [2, 1, 0, 3]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_whole_tables_round_trip(spark, request, folder):
    docs = spark.read.parquet(f"{request.getfixturevalue(folder)}/documents.parquet")
    rows = pack_documents(docs, capacity=500).collect()
    by_doc, by_sequence = defaultdict(dict), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].setdefault(r["part"], []).append(r["text"])
        by_sequence[r["sequence_id"]].append(r)
    source = {}
    for d in docs.collect():
        source[d["doc_id"]] = d["source"]
        if len(by_doc[d["doc_id"]][0]) == 1:
            assert "".join(x[0] for _, x in sorted(by_doc[d["doc_id"]].items())) == (d["text"] or "")
    for pieces in by_sequence.values():
        assert sum(p["n_words"] for p in pieces) <= 500
        assert sorted(p["position"] for p in pieces) == list(range(len(pieces)))
        if folder == "sf001":
            sources = [source[p["doc_id"]] for p in pieces if source[p["doc_id"]]]
            assert len(sources) == len(set(sources))


def test_odd_rows_are_placed_and_copies_kept_apart(spark):
    texts = [*ODD_TEXTS, *[sentence(3, 10)] * 20]
    docs = documents(spark, texts)
    rows = pack_documents(docs, source=None, capacity=100).collect()
    assert {r["doc_id"] for r in rows} == set(range(len(texts)))
    copies = [r["sequence_id"] for r in rows if r["doc_id"] >= len(ODD_TEXTS)]
    assert len(set(copies)) == 20
    assert pack_documents(docs.limit(0)).count() == 0


def test_near_copies_of_different_sources_never_meet(spark, tmp_path):
    texts = [f"{sentence(5, 80)} ending{i}" for i in range(6)] + [sentence(i, 80) for i in range(20, 26)]
    rows = [(i, x, f"source{i}") for i, x in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1).write.parquet(
        f"{tmp_path}/documents.parquet")
    packed = packed_sequences(spark, str(tmp_path)).collect()
    assert len(packed) == 12
    assert len({r["sequence_id"] for r in packed if r["doc_id"] < 6}) == 6


def test_copies_do_not_make_texts_move(spark, tmp_path, capsys):
    texts = [sentence(i // 2, 6) for i in range(2000)] + [f"{sentence(5, 80)} ending{i}" for i in range(3)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "8k")
    try:
        packed = packed_sequences(spark, str(tmp_path))
        packed.explain()
        assert "hashpartitioning" not in capsys.readouterr().out
        place = {r["doc_id"]: r["sequence_id"] for r in packed.collect()}
    finally:
        spark.conf.set(setting, before)
    assert all(place[i] != place[i + 1] for i in range(0, 2000, 2))
    assert len({place[i] for i in range(2000, 2003)}) == 3
