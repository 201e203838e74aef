"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from lakemart.llm import jobs, ranked_search as module
from lakemart.llm.ranked_search import ranked_search
from tests.llm.rows import ODD_TEXTS, documents, sentence


def terms(text: str | None) -> list[str]:
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def scored_one_by_one(items: list[tuple], docs: list[tuple], top: int = 10) -> set[tuple]:
    bags = [(i, Counter(terms(x))) for i, x in docs]
    sizes = [sum(b.values()) for _, b in bags]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    held = Counter(t for _, b in bags for t in b)
    rows = set()
    for item, text in items:
        found = []
        for (i, bag), size in zip(bags, sizes):
            m = 10 + 90 * size * n // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                        * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in set(terms(text)) if bag[t])
            if score > 0:
                found.append((-score, i))
        rows |= {(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(found)[:top])}
    return rows


def as_set(df) -> set[tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_whole_tables(spark, request, folder):
    root = request.getfixturevalue(folder)
    items, docs = ([tuple(r.values())[:2] for r in pq.read_table(f"{root}/{x}.parquet").to_pylist()]
                   for x in ("benchmark", "documents"))
    assert as_set(jobs.ranked_documents(spark, root)) == scored_one_by_one(items, docs)


def test_copies_ties_and_odd_texts_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_TERMS", 40)
    monkeypatch.setattr(module, "SCORED_VALUES", 50)
    texts = [*ODD_TEXTS, *[sentence(4, 30)] * 25, *[sentence(5, 30) + " river"] * 3, "A1 b-c é"]
    asked = [None, "", "one a", sentence(4, 12), sentence(1, 60), "É é a1 B", sentence(2, 40), "nothing"]
    items = spark.createDataFrame([(i, x, 7) for i, x in enumerate(asked)],
                                  "item_id long, text string, rank int")
    docs = documents(spark, texts)
    want = scored_one_by_one(list(enumerate(asked)), list(enumerate(texts)))
    assert as_set(ranked_search(items, docs)) == want
    assert ranked_search(items, docs.limit(0)).collect() == []
    assert ranked_search(items.limit(0), docs).columns == ["item_id", "rank", "doc_id", "score"]


def test_repeated_rows_and_null_ids(spark):
    items = spark.createDataFrame([(1, "x"), (1, "x")], "item_id long, text string")
    docs = spark.createDataFrame([(None, "x"), (5, "x"), (5, "x"), (2, "y")], "doc_id long, text string")
    rows = ranked_search(items, docs).select("rank", "doc_id").collect()
    assert sorted(map(str, rows)) == sorted(map(str, [*rows[:3], *rows[:3]])) and len(rows) == 6
    assert {r["rank"]: r["doc_id"] for r in rows} == {1: 5, 2: 5, 3: None}
