"""Repetition measures against a plain count of 8-word windows."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from lakemart.llm.repetition import repetition_rules
from tests.llm.rows import ODD_TEXTS, documents, sentence

WORD = re.compile(r"[^ \t-\r]+")


def measured(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    count, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if count[w] > 1:
            covered.update(range(i, i + 8))
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered), failed)


def found(docs) -> dict:
    rows = repetition_rules(docs, carry_text=False).collect()
    return {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"],
                          r["n_repeat_words"], r["base_failed"]) for r in rows}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_measures_of_whole_tables(spark, request, folder):
    path = f"{request.getfixturevalue(folder)}/documents.parquet"
    want = {r["doc_id"]: measured(r["text"]) for r in pq.read_table(path).to_pylist()}
    assert found(spark.read.parquet(path)) == want


def test_odd_and_repetitive_texts(spark):
    part = sentence(5, 30)
    texts = [*ODD_TEXTS, f"{part} {part}", f"{part}\n{part}\n# <b>", "a " * 500,
             f"{sentence(6, 200)} {part} {sentence(7, 200)} {part}"]
    docs = documents(spark, texts)
    assert found(docs) == {i: measured(x) for i, x in enumerate(texts)}
    assert found(docs.limit(0)) == {}


def test_one_long_repeat_is_enough_to_reject(spark):
    part = sentence(8, 150)
    docs = documents(spark, [f"{sentence(9, 900)} {part} {sentence(10, 900)} {part}", sentence(9, 900)])
    rows = {r["doc_id"]: r for r in repetition_rules(docs).collect()}
    assert rows[0]["longest_repeat"] == 150 and not rows[0]["base_failed"] and not rows[0]["kept"]
    assert rows[1]["kept"] is True
