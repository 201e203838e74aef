"""Stages of the corpus pipeline keep every document that they should."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import sentence


def test_documents_without_an_id_stay_unless_they_are_copies(spark):
    a, b = sentence(1, 40), sentence(2, 40)
    rows = [(None, a), (None, b), (1, b), (2, sentence(3, 40))]
    docs = spark.createDataFrame(
        [(i, x, "en", "web", len(x)) for i, x in rows],
        "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert {(r["doc_id"], r["text"]) for r in kept} == {rows[0], rows[2], rows[3]} and len(kept) == 3


def test_all_stages_run_on_odd_rows(spark, tmp_path):
    """Texts made up for the test: nulls, an empty one, repeats, copies and an address."""
    clean = [sentence(i, 60) for i in range(5, 9)]
    texts = [None, "", clean[0], clean[0], clean[1] + " mail jane@example.com now", *clean[2:], "too short"]
    rows = [(i, x, None, "web", None) for i, x in enumerate(texts)] + [(None, clean[2], "en", None, 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    for name, some in (("odd", rows), ("empty", [])):
        spark.createDataFrame(some, schema).write.parquet(f"{tmp_path}/{name}/documents.parquet")
    packed = corpus_pipeline.run(spark, f"{tmp_path}/odd").collect()
    assert {r["doc_id"] for r in packed} == {2, 4, 5, 6}
    assert "jane@example.com" not in str(packed)
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").collect() == []
