"""Recurring lines are dropped from all documents but their first."""

from __future__ import annotations

from lakemart.llm.line_templates import drop_recurring_lines
from tests.llm.rows import ODD_TEXTS, documents, sentence


def dropped(docs, **options) -> dict[int, str | None]:
    return {r["doc_id"]: r["text"] for r in drop_recurring_lines(docs, **options).collect()}


def test_lines_with_variable_fields_are_dropped(spark):
    own = [sentence(i, 20) for i in range(30)]
    texts = [f"{own[i]}\nPage {i} of 30 printed on 2024-01-{i:02d} by the archive\nshort" for i in range(30)]
    got = dropped(documents(spark, texts))
    assert got[0] == texts[0]
    assert all(got[i] == own[i] for i in range(1, 30))


def test_a_passage_that_documents_share_is_dropped(spark):
    passage = sentence(77, 60)
    texts = [f"{sentence(i + 100, 25)}\n{passage}" for i in range(12)]
    got = dropped(documents(spark, texts))
    assert sum(passage in x for x in got.values()) == 1 and passage in got[0]
    assert all(sentence(i + 100, 25) in got[i] for i in range(12))


def test_odd_texts_and_rare_lines_stay(spark):
    docs = documents(spark, ODD_TEXTS)
    assert dropped(docs) == dict(enumerate(ODD_TEXTS))
    assert dropped(docs.limit(0)) == {}
    assert drop_recurring_lines(docs).columns == [*docs.columns, "n_lines", "n_dropped"]


def test_rows_of_figures_are_not_taken_for_one_template(spark):
    texts = [f"{i} {i * 7} {i * 31} total {i * 5}" for i in range(100, 130)] + ["1 2 3 4"] * 6
    got = dropped(documents(spark, texts))
    assert [got[i] for i in range(30)] == texts[:30]
    assert got[30] == "1 2 3 4" and [got[i] for i in range(31, 36)] == [""] * 5


def test_long_lines_recur_from_two_documents_and_short_ones_from_five(spark):
    own = [sentence(i, 20) for i in range(9)]
    texts = [f"{own[i]}\nRead more." if i < 5 else f"{own[i]}\nSee also." for i in range(9)]
    texts[0] += "\nAll rights are reserved here."
    texts[8] += "\nAll rights are reserved here."
    got = dropped(documents(spark, texts))
    assert got == {i: x if i in (0, 5, 6, 7) else own[i] if i < 5 else f"{own[i]}\nSee also."
                   for i, x in enumerate(texts)}


def test_a_template_is_found_among_more_other_lines_of_its_leaf(spark):
    posted = [f"this was posted by {sentence(i, 1)} in the sports section of our paper" for i in range(8)]
    other = [f"this was posted {sentence(i + 100, 10)}" for i in range(40)]
    last = [f"we all like {sentence(i + 300, 1)}" for i in range(8)]
    got = dropped(documents(spark, [*posted, *other, *last]))
    assert got[0] == posted[0] and all(got[i] == "" for i in range(1, 8))
    assert [got[i] for i in range(8, 56)] == [*other, *last]
