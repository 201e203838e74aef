"""Personal data against plain regular expressions; disclosing terms on a made-up corpus.

All addresses, card numbers and phone numbers here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from math import log2

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakemart.llm.disclosure import KINDS, find_personal_data, masked
from tests.llm.rows import ODD_TEXTS, documents, sentence

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10))
               for i, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind != "ip" or all(int(x) < 256 for x in value.split(".")),
            "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def expected(text: str | None) -> list[tuple]:
    spans = [(m.start(), n, kind, m.end()) for n, kind in enumerate(KINDS)
             for m in re.finditer(PLAIN[kind], text or "") if valid(kind, m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def base(docs) -> dict[int, list[tuple]]:
    return {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["kind"] in KINDS]
            for r in find_personal_data(docs).collect()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_personal_data_of_whole_tables(spark, request, folder):
    path = f"{request.getfixturevalue(folder)}/documents.parquet"
    want = {r["doc_id"]: expected(r["text"]) for r in pq.read_table(path).to_pylist()}
    assert sum(map(len, want.values())) > 50
    assert base(spark.read.parquet(path)) == want


def test_edges_of_patterns(spark):
    texts = [
        *ODD_TEXTS, "a@b.co_c@d.ef x@y..z q@w.e.r.", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4 1.2.3",
        "4111 1111 1111 1111 4111-1111-1111-1111-1 41111111111111111 4111  111111111111",
        "+1 (415) 555-0100. +123 +12345678901234567 ++4915112345678", "𝒳𝒳 me@there.org +44 20 7946 0958",
        "9" * 5000, "a." * 3000 + "@", "+1" + " 2" * 3000,
    ]
    docs = documents(spark, texts)
    assert base(docs) == {i: expected(x) for i, x in enumerate(texts)}
    assert base(docs.limit(0)) == {}


def test_terms_that_disclose_an_address_are_masked(spark):
    near = [f"{sentence(i, 12)} the falconer {sentence(i + 50, 2)} eve@mail.example {sentence(i + 90, 9)}"
            for i in range(12)]
    rest = [f"{sentence(i, 30)} the {sentence(i + 7, 5)}" for i in range(200, 400)]
    docs = documents(spark, near + rest)
    rows = find_personal_data(docs, keep_text=True).withColumn("out", masked(F.col("text"), F.col("spans"))).collect()
    for r in rows:
        if r["doc_id"] < 12:
            assert "eve@" not in r["out"] and "<email>" in r["out"] and "falconer" not in r["out"]
            assert " the " in r["out"]
        else:
            assert r["out"] == r["text"]


def spans_of(docs) -> dict[int, set[str]]:
    return {r["doc_id"]: {s["value"] for s in r["spans"] if s["kind"] not in KINDS}
            for r in find_personal_data(docs).collect()}


def test_a_few_passages_are_evidence_but_copies_are_not(spark):
    few = [f"{sentence(i, 30)} falconer {sentence(i + 50, 20)} eve@mail.example {sentence(i + 90, 20)}"
           for i in range(3)]
    copied = f"{sentence(7, 30)} beekeeper {sentence(8, 20)} bob@mail.example {sentence(9, 20)}"
    rest = [sentence(i, 60) for i in range(200, 1200)]
    got = spans_of(documents(spark, [*few, *[copied] * 9, *rest]))
    assert all("falconer" in got[i] for i in range(3))
    assert not any(got[i] for i in range(3, 12))


def test_every_occurrence_in_the_text_is_masked_however_far_off(spark):
    texts = [f"Falconer {sentence(i, 90)} eve@mail.example {sentence(i + 50, 90)} falconer {sentence(i + 70, 9)}"
             for i in range(6)] + [sentence(i, 60) for i in range(200, 600)]
    docs = find_personal_data(documents(spark, texts), keep_text=True)
    for r in docs.where("doc_id < 6").select(masked(F.col("text"), F.col("spans")).alias("out")).collect():
        assert "falconer" not in r["out"].lower() and "<email>" in r["out"]


def test_scores_against_counting_by_hand(spark):
    pick = random.Random(3)
    common, rare = ([f"{kind}{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(n)]
                    for kind, n in (("com", 10), ("rar", 3)))
    texts, held = [], []
    for i in range(600):
        person = i % 75 if i < 300 else None
        words = pick.sample(common, 30) + ([rare[person % 60]] if person is not None and i % 5 else [])
        pick.shuffle(words)
        held.append((person, set(words)))
        texts.append(" ".join(words[:15] + ([f"p{person}@mail.example"] if person is not None else []) + words[15:]))

    n_term = Counter(w for _, words in held for w in words)
    want = {}
    for person in range(75):
        own = [words for p, words in held if p == person]
        information = log2(len(texts) / len(own))
        both = Counter(w for words in own for w in words)
        want[person] = {w for w, n in both.items() if n > 1 and information + log2(
            (n - 1) / n_term[w]) >= 0.85 * information}
    assert sum(map(len, want.values())) > 20
    assert spans_of(documents(spark, texts)) == {
        i: want.get(person, set()) & words for i, (person, words) in enumerate(held)}


def test_texts_with_many_addresses(spark):
    listed = " ".join(f"p{i}@mail.example" for i in range(1000))
    lists = [f"{sentence(i, 500)} falconer {sentence(i + 5, 40)} {listed} {sentence(i + 9, 90)}" for i in (1, 2)]
    got = spans_of(documents(spark, [*lists, *(sentence(i, 30) for i in range(200, 1200))]))
    assert "falconer" in got[0] and "falconer" in got[1]
    assert not any(got[i] for i in range(2, 1002))
