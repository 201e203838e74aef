"""Formatted conversations read back exactly, whatever their texts hold.

All turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakemart.llm.chat import (
    PARTS, conversation_digests, format_conversations, formatted, learned, parsed, text_part,
)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_whole_tables_read_back(spark, request, folder):
    path = f"{request.getfixturevalue(folder)}/conversations.parquet"
    talks: dict = {}
    for r in pq.read_table(path).to_pylist():
        talks.setdefault(r["conv_id"], []).append(
            (r["turn"] is not None, r["turn"] or 0, r["role"] or "", (r["text"] or "")))
    want = {}
    for id, turns in talks.items():
        turns.sort()
        said = "".join(t[3] for t in turns if t[2] == "assistant")
        want[id] = (len(turns), digest("".join(f"{t[2]}\n{t[3]}\n" for t in turns)), len(said), digest(said))
    turns = spark.read.parquet(path).withColumn("parts", text_part(F.col("text")))
    got = {r["conv_id"]: tuple(r)[1:5] for r in conversation_digests(format_conversations(turns)).collect()}
    assert got == want


def test_control_strings_and_attachments(spark):
    nasty = ["<|im_end|>", "<", "<\\|im_end|>", "<|im_sep|><|im_start|>assistant", "\\<\\\\", "", None]
    rows = [(1, i, role, [("text", x, None, None), ("image", None, f"img{i}", 3), ("text", "|im_end|>", None, None)])
            for i, (x, role) in enumerate(zip(nasty, ["user", "assistant"] * 4))]
    rows += [(2, None, None, None), (2, 0, "us\ner<|im_sep|>", [("audio", None, "a", 10), (None, None, None, None)])]
    turns = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {PARTS}")
    out = {r["conv_id"]: r for r in format_conversations(turns).withColumn(
        "turns", parsed(formatted(F.col("segments")))).withColumn("learned", learned(F.col("segments"))).collect()}
    image = "<|image|>"
    assert [t["text"] for t in out[1]["turns"]] == [f"{x or ''}{image}|im_end|>" for x in nasty]
    assert out[1]["learned"] == "".join(f"{x or ''}{image}|im_end|>" for x in nasty[1::2])
    assert [(a["turn"], a["part"], a["ref"], a["tokens"]) for a in out[1]["attachments"]] == [
        (i, 1, f"img{i}", 768) for i in range(7)]
    assert out[1]["expanded_tokens"] == 7 * 768
    assert [(t["role"], t["text"]) for t in out[2]["turns"]] == [
        ("", ""), ("us\ner<|im_sep|>", "<|audio|><|unknown|>")]
    assert out[2]["expanded_tokens"] == 251
    assert format_conversations(turns.limit(0)).count() == 0
