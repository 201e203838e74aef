"""Byte-pair ids against the tiktoken library, and exact decoding."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
import tiktoken

from lakemart.llm.byte_pairs import PIECES, decode_ids, encode_texts, read_ranks
from tests.llm.rows import ODD_TEXTS, documents


@pytest.fixture(scope="module")
def ranks_path() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"


def check(docs, texts: dict[int, str | None], ranks_path: str) -> None:
    library = tiktoken.Encoding(
        "test", pat_str=PIECES, mergeable_ranks=read_ranks(ranks_path), special_tokens={})
    rows = decode_ids(encode_texts(docs, ranks_path), ranks_path).collect()
    assert {r["doc_id"]: r["ids"] for r in rows} == {
        i: library.encode_ordinary(x or "") for i, x in texts.items()}
    assert {r["doc_id"]: bytes(r["decoded"]).decode() for r in rows} == {i: x or "" for i, x in texts.items()}


def test_whole_table(spark, sf001, ranks_path):
    path = f"{sf001}/documents.parquet"
    texts = {r["doc_id"]: r["text"] for r in pq.read_table(path).to_pylist()}
    check(spark.read.parquet(path), texts, ranks_path)


def test_odd_texts(spark, ranks_path):
    texts = [*ODD_TEXTS, "<|endoftext|>", "it's  we'll   x\x1c\x85y  ", "ab" * 20_000, "7" * 9999, "🙂‍🙃é"]
    docs = documents(spark, texts)
    check(docs, dict(enumerate(texts)), ranks_path)
    assert encode_texts(docs.limit(0), ranks_path).count() == 0
    assert encode_texts(docs, ranks_path).columns == ["doc_id", "source", "kept", "spans", "ids"]
