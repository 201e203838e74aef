"""Token files against the tokenizer library, and searches against plain arrays."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from lakemart.llm.token_index import WaveletMatrix, read_documents, write_token_index
from tests.llm.rows import ODD_TEXTS, documents


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


def expected(texts: dict[int, str | None], tokenizer: str) -> dict[int, tuple]:
    library, start, out = Tokenizer.from_file(tokenizer), 0, {}
    for id, text in sorted(texts.items()):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        out[id] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    return out


def found(docs, tokenizer: str) -> dict[int, tuple]:
    index = write_token_index(docs, tokenizer, end_id=1, vocabulary=49_408)
    return {r["doc_id"]: tuple(r)[1:] for r in read_documents(index).collect()}


def test_whole_table(spark, sf001, tokenizer):
    path = f"{sf001}/documents.parquet"
    texts = {r["doc_id"]: r["text"] for r in pq.read_table(path).to_pylist()}
    assert found(spark.read.parquet(path), tokenizer) == expected(texts, tokenizer)


def test_odd_texts(spark, tokenizer):
    texts = [*ODD_TEXTS, "<|endoftext|> a<|startoftext|>b", "x\x01y \x01 z", "it's We'LL é\x1c!!"]
    assert found(documents(spark, texts), tokenizer) == expected(dict(enumerate(texts)), tokenizer)
    assert found(documents(spark, texts).limit(0), tokenizer) == {}


@pytest.mark.parametrize("size", [0, 1, 9, 5000])
def test_searches(size):
    values = np.random.default_rng(size).integers(0, 300, size).astype(np.uint16)
    matrix = WaveletMatrix.of(values, 9)
    assert (matrix.values() == values).all()
    assert (matrix.access(np.arange(size)) == values).all()
    for value in (0, 7, 299, 511, 600):
        assert (matrix.occurrences(value) == np.flatnonzero(values == value)).all()
        assert matrix.count(value, size // 3, size) == (values[size // 3 :] == value).sum()


def test_searches_in_a_saved_index(spark, tokenizer):
    texts = ["to be or not to be", None, "be it so", "Be " * 700]
    index = write_token_index(documents(spark, texts), tokenizer, end_id=1, vocabulary=49_408)
    (be,) = Tokenizer.from_file(tokenizer).encode("be", add_special_tokens=False).ids
    shards = [WaveletMatrix.read(r.asDict()) for r in index.collect()]
    assert sum(x.count(be) for x in shards) == 703
    assert all((x.access(x.occurrences(be)) == be).all() for x in shards)
    assert sum(len(x.occurrences(1)) for x in shards) == len(texts)
