"""Byte-level byte-pair encoding of whole texts, and decoding."""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.texts import ship_code, without

# How texts are split before encoding; no token crosses these pieces.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED_WORDS = 600_000
SLICE_CHARS = 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Every token and its rank, from a file of lines with base64 and number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merged(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of a word's tokens.

    Single bytes are merged pair by pair, always the pair whose union has the lowest
    rank, the leftmost first, until no union of neighbours is a token.
    """
    if word in ranks:
        return [ranks[word]]
    n = len(word)
    end, before = list(range(1, n + 1)), list(range(-1, n))
    pairs = [(ranks[word[i : i + 2]], i, i + 2) for i in range(n - 1) if word[i : i + 2] in ranks]
    heapify(pairs)
    while pairs:
        _, start, stop = heappop(pairs)
        middle = end[start]
        if not middle or middle >= n or end[middle] != stop:
            continue
        end[start], end[middle] = stop, 0
        if stop < n:
            before[stop] = start
            rank = ranks.get(word[start : end[stop]])
            if rank is not None:
                heappush(pairs, (rank, start, end[stop]))
        left = before[start]
        if left >= 0:
            rank = ranks.get(word[left:stop])
            if rank is not None:
                heappush(pairs, (rank, left, stop))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[word[at : end[at]]])
        at = end[at]
    return ids


def encoder(ranks: dict[bytes, int]) -> Callable[[str], bytes]:
    """A function from a text to its ids, as little-endian 32-bit numbers.

    Words recur, so each is merged once and remembered, up to a bounded number.
    """
    known: dict[str, bytes] = {}
    split = regex.compile(PIECES).findall

    def encode(text: str) -> bytes:
        words = split(text)
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            if len(known) > CACHED_WORDS:
                known.clear()
            for word in set(words).difference(known):
                known[word] = np.array(merged(word.encode(), ranks), "<i4").tobytes()
            return b"".join(map(known.__getitem__, words))

    return encode


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Add ``ids``, the token ids of each whole text, and drop the text.

    ``ranks_path`` is a file of tokens and ranks that every executor can read. No
    special tokens are added, and strings that look like them are ordinary text.
    Null and empty texts have no ids. Other columns pass through; an input column
    named ``ids`` is replaced. Repeated rows are encoded alike.
    """
    rest = without(docs, [text, "ids"])
    rows = docs.select(*(docs[f"`{c}`"] for c in rest.columns), F.col(text).cast("string").alias("_text"))
    schema = rest.withColumn("ids", F.array().cast("array<int>")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(read_ranks(ranks_path))
        for batch in batches:
            texts, start, held, size = batch.columns[-1], 0, [], 0
            for i, x in enumerate(texts):
                held.append(encode(x.as_py() or ""))
                size += len(held[-1]) // 4
                if size > SLICE_CHARS or i + 1 == len(texts):
                    lengths = [0, *(len(x) // 4 for x in held)]
                    ids = pa.ListArray.from_arrays(
                        pa.array(np.cumsum(lengths), pa.int32()), pa.array(np.frombuffer(b"".join(held), "<i4")))
                    own = [c.slice(start, len(held)) for c in batch.columns[:-1]]
                    yield pa.RecordBatch.from_arrays([*own, ids], schema.names)
                    start, held, size = i + 1, [], 0

    ship_code(docs.sparkSession)
    return rows.mapInArrow(run, schema)


def decode_ids(docs: DataFrame, ranks_path: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that a list of token ids stands for.

    They are the tokens' bytes end to end. Null and empty lists give no bytes. Other
    columns pass through; an input column named ``decoded`` is replaced.
    """
    rows = without(docs, ["decoded"])
    schema = rows.withColumn("decoded", F.lit(b"")).schema
    at = rows.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(ranks_path)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        vocabulary = pa.array(tokens, pa.large_binary())
        for batch in batches:
            lists = batch.column(at).fill_null([])
            pieces = vocabulary.take(lists.flatten())
            _, ends, data = pieces.buffers()
            ends = np.frombuffer(ends, np.int64)[pieces.offset :]
            starts = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            body = memoryview(data) if data else memoryview(b"")
            decoded = [body[ends[a] : ends[b]].tobytes() for a, b in zip(starts[:-1], starts[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(decoded, pa.binary())], schema.names)

    ship_code(docs.sparkSession)
    return rows.mapInArrow(run, schema)
