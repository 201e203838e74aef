"""Token ids of a corpus in searchable files: one wavelet matrix for each shard."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from lakemart.llm.storage import saved
from lakemart.llm.texts import ship_code

SHARD_TOKENS = 1 << 20
BLOCK_BITS = 512
CACHED_WORDS = 600_000
SLICE_BYTES = 4_000_000
WORD_END = "</w>"
# Words whose letters, digits and signs are told apart by the ranges of RUNS.
LATIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
# The runs that the tokenizer encodes apart, in lower-case words of that kind.
RUNS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")

SHARDS = ("part int, shard int, start long, doc_ids array<{id}>, lengths array<int>, "
          "n_tokens long, zeros array<long>, planes array<binary>, ranks array<binary>")


@dataclass
class WaveletMatrix:
    """A sequence of numbers as bit planes, highest bit first.

    Each plane holds one bit of every number. Before the next plane the numbers are
    put in a new order: those with a zero bit first, then those with a one. Counting
    ones up to a position (rank) therefore leads from plane to plane, and finding the
    place of the nth one or zero (select) leads back.

    Planes are cut into blocks of 512 bits. ``ranks`` holds the ones before each block,
    so both steps read one block of a plane and no more.
    """

    size: int
    zeros: list[int]
    planes: list[np.ndarray]
    ranks: list[np.ndarray]

    @classmethod
    def of(cls, values: np.ndarray, bits: int) -> WaveletMatrix:
        zeros, planes, ranks = [], [], []
        for level in reversed(range(bits)):
            ones = (values >> level & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            plane = np.zeros((len(values) // BLOCK_BITS + 1) * BLOCK_BITS // 8, np.uint8)
            plane[: len(packed)] = packed
            planes.append(_blocks(plane))
            counts = np.bitwise_count(planes[-1]).sum(axis=1, dtype="<u4")
            ranks.append(np.cumsum(counts, dtype="<u4") - counts)
            low = values[~ones]
            zeros.append(len(low))
            values = np.concatenate((low, values[ones]))
        return cls(len(values), zeros, planes, ranks)

    @classmethod
    def read(cls, row: dict) -> WaveletMatrix:
        """The matrix in a row of a saved token index."""
        return cls(row["n_tokens"], row["zeros"], [_blocks(x) for x in row["planes"]],
                   [np.frombuffer(x, "<u4") for x in row["ranks"]])

    def _rank(self, level: int, at: np.ndarray) -> np.ndarray:
        """How many ones a plane has before each position."""
        block, bit = np.divmod(at, BLOCK_BITS)
        word, own = np.divmod(bit, 64)
        words = self.planes[level][block]
        before = np.where(np.arange(words.shape[1]) < word[:, None], np.bitwise_count(words), 0)
        last = words[np.arange(len(at)), word] & ((np.uint64(1) << own.astype(np.uint64)) - np.uint64(1))
        return self.ranks[level][block] + before.sum(axis=1, dtype=np.int64) + np.bitwise_count(last)

    def _select(self, level: int, bit: int, nth: np.ndarray) -> np.ndarray:
        """The positions of the nth ones or zeros of a plane, counted from 0."""
        before = self.ranks[level].astype(np.int64)
        if not bit:
            before = np.arange(len(before)) * BLOCK_BITS - before
        block = np.searchsorted(before, nth, side="right") - 1
        words = self.planes[level][block] if bit else ~self.planes[level][block]
        counts, row = np.bitwise_count(words).cumsum(axis=1, dtype=np.int64), np.arange(len(nth))
        left = nth - before[block]
        word = (counts <= left[:, None]).sum(axis=1)
        left -= np.where(word > 0, counts[row, word - 1], 0)
        bits = np.unpackbits(words[row, word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        own = (bits.cumsum(axis=1, dtype=np.uint8) <= left[:, None]).sum(axis=1)
        return block * BLOCK_BITS + word * 64 + own

    def values(self) -> np.ndarray:
        """The whole sequence, rebuilt from the last plane up."""
        out = np.zeros(self.size, np.uint32 if len(self.planes) > 16 else np.uint16)
        for level, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            packed = plane.reshape(-1).view(np.uint8)
            ones = np.unpackbits(packed, count=self.size, bitorder="little").view(bool)
            above = np.empty_like(out)
            above[~ones] = out[:zeros]
            above[ones] = out[zeros:] | out.dtype.type(1 << level)
            out = above
        return out

    def access(self, at: np.ndarray) -> np.ndarray:
        """The numbers at some positions."""
        at, out = np.asarray(at, np.int64), np.zeros(len(at), np.int64)
        for level, zeros in enumerate(self.zeros):
            before = self._rank(level, at)
            one = self._rank(level, at + 1) > before
            out = out << 1 | one
            at = np.where(one, zeros + before, at - before)
        return out

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        if value >> len(self.planes):
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            low, high = self._rank(level, np.array([start, end]))
            if value >> (len(self.planes) - 1 - level) & 1:
                start, end = zeros + int(low), zeros + int(high)
            else:
                start, end = start - int(low), end - int(high)
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """How often a number occurs from ``start`` up to ``end``."""
        low, high = self._range(value, start, self.size if end is None else end)
        return high - low

    def occurrences(self, value: int) -> np.ndarray:
        """Every position of a number, in order."""
        at = np.arange(*self._range(value, 0, self.size))
        for level in reversed(range(len(self.planes))):
            one = value >> (len(self.planes) - 1 - level) & 1
            at = self._select(level, one, at - one * self.zeros[level])
        return at


def _blocks(plane: bytes | np.ndarray) -> np.ndarray:
    """A bit plane as rows of 64-bit words, a row for each block."""
    return np.frombuffer(plane, "<u8").reshape(-1, BLOCK_BITS // 64)


def _run_encoder(library: Tokenizer) -> Callable[[list[str]], list[bytes]]:
    """A function from lower-case runs without white space to the ids of each.

    The last token of a run is one that ends a word, which tells the runs apart, so
    many are encoded at a time.
    """
    plain = Tokenizer(library.model)
    plain.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(False, use_regex=False)])
    words = library.get_vocab(with_added_tokens=False)
    ends_word = np.zeros(max(words.values()) + 1, bool)
    ends_word[[id for token, id in words.items() if token.endswith(WORD_END)]] = True

    def encode(runs: list[str]) -> list[bytes]:
        found = np.array(plain.encode(" ".join(runs), add_special_tokens=False).ids, "<u4")
        ends = (4 * np.flatnonzero(ends_word[found]) + 4).tolist()
        data = found.tobytes()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    return encode


def _runs(word: str) -> list[str] | None:
    """The runs that the tokenizer encodes apart, or None if only the tokenizer can tell."""
    if word.isalpha() and word.isascii():
        return [word.lower()]
    return RUNS.findall(word.lower()) if LATIN.fullmatch(word) and "<|" not in word else None


@cache
def word_encoder(tokenizer: str) -> Callable[[pa.Array], list[np.ndarray]]:
    """A function from texts to the token ids of each.

    For tokenizers that ignore case and white space and mark the ends of words. Words
    recur, so each is encoded once and remembered, up to a bounded number of words.
    Words of Latin letters, digits and signs are cut into runs here, by the rule of the
    tokenizer; the others take the tokenizer's full path. A process keeps its encoder,
    so later tasks find the tokenizer loaded and the words known.
    """
    library = Tokenizer.from_file(tokenizer)
    encode_runs = _run_encoder(library)
    known: dict[str, bytes] = {}
    known_runs: dict[str, bytes] = {}

    def learn(words: list[str]) -> None:
        cut = list(map(_runs, words))
        new = list(set().union(*filter(None, cut)).difference(known_runs))
        for at in range(0, len(new), 512):
            part = new[at : at + 512]
            known_runs.update(zip(part, encode_runs(part), strict=True))
        for word, runs in zip(words, cut):
            if runs is None:
                ids = library.encode(word, add_special_tokens=False).ids
                known[word] = np.array(ids, "<u4").tobytes()
            else:
                known[word] = b"".join(map(known_runs.__getitem__, runs))

    def encode(texts: pa.Array) -> list[np.ndarray]:
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(known) > CACHED_WORDS:
            known.clear()
            known_runs.clear()
        learn([x for x in words if x not in known])
        of_words = list(map(known.__getitem__, words))
        ids = np.frombuffer(b"".join(of_words), "<u4")
        sizes = np.fromiter(map(len, of_words), np.int64, len(words)) // 4
        # The ids of each word in turn, taken from where its first occurrence has them.
        at = coded.indices.to_numpy()
        ends = np.concatenate(([0], np.cumsum(sizes[at])))
        shift = (np.cumsum(sizes) - sizes)[at] - ends[:-1]
        ids = ids[np.repeat(shift, sizes[at]) + np.arange(ends[-1])]
        offsets = split.offsets.to_numpy()
        return np.split(ids, ends[offsets[1:-1] - offsets[0]])

    return encode


def _in_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Texts in slices of bounded size, or of one text; null counts as empty."""
    texts = texts.fill_null("")
    group = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // SLICE_BYTES
    bounds = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
    return (texts.slice(a, b - a) for a, b in zip(bounds, bounds[1:]) if b > a)


def write_token_index(
    docs: DataFrame, tokenizer: str, end_id: int, vocabulary: int, id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Encode every text and save the ids as wavelet matrices, in ascending order of id.

    ``tokenizer`` is the path of a tokenizer file that every executor can read, and
    ``end_id`` closes each document. A shard holds about a million tokens of whole
    documents, so a file can be searched without reading the others: a wavelet
    matrix gives the token at any position, the count of a token in any range and
    all its occurrences (see ``WaveletMatrix``).

    Returns the saved table, a row for each shard: its place (``part``, ``shard``),
    the position ``start`` within the part, the ids and lengths of its documents and
    the planes. Null and empty texts have the end id alone. Rows that repeat are
    encoded as often as they come; null ids come first. Other columns are not used.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    schema = SHARDS.format(id=rows.schema["id"].dataType.simpleString())
    bits = max(vocabulary - 1, end_id).bit_length()
    end = np.array([end_id], "<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, number = word_encoder(tokenizer), TaskContext.get().partitionId()
        ids, lengths, held, size, shard, start = [], [], [], 0, 0, 0

        def flushed() -> pa.RecordBatch:
            values = np.concatenate(held)
            matrix = WaveletMatrix.of(values.astype(np.uint16) if bits <= 16 else values, bits)
            row = {"part": number, "shard": shard, "start": start, "doc_ids": ids,
                   "lengths": lengths, "n_tokens": len(values), "zeros": matrix.zeros,
                   "planes": [x.tobytes() for x in matrix.planes],
                   "ranks": [x.tobytes() for x in matrix.ranks]}
            return pa.RecordBatch.from_pylist([row], pa_schema)

        for batch in batches:
            pa_schema = pa.schema([
                ("part", pa.int32()), ("shard", pa.int32()), ("start", pa.int64()),
                ("doc_ids", pa.list_(batch.column(0).type)), ("lengths", pa.list_(pa.int32())),
                ("n_tokens", pa.int64()), ("zeros", pa.list_(pa.int64())),
                ("planes", pa.list_(pa.binary())), ("ranks", pa.list_(pa.binary()))])
            found = (x for part in _in_slices(batch.column(1)) for x in encode(part))
            for own, body in zip(batch.column(0).to_pylist(), found, strict=True):
                ids.append(own)
                held += [body, end]
                lengths.append(len(body) + 1)
                size += lengths[-1]
                if size >= SHARD_TOKENS:
                    yield flushed()
                    ids, lengths, held, size, shard, start = [], [], [], 0, shard + 1, start + size
        if held:
            yield flushed()

    ship_code(docs.sparkSession)
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    return saved(ordered.mapInArrow(run, schema), "token-index")


def read_documents(index: DataFrame) -> DataFrame:
    """Every document of a token index, with its place among all tokens.

    Returns doc_id, ``start`` (the tokens of all documents before it), ``n_tokens``
    and ``ids_crc32``, the checksum of its ids as little-endian 32-bit numbers.
    """
    id = index.schema["doc_ids"].dataType.elementType.simpleString()
    schema = f"part int, doc_id {id}, start long, n_tokens long, ids_crc32 long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                matrix = WaveletMatrix.read(
                    {x: row[x].as_py() for x in ("n_tokens", "zeros", "planes", "ranks")})
                lengths = row["lengths"].values.to_numpy()
                ends = np.cumsum(lengths, dtype=np.int64)
                data = memoryview(matrix.values().astype("<u4").tobytes())
                crc = [zlib.crc32(data[4 * (b - n) : 4 * b]) for n, b in zip(lengths.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(ends), row["part"].as_py(), np.int32)), row["doc_ids"].values,
                    pa.array(ends - lengths + row["start"].as_py()), pa.array(lengths.astype(np.int64)),
                    pa.array(crc, pa.int64())], ["part", "doc_id", "start", "n_tokens", "ids_crc32"])

    # One small row for each part: the tokens of the parts before it.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    ship_code(index.sparkSession)
    return index.mapInArrow(run, schema).join(parts, "part").select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
