"""Packing documents into training sequences of fixed length by constrained best fit."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.texts import ship_code
from lakemart.llm.words import sliced_words

PACKED = "sequence_id long, position int, doc_id {id}, part int, n_words int, text string"

WINDOW_PIECES = 4096
WINDOW_BYTES = 32_000_000


def best_fit(sizes: list[int], marks: list[int], capacity: int) -> list[int]:
    """The bin of each item, none of which is larger than ``capacity``.

    Items are placed from the largest down. Open bins are ordered by the room they
    have left, and each carries a bitmap of the marks of its items. The search
    starts at the tightest bin with enough room and goes on to its successors
    until one shares no mark with the item; if none is left, a bin is opened.
    """
    placed, bitmaps, by_room = [0] * len(sizes), [], []
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size, mark = sizes[item], marks[item]
        at = bisect_left(by_room, (size, -1))
        while at < len(by_room) and bitmaps[by_room[at][1]] & mark:
            at += 1
        if at < len(by_room):
            room, bin = by_room.pop(at)
        else:
            room, bin = capacity, len(bitmaps)
            bitmaps.append(0)
        bitmaps[bin] |= mark
        placed[item] = bin
        if room > size or not size:
            insort(by_room, (room - size, bin))
    return placed


def _pieces(batch: pa.RecordBatch, capacity: int) -> Iterator[tuple]:
    """Each text in pieces of at most ``capacity`` words that join to the whole text."""
    ids, texts, sources, clusters = (batch.column(i) for i in range(4))
    for part, words in sliced_words(texts):
        data = words.data.tobytes()
        for row in range(part.stop - part.start):
            first, last = int(words.first[row]), int(words.first[row + 1])
            cuts = [int(words.start[i]) for i in range(first + capacity, last, capacity)]
            cuts = [int(words.bounds[row]), *cuts, int(words.bounds[row + 1])]
            at = part.start + row
            own = ids[at].as_py(), sources[at].as_py(), clusters[at].as_py()
            for number in range(len(cuts) - 1):
                size = min(capacity, last - first - number * capacity)
                yield *own, number, size, data[cuts[number] : cuts[number + 1]].decode()


def _packed(pieces: list[tuple], capacity: int, first_bin: int) -> tuple[list[tuple], int]:
    """Rows of a window's sequences in order, and the number of its sequences."""
    bits: dict[tuple, int] = {}

    def bit(kind: str, value: object) -> int:
        return 0 if value is None else 1 << bits.setdefault((kind, value), len(bits))

    marks = [bit("source", p[1]) | bit("cluster", p[2]) for p in pieces]
    bins = best_fit([p[4] for p in pieces], marks, capacity)
    rows, position, before = [], 0, None
    for i in sorted(range(len(pieces)), key=lambda i: bins[i]):
        position = position + 1 if bins[i] == before else 0
        before = bins[i]
        id, _, _, number, size, text = pieces[i]
        rows.append((first_bin + bins[i], position, id, number, size, text))
    return rows, max(bins) + 1


def pack_documents(
    docs: DataFrame, id: str = "doc_id", text: str = "text", source: str | None = "source",
    cluster: Column | None = None, capacity: int = 1024,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` words, leaving little room.

    No sequence holds two pieces of one source, nor of one duplicate cluster, so
    a model never sees related texts side by side. ``cluster`` defaults to a
    fingerprint of the text without regard to letter case.

    A text of more than ``capacity`` words is cut into pieces between words. Each
    row of the result is a piece: its ``sequence_id`` and ``position`` there, the
    document's id, the piece's number ``part`` in the document, its ``n_words`` and
    ``text``. The pieces of a document join to its exact text.

    Each task packs what it reads in windows of bounded size, so nothing is
    shuffled and no key can be hot. Mix the rows beforehand if whole files hold
    a single source. Every row is placed: null and empty texts as one piece of no
    words, repeated rows as often as they come. A null source or cluster is in
    conflict with nothing. Other columns are not used.
    """
    if cluster is None:
        cluster = F.xxhash64(F.lower(F.col(text)))
    rows = docs.select(
        F.col(id).alias("id"), F.col(text).cast("string").alias("text"),
        (F.lit(None) if source is None else F.col(source)).cast("string").alias("source"),
        F.when(F.length(text) > 0, cluster).alias("cluster"))
    schema = PACKED.format(id=rows.schema["id"].dataType.simpleString())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in schema.split(", ")]
        next_bin = TaskContext.get().partitionId() << 36
        window, held = [], 0

        def flushed() -> pa.RecordBatch:
            nonlocal next_bin, window, held
            packed, used = _packed(window, capacity, next_bin)
            next_bin, window, held = next_bin + used, [], 0
            types = [pa.int64(), pa.int32(), id_type, pa.int32(), pa.int32(), pa.string()]
            return pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*packed), types)], names)

        for batch in batches:
            id_type = batch.column(0).type
            for piece in _pieces(batch, capacity):
                window.append(piece)
                held += len(piece[-1])
                if len(window) >= WINDOW_PIECES or held >= WINDOW_BYTES:
                    yield flushed()
        if window:
            yield flushed()

    ship_code(docs.sparkSession)
    return rows.mapInArrow(run, schema)
