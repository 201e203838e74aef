"""Short codes for vectors: each part of a vector becomes the number of a codebook entry.

The codebooks come from exact k-means on whole numbers, so the same vectors always give
the same codes, however Spark deals the work out. Parts are sorted along a Hilbert curve
and saved in flat blocks of neighbours. A block stores the box around its parts and their
sum. In every round the box decides which entries can be nearest to any part inside it;
if only one can, the block's sum is all that is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.storage import saved
from lakemart.llm.texts import ship_code, without

BLOCK_PARTS = 128
_EXACT_DOUBLE = 2**53
_PART = "part int, place long, row long, point array<int>"
_BLOCK = ("part int, low array<int>, high array<int>, total array<long>, "
          "rows array<long>, points array<int>")


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, number]`` is a codebook entry: whole-number components."""

    entries: np.ndarray

    def text(self) -> str:
        """All components by part, entry and place within the part, comma-joined."""
        return ",".join(map(str, self.entries.reshape(-1).tolist()))


def hilbert_places(points: np.ndarray, bits: int) -> np.ndarray:
    """The place of each point, of coordinates below ``2 ** bits``, on a Hilbert curve."""
    x = points.T.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in range(len(x)):
            swapped = np.where(x[axis] >> bit & 1, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(x[axis] >> bit & 1, low, swapped)
            x[axis] ^= swapped
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            place = place << 1 | ((x[axis] ^ turned) >> bit & 1)
    return place


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column with a list for each row of a matrix."""
    n, width = values.shape
    return pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * width,
                                    pa.array(np.ascontiguousarray(values).reshape(-1), kind))


def _batch(ddl: str, columns: list) -> pa.RecordBatch:
    names = [x.split()[0] for x in ddl.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(x) if isinstance(x, np.ndarray) else x
                                       for x in columns], names)


def _placed_parts(parts: int, low: int, high: int):
    """Cut vectors into parts and find each part's place on the curve."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = batch.column(1).flatten().to_numpy(zero_copy_only=False)
            points = vectors.reshape(len(batch), parts, -1)
            axes = min(points.shape[2], 62)
            bits = min(62 // max(axes, 1), 16)
            cells = (points[:, :, :axes].astype(np.int64) - low << bits) // (high - low + 1)
            for part in range(parts):
                yield _batch(_PART, [
                    np.full(len(batch), part, np.int32),
                    hilbert_places(cells[:, part], bits) if axes else np.zeros(len(batch), np.int64),
                    batch.column(0), _lists(points[:, part], pa.int32())])

    return run


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted parts into blocks of neighbours."""
    for batch in batches:
        number = batch.column(0).to_numpy()
        for part in np.unique(number):
            rows = batch.filter(pa.array(number == part))
            points = rows.column(3).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
            ids = rows.column(2).to_numpy()
            for at in range(0, len(rows), BLOCK_PARTS):
                some = points[at : at + BLOCK_PARTS]
                yield _batch(_BLOCK, [
                    np.array([part], np.int32), _lists(some.min(axis=0)[None], pa.int32()),
                    _lists(some.max(axis=0)[None], pa.int32()),
                    _lists(some.sum(axis=0, dtype=np.int64)[None], pa.int64()),
                    _lists(ids[at : at + BLOCK_PARTS][None], pa.int64()),
                    _lists(some.reshape(1, -1), pa.int32())])


def _squared(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of every point to every entry."""
    reach = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    exact = 4 * int(reach) ** 2 * max(points.shape[1], 1) < _EXACT_DOUBLE
    # Sums of whole numbers this small are exact in doubles; Python's integers take the rest.
    points, entries = (x.astype(np.float64 if exact else object) for x in (points, entries))
    return (((points * points).sum(axis=1)[:, None] + (entries * entries).sum(axis=1))
            - 2 * (points @ entries.T)).astype(np.int64)


def possible_entries(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Numbers of the entries that can be nearest to a point of the box, ascending.

    An entry is out if its distance to the box exceeds another entry's distance to the
    box's far corner.
    """
    low, high, entries = (x.astype(np.float64) for x in (low, high, entries))
    beside = np.maximum(np.maximum(low - entries, entries - high), 0)
    across = np.maximum(np.abs(entries - low), np.abs(high - entries))
    far = (across * across).sum(axis=1).min()
    # The slack covers the rounding of these doubles; distances are compared exactly later.
    return np.flatnonzero((beside * beside).sum(axis=1) <= far * (1 + 1e-9))


def _nearest(block: dict, books: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
    """For a block's parts the numbers of the nearest entries, ties to the lower, and the
    points; without the points if one entry is nearest to all."""
    entries = books[block["part"]]
    some = possible_entries(np.asarray(block["low"]), np.asarray(block["high"]), entries)
    if len(some) == 1:
        return some, None
    points = np.asarray(block["points"]).reshape(len(block["rows"]), -1)
    return some[_squared(points, entries[some]).argmin(axis=1)], points


def _part_sums(books: np.ndarray):
    """Count and add up the parts nearest to each entry, over all blocks of a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size, width = books.shape
        count, total = np.zeros((parts, size), np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            for block in batch.to_pylist():
                part = block["part"]
                nearest, points = _nearest(block, books)
                if points is None:
                    count[part, nearest] += len(block["rows"])
                    total[part, nearest] += np.asarray(block["total"])
                else:
                    count[part] += np.bincount(nearest, minlength=size)
                    np.add.at(total[part], nearest, points)
        used = np.flatnonzero(count.reshape(-1))
        yield _batch("entry long, count long, total array<long>", [
            used, count.reshape(-1)[used], _lists(total.reshape(-1, width)[used], pa.int64())])

    return run


def _codes(books: np.ndarray):
    """The number of the nearest entry, and the squared distance to it, of every part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                nearest, _ = _nearest(block, books)
                n, part = len(block["rows"]), block["part"]
                away = np.asarray(block["points"]).reshape(n, -1) - books[part][nearest]
                yield _batch("row long, part int, number int, error long", [
                    np.asarray(block["rows"], np.int64), np.full(n, part, np.int32),
                    np.broadcast_to(nearest, n).astype(np.int32), (away * away).sum(axis=1)])

    return run


def _refined(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of the parts nearest to them."""
    sums = blocks.mapInArrow(_part_sums(books), "entry long, count long, total array<long>")
    merged = sums.select("entry", "count", F.posexplode("total").alias("at", "total")).groupBy(
        "entry", "at").agg(F.sum("count").alias("count"), F.sum("total").alias("total"))
    books = books.copy()
    flat = books.reshape(-1, books.shape[2])
    # One row for each component of the codebooks, so what arrives here never grows.
    for entry, at, count, total in merged.collect():
        flat[entry, at] = total // count
    return books


def compress_vectors(
    vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", parts: int = 4,
    entries: int = 256, rounds: int = 4, scale: int = 1024,
) -> tuple[DataFrame, Codebooks]:
    """Replace each vector by ``parts`` codebook numbers; also return the codebooks.

    Components become ``floor(scale * x)``. Each part's codebook starts as that part of the
    vectors with the ``entries`` smallest ids, and each round moves every entry to the mean,
    rounded down, of the parts nearest to it. Equal distances go to the lower number, and
    entries that are nearest to nothing stay.

    Adds ``code`` (the numbers in part order) and ``error`` (the squared distance between
    the vector and its entries, in whole-number components) and drops the vector; input
    columns with these names are replaced. Rows whose vector is null, or has a null or
    non-finite component, are left out, and so are vectors of another length than most
    (of equally common lengths, the greatest counts). Repeated ids keep a row each; where
    they compete for the first entries, the smaller vector wins, and null ids come first. An
    empty table gives empty codebooks. ``parts`` must divide the length. Scaled components
    must fit 32 bits.
    """
    spark, rest = vectors.sparkSession, without(vectors, [vector, "code", "error"])
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    rows = saved(vectors.where(F.col(vector).isNotNull() & finite).select(
        F.struct(*(vectors[f"`{c}`"] for c in rest.columns)).alias("rest"),
        F.col(id).alias("id"), whole.alias("vector"), F.monotonically_increasing_id().alias("row"),
    ), "vectors")
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(
        F.desc("count"), F.desc("length")).first()
    if length is None or length["length"] % parts:
        if length is not None:
            raise ValueError(f"vectors of {length['length']} components cannot be cut into {parts}")
        return rest.limit(0).select(*(rest[f"`{c}`"] for c in rest.columns),
                                    F.lit(None).cast("array<int>").alias("code"),
                                    F.lit(None).cast("long").alias("error")), Codebooks(
                                        np.zeros((parts, 0, 0), np.int64))
    rows = rows.where(F.size("vector") == length["length"])
    low, high = rows.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    first = rows.orderBy("id", "vector").limit(entries).select("vector").collect()
    books = np.array([x["vector"] for x in first], np.int64).reshape(len(first), parts, -1)
    books = np.ascontiguousarray(books.transpose(1, 0, 2))

    ship_code(spark)
    placed = rows.select("row", "vector").mapInArrow(_placed_parts(parts, low or 0, high or 0), _PART)
    # The row number splits large groups of equal parts over tasks.
    blocks = saved(placed.repartitionByRange("part", "place", "row").sortWithinPartitions(
        "part", "place", "row").mapInArrow(_blocks, _BLOCK), "blocks")
    for _ in range(rounds):
        books = _refined(blocks, books)
    numbers = blocks.mapInArrow(_codes(books), "row long, part int, number int, error long")
    coded = numbers.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("part", "number"))).alias("numbers"),
        F.sum("error").alias("error"))
    return rows.join(coded, "row").select(
        "rest.*", F.col("numbers.number").alias("code"), "error"), Codebooks(books)
