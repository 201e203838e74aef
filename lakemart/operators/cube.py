"""Sales at every level of detail, with true distinct counts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lakemart.plans.session import ship_code

DIMENSIONS = ("order_month", "country", "category", "segment")
_TOTAL_TYPE = "decimal(33,2)"


def sales_cells(detail: DataFrame) -> DataFrame:
    """What the cube needs of each detail row."""
    month = F.trunc("order_date", "month").alias("order_month")
    return detail.select(month, *DIMENSIONS[1:], "order_id", "customer_id",
                         F.col("quantity").alias("units_sold"), F.col("sales_amount").alias("total_sales"))


def _codes(column: pa.ChunkedArray) -> np.ndarray:
    """A number for each value, NULL being one."""
    encoded = column.combine_chunks().dictionary_encode(null_encoding="encode")
    return encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)


def _first_at(rows: pa.Table, dimensions: int) -> np.ndarray:
    """The levels where a row is the first of its key with its values, as a bit mask.

    The key is the first column and the dimensions follow.
    """
    columns = [_codes(x) for x in rows.columns]
    groups, first = {}, np.zeros(len(rows), np.int64)
    for level in range(1 << dimensions):
        values = columns[level.bit_length()]
        if level:
            # The groups of the level without its last dimension, split by that one.
            wider = groups[level ^ (1 << (level.bit_length() - 1))]
            values = wider * (values.max(initial=0) + 1) + values
        _, at, groups[level] = np.unique(values, return_index=True, return_inverse=True)
        first[at] |= 1 << level
    return first


def _counted_once(dimensions: int):
    """Rows that come sorted by key, with the levels where each of them counts."""
    def counted(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        first = _first_at(rows, dimensions)
        yield from rows.drop_columns(rows.column_names[:1]).append_column(
            "_levels", pa.array(first)).filter(pa.array(first > 0)).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            if open_key is not None:
                rows = pa.concat_tables([open_key, rows])
            if not len(rows):
                continue
            key = _codes(rows.column(0))
            done = int(np.searchsorted(key, key[-1]))
            yield from counted(rows.slice(0, done))
            # The last key may go on in the next batch; its repeated rows are not needed.
            open_key = rows.slice(done)
            open_key = open_key.filter(pa.array(_first_at(open_key, dimensions) > 0))
        if open_key is not None:
            yield from counted(open_key)

    return run


def _distinct_counts(cells: DataFrame, key: str, dimensions: Sequence[str], name: str) -> DataFrame:
    """How many values of ``key`` count at which levels for each combination of dimensions.

    At every level a value counts in one of its rows only, so counts can be added up.
    """
    ship_code(cells.sparkSession)
    rows = cells.where(F.col(key).isNotNull()).select(key, *dimensions)
    schema = StructType([*rows.schema.fields[1:], StructField("_levels", LongType())])
    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(
        _counted_once(len(dimensions)), schema).groupBy(*dimensions, "_levels").agg(
        F.count(F.lit(1)).alias(name))


def _at_every_level(rows: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Each row once for every level in its mask ``_levels``, other dimensions set to NULL."""
    levels = F.explode(F.array(*(F.lit(i) for i in range(1 << len(dimensions))))).alias("_level")
    rest = [c for c in rows.columns if c not in (*dimensions, "_levels")]
    return rows.select("*", levels).where(F.getbit("_levels", F.col("_level")) == 1).select("_level", *rest, *(
        F.when(_holds(i), F.col(c)).alias(c) for i, c in enumerate(dimensions)))


def _holds(dimension: int) -> Column:
    return F.col("_level").bitwiseAND(F.lit(1 << dimension)) != 0


def sales_cube(cells: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Orders, customers, units and sales for every subset of the dimensions.

    ``cells`` are the rows of :func:`sales_cells`. They are read several times, so they should
    be a saved table. An order or customer counts once in a row, however many cells it
    spans. All figures are first reduced to the finest combinations of the dimensions, and
    only those are repeated for the levels. ``level`` names the columns a row is grouped
    by, which tells a subtotal from a NULL value. The grand total is always there.
    """
    key = ["_level", *dimensions]
    all_levels = F.lit((1 << (1 << len(dimensions))) - 1).cast("bigint").alias("_levels")
    totals = cells.groupBy(*dimensions).agg(
        F.sum("units_sold").alias("units_sold"), F.sum("total_sales").alias("total_sales"))
    figures = totals.select("*", all_levels).unionByName(
        _distinct_counts(cells, "order_id", dimensions, "order_count"), True).unionByName(
        _distinct_counts(cells, "customer_id", dimensions, "customer_count"), True)
    nothing = cells.sparkSession.range(1).select(
        F.lit(0).alias("_level"), *(F.lit(None).cast(cells.schema[c].dataType).alias(c) for c in dimensions))

    every = _at_every_level(figures, dimensions).unionByName(nothing, True).groupBy(*key).agg(
        *(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("order_count", "customer_count")),
        F.sum("units_sold").alias("units_sold"), F.sum("total_sales").cast(_TOTAL_TYPE).alias("total_sales"))
    level = F.concat_ws(",", *(F.when(_holds(i), F.lit(c)) for i, c in enumerate(dimensions)))
    return every.select(level.alias("level"), *dimensions, "order_count", "customer_count",
                        "units_sold", "total_sales")
