"""Running numpy measures over a text column inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakemart.plans.session import ship_code

_TEXT = "_measured_text"

Measure = Callable[[pa.Array], Iterator[tuple[slice, list]]]


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """The frame less its columns with these names, letter case aside."""
    gone = {x.lower() for x in names}
    return df.select(*(df[f"`{c}`"] for c in df.columns if c.lower() not in gone))


def with_measures(
    docs: DataFrame, text: str, carry_text: bool, measures: str, measure: Measure
) -> DataFrame:
    """Add columns that ``measure`` works out from the text column.

    ``measure`` gets a column of texts and yields slices of its rows with one
    numpy array or Arrow array for each added column. Other columns pass through.
    """
    added = StructType.fromDDL(measures)
    own = without(docs, added.names + ([] if carry_text else [text]))
    fields, names, kept = own.schema.fields, [*own.columns, *added.names], len(own.columns)
    body = F.col(f"`{text}`").cast("string").alias(_TEXT)
    at = own.columns.index(text) if text in own.columns else kept
    rows = own if at < kept else docs.select(*(docs[f"`{c}`"] for c in own.columns), body)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, values in measure(batch.column(at)):
                columns = [x.slice(part.start, part.stop - part.start) for x in batch.columns[:kept]]
                columns += [x if isinstance(x, pa.Array) else pa.array(np.asarray(x, np.int64))
                            for x in values]
                yield pa.RecordBatch.from_arrays(columns, names)

    ship_code(docs.sparkSession)
    return rows.mapInArrow(run, StructType([*fields, *added.fields]))
