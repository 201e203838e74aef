"""Streams that merge each batch into saved tables, writing only the parts it touches.

The tables are dealt into parts by order, as in :mod:`lakemart.plans.incremental`, and
hold all that a later batch needs: the version of a line that landed last, or what an
order has sold so far. So there is no streaming state that grows beside them, and a
batch costs what the orders in it cost. A part notes the batch that wrote it, all parts
of a batch are committed together, and a batch that is run again after a stop is told by
that note and not added twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakemart.operators.landings import LINE_KEY, VERSION_COLUMNS, latest_version, with_line_key
from lakemart.operators.mart import (
    COMPLETED,
    added_totals,
    order_totals,
    summary_of_parts,
    total_parts,
    with_status,
)
from lakemart.plans.incremental import LINES_TABLE, PARTS, measure_parts, named_parts, order_part
from lakemart.plans.stages import MEASURES_TABLE, SUMMARY_TABLE
from lakemart.plans.tables import TableStore
from lakemart.sources.load import Sources, type_orders
from lakemart.streaming.mart import triggered

TOTALS_TABLE = "retail_order_totals"


def merge_batch(store: TableStore, name: str, batch_id: int, rows: DataFrame, parts: int,
                merged: Callable[[DataFrame | None], DataFrame]) -> None:
    """Merge a batch into table ``name`` once, however often the batch is run.

    ``rows`` tells by its order ids which parts the batch touches. ``merged`` gets the saved
    rows of these parts (None if there is no table yet) and returns what they become.
    """
    note = f"batch {batch_id}"
    if note in store.made_from(name).values():
        return
    # Streams plan their batches without adaptive execution, which alone splits the join
    # of a customer that holds a large share of all lines.
    rows.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
    touched = named_parts(rows, order_part(parts))
    if touched:
        saved = store.read(name, touched) if store.exists(name) else None
        store.write_parts(merged(saved), name, order_part(parts), dict.fromkeys(touched, note))
        store.drop_superseded(name)


def merge_lines(store: TableStore, batch: DataFrame, batch_id: int, parts: int = PARTS) -> None:
    """Merge landed rows into the table of current order lines.

    The table has one typed row for each numbered line, how many rows landed for it, and
    ``landed``: the current version as text, which later versions are compared with.
    """
    rows = with_line_key(batch)

    def merged(saved: DataFrame | None) -> DataFrame:
        lines = rows.groupBy(*LINE_KEY).agg(latest_version().alias("landed"),
                                            F.count(F.lit(1)).alias("landed_rows"))
        if saved is not None:
            lines = lines.unionByName(saved.select(*lines.columns)).groupBy(*LINE_KEY).agg(
                F.max("landed").alias("landed"), F.sum("landed_rows").alias("landed_rows"))
        carried = ("line_number", "landed_rows", "ingested_at", "landed")
        return type_orders(lines.select("*", "landed.*"), carry=carried).select(
            *LINE_KEY, *VERSION_COLUMNS, *carried[1:])

    merge_batch(store, LINES_TABLE, batch_id, rows, parts, merged)


def merge_summary(store: TableStore, batch: DataFrame, batch_id: int, customers: DataFrame,
                  products: DataFrame, countries: Iterable[str] | None = ("France",),
                  with_average: bool = True, parts: int = PARTS) -> None:
    """Add landed order lines to the saved totals of their orders, and renew the summary."""
    orders = type_orders(batch)

    def merged(saved: DataFrame | None) -> DataFrame:
        totals = order_totals(Sources(customers, products, orders), countries)
        return totals if saved is None else added_totals(totals.unionByName(saved))

    merge_batch(store, TOTALS_TABLE, batch_id, with_status(orders, COMPLETED), parts, merged)
    if store.exists(TOTALS_TABLE):
        measures = measure_parts(store, TOTALS_TABLE, lambda x: total_parts(x, order_part(parts)))
        store.write(summary_of_parts(measures, with_average), SUMMARY_TABLE, replace_schema=True)
        for name in (MEASURES_TABLE, SUMMARY_TABLE):
            store.drop_superseded(name)


def _follow(rows: DataFrame, store: TableStore, name: str, merge: Callable[[DataFrame, int], None],
            available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = rows.writeStream.option("checkpointLocation", store.state_path(f"{name}-merged"))
    return triggered(writer.foreachBatch(merge), available_now, processing_time).start()


def keep_lines(landed: DataFrame, store: TableStore, available_now: bool = True,
               processing_time: str | None = None) -> StreamingQuery:
    """Keep the table of current order lines up to date with a stream of numbered landings.
    Rows may arrive in any order."""
    return _follow(landed, store, LINES_TABLE, lambda x, i: merge_lines(store, x, i),
                   available_now, processing_time)


def keep_summary(landed: DataFrame, customers: DataFrame, products: DataFrame, store: TableStore,
                 countries: Iterable[str] | None = ("France",), with_average: bool = True,
                 available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep the summary equal to that of all order lines a stream has brought."""
    return _follow(
        landed, store, SUMMARY_TABLE,
        lambda x, i: merge_summary(store, x, i, customers, products, countries, with_average),
        available_now, processing_time)
