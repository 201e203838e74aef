"""Runnable streaming jobs over a source folder where order-line files land.

Each job processes every file present (``availableNow``) and then returns the
table it maintains, read back as a batch DataFrame. State and checkpoints
live in a new warehouse folder under the session's shared scratch location.
Pass ``available_now=False`` to the functions in :mod:`lakemart.streaming.mart`
to keep a query running instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lakemart.operators.landings import LANDING_COLUMNS, without_line_key
from lakemart.plans.incremental import LINE_QUARANTINE_TABLE, LINES_TABLE
from lakemart.plans.session import scratch_root
from lakemart.plans.stages import DETAIL_TABLE, SUMMARY_TABLE
from lakemart.plans.tables import TableStore
from lakemart.sources.load import SourceNames, read_export, type_customers, type_products
from lakemart.streaming.mart import (
    append_detail,
    append_rows,
    daily_streams,
    detail_stream,
    ingest_streams,
    maintain_table,
    read_landing,
    use_disk_state,
)
from lakemart.streaming.upserts import keep_lines, keep_summary

FRANCE = ("France",)
DAILY_TABLE = "retail_daily_sales"
LATE_TABLE = "retail_late_detail"
TYPED_ORDERS_TABLE = "retail_orders_typed"
QUARANTINE_TABLE = "retail_orders_quarantine"


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, f"{scratch_root(spark)}/lakemart-{label}-{uuid.uuid4().hex[:12]}")


def _lookups(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    names = SourceNames()
    customers = read_export(spark, f"{root}/{names.customers}.parquet")
    products = read_export(spark, f"{root}/{names.products}.parquet")
    return type_customers(customers), type_products(products)


def streaming_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """The France summary maintained from landing order lines."""
    store = _store(spark, "stream-summary")
    customers, products = _lookups(spark, root)
    keep_summary(read_landing(spark, root), customers, products, store, FRANCE).awaitTermination()
    return store.refresh(SUMMARY_TABLE)


def streaming_detail_append(spark: SparkSession, root: str) -> DataFrame:
    """France detail rows appended as order lines land."""
    store = _store(spark, "stream-detail")
    customers, products = _lookups(spark, root)
    detail = detail_stream(read_landing(spark, root), customers, products, FRANCE)
    append_detail(detail, store, DETAIL_TABLE).awaitTermination()
    return store.read_stream_table(DETAIL_TABLE)


def streaming_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily France sales closed to lines landed within 72 hours; late rows aside."""
    use_disk_state(spark)
    store = _store(spark, "stream-daily")
    customers, products = _lookups(spark, root)
    detail = detail_stream(read_landing(spark, root), customers, products, FRANCE,
                           carry=("ingested_at",))
    daily, late = daily_streams(detail)
    late_query = append_rows(late, store, LATE_TABLE)
    maintain_table(daily, store, DAILY_TABLE).awaitTermination()
    late_query.awaitTermination()
    return store.refresh(DAILY_TABLE)


def ingest_orders_stream(spark: SparkSession, root: str) -> DataFrame:
    """Land typed order lines and return the quarantined ones."""
    store = _store(spark, "ingest")
    typed, quarantined = ingest_streams(read_landing(spark, root))
    typed_query = append_rows(typed, store, TYPED_ORDERS_TABLE)
    append_rows(quarantined, store, QUARANTINE_TABLE).awaitTermination()
    typed_query.awaitTermination()
    return store.read_stream_table(QUARANTINE_TABLE)


def follow_lines(spark: SparkSession, root: str, file_glob: str, store: TableStore) -> DataFrame:
    """Bring the table of current order lines up to date with the landings that match.

    Progress is kept with the table, so a later call reads only what landed since.
    """
    landed = read_landing(spark, root, file_glob, columns=LANDING_COLUMNS[:-1])
    quarantine = append_rows(without_line_key(landed), store, LINE_QUARANTINE_TABLE)
    keep_lines(landed, store).awaitTermination()
    quarantine.awaitTermination()
    return store.refresh(LINES_TABLE).drop("landed")


def streaming_current_lines(spark: SparkSession, root: str) -> DataFrame:
    """One current row per numbered order line, kept over a stop between two landings."""
    store = _store(spark, "stream-lines")
    # A stream's path must be a pattern to take single files as well as folders.
    follow_lines(spark, root, "order_landing_[1].parquet", store)
    return follow_lines(spark, root, "order_landing_[12].parquet", store)
