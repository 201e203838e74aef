"""Streaming jobs over order-line files landing in batches, across a restart."""

from __future__ import annotations

import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakemart.operators import mart
from lakemart.plans.stages import DETAIL_TABLE, SUMMARY_TABLE
from lakemart.plans.tables import TableStore
from lakemart.sources.load import RawSources, Sources, type_orders, type_sources
from lakemart.streaming.mart import (
    append_detail,
    append_rows,
    daily_streams,
    detail_stream,
    ingest_streams,
    late_flag,
    maintain_table,
    read_landing,
)
from lakemart.streaming.upserts import keep_summary
from tests.compare import assert_same_rows

PARTS = 4


@pytest.fixture(scope="module")
def landing(sf0001):
    """A landing folder with the lookups and the order lines cut into files by landing time."""
    folder = tempfile.mkdtemp(prefix="lakemart-landing-")
    for name in ("retail_customers", "retail_products"):
        pq.write_table(pq.read_table(f"{sf0001}/{name}.parquet"), f"{folder}/{name}.parquet")
    orders = pq.read_table(f"{sf0001}/retail_orders.parquet").sort_by("ingested_at")
    size = -(-orders.num_rows // PARTS)
    parts = [orders.slice(i * size, size) for i in range(PARTS)]
    return folder, parts


def land(folder: str, parts, upto: int) -> None:
    for i in range(upto):
        path = f"{folder}/retail_orders-{i:04d}.parquet"
        pq.write_table(parts[i], path)


def batch_sources(spark, folder):
    raw = RawSources(
        customers=spark.read.parquet(f"{folder}/retail_customers.parquet"),
        products=spark.read.parquet(f"{folder}/retail_products.parquet"),
        orders=spark.read.option("pathGlobFilter", "retail_orders-*.parquet").parquet(folder),
    )
    return raw, type_sources(raw)


def lookups(spark, folder):
    _, s = batch_sources(spark, folder)
    return s.customers, s.products


def run_all(spark, folder, store):
    customers, products = lookups(spark, folder)
    raw = read_landing(spark, folder, "retail_orders-*.parquet", max_files_per_trigger=1)
    detail = detail_stream(raw, customers, products, ("France",))
    keep_summary(raw, customers, products, store, ("France",)).awaitTermination()
    append_detail(detail, store, DETAIL_TABLE).awaitTermination()
    timed = detail_stream(raw, customers, products, ("France",), carry=("ingested_at",))
    daily, late = daily_streams(timed)
    append_rows(late, store, "late").awaitTermination()
    maintain_table(daily, store, "daily").awaitTermination()
    typed, quarantined = ingest_streams(raw)
    append_rows(typed, store, "typed").awaitTermination()
    append_rows(quarantined, store, "quarantine").awaitTermination()


def check_against_batch(spark, folder, store):
    raw, sources = batch_sources(spark, folder)
    detail = mart.sales_detail(sources, ("France",))
    assert_same_rows(store.refresh(SUMMARY_TABLE).collect(),
                     mart.sales_summary(detail).collect())
    assert_same_rows(store.read_stream_table(DETAIL_TABLE).collect(), detail.collect())
    timed_orders = type_orders(raw.orders, carry=("ingested_at",))
    timed = mart.sales_detail(Sources(sources.customers, sources.products, timed_orders),
                              ("France",), carry=("ingested_at",)).filter(
        F.col("order_date").isNotNull())
    late = late_flag()
    on_time = timed.filter(~late).groupBy("order_date").agg(
        F.count(F.lit(1)).alias("detail_rows"), F.sum("sales_amount").alias("sales_amount"))
    assert_same_rows(store.refresh("daily").collect(), on_time.collect())
    assert_same_rows(store.read_stream_table("late").collect(), timed.filter(late).collect())
    assert store.read_stream_table("typed").count() == raw.orders.count()


def test_summary_detail_daily_and_ingest_survive_a_restart(spark, landing):
    source_folder, parts = landing
    folder = tempfile.mkdtemp(prefix="lakemart-stream-")
    for name in ("retail_customers", "retail_products"):
        pq.write_table(pq.read_table(f"{source_folder}/{name}.parquet"),
                       f"{folder}/{name}.parquet")
    store = TableStore(spark, tempfile.mkdtemp(prefix="lakemart-stream-store-"))
    land(folder, parts, 2)
    run_all(spark, folder, store)
    check_against_batch(spark, folder, store)
    land(folder, parts, PARTS)
    run_all(spark, folder, store)
    check_against_batch(spark, folder, store)


def test_state_goes_to_rocksdb_unless_the_session_chose(spark):
    from lakemart.streaming.mart import (
        IN_MEMORY_STATE,
        ROCKSDB_STATE,
        STATE_PROVIDER_SETTING,
        use_disk_state,
    )
    before = spark.conf.get(STATE_PROVIDER_SETTING, IN_MEMORY_STATE)
    try:
        spark.conf.set(STATE_PROVIDER_SETTING, IN_MEMORY_STATE)
        assert use_disk_state(spark) == ROCKSDB_STATE
        assert spark.conf.get(STATE_PROVIDER_SETTING) == ROCKSDB_STATE
        chosen = "org.example.CustomStateStoreProvider"  # made-up class name, never started
        spark.conf.set(STATE_PROVIDER_SETTING, chosen)
        assert use_disk_state(spark) == chosen
        assert spark.conf.get(STATE_PROVIDER_SETTING) == chosen
    finally:
        spark.conf.set(STATE_PROVIDER_SETTING, before)


def test_orders_may_be_a_folder_of_parts_and_numbered_landings(spark, sf0001):
    orders = spark.read.parquet(f"{sf0001}/retail_orders.parquet")
    folder = tempfile.mkdtemp(prefix="lakemart-stream-")
    orders.repartition(3).write.parquet(f"{folder}/retail_orders.parquet")
    orders.limit(5).write.parquet(f"{folder}/retail_orders_2.parquet")
    orders.write.parquet(f"{folder}/retail_orders_archive.parquet")
    store = TableStore(spark, tempfile.mkdtemp(prefix="lakemart-stream-"))
    append_rows(read_landing(spark, folder), store, "landed").awaitTermination()
    assert store.read_stream_table("landed").count() == orders.count() + 5
    single = TableStore(spark, tempfile.mkdtemp(prefix="lakemart-stream-"))
    append_rows(read_landing(spark, sf0001), single, "landed").awaitTermination()
    assert single.read_stream_table("landed").count() == orders.count()
