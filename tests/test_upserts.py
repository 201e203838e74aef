"""Batches merged into saved parts: stops, repeated batches and what a batch writes."""

from __future__ import annotations

import tempfile

import pytest

from lakemart.operators import mart
from lakemart.operators.landings import current_lines
from lakemart.plans import jobs
from lakemart.plans.incremental import LINES_TABLE
from lakemart.plans.stages import SUMMARY_TABLE
from lakemart.plans.tables import TableStore
from lakemart.sources.load import Sources, type_orders
from lakemart.streaming import upserts
from lakemart.streaming.upserts import TOTALS_TABLE, merge_lines, merge_summary
from tests.compare import assert_same_rows
from tests.test_incremental import files, small_landing


@pytest.fixture()
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="lakemart-upserts-"))


def test_lines_are_merged_once_and_in_any_order(spark, store, odd):
    first, second = (jobs._landing(spark, odd, x) for x in jobs.LANDINGS)
    both = first.unionByName(second)
    keyed = both.filter("order_id IS NOT NULL AND line_number IS NOT NULL").count()
    for batch_id, rows in enumerate((second, first, first)):
        # The last batch is run again, as after a stop between its commit and the next.
        merge_lines(store, rows, min(batch_id, 1))
        store = TableStore(spark, store.root)
    lines = store.read(LINES_TABLE)
    columns = ["order_id", "line_number", "landed.*"]
    want = current_lines(both)
    assert_same_rows(lines.select(*columns).select(*want.columns).collect(), want.collect())
    assert lines.agg({"landed_rows": "sum"}).first()[0] == keyed
    before = files(store, LINES_TABLE)
    few = small_landing(first)
    merge_lines(store, few, 2)
    touched = few.filter("line_number IS NOT NULL").select("order_id").distinct().count()
    assert 0 < len(files(store, LINES_TABLE) - before) <= touched
    merge_lines(store, few.limit(0), 3)
    assert store.read(LINES_TABLE).agg({"landed_rows": "sum"}).first()[0] == keyed + 4


def test_summary_is_exact_after_a_stop_inside_a_batch(spark, store, odd, monkeypatch):
    s = jobs._sources(spark, odd)
    raw = spark.read.parquet(f"{odd}/retail_orders.parquet")
    # Lines of the same order fall into different batches.
    halves = [raw.filter(f"pmod(xxhash64(product_id, quantity), 2) = {i}") for i in (0, 1)]

    def stop(*_):
        raise RuntimeError("stopped")

    for countries in (("France",), None):
        store = TableStore(spark, tempfile.mkdtemp(prefix="lakemart-upserts-"))
        merge_summary(store, halves[0], 0, s.customers, s.products, countries)
        with monkeypatch.context() as patch:
            patch.setattr(upserts, "total_parts", stop)
            with pytest.raises(RuntimeError):
                merge_summary(store, halves[1], 1, s.customers, s.products, countries)
        store = TableStore(spark, store.root)
        merge_summary(store, halves[1], 1, s.customers, s.products, countries)
        landed = halves[0].unionByName(halves[1])
        detail = mart.sales_detail(Sources(s.customers, s.products, type_orders(landed)), countries)
        want = mart.sales_summary(detail)
        assert store.read(SUMMARY_TABLE).dtypes == want.dtypes
        assert_same_rows(store.read(SUMMARY_TABLE).collect(), want.collect())
        keys = store.read(TOTALS_TABLE).select("order_id", "country", "category")
        assert keys.count() == keys.distinct().count()
