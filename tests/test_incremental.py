"""Landings merged into the parts they touch, against a mart built from all lines."""

from __future__ import annotations

import os
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from lakemart.operators import mart
from lakemart.operators.landings import current_lines, without_line_key
from lakemart.operators.quality import run_checks
from lakemart.plans import incremental, jobs
from lakemart.plans.incremental import LINE_QUARANTINE_TABLE, LINES_TABLE, apply_landing
from lakemart.plans.stages import (
    DETAIL_TABLE,
    MEASURES_TABLE,
    SHIPPED,
    SUMMARY_TABLE,
    validate_mart,
    validation_history,
)
from lakemart.plans.tables import TableStore
from lakemart.sources.load import Sources, type_orders
from tests.compare import assert_same_rows


def files(store: TableStore, *tables: str) -> set[str]:
    """Data files that the current versions of tables consist of."""
    return {x.inputFiles()[i] for t in tables for x in [store.read(t)]
            for i in range(len(x.inputFiles()))}


def check_whole(store, landed, customers, products, rules=SHIPPED) -> None:
    """The saved tables equal those of a full build from all landed rows."""
    lines = current_lines(landed)
    detail = mart.sales_detail(Sources(customers, products, type_orders(lines)), rules.countries)
    assert_same_rows(store.read(LINES_TABLE).collect(), lines.collect())
    assert_same_rows(store.read(DETAIL_TABLE).collect(), detail.collect())
    summary = mart.sales_summary(detail, rules.with_average)
    assert store.read(SUMMARY_TABLE).dtypes == summary.dtypes
    assert_same_rows(store.read(SUMMARY_TABLE).collect(), summary.collect())
    assert_same_rows(store.read(LINE_QUARANTINE_TABLE).drop("landing").collect(),
                     without_line_key(landed).collect())


@pytest.fixture()
def landed(spark, odd):
    """A store with the first landing applied, the landing's rows and the lookups."""
    store = TableStore(spark, tempfile.mkdtemp(prefix="lakemart-parts-"), "landed_parts_test")
    rows, lookups = jobs._landing(spark, odd, "order_landing_1"), jobs._sources(spark, odd)
    apply_landing(store, "first", rows, lookups.customers, lookups.products)
    return store, rows, lookups.customers, lookups.products


def small_landing(rows):
    """Corrections of a few sold lines, a new line and one without a number."""
    sold = rows.filter("status = 'Completed' AND order_id IS NOT NULL AND line_number IS NOT NULL")
    few = sold.orderBy("order_id", "line_number", "ingested_at").limit(3)
    later = few.withColumn("ingested_at", F.col("ingested_at") + F.expr("INTERVAL 400 DAYS"))
    return (later.withColumn("status", F.lit("Returned"))
            .unionByName(later.limit(1).withColumn("line_number", F.lit("77")))
            .unionByName(later.limit(1).withColumn("line_number", F.lit(None).cast("string"))))


def test_a_small_landing_rewrites_few_files(landed):
    store, first, customers, products = landed
    check_whole(store, first, customers, products)
    before = files(store, LINES_TABLE, DETAIL_TABLE)
    second = small_landing(first)
    apply_landing(store, "second", second, customers, products)
    after = files(store, LINES_TABLE, DETAIL_TABLE)
    touched = second.filter("line_number IS NOT NULL").select("order_id").distinct().count()
    assert 0 < len(after - before) <= 2 * touched and len(before - after) <= 2 * touched
    assert len(before & after) > 100
    check_whole(store, first.unionByName(second), customers, products)
    view = store.spark.table(f"landed_parts_test.{DETAIL_TABLE}")
    assert_same_rows(view.collect(), store.read(DETAIL_TABLE).collect())
    apply_landing(store, "second", second, customers, products)
    check_whole(store, first.unionByName(second), customers, products)


def test_validation_reads_saved_measures(spark, landed):
    store, first, customers, products = landed
    apply_landing(store, "second", small_landing(first), customers, products)
    want = run_checks(store.read(DETAIL_TABLE), store.read(SUMMARY_TABLE), SHIPPED.checks()).collect()
    assert store.made_from(MEASURES_TABLE) == store.made_from(DETAIL_TABLE)
    for path in files(store, DETAIL_TABLE):
        os.rename(path.removeprefix("file://"), path.removeprefix("file://") + ".away")
    assert validate_mart(store, gate=False).collect() == want
    assert validation_history(store).count() == len(want)


def test_a_stopped_run_is_completed_by_the_next(landed, monkeypatch):
    store, first, customers, products = landed
    second = small_landing(first)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(incremental, "sales_detail", stop)
        with pytest.raises(RuntimeError):
            apply_landing(store, "second", second, customers, products)
    with monkeypatch.context() as patch:
        patch.setattr(incremental, "summary_parts", stop)
        with pytest.raises(RuntimeError):
            apply_landing(store, "second", second, customers, products)
    empty = first.limit(0)
    apply_landing(TableStore(store.spark, store.root), "third", empty, customers, products)
    store.refresh(LINES_TABLE)
    check_whole(TableStore(store.spark, store.root), first.unionByName(second), customers, products)


def test_changed_lookups_and_rules_reach_old_parts(landed):
    store, first, customers, products = landed
    moved = customers.withColumn("country", F.lit("France"))
    apply_landing(store, "second", small_landing(first), moved, products)
    check_whole(store, first.unionByName(small_landing(first)), moved, products)
    rules = replace(SHIPPED, countries=("Spain",), with_average=False)
    apply_landing(store, "third", first.limit(0), customers, products, rules)
    check_whole(store, first.unionByName(small_landing(first)), customers, products, rules)
