"""Table replacement, schema guard, stages, promotion and report binding."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakemart.operators.quality import QualityGateError
from lakemart.plans.stages import (
    DETAIL_TABLE,
    FIRST_VERSION,
    RESULTS_TABLE,
    SHIPPED,
    SUMMARY_TABLE,
    TWO_COUNTRIES,
    ReportModel,
    Stage,
    Warehouse,
    build_mart,
    promote,
    release,
    run_stage,
    validate_mart,
    validation_history,
)
from lakemart.plans.tables import SchemaChangedError, TableStore
from lakemart.sources.load import SourceTypeError, load_sources
from tests.sample import ORDER_FIELDS, ORDERS, raw_sample, replace


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="lakemart-stage-test-")


def land(spark, orders=None) -> str:
    """Write the sample as a stage's source folder of Parquet tables."""
    root = new_folder()
    raw = raw_sample(spark, orders=orders)
    raw.customers.write.parquet(f"{root}/retail_customers.parquet")
    raw.products.write.parquet(f"{root}/retail_products.parquet")
    raw.orders.write.parquet(f"{root}/retail_orders.parquet")
    return root


@pytest.fixture(scope="module")
def clean_root(spark):
    return land(spark)


@pytest.fixture(scope="module")
def dirty_root(spark):
    return land(spark, orders=replace(ORDERS, ORDER_FIELDS, "L01", order_id=None))


def test_rewrite_replaces_rows(spark):
    store = TableStore(spark, new_folder())
    store.write(spark.range(3), "t")
    store.write(spark.range(5), "t")
    assert store.read("t").count() == 5


def test_schema_guard_keeps_old_rows(spark):
    store = TableStore(spark, new_folder())
    store.write(spark.range(3), "t")
    with pytest.raises(SchemaChangedError):
        store.write(spark.range(4).withColumn("extra", F.lit(1)), "t")
    assert store.read("t").columns == ["id"] and store.read("t").count() == 3
    store.write(spark.range(4).withColumn("extra", F.lit(1)), "t", replace_schema=True)
    assert store.read("t").columns == ["id", "extra"]


def test_failed_write_leaves_previous_version(spark):
    store = TableStore(spark, new_folder())
    store.write(spark.range(3), "t")
    broken = spark.range(1000).select(
        F.when(F.col("id") == 999, F.raise_error(F.lit("stopped"))).otherwise(F.col("id"))
        .alias("id"))
    with pytest.raises(Exception):
        store.write(broken, "t")
    assert store.read("t").count() == 3
    store.write(spark.range(7), "t")
    assert store.read("t").count() == 7


def test_another_session_finds_current_version(spark):
    root = new_folder()
    TableStore(spark, root).write(spark.range(3), "t")
    TableStore(spark, root).write(spark.range(6), "t")
    assert TableStore(spark, root).read("t").count() == 6


def test_summary_gains_a_column_detail_is_guarded(spark, clean_root):
    store = TableStore(spark, new_folder())
    sources = load_sources(spark, clean_root)
    build_mart(sources, store, TWO_COUNTRIES)
    assert "avg_order_value" not in store.read(SUMMARY_TABLE).columns
    build_mart(sources, store, SHIPPED)
    assert "avg_order_value" in store.read(SUMMARY_TABLE).columns
    assert store.read(DETAIL_TABLE).count() == 4


def test_validation_saves_results_then_fails(spark, dirty_root):
    store = TableStore(spark, new_folder())
    build_mart(load_sources(spark, dirty_root), store, SHIPPED)
    with pytest.raises(QualityGateError) as err:
        validate_mart(store, SHIPPED)
    assert err.value.failed == 1
    saved = {r[0]: r[1] for r in store.read(RESULTS_TABLE).collect()}
    assert saved["no_null_order_ids"] is False and len(saved) == 6
    assert store.read(DETAIL_TABLE).count() == 4


def test_stage_touches_only_its_namespace(spark, clean_root):
    warehouse = Warehouse(spark, new_folder())
    results = run_stage(warehouse, Stage("acc", clean_root), SHIPPED)
    assert all(r["passed"] for r in results.collect())
    assert not warehouse.store("dev").exists(SUMMARY_TABLE)
    assert spark.table(f"{warehouse.store('acc').database}.retail_sales_summary").count() == 3


def test_promotion_needs_clean_results_and_approval(spark, clean_root, dirty_root):
    warehouse = Warehouse(spark, new_folder())
    prod = Stage("prod", clean_root)
    assert not promote(warehouse, "acc", prod, approved=True).promoted  # no results yet
    with pytest.raises(QualityGateError):
        run_stage(warehouse, Stage("acc", dirty_root))
    blocked = promote(warehouse, "acc", prod, approved=True)
    assert (blocked.source_failed, blocked.promoted) == (1, False)
    assert not warehouse.store("prod").exists(SUMMARY_TABLE)
    run_stage(warehouse, Stage("acc", clean_root))
    assert not promote(warehouse, "acc", prod, approved=False).promoted
    assert not warehouse.store("prod").exists(SUMMARY_TABLE)
    done = promote(warehouse, "acc", prod, approved=True)
    assert (done.source_failed, done.promoted, done.target_failed) == (0, True, 0)
    assert warehouse.store("prod").read(SUMMARY_TABLE).count() == 3


def test_release_stops_at_first_failure(spark, clean_root, dirty_root):
    warehouse = Warehouse(spark, new_folder())
    stages = [Stage("dev", clean_root), Stage("acc", dirty_root), Stage("prod", clean_root)]
    assert release(warehouse, stages, approvals={"prod": True}) == [
        ("dev", True, 0), ("acc", True, 1), ("prod", False, None)]
    clean = [Stage(n, clean_root) for n in ("dev", "acc", "prod")]
    assert release(Warehouse(spark, new_folder()), clean, approvals={"prod": False}) == [
        ("dev", True, 0), ("acc", True, 0), ("prod", False, None)]


def test_report_binding_and_refresh(spark, clean_root):
    warehouse = Warehouse(spark, new_folder())
    sources = load_sources(spark, clean_root)
    build_mart(sources, warehouse.store("dev"), TWO_COUNTRIES)
    build_mart(sources, warehouse.store("acc"), SHIPPED)
    model = ReportModel(warehouse, "dev")
    dev_card = model.page().filter("visual = 'card'").first()["total_sales"]
    assert dev_card == Decimal("991.80")
    first = sorted(model.bind("acc").page().collect())
    assert sorted(model.bind("acc").page().collect()) == first
    assert [r for r in first if r["visual"] == "card"][0]["total_sales"] == Decimal("792.00")
    build_mart(sources, warehouse.store("acc"), TWO_COUNTRIES)
    card = model.refresh().page().filter("visual = 'card'").first()["total_sales"]
    assert card == Decimal("991.80")


def test_history_holds_every_run(spark, clean_root, dirty_root):
    store = TableStore(spark, new_folder())
    saved = []
    for root, rules in ((clean_root, FIRST_VERSION), (dirty_root, SHIPPED)):
        build_mart(load_sources(spark, root), store, rules)
        saved.append(sorted(tuple(r) for r in validate_mart(store, rules, gate=False).collect()))
    rows = validation_history(store).collect()
    runs = sorted({r["run_at"] for r in rows})
    assert [sorted(tuple(r)[1:] for r in rows if r["run_at"] == run) for run in runs] == saved


def test_report_never_shows_another_stage(spark, clean_root):
    warehouse = Warehouse(spark, new_folder())
    sources = load_sources(spark, clean_root)
    build_mart(sources, warehouse.store("dev"), TWO_COUNTRIES)
    build_mart(sources, warehouse.store("acc"), SHIPPED)
    dev, acc = ReportModel(warehouse, "dev"), ReportModel(warehouse, "acc")
    assert (dev.detail().count(), acc.detail().count()) == (6, 4)
    with pytest.raises(LookupError):
        dev.bind("prod")
    assert dev.detail().count() == 6


def test_warehouses_do_not_share_catalog_tables(spark, clean_root):
    first, second = Warehouse(spark, new_folder()), Warehouse(spark, new_folder())
    sources = load_sources(spark, clean_root)
    build_mart(sources, first.store("dev"), SHIPPED)
    build_mart(sources, second.store("dev"), TWO_COUNTRIES)
    counts = [spark.table(f"{w.store('dev').database}.retail_sales_detail").count() for w in (first, second)]
    assert counts == [4, 6]


def test_prod_needs_approval(spark, clean_root):
    warehouse = Warehouse(spark, new_folder())
    assert release(warehouse, [Stage("prod", clean_root)]) == [("prod", False, None)]
    assert not warehouse.store("prod").exists("retail_sales_detail")


def test_strict_stage_refuses_a_bad_landing_and_keeps_its_tables(spark, clean_root):
    warehouse = Warehouse(spark, new_folder())
    run_stage(warehouse, Stage("dev", clean_root, strict=True))
    before = warehouse.store("dev").path("retail_sales_detail")
    bad = land(spark, orders=replace(ORDERS, ORDER_FIELDS, "L03", quantity="ten"))
    with pytest.raises(SourceTypeError, match="quantity"):
        run_stage(warehouse, Stage("dev", bad, strict=True))
    assert warehouse.store("dev").path("retail_sales_detail") == before


def test_superseded_versions_can_be_dropped(spark):
    store = TableStore(spark, new_folder())
    paths = []
    for i in range(4):
        store.write(spark.range(i + 1), "numbers")
        paths.append(store.path("numbers"))
    store.drop_superseded("numbers")
    assert [os.path.exists(p.removeprefix("file:")) for p in paths] == [False, False, True, True]
    assert store.refresh("numbers").count() == 4
