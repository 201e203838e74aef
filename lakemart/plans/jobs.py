"""Runnable jobs: each takes a session and the folder the sources land in.

A source folder holds ``retail_customers``, ``retail_products`` and
``retail_orders`` as Parquet tables of text columns. Jobs that save tables
write them to a new warehouse folder under the session's shared scratch
location (``spark.checkpoint.dir``), so each run is isolated and every
written file survives the loss of an executor; pass a fixed warehouse to the
functions in :mod:`lakemart.plans.stages` to rebuild tables in place.

Every job returns a DataFrame; none collects rows to the driver except the
few status rows a gate or a release decision needs.
"""

from __future__ import annotations

import uuid
from dataclasses import replace
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.operators import (
    analysis,
    cleaning,
    cube,
    history,
    landings,
    mart,
    profiles,
    quality,
    report,
    scores,
)
from lakemart.plans import stages
from lakemart.plans.incremental import apply_landing
from lakemart.plans.session import literal_rows, scratch_root
from lakemart.plans.stages import (
    DETAIL_TABLE,
    FIRST_VERSION,
    RESULTS_TABLE,
    SHIPPED,
    SUMMARY_TABLE,
    TWO_COUNTRIES,
    ReportModel,
    Rules,
    Stage,
    Warehouse,
    build_mart,
    promote,
    release,
    run_stage,
    validate_mart,
)
from lakemart.plans.tables import TableStore
from lakemart.sources.load import (
    RawSources,
    SourceNames,
    Sources,
    load_sources,
    read_export,
    read_sources,
    strict_sources,
    type_customers,
    type_errors,
    type_orders,
    type_products,
    type_sources,
)

FRANCE = ("France",)
FRANCE_SPAIN = ("France", "Spain")
# Report slicer selections used by the slicer page.
SLICER_SELECTIONS = {"country": ["France", "Spain"], "category": ["Laptops", "Monitors"]}
# Minimum share of the grand total for the measure-filtered country chart.
MIN_COUNTRY_SHARE = Decimal("0.05")
TOP_CUSTOMERS = 20
# Two successive landings of the order export that numbers its lines.
LANDINGS = ("order_landing_1", "order_landing_2")
# Stages in release order, and the source tables that they share.
STAGE_ORDER = ("dev", "acc", "prod")
STAGE_SOURCES = SourceNames("stage_customers", "stage_products", "stage_orders")


# -- helpers -----------------------------------------------------------------------


def _raw(spark: SparkSession, root: str) -> RawSources:
    return read_sources(spark, root)


def _sources(spark: SparkSession, root: str) -> Sources:
    return type_sources(_raw(spark, root))


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, f"{scratch_root(spark)}/lakemart-{label}-{uuid.uuid4().hex[:12]}")


def _store(spark: SparkSession, label: str) -> TableStore:
    return _warehouse(spark, label).store("mart")


def _unscoped(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    detail = mart.sales_detail(_sources(spark, root), countries=None)
    return detail, mart.sales_summary(detail, with_average=False)


def _france_detail(spark: SparkSession, root: str) -> DataFrame:
    return mart.sales_detail(_sources(spark, root), FRANCE)


def _results_despite_gate(store: TableStore, rules: Rules) -> DataFrame:
    try:
        return validate_mart(store, rules)
    except quality.QualityGateError:
        return store.read(RESULTS_TABLE)


# -- loading -----------------------------------------------------------------------


def load_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order lines typed leniently: date and quantity, malformed values NULL."""
    return type_orders(_raw(spark, root).orders)


def load_products(spark: SparkSession, root: str) -> DataFrame:
    """Products typed leniently: unit_price as decimal(12,2)."""
    return type_products(_raw(spark, root).products)


def source_type_errors(spark: SparkSession, root: str) -> DataFrame:
    """How many present values per typed column a strict load would refuse."""
    return type_errors(_raw(spark, root))


def strict_load_sources(spark: SparkSession, root: str) -> DataFrame:
    """Typed order lines, or an error naming the first column with untypable values."""
    return strict_sources(_raw(spark, root)).orders


# -- mart --------------------------------------------------------------------------


def orders_in_scope(spark: SparkSession, root: str) -> DataFrame:
    """Completed lines of customers with a record in France; order columns only."""
    s = _sources(spark, root)
    return mart.orders_in_scope(s.orders, s.customers, FRANCE)


def sales_detail(spark: SparkSession, root: str) -> DataFrame:
    """The France line-level detail."""
    return _france_detail(spark, root)


def sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """The France summary with four measures."""
    return mart.sales_summary(_france_detail(spark, root))


def sales_summary_from_csv(spark: SparkSession, root: str) -> DataFrame:
    """The France summary built from headered CSV exports.

    ``root`` holds ``retail_customers.csv``, ``retail_products.csv`` and
    ``retail_orders.csv`` (files or folders of part files), read by header
    name as text and typed exactly as the Parquet sources are.
    """
    return mart.sales_summary(mart.sales_detail(load_sources(spark, root, fmt="csv"), FRANCE))


def build_sales_mart(spark: SparkSession, root: str) -> DataFrame:
    """Build and save the France mart; return the summary by total sales."""
    return build_mart(_sources(spark, root), _store(spark, "build"), SHIPPED)


def sales_mart_unscoped(spark: SparkSession, root: str) -> DataFrame:
    """Build and save the first, all-country mart; return its summary."""
    store = _store(spark, "unscoped")
    build_mart(_sources(spark, root), store, FIRST_VERSION)
    return store.read(SUMMARY_TABLE)


def sales_mart_two_countries(spark: SparkSession, root: str) -> DataFrame:
    """Build and save the France-and-Spain mart; return its summary."""
    store = _store(spark, "two-countries")
    build_mart(_sources(spark, root), store, TWO_COUNTRIES)
    return store.read(SUMMARY_TABLE)


def summary_schema_upgrade(spark: SparkSession, root: str) -> DataFrame:
    """Replace a saved first-version mart by the shipped one; the summary gains
    the average column while the detail write keeps its guarded schema."""
    store = _store(spark, "upgrade")
    sources = _sources(spark, root)
    build_mart(sources, store, FIRST_VERSION)
    build_mart(sources, store, SHIPPED)
    return store.read(SUMMARY_TABLE)


def cleaned_sales_mart(spark: SparkSession, root: str) -> DataFrame:
    """Build and save the France mart from cleaned sources; return its summary.

    Spacing, letter case and repeated records neither lose nor multiply sales.
    Customers and products whose records contradict each other are set aside in
    tables of their own, and their lines stay out of the mart.
    """
    raw, store = _raw(spark, root), _store(spark, "cleaned")
    customers, disputed_customers = cleaning.split_conflicts(
        cleaning.clean_text(type_customers(raw.customers)), "customer_id")
    products, disputed_products = cleaning.split_conflicts(
        cleaning.clean_text(type_products(raw.products)), "product_id")
    store.write(disputed_customers, "retail_customers_quarantine")
    store.write(disputed_products, "retail_products_quarantine")
    orders = cleaning.clean_text(type_orders(raw.orders, carry=("ingested_at",)))
    build_mart(Sources(customers, products, orders), store,
               Rules(status="COMPLETED", countries=("FRANCE",)))
    return store.read(SUMMARY_TABLE)


# -- numbered landings -------------------------------------------------------------


def _landing(spark: SparkSession, root: str, name: str) -> DataFrame:
    return landings.landing_rows(read_export(spark, f"{root}/{name}.parquet"))


def incremental_mart_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Build the France mart from the first numbered landing, apply the second to it
    and return the summary."""
    store, lookups = _store(spark, "landings"), _sources(spark, root)
    for name in LANDINGS:
        apply_landing(store, name, _landing(spark, root, name), lookups.customers,
                      lookups.products)
    return store.read(SUMMARY_TABLE)


def restated_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily France sales before and after the second landing, and the restated days."""
    lookups = _sources(spark, root)
    first, second = (_landing(spark, root, name) for name in LANDINGS)
    return landings.restated_days(first, second, lookups.customers, lookups.products, FRANCE)


def _both_landings(spark: SparkSession, root: str) -> DataFrame:
    return reduce(DataFrame.unionByName, (_landing(spark, root, name) for name in LANDINGS))


def order_status_changes(spark: SparkSession, root: str) -> DataFrame:
    """How order lines move from status to status over both landings, and how long it takes."""
    return history.status_changes(_both_landings(spark, root))


def sales_as_known_by_month(spark: SparkSession, root: str) -> DataFrame:
    """France sales of each order month as known at the end of every later month."""
    lookups = _sources(spark, root)
    return history.sales_as_known(
        _both_landings(spark, root), lookups.customers, lookups.products, FRANCE)


# -- validation --------------------------------------------------------------------


def validate_sales_mart(spark: SparkSession, root: str) -> DataFrame:
    """Build the France mart, run the six checks and save the results.

    The gate's failure is caught here so the saved results can be returned;
    :func:`lakemart.plans.stages.validate_mart` raises it for a real run.
    """
    store = _store(spark, "validate")
    build_mart(_sources(spark, root), store, SHIPPED)
    return _results_despite_gate(store, SHIPPED)


def validate_unscoped_mart(spark: SparkSession, root: str) -> DataFrame:
    """The first validation: five checks on the all-country mart."""
    store = _store(spark, "validate-unscoped")
    build_mart(_sources(spark, root), store, FIRST_VERSION)
    return _results_despite_gate(store, FIRST_VERSION)


def validate_two_country_mart(spark: SparkSession, root: str) -> DataFrame:
    """Validate the France-and-Spain mart after the rule change.

    The expected detail row count is computed first from the sources, by
    counting keys rather than building the detail, and then checked against
    the saved detail together with the country set {France, Spain} and the
    units reconciliation: seven checks in all.
    """
    sources = _sources(spark, root)
    expected = mart.expected_detail_rows(sources, FRANCE_SPAIN).first()["expected_rows"]
    rules = replace(TWO_COUNTRIES, check_countries=True, reconcile_units=True,
                    expected_rows=expected)
    store = _store(spark, "validate-two-countries")
    build_mart(sources, store, rules)
    return _results_despite_gate(store, rules)


def validation_history(spark: SparkSession, root: str) -> DataFrame:
    """Every saved validation of one stage, run by run.

    The stage is built and validated under the first rule (all countries, five
    checks) and then rebuilt and validated under the shipped rule (France, six
    checks). Returns the results of both runs with their times, so a check that
    starts failing can be traced to the build that caused it.
    """
    store = _store(spark, "history")
    sources = _sources(spark, root)
    for rules in (FIRST_VERSION, SHIPPED):
        build_mart(sources, store, rules)
        _results_despite_gate(store, rules)
    return stages.validation_history(store)


def failed_checks(spark: SparkSession, root: str) -> DataFrame:
    """The validation rows that did not pass."""
    return quality.failed(validate_sales_mart(spark, root))


def null_order_id_rows(spark: SparkSession, root: str) -> DataFrame:
    """France detail rows with a NULL order id."""
    return quality.null_rows(_france_detail(spark, root), "order_id")


def non_positive_sales_rows(spark: SparkSession, root: str) -> DataFrame:
    """France detail rows with a zero or negative amount."""
    return quality.non_positive_rows(_france_detail(spark, root), "sales_amount")


def _scope_change(spark: SparkSession, root: str) -> DataFrame:
    """The detail of the scope before (all countries) and after (France and Spain)."""
    return mart.detail_by_scope(_sources(spark, root), (None, FRANCE_SPAIN))


def scope_change_audit(spark: SparkSession, root: str) -> DataFrame:
    """Country values that left or stayed when the scope went from all to France and Spain."""
    return quality.value_changes(_scope_change(spark, root), "country")


def summary_change_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each summary group before and after the scope change."""
    return quality.summary_changes(_scope_change(spark, root))


def source_to_mart_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """The fate of every landed line and the detail rows it produced."""
    raw = _raw(spark, root)
    return profiles.line_fates(raw.orders, raw.customers, raw.products, FRANCE)


# -- source profiles ---------------------------------------------------------------


def duplicate_customer_keys(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids with several records: how many, how many differ, and their countries."""
    return profiles.duplicate_customers(_raw(spark, root).customers)


def duplicate_product_keys(spark: SparkSession, root: str) -> DataFrame:
    """Product ids with several records: how many, how many differ, and their price range."""
    return profiles.duplicate_products(_raw(spark, root).products)


def duplicate_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines present more than once with identical values, and how many copies."""
    orders = _raw(spark, root).orders
    return profiles.duplicate_rows(orders.select(
        *(F.col(c) for c in ("order_id", "order_date", "customer_id", "product_id",
                             "quantity", "status")),
        F.col("ingested_at").cast("timestamp_ntz")))


def status_value_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every status text: line count, folded form, and whether it counts as completed."""
    return profiles.status_profile(_raw(spark, root).orders)


def country_value_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every country text: records, customer ids, folded form, and whether France scope takes it."""
    return profiles.country_profile(_raw(spark, root).customers, FRANCE)


def source_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL and blank counts per column of the three sources."""
    raw = _raw(spark, root)
    return profiles.null_profile({
        "retail_orders": raw.orders.select("order_id", "order_date", "customer_id", "product_id",
                                           "quantity", "status", "ingested_at"),
        "retail_customers": raw.customers.select("customer_id", "customer_name", "country",
                                                 "segment"),
        "retail_products": raw.products.select("product_id", "product_name", "category",
                                               "unit_price"),
    })


def unmatched_order_keys(spark: SparkSession, root: str) -> DataFrame:
    """Ids on completed lines with no customer or product record, and whether a trimmed,
    upper-cased id would match."""
    raw = _raw(spark, root)
    return profiles.unmatched_keys(raw.orders, raw.customers, raw.products)


def late_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per order date: lines, lines landed more than 72 hours after the day began, last landing."""
    return profiles.late_lines(_raw(spark, root).orders)


# -- report ------------------------------------------------------------------------


def report_total_sales(spark: SparkSession, root: str) -> DataFrame:
    """The total-sales card over the all-country summary."""
    return report.total_sales_card(_unscoped(spark, root)[1])


def report_sales_by_country(spark: SparkSession, root: str) -> DataFrame:
    """The sales-by-country bar chart over the all-country summary."""
    return report.sales_by(_unscoped(spark, root)[1], "country")


def report_sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    """The sales-by-category bar chart over the all-country summary."""
    return report.sales_by(_unscoped(spark, root)[1], "category")


def report_slicers(spark: SparkSession, root: str) -> DataFrame:
    """The report page with the country and category slicers set."""
    summary = _unscoped(spark, root)[1]
    return report.report_page(report.sliced(summary, SLICER_SELECTIONS))


def report_measure_filter(spark: SparkSession, root: str) -> DataFrame:
    """The by-country chart keeping only countries with at least 5% of all sales."""
    return report.sales_by(_unscoped(spark, root)[1], "country", min_share=MIN_COUNTRY_SHARE)


def report_cross_filter(spark: SparkSession, root: str) -> DataFrame:
    """The report page with France picked on the country chart; the other visuals follow."""
    return report.report_page(_unscoped(spark, root)[1], picked={"country": ["France"]})


def model_summary_totals(spark: SparkSession, root: str) -> DataFrame:
    """The semantic model's default sums of the summary's additive columns per country."""
    return report.summarize(_unscoped(spark, root)[1], ["country"], report.SUMMARY_ADDITIVE)


def model_detail_totals(spark: SparkSession, root: str) -> DataFrame:
    """The semantic model's default sums of the detail's additive columns per segment."""
    return report.summarize(_unscoped(spark, root)[0], ["segment"], report.DETAIL_ADDITIVE)


def model_view_summary(spark: SparkSession, root: str) -> DataFrame:
    """The saved France summary as the semantic model types it."""
    store = _store(spark, "model-view")
    build_mart(_sources(spark, root), store, SHIPPED)
    return report.model_view(store.read(SUMMARY_TABLE), report.SUMMARY_VIEW_TYPES)


def model_view_detail(spark: SparkSession, root: str) -> DataFrame:
    """The France detail as the semantic model types it."""
    return report.model_view(_france_detail(spark, root), report.DETAIL_VIEW_TYPES)


def report_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the by-country chart's rows to CSV and return what a reader gets."""
    path = f"{scratch_root(spark)}/lakemart-export-{uuid.uuid4().hex[:12]}"
    visual = report.sales_by(_unscoped(spark, root)[1], "country")
    report.export_visual(visual, path, report.visual_order("country"))
    return report.read_export(spark, path, ["country", "total_sales"])


def formatted_detail(spark: SparkSession, root: str) -> DataFrame:
    """The France detail in the model's display formats."""
    return report.formatted(_france_detail(spark, root))


# -- stages ------------------------------------------------------------------------


def _stage(name: str, root: str) -> Stage:
    return Stage(name=name, source_root=root)


def _stage_results(warehouse: Warehouse, stage: Stage, rules: Rules = SHIPPED) -> DataFrame:
    try:
        return run_stage(warehouse, stage, rules)
    except quality.QualityGateError:
        return warehouse.store(stage.name).read(RESULTS_TABLE)


def stage_build(spark: SparkSession, root: str) -> DataFrame:
    """Build and validate the acc stage from its own sources in its own namespace."""
    return _stage_results(_warehouse(spark, "stages"), _stage("acc", root))


def gated_promotion(spark: SparkSession, root: str) -> DataFrame:
    """Build acc, then promote to prod with approval if acc validated."""
    warehouse = _warehouse(spark, "promotion")
    _stage_results(warehouse, _stage("acc", root))
    p = promote(warehouse, "acc", _stage("prod", root), SHIPPED, approved=True)
    return literal_rows(
        spark,
        [("source_stage", "string"), ("target_stage", "string"), ("approved", "boolean"),
         ("source_failed", "bigint"), ("promoted", "boolean")],
        [(p.source_stage, p.target_stage, p.approved, p.source_failed, p.promoted)],
    )


def release_all_stages(spark: SparkSession, root: str) -> DataFrame:
    """Release dev, acc, prod in order, stopping at the first failed validation."""
    stages = [_stage(name, root) for name in ("dev", "acc", "prod")]
    rows = release(_warehouse(spark, "release"), stages, SHIPPED, approvals={"prod": True})
    return literal_rows(spark, [("stage", "string"), ("ran", "boolean"),
                                ("failed_checks", "bigint")], rows)


def _own_stage(name: str, root: str, strict: bool = False) -> Stage:
    return Stage(name, root, source_names=STAGE_SOURCES, strict=strict, stage_column="stage")


def release_rule_change(spark: SparkSession, root: str) -> DataFrame:
    """Sales by country in each stage's report before and after the scope grows to
    France and Spain, released from dev to acc to prod."""
    warehouse = _warehouse(spark, "rule-change")
    own = [_own_stage(name, root) for name in STAGE_ORDER]
    for stage in own:
        _stage_results(warehouse, stage)
    before = {stage.name: ReportModel(warehouse, stage.name).summary() for stage in own}
    rules = replace(TWO_COUNTRIES, check_countries=True, reconcile_units=True)
    parts = []
    for run in stages.release_runs(warehouse, own, rules, approvals={"prod": True}):
        after = ReportModel(warehouse, run.stage).summary()
        for summary, is_after in ((before[run.stage], False), (after, True)):
            parts.append(summary.select(
                F.lit(run.stage).alias("stage"), "country", F.lit(run.rebuilt).alias("rebuilt"),
                "total_sales", F.lit(is_after).alias("_after")))
    sales = F.col("total_sales")
    return reduce(DataFrame.unionByName, parts).groupBy("stage", "country", "rebuilt").agg(
        F.sum(F.when(~F.col("_after"), sales)).alias("sales_before"),
        F.sum(F.when(F.col("_after"), sales)).alias("sales_after"))


def strict_stage_release(spark: SparkSession, root: str) -> DataFrame:
    """Release the France mart through strict stages over an existing prod mart.

    A stage whose landing cannot be typed is refused before anything is written.
    Returns each stage's outcome and the size of the mart it holds afterwards.
    """
    warehouse = _warehouse(spark, "strict-release")
    build_mart(_sources(spark, root), warehouse.store("prod"), SHIPPED)
    own = [_own_stage(name, root, strict=True) for name in STAGE_ORDER]
    rows = []
    for run in stages.release_runs(warehouse, own, SHIPPED, approvals={"prod": True}):
        store, held = warehouse.store(run.stage), (None, None)
        if store.exists(SUMMARY_TABLE):
            total = report.total_sales_card(store.read(SUMMARY_TABLE)).first()["total_sales"]
            held = (store.read(DETAIL_TABLE).count(), total)
        rows.append((run.stage, run.outcome, run.refused_column, run.failed_checks, *held))
    return literal_rows(
        spark,
        [("stage", "string"), ("outcome", "string"), ("refused_column", "string"),
         ("failed_checks", "bigint"), ("detail_rows", "bigint"), ("total_sales", "decimal(38,2)")],
        rows)


def report_rebind(spark: SparkSession, root: str) -> DataFrame:
    """Bind the report to acc while dev holds another rule's tables."""
    warehouse = _warehouse(spark, "rebind")
    sources = _sources(spark, root)
    build_mart(sources, warehouse.store("dev"), TWO_COUNTRIES)
    _stage_results(warehouse, _stage("acc", root))
    model = ReportModel(warehouse, "dev")
    model.bind("acc")
    model.bind("acc")
    return model.page()


def report_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild under the France-and-Spain rule and refresh the report page."""
    warehouse = _warehouse(spark, "refresh")
    sources = _sources(spark, root)
    store = warehouse.store("prod")
    build_mart(sources, store, SHIPPED)
    model = ReportModel(warehouse, "prod")
    first = model.page().cache()
    first.count()
    build_mart(sources, store, TWO_COUNTRIES)
    first.unpersist()
    return model.refresh().page()


# -- breakdowns --------------------------------------------------------------------


def detail_totals_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Detail rows, units and sales per order date of the all-country detail."""
    return analysis.totals_by(_unscoped(spark, root)[0], ["order_date"])


def detail_totals_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Detail rows, distinct orders, units and sales per customer of the all-country detail."""
    return analysis.totals_by_customer(_sources(spark, root))


def top_customers_by_sales(spark: SparkSession, root: str) -> DataFrame:
    """The customers with the largest sales, ranked."""
    return analysis.top_customers(detail_totals_by_customer(spark, root), TOP_CUSTOMERS)


def detail_totals_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Detail rows, units and sales per product of the all-country detail."""
    return analysis.totals_by_product(_sources(spark, root))


def customer_value_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every buying customer, rated 1 to 5 by how recently, how often and for how much they bought."""
    totals = analysis.totals_by_customer(_sources(spark, root), with_last_date=True).select(
        "customer_id", "last_order_date", "orders", "sales_amount")
    saved = _store(spark, "scores").write(totals, "customer_values")
    return scores.with_scores(saved, scores.CUSTOMER_SCORES)


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Sales by month, country, category and segment with all subtotals, over all countries."""
    cells = _store(spark, "cube").write(cube.sales_cells(_unscoped(spark, root)[0]), "sales_cells")
    return cube.sales_cube(cells)


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each first-purchase month buy again in later months."""
    return analysis.retention(_sources(spark, root))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Products ordered together, and how much more often than chance."""
    baskets = _store(spark, "baskets").write(
        analysis.order_products(_sources(spark, root)), "order_products")
    return analysis.bought_together(baskets)


def sales_by_country_segment(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders, units and sales per country and customer segment."""
    return analysis.breakdown(_unscoped(spark, root)[0], ["country", "segment"])


def category_share_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Each category's share of its country's sales and its rank there."""
    return analysis.category_shares(_unscoped(spark, root)[1])


def country_order_counts(spark: SparkSession, root: str) -> DataFrame:
    """True distinct orders per country beside the model's summed per-category counts."""
    detail, summary = _unscoped(spark, root)
    return analysis.order_overcount(detail, summary)


def approx_order_count(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct orders per (country, category) of the all-country detail."""
    return analysis.approx_orders(_unscoped(spark, root)[0])


def approx_customer_count_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buying customers per country of the all-country detail."""
    return analysis.approx_customers(_unscoped(spark, root)[0])


def approx_line_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per country, the count of line amounts and their approximate median and p90."""
    return analysis.amount_quantiles(_unscoped(spark, root)[0])



SKETCH_TABLE = "summary_sketches"
# Rollup levels answered from the saved sketches, finest first.
SKETCH_LEVELS = (("country_category", ("country", "category")), ("country", ("country",)),
                 ("all", ()))


def approx_summary_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Estimated orders and line-amount quantiles per (country, category), per
    country and over all countries, from sketches saved once.

    The all-country detail is read once and reduced to mergeable sketches per
    (country, category, order bucket), which are saved as a table. Every level
    is then merged from the saved table alone, so coarser reports cost a read of
    a few rows per group rather than another pass over the lines. A level's
    missing keys are NULL.
    """
    store = _store(spark, "sketches")
    saved = store.write(analysis.summary_sketches(_unscoped(spark, root)[0]), SKETCH_TABLE)
    levels = []
    for level, keys in SKETCH_LEVELS:
        rolled = analysis.rollup_sketches(saved, keys)
        levels.append(rolled.select(
            F.lit(level).alias("level"),
            *(F.col(c) if c in keys else F.lit(None).cast("string").alias(c)
              for c in ("country", "category")),
            "approx_orders", "n", "p50", "p90"))
    result = levels[0]
    for part in levels[1:]:
        result = result.unionByName(part)
    return result
