"""Build, validate and release the mart per environment (stage).

A stage (dev, acc, prod) has its own source folder and its own namespace: a
folder of tables plus a catalog database of the same name. Building a stage
reads only its sources and writes only its tables. Promotion rebuilds the
next stage from that stage's own sources, and only when the previous stage's
saved validation passed and a person approved.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.operators.mart import COMPLETED, by_sales, sales_detail, sales_summary
from lakemart.operators.quality import (
    CheckSet,
    QualityGateError,
    enforce,
    failure_count,
    judge,
    run_checks,
    saved_measures,
)
from lakemart.operators.report import report_page
from lakemart.plans.tables import TableStore
from lakemart.sources.load import (
    RawSources,
    SourceNames,
    Sources,
    SourceTypeError,
    read_sources,
    strict_sources,
    type_sources,
)

DETAIL_TABLE = "retail_sales_detail"
SUMMARY_TABLE = "retail_sales_summary"
RESULTS_TABLE = "retail_validation_results"
HISTORY_TABLE = "retail_validation_history"
# What each part of a detail saved in parts adds to its summary and checks.
MEASURES_TABLE = "retail_sales_measures"


@dataclass(frozen=True)
class Rules:
    """The business rule of one mart version.

    ``countries``: allowed customer countries, exact text (None: all; empty:
    none). ``expected_countries``: the set the country check demands; None
    means the allowed set, and no country check runs when ``check_countries``
    is off. ``expected_rows``: an exact detail row count to check, if any.
    """

    status: str = COMPLETED
    countries: tuple[str, ...] | None = ("France",)
    with_average: bool = True
    check_countries: bool = True
    expected_countries: tuple[str, ...] | None = None
    reconcile_units: bool = True
    expected_rows: int | None = None

    def checks(self) -> CheckSet:
        expected = None
        if self.check_countries:
            expected = self.expected_countries if self.expected_countries is not None else self.countries
        return CheckSet(expected_countries=expected, expected_rows=self.expected_rows,
                        reconcile_units=self.reconcile_units)


# The shipped rule: France, four summary measures, six checks.
SHIPPED = Rules()
# The first version: all countries, three measures, an exact row count check.
FIRST_VERSION = Rules(countries=None, with_average=False, check_countries=False,
                      reconcile_units=False, expected_rows=9)
# The changed rule: France and Spain, three measures.
TWO_COUNTRIES = Rules(countries=("France", "Spain"), with_average=False,
                      check_countries=False, reconcile_units=False)


def build_mart(sources: Sources, store: TableStore, rules: Rules = SHIPPED) -> DataFrame:
    """Build and save the detail and summary; return the summary by total sales.

    The detail is computed once and saved; the summary is aggregated from the
    saved detail, which cuts the lineage back to the sources. The detail write
    refuses a changed schema (keeping the old rows); the summary write may
    replace its schema, so a rule that adds a measure can be rolled out.
    """
    detail = store.write(sales_detail(sources, rules.countries, rules.status), DETAIL_TABLE)
    summary = store.write(sales_summary(detail, rules.with_average), SUMMARY_TABLE,
                          replace_schema=True)
    return by_sales(summary)


def validate_mart(store: TableStore, rules: Rules = SHIPPED, gate: bool = True) -> DataFrame:
    """Run the checks on the saved tables, save the results, then apply the gate.

    Results are saved before judging, so a failed run still leaves them for
    inspection; the mart tables are never touched. They are also appended to the
    stage's history (see :func:`validation_history`). With ``gate`` a failure
    raises :class:`QualityGateError` carrying the number of failed checks.

    Where the detail is kept in parts that are all measured, the checks read the
    saved measures instead of the detail.
    """
    made_from, summary = store.made_from(DETAIL_TABLE), store.read(SUMMARY_TABLE)
    if made_from and made_from == store.made_from(MEASURES_TABLE):
        results = judge(saved_measures(store.read(MEASURES_TABLE), summary), rules.checks())
    else:
        results = run_checks(store.read(DETAIL_TABLE), summary, rules.checks())
    saved = store.write(results, RESULTS_TABLE, replace_schema=True)
    run = F.lit(dt.datetime.now(dt.timezone.utc)).alias("run_at")
    saved.select(run, "*").write.mode("append").parquet(f"{store.root}/{HISTORY_TABLE}")
    return enforce(saved) if gate else saved


def validation_history(store: TableStore) -> DataFrame:
    """The results of every validation of a stage, each row with its run's time."""
    return store.spark.read.parquet(f"{store.root}/{HISTORY_TABLE}")


@dataclass(frozen=True)
class Stage:
    """One environment: its name (also its namespace) and where its sources land.

    A ``strict`` stage refuses a landing with any value that cannot be typed. Where
    all stages share their source tables, ``stage_column`` names the column that says
    which stage a row belongs to; the stage then reads its own rows only.
    """

    name: str
    source_root: str
    source_format: str = "parquet"
    source_names: SourceNames = SourceNames()
    strict: bool = False
    stage_column: str | None = None

    def read(self, spark: SparkSession) -> RawSources:
        """The stage's own sources, as landed."""
        raw = read_sources(spark, self.source_root, self.source_format, self.source_names)
        if self.stage_column is None:
            return raw
        own = F.col(self.stage_column) == self.name
        return RawSources(raw.customers.filter(own), raw.products.filter(own),
                          raw.orders.filter(own))


class Warehouse:
    """All stages' tables under one root folder; one table store per stage.

    A stage's catalog database is named after the stage and the root folder, so
    two warehouses never share one (``store(stage).database`` tells its name).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._stores: dict[str, TableStore] = {}

    def store(self, stage: str) -> TableStore:
        if stage not in self._stores:
            database = f"{stage}_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
            self._stores[stage] = TableStore(self.spark, f"{self.root}/{stage}", database)
        return self._stores[stage]


def run_stage(warehouse: Warehouse, stage: Stage, rules: Rules = SHIPPED) -> DataFrame:
    """Build, save and validate one stage from its own sources, in its own namespace.

    Raises :class:`QualityGateError` (after saving the results) when a check fails,
    and ``SourceTypeError`` (before writing anything) when a strict stage's landing
    has a value that cannot be typed.
    """
    raw = stage.read(warehouse.spark)
    sources = strict_sources(raw, stage.source_names) if stage.strict else type_sources(raw)
    store = warehouse.store(stage.name)
    build_mart(sources, store, rules)
    return validate_mart(store, rules)


def saved_failures(warehouse: Warehouse, stage: str) -> int | None:
    """Failed checks in a stage's saved results; None when it saved none."""
    store = warehouse.store(stage)
    if not store.exists(RESULTS_TABLE):
        return None
    return failure_count(store.read(RESULTS_TABLE))


@dataclass(frozen=True)
class Promotion:
    source_stage: str
    target_stage: str
    approved: bool
    source_failed: int | None
    promoted: bool
    target_failed: int | None = None


def promote(warehouse: Warehouse, source_stage: str, target: Stage,
            rules: Rules = SHIPPED, approved: bool = False) -> Promotion:
    """Rebuild ``target`` from its own sources if ``source_stage`` validated and
    the caller approved; otherwise leave every target table as it is.

    Missing source results block promotion like failed ones do.
    """
    failed = saved_failures(warehouse, source_stage)
    go = bool(approved) and failed == 0
    target_failed = None
    if go:
        try:
            run_stage(warehouse, target, rules)
            target_failed = 0
        except QualityGateError as err:
            target_failed = err.failed
    return Promotion(source_stage, target.name, bool(approved), failed, go, target_failed)


@dataclass(frozen=True)
class StageRun:
    """What a release did with one stage.

    ``outcome`` is 'built' (all checks passed), 'failed' (built, but a check failed),
    'refused' (a strict stage's landing cannot be typed; nothing was written) or
    'not_run' (not reached or not approved).
    """

    stage: str
    outcome: str
    failed_checks: int | None = None
    refused_column: str | None = None

    @property
    def rebuilt(self) -> bool:
        return self.outcome in ("built", "failed")


def _run(warehouse: Warehouse, stage: Stage, rules: Rules) -> StageRun:
    try:
        run_stage(warehouse, stage, rules)
    except QualityGateError as err:
        return StageRun(stage.name, "failed", failed_checks=err.failed)
    except SourceTypeError as err:
        return StageRun(stage.name, "refused", refused_column=err.column)
    return StageRun(stage.name, "built", failed_checks=0)


def release_runs(warehouse: Warehouse, stages: Sequence[Stage], rules: Rules = SHIPPED,
                 approvals: Mapping[str, bool] | None = None,
                 need_approval: Sequence[str] = ("prod",)) -> list[StageRun]:
    """Run the stages in order, each only after the previous one was built and passed.

    A stage named in ``need_approval`` or ``approvals`` runs only if it is approved
    there. A stage that did not run or was refused keeps its previous tables.
    """
    approvals = dict(approvals or {})
    runs: list[StageRun] = []
    for stage in stages:
        reached = all(run.outcome == "built" for run in runs)
        if reached and approvals.get(stage.name, stage.name not in need_approval):
            runs.append(_run(warehouse, stage, rules))
        else:
            runs.append(StageRun(stage.name, "not_run"))
    return runs


def release(warehouse: Warehouse, stages: Sequence[Stage], rules: Rules = SHIPPED,
            approvals: Mapping[str, bool] | None = None,
            need_approval: Sequence[str] = ("prod",)) -> list[tuple[str, bool, int | None]]:
    """:func:`release_runs` as ``(stage, ran, failed_checks)`` for each stage."""
    runs = release_runs(warehouse, stages, rules, approvals, need_approval)
    return [(run.stage, run.rebuilt, run.failed_checks) for run in runs]


class ReportModel:
    """The report's view of one stage: every query reads that stage's saved tables."""

    def __init__(self, warehouse: Warehouse, stage: str):
        self.warehouse = warehouse
        self.bind(stage)

    def bind(self, stage: str) -> ReportModel:
        """Answer from another stage; raises ``LookupError`` if it has no mart yet."""
        store = self.warehouse.store(stage)
        for table in (SUMMARY_TABLE, DETAIL_TABLE):
            store.path(table)
        self.stage = stage
        return self

    def refresh(self) -> ReportModel:
        """Answer from the newest saved tables, also those that another session wrote."""
        for table in (SUMMARY_TABLE, DETAIL_TABLE):
            self.warehouse.store(self.stage).refresh(table)
        return self

    def summary(self) -> DataFrame:
        return self.warehouse.store(self.stage).read(SUMMARY_TABLE)

    def detail(self) -> DataFrame:
        return self.warehouse.store(self.stage).read(DETAIL_TABLE)

    def page(self, picked: Mapping[str, Iterable[str]] | None = None) -> DataFrame:
        return report_page(self.summary(), picked)
