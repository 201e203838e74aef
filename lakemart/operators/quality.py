"""Data-quality checks on the built mart, and the gate that stops a bad build.

Every check is measured in a single aggregate: the detail and the summary are
projected to a few narrow columns, unioned, and aggregated once, so the whole
validation is one scan of each table and one tiny shuffle. The results come
back as rows of ``(check_name, passed, observed_value)``; no check is skipped
because another failed.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.money import round_money
from lakemart.functions.text import count_text, pair_text, set_text
from lakemart.operators.mart import SUMMARY_KEYS, dealt_by_order, in_scope

RESULT_COLUMNS = ("check_name", "passed", "observed_value")

DETAIL_HAS_ROWS = "detail_has_rows"
SUMMARY_HAS_ROWS = "summary_has_rows"
NO_NULL_ORDER_IDS = "no_null_order_ids"
SALES_ARE_POSITIVE = "sales_are_positive"
UNITS_MATCH = "units_match_between_tables"
ONLY_EXPECTED_COUNTRIES = "only_expected_countries"
ONLY_COMPLETED_LOADED = "only_completed_orders_loaded"


class QualityGateError(RuntimeError):
    """Raised after the results are saved when one or more checks failed."""

    def __init__(self, failed: int):
        super().__init__(f"the mart is not fit to use: {failed} of its checks did not pass")
        self.failed = failed


@dataclass(frozen=True)
class CheckSet:
    """Which checks to run.

    ``expected_countries``: the exact set the detail's countries must equal
    (no check when None). ``expected_rows``: the exact detail row count (no
    check when None). ``reconcile_units``: compare detail and summary units.
    """

    expected_countries: tuple[str, ...] | None = ("France",)
    expected_rows: int | None = None
    reconcile_units: bool = True


def null_rows(df: DataFrame, column: str = "order_id") -> DataFrame:
    """Rows whose ``column`` is NULL (empty text is not NULL)."""
    return df.filter(F.col(column).isNull())


def non_positive_rows(df: DataFrame, column: str = "sales_amount") -> DataFrame:
    """Rows whose ``column`` is zero or negative; NULL is neither."""
    return df.filter(F.col(column) <= 0)


def failed(results: DataFrame) -> DataFrame:
    """Result rows that did not pass."""
    return results.filter(~F.col("passed"))


def mart_measures(detail: DataFrame, summary: DataFrame, collect_countries: bool) -> DataFrame:
    """One row holding every measure the checks need, from one pass over each table.

    ``countries`` is the set of distinct non-NULL detail countries; it is kept
    only when a country check asks for it, and it is as large as the number of
    distinct country texts, never the number of rows.
    """
    d = detail.select(
        F.lit(True).alias("in_detail"),
        F.col("order_id").isNull().alias("null_id"),
        (F.col("sales_amount") <= 0).alias("non_positive"),
        F.col("quantity").cast("bigint").alias("units"),
        F.col("country").cast("string").alias("country"),
    )
    s = summary.select(
        F.lit(False).alias("in_detail"),
        F.lit(None).cast("boolean").alias("null_id"),
        F.lit(None).cast("boolean").alias("non_positive"),
        F.col("units_sold").cast("bigint").alias("units"),
        F.lit(None).cast("string").alias("country"),
    )
    in_detail = F.col("in_detail")
    measures = [
        F.count_if(in_detail).alias("detail_rows"),
        F.count_if(~in_detail).alias("summary_rows"),
        F.count_if(in_detail & F.col("null_id")).alias("null_order_ids"),
        F.count_if(in_detail & F.col("non_positive")).alias("non_positive_sales"),
        F.sum(F.when(in_detail, F.col("units"))).alias("detail_units"),
        F.sum(F.when(~in_detail, F.col("units"))).alias("summary_units"),
    ]
    if collect_countries:
        measures += [
            F.collect_set(F.when(in_detail, F.col("country"))).alias("countries"),
            (F.count_if(in_detail & F.col("country").isNull()) > 0).alias("null_country"),
        ]
    return d.unionByName(s).agg(*measures)


def _check(name: str, passed: Column, observed: Column) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        passed.alias("passed"),
        observed.alias("observed_value"),
    )


def _set_equals(values: Column, expected: Iterable[str]) -> Column:
    wanted = sorted(set(expected))
    if not wanted:
        return F.size(values) == 0
    return F.array_sort(values) == F.array(*(F.lit(v) for v in wanted))


def saved_measures(parts: DataFrame, summary: DataFrame) -> DataFrame:
    """The measures of :func:`mart_measures` from the saved parts of a summary.

    Parts hold a few numbers for each country and category, so no detail row is read.
    """
    detail = parts.agg(
        F.coalesce(F.sum("detail_rows"), F.lit(0)).alias("detail_rows"),
        F.coalesce(F.sum("null_order_ids"), F.lit(0)).alias("null_order_ids"),
        F.coalesce(F.sum("non_positive_sales"), F.lit(0)).alias("non_positive_sales"),
        F.sum("units_sold").alias("detail_units"), F.collect_set("country").alias("countries"),
        (F.count_if(F.col("country").isNull()) > 0).alias("null_country"))
    totals = summary.agg(F.count(F.lit(1)).alias("summary_rows"),
                         F.sum("units_sold").alias("summary_units"))
    return detail.crossJoin(totals)  # one row each


def run_checks(detail: DataFrame, summary: DataFrame, checks: CheckSet = CheckSet()) -> DataFrame:
    """Evaluate every check and return one result row each, in a fixed order."""
    return judge(mart_measures(detail, summary, checks.expected_countries is not None), checks)


def judge(measures: DataFrame, checks: CheckSet = CheckSet()) -> DataFrame:
    """One result row for each check, in a fixed order, from the measures of a mart."""
    c = F.col
    rows = [
        _check(DETAIL_HAS_ROWS, c("detail_rows") > 0, count_text("detail_rows")),
        _check(SUMMARY_HAS_ROWS, c("summary_rows") > 0, count_text("summary_rows")),
        _check(NO_NULL_ORDER_IDS, c("null_order_ids") == 0, count_text("null_order_ids")),
        _check(SALES_ARE_POSITIVE, c("non_positive_sales") == 0, count_text("non_positive_sales")),
    ]
    if checks.reconcile_units:
        rows.append(_check(UNITS_MATCH, c("detail_units").eqNullSafe(c("summary_units")),
                           pair_text("detail_units", "summary_units")))
    if checks.expected_countries is not None:
        rows.append(_check(
            ONLY_EXPECTED_COUNTRIES,
            _set_equals(c("countries"), checks.expected_countries) & ~c("null_country"),
            set_text("countries", "null_country"),
        ))
    if checks.expected_rows is not None:
        rows.append(_check(ONLY_COMPLETED_LOADED, c("detail_rows") == checks.expected_rows,
                           count_text("detail_rows")))
    return measures.select(F.inline(F.array(*rows)))


def failure_count(results: DataFrame) -> int:
    """Number of failed checks; the result table is a handful of rows."""
    return failed(results).count()


def enforce(results: DataFrame) -> DataFrame:
    """Raise :class:`QualityGateError` if any check failed, else return the results."""
    n = failure_count(results)
    if n:
        raise QualityGateError(n)
    return results


def value_changes(detail: DataFrame, column: str, before: int = 0, after: int = 1) -> DataFrame:
    """Row counts per distinct value under two scopes of :func:`detail_by_scope`.

    One row per value in either scope, NULL being one value. ``change`` is
    'removed' when no rows remain, 'added' when there were none, else 'kept'.
    """
    counts = detail.groupBy(column).agg(F.count_if(in_scope(before)).alias("rows_before"),
                                        F.count_if(in_scope(after)).alias("rows_after"))
    had, has = F.col("rows_before") > 0, F.col("rows_after") > 0
    return counts.filter(had | has).withColumn(
        "change", F.when(~has, "removed").when(~had, "added").otherwise("kept"))


def summary_changes(detail: DataFrame, before: int = 0, after: int = 1) -> DataFrame:
    """Each summary group under two scopes of :func:`detail_by_scope`, and what happened to it.

    ``status`` is 'removed' (only before), 'added' (only after), 'changed' (total or
    order count differs) or 'same'. Absent order counts are 0; absent totals are NULL.
    Orders are grouped first, so a large group is spread over many tasks.
    """
    sides = (("old", before), ("new", after))
    orders = dealt_by_order(detail, *SUMMARY_KEYS).groupBy(*SUMMARY_KEYS, "order_id").agg(*(x for side, scope in sides for x in (
        F.count_if(in_scope(scope)).alias(f"{side}_rows"),
        F.sum(F.when(in_scope(scope), F.col("sales_amount"))).alias(f"{side}_sales"))))
    groups = orders.groupBy(*SUMMARY_KEYS).agg(*(x for side, _ in sides for x in (
        F.sum(f"{side}_rows").alias(f"{side}_rows"),
        round_money(F.sum(f"{side}_sales")).cast("decimal(34,2)").alias(f"{side}_total"),
        F.count_if(F.col("order_id").isNotNull() & (F.col(f"{side}_rows") > 0)).alias(f"{side}_orders"))))
    had, has = F.col("old_rows") > 0, F.col("new_rows") > 0
    differs = (~F.col("old_total").eqNullSafe(F.col("new_total"))
               | (F.col("old_orders") != F.col("new_orders")))
    return groups.filter(had | has).select(
        *SUMMARY_KEYS, "old_total", "new_total", "old_orders", "new_orders",
        F.when(~has, "removed").when(~had, "added").when(differs, "changed").otherwise("same")
        .alias("status"))
