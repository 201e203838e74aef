"""Releases of stages that share their source tables, against plain DuckDB figures."""

from __future__ import annotations

import pytest

from lakemart.plans import jobs, jobs_sql
from tests.compare import SOURCE_TABLES, duckdb_rows

STAGES = ("dev", "acc", "prod")


def stage_rows(root: str, stage: str, sql: str) -> list[tuple]:
    """The rows of a statement on the sources of one stage."""
    views = ", ".join(
        f"{name} AS (SELECT * EXCLUDE (stage) FROM stage_{name.removeprefix('retail_')} "
        f"WHERE stage = '{stage}')" for name in SOURCE_TABLES)
    tables = [f"stage_{name.removeprefix('retail_')}" for name in SOURCE_TABLES]
    return duckdb_rows(root, f"WITH {views} SELECT * FROM ({sql})", tables)


def failures(root: str, stage: str, sql: str) -> int:
    return sum(not row[1] for row in stage_rows(root, stage, sql))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rule_change_reaches_stages_in_order(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = {(r["stage"], r["country"]): (r["rebuilt"], r["sales_before"], r["sales_after"])
           for r in jobs.release_rule_change(spark, root).collect()}
    want, reached = {}, True
    for stage in STAGES:
        france, both = ({}, {})
        for sales, sql in ((france, jobs_sql.SALES_SUMMARY), (both, jobs_sql.SALES_MART_TWO_COUNTRIES)):
            for row in stage_rows(root, stage, f"SELECT country, SUM(total_sales) FROM ({sql}) GROUP BY 1"):
                sales[row[0]] = row[1]
        after = both if reached else france
        for country in france.keys() | after.keys():
            want[stage, country] = (reached, france.get(country), after.get(country))
        reached = reached and failures(root, stage, jobs_sql.validation(("France", "Spain"))) == 0
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_strict_release_refuses_untypable_landings(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = {r["stage"]: tuple(r)[1:] for r in jobs.strict_stage_release(spark, root).collect()}
    want, reached = {}, True
    for stage in STAGES:
        bad = dict(stage_rows(root, stage, f"SELECT column_name, bad_values FROM ({jobs_sql.SOURCE_TYPE_ERRORS})"))
        refused = next((c for c in ("order_date", "quantity", "unit_price") if bad.get(c)), None)
        sizes = (f"SELECT (SELECT COUNT(*) FROM ({jobs_sql.SALES_DETAIL})), "
                 f"(SELECT SUM(total_sales) FROM ({jobs_sql.SALES_SUMMARY}))")
        held = duckdb_rows(root, sizes)[0] if stage == "prod" else (None, None)
        if not reached:
            want[stage] = ("not_run", None, None, *held)
        elif refused:
            want[stage] = ("refused", refused, None, *held)
        else:
            failed = failures(root, stage, jobs_sql.VALIDATE_SALES_MART)
            want[stage] = ("failed" if failed else "built", None, failed,
                           *stage_rows(root, stage, sizes)[0])
        reached = want[stage][0] == "built"
    assert got == want
