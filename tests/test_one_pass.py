"""Audits of several rules, and whole report pages, read their input once."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakemart.operators import mart
from lakemart.operators.report import report_page
from lakemart.plans import jobs
from tests.compare import assert_same_rows


def test_details_of_many_scopes_come_from_one_build(spark, odd):
    sources = jobs._sources(spark, odd)
    scopes = [None, ("France", "Spain"), (), ("Spain",)]
    everything = mart.detail_by_scope(sources, scopes).cache()
    for i, countries in enumerate(scopes):
        want = mart.sales_detail(sources, countries)
        assert_same_rows(everything.filter(mart.in_scope(i)).drop("scopes").collect(), want.collect())
    everything.unpersist()


def scans(df, table: str) -> int:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return sum("Relation" in line and table in line for line in plan.splitlines())


def test_audits_scan_order_lines_once(spark, odd):
    for job in (jobs.scope_change_audit, jobs.summary_change_audit, jobs.report_cross_filter):
        assert scans(job(spark, odd), "ingested_at") + scans(job(spark, odd), "quantity") > 0
        assert scans(job(spark, odd), "quantity") == 1


def test_an_empty_page_still_has_its_card(spark):
    summary = spark.createDataFrame([("France", "Laptops", 5)], "country string, category string, total_sales int")
    none = report_page(summary, {"country": []}).collect()
    assert sorted((r["visual"], r["member"], r["total_sales"]) for r in none) == [
        ("card", None, None), ("country", "France", 5)]
    assert [tuple(r) for r in report_page(summary.filter(F.lit(False))).collect()] == [("card", None, None)]
