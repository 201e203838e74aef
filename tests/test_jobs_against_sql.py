"""Every job with a SQL statement of its result gives the same rows as DuckDB."""

from __future__ import annotations

import pytest

from lakemart.operators import mart
from lakemart.plans import jobs, jobs_sql
from lakemart.streaming import jobs as stream_jobs
from tests.compare import LANDINGS, SOURCE_TABLES, assert_same_rows, duckdb_rows

TABLES = (*SOURCE_TABLES, *LANDINGS)

CASES = {
    "load_orders": (jobs.load_orders, jobs_sql.LOAD_ORDERS),
    "load_products": (jobs.load_products, jobs_sql.LOAD_PRODUCTS),
    "source_type_errors": (jobs.source_type_errors, jobs_sql.SOURCE_TYPE_ERRORS),
    "orders_in_scope": (jobs.orders_in_scope, jobs_sql.ORDERS_IN_SCOPE),
    "sales_detail": (jobs.sales_detail, jobs_sql.SALES_DETAIL),
    "sales_summary": (jobs.sales_summary, jobs_sql.SALES_SUMMARY),
    "build_sales_mart": (jobs.build_sales_mart, jobs_sql.BUILD_SALES_MART),
    "sales_mart_unscoped": (jobs.sales_mart_unscoped, jobs_sql.SALES_MART_UNSCOPED),
    "sales_mart_two_countries": (jobs.sales_mart_two_countries, jobs_sql.SALES_MART_TWO_COUNTRIES),
    "validate_sales_mart": (jobs.validate_sales_mart, jobs_sql.VALIDATE_SALES_MART),
    "validate_unscoped_mart": (jobs.validate_unscoped_mart, jobs_sql.VALIDATE_UNSCOPED_MART),
    "validate_two_country_mart": (jobs.validate_two_country_mart,
                                  jobs_sql.VALIDATE_TWO_COUNTRY_MART),
    "failed_checks": (jobs.failed_checks, jobs_sql.FAILED_CHECKS),
    "null_order_id_rows": (jobs.null_order_id_rows, jobs_sql.NULL_ORDER_ID_ROWS),
    "non_positive_sales_rows": (jobs.non_positive_sales_rows, jobs_sql.NON_POSITIVE_SALES_ROWS),
    "scope_change_audit": (jobs.scope_change_audit, jobs_sql.SCOPE_CHANGE_AUDIT),
    "summary_change_audit": (jobs.summary_change_audit, jobs_sql.SUMMARY_CHANGE_AUDIT),
    "source_to_mart_reconciliation": (jobs.source_to_mart_reconciliation,
                                      jobs_sql.SOURCE_TO_MART_RECONCILIATION),
    "duplicate_customer_keys": (jobs.duplicate_customer_keys, jobs_sql.DUPLICATE_CUSTOMER_KEYS),
    "duplicate_product_keys": (jobs.duplicate_product_keys, jobs_sql.DUPLICATE_PRODUCT_KEYS),
    "duplicate_order_lines": (jobs.duplicate_order_lines, jobs_sql.DUPLICATE_ORDER_LINES),
    "status_value_profile": (jobs.status_value_profile, jobs_sql.STATUS_VALUE_PROFILE),
    "country_value_profile": (jobs.country_value_profile, jobs_sql.COUNTRY_VALUE_PROFILE),
    "source_null_profile": (jobs.source_null_profile, jobs_sql.SOURCE_NULL_PROFILE),
    "unmatched_order_keys": (jobs.unmatched_order_keys, jobs_sql.UNMATCHED_ORDER_KEYS),
    "late_order_lines": (jobs.late_order_lines, jobs_sql.LATE_ORDER_LINES),
    "report_total_sales": (jobs.report_total_sales, jobs_sql.REPORT_TOTAL_SALES),
    "report_sales_by_country": (jobs.report_sales_by_country, jobs_sql.REPORT_SALES_BY_COUNTRY),
    "report_sales_by_category": (jobs.report_sales_by_category, jobs_sql.REPORT_SALES_BY_CATEGORY),
    "report_slicers": (jobs.report_slicers, jobs_sql.REPORT_SLICERS),
    "report_measure_filter": (jobs.report_measure_filter, jobs_sql.REPORT_MEASURE_FILTER),
    "report_cross_filter": (jobs.report_cross_filter, jobs_sql.REPORT_CROSS_FILTER),
    "model_summary_totals": (jobs.model_summary_totals, jobs_sql.MODEL_SUMMARY_TOTALS),
    "model_detail_totals": (jobs.model_detail_totals, jobs_sql.MODEL_DETAIL_TOTALS),
    "model_view_summary": (jobs.model_view_summary, jobs_sql.MODEL_VIEW_SUMMARY),
    "model_view_detail": (jobs.model_view_detail, jobs_sql.MODEL_VIEW_DETAIL),
    "report_export": (jobs.report_export, jobs_sql.REPORT_EXPORT),
    "formatted_detail": (jobs.formatted_detail, jobs_sql.FORMATTED_DETAIL),
    "stage_build": (jobs.stage_build, jobs_sql.STAGE_BUILD),
    "summary_schema_upgrade": (jobs.summary_schema_upgrade, jobs_sql.SUMMARY_SCHEMA_UPGRADE),
    "detail_totals_by_date": (jobs.detail_totals_by_date, jobs_sql.DETAIL_TOTALS_BY_DATE),
    "detail_totals_by_customer": (jobs.detail_totals_by_customer,
                                  jobs_sql.DETAIL_TOTALS_BY_CUSTOMER),
    "top_customers_by_sales": (jobs.top_customers_by_sales, jobs_sql.TOP_CUSTOMERS_BY_SALES),
    "detail_totals_by_product": (jobs.detail_totals_by_product, jobs_sql.DETAIL_TOTALS_BY_PRODUCT),
    "sales_by_country_segment": (jobs.sales_by_country_segment, jobs_sql.SALES_BY_COUNTRY_SEGMENT),
    "category_share_by_country": (jobs.category_share_by_country,
                                  jobs_sql.CATEGORY_SHARE_BY_COUNTRY),
    "country_order_counts": (jobs.country_order_counts, jobs_sql.COUNTRY_ORDER_COUNTS),
    "streaming_sales_summary": (stream_jobs.streaming_sales_summary,
                                jobs_sql.STREAMING_SALES_SUMMARY),
    "streaming_detail_append": (stream_jobs.streaming_detail_append,
                                jobs_sql.STREAMING_DETAIL_APPEND),
    "streaming_daily_sales": (stream_jobs.streaming_daily_sales, jobs_sql.STREAMING_DAILY_SALES),
    "cleaned_sales_mart": (jobs.cleaned_sales_mart, jobs_sql.CLEANED_SALES_MART),
    "customer_retention": (jobs.customer_retention, jobs_sql.CUSTOMER_RETENTION),
    "customer_value_scores": (jobs.customer_value_scores, jobs_sql.CUSTOMER_VALUE_SCORES),
    "sales_cube": (jobs.sales_cube, jobs_sql.SALES_CUBE),
    "order_status_changes": (jobs.order_status_changes, jobs_sql.ORDER_STATUS_CHANGES),
    "sales_as_known_by_month": (jobs.sales_as_known_by_month, jobs_sql.SALES_AS_KNOWN_BY_MONTH),
    "products_bought_together": (jobs.products_bought_together, jobs_sql.PRODUCTS_BOUGHT_TOGETHER),
    "incremental_mart_refresh": (jobs.incremental_mart_refresh, jobs_sql.INCREMENTAL_MART_REFRESH),
    "restated_daily_sales": (jobs.restated_daily_sales, jobs_sql.RESTATED_DAILY_SALES),
    "streaming_current_lines": (stream_jobs.streaming_current_lines,
                                jobs_sql.STREAMING_CURRENT_LINES),
    "ingest_orders_stream": (stream_jobs.ingest_orders_stream, jobs_sql.INGEST_ORDERS_STREAM),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sf001, name):
    job, sql = CASES[name]
    got = job(spark, sf001).collect()
    assert_same_rows(got, duckdb_rows(sf001, sql, TABLES))


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    job, sql = CASES[name]
    got = job(spark, odd).collect()
    assert_same_rows(got, duckdb_rows(odd, sql, TABLES))


@pytest.mark.parametrize("name", ["build_sales_mart", "report_sales_by_country",
                                  "report_sales_by_category", "report_measure_filter"])
def test_ordered_results_are_sorted(spark, sf001, name):
    rows = CASES[name][0](spark, sf001).collect()
    totals = [r["total_sales"] for r in rows]
    present = [t for t in totals if t is not None]
    assert present == sorted(present, reverse=True)
    assert totals[len(present):] == [None] * (len(totals) - len(present))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_expected_detail_rows_equal_built_rows(spark, request, folder):
    root = request.getfixturevalue(folder)
    sources = jobs._sources(spark, root)
    for countries in (("France",), ("France", "Spain"), None):
        built = mart.sales_detail(sources, countries).count()
        assert mart.expected_detail_rows(sources, countries).first()["expected_rows"] == built
