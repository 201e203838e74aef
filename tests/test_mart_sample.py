"""The mart, its checks and its report on the hand-worked sample."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakemart.operators import mart, quality, report
from lakemart.plans.stages import FIRST_VERSION, SHIPPED, TWO_COUNTRIES, Rules
from lakemart.sources.load import type_sources
from tests.sample import (
    CUSTOMER_FIELDS,
    CUSTOMERS,
    ORDER_FIELDS,
    ORDERS,
    PRODUCT_FIELDS,
    PRODUCTS,
    raw_sample,
    replace,
)

D = Decimal


def build(spark, rules: Rules, **rows):
    sources = type_sources(raw_sample(spark, **rows))
    detail = mart.sales_detail(sources, rules.countries, rules.status)
    summary = mart.sales_summary(detail, rules.with_average)
    return detail, summary


def results(spark, rules: Rules = SHIPPED, **rows) -> dict[str, tuple[bool, str]]:
    detail, summary = build(spark, rules, **rows)
    out = quality.run_checks(detail, summary, rules.checks()).collect()
    return {r["check_name"]: (r["passed"], r["observed_value"]) for r in out}


@pytest.mark.parametrize("rules, rows, groups, units, total", [
    (SHIPPED, 4, 3, 18, D("792.00")),
    (TWO_COUNTRIES, 6, 5, 30, D("991.80")),
    (FIRST_VERSION, 9, 8, 40, D("1176.80")),
])
def test_scopes(spark, rules, rows, groups, units, total):
    detail, summary = build(spark, rules)
    assert detail.count() == rows
    assert summary.count() == groups
    card = report.total_sales_card(summary).first()["total_sales"]
    assert card == total
    assert summary.agg(F.sum("units_sold")).first()[0] == units


def test_unscoped_summary_rows_and_order(spark):
    _, summary = build(spark, Rules(countries=None))
    got = [tuple(r) for r in mart.by_sales(summary).collect()]
    assert got == [
        ("France", "Office", 2, 11, D("309.00"), D("154.50")),
        ("France", "Garden", 1, 4, D("258.00"), D("258.00")),
        ("France", "Travel", 1, 3, D("225.00"), D("225.00")),
        ("Spain", "Garden", 1, 10, D("120.00"), D("120.00")),
        ("Norway", "Garden", 1, 7, D("84.00"), D("84.00")),
        ("Spain", "Office", 1, 2, D("79.80"), D("79.80")),
        ("Portugal", "Garden", 1, 1, D("64.50"), D("64.50")),
        ("Norway", "Office", 1, 2, D("36.50"), D("36.50")),
    ]


def test_output_types(spark):
    detail, summary = build(spark, SHIPPED)
    assert detail.schema.simpleString() == (
        "struct<order_id:string,order_date:date,customer_id:string,customer_name:string,"
        "country:string,segment:string,product_id:string,product_name:string,"
        "category:string,quantity:int,unit_price:decimal(12,2),sales_amount:decimal(23,2)>")
    assert summary.schema.simpleString() == (
        "struct<country:string,category:string,order_count:bigint,units_sold:bigint,"
        "total_sales:decimal(34,2),avg_order_value:decimal(24,2)>")


def test_charts(spark):
    _, summary = build(spark, FIRST_VERSION)
    by_country = [tuple(r) for r in report.sales_by(summary, "country").collect()]
    assert by_country == [("France", D("792.00")), ("Spain", D("199.80")),
                          ("Norway", D("120.50")), ("Portugal", D("64.50"))]
    by_category = [tuple(r) for r in report.sales_by(summary, "category").collect()]
    assert by_category == [("Garden", D("526.50")), ("Office", D("425.30")), ("Travel", D("225.00"))]


def test_export_is_one_ordered_file(spark, tmp_path):
    # Made-up country names that need quoting, an empty one, and a customer without one.
    customers = replace(CUSTOMERS, CUSTOMER_FIELDS, "K40", country='Far, "far" Isle')
    customers = replace(customers, CUSTOMER_FIELDS, "K50", country=None)
    customers = replace(customers, CUSTOMER_FIELDS, "K30", country="")
    customers = replace(customers, CUSTOMER_FIELDS, "K10", country="Ice\nland")
    _, summary = build(spark, FIRST_VERSION, customers=customers)
    path = str(tmp_path / "export")
    report.export_visual(report.sales_by(summary, "country"), path, report.visual_order("country"))
    files = [p for p in (tmp_path / "export").iterdir() if p.name.endswith(".csv")]
    assert len(files) == 1
    assert files[0].read_text(encoding="utf-8").splitlines()[0] == "country,total_sales"
    got = [tuple(r) for r in report.read_export(spark, path, ["country", "total_sales"]).collect()]
    assert got == [("France", "534.00"), ("Ice\nland", "258.00"), ('Far, "far" Isle', "199.80"),
                   ("", "120.50"), (None, "64.50")]


def test_shipped_validation(spark):
    assert results(spark) == {
        "detail_has_rows": (True, "4"),
        "summary_has_rows": (True, "3"),
        "no_null_order_ids": (True, "0"),
        "sales_are_positive": (True, "0"),
        "units_match_between_tables": (True, "detail=18, summary=18"),
        "only_expected_countries": (True, "['France']"),
    }


def test_every_order_cancelled(spark):
    cancelled = [(*o[:5], "Cancelled") for o in ORDERS]
    r = results(spark, orders=cancelled)
    assert r["detail_has_rows"] == (False, "0")
    assert r["summary_has_rows"] == (False, "0")
    assert r["only_expected_countries"] == (False, "[]")
    assert r["units_match_between_tables"] == (True, "detail=None, summary=None")
    assert sum(not passed for passed, _ in r.values()) == 3


def test_null_order_id(spark):
    orders = replace(ORDERS, ORDER_FIELDS, "L01", order_id=None)
    assert results(spark, orders=orders)["no_null_order_ids"] == (False, "1")
    _, summary = build(spark, SHIPPED, orders=orders)
    row = summary.filter("category = 'Garden'").first()
    assert row["order_count"] == 0 and row["total_sales"] == D("258.00")


@pytest.mark.parametrize("quantity", ["0", "-1"])
def test_non_positive_quantity(spark, quantity):
    orders = replace(ORDERS, ORDER_FIELDS, "L01", quantity=quantity)
    assert results(spark, orders=orders)["sales_are_positive"] == (False, "1")


def test_null_price_passes_checks(spark):
    products = replace(PRODUCTS, PRODUCT_FIELDS, "M1", unit_price=None)
    assert all(passed for passed, _ in results(spark, products=products).values())
    _, summary = build(spark, SHIPPED, products=products)
    row = summary.filter("category = 'Garden'").first()
    assert row["total_sales"] is None and row["avg_order_value"] is None


def test_units_mismatch(spark):
    detail, summary = build(spark, SHIPPED)
    bumped = summary.withColumn(
        "units_sold", F.when(F.col("category") == "Garden", F.col("units_sold") + 1)
        .otherwise(F.col("units_sold")))
    out = {r[0]: (r[1], r[2]) for r in quality.run_checks(detail, bumped).collect()}
    assert out["units_match_between_tables"] == (False, "detail=18, summary=19")


def test_expected_countries_differ(spark):
    rules = Rules(countries=("France",), expected_countries=("France", "Spain"))
    assert results(spark, rules)["only_expected_countries"] == (False, "['France']")


def test_null_country_in_detail(spark):
    detail, summary = build(spark, SHIPPED)
    nulled = detail.withColumn(
        "country", F.when(F.col("order_id") == "L02", F.lit(None)).otherwise(F.col("country")))
    out = {r[0]: (r[1], r[2]) for r in quality.run_checks(nulled, summary).collect()}
    assert out["only_expected_countries"] == (False, "['France', None]")


def test_exact_row_count_check(spark):
    orders = replace(ORDERS, ORDER_FIELDS, "L10", status="Completed")
    assert results(spark, FIRST_VERSION, orders=orders)["only_completed_orders_loaded"] == (
        False, "10")
    assert results(spark, FIRST_VERSION)["only_completed_orders_loaded"] == (True, "9")


@pytest.mark.parametrize("change", [{"product_id": "M99"}, {"status": "completed"}])
def test_lost_line(spark, change):
    orders = replace(ORDERS, ORDER_FIELDS, "L01", **change)
    detail, _ = build(spark, SHIPPED, orders=orders)
    assert detail.count() == 3
    assert all(passed for passed, _ in results(spark, orders=orders).values())


def test_duplicate_customer_multiplies_lines(spark):
    detail, _ = build(spark, SHIPPED, customers=CUSTOMERS + [CUSTOMERS[0]])
    assert detail.count() == 5


def test_moved_customer_counts_only_in_scope_record(spark):
    moved = CUSTOMERS + [("K10", "Orchid Bakery", "Spain", "Small Office")]
    detail, _ = build(spark, SHIPPED, customers=moved)
    assert detail.count() == 4
    assert {r["country"] for r in detail.collect()} == {"France"}


def test_two_lines_one_order(spark):
    orders = ORDERS + [("L01", "2025-04-01", "K10", "M1", "1", "Completed")]
    _, summary = build(spark, SHIPPED, orders=orders)
    row = summary.filter("category = 'Garden'").first()
    assert (row["order_count"], row["total_sales"], row["avg_order_value"]) == (
        1, D("322.50"), D("161.25"))


def test_model_sums_order_counts_across_categories(spark):
    orders = ORDERS + [("L01", "2025-04-01", "K10", "M3", "1", "Completed")]
    _, summary = build(spark, SHIPPED, orders=orders)
    totals = report.summarize(summary, ["country"], report.SUMMARY_ADDITIVE).first()
    assert totals["order_count"] == 5


def test_average_rounds_half_up(spark):
    products = PRODUCTS + [("M9", "Label", "Labels", "0.01")]
    orders = ORDERS + [("L21", "2025-04-11", "K10", "M9", "2", "Completed"),
                       ("L22", "2025-04-12", "K10", "M9", "3", "Completed")]
    _, summary = build(spark, SHIPPED, products=products, orders=orders)
    row = summary.filter("category = 'Labels'").first()
    assert row["avg_order_value"] == D("0.03")


def test_orders_in_scope_is_a_semi_join(spark):
    sources = type_sources(raw_sample(spark, customers=CUSTOMERS + [CUSTOMERS[0]]))
    kept = mart.orders_in_scope(sources.orders, sources.customers, ("France",))
    assert sorted(r["order_id"] for r in kept.collect()) == ["L01", "L02", "L06", "L08"]
    assert kept.columns == list(ORDER_FIELDS)


def test_empty_scope_keeps_nothing(spark):
    detail, _ = build(spark, Rules(countries=()))
    assert detail.count() == 0


def test_expected_rows_follow_repeated_keys(spark):
    # K10 gets a second France record and a Spain record; M3 gets a second record;
    # one line has a NULL customer, one a NULL product. All rows are made up.
    customers = CUSTOMERS + [("K10", "ORCHID BAKERY", "France", "Small Office"),
                             ("K10", "Orchid Bakery", "Spain", "Small Office")]
    products = PRODUCTS + [("M3", "Desk fan", "Office", "41.00")]
    orders = ORDERS + [("L21", "2025-04-11", None, "M1", "1", "Completed"),
                       ("L22", "2025-04-12", "K20", None, "1", "Completed")]
    sources = type_sources(raw_sample(spark, customers=customers, products=products,
                                      orders=orders))
    for countries in (("France",), ("France", "Spain"), None, ()):
        detail_rows = mart.sales_detail(sources, countries).count()
        expected = mart.expected_detail_rows(sources, countries).first()["expected_rows"]
        assert expected == detail_rows
    # France: L01 pairs with two customer records, L02 with two product records.
    assert mart.expected_detail_rows(sources, ("France",)).first()["expected_rows"] == 6


def test_two_country_validation_predicts_its_row_count(spark):
    rules = Rules(countries=("France", "Spain"), with_average=False, expected_rows=6)
    got = results(spark, rules)
    assert got["only_completed_orders_loaded"] == (True, "6")
    assert got["only_expected_countries"] == (True, "['France', 'Spain']")
    assert got["units_match_between_tables"] == (True, "detail=30, summary=30")
