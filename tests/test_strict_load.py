"""A strict load refuses the whole load on any untypable present value, and
otherwise returns exactly what the lenient load returns."""

from __future__ import annotations

import pytest

from lakemart.plans import jobs, jobs_sql
from lakemart.sources.load import SourceTypeError, strict_sources, type_orders
from tests.compare import assert_same_rows, duckdb_rows
from tests.sample import ORDER_FIELDS, ORDERS, PRODUCT_FIELDS, PRODUCTS, raw_sample, replace

# The order in which a strict load checks the typed columns.
CHECK_ORDER = ("order_date", "quantity", "unit_price")


def _same(a, b) -> None:
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_clean_load_keeps_every_row(spark):
    # NULL texts never refuse a load; a repeated line stays twice.
    orders = replace(ORDERS, ORDER_FIELDS, "L02", order_date=None)
    orders = replace(orders, ORDER_FIELDS, "L03", quantity=None) + [ORDERS[0]]
    products = replace(PRODUCTS, PRODUCT_FIELDS, "M2", unit_price=None)
    raw = raw_sample(spark, orders=orders, products=products)
    loaded = strict_sources(raw)
    assert loaded.orders.count() == len(ORDERS) + 1
    _same(loaded.orders, type_orders(raw.orders))
    _same(loaded.customers, raw.customers)


@pytest.mark.parametrize("table, key, change, column", [
    ("orders", "L04", {"quantity": "two"}, "quantity"),
    ("orders", "L05", {"order_date": "03/05/2025"}, "order_date"),
    ("orders", "L06", {"order_date": "2025-02-30"}, "order_date"),
    ("products", "M3", {"unit_price": ""}, "unit_price"),
    ("products", "M4", {"unit_price": "$18.25"}, "unit_price"),
])
def test_one_bad_value_refuses_the_load(spark, table, key, change, column):
    if table == "orders":
        raw = raw_sample(spark, orders=replace(ORDERS, ORDER_FIELDS, key, **change))
    else:
        raw = raw_sample(spark, products=replace(PRODUCTS, PRODUCT_FIELDS, key, **change))
    with pytest.raises(SourceTypeError) as refused:
        strict_sources(raw)
    assert (refused.value.column, refused.value.bad_values) == (column, 1)


def test_first_offending_column_is_named(spark):
    orders = replace(ORDERS, ORDER_FIELDS, "L07", quantity="1,5")
    orders = replace(orders, ORDER_FIELDS, "L08", order_date="yesterday")
    products = replace(PRODUCTS, PRODUCT_FIELDS, "M1", unit_price="n/a")
    with pytest.raises(SourceTypeError) as refused:
        strict_sources(raw_sample(spark, orders=orders, products=products))
    assert refused.value.column == "order_date"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_shipped_tables_are_refused_at_the_first_bad_column(spark, request, folder):
    root = request.getfixturevalue(folder)
    counts = {column: bad_values
              for _, column, _, _, bad_values, _ in duckdb_rows(root, jobs_sql.SOURCE_TYPE_ERRORS)}
    bad = [column for column in CHECK_ORDER if counts[column] > 0]
    if not bad:
        assert_same_rows(jobs.strict_load_sources(spark, root).collect(),
                         duckdb_rows(root, jobs_sql.LOAD_ORDERS))
        return
    with pytest.raises(SourceTypeError) as refused:
        jobs.strict_load_sources(spark, root)
    assert refused.value.column == bad[0]
