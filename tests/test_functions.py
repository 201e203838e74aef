"""Typing of landed text, exact averages and display texts."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakemart.functions import (
    as_date,
    as_money,
    as_quantity,
    dollars,
    general_date,
    mean_to_cents,
    set_text,
)

DATES = [
    ("2024-01-05", dt.date(2024, 1, 5)), (" 2024-01-05 ", dt.date(2024, 1, 5)),
    ("2025-02-30", None), ("12/24/2026", None), ("", None), (None, None),
    ("2024-1-5", None), ("20240-01-05", None), ("2024-02-29", dt.date(2024, 2, 29)),
]
QUANTITIES = [
    ("3", 3), (" 3", 3), ("3.0", 3), ("3.5", 3), ("-3.5", -3), ("-1", -1), ("0", 0),
    ("+4", 4), ("x", None), ("", None), (None, None), ("2147483647", 2147483647),
    ("2147483648", None), ("1e3", None), ("3.", None),
]
PRICES = [
    ("27", Decimal("27.00")), ("599.9", Decimal("599.90")), ("12.345", Decimal("12.35")),
    ("-49.00", Decimal("-49.00")), ("0", Decimal("0.00")), (" 249.00 ", Decimal("249.00")),
    ("1,299.00", None), ("10000000000", None), ("9999999999.99", Decimal("9999999999.99")),
    ("", None), (None, None), ("1e3", None), ("-0.005", Decimal("-0.01")),
]


def _typed(spark, cases, fn, spark_type="string"):
    df = spark.createDataFrame([(c,) for c, _ in cases], f"v {spark_type}")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_dates(spark):
    assert _typed(spark, DATES, as_date) == [want for _, want in DATES]


def test_quantities(spark):
    assert _typed(spark, QUANTITIES, as_quantity) == [want for _, want in QUANTITIES]


def test_prices(spark):
    assert _typed(spark, PRICES, as_money) == [want for _, want in PRICES]


@pytest.mark.parametrize("fn, text", [(as_date, "2026-13-40"), (as_quantity, "x"),
                                      (as_money, "10000000000")])
def test_strict_typing_raises(spark, fn, text):
    df = spark.createDataFrame([(text,), (None,)], "v string")
    with pytest.raises(Exception, match="cannot type"):
        df.select(fn("v", strict=True)).collect()
    assert df.filter(F.col("v").isNull()).select(fn("v", strict=True)).collect() == [(None,)]


def _half_up_mean(values: list[Decimal]) -> Decimal:
    return (sum(values) / Decimal(len(values))).quantize(Decimal("0.01"), ROUND_HALF_UP)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-10**9, max_value=10**9), min_size=1, max_size=30))
def test_mean_to_cents_matches_exact_rounding(spark, cents):
    values = [Decimal(c).scaleb(-2) for c in cents]
    df = spark.createDataFrame([(v,) for v in values], "x decimal(23,2)")
    got = df.agg(mean_to_cents(F.sum("x"), F.count("x"))).first()[0]
    assert got == _half_up_mean(values)


def test_mean_to_cents_on_a_near_tie_in_a_large_group(spark):
    # 40,000 values summing to just under a half-cent mean: 0.005 - 1/40000 cents.
    n = 40000
    total_cents = n // 2 - 1
    df = spark.range(n).select(
        F.when(F.col("id") < total_cents, F.lit(Decimal("0.01"))).otherwise(F.lit(Decimal("0.00")))
        .cast("decimal(23,2)").alias("x"))
    got = df.agg(mean_to_cents(F.sum("x"), F.count("x"))).first()[0]
    assert got == Decimal("0.00")


def test_mean_of_nothing_is_null(spark):
    df = spark.createDataFrame([(None,)], "x decimal(23,2)")
    assert df.agg(mean_to_cents(F.sum("x"), F.count("x"))).first()[0] is None


def test_display_formats(spark):
    df = spark.createDataFrame(
        [(Decimal("1400.00"), dt.date(2026, 7, 1)), (Decimal("1234.50"), dt.date(2026, 12, 31)),
         (Decimal("0.00"), None), (Decimal("-49.00"), None), (None, None),
         (Decimal("1234567.89"), None)],
        "p decimal(12,2), d date")
    got = [tuple(r) for r in df.select(dollars("p"), general_date("d")).collect()]
    assert got == [("$1,400", "7/1/2026"), ("$1,234.5", "12/31/2026"), ("$0", None),
                   ("($49)", None), (None, None), ("$1,234,567.89", None)]


def test_python_list_text(spark):
    df = spark.createDataFrame(
        [(["Spain", "France"], False), ([], False), (["Côte d'Ivoire"], True), ([], True)],
        "v array<string>, n boolean")
    got = [r[0] for r in df.select(set_text("v", "n")).collect()]
    assert got == ["['France', 'Spain']", "[]", "[\"Côte d'Ivoire\", None]", "[None]"]


@pytest.mark.parametrize("fn, text", [(as_quantity, "3\n"), (as_money, "3\n"), (as_date, "2025-01-02\n")])
def test_a_trailing_line_break_is_not_part_of_a_value(spark, fn, text):
    assert _typed(spark, [(text, None)], fn) == [None]
