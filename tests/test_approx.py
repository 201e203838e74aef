"""The approximate aggregates stay inside their stated error against exact figures.

The exact figures come from DuckDB over the same all-country detail: distinct
counts per group, and every line amount of a country in ascending order.
"""

from __future__ import annotations

import bisect
import math
from collections import defaultdict

import pytest

from lakemart.plans import jobs, jobs_sql
from tests.compare import duckdb_rows

# Largest relative error allowed for a distinct-count estimate.
COUNT_TOLERANCE = 0.05
# Largest rank error allowed for a quantile, as a share of the country's count.
RANK_TOLERANCE = 0.01


def _detail_query(select: str) -> str:
    return jobs_sql.UNSCOPED_DETAIL.replace("\nSELECT * FROM detail", "\n" + select)


def _assert_close(estimate: float, exact: int, key) -> None:
    assert estimate is not None, key
    if exact == 0:
        assert estimate == 0, key
    else:
        assert abs(estimate - exact) <= COUNT_TOLERANCE * exact, (key, estimate, exact)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_orders_within_five_percent(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = {(r["country"], r["category"]): r["approx_orders"]
           for r in jobs.approx_order_count(spark, root).collect()}
    exact = {(c, k): n for c, k, n, *_ in duckdb_rows(root, jobs_sql.SALES_MART_UNSCOPED)}
    assert set(got) == set(exact)
    for key, n in exact.items():
        _assert_close(got[key], n, key)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_customers_within_five_percent(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = {r["country"]: r["approx_customers"]
           for r in jobs.approx_customer_count_by_country(spark, root).collect()}
    exact = dict(duckdb_rows(root, _detail_query(
        "SELECT country, count(DISTINCT customer_id) FROM detail GROUP BY country")))
    assert set(got) == set(exact)
    for key, n in exact.items():
        _assert_close(got[key], n, key)


def _rank_range(amounts: list, value) -> tuple[int, int]:
    """The 1-based ascending ranks a value occupies among sorted amounts."""
    first = bisect.bisect_left(amounts, value)
    last = bisect.bisect_right(amounts, value)
    assert first < last, f"{value} is not one of the amounts"
    return first + 1, last


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quantiles_are_actual_amounts_near_their_rank(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = {r["country"]: r for r in jobs.approx_line_amount_quantiles(spark, root).collect()}
    rows = duckdb_rows(root, _detail_query(
        "SELECT country, sales_amount FROM detail WHERE sales_amount IS NOT NULL"))
    amounts = defaultdict(list)
    for country, amount in rows:
        amounts[country].append(amount)
    assert set(got) == set(amounts)
    for country, values in amounts.items():
        values.sort()
        n = len(values)
        row = got[country]
        assert row["n"] == n, country
        allowed = max(1, math.floor(RANK_TOLERANCE * n))
        for q, column in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            low, high = _rank_range(values, row[column])
            assert low - allowed <= target <= high + allowed, (country, column, low, high, target)


def test_distinct_estimate_past_exact_range(spark):
    # Generated ids: one group of three million distinct values, one of ten,
    # one with only NULLs; the first is far past the range counted exactly.
    from pyspark.sql import functions as F

    from lakemart.operators.analysis import approx_distinct

    big = spark.range(3_000_000).select(F.lit("big").alias("g"),
                                        F.col("id").cast("string").alias("v"))
    small = spark.range(10).select(F.lit("small").alias("g"), F.col("id").cast("string").alias("v"))
    nulls = spark.range(5).select(F.lit("nulls").alias("g"), F.lit(None).cast("string").alias("v"))
    got = {r["g"]: r["n"] for r in approx_distinct(
        big.unionByName(small).unionByName(small).unionByName(nulls), ["g"], "v", "n").collect()}
    assert got["small"] == 10 and got["nulls"] == 0
    assert abs(got["big"] - 3_000_000) <= 0.01 * 3_000_000


def test_quantiles_past_exact_range(spark):
    # Generated amounts: 0.01 to 20,000.00 in cents, each once, in one country,
    # so the amount at rank r is r cents; plus a country of three amounts.
    from decimal import Decimal

    from pyspark.sql import functions as F

    from lakemart.operators.analysis import amount_quantiles

    n = 2_000_000
    big = spark.range(1, n + 1, numPartitions=16).select(
        F.lit("big").alias("country"),
        (F.col("id") / 100).cast("decimal(23,2)").alias("sales_amount"))
    small = spark.createDataFrame(
        [("small", Decimal("5.00")), ("small", Decimal("1.00")), ("small", Decimal("3.00")),
         ("small", None)], "country string, sales_amount decimal(23,2)")
    got = {r["country"]: r for r in amount_quantiles(big.unionByName(small)).collect()}
    assert (got["small"]["n"], got["small"]["p50"], got["small"]["p90"]) == (
        3, Decimal("3.00"), Decimal("5.00"))
    assert got["big"]["n"] == n
    for q, column in ((0.5, "p50"), (0.9, "p90")):
        rank = int(got["big"][column] * 100)
        assert abs(rank - math.ceil(q * n)) <= RANK_TOLERANCE * n, (column, rank)


def test_small_groups_are_counted_exactly(spark):
    # Random small inputs: up to 300 rows over a few groups, values repeated
    # and sometimes NULL; every group is far below the exact range.
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from lakemart.operators.analysis import approx_distinct

    rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]),
                              st.one_of(st.none(), st.integers(0, 400).map(str))),
                    min_size=1, max_size=300)

    @settings(max_examples=15, deadline=None)
    @given(rows)
    def check(data):
        df = spark.createDataFrame(data, "g string, v string")
        got = {r["g"]: r["n"] for r in approx_distinct(df, ["g"], "v", "n").collect()}
        want = {}
        for g, v in data:
            want.setdefault(g, set())
            if v is not None:
                want[g].add(v)
        assert got == {g: float(len(vs)) for g, vs in want.items()}

    check()


def test_sketches_are_built_before_the_shuffle(spark):
    # Generated rows; only the physical plans are inspected.
    from pyspark.sql import functions as F

    from lakemart.operators.analysis import amount_quantiles, approx_distinct, summary_sketches

    df = spark.range(100).select(F.lit("x").alias("country"),
                                 F.col("id").cast("string").alias("v"),
                                 F.col("id").cast("string").alias("order_id"),
                                 F.col("id").cast("decimal(23,2)").alias("sales_amount"))
    cases = ((approx_distinct(df, ["country"], "v", "n"), "partial_theta_sketch_agg"),
             (amount_quantiles(df), "partial_kll_sketch_agg_bigint"),
             (summary_sketches(df, ["country"]), "partial_theta_sketch_agg"),
             (summary_sketches(df, ["country"]), "partial_kll_sketch_agg_bigint"))
    for result, partial in cases:
        plan = result._jdf.queryExecution().executedPlan().toString()
        first_exchange = plan.rfind("Exchange")
        assert partial in plan[first_exchange:], plan


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rollup_from_saved_sketches(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = {(r["level"], r["country"], r["category"]): r
           for r in jobs.approx_summary_rollup(spark, root).collect()}
    orders = {
        "country_category": "SELECT country, category, count(DISTINCT order_id) FROM detail "
                            "GROUP BY country, category",
        "country": "SELECT country, NULL, count(DISTINCT order_id) FROM detail GROUP BY country",
        "all": "SELECT NULL, NULL, count(DISTINCT order_id) FROM detail",
    }
    exact = {}
    for level, sql in orders.items():
        for country, category, n in duckdb_rows(root, _detail_query(sql)):
            exact[(level, country, category)] = n
    assert set(got) == set(exact)
    for key, n in exact.items():
        _assert_close(got[key]["approx_orders"], n, key)

    rows = duckdb_rows(root, _detail_query(
        "SELECT country, category, sales_amount FROM detail WHERE sales_amount IS NOT NULL"))
    amounts = defaultdict(list)
    for country, category, amount in rows:
        for key in (("country_category", country, category), ("country", country, None),
                    ("all", None, None)):
            amounts[key].append(amount)
    for key, row in got.items():
        values = sorted(amounts.get(key, []))
        n = len(values)
        assert row["n"] == n, key
        if n == 0:
            assert row["p50"] is None and row["p90"] is None, key
            continue
        allowed = max(1, math.floor(RANK_TOLERANCE * n))
        for q, column in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            low, high = _rank_range(values, row[column])
            assert low - allowed <= target <= high + allowed, (key, column, low, high, target)


def test_rollup_counts_an_order_in_several_groups_once(spark):
    # Generated lines: 50,000 orders, each with one line in each of two
    # categories, so the categories' counts sum to twice the country's orders.
    from pyspark.sql import functions as F

    from lakemart.operators.analysis import rollup_sketches, summary_sketches

    orders = spark.range(50_000, numPartitions=8).select(
        F.lit("x").alias("country"), F.col("id").cast("string").alias("order_id"))
    amount = F.lit(1).cast("decimal(23,2)").alias("sales_amount")
    lines = orders.select("country", F.lit("a").alias("category"), "order_id", amount).unionByName(
        orders.select("country", F.lit("b").alias("category"), "order_id", amount))
    saved = summary_sketches(lines).checkpoint()
    per_category = {r["category"]: r for r in rollup_sketches(saved, ["category"]).collect()}
    country = rollup_sketches(saved, ["country"]).collect()[0]
    for row in per_category.values():
        assert abs(row["approx_orders"] - 50_000) <= 0.01 * 50_000
        assert row["n"] == 50_000
    assert abs(country["approx_orders"] - 50_000) <= 0.01 * 50_000
    assert country["n"] == 100_000 and country["p50"] == 1
