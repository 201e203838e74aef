"""Products bought together, with orders larger than a tile."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from lakemart.operators import analysis


def test_large_orders_are_paired_tile_by_tile(spark, monkeypatch):
    monkeypatch.setattr(analysis, "TILE_PRODUCTS", 10)
    orders = {"small": range(3), "ten": range(10), "large": range(5, 60), "single": [7]}
    rows = [(order, f"P{i:02d}") for order, products in orders.items() for i in products]
    baskets = spark.createDataFrame(rows, "order_id string, product_id string").cache()
    want = Counter(pair for x in orders.values() for pair in combinations([f"P{i:02d}" for i in x], 2))
    assert Counter(tuple(r) for r in analysis.product_pairs(baskets).collect()) == want
    together = analysis.bought_together(baskets).collect()
    assert {(r["product_a"], r["product_b"]): r["orders_together"] for r in together} == want
    joined = baskets.groupBy("order_id").count()
    assert joined.count() == len(orders)
