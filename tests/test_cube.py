"""Distinct counts of the sales cube, against plain sets."""

from __future__ import annotations

from itertools import product

from lakemart.operators import cube


def test_keys_count_once_at_every_level_in_batches_of_any_size(spark):
    # Made-up rows: K0 has more rows than a batch, and K1 only NULLs.
    rows = [(f"K{k}", None if i % 5 == 0 else f"a{i % 3}", f"b{i * k % 4}")
            for k, n in enumerate((40, 0, 3, 1, 7, 12)) for i in range(n)] + [("K1", None, None)] * 2
    cells = spark.createDataFrame(rows, "key string, a string, b string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    try:
        counts = cube._distinct_counts(cells, "key", ["a", "b"], "keys").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for level in range(4):
        def at(a, b):
            return (a if level & 1 else None, b if level & 2 else None)

        want = {}
        for key, a, b in rows:
            want.setdefault(at(a, b), set()).add(key)
        got = {}
        for r in counts:
            if r["_levels"] >> level & 1:
                got[at(r["a"], r["b"])] = got.get(at(r["a"], r["b"]), 0) + r["keys"]
        assert got == {group: len(keys) for group, keys in want.items()}


def test_levels_repeat_totals_and_not_orders(spark):
    rows = [(f"O{i}", *x) for i in range(200) for x in product(("a", None), ("b", "c"))]
    cells = spark.createDataFrame(rows, "order_id string, a string, b string")
    assert cube._distinct_counts(cells, "order_id", ["a", "b"], "orders").count() == 4
