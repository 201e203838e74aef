"""A customer holding a third of all lines does not land in one join task.

With broadcasting off, as it is once customers outgrow the broadcast limit,
the detail's customer join is a sort-merge join, and adaptive execution splits
the hot customer's partition across tasks. The rows are generated: a third of
200,000 completed lines belong to one customer, spread over eight scan tasks.
"""

from __future__ import annotations

import contextlib

from pyspark.sql import functions as F

from lakemart.operators.mart import order_totals, sales_detail
from lakemart.sources.load import RawSources, type_sources

LINES = 200_000
HOT = "C-hot"

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.shuffle.partitions": "16",
}


@contextlib.contextmanager
def settings(spark, values: dict[str, str]):
    saved = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _raw(spark) -> RawSources:
    ids = spark.range(LINES, numPartitions=8)
    customer = F.when(F.col("id") % 3 == 0, F.lit(HOT)).otherwise(
        F.concat(F.lit("C"), (F.col("id") % 5000).cast("string")))
    orders = ids.select(
        F.concat(F.lit("O"), F.col("id").cast("string")).alias("order_id"),
        F.lit("2026-07-01").alias("order_date"),
        customer.alias("customer_id"),
        F.concat(F.lit("P"), (F.col("id") % 100).cast("string")).alias("product_id"),
        F.lit("1").alias("quantity"),
        F.lit("Completed").alias("status"),
    )
    names = spark.range(5000).select(
        F.concat(F.lit("C"), F.col("id").cast("string")).alias("customer_id"))
    customers = names.unionByName(spark.range(1).select(F.lit(HOT).alias("customer_id"))).select(
        "customer_id", F.lit("name").alias("customer_name"), F.lit("France").alias("country"),
        F.lit("Enterprise").alias("segment"))
    products = spark.range(100).select(
        F.concat(F.lit("P"), F.col("id").cast("string")).alias("product_id"),
        F.lit("item").alias("product_name"), F.lit("Laptops").alias("category"),
        F.lit("10.00").alias("unit_price"))
    return RawSources(customers=customers, products=products, orders=orders)


def test_hot_customer_join_is_split(spark):
    with settings(spark, SKEW_SETTINGS):
        detail = sales_detail(type_sources(_raw(spark)))
        per_customer = dict(detail.groupBy("customer_id").count().collect())
        detail.collect()
        plan = detail._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in plan
    customer_join = [line for line in plan.splitlines()
                     if "SortMergeJoin" in line and "[customer_id" in line]
    assert customer_join and all("skew=true" in line for line in customer_join[:1]), plan
    assert sum(per_customer.values()) == LINES
    assert per_customer[HOT] == (LINES + 2) // 3


def test_hot_customer_join_of_order_totals_is_split(spark):
    """Streams add up each batch this way."""
    with settings(spark, SKEW_SETTINGS):
        totals = order_totals(type_sources(_raw(spark)))
        assert len(totals.collect()) == LINES
        plan = totals._jdf.queryExecution().executedPlan().toString()
    customer_join = [line for line in plan.splitlines()
                     if "SortMergeJoin" in line and "[customer_id" in line]
    assert customer_join and "skew=true" in customer_join[0], plan
