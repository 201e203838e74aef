"""Scores that rate each row against all others."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# How customers are rated: by how recently, how often and for how much they bought.
CUSTOMER_SCORES = {"recency_score": "last_order_date", "frequency_score": "orders",
                   "spend_score": "sales_amount"}
_SPLITS = 255


def _class_starts(rows: DataFrame, column: str, classes: int) -> DataFrame:
    """One row with the exact least value of each class but the lowest, as an array.

    Values are counted first, then dealt into ranges of about equal size, so no task
    orders more than one range. The ranges only spread the work; any give this result.
    """
    shares = [(i + 1) / (_SPLITS + 1) for i in range(_SPLITS)]
    splits = rows.agg(F.percentile_approx(column, shares)).first()[0]
    range_of = F.size(F.filter(F.array(*map(F.lit, sorted(set(splits or [])))), lambda x: x <= F.col(column)))
    counts = rows.groupBy(column).agg(F.count("*").alias("_n")).withColumn(
        "_range", F.when(F.col(column).isNull(), -1).otherwise(range_of))

    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy("_range").agg(F.sum("_n").alias("_size")).select(
        "_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_below"),
        F.sum("_size").over(Window.partitionBy()).alias("_all"))
    inside = Window.partitionBy("_range").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    lower = F.coalesce(F.sum("_n").over(inside), F.lit(0))
    ranked = counts.withColumn("_inside", lower).join(F.broadcast(ranges), "_range")
    place = classes * (F.col("_below") + F.col("_inside"))
    return ranked.agg(F.array(*(
        F.min(F.when(place >= i * F.col("_all"), F.col(column))) for i in range(1, classes))
    ).alias(f"_{column}_starts"))


def with_scores(rows: DataFrame, scores: Mapping[str, str], classes: int = 5) -> DataFrame:
    """Add a score from 1 (lowest) to ``classes`` for each named column.

    A score tells what share of all rows has a strictly lower value; equal values have
    equal scores, and NULL is lower than every value. ``rows`` is read several times, so
    it should be a saved table.
    """
    out = rows
    for name, column in scores.items():
        starts = f"_{column}_starts"
        reached = F.size(F.filter(starts, lambda x: F.coalesce(x <= F.col(column), F.lit(False))))
        out = out.crossJoin(F.broadcast(_class_starts(rows, column, classes))).withColumn(
            name, reached + 1).drop(starts)
    return out
