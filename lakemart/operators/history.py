"""What successive landings tell about order lines over time."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.operators.landings import LINE_KEY, VERSION_COLUMNS, latest_version, with_line_key
from lakemart.operators.mart import sales_detail
from lakemart.sources.load import Sources, type_orders

_DAY = 86_400_000_000
_TOTAL_TYPE = "decimal(33,2)"


def status_changes(rows: DataFrame) -> DataFrame:
    """How often lines go from one status to another, and the median days that takes.

    Neighbouring versions of a line with the same status form one stay. The last stay of
    each line has no next status. Repeated rows are dropped first, so a line that landed
    many times over is ordered by its distinct versions only. The median is exact; it
    keeps a count for each distinct duration, and lines of two landings share theirs.
    """
    versions = with_line_key(rows).filter(F.col("status").isNotNull()).select(
        *LINE_KEY, "ingested_at", *VERSION_COLUMNS).distinct()
    line = Window.partitionBy(*LINE_KEY).orderBy("ingested_at", *VERSION_COLUMNS)
    named = versions.withColumn("_status", F.lower(F.trim("status")))
    stays = named.withColumn("_before", F.lag("_status").over(line)).filter(
        ~F.col("_status").eqNullSafe(F.col("_before")))
    moves = stays.select(
        F.col("_status").alias("from_status"), F.lead("_status").over(line).alias("to_status"),
        F.timestamp_diff("MICROSECOND", "ingested_at", F.lead("ingested_at").over(line)).alias("_lasted"))
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _lasted)")
    return moves.groupBy("from_status", "to_status").agg(
        F.count("*").alias("stays"), (median / _DAY).cast("double").alias("median_days"))


def sales_as_known(rows: DataFrame, customers: DataFrame, products: DataFrame,
                   countries: Iterable[str] | None = ("France",)) -> DataFrame:
    """Sales of each order month as they were known at the end of every later month.

    Each version of a line is known from the month it landed in until the month of the
    next one. It meets the lookups once, and counts as an addition in its first month
    and a withdrawal in its last. Running totals of these changes give every month's
    figures, so the work does not grow with the number of months looked back on.
    """
    month = F.trunc("ingested_at", "month")
    known = with_line_key(rows).filter(F.col("ingested_at").isNotNull()).groupBy(
        *LINE_KEY, month.alias("_from")).agg(latest_version().alias("_v"))
    later = F.lead("_from").over(Window.partitionBy(*LINE_KEY).orderBy("_from"))
    lines = known.withColumn("_until", later).select("order_id", "_v.*", "_from", "_until")
    carry = ("_from", "_until")
    detail = sales_detail(Sources(customers, products, type_orders(lines, carry=carry)), countries, carry=carry)

    def change(at: str, sign: int):
        return F.struct(F.col(at).alias("known_month"), F.lit(sign).alias("_sign"))

    changes = detail.filter(F.col("order_date").isNotNull()).select(
        F.trunc("order_date", "month").alias("order_month"), "sales_amount",
        F.inline(F.array(change("_from", 1), change("_until", -1)))).filter("known_month IS NOT NULL")
    per_month = changes.groupBy("order_month", "known_month").agg(
        F.sum("_sign").alias("_rows"), F.sum(F.when(F.col("sales_amount").isNotNull(), F.col("_sign"))).alias("_amounts"),
        F.sum(F.col("sales_amount") * F.col("_sign")).alias("_sales"))

    # From here on there is one row for each pair of months.
    last = rows.agg(F.trunc(F.max("ingested_at"), "month").alias("_last"))
    months = per_month.groupBy("order_month").agg(F.min("known_month").alias("_first")).crossJoin(
        F.broadcast(last)).select("order_month", F.explode(F.sequence(
            "_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("known_month"))
    so_far = Window.partitionBy("order_month").orderBy("known_month")
    totals = months.join(per_month, ["order_month", "known_month"], "left").select(
        "order_month", "known_month", F.coalesce(F.sum("_rows").over(so_far), F.lit(0)).alias("detail_rows"),
        F.when(F.sum("_amounts").over(so_far) > 0, F.sum("_sales").over(so_far)).cast(_TOTAL_TYPE).alias("sales_amount"))
    settled = F.last("sales_amount").over(so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    share = F.try_divide(F.col("sales_amount").cast("double"), settled.cast("double"))
    return totals.withColumn("settled_share", share)
