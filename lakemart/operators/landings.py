"""Numbered order lines that land again when they change.

An order export that numbers its lines identifies each by order and line number.
A line may land several times; its current version is the one that landed last.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.operators.mart import sales_detail
from lakemart.sources.load import Sources, type_orders

LINE_KEY = ("order_id", "line_number")
VERSION_COLUMNS = ("order_date", "customer_id", "product_id", "quantity", "status")
LANDING_COLUMNS = (*LINE_KEY, *VERSION_COLUMNS, "ingested_at")


def landing_rows(landing: DataFrame) -> DataFrame:
    """The columns of a numbered landing, all text but the landing time."""
    return landing.select(*(F.col(c).cast("string") for c in LANDING_COLUMNS[:-1]),
                          F.col("ingested_at").cast("timestamp_ntz"))


def _has_key() -> Column:
    return F.col("order_id").isNotNull() & F.col("line_number").isNotNull()


def with_line_key(rows: DataFrame) -> DataFrame:
    """Rows that name their order and line."""
    return rows.filter(_has_key())


def without_line_key(rows: DataFrame) -> DataFrame:
    """Rows that lack the order or the line number, so no version can be told."""
    return rows.filter(~_has_key())


def latest_version(among: Column | None = None) -> Column:
    """Aggregate: the version that landed last, of the rows that meet ``among``.

    Of versions that landed at the same time the greatest wins, compared column by
    column as text with NULL lowest, so the choice never depends on the row order.
    """
    version = F.struct("ingested_at", *VERSION_COLUMNS)
    return F.max(version if among is None else F.when(among, version))


def current_lines(rows: DataFrame) -> DataFrame:
    """One row per numbered line: its current version, as landed."""
    return (with_line_key(rows).groupBy(*LINE_KEY).agg(latest_version().alias("_v"))
            .select(*LINE_KEY, *(F.col(f"_v.{c}") for c in LANDING_COLUMNS[len(LINE_KEY):])))


def restated_days(published: DataFrame, landing: DataFrame, customers: DataFrame,
                  products: DataFrame, countries: Iterable[str] | None = ("France",)
                  ) -> DataFrame:
    """Daily sales before and after a landing, and whether it restated the day.

    Both versions of a line come from one aggregation over the two landings. A line
    that did not change is joined once and counted on both sides; a changed one is
    joined once for each version. A day that only the new landing has is not restated.
    """
    rows = published.withColumn("_old", F.lit(True)).unionByName(
        landing.withColumn("_old", F.lit(False)))
    both = with_line_key(rows).groupBy(*LINE_KEY).agg(
        latest_version(F.col("_old")).alias("_was"), latest_version().alias("_is"))
    same = F.col("_was").eqNullSafe(F.col("_is"))

    def side(version: str, before: Column, after: Column) -> Column:
        return F.struct(F.col(version).alias("v"), before.alias("_before"), after.alias("_after"))

    versions = both.select("order_id", F.inline(F.array(
        side("_is", same, F.lit(True)), side("_was", F.lit(True), F.lit(False)))), same.alias("_same"))
    # The second entry repeats the first where nothing changed, and is NULL for a new line.
    wanted = versions.filter(F.col("_after") | (~F.col("_same") & F.col("v").isNotNull()))
    orders = type_orders(wanted.select("order_id", "v.*", "_before", "_after"),
                         carry=("_before", "_after"))
    detail = sales_detail(Sources(customers, products, orders), countries,
                          carry=("_before", "_after"))
    days = detail.groupBy("order_date").agg(
        F.count_if("_before").alias("rows_before"), F.count_if("_after").alias("rows_after"),
        F.sum(F.when(F.col("_before"), F.col("sales_amount"))).alias("sales_before"),
        F.sum(F.when(F.col("_after"), F.col("sales_amount"))).alias("sales_after"))
    differs = ((F.col("rows_before") != F.col("rows_after"))
               | ~F.col("sales_before").eqNullSafe(F.col("sales_after")))
    return days.withColumn("restated", (F.col("rows_before") > 0) & differs)
