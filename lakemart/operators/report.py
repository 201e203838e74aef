"""Report queries over the mart, as the semantic model and report page answer them.

Visuals read the pre-aggregated summary, never the detail, so a page costs a
scan of a table with one row per (country, category). Sums stay decimal until
the model view casts them, so totals never depend on partition order.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.sources.load import CSV_NULL_TEXT
from lakemart.functions.text import dollars, general_date, plain_integer

# Columns the model sums by default, per mart table.
SUMMARY_ADDITIVE = ("order_count", "units_sold", "total_sales")
DETAIL_ADDITIVE = ("quantity", "unit_price", "sales_amount")

# The model's column types: counts as 64-bit integers, money as double,
# dates as timestamps without time zone; the average is not exposed.
SUMMARY_VIEW_TYPES = (
    ("country", "string"), ("category", "string"), ("order_count", "bigint"),
    ("units_sold", "bigint"), ("total_sales", "double"),
)
DETAIL_VIEW_TYPES = (
    ("order_id", "string"), ("order_date", "timestamp_ntz"), ("customer_id", "string"),
    ("customer_name", "string"), ("country", "string"), ("segment", "string"),
    ("product_id", "string"), ("product_name", "string"), ("category", "string"),
    ("quantity", "bigint"), ("unit_price", "decimal(12,2)"), ("sales_amount", "double"),
)


def total_sales_card(summary: DataFrame) -> DataFrame:
    """Grand total of total_sales: always one row, NULL when nothing is summed."""
    return summary.agg(F.sum("total_sales").alias("total_sales"))


def visual_order(dimension: str) -> list:
    """A bar or column chart's order: largest total first, NULL last, then the member."""
    return [F.desc_nulls_last("total_sales"), F.asc_nulls_last(dimension)]


def sales_by(summary: DataFrame, dimension: str, min_share: Decimal | str | None = None) -> DataFrame:
    """total_sales per member of ``dimension``, largest first, NULL last.

    ``min_share`` keeps members whose summed total reaches that share of the
    grand total (a condition on the visual's own measure, applied after
    summing); the grand total is a scalar subquery, not a join.
    """
    out = summary.groupBy(dimension).agg(F.sum("total_sales").alias("total_sales"))
    if min_share is not None:
        grand = total_sales_card(summary).scalar()
        out = out.filter(F.col("total_sales") >= grand * F.lit(Decimal(str(min_share))))
    return out.orderBy(*visual_order(dimension))


def sliced(summary: DataFrame, selections: Mapping[str, Iterable[str]]) -> DataFrame:
    """Summary rows meeting every slicer: OR within a slicer, AND across slicers."""
    out = summary
    for column, values in selections.items():
        out = out.filter(F.col(column).isin(list(values)))
    return out


def report_page(summary: DataFrame, picked: Mapping[str, Iterable[str]] | None = None) -> DataFrame:
    """The card, the by-country chart and the by-category chart as one table.

    ``picked`` is a selection made in one chart, e.g. ``{"country": ["France"]}``.
    It filters the other visuals and leaves the chart it was made in unfiltered.

    Each summary row is dealt to the visuals that show it, so one scan and one
    aggregation answer the whole page. The card always has its row.
    """
    def entry(visual: str, member: Column) -> Column:
        shown = F.lit(True)
        for column, values in (picked or {}).items():
            if column != visual:
                shown = shown & F.col(column).isin(list(values))
        return F.struct(F.lit(visual).alias("visual"), member.cast("string").alias("member"),
                        F.coalesce(shown, F.lit(False)).alias("shown"))

    entries = F.array(entry("card", F.lit(None)), entry("country", F.col("country")),
                      entry("category", F.col("category")))
    sales = F.col("total_sales").cast("decimal(38,2)")
    rows = summary.select(F.inline(entries), sales.alias("total_sales")).filter("shown")
    card = summary.sparkSession.range(1).select(
        F.lit("card").alias("visual"), F.lit(None).cast("string").alias("member"),
        F.lit(None).cast("decimal(38,2)").alias("total_sales"))
    return rows.drop("shown").unionByName(card).groupBy("visual", "member").agg(
        F.sum("total_sales").cast("decimal(38,2)").alias("total_sales"))


def summarize(table: DataFrame, by: Iterable[str], additive: Iterable[str]) -> DataFrame:
    """The model's default aggregation: every additive column summed per group."""
    return table.groupBy(*by).agg(*(F.sum(c).alias(c) for c in additive))


def model_view(table: DataFrame, types: Iterable[tuple[str, str]]) -> DataFrame:
    """Bind columns by name and cast them to the model's types."""
    return table.select(*(F.col(name).cast(t).alias(name) for name, t in types))


def export_visual(visual: DataFrame, path: str, order: Iterable = ()) -> None:
    """Write a visual's aggregated rows as one headered CSV file in a new folder.

    Money is written as plain decimal text; quotes are doubled so names with
    commas or quotes read back unchanged. The visual is computed across the
    cluster as usual; only its result rows, one per member, are then moved to
    the single task that writes the file, in ``order``.
    """
    rows = visual.repartition(1)
    order = list(order)
    if order:
        rows = rows.sortWithinPartitions(*order)
    out = rows.select(*(F.col(c).cast("string").alias(c) for c in visual.columns))
    (out.write.mode("errorifexists")
     .options(header=True, quote='"', escape='"', ignoreLeadingWhiteSpace=False,
              ignoreTrailingWhiteSpace=False)
     .csv(path))


def read_export(spark, path: str, columns: Iterable[str]) -> DataFrame:
    """Read an exported visual back as text; NULL and empty text stay apart."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (spark.read.options(header=True, quote='"', escape='"', multiLine=True,
                               nullValue=CSV_NULL_TEXT,
                               ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
            .schema(schema).csv(path))


def formatted(detail: DataFrame) -> DataFrame:
    """The detail for display in the model's en-US formats.

    Dates as ``M/d/yyyy``, quantity as plain digits, unit price as dollars with
    negatives in parentheses; NULL stays NULL.
    """
    return detail.withColumns({
        "order_date": general_date("order_date"),
        "quantity": plain_integer("quantity"),
        "unit_price": dollars("unit_price"),
    })
