"""The sales mart: line-level detail and the country-by-category summary.

All steps are declarative DataFrame operations, so Catalyst pushes the status
and country filters into the scans, prunes columns, and picks the join
strategy at run time. No join is forced to broadcast: customers and products
grow with the data. Adaptive execution turns a join into a broadcast only
when the measured side is under the broadcast threshold, and splits the
partitions of hot keys (a wholesale customer holds a tenth of all lines).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.money import line_amount, mean_to_cents, round_money
from lakemart.sources.load import ORDER_COLUMNS, Sources

COMPLETED = "Completed"

DETAIL_COLUMNS = (
    "order_id", "order_date", "customer_id", "customer_name", "country", "segment",
    "product_id", "product_name", "category", "quantity", "unit_price", "sales_amount",
)
SUMMARY_KEYS = ("country", "category")
# The type of a sum of sales amounts.
TOTAL_TYPE = "decimal(33,2)"


def with_status(orders: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Order lines whose status equals ``status`` exactly; NULL never does."""
    return orders.filter(F.col("status") == status)


def in_countries(df: DataFrame, countries: Iterable[str] | None,
                 column: str = "country") -> DataFrame:
    """Rows whose country is in the list, compared exactly; NULL never is.

    ``None`` means no filter; an empty list keeps nothing.
    """
    if countries is None:
        return df
    return df.filter(F.col(column).isin(list(countries)))


def orders_in_scope(orders: DataFrame, customers: DataFrame,
                    countries: Iterable[str] | None, status: str = COMPLETED) -> DataFrame:
    """Completed order lines with at least one customer record in scope.

    A left semi-join: each kept line appears once however many customer
    records match, and only order columns come back.
    """
    scoped = in_countries(customers.select("customer_id", "country"), countries)
    return (
        with_status(orders, status)
        .join(scoped.select("customer_id"), "customer_id", "left_semi")
        .select(*ORDER_COLUMNS)
    )


def with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Pair each line with every customer record of its customer_id."""
    return orders.join(customers, "customer_id", "inner")


def with_products(df: DataFrame, products: DataFrame) -> DataFrame:
    """Pair each line with every product record of its product_id."""
    return df.join(products, "product_id", "inner")


def with_records(df: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Rows whose customer and product both have a record, each kept once.

    For questions about which keys occur together; repeated records change nothing.
    """
    return (df.join(products.select("product_id"), "product_id", "left_semi")
            .join(customers.select("customer_id"), "customer_id", "left_semi"))


def with_sales_amount(df: DataFrame) -> DataFrame:
    """sales_amount = quantity x unit_price, no discount or tax."""
    return df.withColumn("sales_amount", line_amount("quantity", "unit_price"))


def detail_columns(df: DataFrame, carry: Iterable[str] = ()) -> DataFrame:
    """The twelve detail columns in their fixed order, then any carried columns."""
    return df.select(*DETAIL_COLUMNS, *carry)


def sales_detail(sources: Sources, countries: Iterable[str] | None = ("France",),
                 status: str = COMPLETED, carry: Iterable[str] = ()) -> DataFrame:
    """Completed lines of in-scope customers with customer and product attributes.

    Customers are filtered to the scope first and joined once, so each line
    pairs with its in-scope customer records only; the selective join runs
    before the products join so the second shuffle sees fewer rows. ``carry``
    names extra order columns (such as the landing time) to keep at the end.
    """
    scoped_customers = in_countries(sources.customers, countries)
    lines = with_status(sources.orders, status)
    return detail_columns(with_sales_amount(
        with_products(with_customers(lines, scoped_customers), sources.products)
    ), carry)


def detail_by_scope(sources: Sources, scopes: Sequence[Iterable[str] | None],
                    status: str = COMPLETED) -> DataFrame:
    """The detail of several country scopes at once, each row with the scopes it is in.

    Column ``scopes`` is a bit mask: bit ``i`` is set if scope ``i`` admits the row's
    country (see :func:`in_scope`). So any number of scopes (63 at most) costs one build.
    """
    listed = [None if x is None else list(x) for x in scopes]
    widest = None if None in listed else sorted({c for x in listed for c in x})
    mask = F.lit(0).cast("bigint")
    for bit, countries in enumerate(listed):
        admitted = F.lit(True) if countries is None else F.col("country").isin(countries)
        mask = mask.bitwiseOR(F.when(admitted, F.lit(1 << bit)).otherwise(0).cast("bigint"))
    return sales_detail(sources, widest, status).withColumn("scopes", mask)


def in_scope(scope: int) -> Column:
    """Whether a row of :func:`detail_by_scope` belongs to the detail of a scope."""
    return F.col("scopes").bitwiseAND(F.lit(1 << scope).cast("bigint")) != 0


def expected_detail_rows(sources: Sources, countries: Iterable[str] | None = ("France",),
                         status: str = COMPLETED) -> DataFrame:
    """The number of detail rows a build must produce, counted without building it.

    Each completed line yields one row per in-scope customer record of its
    customer_id times one per product record of its product_id. Lines are
    counted per (customer_id, product_id) and the two record tables per key
    before anything is joined, so only key counts move through the shuffles
    and a hot customer is spread over its products. One row, ``expected_rows``;
    0 when nothing matches.
    """
    lines = with_status(sources.orders, status).groupBy("customer_id", "product_id").agg(
        F.count(F.lit(1)).alias("lines"))
    customer_records = in_countries(sources.customers, countries).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("customer_records"))
    product_records = sources.products.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("product_records"))
    pairs = lines.join(customer_records, "customer_id").join(product_records, "product_id")
    rows = F.col("lines") * F.col("customer_records") * F.col("product_records")
    return pairs.agg(F.coalesce(F.sum(rows), F.lit(0).cast("bigint")).alias("expected_rows"))


def summary_measures(with_average: bool = True) -> list[Column]:
    """order_count, units_sold, total_sales and (optionally) avg_order_value.

    The distinct order count is exact. Spark plans it as a first aggregation on
    (country, category, order_id), which spreads a hot group over many tasks,
    then a small final aggregation on (country, category).
    """
    measures = [
        F.count_distinct("order_id").alias("order_count"),
        F.sum("quantity").alias("units_sold"),
        round_money(F.sum("sales_amount")).alias("total_sales"),
    ]
    if with_average:
        measures.append(
            mean_to_cents(F.sum("sales_amount"), F.count("sales_amount")).alias("avg_order_value")
        )
    return measures


def dealt_by_order(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt to tasks by group and order, before each order of a group is totalled.

    Few rows share an order, so totals made before a shuffle would hardly be fewer than the
    rows, and would fill the memory of any task that reads a large part of a file.
    """
    return rows.repartition(*keys, "order_id")


def sales_summary(detail: DataFrame, with_average: bool = True) -> DataFrame:
    """One row per (country, category) of the detail; NULL keys form their own groups."""
    return dealt_by_order(detail, *SUMMARY_KEYS).groupBy(*SUMMARY_KEYS).agg(*summary_measures(with_average))


def summary_parts(detail: DataFrame, part: Column) -> DataFrame:
    """What each part of the detail adds to the summary and to the checks on it.

    All rows of an order must be in one part. Its orders are then counted there for good,
    and exact order counts of different parts can be added up.
    """
    return detail.groupBy(part.alias("part"), *SUMMARY_KEYS).agg(
        F.count(F.lit(1)).alias("detail_rows"),
        F.count_if(F.col("order_id").isNull()).alias("null_order_ids"),
        F.count_if(F.col("sales_amount") <= 0).alias("non_positive_sales"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("quantity").alias("units_sold"),
        F.sum("sales_amount").cast(TOTAL_TYPE).alias("amount"),
        F.count("sales_amount").alias("amounts"))


def summary_of_parts(parts: DataFrame, with_average: bool = True) -> DataFrame:
    """The summary of a detail whose parts were measured by :func:`summary_parts`."""
    measures = [F.sum("order_count").alias("order_count"), F.sum("units_sold").alias("units_sold"),
                round_money(F.sum("amount")).cast("decimal(34,2)").alias("total_sales")]
    if with_average:
        measures.append(mean_to_cents(F.sum("amount"), F.sum("amounts")).alias("avg_order_value"))
    return parts.groupBy(*SUMMARY_KEYS).agg(*measures)


def order_totals(sources: Sources, countries: Iterable[str] | None = ("France",),
                 status: str = COMPLETED) -> DataFrame:
    """What each order adds to each summary group: units, amount and counted amounts.

    An order's lines of one product are added up before they meet the customer and product
    records, so what is joined grows with orders and products rather than with lines.
    """
    lines = with_status(sources.orders, status).groupBy("order_id", "customer_id", "product_id").agg(
        F.sum("quantity").alias("units"), F.count("quantity").alias("counted"))
    customers = in_countries(sources.customers.select("customer_id", "country"), countries)
    products = sources.products.select("product_id", "category", "unit_price")
    priced = with_products(with_customers(lines, customers), products)
    return priced.groupBy("order_id", *SUMMARY_KEYS).agg(
        F.sum("units").alias("units_sold"),
        F.sum(line_amount("units", "unit_price")).cast(TOTAL_TYPE).alias("amount"),
        F.sum(F.when(F.col("unit_price").isNotNull(), F.col("counted")).otherwise(0)).alias("amounts"))


def added_totals(totals: DataFrame) -> DataFrame:
    """Totals of the same order and group, saved at different times, as one row each."""
    return totals.groupBy("order_id", *SUMMARY_KEYS).agg(
        F.sum("units_sold").alias("units_sold"), F.sum("amount").cast(TOTAL_TYPE).alias("amount"),
        F.sum("amounts").alias("amounts"))


def total_parts(totals: DataFrame, part: Column) -> DataFrame:
    """The :func:`summary_parts` of a detail that is kept as order totals."""
    return totals.groupBy(part.alias("part"), *SUMMARY_KEYS).agg(
        F.count("order_id").alias("order_count"), F.sum("units_sold").alias("units_sold"),
        F.sum("amount").cast(TOTAL_TYPE).alias("amount"), F.sum("amounts").alias("amounts"))


def by_sales(summary: DataFrame) -> DataFrame:
    """The summary by total_sales, largest first and NULL last, keys breaking ties."""
    return summary.orderBy(F.desc_nulls_last("total_sales"), *SUMMARY_KEYS)
