"""Reading and typing the three landed sources.

Sources land as headered text exports (CSV) or as tables of text columns.
Columns are always bound by header name, never by position, and typing is
done with the expressions in :mod:`lakemart.functions.parsing`. Nothing here
infers a type from the data, so no extra pass over the input is needed and
ids such as ``007`` stay text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.parsing import as_date, as_money, as_quantity
from lakemart.plans.session import literal_rows

ORDER_COLUMNS = ("order_id", "order_date", "customer_id", "product_id", "quantity", "status")
CUSTOMER_COLUMNS = ("customer_id", "customer_name", "country", "segment")
PRODUCT_COLUMNS = ("product_id", "product_name", "category", "unit_price")

# Typed source columns, in the order a strict load reports them.
TYPED_COLUMNS = (
    ("orders", "order_date"),
    ("orders", "quantity"),
    ("products", "unit_price"),
)


class SourceTypeError(ValueError):
    """A strict load found present values that cannot be typed."""

    def __init__(self, table: str, column: str, bad_values: int):
        super().__init__(
            f"strict load refused: {bad_values} value(s) of {table}.{column} cannot be typed"
        )
        self.table = table
        self.column = column
        self.bad_values = bad_values


@dataclass(frozen=True)
class SourceNames:
    """Names of the three source files or tables inside a stage's source folder."""

    customers: str = "retail_customers"
    products: str = "retail_products"
    orders: str = "retail_orders"


@dataclass(frozen=True)
class RawSources:
    """The three sources as landed: every column text, bound by header name."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame


@dataclass(frozen=True)
class Sources:
    """The three sources typed for the mart build."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame


# Spark's CSV reader maps a field to NULL when it equals its null text, and by
# default both an unquoted empty field and a quoted "" equal it. Naming a null
# text that never occurs in an export (the NUL character) leaves only the
# unquoted empty field as NULL, so "" stays empty text.
CSV_NULL_TEXT = "\u0000"


def read_export(spark: SparkSession, path: str, fmt: str = "parquet",
                multi_line: bool = False) -> DataFrame:
    """Read one landed export with every column as text, bound by header name.

    For CSV the header row names the columns and no schema is inferred, so the
    read is a single pass and values keep their exact text: spaces are kept,
    quoted fields may hold commas and quotes, an unquoted empty field is NULL
    and a quoted empty field is empty text.

    Each line is one record, so Spark splits a large file into byte ranges read
    by separate tasks. An export whose quoted fields hold line breaks needs
    ``multi_line=True``; each file is then read whole by one task, so a large
    one should land as many part files.
    """
    if fmt == "csv":
        return spark.read.options(header=True, inferSchema=False, multiLine=multi_line,
                                  escape='"', nullValue=CSV_NULL_TEXT).csv(path)
    return spark.read.format(fmt).load(path)


def read_csv_inferred(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a headered CSV export with column types inferred from its text.

    Inference reads the file an extra time and turns numeric-looking ids such
    as ``007`` into numbers; :func:`read_export` avoids both and explains ``multi_line``.
    """
    return spark.read.options(header=True, inferSchema=True, multiLine=multi_line,
                              escape='"').csv(path)


def read_sources(spark: SparkSession, root: str, fmt: str = "parquet",
                 names: SourceNames = SourceNames(), multi_line: bool = False) -> RawSources:
    """Read the three exports of one source folder as text."""
    ext = {"parquet": ".parquet", "csv": ".csv"}.get(fmt, "")
    return RawSources(
        customers=read_export(spark, f"{root}/{names.customers}{ext}", fmt, multi_line),
        products=read_export(spark, f"{root}/{names.products}{ext}", fmt, multi_line),
        orders=read_export(spark, f"{root}/{names.orders}{ext}", fmt, multi_line),
    )


def type_orders(raw: DataFrame, strict: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Order lines with order_date as date and quantity as int; ids and status unchanged.

    ``carry`` names further columns (such as ``ingested_at``) kept as they are.
    """
    return raw.select(
        F.col("order_id").cast("string"),
        as_date("order_date", strict).alias("order_date"),
        F.col("customer_id").cast("string"),
        F.col("product_id").cast("string"),
        as_quantity("quantity", strict).alias("quantity"),
        F.col("status").cast("string"),
        *carry,
    )


def type_products(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Products with unit_price as decimal(12,2) money."""
    return raw.select(
        F.col("product_id").cast("string"),
        F.col("product_name").cast("string"),
        F.col("category").cast("string"),
        as_money("unit_price", strict).alias("unit_price"),
    )


def type_customers(raw: DataFrame) -> DataFrame:
    """Customers as landed: four text columns, nothing changed."""
    return raw.select(*(F.col(c).cast("string") for c in CUSTOMER_COLUMNS))


def type_sources(raw: RawSources, strict: bool = False) -> Sources:
    """Type all three sources; ``strict`` makes a bad value raise when read."""
    return Sources(
        customers=type_customers(raw.customers),
        products=type_products(raw.products, strict),
        orders=type_orders(raw.orders, strict),
    )


def load_sources(spark: SparkSession, root: str, fmt: str = "parquet",
                 names: SourceNames = SourceNames(), multi_line: bool = False) -> Sources:
    """Read one source folder by header name and type it leniently."""
    return type_sources(read_sources(spark, root, fmt, names, multi_line))


def type_errors(raw: RawSources, names: SourceNames = SourceNames()) -> DataFrame:
    """Per typed column: rows, NULL texts, present texts that fail typing, and
    how many distinct texts fail.

    Both tables are turned into one long (table, column, text, typed) stream and
    aggregated once. The distinct count only sees failing texts; every other
    row carries NULL there, so map-side aggregation folds it away before the
    shuffle. The three result rows are always present, zero for an empty table.
    """
    tables = {"orders": names.orders, "products": names.products}

    def cell(kind: str, column: str, typed):
        return F.struct(
            F.lit(tables[kind]).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("text"),
            typed.isNull().alias("untyped"),
        )

    orders_long = raw.orders.select(F.inline(F.array(
        cell("orders", "order_date", as_date("order_date")),
        cell("orders", "quantity", as_quantity("quantity")),
    )))
    products_long = raw.products.select(F.inline(F.array(
        cell("products", "unit_price", as_money("unit_price")),
    )))
    bad = F.col("text").isNotNull() & F.col("untyped")
    counts = orders_long.unionByName(products_long).groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("text").isNull()).alias("null_values"),
        F.count_if(bad).alias("bad_values"),
        F.count_distinct(F.when(bad, F.col("text"))).alias("distinct_bad"),
    )
    wanted = literal_rows(
        raw.orders.sparkSession,
        [("position", "int"), ("table_name", "string"), ("column_name", "string")],
        [(i, tables[kind], column) for i, (kind, column) in enumerate(TYPED_COLUMNS)],
    )
    return (
        wanted.join(counts, ["table_name", "column_name"], "left")
        .orderBy("position")
        .select(
            "table_name", "column_name",
            *(F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
              for c in ("total_rows", "null_values", "bad_values", "distinct_bad")),
        )
    )


def strict_sources(raw: RawSources, names: SourceNames = SourceNames()) -> Sources:
    """Type the sources, refusing the whole load if any present value cannot be typed.

    The check runs before anything is returned or written, so a refused load
    leaves no partial output; it raises :class:`SourceTypeError` naming the
    first offending column in the order order_date, quantity, unit_price.
    NULL inputs alone never refuse a load.
    """
    for row in type_errors(raw, names).collect():
        if row["bad_values"] > 0:
            raise SourceTypeError(row["table_name"], row["column_name"], row["bad_values"])
    return type_sources(raw)
