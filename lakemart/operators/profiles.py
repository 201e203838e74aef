"""Profiles of the landed sources: the dirt that decides what reaches the mart.

Each profile is one grouped aggregation. Spark aggregates partially on the map
side before shuffling, so a hot value (the completed status, a wholesale
customer) folds into one partial row per task instead of skewing a reducer.
Exact distinct counts are planned by Spark as a first aggregation that
includes the counted column in the key, which spreads hot groups too.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.parsing import as_date, as_money
from lakemart.operators.mart import COMPLETED
from lakemart.sources.load import CUSTOMER_COLUMNS, PRODUCT_COLUMNS

# A line landed more than this many hours after its order day began is late:
# daily figures are closed by then.
LATE_AFTER_HOURS = 72


def folded(c: str) -> F.Column:
    """Text with surrounding spaces removed and lower-cased by Unicode rules."""
    return F.lower(F.trim(F.col(c)))


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Customer ids with more than one record, and how their records differ."""
    record = F.struct(*(F.col(c) for c in CUSTOMER_COLUMNS))
    return (
        customers.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.count_distinct(record).alias("distinct_records"),
            F.count_distinct("country").alias("distinct_countries"),
            (F.count_if(F.col("country").isNull()) > 0).alias("has_null_country"),
        )
        .filter(F.col("record_count") > 1)
    )


def duplicate_products(products: DataFrame) -> DataFrame:
    """Product ids with more than one record, with their distinct typed prices.

    ``products`` is the export as landed (price as text); prices are compared
    after typing, so '249' and '249.00' are one price.
    """
    record = F.struct(*(F.col(c) for c in PRODUCT_COLUMNS))
    price = as_money("unit_price")
    return (
        products.withColumn("_price", price)
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.count_distinct(record).alias("distinct_records"),
            F.count_distinct("_price").alias("distinct_prices"),
            F.min("_price").alias("min_price"),
            F.max("_price").alias("max_price"),
        )
        .filter(F.col("record_count") > 1)
    )


def duplicate_rows(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Whole rows that occur more than once (NULL equal to NULL), with their count.

    One shuffle keyed by the whole row, before anything is counted. Most rows are
    unique, so counting them where they are read would fill the memory of any task
    that reads a large part of a file. A repeated row takes memory once.
    """
    return (
        df.repartition(*df.columns).groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias(count_name))
        .filter(F.col(count_name) > 1)
    )


def status_profile(orders: DataFrame, completed: str = COMPLETED) -> DataFrame:
    """Every status text with its line count, folded form and whether it counts."""
    return orders.groupBy("status").agg(F.count(F.lit(1)).alias("order_lines")).select(
        "status", "order_lines", folded("status").alias("folded"),
        F.coalesce(F.col("status") == completed, F.lit(False)).alias("counts_as_completed"),
    )


def country_profile(customers: DataFrame, scope: Iterable[str] = ("France",)) -> DataFrame:
    """Every country text with its rows, distinct customers, folded form and scope."""
    scope = list(scope)
    return (
        customers.groupBy("country")
        .agg(F.count(F.lit(1)).alias("customer_rows"),
             F.count_distinct("customer_id").alias("customer_ids"))
        .select("country", "customer_rows", "customer_ids", folded("country").alias("folded"),
                F.coalesce(F.col("country").isin(scope), F.lit(False)).alias("in_scope"))
    )


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL and blank counts for every column of every table, one aggregate per table.

    Blank means text that is empty or only space characters; non-text columns
    are never blank.
    """
    parts = []
    for table_name, df in tables.items():
        measures, cells = [F.count(F.lit(1)).alias("_rows")], []
        for i, field in enumerate(df.schema.fields):
            c = F.col(field.name)
            measures.append(F.count_if(c.isNull()).alias(f"_n{i}"))
            is_text = field.dataType.simpleString() == "string"
            blank = F.count_if(F.trim(c) == "") if is_text else F.lit(0).cast("bigint")
            measures.append(blank.alias(f"_b{i}"))
            cells.append(F.struct(
                F.lit(table_name).alias("table_name"), F.lit(field.name).alias("column_name"),
                F.col("_rows").alias("total_rows"), F.col(f"_n{i}").alias("null_values"),
                F.col(f"_b{i}").alias("blank_values"),
            ))
        parts.append(df.agg(*measures).select(F.inline(F.array(*cells))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unmatched_keys(orders: DataFrame, customers: DataFrame, products: DataFrame,
                   status: str = COMPLETED) -> DataFrame:
    """Keys on completed lines that match no record, with a cleanup hint.

    Lines are counted per key before any join, so the joins see one row per
    distinct key rather than one per line. ``fixable`` says whether the key
    with spaces trimmed and upper-cased equals an existing id.
    """
    completed = orders.filter(F.col("status") == status)

    def side(key_type: str, key: str, records: DataFrame) -> DataFrame:
        ids = records.select(F.col(key).alias("_id")).distinct()
        per_key = completed.groupBy(key).agg(F.count(F.lit(1)).alias("order_lines"))
        missing = per_key.join(ids, F.col(key) == F.col("_id"), "left_anti")
        hinted = missing.join(ids, F.upper(F.trim(F.col(key))) == F.col("_id"), "left")
        return hinted.select(
            F.lit(key_type).alias("key_type"), F.col(key).alias("key_value"), "order_lines",
            F.col("_id").isNotNull().alias("fixable"),
        )

    return side("customer", "customer_id", customers).unionByName(
        side("product", "product_id", products))


def late_lines(orders: DataFrame, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per typed order date: lines, lines landed more than ``hours`` after the
    day began, and the latest landing time. Untypable dates are left out."""
    day = as_date("order_date")
    dated = orders.select(day.alias("order_date"), F.col("ingested_at").cast("timestamp_ntz"))
    deadline = F.col("order_date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(hours))
    return (
        dated.filter(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(F.count(F.lit(1)).alias("order_lines"),
             F.count_if(F.col("ingested_at") > deadline).alias("late_lines"),
             F.max("ingested_at").alias("last_ingested_at"))
    )


def line_fates(orders: DataFrame, customers: DataFrame, products: DataFrame,
               countries: Iterable[str] = ("France",), status: str = COMPLETED) -> DataFrame:
    """Why each landed line did or did not reach the detail, and the rows it made.

    Fates, first that applies: not_completed, no_customer, out_of_scope,
    no_product, loaded. Completed lines are first counted per (customer,
    product) pair and the record lookups are per-key counts, so the joins
    carry one row per pair, not per line. A loaded line makes one detail row
    per in-scope customer record times product record.
    """
    countries = list(countries)
    completed = F.coalesce(F.col("status") == status, F.lit(False))
    lines = orders.select(completed.alias("_done"), "customer_id", "product_id")
    not_done = lines.filter(~F.col("_done")).agg(
        F.lit("not_completed").alias("fate"),
        F.count(F.lit(1)).alias("order_lines"),
        F.lit(0).cast("bigint").alias("detail_rows"),
    )
    pairs = lines.filter(F.col("_done")).groupBy("customer_id", "product_id").agg(
        F.count(F.lit(1)).alias("n"))
    cust = customers.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("c_rows"),
        F.count_if(F.col("country").isin(countries)).alias("c_scope"))
    prod = products.groupBy("product_id").agg(F.count(F.lit(1)).alias("p_rows"))
    fate = (
        F.when(F.col("c_rows").isNull(), "no_customer")
        .when(F.col("c_scope") == 0, "out_of_scope")
        .when(F.col("p_rows").isNull(), "no_product")
        .otherwise("loaded")
    )
    judged = (
        pairs.join(cust, "customer_id", "left").join(prod, "product_id", "left")
        .select(fate.alias("fate"), "n",
                F.when(fate == "loaded", F.col("n") * F.col("c_scope") * F.col("p_rows"))
                .otherwise(0).alias("rows"))
        .groupBy("fate")
        .agg(F.sum("n").alias("order_lines"), F.sum("rows").cast("bigint").alias("detail_rows"))
    )
    return not_done.unionByName(judged).filter(F.col("order_lines") > 0)

