"""Breakdowns of the mart beyond the shipped summary.

All of them aggregate the line-level detail or the summary with built-in
aggregates. Exact distinct counts are used where the figure is reported;
the approximate forms (theta and quantile sketches) are for marts so large
that an exact distinct count or sort per group is too costly. They merge
partial sketches, so a hot group never gathers its rows in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions.money import LINE_AMOUNT_TYPE
from lakemart.operators.mart import dealt_by_order, with_records, with_status
from lakemart.sources.load import Sources

SUMMED_AMOUNT_TYPE = "decimal(33,2)"

# Hash buckets a group's values are split into for a distinct count. The
# buckets hold disjoint values, so their distinct counts add up exactly.
SKETCH_BUCKETS = 16
# Log2 of each bucket's theta sketch size (1024 entries). A bucket counts
# exactly up to that many distinct values, so a group is counted exactly up to
# about 16,000; beyond that the summed estimate's relative standard error is
# about 1 / sqrt(1024 x 16), 0.8%, so a 5% error is more than six standard
# errors away. A bucket's partial sketch holds under 2 x 1024 hashes, so a task
# sends under 256 KiB per group however many of its rows the group holds.
SKETCH_LG_ENTRIES = 10
# Merge slots: every task sends its partial sketches of a group to slot (task
# index mod MERGE_SLOTS), so a hot group's partials are merged by that many
# tasks (times the buckets) and then once more from that many small sketches,
# never all in one task. A task's partial goes to one slot, so the slots add
# no shuffle volume.
MERGE_SLOTS = 64
# KLL quantile sketch size. Rank error at 99% confidence is about 0.3% of n
# for k = 1000; fewer than k values are kept whole and answered exactly.
QUANTILE_K = 1000
# Products of one order that a task pairs with as many others.
TILE_PRODUCTS = 1000


def _sums(quantity: str = "quantity", amount: str = "sales_amount") -> list:
    return [F.sum(quantity).alias("quantity"), F.sum(amount).alias("sales_amount")]


def totals_by(detail: DataFrame, keys: Iterable[str], with_orders: bool = False) -> DataFrame:
    """Detail rows, units and amount per group; optionally distinct orders."""
    keys, measures = list(keys), [F.count(F.lit(1)).alias("detail_rows")]
    if with_orders:
        measures.append(F.count_distinct("order_id").alias("orders"))
        detail = dealt_by_order(detail, *keys)
    return detail.groupBy(*keys).agg(*measures, *_sums())


def _product_records(products: DataFrame) -> DataFrame:
    return products.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_records"), F.sum("unit_price").alias("_price"))


def _customer_records(customers: DataFrame) -> DataFrame:
    return customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_customers"))


def totals_by_customer(sources: Sources, with_last_date: bool = False) -> DataFrame:
    """Detail rows, distinct orders, units and amount per customer, over all countries.

    ``with_last_date`` adds the date of the latest order, ``last_order_date``.

    Equals the detail's totals without building it. Lines meet the summed records of
    their product and are totalled per customer; only those totals meet the customer
    records. No join or aggregation gathers the lines of a hot customer in one task.
    """
    lines = with_status(sources.orders).join(_product_records(sources.products), "product_id")
    totals = dealt_by_order(lines, "customer_id").groupBy("customer_id").agg(
        F.sum("_records").alias("_rows"), F.count_distinct("order_id").alias("orders"),
        F.sum(F.col("quantity") * F.col("_records")).alias("_units"),
        F.sum(F.col("quantity") * F.col("_price")).alias("_amount"),
        *([F.max("order_date").alias("last_order_date")] if with_last_date else []))
    times = F.col("_customers")
    return totals.join(_customer_records(sources.customers), "customer_id").select(
        "customer_id", (F.col("_rows") * times).alias("detail_rows"), "orders",
        (F.col("_units") * times).alias("quantity"),
        (F.col("_amount") * times).cast(SUMMED_AMOUNT_TYPE).alias("sales_amount"),
        *(["last_order_date"] if with_last_date else []))


def totals_by_product(sources: Sources) -> DataFrame:
    """Detail rows, units and amount per product, over all countries.

    As :func:`totals_by_customer`, with the product records joined last.
    """
    lines = with_status(sources.orders).join(_customer_records(sources.customers), "customer_id")
    totals = lines.groupBy("product_id").agg(
        F.sum("_customers").alias("_rows"),
        F.sum(F.col("quantity") * F.col("_customers")).alias("_units"))
    return totals.join(_product_records(sources.products), "product_id").select(
        "product_id", (F.col("_rows") * F.col("_records")).alias("detail_rows"),
        (F.col("_units") * F.col("_records")).alias("quantity"),
        (F.col("_units") * F.col("_price")).cast(SUMMED_AMOUNT_TYPE).alias("sales_amount"))


def retention(sources: Sources) -> DataFrame:
    """For customers by the month of their first purchase: how many buy in each later month.

    Lines are reduced to distinct (customer, product, month) before any join, so a
    customer with many lines weighs no more than one with few.
    """
    month = F.trunc("order_date", "month").alias("_month")
    bought = with_status(sources.orders).filter(F.col("order_date").isNotNull()).select(
        "customer_id", "product_id", month).distinct()
    active = with_records(bought, sources.customers, sources.products).select(
        "customer_id", "_month").distinct()
    first = F.min("_month").over(Window.partitionBy("customer_id")).alias("cohort_month")
    after = ((F.year("_month") - F.year("cohort_month")) * 12
             + F.month("_month") - F.month("cohort_month"))
    cohorts = active.select("_month", first).groupBy(
        "cohort_month", after.cast("int").alias("months_after")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    # A cohort is whole in its own month, and has one row for each month here.
    whole = F.max(F.when(F.col("months_after") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_customers", whole).withColumn(
        "retention", F.col("active_customers") / F.col("cohort_customers"))


def order_products(sources: Sources) -> DataFrame:
    """Distinct (order_id, product_id) of the completed sales, over all countries."""
    lines = dealt_by_order(with_status(sources.orders).filter(F.col("order_id").isNotNull()).select(
        "order_id", "customer_id", "product_id"), "product_id").distinct()
    return with_records(lines, sources.customers, sources.products).select(
        "order_id", "product_id").distinct()


def product_pairs(baskets: DataFrame) -> DataFrame:
    """Every pair of products of every order, the lesser id first.

    The products of a large order are dealt into tiles, and each pair of tiles is joined on
    its own. So no task gets more than about TILE_PRODUCTS squared pairs of an order, and
    the pairs of one huge order are spread over the cluster.
    """
    large = dealt_by_order(baskets).groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).filter(
        F.col("n") > TILE_PRODUCTS)
    tiles = F.coalesce(F.ceil(F.col("n") / TILE_PRODUCTS), F.lit(1)).cast("int")
    dealt = baskets.join(large, "order_id", "left").select("order_id", "product_id", tiles.alias("tiles"))
    own = F.pmod(F.xxhash64("product_id"), F.col("tiles")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    a = dealt.select("order_id", F.col("product_id").alias("product_a"), own.alias("tile_a"),
                     every.alias("tile_b"))
    b = dealt.select("order_id", F.col("product_id").alias("product_b"), own.alias("tile_b"),
                     every.alias("tile_a"))
    return a.join(b, ["order_id", "tile_a", "tile_b"]).filter(
        F.col("product_a") < F.col("product_b")).select("product_a", "product_b")


def bought_together(baskets: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and their lift over chance.

    ``baskets`` has distinct (order_id, product_id) rows and is read several times, so
    it should be a saved table. Every pair counts, however rare.
    """
    pairs = product_pairs(baskets).groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders_together"))
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    for side in ("a", "b"):
        pairs = pairs.join(orders.select(F.col("product_id").alias(f"product_{side}"),
                                         F.col("_orders").alias(f"orders_{side}")), f"product_{side}")
    all_orders = dealt_by_order(baskets.select("order_id")).select(F.count_distinct("order_id")).scalar()
    lift = (F.col("orders_together").cast("double") * all_orders
            / (F.col("orders_a").cast("double") * F.col("orders_b")))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                        lift.alias("lift"))


def top_customers(per_customer: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` customers with the largest sales, ranked 1..n; ties by id.

    ``orderBy().limit()`` keeps the top ``n`` of every partition before
    merging, so no task sees more than ``n`` rows per partition; the ranking
    window then runs over those ``n`` rows only.
    """
    order = [F.desc("sales_amount"), F.asc("customer_id")]
    top = per_customer.filter(F.col("sales_amount").isNotNull()).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
        "customer_id", "sales_amount", "orders",
    )


def breakdown(detail: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Distinct orders, units and sales per group of the detail."""
    keys = list(keys)
    return dealt_by_order(detail, *keys).groupBy(*keys).agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("quantity").alias("units_sold"),
        F.sum("sales_amount").alias("total_sales"),
    )


def category_shares(summary: DataFrame) -> DataFrame:
    """Each summary row's share of its country's sales and its rank in the country.

    The window is partitioned by country over the summary, which holds one row
    per category, so each window partition is a handful of rows.
    """
    by_country = Window.partitionBy("country")
    ranked = Window.partitionBy("country").orderBy(F.desc_nulls_last("total_sales"))
    country_total = F.sum("total_sales").over(by_country)
    share = F.when(F.col("country_total") != 0,
                   F.col("total_sales").cast("double") / F.col("country_total").cast("double"))
    return (
        summary.select("country", "category", "total_sales",
                       country_total.cast("decimal(38,2)").alias("country_total"),
                       F.rank().over(ranked).alias("_rank"))
        .select("country", "category", "total_sales", "country_total",
                share.alias("share"),
                F.when(F.col("total_sales").isNotNull(), F.col("_rank")).cast("int")
                .alias("rank_in_country"))
    )


def order_overcount(detail: DataFrame, summary: DataFrame) -> DataFrame:
    """True distinct orders per country beside the summed per-category counts.

    Both sides are aggregated to one row per country before they are joined.
    """
    true_orders = dealt_by_order(detail, "country").groupBy("country").agg(
        F.count_distinct("order_id").alias("distinct_orders")).withColumnRenamed("country", "_c")
    summed = summary.groupBy("country").agg(
        F.sum("order_count").alias("summed_order_count")).withColumnRenamed("country", "_s")
    joined = true_orders.join(summed, F.col("_c").eqNullSafe(F.col("_s")), "left")
    summed_count = F.coalesce(F.col("summed_order_count"), F.lit(0).cast("bigint"))
    return joined.select(
        F.col("_c").alias("country"), "distinct_orders",
        summed_count.alias("summed_order_count"),
        F.greatest(summed_count - F.col("distinct_orders"), F.lit(0).cast("bigint"))
        .alias("overcount"),
    )


def _merge_slot() -> Column:
    return F.pmod(F.spark_partition_id(), F.lit(MERGE_SLOTS)).alias("_slot")


def approx_distinct(df: DataFrame, keys: Iterable[str], column: str, alias: str,
                    buckets: int = SKETCH_BUCKETS,
                    lg_entries: int = SKETCH_LG_ENTRIES) -> DataFrame:
    """Estimated distinct non-NULL values of ``column`` per group, as a double.

    Values are hashed into ``buckets`` disjoint buckets. Theta sketches are
    built per (group, bucket, merge slot), partially on the map side; the slots
    of a bucket are unioned, and the bucket estimates summed per group. The
    unions are exact set operations on the retained hashes, so the result does
    not depend on how rows are partitioned. Every group of ``df`` appears, with
    0 when all its values are NULL.
    """
    keys = list(keys)
    bucket = F.pmod(F.xxhash64(column), F.lit(buckets)).alias("_bucket")
    partial = df.groupBy(*keys, bucket, _merge_slot()).agg(
        F.theta_sketch_agg(column, lg_entries).alias("_sketch"))
    per_bucket = partial.groupBy(*keys, "_bucket").agg(
        F.theta_sketch_estimate(F.theta_union_agg("_sketch", lg_entries)).alias("_distinct"))
    return per_bucket.groupBy(*keys).agg(F.sum("_distinct").cast("double").alias(alias))


def approx_orders(detail: DataFrame,
                  keys: Iterable[str] = ("country", "category")) -> DataFrame:
    """Estimated distinct non-NULL order ids per group."""
    return approx_distinct(detail, keys, "order_id", "approx_orders")


def approx_customers(detail: DataFrame) -> DataFrame:
    """Estimated distinct buying customers per country."""
    return approx_distinct(detail, ["country"], "customer_id", "approx_customers")


def amount_quantiles(detail: DataFrame, k: int = QUANTILE_K) -> DataFrame:
    """Per country: the number of line amounts and their approximate median and
    90th percentile, each an actual amount whose rank is near ceil(q x n).

    Amounts are sketched as whole cents (so line amounts must stay under about
    9 x 10^16) in KLL sketches per (country, merge slot), partially on the map
    side; the slots are merged per country and the quantiles read from the
    merged sketch and turned back into decimal amounts.
    """
    cents = (F.col("sales_amount") * 100).cast("bigint").alias("_cents")
    amounts = detail.filter(F.col("sales_amount").isNotNull())
    partial = amounts.groupBy("country", _merge_slot()).agg(
        F.kll_sketch_agg_bigint(cents, k).alias("_sketch"))
    merged = partial.groupBy("country").agg(F.kll_merge_agg_bigint("_sketch", k).alias("_sketch"))
    q = F.kll_sketch_get_quantile_bigint("_sketch", F.array(F.lit(0.5), F.lit(0.9)))

    def amount(c: Column) -> Column:
        return (c.cast("decimal(21,0)") / F.lit(100)).cast(LINE_AMOUNT_TYPE)

    return merged.select(
        "country", F.kll_sketch_get_n_bigint("_sketch").cast("bigint").alias("n"), q.alias("_q"),
    ).select("country", "n", amount(F.col("_q")[0]).alias("p50"),
             amount(F.col("_q")[1]).alias("p90"))


def _cents(amount: str = "sales_amount") -> Column:
    return (F.col(amount) * 100).cast("bigint")


def summary_sketches(detail: DataFrame, keys: Iterable[str] = ("country", "category"),
                     buckets: int = SKETCH_BUCKETS, lg_entries: int = SKETCH_LG_ENTRIES,
                     k: int = QUANTILE_K) -> DataFrame:
    """Mergeable sketches of each group, one row per (group, order bucket).

    A line goes to the bucket of its order id's hash, so buckets hold disjoint
    orders. Each row keeps a theta sketch of the bucket's order ids and a KLL
    sketch of its line amounts in whole cents. Saved once, the rows answer the
    same figures for any coarser grouping (see :func:`rollup_sketches`) without
    reading the detail again. Partials are built per merge slot on the map side,
    as in :func:`approx_distinct`, so a hot group is never merged in one task.
    """
    keys = list(keys)
    bucket = F.pmod(F.xxhash64("order_id"), F.lit(buckets)).alias("bucket")
    partial = detail.groupBy(*keys, bucket, _merge_slot()).agg(
        F.theta_sketch_agg("order_id", lg_entries).alias("_orders"),
        F.kll_sketch_agg_bigint(_cents(), k).alias("_amounts"),
    )
    return partial.groupBy(*keys, "bucket").agg(
        F.theta_union_agg("_orders", lg_entries).alias("orders_sketch"),
        F.kll_merge_agg_bigint("_amounts", k).alias("amounts_sketch"),
    )


def rollup_sketches(sketches: DataFrame, keys: Iterable[str],
                    lg_entries: int = SKETCH_LG_ENTRIES, k: int = QUANTILE_K) -> DataFrame:
    """Estimated distinct orders, line-amount count, median and p90 per group
    of ``keys`` (a subset of the sketches' grouping, possibly empty), merged
    from saved :func:`summary_sketches` rows.

    Order sketches are unioned per bucket, since a group split finer may hold
    the same order in several finer groups, and the bucket estimates summed.
    Amount sketches are merged as they are: each line is in exactly one row.
    """
    keys = list(keys)
    per_bucket = sketches.groupBy(*keys, "bucket").agg(
        F.theta_sketch_estimate(F.theta_union_agg("orders_sketch", lg_entries)).alias("_orders"),
        F.kll_merge_agg_bigint("amounts_sketch", k).alias("_amounts"),
    )
    merged = per_bucket.groupBy(*keys).agg(
        F.sum("_orders").cast("double").alias("approx_orders"),
        F.kll_merge_agg_bigint("_amounts", k).alias("_amounts"),
    )
    n = F.kll_sketch_get_n_bigint("_amounts").cast("bigint")
    # An empty sketch (a group whose amounts are all NULL) has no quantiles.
    q = F.when(n > 0, F.kll_sketch_get_quantile_bigint(
        "_amounts", F.array(F.lit(0.5), F.lit(0.9))))

    def amount(c: Column) -> Column:
        return (c.cast("decimal(21,0)") / F.lit(100)).cast(LINE_AMOUNT_TYPE)

    return merged.select(*keys, "approx_orders", n.alias("n"), q.alias("_q")).select(
        *keys, "approx_orders", "n", amount(F.col("_q")[0]).alias("p50"),
        amount(F.col("_q")[1]).alias("p90"))
