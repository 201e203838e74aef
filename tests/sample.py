"""A tiny landed sample: 6 customers, 6 products and 12 order lines.

The rows are made up for the tests. Every value is text, as the exports land;
tests change single rows to build the edge cases they need.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakemart.sources.load import RawSources

CUSTOMER_SCHEMA = "customer_id string, customer_name string, country string, segment string"
PRODUCT_SCHEMA = "product_id string, product_name string, category string, unit_price string"
ORDER_SCHEMA = ("order_id string, order_date string, customer_id string, product_id string, "
                "quantity string, status string, ingested_at timestamp")

CUSTOMERS = [
    ("K10", "Orchid Bakery", "France", "Small Office"),
    ("K20", "Harbour School", "France", "Education"),
    ("K30", "Mira Solberg", "Norway", "Consumer"),
    ("K40", "Tilde Works", "Spain", "Corporate"),
    ("K50", "Town of Lagos", "Portugal", "Government"),
    ("K60", "Juno Press", "France", "Corporate"),
]

PRODUCTS = [
    ("M1", "Rain barrel", "Garden", "64.50"),
    ("M2", "Seed box", "Garden", "12"),
    ("M3", "Desk fan", "Office", "39.9"),
    ("M4", "Wall map", "Office", "18.25"),
    ("M5", "Day pack", "Travel", "75"),
    ("M6", "Rope", "Travel", "8.80"),
]

ORDERS = [
    ("L01", "2025-03-02", "K10", "M1", "4", "Completed"),
    ("L02", "2025-03-02", "K20", "M3", "5", "Completed"),
    ("L03", "2025-03-05", "K40", "M2", "10", "Completed"),
    ("L04", "2025-03-09", "K30", "M4", "2", "Completed"),
    ("L05", "2025-03-11", "K50", "M1", "1", "Completed"),
    ("L06", "2025-03-12", "K60", "M5", "3", "Completed"),
    ("L07", "2025-03-15", "K40", "M3", "2", "Completed"),
    ("L08", "2025-03-18", "K20", "M4", "6", "Completed"),
    ("L09", "2025-03-21", "K30", "M2", "7", "Completed"),
    ("L10", "2025-03-22", "K10", "M5", "1", "Returned"),
    ("L11", "2025-03-25", "K50", "M3", "8", "Open"),
    ("L12", "2025-03-28", "K60", "M2", "2", "Cancelled"),
]


def with_landing_time(orders: list[tuple]) -> list[tuple]:
    """Each line lands at noon of its order day, so none is late."""
    out = []
    for row in orders:
        day = row[1]
        try:
            landed = dt.datetime.fromisoformat(day) + dt.timedelta(hours=12)
        except (TypeError, ValueError):
            landed = dt.datetime(2025, 3, 1, 12)
        out.append((*row, landed))
    return out


def raw_sample(spark: SparkSession, customers=None, products=None, orders=None) -> RawSources:
    return RawSources(
        customers=spark.createDataFrame(CUSTOMERS if customers is None else customers,
                                        CUSTOMER_SCHEMA),
        products=spark.createDataFrame(PRODUCTS if products is None else products,
                                       PRODUCT_SCHEMA),
        orders=spark.createDataFrame(with_landing_time(ORDERS if orders is None else orders),
                                     ORDER_SCHEMA),
    )


ORDER_FIELDS = ("order_id", "order_date", "customer_id", "product_id", "quantity", "status")
CUSTOMER_FIELDS = ("customer_id", "customer_name", "country", "segment")
PRODUCT_FIELDS = ("product_id", "product_name", "category", "unit_price")


def replace(rows: list[tuple], fields: tuple[str, ...], key: str, **changes) -> list[tuple]:
    """The rows with the one whose first value is ``key`` changed by field name."""
    out = []
    for row in rows:
        if row[0] == key:
            row = list(row)
            for name, value in changes.items():
                row[fields.index(name)] = value
            row = tuple(row)
        out.append(row)
    return out


def as_dicts(df: DataFrame) -> list[dict]:
    return [r.asDict() for r in df.collect()]
