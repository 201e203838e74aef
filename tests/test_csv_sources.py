"""Reading headered CSV exports: exact text, NULL versus empty, quoting."""

from __future__ import annotations

import tempfile

from lakemart.operators import mart
from lakemart.sources.load import load_sources, read_export

# A made-up export: padded and upper-cased countries, a name with a comma,
# quotes and a line break, an unquoted empty segment (NULL) and a quoted
# empty one (empty text), and an id with leading zeros.
CUSTOMERS_CSV = (
    'customer_id,customer_name,country,segment\n'
    'C0000000001,"Lima, Ana",France,Corporate\n'
    'C0000000002,"Bo ""the box"" Chen\nParis", France ,\n'
    'C0000000003,Cy Diaz,FRANCE,""\n'
    '0000000007,Côte Trading,Côte d\'Ivoire,Consumer\n'
)
PRODUCTS_CSV = (
    'product_id,product_name,category,unit_price\n'
    'P00000001,"Laptop, 14 inch",Laptops,"1,299.00"\n'
    'P00000002,Dock,Peripherals,249.00\n'
    'P00000003,Cable,Peripherals,""\n'
)
ORDERS_CSV = (
    'order_id,order_date,customer_id,product_id,quantity,status,ingested_at\n'
    'SO000000000001,2026-07-01,C0000000001,P00000002,2,Completed,2026-07-01T12:00:00.000000\n'
    'SO000000000002,2026-07-02,C0000000002,P00000002,1,Completed,2026-07-02T12:00:00.000000\n'
    'SO000000000003,2026-07-03,C0000000001,P00000002,,Completed,2026-07-03T12:00:00.000000\n'
)


def _folder(files: dict[str, str]) -> str:
    root = tempfile.mkdtemp(prefix="lakemart-csv-")
    for name, text in files.items():
        with open(f"{root}/{name}", "w", encoding="utf-8") as fh:
            fh.write(text)
    return root


def test_csv_text_is_kept_exactly(spark):
    root = _folder({"retail_customers.csv": CUSTOMERS_CSV})
    rows = [tuple(r) for r in read_export(spark, f"{root}/retail_customers.csv", "csv", multi_line=True).collect()]
    assert sorted(rows, key=lambda r: r[0]) == [
        ("0000000007", "Côte Trading", "Côte d'Ivoire", "Consumer"),
        ("C0000000001", "Lima, Ana", "France", "Corporate"),
        ("C0000000002", 'Bo "the box" Chen\nParis', " France ", None),
        ("C0000000003", "Cy Diaz", "FRANCE", ""),
    ]


def test_summary_from_csv_sources(spark):
    root = _folder({"retail_customers.csv": CUSTOMERS_CSV, "retail_products.csv": PRODUCTS_CSV,
                    "retail_orders.csv": ORDERS_CSV})
    sources = load_sources(spark, root, fmt="csv", multi_line=True)
    prices = {r["product_id"]: r["unit_price"] for r in sources.products.collect()}
    assert prices["P00000003"] is None and prices["P00000001"] is None
    assert str(prices["P00000002"]) == "249.00"
    # Only C0000000001 is exactly in France; its quantity-less line still counts as an order.
    summary = [tuple(r) for r in mart.sales_summary(mart.sales_detail(sources)).collect()]
    assert [(c, k, n, u, str(t), str(a)) for c, k, n, u, t, a in summary] == [
        ("France", "Peripherals", 2, 2, "498.00", "498.00")]


def test_single_line_csv_reads_the_same(spark):
    # The one-line-per-record read splits files by byte range; on an export
    # without embedded line breaks it must return the same rows.
    root = _folder({"retail_products.csv": PRODUCTS_CSV})
    whole = read_export(spark, f"{root}/retail_products.csv", "csv", multi_line=True)
    split = read_export(spark, f"{root}/retail_products.csv", "csv")
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, split.collect()))


def test_large_file_is_split_over_tasks(spark):
    lines = "".join(f"P{i:08d},Cable {i},Peripherals,{i}.50\n" for i in range(20_000))
    root = _folder({"retail_products.csv": "product_id,product_name,category,unit_price\n" + lines})
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "100k")
    try:
        rows = read_export(spark, f"{root}/retail_products.csv", "csv")
        assert rows.rdd.getNumPartitions() > 4
        assert rows.distinct().count() == 20_000
    finally:
        spark.conf.set(setting, before)
