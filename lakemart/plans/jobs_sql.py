"""DuckDB SQL stating what the jobs in :mod:`lakemart.plans.jobs` return.

Each constant is a complete query over views named ``retail_orders``,
``retail_customers`` and ``retail_products`` (the landed tables). It is an
independent statement of the result, written the plain way a SQL engine
would compute it, and the tests compare each job with it. Decimal results
are cast to the job's types; the average is rounded half-up in whole cents.
"""

from __future__ import annotations

# Plain decimal numbers: optional sign, digits, optional fraction of digits.
_PLAIN = "'[+-]?[0-9]+([.][0-9]+)?'"


def _date(c: str) -> str:
    """Trimmed yyyy-MM-dd text naming a real day, as DATE; else NULL."""
    return (f"CASE WHEN regexp_full_match(trim({c}, ' '), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime(trim({c}, ' '), '%Y-%m-%d') AS DATE) END")


def _quantity(c: str) -> str:
    """Trimmed plain number truncated toward zero, as INTEGER; else NULL."""
    return (f"CASE WHEN regexp_full_match(trim({c}, ' '), {_PLAIN}) "
            f"THEN TRY_CAST(regexp_extract(trim({c}, ' '), '^([+-]?[0-9]+)', 1) AS INTEGER) END")


def _price(c: str) -> str:
    """Trimmed plain number rounded half-up to cents, as DECIMAL(12,2); else NULL."""
    return (f"CASE WHEN regexp_full_match(trim({c}, ' '), {_PLAIN}) "
            f"THEN TRY_CAST(trim({c}, ' ') AS DECIMAL(12,2)) END")


def _typed_orders(source: str, name: str = "typed_orders") -> str:
    return f"""
{name} AS (
  SELECT order_id, {_date('order_date')} AS order_date, customer_id, product_id,
         {_quantity('quantity')} AS quantity, status, ingested_at
  FROM {source}
)"""


TYPED_ORDERS = _typed_orders("retail_orders")

TYPED_PRODUCTS = f"""
typed_products AS (
  SELECT product_id, product_name, category, {_price('unit_price')} AS unit_price
  FROM retail_products
)"""


def _detail(name: str, countries: tuple[str, ...] | None, orders: str = "typed_orders") -> str:
    scope = ""
    if countries is not None:
        scope = "AND c.country IN (" + ", ".join(f"'{c}'" for c in countries) + ")"
    return f"""
{name} AS (
  SELECT o.order_id, o.order_date, o.customer_id, c.customer_name, c.country, c.segment,
         o.product_id, p.product_name, p.category, o.quantity, p.unit_price,
         CAST(o.quantity * p.unit_price AS DECIMAL(23,2)) AS sales_amount
  FROM {orders} o
  JOIN retail_customers c ON o.customer_id = c.customer_id
  JOIN typed_products p ON o.product_id = p.product_id
  WHERE o.status = 'Completed' {scope}
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


def _avg_cents(x: str) -> str:
    """Mean of x rounded half-up to cents, exact."""
    return (
        f"CAST(CAST((CASE WHEN SUM({x}) < 0 THEN -1 ELSE 1 END) * "
        f"((2 * ABS(CAST(SUM({x}) * 100 AS HUGEINT)) + COUNT({x})) // "
        f"NULLIF(2 * COUNT({x}), 0)) AS DECIMAL(24,0)) * 0.01 AS DECIMAL(24,2))"
    )


def _summary(detail: str, with_average: bool) -> str:
    avg = f", {_avg_cents('sales_amount')} AS avg_order_value" if with_average else ""
    return f"""
SELECT country, category,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count,
       CAST(SUM(quantity) AS BIGINT) AS units_sold,
       CAST(SUM(sales_amount) AS DECIMAL(34,2)) AS total_sales{avg}
FROM {detail} GROUP BY country, category"""


_FRANCE = ("France",)
_BASE = _with(TYPED_ORDERS, TYPED_PRODUCTS, _detail("detail", _FRANCE))
_BASE_ALL = _with(TYPED_ORDERS, TYPED_PRODUCTS, _detail("detail", None))
_UNSCOPED_SUMMARY = f"summary AS ({_summary('detail', False)})"

LOAD_ORDERS = _with(TYPED_ORDERS) + """
SELECT order_id, order_date, customer_id, product_id, quantity, status FROM typed_orders"""

LOAD_PRODUCTS = _with(TYPED_PRODUCTS) + "\nSELECT * FROM typed_products"

SOURCE_TYPE_ERRORS = f"""
WITH cells AS (
  SELECT 'retail_orders' AS table_name, 'order_date' AS column_name, order_date AS text,
         {_date('order_date')} IS NULL AS untyped
  FROM retail_orders
  UNION ALL
  SELECT 'retail_orders', 'quantity', quantity, {_quantity('quantity')} IS NULL FROM retail_orders
  UNION ALL
  SELECT 'retail_products', 'unit_price', unit_price, {_price('unit_price')} IS NULL
  FROM retail_products
)
SELECT table_name, column_name,
       CAST(COUNT(*) AS BIGINT) AS total_rows,
       CAST(COUNT(*) FILTER (WHERE text IS NULL) AS BIGINT) AS null_values,
       CAST(COUNT(*) FILTER (WHERE text IS NOT NULL AND untyped) AS BIGINT) AS bad_values,
       CAST(COUNT(DISTINCT text) FILTER (WHERE text IS NOT NULL AND untyped) AS BIGINT)
         AS distinct_bad
FROM cells GROUP BY table_name, column_name"""

ORDERS_IN_SCOPE = _with(TYPED_ORDERS) + """
SELECT order_id, order_date, customer_id, product_id, quantity, status
FROM typed_orders o
WHERE status = 'Completed'
  AND EXISTS (SELECT 1 FROM retail_customers c
              WHERE c.customer_id = o.customer_id AND c.country IN ('France'))"""

SALES_DETAIL = _BASE + "\nSELECT * FROM detail"

SALES_SUMMARY = _BASE + _summary("detail", True)

BUILD_SALES_MART = SALES_SUMMARY

SALES_MART_UNSCOPED = _BASE_ALL + _summary("detail", False)

# The all-country detail, which the breakdowns and the approximate aggregates read.
UNSCOPED_DETAIL = _BASE_ALL + "\nSELECT * FROM detail"

SALES_MART_TWO_COUNTRIES = _with(
    TYPED_ORDERS, TYPED_PRODUCTS, _detail("detail", ("France", "Spain"))
) + _summary("detail", False)

SUMMARY_SCHEMA_UPGRADE = SALES_SUMMARY


def _python_list(column: str, table: str) -> str:
    """Sorted distinct non-NULL texts as a Python list literal, None last."""
    item = (f"CASE WHEN contains({column}, '''') AND NOT contains({column}, '\"') "
            f"THEN '\"' || {column} || '\"' ELSE '''' || {column} || '''' END")
    return (
        f"(SELECT '[' || COALESCE(string_agg({item}, ', ' ORDER BY {column}), '') "
        f"|| CASE WHEN (SELECT COUNT(*) FROM {table} WHERE {column} IS NULL) > 0 "
        f"THEN CASE WHEN COUNT(*) > 0 THEN ', None' ELSE 'None' END ELSE '' END || ']' "
        f"FROM (SELECT DISTINCT {column} FROM {table} WHERE {column} IS NOT NULL))"
    )


_CHECK_MEASURES = """
measures AS (
  SELECT (SELECT COUNT(*) FROM detail) AS detail_rows,
         (SELECT COUNT(*) FROM summary) AS summary_rows,
         (SELECT COUNT(*) FROM detail WHERE order_id IS NULL) AS null_ids,
         (SELECT COUNT(*) FROM detail WHERE sales_amount <= 0) AS non_positive,
         (SELECT CAST(SUM(quantity) AS BIGINT) FROM detail) AS detail_units,
         (SELECT CAST(SUM(units_sold) AS BIGINT) FROM summary) AS summary_units
)"""

_FIRST_FOUR_CHECKS = """
SELECT 'detail_has_rows' AS check_name, detail_rows > 0 AS passed,
       CAST(detail_rows AS VARCHAR) AS observed_value FROM measures
UNION ALL SELECT 'summary_has_rows', summary_rows > 0, CAST(summary_rows AS VARCHAR) FROM measures
UNION ALL SELECT 'no_null_order_ids', null_ids = 0, CAST(null_ids AS VARCHAR) FROM measures
UNION ALL SELECT 'sales_are_positive', non_positive = 0, CAST(non_positive AS VARCHAR)
FROM measures"""


def validation(countries: tuple[str, ...], with_average: bool = True) -> str:
    expected = "[" + ", ".join(f"'{c}'" for c in sorted(countries)) + "]"
    expected = "'" + expected.replace("'", "''") + "'"
    return _with(TYPED_ORDERS, TYPED_PRODUCTS, _detail("detail", countries),
                 f"summary AS ({_summary('detail', with_average)})", _CHECK_MEASURES) + _FIRST_FOUR_CHECKS + f"""
UNION ALL
SELECT 'units_match_between_tables', detail_units IS NOT DISTINCT FROM summary_units,
       'detail=' || COALESCE(CAST(detail_units AS VARCHAR), 'None') || ', summary='
       || COALESCE(CAST(summary_units AS VARCHAR), 'None') FROM measures
UNION ALL
SELECT 'only_expected_countries', {_python_list('country', 'detail')} = {expected}
         AND (SELECT COUNT(*) FROM detail WHERE country IS NULL) = 0,
       {_python_list('country', 'detail')}"""


VALIDATE_SALES_MART = validation(_FRANCE)

VALIDATE_UNSCOPED_MART = _with(
    TYPED_ORDERS, TYPED_PRODUCTS, _detail("detail", None),
    f"summary AS ({_summary('detail', False)})", _CHECK_MEASURES,
) + _FIRST_FOUR_CHECKS + """
UNION ALL
SELECT 'only_completed_orders_loaded', detail_rows = 9, CAST(detail_rows AS VARCHAR)
FROM measures"""

# The changed-rule validation: the shipped checks on the France-and-Spain mart
# (three measures), plus the detail row count predicted from key counts.
_TWO = ("France", "Spain")
VALIDATE_TWO_COUNTRY_MART = validation(_TWO, with_average=False) + """
UNION ALL
SELECT 'only_completed_orders_loaded',
       detail_rows = (
         SELECT COALESCE(SUM(l.n * c.n * p.n), 0)
         FROM (SELECT customer_id, product_id, COUNT(*) AS n FROM retail_orders
               WHERE status = 'Completed' GROUP BY customer_id, product_id) l
         JOIN (SELECT customer_id, COUNT(*) AS n FROM retail_customers
               WHERE country IN ('France', 'Spain') GROUP BY customer_id) c
           ON l.customer_id = c.customer_id
         JOIN (SELECT product_id, COUNT(*) AS n FROM retail_products GROUP BY product_id) p
           ON l.product_id = p.product_id),
       CAST(detail_rows AS VARCHAR)
FROM measures"""

STAGE_BUILD = VALIDATE_SALES_MART

FAILED_CHECKS = f"SELECT * FROM ({VALIDATE_SALES_MART}) WHERE NOT passed"

NULL_ORDER_ID_ROWS = _BASE + "\nSELECT * FROM detail WHERE order_id IS NULL"

NON_POSITIVE_SALES_ROWS = _BASE + "\nSELECT * FROM detail WHERE sales_amount <= 0"

SCOPE_CHANGE_AUDIT = _with(
    TYPED_ORDERS, TYPED_PRODUCTS, _detail("before_d", None), _detail("after_d", ("France", "Spain")),
) + """,
b AS (SELECT country, COUNT(*) AS n FROM before_d GROUP BY country),
a AS (SELECT country, COUNT(*) AS n FROM after_d GROUP BY country)
SELECT COALESCE(b.country, a.country) AS country,
       CAST(COALESCE(b.n, 0) AS BIGINT) AS rows_before,
       CAST(COALESCE(a.n, 0) AS BIGINT) AS rows_after,
       CASE WHEN COALESCE(a.n, 0) = 0 THEN 'removed'
            WHEN COALESCE(b.n, 0) = 0 THEN 'added' ELSE 'kept' END AS change
FROM b FULL OUTER JOIN a ON b.country IS NOT DISTINCT FROM a.country"""

SUMMARY_CHANGE_AUDIT = _with(
    TYPED_ORDERS, TYPED_PRODUCTS, _detail("old_d", None), _detail("new_d", ("France", "Spain")),
    f"old_s AS ({_summary('old_d', False)})", f"new_s AS ({_summary('new_d', False)})",
) + """
SELECT COALESCE(o.country, n.country) AS country, COALESCE(o.category, n.category) AS category,
       o.total_sales AS old_total, n.total_sales AS new_total,
       COALESCE(o.order_count, 0) AS old_orders, COALESCE(n.order_count, 0) AS new_orders,
       CASE WHEN n.present IS NULL THEN 'removed'
            WHEN o.present IS NULL THEN 'added'
            WHEN o.total_sales IS DISTINCT FROM n.total_sales
                 OR o.order_count <> n.order_count THEN 'changed'
            ELSE 'same' END AS status
FROM (SELECT *, TRUE AS present FROM old_s) o
FULL OUTER JOIN (SELECT *, TRUE AS present FROM new_s) n
  ON o.country IS NOT DISTINCT FROM n.country AND o.category IS NOT DISTINCT FROM n.category"""

SOURCE_TO_MART_RECONCILIATION = _with(TYPED_ORDERS, TYPED_PRODUCTS, _detail("detail", _FRANCE)) + """,
judged AS (
  SELECT CASE
           WHEN o.status IS DISTINCT FROM 'Completed' THEN 'not_completed'
           WHEN NOT EXISTS (SELECT 1 FROM retail_customers c WHERE c.customer_id = o.customer_id)
             THEN 'no_customer'
           WHEN NOT EXISTS (SELECT 1 FROM retail_customers c
                            WHERE c.customer_id = o.customer_id AND c.country = 'France')
             THEN 'out_of_scope'
           WHEN NOT EXISTS (SELECT 1 FROM retail_products p WHERE p.product_id = o.product_id)
             THEN 'no_product'
           ELSE 'loaded' END AS fate
  FROM retail_orders o
)
SELECT fate, CAST(COUNT(*) AS BIGINT) AS order_lines,
       CAST(CASE WHEN fate = 'loaded' THEN (SELECT COUNT(*) FROM detail) ELSE 0 END AS BIGINT)
         AS detail_rows
FROM judged GROUP BY fate"""

DUPLICATE_CUSTOMER_KEYS = """
SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS record_count,
       CAST(COUNT(DISTINCT (customer_id, customer_name, country, segment)) AS BIGINT)
         AS distinct_records,
       CAST(COUNT(DISTINCT country) AS BIGINT) AS distinct_countries,
       bool_or(country IS NULL) AS has_null_country
FROM retail_customers GROUP BY customer_id HAVING COUNT(*) > 1"""

DUPLICATE_PRODUCT_KEYS = f"""
SELECT product_id, CAST(COUNT(*) AS BIGINT) AS record_count,
       CAST(COUNT(DISTINCT (product_id, product_name, category, unit_price)) AS BIGINT)
         AS distinct_records,
       CAST(COUNT(DISTINCT {_price('unit_price')}) AS BIGINT) AS distinct_prices,
       MIN({_price('unit_price')}) AS min_price, MAX({_price('unit_price')}) AS max_price
FROM retail_products GROUP BY product_id HAVING COUNT(*) > 1"""

DUPLICATE_ORDER_LINES = """
SELECT order_id, order_date, customer_id, product_id, quantity, status, ingested_at,
       CAST(COUNT(*) AS BIGINT) AS copies
FROM retail_orders
GROUP BY order_id, order_date, customer_id, product_id, quantity, status, ingested_at
HAVING COUNT(*) > 1"""

STATUS_VALUE_PROFILE = """
SELECT status, CAST(COUNT(*) AS BIGINT) AS order_lines, lower(trim(status, ' ')) AS folded,
       COALESCE(status = 'Completed', FALSE) AS counts_as_completed
FROM retail_orders GROUP BY status"""

COUNTRY_VALUE_PROFILE = """
SELECT country, CAST(COUNT(*) AS BIGINT) AS customer_rows,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customer_ids,
       lower(trim(country, ' ')) AS folded, COALESCE(country = 'France', FALSE) AS in_scope
FROM retail_customers GROUP BY country"""


def _null_rows(table: str, columns: tuple[str, ...], text: bool = True) -> str:
    parts = []
    for c in columns:
        blank = f"COUNT(*) FILTER (WHERE trim({c}, ' ') = '')" if text and c != "ingested_at" else "0"
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
            f"CAST(COUNT(*) AS BIGINT) AS total_rows, "
            f"CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_values, "
            f"CAST({blank} AS BIGINT) AS blank_values FROM {table}"
        )
    return "\nUNION ALL ".join(parts)


SOURCE_NULL_PROFILE = "\nUNION ALL ".join([
    _null_rows("retail_orders", ("order_id", "order_date", "customer_id", "product_id",
                                 "quantity", "status", "ingested_at")),
    _null_rows("retail_customers", ("customer_id", "customer_name", "country", "segment")),
    _null_rows("retail_products", ("product_id", "product_name", "category", "unit_price")),
])

UNMATCHED_ORDER_KEYS = """
WITH completed AS (SELECT * FROM retail_orders WHERE status = 'Completed')
SELECT 'customer' AS key_type, customer_id AS key_value, CAST(COUNT(*) AS BIGINT) AS order_lines,
       COALESCE(upper(trim(customer_id, ' ')) IN (SELECT customer_id FROM retail_customers
                                                   WHERE customer_id IS NOT NULL), FALSE)
         AS fixable
FROM completed o
WHERE NOT EXISTS (SELECT 1 FROM retail_customers c WHERE c.customer_id = o.customer_id)
GROUP BY customer_id
UNION ALL
SELECT 'product', product_id, CAST(COUNT(*) AS BIGINT),
       COALESCE(upper(trim(product_id, ' ')) IN (SELECT product_id FROM retail_products
                                                  WHERE product_id IS NOT NULL), FALSE)
FROM completed o
WHERE NOT EXISTS (SELECT 1 FROM retail_products p WHERE p.product_id = o.product_id)
GROUP BY product_id"""

LATE_ORDER_LINES = _with(TYPED_ORDERS) + """
SELECT order_date, CAST(COUNT(*) AS BIGINT) AS order_lines,
       CAST(COUNT(*) FILTER (WHERE ingested_at > CAST(order_date AS TIMESTAMP) + INTERVAL 72 HOUR)
            AS BIGINT) AS late_lines,
       MAX(ingested_at) AS last_ingested_at
FROM typed_orders WHERE order_date IS NOT NULL GROUP BY order_date"""

_UNSCOPED = _with(TYPED_ORDERS, TYPED_PRODUCTS, _detail("detail", None), _UNSCOPED_SUMMARY)

REPORT_TOTAL_SALES = _UNSCOPED + """
SELECT CAST(SUM(total_sales) AS DECIMAL(38,2)) AS total_sales FROM summary"""

REPORT_SALES_BY_COUNTRY = _UNSCOPED + """
SELECT country, CAST(SUM(total_sales) AS DECIMAL(38,2)) AS total_sales
FROM summary GROUP BY country ORDER BY total_sales DESC NULLS LAST"""

REPORT_SALES_BY_CATEGORY = _UNSCOPED + """
SELECT category, CAST(SUM(total_sales) AS DECIMAL(38,2)) AS total_sales
FROM summary GROUP BY category ORDER BY total_sales DESC NULLS LAST"""

REPORT_SLICERS = _UNSCOPED + """,
kept AS (SELECT * FROM summary WHERE country IN ('France', 'Spain')
                                 AND category IN ('Laptops', 'Monitors'))
SELECT 'card' AS visual, CAST(NULL AS VARCHAR) AS member,
       CAST(SUM(total_sales) AS DECIMAL(38,2)) AS total_sales FROM kept
UNION ALL SELECT 'country', country, CAST(SUM(total_sales) AS DECIMAL(38,2))
FROM kept GROUP BY country
UNION ALL SELECT 'category', category, CAST(SUM(total_sales) AS DECIMAL(38,2))
FROM kept GROUP BY category"""

REPORT_MEASURE_FILTER = _UNSCOPED + """,
by_country AS (SELECT country, CAST(SUM(total_sales) AS DECIMAL(38,2)) AS total_sales
               FROM summary GROUP BY country)
SELECT country, total_sales FROM by_country
WHERE total_sales * 20 >= (SELECT SUM(total_sales) FROM summary)
ORDER BY total_sales DESC"""

REPORT_CROSS_FILTER = _UNSCOPED + """
SELECT 'card' AS visual, CAST(NULL AS VARCHAR) AS member,
       CAST(SUM(total_sales) AS DECIMAL(38,2)) AS total_sales
FROM summary WHERE country = 'France'
UNION ALL SELECT 'country', country, CAST(SUM(total_sales) AS DECIMAL(38,2))
FROM summary GROUP BY country
UNION ALL SELECT 'category', category, CAST(SUM(total_sales) AS DECIMAL(38,2))
FROM summary WHERE country = 'France' GROUP BY category"""

MODEL_SUMMARY_TOTALS = _UNSCOPED + """
SELECT country, CAST(SUM(order_count) AS BIGINT) AS order_count,
       CAST(SUM(units_sold) AS BIGINT) AS units_sold,
       CAST(SUM(total_sales) AS DECIMAL(38,2)) AS total_sales
FROM summary GROUP BY country"""

MODEL_DETAIL_TOTALS = _BASE_ALL + """
SELECT segment, CAST(SUM(quantity) AS BIGINT) AS quantity,
       CAST(SUM(unit_price) AS DECIMAL(22,2)) AS unit_price,
       CAST(SUM(sales_amount) AS DECIMAL(33,2)) AS sales_amount
FROM detail GROUP BY segment"""

MODEL_VIEW_SUMMARY = _BASE + f"""
SELECT country, category, order_count, units_sold, CAST(total_sales AS DOUBLE) AS total_sales
FROM ({_summary('detail', True)})"""

MODEL_VIEW_DETAIL = _BASE + """
SELECT order_id, CAST(order_date AS TIMESTAMP) AS order_date, customer_id, customer_name,
       country, segment, product_id, product_name, category, CAST(quantity AS BIGINT) AS quantity,
       unit_price, CAST(sales_amount AS DOUBLE) AS sales_amount
FROM detail"""

REPORT_EXPORT = _UNSCOPED + """
SELECT country, CAST(CAST(SUM(total_sales) AS DECIMAL(38,2)) AS VARCHAR) AS total_sales
FROM summary GROUP BY country"""

FORMATTED_DETAIL = _BASE + """
SELECT order_id, strftime(order_date, '%-m/%-d/%Y') AS order_date, customer_id, customer_name,
       country, segment, product_id, product_name, category,
       CAST(quantity AS VARCHAR) AS quantity,
       CASE WHEN unit_price IS NULL THEN NULL
            ELSE (CASE WHEN unit_price < 0 THEN '(' ELSE '' END) || '$'
                 || regexp_replace(regexp_replace(format('{:,.2f}', ABS(unit_price)),
                                                  '0+$', ''), '[.]$', '')
                 || (CASE WHEN unit_price < 0 THEN ')' ELSE '' END) END AS unit_price,
       sales_amount
FROM detail"""

DETAIL_TOTALS_BY_DATE = _BASE_ALL + """
SELECT order_date, CAST(COUNT(*) AS BIGINT) AS detail_rows,
       CAST(SUM(quantity) AS BIGINT) AS quantity,
       CAST(SUM(sales_amount) AS DECIMAL(33,2)) AS sales_amount
FROM detail GROUP BY order_date"""

DETAIL_TOTALS_BY_CUSTOMER = _BASE_ALL + """
SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS detail_rows,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(SUM(quantity) AS BIGINT) AS quantity,
       CAST(SUM(sales_amount) AS DECIMAL(33,2)) AS sales_amount
FROM detail GROUP BY customer_id"""

TOP_CUSTOMERS_BY_SALES = f"""
SELECT CAST(row_number() OVER (ORDER BY sales_amount DESC, customer_id) AS INTEGER) AS rank_no,
       customer_id, sales_amount, orders
FROM ({DETAIL_TOTALS_BY_CUSTOMER}) WHERE sales_amount IS NOT NULL
ORDER BY rank_no LIMIT 20"""

DETAIL_TOTALS_BY_PRODUCT = _BASE_ALL + """
SELECT product_id, CAST(COUNT(*) AS BIGINT) AS detail_rows,
       CAST(SUM(quantity) AS BIGINT) AS quantity,
       CAST(SUM(sales_amount) AS DECIMAL(33,2)) AS sales_amount
FROM detail GROUP BY product_id"""

SALES_BY_COUNTRY_SEGMENT = _BASE_ALL + """
SELECT country, segment, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count,
       CAST(SUM(quantity) AS BIGINT) AS units_sold,
       CAST(SUM(sales_amount) AS DECIMAL(33,2)) AS total_sales
FROM detail GROUP BY country, segment"""

CATEGORY_SHARE_BY_COUNTRY = _UNSCOPED + """
SELECT s.country, s.category, s.total_sales,
       CAST(t.country_total AS DECIMAL(38,2)) AS country_total,
       CASE WHEN t.country_total <> 0
            THEN CAST(s.total_sales AS DOUBLE) / CAST(t.country_total AS DOUBLE) END AS share,
       CASE WHEN s.total_sales IS NOT NULL THEN CAST(1 + (
         SELECT COUNT(*) FROM summary x
         WHERE x.country IS NOT DISTINCT FROM s.country AND x.total_sales > s.total_sales)
         AS INTEGER) END AS rank_in_country
FROM summary s
JOIN (SELECT country, SUM(total_sales) AS country_total FROM summary GROUP BY country) t
  ON s.country IS NOT DISTINCT FROM t.country"""

COUNTRY_ORDER_COUNTS = _UNSCOPED + """
SELECT d.country, d.distinct_orders, CAST(COALESCE(s.summed, 0) AS BIGINT) AS summed_order_count,
       CAST(GREATEST(COALESCE(s.summed, 0) - d.distinct_orders, 0) AS BIGINT) AS overcount
FROM (SELECT country, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS distinct_orders
      FROM detail GROUP BY country) d
LEFT JOIN (SELECT country, SUM(order_count) AS summed FROM summary GROUP BY country) s
  ON d.country IS NOT DISTINCT FROM s.country"""

STREAMING_SALES_SUMMARY = SALES_SUMMARY

STREAMING_DETAIL_APPEND = SALES_DETAIL

STREAMING_DAILY_SALES = _with(TYPED_ORDERS, TYPED_PRODUCTS) + """,
detail AS (
  SELECT o.order_date, o.ingested_at, CAST(o.quantity * p.unit_price AS DECIMAL(23,2)) AS amount
  FROM typed_orders o
  JOIN retail_customers c ON o.customer_id = c.customer_id
  JOIN typed_products p ON o.product_id = p.product_id
  WHERE o.status = 'Completed' AND c.country = 'France' AND o.order_date IS NOT NULL
    AND o.ingested_at <= CAST(o.order_date AS TIMESTAMP) + INTERVAL 72 HOUR
)
SELECT order_date, CAST(COUNT(*) AS BIGINT) AS detail_rows,
       CAST(SUM(amount) AS DECIMAL(33,2)) AS sales_amount
FROM detail GROUP BY order_date"""

INGEST_ORDERS_STREAM = f"""
WITH flagged AS (
  SELECT *, (order_date IS NOT NULL AND {_date('order_date')} IS NULL) AS bad_date,
         (quantity IS NOT NULL AND {_quantity('quantity')} IS NULL) AS bad_qty
  FROM retail_orders
)
SELECT order_id, order_date, customer_id, product_id, quantity, status, ingested_at,
       CASE WHEN bad_date AND bad_qty THEN 'order_date,quantity'
            WHEN bad_date THEN 'order_date' ELSE 'quantity' END AS reason
FROM flagged WHERE bad_date OR bad_qty"""


def _clean(c: str) -> str:
    return f"NULLIF(upper(trim({c}, ' ')), '') AS {c}"


CLEANED_SALES_MART = f"""
WITH clean_orders AS (
  SELECT DISTINCT {_clean('order_id')}, {_date('order_date')} AS typed_date,
         {_clean('customer_id')}, {_clean('product_id')}, {_quantity('quantity')} AS quantity,
         {_clean('status')}, ingested_at
  FROM retail_orders
), all_customers AS (
  SELECT DISTINCT {_clean('customer_id')}, {_clean('customer_name')}, {_clean('country')},
         {_clean('segment')}
  FROM retail_customers
), all_products AS (
  SELECT DISTINCT {_clean('product_id')}, {_clean('product_name')}, {_clean('category')},
         {_price('unit_price')} AS unit_price
  FROM retail_products
), detail AS (
  SELECT c.country, p.category, o.order_id, o.quantity,
         CAST(o.quantity * p.unit_price AS DECIMAL(23,2)) AS sales_amount
  FROM clean_orders o
  JOIN (SELECT * FROM all_customers QUALIFY COUNT(*) OVER (PARTITION BY customer_id) = 1) c
    ON o.customer_id = c.customer_id
  JOIN (SELECT * FROM all_products QUALIFY COUNT(*) OVER (PARTITION BY product_id) = 1) p
    ON o.product_id = p.product_id
  WHERE o.status = 'COMPLETED' AND c.country = 'FRANCE'
)""" + _summary("detail", True)

CUSTOMER_RETENTION = _BASE_ALL + """,
active AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_date) AS month
  FROM detail WHERE order_date IS NOT NULL
), cohorts AS (
  SELECT customer_id, MIN(month) AS cohort_month FROM active GROUP BY customer_id
), sizes AS (
  SELECT cohort_month, COUNT(*) AS n FROM cohorts GROUP BY cohort_month
)
SELECT CAST(cohort_month AS DATE) AS cohort_month,
       CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_after,
       COUNT(*) AS active_customers, ANY_VALUE(n) AS cohort_customers,
       COUNT(*) / ANY_VALUE(n) AS retention
FROM active JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month"""

PRODUCTS_BOUGHT_TOGETHER = _BASE_ALL + """,
baskets AS (SELECT DISTINCT order_id, product_id FROM detail WHERE order_id IS NOT NULL),
counts AS (SELECT product_id, COUNT(*) AS n FROM baskets GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS n
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY ALL
)
SELECT product_a, product_b, pairs.n AS orders_together, a.n AS orders_a, b.n AS orders_b,
       pairs.n * (SELECT COUNT(DISTINCT order_id) FROM baskets) / (a.n * b.n) AS lift
FROM pairs JOIN counts a ON a.product_id = product_a JOIN counts b ON b.product_id = product_b"""

_LATEST_FIRST = ", ".join(f"{c} DESC NULLS LAST" for c in (
    "ingested_at", "order_date", "customer_id", "product_id", "quantity", "status"))
_OLDEST_FIRST = _LATEST_FIRST.replace("DESC NULLS LAST", "NULLS FIRST")
_BOTH_LANDINGS = "(SELECT * FROM order_landing_1 UNION ALL SELECT * FROM order_landing_2)"


def _current(name: str, source: str) -> str:
    """The last landed version of every numbered line, and how many rows landed for it."""
    return f"""
{name} AS (
  SELECT *, COUNT(*) OVER (PARTITION BY order_id, line_number) AS landed_rows FROM {source}
  WHERE order_id IS NOT NULL AND line_number IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id, line_number ORDER BY {_LATEST_FIRST}) = 1
)"""


INCREMENTAL_MART_REFRESH = _with(
    _current("lines", _BOTH_LANDINGS), _typed_orders("lines"), TYPED_PRODUCTS,
    _detail("detail", _FRANCE)) + _summary("detail", True)

RESTATED_DAILY_SALES = _with(
    _current("old_lines", "order_landing_1"), _typed_orders("old_lines", "old_orders"),
    _current("new_lines", _BOTH_LANDINGS), _typed_orders("new_lines", "new_orders"),
    TYPED_PRODUCTS, _detail("old_detail", _FRANCE, "old_orders"),
    _detail("new_detail", _FRANCE, "new_orders")) + """,
days AS (
  SELECT order_date, COUNT(*) FILTER (WHERE old) AS rows_before,
         COUNT(*) FILTER (WHERE NOT old) AS rows_after,
         CAST(SUM(sales_amount) FILTER (WHERE old) AS DECIMAL(33,2)) AS sales_before,
         CAST(SUM(sales_amount) FILTER (WHERE NOT old) AS DECIMAL(33,2)) AS sales_after
  FROM (SELECT *, true AS old FROM old_detail UNION ALL SELECT *, false FROM new_detail)
  GROUP BY order_date
)
SELECT *, rows_before > 0 AND (rows_before <> rows_after
                               OR sales_before IS DISTINCT FROM sales_after) AS restated
FROM days"""

STREAMING_CURRENT_LINES = _with(_current("lines", _BOTH_LANDINGS)) + f"""
SELECT order_id, line_number, {_date('order_date')} AS order_date, customer_id, product_id,
       {_quantity('quantity')} AS quantity, status, landed_rows, ingested_at
FROM lines"""

CUSTOMER_VALUE_SCORES = _BASE_ALL + """,
customers AS (
  SELECT customer_id, MAX(order_date) AS last_order_date, COUNT(DISTINCT order_id) AS orders,
         CAST(SUM(sales_amount) AS DECIMAL(33,2)) AS sales_amount
  FROM detail GROUP BY customer_id
), places AS (
  SELECT *, COUNT(*) OVER () AS n,
         RANK() OVER (ORDER BY last_order_date NULLS FIRST) - 1 AS staler,
         RANK() OVER (ORDER BY orders NULLS FIRST) - 1 AS rarer,
         RANK() OVER (ORDER BY sales_amount NULLS FIRST) - 1 AS smaller
  FROM customers
)
SELECT customer_id, last_order_date, orders, sales_amount,
       CAST(1 + 5 * staler // n AS INTEGER) AS recency_score,
       CAST(1 + 5 * rarer // n AS INTEGER) AS frequency_score,
       CAST(1 + 5 * smaller // n AS INTEGER) AS spend_score
FROM places"""

SALES_CUBE = _BASE_ALL + """,
months AS (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS order_month FROM detail)
SELECT concat_ws(',', CASE WHEN GROUPING(order_month) = 0 THEN 'order_month' END,
                 CASE WHEN GROUPING(country) = 0 THEN 'country' END,
                 CASE WHEN GROUPING(category) = 0 THEN 'category' END,
                 CASE WHEN GROUPING(segment) = 0 THEN 'segment' END) AS level,
       order_month, country, category, segment, COUNT(DISTINCT order_id) AS order_count,
       COUNT(DISTINCT customer_id) AS customer_count, CAST(SUM(quantity) AS BIGINT) AS units_sold,
       CAST(SUM(sales_amount) AS DECIMAL(33,2)) AS total_sales
FROM months GROUP BY CUBE (order_month, country, category, segment)"""

ORDER_STATUS_CHANGES = f"""
WITH named AS (
  SELECT *, lower(trim(status, ' ')) AS name FROM {_BOTH_LANDINGS}
  WHERE order_id IS NOT NULL AND line_number IS NOT NULL AND status IS NOT NULL
), neighbours AS (
  SELECT *, LAG(name) OVER line AS before FROM named
  WINDOW line AS (PARTITION BY order_id, line_number ORDER BY {_OLDEST_FIRST})
), moves AS (
  SELECT name AS from_status, LEAD(name) OVER line AS to_status,
         date_diff('microsecond', ingested_at, LEAD(ingested_at) OVER line) AS lasted
  FROM neighbours WHERE name IS DISTINCT FROM before
  WINDOW line AS (PARTITION BY order_id, line_number ORDER BY {_OLDEST_FIRST})
)
SELECT from_status, to_status, COUNT(*) AS stays,
       quantile_disc(lasted, 0.5) / 86400000000.0::DOUBLE AS median_days
FROM moves GROUP BY from_status, to_status"""

# Every month's lines are picked anew from all rows known by then.
SALES_AS_KNOWN_BY_MONTH = _with(TYPED_PRODUCTS) + f""",
rows AS (
  SELECT *, CAST(date_trunc('month', ingested_at) AS DATE) AS landed FROM {_BOTH_LANDINGS}
), months AS (
  SELECT CAST(unnest(generate_series(MIN(landed), MAX(landed), INTERVAL 1 MONTH)) AS DATE)
         AS known_month FROM rows
), lines AS (
  SELECT * FROM rows JOIN months ON landed <= known_month
  WHERE order_id IS NOT NULL AND line_number IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY known_month, order_id, line_number
                             ORDER BY {_LATEST_FIRST}) = 1
), sold AS (
  SELECT known_month, CAST(date_trunc('month', {_date('l.order_date')}) AS DATE) AS order_month,
         {_quantity('l.quantity')} * p.unit_price AS amount
  FROM lines l JOIN retail_customers c USING (customer_id) JOIN typed_products p USING (product_id)
  WHERE l.status = 'Completed' AND c.country = 'France'
), totals AS (
  SELECT f.order_month, m.known_month, COUNT(s.order_month) AS detail_rows,
         CAST(SUM(s.amount) AS DECIMAL(33,2)) AS sales_amount
  FROM (SELECT order_month, MIN(known_month) AS since FROM sold
        WHERE order_month IS NOT NULL GROUP BY order_month) f
  JOIN months m ON m.known_month >= f.since
  LEFT JOIN sold s ON s.order_month = f.order_month AND s.known_month = m.known_month
  GROUP BY f.order_month, m.known_month
)
SELECT *, CAST(sales_amount AS DOUBLE) / NULLIF(CAST(LAST_VALUE(sales_amount) OVER (
         PARTITION BY order_month ORDER BY known_month
         ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS DOUBLE), 0) AS settled_share
FROM totals"""
