"""A mart that follows its landings: only the parts that a landing touches are rebuilt.

Order lines, the sales detail and its measures are dealt into parts by order. A landing
names the parts it touches. Their lines are merged, their detail is built again, and
their measures replace the old ones. The summary and the checks come from the measures
of all parts, which are small. All lines of an order are in one part, so orders are
counted exactly although no other part is read.

Every part notes which version of its lines, rules and lookups it was made from. A run
brings all parts up to date that note something else. So a run that stopped part way is
completed by the next one, and a changed rule or customer record rebuilds what it must.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.operators.landings import current_lines, with_line_key, without_line_key
from lakemart.operators.mart import by_sales, sales_detail, summary_of_parts, summary_parts
from lakemart.plans.stages import DETAIL_TABLE, MEASURES_TABLE, SHIPPED, SUMMARY_TABLE, Rules
from lakemart.plans.tables import TableStore
from lakemart.sources.load import Sources, type_orders

LINES_TABLE = "retail_order_lines"
LINE_QUARANTINE_TABLE = "retail_order_lines_quarantine"
# Parts of a mart; choose as many as keep one at a few hundred megabytes.
PARTS = 64


def order_part(parts: int = PARTS, order_id: str = "order_id") -> Column:
    """The part of an order; rows without an order id share one."""
    return F.pmod(F.xxhash64(order_id), F.lit(parts)).cast("string")


def named_parts(rows: DataFrame, part: Column) -> list[str]:
    """The parts that rows belong to; never more than a table has."""
    return sorted(x[0] for x in rows.select(part).distinct().collect())


def outdated(store: TableStore, name: str, wanted: dict[str, str]) -> list[str]:
    """Parts of a table that were not made from what is wanted now."""
    known = store.made_from(name)
    return [part for part, source in wanted.items() if known.get(part) != source]


def measure_parts(store: TableStore, source: str, measure: Callable[[DataFrame], DataFrame]
                  ) -> DataFrame:
    """The measures of all parts of table ``source``, reading only parts that changed.

    ``measure`` turns rows of the table into rows with a column ``part`` for each part.
    """
    wanted = store.made_from(source)
    changed = outdated(store, MEASURES_TABLE, wanted)
    if not changed:
        return store.read(MEASURES_TABLE)
    fresh = measure(store.read(source, changed))
    if store.exists(MEASURES_TABLE):
        old = store.read(MEASURES_TABLE)
        fresh = old.filter(~F.col("part").isin(changed)).unionByName(fresh)
    return store.write(fresh, MEASURES_TABLE, made_from=wanted)


def _fingerprint(rules: Rules, tables: Iterable[DataFrame]) -> str:
    """Changes whenever the rules or a row of a table does."""
    sums = [df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
            for df in tables]
    return hashlib.sha256(repr((rules, [tuple(x) for x in sums])).encode()).hexdigest()[:16]


def refresh_mart(store: TableStore, customers: DataFrame, products: DataFrame,
                 rules: Rules = SHIPPED, parts: int = PARTS) -> DataFrame:
    """Bring detail and summary up to date with the saved order lines; return the summary."""
    made_with = _fingerprint(rules, (customers, products))
    wanted = {part: f"{lines} {made_with}" for part, lines in store.made_from(LINES_TABLE).items()}
    changed = outdated(store, DETAIL_TABLE, wanted)
    if changed:
        lines = type_orders(store.read(LINES_TABLE, changed))
        store.write_parts(
            sales_detail(Sources(customers, products, lines), rules.countries, rules.status),
            DETAIL_TABLE, order_part(parts), {part: wanted[part] for part in changed})
    measures = measure_parts(store, DETAIL_TABLE, lambda x: summary_parts(x, order_part(parts)))
    summary = store.write(summary_of_parts(measures, rules.with_average), SUMMARY_TABLE,
                          replace_schema=True)
    return by_sales(summary)


def apply_landing(store: TableStore, name: str, rows: DataFrame, customers: DataFrame,
                  products: DataFrame, rules: Rules = SHIPPED, parts: int = PARTS) -> DataFrame:
    """Apply a landing of numbered order lines to a saved mart; return its summary.

    The store keeps the current version of every line, and the landing's newer versions
    replace them, so a line counts once however often it lands. Only files of parts with a
    line in the landing are written again. Rows without a line key go to a quarantine
    table, under the landing's name. Each step gives the same tables when it is repeated,
    so a landing can be applied again, also after a run that stopped part way.

    ``parts`` must stay the same for a store's whole life.
    """
    quarantine = hashlib.sha256(name.encode()).hexdigest()[:16]
    store.write_parts(without_line_key(rows).withColumn("landing", F.lit(name)),
                      LINE_QUARANTINE_TABLE, F.lit(quarantine), {quarantine: name})
    rows = with_line_key(rows)
    touched = named_parts(rows, order_part(parts))
    if store.exists(LINES_TABLE):
        rows = store.read(LINES_TABLE, touched).unionByName(rows)
    store.write_parts(current_lines(rows), LINES_TABLE, order_part(parts),
                      dict.fromkeys(touched, uuid.uuid4().hex))
    return refresh_mart(store, customers, products, rules, parts)
