"""Exact money arithmetic on decimal columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(12,2)"
LINE_AMOUNT_TYPE = "decimal(23,2)"
TOTAL_TYPE = "decimal(34,2)"
AVERAGE_TYPE = "decimal(24,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_money(c: Column | str) -> Column:
    """Round half-up (away from zero on a tie) to two places; not banker's rounding."""
    return F.round(_col(c), 2)


def line_amount(quantity: Column | str, price: Column | str) -> Column:
    """quantity x unit price, exact: int x decimal(12,2) gives decimal(23,2)."""
    return _col(quantity) * _col(price)


def mean_to_cents(total: Column | str, count: Column | str) -> Column:
    """Mean ``total / count`` rounded half-up to cents, computed in whole cents.

    ``total`` is a sum of two-place decimals and ``count`` the number of values
    behind it. Spark's own ``avg`` of a decimal rounds to six places and then
    the caller rounds to two, which can move a cent on a near-tie in a group
    of many rows. Here the mean is ``(2 * cents + count) div (2 * count)``,
    done with an exact remainder, so the result is right at any group size.
    NULL when the count is zero or NULL. Returns decimal(24,2).
    """
    total, count = _col(total), _col(count)
    cents = (total * 100).cast("decimal(38,0)")
    denominator = (count * 2).cast("decimal(38,0)")
    numerator = F.abs(cents) * 2 + count
    remainder = numerator % denominator
    whole = ((numerator - remainder) / denominator).cast("decimal(38,0)")
    signed = F.when(cents < 0, -whole).otherwise(whole)
    return F.when(count > 0, (signed / 100).cast(AVERAGE_TYPE))
