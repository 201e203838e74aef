"""Text renderings of check observations and display formats.

Check observations are written the way a Python job would print them, so the
results table reads the same whichever engine produced it: counts as plain
digits, a missing value as ``None``, and a set of texts as a sorted,
quoted list such as ``['France', 'Spain']``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_text(c: Column | str) -> Column:
    """A count or sum as plain decimal digits; NULL as ``None``."""
    return F.coalesce(_col(c).cast("string"), F.lit("None"))


def pair_text(left: Column | str, right: Column | str,
              left_name: str = "detail", right_name: str = "summary") -> Column:
    """``detail=7, summary=7``; a NULL side is written ``None``."""
    return F.concat(
        F.lit(f"{left_name}="), count_text(left),
        F.lit(f", {right_name}="), count_text(right),
    )


def quoted(x: Column) -> Column:
    """A text as a Python literal: single quotes, or double quotes when it holds
    a single quote and no double quote; backslashes and quotes escaped."""
    escaped = F.replace(x, F.lit("\\"), F.lit("\\\\"))
    single = F.concat(F.lit("'"), F.replace(escaped, F.lit("'"), F.lit("\\'")), F.lit("'"))
    double = F.concat(F.lit('"'), escaped, F.lit('"'))
    return F.when(x.contains("'") & ~x.contains('"'), double).otherwise(single)


def set_text(values: Column | str, has_null: Column | str | None = None) -> Column:
    """A set of texts as a Python list sorted by code point, NULL written last as None.

    ``values`` is an array of distinct non-NULL texts; ``has_null`` says whether
    the set also holds NULL.
    """
    items = F.transform(F.array_sort(_col(values)), quoted)
    if has_null is not None:
        items = F.when(_col(has_null), F.concat(items, F.array(F.lit("None")))).otherwise(items)
    return F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]"))


def general_date(c: Column | str) -> Column:
    """en-US general date without leading zeros: 2026-07-01 gives 7/1/2026."""
    return F.date_format(_col(c), "M/d/yyyy")


def plain_integer(c: Column | str) -> Column:
    """Integer digits with a leading '-' when negative, no grouping."""
    return _col(c).cast("string")


def dollars(c: Column | str) -> Column:
    """Currency: '$' and comma grouping, no trailing zero decimals, negatives in
    parentheses: 1400.00 gives $1,400, 1234.50 gives $1,234.5, -49 gives ($49)."""
    c = _col(c)
    body = F.concat(F.lit("$"), F.call_function("format_number", F.abs(c), F.lit("#,##0.##")))
    return F.when(c < 0, F.concat(F.lit("("), body, F.lit(")"))).otherwise(body)
