"""Typing of landed text columns.

The sources land as text. These expressions turn that text into the types the
mart needs, entirely with built-in Spark expressions so they run inside
whole-stage code generation. Each has a lenient form (a value that cannot be
typed becomes NULL) and a strict form (the same value raises at run time).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemart.functions.money import MONEY_TYPE

# A plain decimal number: optional sign, digits, optional fraction of digits.
# Thousands separators, exponents and blanks are not plain numbers.
PLAIN_NUMBER = r"^[+-]?[0-9]+([.][0-9]+)?\z"
# The integer part of a plain number (sign and digits before the point).
INTEGER_PART = r"^([+-]?[0-9]+)([.][0-9]+)?\z"
# An ISO calendar date written as yyyy-MM-dd.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strict(typed: Column, raw: Column, what: str) -> Column:
    """Raise when a present text does not type; pass NULL input through."""
    return F.when(raw.isNull() | typed.isNotNull(), typed).otherwise(
        F.raise_error(F.concat(F.lit(f"cannot type {what}: '"), raw, F.lit("'")))
    )


def as_date(c: Column | str, strict: bool = False) -> Column:
    """Text trimmed of spaces and read as yyyy-MM-dd; impossible days give NULL."""
    raw = _col(c)
    text = F.trim(raw)
    typed = F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))
    return _strict(typed, raw, "date") if strict else typed


def as_quantity(c: Column | str, strict: bool = False) -> Column:
    """Text trimmed and read as a plain decimal number, truncated toward zero to int.

    Only the integer part is kept, so '3.5' gives 3 and '-3.5' gives -3; a value
    outside the 32-bit range gives NULL.
    """
    raw = _col(c)
    text = F.trim(raw)
    whole = F.regexp_extract(text, INTEGER_PART, 1)
    typed = F.when(text.rlike(PLAIN_NUMBER), whole.try_cast("int"))
    return _strict(typed, raw, "quantity") if strict else typed


def as_money(c: Column | str, strict: bool = False) -> Column:
    """Text trimmed and read as a plain decimal number, rounded half-up to cents.

    The result is decimal(12,2); a value needing more than ten integer digits
    after rounding gives NULL, as does text with a thousands separator.
    """
    raw = _col(c)
    text = F.trim(raw)
    typed = F.when(text.rlike(PLAIN_NUMBER), text.try_cast(MONEY_TYPE))
    return _strict(typed, raw, "price") if strict else typed
