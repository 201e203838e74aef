"""Column expressions: typing of landed text, exact money, observation and display text."""

from lakemart.functions.money import (
    AVERAGE_TYPE,
    LINE_AMOUNT_TYPE,
    MONEY_TYPE,
    TOTAL_TYPE,
    line_amount,
    mean_to_cents,
    round_money,
)
from lakemart.functions.parsing import as_date, as_money, as_quantity
from lakemart.functions.text import (
    count_text,
    dollars,
    general_date,
    pair_text,
    plain_integer,
    quoted,
    set_text,
)

__all__ = [
    "AVERAGE_TYPE", "LINE_AMOUNT_TYPE", "MONEY_TYPE", "TOTAL_TYPE",
    "as_date", "as_money", "as_quantity", "count_text", "dollars", "general_date",
    "line_amount", "mean_to_cents", "pair_text", "plain_integer", "quoted",
    "round_money", "set_text",
]
