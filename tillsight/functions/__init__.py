"""Column expressions shared by the operators: parsing, rounding and date arithmetic."""

from tillsight.functions.dates import (
    calendar_month_index,
    elapsed_days,
    month_start,
    parse_invoice_timestamp,
)
from tillsight.functions.numbers import (
    MISSING_TOKENS,
    is_missing_token,
    money_decimal,
    parse_decimal,
    round_half_even,
    truncated_integer_text,
)

__all__ = [
    "MISSING_TOKENS",
    "calendar_month_index",
    "elapsed_days",
    "is_missing_token",
    "money_decimal",
    "month_start",
    "parse_decimal",
    "parse_invoice_timestamp",
    "round_half_even",
    "truncated_integer_text",
]
