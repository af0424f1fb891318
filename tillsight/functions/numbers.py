"""Number parsing and rounding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that sales exports write for a missing value; compared after trimming.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")

# Exact decimal type for quantities and prices, and for their product.
QUANTITY_TYPE = "decimal(18,4)"
REVENUE_TYPE = "decimal(38,8)"
# Spend read from a floating-point feed, held exactly so that sums do not depend on order.
MONEY_TYPE = "decimal(28,10)"


def is_missing_token(text: Column) -> Column:
    """True when trimmed text is null, blank or a missing-value token."""
    trimmed = F.trim(text)
    return trimmed.isNull() | trimmed.isin(*MISSING_TOKENS)


def parse_decimal(text: Column, type_name: str = QUANTITY_TYPE) -> Column:
    """Trimmed text read as a decimal; null when it is not a number."""
    return F.trim(text).try_cast(type_name)


def truncated_integer_text(text: Column) -> Column:
    """A number written as text, cut toward zero and written as a plain integer.

    ``'10000211.0'``, ``' 10000211.0 '`` and ``'10000211'`` all give ``'10000211'``.
    Null when the text is not a number.
    """
    value = F.trim(text).try_cast("decimal(38,18)")
    whole = F.when(value >= 0, F.floor(value)).otherwise(F.ceil(value))
    return whole.cast("string")


def money_decimal(value: Column) -> Column:
    """A floating-point amount as an exact decimal, so that sums are exact."""
    return value.cast(MONEY_TYPE)


def round_half_even(value: Column, digits: int) -> Column:
    """Round a double to ``digits`` places, halves to even, scaling the double.

    The value is cast to double before scaling, so 1.015 gives 1.01, as the
    floating-point value 1.015 lies just below the half.
    """
    scale = float(10 ** digits)
    return F.rint(value.cast("double") * F.lit(scale)) / F.lit(scale)
