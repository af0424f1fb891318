"""Date and time expressions.

Purchase times are wall-clock times without a zone (``timestamp_ntz``). Parsing
builds them from their parts, so the result does not depend on the session's
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two layouts sales exports write invoice times in: ISO 'yyyy-MM-dd HH:mm:ss'
# and US 'M/d/yyyy H:mm'.
ISO_LAYOUT = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
US_LAYOUT = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"


def parse_invoice_timestamp(text: Column) -> Column:
    """Text in either export layout as ``timestamp_ntz``; null when unreadable.

    ISO text casts directly; US text, once its layout is confirmed, is cut
    into its parts with plain string splits. No step involves a time zone.
    """
    t = F.trim(text)
    iso = t.try_cast("timestamp_ntz")
    date_part = F.substring_index(t, " ", 1)
    clock = F.substring_index(t, " ", -1)

    def num(c: Column) -> Column:
        return c.try_cast("int")

    us = F.try_make_timestamp_ntz(
        num(F.substring_index(date_part, "/", -1)),
        num(F.substring_index(date_part, "/", 1)),
        num(F.substring_index(F.substring_index(date_part, "/", 2), "/", -1)),
        num(F.substring_index(clock, ":", 1)),
        num(F.substring_index(clock, ":", -1)),
        F.lit(0),
    )
    return F.when(t.rlike(ISO_LAYOUT), iso).when(t.rlike(US_LAYOUT), us)


_DAY_MICROS = 86_400_000_000


def wall_clock_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-free timestamp, read off its wall clock.

    Built from the calendar day and the time-of-day fields, so no session time
    zone (and no daylight-saving jump) enters the arithmetic.
    """
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (
        F.unix_date(F.to_date(ts)).cast("bigint") * F.lit(_DAY_MICROS)
        + F.hour(ts).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(ts).cast("bigint") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("bigint")
    )


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (not midnights crossed), floored."""
    return _floor_div(wall_clock_micros(end) - wall_clock_micros(start), _DAY_MICROS)


def _floor_div(value: Column, divisor: int) -> Column:
    """Division rounding toward negative infinity.

    The numerator is first made an exact multiple of the divisor, so the
    quotient is an exact integer for spans up to about 285 years.
    """
    quotient = (value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)
    return quotient.cast("bigint")


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a timestamp or date."""
    return F.trunc(F.to_date(ts), "month")


def calendar_month_index(ts: Column) -> Column:
    """Months since year 0, so that a difference counts calendar months crossed."""
    d = F.to_date(ts)
    return F.year(d) * F.lit(12) + F.month(d)
