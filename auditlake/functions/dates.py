"""Strict date and time parsing of the text timestamps of the log.

Start and end times are text such as ``2026-04-20 01:14:32.376335``; they are
compared and sorted as text and parsed only where a date or a duration is
needed. Parsing is strict and never raises (ANSI mode is on): anything that is
not the documented shape gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PREFIX_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
HOUR_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}"


def date_prefix(text: Column) -> Column:
    """The first ten characters as a date when they spell a real yyyy-MM-dd day."""
    head = F.substring(F.coalesce(text, F.lit("")), 1, 10)
    ok = head.rlike(DATE_PREFIX_PATTERN) & ~head.startswith("0000")
    return F.when(ok, F.try_to_date(head, "yyyy-MM-dd"))


def day_text(text: Column) -> Column:
    """The first ten characters when they spell a valid date, else NULL."""
    return F.when(date_prefix(text).isNotNull(), F.substring(text, 1, 10))


def month_text(text: Column) -> Column:
    """``yyyy-MM`` of a text that begins with a valid date, else NULL."""
    return F.when(date_prefix(text).isNotNull(), F.substring(text, 1, 7))


def hour_of(text: Column) -> Column:
    """Hour 0-23 of ``yyyy-MM-dd HH...`` with a valid date, else NULL."""
    hour = F.substring(text, 12, 2).try_cast("int")
    ok = date_prefix(text).isNotNull() & text.rlike(HOUR_PATTERN) & hour.between(0, 23)
    return F.when(ok, hour)


def parse_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.ffffff]`` as TIMESTAMP_NTZ (no zone), else NULL."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def micros_between(start: Column, end: Column) -> Column:
    """Whole microseconds from one TIMESTAMP_NTZ to another."""
    return F.timestamp_diff("MICROSECOND", start, end)


def duration_ms(start_text: Column, end_text: Column) -> Column:
    """End minus start in whole milliseconds, truncated toward zero.

    NULL when either text is not a timestamp. Negative durations are kept.
    """
    micros = micros_between(parse_timestamp(start_text), parse_timestamp(end_text))
    return div_toward_zero(micros, 1000)


def div_toward_zero(value: Column, divisor: int) -> Column:
    """Integral quotient truncated toward zero (the remainder takes the sign of value)."""
    return ((value - value % divisor) / divisor).cast("long")


def partition_parts(start_text: Column, fallback_date: str) -> tuple[Column, Column, Column]:
    """``(year, month, day)`` zero-padded text of a start time, else the fallback day."""
    parsed = date_prefix(start_text)
    day = F.coalesce(parsed, F.lit(fallback_date).cast("date"))
    return (
        F.date_format(day, "yyyy"),
        F.date_format(day, "MM"),
        F.date_format(day, "dd"),
    )


def date_of_parts(year: Column, month: Column, day: Column) -> Column:
    """Date of stored ``year``/``month``/``day`` partition text, NULL when invalid."""
    text = F.concat_ws("-", year, month, day)
    return F.when(
        text.rlike(DATE_PREFIX_PATTERN + "$"), F.try_to_date(text, "yyyy-MM-dd")
    )
