"""Calendar days and months as columns, in UTC whatever the session's time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000


def utc_hour(ts: Column | str) -> Column:
    """Hours since 1970 as a long."""
    return F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR))


def utc_day(ts: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(utc_hour(ts) / 24).cast("int"))


def month_number(date: Column) -> Column:
    """Months since year 0 as an int, so that neighbouring months differ by one."""
    return (F.year(date) * 12 + F.month(date) - 1).cast("int")


def utc_month(ts: Column | str) -> Column:
    """:func:`month_number` of a timestamp."""
    return month_number(utc_day(ts))


def parse_month(text: Column | str) -> Column:
    """:func:`month_number` of a month written as ``yyyy-MM``."""
    return (F.substring(text, 1, 4).cast("int") * 12 + F.substring(text, 6, 2).cast("int") - 1).cast("int")


def month_text(number: Column | str) -> Column:
    """``yyyy-MM`` of a :func:`month_number`."""
    number = F.col(number) if isinstance(number, str) else number
    return F.format_string("%04d-%02d", F.floor(number / 12), number % 12 + 1)
