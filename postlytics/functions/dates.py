"""Extract UTC date parts from epoch seconds.

Spark's timestamp functions depend on the session time zone. These helpers use dates and plain
arithmetic instead, so a post gets the same hour, day and year on every cluster.
"""

import calendar

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3_600
DAY = 86_400


def epoch_to_timestamp(epoch_seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp."""
    return F.timestamp_seconds(epoch_seconds)


def period_number(epoch_seconds: Column, period_seconds: int) -> Column:
    """Return the number of whole periods since the epoch; negative for earlier times."""
    return F.floor(epoch_seconds / period_seconds)


def utc_day(epoch_seconds: Column) -> Column:
    """Return the UTC date."""
    return F.date_from_unix_date(period_number(epoch_seconds, DAY))


def utc_year(epoch_seconds: Column) -> Column:
    """Return the UTC year as an integer."""
    return F.year(utc_day(epoch_seconds))


def utc_month_number(epoch_seconds: Column) -> Column:
    """Return the UTC calendar month, numbered so that consecutive months differ by one."""
    day = utc_day(epoch_seconds)
    return F.year(day) * 12 + F.month(day) - 1


def month_label(month_number: Column) -> Column:
    """Format a month from :func:`utc_month_number` as ``yyyy-MM``, e.g. ``2015-03``."""
    return F.format_string(
        "%04d-%02d", F.floor(month_number / 12), month_number % 12 + 1
    )


def date_parts(epoch_seconds: Column) -> dict[str, Column]:
    """Return the UTC hour of day, month of year and year as sortable, zero-padded strings."""
    day = utc_day(epoch_seconds)
    return {
        "hour": F.format_string("%02d", F.pmod(period_number(epoch_seconds, HOUR), 24)),
        "month": F.format_string("%02d", F.month(day)),
        "year": F.format_string("%04d", F.year(day)),
    }


def in_year(epoch_seconds: Column, year: int) -> Column:
    """Check whether the time is in the UTC year, using a range filter that allows Parquet predicate pushdown."""
    start, stop = (calendar.timegm((y, 1, 1, 0, 0, 0)) for y in (year, year + 1))
    return (epoch_seconds >= start) & (epoch_seconds < stop)
