"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    date_sub,
    lit,
    pmod,
    unix_micros,
    weekday,
)

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def period_index(timestamp: Column, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing ``timestamp``, from the epoch."""
    micros = unix_micros(timestamp)
    return call_function(
        "div", micros - pmod(micros, lit(period_micros)), lit(period_micros)
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date, weekday(date))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)
