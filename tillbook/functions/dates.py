"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    month,
    timestamp_add,
    trunc,
    unix_micros,
    year,
)


def to_day(column: str) -> Column:
    """Cast a date or ``timestamp_ntz`` column to a date."""
    return col(column).cast("date")


def month_start(column: str) -> Column:
    """Truncate a date or ``timestamp_ntz`` column to the first day of the month."""
    return trunc(to_day(column), "month")


def month_diff(end: str, start: str) -> Column:
    """Return the number of month boundaries between ``start`` and ``end``."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def to_utc_ntz(column: str) -> Column:
    """Convert a timestamp to ``timestamp_ntz`` in UTC, matching how order timestamps are stored."""
    epoch = expr("timestamp_ntz'1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(column), epoch)
