"""Exact monetary arithmetic. Amounts remain decimals from the source scan to the final report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide, try_mod, zeroifnull

MONEY_TYPE = "decimal(38,2)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def line_total() -> Column:
    """Return the order line total, using the unit price recorded on the line."""
    return expr("quantity * unit_price")


def money_or_zero(amount: Column | str) -> Column:
    """Cast the amount to ``MONEY_TYPE``, replacing null (such as a sum over no rows) with 0."""
    return zeroifnull(amount).cast(MONEY_TYPE)


def rounded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the exact quotient rounded to two places (ties away from zero), or null if the divisor is 0.

    Spark rounds a quotient of high-precision decimals to six places, so double rounding would turn
    0.1249996 into 0.13. Subtracting the remainder first makes the division exact to three places,
    which is all the final rounding needs.
    """
    scaled_numerator = _to_column(numerator).cast("decimal(34,6)") * 1000
    divisor = _to_column(denominator).cast("decimal(38,6)")
    scaled_quotient = try_divide(
        scaled_numerator - try_mod(scaled_numerator, divisor), divisor
    )
    return F.round(scaled_quotient / 1000, 2).cast(MONEY_TYPE)


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded as in :func:`rounded_ratio`."""
    return rounded_ratio(_to_column(part).cast("decimal(32,6)") * 100, total)


def percent_change(current: Column | str, previous: Column | str) -> Column:
    """Return the percent change from ``previous``, or null if ``previous`` is 0 or null."""
    return percentage(_to_column(current) - _to_column(previous), previous)


def safe_mean(total: Column | str, count: Column | str) -> Column:
    """Return the unrounded mean as a double, or null if the count is 0."""
    return try_divide(_to_column(total).cast("double"), count)


def median_of_sorted(sorted_array: str) -> Column:
    """Return the exact median of a sorted, non-empty array of decimals."""
    lower, upper = (
        f"get({sorted_array}, int((size({sorted_array}) - {offset}) div 2))"
        for offset in (1, 0)
    )
    return expr(f"({lower} + {upper}) / 2")
