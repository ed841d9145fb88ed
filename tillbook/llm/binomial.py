"""Exact binomial tail probabilities and confidence bounds as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    exp,
    factorial,
    greatest,
    lit,
    log,
    log1p,
    sequence,
    sqrt,
    try_divide,
    when,
)

_BISECTION_ITERATIONS = 50


def clopper_pearson_upper_bound(
    failures: Column, trials: Column, alpha: Column
) -> Column:
    """Return the Clopper-Pearson upper bound: the failure rate at which P(X <= ``failures``) equals ``alpha``."""

    def bisect(interval: Column, _: Column) -> Column:
        midpoint = (interval[0] + interval[1]) / 2
        too_low = _lower_tail(failures, trials, midpoint) > alpha
        return when(too_low, array(midpoint, interval[1])).otherwise(
            array(interval[0], midpoint)
        )

    initial_interval = array(try_divide(failures, trials), lit(1.0))
    bound = aggregate(
        sequence(lit(1), lit(_BISECTION_ITERATIONS)), initial_interval, bisect
    )[1]
    return when(failures < trials, bound).otherwise(1.0)


def _lower_tail(k: Column, n: Column, rate: Column) -> Column:
    """Compute the binomial CDF P(X <= k) for rate >= k / n, as P(X = k) times a sum built from adjacent-term ratios."""
    log_binom_coeff = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
    log_pmf = log_binom_coeff + k * log(rate) + (n - k) * log1p(-rate)
    # Truncate the sum: terms further than this below k are negligible in double precision.
    max_distance = ceil(10 * sqrt(k)) + 50
    indices = sequence(greatest(k - max_distance, lit(0)), k)
    ratio_sum = aggregate(
        indices,
        lit(0.0),
        lambda acc, i: 1 + acc * i * (1 - rate) / ((n - i + 1) * rate),
    )
    return exp(log_pmf) * ratio_sum


def _log_factorial(n: Column) -> Column:
    """Compute log(n!) directly up to 20, and above that by Stirling's series, which is accurate to double precision."""
    x = n.cast("double")
    series = (
        x * log(x)
        - x
        + log(2 * math.pi * x) / 2
        + 1 / (12 * x)
        - 1 / (360 * x**3)
        + 1 / (1260 * x**5)
    )
    return when(n <= 20, log(factorial(n.cast("int")))).otherwise(series)
