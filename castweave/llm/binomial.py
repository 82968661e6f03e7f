"""The exact binomial test as a column expression."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    ceil,
    exp,
    factorial,
    greatest,
    lit,
    log,
    sequence,
    sqrt,
    when,
)


def binomial_lower_tail(successes: Column, trials: Column, rate: float) -> Column:
    """Return P(X <= `successes`) for X ~ Binomial(`trials`, `rate`), or 1 if `successes` is at least the mean.

    Terms more than ten standard deviations further into the tail are negligible in double precision
    and are skipped, so the cost grows only with the square root of `successes`.
    """

    def add_term(acc: Column, k: Column) -> Column:
        log_coefficient = (
            _log_factorial(trials) - _log_factorial(k) - _log_factorial(trials - k)
        )
        return acc + exp(
            log_coefficient + k * math.log(rate) + (trials - k) * math.log1p(-rate)
        )

    min_k = greatest(successes - ceil(10 * sqrt(successes)) - 50, lit(0))
    return when(
        successes < trials * rate,
        aggregate(sequence(min_k, successes), lit(0.0), add_term),
    ).otherwise(1.0)


def _log_factorial(count: Column) -> Column:
    """Return log(count!). Above Spark's `factorial` limit of 20, use Stirling's series, accurate to 12 digits."""
    n = count.cast("double")
    series = (
        n * log(n)
        - n
        + log(2 * math.pi * n) / 2
        + n**-1 / 12
        - n**-3 / 360
        + n**-5 / 1260
    )
    return when(count <= 20, log(factorial(count))).otherwise(series)
