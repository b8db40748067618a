"""Numeric expressions with safe handling of zeros, rounding and overflow."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, ln, struct, try_divide, when

from accrete.functions.planning import array_literal

SCORE_DECIMALS = 9

# Error message for rows with a zero divisor.
ZERO_DIVISOR_ERROR = "Cannot divide by zero"

_EULER_GAMMA = 0.5772156649015329
_DIGAMMA_TABLE = list(accumulate((1 / n for n in range(1, 32)), initial=-_EULER_GAMMA))


def rounded(score: Column | str) -> Column:
    """Round a score to reporting precision. A column passed by name keeps its name.

    Ranking on rounded scores prevents floating-point summation order from breaking ties.
    """
    value = F.round(score, SCORE_DECIMALS)
    return value.alias(score) if isinstance(score, str) else value


def checked_divide(dividend: Column, divisor: Column) -> Column:
    """Return a struct of ``ratio`` and ``error``, flagging division by zero instead of failing."""
    return struct(
        try_divide(dividend, divisor).alias("ratio"),
        when(divisor == 0, ZERO_DIVISOR_ERROR).alias("error"),
    )


def exact_square(number: Column) -> Column:
    """Square an int, widening to bigint to avoid overflow."""
    return number.cast("bigint") * number


def x_log_x(x: Column) -> Column:
    """Return ``x ln x`` for positive ``x``, and 0 otherwise."""
    return when(x > 0, x * ln(x)).otherwise(0.0)


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Returns null for null input."""
    return F.abs(number) < float("inf")


def digamma(count: Column) -> Column:
    """Compute digamma of a positive integer: table lookup if small, else the asymptotic series."""
    x = count.cast("double")
    y = 1 / (x * x)
    series = ln(x) - 0.5 / x - y * (1 / 12 - y * (1 / 120 - y / 252))
    lookup_value = get(array_literal(_DIGAMMA_TABLE, "double"), count.cast("int") - 1)
    return when(count <= len(_DIGAMMA_TABLE), lookup_value).otherwise(series)
