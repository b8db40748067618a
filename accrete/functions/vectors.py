"""Element-wise operations on array columns that hold one vector per row.

Null elements propagate, NaN and infinities follow IEEE 754, and no value raises an error. Binary
operations return null when the vector lengths differ.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    exp,
    get,
    lit,
    nanvl,
    sequence,
    sqrt,
    transform,
    when,
    zip_with,
)

# A decimal number with optional sign, point and exponent. A plain cast would also accept NaN,
# Infinity, hexadecimal numbers and type suffixes.
_NUMERAL_PATTERN = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"


def combine_elementwise(
    left: Column, right: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply a binary function element-wise to two vectors."""
    return when(array_size(left) == array_size(right), zip_with(left, right, func))


def scale(vector: Column, factor: float) -> Column:
    return transform(vector, lambda x: x * factor)


def power(vector: Column, exponent: float) -> Column:
    return transform(vector, lambda x: F.pow(x, exponent))


def add(left: Column, right: Column) -> Column:
    return combine_elementwise(left, right, lambda x, y: x + y)


def greater(left: Column, right: Column) -> Column:
    """Evaluate ``left > right`` element-wise. Comparisons with NaN are false."""
    return combine_elementwise(left, right, lambda x, y: nanvl(x, lit(-math.inf)) > y)


def maximum(left: Column, right: Column) -> Column:
    """Return the element-wise maximum, propagating NaN."""
    return combine_elementwise(left, right, lambda x, y: when(x >= y, x).when(x < y, y))


def square_roots(vector: Column) -> Column:
    return transform(vector, lambda x: sqrt(x))


def exponentials(vector: Column) -> Column:
    return transform(vector, lambda x: exp(x))


def whole_parts(vector: Column) -> Column:
    """Truncate each element toward zero."""
    return transform(vector, lambda x: x - _fractional_part(x))


def fractional_parts(vector: Column) -> Column:
    """Return the fractional part of each element, preserving its sign."""
    return transform(vector, _fractional_part)


def replace_where(
    vector: Column, condition: Callable[[Column], Column], value: object
) -> Column:
    return transform(vector, lambda x: when(condition(x), value).otherwise(x))


def count_where(vector: Column, condition: Callable[[Column], Column]) -> Column:
    return array_size(F.filter(vector, condition))


def sum_integers(vector: Column) -> Column:
    """Return the exact sum of the non-null integers, or 0 if there are none."""
    return aggregate(
        array_compact(vector), lit(0).cast("bigint"), lambda acc, x: acc + x
    )


def truncate_to_ints(vector: Column) -> Column:
    """Truncate each element toward zero to a 32-bit integer, or null if it doesn't fit."""
    return transform(
        vector, lambda x: when((x > -(2.0**31) - 1) & (x < 2.0**31), x.cast("int"))
    )


def parse_numerals(vector: Column) -> Column:
    """Parse numeric strings as doubles. Any other string becomes null."""
    return transform(
        vector, lambda x: when(x.rlike(_NUMERAL_PATTERN), x.cast("double"))
    )


def reshape(vector: Column, *dims: int) -> Column:
    """Reshape a vector in row-major order; ``dims`` are the sizes of all axes but the first.

    Returns null if the vector is empty or its length is not divisible by the product of ``dims``.
    """
    if not dims:
        return vector
    *outer_dims, width = dims
    length = array_size(vector)
    starts = sequence(lit(1), length, lit(width))
    rows = transform(starts, lambda start: F.slice(vector, start, width))
    return reshape(when((length > 0) & (length % width == 0), rows), *outer_dims)


def swap_axes(matrix: Column) -> Column:
    """Transpose a rectangular array of arrays. Returns null if it has no rows."""
    return transform(
        get(matrix, 0), lambda _, index: transform(matrix, lambda row: get(row, index))
    )


def _fractional_part(x: Column) -> Column:
    return when(F.abs(x).between(2.0**52, math.inf), 0.0).otherwise(x % 1)
