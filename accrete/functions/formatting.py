"""Format column values as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    call_function,
    concat,
    floor,
    format_string,
    lit,
    log,
    ltrim,
    reverse,
    rint,
    sequence,
    struct,
    to_json,
    transform,
    when,
)

# Below this limit, double precision is far finer than 0.01 and Spark's formatting is exact.
_PLAIN_NOTATION_LIMIT = 1e12
_BINARY_BASE = 2**24
_DECIMAL_BASE = 10**9


def json_object(*fields: Column | str) -> Column:
    """Serialize the fields as a compact JSON object, preserving field order and nulls."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def two_decimals(number: Column) -> Column:
    """Format a double to two decimal places, matching C's ``%.2f``; null if it is not finite.

    Rounds the stored binary value, with exact ties to even. ``format_string`` and ``bround`` round
    the shortest decimal representation instead, which would turn 2.675 into 2.68.
    """
    magnitude = F.abs(number)
    hundredths = rint(magnitude % 1 * 100)
    integer_part = magnitude - magnitude % 1 + floor(hundredths / 100)
    large_str = concat(
        when(number < 0, "-").otherwise(""),
        _exact_decimal_digits(integer_part),
        format_string(".%02d", hundredths.cast("int") % 100),
    )
    small_str = call_function("format_number", number, lit("0.00"))
    return when(magnitude < _PLAIN_NOTATION_LIMIT, small_str).when(
        magnitude < float("inf"), large_str
    )


def _exact_decimal_digits(value: Column) -> Column:
    """Return the exact digits of a positive integral double, even one too large for DecimalType.

    Converts from base 2^24 to base 10^9 using Horner's rule, least significant digit group first.
    """
    empty_groups = array().cast("array<bigint>")

    def multiply_with_carry(acc: Column, group: Column) -> Column:
        total = group * _BINARY_BASE + acc["carry"]
        return struct(
            array_append(acc["groups"], total % _DECIMAL_BASE).alias("groups"),
            call_function("div", total, lit(_DECIMAL_BASE)).alias("carry"),
        )

    def accumulate_digit(groups: Column, exponent: Column) -> Column:
        digit = floor(value / F.pow(lit(_BINARY_BASE), exponent) % _BINARY_BASE)
        initial = struct(empty_groups.alias("groups"), digit.alias("carry"))
        return aggregate(
            groups,
            initial,
            multiply_with_carry,
            lambda acc: array_append(acc["groups"], acc["carry"]),
        )

    exponents = sequence(floor(log(float(_BINARY_BASE), value) + 0.01), lit(0))
    groups = reverse(aggregate(exponents, empty_groups, accumulate_digit))
    padded = transform(groups, lambda group: format_string("%09d", group))
    return ltrim(array_join(padded, ""), lit("0"))
