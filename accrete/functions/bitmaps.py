"""Encode arrays of active dates as 32-bit bitmaps, stored as bigint to keep them non-negative."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    datediff,
    lit,
    lpad,
    when,
)

BITMAP_WIDTH = 32


def recency_bitmap(dates: Column, end_date: Column, days: int = 31) -> Column:
    """Encode a window of ``days`` days, with ``end_date`` as the most significant bit."""
    return _dates_to_bitmap(
        dates,
        days,
        lambda day: datediff(end_date, day),
        lambda age: BITMAP_WIDTH - 1 - age,
    )


def calendar_bitmap(dates: Column, start_date: Column, days: int = 31) -> Column:
    """Encode a window of ``days`` days, with ``start_date`` as the least significant bit."""
    return _dates_to_bitmap(
        dates, days, lambda day: datediff(day, start_date), lambda offset: offset
    )


def active_within(bitmap: Column, days: int) -> Column:
    """Check whether a recency bitmap has any activity in its most recent ``days`` days."""
    mask = (1 << BITMAP_WIDTH) - (1 << (BITMAP_WIDTH - days))
    return bit_count(bitmap.bitwiseAND(mask)) > 0


def bit_string(bitmap: Column) -> Column:
    """Format a bitmap as 32 binary digits, most significant bit first."""
    return lpad(F.bin(bitmap), BITMAP_WIDTH, "0")


def _dates_to_bitmap(
    dates: Column,
    days: int,
    date_to_offset: Callable[[Column], Column],
    offset_to_bit: Callable[[Column], Column],
) -> Column:
    """Reduce each row's date array to a bitmap, ignoring dates outside the window."""
    if not 1 <= days <= BITMAP_WIDTH:
        raise ValueError(f"A bitmap holds 1 to {BITMAP_WIDTH} days, not {days}")
    zero = lit(0).cast("bigint")
    one = lit(1).cast("bigint")

    def set_bit(bitmap: Column, day: Column) -> Column:
        offset = date_to_offset(day)
        mask = call_function("shiftleft", one, offset_to_bit(offset))
        return when(offset.between(0, days - 1), bitmap.bitwiseOR(mask)).otherwise(
            bitmap
        )

    return aggregate(dates, zero, set_bit)
