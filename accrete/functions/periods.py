"""Year and date ranges, and parsing of timestamp and duration strings."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import sequence, substring_index, trunc, when

# YYYY-MM-DD HH:MM:SS with up to six fractional digits. The cast validates the calendar date.
_TIME_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?\z"
)

# Minutes with optional seconds; either may have a fractional part.
_CLOCK_PATTERN = r"^\d+(?:\.\d+)?(?::\d+(?:\.\d+)?)?\z"


def day_range(start: date, end: date) -> list[date]:
    """List the dates from ``start`` to ``end`` inclusive, for identifying partitions and loads."""
    if end < start:
        raise ValueError(f"The range ends on {end}, before its first day {start}")
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def period_range(start: Column, end: Column) -> Column:
    """Return the years or dates from ``start`` to ``end`` inclusive; null if ``start > end``."""
    return when(start <= end, sequence(start, end))


def parse_day(text: Column) -> Column:
    """Strictly parse a timestamp string to a date, with no time zone applied; null if invalid."""
    return when(text.rlike(_TIME_PATTERN), text.try_cast("date"))


def month_start(day: Column) -> Column:
    return trunc(day, "month")


def clock_minutes(text: Column) -> Column:
    """Parse a playing time such as ``34:30`` or ``12`` into minutes; null if malformed."""
    minutes = substring_index(text, ":", 1).cast("double")
    seconds = when(text.contains(":"), substring_index(text, ":", -1).cast("double"))
    return when(text.rlike(_CLOCK_PATTERN), minutes + seconds.otherwise(0.0) / 60)
