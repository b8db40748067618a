"""Reduced facts: one row per key and month, with an array element for each day."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    date_add,
    datediff,
    dayofmonth,
    exists,
    get,
    greatest,
    last_day,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from accrete.functions.periods import month_start
from accrete.operators.keyed import full_outer_join_by_key

_MAX_DAYS_IN_MONTH = 31


@dataclass(frozen=True)
class MonthlyArrays:
    """Builds monthly arrays from daily rows, summing measures by ``keys`` and ``day``.

    ``arrays`` maps each array column to its source measure. An array covers the whole month, or
    ends at ``through`` if that falls within it, and holds 0 for days with no data. Values are set
    by position rather than appended, so a repeated or skipped load never misaligns other days.
    """

    keys: Sequence[str]
    arrays: Mapping[str, str]
    element_type: str
    day: str = "event_date"
    month: str = "month_start"

    def build(self, daily: DataFrame, through: date | None = None) -> DataFrame:
        """Build all months in a single shuffle, using one conditional sum per day of the month."""
        position = col("_position")
        day_masks = [position == day for day in range(1, _MAX_DAYS_IN_MONTH + 1)]

        def build_array(array_col: str, measure: Column) -> Column:
            sums = array(
                *(zeroifnull(F.sum(when(mask, measure))) for mask in day_masks)
            )
            return self._typed(F.slice(sums, 1, self._length(through)), array_col)

        return (
            self._placed(daily, through)
            .groupBy(*self.keys, self.month)
            .agg(
                *(
                    build_array(name, col(measure))
                    for name, measure in self.arrays.items()
                )
            )
        )

    def load_day(
        self,
        monthly: DataFrame,
        daily: DataFrame,
        day: date,
        through: date | None = None,
    ) -> DataFrame:
        """Return the rows for the month of ``day``, with that day's values overwritten.

        Inactive keys get 0 and new keys are inserted. To reload an earlier day, pass the latest
        loaded day as ``through``.
        """
        month = day.replace(day=1)
        new = self._summed(daily.where(col(self.day) == day), self.keys)
        old = monthly.where(col(self.month) == month).select(*self.keys, *self.arrays)
        merged = full_outer_join_by_key(old, new, self.keys).select(
            *self.keys, "old.*", "new.*"
        )

        def get_value(array_col: str, measure: str, pos: Column) -> Column:
            return when(pos == day.day, col(measure)).otherwise(get(array_col, pos - 1))

        return self._fill(
            merged.withColumn(self.month, lit(month)), through or day, get_value
        )

    def patch(
        self, monthly: DataFrame, daily: DataFrame, through: date | None = None
    ) -> DataFrame:
        """Upsert into ``monthly``, setting only the given keys and days and adding new months."""
        entry = struct("_position", struct(*self.arrays.values()))
        updates = (
            self._placed(self._summed(daily, [*self.keys, self.day]), through)
            .groupBy(*self.keys, self.month)
            .agg(map_from_entries(collect_list(entry)).alias("_days"))
        )
        merged = monthly.join(updates, [*self.keys, self.month], "full")

        def get_value(array_col: str, measure: str, pos: Column) -> Column:
            return coalesce(col("_days")[pos][measure], get(array_col, pos - 1))

        return self._fill(merged, through, get_value)

    def until(self, monthly: DataFrame, day: date) -> DataFrame:
        """Truncate arrays after ``day``, dropping rows whose month or first activity is later."""
        length = greatest(datediff(lit(day), self.month) + 1, lit(0))
        truncated = {
            array_col: F.slice(array_col, 1, length) for array_col in self.arrays
        }

        def has_activity(arrays: Iterable[Column | str]) -> Column:
            return exists(concat(*arrays), lambda value: ~value.eqNullSafe(0))

        starts_later = has_activity(self.arrays) & ~has_activity(truncated.values())
        return monthly.where((col(self.month) <= day) & ~starts_later).withColumns(
            truncated
        )

    def daily_totals(
        self, monthly: DataFrame, column: str, by: Sequence[str] = ()
    ) -> DataFrame:
        """Sum arrays of any length element-wise, returning one row per group and day."""
        measure = self.arrays[column]
        return (
            monthly.select(
                *by, self.month, posexplode(column).alias("_offset", measure)
            )
            .groupBy(*by, date_add(self.month, "_offset").alias(self.day))
            .agg(F.sum(measure).alias(measure))
        )

    def monthly_totals(
        self, monthly: DataFrame, column: str, by: Sequence[str] = ()
    ) -> DataFrame:
        """Collect the ``daily_totals`` sums into one array per group and month."""
        daily_sums = sort_array(collect_list(struct(self.day, self.arrays[column])))
        return (
            self.daily_totals(monthly, column, by)
            .groupBy(*by, month_start(col(self.day)).alias(self.month))
            .agg(daily_sums[self.arrays[column]].alias(column))
        )

    def _placed(self, daily: DataFrame, through: date | None) -> DataFrame:
        day = col(self.day)
        indexed = daily.withColumns(
            {self.month: month_start(day), "_position": dayofmonth(day)}
        )
        return indexed if through is None else indexed.where(day <= through)

    def _summed(self, daily: DataFrame, by: Sequence[str]) -> DataFrame:
        sums = (F.sum(measure).alias(measure) for measure in self.arrays.values())
        return daily.groupBy(*by).agg(*sums)

    def _fill(
        self,
        df: DataFrame,
        through: date | None,
        get_value: Callable[[str, str, Column], Column],
    ) -> DataFrame:
        positions = sequence(lit(1), self._length(through))

        def build_array(name: str, measure: str) -> Column:
            values = transform(
                positions, lambda pos: zeroifnull(get_value(name, measure, pos))
            )
            return self._typed(values, name)

        return df.select(
            *self.keys, self.month, *(build_array(*kv) for kv in self.arrays.items())
        )

    def _length(self, through: date | None) -> Column:
        return dayofmonth(least(last_day(self.month), lit(through).cast("date")))

    def _typed(self, values: Column, array_col: str) -> Column:
        return values.cast(f"array<{self.element_type}>").alias(array_col)
