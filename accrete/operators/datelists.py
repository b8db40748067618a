"""Date lists: for each key, an array of all the dates on which it was active."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    array_union,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    create_map,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
    zeroifnull,
)

from accrete.functions.periods import period_range
from accrete.functions.planning import array_literal, evaluate_once
from accrete.operators.keyed import full_outer_join_by_key
from accrete.sources.literals import period_spine

_BLOCK_BITS = 6
_BLOCK_DAYS = 2**_BLOCK_BITS


def pack_days(activity: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Encode each key's distinct dates as bitmasks, one row per 64-day block with activity.

    Use this encoding to shuffle dates. Bitmasks combine in a plain hash aggregate, so even a hot
    key produces only a row or two per task. Rows with a null key or date are ignored.
    """
    day_num = unix_date(date_col)
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(day_num, lit(_BLOCK_DAYS))
    )
    return (
        activity.where(reduce(Column.__and__, map(isnotnull, [*keys, date_col])))
        .groupBy(*keys, shiftright(day_num, _BLOCK_BITS).alias("_block"))
        .agg(bit_or(bit).alias("_bits"))
    )


def unpack_days() -> Column:
    """Decode a ``pack_days`` row into an array of dates."""
    offsets = sequence(lit(0), lit(_BLOCK_DAYS - 1))
    active_offsets = F.filter(offsets, lambda offset: bit_get("_bits", offset) == 1)
    block_start = shiftleft("_block", _BLOCK_BITS)
    return transform(
        active_offsets, lambda offset: date_from_unix_date(block_start + offset)
    )


@dataclass(frozen=True)
class DateLists:
    """Builds and queries date lists from activity rows with ``keys`` and ``day`` columns.

    Lists are stored in ``column`` and snapshot dates in ``as_of``. Rows with a null key or date are
    ignored. List size is bounded by the number of calendar days, however many rows a key has.
    """

    keys: Sequence[str]
    column: str
    newest_first: bool = False
    day: str = "event_date"
    as_of: str = "snapshot_date"

    def collect(self, activity: DataFrame) -> DataFrame:
        """Collect each key's distinct active dates into a sorted list."""
        days = self._sorted(flatten(collect_list(unpack_days())))
        return pack_days(activity, self.keys, self.day).groupBy(*self.keys).agg(days)

    def snapshot(self, activity: DataFrame, day: date) -> DataFrame:
        """Build the date lists as of the end of ``day``."""
        date_lists = self.collect(activity.where(col(self.day) <= day))
        return date_lists.withColumn(self.as_of, lit(day))

    def step(self, previous: DataFrame, activity: DataFrame, day: date) -> DataFrame:
        """Build the snapshot for ``day`` by merging its activity into the prior day's snapshot."""
        yesterday = previous.where(col(self.as_of) == day - timedelta(days=1))
        active_keys = (
            activity.where(col(self.day) == day).select(*self.keys).dropna().distinct()
        )
        today = active_keys.withColumn(self.column, array(lit(day)))
        return self.merge(yesterday, today).withColumn(self.as_of, lit(day))

    def backfill(self, activity: DataFrame, start: date, end: date) -> DataFrame:
        """Build daily snapshots from ``start`` to ``end`` by filtering the final date lists."""
        date_lists = self.collect(activity.where(col(self.day) <= end))
        days = period_range(greatest(array_min(self.column), lit(start)), lit(end))
        history = F.filter(self.column, lambda day: day <= col(self.as_of))
        return date_lists.withColumn(self.as_of, explode(days)).withColumn(
            self.column, history
        )

    def as_they_stood(self, date_lists: DataFrame, days: Sequence[date]) -> DataFrame:
        """Reconstruct point-in-time snapshots for ``days`` from more recent date lists."""
        history = F.filter(self.column, lambda day: day <= col(self.as_of))
        as_of_date = explode(array_literal(map(str, days), "date"))
        snapshots = date_lists.withColumn(self.as_of, as_of_date).withColumn(
            self.column, history
        )
        return snapshots.where(F.size(self.column) > 0)

    def merge(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Union possibly overlapping date lists by key, using the key types of ``left``."""
        sides = (df.select(*self.keys, self.column) for df in (left, right))
        old = col("old")[self.column]
        new = col("new")[self.column]
        days = coalesce(array_union(old, new), old, new)
        return full_outer_join_by_key(*sides, self.keys).select(
            *self.keys, self._sorted(days)
        )

    def as_map(
        self, date_lists: DataFrame, category_col: str, output_col: str
    ) -> DataFrame:
        """Group by the other keys and map each ``category_col`` value to its date list."""
        entries = sort_array(collect_list(struct(category_col, self.column)))
        group_cols = [key for key in self.keys if key != category_col]
        return date_lists.groupBy(*group_cols).agg(
            map_from_entries(entries).alias(output_col)
        )

    def runs(self, date_lists: DataFrame, start: date, end: date) -> DataFrame:
        """Return each key's active and inactive streaks, from its first active date in range."""
        days = col("_days")
        next_days = transform(days, lambda day: date_add(day, 1))
        transitions = concat(
            array_except(days, next_days), array_except(next_days, days)
        )
        streak_starts = sort_array(F.filter(transitions, lambda day: day <= end))
        streak_id = col("streak_identifier")
        streak_end = coalesce(date_sub(get("_starts", streak_id + 1), 1), lit(end))
        return (
            date_lists.withColumn(
                "_days", F.filter(self.column, lambda day: day >= start)
            )
            .select(*self.keys, streak_starts.alias("_starts"))
            .select("*", posexplode("_starts").alias("streak_identifier", "start_date"))
            .select(
                *self.keys,
                streak_id,
                (streak_id % 2 == 0).alias("is_active"),
                "start_date",
                streak_end.alias("end_date"),
            )
        )

    def rolling_counts(
        self,
        date_lists: DataFrame,
        start: date,
        end: date,
        windows: Mapping[str, int | None],
    ) -> DataFrame:
        """Return exact counts of active keys in the trailing windows ending on each date.

        Window sizes are in days, and ``None`` is unbounded. Only a key's latest active date so far
        affects a count, so keys are pre-aggregated by that date and how long it stays the latest.
        This aggregate is bounded by the calendar and avoids repeating keys per date or window.
        """
        days = date_lists.select(sort_array(self.column).alias("days"))
        valid_until = date_sub(get("days", col("at") + 1), 1)
        covered_dates = period_range(greatest("latest", lit(start)), col("until"))
        counts = (
            days.select("days", posexplode("days").alias("at", "latest"))
            .groupBy("latest", least(valid_until, lit(end)).alias("until"))
            .count()
            .select(explode(covered_dates).alias(self.as_of), "latest", "count")
        )

        def count_active_keys(size: int | None) -> Column:
            in_window = (
                lit(True) if size is None else datediff(self.as_of, "latest") < size
            )
            return zeroifnull(F.sum(when(in_window, col("count"))))

        date_spine = period_spine(date_lists.sparkSession, start, end, self.as_of)
        return (
            counts.unionByName(date_spine, allowMissingColumns=True)
            .groupBy(self.as_of)
            .agg(
                *(count_active_keys(size).alias(name) for name, size in windows.items())
            )
        )

    def growth(self, date_lists: DataFrame, start: date, end: date) -> DataFrame:
        """Count the ``new``, ``retained``, ``resurrected`` and ``churned`` keys on each date.

        States are derived from each key's own date list, so only daily counts are shuffled.
        """
        day, prev_day, next_day = col("day"), *(
            get("days", col("at") + n) for n in (-1, 1)
        )
        state = when(isnull(prev_day), "new").when(
            datediff(day, prev_day) == 1, "retained"
        )
        churn_state = when(~datediff(next_day, day).eqNullSafe(1), "churned")
        state_by_date = create_map(
            day, state.otherwise("resurrected"), day + 1, churn_state
        )
        state_names = ("new", "retained", "resurrected", "churned")
        return (
            date_lists.select(evaluate_once(sort_array(self.column)).alias("days"))
            .select("days", posexplode("days").alias("at", "day"))
            .select(explode(state_by_date).alias(self.as_of, "state"))
            .where(col(self.as_of).between(start, end))
            .unionByName(
                period_spine(date_lists.sparkSession, start, end, self.as_of), True
            )
            .groupBy(self.as_of)
            .agg(*(count_if(col("state") == name).alias(name) for name in state_names))
        )

    def cohorts(self, date_lists: DataFrame) -> DataFrame:
        """Count keys as ``n_active`` per ``cohort_date`` (first activity) and ``active_date``."""
        cohort_date = array_min(self.column)
        active_date = explode(self.column)
        return (
            date_lists.select(
                cohort_date.alias("cohort_date"), active_date.alias("active_date")
            )
            .groupBy("cohort_date", "active_date")
            .agg(count("*").alias("n_active"))
            .withColumn(
                "cohort_size", F.max("n_active").over(Window.partitionBy("cohort_date"))
            )
        )

    def _sorted(self, days: Column) -> Column:
        return sort_array(days, asc=not self.newest_first).alias(self.column)
