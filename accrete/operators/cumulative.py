"""Cumulative dimensions: one snapshot per period, with one row for every entity seen so far.

Each dimension type has three build methods that give consistent results. ``step`` incrementally
advances a stored snapshot by one period, ``snapshot`` builds one from the raw rows, and
``backfill`` builds all of them in one plan. Periods are integers, such as years, and keys are
never null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    explode,
    get,
    inline,
    isnotnull,
    lead,
    lit,
    max_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
)

from accrete.functions.periods import period_range
from accrete.operators.keyed import full_outer_join_by_key


@dataclass(frozen=True)
class Timeline:
    """Tracks entity state by period, forward-filling the last state through inactive periods.

    ``period`` is the period column of the raw rows, and ``as_of`` is that of the snapshots.
    Methods that take ``states`` expect one row per entity and active period.
    """

    keys: Sequence[str]
    period: str
    as_of: str

    def state_at(self, states: DataFrame, period: int) -> DataFrame:
        """Return each entity's latest state as of ``period``, with ``is_active``."""
        row_num = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc(self.period))
        )
        latest_df = (
            self._up_to(states, period)
            .withColumn("_age", row_num)
            .where(col("_age") == 1)
        )
        return self._dated(latest_df.drop("_age"), lit(period))

    def carry_forward(self, states: DataFrame, end_period: int) -> DataFrame:
        """Forward-fill ``states`` to one row per entity and period, with ``is_active``."""
        return self._repeated(self._lasting(states, end_period))

    def spans(self, states: DataFrame, end_period: int) -> DataFrame:
        """Like ``carry_forward``, but with one row per inactive range, ``first`` to ``last``."""
        period = col(self.period)

        def build_span(is_active: bool, first: Column, last: Column) -> Column:
            return struct(
                lit(is_active).alias("is_active"),
                first.alias("first"),
                last.alias("last"),
            )

        intervals = array(
            build_span(True, period, period),
            build_span(False, period + 1, col("_until")),
        )
        return (
            self._lasting(states, end_period)
            .select(*states.columns, inline(intervals))
            .where(col("first") <= col("last"))
            .drop(self.period)
        )

    def _lasting(self, states: DataFrame, end_period: int) -> DataFrame:
        next_period = lead(self.period).over(
            Window.partitionBy(*self.keys).orderBy(self.period)
        )
        valid_to = coalesce(next_period - 1, lit(end_period))
        return self._up_to(states, end_period).withColumn("_until", valid_to)

    def _repeated(self, intervals_df: DataFrame) -> DataFrame:
        periods = period_range(col(self.period), col("_until"))
        return self._dated(intervals_df, explode(periods)).drop("_until")

    def _dated(self, states: DataFrame, as_of: Column) -> DataFrame:
        is_active = col(self.period) == col(self.as_of)
        snapshot_df = states.withColumn(self.as_of, as_of).withColumn(
            "is_active", is_active
        )
        return snapshot_df.drop(self.period)

    def _up_to(self, df: DataFrame, period: int) -> DataFrame:
        return df.where(col(self.period) <= period)

    def _meet(
        self, previous_df: DataFrame, current_df: DataFrame, period: int
    ) -> DataFrame:
        """Full outer join on the keys, returning ``old`` and ``new`` structs, null if unmatched."""
        previous_df = previous_df.where(col(self.as_of) == period - 1)
        return full_outer_join_by_key(
            previous_df.drop(self.as_of), current_df.drop(self.as_of), self.keys
        )


@dataclass(frozen=True)
class CumulativeHistory(Timeline):
    """Snapshots whose ``history`` array gains one struct of ``measures`` per active period.

    ``attributes`` keep their latest non-null value. The input has one row per entity and period.
    Exact duplicates are dropped before the shuffle, so group size is bounded by the period count.
    """

    history: str
    measures: Sequence[str]
    attributes: Sequence[str] = ()

    def snapshot(self, df: DataFrame, period: int) -> DataFrame:
        latest_attributes = [
            max_by(name, when(isnotnull(name), col(self.period))).alias(name)
            for name in self.attributes
        ]
        return (
            self._up_to(df, period)
            .groupBy(*self.keys)
            .agg(
                *latest_attributes,
                sort_array(collect_set(self._entry())).alias(self.history),
            )
            .withColumn(self.as_of, lit(period))
        )

    def step(self, previous_df: DataFrame, df: DataFrame, period: int) -> DataFrame:
        current_df = self.snapshot(df.where(col(self.period) == period), period)
        old, new = col("old"), col("new")
        old_history = old[self.history]
        new_history = new[self.history]
        return self._meet(previous_df, current_df, period).select(
            *self.keys,
            *(coalesce(new[name], old[name]).alias(name) for name in self.attributes),
            coalesce(concat(old_history, new_history), old_history, new_history).alias(
                self.history
            ),
            lit(period).alias(self.as_of),
        )

    def backfill(
        self,
        df: DataFrame,
        end_period: int,
        attributes: Literal["latest", "greatest"] = "latest",
    ) -> DataFrame:
        """Build all snapshots through ``end_period``, with ``is_active``, in one shuffle.

        With ``attributes="greatest"``, every snapshot uses the entity's maximum value over all
        periods instead, including later ones, so attributes are constant across snapshots.
        """
        entity_window = Window.partitionBy(*self.keys).orderBy(self.period)
        running_window = entity_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = entity_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        resolve_attribute = {
            "latest": lambda name: F.last(name, ignorenulls=True).over(running_window),
            "greatest": lambda name: F.max(name).over(full_window),
        }[attributes]
        columns = [*self.attributes, *self.measures]
        states = self.distinct_periods(self._up_to(df, end_period), columns).select(
            *self.keys,
            self.period,
            *(resolve_attribute(name).alias(name) for name in self.attributes),
            collect_list(self._entry()).over(running_window).alias(self.history),
        )
        return self.carry_forward(states, end_period)

    def distinct_periods(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Deduplicate the raw rows, leaving them partitioned by entity for downstream windows."""
        periods = collect_set(struct(self.period, *columns)).alias("_periods")
        return (
            df.groupBy(*self.keys).agg(periods).select(*self.keys, inline("_periods"))
        )

    def unnest(self, snapshot: DataFrame, flatten: bool = True) -> DataFrame:
        """Explode the history into rows numbered by ``entry_no``, as columns or as one struct."""
        entries = snapshot.select(
            *self.keys, posexplode(self.history).alias("_at", self.history)
        )
        return entries.select(
            *self.keys,
            (col("_at") + 1).alias("entry_no"),
            f"{self.history}.*" if flatten else self.history,
        )

    def first(self, measure: str) -> Column:
        return get(self.history, 0)[measure]

    def latest(self, measure: str) -> Column:
        return try_element_at(self.history, lit(-1))[measure]

    def growth(self, measure: str) -> Column:
        """Return the latest value divided by the first, treating a first value of 0 as 1."""
        first = self.first(measure)
        return self.latest(measure) / when(first == 0, 1.0).otherwise(first)

    def periods_idle(self) -> Column:
        """Return the periods since the entity was last active, or 0 if active in the snapshot."""
        return col(self.as_of) - self.latest(self.period)

    def _entry(self) -> Column:
        return struct(self.period, *self.measures)


@dataclass(frozen=True)
class LatestSummary(Timeline):
    """Snapshots that describe only an entity's latest active period, with ``is_active``.

    The input has many rows per entity and period. ``summary`` returns the named aggregates over one
    period's rows; they are overwritten when the entity is active and carried forward otherwise.
    Periods are computed separately from the detail rows to limit skew: a hot key's rows are
    shuffled to one task only to the extent that a single summary requires it.
    """

    summary: Callable[[], Sequence[Column]]

    def states(self, df: DataFrame) -> DataFrame:
        """Aggregate to one summary row per entity and active period."""
        return df.groupBy(*self.keys, self.period).agg(*self.summary())

    def snapshot(self, df: DataFrame, period: int) -> DataFrame:
        df = self._up_to(df, period)
        latest_periods = df.groupBy(*self.keys).agg(
            F.max(self.period).alias(self.period)
        )
        states = self.states(
            df.join(latest_periods, [*self.keys, self.period], "left_semi")
        )
        return self._dated(states, lit(period))

    def step(self, previous_df: DataFrame, df: DataFrame, period: int) -> DataFrame:
        current_df = (
            df.where(col(self.period) == period)
            .groupBy(*self.keys)
            .agg(*self.summary())
        )
        is_active = isnotnull("new")
        summary = [
            when(is_active, col("new")[name]).otherwise(col("old")[name]).alias(name)
            for name in current_df.columns
            if name not in self.keys
        ]
        return self._meet(previous_df, current_df, period).select(
            *self.keys,
            *summary,
            lit(period).alias(self.as_of),
            is_active.alias("is_active"),
        )

    def backfill(self, df: DataFrame, end_period: int | None = None) -> DataFrame:
        """Build all snapshots through ``end_period``, by default the latest period in ``df``."""
        if end_period is None:
            end_period = df.agg(F.max(self.period)).first()[0]
        grain = [*self.keys, self.period]
        intervals_df = self._lasting(df.select(*grain).distinct(), end_period)
        return self._repeated(self.states(df).join(intervals_df, grain))


def collect_sorted(columns: Sequence[str], order: str) -> Column:
    """Aggregate a group's rows into an array of structs, sorted by the ``order`` column."""
    keyed = struct(col(order).alias("order"), struct(*columns).alias("item"))
    return sort_array(collect_list(keyed))["item"]
