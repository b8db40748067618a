"""Type 2 slowly changing dimensions (SCD): one row per version of an entity's tracked values."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from accrete.operators.keyed import full_outer_join_by_key


@dataclass(frozen=True)
class Type2History:
    """SCD Type 2 history of the ``tracked`` columns, from snapshots with period column ``as_of``.

    ``start`` and ``end`` are inclusive. The current version's ``end`` is never null: it is the
    period the history was built for, which every row also stores in ``as_of``. State comparisons
    are null-safe. Windows are partitioned by entity, so they stay small.
    """

    keys: Sequence[str]
    tracked: Sequence[str]
    as_of: str
    start: str
    end: str

    def streaks(self, snapshots: DataFrame) -> DataFrame:
        """Add ``previous_*`` values, ``change_indicator`` and ``streak_identifier`` to each row.

        An entity's first row does not count as a change, so streak identifiers start at 0.
        """
        entity_window = Window.partitionBy(*self.keys).orderBy(self.as_of)
        running_window = entity_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        previous_state = col("_before")
        return (
            snapshots.withColumn("_before", lag(self._state()).over(entity_window))
            .select(
                *self.keys,
                self.as_of,
                *self.tracked,
                *(
                    previous_state[name].alias(f"previous_{name}")
                    for name in self.tracked
                ),
                when(previous_state != self._state(), 1)
                .otherwise(0)
                .alias("change_indicator"),
            )
            .withColumn(
                "streak_identifier",
                F.sum("change_indicator").over(running_window).cast("int"),
            )
        )

    def backfill(self, snapshots: DataFrame, period: int) -> DataFrame:
        """Build the full history as of ``period``. Gaps in the snapshots do not split a version."""
        snapshots_to_date = snapshots.where(col(self.as_of) <= period)
        return self.from_spans(
            snapshots_to_date, period, first=self.as_of, last=self.as_of
        )

    def from_spans(
        self, spans: DataFrame, period: int, first: str = "first", last: str = "last"
    ) -> DataFrame:
        """Build the history as of ``period`` by merging consecutive spans with the same state."""
        entity_window = Window.partitionBy(*self.keys).orderBy(first)
        running_window = entity_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            spans.withColumn(
                "_changed", lag(self._state()).over(entity_window) != self._state()
            )
            .withColumn("_run", count_if("_changed").over(running_window))
            .groupBy(*self.keys, "_run", *self.tracked)
            .agg(F.min(first).alias(self.start), F.max(last).alias(self.end))
            .select(*self._stamped(period))
        )

    def changes(
        self, history: DataFrame, snapshots: DataFrame, period: int, **if_absent: object
    ) -> DataFrame:
        """Compare the previous period's open versions with the snapshot for ``period``.

        ``change_type`` is ``new``, ``unchanged``, ``changed``, or ``missing`` if the entity is not
        in the snapshot. The ``old_*`` columns hold the open version's state and start. If
        ``if_absent`` is given, missing entities are instead carried forward with those overrides,
        so the snapshot only needs to contain active entities.
        """
        open_versions_df = history.where(col(self.end) == period - 1).select(
            *self.keys, self._state().alias("state"), self.start
        )
        snapshot_df = snapshots.where(col(self.as_of) == period).select(
            *self.keys, *self.tracked
        )
        old_state, new_state = col("old.state"), col("new")
        if if_absent:
            fallback_cols = (
                lit(if_absent.get(name, old_state[name])).alias(name)
                for name in self.tracked
            )
            new_state = coalesce(new_state, struct(*fallback_cols))
        change_type = (
            when(old_state.isNull(), "new")
            .when(new_state.isNull(), "missing")
            .when(old_state == new_state, "unchanged")
            .otherwise("changed")
        )
        return full_outer_join_by_key(open_versions_df, snapshot_df, self.keys).select(
            *self.keys,
            change_type.alias("change_type"),
            *(old_state[name].alias(f"old_{name}") for name in self.tracked),
            col("old")[self.start].alias(f"old_{self.start}"),
            *(new_state[name].alias(name) for name in self.tracked),
        )

    def step(
        self, history: DataFrame, snapshots: DataFrame, period: int, **if_absent: object
    ) -> DataFrame:
        """Incrementally update the previous period's history. Closed versions are not shuffled."""
        change_type = col("change_type")

        def build_version(prefix: str, start: Column, end: Column) -> Column:
            state_cols = (col(prefix + name).alias(name) for name in self.tracked)
            return struct(*state_cols, start.alias(self.start), end.alias(self.end))

        old_end = when(change_type == "unchanged", period).otherwise(period - 1)
        versions = array(
            when(
                change_type != "new",
                build_version("old_", col(f"old_{self.start}"), old_end),
            ),
            when(
                change_type.isin("new", "changed"),
                build_version("", lit(period), lit(period)),
            ),
        )
        updated_df = (
            self.changes(history, snapshots, period, **if_absent)
            .select(*self.keys, inline(versions))
            .where(isnotnull(self.start))
        )
        closed_df = history.where(col(self.end) < period - 1)
        return updated_df.select(*self._stamped(period)).union(
            closed_df.select(*self._stamped(period))
        )

    def look_up(self, df: DataFrame, history: DataFrame, period: str) -> DataFrame:
        """Add tracked values with a point-in-time join on ``period``. Unmatched rows get nulls."""
        versions_df = history.select(struct(*history.columns).alias("_run"))
        version = col("_run")
        join_conditions = [col(key) == version[key] for key in self.keys]
        join_conditions.append(
            col(period).between(version[self.start], version[self.end])
        )
        return df.join(versions_df, join_conditions, "left").select(
            *df.columns, *(version[name].alias(name) for name in self.tracked)
        )

    def transitions(self, snapshots: DataFrame) -> DataFrame:
        """Return each state transition's count (``n_moves``) and probability (``share``)."""
        entity_window = Window.partitionBy(*self.keys).orderBy(self.as_of)
        transitions_df = snapshots.select(
            lag(self._state()).over(entity_window).alias("before"),
            self._state().alias("after"),
        )
        source_state_total = F.sum("n_moves").over(Window.partitionBy("before"))
        return (
            transitions_df.where(isnotnull("before"))
            .groupBy("before", "after")
            .agg(count("*").alias("n_moves"))
            .withColumn("share", col("n_moves") / source_state_total)
        )

    def audit(self, history: DataFrame) -> DataFrame:
        """Count the versions that violate each SCD integrity ``rule``, as ``n_broken``."""
        entity_window = Window.partitionBy(*self.keys).orderBy(self.start, self.end)
        start, end = col(self.start), col(self.end)
        next_start = lead(start).over(entity_window)
        violations = {
            "ends_after_start": end < start,
            "no_overlap": next_start <= end,
            "no_gap": next_start > end + 1,
            "neighbours_differ": lead(self._state()).over(entity_window)
            == self._state(),
            "last_run_is_open": next_start.isNull() & (end != col(self.as_of)),
        }
        counts_df = history.withColumns(violations).agg(
            *(count_if(rule).alias(rule) for rule in violations)
        )
        return counts_df.unpivot([], list(violations), "rule", "n_broken")

    def _state(self) -> Column:
        return struct(*self.tracked)

    def _stamped(self, period: int) -> list[str | Column]:
        return [
            *self.keys,
            *self.tracked,
            self.start,
            self.end,
            lit(period).alias(self.as_of),
        ]
