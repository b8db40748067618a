"""Definitions and daily incremental loads of the five activity tables.

Each table is seeded once from all traffic up to a given day. Later loads read only the stored
state and one day's traffic. Any loaded day can be reloaded, but days cannot be skipped. Each
date-list snapshot depends on the previous one, so after changing a day, reload the later days too.
All five are bucketed by key, so a daily load shuffles only the new data, not the stored state.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    dayofmonth,
    explode,
    lit,
    try_add,
)

from accrete.functions.periods import day_range, month_start
from accrete.operators.datelists import DateLists
from accrete.operators.monthly import MonthlyArrays
from accrete.operators.skew import bucket_count
from accrete.plans.traffic import Traffic
from accrete.plans.traffic_summaries import TrafficSummaries
from accrete.sources.by_key import merge_into
from accrete.sources.folders import scratch
from accrete.sources.layouts import Bucketed, max_rows_per_file
from accrete.sources.tables import LoadValidationError, Table, TableSpec

ONE_DAY = timedelta(days=1)
_FILES_PER_TASK = 2

# Returns the traffic for an inclusive date range. A start date of None means no lower bound.
TrafficSource = Callable[[date | None, date], Traffic]


@dataclass(frozen=True)
class ActivityTable(ABC):
    """A table loaded one day at a time from the rows that ``daily`` extracts from the traffic.

    ``grain`` lists the hit columns, other than the event date, that the table depends on.
    """

    spec: TableSpec
    daily: Callable[[Traffic], DataFrame]
    grain: Sequence[str]

    def load(self, table: Table, traffic_source: TrafficSource, day: date) -> None:
        """Load one day. If nothing is loaded yet, first seed the table through the previous day."""
        previous_day = day - ONE_DAY
        if not self.loaded_through(table):
            self.seed(table, traffic_source(None, previous_day), previous_day)
        elif not self.is_loaded(table, previous_day):
            raise LoadValidationError(
                f"{self.spec.name}: cannot load {day} before {previous_day}"
            )
        self._advance(table, self.daily(traffic_source(day, day)), day)

    def refuse_if_behind(self, table: Table, day: date) -> None:
        if (watermark := self.loaded_through(table) or day) < day:
            raise LoadValidationError(
                f"{self.spec.name}: loaded through {watermark}, which is before {day}"
            )

    def rewind(self, table: Table, day: date | None) -> None:
        """Roll back the loads after ``day``, or all loads if it is None, using only stored rows."""
        if not (watermark := self.loaded_through(table)):
            return
        if day is None:
            table.overwrite(table.read([]))
        elif day < watermark:
            self._cut_back(table, day)

    @abstractmethod
    def seed(self, table: Table, traffic: Traffic, end_date: date) -> None:
        """Write the initial state, equivalent to the state after loading through ``end_date``."""

    @abstractmethod
    def take_in_late(
        self, table: Table, late_traffic: Traffic, summaries: TrafficSummaries
    ) -> None:
        """Merge late-arriving hits into the latest state. This operation is idempotent.

        ``summaries`` must already include the late hits. No other hits from those days are read.
        """

    @abstractmethod
    def loaded_through(self, table: Table) -> date | None: ...

    @abstractmethod
    def is_loaded(self, table: Table, day: date) -> bool: ...

    @abstractmethod
    def totals(self, table: Table, days: Sequence[date]) -> DataFrame:
        """Return one ``total`` per ``load_date`` and key covered by that load."""

    @abstractmethod
    def arrays_of(self, table: Table) -> DataFrame:
        """Return the primary array column of every stored row, aliased as ``entries``."""

    @abstractmethod
    def latest_totals(self, table: Table) -> DataFrame:
        """Return each key's ``total`` in the latest state: active day count or monthly hits."""

    @abstractmethod
    def _advance(self, table: Table, daily_rows: DataFrame, day: date) -> None: ...

    @abstractmethod
    def _cut_back(self, table: Table, day: date) -> None: ...


@dataclass(frozen=True)
class DateListTable(ActivityTable):
    """A cumulative table with one date-list snapshot per loaded day."""

    lists: DateLists

    def seed(self, table: Table, traffic: Traffic, end_date: date) -> None:
        table.overwrite(self.snapshot(traffic, end_date), [end_date])

    def backfill(
        self, table: Table, traffic: Traffic, start_date: date, end_date: date
    ) -> None:
        """Write a range of snapshots atomically, truncating the date lists within each bucket."""
        days = day_range(start_date, end_date)
        with scratch(table.spark) as materialize_temp:
            date_lists = materialize_temp(self.snapshot(traffic, end_date))
            bucketed = self.spec.files.deal(date_lists, [])
            parts = (
                self.lists.as_they_stood(bucketed, batch)
                for batch in _batch_days(days, date_lists)
            )
            table.overwrite_in_parts(parts, days)

    def snapshot(self, traffic: Traffic, day: date) -> DataFrame:
        """Build a day's snapshot directly from the traffic, conformed to the table schema."""
        return self.spec.conform(self.lists.snapshot(self.daily(traffic), day))

    def take_in_late(
        self, table: Table, late_traffic: Traffic, summaries: TrafficSummaries
    ) -> None:
        self.add_days(table, self.snapshot(late_traffic, self.loaded_through(table)))

    def add_days(self, table: Table, updates: DataFrame) -> None:
        """Upsert date lists into their snapshots, rewriting only the files with matching keys."""
        merge_into(
            table, updates, self.spec.key, replace(self.lists, keys=self.spec.key).merge
        )

    def add_to_snapshots(
        self, table: Table, updates: DataFrame, days: Sequence[date]
    ) -> None:
        """Merge date lists into the snapshots for ``days``, truncated to each snapshot date.

        Large ranges are merged in several batches. If interrupted, rerun to complete the merge.
        """
        largest_snapshot = table.read([max(days)]).unionByName(
            updates, allowMissingColumns=True
        )
        for batch in _batch_days(days, largest_snapshot):
            self.add_days(table, self.lists.as_they_stood(updates, batch))

    def loaded_through(self, table: Table) -> date | None:
        return max(list_partition_dates(table), default=None)

    def is_loaded(self, table: Table, day: date) -> bool:
        return table.has_partition(day)

    def totals(self, table: Table, days: Sequence[date]) -> DataFrame:
        length = array_size(self.lists.column).cast("bigint")
        return (
            table.read(days).select(self.lists.as_of, length).toDF("load_date", "total")
        )

    def arrays_of(self, table: Table) -> DataFrame:
        return table.read().select(col(self.lists.column).alias("entries"))

    def latest_totals(self, table: Table) -> DataFrame:
        return self.totals(table, list_partition_dates(table)[-1:]).select("total")

    def _advance(self, table: Table, daily_rows: DataFrame, day: date) -> None:
        table.overwrite(
            self.lists.step(table.read_by_key([day - ONE_DAY]), daily_rows, day), [day]
        )

    def _cut_back(self, table: Table, day: date) -> None:
        later_dates = [
            partition for partition in list_partition_dates(table) if partition > day
        ]
        if not table.has_partition(day):
            table.overwrite(
                self.lists.as_they_stood(table.read(later_dates[:1]), [day]), [day]
            )
        table.append(table.read([]), dropping=later_dates)


@dataclass(frozen=True)
class MonthlyTable(ActivityTable):
    """A table of monthly arrays that tracks the last loaded day as its watermark.

    When several metrics share a table, ``owned`` holds the column values that identify the rows
    this load maintains. Other rows are left unchanged. ``summarised`` returns the complete daily
    aggregates for the keys and days affected by late-arriving hits.
    """

    arrays: MonthlyArrays
    summarised: Callable[[TrafficSummaries, DataFrame], DataFrame]
    owned: Mapping[str, str] = field(default_factory=dict)

    def seed(self, table: Table, traffic: Traffic, end_date: date) -> None:
        monthly_arrays = self.arrays.build(self.daily(traffic), end_date)
        table.overwrite(self.claimed(monthly_arrays), mark=end_date)

    def take_in_late(
        self, table: Table, late_traffic: Traffic, summaries: TrafficSummaries
    ) -> None:
        self.set_days(table, self.summarised(summaries, late_traffic.events))

    def set_days(self, table: Table, daily_rows: DataFrame) -> None:
        """Upsert the values for the given keys and days, rewriting only the affected files."""
        watermark = self.loaded_through(table)

        def apply_changes(existing: DataFrame, changes: DataFrame) -> DataFrame:
            return self.claimed(self.arrays.patch(existing, changes, watermark))

        updates = daily_rows.withColumn(
            self.arrays.month, month_start(col(self.arrays.day))
        )
        merge_into(table, self.claimed(updates), self.spec.key, apply_changes)

    def claimed(self, df: DataFrame) -> DataFrame:
        """Add the literal ``owned`` columns that identify rows as belonging to this load."""
        return df.withColumns({name: lit(value) for name, value in self.owned.items()})

    def loaded_through(self, table: Table) -> date | None:
        return date.fromisoformat(watermark) if (watermark := table.mark()) else None

    def is_loaded(self, table: Table, day: date) -> bool:
        return day <= (self.loaded_through(table) or date.min)

    def arrays_of(self, table: Table) -> DataFrame:
        return self._split(table.read())[0].select(self._main_array().alias("entries"))

    def latest_totals(self, table: Table) -> DataFrame:
        return self.arrays_of(table).select(array_sum(col("entries")).alias("total"))

    def totals(self, table: Table, days: Sequence[date]) -> DataFrame:
        load_date = col("load_date")
        total = array_sum(F.slice(self._main_array(), 1, dayofmonth(load_date)))
        owned_rows, _ = self._split(table.read({day.replace(day=1) for day in days}))
        return (
            owned_rows.withColumn("load_date", explode(lit(list(days))))
            .where(month_start(load_date) == col(self.arrays.month))
            .select(load_date, total.alias("total"))
            .where(col("total") > 0)
        )

    def _advance(self, table: Table, daily_rows: DataFrame, day: date) -> None:
        month = day.replace(day=1)
        watermark = max(day, self.loaded_through(table))
        owned_rows, other_rows = self._split(table.read_by_key([month]))
        updated = self.claimed(
            self.arrays.load_day(owned_rows, daily_rows, day, watermark)
        )
        table.overwrite(updated.unionByName(other_rows), [month], mark=watermark)

    def _cut_back(self, table: Table, day: date) -> None:
        months = [
            month
            for month in list_partition_dates(table)
            if month >= day.replace(day=1)
        ]
        owned_rows, other_rows = self._split(table.read(months))
        retained_rows = self.arrays.until(owned_rows, day).unionByName(other_rows)
        table.append(retained_rows, mark=day, dropping=months)

    def _main_array(self) -> Column:
        return col(next(iter(self.arrays.arrays)))

    def _split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        is_owned = lit(True)
        for name, value in self.owned.items():
            is_owned &= col(name) == value
        return df.where(is_owned), df.where(~is_owned)


def list_partition_dates(table: Table) -> list[date]:
    """Return the sorted partition dates of a table partitioned by day or month."""
    return list(map(date.fromisoformat, table.partitions()))


def _batch_days(
    days: Sequence[date], largest_snapshot: DataFrame
) -> list[Sequence[date]]:
    """Split ``days`` into write batches, assuming no snapshot exceeds ``largest_snapshot`` in rows.

    Each task sorts its bucket across all snapshots in a write. Batches are capped at about
    ``_FILES_PER_TASK`` files per task, with a minimum of one snapshot, as in a daily load.
    """
    rows_per_write = (
        bucket_count(largest_snapshot)
        * max_rows_per_file(largest_snapshot)
        * _FILES_PER_TASK
    )
    batch_size = max(rows_per_write // max(largest_snapshot.count(), 1), 1)
    return [
        days[start : start + batch_size] for start in range(0, len(days), batch_size)
    ]


def array_sum(array: Column) -> Column:
    """Sum an array of counts."""
    return aggregate(array, lit(0.0), try_add).cast("bigint")


USERS_CUMULATED = DateListTable(
    TableSpec(
        "users_cumulated",
        "user_id string, dates_active array<date>, snapshot_date date",
        key=["user_id", "snapshot_date"],
        partition="snapshot_date",
        layout=Bucketed(["user_id"]),
    ),
    Traffic.signed_in,
    ["user_id"],
    DateLists(["user_id"], "dates_active", newest_first=True),
)
USER_DEVICES_CUMULATED = DateListTable(
    TableSpec(
        "user_devices_cumulated",
        "user_id string, browser_type string, active_days array<date>, snapshot_date date",
        key=["user_id", "browser_type", "snapshot_date"],
        partition="snapshot_date",
        layout=Bucketed(["user_id"]),
    ),
    Traffic.user_browser_days,
    ["user_id", "device_id"],
    DateLists(["user_id", "browser_type"], "active_days"),
)
HOSTS_CUMULATED = DateListTable(
    TableSpec(
        "hosts_cumulated",
        "host string, active_days array<date>, snapshot_date date",
        key=["host", "snapshot_date"],
        partition="snapshot_date",
        layout=Bucketed(["host"]),
    ),
    Traffic.signed_in,
    ["host", "user_id"],
    DateLists(["host"], "active_days"),
)
LONG_ARRAY_METRICS = MonthlyTable(
    TableSpec(
        "long_array_metrics",
        "user_id decimal(20,0), month_start date, metric_name string, metric_array array<double>",
        key=["user_id", "month_start", "metric_name"],
        partition="month_start",
        layout=Bucketed(["user_id"]),
    ),
    Traffic.signed_in,
    ["user_id"],
    MonthlyArrays(["user_id"], {"metric_array": "hits"}, "double"),
    TrafficSummaries.of_users,
    owned={"metric_name": "site_hits"},
)
HOST_ACTIVITY_REDUCED = MonthlyTable(
    TableSpec(
        "host_activity_reduced",
        "month_start date, host string, hit_array array<int>, unique_visitors_array array<int>",
        key=["host", "month_start"],
        partition="month_start",
        layout=Bucketed(["host"]),
    ),
    Traffic.host_hits,
    ["host", "user_id"],
    MonthlyArrays(
        ["host"], {"hit_array": "hits", "unique_visitors_array": "visitors"}, "int"
    ),
    TrafficSummaries.of_hosts,
)

ACTIVITY_TABLES = (
    USERS_CUMULATED,
    USER_DEVICES_CUMULATED,
    HOSTS_CUMULATED,
    LONG_ARRAY_METRICS,
    HOST_ACTIVITY_REDUCED,
)
