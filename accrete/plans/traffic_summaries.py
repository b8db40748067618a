"""Incremental daily summaries of stored hits that merge late data without reprocessing its day.

Hit counts are additive. Distinct visitor counts aren't, so each host and day stores its exact
visitor set as bitmaps, separately for on-time and late hits. A summary's commit marker records the
last load it includes, so each load is applied exactly once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, trunc

from accrete.concurrency import run_concurrently
from accrete.jobs import job
from accrete.operators.distinct import DistinctBitmaps
from accrete.operators.skew import filter_matching_groups
from accrete.plans.traffic import (
    EVENTS_BY_DAY,
    with_event_date,
    ingest_new_files,
    is_on_time,
    sum_hits,
)
from accrete.sources.by_key import look_up, merge_into
from accrete.sources.deliveries import Ledger
from accrete.sources.folders import new_scratch_path, scratch
from accrete.sources.layouts import Bucketed
from accrete.sources.numbering import with_surrogate_keys
from accrete.sources.sizing import task_count, tasks_sized_for
from accrete.sources.tables import Table, TableSpec

HOST_DAY = ["host", "event_date"]
VISITORS = DistinctBitmaps([*HOST_DAY, "on_time"], number="user_no", total="hits")

# The commit marker holds the user count, which is also the last surrogate key assigned.
USER_SURROGATE_KEYS = TableSpec(
    "user_numbers",
    "user_id decimal(20,0), user_no bigint",
    key=["user_id"],
    layout=Bucketed(["user_id"]),
)
HOST_VISITORS = TableSpec(
    "host_visitor_sets",
    """host string, block bigint, on_time boolean, bitmap array<smallint>, hits bigint,
    event_date date""",
    key=["host", "block", "on_time", "event_date"],
    partition="event_date",
)
USER_HITS = TableSpec(
    "user_daily_hits",
    "user_id decimal(20,0), hits bigint, event_date date",
    key=["user_id", "event_date"],
    partition="event_date",
)
DAILY_HITS = TableSpec("daily_hits", "event_date date, hits bigint")


@dataclass(frozen=True)
class _SummarySpec:
    """A summary table: ``of`` aggregates surrogate-keyed visits, ``add_up`` merges rows by key."""

    spec: TableSpec
    of: Callable[[DataFrame], DataFrame]
    add_up: Callable[[DataFrame], DataFrame]

    def add(self, table: Table, visits: DataFrame, load_id: int) -> None:
        def combine(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            return self.add_up(existing.unionByName(incoming))

        if self.spec.key:
            merge_into(table, self.of(visits), self.spec.key, combine, mark=load_id)
        else:
            table.overwrite(combine(table.read(), self.of(visits)), mark=load_id)

    def rebuild(self, table: Table, visits: DataFrame, load_id: int) -> None:
        table.overwrite(self.of(visits), mark=load_id)


def _aggregate_visits(hits: DataFrame) -> DataFrame:
    valid = hits.where(isnotnull("event_date")).withColumn("on_time", is_on_time())
    return valid.groupBy(*VISITORS.keys, "user_id").agg(count("*").alias("hits"))


def _aggregate_host_visitors(visits: DataFrame) -> DataFrame:
    return VISITORS.build(visits.where(isnotnull("host")))


def _aggregate_user_hits(rows: DataFrame) -> DataFrame:
    return sum_hits(rows.where(isnotnull("user_id")), USER_HITS.key)


def _aggregate_daily_hits(rows: DataFrame) -> DataFrame:
    return sum_hits(rows, ["event_date"])


_SUMMARIES = (
    _SummarySpec(HOST_VISITORS, _aggregate_host_visitors, VISITORS.merge),
    _SummarySpec(USER_HITS, _aggregate_user_hits, _aggregate_user_hits),
    _SummarySpec(DAILY_HITS, _aggregate_daily_hits, _aggregate_daily_hits),
)


@dataclass(frozen=True)
class TrafficSummaries:
    """Summary tables derived from a warehouse's date-partitioned events table."""

    spark: SparkSession
    warehouse: str

    def catch_up(self, latest_batch: DataFrame | None = None) -> None:
        """Update all summaries. ``latest_batch`` holds the last load's raw rows, if available.

        Only the loads missing from a summary are read. A summary is rebuilt from all stored hits
        if it is new, or if compaction has merged those loads with earlier ones.
        """
        events = self._open(EVENTS_BY_DAY)
        user_keys = self._open(USER_SURROGATE_KEYS)
        ledger = Ledger(events)
        if not (load_ids := ledger.loads()):
            return
        tables = [(summary, self._open(summary.spec)) for summary in _SUMMARIES]
        for marker in {table.mark() for _, table in tables} - {str(load_ids[-1])}:
            stale = [pair for pair in tables if pair[1].mark() == marker]
            if latest_batch is not None and marker in map(str, load_ids[-2:-1]):
                hits, update = with_event_date(latest_batch), _SummarySpec.add
            elif marker and (unprocessed := ledger.rows_after(int(marker))) is not None:
                hits, update = unprocessed, _SummarySpec.add
            else:
                hits, update = events.read(events.partitions()), _SummarySpec.rebuild
            with tasks_sized_for(hits), scratch(self.spark) as materialize:
                visits = materialize(
                    with_surrogate_keys(
                        materialize(_aggregate_visits(hits)),
                        user_keys,
                        "host",
                        materialize,
                    )
                )
                updates = (
                    partial(update, *pair, visits, load_ids[-1]) for pair in stale
                )
                run_concurrently(self.spark, *updates)

    def of_hosts(self, hits: DataFrame) -> DataFrame:
        """Return total ``hits`` and ``visitors`` for each host and day present in the input."""
        lookup_keys = hits.select(*HOST_DAY).dropna()
        return VISITORS.counts(
            look_up(self._open(HOST_VISITORS), lookup_keys), "visitors", HOST_DAY
        )

    def of_late_days(self, start_date: date | None, end_date: date) -> DataFrame:
        """Return hits and visitors before and after late data for each affected host and day."""
        table = self._open(HOST_VISITORS)
        days = map(date.fromisoformat, table.partitions())
        bitmaps = table.read(
            day for day in days if (start_date or day) <= day <= end_date
        )
        affected = filter_matching_groups(
            bitmaps, bitmaps.where("NOT on_time"), HOST_DAY
        )

        def count_traffic(rows: DataFrame, suffix: str) -> DataFrame:
            counts = VISITORS.counts(rows, f"visitors_{suffix}", HOST_DAY)
            return counts.withColumnRenamed("hits", f"hits_{suffix}")

        before = count_traffic(affected.where("on_time"), "before")
        return count_traffic(affected, "after").join(before, HOST_DAY, "left").fillna(0)

    def of_users(self, hits: DataFrame) -> DataFrame:
        """Return total ``hits`` for each user and day present in the input."""
        return look_up(self._open(USER_HITS), hits.select(*USER_HITS.key).dropna())

    def of_days(self) -> DataFrame:
        """Return total ``hits`` per day."""
        return self._open(DAILY_HITS).read()

    def by_period(self, period: str) -> DataFrame:
        """Return each host's ``hits`` and exact ``visitors`` per week, month, quarter or year."""
        period_start = trunc("event_date", period)
        group_cols = ["host", "period_start"]
        bitmaps = (
            self._open(HOST_VISITORS).read().withColumn("period_start", period_start)
        )
        # The hit count is an upper bound on both the number of bitmaps and their total cardinality.
        num_tasks = task_count(
            bitmaps, self.of_days().agg(F.sum("hits")).first()[0] or 0
        )
        return VISITORS.counts(
            bitmaps.repartition(num_tasks, *group_cols, "block"), "visitors", group_cols
        )

    def _open(self, spec: TableSpec) -> Table:
        return spec.open(self.spark, self.warehouse)


@job
def host_period_visitors(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    period: str = "week",
) -> DataFrame:
    """Ingest new files and count each host's hits and exact distinct visitors per calendar period.

    ``period`` is a week, month, quarter or year. The counts come from the stored daily bitmaps,
    into which new hits are merged no matter how late they arrive.
    """
    if period not in ("week", "month", "quarter", "year"):
        raise ValueError(f"{period} is not a week, month, quarter or year")
    summaries = TrafficSummaries(spark, warehouse or new_scratch_path(spark))
    summaries.catch_up(
        ingest_new_files(EVENTS_BY_DAY.open(spark, summaries.warehouse), data_dir)
    )
    return summaries.by_period(period)
