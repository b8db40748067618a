"""Maintenance jobs for the activity tables: nightly loads, late-arriving hits and rollbacks."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_min,
    coalesce,
    col,
    count,
    datediff,
    lit,
    size,
    sort_array,
    zeroifnull,
)

from accrete.concurrency import run_concurrently
from accrete.functions.periods import day_range
from accrete.functions.planning import array_literal
from accrete.jobs import job
from accrete.plans.activity_inputs import (
    NIGHTLY_BATCH_PREFIX,
    get_latest_batch_date,
    stored_traffic_source,
    traffic_source_for_loads,
    get_traffic_source,
)
from accrete.plans.activity_loads import METRICS_DAY, SNAPSHOT_DAY
from accrete.plans.activity_tables import (
    ACTIVITY_TABLES,
    HOSTS_CUMULATED,
    LONG_ARRAY_METRICS,
    ONE_DAY,
    USER_DEVICES_CUMULATED,
    USERS_CUMULATED,
    ActivityTable,
    DateListTable,
    list_partition_dates,
)
from accrete.plans.traffic import (
    EVENTS_BY_DAY,
    FIRST_DAY,
    LAST_DAY,
    Traffic,
    by_day,
    filter_by_date_range,
    is_on_time,
    date_pruning_filter,
    sum_hits,
)
from accrete.plans.traffic_summaries import TrafficSummaries
from accrete.sources.deliveries import IngestionLedger
from accrete.sources.folders import materialize, new_scratch_path, scratch
from accrete.sources.inputs import read_input
from accrete.sources.sizing import unsorted_writes
from accrete.sources.tables import LoadValidationError, Table, TableSpec

NIGHTLY_COUNTS = TableSpec(
    "nightly_counts",
    "night date, table_name string, n_keys bigint, total bigint",
    partition="night",
)

# The finest grain that the activity tables need.
_VISIT_KEY = ["user_id", "device_id", "host", "event_date"]


def run_nightly_load(
    run_date: date, batch: DataFrame, devices: DataFrame, warehouse: str
) -> DataFrame:
    """Ingest a nightly batch by event date, update the five activity tables, and return counts.

    Only the ``run_date`` partition of the stored hits is read. Late-arriving hits are merged into
    the date lists directly from the batch, and into the monthly arrays via the daily summaries.
    Rerunning resumes an interrupted load and is a no-op for a completed one.
    """
    spark = batch.sparkSession
    events = EVENTS_BY_DAY.open(spark, warehouse)
    counts = NIGHTLY_COUNTS.open(spark, warehouse)
    tables = [
        (table_def, table_def.spec.open(spark, warehouse))
        for table_def in ACTIVITY_TABLES
    ]
    if counts.has_partition(run_date) and all(
        table_def.is_loaded(table, run_date) for table_def, table in tables
    ):
        return counts.read([run_date])
    for table_def, table in tables:
        table_def.refuse_if_behind(table, run_date - ONE_DAY)
    with unsorted_writes(spark):
        is_latest = IngestionLedger(events).take_once(
            f"{NIGHTLY_BATCH_PREFIX}{run_date}", by_day(batch)
        )
    summaries = TrafficSummaries(spark, warehouse)
    summaries.catch_up(batch if is_latest else None)

    with scratch(spark) as materialize_temp:
        late_hits = materialize_temp(
            sum_hits(filter_by_date_range(batch, None, run_date - ONE_DAY), _VISIT_KEY)
        )
        has_late_hits = not late_hits.isEmpty()

        def update_table(table_def: ActivityTable, table: Table) -> DataFrame:
            table_def.load(table, stored_traffic_source(events, devices), run_date)
            if has_late_hits:
                table_def.take_in_late(table, Traffic(late_hits, devices), summaries)
            return _summarize_totals(table_def.latest_totals(table), table)

        table_counts = run_concurrently(
            spark, *(partial(update_table, *pair) for pair in tables)
        )
    daily_totals = summaries.of_days().where(datediff(lit(run_date), "event_date") >= 0)
    table_counts.append(
        _summarize_totals(daily_totals.withColumnRenamed("hits", "total"), events)
    )
    counts.overwrite(
        _union_by_name(table_counts).withColumn("night", lit(run_date)), [run_date]
    )
    return counts.read([run_date])


@job
def activity_nightly_run(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    first: date = LAST_DAY,
    last: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Run the nightly load on the hits received each day in a range, and report per-table counts.

    A new warehouse first ingests the hits whose ``received_date`` is earlier or null, and seeds its
    activity tables from them.
    """
    warehouse = warehouse or new_scratch_path(spark)
    raw_events, devices = (
        read_input(spark, data_dir, name) for name in ("web_events", "devices")
    )
    received_date = col("received_date")
    events = EVENTS_BY_DAY.open(spark, warehouse)
    if not events.exists():
        historical_events = raw_events.where(
            received_date.isNull() | (received_date < first)
        )
        with unsorted_writes(spark):
            IngestionLedger(events).take_once(
                f"before {first}", by_day(historical_events)
            )
    pending_events = IngestionLedger(events).waiting_rows(data_dir, "web_events")
    cutoff_date = max(get_latest_batch_date(events), first - ONE_DAY)
    if not pending_events.where(
        received_date.isNull() | (received_date <= cutoff_date)
    ).isEmpty():
        raise LoadValidationError(
            f"{events.spec.name}: new files hold hits that no coming night delivers"
        )

    def seed_if_empty(table_def: ActivityTable) -> None:
        table = table_def.spec.open(spark, warehouse)
        seed_date = first - ONE_DAY
        if not table_def.loaded_through(table):
            table_def.seed(
                table,
                stored_traffic_source(events, devices)(None, seed_date),
                seed_date,
            )

    run_concurrently(
        spark, *(partial(seed_if_empty, table_def) for table_def in ACTIVITY_TABLES)
    )
    return _union_by_name(
        run_nightly_load(
            run_date, raw_events.where(received_date == run_date), devices, warehouse
        )
        for run_date in day_range(first, last)
    )


@job
def date_lists_late_replay(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    first: date = FIRST_DAY,
    last: date = METRICS_DAY,
) -> DataFrame:
    """Merge dates seen only in late hits into the stored date lists, and report the affected keys.

    Each date up to ``last`` is added to all snapshots on or after it; earlier snapshots are not
    rewritten. An empty table is first backfilled from ``first`` to ``last`` using on-time hits.
    """
    warehouse = warehouse or new_scratch_path(spark)
    source = get_traffic_source(spark, data_dir, warehouse)(None, last)
    visits = source.signed_in().groupBy(_VISIT_KEY)
    traffic = Traffic(
        materialize(visits.agg(F.max(is_on_time()).alias("on_time"))), source.devices
    )
    on_time_traffic = traffic.where(col("on_time"))
    late_traffic = traffic.where(~col("on_time"))
    pruned_on_time_traffic = on_time_traffic.where(
        date_pruning_filter(late_traffic.events)
    )

    def replay_late_hits(table_def: DateListTable) -> DataFrame:
        table = table_def.spec.open(spark, warehouse)
        lists = table_def.lists
        keys = list(table_def.lists.keys)
        if not table_def.loaded_through(table):
            table_def.backfill(table, on_time_traffic, first, last)
        table_def.refuse_if_behind(table, last)
        watermark = table_def.loaded_through(table)
        baseline = table_def.snapshot(
            pruned_on_time_traffic, watermark
        ).withColumnRenamed(lists.column, "known")
        late_only_dates = coalesce(
            array_except(lists.column, "known"), lists.column
        ).alias(lists.column)
        updates = (
            table_def.snapshot(late_traffic, watermark)
            .join(baseline, keys, "left")
            .select(*keys, late_only_dates)
        )
        updates = materialize(updates.where(size(lists.column) > 0))

        earliest_date = (
            updates.agg(F.min(array_min(lists.column))).first()[0] or date.max
        )
        if snapshot_dates := [
            day for day in list_partition_dates(table) if day >= earliest_date
        ]:
            table_def.add_to_snapshots(table, updates, snapshot_dates)

        added_days = sort_array(updates[lists.column])
        updated_counts = table.read([watermark]).select(
            *keys, size(lists.column).alias("days_after")
        )
        affected_dates = F.filter(
            array_literal(map(str, snapshot_dates), "date"),
            lambda day: day >= added_days[0],
        )
        return updates.join(updated_counts, keys).withColumns(
            {
                "table_name": lit(table_def.spec.name),
                "added_days": added_days,
                "days_before": col("days_after") - size(added_days),
                "n_snapshots": size(affected_dates),
            }
        )

    table_defs = (USERS_CUMULATED, USER_DEVICES_CUMULATED, HOSTS_CUMULATED)
    return _union_by_name(
        run_concurrently(
            spark, *(partial(replay_late_hits, table_def) for table_def in table_defs)
        )
    ).select(
        *("table_name", "user_id", "browser_type", "host"),
        *("added_days", "days_before", "days_after", "n_snapshots"),
    )


def rewind(
    spark: SparkSession, warehouse: str, table: str, day: date | None = None
) -> DataFrame:
    """Roll an activity table back to ``day``, or truncate it if omitted, and report its size.

    Reads no hits and modifies no other table. Subsequent daily loads treat the rolled-back days as
    never loaded. A table that is missing or not loaded past ``day`` is left unchanged.
    """
    table_defs = {table_def.spec.name: table_def for table_def in ACTIVITY_TABLES}
    if table not in table_defs:
        raise ValueError(
            f"{table} is none of the activity tables: {', '.join(table_defs)}"
        )
    target_table = table_defs[table].spec.open(spark, warehouse)
    table_defs[table].rewind(target_table, day)
    return _size_report(table_defs[table], target_table)


@job
def activity_tables_rewind(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2023, 1, 29),
    back_to: date = date(2023, 1, 30),
    last: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Load, roll back, truncate and reload two tables in a new warehouse, and report each stage."""
    warehouse = new_scratch_path(spark)
    days = day_range(first + ONE_DAY, last)
    table_defs = (USER_DEVICES_CUMULATED, LONG_ARRAY_METRICS)
    tables = [
        (table_def, table_def.spec.open(spark, warehouse)) for table_def in table_defs
    ]
    traffic_source = traffic_source_for_loads(data_dir, warehouse, tables, days)

    def run_stages(table_def: ActivityTable, table: Table) -> DataFrame:
        def load_days() -> None:
            for day in days:
                table_def.load(table, traffic_source, day)

        stages = {
            "loaded": load_days,
            "rewound": partial(rewind, spark, warehouse, table_def.spec.name, back_to),
            "emptied": partial(rewind, spark, warehouse, table_def.spec.name),
            "reloaded": partial(
                table_def.seed, table, traffic_source(None, first), first
            ),
        }
        reports = []
        for stage, action in stages.items():
            action()
            reports.append(
                _size_report(table_def, table).select(lit(stage).alias("stage"), "*")
            )
        return _union_by_name(reports)

    return _union_by_name(
        run_concurrently(spark, *(partial(run_stages, *pair) for pair in tables))
    )


def _size_report(table_def: ActivityTable, table: Table) -> DataFrame:
    return table_def.arrays_of(table).agg(
        lit(table_def.spec.name).alias("table_name"),
        lit(table_def.loaded_through(table)).cast("date").alias("loaded_through"),
        count("*").alias("n_rows"),
        zeroifnull(F.sum(size("entries"))).alias("n_entries"),
    )


def _summarize_totals(totals: DataFrame, table: Table) -> DataFrame:
    return totals.agg(
        lit(table.spec.name).alias("table_name"),
        count("*").alias("n_keys"),
        zeroifnull(F.sum("total")).alias("total"),
    )


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
