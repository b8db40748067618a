"""Jobs that load, backfill, repair and audit the activity tables."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, zeroifnull

from accrete.concurrency import run_concurrently
from accrete.functions.periods import day_range, month_start
from accrete.jobs import job
from accrete.operators.quality import count_array_lengths
from accrete.operators.skew import filter_matching_groups
from accrete.plans.activity_inputs import (
    has_events_table,
    get_or_seed_table,
    traffic_source_for_loads,
    get_traffic_source,
)
from accrete.plans.activity_tables import (
    ACTIVITY_TABLES,
    HOSTS_CUMULATED,
    HOST_ACTIVITY_REDUCED,
    LONG_ARRAY_METRICS,
    ONE_DAY,
    USERS_CUMULATED,
    USER_DEVICES_CUMULATED,
    ActivityTable,
    DateListTable,
)
from accrete.plans.traffic import (
    FIRST_DAY,
    LAST_DAY,
    Traffic,
    is_on_time,
    date_pruning_filter,
)
from accrete.plans.traffic_summaries import TrafficSummaries
from accrete.sources.catalog import sandbox_table
from accrete.sources.folders import materialize, new_scratch_path
from accrete.sources.literals import literal_rows, period_spine
from accrete.sources.tables import Table, TableSpec

# Default load dates.
SNAPSHOT_DAY = date(2023, 2, 1)
METRICS_DAY = date(2023, 2, 3)

HOST_ACTIVITY_CORRECTIONS = TableSpec(
    "host_activity_corrections",
    """host string, event_date date, hits_before bigint, hits_after bigint,
    visitors_before bigint, visitors_after bigint, month_start date""",
    partition="month_start",
)


@job
def users_cumulated_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    day: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Load one day into each user's active date list and return the new snapshot."""
    return _load_table(USERS_CUMULATED, spark, data_dir, warehouse, day).read([day])


@job
def user_devices_cumulated_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    day: date = LAST_DAY,
) -> DataFrame:
    """Load one day into the active date list per user and browser and return the new snapshot."""
    return _load_table(USER_DEVICES_CUMULATED, spark, data_dir, warehouse, day).read(
        [day]
    )


@job
def hosts_cumulated_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    day: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Load one day of signed-in activity into each host's date list and return the new snapshot."""
    return _load_table(HOSTS_CUMULATED, spark, data_dir, warehouse, day).read([day])


@job
def user_metric_arrays_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    day: date = METRICS_DAY,
) -> DataFrame:
    """Upsert a day's hits into each user's monthly array and return the full table."""
    return _load_table(LONG_ARRAY_METRICS, spark, data_dir, warehouse, day).read()


@job
def host_activity_reduced_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    day: date = METRICS_DAY,
) -> DataFrame:
    """Put a day's hits and visitors into each host's monthly arrays, and return the whole table."""
    return _load_table(HOST_ACTIVITY_REDUCED, spark, data_dir, warehouse, day).read()


@job
def users_cumulated_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    first: date = FIRST_DAY,
    last: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Backfill user snapshots for a date range in a single pass over the events."""
    return _backfill_table(USERS_CUMULATED, spark, data_dir, warehouse, first, last)


@job
def user_devices_cumulated_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    first: date = FIRST_DAY,
    last: date = LAST_DAY,
) -> DataFrame:
    """Backfill snapshots per user and browser for a date range in a single pass over the events."""
    return _backfill_table(
        USER_DEVICES_CUMULATED, spark, data_dir, warehouse, first, last
    )


@job
def hosts_cumulated_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    first: date = FIRST_DAY,
    last: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Backfill host snapshots for a date range in a single pass over the events."""
    return _backfill_table(HOSTS_CUMULATED, spark, data_dir, warehouse, first, last)


@job
def activity_tables_catch_up(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    first: date = date(2023, 1, 30),
    last: date = SNAPSHOT_DAY,
    reload: bool = False,
) -> DataFrame:
    """Load a date range into all five tables and report totals per table and load date.

    Committed loads are skipped, so an interrupted run resumes where it stopped and rerunning a
    completed one is a no-op. Set ``reload`` to reprocess them and pick up late-arriving events. The
    tables are independent and are loaded concurrently.
    """
    warehouse = warehouse or new_scratch_path(spark)
    days = day_range(first, last)
    tables = [
        (table_def, table_def.spec.open(spark, warehouse))
        for table_def in ACTIVITY_TABLES
    ]
    pending_loads = [
        (table_def, table, pending_days)
        for table_def, table in tables
        if (
            pending_days := [
                day for day in days if reload or not table_def.is_loaded(table, day)
            ]
        )
    ]

    if pending_loads:
        traffic_source = traffic_source_for_loads(
            data_dir, warehouse, [load[:2] for load in pending_loads], days
        )

        def catch_up(
            table_def: ActivityTable, table: Table, pending_days: list[date]
        ) -> None:
            for day in pending_days:
                table_def.load(table, traffic_source, day)

        run_concurrently(spark, *(partial(catch_up, *load) for load in pending_loads))

    date_spine_df = period_spine(spark, first, last, "load_date")
    totals_dfs = (
        table_def.totals(table, days)
        .unionByName(date_spine_df, allowMissingColumns=True)
        .withColumn("table_name", lit(table_def.spec.name))
        for table_def, table in tables
    )
    return (
        reduce(DataFrame.union, totals_dfs)
        .groupBy("table_name", "load_date")
        .agg(count("total").alias("n_rows"), zeroifnull(F.sum("total")).alias("total"))
    )


@job
def late_events_repair(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    first: date | None = None,
    last: date = METRICS_DAY,
) -> DataFrame:
    """Apply late-arriving events to the host activity arrays and return the corrections.

    If the table does not exist, it is first seeded with on-time events through ``last``. Each
    affected host and date is overwritten with its full counts, so the repair is idempotent. If the
    warehouse has an events table, the counts come from its visitor bitmaps, which are updated
    incrementally with newly ingested events. Otherwise, they are computed from the raw input. Only
    files containing affected hosts are rewritten, and dates before ``first`` are left unchanged.
    """
    table_def = HOST_ACTIVITY_REDUCED
    warehouse = warehouse or new_scratch_path(spark)
    table = table_def.spec.open(spark, warehouse)
    corrections_table = HOST_ACTIVITY_CORRECTIONS.open(spark, warehouse)
    table_def.refuse_if_behind(table, last)
    traffic_source = get_traffic_source(spark, data_dir, warehouse)

    def seed_if_empty() -> None:
        if not table_def.loaded_through(table):
            table_def.seed(table, traffic_source(None, last).where(is_on_time()), last)

    def write_corrections() -> None:
        # The read is lazy, but this call raises if any date has events pending ingestion.
        events_df = traffic_source(first, last).events
        if has_events_table(spark, warehouse):
            summaries = TrafficSummaries(spark, warehouse)
            summaries.catch_up()
            counts_df = summaries.of_late_days(first, last)
        else:
            counts_df = _late_hit_corrections(events_df)
        corrections_table.overwrite(
            counts_df.withColumn("month_start", month_start(col("event_date")))
        )

    run_concurrently(spark, seed_if_empty, write_corrections)
    corrections_df = corrections_table.read()
    daily_df = corrections_df.withColumnsRenamed(
        {"hits_after": "hits", "visitors_after": "visitors"}
    )
    table_def.set_days(table, daily_df)
    return corrections_df.drop("month_start")


@job
def metric_array_length_audit(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    day: date = METRICS_DAY,
) -> DataFrame:
    """Reload one day of user metric arrays, then count the stored arrays by month and length.

    All arrays for a given month should have the same length.
    """
    table_def = LONG_ARRAY_METRICS
    table = table_def.spec.open(spark, warehouse)
    traffic_source = traffic_source_for_loads(
        data_dir, warehouse, [(table_def, table)], [day]
    )
    if not table_def.loaded_through(table):
        table_def.seed(table, traffic_source(None, day), day)
    table_def.load(table, traffic_source, day)
    return count_array_lengths(table.read(), "metric_array", ["month_start"])


@job
def site_hits_daily_rollup(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    day: date = METRICS_DAY,
) -> DataFrame:
    """Daily totals of each metric up to ``day``, from the users' stored monthly arrays.

    A table that has not been loaded that far is refused, rather than reported short.
    """
    metrics_df = _user_metrics_until(spark, data_dir, warehouse, day)
    totals_df = LONG_ARRAY_METRICS.arrays.daily_totals(
        metrics_df, "metric_array", ["metric_name"]
    )
    return totals_df.toDF("metric_name", "metric_date", "metric_value")


@job
def site_hits_monthly_totals(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    day: date = METRICS_DAY,
) -> DataFrame:
    """Return the ``site_hits_daily_rollup`` totals as one array per metric and month."""
    metrics_df = _user_metrics_until(spark, data_dir, warehouse, day)
    return LONG_ARRAY_METRICS.arrays.monthly_totals(
        metrics_df, "metric_array", ["metric_name"]
    )


@job
def hosts_table_reset_and_reload(
    spark: SparkSession, data_dir: str, day: date = SNAPSHOT_DAY
) -> DataFrame:
    """Truncate and reload a sandbox hosts table, reporting the row count after each stage."""
    activity_df = Traffic.read(spark, data_dir, last=day).signed_in()
    snapshots_df = materialize(
        HOSTS_CUMULATED.lists.backfill(activity_df, day - ONE_DAY, day)
    )
    report_rows = []
    with sandbox_table(spark, HOSTS_CUMULATED.spec) as table:
        stages = {
            "created": table.create,
            "loaded": lambda: table.insert(snapshots_df),
            "emptied": table.truncate,
            "reloaded": lambda: table.insert(
                snapshots_df.where(col("snapshot_date") == day)
            ),
            "dropped": table.drop,
        }
        for stage_no, (stage, action) in enumerate(stages.items(), start=1):
            action()
            exists = table.exists()
            report_rows.append(
                (stage_no, stage, exists, table.read().count() if exists else None)
            )
    schema = "stage_no int, stage string, table_exists boolean, n_rows bigint"
    return literal_rows(spark, report_rows, schema)


def _load_table(
    table_def: ActivityTable,
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None,
    day: date,
) -> Table:
    table = table_def.spec.open(spark, warehouse)
    table_def.load(
        table,
        traffic_source_for_loads(data_dir, warehouse, [(table_def, table)], [day]),
        day,
    )
    return table


def _backfill_table(
    table_def: DateListTable,
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None,
    first: date,
    last: date,
) -> DataFrame:
    table = table_def.spec.open(spark, warehouse)
    table_def.backfill(
        table, get_traffic_source(spark, data_dir, warehouse)(None, last), first, last
    )
    return table.read(day_range(first, last))


def _user_metrics_until(
    spark: SparkSession, data_dir: str, warehouse: str | None, day: date
) -> DataFrame:
    table = get_or_seed_table(LONG_ARRAY_METRICS, spark, data_dir, warehouse, day)
    return LONG_ARRAY_METRICS.arrays.until(table.read(), day)


def _late_hit_corrections(events_df: DataFrame) -> DataFrame:
    """Count hits and visitors with and without late events for each affected host and date.

    The affected keys are identified first to avoid counting visitors for other hosts and dates.
    """
    key_cols = ["host", "event_date"]
    on_time_hits = col("on_time")
    late_events_df = events_df.where(isnotnull("host") & ~is_on_time())
    affected_keys_df = materialize(late_events_df.select(key_cols).distinct())
    return (
        filter_matching_groups(
            events_df.where(date_pruning_filter(affected_keys_df)),
            affected_keys_df,
            key_cols,
        )
        .groupBy(*key_cols, "user_id")
        .agg(count_if(is_on_time()).alias("on_time"), count("*").alias("hits"))
        .groupBy(*key_cols)
        .agg(
            F.sum(on_time_hits).alias("hits_before"),
            F.sum("hits").alias("hits_after"),
            count_if(isnotnull("user_id") & (on_time_hits > 0)).alias(
                "visitors_before"
            ),
            count("user_id").alias("visitors_after"),
        )
    )
