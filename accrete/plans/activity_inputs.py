"""Event sources for the activity table loads.

If the warehouse has a date-partitioned events table, each daily load reads only its own partition.
Otherwise, the raw input is scanned once, regardless of how many tables and days are loaded.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from accrete.plans.activity_tables import (
    ONE_DAY,
    ActivityTable,
    TrafficSource,
    list_partition_dates,
)
from accrete.plans.traffic import EVENTS_BY_DAY, Traffic, filter_by_date_range, sum_hits
from accrete.sources.deliveries import IngestionLedger
from accrete.sources.folders import materialize
from accrete.sources.inputs import read_input
from accrete.sources.tables import LoadValidationError, Table

# Nightly batch names consist of this prefix followed by the batch date.
NIGHTLY_BATCH_PREFIX = "night of "


def get_traffic_source(
    spark: SparkSession, data_dir: str, warehouse: str | None
) -> TrafficSource:
    """Return a source that reads the events table if it exists, or the raw input otherwise.

    A table-backed source raises ``LoadValidationError`` for dates with events pending ingestion.
    The input file listing is cached across all dates and tables that use the source.
    """
    if not has_events_table(spark, warehouse):
        return partial(Traffic.read, spark, data_dir)
    table = EVENTS_BY_DAY.open(spark, warehouse)
    stored_source = stored_traffic_source(table, read_input(spark, data_dir, "devices"))
    latest_batch_date = get_latest_batch_date(table)
    get_pending_rows = cache(
        partial(IngestionLedger(table).waiting_rows, data_dir, "web_events")
    )

    def read_date_range(first: date | None, last: date) -> Traffic:
        if not filter_by_date_range(
            get_pending_rows(last > latest_batch_date), first, last
        ).isEmpty():
            raise LoadValidationError(
                f"{table.spec.name}: ingest the new files before loading {last}"
            )
        return stored_source(first, last)

    return read_date_range


def get_latest_batch_date(events_table: Table) -> date:
    """Return the date of the latest ingested nightly batch, or ``date.min`` if there is none."""
    batches_df = (
        IngestionLedger(events_table)
        .taken()
        .where(col("name").startswith(NIGHTLY_BATCH_PREFIX))
    )
    latest_name = batches_df.agg(F.max("name")).first()[0]
    return (
        date.fromisoformat(latest_name.removeprefix(NIGHTLY_BATCH_PREFIX))
        if latest_name
        else date.min
    )


def stored_traffic_source(table: Table, devices_df: DataFrame) -> TrafficSource:
    def read_date_range(first: date | None, last: date) -> Traffic:
        days = [
            day for day in list_partition_dates(table) if (first or day) <= day <= last
        ]
        return Traffic.stored(table, devices_df, days)

    return read_date_range


def traffic_source_for_loads(
    data_dir: str,
    warehouse: str | None,
    tables: Sequence[tuple[ActivityTable, Table]],
    days: Sequence[date],
) -> TrafficSource:
    """Return a source for loading consecutive days into ``tables`` and seeding any empty ones.

    If multiple loads would scan the raw input, it is aggregated once and staged by load date.
    """
    spark = tables[0][1].spark
    needs_seed = not all(table_def.loaded_through(table) for table_def, table in tables)
    if has_events_table(spark, warehouse) or len(tables) * len(days) + needs_seed == 1:
        return get_traffic_source(spark, data_dir, warehouse)

    raw_traffic = Traffic.read(
        spark, data_dir, None if needs_seed else days[0], days[-1]
    )
    grain = sorted({column for table_def, _ in tables for column in table_def.grain})
    load_date = col("load_date")
    seed_date = days[0] - ONE_DAY
    aggregated_df = sum_hits(raw_traffic.events, [*grain, "event_date"])
    staged_df = materialize(
        aggregated_df.withColumn("load_date", greatest("event_date", lit(seed_date))),
        "load_date",
    )

    def read_date_range(first: date | None, last: date) -> Traffic:
        return Traffic(
            staged_df.where(load_date.between(first or seed_date, last)),
            raw_traffic.devices,
        )

    return read_date_range


def get_or_seed_table(
    table_def: ActivityTable,
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None,
    day: date,
) -> Table:
    """Return a table loaded through ``day``, seeding it if empty and raising if it is stale."""
    table = table_def.spec.open(spark, warehouse)
    if not table_def.loaded_through(table):
        table_def.seed(
            table, get_traffic_source(spark, data_dir, warehouse)(None, day), day
        )
    table_def.refuse_if_behind(table, day)
    return table


def has_events_table(spark: SparkSession, warehouse: str | None) -> bool:
    """Return whether the warehouse contains the date-partitioned events table."""
    return warehouse is not None and EVENTS_BY_DAY.open(spark, warehouse).exists()
