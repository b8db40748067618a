"""Streaming upserts of web events into the activity tables, with no cutoff for late data."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import DataStreamWriter

from accrete.functions.periods import month_start
from accrete.jobs import job
from accrete.plans.activity_tables import HOST_ACTIVITY_REDUCED, USER_DEVICES_CUMULATED
from accrete.plans.traffic import Traffic, with_event_date, sum_hits
from accrete.plans.traffic_summaries import HOST_DAY, USER_SURROGATE_KEYS, VISITORS
from accrete.sources.by_key import look_up, merge_into
from accrete.sources.folders import new_scratch_path, scratch
from accrete.sources.inputs import read_input
from accrete.sources.numbering import with_surrogate_keys
from accrete.sources.tables import LoadValidationError, TableSpec
from accrete.streaming.replay import (
    DEFAULT_BATCHES,
    read_input_stream,
    run_available_now,
)
from accrete.streaming.sinks import is_batch_committed, create_table_sink

LIVE_USER_DEVICES = TableSpec(
    "user_devices_cumulated_live",
    "user_id string, browser_type string, active_days array<date>",
    key=["user_id", "browser_type"],
)
LIVE_HOST_ACTIVITY = TableSpec(
    "host_activity_reduced_live",
    HOST_ACTIVITY_REDUCED.spec.columns,
    key=["host", "month_start"],
    partition="month_start",
)
LIVE_USER_ID_MAPPING = replace(USER_SURROGATE_KEYS, name="user_numbers_live")
LIVE_HOST_VISITORS = TableSpec(
    "host_visitor_sets_live",
    "host string, block bigint, bitmap array<smallint>, hits bigint, event_date date",
    key=["host", "block", "event_date"],
    partition="event_date",
)

# The stream has no lateness cutoff, so hits are not split into on-time and late groups.
_VISITORS = replace(VISITORS, keys=HOST_DAY)


def upsert_user_devices(
    events: DataFrame, devices: DataFrame, warehouse: str
) -> DataStreamWriter:
    """Merge each micro-batch's active dates into the stored array for each user and browser."""
    table = LIVE_USER_DEVICES.open(events.sparkSession, warehouse)
    date_lists = USER_DEVICES_CUMULATED.lists

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = date_lists.collect(
            Traffic(with_event_date(batch_df), devices).user_browser_days()
        )
        merge_into(table, updates_df, date_lists.keys, date_lists.merge, mark=batch_id)

    return create_table_sink(
        events.select("user_id", "device_id", "event_time"), table, process_batch
    )


def upsert_host_activity(events: DataFrame, warehouse: str) -> DataStreamWriter:
    """Merge each batch into the daily visitor bitmaps, and set their counts in the monthly arrays.

    No hit is kept or read again: a visitor costs two bytes for each host and day. The bitmaps and
    the arrays are each marked with their last batch, so a stop between them counts nothing twice.
    """
    spark = events.sparkSession
    specs = (LIVE_HOST_ACTIVITY, LIVE_HOST_VISITORS, LIVE_USER_ID_MAPPING)
    table, bitmaps, id_mapping = (spec.open(spark, warehouse) for spec in specs)
    if not is_batch_committed(bitmaps, int(table.mark() or -1)):
        raise LoadValidationError(
            f"{bitmaps.spec.name}: lacks the visitors that {table.spec.name} counts"
        )

    def merge_bitmaps(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return _VISITORS.merge(existing_df.unionByName(updates_df))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch(spark) as materialize:
            visits = materialize(sum_hits(batch_df, [*HOST_DAY, "user_id"]))
            if not is_batch_committed(bitmaps, batch_id):
                updates_df = _VISITORS.build(
                    with_surrogate_keys(visits, id_mapping, "host", materialize)
                )
                merge_into(
                    bitmaps, updates_df, bitmaps.spec.key, merge_bitmaps, batch_id
                )
            counts = _VISITORS.counts(
                look_up(bitmaps, visits.select(HOST_DAY)), "visitors"
            )
            changes = counts.withColumn("month_start", month_start(col("event_date")))
            merge_into(
                table,
                changes,
                table.spec.key,
                HOST_ACTIVITY_REDUCED.arrays.patch,
                batch_id,
            )

    host_events = with_event_date(events).where(isnotnull("host"))
    return create_table_sink(
        host_events.select(*HOST_DAY, "user_id", "hits"), table, process_batch
    )


@job
def stream_user_devices_cumulated(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream web events and return the active dates per user and browser."""
    warehouse = warehouse or new_scratch_path(spark)
    columns = ["user_id", "device_id", "event_time"]
    events = read_input_stream(
        spark, data_dir, "web_events", columns, warehouse, batches
    )
    devices = read_input(spark, data_dir, "devices")
    run_available_now(upsert_user_devices(events, devices, warehouse))
    return LIVE_USER_DEVICES.open(spark, warehouse).read()


@job
def stream_host_activity_reduced(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the hits into each host's monthly arrays of hits and visitors, and return those."""
    warehouse = warehouse or new_scratch_path(spark)
    columns = ["user_id", "host", "event_time"]
    events = read_input_stream(
        spark, data_dir, "web_events", columns, warehouse, batches
    )
    run_available_now(upsert_host_activity(events, warehouse))
    return LIVE_HOST_ACTIVITY.open(spark, warehouse).read()
