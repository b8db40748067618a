"""Web traffic: raw page hits, daily aggregates and per-host reports.

Each hit is assigned to the date in its ``event_time`` string. Hits have no unique key, so identical
rows are not deduplicated.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from accrete.functions.numeric import rounded
from accrete.functions.periods import day_range, parse_day
from accrete.functions.planning import evaluate_once
from accrete.jobs import job
from accrete.operators.datelists import pack_days, unpack_days
from accrete.operators.information import (
    column_entropy,
    distribution_drift,
    value_distribution,
)
from accrete.operators.sketches import DailySketches
from accrete.sources.compaction import DEFAULT_FILE_BYTES, compact
from accrete.sources.deliveries import IngestionLedger
from accrete.sources.folders import materialize
from accrete.sources.inputs import read_input
from accrete.sources.sizing import unsorted_writes
from accrete.sources.tables import LoadValidationError, Table, TableSpec

# Default reporting period.
FIRST_DAY = date(2023, 1, 1)
LAST_DAY = date(2023, 1, 31)

VISITOR_SKETCHES = DailySketches(keys=["host"], value="user_id")

# Hits with invalid timestamps go to the null partition, with the raw string in ``bad_time``.
EVENTS_BY_DAY = TableSpec(
    "web_events_by_day",
    """user_id decimal(20,0), device_id decimal(20,0), host string, url string,
    event_time timestamp_ntz, received_date date, bad_time string, event_date date""",
    partition="event_date",
)
HOST_VISITOR_SKETCHES = TableSpec(
    "host_visitor_sketches",
    "host string, event_date date, sketch binary",
    key=["host", "event_date"],
    partition="event_date",
)


def read_events(
    spark: SparkSession,
    data_dir: str,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Read raw hits with valid timestamps and add ``event_date``, optionally for a date range."""
    return filter_by_date_range(read_input(spark, data_dir, "web_events"), first, last)


def filter_by_date_range(
    events: DataFrame, first: date | None, last: date | None
) -> DataFrame:
    """Filter hits to an inclusive date range and add ``event_date``.

    Valid timestamps sort lexicographically, so the filter compares the raw strings, which allows
    predicate pushdown to the Parquet scan.
    """
    if first:
        events = events.where(col("event_time") >= first.isoformat())
    if last:
        events = events.where(
            col("event_time") < (last + timedelta(days=1)).isoformat()
        )
    return with_event_date(events)


def with_event_date(events: DataFrame) -> DataFrame:
    """Add ``event_date`` and a ``hits`` weight of 1, dropping rows with invalid timestamps."""
    event_date = evaluate_once(parse_day(col("event_time"))).alias("event_date")
    return events.select("*", event_date, lit(1).alias("hits")).where(
        isnotnull("event_date")
    )


def to_stored_schema(events: DataFrame) -> DataFrame:
    """Convert raw hits to the ``EVENTS_BY_DAY`` schema."""
    raw_time = col("event_time")
    is_valid = isnotnull("event_date")
    return (
        events.withColumn("event_date", parse_day(raw_time))
        .withColumn("bad_time", when(~is_valid, raw_time))
        .withColumn("event_time", when(is_valid, raw_time.cast("timestamp_ntz")))
    )


def by_day(events: DataFrame) -> DataFrame:
    """Convert raw hits to the stored schema and rebalance by date to avoid small files."""
    return to_stored_schema(events).hint("rebalance", "event_date")


def read_quarantined_hits(table: Table) -> DataFrame:
    """Read the hits quarantined for invalid timestamps, restoring their raw values."""
    quarantined = table.read([None]).withColumn("event_time", col("bad_time"))
    return quarantined.drop("bad_time", "event_date")


def is_on_time() -> Column:
    """Return whether a hit was received on or before its event date, or has no received date."""
    return isnull("received_date") | (col("received_date") <= col("event_date"))


def collect_event_dates(rows: DataFrame) -> list[date]:
    """Collect the sorted distinct event dates. The result is bounded at one value per day."""
    return sorted(day for (day,) in rows.select("event_date").distinct().collect())


def date_pruning_filter(rows: DataFrame) -> Column:
    """Build a pushdown predicate on ``event_date`` that matches every date in ``rows``."""
    # Pushed-down filters use the Julian calendar for early dates, so match those with a range.
    event_date = col("event_date")
    cutoff = date(1600, 1, 1)
    return (event_date < cutoff) | event_date.isin(
        [d for d in collect_event_dates(rows) if d >= cutoff]
    )


def sum_hits(events: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum ``hits`` per group."""
    return events.groupBy(*group_cols).agg(F.sum("hits").alias("hits"))


def with_browsers(rows: DataFrame, devices: DataFrame) -> DataFrame:
    """Join each row to every browser listed for its device, dropping unmatched rows.

    Aggregate hits by device first, so that high-volume devices such as crawlers don't skew the join.
    """
    return rows.join(devices.where(isnotnull("browser_type")).distinct(), "device_id")


@dataclass(frozen=True)
class Traffic:
    """Builds daily inputs for the activity tables from dated hits, raw or pre-aggregated."""

    events: DataFrame
    devices: DataFrame

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        first: date | None = None,
        last: date | None = None,
    ) -> Traffic:
        events = read_events(spark, data_dir, first, last)
        return cls(events, read_input(spark, data_dir, "devices"))

    @classmethod
    def stored(cls, table: Table, devices: DataFrame, days: Iterable[date]) -> Traffic:
        """Read the given ``EVENTS_BY_DAY`` partitions without listing or scanning any others."""
        return cls(table.read(days).withColumn("hits", lit(1)), devices)

    def where(self, condition: Column) -> Traffic:
        return Traffic(self.events.where(condition), self.devices)

    def signed_in(self) -> DataFrame:
        return self.events.where(isnotnull("user_id"))

    def user_browser_days(self) -> DataFrame:
        by_device = pack_days(self.events, ["user_id", "device_id"], "event_date")
        return (
            with_browsers(by_device, self.devices)
            .withColumn("user_id", col("user_id").cast("string"))
            .select(
                "user_id", "browser_type", explode(unpack_days()).alias("event_date")
            )
        )

    def host_hits(self) -> DataFrame:
        return host_hits(self.events)


def host_hits(events: DataFrame) -> DataFrame:
    """Count ``hits`` (including anonymous) and exact distinct ``visitors`` per host and day."""
    return (
        events.where(isnotnull("host"))
        .groupBy("host", "event_date")
        .agg(F.sum("hits").alias("hits"), count_distinct("user_id").alias("visitors"))
    )


def ingest_new_files(table: Table, data_dir: str) -> DataFrame | None:
    """Append new raw files to ``EVENTS_BY_DAY`` and return their rows, or None if none are new."""
    ledger = IngestionLedger(table)
    if not (files := ledger.new_files(data_dir, "web_events")):
        return None
    events = ledger.read(files, data_dir, "web_events")
    with unsorted_writes(table.spark):
        table.append(by_day(events), mark=ledger.receipt(files))
    return events


def compact_events(
    spark: SparkSession, warehouse: str, target_bytes: int = DEFAULT_FILE_BYTES
) -> DataFrame:
    """Compact small files in each ``EVENTS_BY_DAY`` partition and return per-day statistics.

    No raw input is read, and later loads continue from the compacted table. Files written by earlier
    runs are never deleted here: the table's ``unused_paths`` lists the replaced files to expire.
    """
    table = EVENTS_BY_DAY.open(spark, warehouse)
    if not table.exists():
        raise LoadValidationError(f"{table.spec.name}: the table has not been loaded")
    return compact_days(table, target_bytes)


def compact_days(table: Table, target_bytes: int = DEFAULT_FILE_BYTES) -> DataFrame:
    """Compact an open table like ``compact_events``, deleting replaced files that instance wrote."""
    event_date = col("partition").try_cast("date").alias("event_date")
    files_before = materialize(
        table.files().groupBy(event_date).agg(count("*").alias("files_before"))
    )
    compact(table, target_bytes)
    table.free_own_replaced()
    file_aggs = count("*").alias("files_after"), F.sum("bytes").alias("bytes_after")
    return (
        table.read(table.partitions())
        .groupBy("event_date")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("user_id").alias("n_users"),
            *_event_time_bounds(),
        )
        .join(files_before, "event_date")
        .join(table.files().groupBy(event_date).agg(*file_aggs), "event_date")
    )


@job
def web_events_day_load(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load hits into date partitions with parsed timestamps; return daily counts and time ranges.

    Hits with invalid timestamps are quarantined unchanged and reported under a null date.
    """
    table = EVENTS_BY_DAY.open(spark, warehouse)
    events, receipt = IngestionLedger(table).everything(data_dir, "web_events")
    with unsorted_writes(spark):
        table.overwrite(by_day(events), mark=receipt)
    return _day_report(table.read())


@job
def web_events_daily_ingest(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Ingest files that arrived since the last load and return a daily summary of their hits.

    This appends to the same table as ``web_events_day_load`` and never rewrites existing data.
    If there are no new files, the table is unchanged and the latest load is reported again.
    """
    table = EVENTS_BY_DAY.open(spark, warehouse)
    ingest_new_files(table, data_dir)
    return _day_report(table.latest_load()[1])


@job
def browser_share_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each browser's hit count and share per host, regardless of event time."""
    events = read_input(spark, data_dir, "web_events").withColumn("hits", lit(1))
    by_device = sum_hits(events.where(isnotnull("host")), ["host", "device_id"])
    hits = with_browsers(by_device, read_input(spark, data_dir, "devices"))
    shares = value_distribution(hits, "browser_type", ["host"], weight="hits")
    return shares.withColumnRenamed("n", "n_hits")


@job
def browser_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KL divergence of each host's daily browser mix from its overall distribution."""
    events = read_events(spark, data_dir).where(isnotnull("host"))
    by_device = sum_hits(events, ["host", "event_date", "device_id"])
    hits = with_browsers(by_device, read_input(spark, data_dir, "devices"))
    return distribution_drift(
        hits, "browser_type", ["host"], "event_date", weight="hits"
    ).select("host", "event_date", col("n").alias("n_hits"), rounded("kl_divergence"))


@job
def url_entropy_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Shannon entropy of each host's URL distribution, in bits."""
    events = read_input(spark, data_dir, "web_events")
    pages = events.where(isnotnull("host") & isnotnull("url"))
    return (
        column_entropy(pages, "url", ["host"])
        .withColumn("entropy", rounded("entropy"))
        .withColumnsRenamed({"n_samples": "n_hits", "n_values": "n_urls"})
    )


@job
def host_unique_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact hit counts and approximate distinct visitors per host, by day and by month."""
    sketches = VISITOR_SKETCHES.build(
        read_events(spark, data_dir).where(isnotnull("host"))
    )
    periods = VISITOR_SKETCHES.by_day_and_month(sketches)
    return periods.withColumnsRenamed({"n_rows": "n_hits", "n_distinct": "visitors"})


@job
def rolling_active_users_approx(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    first: date = FIRST_DAY,
    last: date = LAST_DAY,
) -> DataFrame:
    """Estimate rolling weekly and monthly active users per host from stored daily sketches.

    Only files that arrived since the last run are read. Their hits are merged into the sketches for
    their event dates, with no cutoff for late-arriving data.
    """
    table = HOST_VISITOR_SKETCHES.open(spark, warehouse)
    ledger = IngestionLedger(table)
    if files := ledger.new_files(data_dir, "web_events", or_rewritten=True):
        events = with_event_date(ledger.read(files, data_dir, "web_events"))
        new_sketches = materialize(
            VISITOR_SKETCHES.build(events.dropna(subset=["host", "user_id"]))
        )
        affected_dates = collect_event_dates(new_sketches)
        merged = VISITOR_SKETCHES.merge(table.read(affected_dates), new_sketches)
        table.overwrite(merged, affected_dates, mark=ledger.receipt(files))

    window_days = {"weekly_users": 7, "monthly_users": 31}
    days = day_range(first - timedelta(days=max(window_days.values()) - 1), last)
    return VISITOR_SKETCHES.rolling(table.read(days), first, last, window_days)


def _day_report(events: DataFrame) -> DataFrame:
    return events.groupBy("event_date").agg(
        count("*").alias("n_rows"),
        count_if(isnull("user_id")).alias("n_anonymous"),
        *_event_time_bounds(),
    )


def _event_time_bounds() -> tuple[Column, Column]:
    return F.min("event_time").alias("first_time"), F.max("event_time").alias(
        "last_time"
    )
