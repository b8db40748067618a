"""Task sizing that scales parallelism with row count to keep per-task memory bounded.

Spark uses the session's shuffle partition count regardless of data volume, and splits scans by size
on disk. Narrow rows take many times that size in memory once they are grouped or sorted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from accrete.operators.skew import bucket_count, shuffle_partition_count
from accrete.session import session_setting
from accrete.sources.layouts import max_rows_per_file

_FILES_PER_TASK = 2
_TASK_BYTES = 16 << 20
_TASK_BYTES_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
)
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_BUCKETING_ENABLED_SETTING = "spark.sql.sources.bucketing.enabled"
_MAX_CONCURRENT_WRITERS = 32
_MAX_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def task_count(rows: DataFrame, num_rows: int) -> int:
    """Return the task count for ``num_rows``: two files' worth each, at least one per bucket."""
    return max(
        ceil(num_rows / (_FILES_PER_TASK * max_rows_per_file(rows))), bucket_count(rows)
    )


@contextmanager
def tasks_sized_for(rows: DataFrame) -> Iterator[None]:
    """Temporarily tune scans and shuffles to use small tasks for data about the size of ``rows``.

    This triggers a count. Session settings that already give smaller or more tasks are preserved.
    If more tasks than buckets are needed, bucketed reads are disabled so that they don't cap join
    parallelism. Stored bucket counts are unchanged.
    """
    spark = rows.sparkSession
    num_tasks = task_count(rows, rows.count())
    conf = spark.conf
    num_partitions = int(
        conf.get(_INITIAL_PARTITIONS_SETTING, None) or shuffle_partition_count(rows)
    )
    settings = {
        name: min(_parse_byte_size(conf.get(name)), _TASK_BYTES)
        for name in _TASK_BYTES_SETTINGS
    }
    settings[_INITIAL_PARTITIONS_SETTING] = max(num_partitions, num_tasks)
    if num_tasks > bucket_count(rows):
        settings[_BUCKETING_ENABLED_SETTING] = False
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(session_setting(spark, name, value))
        yield


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers. Suits tasks that write to few partitions.

    Each task keeps one file open per partition instead of buffering all of its rows to sort them by
    partition. A task that reaches the writer limit falls back to sorting its remaining rows.
    """
    with session_setting(
        spark, _MAX_CONCURRENT_WRITERS_SETTING, _MAX_CONCURRENT_WRITERS
    ):
        yield


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
