"""Skew-tolerant joins for groups that may be too large for a single task.

Both joins match rows to an aggregate with one row per group. Spark broadcasts the aggregate if it
is small at runtime, and otherwise splits skewed partitions across tasks. Skew join optimization
only applies when both sides come directly from a shuffle and no downstream operator depends on the
output partitioning. Using a struct as the join key ensures both, and also makes the join null-safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct


def shuffle_partition_count(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def bucket_count(df: DataFrame) -> int:
    """Return the bucket count for stored state: shuffle partitions if set, else one per core."""
    spark = df.sparkSession
    configured_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured_partitions or spark.sparkContext.defaultParallelism)


def with_group_aggregates(
    df: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add the named group-level aggregates to every row."""
    join_key = struct(*by).alias("_group")
    aggregated_df = df.groupBy(*by).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return (
        df.select("*", join_key)
        .join(aggregated_df.select(join_key, *aggregates), "_group")
        .drop("_group")
    )


def filter_matching_groups(
    df: DataFrame, other_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return rows whose group key also appears in ``other_df``, using a null-safe semi join."""
    join_key = struct(*by).alias("_group")
    keys_df = other_df.select(*by).distinct().select(join_key)
    return df.select("*", join_key).join(keys_df, "_group", "left_semi").drop("_group")
