"""Global row indexes, ranks and prefix sums that avoid a single-partition sort.

Rows are range-partitioned into ordered buckets. Each bucket is processed independently, and only
the per-bucket totals are combined to compute the bucket offsets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    row_number,
    shiftright,
    when,
)

from accrete.functions.planning import array_literal
from accrete.operators.skew import shuffle_partition_count
from accrete.sources.folders import Materializer, materialize

_MIN_BUCKET_ROWS = 2_000
_BUCKETS_PER_TASK = 4
_PROBES_PER_BUCKET = 200
_SCORE_BUCKET_BITS = 12

# monotonically_increasing_id stores the row number in the low bits and the partition ID above them.
_ROW_NUMBER_BITS = 33


def make_range_bucketizer(
    df: DataFrame, column: str, max_group_size: int
) -> Callable[[Column], Column]:
    """Return a function that maps a numeric column's values to evenly filled range buckets.

    The bucket count depends on ``max_group_size``, the row count of the largest group to be sorted.
    Boundaries are estimated from a random sample and only affect load balancing. They are computed
    eagerly, so they stay the same across later uses and task retries.
    """
    num_buckets = min(
        max_group_size // _MIN_BUCKET_ROWS + 2,
        _BUCKETS_PER_TASK * shuffle_partition_count(df),
    )
    sample_df = df.sample(
        min(1.0, _PROBES_PER_BUCKET * num_buckets / max(max_group_size, 1)), seed=0
    )
    probabilities = array_literal(
        (i / num_buckets for i in range(1, num_buckets)), "double"
    )
    quantiles = sample_df.agg(
        percentile_approx(column, probabilities, 16 * num_buckets)
    ).first()[0]
    return lambda value: search_sorted(value, sorted(set(quantiles or [])), "double")


def search_sorted(value: Column, bounds: Sequence[float], bound_type: str) -> Column:
    """Count the ascending ``bounds`` less than or equal to ``value``, using binary search."""
    bounds_array = array_literal(bounds, bound_type)
    steps = array_literal(
        (2**power for power in reversed(range(len(bounds).bit_length()))), "int"
    )

    def advance(index: Column, step: Column) -> Column:
        return index + when(
            get(bounds_array, index + step - 1) <= value, step
        ).otherwise(0)

    return aggregate(steps, lit(0), advance)


def with_exclusive_prefix_sum(
    df: DataFrame,
    name: str,
    weight: Column,
    order: Sequence[str | Column],
    bucket: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a column with the sum of ``weight`` over all preceding rows in the same ``by`` group.

    ``bucket`` must be non-decreasing in ``order``. Neither ``bucket`` nor ``by`` may be null.
    """
    bucketed_df = df.withColumns({"_bucket": bucket, "_weight": weight})

    def sum_preceding(
        partition_cols: Sequence[str], order_cols: Sequence[str | Column]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("_weight").over(running_window) - col("_weight")

    offsets_df = (
        bucketed_df.groupBy(*by, "_bucket")
        .agg(F.sum("_weight").alias("_weight"))
        .select(*by, "_bucket", sum_preceding(by, ["_bucket"]).alias("_start"))
    )
    return (
        bucketed_df.withColumn("_inside", sum_preceding([*by, "_bucket"], order))
        .join(offsets_df, [*by, "_bucket"], "left")
        .select(*df.columns, (col("_start") + col("_inside")).alias(name))
    )


def with_row_index(
    df: DataFrame,
    order: str | Sequence[str],
    name: str,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Add a contiguous, zero-based row index. The ``order`` columns must form a unique key.

    The input is scanned twice: once to sample range boundaries and once to sort. The sorted
    partitions are materialized with their local row numbers, so task retries cannot change them.
    The global index is the local row number plus the sizes of all preceding partitions.
    """
    sorted_df = materializer(
        df.orderBy(order).withColumn(name, monotonically_increasing_id())
    )
    partition_id = shiftright(name, _ROW_NUMBER_BITS).cast("int")
    local_index = col(name) % 2**_ROW_NUMBER_BITS
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    return sorted_df.withColumn(
        name, get(array_literal(offsets, "bigint"), partition_id) + local_index
    )


def with_rank(df: DataFrame, score: str, name: str = "place") -> DataFrame:
    """Rank rows by descending integer score. Ties share a rank, and null scores get a null rank.

    Only distinct scores are sorted, so a frequent score does not skew the sort.
    """
    score_counts_df = df.where(isnotnull(score)).groupBy(score).count()
    bucket = -shiftright(score, _SCORE_BUCKET_BITS)
    cumulative_df = with_exclusive_prefix_sum(
        score_counts_df, "_ahead", col("count"), [desc(score)], bucket
    )
    ranks_df = cumulative_df.select(score, (col("_ahead") + 1).alias(name))
    return df.join(ranks_df, score, "left").select(*df.columns, name)


def top_rows(
    df: DataFrame, order: Sequence[str | Column], n: int, name: str = "place"
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. Each task emits at most ``n`` rows."""
    top_df = df.orderBy(*order).limit(n)
    return top_df.withColumn(name, row_number().over(Window.orderBy(*order)))


def leaderboard(
    facts_df: DataFrame, by: Sequence[str], measure: str, name: str
) -> DataFrame:
    """Sum an integer measure per group, ignoring nulls, and rank the totals as ``place``."""
    totals_df = (
        facts_df.where(isnotnull(measure)).groupBy(*by).agg(F.sum(measure).alias(name))
    )
    return with_rank(totals_df, name)
