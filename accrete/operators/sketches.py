"""Approximate distinct counts from daily HyperLogLog sketches.

Sketches are mergeable and take a few kilobytes regardless of cardinality, so daily sketches can be
rolled up to any longer period without rescanning the source data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    datediff,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    when,
    xxhash64,
)

from accrete.functions.periods import month_start, period_range


@dataclass(frozen=True)
class DailySketches:
    """HyperLogLog sketches of the ``value`` column per ``keys`` and ``day``, ignoring nulls.

    Each sketch has ``2 ** precision`` registers. The default gives a standard error of about 1.6%.
    """

    keys: Sequence[str]
    value: str
    day: str = "event_date"
    precision: int = 12

    def build(self, df: DataFrame) -> DataFrame:
        """Build a ``sketch`` and exact ``n_rows`` per key and day. Only aggregates are shuffled."""
        # Sketches support only a few input types, so hash the value to accept any type.
        hashed_value = when(isnotnull(self.value), xxhash64(self.value))
        return df.groupBy(*self.keys, self.day).agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(hashed_value, self.precision).alias("sketch"),
        )

    def merge(self, sketches_df: DataFrame, other_df: DataFrame) -> DataFrame:
        """Merge both inputs into one ``sketch`` per key and day. Merging is idempotent."""
        combined_df = sketches_df.unionByName(other_df, allowMissingColumns=True)
        return combined_df.groupBy(*self.keys, self.day).agg(
            hll_union_agg("sketch").alias("sketch")
        )

    def by_day_and_month(self, sketches_df: DataFrame) -> DataFrame:
        """Return ``n_rows`` and ``n_distinct`` per key, ``grain`` and ``period_start``."""
        day = col(self.day)
        periods = create_map(lit("day"), day, lit("month"), month_start(day))
        return (
            sketches_df.select("*", explode(periods).alias("grain", "period_start"))
            .groupBy(*self.keys, "grain", "period_start")
            .agg(
                F.sum("n_rows").alias("n_rows"),
                _estimate_distinct_count(col("sketch")).alias("n_distinct"),
            )
        )

    def rolling(
        self,
        sketches_df: DataFrame,
        first: date,
        last: date,
        window_sizes: Mapping[str, int],
        as_of: str = "snapshot_date",
    ) -> DataFrame:
        """Estimate rolling distinct counts as of each date from ``first`` to ``last``.

        Window sizes are in days. A key has a row only on dates when its longest window contains a
        sketch, and ``active_days`` is the number of sketches in that window.
        """
        lookback_days = max(window_sizes.values()) - 1
        day = col(self.day)
        as_of_dates = period_range(
            greatest(day, lit(first)), least(day + lookback_days, lit(last))
        )
        age_days = datediff(as_of, day)
        estimates = [
            _estimate_distinct_count(when(age_days < window_size, col("sketch"))).alias(
                name
            )
            for name, window_size in window_sizes.items()
        ]
        # Repartition by key before exploding, so each sketch is shuffled once, not once per date.
        return (
            sketches_df.where(day.between(first - timedelta(days=lookback_days), last))
            .repartition(*self.keys)
            .withColumn(as_of, explode(as_of_dates))
            .groupBy(*self.keys, as_of)
            .agg(count("*").cast("int").alias("active_days"), *estimates)
        )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count from a group's sketches.

    An unmerged sketch uses a running estimate that depends on insertion order. Merging the result
    with itself forces the register-based estimate, which is order-independent.
    """
    merged = hll_union_agg(sketch)
    return hll_sketch_estimate(hll_union(merged, merged))
