"""Balanced sharding that keeps all rows of a group in the same shard.

Groups are sorted by a 64-bit key and range-partitioned to minimize the size of the largest shard.
The shard capacity is found by binary search, with greedy packing as the feasibility check. Greedy
split points would leave all the spare capacity in the last shards, so the plan uses the feasible
split points closest to an even distribution.

Spark computes the start and end offset of every group. A feasibility check needs only the groups
near its split points, so the search fetches just those, refining its bounds with a limited number
of probes per split. The data collected to the driver scales with the number of shards, not the
size of the table. No Python runs on the executors.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    get,
    greatest,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from accrete.functions.planning import array_literal
from accrete.llm.columns import unwrap_columns, wrap_columns
from accrete.operators.ordering import search_sorted, with_exclusive_prefix_sum
from accrete.sources.folders import scratch


@dataclass(frozen=True)
class ShardPlan:
    """The start keys of shards 1, 2, ... Only a single-group shard may exceed ``capacity``."""

    first_keys: tuple[int, ...]
    capacity: int
    row_count: int

    def shard_of(self, key: Column) -> Column:
        return search_sorted(key, self.first_keys, "long")

    def place(self, df: DataFrame, key: Column, row_id: Column) -> DataFrame:
        """Add each row's ``shard`` and ``slot``, a contiguous zero-based position in the shard.

        Slots are ordered by a hash of key and id, which shuffles the shard and spreads a large
        group over many tasks. Null ids are treated like any other id, and duplicate rows get
        adjacent slots. Existing ``shard`` or ``slot`` columns are replaced.
        """
        num_buckets = isqrt(self.row_count // (len(self.first_keys) + 1)) + 1
        keyed_df = wrap_columns(df, shard=self.shard_of(key), key=key, id=row_id)
        row_hash = xxhash64("key", "id")
        assigned_df = with_exclusive_prefix_sum(
            keyed_df,
            "slot",
            lit(1),
            [row_hash, "key", "id"],
            pmod(row_hash, num_buckets),
            by=["shard"],
        )
        return unwrap_columns(assigned_df, "shard", "slot")

    def write(self, df: DataFrame, key: Column, path: str) -> None:
        """Write the rows to a new directory as Parquet, partitioned by shard."""
        sharded_df = df.withColumn("shard", self.shard_of(key))
        sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def plan_shards(
    df: DataFrame,
    key: Column,
    size: Column,
    num_shards: int,
    probes_per_cut: int = 1024,
) -> ShardPlan:
    """Plan ``num_shards`` shards, minimizing the largest. Rows with equal ``key`` stay together.

    ``key`` must be a non-null long, such as a hash. A size that is null or below 1 counts as 1.
    A group larger than the capacity gets its own shard and is excluded when balancing the rest.
    Shards are empty only if there are fewer groups than shards, and the empty ones come last.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    with scratch(df.sparkSession) as materialize:
        groups_df = materialize(
            df.groupBy(key.alias("key")).agg(
                F.sum(greatest(size, lit(1))).alias("size"), count("*").alias("rows")
            )
        )
        group_count, total, row_count = groups_df.agg(
            count("*"), F.sum("size"), F.sum("rows")
        ).first()
        if not group_count:
            return ShardPlan((), 0, 0)
        key_prefix = shiftright("key", 63 - group_count.bit_length() // 2)
        spans_df = with_exclusive_prefix_sum(
            groups_df, "begin", col("size"), ["key"], key_prefix
        )
        spans_df = materialize(
            spans_df.selectExpr("key", "begin", "begin + size AS end")
        )

        offset_index = _GroupOffsetIndex(spans_df, total, num_shards, probes_per_cut)
        capacity = bisect_left(range(total), True, 1, key=offset_index.fits)
        return ShardPlan(offset_index.first_keys(capacity), capacity, row_count)


class _GroupOffsetIndex:
    """Driver-side index of cumulative group offsets, fetched from Spark on demand."""

    def __init__(
        self, spans_df: DataFrame, total: int, num_shards: int, probes_per_cut: int
    ):
        self._spans = spans_df
        self._total = total
        self._shards = num_shards
        self._probes = probes_per_cut
        self._boundaries = [0, total]
        self._known_begins: set[int] = set()
        self._key_from: dict[int, int] = {}

    def fits(self, capacity: int) -> bool:
        """Return whether greedy packing fits all groups into shards of this capacity."""
        while True:
            min_ends, max_ends = self._greedy_ends(capacity)
            if (min_ends[-1] == self._total) == (max_ends[-1] == self._total):
                return max_ends[-1] == self._total
            self._narrow(min_ends, max_ends)

    def first_keys(self, capacity: int) -> tuple[int, ...]:
        """Return the start keys of an even split, adjusted so every shard fits and is non-empty."""
        reversed_df = self._spans.select(
            "key", *(self._total - col(c) for c in ("end", "begin"))
        )
        reversed_index = _GroupOffsetIndex(
            reversed_df.toDF("key", "begin", "end"),
            self._total,
            self._shards,
            self._probes,
        )
        # Greedy packing in reverse order gives a lower bound for each split point.
        min_splits = [
            self._total - end
            for end in reversed([0, *reversed_index._cuts(capacity)[:-1]])
        ]
        splits = self._cuts(
            capacity, list(map(max, self._even_cuts(capacity), min_splits))
        )
        tail_offsets = self._fetch(
            self._spans.orderBy(desc("begin")).limit(self._shards)
        )
        return tuple(
            self._key_from[split] for split in map(min, splits, tail_offsets[1:])
        )

    def _even_cuts(self, capacity: int) -> list[int]:
        """Return the boundaries closest to an even split, capping group sizes at ``capacity``."""
        oversized = (
            self._spans.where(f"end - begin > {capacity}")
            .select("begin", "end")
            .collect()
        )
        excesses = sorted((begin, end - begin - capacity) for begin, end in oversized)
        capped_total = self._total - sum(excess for _, excess in excesses)
        targets = [
            capped_total * shard // self._shards for shard in range(1, self._shards)
        ]
        for begin, excess in excesses:
            targets = [
                target + excess * (2 * (target - begin) > capacity)
                for target in targets
            ]
        begin_rank, end_rank = (
            search_sorted(col(c) - 1, targets, "long") for c in ("begin", "end")
        )
        self._fetch(self._spans.where(begin_rank < end_rank))

        def find_nearest_boundary(target: int) -> int:
            index = bisect_right(self._boundaries, target)
            return min(
                self._boundaries[index - 1 : index + 1],
                key=lambda split: abs(split - target),
            )

        return [*map(find_nearest_boundary, targets), self._total]

    def _cuts(self, capacity: int, end_limits: list[int] | None = None) -> list[int]:
        while (bounds := self._greedy_ends(capacity, end_limits))[0] != bounds[1]:
            self._narrow(*bounds)
        return bounds[0]

    def _greedy_ends(
        self, capacity: int, end_limits: list[int] | None = None
    ) -> tuple[list[int], list[int]]:
        """Return lower and upper bounds on each shard's end offset when packed up to its limit."""
        min_ends, max_ends = [0], [0]
        for end_limit in end_limits or [self._total] * self._shards:
            min_ends.append(self._shard_end(min_ends[-1], capacity, end_limit)[0])
            max_ends.append(self._shard_end(max_ends[-1], capacity, end_limit)[1])
        return min_ends[1:], max_ends[1:]

    def _shard_end(self, start: int, capacity: int, end_limit: int) -> tuple[int, int]:
        target_end = max(start, min(start + capacity, end_limit))
        if target_end >= self._total:
            return self._total, self._total
        index = bisect_right(self._boundaries, target_end)
        prev_boundary, next_boundary = self._boundaries[index - 1 : index + 1]
        if prev_boundary in self._known_begins:
            end = prev_boundary if prev_boundary > start else next_boundary
            return end, end
        return prev_boundary, target_end if prev_boundary > start else next_boundary

    def _narrow(self, min_ends: list[int], max_ends: list[int]) -> None:
        """Fetch groups at evenly spaced offsets within the bounds of each unresolved split."""
        lows, highs = zip(
            *((low, high) for low, high in zip(min_ends, max_ends) if low < high)
        )
        steps = [max(1, (high - low) // self._probes) for low, high in zip(lows, highs)]
        range_index = search_sorted(col("begin"), highs, "long")
        low, step = (
            get(array_literal(values, "long"), range_index) for values in (lows, steps)
        )
        probe_df = self._spans.withColumns({"low": low, "step": step})
        self._fetch(
            probe_df.where("end > low AND end DIV step > begin DIV step").drop(
                "low", "step"
            )
        )

    def _fetch(self, spans_df: DataFrame) -> list[int]:
        spans = spans_df.collect()
        for key, begin, end in spans:
            self._known_begins.add(begin)
            self._key_from[begin] = key
            self._key_from.setdefault(end, key + 1)
        self._boundaries = sorted({*self._boundaries, *self._key_from})
        return sorted(span.begin for span in spans)
