"""Pack tokenized documents into sequences using best-fit decreasing bin packing.

Documents longer than the context window are first split into full windows and a remainder. Pieces
are then assigned, longest first, to the open window with the least capacity that fits, as in Ding
et al., "Fewer truncations improve language modeling" (2024).

Equal-length pieces are interchangeable, so the packing plan for the whole corpus is computed from
the length histogram, one run of equivalent windows at a time. Plan size is bounded by the window
size, regardless of document count. Each piece is then assigned by its rank within its length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from math import isqrt
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    get,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from accrete.functions.planning import array_literal
from accrete.llm.columns import unwrap_columns, wrap_columns
from accrete.llm.tokens import ID_BYTES, token_count
from accrete.llm.word_cache import ID_TYPE
from accrete.operators.ordering import with_exclusive_prefix_sum
from accrete.sources.literals import literal_rows

# Roughly 10 MB. A window size of 4096 produces about 10,000 runs.
_MAX_BROADCAST_RUNS = 200_000


def split_into_pieces(tokenized: DataFrame, window: int) -> DataFrame:
    """Split each document's ``ids`` into full windows and a remainder.

    Each piece has ``doc_id``, ``start`` (its token offset), ``length``, ``ids`` and ``doc_tokens``.
    Documents with no tokens produce no pieces.
    """
    start = col("start")
    doc_tokens = col("doc_tokens")
    return (
        tokenized.select("doc_id", "ids", token_count("ids").alias("doc_tokens"))
        .withColumn("start", explode(_multiples_below(doc_tokens, window)))
        .select(
            "doc_id",
            "start",
            least(doc_tokens - start, lit(window)).alias("length"),
            substring(
                "ids", (start * ID_BYTES + 1).cast("int"), window * ID_BYTES
            ).alias("ids"),
            "doc_tokens",
        )
    )


def assign_pieces_to_sequences(pieces: DataFrame, window: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both zero-based and gapless.

    ``pieces`` must have ``doc_id``, ``start`` and a ``length`` from 1 to ``window``. It is read
    three times, so materialize it first if it is expensive to compute. Existing ``sequence_id`` and
    ``offset`` columns are overwritten, and all others are preserved. The result is independent of
    input partitioning. Null ids are treated like any other value, duplicate pieces are each
    assigned separately, and empty input produces no sequences.
    """
    histogram = dict(pieces.groupBy("length").count().limit(window + 1).collect())
    if not histogram.keys() <= set(range(1, window + 1)):
        raise ValueError(f"Every piece must hold 1 to {window} ids")

    # Use sqrt(n) buckets to rank a frequent length in parallel, with few bucket totals to sum.
    n_buckets = array_literal(
        (isqrt(histogram.get(n, 0)) + 1 for n in range(window + 1)), "int"
    )
    piece_key = struct("doc_id", "start")
    ranked = with_exclusive_prefix_sum(
        wrap_columns(pieces, length=col("length").cast("int"), identity=piece_key),
        "rank",
        lit(1),
        ["identity"],
        pmod(xxhash64("identity"), get(n_buckets, col("length"))),
        by=["length"],
    )
    runs = list(best_fit_decreasing(histogram, window))
    plan = literal_rows(pieces.sparkSession, runs, _RUN_SCHEMA)
    assigned = (
        ranked.join(
            broadcast(plan) if len(runs) <= _MAX_BROADCAST_RUNS else plan, "length"
        )
        .withColumn("number", col("rank") - col("first_rank"))
        .where("number >= 0 AND number < windows * per_window")
        .withColumn("sequence_id", expr("first_window + number DIV per_window"))
        .withColumn("offset", expr("filled + number % per_window * length"))
    )
    return unwrap_columns(assigned, "sequence_id", "offset")


def assemble_sequences(assigned: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Build one row per sequence with its ``ids``, ``n_tokens`` (before padding) and ``pieces``.

    Sequences are padded to ``window`` unless their length is already a power of two.
    """
    piece = struct("offset", "doc_id", "start", "length", "ids")
    sequences = assigned.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        array_sort(collect_list(piece)).alias("pieces"),
    )
    n_tokens = col("n_tokens")
    pad_len = when(bit_count(n_tokens) == 1, 0).otherwise(window - n_tokens).cast("int")
    padding = substring(
        lit(np.full(window, pad_id, ID_TYPE).tobytes()), 1, pad_len * ID_BYTES
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return sequences.select(
        "sequence_id",
        concat(token_ids, padding).alias("ids"),
        "n_tokens",
        transform("pieces", lambda x: x.dropFields("ids")).alias("pieces"),
    )


class Run(NamedTuple):
    """Consecutive windows that each hold ``filled`` tokens and get ``per_window`` more pieces."""

    length: int
    first_rank: int
    first_window: int
    windows: int
    per_window: int
    filled: int


_RUN_SCHEMA = "length int, " + ", ".join(f"{name} long" for name in Run._fields[1:])


def best_fit_decreasing(histogram: Mapping[int, int], window: int) -> Iterator[Run]:
    """Yield the runs that pack ``histogram[length]`` pieces of each length.

    Adding a piece only reduces a window's remaining capacity, so it stays the best fit for that
    length until no more fit. A run of equivalent windows can therefore be filled in one step.
    """
    open_windows, n_opened = _OpenWindows(window), 0
    for length, count in sorted(histogram.items(), reverse=True):
        n_packed = 0
        while remaining := count - n_packed:
            capacity = open_windows.tightest(length) or window
            per_window = min(capacity // length, remaining)
            if capacity < window:
                windows = open_windows.take(capacity, remaining // per_window)
            else:
                windows = range(n_opened, n_opened + remaining // per_window)
                n_opened = windows.stop
            yield Run(
                length,
                n_packed,
                windows.start,
                len(windows),
                per_window,
                window - capacity,
            )
            open_windows.add(capacity - per_window * length, windows)
            n_packed += len(windows) * per_window


class _OpenWindows:
    """Runs of open windows, keyed by remaining capacity and indexed by a max segment tree."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = defaultdict(list)

    def tightest(self, length: int) -> int | None:
        """Return the smallest remaining capacity that fits ``length``, or None if there is none."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        return node - self._leaves

    def add(self, capacity: int, windows: range) -> None:
        if capacity and windows:
            self._runs[capacity].append(windows)
        self._refresh(capacity)

    def take(self, capacity: int, max_windows: int) -> range:
        windows = self._runs[capacity].pop()
        self.add(capacity, windows[max_windows:])
        return windows[:max_windows]

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._largest[node] = capacity if self._runs[capacity] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def _multiples_below(limit: Column, step: int) -> Column:
    return when(limit > 0, sequence(lit(0).cast("long"), limit - 1, lit(step)))
