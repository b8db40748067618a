"""Exact distinct counts that can be stored and merged, using sparse bitmaps of integer IDs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bitmap_bit_position,
    bitmap_bucket_number,
    collect_list,
    collect_set,
    flatten,
    size,
    sort_array,
    zeroifnull,
)


@dataclass(frozen=True)
class DistinctBitmaps:
    """Tracks the distinct IDs in ``number`` and the sum of ``total``, grouped by ``keys``.

    IDs start at 1. A set is stored as one ``bitmap`` row per non-empty ``block`` of 32,768 IDs.
    This spreads a large set across rows and tasks, and needs the fewest rows when co-occurring
    values have adjacent IDs. Rows with a null ID go to block 0 and contribute only to the total.

    A bitmap is a sorted array of set bit positions, at two bytes each. Spark's native bitmaps take
    4 KB however few bits are set, and blocks get sparser as the ID range grows.
    """

    keys: Sequence[str]
    number: str
    total: str

    def build(self, df: DataFrame) -> DataFrame:
        """Build bitmaps from rows that are already aggregated by key and ID."""
        block = zeroifnull(bitmap_bucket_number(self.number))
        position = bitmap_bit_position(self.number).cast("smallint")
        return self._collect(
            df.withColumn("block", block), self.keys, collect_set(position)
        )

    def merge(self, bitmaps: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
        """Union the bitmaps for each key, or roll them up to the coarser grain ``by``."""
        # Avoid exploding the bitmaps: each position would be sorted with a copy of all its keys.
        positions = array_distinct(flatten(collect_list("bitmap")))
        return self._collect(bitmaps, self.keys if by is None else by, positions)

    def counts(
        self, bitmaps: DataFrame, name: str, by: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the total and distinct count for each key, or at the coarser grain ``by``."""
        merged, by = (
            (bitmaps, self.keys) if by is None else (self.merge(bitmaps, by), by)
        )
        return merged.groupBy(*by).agg(self._total(), F.sum(size("bitmap")).alias(name))

    def _collect(
        self, df: DataFrame, by: Sequence[str], positions: Column
    ) -> DataFrame:
        bitmap = sort_array(positions).alias("bitmap")
        return df.groupBy(*by, "block").agg(bitmap, self._total())

    def _total(self) -> Column:
        return F.sum(self.total).alias(self.total)
