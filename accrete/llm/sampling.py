"""Bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64


def sample_by_hash(df: DataFrame, column: str, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` distinct rows by hashing ``column``.

    The input is filtered to roughly twice ``max_rows`` before the shuffle.
    """
    row_hash = xxhash64(column)
    candidates = df.where(pmod(row_hash, lit(max(df.count(), 1))) < 2 * max_rows + 20)
    return candidates.distinct().orderBy(row_hash).limit(max_rows)
