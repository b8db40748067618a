"""Data quality checks for keys, duplicates, labels and array lengths, as Parquet enforces none."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, isnotnull, isnull, lit, when

from accrete.functions.formatting import json_object
from accrete.functions.labels import label_ordinal


def count_rows(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Return the row count for each key as ``n_rows``."""
    return df.groupBy(*keys).agg(count("*").alias("n_rows"))


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return null or duplicate primary keys with their ``violation`` type and ``n_rows``."""
    violation = when(_has_null(keys), "null_key").when(
        col("n_rows") > 1, "repeated_key"
    )
    return (
        count_rows(df, keys)
        .select(*keys, violation.alias("violation"), "n_rows")
        .where(isnotnull("violation"))
    )


class KeyAudit:
    """Validates a primary key during another action, such as a write, to avoid a second scan.

    No shuffle is added if the input is already partitioned by any of ``keys`` and ``within``.
    Uniqueness is checked per ``within`` group. Validation is skipped if ``keys`` is empty.
    """

    def __init__(self, keys: Sequence[str], within: Sequence[str] = ()):
        self._keys = keys
        self._group = list(dict.fromkeys([*within, *keys]))
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """Attach the key check to ``df`` without changing its rows. Valid for a single action."""
        if not self._keys:
            return df
        counted_df = df.withColumn(
            "_copies", count("*").over(Window.partitionBy(*self._group))
        )
        invalid_key = when(
            _has_null(self._keys) | (col("_copies") > 1), json_object(*self._keys)
        )
        return counted_df.observe(
            self._observation, F.min(invalid_key).alias("key")
        ).drop("_copies")

    def broken_key(self) -> str | None:
        """After that action, one of the keys that are null or repeated, as JSON."""
        return self._observation.get["key"] if self._keys else None


def duplicate_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with total (``n_rows``) and distinct (``n_versions``) row counts."""
    return (
        count_rows(df, df.columns)
        .groupBy(*keys)
        .agg(F.sum("n_rows").alias("n_rows"), count("*").alias("n_versions"))
        .where(col("n_rows") > 1)
    )


def validate_labels(df: DataFrame, column: str, labels: Sequence[str]) -> DataFrame:
    """Check each value against ``labels`` and report its ``status``, ``ordinal`` and ``n_rows``."""
    value = col(column)
    status = when(value.isNull(), "missing").when(value.isin(*labels), "valid")
    return count_rows(df, [column]).select(
        column,
        status.otherwise("rejected").alias("status"),
        label_ordinal(value, labels).alias("ordinal"),
        "n_rows",
    )


def count_array_lengths(
    df: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the row count (``n_rows``) for each group and ``array_length``."""
    return count_rows(df, [*by, array_size(column).alias("array_length")])


def _has_null(keys: Sequence[str]) -> Column:
    return reduce(or_, map(isnull, keys), lit(False))
