"""Keeping one row per key: deduplication, outer merges, upserts and dimension lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_last,
    struct,
)

from accrete.operators.skew import bucket_count


def deduplicate(
    rows: DataFrame,
    keys: Sequence[str],
    highest: Sequence[str] = (),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one row per key, chosen deterministically regardless of input order.

    Rows are ranked by ``highest`` descending, then by the other columns ascending in schema order,
    always with nulls last. Spark keeps only each task's top row per key before the shuffle, so
    heavily duplicated keys do not cause skew.

    Pass ``columns`` to return only a subset of the non-key columns. Tie-breakers that come after
    them cannot affect the result, so they are pruned and never read.
    """
    output_cols = rows.columns if columns is None else [*keys, *columns]
    tie_breakers = [name for name in rows.columns if name not in (*keys, *highest)]
    while tie_breakers and tie_breakers[-1] not in output_cols:
        tie_breakers.pop()
    order = [*map(desc_nulls_last, highest), *map(asc_nulls_last, tie_breakers)]
    if set(output_cols) == set(keys):
        return rows.select(*output_cols).distinct()
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_place", row_number)
        .where(col("_place") == 1)
        .select(*output_cols)
    )


def full_outer_join_by_key(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two DataFrames with unique keys, returning structs ``old`` and ``new``.

    Keys are cast to their types in ``target``. If ``target`` is bucketed by the first key, it is
    not shuffled and the result keeps its partitioning, so it can be audited and written back
    without a shuffle. Spark loses the output partitioning after a native full outer join, so this
    is implemented as a union grouped by key.
    """
    # Spark preserves a union's partitioning only if both sides use identical key names.
    key_aliases = [f"_key{i}" for i in range(len(keys))]

    def pack_values(rows: DataFrame, side: str) -> DataFrame:
        cast_keys = (col(key).cast(target.schema[key].dataType) for key in keys)
        values = struct(*(name for name in rows.columns if name not in keys))
        return rows.select(*cast_keys, values).toDF(*key_aliases, side)

    repartitioned = pack_values(source, "new").repartition(
        bucket_count(target), key_aliases[0]
    )
    unioned = pack_values(target, "old").unionByName(
        repartitioned, allowMissingColumns=True
    )
    sides = (any_value(side, ignoreNulls=True) for side in ("old", "new"))
    return unioned.groupBy(key_aliases).agg(*sides).toDF(*keys, "old", "new")


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return ``target`` with new keys inserted and ``columns`` (default: all) updated on a match.

    Both inputs must have one row per key. Key matching is null-safe.
    """
    value_cols = [name for name in target.columns if name not in keys]
    update_cols = value_cols if columns is None else columns

    def pack_key_value(rows: DataFrame, side: str) -> DataFrame:
        return rows.select(struct(*keys).alias("key"), struct(*value_cols).alias(side))

    merged = pack_key_value(target, "old").join(
        pack_key_value(updates, "new"), "key", "full"
    )
    newest = coalesce("new", "old")
    oldest = coalesce("old", "new")
    values = [
        (newest if name in update_cols else oldest)[name].alias(name)
        for name in value_cols
    ]
    return merged.select("key.*", *values).select(*target.columns)


def enrich(
    facts: DataFrame,
    dimension: DataFrame,
    foreign_key: str,
    key: str,
    columns: Sequence[str],
) -> DataFrame:
    """Join facts to a dimension and prepend its ``columns``. Unmatched facts are dropped.

    The dimension is deduplicated first to prevent join fan-out. Spark broadcasts it only if it is
    small enough, and otherwise splits any skewed partitions.
    """
    attributes = deduplicate(dimension, [key], columns=columns).withColumnRenamed(
        key, foreign_key
    )
    return facts.join(attributes, foreign_key).select(*columns, *facts.columns)
