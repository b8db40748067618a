"""Key-based lookups and merges whose cost scales with the files that contain the keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, bool_or, col, collect_set, lit, struct

from accrete.sources.folders import scratch
from accrete.sources.tables import FILE_COLUMN, Table

# Up to this many keys are pushed down as an IN list. Larger sets use a min/max range filter.
_MAX_LITERAL_KEYS = 200


def look_up(table: Table, lookup_keys: DataFrame) -> DataFrame:
    """Return the table rows that match ``lookup_keys`` on all of its columns. Nulls never match.

    Small key sets read only their buckets and row groups. Large ones are joined to a bucketed table
    without shuffling it. ``lookup_keys`` is read more than once and must use the table's types.
    """
    partitions, scan_filter = _reach(table, lookup_keys)
    candidates = table.read_by_key(partitions).where(scan_filter)
    partition_col = table.spec.partition
    if partition_col not in lookup_keys.columns:
        return candidates.join(lookup_keys, lookup_keys.columns, "left_semi").select(
            candidates.columns
        )
    # Using the partition column as a join key would make Spark shuffle the bucketed table.
    join_keys = lookup_keys.drop(partition_col).columns
    partitions_by_key = lookup_keys.groupBy(join_keys).agg(
        collect_set(partition_col).alias(partition_col)
    )
    join_conditions = [col(key) == col(f"_{key}") for key in join_keys]
    join_conditions.append(array_contains(f"_{partition_col}", col(partition_col)))
    return candidates.join(
        _prefix_columns(partitions_by_key), join_conditions, "left_semi"
    )


def merge_into(
    table: Table,
    changes: DataFrame,
    on: Sequence[str],
    combine: Callable[
        [DataFrame, DataFrame], DataFrame
    ] = lambda existing, changes: changes,
    mark: object = None,
) -> DataFrame:
    """Merge ``changes`` into the table, using the ``on`` columns as the merge key.

    Matched rows are replaced with ``combine(matched rows, changes)``, which defaults to an upsert.
    It may insert, update and delete, but only for keys present in ``changes``. Key comparison is
    null-safe.

    The merge is copy-on-write. A scan of the key columns finds the files that contain a match, only
    those are rewritten, and the file swap is committed atomically with the ``mark``.
    Returns all rows of the replaced files, so that callers can report what changed.
    """
    with scratch(table.spark) as materialize:
        changes = materialize(changes)
        keys = changes.select(
            *(col(name).cast(table.spec.schema[name].dataType) for name in on)
        )

        def filter_by_keys(df: DataFrame, how: str = "left_semi") -> DataFrame:
            join_conditions = [col(name).eqNullSafe(col(f"_{name}")) for name in on]
            return df.join(_prefix_columns(keys), join_conditions, how)

        files = []
        if table.exists():
            partitions, scan_filter = _reach(table, keys)
            matched = filter_by_keys(
                table.read_with_files(partitions).where(scan_filter)
            )
            files = [
                file for (file,) in matched.select(FILE_COLUMN).distinct().collect()
            ]
        existing = table.read_files(files).drop(FILE_COLUMN)
        merged = table.spec.conform(combine(filter_by_keys(existing), changes))
        table.replace_files(
            files, filter_by_keys(existing, "left_anti").unionByName(merged), mark=mark
        )
    return existing


def _reach(table: Table, keys: DataFrame) -> tuple[set | None, Column]:
    """Return the partitions to scan for ``keys`` (None if unknown) and a pushdown filter."""
    sort_cols = (name for name in table.spec.files.columns if name in keys.columns)
    leading_col = next(sort_cols, keys.columns[0])
    partition_col = table.spec.partition
    partition_cols = [partition_col] if partition_col in keys.columns else []
    leading_key, key_rows = col(leading_col), keys.take(_MAX_LITERAL_KEYS + 1)
    if len(key_rows) <= _MAX_LITERAL_KEYS:
        values = {row[leading_col] for row in key_rows}
        scan_filter = leading_key.isin(list(values - {None}))
        has_null = None in values
    else:
        min_key, max_key, has_null, key_rows = keys.agg(
            *(F.min(leading_key), F.max(leading_key), bool_or(leading_key.isNull())),
            collect_set(struct(lit(0), *partition_cols)),
        ).first()
        scan_filter = leading_key.between(min_key, max_key)
    partitions = {row[partition_col] for row in key_rows} if partition_cols else None
    return partitions, scan_filter | leading_key.isNull() if has_null else scan_filter


def _prefix_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"_{name}" for name in df.columns))
