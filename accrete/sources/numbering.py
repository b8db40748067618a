"""Dense surrogate keys that are stable across loads, for uses such as bitmaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from accrete.operators.ordering import with_row_index
from accrete.sources.folders import Materializer
from accrete.sources.tables import Table


def with_surrogate_keys(
    df: DataFrame, key_table: Table, cluster_col: str, materialize: Materializer
) -> DataFrame:
    """Add a surrogate key column from a two-column table of natural and surrogate keys.

    Unseen keys are appended and numbered on from the table's commit marker, which is the last ID
    assigned. New keys with the same ``cluster_col`` value get adjacent IDs. Null keys get no ID.
    The operation is idempotent, so a failed load can safely be retried.
    """
    key_col, surrogate_col = key_table.spec.schema.names
    keys = (
        df.dropna(subset=key_col)
        .groupBy(key_col)
        .agg(F.min(cluster_col).alias(cluster_col))
    )
    unseen_keys = keys.join(key_table.read_by_key(), key_col, "left_anti")
    new_keys = with_row_index(
        unseen_keys, [cluster_col, key_col], surrogate_col, materialize
    )
    if count := new_keys.count():
        last_id = int(key_table.mark() or 0)
        key_table.append(
            new_keys.withColumn(surrogate_col, col(surrogate_col) + last_id + 1),
            mark=last_id + count,
        )
    return df.join(key_table.read_by_key(), key_col, "left")
