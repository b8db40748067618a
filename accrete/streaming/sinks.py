"""Idempotent streaming sinks that commit each micro-batch exactly once, even if it is replayed."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from accrete.sources.folders import Folder
from accrete.sources.tables import Table

DEFAULT_NUM_BUCKETS = 4


def create_file_sink(
    stream: DataFrame, path: str, file_format: str = "parquet"
) -> DataStreamWriter:
    """Append a stream to ``path`` using Spark's file sink, which logs each micro-batch's files."""
    writer = stream.writeStream.format(file_format)
    return writer.options(path=path, checkpointLocation=f"{path}_checkpoint")


def create_table_sink(
    stream: DataFrame, table: Table, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Create a sink that calls ``process_batch`` for each uncommitted micro-batch.

    The callback must commit the batch ID as the table's ``mark``. The checkpoint is stored in the
    table directory because neither is usable without the other.
    """

    def process_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(table, batch_id):
            # Force evaluation: a stateful query commits its state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            process_batch(batch_df, batch_id)

    writer = stream.writeStream.foreachBatch(process_if_uncommitted)
    return writer.option("checkpointLocation", f"{table.path}/_checkpoint")


def get_partition_column(
    table: Table, num_buckets: int, key: str, period: Column
) -> Column:
    """Build a state table's partition column from the period and the key's hash bucket.

    This lets a micro-batch recompute from only the affected partitions. The first stream to write
    to the table fixes the bucket count.
    """
    stored_num_buckets = Folder(table.spark, table.path).settled("parts", num_buckets)
    bucket = pmod(xxhash64(key), lit(stored_num_buckets))
    return concat_ws("_", period, lit("hash"), bucket).alias("part")


@dataclass(frozen=True)
class StateTable:
    """A partitioned table of a stream's full history, aggregated to the required grain.

    Non-additive aggregates, such as distinct counts, are recomputed from it. This needs no
    watermark, so late rows are never dropped, and a micro-batch reads only its own partitions.
    Every ``compact_every`` batches, ``merge`` compacts the most recently written partitions.
    """

    table: Table
    merge: Callable[[DataFrame], DataFrame]
    compact_every: int = 32

    def record(self, df: DataFrame, batch_id: int) -> tuple[list[str], DataFrame]:
        """Append a micro-batch unless already committed. Return its partitions and stored rows."""
        if not is_batch_committed(self.table, batch_id):
            if batch_id and batch_id % self.compact_every == 0:
                hot_partitions, _ = self.table.latest_load()
                self.table.overwrite(
                    self.merge(self.table.read(hot_partitions)), hot_partitions
                )
            self.table.append(self.table.regrouped(df), mark=batch_id)
        return self.table.latest_load()


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether the batch is committed to a table that uses batch IDs as progress markers."""
    return batch_id <= int(table.mark() or -1)
