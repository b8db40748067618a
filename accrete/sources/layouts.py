"""Table file layouts that reduce shuffling and file reads for key-based operations.

Both keyed layouts write sorted files with a bounded row count, in small row groups that have a
Bloom filter on the leading column. Lookups skip row groups by min/max statistics or Bloom filter,
and updates rewrite files of a known size. ``spark.sql.files.maxRecordsPerFile`` sets that size.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from accrete.operators.skew import bucket_count

DEFAULT_ROWS_PER_FILE = 500_000
_ROW_GROUPS_PER_FILE = 16


@dataclass(frozen=True)
class Layout:
    """The default layout, which writes rows without repartitioning or sorting them."""

    columns: Sequence[str] = ()

    def deal(self, df: DataFrame, partition: Sequence[str]) -> DataFrame:
        """Distribute rows across write tasks as the layout requires."""
        return df

    def write(self, df: DataFrame, root: str, partition: Sequence[str]) -> str:
        """Write already distributed rows to a new folder under ``root`` and return its name."""
        folder = f"write={uuid.uuid4().hex}"
        self._writer(df, partition).parquet(
            f"{root}/{folder}", partitionBy=partition or None
        )
        return folder

    def scan(
        self, spark: SparkSession, schema: str, root: str, paths: Sequence[str]
    ) -> DataFrame:
        """Read ``paths`` under ``root``, exposing any usable layout metadata to the planner."""
        reader = spark.read.schema(f"{schema}, write string").option("basePath", root)
        return reader.parquet(*(f"{root}/{path}" for path in paths))

    def _writer(self, df: DataFrame, partition: Sequence[str]) -> DataFrameWriter:
        return df.write


class RangePartitioned(Layout):
    """Each file holds a range of ``columns``. Suits tables where each load changes few keys."""

    def deal(self, df: DataFrame, partition: Sequence[str]) -> DataFrame:
        return df.repartitionByRange(*partition, *self.columns)

    def _writer(self, df: DataFrame, partition: Sequence[str]) -> DataFrameWriter:
        return _data_skipping_writer(
            df.sortWithinPartitions(*partition, *self.columns), self.columns[0]
        )


class Bucketed(Layout):
    """Files are hash-bucketed and sorted by ``columns``. Suits state carried across periods.

    Each new period is merged and written bucket by bucket, so only its own rows are shuffled.
    Each load takes the bucket count from the session and records it in its folder name. The count
    can therefore grow with the table, at the cost of one shuffle when it changes.
    """

    def deal(self, df: DataFrame, partition: Sequence[str]) -> DataFrame:
        return df.repartition(bucket_count(df), *self.columns)

    def write(self, df: DataFrame, root: str, partition: Sequence[str]) -> str:
        num_buckets = bucket_count(df)
        folder = f"write={uuid.uuid4().hex}-{num_buckets}"
        writer = _data_skipping_writer(df, self.columns[0]).option(
            "path", f"{root}/{folder}"
        )
        writer = writer.bucketBy(num_buckets, *self.columns).sortBy(*self.columns)
        with _temporary_table_name(df.sparkSession) as name:
            writer.saveAsTable(name, "parquet", partitionBy=partition or None)
        return folder

    def scan(
        self, spark: SparkSession, schema: str, root: str, paths: Sequence[str]
    ) -> DataFrame:
        num_buckets, *other_counts = {
            path.split("/")[0].partition("-")[2] for path in paths
        }
        if other_counts or not num_buckets:
            return super().scan(spark, schema, root, paths)
        bucket_cols = ", ".join(self.columns)
        location = f"{root}/{{{','.join(paths)}}}"
        with _temporary_table_name(spark) as name:
            spark.sql(
                f"""CREATE TABLE {name} ({schema}, write string) USING parquet
                OPTIONS (basePath {_quote_sql_string(root)}) LOCATION {_quote_sql_string(location)}
                CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {num_buckets} BUCKETS"""
            )
            return spark.table(name)


def max_rows_per_file(df: DataFrame) -> int:
    """Return the session's maximum number of rows per file for keyed layouts."""
    configured = int(df.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile"))
    return configured if configured > 0 else DEFAULT_ROWS_PER_FILE


def _data_skipping_writer(df: DataFrame, column: str) -> DataFrameWriter:
    rows_per_file = max_rows_per_file(df)
    rows_per_group = ceil(rows_per_file / _ROW_GROUPS_PER_FILE)
    options = {
        "maxRecordsPerFile": rows_per_file,
        "parquet.block.row.count.limit": rows_per_group,
        f"parquet.bloom.filter.enabled#{column}": True,
        f"parquet.bloom.filter.expected.ndv#{column}": rows_per_group,
    }
    return df.write.options(**options)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only through its catalog. Dropping an external table keeps its files.
    """
    name = f"accrete_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
