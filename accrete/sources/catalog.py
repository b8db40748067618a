"""Temporary tables with declared schemas, registered in the Spark catalog for querying by name."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from accrete.sources.folders import new_scratch_path
from accrete.sources.tables import TableSpec


class SandboxTable:
    """A managed table that can be created, loaded, truncated and dropped. See ``sandbox_table``."""

    def __init__(self, spark: SparkSession, spec: TableSpec):
        self._spark = spark
        self._spec = spec
        self.database = f"sandbox_{uuid.uuid4().hex}"
        self.name = f"{self.database}.{spec.name}"

    def create(self) -> None:
        partition_clause = (
            f"PARTITIONED BY ({self._spec.partition})" if self._spec.partition else ""
        )
        self._spark.sql(
            f"CREATE TABLE {self.name} ({self._spec.columns}) USING parquet {partition_clause}"
        )

    def exists(self) -> bool:
        return self._spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self._spark.table(self.name)

    def insert(self, df: DataFrame) -> None:
        """Append rows, matching their columns by name."""
        df.to(self.read().schema).write.insertInto(self.name)

    def truncate(self) -> None:
        """Delete all rows but keep the table."""
        self._spark.sql(f"TRUNCATE TABLE {self.name}")

    def drop(self) -> None:
        """Drop the table if it exists."""
        self._spark.sql(f"DROP TABLE IF EXISTS {self.name}")


@contextmanager
def sandbox_table(spark: SparkSession, spec: TableSpec) -> Iterator[SandboxTable]:
    """Yield a table handle in a new, isolated database that is dropped on exit.

    Data left by earlier runs is not visible, and truncating or dropping the table can only delete
    files written inside the block.
    """
    table = SandboxTable(spark, spec)
    spark.sql(
        f"CREATE DATABASE {table.database} LOCATION '{new_scratch_path(spark, 'sandbox')}'"
    )
    try:
        yield table
    finally:
        spark.sql(f"DROP DATABASE {table.database} CASCADE")
