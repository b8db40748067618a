"""Small DataFrames built from literal values, such as request lists, reports and calendars."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from accrete.functions.periods import period_range


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it starts no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def period_spine(
    spark: SparkSession,
    start: int | date | Column,
    end: int | date | Column,
    output_col: str,
) -> DataFrame:
    """Return one row for every year or day from ``start`` to ``end``, inclusive."""
    periods = period_range(lit(start), lit(end))
    return spark.range(1, numPartitions=1).select(explode(periods).alias(output_col))
