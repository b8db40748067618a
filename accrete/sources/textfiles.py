"""Read and write directories of UTF-8 text files, one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, monotonically_increasing_id, when

_BYTE_ORDER_MARK = "\ufeff"
_ROW_ID_PARTITION_STRIDE = 2**33


def read_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """Read all lines under ``path``. CR, LF and CRLF all end a line, and large files are split.

    A byte-order mark (BOM) at the start of a file is stripped.
    """
    return spark.read.text(path).toDF(column)


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one line per row, in no particular order. Fails if ``path`` already exists.

    If a file's first line starts with U+FEFF, a BOM is prepended so the character survives a read.
    """
    line = col(column)
    is_first_line = monotonically_increasing_id() % _ROW_ID_PARTITION_STRIDE == 0
    bom = when(
        is_first_line & line.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    ).otherwise("")
    df.select(concat(bom, line)).write.option("maxRecordsPerFile", 0).text(path)
