"""Text line search for batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, upper

from accrete.functions.planning import evaluate_once
from accrete.functions.text import normalize_line


def search_lines(lines: DataFrame, substring: str, column: str = "line") -> DataFrame:
    """Return the normalised lines that contain ``substring``, ignoring case."""
    normalised = lines.withColumn(column, evaluate_once(normalize_line(col(column))))
    return normalised.where(col(column).contains(upper(lit(substring))))
