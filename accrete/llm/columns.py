"""Helpers for sanitizing input text and passing arbitrarily named columns through an operator.

Operators wrap the input columns in one struct to avoid name collisions with intermediate columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def wrap_columns(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add ``extra_columns`` at the top level."""
    aliased_columns = (column.alias(name) for name, column in extra_columns.items())
    return df.select(struct(df["*"]).alias("row"), *aliased_columns)


def unwrap_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the fields of ``row`` plus ``extra_columns``, which override same-named fields."""
    fields = df.schema["row"].dataType.names
    columns = {name.lower(): col("row")[name].alias(name) for name in fields}
    return df.select(*(columns | {name: col(name) for name in extra_columns}).values())
