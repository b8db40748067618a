"""Per-row vector operations, and matrix operations on the whole table ordered by ``row_id``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, array_size, col, transform

from accrete.functions import vectors
from accrete.functions.numeric import exact_square
from accrete.jobs import job
from accrete.operators import matrix
from accrete.sources.inputs import read_input


@job
def vector_arithmetic(
    spark: SparkSession, data_dir: str, factor: float = 10
) -> DataFrame:
    """Compute ``xs * factor``, ``xs + ys`` and ``xs ** 2`` element-wise."""
    xs, ys = col("xs"), col("ys")
    return _read_matrix_rows(spark, data_dir).select(
        "row_id",
        vectors.scale(xs, factor).alias("scaled"),
        vectors.add(xs, ys).alias("summed"),
        vectors.power(xs, 2).alias("squared"),
    )


@job
def vector_compare_and_maximum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``xs > ys`` and the maximum of ``xs`` and ``ys`` element-wise."""
    xs, ys = col("xs"), col("ys")
    return _read_matrix_rows(spark, data_dir).select(
        "row_id",
        vectors.greater(xs, ys).alias("greater"),
        vectors.maximum(xs, ys).alias("maximum"),
    )


@job
def vector_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast integers to doubles, doubles to integers, and numeric strings to doubles."""
    return _read_matrix_rows(spark, data_dir).select(
        "row_id",
        col("ints").cast("array<double>").alias("ints_as_double"),
        vectors.truncate_to_ints(col("xs")).alias("xs_as_int"),
        vectors.parse_numerals(col("numerals")).alias("numerals_as_double"),
    )


@job
def vector_zero_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip negative elements of ``xs`` to 0 and count the replacements."""
    return _read_matrix_rows(spark, data_dir).select(
        "row_id",
        vectors.replace_where(col("xs"), _is_negative, 0.0).alias("clipped"),
        vectors.count_where(col("xs"), _is_negative).alias("n_replaced"),
    )


@job
def vector_elementwise_math(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the square roots, exponentials, and integer and fractional parts of ``xs``."""
    xs = col("xs")
    return _read_matrix_rows(spark, data_dir).select(
        "row_id",
        vectors.square_roots(xs).alias("roots"),
        vectors.exponentials(xs).alias("exponentials"),
        vectors.whole_parts(xs).alias("whole_parts"),
        vectors.fractional_parts(xs).alias("fractional_parts"),
    )


@job
def vector_map_filter_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the squares, negative values, even squares and sum of the non-null ``ints``."""
    ints = array_compact("ints")
    return _read_matrix_rows(spark, data_dir).select(
        "row_id",
        transform(ints, exact_square).alias("squares"),
        F.filter(ints, _is_negative).alias("negatives"),
        transform(F.filter(ints, lambda x: x % 2 == 0), exact_square).alias(
            "even_squares"
        ),
        vectors.sum_integers(col("ints")).alias("total"),
    )


@job
def vector_reshape_and_swap_axes(
    spark: SparkSession, data_dir: str, width: int = 4
) -> DataFrame:
    """Reshape each ``xs`` into a matrix with ``width`` columns and compute its transpose."""
    reshaped = vectors.reshape(col("xs"), width).alias("reshaped")
    matrices = _read_matrix_rows(spark, data_dir).select("row_id", reshaped)
    return matrices.withColumn("swapped", vectors.swap_axes(col("reshaped")))


@job
def matrix_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector column's shape, element type and whether it is rectangular."""
    return matrix.shape_profile(
        _read_matrix_rows(spark, data_dir), ["xs", "ys", "ints", "numerals"]
    )


@job
def matrix_mask_rows(
    spark: SparkSession, data_dir: str, label: str = "amber", other_label: str = "birch"
) -> DataFrame:
    """Select rows with ``label`` (sliced to ``xs[2:]``), without it, and with neither label."""
    xs = col("xs")
    has_label, has_other = (
        col("row_label").eqNullSafe(name) for name in (label, other_label)
    )
    selections = {
        "match": (has_label, F.slice(xs, 3, array_size(xs))),
        "not_match": (~has_label, xs),
        "neither": (~(has_label | has_other), xs),
    }
    return matrix.mask_rows(_read_matrix_rows(spark, data_dir), "row_id", selections)


@job
def matrix_take_rows(
    spark: SparkSession,
    data_dir: str,
    positions: Sequence[int] = (4, 3, 0, 6, -3, -5, -7),
) -> DataFrame:
    """Return ``xs`` at the given row indices. Negative indices count from the end."""
    return matrix.take_rows(
        _read_matrix_rows(spark, data_dir).select("row_id", "xs"), "row_id", positions
    )


@job
def matrix_gather_cells(
    spark: SparkSession,
    data_dir: str,
    cells: Sequence[tuple[int, int]] = ((1, 0), (5, 3), (7, 1), (2, 2)),
) -> DataFrame:
    """Return the elements of ``xs`` at the given (row, column) indices."""
    return matrix.gather_cells(
        _read_matrix_rows(spark, data_dir), "row_id", "xs", cells
    )


@job
def matrix_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpose the ``xs`` matrix, returning one row per cell."""
    return matrix.transpose(_read_matrix_rows(spark, data_dir), "row_id", "xs")


def _read_matrix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "matrix_rows")


def _is_negative(element: Column) -> Column:
    return element < 0
