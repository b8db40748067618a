"""Operations on tall matrices stored as one vector per row, ordered by a unique numeric ID."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from accrete.operators.ordering import top_rows, with_row_index
from accrete.sources.literals import literal_rows

# Positions within this many rows of either end use a top-k scan. Others need a full row index.
_MAX_HEAD_TAIL_ROWS = 10_000


def shape_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report each vector column's element type, counts, lengths and whether it is rectangular."""

    def profile(name: str) -> Column:
        length = array_size(name)
        n_null = count_if(isnull(name))
        same_length = coalesce(F.min(length) == F.max(length), lit(False))
        return struct(
            lit(name).alias("column_name"),
            lit(df.schema[name].dataType.elementType.simpleString()).alias(
                "element_type"
            ),
            count("*").alias("n_rows"),
            n_null.alias("n_null"),
            F.min(length).alias("min_length"),
            F.max(length).alias("max_length"),
            zeroifnull(F.sum(length)).alias("n_elements"),
            ((n_null == 0) & same_length).alias("is_rectangular"),
        )

    return df.agg(array(*map(profile, columns)).alias("columns")).select(
        inline("columns")
    )


def mask_rows(
    df: DataFrame, id_col: str, selections: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Apply named ``(condition, vector)`` masks in one scan, giving ``selection`` and ``vec``."""
    masked_structs = [
        when(condition, struct(lit(name).alias("selection"), vector.alias("vec")))
        for name, (condition, vector) in selections.items()
    ]
    matched = df.select(id_col, inline(array(*masked_structs))).where(
        isnotnull("selection")
    )
    return matched.select("selection", id_col, "vec")


def take_rows(df: DataFrame, id_col: str, positions: Sequence[int]) -> DataFrame:
    """Return the rows at the given positions, with ``request_no`` and ``row_position``.

    Positions are zero-based, and negative ones count from the end. Out-of-range ones are ignored.
    """
    schema = "request_no int, row_position int"
    requests = literal_rows(df.sparkSession, enumerate(positions), schema)
    matched = _index_candidate_rows(df, id_col, positions).join(
        requests, "row_position"
    )
    return matched.select("request_no", col("row_position").cast("int"), *df.columns)


def gather_cells(
    df: DataFrame, id_col: str, vector_col: str, coordinates: Sequence[tuple[int, int]]
) -> DataFrame:
    """Return the ``cell`` at each ``(row, column)`` coordinate, or null if it does not exist.

    Both positions are zero-based, and negative ones count from the end.
    """
    requests = literal_rows(
        df.sparkSession,
        (
            (request_no, *coordinate)
            for request_no, coordinate in enumerate(coordinates)
        ),
        "request_no int, row_position int, column_position int",
    )
    matched = take_rows(
        df.select(id_col, vector_col), id_col, [row for row, _ in coordinates]
    )
    index = col("column_position")
    cell = get(
        vector_col, when(index < 0, index + array_size(vector_col)).otherwise(index)
    )
    joined = requests.join(
        matched.select("request_no", vector_col), "request_no", "left"
    )
    return joined.select(*requests.columns, cell.alias("cell"))


def transpose(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return the transpose as ``row_index``, ``column_index`` and ``cell``.

    Uses coordinate format because each transposed vector would have one element per input row.
    """
    indexed = with_row_index(df.select(id_col, vector_col), id_col, "column_index")
    cells = indexed.select(
        "column_index", posexplode(vector_col).alias("row_index", "cell")
    )
    return cells.select("row_index", "column_index", "cell")


def _index_candidate_rows(
    df: DataFrame, id_col: str, positions: Sequence[int]
) -> DataFrame:
    """Return a superset of the requested rows, with a signed ``row_position`` to join on."""
    n_head = max([0, *positions]) + 1
    n_tail = -min([0, *positions])
    position = col("row_position")
    if max(n_head, n_tail) > _MAX_HEAD_TAIL_ROWS:
        indexed = with_row_index(df, id_col, "row_position")
        signed_positions = array(position, position - indexed.count())
        return indexed.withColumn("row_position", explode(signed_positions))
    scans = [(asc(id_col), n_head, position - 1), (desc(id_col), n_tail, -position)]
    return reduce(
        DataFrame.union,
        (
            top_rows(df, [order], limit, "row_position").withColumn(
                "row_position", signed_position
            )
            for order, limit, signed_position in scans
        ),
    )
