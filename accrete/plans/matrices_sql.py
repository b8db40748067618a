"""DuckDB reference queries for the array jobs, run on views named after the raw inputs."""

_INDEXED_ROWS = """
    SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS place, count(*) OVER () AS height
    FROM matrix_rows"""


def _elementwise_sql(expr: str) -> str:
    return f"CASE WHEN len(xs) = len(ys) THEN [{expr} FOR p IN list_zip(xs, ys)] END"


VECTOR_ARITHMETIC = f"""
SELECT row_id, [x * 10 FOR x IN xs] AS scaled, {_elementwise_sql("p[1] + p[2]")} AS summed,
       [x * x FOR x IN xs] AS squared
FROM matrix_rows
"""

_NULL_AND_NAN_CASES = (
    "WHEN p[1] + p[2] IS NULL THEN NULL WHEN isnan(p[1]) OR isnan(p[2]) THEN"
)
_GREATER = f"CASE {_NULL_AND_NAN_CASES} false ELSE p[1] > p[2] END"
_MAXIMUM = f"CASE {_NULL_AND_NAN_CASES} 'nan'::DOUBLE ELSE greatest(p[1], p[2]) END"

VECTOR_COMPARE_AND_MAXIMUM = f"""
SELECT row_id, {_elementwise_sql(_GREATER)} AS greater, {_elementwise_sql(_MAXIMUM)} AS maximum FROM matrix_rows
"""

VECTOR_CASTS = r"""
SELECT row_id, ints::DOUBLE[] AS ints_as_double,
       [try_cast(trunc(x) AS INT) FOR x IN xs] AS xs_as_int,
       [CASE WHEN regexp_full_match(n, ' *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *')
             THEN n::DOUBLE END FOR n IN numerals] AS numerals_as_double
FROM matrix_rows
"""

VECTOR_ZERO_NEGATIVES = """
SELECT row_id, [if(x < 0, 0, x) FOR x IN xs] AS clipped,
       len([x FOR x IN xs IF x < 0])::INT AS n_replaced
FROM matrix_rows
"""

VECTOR_ELEMENTWISE_MATH = """
SELECT row_id, [CASE WHEN x < 0 THEN 'nan'::DOUBLE ELSE sqrt(x) END FOR x IN xs] AS roots,
       [exp(x) FOR x IN xs] AS exponentials, [trunc(x) FOR x IN xs] AS whole_parts,
       [if(isinf(x), 0, x - trunc(x)) FOR x IN xs] AS fractional_parts
FROM matrix_rows
"""

VECTOR_MAP_FILTER_REDUCE = """
SELECT row_id, [n::BIGINT * n FOR n IN ints IF n IS NOT NULL] AS squares,
       [n FOR n IN ints IF n < 0] AS negatives,
       [n::BIGINT * n FOR n IN ints IF n % 2 = 0] AS even_squares,
       CASE WHEN ints IS NOT NULL THEN coalesce(list_sum(ints), 0)::BIGINT END AS total
FROM matrix_rows
"""

VECTOR_RESHAPE_AND_SWAP_AXES = """
SELECT row_id,
       CASE WHEN fits THEN [xs[4 * i + 1:4 * i + 4] FOR i IN range(len(xs) // 4)] END AS reshaped,
       CASE WHEN fits THEN [xs[j:len(xs):4] FOR j IN [1, 2, 3, 4]] END AS swapped
FROM (SELECT *, len(xs) > 0 AND len(xs) % 4 = 0 AS fits FROM matrix_rows)
"""

MATRIX_SHAPE_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, '{dtype}' AS element_type, count(*) AS n_rows,
           count(*) - count({name}) AS n_null,
           min(len({name}))::INT AS min_length, max(len({name}))::INT AS max_length,
           coalesce(sum(len({name})), 0)::BIGINT AS n_elements,
           n_null = 0 AND count(DISTINCT len({name})) = 1 AS is_rectangular
    FROM matrix_rows"""
    for name, dtype in [
        ("xs", "double"),
        ("ys", "double"),
        ("ints", "int"),
        ("numerals", "string"),
    ]
)

MATRIX_MASK_ROWS = """
SELECT 'match' AS selection, row_id, xs[3:] AS vec FROM matrix_rows WHERE row_label = 'amber'
UNION ALL
SELECT 'not_match', row_id, xs FROM matrix_rows WHERE row_label IS DISTINCT FROM 'amber'
UNION ALL
SELECT 'neither', row_id, xs FROM matrix_rows WHERE (row_label IN ('amber', 'birch')) IS NOT TRUE
"""

MATRIX_TAKE_ROWS = f"""
SELECT request_no, row_position, row_id, xs
FROM (SELECT unnest(range(7))::INT AS request_no, unnest([4, 3, 0, 6, -3, -5, -7]) AS row_position)
JOIN ({_INDEXED_ROWS}) ON row_position IN (place, place - height)
"""

MATRIX_GATHER_CELLS = f"""
SELECT request_no, row_position, column_position, xs[column_position + 1] AS cell
FROM (VALUES (0, 1, 0), (1, 5, 3), (2, 7, 1), (3, 2, 2))
     requests(request_no, row_position, column_position)
LEFT JOIN ({_INDEXED_ROWS}) ON row_position = place
"""

MATRIX_TRANSPOSE = f"""
SELECT (generate_subscripts(xs, 1) - 1)::INT AS row_index, place AS column_index, unnest(xs) AS cell
FROM ({_INDEXED_ROWS})
"""
