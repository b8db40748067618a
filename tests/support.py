"""Helpers for building inputs and comparing results."""

import importlib
import math
import pkgutil
from itertools import chain
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from accrete import plans, streaming
from accrete.sources.inputs import SCHEMAS


def get_reference_queries() -> dict[str, str]:
    """Return the reference SQL from the `*_sql` modules, keyed by lowercase constant name."""
    queries = {}
    packages = (
        pkgutil.iter_modules(pkg.__path__, f"{pkg.__name__}.")
        for pkg in (plans, streaming)
    )
    for module in chain.from_iterable(packages):
        if module.name.endswith("_sql"):
            constants = vars(importlib.import_module(module.name))
            queries |= {
                name.lower(): sql for name, sql in constants.items() if name.isupper()
            }
    return queries


def write_input(path: Path, name: str, rows) -> None:
    """Write rows (tuples or dicts of non-null values) to Parquet with the named input's schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_inputs(data_dir: Path, **tables) -> str:
    for name, rows in tables.items():
        write_input(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def append_web_events(data_dir, file_stem, rows) -> str:
    write_input(
        Path(data_dir, f"web_events.parquet/{file_stem}.parquet"), "web_events", rows
    )
    return str(data_dir)


def get_file_mtimes(directory) -> dict:
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        return pa.table(conn.sql(sql))


def to_sorted_rows(result) -> list[tuple]:
    """Convert a DataFrame, Arrow table or list of rows to a sorted list of plain tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(_plain, result), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert rows are equal as multisets. Floats are compared with a tolerance; NaN equals NaN."""
    actual, expected = to_sorted_rows(actual), to_sorted_rows(expected)
    mismatches = [(a, e) for a, e in zip(actual, expected) if not _close(a, e)]
    assert not mismatches, f"{len(mismatches)} rows differ, first {mismatches[0]}"
    assert len(actual) == len(expected)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_scan_metrics(df: DataFrame) -> list[tuple[str, int, int]]:
    """Run the query and return (paths, downstream shuffle count, rows read) for each file scan."""

    def iter_scans(node, n_shuffles):
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            paths = node.relation().location().rootPaths().mkString(" ")
            yield paths, n_shuffles, node.metrics().apply("numOutputRows").value()
        children = [node.children().apply(i) for i in range(node.children().size())]
        if node_type == "AdaptiveSparkPlanExec":
            children = [node.executedPlan()]
        elif node_type.endswith("QueryStageExec"):
            children = [node.plan()]
        for child in children:
            yield from iter_scans(
                child, n_shuffles + (node_type == "ShuffleExchangeExec")
            )

    df.collect()
    return list(iter_scans(df._jdf.queryExecution().executedPlan(), 0))


def _plain(value):
    if isinstance(value, dict):
        return tuple(map(_plain, value.values()))
    if isinstance(value, tuple):
        return tuple(map(_plain, value))
    return list(map(_plain, value)) if isinstance(value, list) else value


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return 2, [_sort_key(item) for item in value]
    if value is None:
        return 0, 0
    return (1, 0) if value != value else (2, value)


def _close(actual, expected) -> bool:
    if isinstance(actual, (tuple, list)) and isinstance(expected, (tuple, list)):
        return len(actual) == len(expected) and all(map(_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1.5e-9)
    return actual == expected
