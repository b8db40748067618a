"""Tests that every job matches its reference SQL and is idempotent.

Spark scheduling overhead dominates small jobs, so the selected jobs start up front in a thread pool.
"""

import inspect
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from accrete.jobs import all_jobs
from tests.support import (
    assert_same_rows,
    to_sorted_rows,
    run_sql,
    get_reference_queries,
)

JOBS, STATED = all_jobs(), get_reference_queries()
# Audit jobs fail if their tables are missing from the warehouse, and are tested separately.
AUDIT_JOBS = ("players_scd_audit", "graph_dangling_edges")
TABLE_WRITING_JOBS = [
    name
    for name, job in JOBS.items()
    if "warehouse" in inspect.signature(job).parameters and name not in AUDIT_JOBS
]
RERUN_FIXTURE = "awkward_dir"


@dataclass
class Run:
    schema: str
    rows: list
    tables: dict


def read_stored_tables(warehouse: Path) -> dict:
    """Read the current rows of every table without Spark, keyed by (table, partition)."""
    tables = {}
    for versions_dir in warehouse.glob("*/_versions"):
        manifest = json.loads(max(versions_dir.glob("*.json")).read_text())
        for partition, folders in manifest["folders"].items():
            paths = (versions_dir.parent / folder for folder in folders)
            parts = (
                to_sorted_rows(pq.read_table(path, partitioning=None)) for path in paths
            )
            tables[versions_dir.parent.name, partition] = [
                row for part in parts for row in part
            ]
    return tables


@pytest.fixture(scope="module")
def runs(request, spark, tmp_path_factory):
    def run_job(name, data_dir, warehouse):
        kwargs = {"warehouse": str(warehouse)} if name in TABLE_WRITING_JOBS else {}
        df = JOBS[name](spark, data_dir, **kwargs)
        return Run(
            df.schema.simpleString(), to_sorted_rows(df), read_stored_tables(warehouse)
        )

    def submit_job(name, input_fixture):
        args = (
            name,
            request.getfixturevalue(input_fixture),
            tmp_path_factory.mktemp(name),
        )
        n_runs = (
            2 if name in TABLE_WRITING_JOBS and input_fixture == RERUN_FIXTURE else 1
        )
        return pool.submit(lambda: [run_job(*args) for _ in range(n_runs)])

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["inputs"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(8)
    yield {case: submit_job(*case) for case in dict.fromkeys(cases)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if name in STATED])
@pytest.mark.parametrize("inputs", ["sample_dir", "awkward_dir", "empty_dir"])
def test_job_matches_reference_sql(request, runs, name, inputs):
    actual = runs[name, inputs].result()[0]
    expected = run_sql(STATED[name], request.getfixturevalue(inputs))
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual.schema == expected_schema.simpleString()
    assert expected.num_rows > 0 or inputs == "empty_dir"
    assert_same_rows(actual.rows, expected)


@pytest.mark.parametrize("name", [name for name in JOBS if name not in STATED])
@pytest.mark.parametrize("inputs", ["empty_dir"])
def test_job_without_reference_sql_accepts_empty_inputs(runs, name, inputs):
    assert runs[name, inputs].result()


@pytest.mark.parametrize("name", TABLE_WRITING_JOBS)
@pytest.mark.parametrize("inputs", [RERUN_FIXTURE])
def test_job_is_idempotent(runs, name, inputs):
    first_run, second_run = runs[name, inputs].result()
    assert_same_rows(second_run.rows, first_run.rows)
    assert second_run.tables.keys() == first_run.tables.keys()
    for partition, rows in first_run.tables.items():
        assert_same_rows(second_run.tables[partition], rows)
