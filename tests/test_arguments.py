"""Tests for running jobs with custom arguments."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from accrete import cli
from accrete.jobs import all_jobs
from accrete.plans.texts import text_file_search
from accrete.sources.inputs import SCHEMAS
from accrete.views import register_views
from tests.awkward_inputs import TABLES
from tests.support import assert_same_rows, run_sql, get_reference_queries, write_inputs

JOBS = all_jobs()


def test_cli_parses_date_list_and_string_arguments(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(job_name, *options):
        cli.main([job_name, small_dir, "--output", str(tmp_path / job_name), *options])
        return spark.read.parquet(str(tmp_path / job_name))

    assert run_cli("rolling_active_users", "--first", "2023-01-30").count() == 2
    assert (
        run_cli("matrix_gather_cells", "--cells", "[[0, 0], [-1, 1], [2, 2]]").count()
        == 3
    )
    rows = run_cli(
        "players_snapshot_lookup", "--name-prefix", "B", "--season", "2022"
    ).collect()
    assert rows and all(row.player_name.startswith("B") for row in rows)


def test_sql_command_queries_raw_inputs_and_warehouse_tables(
    spark, awkward_dir, warehouse, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    JOBS["graph_game_vertices"](spark, awkward_dir, warehouse)
    assert set(register_views(spark, awkward_dir, warehouse)) == {*SCHEMAS, "vertices"}

    query = (
        "SELECT count(*) AS n FROM vertices JOIN games ON identifier = string(game_id)"
    )
    cli.main(["sql", awkward_dir, "--warehouse", warehouse, query])
    assert f" {len(TABLES['games'])}|" in capsys.readouterr().out


def test_text_search_in_custom_directory_does_not_overwrite_output(spark, tmp_path):
    input_dir = tmp_path / "texts"
    output_dir = str(tmp_path / "matches")
    input_dir.mkdir()
    Path(input_dir, "a.txt").write_bytes(
        " die Straße\r\nnone\rSTRASSE\nstrasse".encode()
    )
    matches_df = text_file_search(spark, "", "straße", str(input_dir), output_dir)
    assert_same_rows(matches_df, [("DIE STRASSE",), ("STRASSE",), ("STRASSE",)])
    with pytest.raises(AnalysisException):
        text_file_search(spark, "", "none", str(input_dir), output_dir)


def test_text_search_preserves_leading_byte_order_mark(spark, tmp_path):
    lines = [("a", line_no, "\ufeffsherlock") for line_no in range(3)]
    matches_df = text_file_search(spark, write_inputs(tmp_path, text_lines=lines))
    assert_same_rows(matches_df, [("\ufeffSHERLOCK",)] * 3)


@pytest.mark.parametrize(
    "load, reports",
    [
        (
            "players_cumulative_load",
            ["players_improvement_ratio", "players_grade_distribution"],
        ),
        ("actors_backfill", ["actors_snapshot_lookup"]),
        ("fact_game_details_load", ["fact_points_leaderboard", "fact_absence_counts"]),
        ("users_cumulated_load", ["user_activity_bitmap", "user_activity_runs"]),
        ("users_cumulated_load", ["user_growth_accounting", "user_retention_cohorts"]),
        ("user_devices_cumulated_load", ["user_devices_datelist_int"]),
    ],
)
def test_reports_read_from_warehouse_without_raw_inputs(
    spark, awkward_dir, empty_dir, warehouse, load, reports
):
    JOBS[load](spark, awkward_dir, warehouse)
    for name in reports:
        expected = run_sql(get_reference_queries()[name], awkward_dir)
        assert_same_rows(JOBS[name](spark, empty_dir, warehouse), expected)
