"""Streaming output is up to date after each micro-batch and exactly-once across failures."""

import os
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from accrete.concurrency import run_concurrently
from accrete.jobs import all_jobs
from accrete.plans.traffic import sum_hits
from accrete.sources.literals import literal_rows
from accrete.sources.tables import LoadValidationError, Table, TableSpec
from accrete.streaming.activity import (
    LIVE_HOST_ACTIVITY,
    LIVE_HOST_VISITORS,
    LIVE_USER_DEVICES,
)
from accrete.streaming.box_scores import SEASON_POINTS
from accrete.streaming.replay import read_input_stream
from accrete.streaming.sinks import StateTable
from tests.awkward_inputs import TABLES
from tests.rows import hit, line
from tests.support import (
    append_web_events,
    assert_same_rows,
    run_sql,
    get_reference_queries,
    write_input,
    write_inputs,
)

JOBS, STATED = all_jobs(), get_reference_queries()
STREAMED_INPUTS = {
    "stream_even_squares": "price_ticks",
    "price_stream_sink": "price_ticks",
    "stream_user_devices_cumulated": "web_events",
    "stream_host_activity_reduced": "web_events",
    "stream_player_season_points": "game_details",
    "stream_information_gain": "mutations",
}
MAINTAINED_TABLES = [
    ("stream_user_devices_cumulated", "user_devices_cumulated_live"),
    ("stream_host_activity_reduced", "host_activity_reduced_live"),
    ("stream_player_season_points", "player_season_points"),
    ("stream_information_gain", "feature_gains"),
]


@pytest.mark.parametrize("files_at_first", [0, 1, 3])
def test_streams_ingest_file_added_between_runs(spark, tmp_path, files_at_first):
    def check_stream(name, options):
        source = STREAMED_INPUTS[name]
        base_dir = tmp_path / f"{name}-{len(options)}"
        data_dir = write_inputs(
            base_dir / "in", devices=TABLES["devices"], games=TABLES["games"]
        )
        source_dir = Path(data_dir, f"{source}.parquet")
        rows = TABLES[source]
        source_dir.mkdir()
        for index in range(files_at_first):
            write_input(
                source_dir / f"{index}.parquet", source, rows[index:-9:files_at_first]
            )
        JOBS[name](spark, data_dir, str(base_dir), **options)

        # Backdate the file, since a copied file can have a much older mtime than the others.
        write_input(source_dir / "late.parquet", source, rows[-9:] + rows[:2])
        os.utime(source_dir / "late.parquet", (10**9, 10**9))
        result = JOBS[name](spark, data_dir, str(base_dir), **options)
        assert_same_rows(result, run_sql(STATED[name], data_dir))

    cases = [(name, {}) for name in STREAMED_INPUTS]
    cases += [
        (name, {"batches": 3}) for name in ("stream_even_squares", "price_stream_sink")
    ]
    run_concurrently(spark, *(partial(check_stream, *case) for case in cases))


def test_changing_batch_count_does_not_duplicate_rows(spark, awkward_dir, warehouse):
    for num_batches in (1, 3):
        squares_df = JOBS["stream_even_squares"](
            spark, awkward_dir, warehouse, num_batches
        )
    assert_same_rows(squares_df, run_sql(STATED["stream_even_squares"], awkward_dir))


@pytest.mark.parametrize("name, table_name", MAINTAINED_TABLES)
def test_stream_recovers_from_failures_before_and_after_commit(
    spark, awkward_dir, warehouse, monkeypatch, name, table_name
):
    method = "overwrite" if table_name == "feature_gains" else "replace_files"
    original_write = getattr(Table, method)
    committed_batch_ids = []
    pending_failures = [("before", 1), ("after", 1)]

    def fail_if_scheduled(phase, table, batch_id):
        if table.spec.name == table_name and pending_failures[:1] == [
            (phase, batch_id)
        ]:
            raise InterruptedError(pending_failures.pop(0))

    def write_with_failures(table, *args, mark=None):
        fail_if_scheduled("before", table, mark)
        original_write(table, *args, mark=mark)
        committed_batch_ids.extend([mark] if table.spec.name == table_name else [])
        fail_if_scheduled("after", table, mark)

    monkeypatch.setattr(Table, method, write_with_failures)
    for _ in range(len(pending_failures)):
        with pytest.raises(StreamingQueryException):
            JOBS[name](spark, awkward_dir, warehouse)
    assert_same_rows(
        JOBS[name](spark, awkward_dir, warehouse), run_sql(STATED[name], awkward_dir)
    )
    assert committed_batch_ids == [0, 1, 2]


def test_both_price_sinks_are_idempotent_on_batch_replay(spark, awkward_dir, warehouse):
    JOBS["price_stream_sink"](spark, awkward_dir, warehouse, batches=3)
    last_commits = list(Path(warehouse).glob("*_checkpoint/commits/*2*"))
    assert last_commits
    for commit in last_commits:
        commit.unlink()

    result = JOBS["price_stream_sink"](spark, awkward_dir, warehouse, batches=3)
    expected = run_sql(STATED["price_stream_sink"], awkward_dir)
    assert_same_rows(result, expected)
    log_text = "".join(
        file.read_text() for file in Path(warehouse, "price_log").glob("*.txt")
    )
    assert sorted(log_text.splitlines()) == sorted(
        expected["line"].drop_null().to_pylist()
    )


@pytest.mark.parametrize(
    "name, spec, row",
    [
        (
            "stream_user_devices_cumulated",
            LIVE_USER_DEVICES,
            lambda key: hit(key, "01-05"),
        ),
        (
            "stream_host_activity_reduced",
            LIVE_HOST_ACTIVITY,
            lambda key: hit(1, "01-05", str(key)),
        ),
        (
            "stream_player_season_points",
            SEASON_POINTS,
            lambda key: line(1, key, pts=key),
        ),
    ],
)
def test_small_batch_rewrites_only_files_with_matching_keys(
    spark, tmp_path, warehouse, configure, name, spec, row
):
    configure({"spark.sql.files.maxRecordsPerFile": 50})
    data_dir = write_inputs(
        tmp_path / "in", devices=[(1, "Fox")], games=TABLES["games"]
    )
    source = STREAMED_INPUTS[name]
    table = spec.open(spark, warehouse)
    files_by_run = []
    for index, keys in enumerate([range(1000, 2000), range(1500, 1530)]):
        file = Path(data_dir, f"{source}.parquet/{index}.parquet")
        write_input(file, source, map(row, keys))
        JOBS[name](spark, data_dir, warehouse, batches=1)
        files_by_run.append(set(table.read().inputFiles()))
    assert (
        len(files_by_run[0]) >= 20 and 1 <= len(files_by_run[0] - files_by_run[1]) <= 3
    )
    assert_same_rows(table.read(), run_sql(STATED[name], data_dir))


def test_late_batch_reads_only_its_bitmap_partition(
    spark, tmp_path, warehouse, files_read
):
    name = "stream_host_activity_reduced"
    initial_events = [
        hit(user, day) for user in (None, *range(300)) for day in ("01-05", "01-06")
    ]
    JOBS[name](
        spark, append_web_events(tmp_path, 0, initial_events), warehouse, batches=1
    )
    files_read.clear()
    data_dir = append_web_events(
        tmp_path, 1, [hit(user, "01-05") for user in (None, 7, 7, 300)]
    )
    result = JOBS[name](spark, data_dir, warehouse, batches=1)

    assert_same_rows(result, run_sql(STATED[name], data_dir))
    partitions_read = {
        Path(file).parent.name for file in files_read if LIVE_HOST_VISITORS.name in file
    }
    assert partitions_read == {"event_date=2023-01-05"}
    # Each day has one row for its anonymous hits and one for all its visitors.
    state = LIVE_HOST_VISITORS.open(spark, warehouse).read().select("block", "hits")
    assert_same_rows(state, [(0, 2), (1, 303), (0, 1), (1, 300)])


def test_bitmap_state_is_compact_for_low_traffic_hosts(spark, tmp_path, warehouse):
    name = "stream_host_activity_reduced"
    data_dir = append_web_events(
        tmp_path, 0, [hit(user, "01-05", f"{user}.test") for user in range(500)]
    )
    result = JOBS[name](spark, data_dir, warehouse, batches=1)

    assert_same_rows(result, run_sql(STATED[name], data_dir))
    state = LIVE_HOST_VISITORS.open(spark, warehouse).read().toArrow()
    assert state.num_rows == 500 and state["bitmap"].nbytes < 16 * 500


def test_large_batch_files_are_splittable_across_tasks(spark, tmp_path, warehouse):
    data_dir = append_web_events(tmp_path, 0, [hit(1, "01-05")] * 120_000)
    read_input_stream(spark, data_dir, "web_events", ["host"], warehouse, batches=2)
    file_metadata = map(
        pq.read_metadata, Path(warehouse).rglob("pieces/part-*.parquet")
    )
    assert [(meta.num_rows, meta.num_row_groups) for meta in file_metadata] == [
        (60_000, 2)
    ] * 2


def test_rejects_host_arrays_without_visitor_bitmaps(spark, awkward_dir, warehouse):
    table = LIVE_HOST_ACTIVITY.open(spark, warehouse)
    table.overwrite(table.read(), mark=0)
    with pytest.raises(LoadValidationError, match="lacks the visitors"):
        JOBS["stream_host_activity_reduced"](spark, awkward_dir, warehouse, batches=1)


def test_state_table_compaction_preserves_totals(spark, warehouse):
    spec = TableSpec("journal", "key int, hits bigint, day int", partition="day")
    state = StateTable(
        spec.open(spark, warehouse), lambda df: sum_hits(df, ["key", "day"]), 3
    )
    batch = [(1, 1, 10), (2, 5, None)]
    for batch_id in [0, 1, 2, 3, 3]:
        _, recorded_df = state.record(
            literal_rows(spark, batch, spec.columns), batch_id
        )
        assert_same_rows(recorded_df, batch)
    assert_same_rows(state.table.read(), [(1, 3, 10), (2, 15, None), *batch])
