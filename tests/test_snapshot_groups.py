"""Tests for batched snapshot writes and recovery from a failure between writes."""

import pytest

from accrete.plans.activity_tables import USERS_CUMULATED, list_partition_dates
from accrete.plans.activity_upkeep import date_lists_late_replay
from accrete.plans.traffic import Traffic
from accrete.sources.literals import literal_rows
from accrete.sources.tables import LoadValidationError, Table, TableSpec
from tests.rows import day, days, hit
from tests.support import assert_same_rows, to_sorted_rows, write_inputs

DAYS = days("01-01 01-02 01-03 01-04")
USERS = range(100)
REPAIRED_ROWS = [
    (
        str(user),
        days("01-03 01-01" if user == 7 and snapshot_date >= day("01-03") else "01-01"),
        snapshot_date,
    )
    for user in USERS
    for snapshot_date in DAYS
] + [("100", days("01-01"), snapshot_date) for snapshot_date in DAYS]


@pytest.fixture
def hits_dir(spark, tmp_path, configure):
    """Write events sized so that a four-bucket write fits two snapshots but not three."""
    configure({"spark.sql.files.maxRecordsPerFile": 30})
    late_events = [
        hit(7, "01-03", received="01-09"),
        hit(100, "01-01", received="01-09"),
    ]
    rows = [hit(user, "01-01") for user in USERS] + late_events
    return write_inputs(tmp_path / "in", web_events=rows, devices=[(1, "Fox")])


def test_replay_limits_each_write_to_two_files_per_bucket(spark, hits_dir, warehouse):
    report = date_lists_late_replay(spark, hits_dir, warehouse, DAYS[0], DAYS[-1])
    table = USERS_CUMULATED.spec.open(spark, warehouse)

    expected_updates = [("7", None, 2), ("100", None, 4)] * 2 + [(None, "a.test", 2)]
    assert_same_rows(report.select("user_id", "host", "n_snapshots"), expected_updates)
    assert_same_rows(table.read_by_key(), REPAIRED_ROWS)
    rows_per_write = spark.read.parquet(table.path).groupBy("write").count()
    assert (
        max(row_count for _, row_count in to_sorted_rows(rows_per_write)) <= 4 * 2 * 30
    )


def test_interrupted_backfill_commits_nothing_and_interrupted_merge_resumes(
    spark, hits_dir, warehouse, monkeypatch
):
    kind = USERS_CUMULATED
    traffic = Traffic.read(spark, hits_dir)
    table = kind.spec.open(spark, warehouse)
    original_write = Table._write

    def interrupt_second_write(action, *args):
        write_results = []

        def write_once(*write_args):
            if write_results:
                raise InterruptedError
            write_results.append(original_write(*write_args))
            return write_results[0]

        with monkeypatch.context() as patched, pytest.raises(InterruptedError):
            patched.setattr(Table, "_write", write_once)
            action(table, *args)

    on_time_traffic = traffic.where(traffic.events["received_date"].isNull())
    interrupt_second_write(kind.backfill, on_time_traffic, DAYS[0], DAYS[-1])
    assert not table.exists()
    kind.backfill(table, on_time_traffic, DAYS[0], DAYS[-1])

    date_lists_df = kind.snapshot(traffic, DAYS[-1])
    interrupt_second_write(kind.add_to_snapshots, date_lists_df, DAYS)
    assert (
        list_partition_dates(table) == DAYS
        and table.read().count() == len(USERS) * len(DAYS) + 1
    )
    kind.add_to_snapshots(table, date_lists_df, DAYS)
    assert_same_rows(table.read(), REPAIRED_ROWS)


def test_overwrite_in_parts_rejects_overlapping_partitions(spark, warehouse):
    spec = TableSpec("scores", "name string, year int", ["name", "year"], "year")
    table = spec.open(spark, warehouse)
    part_df = literal_rows(spark, [("a", 2000)], spec.columns)
    with pytest.raises(LoadValidationError, match="several parts"):
        table.overwrite_in_parts([part_df, part_df])
    assert not table.exists()
