"""Test that layouts avoid shuffling stored state and prune files in keyed lookups and merges."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, input_file_name, lit

from accrete.jobs import all_jobs
from accrete.operators.keyed import full_outer_join_by_key
from accrete.sources.by_key import look_up, merge_into
from accrete.sources.layouts import Bucketed, RangePartitioned
from accrete.sources.literals import literal_rows
from accrete.sources.tables import LoadValidationError, Table, TableSpec
from tests.support import (
    assert_same_rows,
    to_sorted_rows,
    run_sql,
    collect_scan_metrics,
    get_reference_queries,
)

COLUMNS = "name string, score bigint, year int"
NUM_ROWS = 8000


def scores(spark, year=2000):
    name = format_string("n%05d", "id").alias("name")
    return spark.range(NUM_ROWS).select(
        name, col("id").alias("score"), lit(year).alias("year")
    )


@pytest.fixture(
    params=[RangePartitioned(["name"]), Bucketed(["name"])], ids=["ranged", "bucketed"]
)
def table(request, spark, tmp_path, configure):
    configure({"spark.sql.files.maxRecordsPerFile": 400})
    spec = TableSpec("scores", COLUMNS, ["name", "year"], "year", layout=request.param)
    table = spec.open(spark, str(tmp_path / "it's a+b 100%"))
    table.overwrite(scores(spark).orderBy(F.hash("name")), [2000], mark="first")
    return table


def get_data_files(table):
    return set(table.read().inputFiles())


def test_merge_rewrites_only_files_with_matching_keys(spark, table):
    files_before = get_data_files(table)
    original_df = table.read()
    updates = [(f"n{i:05}", -1, 2000) for i in range(4100, 4130)]
    updates += [("new", 1, 2000), ("n00001", 1, 2001)]
    matched_files = original_df.where(col("score").between(4100, 4129)).select(
        input_file_name()
    )
    matched_files = {file for (file,) in matched_files.collect()}
    for _ in range(2):
        merge_into(
            table,
            literal_rows(spark, updates, COLUMNS),
            ["name", "year"],
            mark="second",
        )
        assert files_before - get_data_files(table) == matched_files and len(
            matched_files
        ) * 4 < len(files_before)

    unchanged_rows = [
        row for row in to_sorted_rows(original_df) if not 4100 <= row[1] < 4130
    ]
    assert_same_rows(table.read_by_key(), unchanged_rows + updates)
    assert table.mark() == "second" and original_df.count() == NUM_ROWS


def test_merge_supports_deletes_and_large_key_sets(spark, table):
    files_before = get_data_files(table)
    keys_df = scores(spark).where("score < 1000").select("name")
    merge_into(
        table, keys_df, ["name"], lambda existing_df, _: existing_df.where("score = 7")
    )
    assert_same_rows(table.read(), scores(spark).where("score = 7 OR score >= 1000"))
    assert len(files_before - get_data_files(table)) <= 4


def test_rejected_or_interrupted_merge_leaves_table_unchanged(
    spark, table, monkeypatch
):
    def merge(*rows):
        merge_into(
            table, literal_rows(spark, rows, COLUMNS), ["name", "year"], mark="second"
        )

    def interrupt_commit(*_):
        raise InterruptedError

    files_before = get_data_files(table)
    with pytest.raises(LoadValidationError, match="n00001"):
        merge(("n00001", 1, 2000), ("n00001", 2, 2000))
    with pytest.raises(LoadValidationError, match="null"):
        merge((None, 1, 2000))
    monkeypatch.setattr(Table, "_publish", interrupt_commit)
    with pytest.raises(InterruptedError):
        merge(("n00001", -1, 2000))
    assert get_data_files(table) == files_before and table.mark() == "first"


def test_point_lookup_reads_at_most_one_row_group(spark, table):
    def run_lookup(name):
        result_df = look_up(
            table, literal_rows(spark, [(name, 2000)], "name string, year int")
        )
        return sum(
            count for _, _, count in collect_scan_metrics(result_df)
        ), to_sorted_rows(result_df)

    assert len(get_data_files(table)) >= 20
    assert run_lookup("n04321") == (25, [("n04321", 4321, 2000)])
    # This key is within a row group's min/max statistics, so only the Bloom filter can exclude it.
    assert run_lookup("n04321x") == (0, [])
    [(_, _, rows_read)] = collect_scan_metrics(
        table.read().where(col("name").startswith("n0432"))
    )
    assert 10 <= rows_read <= 200


def test_files_are_sorted_by_key(table):
    for (file, *_) in table.files().collect():
        names = pq.ParquetFile(f"{table.path}/{file}").read()["name"].to_pylist()
        assert names == sorted(names) and len(names) <= 400


@pytest.mark.parametrize("table", [Bucketed(["name"])], indirect=True, ids=["bucketed"])
def test_bucketed_table_supports_bulk_lookups_and_bucket_count_changes(
    spark, table, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    result_df = look_up(table, scores(spark).select("name", "year"))
    assert [scan[1:] for scan in collect_scan_metrics(result_df)] == [(0, NUM_ROWS)]

    configure({"spark.sql.shuffle.partitions": 3})
    for _ in range(2):
        joined_df = full_outer_join_by_key(table.read_by_key(), scores(spark), ["name"])
        assert to_sorted_rows(joined_df.groupBy(col("old") == col("new")).count()) == [
            (True, NUM_ROWS)
        ]
        merge_into(table, scores(spark).where("score = 5"), ["name", "year"])


@pytest.mark.parametrize(
    "name, table_name",
    {
        "players_cumulative_load": "players",
        "players_scd_incremental": "players_scd",
        "actors_yearly_load": "actors",
        "actors_scd_incremental": "actors_history_scd",
        "users_cumulated_load": "users_cumulated",
        "user_devices_cumulated_load": "user_devices_cumulated",
        "hosts_cumulated_load": "hosts_cumulated",
        "user_metric_arrays_upsert": "long_array_metrics",
        "host_activity_reduced_load": "host_activity_reduced",
    }.items(),
)
def test_incremental_load_merges_validates_and_writes_without_shuffling_state(
    spark, small_dir, warehouse, configure, on_write, name, table_name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    written_dfs = []
    on_write(written_dfs.append)
    result_df = all_jobs()[name](spark, small_dir, warehouse)
    state_scans = [
        scan
        for scan in collect_scan_metrics(written_dfs[-1])
        if f"{warehouse}/{table_name}/" in scan[0]
    ]
    assert state_scans and {shuffles for _, shuffles, _ in state_scans} == {0}
    assert_same_rows(result_df, run_sql(get_reference_queries()[name], small_dir))


def test_primary_key_validation_adds_no_job_or_shuffle(spark, tmp_path):
    def count_stages(key):
        spec = TableSpec(
            f"scores{len(key)}", COLUMNS, key, "year", layout=Bucketed(["name"])
        )
        sc = spark.sparkContext
        group = str(tmp_path / spec.name)
        sc.setLocalProperty("spark.jobGroup.id", group)
        spec.open(spark, str(tmp_path)).overwrite(scores(spark))
        sc.setLocalProperty("spark.jobGroup.id", None)
        tracker = sc.statusTracker()
        return sum(
            len(tracker.getJobInfo(job_id).stageIds)
            for job_id in tracker.getJobIdsForGroup(group)
        )

    assert count_stages(["name", "year"]) == count_stages([]) > 0
