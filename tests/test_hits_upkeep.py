"""Test web event maintenance: the ingestion ledger, daily summaries, compaction and user lookups."""

import random
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from accrete.operators.distinct import DistinctBitmaps
from accrete.plans import activity_loads, activity_loads_sql, traffic, traffic_sql
from accrete.plans.activity_lookups import look_up_user, look_up_users
from accrete.plans.activity_tables import HOST_ACTIVITY_REDUCED, LONG_ARRAY_METRICS
from accrete.plans.activity_upkeep import run_nightly_load
from accrete.plans.traffic import EVENTS_BY_DAY
from accrete.plans.traffic_summaries import (
    HOST_VISITORS,
    USER_SURROGATE_KEYS,
    host_period_visitors,
)
from accrete.sources.compaction import compact
from accrete.sources.deliveries import IngestionLedger, Ledger
from accrete.sources.inputs import SCHEMAS, read_input
from accrete.sources.literals import literal_rows
from accrete.sources.tables import LoadValidationError, TableSpec
from tests.awkward_inputs import TABLES
from tests.rows import day, days, hit
from tests.support import (
    append_web_events,
    assert_same_rows,
    get_file_mtimes,
    to_sorted_rows,
    run_sql,
    write_inputs,
)

NUMBERS = TableSpec("numbers", "value bigint, part int", partition="part")


def test_ledger_records_new_files_per_load_and_ignores_aborted_loads(
    spark, tmp_path, warehouse
):
    table = EVENTS_BY_DAY.open(spark, warehouse)
    ledger = IngestionLedger(table)
    for batch_id in range(3):
        data_dir = append_web_events(tmp_path, batch_id, [hit(batch_id, "01-05")])
    traffic.ingest_new_files(table, data_dir)
    ledger.receipt({"the file of a load that stopped": "1"})

    append_web_events(data_dir, 3, [hit(3, "01-05")])
    assert [Path(path).stem for path in ledger.new_files(data_dir, "web_events")] == [
        "3"
    ]
    traffic.ingest_new_files(table, data_dir)
    ingested = [
        (Path(name).stem, load_id)
        for name, _, load_id in to_sorted_rows(ledger.taken())
    ]
    assert ingested == [("0", 0), ("1", 0), ("2", 0), ("3", 1)]


def test_ledger_rejects_table_with_unknown_lineage(spark, warehouse):
    table = NUMBERS.open(spark, warehouse)
    table.append(literal_rows(spark, [(1, 1)], NUMBERS.columns))
    with pytest.raises(LoadValidationError, match="not known what it was loaded from"):
        Ledger(table).taken()


def test_merged_bitmaps_count_distinct_values_across_blocks(spark):
    rng = random.Random(1)
    bitmaps = DistinctBitmaps(["key"], "number", "hits")
    numbers = [
        None,
        1,
        32_767,
        32_768,
        32_769,
        65_536,
        *rng.sample(range(1, 10**6), 200),
    ]
    rows = [(rng.choice("ab"), rng.choice(numbers), 1) for _ in range(900)] + [
        ("c", None, 1)
    ]
    first_df, second_df = (
        bitmaps.build(
            literal_rows(spark, batch, "key string, number bigint, hits bigint")
        )
        for batch in (rows[:400], rows[400:])
    )
    expected = [
        (
            key,
            hit_count,
            len({number for row_key, number, _ in rows if row_key == key} - {None}),
        )
        for key, hit_count in Counter(row[0] for row in rows).items()
    ]
    assert_same_rows(
        bitmaps.counts(bitmaps.merge(first_df.union(second_df)), "n"), expected
    )


def test_late_events_match_full_recompute_without_reading_earlier_partitions(
    spark, awkward_dir, warehouse, files_read
):
    devices_df = read_input(spark, awkward_dir, "devices")
    for day_offset, batch in enumerate(
        [TABLES["web_events"][::2], TABLES["web_events"][1::2]]
    ):
        files_read.clear()
        batch_df = literal_rows(spark, batch, SCHEMAS["web_events"])
        run_nightly_load(
            day("02-02") + timedelta(day_offset), batch_df, devices_df, warehouse
        )

    partitions_read = {
        Path(file).parent.name for file in files_read if "by_day/write=" in file
    }
    assert partitions_read == {"event_date=2023-02-03"}
    for table_def, sql in (
        (HOST_ACTIVITY_REDUCED, activity_loads_sql.HOST_ACTIVITY_REDUCED_LOAD),
        (LONG_ARRAY_METRICS, activity_loads_sql.USER_METRIC_ARRAYS_UPSERT),
    ):
        assert_same_rows(
            table_def.spec.open(spark, warehouse).read(), run_sql(sql, awkward_dir)
        )


def test_summaries_process_each_load_once_including_missed_loads(
    spark, tmp_path, warehouse
):
    def load_batch(batch_id, rows):
        return to_sorted_rows(
            host_period_visitors(
                spark, append_web_events(tmp_path, batch_id, rows), warehouse
            )
        )

    assert load_batch(0, [hit(1, "01-02"), hit(None, "01-08")]) == [
        ("a.test", day("01-02"), 2, 1)
    ]
    assert load_batch(1, [hit(1, "01-02"), hit(2, "01-03")]) == [
        ("a.test", day("01-02"), 4, 2)
    ]
    traffic.web_events_daily_ingest(
        spark, append_web_events(tmp_path, 2, [hit(3, "01-02")]), warehouse
    )
    result = load_batch(3, [hit(2, "01-04"), hit(4, "01-09", "b.test")])
    assert_same_rows(result, run_sql(traffic_sql.HOST_PERIOD_VISITORS, str(tmp_path)))
    assert to_sorted_rows(USER_SURROGATE_KEYS.open(spark, warehouse).read()) == [
        (n, n) for n in range(1, 5)
    ]


def test_low_traffic_host_bitmaps_use_few_bytes_per_visitor(spark, tmp_path, warehouse):
    rows = [
        hit(user, date, f"{user}.test")
        for user in range(250)
        for date in ("01-02", "01-03")
    ]
    result_df = host_period_visitors(
        spark, append_web_events(tmp_path, 0, rows), warehouse
    )

    assert_same_rows(
        result_df, [(f"{user}.test", day("01-02"), 2, 1) for user in range(250)]
    )
    stored = HOST_VISITORS.open(spark, warehouse).read().toArrow()
    assert stored.num_rows == 500 and stored["bitmap"].nbytes < 16 * 500


def test_appended_since_returns_new_rows_until_they_are_compacted(spark, warehouse):
    table = NUMBERS.open(spark, warehouse)
    for value, commit_marker in enumerate("abc"):
        table.append(
            literal_rows(spark, [(value, value % 2)], NUMBERS.columns),
            mark=commit_marker,
        )
    assert to_sorted_rows(table.appended_since("a")) == [(1, 1), (2, 0)]
    assert table.appended_since("no such mark") is None

    compact(table)
    table.append(literal_rows(spark, [(3, 0)], NUMBERS.columns), mark="d")
    assert table.appended_since("a") is None
    assert to_sorted_rows(table.appended_since("c")) == [(3, 0)]


def test_repair_reads_only_events_ingested_since_last_repair(
    spark, tmp_path, warehouse, files_read
):
    data_dir = write_inputs(tmp_path, devices=TABLES["devices"])
    events = TABLES["web_events"]
    table = EVENTS_BY_DAY.open(spark, warehouse)
    traffic.ingest_new_files(
        table, append_web_events(data_dir, 0, [*events, hit(1, "01-05")])
    )
    activity_loads.late_events_repair(spark, data_dir, warehouse)

    processed_files = set(table.read().inputFiles())
    single_day_batch = [
        hit(user, "01-05", received="01-07") for user in (1, 1, None, 4711)
    ]
    mixed_batch = [
        hit(1, "01-06", "new.test", received="01-08"),
        hit(2, "01-05"),
        hit(2, None),
    ]
    for batch_id, rows in enumerate([single_day_batch, mixed_batch], start=1):
        traffic.ingest_new_files(table, append_web_events(data_dir, batch_id, rows))
    files_read.clear()
    report_df = activity_loads.late_events_repair(spark, data_dir, warehouse)

    assert (
        set(files_read)
        >= set(table.read(table.partitions()).inputFiles()) - processed_files
    )
    assert processed_files.isdisjoint(files_read)
    assert_same_rows(
        report_df, run_sql(activity_loads_sql.LATE_EVENTS_REPAIR, data_dir)
    )
    expected = run_sql(activity_loads_sql.HOST_ACTIVITY_REDUCED_LOAD, data_dir)
    assert_same_rows(HOST_ACTIVITY_REDUCED.spec.open(spark, warehouse).read(), expected)


def test_compaction_leaves_one_file_per_partition_and_ingestion_resumes(
    spark, tmp_path, warehouse
):
    table = EVENTS_BY_DAY.open(spark, warehouse)
    for load_day in range(1, 31):
        event_days = {load_day, max(load_day - 1, 1), max(load_day - 9, 1)}
        rows = [
            hit(load_day, None),
            *(hit(load_day % 3, f"01-{d:02}") for d in event_days),
        ]
        traffic.ingest_new_files(table, append_web_events(tmp_path, load_day, rows * 2))
    rows_before = to_sorted_rows(table.read())
    last_day_files = table.read([day("01-30")]).inputFiles()

    report = traffic.compact_events(spark, warehouse).sort("event_date").collect()
    assert [row.files_after for row in report] == [1] * 30
    assert (report[0].files_before, report[0].n_rows, report[0].n_users) == (10, 20, 3)
    assert table.read([day("01-30")]).inputFiles() == last_day_files
    assert (
        len(table.read().inputFiles()) == 31
        and to_sorted_rows(table.read()) == rows_before
    )
    assert len(table.unused_paths()) >= 30

    mtimes = get_file_mtimes(warehouse)
    traffic.compact_events(spark, warehouse)
    assert (
        traffic.ingest_new_files(table, str(tmp_path)) is None
        and get_file_mtimes(warehouse) == mtimes
    )
    traffic.ingest_new_files(table, append_web_events(tmp_path, 31, [hit(1, "01-01")]))
    assert table.read().count() == len(rows_before) + 1


def test_compaction_respects_target_size_and_deletes_only_its_own_files(
    spark, warehouse
):
    def make_random_df(start, end, num_files):
        return spark.range(start, end, 1, num_files).selectExpr(
            "xxhash64(id) AS value", "1 AS part"
        )

    NUMBERS.open(spark, warehouse).append(make_random_df(0, 5000, 5))
    table = NUMBERS.open(spark, warehouse)
    target_bytes = 50_000
    [previous_run_path] = table.paths()
    table.append(make_random_df(5000, 30_000, 25), mark="kept")
    rows_before = to_sorted_rows(table.read())

    compact(table, target_bytes)
    table.free_own_replaced()
    smallest_size, *sizes = sorted(row.bytes for row in table.files().collect())
    assert len(sizes) >= 4 and all(
        target_bytes / 2 <= size <= target_bytes for size in sizes
    )
    assert to_sorted_rows(table.read()) == rows_before and table.mark() == "kept"
    assert table.unused_paths() == [str(Path(previous_run_path).parent)]


def test_lookup_distinguishes_unknown_user_from_missing_snapshot(
    spark, tmp_path, warehouse
):
    events = [
        hit(1, "2022-12-31"),
        hit(1, "01-31", device=2),
        hit(1, "01-31"),
        hit(1, "02-01"),
    ]
    events += [hit(2, "02-01", device=9), hit(3, "2022-06-01")]
    data_dir = write_inputs(
        tmp_path, web_events=events, devices=[(1, "Owl"), (2, "Fox")]
    )
    activity_loads.activity_tables_catch_up(
        spark, data_dir, warehouse, first=day("02-01")
    )

    expected = [
        ("1", day("01-30"), "not_loaded", None, None, None),
        ("1", day("01-31"), "found", days("01-31 2022-12-31"), ["Fox", "Owl"], 2),
        ("1", day("02-01"), "found", days("02-01 01-31 2022-12-31"), ["Fox", "Owl"], 1),
        ("1", day("02-02"), "not_loaded", None, None, None),
        ("2", day("01-31"), "unknown", None, None, None),
        ("2", day("02-01"), "found", days("02-01"), [], 1),
        ("3", day("01-31"), "found", days("2022-06-01"), ["Owl"], 0),
        ("no number", day("01-31"), "unknown", None, None, None),
    ]
    lookup_keys = [row[:2] for row in expected * 2] + [
        (None, day("01-31")),
        ("1", None),
    ]
    requests_df = literal_rows(spark, lookup_keys, "user_id string, snapshot_date date")
    assert_same_rows(
        look_up_users(requests_df.withColumn("status", lit(1)), warehouse), expected
    )
    assert_same_rows(look_up_user(spark, warehouse, "2"), [expected[5]])
