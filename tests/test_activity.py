"""Tests for multi-day activity loads: reruns, interruptions, late events and approximate counts."""

from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.functions import lit

from accrete.operators.monthly import MonthlyArrays
from accrete.operators.sketches import DailySketches
from accrete.plans import activity_loads, activity_loads_sql, traffic, traffic_sql
from accrete.plans.activity_tables import (
    HOSTS_CUMULATED,
    HOST_ACTIVITY_REDUCED,
    LONG_ARRAY_METRICS,
)
from accrete.sources.literals import literal_rows
from accrete.sources.tables import LoadValidationError, Table
from tests.support import assert_same_rows, get_file_mtimes, to_sorted_rows, run_sql

JANUARY = date(2023, 1, 1)
FEBRUARY = date(2023, 2, 1)


def test_monthly_arrays_are_indexed_by_day_of_month(spark):
    arrays = MonthlyArrays(["user"], {"hit_array": "hits"}, "int")
    jan_1, jan_3 = JANUARY, date(2023, 1, 3)
    schema = "user int, event_date date, hits bigint"
    daily_df = literal_rows(
        spark, [(1, jan_1, 2), (1, jan_3, 1), (2, jan_3, 4)], schema
    )
    expected = [(1, JANUARY, [2, 0, 1]), (2, JANUARY, [0, 0, 4])]

    with_gap_df = arrays.load_day(arrays.build(daily_df, jan_1), daily_df, jan_3)
    assert_same_rows(with_gap_df, expected)
    assert_same_rows(arrays.load_day(with_gap_df, daily_df, jan_3), expected)
    assert_same_rows(
        arrays.load_day(with_gap_df, daily_df, jan_1, through=jan_3), expected
    )
    assert to_sorted_rows(arrays.monthly_totals(with_gap_df, "hit_array")) == [
        (jan_1, [2, 0, 5])
    ]


def test_upsert_preserves_other_months_and_metrics(spark, awkward_dir, warehouse):
    activity_loads.user_metric_arrays_upsert(
        spark, awkward_dir, warehouse, date(2023, 2, 2)
    )
    table = LONG_ARRAY_METRICS.spec.open(spark, warehouse)
    other_metric = (Decimal(1), FEBRUARY, "purchases", [5.0])
    table.append(literal_rows(spark, [other_metric], table.spec.columns))
    january_files = table.read([JANUARY]).inputFiles()

    result_df = activity_loads.user_metric_arrays_upsert(spark, awkward_dir, warehouse)
    expected = to_sorted_rows(
        run_sql(activity_loads_sql.USER_METRIC_ARRAYS_UPSERT, awkward_dir)
    )
    assert_same_rows(result_df, [*expected, other_metric])
    assert table.read([JANUARY]).inputFiles() == january_files


@pytest.mark.parametrize(
    "load",
    [activity_loads.hosts_cumulated_load, activity_loads.host_activity_reduced_load],
)
def test_daily_load_rejects_skipped_day(spark, awkward_dir, warehouse, load):
    load(spark, awkward_dir, warehouse, date(2023, 1, 30))
    with pytest.raises(
        LoadValidationError, match="cannot load 2023-02-01 before 2023-01-31"
    ):
        load(spark, awkward_dir, warehouse, FEBRUARY)


def test_catch_up_resumes_after_interruption_and_is_idempotent(
    spark, awkward_dir, warehouse, monkeypatch
):
    catch_up = partial(
        activity_loads.activity_tables_catch_up, spark, awkward_dir, warehouse
    )
    original_overwrite = Table.overwrite
    written_partitions = []

    def failing_overwrite(table, df, partitions=None, mark=None):
        if table.spec is HOSTS_CUMULATED.spec and partitions == [date(2023, 1, 31)]:
            raise InterruptedError
        original_overwrite(table, df, partitions, mark)

    def spy_overwrite(table, df, partitions=None, mark=None):
        if table.path.startswith(warehouse):
            written_partitions.append((table.spec.name, *partitions))
        original_overwrite(table, df, partitions, mark)

    monkeypatch.setattr(Table, "overwrite", failing_overwrite)
    with pytest.raises(InterruptedError):
        catch_up()

    monkeypatch.setattr(Table, "overwrite", spy_overwrite)
    expected = run_sql(activity_loads_sql.ACTIVITY_TABLES_CATCH_UP, awkward_dir)
    assert_same_rows(catch_up(), expected)
    assert written_partitions == [
        ("hosts_cumulated", date(2023, 1, 31)),
        ("hosts_cumulated", FEBRUARY),
    ]

    mtimes = get_file_mtimes(warehouse)
    assert_same_rows(catch_up(), expected)
    assert get_file_mtimes(warehouse) == mtimes


def test_late_events_repair_matches_full_load_and_is_idempotent(
    spark, data_dir, warehouse
):
    expected = run_sql(activity_loads_sql.HOST_ACTIVITY_REDUCED_LOAD, data_dir)
    for _ in range(2):
        activity_loads.late_events_repair(spark, data_dir, warehouse)
        assert_same_rows(
            HOST_ACTIVITY_REDUCED.spec.open(spark, warehouse).read(), expected
        )


def test_events_with_invalid_timestamps_are_quarantined_unchanged(
    spark, awkward_dir, warehouse
):
    traffic.web_events_day_load(spark, awkward_dir, warehouse)
    invalid_sql = f"FROM web_events EXCEPT ALL SELECT * EXCLUDE (moment, day) FROM ({traffic_sql.HITS})"
    quarantined_df = traffic.read_quarantined_hits(
        traffic.EVENTS_BY_DAY.open(spark, warehouse)
    )
    assert_same_rows(quarantined_df, run_sql(invalid_sql, awkward_dir))


@pytest.mark.parametrize(
    "job, exact_sql, n_estimates",
    [
        (
            traffic.host_unique_visitors_approx,
            traffic_sql.HOST_UNIQUE_VISITORS_EXACT,
            1,
        ),
        (traffic.rolling_active_users_approx, traffic_sql.ROLLING_HOST_USERS_EXACT, 2),
    ],
    ids=["by day and month", "rolling"],
)
def test_estimates_are_within_tolerance_and_other_columns_match(
    spark, data_dir, job, exact_sql, n_estimates
):
    actual = to_sorted_rows(job(spark, data_dir))
    expected = to_sorted_rows(run_sql(exact_sql, data_dir))
    assert [row[:-n_estimates] for row in actual] == [
        row[:-n_estimates] for row in expected
    ]
    pairs = [
        pair
        for actual_row, expected_row in zip(actual, expected)
        for pair in zip(actual_row[-n_estimates:], expected_row[-n_estimates:])
    ]
    assert all(
        abs(estimate - exact) <= max(0.15 * exact, 5) for estimate, exact in pairs
    )
    assert all(estimate == 0 for estimate, exact in pairs if exact == 0)
    within_tolerance = [
        abs(estimate - exact) <= max(0.05 * exact, 2) for estimate, exact in pairs
    ]
    assert sum(within_tolerance) >= 0.95 * len(pairs)


def test_high_cardinality_sketch_is_compact_and_ignores_order_and_duplicates(spark):
    sketches = DailySketches(["host"], "id")
    visits_df = spark.range(50_000).withColumns(
        {"host": lit("h"), "event_date": lit(JANUARY)}
    )

    def collect_estimates(df):
        return {
            row.n_distinct
            for row in sketches.by_day_and_month(sketches.build(df)).collect()
        }

    (estimate,) = collect_estimates(visits_df.coalesce(1))
    assert estimate == pytest.approx(50_000, rel=0.05)
    assert collect_estimates(visits_df.union(visits_df).repartition(5)) == {estimate}
    assert len(sketches.build(visits_df).first().sketch) < 5000
