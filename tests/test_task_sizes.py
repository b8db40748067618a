"""Larger event volumes increase the task count, not the task size, and summaries stay correct."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from accrete.operators.distinct import DistinctBitmaps
from accrete.plans import traffic, traffic_sql
from accrete.plans.traffic_summaries import TrafficSummaries, host_period_visitors
from tests.rows import day, hit
from tests.support import (
    append_web_events,
    assert_same_rows,
    get_physical_plan,
    to_sorted_rows,
    run_sql,
)


def test_large_load_is_summarised_in_tasks_of_about_two_files(
    spark, tmp_path, warehouse, configure, on_write
):
    configure(
        {
            "spark.sql.files.maxRecordsPerFile": 100,
            "spark.sql.files.maxPartitionBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    rows = [hit(user, "01-02", f"{user % 1200}.test") for user in range(2400)]
    data_dir = append_web_events(tmp_path, 0, rows)
    max_task_sizes = []
    traffic.ingest_new_files(traffic.EVENTS_BY_DAY.open(spark, warehouse), data_dir)

    def record_max_task_size(df):
        if "hits" in df.columns:
            partition_sizes = df.groupBy(spark_partition_id()).count()
            max_task_sizes.append(
                max(size for _, size in to_sorted_rows(partition_sizes))
            )

    on_write(record_max_task_size)
    result = host_period_visitors(spark, data_dir, warehouse)

    assert len(max_task_sizes) == 5 and max(max_task_sizes) < 300
    assert ", 12), REPARTITION_BY_NUM" in get_physical_plan(result)
    assert_same_rows(result, run_sql(traffic_sql.HOST_PERIOD_VISITORS, data_dir))


def test_interrupted_summary_restores_session_config(
    spark, tmp_path, warehouse, configure, on_write
):
    def inject_failure(_):
        raise InterruptedError(spark.conf.get("spark.sql.files.maxPartitionBytes"))

    configure({"spark.sql.files.maxPartitionBytes": "1GB"})
    events_table = traffic.EVENTS_BY_DAY.open(spark, warehouse)
    original_conf = spark.conf.getAll
    traffic.ingest_new_files(
        events_table, append_web_events(tmp_path, 0, [hit(1, "01-02")])
    )
    on_write(inject_failure)
    with pytest.raises(InterruptedError, match=str(16 << 20)):
        TrafficSummaries(spark, warehouse).catch_up()
    assert spark.conf.getAll == original_conf


def test_bitmap_merge_does_not_explode_positions(spark):
    rows = [
        ("a", 1, [0, 5, 32_767], 3),
        ("a", 1, [2, 5], 2),
        ("a", 0, [], 4),
        ("a", 0, [], 1),
    ]
    df = spark.createDataFrame(
        rows, "key string, block int, bitmap array<smallint>, hits int"
    )
    merged_df = DistinctBitmaps(["key"], "number", "hits").merge(df)

    assert "Generate" not in get_physical_plan(merged_df)
    assert to_sorted_rows(merged_df) == [
        ("a", 0, [], 5),
        ("a", 1, [0, 2, 5, 32_767], 5),
    ]


def test_writes_one_file_per_day_when_days_exceed_open_file_limit(
    spark, tmp_path, warehouse
):
    dates = [day("01-01") + timedelta(offset) for offset in range(50)]
    data_dir = append_web_events(
        tmp_path, 0, [hit(user, str(date)) for user in range(3) for date in dates]
    )
    report = traffic.web_events_day_load(spark, data_dir, warehouse)

    assert_same_rows(report, run_sql(traffic_sql.WEB_EVENTS_DAY_LOAD, data_dir))
    assert len(traffic.EVENTS_BY_DAY.open(spark, warehouse).read().inputFiles()) == len(
        dates
    )
