"""Test the physical plan properties that determine whether a job scales on a cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from accrete.jobs import all_jobs
from accrete.operators.graph import co_occurrence_pairs
from accrete.operators.keyed import deduplicate, enrich
from accrete.operators.skew import filter_matching_groups, with_group_aggregates
from accrete.plans.traffic import with_browsers
from accrete.sources.inputs import read_input
from tests.support import get_physical_plan

JOBS = all_jobs()


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.fixture
def plan_of(spark, small_dir):
    return lambda name: get_physical_plan(JOBS[name](spark, small_dir))


def get_final_plan(df):
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "name, shuffles",
    {
        "document_character_entropy": 0,
        "matrix_mask_rows": 0,
        "matrix_take_rows": 0,
        "text_first_match": 0,
        "vector_casts": 0,
        "game_details_dedup": 1,
        "players_improvement_ratio": 1,
        "players_streaks": 1,
        "distribution_kl_divergence": 2,
        "user_activity_bitmap": 2,
        "user_activity_runs": 2,
    }.items(),
)
def test_number_of_shuffles(plan_of, name, shuffles):
    assert len(re.findall(r"\bExchange ", plan_of(name))) == shuffles


def test_filters_are_pushed_down_to_scan(plan_of):
    assert "StringStartsWith(player_name,Ka)" in plan_of("players_snapshot_lookup")
    plan = plan_of("user_activity_runs")
    assert (
        "GreaterThanOrEqual(event_time,2023-01-01), LessThan(event_time,2023-02-01)"
        in plan
    )


def test_unused_columns_are_pruned(plan_of):
    assert "struct<user_id:decimal(20,0),event_time:string>" in plan_of(
        "user_activity_bitmap"
    )
    assert "filmid" not in plan_of("actors_scd_changes")
    assert "comment_text" not in plan_of("fact_points_leaderboard")


def test_expensive_expressions_are_evaluated_once(plan_of):
    assert plan_of("rolling_active_users").count("RLIKE") == 1
    assert plan_of("document_character_entropy").count("count_characters") == 1


@pytest.mark.parametrize("name", ["mutation_two_level_split", "matrix_transpose"])
def test_lookup_lists_are_constant_folded(plan_of, name):
    assert "from_json" not in plan_of(name)


def test_duplicates_are_dropped_before_shuffle(plan_of):
    _, before_shuffle = plan_of("game_details_dedup").split("Exchange")
    assert "WindowGroupLimit" in before_shuffle


def test_ranking_scans_game_details_once(spark, small_dir):
    leaderboard_df = JOBS["fact_points_leaderboard"](spark, small_dir)
    assert get_final_plan(leaderboard_df).count("game_details.parquet") == 1


def test_co_occurrence_reuses_one_scan_for_event_sizes_and_pairs(spark, small_dir):
    key = ["game_id", "player_id"]
    members_df = deduplicate(
        read_input(spark, small_dir, "game_details"), key, columns=["team_id"]
    )
    assert (
        get_final_plan(co_occurrence_pairs(members_df, *key)).count(
            "game_details.parquet"
        )
        == 1
    )


@pytest.mark.parametrize(
    "join",
    [
        lambda df, _: with_group_aggregates(df, ["device_id"], least=F.min("id")),
        lambda df, devices_df: filter_matching_groups(
            df, devices_df, ["device_id"]
        ).distinct(),
        lambda df, devices_df: enrich(
            df, devices_df, "device_id", "device_id", ["browser_type"]
        ),
        with_browsers,
    ],
    ids=["group aggregates", "group filter", "dimension lookup", "browsers"],
)
def test_skew_join_splits_hot_key_when_broadcast_is_disabled(spark, configure, join):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    skewed_device_id = when(col("id") % 3 == 0, 0).otherwise(col("id") % 3000)
    skewed_df = spark.range(60_000, numPartitions=4).withColumn(
        "device_id", skewed_device_id
    )
    devices_df = (
        spark.range(3000).select("id", F.hex("id")).toDF("device_id", "browser_type")
    )
    assert "skew=true" in get_final_plan(join(skewed_df, devices_df))
