"""Tests that incremental, snapshot and backfill loads agree for cumulative and SCD2 dimensions."""

from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from accrete.operators.cumulative import (
    CumulativeHistory,
    LatestSummary,
    collect_sorted,
)
from accrete.operators.scd import Type2History
from accrete.plans import actors, players
from accrete.sources.folders import materialize
from accrete.sources.literals import literal_rows
from tests import awkward_inputs
from tests.support import assert_same_rows, to_sorted_rows, write_inputs


def items_and_best():
    return [
        collect_sorted(["town", "score"], "score").alias("items"),
        F.max("score").alias("best"),
    ]


CUMULATIVE_DIMENSION = CumulativeHistory(
    ["name"], "year", "as_of", "history", ["score"], ["town"]
)
SUMMARY_DIMENSION = LatestSummary(["name"], "year", "as_of", items_and_best)
SCD2_DIMENSION = Type2History(["name"], ["score"], "as_of", "start", "end")

ROW_COLUMNS = "name string, year int, town string, score int"
SNAPSHOT_COLUMNS = "name string, as_of int, score int"
HISTORY_COLUMNS = "name string, score int, start int, end int, as_of int"

hypothesis_settings = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)
scores = st.sampled_from([None, 1, 2])
raw_rows_strategy = st.dictionaries(
    st.tuples(st.sampled_from("abcdef"), st.integers(1, 4)),
    st.tuples(st.sampled_from([None, "x", "y"]), scores),
    min_size=8,
).map(lambda rows: [(*key, *values) for key, values in rows.items()])


@pytest.mark.parametrize(
    "dimension", [CUMULATIVE_DIMENSION, SUMMARY_DIMENSION], ids=["growing", "latest"]
)
@hypothesis_settings
@given(values=raw_rows_strategy)
def test_incremental_loads_from_empty_match_snapshots_and_backfill(
    spark, dimension, values
):
    df = literal_rows(spark, values + values[:3], ROW_COLUMNS)
    backfill_df = materialize(dimension.backfill(df, 3))
    incremental_df = dimension.snapshot(df, 0)
    for year in (1, 2, 3):
        incremental_df = materialize(dimension.step(incremental_df, df, year))
        assert_same_rows(dimension.snapshot(df, year), incremental_df)
        assert_same_rows(
            backfill_df.where(col("as_of") == year).select(incremental_df.columns),
            incremental_df,
        )


@hypothesis_settings
@given(values=raw_rows_strategy)
def test_unnest_restores_source_rows_from_cumulative_snapshot(spark, values):
    df = literal_rows(spark, values, ROW_COLUMNS)
    snapshot_df = CUMULATIVE_DIMENSION.snapshot(df, 4)
    assert_same_rows(
        CUMULATIVE_DIMENSION.unnest(snapshot_df).drop("entry_no"), df.drop("town")
    )
    unnested_df = CUMULATIVE_DIMENSION.unnest(snapshot_df, flatten=False).select(
        "name", "history.*"
    )
    assert_same_rows(unnested_df, df.drop("town"))


@hypothesis_settings
@given(st.lists(st.lists(scores, min_size=1, max_size=6), min_size=10, max_size=30))
def test_scd2_backfill_and_incremental_load_collapse_consecutive_equal_values(
    spark, careers
):
    values = [
        (str(name), year, score)
        for name, career in enumerate(careers)
        for year, score in enumerate(career, start=7 - len(career))
    ]
    runs = [list(run) for _, run in groupby(values, key=lambda row: (row[0], row[2]))]
    expected = [(run[0][0], run[0][2], run[0][1], run[-1][1], 6) for run in runs]
    snapshots_df = literal_rows(spark, values, SNAPSHOT_COLUMNS)
    assert_same_rows(SCD2_DIMENSION.backfill(snapshots_df, 6), expected)
    assert_same_rows(
        SCD2_DIMENSION.step(SCD2_DIMENSION.backfill(snapshots_df, 5), snapshots_df, 6),
        expected,
    )


def test_scd2_preserves_record_for_entity_missing_from_snapshot(spark):
    history_df = literal_rows(
        spark, [("a", 1, 1, 5, 5), ("b", None, 2, 5, 5)], HISTORY_COLUMNS
    )
    snapshot_df = literal_rows(
        spark, [("b", 6, None), ("c", 6, None)], SNAPSHOT_COLUMNS
    )
    changes_df = SCD2_DIMENSION.changes(history_df, snapshot_df, 6).select(
        "name", "change_type"
    )
    assert_same_rows(changes_df, [("a", "missing"), ("b", "unchanged"), ("c", "new")])
    expected = [("a", 1, 1, 5, 6), ("b", None, 2, 6, 6), ("c", None, 6, 6, 6)]
    assert_same_rows(SCD2_DIMENSION.step(history_df, snapshot_df, 6), expected)


def test_scd2_audit_detects_each_violation_type(spark):
    rows = [
        ("gap", 1, 1, 2, 5),
        ("gap", 2, 4, 5, 5),
        ("lap", 1, 1, 3, 5),
        ("lap", 2, 3, 5, 5),
    ]
    rows += [("same", None, 1, 2, 5), ("same", None, 3, 5, 5), ("shut", 1, 1, 4, 5)]
    rows += [("back", 1, 6, 5, 5), ("fine", 1, 1, 4, 5), ("fine", 2, 5, 5, 5)]
    counts = to_sorted_rows(
        SCD2_DIMENSION.audit(literal_rows(spark, rows, HISTORY_COLUMNS))
    )
    assert [n_violations for _, n_violations in counts] == [1] * 5


def test_scd2_incremental_load_passes_audit(spark, awkward_dir, warehouse):
    players.players_scd_incremental(spark, awkward_dir, warehouse)
    counts = to_sorted_rows(players.players_scd_audit(spark, awkward_dir, warehouse))
    assert [n_violations for _, n_violations in counts] == [0] * 5


def test_player_history_handles_gap_between_seasons(spark, tmp_path):
    points = {2000: 10, 2001: 21, 2003: 25}
    seasons = [
        {"player_name": "A", "season": year, "pts": pts} for year, pts in points.items()
    ]
    data_dir = write_inputs(tmp_path, player_seasons=seasons)
    history_df = players.players_scd_backfill(spark, data_dir, season=2003)
    assert to_sorted_rows(
        history_df.select("start_season", "end_season", "scoring_class", "is_active")
    ) == [
        (2000, 2000, "bad", True),
        (2001, 2001, "star", True),
        (2002, 2002, "star", False),
        (2003, 2003, "star", True),
    ]
    assert to_sorted_rows(players.players_improvement_ratio(spark, data_dir)) == [
        ("A", 10, 25, 2.5)
    ]


def test_yearly_load_requires_only_previous_snapshot_and_current_year(
    spark, awkward_dir, tmp_path, warehouse
):
    expected = to_sorted_rows(actors.actors_yearly_load(spark, awkward_dir, year=2021))
    actors.actors_yearly_load(spark, awkward_dir, warehouse, year=2020)
    existing_rows = to_sorted_rows(actors.ACTORS.open(spark, warehouse).read())

    films_2021 = [row for row in awkward_inputs.TABLES["actor_films"] if row[3] == 2021]
    data_dir = write_inputs(tmp_path / "one_year", actor_films=films_2021)
    assert_same_rows(
        actors.actors_yearly_load(spark, data_dir, warehouse, year=2021), expected
    )
    assert_same_rows(
        actors.ACTORS.open(spark, warehouse).read([2019, 2020]), existing_rows
    )


@pytest.mark.parametrize(
    "snapshots, earlier_history, increment",
    [
        (
            players.players_cumulative_backfill,
            players.players_scd_backfill,
            players.players_scd_incremental,
        ),
        (
            actors.actors_yearly_load,
            actors.actors_scd_backfill,
            actors.actors_scd_incremental,
        ),
    ],
    ids=["players", "actors"],
)
def test_scd2_incremental_load_requires_only_stored_history_and_snapshot(
    spark, awkward_dir, empty_dir, warehouse, snapshots, earlier_history, increment
):
    snapshots(spark, awkward_dir, warehouse)
    earlier_history(spark, awkward_dir, warehouse)
    assert_same_rows(
        increment(spark, empty_dir, warehouse), increment(spark, awkward_dir)
    )
