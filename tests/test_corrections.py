"""Tests that later batches update affected rows, preserve other data and can be safely retried."""

import pytest

from accrete.plans import box_scores, dimensions, league_graph, players, players_sql
from accrete.plans.dimensions_sql import DIMENSIONS_YEARLY_RUN
from accrete.plans.player_corrections import (
    apply_corrections,
    read_corrected_rows,
    players_corrections_run,
)
from accrete.sources.inputs import SCHEMAS
from accrete.sources.literals import literal_rows
from accrete.sources.tables import LoadValidationError, Table
from tests.awkward_inputs import TABLES
from tests.rows import day, game, line, season
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    to_sorted_rows,
    run_sql,
    write_inputs,
)


@pytest.fixture
def raw(spark):
    def make_input_df(name, records):
        columns = literal_rows(spark, [], SCHEMAS[name]).columns
        return literal_rows(
            spark, (map(row.get, columns) for row in records), SCHEMAS[name]
        )

    return make_input_df


@pytest.fixture
def stopped_once(monkeypatch):
    """Return a helper that interrupts an action before it updates a table, then reruns it twice."""

    def interrupt_and_rerun(spec, action):
        original_replace_files = Table.replace_files

        def failing_replace_files(table, *args, **kwargs):
            if table.spec is spec:
                raise InterruptedError
            original_replace_files(table, *args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Table, "replace_files", failing_replace_files)
            action()
        return action(), action()

    return interrupt_and_rerun


def make_correction_row(
    correction_id, name, year, pts, delivered_date="07-03", **values
):
    return season(
        name,
        year,
        pts,
        correction_id=correction_id,
        delivered_date=day(delivered_date),
        **values,
    )


def test_fact_merge_matches_full_load_and_rewrites_only_affected_files(
    spark, raw, tmp_path, configure, stopped_once
):
    configure({"spark.sql.files.maxRecordsPerFile": 20})
    merge_dir = str(tmp_path / "merged")
    full_load_dir = str(tmp_path / "loaded")
    games = [game(game_id, f"01-{game_id:02}") for game_id in range(1, 31)] + [
        game(40, None)
    ]
    initial_rows = [line(i // 10 + 1, i % 10, pts=9, reb=9) for i in range(290)]
    initial_rows += [line(30, 1, pts=9), line(40, 1)]
    box_scores.load_facts(
        raw("game_details", initial_rows), raw("games", games), merge_dir
    )
    table = box_scores.FACT_GAME_DETAILS.open(spark, merge_dir)
    initial_files = set(table.read().inputFiles())

    # Game 30 moves to another season, and to the date of game 1.
    games = raw("games", [*games[:29], game(30, "01-01", season=None), game(40, None)])
    upserts = [
        line(1, 0, pts=3),
        line(30, 1),
        line(1, 77, pts=5),
        *[line(40, 2)] * 2,
        line(50, 1),
    ]
    batch_df = raw("game_details", [*upserts, line(1, 0, pts=2, reb=1)])
    changes_df, _ = stopped_once(
        table.spec, lambda: box_scores.merge_delivery(batch_df, games, merge_dir)
    )

    assert to_sorted_rows(
        changes_df.select("dim_player_id", "change_type", "old.m_pts", "m_pts", "m_reb")
    ) == [
        (0, "replaced", 9, 3, None),
        (1, "replaced", 9, None, None),
        (77, "inserted", None, 5, None),
    ]
    assert (
        len(initial_files) >= 15
        and len(initial_files - set(table.read().inputFiles())) == 2
    )
    box_scores.load_facts(
        raw("game_details", initial_rows[1:-2] + initial_rows[-1:] + upserts),
        games,
        full_load_dir,
    )
    for spec in (
        table.spec,
        box_scores.FACT_KEY_REPORT,
        box_scores.GAME_DETAILS_WITHOUT_DATED_GAME,
    ):
        expected = to_sorted_rows(spec.open(spark, full_load_dir).read())
        assert (
            expected and to_sorted_rows(spec.open(spark, merge_dir).read()) == expected
        )


def test_corrections_propagate_to_snapshots_and_are_not_reverted(
    spark, raw, tmp_path, warehouse, stopped_once
):
    seasons = [season("A", 2020, 1, college="Old"), season("A", 2021, 1, college="New")]
    seasons += [season("B", 2021, 1), season("C", 2000, 1)]
    first_batch = [make_correction_row(2, "A", 2021, None, "08-01", is_withdrawn=True)]
    data_dir = write_inputs(
        tmp_path, player_seasons=seasons, player_season_corrections=first_batch
    )
    players_corrections_run(spark, data_dir, warehouse)
    table = players.PLAYERS.open(spark, warehouse)
    unaffected_files = set(table.read(range(2000, 2020)).inputFiles())

    second_batch = [
        make_correction_row(9, "A", 2021, 30),
        make_correction_row(3, "A", 2022, 21),
    ]
    second_batch += [
        make_correction_row(4, "D", 2022, 6),
        make_correction_row(6, "C", 2023, 30),
    ]
    second_batch += [make_correction_row(5, "B", 2021, 1, is_withdrawn=True)]
    corrections_df = raw("player_season_corrections", second_batch)
    stopped_once(table.spec, lambda: apply_corrections(corrections_df, warehouse))

    columns = ["change_type", "college", "scoring_grade", "years_since_last_season"]
    assert to_sorted_rows(
        read_corrected_rows(spark, warehouse).select(*table.spec.key, *columns)
    ) == [
        ("A", 2021, "updated", "Old", "F", 1),
        ("A", 2022, "updated", "Old", "B", 0),
        ("B", 2021, "deleted", None, None, None),
        ("B", 2022, "deleted", None, None, None),
        ("D", 2022, "inserted", None, "E", 0),
    ]
    assert set(table.read(range(2000, 2020)).inputFiles()) == unaffected_files


def test_corrections_reject_snapshots_with_missing_source_seasons(
    spark, raw, awkward_dir, empty_dir, warehouse
):
    players.players_cumulative_load(spark, awkward_dir, warehouse)
    with pytest.raises(LoadValidationError, match="has not been loaded"):
        apply_corrections(raw("player_season_corrections", []), warehouse)
    with pytest.raises(LoadValidationError, match="lack seasons"):
        players_corrections_run(spark, empty_dir, warehouse)


def test_scd_restatement_in_two_batches_matches_single_batch(
    spark, awkward_dir, tmp_path, warehouse
):
    for batch_index in range(2):
        data_dir = write_inputs(
            tmp_path / str(batch_index),
            player_seasons=TABLES["player_seasons"],
            player_season_corrections=TABLES["player_season_corrections"][
                batch_index::2
            ],
        )
        restated_df = players.players_scd_restatement(spark, data_dir, warehouse)
    assert_same_rows(
        restated_df, run_sql(players_sql.PLAYERS_SCD_RESTATEMENT, awkward_dir)
    )


def test_incremental_graph_load_with_late_game_details_matches_full_build(
    spark, tmp_path
):
    merge_dir = str(tmp_path / "merged")
    full_build_dir = str(tmp_path / "built")
    details = [
        line(game_id, player_id, pts=5)
        for game_id in (1, 2)
        for player_id in (1, 2, game_id + 2)
    ]
    earlier_game = game(1, season=2021)
    scheduled_dir, played_dir = (
        write_inputs(
            tmp_path / name, games=[earlier_game, new_game], game_details=rows, teams=[]
        )
        for name, new_game, rows in (
            ("a", game(2), details[:3]),
            ("b", game(2, pts_home=15), details),
        )
    )
    league_graph.property_graph_build(spark, scheduled_dir, merge_dir)
    league_graph.graph_plays_in_edges(spark, played_dir, merge_dir)
    league_graph.property_graph_season_load(spark, played_dir, merge_dir)
    league_graph.property_graph_build(spark, played_dir, full_build_dir)
    for spec in (league_graph.VERTICES, league_graph.EDGES):
        assert_same_rows(
            spec.open(spark, merge_dir).read(), spec.open(spark, full_build_dir).read()
        )


def test_yearly_load_is_incremental_and_rejects_skipped_year(
    spark, raw, awkward_dir, warehouse
):
    dimensions.dimensions_yearly_run(spark, awkward_dir, warehouse, year=2021, years=1)
    seasons_df = spark.read.parquet(f"{awkward_dir}/player_seasons.parquet").where(
        "season = 2022"
    )
    films_df = raw("actor_films", [])
    mtimes = get_file_mtimes(warehouse)
    with pytest.raises(LoadValidationError, match="2022 has not been loaded"):
        dimensions.run_yearly_load(2023, seasons_df, films_df, warehouse)
    assert get_file_mtimes(warehouse) == mtimes

    for invalid_rows in (
        [season(None, 2022, 1)],
        [season("A", 2022, 1), season("A", 2022, 2)],
    ):
        with pytest.raises(LoadValidationError, match="null or repeated"):
            dimensions.run_yearly_load(
                2022, raw("player_seasons", invalid_rows), films_df, warehouse
            )
    with pytest.raises(LoadValidationError, match="2022 has not been loaded"):
        dimensions.build_yearly_report(spark, warehouse, 2022)

    reports_df = dimensions.run_yearly_load(2022, seasons_df, films_df, warehouse)
    reports_df = reports_df.union(
        dimensions.build_yearly_report(spark, warehouse, 2021)
    )
    assert_same_rows(reports_df, run_sql(DIMENSIONS_YEARLY_RUN, awkward_dir))
