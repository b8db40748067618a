"""Reruns against an existing warehouse must match a fresh run or fail validation."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from accrete.jobs import all_jobs
from accrete.plans import (
    activity_loads,
    activity_loads_sql,
    activity_upkeep,
    league_graph,
    players,
)
from accrete.plans.activity_tables import (
    HOST_ACTIVITY_REDUCED,
    HOSTS_CUMULATED,
    LONG_ARRAY_METRICS,
    USERS_CUMULATED,
)
from accrete.plans.traffic import (
    EVENTS_BY_DAY,
    web_events_daily_ingest,
    web_events_day_load,
)
from accrete.sources.inputs import SCHEMAS
from accrete.sources.literals import literal_rows
from accrete.sources.tables import LoadValidationError, Table
from tests.awkward_inputs import TABLES
from tests.rows import day, days, hit
from tests.support import (
    append_web_events,
    assert_same_rows,
    get_file_mtimes,
    to_sorted_rows,
    run_sql,
    get_reference_queries,
    write_input,
    write_inputs,
)

JOBS, STATED = all_jobs(), get_reference_queries()

DAILY_STEPS = {
    "users_cumulated_load": "02-01",
    "user_devices_cumulated_load": "01-31",
    "hosts_cumulated_load": "02-01",
    "user_metric_arrays_upsert": "02-03",
    "host_activity_reduced_load": "02-03",
}
YEARLY_STEPS = {
    "players_cumulative_load": 2022,
    "players_scd_incremental": 2022,
    "actors_yearly_load": 2021,
    "actors_scd_incremental": 2021,
}
# Streaming jobs and the ingest job, which only reports new data, are tested separately.
TABLE_WRITING_JOBS = [
    name
    for name, job in JOBS.items()
    if "warehouse" in inspect.signature(job).parameters
    and not re.search("stream|ingest", name)
]
# These jobs depend on upstream loads or on batches arriving in order.
JOBS_REJECTING_RERUN = """activity_nightly_run date_lists_late_replay graph_dangling_edges late_events_repair
    players_history_unnest players_scd_audit players_scd_restatement site_hits_daily_rollup
    site_hits_monthly_totals user_growth_accounting user_retention_cohorts
    players_corrections_run""".split()
# Maps each report to the job that loads its source table.
LOAD_JOB_BY_REPORT = {
    report: load_job
    for load_job, reports in {
        "players_cumulative_load": """players_grade_distribution players_snapshot_lookup
            players_improvement_ratio""",
        "actors_yearly_load": "actors_snapshot_lookup",
        "users_cumulated_load": """user_activity_bitmap rolling_active_users user_activity_runs
            activity_day_information_gain""",
        "user_devices_cumulated_load": "user_devices_datelist_int user_devices_datelist_map",
    }.items()
    for report in reports.split()
}
# Matches jobs that fully rebuild a table from their input, or report on such a table.
FULL_REFRESH_PATTERN = re.compile(
    "_backfill$|^graph_|^fact_|_build$|_day_load$|_enum_check$"
)
NEW_GAME_IDS = {row[0] for row in TABLES["games"] if row[2] == 2022}


def get_previous_run_inputs(job):
    """Return job arguments for the previous period and filters for the rows available then."""
    defaults = {
        name: param.default for name, param in inspect.signature(job).parameters.items()
    }
    year = defaults.get("season", defaults.get("year", 2021)) - 1
    start = max(
        filter(None, [defaults.get("day"), defaults.get("first"), day("01-30")])
    )
    prev_day = start - activity_loads.ONE_DAY
    options = {
        "season": year,
        "year": year,
        "day": prev_day,
        "first": prev_day,
        "last": prev_day,
    }
    row_filters = {
        "player_seasons": lambda row: (row["season"] if "season" in row else row[7])
        <= year,
        "actor_films": lambda row: (row[3] or 0) <= year,
        "web_events": lambda row: (row[4] or "") < start.isoformat(),
        "games": lambda row: row[2] != 2022,
        "game_details": lambda row: row["game_id"] not in NEW_GAME_IDS,
    }
    return {
        name: value for name, value in options.items() if name in defaults
    }, row_filters


@pytest.fixture(scope="module")
def second_runs(request, spark, tmp_path_factory):
    def run_twice(name, base_dir):
        options, row_filters = get_previous_run_inputs(JOBS[name])
        for is_first_run, kwargs in ((True, options), (False, {})):
            for table, rows in TABLES.items():
                batch = [
                    row
                    for row in rows
                    if row_filters.get(table, bool)(row) == is_first_run
                ]
                write_input(
                    base_dir / f"in/{table}.parquet/{is_first_run}.parquet",
                    table,
                    batch,
                )
            result = JOBS[name](
                spark, str(base_dir / "in"), str(base_dir / "warehouse"), **kwargs
            )
        return to_sorted_rows(result)

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "second_runs" in item.fixturenames
    ]
    with ThreadPoolExecutor(8) as pool:
        return {
            name: pool.submit(run_twice, name, tmp_path_factory.mktemp(name))
            for name in job_names
        }


@pytest.mark.parametrize("name", TABLE_WRITING_JOBS)
def test_rerun_with_appended_input_matches_fresh_run_or_raises(
    spark, second_runs, awkward_dir, name
):
    if name in JOBS_REJECTING_RERUN:
        assert isinstance(second_runs[name].exception(), LoadValidationError)
    elif name in STATED:
        assert_same_rows(second_runs[name].result(), run_sql(STATED[name], awkward_dir))
    else:
        assert_same_rows(second_runs[name].result(), JOBS[name](spark, awkward_dir))


@pytest.fixture(scope="module")
def runs_on_new_rows(request, spark, tmp_path_factory):
    def run_incremental(name, base_dir):
        load_job = JOBS[LOAD_JOB_BY_REPORT.get(name, name)]
        options, row_filters = get_previous_run_inputs(JOBS[name])
        if name in LOAD_JOB_BY_REPORT and "last" in options:
            options = {"day": options["last"]}
        for is_first_run, job, kwargs in (
            (True, load_job, options),
            (False, JOBS[name], {}),
        ):
            rows_by_table = {
                table: [row for row in TABLES[table] if predicate(row) == is_first_run]
                for table, predicate in row_filters.items()
            }
            data_dir = write_inputs(
                base_dir / str(is_first_run), **TABLES | rows_by_table
            )
            result = job(spark, data_dir, str(base_dir / "warehouse"), **kwargs)
        return to_sorted_rows(result)

    items = (
        item
        for item in request.session.items
        if "runs_on_new_rows" in item.fixturenames
    )
    job_names = [item.callspec.params["name"] for item in items]
    with ThreadPoolExecutor(8) as pool:
        return {
            name: pool.submit(run_incremental, name, tmp_path_factory.mktemp(name))
            for name in job_names
        }


@pytest.mark.parametrize(
    "name",
    [name for name in TABLE_WRITING_JOBS if not FULL_REFRESH_PATTERN.search(name)],
)
def test_rerun_with_only_new_rows_matches_full_run_or_raises(
    spark, runs_on_new_rows, awkward_dir, name
):
    if name in JOBS_REJECTING_RERUN or name in LOAD_JOB_BY_REPORT:
        assert isinstance(runs_on_new_rows[name].exception(), LoadValidationError)
    elif name in STATED:
        assert_same_rows(
            runs_on_new_rows[name].result(), run_sql(STATED[name], awkward_dir)
        )
    else:
        assert_same_rows(
            runs_on_new_rows[name].result(), JOBS[name](spark, awkward_dir)
        )


@pytest.mark.parametrize("name, year", YEARLY_STEPS.items())
def test_yearly_load_rejects_skipped_year_and_needs_only_new_rows(
    spark, awkward_dir, tmp_path, warehouse, name, year
):
    _, row_filters = get_previous_run_inputs(JOBS[name])
    new_rows = {
        table: [row for row in TABLES[table] if not row_filters[table](row)]
        for table in ("player_seasons", "actor_films")
    }
    data_dir = write_inputs(tmp_path / "in", **new_rows)
    JOBS[name](spark, awkward_dir, warehouse, year - 1)
    with pytest.raises(LoadValidationError, match=f"{year} has not been loaded"):
        JOBS[name](spark, data_dir, warehouse, year + 1)
    assert_same_rows(
        JOBS[name](spark, data_dir, warehouse), run_sql(STATED[name], awkward_dir)
    )


def test_day_load_and_daily_ingests_store_each_row_exactly_once(
    spark, tmp_path, warehouse
):
    history = [hit(1, "01-05", received="01-05")] * 2
    daily_batches = [
        [hit(2, "01-31", received="01-31"), hit(3, "01-05"), hit(4, None)],
        [hit(2, "01-31", received="01-31")],
    ]
    web_events_day_load(
        spark, append_web_events(tmp_path / "all", 0, history), warehouse
    )
    for file_index, rows in enumerate(daily_batches):
        data_dir = append_web_events(tmp_path / "new ones", file_index, rows)
        for _ in range(2):
            web_events_daily_ingest(spark, data_dir, warehouse)
    stored_df = EVENTS_BY_DAY.open(spark, warehouse).read()
    assert sorted(row.user_id for row in stored_df.collect()) == [1, 1, 2, 2, 3, 4]

    with pytest.raises(LoadValidationError, match="holds other rows"):
        web_events_daily_ingest(
            spark, append_web_events(data_dir, 1, history + daily_batches[1]), warehouse
        )


def test_ingest_supports_input_partitioned_by_received_date(spark, tmp_path, warehouse):
    events_df = literal_rows(
        spark, [hit(1, "01-05", received="01-07")], SCHEMAS["web_events"]
    )
    events_df.write.partitionBy("received_date").parquet(
        str(tmp_path / "web_events.parquet")
    )
    web_events_daily_ingest(spark, str(tmp_path), warehouse)
    assert EVENTS_BY_DAY.open(spark, warehouse).read().first().received_date == day(
        "01-07"
    )


def test_files_per_partition_do_not_grow_with_input_file_count(
    spark, tmp_path, warehouse
):
    for index in range(16):
        append_web_events(
            tmp_path, index, [hit(index, f"01-{n:02}") for n in range(1, 11)]
        )
    web_events_day_load(spark, str(tmp_path), warehouse)
    assert len(EVENTS_BY_DAY.open(spark, warehouse).read().inputFiles()) == 10


def test_daily_load_reads_only_its_date_partition(
    spark, awkward_dir, tmp_path, warehouse, files_read
):
    no_events_dir = write_inputs(tmp_path, devices=TABLES["devices"])
    web_events_day_load(spark, awkward_dir, warehouse)
    for name, run_date in DAILY_STEPS.items():
        JOBS[name](
            spark, no_events_dir, warehouse, day(run_date) - activity_loads.ONE_DAY
        )
        files_read.clear()
        result = JOBS[name](spark, awkward_dir, warehouse)
        partitions_read = {
            Path(file).parent.name for file in files_read if "web_events" in file
        }
        assert partitions_read == {f"event_date={day(run_date)}"}
        assert_same_rows(result, run_sql(STATED[name], awkward_dir))


@pytest.mark.parametrize(
    "name", ["activity_tables_catch_up", "host_activity_reduced_load"]
)
def test_raw_events_are_scanned_once_when_none_are_stored(
    spark, awkward_dir, files_read, name
):
    JOBS[name](spark, awkward_dir)
    assert sum("web_events" in file for file in files_read) == 1


def test_reload_fails_until_late_events_are_ingested(spark, tmp_path, warehouse):
    def load():
        return activity_loads.host_activity_reduced_load(
            spark, data_dir, warehouse, day("02-01")
        )

    data_dir = write_inputs(tmp_path, devices=[])
    web_events_daily_ingest(
        spark, append_web_events(data_dir, 0, [hit(1, "02-01")]), warehouse
    )
    assert to_sorted_rows(load()) == [(day("02-01"), "a.test", [1], [1])]
    append_web_events(data_dir, 1, [hit(1, "02-01"), hit(2, "02-01")])
    with pytest.raises(LoadValidationError, match="ingest the new files"):
        load()
    web_events_daily_ingest(spark, data_dir, warehouse)
    assert to_sorted_rows(load()) == [(day("02-01"), "a.test", [3], [2])]


def test_sketches_merge_new_days_and_late_events(spark, tmp_path, empty_dir, warehouse):
    def estimate(data_dir):
        job = JOBS["rolling_active_users_approx"]
        return to_sorted_rows(
            job(spark, data_dir, warehouse, day("01-31"), day("01-31"))
        )

    assert estimate(append_web_events(tmp_path, 0, [hit(1, "01-10")])) == [
        ("a.test", day("01-31"), 1, 0, 1)
    ]
    new_events = [hit(1, "01-10"), hit(2, "01-10"), hit(3, "01-30")]
    assert estimate(append_web_events(tmp_path, 1, new_events)) == [
        ("a.test", day("01-31"), 2, 1, 3)
    ]
    assert estimate(empty_dir) == [("a.test", day("01-31"), 2, 1, 3)]


@pytest.mark.parametrize("name", ["site_hits_daily_rollup", "site_hits_monthly_totals"])
def test_rollup_ignores_stored_data_after_run_date(spark, awkward_dir, warehouse, name):
    JOBS[name](spark, awkward_dir, warehouse, day("03-20"))
    assert_same_rows(
        JOBS[name](spark, awkward_dir, warehouse), run_sql(STATED[name], awkward_dir)
    )


def test_audits_detect_injected_errors_without_writing(
    spark, awkward_dir, empty_dir, warehouse
):
    scd_table = players.PLAYERS_SCD.open(spark, warehouse)
    edges_table = league_graph.EDGES.open(spark, warehouse)
    scd_rows = [
        ("A", "bad", True, 2000, 2005, 2022),
        ("A", "good", True, 2010, 2022, 2022),
    ]
    scd_table.overwrite(literal_rows(spark, scd_rows, scd_table.spec.columns))
    league_graph.graph_game_vertices(spark, awkward_dir, warehouse)
    edge_rows = [
        ("9", "player", game_id, "game", "plays_in", "{}") for game_id in ("1", "404")
    ]
    edges_table.overwrite(literal_rows(spark, edge_rows, edges_table.spec.columns))

    mtimes = get_file_mtimes(warehouse)
    assert ("no_gap", 1) in to_sorted_rows(
        players.players_scd_audit(spark, empty_dir, warehouse)
    )
    assert to_sorted_rows(
        league_graph.graph_dangling_edges(spark, empty_dir, warehouse)
    ) == [("404", "game", 1)]
    with pytest.raises(LoadValidationError):
        players.players_scd_audit(spark, awkward_dir, warehouse, 2021)
    assert get_file_mtimes(warehouse) == mtimes


@pytest.mark.parametrize(
    "kind, load",
    [
        (HOSTS_CUMULATED, "hosts_cumulated_load"),
        (LONG_ARRAY_METRICS, "user_metric_arrays_upsert"),
    ],
    ids=["date lists", "monthly arrays"],
)
def test_table_can_be_rolled_back_truncated_and_reloaded(
    spark, awkward_dir, warehouse, kind, load
):
    table = kind.spec.open(spark, warehouse)
    activity_upkeep.rewind(spark, warehouse, kind.spec.name)
    assert not table.exists()

    JOBS[load](spark, awkward_dir, warehouse)
    activity_upkeep.rewind(spark, warehouse, kind.spec.name, day("01-20"))
    assert_same_rows(table.read(), JOBS[load](spark, awkward_dir, day=day("01-20")))
    with pytest.raises(LoadValidationError):
        JOBS[load](spark, awkward_dir, warehouse)

    activity_upkeep.rewind(spark, warehouse, kind.spec.name)
    mtimes = get_file_mtimes(warehouse)
    activity_upkeep.rewind(spark, warehouse, kind.spec.name)
    assert (
        table.exists()
        and table.read().isEmpty()
        and get_file_mtimes(warehouse) == mtimes
    )
    assert_same_rows(
        JOBS[load](spark, awkward_dir, warehouse), run_sql(STATED[load], awkward_dir)
    )


def test_nightly_load_needs_only_its_batch_and_recovers_from_failure(
    spark, warehouse, monkeypatch
):
    def load_batch(run_date, rows):
        batch_df = literal_rows(spark, rows, SCHEMAS["web_events"])
        devices_df = literal_rows(spark, [(1, "Fox")], SCHEMAS["devices"])
        return to_sorted_rows(
            activity_upkeep.run_nightly_load(
                day(run_date), batch_df, devices_df, warehouse
            )
        )

    def inject_failure(*_):
        raise InterruptedError

    load_batch("01-31", [hit(1, "01-31"), hit(2, "02-01")])
    second_batch = [hit(1, "01-31"), hit(1, "01-02"), hit(1, None)]
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(type(HOST_ACTIVITY_REDUCED), "take_in_late", inject_failure)
        load_batch("02-01", second_batch)
    assert (day("02-01"), "web_events_by_day", 3, 4) in load_batch(
        "02-01", second_batch
    )

    users_df = USERS_CUMULATED.spec.open(spark, warehouse).read([day("02-01")])
    assert [row[:2] for row in to_sorted_rows(users_df)] == [
        ("1", days("01-31 01-02")),
        ("2", days("02-01")),
    ]
    assert to_sorted_rows(HOST_ACTIVITY_REDUCED.spec.open(spark, warehouse).read()) == [
        (day("01-01"), "a.test", [0, 1, *[0] * 28, 2], [0, 1, *[0] * 28, 1]),
        (day("02-01"), "a.test", [1], [1]),
    ]


def test_late_event_replay_matches_full_backfill(spark, awkward_dir, warehouse):
    activity_upkeep.date_lists_late_replay(
        spark, awkward_dir, warehouse, last=day("02-01")
    )
    expected = run_sql(activity_loads_sql.USERS_CUMULATED_BACKFILL, awkward_dir)
    assert_same_rows(USERS_CUMULATED.spec.open(spark, warehouse).read(), expected)


def test_season_load_retry_matches_full_build(spark, data_dir, tmp_path, monkeypatch):
    incremental_dir = str(tmp_path / "merged")
    full_dir = str(tmp_path / "built")
    replace_files = Table.replace_files

    def fail_on_vertices(table, *args, **kwargs):
        if table.spec is league_graph.VERTICES:
            raise InterruptedError
        replace_files(table, *args, **kwargs)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Table, "replace_files", fail_on_vertices)
        league_graph.property_graph_season_load(spark, data_dir, incremental_dir)
    league_graph.property_graph_season_load(spark, data_dir, incremental_dir)
    league_graph.property_graph_build(spark, data_dir, full_dir)
    for spec in (league_graph.VERTICES, league_graph.EDGES):
        assert_same_rows(
            spec.open(spark, incremental_dir).read(), spec.open(spark, full_dir).read()
        )


def test_restatement_rejects_incomplete_player_history(
    spark, awkward_dir, tmp_path, warehouse
):
    players.players_scd_backfill(spark, awkward_dir, warehouse, 2022)
    corrections = TABLES["player_season_corrections"]
    data_dir = write_inputs(
        tmp_path, player_seasons=[], player_season_corrections=corrections
    )
    with pytest.raises(LoadValidationError, match="lack seasons"):
        players.players_scd_restatement(spark, data_dir, warehouse)
