"""Box score jobs: raw data cleaning, the player-game fact table, and reports built on it.

The raw ``game_details`` rows contain duplicates and corrections. Deduplication keeps the row with
the most points per game, team and player. Each deduplicated row of a dated game becomes a fact.
In the fact table, ``dim_`` columns are dimensions and ``m_`` columns are measures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from accrete.concurrency import run_concurrently
from accrete.functions.numeric import checked_divide
from accrete.functions.periods import clock_minutes
from accrete.functions.text import has_marker
from accrete.jobs import job
from accrete.operators.keyed import deduplicate, enrich
from accrete.operators.ordering import leaderboard
from accrete.operators.quality import (
    count_rows,
    duplicate_report,
    find_key_violations,
    validate_labels,
)
from accrete.plans import players
from accrete.sources.by_key import look_up, merge_into
from accrete.sources.folders import materialize, new_scratch_path
from accrete.sources.inputs import SCHEMAS, read_input
from accrete.sources.tables import TableSpec

GAME_DETAILS_KEY = ("game_id", "team_id", "player_id")
FACT_KEY = ["dim_game_id", "dim_team_id", "dim_player_id"]

# The natural key consumers would expect. It is not unique if a team plays twice on one date.
CALENDAR_KEY = ("dim_game_date", "dim_player_id", "dim_team_id")

# The marker in comment_text for each absence reason.
ABSENCE_MARKERS = {
    "did_not_play": "DNP",
    "did_not_dress": "DND",
    "not_with_team": "NWT",
}

# Guard, forward and centre.
START_POSITIONS = ("G", "F", "C")

COUNTING_STATS = (
    "fgm fga fg3m fg3a oreb dreb reb ast stl blk turnovers pts plus_minus".split()
)

_FACT_SOURCE_COLUMNS = [
    "player_name",
    "start_position",
    "comment_text",
    "min_played",
    *COUNTING_STATS,
]

FACT_GAME_DETAILS = TableSpec(
    "fact_game_details",
    """dim_game_date date, dim_season int, dim_team_id bigint, dim_game_id bigint,
    dim_is_playing_home boolean, dim_player_id bigint, dim_player_name string,
    dim_start_position string, dim_did_not_play boolean, dim_did_not_dress boolean,
    dim_not_with_team boolean, m_minutes double, """
    + ", ".join(f"m_{name} int" for name in COUNTING_STATS),
    key=FACT_KEY,
    partition="dim_season",
)
GAME_DETAILS_WITHOUT_DATED_GAME = TableSpec(
    "game_details_without_dated_game", SCHEMAS["game_details"]
)
GAME_DETAILS_WITH_BAD_POSITION = TableSpec(
    "game_details_with_bad_position", SCHEMAS["game_details"]
)
FACT_KEY_REPORT = TableSpec(
    "fact_game_details_key_report",
    "dim_game_date date, dim_player_id bigint, dim_team_id bigint, violation string, n_rows bigint",
)

# Later than any season, so a player's latest SCD record stays valid for all subsequent games.
_OPEN_END_SENTINEL = 2**31 - 2


@job
def game_details_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate game details, keeping one whole row per game, team and player."""
    return _read_deduplicated_details(spark, data_dir)


@job
def game_details_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys and whether their rows are exact duplicates or conflicting versions."""
    return duplicate_report(
        read_input(spark, data_dir, "game_details"), GAME_DETAILS_KEY
    )


@job
def player_game_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per player and game, sorted by ascending count."""
    group_keys = ["player_id", "game_id"]
    return count_rows(read_input(spark, data_dir, "game_details"), group_keys).orderBy(
        "n_rows", *group_keys
    )


@job
def start_position_enum_check(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Count rows by start position and quarantine those with an invalid position."""
    details = read_input(spark, data_dir, "game_details")
    rejected = details.where(~col("start_position").isin(*START_POSITIONS))
    GAME_DETAILS_WITH_BAD_POSITION.open(spark, warehouse).overwrite(rejected)
    return validate_labels(details, "start_position", START_POSITIONS)


@job
def points_per_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's points per field-goal attempt, with an error message for zero attempts."""
    result = checked_divide(col("pts"), col("fga")).alias("result")
    details = read_input(spark, data_dir, "game_details")
    return details.select(*GAME_DETAILS_KEY, result).select(
        *GAME_DETAILS_KEY, "result.*"
    )


@job
def fact_game_details_load(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load the fact table, partitioned by season.

    Also writes a quarantine table of raw rows without a dated game, and a report of facts that
    share a date, player and team. Those facts represent real games and stay in the fact table.
    """
    details, games = (
        read_input(spark, data_dir, name) for name in ("game_details", "games")
    )
    return load_facts(details, games, warehouse or new_scratch_path(spark))


def load_facts(details: DataFrame, games: DataFrame, warehouse: str) -> DataFrame:
    """Overwrite the fact, quarantine and key report tables from the given game details."""
    spark = details.sparkSession
    table = FACT_GAME_DETAILS.open(spark, warehouse)

    def write_facts() -> None:
        table.overwrite(_build_facts(details, games, _FACT_SOURCE_COLUMNS))
        FACT_KEY_REPORT.open(spark, warehouse).overwrite(
            find_key_violations(table.read(), CALENDAR_KEY)
        )

    def quarantine_undated_rows() -> None:
        GAME_DETAILS_WITHOUT_DATED_GAME.open(spark, warehouse).overwrite(
            _details_without_dated_game(details, games)
        )

    run_concurrently(spark, write_facts, quarantine_undated_rows)
    return table.read()


def merge_delivery(details: DataFrame, games: DataFrame, warehouse: str) -> DataFrame:
    """Upsert new and corrected rows into the fact table, rewriting only the files with their keys.

    For each key, the incoming row with the most points always replaces the entire stored fact,
    moving it to another partition if the game's season changed. Rows without a dated game are
    quarantined, and the key report is updated. An interrupted or completed merge is safe to rerun.
    Returns the facts written, each with its ``change_type`` (``inserted`` or ``replaced``) and the
    previous fact in the ``old`` struct.
    """
    spark = details.sparkSession
    table, report, quarantine = (
        spec.open(spark, warehouse)
        for spec in (
            FACT_GAME_DETAILS,
            FACT_KEY_REPORT,
            GAME_DETAILS_WITHOUT_DATED_GAME,
        )
    )
    facts = materialize(
        FACT_GAME_DETAILS.conform(_build_facts(details, games, _FACT_SOURCE_COLUMNS))
    )

    def recompute_violations(_: DataFrame, keys: DataFrame) -> DataFrame:
        return find_key_violations(look_up(table, keys), CALENDAR_KEY)

    def upsert_facts() -> DataFrame:
        previous_facts = merge_into(table, facts, FACT_KEY)
        # A changed game date may resolve a key violation, so recheck these players' violations too.
        violations = report.read().join(
            facts, ["dim_player_id", "dim_team_id"], "left_semi"
        )
        affected_keys = facts.select(*CALENDAR_KEY).union(
            violations.select(*CALENDAR_KEY)
        )
        merge_into(report, affected_keys, CALENDAR_KEY, recompute_violations)
        return previous_facts.select(
            *FACT_KEY, struct(*previous_facts.columns).alias("old")
        )

    def quarantine_undated_rows() -> None:
        undated = _details_without_dated_game(details, games)
        merge_into(
            quarantine,
            undated,
            GAME_DETAILS_KEY,
            lambda old, new: old.union(new.exceptAll(old)),
        )

    previous_facts, _ = run_concurrently(spark, upsert_facts, quarantine_undated_rows)
    change_type = when(isnull("old"), "inserted").otherwise("replaced")
    return facts.join(previous_facts, FACT_KEY, "left").withColumn(
        "change_type", change_type
    )


def merge_facts(spark: SparkSession, data_dir: str, warehouse: str) -> DataFrame:
    """Upsert the game details in ``data_dir`` into the fact table and return the facts written."""
    details, games = (
        read_input(spark, data_dir, name) for name in ("game_details", "games")
    )
    return merge_delivery(details, games, warehouse)


@job
def fact_primary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report (date, player, team) key violations in the deduplicated rows, including null dates."""
    games = read_input(spark, data_dir, "games")
    details = _read_deduplicated_details(spark, data_dir, []).join(games, "game_id")
    keys = details.select("game_date_est", "player_id", "team_id").toDF(*CALENDAR_KEY)
    return find_key_violations(keys, CALENDAR_KEY)


@job
def fact_team_enrichment(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Enrich facts with the team's abbreviation and head coach, dropping unmatched facts."""
    facts = _get_facts(spark, data_dir, warehouse, ["player_name", "pts"]).select(
        "dim_game_date",
        "dim_game_id",
        "dim_team_id",
        "dim_player_id",
        "dim_player_name",
        "m_pts",
    )
    teams = read_input(spark, data_dir, "teams")
    return enrich(facts, teams, "dim_team_id", "team_id", ["abbreviation", "headcoach"])


@job
def fact_points_leaderboard(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rank home and away point totals per player name on a single leaderboard."""
    facts = _get_facts(spark, data_dir, warehouse, ["player_name", "pts"])
    return leaderboard(
        facts, ["dim_player_name", "dim_is_playing_home"], "m_pts", "most_pts"
    )


@job
def fact_absence_counts(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Count each player's box score listings and absences by reason."""
    absence_counts = (
        count_if(f"dim_{name}").alias(f"n_{name}") for name in ABSENCE_MARKERS
    )
    return (
        _get_facts(spark, data_dir, warehouse, ["comment_text"])
        .groupBy(col("dim_player_id").alias("player_id"))
        .agg(count("*").alias("n_listed"), *absence_counts)
    )


@job
def fact_points_by_scoring_class(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Aggregate fact counts, player counts and points by season and point-in-time scoring class."""
    grain = (
        col(f"dim_{name}").alias(name)
        for name in ("season", "player_name", "player_id")
    )
    player_totals = (
        _get_facts(spark, data_dir, warehouse, ["player_name", "pts"])
        .groupBy(*grain)
        .agg(count("*").alias("n_facts"), F.sum("m_pts").alias("total_points"))
    )
    history = players.build_class_history(
        spark, data_dir, _OPEN_END_SENTINEL, warehouse
    )
    return (
        players.CLASS_HISTORY.look_up(player_totals, history, "season")
        .groupBy(
            "season", coalesce("scoring_class", lit("unknown")).alias("scoring_class")
        )
        .agg(
            F.sum("n_facts").alias("n_facts"),
            count_distinct("player_id").alias("n_players"),
            F.sum("total_points").alias("total_points"),
        )
    )


def read_dated_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "games").where(isnotnull("game_date_est"))


def _read_deduplicated_details(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    details = read_input(spark, data_dir, "game_details")
    return deduplicate(details, GAME_DETAILS_KEY, highest=["pts"], columns=columns)


def _get_facts(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None,
    source_columns: Sequence[str],
) -> DataFrame:
    if (stored := FACT_GAME_DETAILS.find(spark, warehouse)) is not None:
        return stored
    details, games = (
        read_input(spark, data_dir, name) for name in ("game_details", "games")
    )
    return _build_facts(details, games, source_columns)


def _details_without_dated_game(details: DataFrame, games: DataFrame) -> DataFrame:
    undated = details.join(
        games.where(isnotnull("game_date_est")), "game_id", "left_anti"
    )
    return GAME_DETAILS_WITHOUT_DATED_GAME.conform(undated)


def _build_facts(
    details: DataFrame, games: DataFrame, source_columns: Sequence[str]
) -> DataFrame:
    """Build facts with their keys, game columns and the columns derived from ``source_columns``."""
    deduplicated = deduplicate(
        details, GAME_DETAILS_KEY, highest=["pts"], columns=source_columns
    )
    return deduplicated.join(games.where(isnotnull("game_date_est")), "game_id").select(
        col("game_date_est").alias("dim_game_date"),
        *(col(name).alias(f"dim_{name}") for name in ("season", *GAME_DETAILS_KEY)),
        (col("team_id") == col("home_team_id")).alias("dim_is_playing_home"),
        *(column for name in source_columns for column in _derive_fact_columns(name)),
    )


def _derive_fact_columns(name: str) -> list[Column]:
    raw = col(name)
    if name == "comment_text":
        return [
            has_marker(raw, marker).alias(f"dim_{reason}")
            for reason, marker in ABSENCE_MARKERS.items()
        ]
    if name == "min_played":
        return [clock_minutes(raw).alias("m_minutes")]
    return [raw.alias(f"m_{name}" if name in COUNTING_STATS else f"dim_{name}")]
