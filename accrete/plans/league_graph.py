"""Build the league's property graph of players, teams and games.

Box score rows are deduplicated per game and player, keeping the row with the most points. Two
players in a game are teammates if their rows have the same team abbreviation, and opponents
otherwise. Vertices and edges are partitioned by type, so each type can be loaded independently.

Player vertices and pair edges hold cumulative totals. Each table's ledger tracks the games included
in those totals, since a game's vertex or other edges can exist without it having been counted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    from_json,
    isnotnull,
    lit,
    sort_array,
    when,
)

from accrete.concurrency import run_concurrently
from accrete.jobs import job
from accrete.operators.components import connected_components, build_star_edges
from accrete.operators.contacts import contact_summary
from accrete.operators.graph import (
    EDGE_KEY,
    VERTEX_KEY,
    add_up,
    as_edges,
    as_vertices,
    co_occurrence_pairs,
    find_missing_vertices,
)
from accrete.operators.keyed import deduplicate
from accrete.operators.quality import count_rows
from accrete.sources.by_key import look_up, merge_into
from accrete.sources.deliveries import Ledger
from accrete.sources.folders import materialize, new_scratch_path
from accrete.sources.inputs import read_input
from accrete.sources.layouts import RangePartitioned
from accrete.sources.tables import Table, TableSpec

# Allowed vertex and edge types.
VERTEX_TYPES = ("player", "team", "game")
EDGE_TYPES = ("plays_against", "shares_team", "plays_in", "plays_on")

VERTICES = TableSpec(
    "vertices",
    "identifier string, type string, properties string",
    key=VERTEX_KEY,
    partition="type",
    labels={"type": VERTEX_TYPES},
)
EDGES = TableSpec(
    "edges",
    """subject_identifier string, subject_type string, object_identifier string,
    object_type string, edge_type string, properties string""",
    key=EDGE_KEY,
    partition="edge_type",
    labels={
        "subject_type": VERTEX_TYPES,
        "object_type": VERTEX_TYPES,
        "edge_type": EDGE_TYPES,
    },
    layout=RangePartitioned(["object_identifier", "subject_identifier"]),
)

_PLAYER = ("player_id", "player")
_LINE_COLUMNS = ["team_id", "team_abbreviation", "player_name", "start_position", "pts"]
_PAIR_TYPES = ("shares_team", "plays_against")
_GAME_EDGE_TYPES = ("plays_in", *_PAIR_TYPES)
_PAIR_TOTALS = ("num_games", "subject_points", "object_points")
_PAIR_PROPERTIES = ", ".join(f"{name} bigint" for name in _PAIR_TOTALS)
_CAREER_PROPERTIES = "player_name string, number_of_games bigint, total_points bigint, teams array<bigint>"


@job
def graph_game_vertices(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load a vertex for every game, with its scores and winner."""
    games = read_input(spark, data_dir, "games")
    return _load_graph_table(VERTICES, warehouse, _game_vertices(games), ["game"])


@job
def graph_team_vertices(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load a vertex for every team, deduplicated by ``team_id``."""
    return _load_graph_table(
        VERTICES, warehouse, _team_vertices(spark, data_dir), ["team"]
    )


@job
def graph_player_vertices(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load a vertex for every player, with career totals and the teams played for."""
    details = read_input(spark, data_dir, "game_details")
    vertices = _player_vertices(
        _deduplicate_appearances(details, ["team_id", "player_name", "pts"])
    )
    return _load_graph_table(
        VERTICES, warehouse, vertices, ["player"], totals_of=details
    )


@job
def graph_plays_in_edges(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load an edge from every player to each game they were listed in."""
    columns = ["team_id", "team_abbreviation", "start_position", "pts"]
    edges = _plays_in_edges(_read_appearances(spark, data_dir, columns))
    return _load_graph_table(EDGES, warehouse, edges, ["plays_in"])


@job
def graph_plays_on_edges(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load an edge from every player to each of their teams, with game and point totals."""
    edges = _plays_on_edges(_read_appearances(spark, data_dir, ["team_id", "pts"]))
    return _load_graph_table(EDGES, warehouse, edges, ["plays_on"])


@job
def graph_player_pair_edges(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load teammate and opponent edges between players, with game and point totals per edge."""
    details = read_input(spark, data_dir, "game_details")
    edges = _pair_edges(_deduplicate_appearances(details, ["team_abbreviation", "pts"]))
    return _load_graph_table(EDGES, warehouse, edges, _PAIR_TYPES, totals_of=details)


@job
def property_graph_build(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load all vertices plus ``plays_in`` and pair edges, and return stored row counts by type."""
    warehouse = warehouse or new_scratch_path(spark)
    vertices = VERTICES.open(spark, warehouse)
    edges = EDGES.open(spark, warehouse)
    appearances = materialize(_read_appearances(spark, data_dir, _LINE_COLUMNS))
    games = read_input(spark, data_dir, "games")
    run_concurrently(
        spark,
        lambda: _load_vertices(data_dir, warehouse, games, appearances),
        lambda: _load_game_edges(warehouse, appearances),
    )
    vertex_types = vertices.read().select(lit("vertex"), "type")
    edge_types = edges.read().select(lit("edge"), "edge_type")
    element_types = vertex_types.union(edge_types).toDF("element", "type_name")
    return count_rows(element_types, element_types.columns)


@job
def property_graph_season_load(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, season: int = 2022
) -> DataFrame:
    """Merge a season's games into the stored graph and return the affected pair edges.

    If the graph doesn't exist, it is bootstrapped from all other games. Each table's totals are
    only incremented for games missing from its ledger, so the load is idempotent and safe to retry
    after a failure. Only files containing a changed vertex or edge are rewritten.
    """
    warehouse = warehouse or new_scratch_path(spark)
    vertices = VERTICES.open(spark, warehouse)
    edges = EDGES.open(spark, warehouse)
    games, details = (
        read_input(spark, data_dir, name) for name in ("games", "game_details")
    )
    new_games = games.where(col("season") == season)
    new_details = details.join(new_games, "game_id", "left_semi")
    appearances = materialize(_deduplicate_appearances(new_details, _LINE_COLUMNS))
    other_appearances = _deduplicate_appearances(
        details.join(new_games, "game_id", "left_anti"), _LINE_COLUMNS
    )

    def merge_vertices() -> None:
        if not vertices.exists():
            other_games = games.join(new_games, "game_id", "left_anti")
            _load_vertices(data_dir, warehouse, other_games, other_appearances)
        vertices.require("game")
        totals = _AdditiveTotals(
            ["player"], _player_vertices, _CAREER_PROPERTIES, _career_totals()
        )
        totals.add_games(vertices, appearances, beside=_game_vertices(new_games))

    def merge_edges() -> None:
        if not edges.exists():
            _load_game_edges(warehouse, other_appearances)
        edges.require("plays_in")
        sums = [F.sum(name).alias(name) for name in _PAIR_TOTALS]
        totals = _AdditiveTotals(_PAIR_TYPES, _pair_edges, _PAIR_PROPERTIES, sums)
        totals.add_games(edges, appearances, beside=_plays_in_edges(appearances))

    run_concurrently(spark, merge_vertices, merge_edges)
    totals = from_json("properties", _PAIR_PROPERTIES)
    season_pairs = _pair_edges(appearances).select(
        *EDGE_KEY, totals["num_games"].alias("new_games")
    )
    season_pairs = materialize(season_pairs)
    stored_pairs = look_up(edges, season_pairs.select(*EDGE_KEY))
    joined = stored_pairs.join(season_pairs, list(EDGE_KEY)).withColumn(
        "totals", totals
    )
    games_before = (col("totals.num_games") - col("new_games")).alias("games_before")
    return joined.select(
        "subject_identifier", "object_identifier", "edge_type", games_before, "totals.*"
    )


@job
def graph_dangling_edges(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return vertices that are referenced by stored edges but don't exist.

    This check is read-only. Without a warehouse, it runs on a graph derived from the raw inputs.
    """
    if warehouse is not None:
        return find_missing_vertices(
            EDGES.require(spark, warehouse), VERTICES.require(spark, warehouse)
        )
    appearances = _read_appearances(spark, data_dir, _LINE_COLUMNS)
    edges = _plays_in_edges(appearances).union(_plays_on_edges(appearances))
    return find_missing_vertices(
        edges, _game_and_team_vertices(data_dir, read_input(spark, data_dir, "games"))
    )


@job
def player_network_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's game, teammate and opponent counts, and most frequent teammate."""
    appearances = _read_appearances(spark, data_dir, ["team_abbreviation"])
    summary = contact_summary(appearances, "game_id", "player_id", "team_abbreviation")
    return summary.withColumnsRenamed(
        {
            "n_events": "n_games",
            "n_allies": "n_teammates",
            "n_rivals": "n_opponents",
            "closest_ally": "closest_teammate_id",
            "together": "games_together",
        }
    )


@job
def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the connected components of the teammate graph, with no limit on path length."""
    appearances = _read_appearances(spark, data_dir, ["team_abbreviation"])
    rosters = appearances.where(isnotnull("team_abbreviation"))
    edges = build_star_edges(rosters, ["game_id", "team_abbreviation"], "player_id")
    players = read_input(spark, data_dir, "game_details").select("player_id").distinct()
    return connected_components(players, edges, "player_id")


@dataclass(frozen=True)
class _AdditiveTotals:
    """Incremental aggregation for vertex or edge ``types`` with properties additive over games."""

    types: Sequence[str]
    of: Callable[[DataFrame], DataFrame]
    properties: str
    sums: Sequence[Column]

    def add_games(
        self, table: Table, appearances: DataFrame, beside: DataFrame
    ) -> None:
        """Add unprocessed games to the totals and upsert ``beside`` (other types) in one merge."""
        for type_name in self.types:
            table.require(type_name)
        ledger, key = Ledger(table), table.spec.key
        processed_games = ledger.taken().select(
            col("name").cast("bigint").alias("game_id")
        )
        unprocessed = appearances.join(processed_games, "game_id", "left_anti")
        is_additive = col(table.spec.partition).isin(*self.types)

        def merge_totals(existing: DataFrame, changes: DataFrame) -> DataFrame:
            partial_totals = existing.unionByName(changes).where(is_additive)
            totals = add_up(partial_totals, key, self.properties, self.sums)
            return totals.unionByName(changes.where(~is_additive))

        changes = self.of(unprocessed).unionByName(beside)
        merge_into(
            table,
            changes,
            key,
            merge_totals,
            mark=ledger.receipt(_game_ledger_entries(unprocessed)),
        )


def _game_ledger_entries(df: DataFrame) -> DataFrame:
    return (
        df.select("game_id")
        .distinct()
        .selectExpr("string(game_id) AS name", "'' AS version")
    )


def _load_graph_table(
    spec: TableSpec,
    warehouse: str | None,
    df: DataFrame,
    types: Sequence[str],
    totals_of: DataFrame | None = None,
) -> DataFrame:
    table = spec.open(df.sparkSession, warehouse)
    receipt = (
        None
        if totals_of is None
        else Ledger(table).receipt(_game_ledger_entries(totals_of), afresh=True)
    )
    table.overwrite(df, types, receipt)
    return table.read(types)


def _load_vertices(
    data_dir: str, warehouse: str, games: DataFrame, appearances: DataFrame
) -> None:
    vertices = _game_and_team_vertices(data_dir, games).union(
        _player_vertices(appearances)
    )
    _load_graph_table(
        VERTICES, warehouse, vertices, VERTEX_TYPES, totals_of=appearances
    )


def _load_game_edges(warehouse: str, appearances: DataFrame) -> None:
    edges = _plays_in_edges(appearances).union(_pair_edges(appearances))
    _load_graph_table(EDGES, warehouse, edges, _GAME_EDGE_TYPES, totals_of=appearances)


def _read_appearances(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    return _deduplicate_appearances(
        read_input(spark, data_dir, "game_details"), columns
    )


def _deduplicate_appearances(details: DataFrame, columns: Sequence[str]) -> DataFrame:
    return deduplicate(
        details, ["game_id", "player_id"], highest=["pts"], columns=columns
    )


def _game_and_team_vertices(data_dir: str, games: DataFrame) -> DataFrame:
    return _game_vertices(games).union(_team_vertices(games.sparkSession, data_dir))


def _game_vertices(games: DataFrame) -> DataFrame:
    home_won = col("home_team_wins") == 1
    winner = when(home_won, col("home_team_id")).otherwise(col("visitor_team_id"))
    properties = ["pts_home", "pts_away", winner.alias("winning_team")]
    return as_vertices(games, "game_id", "game", properties)


def _team_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    teams = deduplicate(read_input(spark, data_dir, "teams"), ["team_id"])
    year_founded = col("yearfounded").alias("year_founded")
    properties = ["abbreviation", "nickname", "city", "arena", year_founded]
    return as_vertices(teams, "team_id", "team", properties)


def _player_vertices(appearances: DataFrame) -> DataFrame:
    careers = appearances.groupBy("player_id").agg(
        F.max("player_name").alias("player_name"),
        count("*").alias("number_of_games"),
        F.sum("pts").alias("total_points"),
        sort_array(collect_set("team_id")).alias("teams"),
    )
    return as_vertices(careers, *_PLAYER, careers.columns[1:])


def _career_totals() -> list[Column]:
    """A player's properties from those of several parts of their career."""
    return [
        F.max("player_name").alias("player_name"),
        F.sum("number_of_games").alias("number_of_games"),
        F.sum("total_points").alias("total_points"),
        sort_array(array_distinct(flatten(collect_list("teams")))).alias("teams"),
    ]


def _plays_in_edges(appearances: DataFrame) -> DataFrame:
    properties = ["start_position", "pts", "team_id", "team_abbreviation"]
    return as_edges(appearances, _PLAYER, "plays_in", ("game_id", "game"), properties)


def _plays_on_edges(appearances: DataFrame) -> DataFrame:
    totals = appearances.groupBy("player_id", "team_id").agg(
        count("*").alias("num_games"), F.sum("pts").alias("total_points")
    )
    return as_edges(
        totals, _PLAYER, "plays_on", ("team_id", "team"), ["num_games", "total_points"]
    )


def _pair_edges(appearances: DataFrame) -> DataFrame:
    rosters = appearances.select("game_id", "player_id", "team_abbreviation", "pts")
    same_team = col("subject.team_abbreviation") == col("object.team_abbreviation")
    totals = (
        co_occurrence_pairs(rosters, "game_id", "player_id")
        .groupBy(
            col("subject.player_id").alias("subject_id"),
            col("object.player_id").alias("object_id"),
            same_team.eqNullSafe(True).alias("are_teammates"),
        )
        .agg(
            count("*").alias("num_games"),
            F.sum("subject.pts").alias("subject_points"),
            F.sum("object.pts").alias("object_points"),
        )
    )
    return as_edges(
        totals,
        ("subject_id", "player"),
        when(col("are_teammates"), "shares_team").otherwise("plays_against"),
        ("object_id", "player"),
        _PAIR_TOTALS,
    )
