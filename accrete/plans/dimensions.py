"""Yearly incremental load and reporting for the player and actor dimensions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from accrete.concurrency import run_concurrently
from accrete.jobs import job
from accrete.operators.cumulative import CumulativeHistory, LatestSummary
from accrete.operators.scd import Type2History
from accrete.plans import actors, players
from accrete.sources.folders import new_scratch_path
from accrete.sources.inputs import read_input
from accrete.sources.literals import literal_rows
from accrete.sources.tables import TableSpec


@dataclass(frozen=True)
class Dimension:
    """A dimension stored as a yearly ``snapshots`` table and an SCD Type 2 ``history`` table.

    ``counted`` filters the raw rows to those eligible for loading. ``labelled`` adds derived
    columns to a snapshot, and ``history_of`` builds the history directly from the filtered rows.
    """

    snapshots: TableSpec
    history: TableSpec
    timeline: CumulativeHistory | LatestSummary
    states: Type2History
    classes: Sequence[str]
    counted: Callable[[DataFrame], DataFrame]
    history_of: Callable[[DataFrame, int], DataFrame]
    labelled: Callable[[DataFrame], DataFrame] = lambda snapshot: snapshot

    def seed(self, df: DataFrame, warehouse: str, year: int) -> None:
        """Seed each empty table with a ``year`` partition built from all raw rows up to then."""
        df = self.counted(df)
        snapshot = self.labelled(self.timeline.snapshot(df, year))
        for spec, seed in (
            (self.snapshots, snapshot),
            (self.history, self.history_of(df, year)),
        ):
            if not (table := spec.open(df.sparkSession, warehouse)).partitions():
                table.overwrite(seed, [year])

    def advance(self, df: DataFrame, warehouse: str, year: int) -> None:
        """Incrementally load the ``year`` partition into each table that is missing it.

        Both tables share the same bucketing, so only that year's raw rows are shuffled.
        """
        snapshots = self.snapshots.open(df.sparkSession, warehouse)
        history = self.history.open(df.sparkSession, warehouse)
        if not snapshots.has_partition(year):
            previous = snapshots.read_by_key([year - 1])
            snapshot = self.timeline.step(previous, self.counted(df), year)
            snapshots.overwrite(self.labelled(snapshot), [year])
        if not history.has_partition(year):
            previous = history.read_by_key([year - 1])
            current_snapshot = snapshots.read_by_key([year])
            history.overwrite(
                self.states.step(previous, self.labelled(current_snapshot), year),
                [year],
            )

    def require(self, spark: SparkSession, warehouse: str, year: int) -> None:
        for spec in (self.snapshots, self.history):
            spec.open(spark, warehouse).require(year)

    def report(self, spark: SparkSession, warehouse: str, year: int) -> DataFrame:
        self.require(spark, warehouse, year)
        start = col(self.states.start)
        state_columns = ["class_name", "is_active"]
        first_year = F.min(start).over(Window.partitionBy(*self.states.keys))
        count_conditions = {
            "n_members": col(self.states.end) == year,
            "n_new": first_year == year,
            "n_changed": (start == year) & (first_year < year),
            "n_runs": lit(True),
        }
        history = self.history.open(spark, warehouse).read_by_key([year])
        history = history.select(*self.states.tracked, *count_conditions.values()).toDF(
            *state_columns, *count_conditions
        )
        state_schema = "class_name string, is_active boolean"
        all_states = literal_rows(
            spark, product(self.classes, (True, False)), state_schema
        )
        labels = lit(self.snapshots.name).alias("dimension"), lit(year).alias(
            "load_year"
        )
        return (
            history.unionByName(all_states, allowMissingColumns=True)
            .groupBy(state_columns)
            .agg(*(count_if(name).alias(name) for name in count_conditions))
            .select(*labels, "*")
        )


PLAYERS = Dimension(
    players.PLAYERS,
    players.PLAYERS_SCD,
    players.CAREERS,
    players.CLASS_HISTORY,
    players.SCORING_CLASSES.labels,
    players.tracked,
    players.history_of,
    lambda snapshot: players.with_scoring_class(players.with_scoring_grade(snapshot)),
)
ACTORS = Dimension(
    actors.ACTORS,
    actors.ACTORS_HISTORY_SCD,
    actors.FILMOGRAPHIES,
    actors.CLASS_HISTORY,
    actors.QUALITY_CLASSES.labels,
    actors.credited,
    actors.history_of,
)


def run_yearly_load(
    year: int, seasons: DataFrame, films: DataFrame, warehouse: str
) -> DataFrame:
    """Load one year into both dimensions using only that year's raw rows, which may be empty.

    Nothing is written unless all four tables contain the previous year. Existing partitions are
    skipped, so an interrupted run resumes and rerunning a completed one is a no-op regardless of
    the input. Returns the result of ``build_yearly_report``.
    """
    spark = seasons.sparkSession
    for dimension in (PLAYERS, ACTORS):
        dimension.require(spark, warehouse, year - 1)

    def load_players() -> None:
        if not PLAYERS.snapshots.open(spark, warehouse).has_partition(year):
            players.write_season_records(seasons, warehouse, [year])
        PLAYERS.advance(seasons, warehouse, year)

    run_concurrently(
        spark, load_players, partial(ACTORS.advance, films, warehouse, year)
    )
    return build_yearly_report(spark, warehouse, year)


def build_yearly_report(spark: SparkSession, warehouse: str, year: int) -> DataFrame:
    """Count the year's total, new and changed members, and all SCD records to date.

    Counts are grouped by dimension, class and active status. Reads only the stored tables and
    raises an error if they don't contain ``year``.
    """
    return PLAYERS.report(spark, warehouse, year).union(
        ACTORS.report(spark, warehouse, year)
    )


@job
def dimensions_yearly_run(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    year: int = players.LAST_SEASON,
    years: int = 2,
) -> DataFrame:
    """Load and report on players and actors for each of the ``years`` years ending in ``year``.

    Empty tables are first seeded as of the year before that range, from all earlier raw rows.
    """
    warehouse, seed_year = warehouse or new_scratch_path(spark), year - years
    seasons, films = (
        read_input(spark, data_dir, name) for name in ("player_seasons", "actor_films")
    )

    def seed_players() -> None:
        if not PLAYERS.snapshots.open(spark, warehouse).partitions():
            players.write_season_records(
                seasons, warehouse, range(players.FIRST_SEASON, seed_year + 1)
            )
        PLAYERS.seed(seasons, warehouse, seed_year)

    run_concurrently(
        spark, seed_players, partial(ACTORS.seed, films, warehouse, seed_year)
    )
    reports = [
        run_yearly_load(load_year, seasons, films, warehouse)
        for load_year in range(seed_year + 1, year + 1)
    ]
    return reduce(DataFrame.union, reports)
