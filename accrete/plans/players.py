"""The player dimension: yearly cumulative snapshots and the SCD Type 2 history derived from them.

Players are identified by exact ``player_name``. After their first season, a player appears in every
later snapshot, graded by the points per game of their latest season.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, explode, isnotnull, lit, sequence

from accrete.functions.labels import Bands, ordinal_label
from accrete.jobs import job
from accrete.operators.cumulative import CumulativeHistory
from accrete.operators.keyed import deduplicate
from accrete.operators.ordering import top_rows
from accrete.operators.scd import Type2History
from accrete.sources.by_key import merge_into
from accrete.sources.folders import materialize, new_scratch_path
from accrete.sources.inputs import SCHEMAS, read_input
from accrete.sources.layouts import Bucketed
from accrete.sources.literals import period_spine
from accrete.sources.tables import LoadValidationError, Table, TableSpec

FIRST_SEASON = 1996
LAST_SEASON = 2022

# Exclusive lower bound on points per game for each label.
SCORING_GRADES = Bands({"A": 25, "B": 20, "C": 15, "D": 10, "E": 5}, otherwise="F")
SCORING_CLASSES = Bands({"star": 20, "good": 15, "average": 10}, otherwise="bad")

CAREERS = CumulativeHistory(
    keys=["player_name"],
    period="season",
    as_of="current_season",
    history="season_stats",
    measures=["gp", "pts", "reb", "ast"],
    attributes=[
        "height",
        "college",
        "country",
        "draft_year",
        "draft_round",
        "draft_number",
    ],
)
CLASS_HISTORY = Type2History(
    keys=["player_name"],
    tracked=["scoring_class", "is_active"],
    as_of="current_season",
    start="start_season",
    end="end_season",
)

_CAREER_COLUMNS = """
    player_name string, height string, college string, country string,
    draft_year string, draft_round string, draft_number string,
    season_stats array<struct<season: int, gp: int, pts: float, reb: float, ast: float>>"""

PLAYERS = TableSpec(
    "players",
    f"{_CAREER_COLUMNS}, scoring_grade string, years_since_last_season int, current_season int",
    key=["player_name", "current_season"],
    partition="current_season",
    labels={"scoring_grade": SCORING_GRADES.labels},
    layout=Bucketed(["player_name"]),
)
PLAYERS_CLASSIFIED = TableSpec(
    "players_classified",
    f"""{_CAREER_COLUMNS}, scoring_class string, years_since_last_season int,
    current_season int, is_active boolean""",
    key=["player_name", "current_season"],
    partition="current_season",
    labels={"scoring_class": SCORING_CLASSES.labels},
    layout=Bucketed(["player_name"]),
)
PLAYERS_SCD = TableSpec(
    "players_scd",
    """player_name string, scoring_class string, is_active boolean,
    start_season int, end_season int, current_season int""",
    key=["player_name", "start_season", "current_season"],
    partition="current_season",
    labels={"scoring_class": SCORING_CLASSES.labels},
    layout=Bucketed(["player_name"]),
)

# Season records as originally ingested, and the current correction for each.
SEASON_KEY = ["player_name", "season"]
SEASON_RECORDS = TableSpec(
    "player_season_records",
    SCHEMAS["player_seasons"],
    key=SEASON_KEY,
    partition="season",
)
SEASON_CORRECTIONS = TableSpec(
    "player_season_corrections_in_force",
    SCHEMAS["player_season_corrections"],
    key=SEASON_KEY,
)


@job
def players_cumulative_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    season: int = LAST_SEASON,
) -> DataFrame:
    """Load one season into the players table from the previous snapshot and the season's raw rows.

    An empty table is first seeded with the previous season's snapshot, built from the raw rows.
    Subsequent loads must not skip a season.
    """
    seasons = read_input(spark, data_dir, "player_seasons")
    table = PLAYERS.open(spark, warehouse)
    previous = _read_or_seed_snapshot(table, seasons, season - 1)
    table.overwrite(
        with_scoring_grade(CAREERS.step(previous, seasons, season)), [season]
    )
    return table.read([season])


@job
def players_cumulative_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    season: int = LAST_SEASON,
) -> DataFrame:
    """Backfill snapshots with scoring classes for all seasons through ``season`` in one run.

    Attributes are treated as constant per player: each takes its maximum value across all seasons.
    """
    snapshots = CAREERS.backfill(
        _read_tracked_seasons(spark, data_dir), season, attributes="greatest"
    )
    table = PLAYERS_CLASSIFIED.open(spark, warehouse)
    table.overwrite(with_scoring_class(snapshots))
    return table.read()


@job
def players_snapshot_lookup(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    season: int = 2000,
    name_prefix: str | None = "Ka",
) -> DataFrame:
    """Return player careers as of a past season, optionally filtered by name prefix."""
    snapshot = _get_snapshot(spark, data_dir, warehouse, season)
    if name_prefix:
        snapshot = snapshot.where(col("player_name").startswith(name_prefix))
    return snapshot.select(
        "player_name",
        "season_stats",
        "scoring_grade",
        "years_since_last_season",
        "current_season",
    )


@job
def players_improvement_ratio(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    season: int = LAST_SEASON,
) -> DataFrame:
    """Compute the ratio of latest-season to first-season scoring for players graded A or B."""
    snapshot = _get_snapshot(spark, data_dir, warehouse, season)
    return snapshot.where(col("scoring_grade").isin("A", "B")).select(
        "player_name",
        CAREERS.first("pts").alias("first_season_pts"),
        CAREERS.latest("pts").alias("latest_season_pts"),
        CAREERS.growth("pts").alias("improvement_ratio"),
    )


@job
def players_history_unnest(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    season: int = LAST_SEASON,
) -> DataFrame:
    """Explode a stored snapshot into one row per player and season played."""
    seasons = read_input(spark, data_dir, "player_seasons")
    return CAREERS.unnest(
        _read_or_seed_snapshot(PLAYERS.open(spark, warehouse), seasons, season)
    )


@job
def players_streaks(
    spark: SparkSession, data_dir: str, season: int = LAST_SEASON - 1
) -> DataFrame:
    """Flag the seasons where a player's scoring class or activity changed and assign streak IDs."""
    classes = _classify_seasons(_read_tracked_seasons(spark, data_dir))
    return CLASS_HISTORY.streaks(CAREERS.carry_forward(classes, season))


@job
def players_scd_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    season: int = LAST_SEASON - 1,
) -> DataFrame:
    """Backfill the full SCD Type 2 history of scoring class and activity as of a season."""
    table = PLAYERS_SCD.open(spark, warehouse)
    table.overwrite(build_class_history(spark, data_dir, season), [season])
    return table.read([season])


@job
def players_scd_incremental(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    season: int = LAST_SEASON,
) -> DataFrame:
    """Load the SCD history incrementally by applying one season to the previous season's history.

    The season is read from its stored snapshot, falling back to its raw rows. Earlier partitions
    are retained. An empty table is first seeded from the raw rows; subsequent loads must not skip
    a season.
    """
    table = PLAYERS_SCD.open(spark, warehouse)
    previous = _read_or_seed_history(table, data_dir, season - 1)
    snapshot_tables = (
        spec.open(spark, warehouse) for spec in (PLAYERS_CLASSIFIED, PLAYERS)
    )
    if source_table := next(
        (t for t in snapshot_tables if t.has_partition(season)), None
    ):
        snapshot = with_scoring_class(source_table.read_by_key([season])).where(
            "is_active"
        )
    else:
        season_rows = _read_tracked_seasons(spark, data_dir).where(
            col("season") == season
        )
        snapshot = with_scoring_class(CAREERS.snapshot(season_rows, season))
    table.overwrite(
        CLASS_HISTORY.step(previous, snapshot, season, is_active=False), [season]
    )
    return table.read([season])


@job
def players_scd_restatement(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    season: int = LAST_SEASON,
) -> DataFrame:
    """Apply corrections for past seasons to the stored SCD history and flag the restated rows.

    The latest correction for a player and season updates, inserts or deletes that record.
    Corrections are persisted in the warehouse, so later batches don't revert them. Only players
    with a correction are rebuilt, and the raw input must still contain their full careers.
    """
    warehouse = warehouse or new_scratch_path(spark)
    table = PLAYERS_SCD.open(spark, warehouse)
    key = SEASON_KEY
    stored = _read_or_seed_history(table, data_dir, season)
    in_range = col("season").between(FIRST_SEASON, season)
    incoming = read_input(spark, data_dir, "player_season_corrections").where(in_range)
    corrections = upsert_corrections(incoming, warehouse).read().where(in_range)

    def filter_affected(df: DataFrame) -> DataFrame:
        return df.join(corrections, "player_name", "left_semi")

    original = materialize(
        filter_affected(_read_tracked_seasons(spark, data_dir)).select(*key, "pts")
    )
    corrected = with_corrections(original, corrections)
    exploded_season = explode(sequence("start_season", "end_season"))
    active_seasons = filter_affected(stored.where("is_active")).withColumn(
        "season", exploded_season
    )
    if missing := active_seasons.join(corrected, key, "left_anti").select(*key).take(3):
        raise LoadValidationError(
            f"{table.spec.name}: the raw rows lack seasons such as {missing}"
        )

    rebuilt = history_of(corrected.where("is_withdrawn IS NOT TRUE"), season)
    table.overwrite(
        stored.join(corrections, "player_name", "left_anti").union(rebuilt), [season]
    )
    restated = rebuilt.subtract(history_of(original, season))
    flags = restated.select(
        "player_name", "start_season", lit(True).alias("is_restated")
    )
    flagged = table.read([season]).join(flags, ["player_name", "start_season"], "left")
    return flagged.select(
        *stored.columns, isnotnull("is_restated").alias("is_restated")
    )


@job
def players_scd_audit(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    season: int = LAST_SEASON,
) -> DataFrame:
    """Count gaps, overlaps and redundant splits in the SCD history. A valid history has none.

    This job is read-only. Without a warehouse, it audits a history built from the raw rows.
    """
    if warehouse is None:
        return CLASS_HISTORY.audit(build_class_history(spark, data_dir, season))
    return CLASS_HISTORY.audit(PLAYERS_SCD.require(spark, warehouse, season))


@job
def players_grade_distribution(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    season: int = LAST_SEASON,
) -> DataFrame:
    """Count total and active players per grade, from best to worst, including empty grades."""
    labels = SCORING_GRADES.labels
    snapshot = _get_snapshot(spark, data_dir, warehouse, season)
    counts = snapshot.groupBy("scoring_grade").agg(
        F.count("*").alias("n_players"),
        count_if(CAREERS.periods_idle() == 0).alias("n_active"),
    )
    grades = period_spine(spark, 1, len(labels), "ordinal")
    grades = grades.withColumn("scoring_grade", ordinal_label(col("ordinal"), labels))
    return grades.join(counts, "scoring_grade", "left").fillna(0).orderBy("ordinal")


@job
def top_scoring_seasons(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the top seasons by points per game, breaking ties by player name, then season."""
    seasons = (
        read_input(spark, data_dir, "player_seasons")
        .select("player_name", "season", "gp", "pts")
        .dropna(subset="pts")
        .distinct()
    )
    top_seasons = top_rows(seasons, [desc("pts"), "player_name", "season"], count)
    return top_seasons.select("place", *seasons.columns)


def build_class_history(
    spark: SparkSession, data_dir: str, season: int, warehouse: str | None = None
) -> DataFrame:
    """Build the SCD history as of a season from the latest stored snapshot and newer raw rows."""
    seasons = _read_tracked_seasons(spark, data_dir)
    if warehouse and (partitions := PLAYERS.open(spark, warehouse).partitions()):
        latest_season = max(map(int, partitions))
        stored_seasons = tracked(
            CAREERS.unnest(PLAYERS.require(spark, warehouse, latest_season))
        )
        new_seasons = seasons.where(col("season") > latest_season)
        seasons = stored_seasons.unionByName(new_seasons, allowMissingColumns=True)
    return history_of(seasons, season)


def history_of(seasons: DataFrame, season: int) -> DataFrame:
    """Build the SCD Type 2 history as of a season directly from season rows."""
    return CLASS_HISTORY.from_spans(
        CAREERS.spans(_classify_seasons(seasons), season), season
    )


def tracked(seasons: DataFrame) -> DataFrame:
    """Filter to ``FIRST_SEASON`` onward, the range covered by histories and corrections."""
    return seasons.where(col("season") >= FIRST_SEASON)


def write_season_records(df: DataFrame, warehouse: str, seasons: Sequence[int]) -> None:
    """Write the given seasons' raw rows, rejecting conflicting rows for a player and season."""
    records = df.where(col("season").isin(*seasons)).select(SEASON_RECORDS.schema.names)
    SEASON_RECORDS.open(df.sparkSession, warehouse).overwrite(
        records.distinct(), seasons
    )


def upsert_corrections(batch: DataFrame, warehouse: str) -> Table:
    """Upsert a batch of corrections, keeping the latest per key and breaking ties by highest ID."""
    table = SEASON_CORRECTIONS.open(batch.sparkSession, warehouse)
    keep_latest = partial(
        deduplicate, keys=SEASON_KEY, highest=["delivered_date", "correction_id"]
    )
    updates = keep_latest(table.spec.conform(batch))
    merge_into(
        table, updates, SEASON_KEY, lambda old, new: keep_latest(old.unionByName(new))
    )
    return table


def with_corrections(seasons: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply corrections as updates or inserts. Withdrawn seasons are not filtered out."""
    uncorrected = seasons.join(corrections, SEASON_KEY, "left_anti")
    return uncorrected.unionByName(corrections, allowMissingColumns=True)


def with_scoring_grade(snapshot: DataFrame) -> DataFrame:
    """Add each player's scoring grade and years since their last season."""
    return snapshot.withColumns(
        {
            "scoring_grade": SCORING_GRADES.classify(CAREERS.latest("pts")),
            "years_since_last_season": CAREERS.periods_idle(),
        }
    )


def with_scoring_class(snapshot: DataFrame) -> DataFrame:
    """Add each player's scoring class, years since their last season and active flag."""
    return snapshot.withColumns(
        {
            "scoring_class": SCORING_CLASSES.classify(CAREERS.latest("pts")),
            "years_since_last_season": CAREERS.periods_idle(),
            "is_active": CAREERS.periods_idle() == 0,
        }
    )


def _read_tracked_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracked(read_input(spark, data_dir, "player_seasons"))


def _classify_seasons(seasons: DataFrame) -> DataFrame:
    """Return the scoring class for each player and season played."""
    scoring_class = SCORING_CLASSES.classify(col("pts")).alias("scoring_class")
    distinct_seasons = CAREERS.distinct_periods(seasons, ["pts"])
    return distinct_seasons.select("player_name", "season", scoring_class)


def _get_snapshot(
    spark: SparkSession, data_dir: str, warehouse: str | None, season: int
) -> DataFrame:
    if (stored := PLAYERS.find(spark, warehouse, season)) is not None:
        return stored
    return with_scoring_grade(
        CAREERS.snapshot(read_input(spark, data_dir, "player_seasons"), season)
    )


def _read_or_seed_snapshot(table: Table, seasons: DataFrame, season: int) -> DataFrame:
    return table.read_or_seed(
        season, lambda: with_scoring_grade(CAREERS.snapshot(seasons, season))
    )


def _read_or_seed_history(table: Table, data_dir: str, season: int) -> DataFrame:
    return table.read_or_seed(
        season, lambda: build_class_history(table.spark, data_dir, season)
    )
