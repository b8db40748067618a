"""The actor dimension: yearly snapshots of each actor's latest films, and their SCD Type 2 history.

Actors are keyed by exact name and id, since names are not unique. Each actor is carried forward
into every later snapshot, classified by the mean rating of their latest active year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, isnotnull

from accrete.functions.labels import Bands
from accrete.jobs import job
from accrete.operators.cumulative import LatestSummary, collect_sorted
from accrete.operators.scd import Type2History
from accrete.sources.inputs import read_input
from accrete.sources.layouts import Bucketed
from accrete.sources.literals import period_spine
from accrete.sources.tables import TableSpec

LAST_YEAR = 2021

# Exclusive lower bound on the mean rating for each label.
QUALITY_CLASSES = Bands({"star": 8, "good": 7, "average": 6}, otherwise="bad")


def _mean_rating() -> Column:
    # Whole tenths sum exactly, so row order can't push a mean across a class threshold.
    return avg(F.round(col("rating").cast("double") * 10)) / 10


def _yearly_film_aggregates() -> list[Column]:
    return [
        collect_sorted(["film", "votes", "rating", "filmid"], order="filmid").alias(
            "films"
        ),
        QUALITY_CLASSES.classify(_mean_rating()).alias("quality_class"),
    ]


FILMOGRAPHIES = LatestSummary(
    keys=["actor_name", "actor_id"],
    period="film_year",
    as_of="current_year",
    summary=_yearly_film_aggregates,
)
CLASS_HISTORY = Type2History(
    keys=["actor_name", "actor_id"],
    tracked=["quality_class", "is_active"],
    as_of="current_year",
    start="start_date",
    end="end_date",
)

ACTORS = TableSpec(
    "actors",
    """actor_name string, actor_id string,
    films array<struct<film: string, votes: int, rating: float, filmid: string>>,
    quality_class string, is_active boolean, current_year int""",
    key=["actor_name", "actor_id", "current_year"],
    partition="current_year",
    labels={"quality_class": QUALITY_CLASSES.labels},
    layout=Bucketed(["actor_name"]),
)
ACTORS_HISTORY_SCD = TableSpec(
    "actors_history_scd",
    """actor_name string, actor_id string, quality_class string, is_active boolean,
    start_date int, end_date int, current_year int""",
    key=["actor_name", "actor_id", "start_date", "current_year"],
    partition="current_year",
    labels={"quality_class": QUALITY_CLASSES.labels},
    layout=Bucketed(["actor_name"]),
)


@job
def actors_yearly_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    year: int = LAST_YEAR,
) -> DataFrame:
    """Load one year into the actors table from the previous snapshot and that year's films.

    An empty table is first seeded with the previous year's snapshot, built from the credits. After
    that, years cannot be skipped.
    """
    credits = _read_credits(spark, data_dir)
    table = ACTORS.open(spark, warehouse)
    previous = table.read_or_seed(
        year - 1, lambda: FILMOGRAPHIES.snapshot(credits, year - 1)
    )
    table.overwrite(FILMOGRAPHIES.step(previous, credits, year), [year])
    return table.read([year])


@job
def actors_backfill(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Backfill the snapshots for every year that the credits span, in a single run."""
    table = ACTORS.open(spark, warehouse)
    table.overwrite(FILMOGRAPHIES.backfill(_read_credits(spark, data_dir)))
    return table.read()


@job
def actors_scd_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    year: int = LAST_YEAR - 1,
) -> DataFrame:
    """Backfill the full SCD Type 2 history of quality class and active status as of ``year``."""
    table = ACTORS_HISTORY_SCD.open(spark, warehouse)
    table.overwrite(history_of(_read_credits(spark, data_dir), year), [year])
    return table.read([year])


@job
def actors_scd_incremental(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    year: int = LAST_YEAR,
) -> DataFrame:
    """Write the SCD history as of ``year`` by applying that year's data to the previous history.

    Uses the year's stored snapshot if available, otherwise its credits. Earlier partitions are
    retained. An empty table is first seeded from the credits; after that, years cannot be skipped.
    """
    credits = _read_credits(spark, data_dir)
    table = ACTORS_HISTORY_SCD.open(spark, warehouse)
    previous = table.read_or_seed(year - 1, lambda: history_of(credits, year - 1))
    if (snapshots := ACTORS.open(spark, warehouse)).has_partition(year):
        snapshot = snapshots.read_by_key([year])
    else:
        snapshot = _quality_class_snapshot(
            credits.where(col("film_year") == year), year
        )
    table.overwrite(
        CLASS_HISTORY.step(previous, snapshot, year, is_active=False), [year]
    )
    return table.read([year])


@job
def actors_scd_changes(
    spark: SparkSession, data_dir: str, year: int = LAST_YEAR
) -> DataFrame:
    """Preview a year's incremental load, labelling each actor as unchanged, changed or new."""
    credits = _read_credits(spark, data_dir)
    snapshot = _quality_class_snapshot(credits, year)
    return CLASS_HISTORY.changes(history_of(credits, year - 1), snapshot, year)


@job
def actor_class_transitions(
    spark: SparkSession, data_dir: str, year: int = LAST_YEAR
) -> DataFrame:
    """Count year-over-year transitions in actors' quality class and active status."""
    states = FILMOGRAPHIES.states(_read_credits(spark, data_dir))
    return (
        CLASS_HISTORY.transitions(FILMOGRAPHIES.carry_forward(states, year))
        .select("before.*", "after.*", "n_moves", "share")
        .toDF("from_class", "from_active", "to_class", "to_active", "n_moves", "share")
    )


@job
def actors_snapshot_lookup(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, year: int = 2004
) -> DataFrame:
    """Return each actor's quality class and active status as of ``year``, ordered by name."""
    snapshot = ACTORS.find(spark, warehouse, year)
    if snapshot is None:
        snapshot = _quality_class_snapshot(_read_credits(spark, data_dir), year)
    actors = snapshot.select(
        *FILMOGRAPHIES.keys, "quality_class", "current_year", "is_active"
    )
    return actors.orderBy(*FILMOGRAPHIES.keys)


@job
def film_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report credit count, actor count and mean rating per backfill year, including empty years."""
    credits = _read_credits(spark, data_dir)
    min_year, max_year = (
        credits.agg(agg_fn("film_year")).scalar() for agg_fn in (F.min, F.max)
    )
    yearly_stats = credits.groupBy("film_year").agg(
        count("*").alias("n_credits"),
        count_distinct(*FILMOGRAPHIES.keys).alias("n_actors"),
        _mean_rating().alias("mean_rating"),
    )
    years = period_spine(spark, min_year, max_year, "film_year")
    return years.join(yearly_stats, "film_year", "left").fillna(
        0, ["n_credits", "n_actors"]
    )


def credited(films: DataFrame) -> DataFrame:
    """Drop raw credits with a null actor or year, and rename columns to the dimension's keys."""
    valid_credits = films.where(isnotnull("actor") & isnotnull("film_year"))
    return valid_credits.withColumnsRenamed(
        {"actor": "actor_name", "actorid": "actor_id"}
    )


def history_of(credits: DataFrame, year: int) -> DataFrame:
    """Build the SCD Type 2 history as of ``year`` directly from the credits."""
    return CLASS_HISTORY.from_spans(
        FILMOGRAPHIES.spans(FILMOGRAPHIES.states(credits), year), year
    )


def _read_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return credited(read_input(spark, data_dir, "actor_films"))


def _quality_class_snapshot(credits: DataFrame, year: int) -> DataFrame:
    """Build a year's snapshot without ``films``, so that only sums and counts are shuffled."""
    return FILMOGRAPHIES.state_at(FILMOGRAPHIES.states(credits).drop("films"), year)
