"""Propagate corrections of past seasons to the stored snapshots of the player dimension.

A snapshot doesn't record which season an attribute came from, so it can't be corrected from its own
data. The warehouse therefore also stores the original season records and the corrections in effect,
and the players in each batch are rebuilt from those two tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from accrete.jobs import job
from accrete.operators.keyed import full_outer_join_by_key
from accrete.plans.players import (
    CAREERS,
    FIRST_SEASON,
    LAST_SEASON,
    PLAYERS,
    SEASON_CORRECTIONS,
    SEASON_KEY,
    SEASON_RECORDS,
    with_scoring_grade,
    upsert_corrections,
    write_season_records,
    tracked,
    with_corrections,
)
from accrete.sources.by_key import look_up, merge_into
from accrete.sources.folders import new_scratch_path
from accrete.sources.inputs import read_input
from accrete.sources.tables import LoadValidationError, Table


def apply_corrections(batch: DataFrame, warehouse: str) -> None:
    """Insert, update or delete rows for the batch's players in every stored snapshot.

    Only files containing those players are rewritten. The result depends only on the set of
    corrections received, regardless of ordering, batching, replays or interrupted runs.
    Seasons after the latest snapshot are ignored.
    """
    spark = batch.sparkSession
    table = PLAYERS.open(spark, warehouse)
    records = SEASON_RECORDS.open(spark, warehouse)
    stored_seasons = _list_stored_seasons(table)
    for season in range(FIRST_SEASON, stored_seasons[-1] + 1):
        records.require(season)
    batch = tracked(batch).where(col("season") <= stored_seasons[-1])
    corrections = upsert_corrections(batch, warehouse)

    def rebuild_snapshots(_: DataFrame, names: DataFrame) -> DataFrame:
        corrected = with_corrections(
            look_up(records, names), look_up(corrections, names)
        )
        return _build_snapshots(
            corrected.where("is_withdrawn IS NOT TRUE"), stored_seasons
        )

    merge_into(
        table,
        batch.select("player_name").distinct(),
        ["player_name"],
        rebuild_snapshots,
    )


def read_corrected_rows(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the rows ``inserted`` or ``updated`` by corrections, and the ``deleted`` keys."""
    table = PLAYERS.open(spark, warehouse)
    key = list(PLAYERS.key)
    names = SEASON_CORRECTIONS.open(spark, warehouse).read().select("player_name")
    original_records = look_up(SEASON_RECORDS.open(spark, warehouse), names)
    uncorrected = _build_snapshots(original_records, _list_stored_seasons(table))
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    changes = full_outer_join_by_key(uncorrected, look_up(table, names), key).where(
        ~old.eqNullSafe(new)
    )
    return changes.select(*key, change_type.alias("change_type"), "new.*")


@job
def players_corrections_run(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    season: int = LAST_SEASON,
    second_delivery: date = date(2023, 12, 1),
) -> DataFrame:
    """Apply corrections in two batches, split at ``second_delivery``, and return the changes.

    An empty table is first backfilled with snapshots through ``season``. If other jobs loaded the
    table, the raw input must cover any seasons missing from the warehouse's season records.
    """
    warehouse = warehouse or new_scratch_path(spark)
    table = PLAYERS.open(spark, warehouse)
    player_seasons = tracked(read_input(spark, data_dir, "player_seasons"))
    if not table.partitions():
        all_seasons = range(FIRST_SEASON, season + 1)
        write_season_records(player_seasons, warehouse, all_seasons)
        table.overwrite(_build_snapshots(player_seasons, all_seasons), all_seasons)
    table.require(season)
    _backfill_season_records(table, player_seasons, warehouse)

    corrections = read_input(spark, data_dir, "player_season_corrections")
    is_second_batch = (col("delivered_date") >= second_delivery).eqNullSafe(True)
    for batch in (
        corrections.where(~is_second_batch),
        corrections.where(is_second_batch),
    ):
        apply_corrections(batch, warehouse)
    return read_corrected_rows(spark, warehouse)


def _backfill_season_records(
    table: Table, player_seasons: DataFrame, warehouse: str
) -> None:
    records = SEASON_RECORDS.open(table.spark, warehouse)
    latest = _list_stored_seasons(table)[-1]
    if missing := [
        s for s in range(FIRST_SEASON, latest + 1) if not records.has_partition(s)
    ]:
        available = records.read().unionByName(
            player_seasons.where(col("season").isin(missing))
        )
        required_keys = CAREERS.unnest(table.read([latest])).select(SEASON_KEY)
        if unmatched := required_keys.join(available, SEASON_KEY, "left_anti").take(3):
            raise LoadValidationError(
                f"{table.spec.name}: the raw rows lack seasons such as {unmatched}"
            )
        write_season_records(player_seasons, warehouse, missing)


def _list_stored_seasons(table: Table) -> list[int]:
    if not (seasons := sorted(map(int, table.partitions()))):
        raise LoadValidationError(f"{table.spec.name}: the table has not been loaded")
    return seasons


def _build_snapshots(player_seasons: DataFrame, seasons: Sequence[int]) -> DataFrame:
    snapshots = PLAYERS.conform(
        with_scoring_grade(CAREERS.backfill(player_seasons, seasons[-1]))
    )
    return snapshots.where(col("current_season").isin(*seasons))
