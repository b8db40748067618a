"""Maintain season totals from a box score stream that contains duplicates and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamWriter

from accrete.jobs import job
from accrete.operators.skew import filter_matching_groups
from accrete.plans.box_scores import GAME_DETAILS_KEY, read_dated_games
from accrete.sources.by_key import merge_into
from accrete.sources.folders import new_scratch_path
from accrete.sources.layouts import RangePartitioned
from accrete.sources.tables import TableSpec
from accrete.streaming.replay import (
    DEFAULT_BATCHES,
    read_input_stream,
    run_available_now,
)
from accrete.streaming.sinks import (
    DEFAULT_NUM_BUCKETS,
    StateTable,
    get_partition_column,
    create_table_sink,
)

SEASON_POINTS = TableSpec(
    "player_season_points",
    "player_id bigint, season int, n_facts bigint, total_points bigint",
    partition="season",
    layout=RangePartitioned(["player_id"]),
)
FACT_POINTS = TableSpec(
    "fact_points_journal",
    "game_id bigint, team_id bigint, player_id bigint, pts int, season int, part string",
    partition="part",
)

# Not declared as the table key, because a null season is a valid group.
_TOTALS_KEY = ("player_id", "season")


def upsert_season_points(
    lines: DataFrame,
    games: DataFrame,
    warehouse: str,
    num_buckets: int = DEFAULT_NUM_BUCKETS,
) -> DataStreamWriter:
    """Recompute season totals for the players in each micro-batch from their deduplicated facts.

    A duplicate row can raise a fact's points but never adds a second fact. Rows with no match in
    ``games`` are ignored.
    """
    spark = lines.sparkSession
    table = SEASON_POINTS.open(spark, warehouse)
    facts = StateTable(FACT_POINTS.open(spark, warehouse), _deduplicate_by_max_points)
    partition_col = get_partition_column(
        facts.table, num_buckets, "player_id", col("season")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = batch_df.groupBy(*GAME_DETAILS_KEY).agg(F.max("pts").alias("pts"))
        partitions, new_df = facts.record(
            deduped_df.join(games, "game_id").select("*", partition_col), batch_id
        )
        totals = (
            _deduplicate_by_max_points(
                filter_matching_groups(
                    facts.table.read(partitions), new_df, _TOTALS_KEY
                )
            )
            .groupBy(*_TOTALS_KEY)
            .agg(count("*").alias("n_facts"), F.sum("pts").alias("total_points"))
        )
        merge_into(table, totals, _TOTALS_KEY, mark=batch_id)

    return create_table_sink(
        lines.select(*GAME_DETAILS_KEY, "pts"), table, process_batch
    )


@job
def stream_player_season_points(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream box scores and return the fact count and total points per player and season."""
    warehouse = warehouse or new_scratch_path(spark)
    lines = read_input_stream(
        spark, data_dir, "game_details", [*GAME_DETAILS_KEY, "pts"], warehouse, batches
    )
    run_available_now(
        upsert_season_points(lines, read_dated_games(spark, data_dir), warehouse)
    )
    return SEASON_POINTS.open(spark, warehouse).read()


def _deduplicate_by_max_points(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*GAME_DETAILS_KEY, "season", "part").agg(
        F.max("pts").alias("pts")
    )
