"""Expose raw inputs and warehouse tables as temporary views for ad hoc SQL queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accrete.plans import (
    actors,
    box_scores,
    league_graph,
    players,
    traffic,
    traffic_summaries,
)
from accrete.plans.activity_tables import ACTIVITY_TABLES
from accrete.sources.folders import Folder
from accrete.sources.inputs import SCHEMAS, read_input

MODELLED_TABLES = (
    players.PLAYERS,
    players.PLAYERS_CLASSIFIED,
    players.PLAYERS_SCD,
    actors.ACTORS,
    actors.ACTORS_HISTORY_SCD,
    box_scores.FACT_GAME_DETAILS,
    league_graph.VERTICES,
    league_graph.EDGES,
    traffic.EVENTS_BY_DAY,
    traffic_summaries.HOST_VISITORS,
    traffic_summaries.USER_HITS,
    *(activity_table.spec for activity_table in ACTIVITY_TABLES),
)


def register_views(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> list[str]:
    """Register a snapshot view of each existing input and modelled table. Return the view names."""
    input_dir = Folder(spark, data_dir)
    available_inputs = [
        name for name in SCHEMAS if input_dir.contains(f"{name}.parquet")
    ]
    views = {name: read_input(spark, data_dir, name) for name in available_inputs}
    for spec in MODELLED_TABLES:
        if (stored_df := spec.find(spark, warehouse)) is not None:
            views[spec.name] = stored_df
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)


def sql(
    spark: SparkSession, data_dir: str, query: str, warehouse: str | None = None
) -> DataFrame:
    """Run a Spark SQL query over the raw inputs and the warehouse's tables."""
    register_views(spark, data_dir, warehouse)
    return spark.sql(query)
