"""Property graphs as two tables: typed vertices and typed edges, each with JSON properties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    from_json,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
)

from accrete.functions.formatting import json_object

VERTEX_KEY = ("identifier", "type")
EDGE_KEY = (
    "subject_identifier",
    "subject_type",
    "object_identifier",
    "object_type",
    "edge_type",
)

# Events with more members than this are split into blocks before generating pairs.
BLOCK_SIZE = 64


def as_vertices(
    df: DataFrame, id_col: str, vertex_type: str, properties: Sequence[str | Column]
) -> DataFrame:
    """Convert each row to a vertex."""
    return df.select(
        col(id_col).cast("string"), lit(vertex_type), json_object(*properties)
    ).toDF(*VERTEX_KEY, "properties")


def as_edges(
    df: DataFrame,
    subject: tuple[str, str],
    edge_type: str | Column,
    target: tuple[str, str],
    properties: Sequence[str | Column],
) -> DataFrame:
    """Convert each row to an edge. Each endpoint is an (ID column, vertex type) pair."""
    endpoint_cols = []
    for id_col, vertex_type in (subject, target):
        endpoint_cols += [col(id_col).cast("string"), lit(vertex_type)]
    edges = df.select(*endpoint_cols, lit(edge_type), json_object(*properties))
    return edges.toDF(*EDGE_KEY, "properties")


def add_up(
    df: DataFrame, keys: Sequence[str], schema: str, aggregates: Sequence[Column]
) -> DataFrame:
    """Merge vertices or edges by key, aggregating the JSON properties parsed with ``schema``."""
    return (
        df.select(*keys, inline(array(from_json("properties", schema))))
        .groupBy(*keys)
        .agg(json_object(*aggregates).alias("properties"))
    )


def co_occurrence_pairs(
    members: DataFrame, event_col: str, member_col: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each event's member pairs as structs ``subject`` (the larger ID) and ``object``.

    ``members`` must have one row per event and member. Use this only when the pairs themselves are
    needed, and aggregate them immediately so that partial aggregation runs before the shuffle.

    To handle skew, a large event is split into blocks of about ``block_size`` members, and each
    pair of blocks forms a tile that is processed independently. Tiles are distributed across tasks
    without losing any pairs. Smaller events use a single block. Small blocks keep a tile's work
    proportional to its size in bytes, which is what Spark uses to size tasks.
    """
    members = members.where(isnotnull(event_col))
    large_events = (
        members.groupBy(event_col)
        .agg(ceil(count("*") / block_size).cast("int").alias("blocks"))
        .where(col("blocks") > 1)
    )
    n_blocks = coalesce("blocks", lit(1))
    replicated = members.join(large_events, event_col, "left").select(
        event_col,
        struct(*members.drop(event_col).columns).alias("member"),
        pmod(F.hash(member_col), n_blocks).alias("block"),
        explode(sequence(lit(0), n_blocks - 1)).alias("other"),
    )
    tile_keys = {"low": least("block", "other"), "high": greatest("block", "other")}
    # Repartition first: partial aggregation with collect_list would not shrink the shuffle.
    tiles = (
        replicated.withColumns(tile_keys)
        .repartition(event_col, *tile_keys)
        .groupBy(event_col, *tile_keys)
        .agg(collect_list(struct("block", "member")).alias("entries"))
    )
    left, right = col("one"), col("two")
    belongs_to_tile = (col("low") == col("high")) | (left["block"] != right["block"])
    return (
        tiles.withColumn("one", explode("entries"))
        .withColumn("two", explode("entries"))
        .where(
            (left["member"][member_col] > right["member"][member_col]) & belongs_to_tile
        )
        .select(left["member"].alias("subject"), right["member"].alias("object"))
    )


def find_missing_vertices(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return edge targets missing from ``vertices``, with their in-degree as ``n_edges``."""
    return (
        edges.select("object_identifier", "object_type")
        .toDF(*VERTEX_KEY)
        .groupBy(*VERTEX_KEY)
        .agg(count("*").alias("n_edges"))
        .join(vertices, list(VERTEX_KEY), "left_anti")
    )
