"""Connected components by randomised contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020). In
each iteration every vertex is mapped to a representative, the lowest-ranked of itself and its
neighbours, and the edges are relabelled with those representatives. Under a fresh pseudo-random
ordering a constant fraction of the vertices is expected to be eliminated, even along a chain, so
the number of iterations is logarithmic and each works on a smaller graph. Every other iteration
uses the vertices' natural ordering instead, which contracts a whole group around its minimum
vertex in one step. The ordering affects only the running time, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from accrete.operators.skew import with_group_aggregates
from accrete.sources.folders import materialize


def build_star_edges(
    members: DataFrame, group_keys: Sequence[str], member_col: str
) -> DataFrame:
    """Return an edge from each member to its group's minimum member, rather than all pairs."""
    targets_df = with_group_aggregates(
        members.where(isnotnull(member_col)), group_keys, target=F.min(member_col)
    )
    return targets_df.select(col(member_col).alias("source"), "target")


def connected_components(
    vertices: DataFrame, edges: DataFrame, vertex_col: str, **aggregates: Column
) -> DataFrame:
    """Return each vertex with the named ``aggregates`` computed over its component.

    The defaults are ``component_id`` (the minimum vertex) and ``component_size``. ``vertices`` has
    one row per ``vertex_col`` value. ``edges`` are undirected ``source`` and ``target`` pairs.
    Iterations run until no edges remain. Each is materialized, so losing an executor does not
    recompute earlier ones.
    """
    mappings = [vertices.withColumn("chosen", col(vertex_col))]
    edges = materialize(_normalize_edges(edges))
    while not edges.isEmpty():
        mapping_df = materialize(_choose_merge_targets(edges, len(mappings)))
        edges = materialize(
            _normalize_edges(
                _relabel_vertices(
                    _relabel_vertices(edges, "source", mapping_df), "target", mapping_df
                )
            )
        )
        mappings.append(mapping_df)

    # Later mappings are smaller, so composing them in reverse keeps the joins small.
    labelled_df = reduce(
        lambda acc, mapping_df: _relabel_vertices(mapping_df, "chosen", acc),
        reversed(mappings),
    )
    aggregates = aggregates or {
        "component_id": F.min(vertex_col),
        "component_size": count("*"),
    }
    return with_group_aggregates(
        materialize(labelled_df), ["chosen"], **aggregates
    ).drop("chosen")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = (greatest("source", "target"), least("source", "target"))
    non_loop_edges = edges.where(col("source") != col("target"))
    return non_loop_edges.select(*endpoints).toDF("source", "target").distinct()


def _choose_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each vertex with an edge (``mover``) to the vertex it merges into (``chosen``)."""
    source_rank, target_rank = (
        col(endpoint) if iteration % 2 else xxhash64(lit(iteration), endpoint)
        for endpoint in ("source", "target")
    )
    min_endpoint = when(source_rank < target_rank, col("source")).otherwise(
        col("target")
    )
    return (
        edges.withColumn("mover", explode(array("source", "target")))
        .groupBy("mover")
        .agg(min_by(min_endpoint, least(source_rank, target_rank)).alias("chosen"))
    )


def _relabel_vertices(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Replace the vertices in ``column`` with their merge targets, keeping unmapped ones as is."""
    lookup_df = mapping_df.select(
        col("mover").alias(column), col("chosen").alias("_moved")
    )
    relabelled_df = df.join(lookup_df, column, "left").withColumn(
        column, coalesce("_moved", column)
    )
    return relabelled_df.select(*df.columns)
