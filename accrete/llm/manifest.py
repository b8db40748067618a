"""A Merkle manifest: a root digest for a dataset and a compact inclusion proof for each row.

Each source's rows form a Merkle tree, and the sources' subroots form a top-level tree. Each level
is built with a self-join: every node is joined to its siblings by index to produce its proof step,
and the first node of each sibling group emits the parent. Proofs are propagated from the root down,
so a full proof is assembled only in the final step and is never shuffled per row.

No source has to fit in a single partition. Leaves are indexed using range partitioning, and all
later stages are keyed by sibling group. Digests are SHA-256 in lowercase hex, and parent digests
are computed from those hex strings.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from accrete.llm.columns import unwrap_columns, wrap_columns
from accrete.operators.ordering import with_exclusive_prefix_sum
from accrete.operators.skew import shuffle_partition_count
from accrete.session import session_setting
from accrete.sources.folders import Materializer, materialize, scratch

# Unless disabled, Spark shuffles on all join keys even if both sides are co-partitioned on a subset.
_ALL_KEYS_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"
_NO_PARENT = -1


def leaf_digest(*fields: Column | str) -> Column:
    """Hash a row, encoding each field as ``<UTF-8 byte length>:<value>``, or ``-`` if null."""
    texts = [
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    length_prefixed = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return _sha256_concat(*(coalesce(field, lit("-")) for field in length_prefixed))


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf and proof. It matches the manifest only for an intact row."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: _sha256_concat(step["left"], node, step["right"]),
    )


def proof_digest(proof: Column | str) -> Column:
    """Hash a proof's sibling digests, ordered from leaf to root and from left to right."""
    siblings = transform(proof, lambda step: concat(step["left"], step["right"]))
    return _sha256_concat(array_join(siblings, ""))


@dataclass(frozen=True)
class MerkleManifest:
    """A dataset's Merkle ``root``, the ``subroot`` of each ``source``, and per-row ``entries``.

    Each entry is an input row with ``subroot``, ``root`` and ``proof`` columns added, replacing any
    with the same names. A proof has one step per level: the ``left`` and ``right`` sibling digests.
    """

    root: str | None
    subroots: DataFrame
    entries: DataFrame

    @classmethod
    def build(cls, leaves_df: DataFrame, arity: int = 16) -> MerkleManifest:
        """Build a manifest from rows with ``source``, ``doc_id`` and ``leaf`` (a ``leaf_digest``).

        Leaves are sorted by ID within each source, and sources in byte order, both ascending with
        nulls first. Ties on ID are broken by leaf digest, and duplicate rows each get a leaf. Each
        group of ``arity`` nodes, including a final partial group, is hashed into a parent until one
        node remains. Only digests are shuffled, so text length does not matter. An empty input has
        no root.
        """
        if arity < 2:
            raise ValueError("A parent needs room for at least two children")
        spark = leaves_df.sparkSession
        source = col("source").cast("string")
        tree_key = coalesce(concat(lit("+"), source), lit(""))
        with scratch(spark) as store, session_setting(
            spark, _ALL_KEYS_SETTING, "false"
        ):
            nodes_df = wrap_columns(
                leaves_df, tree=tree_key, order=col("doc_id"), hash=col("leaf")
            )
            leaf_level_df = materialize(
                _with_siblings(_with_node_index(nodes_df, store), arity)
            )
            levels = _build_tree_levels(leaf_level_df, arity, store)

            source_roots_df = _get_root_nodes(levels).selectExpr(
                "'' AS tree", "tree AS `order`", "hash"
            )
            source_level_df = store(
                _with_siblings(_with_node_index(source_roots_df, store), arity)
            )
            upper_levels = _build_tree_levels(source_level_df, arity, store)
            root_df = _get_root_nodes(upper_levels)
            root = next((node.hash for node in root_df.collect()), None)

            empty_proof = array().cast("array<struct<left: string, right: string>>")
            subroots_df = materialize(
                _with_proofs(
                    upper_levels, root_df.select("tree", empty_proof.alias("proof"))
                ).selectExpr("`order` AS tree", "hash AS subroot", "proof")
            )
            entries_df = _with_proofs(levels, subroots_df, materialize)

        entries_df = entries_df.withColumn("root", lit(root).cast("string"))
        source_subroots_df = subroots_df.selectExpr(
            "IF(tree = '', NULL, substr(tree, 2)) AS source", "subroot"
        )
        return cls(
            root,
            source_subroots_df,
            unwrap_columns(entries_df, "subroot", "root", "proof"),
        )

    def verify(self, leaf: Column | str) -> DataFrame:
        """Check ``leaf`` against each entry's proof, adding ``folded_root`` and ``verified``.

        A null leaf fails verification.
        """
        recomputed_df = self.entries.withColumn(
            "folded_root", folded_root(leaf, "proof")
        )
        return recomputed_df.withColumn(
            "verified", col("folded_root").eqNullSafe(col("root"))
        )


def _sha256_concat(*parts: Column | str) -> Column:
    return sha2(concat(*parts), 256)


def _with_node_index(nodes_df: DataFrame, store: Materializer) -> DataFrame:
    """Add each node's ``index`` in its tree. ``tie`` lets duplicates span range partitions."""
    sort_cols = ["order", "hash", "tie"]
    keyed_df = store(nodes_df.withColumn("tie", monotonically_increasing_id()))
    partitioned_df = keyed_df.repartitionByRange("tree", *sort_cols).withColumn(
        "range", spark_partition_id()
    )
    indexed_df = with_exclusive_prefix_sum(
        store(partitioned_df), "index", lit(1), sort_cols, col("range"), ["tree"]
    )
    return store(indexed_df.drop("range", "tie"))


def _with_siblings(nodes_df: DataFrame, arity: int) -> DataFrame:
    """Add each node's ``left`` and ``right`` sibling digests and its ``parent`` index.

    Nodes are first partitioned by sibling group (``run``) to avoid shuffling the large join output.
    """
    index, group_id = col("index"), col("run")
    if arity == 2:
        sibling_indices = [index.bitwiseXOR(1)]
    else:
        sibling_indices = [
            group_id * arity + (index + offset) % arity for offset in range(1, arity)
        ]
    partitioned_df = nodes_df.withColumn("run", expr(f"index DIV {arity}"))
    partitioned_df = partitioned_df.repartition(
        shuffle_partition_count(nodes_df), "tree", "run"
    )
    sibling_keys_df = partitioned_df.select(
        "tree", "run", index, explode(array(*sibling_indices)).alias("at")
    )
    hashes_df = partitioned_df.select(
        "tree", "run", index.alias("at"), col("hash").alias("sibling")
    )
    siblings_df = (
        sibling_keys_df.join(hashes_df.hint("merge"), ["tree", "run", "at"])
        .groupBy("tree", "run", "index")
        .agg(sort_array(collect_list(struct("at", "sibling"))).alias("met"))
    )

    def concat_siblings(predicate: Callable[[Column], Column]) -> Column:
        return concat_ws("", F.filter("met", predicate)["sibling"])

    return partitioned_df.join(
        siblings_df.hint("merge"), ["tree", "run", "index"], "left"
    ).select(
        *nodes_df.columns,
        concat_siblings(lambda sibling: sibling["at"] < index).alias("left"),
        concat_siblings(lambda sibling: sibling["at"] > index).alias("right"),
        when((index == 0) & isnull("met"), _NO_PARENT)
        .otherwise(group_id)
        .alias("parent"),
    )


def _build_tree_levels(
    leaf_level_df: DataFrame, arity: int, store: Materializer
) -> list[DataFrame]:
    """Build all levels bottom-up, materializing each so executor loss does not recompute others."""
    levels = [leaf_level_df]
    is_first_child = col("index") == col("parent") * arity
    while not (first_children_df := levels[-1].where(is_first_child)).isEmpty():
        parents_df = first_children_df.select(
            "tree", "parent", _sha256_concat("hash", "right")
        )
        levels.append(
            store(_with_siblings(parents_df.toDF("tree", "index", "hash"), arity))
        )
    return levels


def _get_root_nodes(levels: Sequence[DataFrame]) -> DataFrame:
    """Return the root node of each tree. Trees may differ in height."""
    root_dfs = (
        level_df.where(col("parent") == _NO_PARENT).select("tree", "hash")
        for level_df in levels
    )
    return reduce(DataFrame.union, root_dfs)


def _with_proofs(
    levels: Sequence[DataFrame],
    root_proofs_df: DataFrame,
    store: Materializer = lambda df: df,
) -> DataFrame:
    """Add proofs to the leaf level, each ending with its tree's proof from ``root_proofs_df``.

    The result reads only the leaf level and the parent proofs, which pass through ``store`` first.
    """
    suffixes_df = root_proofs_df.withColumn("parent", lit(_NO_PARENT).cast("long"))

    def prepend_proof_step(
        level_df: DataFrame, parent_proofs_df: DataFrame
    ) -> DataFrame:
        extended_proof = array_prepend("proof", struct("left", "right"))
        proof = when(col("parent") == _NO_PARENT, col("proof")).otherwise(
            extended_proof
        )
        return level_df.join(
            parent_proofs_df.hint("merge"), ["tree", "parent"]
        ).withColumn("proof", proof)

    parent_proofs_df = suffixes_df
    for level_df in reversed(levels[1:]):
        level_proofs_df = prepend_proof_step(level_df, parent_proofs_df).withColumn(
            "parent", col("index")
        )
        parent_proofs_df = suffixes_df.union(
            level_proofs_df.select(suffixes_df.columns)
        )
    return prepend_proof_step(levels[0], store(parent_proofs_df))
