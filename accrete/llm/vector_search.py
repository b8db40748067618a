"""Approximate maximum inner product search over embeddings.

A k-means tree is fitted on a bounded sample, and every row is assigned to a leaf. Tasks split
oversized leaves further, each using its own sample, so the tree grows with the table. A query
probes leaves in best-bin-first order. The number of probes is calibrated by running a brute-force
search for a bounded sample of the queries, then adding probes until the target recall is reached.

Adjacent leaves are grouped into bins of about one block of rows. A larger leaf is split across
several blocks, as are the queries of a hot bin, so every task multiplies two bounded matrices.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    exists,
    explode,
    forall,
    get,
    isnotnull,
    lit,
    nullif,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from accrete.functions.planning import array_literal
from accrete.llm.batches import (
    parent_indices,
    pack,
    concat_ranges,
    run_starts,
    to_batch,
    unpack,
)
from accrete.llm.kmeans_tree import KMeansTree, Nodes
from accrete.llm.sampling import sample_by_hash
from accrete.operators.keyed import deduplicate
from accrete.operators.skew import shuffle_partition_count
from accrete.sources.folders import Materializer, materialize, scratch
from accrete.sources.literals import literal_rows

_EXPANSION_FACTOR = 1.1
# A leaf is split again once it exceeds its target row count by this factor.
_OVERSIZED_LEAF_FACTOR = 4
_QUERIES_PER_BATCH = 256
_SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, leaf int, score double"


@dataclass(frozen=True)
class VectorIndex:
    """An index of valid rows, with one part per dimension, as inner products need equal lengths."""

    parts: Mapping[int, TreeIndex]

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        sample_rows: int = 32_768,
        branching: int = 32,
        leaf_rows: int = 48,
        tree_bytes: int = 64 << 20,
    ) -> VectorIndex:
        """Index ``vec_id`` and ``embedding``, fitting each tree on at most ``sample_rows`` rows.

        Other columns are ignored. A row is dropped if its id is null, or its vector is null, all
        zero, or contains a null or non-finite value. Rows are deduplicated by id, keeping the
        vector that sorts first.

        Every task holds the tree in memory, so its centroids are capped at about ``tree_bytes``.
        Beyond that limit all leaves grow evenly; every row is still indexed.
        """
        with scratch(embeddings.sparkSession) as materializer:
            parts = {
                dim: TreeIndex.build(df, sample_rows, branching, leaf_rows, tree_bytes)
                for dim, df in _split_by_dimension(
                    materializer(_clean_embeddings(embeddings))
                ).items()
            }
        return cls(parts)

    def search(
        self,
        queries: DataFrame,
        top_k: int,
        target_recall: float = 0.95,
        calibration_queries: int = 256,
        block_rows: int = 4096,
    ) -> DataFrame:
        """Return the approximate nearest neighbours of each query.

        The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

        ``queries`` are cleaned as in ``build``. Each query searches the rows of the same dimension,
        excluding its own id, and gets fewer than ``top_k`` results only if fewer such rows exist.
        Scores are exact inner products in double precision, and ties go to the smaller id.
        ``target_recall`` is the fraction of true neighbours to find, measured on at most
        ``calibration_queries`` queries.
        """
        results = [
            _rank_neighbours(
                literal_rows(queries.sparkSession, [], _SEARCH_RESULT_SCHEMA), top_k
            )
        ]
        settings = top_k, target_recall, calibration_queries, block_rows
        with scratch(queries.sparkSession) as materializer:
            for dim, dim_queries in _split_by_dimension(
                materializer(_clean_embeddings(queries))
            ).items():
                if dim in self.parts:
                    results.append(
                        self.parts[dim].search(dim_queries, *settings, materializer)
                    )
            return materialize(reduce(DataFrame.union, results).drop("leaf"))


@dataclass(frozen=True)
class TreeIndex:
    """A k-means tree and its rows (``vec_id``, ``vector``, ``leaf``), all of the same dimension."""

    rows: DataFrame
    tree: KMeansTree
    leaf_sizes: np.ndarray

    @classmethod
    def build(
        cls,
        df: DataFrame,
        sample_rows: int,
        branching: int,
        leaf_rows: int,
        tree_bytes: int,
    ) -> TreeIndex:
        sample = _to_matrix(
            sample_by_hash(df, "vec_id", sample_rows).toArrow()["vector"]
        )
        tree = KMeansTree(sample, branching, leaf_rows)
        max_leaves = ceil(tree_bytes / sample[0].nbytes)
        while True:
            assigned_df = _assign_leaves(df, tree)
            sizes = _counts(assigned_df, "leaf", tree.leaf_count)
            # Leaves end up about half full, so sampling at this stride yields about max_leaves.
            stride = ceil(2 * sizes.sum() / (max_leaves * leaf_rows))
            is_oversized = sizes > _OVERSIZED_LEAF_FACTOR * leaf_rows * stride
            if tree.leaf_count >= max_leaves or not is_oversized.any():
                break
            strides = np.maximum(np.ceil(sizes / sample_rows), stride) * is_oversized
            if not (
                subtrees := _build_subtrees(assigned_df, strides, branching, leaf_rows)
            ):
                break
            tree = tree.grafted(subtrees)
        return cls(materialize(assigned_df), tree, sizes)

    def search(
        self,
        queries: DataFrame,
        top_k: int,
        target_recall: float,
        calibration_queries: int,
        block_rows: int,
        materializer: Materializer,
    ) -> DataFrame:
        sample = sample_by_hash(queries, "vec_id", calibration_queries).toArrow()
        num_probes = self.calibrate(sample, top_k, target_recall)

        leaf_to_bin = _assign_leaf_bins(self.leaf_sizes, block_rows)
        routed_df = materializer(self._route(queries, num_probes, top_k, leaf_to_bin))
        bin_sizes = np.bincount(leaf_to_bin, self.leaf_sizes)
        row_blocks, query_blocks = (
            _lookup_by_index(np.maximum(np.ceil(counts / block_rows), 1), "bin")
            for counts in (bin_sizes, _counts(routed_df, "bin", len(bin_sizes)))
        )
        binned_df = self.rows.withColumn("bin", _lookup_by_index(leaf_to_bin, "leaf"))
        block_keys = ["bin", "row_block", "query_block"]
        query_df = _replicate_across_blocks(
            routed_df, "query_block", query_blocks, "row_block", row_blocks
        )
        candidate_df = _replicate_across_blocks(
            binned_df, "row_block", row_blocks, "query_block", query_blocks
        )

        def search_block(block_queries: pa.Table, candidates: pa.Table) -> pa.Table:
            return _find_nearest_neighbours(block_queries, candidates, top_k)

        cogrouped = query_df.groupBy(block_keys).cogroup(
            candidate_df.groupBy(block_keys)
        )
        return _rank_neighbours(
            cogrouped.applyInArrow(search_block, _SEARCH_RESULT_SCHEMA), top_k
        )

    def calibrate(self, queries: pa.Table, top_k: int, target_recall: float) -> int:
        """Return how many leaves to probe for ``target_recall``, with a 2-standard-error margin."""

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_nearest_neighbours(
                    queries, pa.table(batch), top_k
                ).to_batches()

        ground_truth = _rank_neighbours(
            self.rows.mapInArrow(brute_force_search, _SEARCH_RESULT_SCHEMA), top_k
        ).toArrow()
        if not len(ground_truth):
            return 1
        query_ids = ground_truth["query_id"].to_numpy()
        leaves = ground_truth["leaf"].to_numpy()
        visit_ranks = [
            _leaf_visit_ranks(
                self.tree.best_bins(vector), leaves[query_ids == query_id].tolist()
            )
            for query_id, vector in zip(
                queries["vec_id"].to_numpy(), _to_matrix(queries["vector"])
            )
            if query_id in query_ids
        ]
        num_probes = 1
        while num_probes < self.tree.leaf_count:
            recalls = np.array([np.mean(ranks < num_probes) for ranks in visit_ranks])
            if recalls.mean() - 2 * recalls.std() / sqrt(len(recalls)) >= target_recall:
                break
            num_probes = ceil(num_probes * _EXPANSION_FACTOR)
        return min(num_probes, self.tree.leaf_count)

    def _route(
        self, queries: DataFrame, num_probes: int, top_k: int, leaf_to_bin: np.ndarray
    ) -> DataFrame:
        """Return one row per query and probed ``bin``, with the ``leaves`` to probe in that bin."""
        tree, sizes = self.tree, self.leaf_sizes.tolist()

        def select_leaves(vector: np.ndarray) -> list[int]:
            leaves, rows_seen = [], 0
            for leaf in tree.best_bins(vector):
                leaves.append(leaf)
                rows_seen += sizes[leaf]
                if len(leaves) >= num_probes and rows_seen > top_k:
                    break
            return sorted(leaves)

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in pa.table(batch).to_batches(_QUERIES_PER_BATCH):
                    leaf_lists = list(map(select_leaves, _to_matrix(chunk["vector"])))
                    leaves = np.concatenate(leaf_lists, dtype=np.int32)
                    query_idx = parent_indices(list(map(len, leaf_lists)))
                    bins = leaf_to_bin[leaves]
                    starts = np.flatnonzero(run_starts(query_idx) | run_starts(bins))
                    routed = chunk.take(query_idx[starts]).append_column(
                        "bin", pa.array(bins[starts])
                    )
                    leaves_per_bin = np.diff(starts, append=len(leaves))
                    yield routed.append_column("leaves", pack(leaves, leaves_per_bin))

        # Queries are small but costly to route, so file size is a poor guide to partition count.
        repartitioned_df = queries.repartition(
            shuffle_partition_count(queries), "vec_id"
        )
        return repartitioned_df.mapInArrow(
            route_batches, f"{queries.schema.toDDL()}, bin int, leaves binary"
        )


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    df = embeddings.selectExpr(
        "CAST(vec_id AS long) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("vector", lambda value: value != 0)
    return deduplicate(
        df.where(isnotnull("vec_id") & is_finite & is_nonzero), ["vec_id"]
    )


def _split_by_dimension(df: DataFrame) -> dict[int, DataFrame]:
    size = F.size("vector")
    dims = df.select(size).distinct().collect()
    return {dim: df.where(size == dim) for (dim,) in dims}


def _assign_leaves(df: DataFrame, tree: KMeansTree) -> DataFrame:
    @arrow_udf("int")
    def find_leaf(vectors: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(_to_matrix(vectors)))

    # Prevent predicate pushdown on the leaf column, which would evaluate the UDF a second time.
    return df.withColumn("leaf", find_leaf.asNondeterministic()("vector"))


def _build_subtrees(
    assigned_df: DataFrame, strides: np.ndarray, branching: int, leaf_rows: int
) -> dict[int, Nodes]:
    """Fit a subtree for each leaf with a nonzero stride, on a 1/stride sample of its rows.

    Leaves whose sample cannot be split are omitted.
    """

    def fit_subtree(sample: pa.Table) -> pa.Table:
        tree = KMeansTree(
            _to_matrix(sample.sort_by("vec_id")["vector"]), branching, leaf_rows
        )
        fitted = pa.table(
            {"leaf": sample["leaf"][:1], "tree": [pickle.dumps(tree.nodes)]}
        )
        return fitted.filter([tree.leaf_count > 1])

    stride = nullif(_lookup_by_index(strides, "leaf"), lit(0))
    samples = assigned_df.where(pmod(xxhash64("vec_id"), stride) == 0).groupBy("leaf")
    fitted = samples.applyInArrow(fit_subtree, "leaf int, tree binary").collect()
    return {leaf: pickle.loads(tree) for leaf, tree in fitted}


def _leaf_visit_ranks(visit_order: Iterator[int], leaves: list[int]) -> np.ndarray:
    """Return each leaf's position in ``visit_order``, consuming it only until all are found."""
    target_leaves, rank_by_leaf = set(leaves), {}
    for rank, leaf in enumerate(visit_order):
        if leaf in target_leaves:
            rank_by_leaf[leaf] = rank
            if len(rank_by_leaf) == len(target_leaves):
                break
    return np.array([rank_by_leaf[leaf] for leaf in leaves])


def _counts(df: DataFrame, column: str, size: int) -> np.ndarray:
    indices, counts = (
        values.to_numpy() for values in df.groupBy(column).count().toArrow()
    )
    return np.bincount(indices, counts, size).astype(np.int64)


def _lookup_by_index(values: np.ndarray, column: str) -> Column:
    return get(array_literal(values.astype(int).tolist(), "int"), col(column))


def _assign_leaf_bins(leaf_sizes: np.ndarray, block_rows: int) -> np.ndarray:
    """Return each leaf's bin. A bin holds at most ``block_rows`` rows, or a single larger leaf."""
    bins, bin_id, bin_size = [], 0, 0
    for size in leaf_sizes.tolist():
        if bin_size and bin_size + size > block_rows:
            bin_id, bin_size = bin_id + 1, 0
        bins.append(bin_id)
        bin_size += size
    return np.array(bins, np.int32)


def _replicate_across_blocks(
    df: DataFrame,
    block_col: str,
    num_blocks: Column,
    replica_col: str,
    num_replicas: Column,
) -> DataFrame:
    """Hash each row into one block, and replicate it for every block of the other cogroup side."""
    return df.withColumn(block_col, pmod(F.hash("vec_id"), num_blocks)).withColumn(
        replica_col, explode(sequence(lit(0), num_replicas - 1))
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return combined.flatten().to_numpy().reshape(len(vectors), -1)


def _find_nearest_neighbours(
    queries: pa.Table, candidates: pa.Table, top_k: int
) -> pa.Table:
    """Return each query's ``top_k`` candidates, limited to its ``leaves`` if that column exists."""
    results = [to_batch(_SEARCH_RESULT_SCHEMA, query_id=[])]
    if not len(candidates):
        return pa.Table.from_batches(results)
    ids = candidates["vec_id"].to_numpy()
    leaves = candidates["leaf"].to_numpy()
    vectors = _to_matrix(candidates["vector"])
    # Matrix multiplication has no fixed summation order, so scores above or within rounding error
    # of the k-th best are recomputed left to right. Equal vectors then tie exactly across blocks.
    tolerance = (
        4
        * np.finfo(float).eps
        * vectors.shape[1]
        * np.linalg.norm(vectors, axis=1).max()
    )
    for batch in filter(len, queries.to_batches(_QUERIES_PER_BATCH)):
        query_ids = batch["vec_id"].to_numpy()
        query_vectors = _to_matrix(batch["vector"])
        is_eligible = query_ids[:, None] != ids
        if "leaves" in batch.column_names:
            probed, counts = unpack(batch["leaves"], np.int32)
            min_leaf = min(probed.min(), leaves.min())
            max_leaf = max(probed.max(), leaves.max())
            probe_mask = np.zeros((len(batch), max_leaf - min_leaf + 1), bool)
            probe_mask[parent_indices(counts), probed - min_leaf] = True
            is_eligible &= probe_mask[:, leaves - min_leaf]
        approx_scores = np.where(is_eligible, query_vectors @ vectors.T, -np.inf)
        kth = -min(top_k, len(ids))
        threshold = np.partition(approx_scores, kth)[:, kth]
        threshold -= tolerance * np.linalg.norm(query_vectors, axis=1)
        query_idx, row_idx = np.nonzero(
            is_eligible & (approx_scores >= threshold[:, None])
        )
        scores = np.zeros(len(row_idx))
        for query_values, row_values in zip(query_vectors.T, vectors.T):
            scores += query_values[query_idx] * row_values[row_idx]
        top_idx = np.lexsort((ids[row_idx], -scores, query_idx))[
            concat_ranges(0, np.bincount(query_idx)) < top_k
        ]
        query_idx = query_idx[top_idx]
        row_idx = row_idx[top_idx]
        results.append(
            to_batch(
                _SEARCH_RESULT_SCHEMA,
                query_id=query_ids[query_idx],
                vec_id=ids[row_idx],
                leaf=leaves[row_idx],
                score=scores[top_idx],
            )
        )
    return pa.Table.from_batches(results)


def _rank_neighbours(scored_df: DataFrame, top_k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked_df = scored_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "leaf"
    )
    return ranked_df.where(col("rank") <= top_k)
