from collections import defaultdict
from itertools import islice

import numpy as np

from accrete.llm import jobs
from accrete.llm.kmeans_tree import KMeansTree
from accrete.llm.vector_search import VectorIndex
from accrete.sources.inputs import read_input
from accrete.sources.literals import literal_rows
from tests.llm.corpus import with_conflicting_columns


def table(spark, rows):
    return literal_rows(spark, rows, "vec_id long, embedding array<double>")


def inner_product(a, b):
    return float(np.cumsum(np.multiply(a, b))[-1])


def collect_search_results(results_df):
    results = defaultdict(list)
    for row in sorted(results_df.collect()):
        assert row.rank == len(results[row.query_id]) + 1
        results[row.query_id].append((row.vec_id, row.score))
    return results


def compute_recall(results, vectors, k):
    """Return recall@k against brute-force search, asserting exact scores and correct ordering."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    hits = 0
    for query_id, neighbours in results.items():
        assert len(neighbours) == k
        assert neighbours == sorted(neighbours, key=lambda pair: (-pair[1], pair[0]))
        assert all(
            score == inner_product(vectors[query_id], vectors[vec_id])
            for vec_id, score in neighbours
        )
        ranked_ids = ids[np.lexsort((ids, -(matrix * vectors[query_id]).sum(axis=1)))]
        hits += len(
            set(ranked_ids[ranked_ids != query_id][:k]) & dict(neighbours).keys()
        )
    return hits / k / len(results)


def test_nearest_embeddings_recall_is_at_least_90_percent(spark, sample_dir):
    vectors = {
        row[0]: row[1] for row in read_input(spark, sample_dir, "embeddings").collect()
    }
    results = collect_search_results(jobs.nearest_embeddings(spark, sample_dir))
    assert results.keys() == {vec_id for vec_id in vectors if vec_id % 20 == 0}
    assert compute_recall(results, vectors, 20) >= 0.9


def test_search_probes_few_leaves_despite_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 16))[rng.integers(30, size=3000)]
    points = (points + 0.2 * rng.normal(size=points.shape)) * rng.uniform(
        0.8, 1.2, (3000, 1)
    )
    points[1::3] = points[1]
    vectors = dict(enumerate(points.tolist()))
    df = table(spark, vectors.items())
    index = VectorIndex.build(df, sample_rows=1500, branching=8, leaf_rows=20)
    [subindex] = index.parts.values()
    assert subindex.leaf_sizes.sum() == 3000

    sample = subindex.rows.where("vec_id % 20 = 0").select("vec_id", "vector").toArrow()
    probes_at_50, probes_at_95 = (
        subindex.calibrate(sample, 10, recall) for recall in (0.5, 0.95)
    )
    assert probes_at_50 < probes_at_95 < len(subindex.leaf_sizes) / 3
    # Five in six of these queries are held out from the calibration.
    queries_df = df.where("vec_id % 10 = 0")
    results = collect_search_results(
        index.search(queries_df, 10, calibration_queries=50, block_rows=64)
    )
    assert compute_recall(results, vectors, 10) >= 0.9


def generate_clustered_vectors(size):
    """Generate unit vectors in tight clusters of about 40 points each."""
    rng = np.random.default_rng(2)
    points = rng.normal(size=(size // 40, 16))[rng.integers(size // 40, size=size)]
    points += 0.05 * rng.normal(size=points.shape)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_candidates_per_query_stay_stable_when_table_grows_10x(spark):
    mean_candidates = []
    for size in (4_000, 40_000):
        points = generate_clustered_vectors(size)
        vectors = dict(enumerate(points.tolist()))
        df = table(spark, vectors.items())
        index = VectorIndex.build(df, sample_rows=1_000)
        [subindex] = index.parts.values()
        assert subindex.leaf_sizes.sum() == size
        assert subindex.leaf_sizes.max() <= 4 * 48

        n_probes = subindex.calibrate(
            subindex.rows.where("vec_id < 100").drop("leaf").toArrow(), 10, 0.95
        )
        probed_leaves = [
            list(islice(subindex.tree.best_bins(point), n_probes))
            for point in points[100:300]
        ]
        mean_candidates.append(subindex.leaf_sizes[probed_leaves].sum(axis=1).mean())
        # Three in four of these queries are held out from the calibration.
        results = collect_search_results(
            index.search(df.where("vec_id < 400"), 10, calibration_queries=100)
        )
        assert compute_recall(results, vectors, 10) >= 0.9
    assert mean_candidates[1] <= 1.5 * mean_candidates[0]


def test_tree_respects_size_limit_and_indexes_all_rows(spark):
    df = table(spark, enumerate(generate_clustered_vectors(8_000).tolist()))
    index = VectorIndex.build(
        df, sample_rows=100, leaf_rows=20, tree_bytes=100 * 16 * 8
    )
    [subindex] = index.parts.values()
    assert 20 < subindex.tree.leaf_count <= 100
    assert subindex.leaf_sizes.sum() == subindex.rows.count() == 8_000


def test_grafting_subtree_splits_leaf_and_preserves_leaf_order():
    points = np.random.default_rng(3).normal(size=(2000, 4))
    tree = KMeansTree(points[:200], branching=4, leaf_rows=25)
    leaf_ids = tree.leaves_of(points)
    subtree = KMeansTree(points[leaf_ids == 3], branching=4, leaf_rows=25)
    expanded_tree = tree.grafted({3: subtree.nodes})
    offsets = np.where(
        leaf_ids == 3, subtree.leaves_of(points), subtree.leaf_count - 1
    ) * (leaf_ids >= 3)
    assert (expanded_tree.leaves_of(points) == leaf_ids + offsets).all()
    assert sorted(expanded_tree.best_bins(points[0])) == list(
        range(expanded_tree.leaf_count)
    )
    assert (tree.leaves_of(points) == leaf_ids).all()


def test_traversal_yields_every_leaf_once_and_starts_near_the_query():
    points = np.random.default_rng(1).normal(size=(2000, 4))
    tree = KMeansTree(points, branching=4, leaf_rows=25)
    order = list(tree.best_bins(points[0]))
    assert sorted(order) == list(range(tree.leaf_count))
    assert (
        tree.leaves_of(points)[np.argmax(points @ points[0])]
        in order[: len(order) // 10]
    )


def test_search_skips_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        *[(3, [2.0, -1.0])] * 2,
        (4, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 9.0],
        [float("nan"), 9.0],
        [float("inf"), 9.0],
    ]
    df = table(
        spark, [*valid_rows, *enumerate(invalid_vectors, 20), (None, [9.0, 9.0])]
    )
    df = with_conflicting_columns(df)
    results = collect_search_results(VectorIndex.build(df).search(df, 20))
    assert results.keys() == {0, 3, 4, 5}
    assert results[0] == [(3, 2.0), (5, 2.0), (4, -1.0)]


def test_search_groups_by_dimension_and_keeps_min_vector_per_id(spark):
    rows_2d = [(0, [1.0, 2.0]), (1, [3.0, 4.0]), (1, [5.0, 0.0])]
    df = table(
        spark, [*rows_2d, *((n, [float(n), 0.0, 0.0]) for n in (2, 3, 4)), (5, [1.0])]
    )
    assert collect_search_results(
        VectorIndex.build(df).search(df.where("vec_id IN (0, 2, 5)"), 20)
    ) == {
        0: [(1, 11.0)],
        2: [(4, 8.0), (3, 6.0)],
    }


def test_empty_or_single_row_input_returns_no_neighbours(spark, empty_dir):
    assert jobs.nearest_embeddings(spark, empty_dir).count() == 0
    single_row_df = table(spark, [(0, [1.0])])
    assert VectorIndex.build(single_row_df).search(single_row_df, 20).count() == 0
