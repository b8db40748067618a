"""A hierarchical k-means tree for best-bin-first maximum inner product search.

See Muja and Lowe, "Scalable nearest neighbor algorithms for high dimensional data" (2014).
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from copy import copy
from heapq import heappop, heappush
from math import ceil

import numpy as np

_LLOYD_STEPS = 12

# The children, centroid and variance of each node, with the root at index 0.
Nodes = tuple[list[range], np.ndarray, np.ndarray]


class KMeansTree:
    """Recursively splits a sample ``branching`` ways until leaves have at most ``leaf_rows`` rows.

    Leaves are numbered depth-first, so leaves with adjacent ids are close in vector space.
    """

    def __init__(self, sample: np.ndarray, branching: int, leaf_rows: int):
        self._branching = branching
        self._leaf_rows = leaf_rows
        self._children: list[range] = []
        self._centres, self._variances = [], []
        self._split(self._add_node(sample), sample, np.random.default_rng(0))
        self._centres, self._variances = np.array(self._centres), np.array(
            self._variances
        )
        self._number_leaves()

    @property
    def leaf_count(self) -> int:
        return len(self._leaf_of)

    @property
    def nodes(self) -> Nodes:
        return self._children, self._centres, self._variances

    def grafted(self, subtrees: Mapping[int, Nodes]) -> KMeansTree:
        """Return a copy with the given leaves replaced by subtrees and all leaves renumbered."""
        tree, leaf_nodes = copy(self), list(self._leaf_of)
        tree._children = list(self._children)
        centroids = [self._centres]
        variances = [self._variances]
        for leaf, (children, subtree_centroids, subtree_variances) in sorted(
            subtrees.items()
        ):
            offset = len(tree._children) - 1
            root_children, *descendant_children = (
                range(ids.start + offset, ids.stop + offset) for ids in children
            )
            tree._children[leaf_nodes[leaf]] = root_children
            tree._children += descendant_children
            centroids.append(subtree_centroids[1:])
            variances.append(subtree_variances[1:])
        tree._centres, tree._variances = np.concatenate(centroids), np.concatenate(
            variances
        )
        tree._number_leaves()
        return tree

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by descending to the nearest centroid at each level."""
        leaves = np.empty(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if children := self._children[node]:
                nearest = _nearest_centroids(
                    vectors[rows], self._centres[children.start : children.stop]
                )
                stack += [
                    (children[child], rows[nearest == child]) for child in set(nearest)
                ]
            else:
                leaves[rows] = self._leaf_of[node]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-bin-first order.

        A priority queue ranks branches by the expected maximum inner product of their leaves: the
        centroid's inner product with the query, plus a margin that grows with the leaves' spread.
        """
        queue = [(0.0, 0)]
        query_norm = np.linalg.norm(query)
        while queue:
            _, node = heappop(queue)
            if children := self._children[node]:
                child_slice = slice(children.start, children.stop)
                priority = -(
                    self._centres[child_slice] @ query
                    + self._reach[child_slice] * query_norm
                )
                for entry in zip(priority.tolist(), children):
                    heappush(queue, entry)
            else:
                yield self._leaf_of[node]

    def _number_leaves(self) -> None:
        self._leaf_of, stack = {}, [0]
        while stack:
            node = stack.pop()
            stack += reversed(self._children[node])
            if not self._children[node]:
                self._leaf_of[node] = len(self._leaf_of)
        leaf_counts = np.ones(len(self._children))
        for node, children in reversed(list(enumerate(self._children))):
            if children:
                leaf_counts[node] = leaf_counts[children.start : children.stop].sum()
        # The maximum of n normal samples is about sqrt(2 ln n) standard deviations above the mean.
        self._reach = np.sqrt(self._variances * 2 * np.log(leaf_counts))

    def _add_node(self, points: np.ndarray) -> int:
        self._variances.append(points.var(axis=0).mean())
        self._centres.append(points.mean(axis=0))
        self._children.append(range(0))
        return len(self._children) - 1

    def _split(self, node: int, points: np.ndarray, rng: np.random.Generator) -> None:
        num_clusters = min(self._branching, ceil(len(points) / self._leaf_rows))
        clusters = _k_means(points, num_clusters, rng) if num_clusters > 1 else []
        if len(clusters) < 2:
            return
        children = list(map(self._add_node, clusters))
        self._children[node] = range(children[0], children[-1] + 1)
        for child, cluster in zip(children, clusters):
            self._split(child, cluster, rng)


def _k_means(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    centroids = points[rng.choice(len(points), num_clusters, replace=False)]
    for _ in range(_LLOYD_STEPS):
        nearest = _nearest_centroids(points, centroids)
        clusters = [
            points[nearest == label] for label in np.flatnonzero(np.bincount(nearest))
        ]
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(
        points @ centroids.T - np.square(centroids).sum(axis=1) / 2, axis=1
    )
