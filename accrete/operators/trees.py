"""Decision trees for binary classification, grown greedily on information gain (Quinlan, 1986).

Each node splits on one feature: 1 goes left, 0 goes right, and any other value stops at the node.
Spark counts samples and scores splits for a whole level in one pass. Only the tree is held on the
driver, and its size is bounded by its depth rather than the number of samples.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
)

from accrete.functions.entropy import binary_information_gain
from accrete.functions.numeric import rounded
from accrete.functions.planning import array_literal
from accrete.sources.folders import materialize
from accrete.sources.literals import literal_rows, period_spine

NODE_COLUMNS = """
    node string, n_samples bigint, n_positive bigint, split_feature string, gain double,
    depth int, predicted int"""
MAX_DEPTH = 16

_BRANCHES = {"L": 1, "R": 0}


@dataclass(frozen=True)
class Node:
    """A tree node and its sample counts, identified by its L/R ``path`` from the root."""

    path: str
    n_samples: int = 0
    n_positive: int = 0
    split_feature: str | None = None
    gain: float | None = None

    @property
    def score(self) -> float:
        """The fraction of samples in the positive class."""
        return self.n_positive / max(self.n_samples, 1)

    @property
    def predicted(self) -> int:
        """The majority class, or 0 on a tie."""
        return int(2 * self.n_positive > self.n_samples)


def branch_for_value(value: Column) -> Column:
    """Return the branch for a feature value: L, R, or null if neither matches."""
    return when(value == _BRANCHES["L"], "L").when(value == _BRANCHES["R"], "R")


class DecisionTree:
    """A tree of the nodes reached by training samples, keyed by path. The root always exists."""

    def __init__(self, nodes: Sequence[Node] = ()):
        self.nodes = {"": Node("")} | {node.path: node for node in nodes}

    @classmethod
    def grow(
        cls, samples_df: DataFrame, features: Sequence[str], label: str, max_depth: int
    ) -> DecisionTree:
        """Fit a tree, splitting while gain is positive. Ties go to the first feature by name."""
        if not 1 <= max_depth <= MAX_DEPTH:
            raise ValueError(
                f"max_depth must be from 1 to {MAX_DEPTH}, not {max_depth}"
            )
        count_aggs = [count("*").alias("_n"), F.sum(label).alias("_positive")]
        weighted_df = materialize(samples_df.groupBy(*features).agg(*count_aggs))
        find_best_splits = _make_split_finder(features)
        tree = cls()
        for depth in range(max_depth):
            candidates = [
                node for node in tree.nodes.values() if _is_split_candidate(node, depth)
            ]
            if not candidates:
                break
            index_by_node = {node: i for i, node in enumerate(candidates)}
            candidate_index = tree.describe(tree.locate(), index_by_node.get, "int")
            for split in find_best_splits(
                weighted_df.withColumn("node", candidate_index)
            ).collect():
                tree._apply(candidates[split.node], split)
        return tree

    @classmethod
    def from_rows(cls, nodes_df: DataFrame) -> DecisionTree:
        """Deserialize a tree from the output of ``to_rows``."""
        fields_df = nodes_df.select(
            "node", "n_samples", "n_positive", "split_feature", "gain"
        )
        return cls([Node(*row) for row in fields_df.collect()])

    def to_rows(self, spark: SparkSession) -> DataFrame:
        rows = [
            (*astuple(n), len(n.path), n.predicted)
            for n in self.nodes.values()
            if n.n_samples
        ]
        return literal_rows(spark, rows, NODE_COLUMNS)

    def locate(self) -> Column:
        """Return the index of the deepest node each sample reaches, for use with ``describe``."""
        features = sorted({node.split_feature for node in self.nodes.values()} - {None})
        if not features:
            return lit(0)
        index_by_path = {path: i for i, path in enumerate(self.nodes)}
        index_by_feature = {name: i for i, name in enumerate(features)}

        def get_child(node_index: Column, branch: str) -> Column:
            return self.describe(
                node_index,
                lambda parent: index_by_path.get(parent.path + branch),
                "int",
            )

        def descend(node_index: Column, values: Column) -> Column:
            value = get(
                values,
                self.describe(
                    node_index, lambda n: index_by_feature.get(n.split_feature), "int"
                ),
            )
            children = (
                when(value == expected, get_child(node_index, branch))
                for branch, expected in _BRANCHES.items()
            )
            return coalesce(*children, node_index)

        features_per_level = array_repeat(array(*features), max(map(len, self.nodes)))
        return aggregate(features_per_level, lit(0), descend)

    def describe(
        self, node_index: Column, getter: Callable[[Node], object], value_type: str
    ) -> Column:
        """Look up the result of ``getter`` for the node at ``node_index``."""
        return get(
            array_literal(map(getter, self.nodes.values()), value_type), node_index
        )

    def score(self, samples_df: DataFrame) -> DataFrame:
        """Add the estimated positive-class probability (``score``) and the ``predicted`` class."""
        score = self.describe(self.locate(), lambda node: node.score, "double")
        scored_df = samples_df.withColumn("score", score)
        return scored_df.withColumn("predicted", (col("score") > 0.5).cast("int"))

    def accuracy_by_depth(
        self, samples_df: DataFrame, label: str, max_depth: int, **subsets: Column
    ) -> DataFrame:
        """Count correct predictions for the tree truncated at each ``max_depth``, in one pass.

        Each keyword argument is a condition that selects a subset of the samples, and produces the
        columns ``n_<name>`` and ``<name>_correct``.
        """
        depths = range(max_depth + 1)
        predictions = self.describe(
            col("node"),
            lambda node: [self.nodes[node.path[:depth]].predicted for depth in depths],
            "array<int>",
        )
        outcomes_df = (
            samples_df.withColumns({"node": self.locate(), **subsets})
            .groupBy("node", label, *subsets)
            .count()
            .select("*", posexplode(predictions).alias("max_depth", "predicted"))
        )

        def count_samples(condition: Column) -> Column:
            return F.sum(when(condition, col("count")).otherwise(0))

        is_correct = col("predicted") == col(label)
        aggregates = []
        for name in subsets:
            aggregates.append(count_samples(col(name)).alias(f"n_{name}"))
            aggregates.append(
                count_samples(col(name) & is_correct).alias(f"{name}_correct")
            )
        depth_spine_df = period_spine(
            samples_df.sparkSession, 0, max_depth, "max_depth"
        )
        padded_df = outcomes_df.unionByName(depth_spine_df, allowMissingColumns=True)
        return padded_df.groupBy("max_depth").agg(*aggregates)

    def _apply(self, node: Node, split: Row) -> None:
        node = Node(node.path, *split.all)
        if split.gain > 0:
            node = replace(node, split_feature=split.feature, gain=split.gain)
            for branch in _BRANCHES:
                child = Node(node.path + branch, *split[branch])
                if child.n_samples:
                    self.nodes[child.path] = child
        self.nodes[node.path] = node


def _make_split_finder(features: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a function that finds each node's best split from pre-aggregated samples.

    Samples with a null ``node`` are ignored. Each split has a ``feature``, its ``gain``, and sample
    and positive counts for the node (``all``) and for each branch. The expressions are the same at
    every level, so they are built once.
    """
    n_samples = col("_n")
    n_positive = col("_positive")

    def sum_counts(condition: Column) -> Column:
        return array(
            F.sum(when(condition, n_samples)), F.sum(when(condition, n_positive))
        )

    feature_values = posexplode(when(isnotnull("node"), array(*features))).alias(
        "at", "value"
    )
    value_aggs = [F.sum(n_samples).alias("_n"), F.sum(n_positive).alias("_positive")]
    feature_aggs = [
        rounded(binary_information_gain(n_samples, n_positive)).alias("gain"),
        sum_counts(lit(True)).alias("all"),
        *(
            sum_counts(col("value") == value).alias(branch)
            for branch, value in _BRANCHES.items()
        ),
    ]
    feature = get(array_literal(features, "string"), "at").alias("feature")
    best_split = F.min(struct(-col("gain"), feature, "gain", "all", *_BRANCHES)).alias(
        "split"
    )

    return lambda samples_df: (
        samples_df.select("node", n_samples, n_positive, feature_values)
        .groupBy("node", "at", "value")
        .agg(*value_aggs)
        .groupBy("node", "at")
        .agg(*feature_aggs)
        .groupBy("node")
        .agg(best_split)
        .select("node", "split.*")
    )


def _is_split_candidate(node: Node, depth: int) -> bool:
    """Return whether the node is at ``depth`` and is not already known to be pure."""
    return len(node.path) == depth and (
        depth == 0 or 0 < node.n_positive < node.n_samples
    )
