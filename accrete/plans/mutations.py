"""Feature scoring and decision trees for classifying samples as cancerous from their mutations.

The label is derived from the sample name: names starting with C are cancerous. Untested and failed
results are treated as separate categories. Scores are rounded before comparison, and ties are
broken by feature name in ascending order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from accrete.functions.numeric import rounded
from accrete.jobs import job
from accrete.operators import information
from accrete.operators.ordering import top_rows
from accrete.operators.trees import NODE_COLUMNS, DecisionTree, Node, branch_for_value
from accrete.sources.inputs import read_input
from accrete.sources.tables import TableSpec

FEATURES = tuple(f"m{number:02}" for number in range(1, 17))

TREE_MODEL = TableSpec("mutation_tree_model", NODE_COLUMNS)


@job
def mutation_information_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute entropy, class-conditional entropy and gain per feature, and flag the best one."""
    gains = information.information_gain(_counts(spark, data_dir), "label").select(
        "feature", *map(rounded, ["entropy", "conditional_entropy", "gain"])
    )
    ranked = top_rows(gains, [desc("gain"), "feature"], len(FEATURES))
    return ranked.select(*gains.columns, (col("place") == 1).alias("is_best"))


@job
def mutation_class_entropies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entropy of every feature within each class, in bits."""
    counts = _counts(spark, data_dir)
    entropies = information.column_entropy(
        counts, "value", ["feature", "label"], weight="n"
    )
    return entropies.select("feature", "label", "n_samples", rounded("entropy"))


@job
def mutation_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their mutual information with the label, in nats."""
    scores = information.mutual_information(
        _counts(spark, data_dir), "value", "label", ["feature"]
    )
    scores = scores.select("feature", rounded("mutual_information"))
    return top_rows(scores, [desc("mutual_information"), "feature"], len(FEATURES))


@job
def mutation_gain_ratio_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a split by gain ratio, with the high-cardinality ``plate_code`` as a candidate."""
    candidates = [*FEATURES, "plate_code"]
    counts = information.feature_counts(
        _read_samples(spark, data_dir), candidates, "label"
    )
    return information.select_by_gain_ratio(
        information.information_gain(counts, "label")
    )


@job
def mutation_pairwise_mutual_information(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute mutual information per feature pair, in nats. High values indicate redundancy."""
    counts = information.feature_pair_counts(_read_samples(spark, data_dir), FEATURES)
    pair_columns = ["feature_a", "feature_b"]
    scores = information.mutual_information(counts, "value_a", "value_b", pair_columns)
    return scores.select(*pair_columns, rounded("mutual_information"))


@job
def mutation_branch_information_gain(
    spark: SparkSession, data_dir: str, split_feature: str = "m03"
) -> DataFrame:
    """Split on ``split_feature`` and compute each remaining feature's gain per branch, in bits."""
    samples = _read_samples(spark, data_dir).withColumn(
        "side", branch_for_value(col(split_feature))
    )
    remaining = [name for name in FEATURES if name != split_feature]
    counts = information.feature_counts(
        samples.dropna(subset="side"), remaining, "label", ["side"]
    )
    gains = information.information_gain(counts, "label", ["side"])
    return gains.select(
        "side", "feature", "n_samples", rounded("entropy"), rounded("gain")
    )


@job
def mutation_two_level_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a depth-2 tree and return each sample's node and the split features on its path."""
    samples = _read_samples(spark, data_dir)
    tree = DecisionTree.grow(samples, FEATURES, "label", max_depth=2)

    def get_second_feature(node: Node) -> str | None:
        return tree.nodes[node.path[0]].split_feature if node.path else None

    return samples.withColumn("node", tree.locate()).select(
        "sample_name",
        "label",
        lit(tree.nodes[""].split_feature).cast("string").alias("first_feature"),
        tree.describe(col("node"), get_second_feature, "string").alias(
            "second_feature"
        ),
        tree.describe(col("node"), lambda node: node.path, "string").alias("node"),
    )


@job
def mutation_decision_tree(
    spark: SparkSession, data_dir: str, max_depth: int = 6
) -> DataFrame:
    """Train a decision tree on all samples and return its nodes."""
    tree = DecisionTree.grow(
        _read_samples(spark, data_dir), FEATURES, "label", max_depth
    )
    return tree.to_rows(spark).select(
        "node", "depth", "n_samples", "n_positive", "split_feature", "gain", "predicted"
    )


@job
def mutation_tree_classifier(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, max_depth: int = 5
) -> DataFrame:
    """Train and save a decision tree, then reload it to score the held-out samples."""
    samples = _read_samples(spark, data_dir)
    tree = DecisionTree.grow(
        samples.where(~_is_held_out()), FEATURES, "label", max_depth
    )
    model_table = TREE_MODEL.open(spark, warehouse)
    model_table.overwrite(tree.to_rows(spark).coalesce(1))
    predictions = DecisionTree.from_rows(model_table.read()).score(
        samples.where(_is_held_out())
    )
    return predictions.select("sample_name", "label", "score", "predicted")


@job
def mutation_tree_overfit_curve(
    spark: SparkSession, data_dir: str, max_depth: int = 8
) -> DataFrame:
    """Report correct predictions on the training and held-out samples at each tree depth.

    Truncating a greedy tree is equivalent to training to that depth, so only the deepest is built.
    """
    samples = _read_samples(spark, data_dir)
    held_out = _is_held_out()
    tree = DecisionTree.grow(samples.where(~held_out), FEATURES, "label", max_depth)
    return tree.accuracy_by_depth(
        samples, "label", max_depth, train=~held_out, test=held_out
    )


def labelled(samples: DataFrame) -> DataFrame:
    """Add a ``label`` column: 1 if the sample is cancerous, else 0."""
    return samples.withColumn("label", col("sample_name").startswith("C").cast("int"))


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled(read_input(spark, data_dir, "mutations"))


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return information.feature_counts(_read_samples(spark, data_dir), FEATURES, "label")


def _is_held_out() -> Column:
    """Return the predicate for a 20% holdout set, based on sample name for reproducibility."""
    return col("sample_name").endswith("0") | col("sample_name").endswith("5")
