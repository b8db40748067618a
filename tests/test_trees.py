"""Test decision trees against a recursive pure-Python reference implementation."""

import math
from collections import Counter

import pytest

from accrete.operators.trees import DecisionTree
from accrete.plans import mutations
from accrete.sources.literals import literal_rows
from tests import awkward_inputs
from tests.support import assert_same_rows, to_sorted_rows, run_sql, write_inputs


def load_samples(data_dir):
    sql = """SELECT *, (sample_name LIKE 'C%')::INT AS label,
        sample_name[-1] IN ('0', '5') AS held_out FROM mutations"""
    return run_sql(sql, data_dir).to_pylist()


def gain(samples, feature):
    joint_counts = Counter((sample[feature], sample["label"]) for sample in samples)
    value_counts, label_counts = (
        Counter(sample[name] for sample in samples) for name in (feature, "label")
    )
    total = len(samples)
    terms = (
        n * math.log2(n * total / value_counts[x] / label_counts[y])
        for (x, y), n in joint_counts.items()
    )
    return round(sum(terms) / total, 9)


def grow(samples, max_depth, path=""):
    """Build a tree as a dict of path -> (depth, samples, positives, feature, gain, prediction)."""
    positives = sum(sample["label"] for sample in samples)
    gains = {feature: gain(samples, feature) for feature in mutations.FEATURES}
    best_feature = max(gains, key=gains.get)
    split = (
        (best_feature, gains[best_feature])
        if gains[best_feature] > 0 and len(path) < max_depth
        else (None, None)
    )
    nodes = {
        path: (
            len(path),
            len(samples),
            positives,
            *split,
            int(2 * positives > len(samples)),
        )
    }
    for side, value in [("L", 1), ("R", 0)] if split[0] else []:
        if child_samples := [
            sample for sample in samples if sample[best_feature] == value
        ]:
            nodes |= grow(child_samples, max_depth, path + side)
    return nodes


def get_decision_path(nodes, sample):
    path = ""
    while (
        child := path + {1: "L", 0: "R"}.get(sample.get(nodes[path][3]), "?")
    ) in nodes:
        path = child
    return path


def test_nodes_match_reference(spark, data_dir):
    expected = [(path, *node) for path, node in grow(load_samples(data_dir), 6).items()]
    assert_same_rows(mutations.mutation_decision_tree(spark, data_dir), expected)


def test_two_level_split_matches_reference(spark, data_dir):
    samples = load_samples(data_dir)
    nodes, expected = grow(samples, 2), []
    for sample in samples:
        path = get_decision_path(nodes, sample)
        second_feature = nodes[path[0]][3] if path else None
        expected.append(
            (sample["sample_name"], sample["label"], nodes[""][3], second_feature, path)
        )
    assert_same_rows(mutations.mutation_two_level_split(spark, data_dir), expected)


def test_overfit_curve_matches_reference(spark, data_dir):
    samples = load_samples(data_dir)
    train, test = (
        [s for s in samples if s["held_out"] == is_test] for is_test in (False, True)
    )
    nodes = grow(train, 8)

    def count_correct(subset, depth):
        return sum(
            nodes[get_decision_path(nodes, sample)[:depth]][-1] == sample["label"]
            for sample in subset
        )

    expected = [
        (d, len(train), count_correct(train, d), len(test), count_correct(test, d))
        for d in range(9)
    ]
    assert_same_rows(mutations.mutation_tree_overfit_curve(spark, data_dir), expected)


def test_classifier_beats_majority_baseline_on_held_out_samples(spark, sample_dir):
    predictions = mutations.mutation_tree_classifier(spark, sample_dir).collect()
    held_out = [
        sample["sample_name"]
        for sample in load_samples(sample_dir)
        if sample["held_out"]
    ]
    assert sorted(row.sample_name for row in predictions) == sorted(held_out)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score > 0.5)
        for row in predictions
    )
    majority_count = max(Counter(row.label for row in predictions).values())
    assert sum(
        row.predicted == row.label for row in predictions
    ) >= majority_count + 0.2 * len(predictions)


def test_held_out_labels_do_not_leak_into_saved_model(spark, tmp_path):
    def train_and_load_model(name, rows):
        data_dir = write_inputs(tmp_path / name, mutations=rows)
        warehouse = str(tmp_path / name)
        mutations.mutation_tree_classifier(spark, data_dir, warehouse, max_depth=2)
        return mutations.TREE_MODEL.open(spark, warehouse).read()

    rows = awkward_inputs.TABLES["mutations"]
    relabelled = [
        ("C" + name if name[-1] in "05" else name, *rest) for name, *rest in rows
    ]
    assert_same_rows(
        train_and_load_model("relabelled", relabelled),
        train_and_load_model("original", rows),
    )


def test_zero_information_gain_yields_root_only_tree(spark):
    xor_rows = [(0, 0, 0), (0, 1, 1), (1, 0, 1), (1, 1, 0)]
    samples = literal_rows(spark, xor_rows, "a int, b int, label int")
    tree = DecisionTree.grow(samples, ["a", "b"], "label", 3)
    assert to_sorted_rows(tree.to_rows(spark)) == [("", 4, 2, None, None, 0, 0)]
    assert to_sorted_rows(
        tree.score(samples).select("score", "predicted").distinct()
    ) == [(0.5, 0)]


def test_rejects_max_depth_above_limit(spark):
    with pytest.raises(ValueError):
        DecisionTree.grow(spark.range(1), ["id"], "id", 40)
