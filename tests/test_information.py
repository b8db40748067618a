"""Test information-theoretic measures against worked examples and brute-force results."""

import math
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit, nullif

from accrete.operators import information, ordering
from accrete.operators.neighbours import neighbour_mutual_information
from accrete.plans import measures
from accrete.sources.literals import literal_rows
from tests.support import assert_same_rows, to_sorted_rows, run_sql


def reference_knn_estimates(samples, neighbours=3):
    """Yield the k-NN mutual information estimate for each feature using all pairwise distances."""
    points_by_feature = defaultdict(list)
    for vector, label in samples:
        for index, value in enumerate(vector or []):
            if label is not None and value is not None and math.isfinite(value):
                points_by_feature[index].append((value, label))
    harmonic = np.concatenate([[0, 0], np.cumsum(1 / np.arange(1, len(samples) + 1))])

    for index, points in points_by_feature.items():
        values, labels = map(np.array, zip(*points))
        non_singleton_mask = (labels[:, None] == labels).sum(axis=1) > 1
        values = values[non_singleton_mask]
        labels = labels[non_singleton_mask]
        terms = []
        for value, label in zip(values, labels):
            distances = np.abs(values - value)
            class_distances = np.sort(distances[labels == label])
            k = min(neighbours, len(class_distances) - 1)
            num_within_radius = np.sum(
                (distances < class_distances[k]) | (distances == 0)
            )
            terms.append(
                harmonic[k]
                - harmonic[len(class_distances)]
                - harmonic[num_within_radius]
            )
        if terms:
            yield index, len(terms), max(
                0.0, float(harmonic[len(terms)] + np.mean(terms))
            )


def test_information_gain_matches_worked_example(spark):
    columns = {
        "a": "1110001",
        "b": "1101011",
        "c": "1011000",
        "d": "0110000",
        "label": "1111000",
    }
    df = literal_rows(
        spark, zip(*columns.values()), ", ".join(f"{c} string" for c in columns)
    )
    counts_df = information.feature_counts(df, list("abcd"), "label")
    result_df = information.select_by_gain_ratio(
        information.information_gain(counts_df, "label")
    )
    assert to_sorted_rows(result_df) == [
        pytest.approx(row, abs=1e-6)
        for row in [
            ("a", 0.985228, 0.128085, 0.130006, False, False),
            ("b", 0.863121, 0.005978, 0.006926, False, False),
            ("c", 0.985228, 0.521641, 0.529462, True, True),
            ("d", 0.863121, 0.291692, 0.337950, True, False),
        ]
    ]


def test_constant_features_are_not_selected(spark):
    df = literal_rows(spark, [(1, None, 0), (1, None, 1)], "a int, b string, label int")
    counts_df = information.feature_counts(df, ["a", "b"], "label")
    result_df = information.select_by_gain_ratio(
        information.information_gain(counts_df, "label")
    )
    assert to_sorted_rows(result_df) == [
        ("a", 0, 0, None, True, False),
        ("b", 0, 0, None, True, False),
    ]


def test_mutual_information_with_relabelled_copy_equals_entropy(spark):
    x = nullif(col("id") * col("id") % 11, lit(3))
    df = spark.range(500).select(x.alias("x"), concat(lit("v"), x).alias("y"))
    result_df = information.mutual_information(
        information.value_counts(df, ["x", "y"]), "x", "y"
    )
    entropy_bits = information.column_entropy(df, "x").first().entropy
    assert result_df.first().mutual_information == pytest.approx(
        entropy_bits * math.log(2)
    )


def test_kl_divergence_normalizes_both_distributions(spark):
    outcomes = [(0.2, 0.1), (0.5, 0.4), (0.3, 0.5)]
    rows = [
        (scale, p * scale, q / scale) for scale in (1.0, 1e200) for p, q in outcomes
    ]
    outcomes_df = literal_rows(spark, rows, "scale double, p double, q double")
    divergences = to_sorted_rows(
        information.kl_divergence(outcomes_df, "p", "q", ["scale"])
    )
    assert [nats for _, nats in divergences] == pytest.approx([0.096954] * 2, abs=1e-6)


@pytest.mark.parametrize(
    "bucket_rows", [10, 10**6], ids=["many buckets", "few buckets"]
)
def test_knn_estimate_matches_brute_force(spark, data_dir, monkeypatch, bucket_rows):
    monkeypatch.setattr(ordering, "_MIN_BUCKET_ROWS", bucket_rows)
    samples = to_sorted_rows(
        run_sql("SELECT embedding, label FROM embeddings", data_dir)
    )
    result_df = measures.embedding_label_mutual_information(spark, data_dir)
    assert_same_rows(result_df, list(reference_knn_estimates(samples)))


@pytest.mark.parametrize("neighbours", [1, 4])
def test_knn_estimate_is_exact_under_floating_point_rounding(
    spark, monkeypatch, neighbours
):
    monkeypatch.setattr(ordering, "_MIN_BUCKET_ROWS", 25)
    rng = np.random.default_rng(5)
    samples = [
        (
            [
                0.1 * (90 * label + int(rng.integers(140))),
                rng.normal(label) * 10.0 ** (-8 * label),
                1 + 2.0**-52 * (90 * label + int(rng.integers(-250, -110))),
            ],
            label,
        )
        for label in [0] * 4 + [1, 2, 3] * 50
    ]
    df = literal_rows(spark, samples, "features array<double>, label int")
    expected = list(reference_knn_estimates(samples, neighbours))
    assert all(estimate > 0 for _, _, estimate in expected)
    assert_same_rows(
        neighbour_mutual_information(df, "features", "label", neighbours), expected
    )


def test_kl_divergence_is_scale_invariant_at_extreme_magnitudes(spark):
    scales = list(product([1e-300, 1e-30, 1.0, 7.0, 1e306], repeat=2))
    rows = [
        (pair_id, p * p_scale, q * q_scale)
        for pair_id, (p_scale, q_scale) in enumerate(scales)
        for p, q in [(100, 170), (100, 85), (100, 85)]
    ]
    expected = (math.log(2 / 3) + 2 * math.log(4 / 3)) / 3
    outcomes_df = literal_rows(spark, rows, "pair int, p double, q double")
    result_df = information.kl_divergence(outcomes_df, "p", "q", ["pair"])
    assert_same_rows(result_df, [(pair_id, expected) for pair_id in range(len(scales))])
