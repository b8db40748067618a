"""Entropy, mutual information and divergence over DataFrames.

Inputs are first aggregated to counts. Null is treated as its own category, and results are rounded
only when a selection depends on them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    col,
    count,
    get,
    greatest,
    grouping,
    isnotnull,
    least,
    lit,
    ln,
    posexplode,
    struct,
    try_add,
    try_divide,
    when,
)

from accrete.functions.entropy import (
    BITS,
    NATS,
    kl_divergence_from_sums,
    kl_divergence_from_weights,
    kl_divergence_term,
    entropy_of_counts,
    entropy_of_probabilities,
)
from accrete.functions.numeric import SCORE_DECIMALS, is_finite, rounded, x_log_x
from accrete.functions.planning import array_literal
from accrete.functions.text import character_counts
from accrete.operators.skew import with_group_aggregates


def value_counts(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return the row count, or the sum of ``weight``, as ``n`` for each combination of values."""
    return df.groupBy(*columns).agg(
        (F.sum(weight) if weight else count("*")).alias("n")
    )


def value_distribution(
    df: DataFrame, column: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return each value's count ``n`` and its ``share`` of the group total."""
    counts = value_counts(df, [*by, column], weight)
    with_totals = with_group_aggregates(counts, by, _total=F.sum("n"))
    return with_totals.select(
        *counts.columns, (col("n") / col("_total")).alias("share")
    )


def column_entropy(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    weight: str | None = None,
    base: float = BITS,
) -> DataFrame:
    """Compute ``n_samples``, ``n_values`` and the ``entropy`` of ``column`` for each group."""
    return (
        value_counts(df, [*by, column], weight)
        .groupBy(*by)
        .agg(
            F.sum("n").alias("n_samples"),
            count("*").alias("n_values"),
            entropy_of_counts(col("n"), base).alias("entropy"),
        )
    )


def text_entropy(documents: DataFrame, text_col: str, base: float = BITS) -> DataFrame:
    """Replace a text column with its ``n_characters``, ``n_distinct`` and character ``entropy``."""
    length = col("n_characters")
    numerator = x_log_x(length) - aggregate(
        "_counts", lit(0.0), lambda s, n: s + x_log_x(n)
    )
    return (
        documents.withColumn("_counts", character_counts(col(text_col)))
        .withColumn(
            "n_characters", aggregate("_counts", lit(0).cast("bigint"), try_add)
        )
        .withColumn("n_distinct", array_size("_counts").cast("bigint"))
        .withColumn("entropy", numerator / greatest(length, lit(1)) / ln(lit(base)))
        .drop("_counts", text_col)
    )


def check_distributions(
    df: DataFrame, probability_col: str, by: Sequence[str], tolerance: float = 1e-6
) -> DataFrame:
    """Return ``n_outcomes``, ``total``, ``is_valid`` and ``entropy`` in bits per distribution.

    A valid distribution has no negative probabilities and sums to 1. Non-finite values count as 0.
    """
    p = when(is_finite(col(probability_col)), col(probability_col)).otherwise(0.0)
    return df.groupBy(*by).agg(
        count("*").alias("n_outcomes"),
        F.sum(p).alias("total"),
        ((F.min(p) >= 0) & (F.abs(F.sum(p) - 1) <= tolerance)).alias("is_valid"),
        entropy_of_probabilities(p).alias("entropy"),
    )


def kl_divergence(
    df: DataFrame,
    observed_col: str,
    expected_col: str,
    by: Sequence[str] = (),
    base: float = NATS,
) -> DataFrame:
    """Compute KL divergence per group from one row per outcome with two non-negative weights."""
    divergence = kl_divergence_from_weights(col(observed_col), col(expected_col), base)
    return df.groupBy(*by).agg(divergence.alias("kl_divergence"))


def distribution_drift(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    period_col: str,
    weight: str | None = None,
) -> DataFrame:
    """Measure how far each period's distribution diverges from its group's overall distribution.

    Returns the period's count ``n`` and ``kl_divergence`` in nats. Both windows have at most one
    row per period in each partition, so they stay small regardless of the column's cardinality.
    """
    baseline = F.sum("n").over(Window.partitionBy(*by, column))
    total = F.sum("n").over(Window.partitionBy(*by))
    return (
        value_counts(df, [*by, period_col, column], weight)
        .withColumn("_term", kl_divergence_term(col("n"), baseline))
        .groupBy(*by, period_col)
        .agg(F.sum("n").alias("n"), F.sum("_term").alias("_terms"))
        .withColumn(
            "kl_divergence", kl_divergence_from_sums(col("_terms"), col("n"), total)
        )
        .drop("_terms")
    )


def feature_counts(
    samples: DataFrame, features: Sequence[str], label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the count ``n`` per ``feature``, ``value`` (as a string) and label.

    Features of the same data type share a scan, and values are cast to strings only after
    aggregation. Supports streaming DataFrames.
    """
    features_by_type = defaultdict(list)
    for name in features:
        features_by_type[samples.schema[name].dataType].append(name)

    def count_features(names: Sequence[str]) -> DataFrame:
        cells = samples.select(
            *by, label_col, posexplode(array(*names)).alias("_at", "value")
        )
        return value_counts(cells, [*by, "_at", "value", label_col]).select(
            *by,
            get(array_literal(names, "string"), "_at").alias("feature"),
            col("value").cast("string"),
            label_col,
            "n",
        )

    return reduce(DataFrame.unionByName, map(count_features, features_by_type.values()))


def feature_pair_counts(samples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the joint count ``n`` of ``value_a`` and ``value_b`` for every pair of features.

    Features must share a data type. Duplicate samples are aggregated first, so each distinct
    sample is exploded into feature pairs only once.
    """
    names = sorted(features)
    later_values = F.slice("values", col("a") + 2, len(names))
    pairs = (
        value_counts(samples, names)
        .select(array(*names).alias("values"), "n")
        .select("*", posexplode("values").alias("a", "value_a"))
        .select("n", "a", "value_a", posexplode(later_values).alias("gap", "value_b"))
    )
    names_array = array_literal(names, "string")
    return value_counts(pairs, ["a", "gap", "value_a", "value_b"], "n").select(
        get(names_array, "a").alias("feature_a"),
        get(names_array, col("a") + col("gap") + 1).alias("feature_b"),
        "value_a",
        "value_b",
        "n",
    )


def mutual_information(
    counts: DataFrame, x: str, y: str, by: Sequence[str] = (), base: float = NATS
) -> DataFrame:
    """Compute the mutual information of ``x`` and ``y`` from their joint counts ``n`` per group.

    Returns ``n_samples``, the cardinality ``n_values`` and ``entropy`` of ``x``, its
    ``conditional_entropy`` given ``y``, and the difference of the two as ``mutual_information``.
    """
    joint, x_marginal, y_marginal = 0, 1, 2
    grouped_counts = counts.groupingSets(
        [[*by, x, y], [*by, x], [*by, y]], *by, x, y
    ).agg((2 * grouping(x) + grouping(y)).alias("_margin"), F.sum("n").alias("n"))

    def get_n(grouping_id: int) -> Column:
        return when(col("_margin") == grouping_id, col("n"))

    entropy = entropy_of_counts(get_n(x_marginal), base)
    unclamped = entropy_of_counts(get_n(joint), base) - entropy_of_counts(
        get_n(y_marginal), base
    )
    conditional_entropy = least(greatest(lit(0.0), unclamped), entropy)
    return grouped_counts.groupBy(*by).agg(
        F.sum(get_n(joint)).alias("n_samples"),
        count(get_n(x_marginal)).alias("n_values"),
        entropy.alias("entropy"),
        conditional_entropy.alias("conditional_entropy"),
        (entropy - conditional_entropy).alias("mutual_information"),
    )


def information_gain(
    counts: DataFrame, label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each feature's ``gain`` (mutual information in bits) from ``feature_counts``."""
    scores = mutual_information(counts, "value", label_col, [*by, "feature"], BITS)
    return scores.withColumnRenamed("mutual_information", "gain")


def select_by_gain_ratio(gains: DataFrame) -> DataFrame:
    """Select the feature with the highest ``gain_ratio`` among those with at least average gain.

    Gain alone favours high-cardinality features, and the ratio alone favours near-constant ones.
    ``gains`` must have one row per feature. Scores are rounded first for a deterministic selection.
    """
    ratio = when(col("n_values") > 1, try_divide("gain", "entropy"))
    scores = gains.select(
        "feature",
        rounded("entropy"),
        rounded("gain"),
        rounded(ratio).alias("gain_ratio"),
    )
    window = Window.partitionBy()
    gain = col("gain").cast(f"decimal(18,{SCORE_DECIMALS})")
    is_candidate = gain * count("*").over(window) >= F.sum(gain).over(window)
    is_eligible = col("is_candidate") & isnotnull("gain_ratio")
    best = F.min(when(is_eligible, struct(-col("gain_ratio"), "feature"))).over(window)
    return scores.withColumn("is_candidate", is_candidate).withColumn(
        "is_selected", col("feature").eqNullSafe(best["feature"])
    )
