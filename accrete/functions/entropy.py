"""Aggregate expressions for entropy, information gain and KL divergence.

Each formula is rewritten as plain sums, e.g. ``H = ln N - sum(n ln n) / N``. No row depends on its
group's total, so Spark can apply partial aggregation before the shuffle regardless of group size.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, ln, try_divide, when

from accrete.functions.numeric import x_log_x

BITS = 2.0
NATS = math.e

_SCALE = 2.0**200


def entropy_of_counts(count: Column, base: float = BITS) -> Column:
    """Compute entropy from counts, one row per distinct value. Null counts are ignored."""
    return _normalize_per_sample(
        x_log_x(F.sum(count)) - F.sum(x_log_x(count)), F.sum(count), base
    )


def entropy_of_probabilities(probability: Column, base: float = BITS) -> Column:
    """Compute ``-sum(p log p)`` over the positive probabilities, without normalizing them."""
    return F.sum(-x_log_x(probability)) / math.log(base)


def binary_information_gain(
    count: Column, positives: Column, base: float = BITS
) -> Column:
    """Compute a feature's information gain for a binary label, given one row per feature value."""

    def weighted_entropy(total: Column, num_positive: Column) -> Column:
        return x_log_x(total) - x_log_x(num_positive) - x_log_x(total - num_positive)

    gain = weighted_entropy(F.sum(count), F.sum(positives)) - F.sum(
        weighted_entropy(count, positives)
    )
    return _normalize_per_sample(gain, F.sum(count), base)


def kl_divergence_from_weights(
    observed: Column, expected: Column, base: float = NATS
) -> Column:
    """Compute Kullback-Leibler divergence from weights of any magnitude, one row per outcome.

    Each sum is computed twice, scaled up and down by a power of two, which is exact. The column's
    maximum weight then selects the version that is safe from overflow and precision loss.
    """

    def scaled_sum(weight: Column, term: Callable[[float], Column]) -> Column:
        return when(F.max(weight) > 1, F.sum(term(1 / _SCALE))).otherwise(
            F.sum(term(_SCALE))
        )

    def log_scale(weight: Column) -> Column:
        return when(F.max(weight) > 1, -1).otherwise(1) * math.log(_SCALE)

    p = scaled_sum(observed, lambda scale: observed * scale)
    q = scaled_sum(expected, lambda scale: expected * scale)
    term_sum = scaled_sum(
        observed, lambda scale: kl_divergence_term(observed, expected, scale)
    )
    return kl_divergence_from_sums(
        term_sum + p * (log_scale(observed) - log_scale(expected)), p, q, base
    )


def kl_divergence_term(
    observed: Column, expected: Column, scale: float = 1.0
) -> Column:
    """Return ``scale * p ln(p / q)``: 0 if ``p <= 0``, and infinity if only ``q <= 0``."""
    return (
        when(observed <= 0, 0.0)
        .when(expected <= 0, math.inf)
        .otherwise(observed * scale * (ln(observed) - ln(expected)))
    )


def kl_divergence_from_sums(
    term_sum: Column, observed_sum: Column, expected_sum: Column, base: float = NATS
) -> Column:
    """Compute KL divergence from the sums of ``kl_divergence_term`` and of both weight columns.

    Both distributions are normalized to sum to 1. Returns null if either weight sum is 0.
    """
    nats = term_sum / observed_sum + ln(expected_sum) - ln(observed_sum)
    return when(
        (observed_sum > 0) & (expected_sum > 0),
        greatest(lit(0.0), nats / math.log(base)),
    )


def _normalize_per_sample(
    total_nats: Column, num_samples: Column, base: float
) -> Column:
    """Average per sample in the given base, clamping negative rounding errors to 0; 0 if empty."""
    return greatest(lit(0.0), try_divide(total_nats, num_samples * math.log(base)))
