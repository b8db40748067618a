"""Information-theoretic measures for probability vectors, documents and embeddings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from accrete.functions.numeric import is_finite, rounded
from accrete.jobs import job
from accrete.operators.information import (
    check_distributions,
    kl_divergence,
    text_entropy,
)
from accrete.operators.neighbours import neighbour_mutual_information
from accrete.sources.inputs import read_input


@job
def distribution_entropy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each probability vector and compute its entropy in bits, without normalizing."""
    outcome_probs = read_input(spark, data_dir, "outcome_probs")
    return check_distributions(outcome_probs, "prob", ["pair_id", "side"]).select(
        "pair_id",
        "side",
        "n_outcomes",
        rounded("total"),
        "is_valid",
        rounded("entropy"),
    )


@job
def distribution_kl_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KL divergence of observed ``p`` from expected ``q`` for each pair, in nats.

    Each distribution is normalized to sum to 1. Missing, negative and non-finite values count as 0.
    """
    prob = col("prob")

    def sum_valid_probs(side: str) -> Column:
        is_included = (col("side") == side) & (prob > 0) & is_finite(prob)
        return F.sum(when(is_included, prob).otherwise(0.0)).alias(side)

    outcome_probs = read_input(spark, data_dir, "outcome_probs")
    weights = outcome_probs.groupBy("pair_id", "outcome").agg(
        sum_valid_probs("p"), sum_valid_probs("q")
    )
    divergences = kl_divergence(weights, "p", "q", ["pair_id"])
    return divergences.select("pair_id", rounded("kl_divergence"))


@job
def document_character_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the character entropy of each document's full text, in bits."""
    return text_entropy(read_input(spark, data_dir, "documents"), "text").select(
        "doc_id", "n_characters", "n_distinct", rounded("entropy")
    )


@job
def embedding_label_mutual_information(
    spark: SparkSession, data_dir: str, neighbours: int = 3
) -> DataFrame:
    """Estimate the mutual information between each embedding dimension and the label, in nats."""
    embeddings = read_input(spark, data_dir, "embeddings")
    scores = neighbour_mutual_information(embeddings, "embedding", "label", neighbours)
    return scores.select("feature_index", "n_points", rounded("mutual_information"))
