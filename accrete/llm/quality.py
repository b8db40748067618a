"""Document-level and host-level quality filtering.

A host that serves mostly low-quality content is rejected entirely, including documents that pass
the rules. Each host's failure rate is first shrunk towards the mean across hosts using an empirical
Bayes beta prior, so that a small host is not rejected because of two bad pages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    sqrt,
    var_samp,
    when,
)

from accrete.llm.batches import (
    Words,
    parent_indices,
    run_starts,
    sliced_udf,
    totals,
    unpack,
)
from accrete.llm.columns import unwrap_columns, sanitize_text, wrap_columns
from accrete.sources.folders import materialize

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_WINDOW_WORDS = 8


def extract_domain(url: Column | str) -> Column:
    """Extract the lowercase host from a URL or bare host name, without "www."; null if absent."""
    host = regexp_extract(
        lower(url), r"^(?:\w+://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)", 1
    )
    return nullif(host, lit(""))


def with_quality_signals(documents: DataFrame) -> DataFrame:
    """Add the ``SIGNALS`` columns, computed over the full ``text``; all 0 if it is null or empty.

    ``word_chars`` counts code points in words, and ``n_symbols`` counts characters in ``#*$%&|<>``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    the words covered by an 8-gram that occurs more than once in the text.
    """
    signals_udf = sliced_udf(
        _text_signals, f"struct<{', '.join(f'{name}: long' for name in SIGNALS)}>"
    )
    # Mark the UDF nondeterministic to prevent filter pushdown from recomputing the signals.
    signals_df = wrap_columns(
        documents, signals=signals_udf.asNondeterministic()(sanitize_text("text"))
    )
    return unwrap_columns(signals_df.select("row", "signals.*"), *SIGNALS)


@dataclass(frozen=True)
class QualityRules:
    """Rules that drop documents that are short, repetitive or from a rejected host.

    The two base rules (short, repetitive), excess symbols and excess duplicate lines all count
    towards a host's failure rate. A host is rejected if its posterior failure rate exceeds
    ``max_failure_rate`` and is more than two posterior standard deviations above the mean across
    hosts. The prior's weight is capped at ``max_prior_documents``.

    Rows without a host are checked against the base rules only. Duplicate rows are each counted.
    Output columns overwrite existing columns of the same name, and empty input gives empty output.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 2
    max_failure_rate: float = 0.5
    max_prior_documents: float = 1_000

    def base_failed(self) -> Column:
        failures = self.failures()
        return failures["short"] | failures["repetitive"]

    def failures(self) -> dict[str, Column]:
        """Return failure conditions by rule name. Percentages are relative to the word count."""
        word_count = col("n_words")
        return {
            "short": word_count < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * word_count,
            "symbols": 100 * col("n_symbols") > self.max_symbol_percent * word_count,
            "dup_lines": 100 * col("n_dup_lines")
            > self.max_dup_line_percent * word_count,
        }

    def host_verdicts(self, signals_df: DataFrame, host: Column) -> DataFrame:
        """Return document and failure counts, ``host_failure_rate`` and ``host_kept`` per host."""
        failures = self.failures()
        host_stats = materialize(
            signals_df.groupBy(host.alias("host"))
            .agg(
                count("*").alias("documents"),
                count_if(greatest(*failures.values())).alias("failed"),
                *(
                    count_if(rule).alias(f"failed_{name}")
                    for name, rule in failures.items()
                ),
            )
            .where(isnotnull("host"))
        )
        prior_mean, prior_weight = self._prior(host_stats)
        posterior_weight = col("documents") + prior_weight
        rate = (col("failed") + prior_mean * prior_weight) / posterior_weight
        is_outlier = (
            rate - 2 * sqrt(rate * (1 - rate) / (posterior_weight + 1)) > prior_mean
        )
        is_rejected = (rate > self.max_failure_rate) & is_outlier
        return host_stats.withColumns(
            {"host_failure_rate": rate, "host_kept": ~is_rejected}
        )

    def assess(self, signals_df: DataFrame, host: Column) -> DataFrame:
        """Add the ``base_failed``, ``kept`` and ``host_failure_rate`` columns.

        ``signals_df`` is read twice, so materialize it first. Spark broadcasts the host verdicts
        only if they are small at runtime, and otherwise splits a skewed host across many tasks.
        """
        verdicts = self.host_verdicts(signals_df, host)
        wrapped_df = wrap_columns(signals_df, host=host, base_failed=self.base_failed())
        assessed_df = wrapped_df.join(verdicts, "host", "left").withColumn(
            "kept", expr("NOT base_failed AND host_kept IS NOT FALSE")
        )
        return unwrap_columns(assessed_df, "base_failed", "kept", "host_failure_rate")

    def keep(self, documents: DataFrame, host: Column) -> DataFrame:
        """Return the rows that pass the document and host filters, unchanged.

        Signals are computed once per text and materialized, along with the row if it passes the
        base rules, so that the host filter can be applied without shuffling the text.
        """
        signals_df = with_quality_signals(
            wrap_columns(documents, text=col("text"), host=host)
        )
        row_if_passed = when(~self.base_failed(), col("row")).alias("row")
        materialized_df = materialize(
            signals_df.select(row_if_passed, "host", *SIGNALS)
        )
        rejected_hosts = (
            self.host_verdicts(materialized_df, col("host"))
            .where("NOT host_kept")
            .select("host")
        )
        passed_df = materialized_df.where(~self.base_failed())
        return unwrap_columns(
            passed_df.join(materialize(rejected_hosts), "host", "left_anti")
        )

    def _prior(self, host_stats: DataFrame) -> tuple[float, float]:
        """Estimate the beta prior's mean and weight (in documents) by the method of moments.

        Hosts are weighted equally so that the largest does not dominate. The expected sampling
        variance is subtracted from the observed variance of the failure rates.
        """
        rate = col("failed") / col("documents")
        moments = host_stats.agg(
            avg(rate), var_samp(rate), avg(1 / col("documents"))
        ).first()
        # Round so that floating-point summation order across tasks does not change the prior.
        mean, variance, mean_inverse_count = (
            round(value or 0.0, 12) for value in moments
        )
        if not 0 < mean < 1 or mean_inverse_count == 1:
            return mean, self.max_prior_documents
        correlation = (variance / (mean * (1 - mean)) - mean_inverse_count) / (
            1 - mean_inverse_count
        )
        return mean, max(
            1 / max(correlation, 1 / (self.max_prior_documents + 1)) - 1, 2
        )


def _text_signals(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    char_counts = pc.utf8_length(words.vocabulary).to_numpy()
    vocabulary_bytes, byte_lengths = unpack(words.vocabulary, np.uint8)
    symbol_counts = totals(_IS_SYMBOL.take(vocabulary_bytes), byte_lengths)
    signals = [
        words.counts,
        totals(char_counts[words.codes], words.counts),
        totals(symbol_counts[words.codes], words.counts),
        _count_duplicate_lines(texts),
        _count_repeated_words(words),
    ]
    return pa.StructArray.from_arrays(signals, SIGNALS)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten().dictionary_encode()
    codes = lines.indices.to_numpy().astype(np.int64)
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)).to_numpy() > 0
    )
    keys = codes * len(texts) + parent_indices(lines_by_text.value_lengths().to_numpy())
    keys = np.sort(keys[has_word[codes]])
    return np.bincount(keys[~run_starts(keys)] % len(texts), minlength=len(texts))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Return each text's exact count of words in repeated n-grams, using prefix doubling.

    An n-gram repeats only if both its halves do, so most candidates are pruned early.
    """
    text_idx = parent_indices(words.counts)
    ngram_ids = words.codes
    starts = np.arange(len(text_idx))
    length = 1
    while length < _WINDOW_WORDS:
        starts = starts[starts + length < len(text_idx)]
        starts = starts[
            (ngram_ids[starts + length] >= 0)
            & (text_idx[starts + length] == text_idx[starts])
        ]
        base = ngram_ids.max(initial=0) + 1
        pair_keys = (text_idx[starts] * base + ngram_ids[starts]) * base + ngram_ids[
            starts + length
        ]
        order = np.argsort(pair_keys)
        is_first = run_starts(pair_keys[order])
        is_repeated = ~(is_first & np.roll(is_first, -1))
        starts = starts[order[is_repeated]]
        length = 2 * length
        ngram_ids = np.full(len(text_idx), -1)
        ngram_ids[starts] = np.cumsum(is_first[is_repeated])
    is_covered = np.zeros(len(text_idx), bool)
    is_covered[starts[:, None] + np.arange(_WINDOW_WORDS)] = True
    return totals(is_covered, words.counts)
