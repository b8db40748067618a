import random
import re
from collections import Counter
from statistics import fmean, variance

import pytest
from pyspark.sql.functions import col, lit

from accrete.llm import jobs
from accrete.llm.quality import (
    SIGNALS,
    QualityRules,
    extract_domain,
    with_quality_signals,
)
from accrete.sources.literals import literal_rows
from tests.llm.corpus import (
    make_document_rows,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0d]+")


def reference_quality_signals(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_host_rows(rng, source, num_passing, num_failing):
    texts = [prose(rng, 30) for _ in range(num_passing)] + ["too short"] * num_failing
    return make_document_rows(texts, source=source)


def test_signals_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "a\n", "é# ", "\n", " \n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(400)]
    texts += ["a " * count for count in range(12)]
    signals_df = with_quality_signals(
        with_conflicting_columns(documents(spark, make_document_rows(texts)))
    )
    assert_same_rows(
        signals_df.select("doc_id", *SIGNALS),
        [(n, *reference_quality_signals(text)) for n, text in enumerate(texts)],
    )


def test_job_applies_base_rules_to_edge_case_rows(spark, odd_dir, odd_rows):
    expected = []
    for doc_id, text, *_ in odd_rows:
        n_words, *_, n_repeat_words = signals = reference_quality_signals(text)
        failed = n_words < 20 or 100 * n_repeat_words > 30 * n_words
        expected.append((doc_id, *signals, failed, not failed))
    assert_same_rows(
        jobs.document_quality(spark, odd_dir).drop("host_failure_rate"), expected
    )


def test_drops_entire_low_quality_host_unless_sample_is_small(spark):
    rng = random.Random(1)
    rows = [
        row for n in range(20) for row in make_host_rows(rng, f"good{n}.org", 18, 2)
    ]
    rows += make_host_rows(rng, "https://www.Spam.org/a", 5, 30) + make_host_rows(
        rng, "spam.org", 5, 0
    )
    rows += make_host_rows(rng, "small.org", 1, 3) + make_host_rows(rng, None, 2, 40)
    input_df = with_conflicting_columns(documents(spark, rows))

    assessed_df = QualityRules().assess(
        with_quality_signals(input_df), extract_domain("source")
    )
    rates = dict(assessed_df.select("source", "host_failure_rate").distinct().collect())
    assert 0.1 < rates["good0.org"] < rates["small.org"] < rates["spam.org"] < 0.75
    assert rates[None] is None

    filtered_df = QualityRules().keep(input_df, extract_domain("source"))
    assert filtered_df.dtypes == input_df.dtypes
    assert_same_rows(
        filtered_df.select("source", "text"),
        assessed_df.where("kept").select("source", "text"),
    )
    source_counts = Counter(row.source for row in filtered_df.collect())
    assert source_counts == {
        **{f"good{n}.org": 18 for n in range(20)},
        "small.org": 1,
        None: 2,
    }


def test_fitted_prior_recovers_host_failure_rate_distribution(spark):
    rng = random.Random(2)
    rates = [rng.betavariate(2, 8) for _ in range(2000)]
    rows = [
        (n, 30 * (rng.random() > rate))
        for n, rate in enumerate(rates)
        for _ in range(10)
    ]
    signals_df = literal_rows(spark, rows, "site int, n_words long")
    signals_df = signals_df.withColumns(dict.fromkeys(SIGNALS[1:], lit(0)))
    for host in QualityRules().host_verdicts(signals_df, col("site")).collect():
        assert host.host_failure_rate == pytest.approx((host.failed + 2) / 20, abs=0.04)


def test_host_verdicts_match_reference_beta_posterior(spark):
    hosts = [
        (1, 20),
        (2, 20),
        (0, 10),
        (5, 40),
        (3, 30),
        (1, 15),
        (45, 50),
        (2, 2),
        (11, 20),
    ]
    hosts += [(3, 25)] * 20
    rates = [failed / size for failed, size in hosts]
    mean = fmean(rates)
    mean_inverse_size = fmean(1 / size for _, size in hosts)
    prior_weight = (1 - mean_inverse_size) / (
        variance(rates) / (mean * (1 - mean)) - mean_inverse_size
    ) - 1
    assert 2 < prior_weight < QualityRules().max_prior_documents
    expected = []
    for site, (failed, size) in enumerate(hosts):
        alpha = mean * prior_weight + failed
        beta = (1 - mean) * prior_weight + size - failed
        rate = alpha / (alpha + beta)
        stddev = (alpha * beta / (alpha + beta + 1)) ** 0.5 / (alpha + beta)
        expected.append(
            (site, pytest.approx(rate), rate <= 0.5 or rate - 2 * stddev <= mean)
        )
    assert [site for site, _, host_kept in expected if not host_kept] == [6, 8]

    rows = [
        (site, 30 * (n >= failed))
        for site, (failed, size) in enumerate(hosts)
        for n in range(size)
    ]
    signals_df = literal_rows(spark, rows, "site int, n_words long")
    signals_df = signals_df.withColumns(dict.fromkeys(SIGNALS[1:], lit(0)))
    verdicts_df = QualityRules().host_verdicts(signals_df, col("site"))
    assert (
        sorted(verdicts_df.select("host", "host_failure_rate", "host_kept").collect())
        == expected
    )


def test_single_host_is_not_dropped_as_outlier(spark):
    input_df = documents(spark, make_host_rows(random.Random(3), "only.org", 2, 20))
    assert QualityRules().keep(input_df, extract_domain("source")).count() == 2


def test_filtering_computes_signals_once(spark, on_write):
    plans = []
    on_write(lambda df: plans.append(get_physical_plan(df)))
    input_df = documents(spark, make_host_rows(random.Random(4), "only.org", 3, 2))
    plans.append(
        get_physical_plan(QualityRules().keep(input_df, extract_domain("source")))
    )
    assert sum("ArrowEvalPython" in plan for plan in plans) == 1


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert jobs.document_quality(spark, empty_dir).collect() == []
