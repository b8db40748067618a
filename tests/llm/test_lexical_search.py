"""Test reverse BM25 search against brute-force scoring of all query-document pairs. All texts are synthetic."""

import random
import re
from collections import Counter
from math import floor, log

import pytest
from pyspark import SparkContext

from accrete.llm import jobs, jobs_sql
from accrete.llm.lexical_search import BM25Search
from accrete.sources.literals import literal_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_sorted_rows, run_sql


def terms(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def reference_bm25_ranking(queries, rows, top_k=10, k1=8, b=75):
    doc_terms = [
        (doc_id, counts)
        for doc_id, text, *_ in rows
        if (counts := Counter(terms(text)))
    ]
    total_terms = sum(counts.total() for _, counts in doc_terms)
    doc_freqs = Counter(term for _, counts in doc_terms for term in counts)

    def score(text, counts):
        length_norm = 100 - b + b * counts.total() * len(doc_terms) // total_terms
        return sum(
            floor(1000 * log((2 * len(doc_terms) + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))
            for term in terms(text)
            if term in counts
        )

    for item_id, text in queries:
        scored = [
            (doc_id, value)
            for doc_id, counts in doc_terms
            if (value := score(text, counts))
        ]
        scored.sort(key=lambda pair: (-pair[1], pair[0] is None, pair[0]))
        yield from (
            (item_id, rank, *pair) for rank, pair in enumerate(scored[:top_k], 1)
        )


def items(spark, rows):
    return literal_rows(spark, rows, jobs.BENCHMARK_COLUMNS)


def test_edge_case_queries_and_documents_match_brute_force(spark, odd_rows):
    rng = random.Random(2)
    queries = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, prose(rng, 5000)),
        (None, "WITHOUT an id"),
        (51, "qq"),
    ]
    corpus_df = with_conflicting_columns(documents(spark, odd_rows)).repartition(5)
    matches_df = BM25Search().search(
        with_conflicting_columns(items(spark, queries)), corpus_df
    )
    assert_same_rows(matches_df, list(reference_bm25_ranking(queries, odd_rows)))


def test_queries_exceeding_size_limit_are_broadcast_in_blocks(
    spark, odd_rows, monkeypatch
):
    block_sizes = []
    original_broadcast = SparkContext.broadcast

    def broadcast_spy(sc, value):
        block_sizes.append(len(value[0]))
        return original_broadcast(sc, value)

    monkeypatch.setattr(SparkContext, "broadcast", broadcast_spy)
    rng = random.Random(4)
    queries = [(item_id, prose(rng, 30)[:52]) for item_id in range(25)]
    bm25 = BM25Search(3, k1_tenths=12, b_percent=40, block_bytes=1000)
    matches_df = bm25.search(items(spark, queries), documents(spark, odd_rows))
    assert sorted(block_sizes) == [5, 10, 10]
    assert_same_rows(
        matches_df, list(reference_bm25_ranking(queries, odd_rows, 3, 12, 40))
    )


def test_breaks_ties_by_smallest_doc_id_across_batches_and_tasks(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    ids = [None, *range(300, 0, -1), 2, -(2**63)]
    rows = make_document_rows(["copy"] * len(ids), ids) + make_document_rows(
        ["other"] * 50
    )
    matches_df = BM25Search(5).search(
        items(spark, [(1, "copy")]), documents(spark, rows)
    )
    assert [row[2] for row in to_sorted_rows(matches_df)] == [-(2**63), 1, 2, 2, 3]


def test_term_in_every_document_of_large_corpus_returns_no_matches(spark):
    corpus_df = documents(spark, make_document_rows(["the"] * 600))
    assert BM25Search().search(items(spark, [(1, "the")]), corpus_df).isEmpty()


def test_deduplicates_queries_by_id_using_min_text(spark):
    queries_df = items(spark, [(1, "b"), (1, "a"), (1, "a"), (1, None)])
    matches_df = BM25Search().search(
        queries_df, documents(spark, make_document_rows(["a", "b"]))
    )
    assert [row[:3] for row in to_sorted_rows(matches_df)] == [(1, 1, 0)]


@pytest.mark.parametrize(
    "asked, texts", [([], ["a"]), ([(1, "a")], []), ([(1, "")], ["a", None])]
)
def test_empty_tables_and_texts_return_no_rows(spark, asked, texts):
    matches_df = BM25Search().search(
        items(spark, asked), documents(spark, make_document_rows(texts))
    )
    assert (
        matches_df.columns == ["item_id", "rank", "doc_id", "score"]
        and matches_df.isEmpty()
    )


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_sql(jobs_sql.BENCHMARK_MATCHES, sample_dir)
    assert_same_rows(jobs.benchmark_matches(spark, sample_dir), expected)
