import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit

from accrete.llm import jobs, jobs_sql
from accrete.llm.near_duplicates import JaccardJoin
from accrete.llm.segments import Segments, Shingles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    documents,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, run_sql


def shingle_set(text, width=5):
    tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    starts = range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    return {tuple(tokens[start : start + width]) for start in starts}


def meets_jaccard_threshold(a, b, similarity=75):
    return bool(a) and 100 * len(a & b) >= similarity * len(a | b)


def reference_duplicate_groups(rows, width=5, similarity=75):
    shingle_sets = [shingle_set(row[1], width) for row in rows]
    components = [{n} for n in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], similarity):
            degrees[a] += 1
            degrees[b] += 1
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    component_ids = [
        min({rows[n][0] for n in group} - {None}, default=None) for group in components
    ]
    return [
        (row[0], len(shingles), *rest)
        for row, shingles, *rest in zip(rows, shingle_sets, component_ids, degrees)
    ]


def apply_random_edits(rng, original, num_edits):
    edited = list(original)
    for _ in range(num_edits):
        position = rng.randrange(len(edited) + 1)
        edited[position : position + rng.randrange(2)] = words(rng, rng.randrange(2))
    return edited


@pytest.fixture(scope="module")
def planted(odd_rows):
    """Return edge-case rows plus synthetic near-duplicates.

    Covers pairs near the similarity threshold at many lengths, a transitive chain,
    a large cluster and documents that share a passage.
    """
    rng, texts = random.Random(2), []
    for size in [*range(1, 24), 35, 36, 67, 68, 131, 132, 600]:
        original = words(rng, size)
        texts += [
            original,
            original[: size * 4 // 5],
            original + words(rng, size // 4 + 1),
        ]
        texts += [
            apply_random_edits(rng, original, size // 30 + 1),
            [word.upper() for word in original],
        ]
    chain = words(rng, 400)
    texts += [chain[start : start + 100] for start in range(0, 300, 10)]
    cluster_base = words(rng, 120)
    passage = words(rng, 60)
    texts += [
        apply_random_edits(rng, cluster_base, rng.randrange(6)) for _ in range(150)
    ]
    texts += [passage + words(rng, rng.randrange(60)) for _ in range(60)]
    ids = rng.sample(range(1000), len(texts))
    return [*make_document_rows(list(map(" ".join, texts)), ids), *odd_rows]


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(), JaccardJoin(shingle_words=2, similarity=50, block_shingles=8_000)],
)
def test_groups_match_brute_force(spark, planted, join):
    input_df = with_conflicting_columns(documents(spark, planted))
    expected = reference_duplicate_groups(planted, join.shingle_words, join.similarity)
    assert_same_rows(join.groups(input_df), expected)


def test_deduplicate_keeps_smallest_doc_id_per_group(spark, planted, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 10})
    rows = [row for row in dict.fromkeys(planted) if row[0] is not None]
    deduplicated_df = JaccardJoin(block_shingles=8_000).deduplicate(
        documents(spark, rows)
    )
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        {(row[2],) for row in reference_duplicate_groups(rows)},
    )


def test_counts_all_links_in_cluster_too_large_for_pairwise_comparison(spark):
    text = concat(lit(" ".join(map(str, range(40))) + " x"), "id")
    input_df = spark.range(50_000).select(col("id").alias("doc_id"), text.alias("text"))
    counts_df = (
        JaccardJoin()
        .groups(input_df)
        .groupBy("n_shingles", "component_id", "n_links")
        .count()
    )
    assert_same_rows(counts_df, [(37, 0, 49_999, 50_000)])


def generate_text_variants(rng, num_variants, edit_counts=(2,), places=range(100)):
    """Generate variants of a 100-word text, each with a few words replaced.

    Most pairs fall below the similarity threshold.
    """
    original, texts = words(rng, 100), []
    for variant_id in range(num_variants):
        edit_positions = rng.sample(places, rng.choice(edit_counts))
        texts.append(
            [
                f"x{variant_id}" if n in edit_positions else word
                for n, word in enumerate(original)
            ]
        )
    return list(map(" ".join, texts))


def test_core_expansion_matches_brute_force_components(spark, planted):
    rng = random.Random(5)
    texts = generate_text_variants(rng, 400, (2, 2, 3, 4)) + generate_text_variants(
        rng, 200, (1, 3, 5)
    )
    rows = [*planted, *make_document_rows(texts, range(1000, 1600))]
    components_df = JaccardJoin(block_shingles=20_000).components(
        documents(spark, rows)
    )
    assert_same_rows(
        components_df, [row[:3] for row in reference_duplicate_groups(rows)]
    )


@pytest.mark.parametrize(
    "places", [range(100), range(5, 95)], ids=["centred", "centreless"]
)
def test_comparisons_scale_linearly_with_sparse_cluster_size(
    spark, monkeypatch, places
):
    """A variant edited only at its ends matches all others. Without one, the core must expand."""
    original_verify = JaccardJoin._verify
    comparisons = []

    def verify_spy(join, members_df, pairs_df):
        units = {
            row.unit: row
            for row in members_df.groupBy("unit", "in_core").count().collect()
        }
        for low, high in pairs_df.collect():
            if low != high or not units[low].in_core:
                comparisons[-1] += units[low]["count"] * units[high]["count"]
        return original_verify(join, members_df, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    for size in (5_000, 20_000):
        comparisons.append(0)
        input_df = documents(
            spark,
            make_document_rows(
                generate_text_variants(random.Random(6), size, places=places)
            ),
        )
        counts_df = JaccardJoin().components(input_df).groupBy("component_id").count()
        assert_same_rows(counts_df, [(0, size)])
    assert comparisons[1] <= 5 * comparisons[0]


def test_job_matches_reference_sql(spark, small_dir):
    expected = run_sql(jobs_sql.NEAR_DUPLICATE_GROUPS, small_dir)
    assert_same_rows(jobs.near_duplicate_groups(spark, small_dir), expected)


@settings(max_examples=300, deadline=None)
@given(
    st.sets(st.integers(0, 10**6), min_size=1, max_size=70),
    st.sampled_from([30, 50, 75, 90, 100]),
    st.randoms(use_true_random=False),
)
def test_any_allocation_finds_pair_at_similarity_threshold(tokens, similarity, rng):
    """The larger set's probes intersect the smaller set's postings regardless of segment costs."""
    shared = rng.sample(sorted(tokens), -(-len(tokens) * similarity // 100))
    unshared = sorted(tokens - set(shared))
    split_idx = rng.randint(0, len(unshared) // 2)
    texts = [
        " ".join(map(str, shared + extra))
        for extra in (unshared[:split_idx], unshared[split_idx:])
    ]
    segments = Segments(Shingles(pa.array(texts), 1), similarity)
    costs = np.array([rng.choice([1, 1000]) for _ in segments.sizes])
    (posting_docs, postings), (probe_docs, probes) = (
        segments.postings(),
        segments.probes(segments.allocate(costs)),
    )
    assert set(postings[posting_docs == 0]) & set(probes[probe_docs == 1])


def test_allocation_skips_high_cost_segments_by_probing_others_more_widely():
    segments = Segments(Shingles(pa.array([" ".join(map(str, range(1000)))]), 1), 75)
    is_high_cost = ~np.isin(segments.sizes, [2, 3])
    levels = segments.allocate(np.where(is_high_cost, 10_000, 1))
    assert levels.sum() == 2000 // 7 + 1
    assert not levels[is_high_cost].any()
    assert (levels == 2).any()


def test_deduplicate_keeps_one_row_per_component_and_preserves_schema(spark):
    text = " ".join(map(str, range(40)))
    texts = [text, text + " more", text.upper(), "other", "other", "tie one", "TIE ONE"]
    rows = make_document_rows(
        [*texts, *EDGE_CASE_TEXTS[:2]], [7, 3, None, 5, 5, 9, 9, 10, 11]
    )
    input_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = JaccardJoin().deduplicate(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [3, 5, 9, 10, 11]


def test_empty_input_returns_no_groups(spark, empty_dir):
    assert jobs.near_duplicate_groups(spark, empty_dir).count() == 0
