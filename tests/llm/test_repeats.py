"""Test substring deduplication against a brute-force window comparison. All texts are synthetic."""

import random
import re
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from accrete.llm import anchors, jobs, jobs_sql, repeats
from accrete.llm.batches import Words
from accrete.llm.repeats import SubstringDedup
from tests.llm.corpus import (
    make_document_rows,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_sorted_rows, run_sql


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_span_dedup(rows, window_size):
    """Yield each row's ID, original word count and the words remaining after deduplication."""

    def get_windows(words):
        return [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]

    first_doc_by_window = {}
    for doc_id, text, *_ in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        for window in get_windows(split(text)):
            first_doc_by_window.setdefault(window, doc_id)
    for doc_id, text, *_ in rows:
        words, removed_positions = split(text), set()
        for start, window in enumerate(get_windows(words)):
            if doc_id is not None and first_doc_by_window[window] < doc_id:
                removed_positions.update(range(start, start + window_size))
        yield doc_id, len(words), [
            word for i, word in enumerate(words) if i not in removed_positions
        ]


def assert_equals_brute_force(spark, dedup, rows):
    cleaned_rows = dedup.remove(documents(spark, rows)).collect()
    actual = [
        (row.doc_id, len(split(row.text)) + row.n_removed, split(row.text))
        for row in cleaned_rows
    ]
    assert_same_rows(actual, list(reference_span_dedup(rows, dedup.min_words)))


def make_small_vocabulary_rows(count=150):
    """Generate rows from a two-word vocabulary so nearly every anchor recurs in many contexts."""
    rng = random.Random(3)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(count)]
    ids = [*rng.choices(range(99), k=count), 7, 8]
    return make_document_rows([*texts, "a " * 200, "a " * 13], ids)


@pytest.mark.parametrize("anchor_words, block_words", [(1, 7), (5, 512), (13, 16)])
def test_matches_brute_force_across_anchor_and_block_sizes(
    spark, anchor_words, block_words
):
    assert_equals_brute_force(
        spark,
        SubstringDedup(13, anchor_words, block_words),
        make_small_vocabulary_rows(),
    )


def test_hash_collisions_do_not_change_result(spark, monkeypatch):
    original_run_hashes = anchors.run_hashes
    monkeypatch.setattr(
        repeats, "run_hashes", lambda *args: original_run_hashes(*args) % 2048
    )
    assert_equals_brute_force(
        spark, SubstringDedup(11, 4), make_small_vocabulary_rows(40)
    )


def test_edge_case_rows_match_brute_force(spark, odd_rows, odd_dir):
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(remaining),
            sha256(" ".join(remaining).encode()).hexdigest(),
        )
        for doc_id, n_words, remaining in reference_span_dedup(odd_rows, 50)
    ]
    assert any(row[2] for row in expected)
    assert_same_rows(jobs.documents_without_repeats(spark, odd_dir), expected)


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_sql(jobs_sql.DOCUMENTS_WITHOUT_REPEATS, sample_dir)
    assert_same_rows(jobs.documents_without_repeats(spark, sample_dir), expected)


def test_match_is_maximal_across_blocks_and_references_only_first_occurrence(spark):
    rng = random.Random(5)
    long_span, min_span, short_span = (prose(rng, count) for count in (3000, 50, 49))
    texts = [
        f"x {long_span} y {min_span} z {short_span}",
        *(f"{n} {n} {long_span} {n}" for n in range(200)),
    ]
    texts += [f"p {min_span} q", f"p {short_span} q"]
    matches_df = SubstringDedup().repeats(documents(spark, make_document_rows(texts)))
    assert to_sorted_rows(matches_df) == [
        *((n, 2, 3002, 0, 1) for n in range(1, 201)),
        (201, 1, 51, 0, 3002),
    ]


def test_preserves_remaining_text_and_other_columns(spark):
    texts = ["a b c d", " é\t a  b\nc \n y\n\nb c d\n", "a b c", None, "x y z x y z"]
    input_df = with_conflicting_columns(documents(spark, make_document_rows(texts)))
    cleaned_df = SubstringDedup(3, 2).remove(
        input_df.withColumn("removed", input_df["lang"])
    )
    assert cleaned_df.columns == [*input_df.columns, "removed", "n_removed"]
    assert to_sorted_rows(
        cleaned_df.select("doc_id", "text", "removed", "n_removed", "block", "start")
    ) == [
        (0, texts[0], [], 0, "extra", "extra"),
        (1, " é\t y\n\n", [(1, 4), (5, 8)], 6, "extra", "extra"),
        (2, "", [(0, 3)], 3, "extra", "extra"),
        (3, None, [], 0, "extra", "extra"),
        (4, texts[4], [], 0, "extra", "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert SubstringDedup().remove(documents(spark, [])).isEmpty()


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from("abc"), max_size=30), min_size=1, max_size=5))
def test_each_window_has_one_anchor_shared_by_identical_windows(texts):
    winnowed = anchors.winnow(
        Words(pa.array([" ".join(words) for words in texts])), 2, 6
    )
    anchor_by_window, seen = {}, []
    for text_idx, anchor_hash, anchor_pos, first_window, num_windows in zip(*winnowed):
        for start in range(first_window, first_window + num_windows):
            seen.append((text_idx, start))
            anchor = (anchor_hash, anchor_pos - start)
            assert (
                anchor_by_window.setdefault(
                    tuple(texts[text_idx][start : start + 6]), anchor
                )
                == anchor
            )
    assert seen == [
        (n, start) for n, words in enumerate(texts) for start in range(len(words) - 5)
    ]
