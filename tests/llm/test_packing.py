from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from accrete.llm import jobs
from accrete.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    split_into_pieces,
    assign_pieces_to_sequences,
)
from accrete.sources.literals import literal_rows
from tests.llm.corpus import ids_crc32, reference_token_ids, with_conflicting_columns
from tests.support import assert_same_rows


def reference_window_fills(lengths, window_size):
    fills = []
    for length in sorted(lengths, reverse=True):
        if best_fit := max(
            (fill for fill in fills if fill + length <= window_size), default=0
        ):
            fills.remove(best_fit)
        fills.append(best_fit + length)
    return sorted(fills)


@given(st.lists(st.integers(1, 20), max_size=120))
def test_batched_packing_matches_per_piece_best_fit(lengths):
    fills, ranks = Counter(), Counter()
    for run in best_fit_decreasing(Counter(lengths), 20):
        assert run.first_rank == ranks[run.length]
        ranks[run.length] += run.windows * run.per_window
        for window in range(run.first_window, run.first_window + run.windows):
            assert fills[window] == run.filled
            fills[window] += run.per_window * run.length
    assert ranks == Counter(lengths)
    assert sorted(fills.values()) == reference_window_fills(lengths, 20)


def test_plan_size_does_not_grow_with_corpus_size():
    histogram = {length: 10**12 // length for length in range(1, 4097)}
    assert len(list(best_fit_decreasing(histogram, 4096))) < 10 * 4096


def test_packs_each_token_exactly_once_without_gaps(spark, odd_dir, odd_rows):
    packed_rows = jobs.packed_pieces(spark, odd_dir).collect()
    expected = []
    for doc_id, text, *_ in odd_rows:
        token_ids = [*reference_token_ids("word_bpe_49k.json", text), 2]
        for start in range(0, len(token_ids), 4096):
            piece = token_ids[start : start + 4096]
            expected.append(
                (doc_id, start, len(piece), ids_crc32(piece), len(token_ids))
            )
    assert_same_rows([row[:5] for row in packed_rows], expected)

    fills = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == fills[row.sequence_id]
        fills[row.sequence_id] += row.length
    assert sorted(fills) == list(range(len(fills)))
    assert sorted(fills.values()) == reference_window_fills(
        [row[2] for row in expected], 4096
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    ids_by_doc = {1: range(10, 25), 2: range(4), 3: []}
    rows = [
        (doc_id, np.array(token_ids, "<u4").tobytes())
        for doc_id, token_ids in ids_by_doc.items()
    ]
    tokenized_df = literal_rows(spark, [*rows, (4, None)], "doc_id long, ids binary")
    pieces_df = with_conflicting_columns(
        split_into_pieces(with_conflicting_columns(tokenized_df), 8)
    )
    sequences = sorted(
        assemble_sequences(
            assign_pieces_to_sequences(pieces_df, 8), 8, pad_id=99
        ).collect()
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in sequences] == [
        list(range(10, 18)),
        [*range(18, 25), 99],
        [0, 1, 2, 3],
    ]
    assert [tuple(piece) for piece in sequences[1].pieces] == [(0, 1, 8, 7)]


def test_rejects_piece_longer_than_window(spark):
    with pytest.raises(ValueError, match="1 to 8 ids"):
        assign_pieces_to_sequences(
            literal_rows(spark, [(1, 0, 9)], "doc_id long, start long, length long"), 8
        )


def test_empty_input_returns_no_pieces(spark, empty_dir):
    assert jobs.packed_pieces(spark, empty_dir).count() == 0
