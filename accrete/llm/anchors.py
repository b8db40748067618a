"""Word-level seed-and-extend matching: anchor selection, match extension and span removal.

Anchors are selected by winnowing; see Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms
for document fingerprinting" (2003).
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd

from accrete.llm.batches import (
    Words,
    offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    mix_hash64,
)

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**64)
_POSITION_BITS = 32


class Anchors(NamedTuple):
    """Parallel arrays of each anchor's text index, hash and word position.

    Each anchor was selected by ``windows`` consecutive windows, beginning at word ``first``.
    """

    text: np.ndarray
    hash: np.ndarray
    at: np.ndarray
    first: np.ndarray
    windows: np.ndarray


def run_hashes(words: Words, width: int, attempt: int = 0) -> np.ndarray:
    """Compute a rolling hash of every n-gram of ``width`` words, seeded by ``attempt``."""
    vocab = words.vocabulary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(vocab, hash_key=f"{attempt:016}", categorize=False)[
        words.codes
    ]
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.full(len(hashes), _HASH_MULTIPLIER, np.uint64).cumprod(),
        out=prefix_sums[1:],
    )
    ngram_sums = prefix_sums[width:] - prefix_sums[:-width]
    return mix_hash64(
        ngram_sums
        * np.full(len(ngram_sums), _HASH_MULTIPLIER_INVERSE, np.uint64).cumprod()
    ).view(np.int64)


def winnow(words: Words, ngram_size: int, window_size: int) -> Anchors:
    """Select the leftmost minimum-hash n-gram in each window of ``window_size`` words.

    Selection depends only on the words in the window, so identical windows select the same anchor
    at the same offset, and adjacent windows usually share an anchor.
    """
    hashes = run_hashes(words, ngram_size)
    min_keys = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(len(hashes))
    covered = 1
    ngrams_per_window = window_size - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered += step

    text_starts = offsets(words.counts)[:-1]
    window_counts = np.maximum(words.counts - window_size + 1, 0)
    window_starts = concat_ranges(text_starts, window_counts)
    anchor_positions = min_keys[window_starts] % 2**_POSITION_BITS
    first_windows = np.flatnonzero(run_starts(anchor_positions))
    text_indices = np.searchsorted(offsets(window_counts), first_windows, "right") - 1
    return Anchors(
        text_indices,
        hashes[anchor_positions[first_windows]],
        anchor_positions[first_windows] - text_starts[text_indices],
        window_starts[first_windows] - text_starts[text_indices],
        np.diff(first_windows, append=len(anchor_positions)),
    )


def extend(
    words: Words, query_pos: np.ndarray, ref_pos: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the backward and forward match lengths, in words, for each pair of seed positions.

    Positions index the flat word array, and the forward length includes the seed position. Matches
    never cross a boundary of either text. A match that reaches the next seed on its diagonal reuses
    that seed's result, so a long match is compared once rather than once per seed.
    """
    text_offsets = offsets(words.counts)
    order = np.lexsort((query_pos, ref_pos - query_pos))
    seeds = np.stack([query_pos, ref_pos])[:, order]
    text_indices = np.searchsorted(text_offsets, seeds, "right") - 1

    def count_matching_words(
        starts: np.ndarray, limits: np.ndarray, direction: int
    ) -> np.ndarray:
        lengths = np.zeros(len(limits), np.int64)
        active = np.arange(len(limits))
        step = 0
        while len(active := active[limits[active] > step]):
            left, right = words.codes[starts[:, active] + direction * step]
            active, step = active[left == right], step + 1
            lengths[active] = step
        return lengths

    is_last = np.roll(run_starts(seeds[1] - seeds[0]) | run_starts(text_indices[0]), -1)
    seed_gaps = np.where(is_last, len(words.codes) + 1, np.diff(seeds[0], append=0))
    forward = count_matching_words(
        seeds,
        np.minimum((text_offsets[text_indices + 1] - seeds).min(axis=0), seed_gaps),
        1,
    )
    last_indices = np.flatnonzero(forward < seed_gaps)
    seed_counts = np.diff(last_indices, prepend=-1)
    first_indices = last_indices - seed_counts + 1
    backward = count_matching_words(
        seeds[:, first_indices] - 1,
        (seeds - text_offsets[text_indices]).min(axis=0)[first_indices],
        -1,
    )

    match_ids = parent_indices(seed_counts)[np.argsort(order)]
    return (
        query_pos - (seeds[0, first_indices] - backward)[match_ids],
        (seeds[0] + forward)[last_indices][match_ids] - query_pos,
    )


def word_offsets(text: bytes) -> np.ndarray:
    """Return the starting byte offset of each word, followed by the length of the text."""
    data = np.frombuffer(text, np.uint8)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    return np.append(np.flatnonzero(in_word & run_starts(in_word)), len(text))


def remove_spans(text: bytes, spans: Iterable[tuple[int, int]]) -> bytes:
    """Remove word spans and their trailing whitespace. Spans must be sorted and disjoint."""
    starts = word_offsets(text)
    bounds = [
        0,
        *(starts[word_index] for span in spans for word_index in span),
        len(text),
    ]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
