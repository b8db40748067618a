"""Word shingles, as hashed sets for candidate generation and exact sets for verification."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from accrete.llm.batches import (
    Words,
    offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    mix_hash64,
    totals,
)

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_MATRIX_COLUMNS = 2048


class Shingles:
    """Word n-grams of length ``width`` for a batch of texts, with ASCII letters lowercased.

    A text shorter than ``width`` words yields a single shingle. A text with no words yields none.
    """

    def __init__(self, texts: pa.Array, width: int):
        words = Words(pc.ascii_lower(texts))
        starts = offsets(words.counts + width - 1)
        self._width = width
        self._vocabulary = words.vocabulary
        self._codes = np.zeros(starts[-1], np.int64)
        self._codes[concat_ranges(starts[:-1], words.counts)] = words.codes + 1
        self.counts = np.maximum(words.counts - width + 1, words.counts > 0)
        self._firsts = concat_ranges(starts[:-1], self.counts)

    def exact_sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (shingle id, text index) pairs, sorted, as two parallel arrays.

        Ids are zero-based and local to this batch. Shingles share an id iff their words are equal.
        """
        base = len(self._vocabulary) + 1
        shingle_ids = np.zeros(len(self._firsts), np.int64)
        for position in range(self._width):
            if (int(shingle_ids.max(initial=0)) + 1) * base >= 2**63:
                shingle_ids = np.unique(shingle_ids, return_inverse=True)[1]
            shingle_ids = shingle_ids * base + self._codes[self._firsts + position]
        keys = np.unique(shingle_ids, return_inverse=True)[1] * len(
            self.counts
        ) + parent_indices(self.counts)
        keys.sort()
        return np.divmod(keys[run_starts(keys)], len(self.counts))

    def hashed_sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, deduplicated 64-bit shingle hashes and the count per text."""
        vocabulary = self._vocabulary.to_numpy(zero_copy_only=False)
        word_hashes = np.insert(pd.util.hash_array(vocabulary, categorize=False), 0, 0)[
            self._codes
        ]
        rolling_hashes = np.zeros(len(word_hashes) - self._width + 1, np.uint64)
        for position in range(self._width):
            rolling_hashes *= _HASH_MULTIPLIER
            rolling_hashes += word_hashes[position : position + len(rolling_hashes)]
        hashes = mix_hash64(rolling_hashes[self._firsts])
        bounds = offsets(self.counts)
        for start, stop in pairwise(bounds.tolist()):
            hashes[start:stop].sort()
        is_first = run_starts(hashes)
        is_first[bounds[:-1][self.counts > 0]] = True
        return hashes[is_first], totals(is_first, self.counts)


def intersection_and_union_sizes(
    texts: pa.Array, other_texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle set intersection and union sizes for each row-aligned pair of texts."""
    other_encoded = other_texts.dictionary_encode()
    other_ids = other_encoded.indices.to_numpy().astype(np.int64) + len(texts)
    all_texts = pa.concat_arrays([texts, other_encoded.dictionary])
    shingle_ids, text_ids = Shingles(all_texts, width).exact_sets()
    keys = shingle_ids * len(all_texts) + text_ids
    is_left = text_ids < len(texts)
    lookup_keys = shingle_ids[is_left] * len(all_texts) + other_ids[text_ids[is_left]]
    is_shared = (
        keys.take(np.searchsorted(keys, lookup_keys), mode="clip") == lookup_keys
    )
    intersections = np.bincount(text_ids[is_left][is_shared], minlength=len(texts))
    sizes = np.bincount(text_ids, minlength=len(all_texts))
    return intersections, sizes[: len(texts)] + sizes[other_ids] - intersections


def count_pairwise_intersections(
    shingles: Shingles, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's set size and the ``left`` by ``right`` matrix of intersection sizes."""
    text_count, (shingle_ids, text_ids) = len(shingles.counts), shingles.exact_sets()
    sizes = np.bincount(text_ids, minlength=text_count)
    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    columns = np.cumsum(run_starts(shingle_ids[is_shared])) - 1
    text_ids = text_ids[is_shared]

    intersections = np.zeros((len(left), len(right)), np.int64)
    chunk_starts = np.flatnonzero(run_starts(columns // _MATRIX_COLUMNS))[1:]
    for chunk_cols, chunk_rows in zip(
        np.split(columns, chunk_starts), np.split(text_ids, chunk_starts)
    ):
        chunk_cols = chunk_cols % _MATRIX_COLUMNS
        incidence_matrix = np.zeros(
            (text_count, chunk_cols.max(initial=0) + 1), np.float32
        )
        incidence_matrix[chunk_rows, chunk_cols] = 1
        intersections += (incidence_matrix[left] @ incidence_matrix[right].T).astype(
            np.int64
        )
    return sizes, intersections
