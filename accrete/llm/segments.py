"""Pigeonhole filter for Jaccard similarity joins on word shingles.

Based on Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity
joins" (2015). Similar sets differ in at most H shingles, where H depends on their sizes. Shingles
are hash-partitioned into segments, and a set assigns each segment a probe level: 0 skips it, 1
matches identical subsets, and 2 also matches subsets that differ by one shingle. If the levels sum
to H + 1, every similar set is found, because missing all probes implies more than H differences.

Set sizes are bucketed into power-of-two bands, each with its own number of segments. A pair is
matched in the smaller set's band, so a set is indexed in its own band and also probes lower bands
that could contain a match. Thresholds are integer percentages, which keeps every bound exact.
"""

from __future__ import annotations

import numpy as np

from accrete.llm.batches import (
    offsets,
    parent_indices,
    concat_ranges,
    mix_hash64,
    totals,
)
from accrete.llm.shingles import Shingles

_SINGLE_DELETION_SALT = 0xD6E8FEB86659FD93
_LOOKUP_COST = 0.01
_EMPTY_SUBSET_COST = 1e15
_NUM_SIZE_CLASSES = 8


class Segments:
    """Shingle sets for a batch of texts, partitioned into segments for each applicable size band.

    An entry is a (set, band) pair. Per entry, ``text`` is the set's index and ``depth`` is how far
    the band is below the set's own. Per segment, ``entry`` is the entry index, ``sizes`` is the
    subset size, and ``signatures`` is a hash of the band, the segment and the subset.
    """

    def __init__(self, shingles: Shingles, similarity: int):
        hashes, self.set_sizes = shingles.hashed_sets()
        self._similarity = similarity
        own_band = _size_band(self.set_sizes)
        band_counts = own_band - _size_band(-(-self.set_sizes * similarity // 100)) + 1
        self.text = parent_indices(band_counts)
        self.depth = concat_ranges(0, band_counts)
        self._size = self.set_sizes[self.text]
        band = own_band[self.text] - self.depth
        self._largest_in_band = (1 << band) - 1
        # Use 1.5x the segments the pigeonhole bound needs, so empty and common ones can be skipped.
        self._widths = (
            self._largest_in_band * (100 - similarity) // similarity + 1
        ) * 3 // 2 + 1
        self.entry = parent_indices(self._widths)

        # Segments are hash ranges, so the sorted hashes are already in segment order.
        self._hashes = hashes[
            concat_ranges(offsets(self.set_sizes)[self.text], self._size)
        ]
        segment = (self._hashes >> 32).view(np.int64) * np.repeat(
            self._widths, self._size
        ) >> 32
        segment += np.repeat(offsets(self._widths)[:-1], self._size)
        self.sizes = np.bincount(segment, minlength=len(self.entry))
        segment_salts = mix_hash64(concat_ranges(band << 32, self._widths))
        self.signatures = segment_salts + totals(self._hashes, self.sizes, np.uint64)

    def per_text(self, segments: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Count the given segments per text."""
        return np.bincount(
            self.text[self.entry[segments]], minlength=len(self.set_sizes)
        )

    def tolerance(self) -> np.ndarray:
        """Return each entry's maximum symmetric difference size for a match in its band."""
        max_match_size = self._size * 100 // self._similarity
        return self._differences(
            np.where(self.depth > 0, self._largest_in_band, max_match_size)
        )

    def allocate(self, match_counts: np.ndarray) -> np.ndarray:
        """Greedily assign each segment a probe level to minimize the number of candidates.

        ``match_counts`` is the number of other sets with the same subset, which is the cost of
        level 1. Level 2 looks up subsets that are one shingle smaller, so its cost is estimated
        from the entry's own subsets of that size. Level 1 is lowered to 0 if it has no matches.
        """
        level1_cost = np.where(self.sizes > 0, match_counts, _EMPTY_SUBSET_COST)
        size_class = self.entry * _NUM_SIZE_CLASSES + np.minimum(
            self.sizes, _NUM_SIZE_CLASSES - 1
        )
        mean_cost = np.bincount(size_class, level1_cost) / np.maximum(
            np.bincount(size_class), 1
        )
        deletion_cost = np.where(
            self.sizes > 1, mean_cost[size_class - 1], _EMPTY_SUBSET_COST
        )
        level2_cost = level1_cost + (self.sizes + 1) * (deletion_cost + _LOOKUP_COST)

        cost_order = np.lexsort(
            (
                np.column_stack([level1_cost, level2_cost]).ravel(),
                np.repeat(self.entry, 2),
            )
        )
        required_levels = (
            self._differences(np.minimum(self._size, self._largest_in_band)) + 1
        )
        selected = cost_order[
            concat_ranges(2 * offsets(self._widths)[:-1], required_levels)
        ]
        levels = np.bincount(selected // 2, minlength=len(level1_cost))
        return np.where((levels == 1) & (level1_cost == 0), 0, levels).astype(np.uint8)

    def postings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return text indices and index keys for own-band subsets and their single deletions."""
        is_indexed = self.depth[self.entry] == 0
        segments, deletion_keys = self._deletions(is_indexed)
        exact = np.flatnonzero(is_indexed)
        return self._by_text(
            (exact, self.signatures[exact]),
            (segments, deletion_keys ^ _SINGLE_DELETION_SALT),
        )

    def probes(self, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return text indices and lookup keys that match equal, larger and smaller subsets."""
        exact = np.flatnonzero(levels >= 1)
        fuzzy = np.flatnonzero(levels == 2)
        return self._by_text(
            (exact, self.signatures[exact]),
            (fuzzy, self.signatures[fuzzy] ^ _SINGLE_DELETION_SALT),
            self._deletions(levels == 2),
        )

    def _differences(self, other_size: np.ndarray) -> np.ndarray:
        return (
            (self._size + other_size)
            * (100 - self._similarity)
            // (100 + self._similarity)
        )

    def _deletions(self, segment_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shingle_mask = np.repeat(segment_mask, self.sizes)
        segments = parent_indices(self.sizes)[shingle_mask]
        return segments, self.signatures[segments] - self._hashes[shingle_mask]

    def _by_text(
        self, *parts: tuple[np.ndarray, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        segments, keys = map(np.concatenate, zip(*parts))
        return self.text[self.entry[segments]], keys.view(np.int64)


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the bit length of each size."""
    return np.frexp(sizes)[1].astype(np.int64)
