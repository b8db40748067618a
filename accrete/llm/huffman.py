"""Canonical, length-limited Huffman codes over token ids."""

from __future__ import annotations

import numpy as np

from accrete.llm.batches import offsets, run_starts

MAX_BITS = 24

_LENGTH_BITS = 5
_IDS_PER_CHUNK = 1 << 16


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most ``max_bits``. Unused ids get length 0.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990). Ties are broken by id.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"{len(used_ids)} ids can't be coded in {max_bits} of at most {MAX_BITS} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    lengths = np.zeros(len(counts), np.uint8)
    if len(used_ids) < 2:
        lengths[used_ids] = 1
        return lengths

    weights = counts[used_ids].astype(np.int64)
    merged, levels = weights[:0], []
    for _ in range(max_bits):
        packages = merged[: len(merged) - 1 : 2] + merged[1::2]
        items = np.concatenate([weights, packages])
        order = np.argsort(items, kind="stable")
        merged = items[order]
        levels.append(order < len(used_ids))

    num_selected = 2 * len(used_ids) - 2
    for is_leaf in reversed(levels):
        num_leaves = np.count_nonzero(is_leaf[:num_selected])
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from code lengths, ordered by length and then by id.

    The encoded stream is a sequence of big-endian 32-bit words. A checkpoint is the starting bit
    offset of a block of ``block_ids`` ids, which lets that block be decoded independently.
    """

    def __init__(self, lengths: np.ndarray, block_ids: int):
        self.lengths, self.block_ids = lengths, block_ids
        self._longest = int(lengths.max(initial=1))
        sorted_ids = np.argsort(lengths, kind="stable")[
            np.count_nonzero(lengths == 0) :
        ]
        slot_counts = 1 << self._longest - lengths[sorted_ids].astype(np.int64)
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[sorted_ids] = (
            offsets(slot_counts)[:-1].astype(np.uint64) << 64 - self._longest
        )
        # Lookup table from each maximum-length bit string to the id and length of its leading code.
        self._table = np.repeat(
            (sorted_ids << _LENGTH_BITS | lengths[sorted_ids]).astype(np.uint32),
            slot_counts,
        )

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``ids`` and return the stream's 32-bit words and its checkpoints."""
        streams = [np.empty(0, np.uint32)]
        checkpoints = [np.empty(0, np.int64)]
        total_bits = 0
        chunk_size = max(_IDS_PER_CHUNK // self.block_ids, 1) * self.block_ids
        for chunk_start in range(0, len(ids), chunk_size):
            chunk = ids[chunk_start : chunk_start + chunk_size].astype(np.intp)
            bit_offsets = offsets(self.lengths.take(chunk))
            starts = bit_offsets[:-1].view(np.uint64)
            # Codes are shorter than a word, so a code starts in every word except possibly the last.
            shifted = self._left_aligned.take(chunk) >> (starts & 31)
            word_pairs = np.bitwise_or.reduceat(
                shifted, np.flatnonzero(run_starts(starts >> 5))
            )
            words = np.zeros(len(word_pairs) + 1, np.uint32)
            words[:-1] = word_pairs >> 32
            words[1:] |= word_pairs.astype(np.uint32)
            streams.append(words[: (bit_offsets[-1] + 31) // 32])
            checkpoints.append(bit_offsets[: -1 : self.block_ids] + total_bits)
            total_bits += 32 * len(streams[-1])
        return np.concatenate(streams).astype(">u4"), np.concatenate(checkpoints)

    def decode(self, words: np.ndarray, checkpoints: np.ndarray) -> np.ndarray:
        """Decode one row of ids per checkpoint, vectorizing each table lookup across all blocks.

        Past the end of the stream, the last block is padded with arbitrary ids.
        """
        windows = np.append(words, np.zeros(2, words.dtype)).astype(np.uint64)
        windows = windows[:-1] << 32 | windows[1:]
        positions = checkpoints.astype(np.uint64)
        entries = np.empty((self.block_ids, len(checkpoints)), np.uint32)
        for step_entries in entries:
            lookahead = windows.take((positions >> 5).view(np.int64), mode="clip") << (
                positions & 31
            )
            self._table.take(
                (lookahead >> 64 - self._longest).view(np.int64),
                out=step_entries,
                mode="clip",
            )
            positions += step_entries & (1 << _LENGTH_BITS) - 1
        return np.right_shift(entries.T, _LENGTH_BITS, order="C")
