"""A word-level cache of token ids, so that repeated words are tokenized only once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from string import ascii_letters

import numpy as np
import pyarrow as pa

from accrete.llm.batches import offsets, concat_ranges, totals, unpack

ID_TYPE = "<u4"

# The concatenated token ids of several words or texts, and the token count of each.
Encoded = tuple[np.ndarray, np.ndarray]

_SLOT_BITS = 21
_MAX_WORDS = 3 << _SLOT_BITS - 2
_WORDS_AT_ONCE = 1 << 15
_KEY_BYTES = 24
_KEY_MASKS = (np.tri(_KEY_BYTES, k=-1, dtype=np.uint8) * 255).view("<u8")
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)

_BLANK, _AFTER_WORD, _LETTER = (
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (" \n", ' \n.,;:!?)"#$%&*', ascii_letters)
)


class WordCache:
    """Encodes texts word by word, calling ``encode_words`` only on cache misses.

    Words are looked up in batches, by their exact bytes, in a 64 MB hash table that is cleared
    when full. Words too long for a key are never cached and are encoded every time.
    """

    def __init__(self, encode_words: Callable[[Sequence[str]], Encoded]):
        self._encode_words = encode_words
        self._forget()

    def __call__(self, texts: pa.Array) -> Encoded:
        if self._encoded_words >= _MAX_WORDS:
            self._forget()
        data, text_lengths = unpack(texts, np.uint8)
        boundaries = _word_boundaries(data, text_lengths)
        slots = self._slots(data, boundaries)
        spans = self._spans.take(slots, axis=0)

        misses = np.flatnonzero((spans[:, 0] < 0) | (slots < 0))
        if len(misses):
            dedup_keys = np.where(slots[misses] < 0, ~misses, slots[misses])
            new_slots, first_idx, inverse = np.unique(
                dedup_keys, return_index=True, return_inverse=True
            )
            new_spans = self._encode(data, boundaries, misses[first_idx])
            self._spans[new_slots[new_slots >= 0]] = new_spans[new_slots >= 0]
            spans[misses] = new_spans[inverse]

        starts, counts = spans.T
        words_per_text = np.diff(np.searchsorted(boundaries, offsets(text_lengths)))
        return self._ids.take(concat_ranges(starts, counts)), totals(
            counts, words_per_text
        )

    def _forget(self) -> None:
        self._keys = np.zeros((1 << _SLOT_BITS, len(_HASH_MULTIPLIERS)), "<u8")
        self._spans = np.full((1 << _SLOT_BITS, 2), -1, np.int32)
        self._ids = np.empty(0, ID_TYPE)
        self._taken_slots = self._encoded_words = 0

    def _encode(
        self, data: np.ndarray, boundaries: np.ndarray, word_idx: np.ndarray
    ) -> np.ndarray:
        """Encode the selected words, store their token ids, and return (start, count) per word."""
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(boundaries) - 1, buffers
        ).take(word_idx)
        ids, counts = self._encode_words(words.to_numpy(zero_copy_only=False).tolist())
        starts = len(self._ids) + offsets(counts)[:-1]
        self._ids = np.append(self._ids, ids.astype(ID_TYPE))
        self._encoded_words += max(len(word_idx), len(ids) // 8)
        return np.column_stack([starts, counts])

    def _slots(self, data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Return each word's hash table slot, or -1 if it is too long or the table is full."""
        padded = np.append(data, np.zeros(_KEY_BYTES, np.uint8))
        windows = np.ndarray(len(data), f"V{_KEY_BYTES}", padded, strides=(1,))
        lengths = np.diff(boundaries)
        slots = np.full(len(lengths), -1)
        cacheable_idx = np.flatnonzero(lengths < _KEY_BYTES)
        for start in range(0, len(cacheable_idx), _WORDS_AT_ONCE):
            if self._taken_slots >= _MAX_WORDS:
                break
            word_idx = cacheable_idx[start : start + _WORDS_AT_ONCE]
            keys = windows[boundaries[word_idx]].view("<u8").reshape(len(word_idx), -1)
            keys &= _KEY_MASKS.take(lengths[word_idx], axis=0)
            keys.view(np.uint8)[:, -1] = lengths[word_idx]
            slots[word_idx] = self._probe(keys)
        return slots

    def _probe(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing, inserting missing keys into free slots."""
        slots = (keys @ _HASH_MULTIPLIERS >> 64 - _SLOT_BITS).view(np.int64)
        pending = np.flatnonzero(self._differ(slots, keys))
        while len(pending):
            to_insert = pending[self._keys[slots[pending], -1] == 0]
            free_slots, first_idx = np.unique(slots[to_insert], return_index=True)
            self._keys[free_slots] = keys[to_insert[first_idx]]
            self._taken_slots += len(free_slots)
            pending = pending[self._differ(slots[pending], keys[pending])]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return slots

    def _differ(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        first, second, third = (self._keys.take(slots, axis=0) ^ keys).T
        return first | second | third != 0


def _word_boundaries(data: np.ndarray, text_lengths: np.ndarray) -> np.ndarray:
    """Return the text boundaries and the offsets where byte-level pre-tokenizers always split.

    Splits fall between a letter and punctuation, and before a space or newline that is not
    preceded by whitespace.
    """
    ends = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(_AFTER_WORD.tobytes()), bool)
    )
    prev1, prev2, prev3 = (
        data.take(ends - lookback, mode="clip") for lookback in (1, 2, 3)
    )
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three with E1, E2 or E3.
    follows_non_space = (
        (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[ends] = (
        _LETTER.take(prev1) | _BLANK.take(data[ends]) & follows_non_space
    )
    is_boundary[offsets(text_lengths)] = True
    return np.flatnonzero(is_boundary)
