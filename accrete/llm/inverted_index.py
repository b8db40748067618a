"""An inverted index over a block of search items, and heaps that track their top-k documents."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappush, heappushpop
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from accrete.llm.batches import (
    Words,
    offsets,
    parent_indices,
    pack,
    concat_ranges,
    run_starts,
    totals,
    unpack,
)

# Byte translation table that lowercases A-Z and maps non-alphanumeric ASCII to a space.
_TERM_BYTES = np.frombuffer(
    bytes(
        byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
    ).lower(),
    np.uint8,
)
_CELLS_PER_BATCH = 1 << 20
_MAX_ID = np.iinfo(np.int64).max


def extract_terms(texts: pa.Array) -> Words:
    """Tokenize texts into runs of ASCII alphanumeric and non-ASCII characters, lowercasing A-Z."""
    data, lengths = unpack(texts, np.uint8)
    return Words(pack(_TERM_BYTES[data], lengths).view(pa.string()))


class TermCounts(NamedTuple):
    """Sparse term frequencies: each text's distinct term ids, their counts, and how many it has."""

    terms: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, words: Words, vocabulary: pd.Index) -> TermCounts:
        term_ids = vocabulary.get_indexer(
            words.vocabulary.to_numpy(zero_copy_only=False)
        )[words.codes]
        flat_indices = (parent_indices(words.counts) * len(vocabulary) + term_ids)[
            term_ids >= 0
        ]
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        text_indices, terms = np.divmod(flat_indices, len(vocabulary))
        return cls(
            terms, counts, np.bincount(text_indices, minlength=len(words.counts))
        )


class InvertedIndex(NamedTuple):
    """Posting lists: ``starts`` has each term's offset into ``items`` and frequency ``repeats``."""

    item_ids: pa.Array
    terms: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, item_ids: pa.Array, texts: pa.Array) -> InvertedIndex:
        words = extract_terms(texts)
        terms = words.vocabulary.to_numpy(zero_copy_only=False)
        term_counts = TermCounts.of(words, pd.Index(terms, object))
        term_order = np.argsort(term_counts.terms, kind="stable")
        starts = offsets(np.bincount(term_counts.terms, minlength=len(terms)))
        return cls(
            item_ids,
            terms,
            starts,
            parent_indices(term_counts.sizes)[term_order],
            term_counts.counts[term_order],
        )

    def scores(
        self, term_counts: TermCounts, term_scores: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Score each document against each item by summing its scores for the item's terms.

        Yields a document slice and its document-by-item score matrix, in batches to bound memory.
        """
        item_count = len(self.item_ids)
        doc_offsets = offsets(term_counts.sizes)
        fan_out = self.starts[term_counts.terms + 1] - self.starts[term_counts.terms]
        batch_ids = (
            offsets(totals(fan_out, term_counts.sizes) + item_count)[:-1]
            // _CELLS_PER_BATCH
        )
        for start, stop in pairwise(
            [*np.flatnonzero(run_starts(batch_ids)).tolist(), len(batch_ids)]
        ):
            term_slice = slice(doc_offsets[start], doc_offsets[stop])
            postings = concat_ranges(
                self.starts[term_counts.terms[term_slice]], fan_out[term_slice]
            )
            row_offsets = np.repeat(
                parent_indices(term_counts.sizes[start:stop]) * item_count,
                fan_out[term_slice],
            )
            scores = np.zeros((stop - start) * item_count, np.int64)
            contributions = (
                np.repeat(term_scores[term_slice], fan_out[term_slice])
                * self.repeats[postings]
            )
            np.add.at(scores, row_offsets + self.items[postings], contributions)
            yield slice(start, stop), scores.reshape(-1, item_count)


class TopDocumentHeaps:
    """One min-heap per item, holding up to ``size`` documents with the highest positive scores."""

    def __init__(self, item_ids: pa.Array, size: int):
        self._item_ids, self._size = item_ids, size
        self._heaps = [[] for _ in range(len(item_ids))]
        self._worst_score = np.ones(len(item_ids), np.int64)
        self._worst_id = np.full(len(item_ids), _MAX_ID)

    def offer(self, doc_ids: pa.Array, scores: np.ndarray) -> None:
        """Update the heaps, looping over only the few scores that can displace a heap's minimum."""
        ids = doc_ids.fill_null(_MAX_ID).to_numpy()
        has_id = np.array(doc_ids.is_valid())
        wins_tie = ids[:, None] <= self._worst_id
        rows, items = np.nonzero(scores + wins_tie > self._worst_score)
        entries = zip(
            scores[rows, items].tolist(), (~ids[rows]).tolist(), has_id[rows].tolist()
        )
        for item, entry in zip(items.tolist(), entries):
            heap = self._heaps[item]
            (heappush if len(heap) < self._size else heappushpop)(heap, entry)
        for item in np.unique(items).tolist():
            if len(heap := self._heaps[item]) == self._size:
                self._worst_score[item], self._worst_id[item] = heap[0][0], ~heap[0][1]

    def to_batch(self) -> pa.RecordBatch:
        entries = [entry for heap in self._heaps for entry in heap]
        doc_ids = [
            ~inverted_id if has_id else None for _, inverted_id, has_id in entries
        ]
        return pa.record_batch(
            {
                "item_id": self._item_ids.take(
                    parent_indices(list(map(len, self._heaps)))
                ),
                "doc_id": pa.array(doc_ids, pa.int64()),
                "score": pa.array([score for score, *_ in entries], pa.int64()),
            }
        )
