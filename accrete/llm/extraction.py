"""Main text extraction from web pages, using a recurrent network to classify blocks.

A page is a sequence of leaf blocks. Each block's features are the tags and names on its DOM path,
its hashed words and a few structural statistics. A bidirectional LSTM labels it using the whole
page as context. See Leonhardt, Anand and Khosla, "Boilerplate removal using a neural sequence
labeling model" (2020). The model is fitted on a bounded sample; extraction needs no shuffle.

A name's weight decays with its distance up the path. Each name also has separate features for
page-level containers (frames) and smaller sections (parts): "sidebar" on the body only means that
the page has a sidebar, while on a small element it identifies the sidebar itself.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from accrete.llm import lstm
from accrete.llm.batches import Words, parent_indices, sliced_udf
from accrete.llm.columns import sanitize_text
from accrete.llm.page_blocks import Block, Element, read_page
from accrete.llm.sampling import sample_by_hash

_MIN_PAGES_PER_NAME = 5
_STEM_LENGTH = 5
_DECAY_FACTOR = 0.85
# Each name has three features: on the block itself, an enclosing section, or a page container.
_OWN, _PART, _FRAME = _ROLES = range(3)
_WORD_BUCKETS = 256
_BORROWED_WORDS = 0.3
_NUM_SHAPE_FEATURES = 9
_NAME_FEATURE_OFFSET = _WORD_BUCKETS + _NUM_SHAPE_FEATURES
_HIDDEN_SIZE = 32
_PAGES_PER_BATCH = 32
_BLOCKS_PER_BATCH = 4096


@dataclass(frozen=True)
class BlockLabeller:
    """Block classifier. ``names`` maps each known tag and class word to its feature offset."""

    names: Mapping[str, int]
    weights: lstm.Weights

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, sample_pages: int = 3_200, epochs: int = 4
    ) -> BlockLabeller:
        """Train on up to ``sample_pages`` pages whose ``html`` marks main text with data-main="1"."""
        html_df = labelled_df.select(sanitize_text("html").alias("html"))
        sample = sample_by_hash(html_df, "html", sample_pages).toArrow()
        return cls._trained(sample["html"].to_pylist(), epochs)

    @classmethod
    def _trained(cls, html_pages: Sequence[str], epochs: int) -> BlockLabeller:
        pages = [
            (elements, blocks)
            for elements, blocks in map(read_page, html_pages)
            if blocks
        ]
        page_counts = Counter(
            name
            for elements, _ in pages
            for name in sorted(
                set().union(*(_with_stems(element.names) for element in elements))
            )
        )
        frequent_names = (
            name for name, count in page_counts.items() if count >= _MIN_PAGES_PER_NAME
        )
        name_offsets = {
            name: _NAME_FEATURE_OFFSET + len(_ROLES) * i
            for i, name in enumerate(frequent_names)
        }
        num_features = _NAME_FEATURE_OFFSET + len(_ROLES) * len(name_offsets)
        feature_lookup = _make_feature_lookup(name_offsets)

        # Batch pages of similar length together so that few time steps process only one page.
        sequences = sorted((_leaves(*page, feature_lookup) for page in pages), key=len)
        batches = []
        for start in range(0, len(sequences), _PAGES_PER_BATCH):
            leaves, lengths = _flatten_sequences(
                sequences[start : start + _PAGES_PER_BATCH]
            )
            labels = np.array([leaf.is_main for leaf in leaves], np.float32)
            features = _build_features(leaves, num_features)
            nonzero_indices = np.flatnonzero(features)
            batches.append(
                (nonzero_indices, features.take(nonzero_indices), lengths, labels)
            )

        rng = np.random.default_rng(0)

        def iter_training_batches() -> Iterator[tuple]:
            for _ in range(epochs):
                for batch_index in rng.permutation(len(batches)):
                    nonzero_indices, values, lengths, labels = batches[batch_index]
                    features = np.zeros((len(labels), num_features), np.float32)
                    features.put(nonzero_indices, values)
                    # Swap word features between random blocks so the model can't rely on words alone.
                    word_features = features[:, :_WORD_BUCKETS]
                    swap_rows = np.flatnonzero(
                        rng.random(len(labels)) < _BORROWED_WORDS
                    )
                    word_features[swap_rows] = word_features[rng.permutation(swap_rows)]
                    yield features, lengths, labels

        weights = lstm.initialize_weights(num_features, _HIDDEN_SIZE, rng)
        lstm.train(weights, iter_training_batches(), epochs * len(batches))
        return cls(name_offsets, weights)

    def main_text(self, html: Column | str) -> Column:
        """Extract a page's main content blocks in page order, one per line, without truncation.

        Character references are decoded, and whitespace within a block is collapsed to one space.
        A page that is null, empty or has no main text yields an empty string. Pages are classified
        independently, so duplicate rows and other columns do not affect the result.
        """
        name_offsets, weights = self.names, self.weights

        def extract_main_text(pages: pa.Array) -> pa.Array:
            feature_lookup = _make_feature_lookup(name_offsets)
            sequences = [
                _leaves(*read_page(page), feature_lookup) for page in pages.to_pylist()
            ]
            leaves, lengths = _flatten_sequences(sequences)
            main_blocks = [[] for _ in sequences]
            logits = _compute_logits(weights, leaves, lengths)
            for leaf, page_index, logit in zip(leaves, parent_indices(lengths), logits):
                if logit > 0:
                    main_blocks[page_index].append(leaf.text)
            return pa.array(map("\n".join, main_blocks), pa.string())

        return sliced_udf(extract_main_text, "string")(sanitize_text(html))


class _Leaf(NamedTuple):
    text: str
    path: dict[int, float]
    shape: tuple[float, ...]
    is_main: bool


def _with_stems(names: Collection[str]) -> list[str]:
    """Return the names plus prefix stems, which match compounds such as "commentlist"."""
    compounds = (name for name in names if len(name) > _STEM_LENGTH and name.isalpha())
    return [*names, *(f"{name[:_STEM_LENGTH]}-" for name in compounds)]


def _make_feature_lookup(name_offsets: Mapping[str, int]) -> Callable[..., list[int]]:
    """Build a lookup of feature offsets for known names, cached because sites reuse their names."""
    return cache(
        lambda *names: [
            name_offsets[name] for name in _with_stems(names) if name in name_offsets
        ]
    )


def _leaves(
    elements: list[Element], blocks: list[Block], feature_lookup: Callable
) -> list[_Leaf]:
    paths = {None: {}}
    total_prose = max(elements[0].prose, 1)
    for element in elements:
        path = {
            feature: weight * _DECAY_FACTOR
            for feature, weight in paths[element.parent].items()
        }
        # The frame weight grows with the element's share of the page's prose; a headline boosts it.
        frame_weight = (element.prose / total_prose) ** (
            0.5 if element.has_headline else 3
        )
        for offset in feature_lookup(*element.names):
            for feature, weight in (
                (offset + _PART, 1 - frame_weight),
                (offset + _FRAME, frame_weight),
            ):
                path[feature] = max(weight, path.get(feature, 0))
        paths[element] = path

    leaves, prev_depth = [], 0
    for block in blocks:
        element = block.element
        parent = element.parent or element
        shape_features = (
            min(prev_depth - block.shared_depth, 5) / 2,
            min(element.depth - block.shared_depth, 5) / 2,
            2 * block.linked / len(block.text),
            2 * parent.prose / total_prose,
            (parent.parent or parent).prose / total_prose,
            block.text[-1] in ".!?",
            len(element.names) == 1,
        )
        block_features = {
            offset + _OWN: 1
            for offset in feature_lookup(*element.names, *block.inline_names)
        }
        block_features |= {
            offset + _PART: 1 for offset in feature_lookup(*block.inline_names)
        }
        leaves.append(
            _Leaf(
                block.text,
                paths[element] | block_features,
                shape_features,
                block.is_main,
            )
        )
        prev_depth = element.depth
    return leaves


def _flatten_sequences(
    sequences: Sequence[list[_Leaf]],
) -> tuple[list[_Leaf], np.ndarray]:
    return [leaf for leaves in sequences for leaf in leaves], np.array(
        list(map(len, sequences))
    )


def _build_features(leaves: Sequence[_Leaf], num_features: int) -> np.ndarray:
    features = np.zeros((len(leaves), num_features), np.float32)
    paths = [leaf.path for leaf in leaves]
    indices = parent_indices(list(map(len, paths))), np.fromiter(
        chain.from_iterable(paths), np.int64
    )
    features[indices] = list(chain.from_iterable(path.values() for path in paths))

    words = Words(
        pc.ascii_lower(pa.array([leaf.text for leaf in leaves], pa.large_string()))
    )
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    buckets = (pd.util.hash_array(vocabulary, categorize=False) % _WORD_BUCKETS).astype(
        np.int64
    )
    leaf_indices = parent_indices(words.counts)
    word_features = np.bincount(
        leaf_indices * _WORD_BUCKETS + buckets[words.codes],
        1 / (words.counts[leaf_indices] + 2),
        len(leaves) * _WORD_BUCKETS,
    ).reshape(len(leaves), -1)

    length_and_bias = np.column_stack(
        [np.log1p(words.counts) / 2, np.ones(len(leaves))]
    )
    shape_features = np.array([leaf.shape for leaf in leaves])
    features[:, :_NAME_FEATURE_OFFSET] = np.concatenate(
        [word_features, shape_features, length_and_bias], axis=1
    )
    return features


def _compute_logits(
    weights: lstm.Weights, leaves: Sequence[_Leaf], lengths: np.ndarray
) -> list[float]:
    embeddings = np.empty((len(leaves), _HIDDEN_SIZE), np.float32)
    for start in range(0, len(leaves), _BLOCKS_PER_BATCH):
        batch = slice(start, start + _BLOCKS_PER_BATCH)
        embeddings[batch] = lstm.embed(
            weights, _build_features(leaves[batch], len(weights["embed"]))
        )
    return lstm.compute_logits(weights, embeddings, lengths).tolist()
