"""Exact substring deduplication across documents, using seed-and-extend matching.

Winnowing selects an anchor for every window of the threshold length. Documents are joined on their
anchors, and each match is extended word by word in both directions and kept if it is long enough.

Each anchor is joined only with its first occurrence in the corpus, so the number of seeds is linear
rather than quadratic in the number of documents sharing a passage. Two later occurrences may still
match each other beyond that first one, so windows left uncovered by a match become new seeds and go
through the same join. Each pass resolves the first window for every hash, so the result is exact,
and a third pass finds matches only when hashes collide.

Texts are compared in passages of bounded length, and only passages containing a seed are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from accrete.llm.anchors import extend, run_hashes, winnow, remove_spans, word_offsets
from accrete.llm.batches import (
    Words,
    limit_arrow_batch_size,
    offsets,
    parent_indices,
    concat_ranges,
    slice_record_batches,
    run_starts,
    to_batch,
)
from accrete.llm.columns import unwrap_columns, sanitize_text, wrap_columns
from accrete.sources.folders import materialize, scratch

# ``version`` is a hash of the text that distinguishes rows with the same id.
_TEXT_KEY = ["doc_id", "version"]
_PASSAGE_KEY = [*_TEXT_KEY, "block"]
_SOURCE_KEY = ["source_id", "source_version", "source_block"]
_SEED_SCHEMA = (
    "hash long, doc_id long, version long, block int, at int, first int, windows int"
)
_EXTENDED_SEED_SCHEMA = f"{_SEED_SCHEMA}, start int, end int, source_id long, source_version long, shift int"

# Each anchor's occurrences are salted across this many join keys, one per bit of a long.
_NUM_SALTS = 64

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class SubstringDedup:
    """Find spans of at least ``min_words`` words that also occur in a document with a smaller id.

    Input needs ``doc_id`` and ``text`` columns. Words are compared without normalization and
    indexed from 0. Null or empty texts have no words, and long texts are not truncated. Rows with a
    null id are excluded from matching. Rows with the same id are not deduplicated against each
    other, so duplicate rows get identical results and repetition within a single text is preserved.

    ``anchor_words`` and ``block_words`` affect only performance. Longer anchors are more numerous,
    but produce fewer spurious matches.
    """

    min_words: int = 50
    anchor_words: int = 20
    block_words: int = 512

    def __post_init__(self) -> None:
        if not 0 < self.anchor_words <= self.min_words or self.block_words < 1:
            raise ValueError(
                "Anchors and blocks need words, and anchors must fit the threshold"
            )

    def repeats(self, documents: DataFrame) -> DataFrame:
        """Return possibly overlapping matches that together cover every duplicated word.

        Words ``[start, end)`` of ``doc_id`` match those of ``source_id`` starting at
        ``source_start``. The source is the earliest document that contains the passage.
        """
        source_start = (col("start") + col("shift")).alias("source_start")
        return self._matches(documents).select(
            "doc_id", "start", "end", "source_id", source_start
        )

    def remove(self, documents: DataFrame) -> DataFrame:
        """Remove duplicate spans from each row's ``text``, matching against the original input.

        ``removed`` lists the maximal word spans removed, and ``n_removed`` counts their words;
        existing columns with these names are overwritten. Whitespace in the remaining text is
        preserved. Null texts and texts without duplicates are unchanged.
        """
        span = struct("start", "end")
        spans = _merge_spans(self._matches(documents), _TEXT_KEY)
        spans_by_text = spans.groupBy(_TEXT_KEY).agg(
            sort_array(collect_list(span)).alias("removed")
        )
        joined_df = wrap_columns(documents, **_text_key_columns()).join(
            spans_by_text, _TEXT_KEY, "left"
        )

        text = col("row.text")
        removed = coalesce("removed", array())
        deduped_text = arrow_udf(_remove_spans_batch, "string")(
            when(isnotnull("removed"), sanitize_text(text)), removed
        )
        n_removed = aggregate(
            removed, lit(0).cast("long"), lambda acc, x: acc + x.end - x.start
        )
        results = {
            "text": coalesce(deduped_text, text),
            "removed": removed,
            "n_removed": n_removed,
        }
        return unwrap_columns(joined_df.withColumns(results), *results)

    def _matches(self, documents: DataFrame) -> DataFrame:
        limit_arrow_batch_size(documents.sparkSession)
        texts = (
            wrap_columns(documents, **_text_key_columns(), text=sanitize_text("text"))
            .drop("row")
            .dropna()
        )
        with scratch(documents.sparkSession) as store:
            seeds = store(
                _with_first_occurrence(
                    store(texts.mapInArrow(self._anchors, _SEED_SCHEMA))
                )
            )
            candidates = texts.join(
                _collect_seed_blocks(seeds), _TEXT_KEY
            ).dropDuplicates(_TEXT_KEY)
            passage_schema = "doc_id long, version long, block int, passage string"
            passages = store(candidates.mapInArrow(self._passages, passage_schema))

            matches_by_pass = []
            while not (matches_by_pass and seeds.isEmpty()):
                extend_seeds = partial(self._extend, attempt=len(matches_by_pass) + 1)
                extended_df = store(
                    _with_passages(seeds, passages).mapInArrow(
                        extend_seeds, _EXTENDED_SEED_SCHEMA
                    )
                )
                matches_by_pass.append(extended_df.where(isnull("hash")))
                seeds = store(
                    _with_first_occurrence(extended_df.where(isnotnull("hash")))
                )
            alignment_key = [*_TEXT_KEY, "source_id", "source_version", "shift"]
            return materialize(
                _merge_spans(reduce(DataFrame.union, matches_by_pass), alignment_key)
            )

    def _anchors(self, batches: Batches) -> Batches:
        for batch in slice_record_batches(batches, "text"):
            anchors = winnow(Words(batch["text"]), self.anchor_words, self.min_words)
            text_keys = {name: batch[name].take(anchors.text) for name in _TEXT_KEY}
            yield to_batch(
                _SEED_SCHEMA,
                **text_keys,
                **anchors._asdict(),
                block=anchors.at // self.block_words,
            )

    def _first_word(self, block: np.ndarray) -> np.ndarray:
        """Return the index of the first word in each block's passage.

        A passage is a block padded with ``min_words`` words of context on each side.
        """
        return np.maximum(block * self.block_words - self.min_words, 0)

    def _passages(self, batches: Batches) -> Batches:
        for batch in slice_record_batches(batches, "text"):
            passages, block_lists = [], batch["blocks"]
            for text, block_list in zip(
                batch["text"].cast(pa.binary()).to_pylist(), block_lists
            ):
                starts = word_offsets(text)
                blocks = block_list.values.to_numpy().astype(np.int64)
                ends = starts.take(
                    (blocks + 1) * self.block_words + self.min_words, mode="clip"
                )
                bounds = zip(starts[self._first_word(blocks)], ends)
                passages += [text[start:end] for start, end in bounds]
            text_keys = batch.select(_TEXT_KEY).take(
                parent_indices(block_lists.value_lengths().to_numpy())
            )
            columns = [
                *text_keys.columns,
                block_lists.flatten(),
                pa.array(passages, pa.string()),
            ]
            yield pa.record_batch(columns, [*_PASSAGE_KEY, "passage"])

    def _extend(self, batches: Batches, attempt: int) -> Batches:
        """Yield matches of at least ``min_words`` and a new seed for each uncovered window."""
        for batch in slice_record_batches(batches, "passage"):
            pair_idx = parent_indices(batch["seeds"].value_lengths().to_numpy())
            position, first_window, num_windows, source_position = map(
                np.array, batch["seeds"].flatten().flatten()
            )
            keys = {
                name: batch[name].to_numpy()[pair_idx]
                for name in (*_PASSAGE_KEY, *_SOURCE_KEY)
            }
            words = Words(pa.concat_arrays([batch["passage"], batch["source_passage"]]))
            passage_starts = offsets(words.counts)
            offset = passage_starts[pair_idx] - self._first_word(keys["block"])
            source_offset = passage_starts[pair_idx + len(batch)] - self._first_word(
                keys["source_block"]
            )

            words_before, words_after = extend(
                words, offset + position, source_offset + source_position
            )
            start = position - words_before
            end = position + words_after
            is_duplicate = (end - start >= self.min_words) & (
                keys["source_id"] < keys["doc_id"]
            )
            shift = source_position - position
            is_new_match = run_starts(pair_idx) | run_starts(start) | run_starts(shift)
            matches = to_batch(
                _EXTENDED_SEED_SCHEMA, **keys, start=start, end=end, shift=shift
            )
            yield matches.filter(is_duplicate & is_new_match)

            seed_idx, window_start = parent_indices(num_windows), concat_ranges(
                first_window, num_windows
            )
            is_uncovered = (window_start < start[seed_idx]) | (
                window_start + self.min_words > end[seed_idx]
            )
            seed_idx, window_start = seed_idx[is_uncovered], window_start[is_uncovered]
            yield to_batch(
                _EXTENDED_SEED_SCHEMA,
                **{name: keys[name][seed_idx] for name in _PASSAGE_KEY},
                hash=run_hashes(words, self.min_words, attempt)[
                    offset[seed_idx] + window_start
                ],
                at=window_start,
                first=window_start,
                windows=np.ones_like(window_start),
            )


def _text_key_columns() -> dict[str, Column]:
    return {"doc_id": col("doc_id").cast("long"), "version": xxhash64("text")}


def _salt() -> Column:
    return pmod(F.hash(*_PASSAGE_KEY), lit(_NUM_SALTS)).alias("salt")


def _with_first_occurrence(seeds: DataFrame) -> DataFrame:
    """Join each seed shared by multiple documents to the first occurrence of its hash."""
    location = struct(*_PASSAGE_KEY, "at")
    salts = sequence(lit(0), lit(_NUM_SALTS - 1))
    salt_bit = call_function("shiftleft", lit(1).cast("long"), _salt())
    salts_in_use = F.filter(salts, lambda salt: bit_get("salts", salt) == 1)
    sources = (
        seeds.groupBy("hash")
        .agg(F.min(location), F.max("doc_id"), bit_or(salt_bit))
        .toDF("hash", "source", "last_id", "salts")
        .where(col("source.doc_id") < col("last_id"))
        .select("hash", explode(salts_in_use).alias("salt"), "source")
    )
    seed_columns = [*_PASSAGE_KEY, "at", "first", "windows"]
    return (
        seeds.select("hash", _salt(), *seed_columns)
        .join(sources, ["hash", "salt"])
        .where(location != col("source"))
        .select(*seed_columns, "source.*")
        .toDF(*seed_columns, *_SOURCE_KEY, "source_at")
    )


def _collect_seed_blocks(seeds: DataFrame) -> DataFrame:
    """Collect the ``blocks`` of each text that contain a seed or a seed's source."""
    seed_blocks = seeds.select(_PASSAGE_KEY).union(seeds.select(_SOURCE_KEY))
    return seed_blocks.groupBy(_TEXT_KEY).agg(collect_set("block").alias("blocks"))


def _with_passages(seeds: DataFrame, passages: DataFrame) -> DataFrame:
    """Group ``seeds`` by passage pair and join both passages, salting the source to limit skew."""
    sorted_seeds = sort_array(
        collect_set(struct("at", "first", "windows", "source_at"))
    )
    pairs = seeds.groupBy(*_PASSAGE_KEY, *_SOURCE_KEY).agg(sorted_seeds.alias("seeds"))
    salted_keys = seeds.select(*_SOURCE_KEY, _salt()).distinct()
    sources = salted_keys.join(
        passages.toDF(*_SOURCE_KEY, "source_passage"), _SOURCE_KEY
    )
    return (
        pairs.join(passages, _PASSAGE_KEY)
        .select("*", _salt())
        .join(sources, [*_SOURCE_KEY, "salt"])
    )


def _merge_spans(spans: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge adjacent or overlapping spans per group. Each group is limited to one text's spans."""
    window = Window.partitionBy(*by).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.select(*by, "start", "end")
        .distinct()
        .withColumn("after_gap", col("start") > previous_max_end)
        .withColumn("stretch", count_if("after_gap").over(window))
        .groupBy(*by, "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("stretch")
    )


def _remove_spans_batch(texts: pa.Array, removed: pa.Array) -> pa.Array:
    deduped_texts = [
        text and remove_spans(text, ((span["start"], span["end"]) for span in spans))
        for text, spans in zip(texts.cast(pa.binary()).to_pylist(), removed.to_pylist())
    ]
    return pa.array(deduped_texts, pa.string())
