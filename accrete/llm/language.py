"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. All filters use the same hash functions and are
stored side by side, one bit per language in each cell, so the AND of an n-gram's cells is a bitmask
of the languages that contain it. A text is scored by counting each language's hits over its
n-grams. Fuller filters have higher false positive rates, so the counts are corrected for that.

N-grams are sequences of one to five characters within a lowercased alphabetic word, padded with a
boundary marker at each end.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_distinct,
    desc,
    explode,
    expr,
    get,
    greatest,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from accrete.functions.planning import array_literal
from accrete.llm.batches import (
    Words,
    limit_arrow_batch_size,
    offsets,
    parent_indices,
    slice_record_batches,
    mix_hash64,
    sliced_udf,
    totals,
)
from accrete.llm.columns import unwrap_columns, sanitize_text, wrap_columns
from accrete.sources.folders import scratch

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# A text's n-grams use nearly 100 times as much memory as the text itself.
_SLICE_BYTES = 1 << 20
_STRETCH = 1 << 20
_MAX_NGRAM_LENGTH = 5
_NUM_HASHES = 3
_CELL_BITS = 21
_NUM_CELLS = 1 << _CELL_BITS
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class LanguageBloomFilters:
    """The fitted ``languages``, most frequent first, and their Bloom filters.

    ``cells[n // 8]`` stores the filter for language n in bit ``n % 8``: 2 MB per eight languages.
    """

    languages: tuple[str, ...]
    cells: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        documents_per_language: int = 5_000,
        min_frequency: float = 2e-7,
        min_share: float = 0.2,
    ) -> LanguageBloomFilters:
        """Fit on ``text`` and ``lang``, sampling up to about ``documents_per_language`` texts each.

        Duplicate texts and rows missing a text or language are ignored. An n-gram is added to a
        language's filter if its relative frequency is at least ``min_frequency`` and at least
        ``min_share`` times that in any other language. The latter excludes foreign quotations.
        """
        texts_df = labelled_df.select(
            sanitize_text("text").alias("text"), col("lang").cast("string")
        )
        texts_df = texts_df.where((col("lang") != UNDETERMINED) & (col("text") != ""))
        text_counts_df = texts_df.groupBy("lang").agg(
            count_distinct(xxhash64("text")).alias("texts")
        )
        text_counts = dict(
            text_counts_df.orderBy(desc("texts"), "lang")
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(text_counts) > MAX_LANGUAGES:
            raise ValueError(f"There are more than {MAX_LANGUAGES} languages")

        lang_id = (
            array_position(array_literal(text_counts, "string"), col("lang")) - 1
        ).cast("int")
        bucket = pmod(
            xxhash64("text"), get(array_literal(text_counts.values(), "long"), lang_id)
        )
        sampled_df = texts_df.where(bucket < documents_per_language)
        training_df = sampled_df.select("text", lang_id.alias("language"))
        limit_arrow_batch_size(labelled_df.sparkSession)
        with scratch(labelled_df.sparkSession) as store:
            ngrams_df = store(
                training_df.distinct()
                .mapInArrow(_count_ngrams, "ngram long, uses long, language int")
                .groupBy("ngram", "language")
                .agg(F.sum("uses").alias("uses"))
            )
            ngram_totals = dict(ngrams_df.groupBy("language").sum("uses").collect())
            totals_array = array_literal(
                (ngram_totals.get(n, 1) for n in range(len(text_counts))), "long"
            )
            frequency = col("uses") / get(totals_array, col("language"))
            max_frequency = F.max(frequency).over(Window.partitionBy("ngram"))
            threshold = greatest(min_share * max_frequency, lit(min_frequency))
            members_df = ngrams_df.withColumn(
                "is_member", frequency >= threshold
            ).where("is_member")
            return cls(
                tuple(text_counts), _build_bloom_filters(members_df, len(text_counts))
            )

    def false_positive_rates(self) -> np.ndarray:
        fill_ratios = [
            np.mean(self.cells[n // 8] >> n % 8 & 1) for n in range(len(self.languages))
        ]
        return np.array(fill_ratios) ** _NUM_HASHES

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score`` columns, replacing any with the same names.

        Each ``text`` is classified as a whole. Very long texts are processed in chunks and use a
        few times their size in memory. The score, from 0 to 1, is the fraction of n-grams found in
        the language's filter, corrected for false positives. Ties go to the more frequent language.
        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model
        has no languages.
        """
        model = (self.languages, self.cells, self.false_positive_rates())

        def identify_language(texts: pa.Array) -> pa.Array:
            return _predict(texts, *model)

        result_type = "struct<lang_pred: string, score: double>"
        predict_udf = sliced_udf(identify_language, result_type, _SLICE_BYTES)
        # Mark the UDF nondeterministic so that predicate pushdown does not evaluate it twice.
        predictions_df = wrap_columns(
            documents, found=predict_udf.asNondeterministic()(sanitize_text("text"))
        )
        return unwrap_columns(
            predictions_df.select("row", "found.*"), "lang_pred", "score"
        )

    def keep_identified(
        self, documents: DataFrame, min_score: float = 0.3
    ) -> DataFrame:
        """Return the rows in a known language, unchanged, or all rows if the model is empty."""
        if not self.languages:
            return documents
        identified_df = self.identify(wrap_columns(documents, text=col("text")))
        is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
        return unwrap_columns(identified_df.where(is_known))


def _predict(
    texts: pa.Array,
    languages: Sequence[str],
    cells: np.ndarray,
    false_positive_rates: np.ndarray,
) -> pa.Array:
    """Predict languages by looking up each distinct word once and summing the hits per text."""
    words = Words(texts)
    ngram_counts = np.zeros(len(texts))
    hits = np.zeros((len(languages), len(texts)))
    for hashes, ngrams_per_word in _hash_ngrams(words.vocabulary):
        ngram_counts += totals(ngrams_per_word[words.codes], words.counts)
        cell_indices = [
            (hashes >> n * _CELL_BITS & _NUM_CELLS - 1).view(np.int64)
            for n in range(_NUM_HASHES)
        ]
        for lang_id in range(len(languages)):
            plane, bit = divmod(lang_id, 8)
            if bit == 0:
                masks = np.bitwise_and.reduce(
                    list(map(cells[plane].take, cell_indices))
                )
            hits[lang_id] += totals(
                totals(masks >> bit & 1, ngrams_per_word)[words.codes], words.counts
            )

    scores = np.zeros((max(len(languages), 1), len(texts)))
    fp_rates = false_positive_rates[:, None]
    scores[: len(hits)] = (
        (hits / np.maximum(ngram_counts, 1) - fp_rates) / (1 - fp_rates)
    ).clip(0, 1)
    best_lang_ids = np.where(ngram_counts > 0, scores.argmax(axis=0), len(languages))
    labels = pa.array([*languages, UNDETERMINED]).take(best_lang_ids)
    return pa.StructArray.from_arrays(
        [labels, scores.max(axis=0)], ["lang_pred", "score"]
    )


def _hash_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram hashes in word order, along with the number of n-grams per word.

    Characters are processed in chunks to bound memory usage regardless of word length.
    """
    words = pc.utf8_lower(words)
    joined = " ".join(
        ["", *words.to_numpy(zero_copy_only=False), " " * _MAX_NGRAM_LENGTH]
    )
    word_offsets = offsets(pc.utf8_length(words).to_numpy() + 1)
    for start in range(0, word_offsets[-1] + 1, _STRETCH):
        chunk = joined[start : start + _STRETCH + _MAX_NGRAM_LENGTH + 1]
        yield _hash_chunk_ngrams(
            chunk, np.diff(word_offsets.clip(start, start + _STRETCH))
        )


def _hash_chunk_ngrams(
    stretch: str, starts_per_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer(stretch.encode("utf-32-le"), np.uint32)
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    letter_lookup = np.zeros(unique_code_points[-1] + 1, np.uint64)
    letter_lookup[unique_code_points] = [
        cp * chr(cp).isalpha() for cp in unique_code_points.tolist()
    ]
    characters = letter_lookup.take(code_points)
    is_letter = characters > 0

    num_starts = len(code_points) - _MAX_NGRAM_LENGTH - 1
    hashes = np.empty((num_starts, _MAX_NGRAM_LENGTH), np.uint64)
    is_ngram = np.empty(hashes.shape, bool)
    rolling_hash = np.ones(num_starts, np.uint64)
    for offset in range(_MAX_NGRAM_LENGTH):
        rolling_hash = (
            rolling_hash * _HASH_MULTIPLIER + characters[offset : offset + num_starts]
        )
        hashes[:, offset] = rolling_hash
    # A valid n-gram contains a letter and has word boundary markers only at its ends.
    is_ngram[:, 0] = is_letter[:num_starts]
    is_ngram[:, 1] = is_letter[:num_starts] | is_letter[1 : num_starts + 1]
    is_within_word = np.ones(num_starts, bool)
    for offset in range(2, _MAX_NGRAM_LENGTH):
        is_within_word &= is_letter[offset - 1 : offset - 1 + num_starts]
        is_ngram[:, offset] = is_within_word
    return mix_hash64(hashes[is_ngram]), totals(
        is_ngram.ravel(), starts_per_word * _MAX_NGRAM_LENGTH
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang_id in batch["language"].unique():
            lang_batch = batch.filter(pc.equal(batch["language"], lang_id))
            partial_counts = []
            for batch_slice in slice_record_batches([lang_batch], "text", _SLICE_BYTES):
                words = Words(batch_slice["text"])
                word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
                for hashes, ngrams_per_word in _hash_ngrams(words.vocabulary):
                    columns = {
                        "ngram": hashes.view(np.int64),
                        "uses": word_counts[parent_indices(ngrams_per_word)],
                    }
                    partial_counts.append(_summed(pa.table(columns)))
            ngrams = _summed(pa.concat_tables(partial_counts))
            lang_ids = pa.repeat(lang_id, len(ngrams))
            yield from ngrams.append_column("language", lang_ids).to_batches()


def _summed(ngrams: pa.Table) -> pa.Table:
    aggregated = ngrams.group_by("ngram", use_threads=False).aggregate(
        [("uses", "sum")]
    )
    return aggregated.rename_columns(["ngram", "uses"])


def _build_bloom_filters(members_df: DataFrame, language_count: int) -> np.ndarray:
    """Set each n-gram's filter bits in Spark, so the data collected is bounded by filter size."""
    cells = [
        shiftrightunsigned("ngram", n * _CELL_BITS).bitwiseAND(_NUM_CELLS - 1)
        for n in range(_NUM_HASHES)
    ]
    bits_df = members_df.select(
        "language", explode(array(*cells)).alias("cell")
    ).selectExpr(f"(language DIV 8 * {_NUM_CELLS} + cell) * 8 + language % 8 AS bit")
    packed_df = bits_df.groupBy(expr("bit DIV 64")).agg(
        expr("bit_or(shiftleft(1L, int(bit % 64)))")
    )
    indices, values = (column.to_numpy() for column in packed_df.toArrow())
    filters = np.zeros(-(-language_count // 8) * _NUM_CELLS // 8, "<i8")
    filters[indices] = values
    return filters.view(np.uint8).reshape(-1, _NUM_CELLS)
