"""BM25 ranking of a corpus against a set of query items, using reverse search.

The queries are indexed instead of the corpus, so the corpus is never shuffled. An inverted index of
the query terms is broadcast, each task streams its documents' term counts through it while keeping
a top-k heap per query, and the heaps are then merged. Query sets too large for one broadcast are
split into blocks, with one corpus scan per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import floor, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    row_number,
)

from accrete.llm.batches import limit_arrow_batch_size, offsets, slice_record_batches
from accrete.llm.columns import sanitize_text
from accrete.llm.inverted_index import (
    TopDocumentHeaps,
    InvertedIndex,
    TermCounts,
    extract_terms,
)
from accrete.operators.keyed import deduplicate
from accrete.operators.ordering import with_exclusive_prefix_sum
from accrete.operators.skew import shuffle_partition_count
from accrete.sources.folders import materialize, scratch

# Bytes per heap entry, counted toward the block size in addition to each query's text.
_ENTRY_BYTES = 16


@dataclass(frozen=True)
class BM25Search:
    """BM25 search using fixed-point arithmetic, so scores do not depend on summation order.

    ``k1_tenths`` and ``b_percent`` are the standard k1 and b parameters. IDF weights are in
    thousandths and term frequency saturation in millionths, both rounded down. Each broadcast
    index covers at most ``block_bytes`` of queries plus one additional query.
    """

    results: int = 10
    k1_tenths: int = 8
    b_percent: int = 75
    block_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if self.results < 1 or self.block_bytes < 1:
            raise ValueError("There must be room for a result and for an item")

    def search(self, queries: DataFrame, documents: DataFrame) -> DataFrame:
        """Return each query's top matches: ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``.

        Queries need ``item_id`` and ``text``, and documents need ``doc_id`` and ``text``; other
        columns are ignored. Texts are never truncated. Only positive scores are returned, so null
        or empty texts never match, and an empty input produces no rows. Ties are broken by
        ascending ``doc_id``, nulls last. Documents are not deduplicated. Queries are deduplicated
        by ID, including null, keeping the text that sorts first.
        """
        limit_arrow_batch_size(documents.sparkSession)
        corpus_df = documents.select(
            col("doc_id").cast("long"), sanitize_text("text").alias("text")
        )
        queries = deduplicate(
            queries.select(col("item_id").cast("long"), "text"), ["item_id"]
        )
        empty_df = queries.limit(0).selectExpr(
            "item_id", "0 AS rank", "0L AS doc_id", "0L AS score"
        )
        with scratch(documents.sparkSession) as store:
            blocks_df = store(
                self._in_blocks(queries.withColumn("text", sanitize_text("text")))
            )
            block_results = [
                self._search_block(
                    blocks_df.where(col("block") == block_id).toArrow(), corpus_df
                )
                for (block_id,) in blocks_df.select("block").distinct().collect()
            ]
        return reduce(DataFrame.union, block_results, empty_df)

    def _in_blocks(self, queries: DataFrame) -> DataFrame:
        query_bytes = octet_length("text").cast("long") + self.results * _ENTRY_BYTES
        bucket = pmod(F.hash("item_id"), lit(shuffle_partition_count(queries)))
        offsets_df = with_exclusive_prefix_sum(
            queries, "before", query_bytes, ["item_id"], bucket
        )
        return offsets_df.selectExpr(
            "item_id", "text", f"before DIV {self.block_bytes} AS block"
        )

    def _search_block(self, queries: pa.Table, corpus_df: DataFrame) -> DataFrame:
        spark = corpus_df.sparkSession
        index = InvertedIndex.of(
            queries["item_id"].combine_chunks(), queries["text"].combine_chunks()
        )
        # Broadcast a plain tuple so executors can deserialize it without this package.
        broadcast_index = spark.sparkContext.broadcast(tuple(index))
        try:
            with scratch(spark) as store:
                term_counts_df = store(_count_terms(corpus_df, broadcast_index))
                candidates_df = self._fill_heaps(
                    term_counts_df, broadcast_index, len(index.terms)
                )
                # Each query has a heap in every task, so merge them in salted groups first.
                salt = pmod(F.hash("doc_id"), lit(shuffle_partition_count(corpus_df)))
                return materialize(self._best(self._best(candidates_df, salt)))
        finally:
            broadcast_index.destroy()

    def _fill_heaps(
        self, term_counts_df: DataFrame, broadcast_index: Broadcast, vocab_size: int
    ) -> DataFrame:
        """Return each task's top documents per query, scored using corpus-wide statistics."""
        doc_count, total_length = term_counts_df.agg(
            count("*"), F.sum("length")
        ).first()
        term_ids, doc_freqs = (
            term_counts_df.select(explode("terms")).groupBy("col").count().toArrow()
        )
        idf = np.zeros(vocab_size, np.int64)
        idf[term_ids.to_numpy()] = [
            floor(1000 * log((2 * doc_count + 2) / (2 * doc_freq + 1)))
            for doc_freq in doc_freqs.to_pylist()
        ]

        def score_terms(tf: TermCounts, lengths: list[int]) -> np.ndarray:
            # Use Python integers because document length times corpus size can overflow 64 bits.
            relative_lengths = [
                self.b_percent * length * doc_count // total_length
                for length in lengths
            ]
            norms = np.repeat(
                100 - self.b_percent + np.array(relative_lengths, np.int64), tf.sizes
            )
            saturation = (
                10**9 * tf.counts // (1000 * tf.counts + self.k1_tenths * norms)
            )
            return idf[tf.terms] * saturation

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            index = InvertedIndex(*broadcast_index.value)
            heaps = TopDocumentHeaps(index.item_ids, self.results)
            for batch in batches:
                list_columns = batch["terms"], batch["counts"]
                arrays = (
                    *(values.flatten() for values in list_columns),
                    list_columns[0].value_lengths(),
                )
                tf = TermCounts(*(np.array(array, np.int64) for array in arrays))
                for doc_slice, scores in index.scores(
                    tf, score_terms(tf, batch["length"].to_pylist())
                ):
                    heaps.offer(batch["doc_id"][doc_slice], scores)
            yield heaps.to_batch()

        return term_counts_df.mapInArrow(
            score_partition, "item_id long, doc_id long, score long"
        )

    def _best(self, candidates_df: DataFrame, *partition_cols: Column) -> DataFrame:
        window = Window.partitionBy("item_id", *partition_cols)
        rank = row_number().over(
            window.orderBy(desc("score"), asc_nulls_last("doc_id"))
        )
        ranked_df = candidates_df.select(
            "item_id", rank.alias("rank"), "doc_id", "score"
        )
        return ranked_df.where(col("rank") <= self.results)


def _count_terms(corpus_df: DataFrame, broadcast_index: Broadcast) -> DataFrame:
    """Return ``length``, indexed ``terms`` and their ``counts`` for each document with any term."""

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary = pd.Index(InvertedIndex(*broadcast_index.value).terms, object)
        for batch in slice_record_batches(batches, "text"):
            words = extract_terms(batch["text"])
            tf = TermCounts.of(words, vocabulary)
            terms, counts = (
                pa.ListArray.from_arrays(offsets(tf.sizes), values.astype(np.int32))
                for values in (tf.terms, tf.counts)
            )
            columns = dict(
                doc_id=batch["doc_id"], length=words.counts, terms=terms, counts=counts
            )
            yield pa.record_batch(columns).filter(words.counts > 0)

    return corpus_df.mapInArrow(
        count_partition_terms,
        "doc_id long, length long, terms array<int>, counts array<int>",
    )
