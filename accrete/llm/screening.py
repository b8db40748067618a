"""First pass of the Jaccard similarity join, which identifies documents that cannot have a match.

Two sets differ in every segment where their subsets differ. A set can therefore be pruned if it has
more unshared segments than a match could differ in. This is the only step that processes the
signatures of all documents, so they are shuffled as packed binary values in bounded-size buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    expr,
    isnotnull,
    monotonically_increasing_id,
    octet_length,
)

from accrete.llm.batches import pack, slice_record_batches, run_starts, to_batch, unpack
from accrete.llm.segments import Segments
from accrete.operators.skew import shuffle_partition_count
from accrete.sources.folders import materialize, scratch

_SLICE_BYTES = 4 << 20
_TEXT_BYTES_PER_BUCKET = 16 << 20
_MIN_BUCKETS = 256
_NUM_DEPTHS = 8
_NO_ENTRY = -1

_SHARED_COUNT_SCHEMA = "entry long, shared long"
_SIGNATURE_SCHEMA = """doc_id long, text_key binary, n_shingles long, entry long, spare long,
    bucket int, signatures binary, entries binary"""


def screen_candidates(
    texts: DataFrame, segment_texts: Callable[[pa.Array], Segments]
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_key``, ``n_shingles`` and ``may_link`` candidate flag."""
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(_MIN_BUCKETS, text_bytes // _TEXT_BYTES_PER_BUCKET)

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_record_batches(batches, "text", _SLICE_BYTES):
            yield from _compute_slice_signatures(
                batch, segment_texts(batch["text"]), num_buckets
            )

    with scratch(texts.sparkSession) as store:
        indexed_df = texts.withColumn("row", monotonically_increasing_id())
        signatures_df = store(
            indexed_df.mapInArrow(compute_signatures, _SIGNATURE_SCHEMA)
        )
        shared_counts = (
            signatures_df.where(isnotnull("bucket"))
            .select("bucket", "signatures", "entries")
            .repartitionById(shuffle_partition_count(texts), "bucket")
            .groupBy("bucket")
            .applyInArrow(_count_shared_signatures, _SHARED_COUNT_SCHEMA)
            .groupBy("entry")
            .agg(F.sum("shared").alias("shared"))
        )
        is_candidate = expr("n_shingles > 0 AND spare <= coalesce(shared, 0)")
        return materialize(
            signatures_df.where(isnotnull("entry"))
            .join(shared_counts, "entry", "left")
            .withColumn("row", expr(f"entry DIV {_NUM_DEPTHS}"))
            .groupBy("row", "doc_id", "text_key", "n_shingles")
            .agg(bool_or(is_candidate).alias("may_link"))
            .drop("row")
        )


def _compute_slice_signatures(
    batch: pa.RecordBatch, segments: Segments, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per entry, then the slice's distinct signatures packed into one row per bucket.

    ``spare`` is the number of an entry's segments unshared within this slice, minus its tolerance.
    A signature already shared within the slice is emitted once with ``_NO_ENTRY``, however frequent
    it is. Signatures are truncated to 32 bits plus their bucket, which can only add false positives.
    """
    nonempty_idx = np.flatnonzero(segments.sizes)
    signatures = segments.signatures[nonempty_idx]
    keys = (signatures >> 32) * num_buckets >> 32 << 32 | signatures & 0xFFFFFFFF
    order = np.argsort(keys)
    keys = keys[order]
    key_starts = np.flatnonzero(run_starts(keys))
    is_unique = np.diff(key_starts, append=len(keys)) == 1
    keys = keys[key_starts]
    entry_idx = segments.entry[nonempty_idx[order[key_starts]]]

    entries = batch["row"].to_numpy()[segments.text] * _NUM_DEPTHS + segments.depth
    yield to_batch(
        _SIGNATURE_SCHEMA,
        doc_id=batch["doc_id"].take(segments.text),
        text_key=batch["text_key"].take(segments.text),
        n_shingles=segments.set_sizes[segments.text],
        entry=entries,
        spare=np.bincount(entry_idx[is_unique], minlength=len(entries))
        - segments.tolerance(),
    )
    bucket_starts = np.flatnonzero(run_starts(keys >> 32))
    bucket_sizes = np.diff(bucket_starts, append=len(keys))
    yield to_batch(
        _SIGNATURE_SCHEMA,
        bucket=keys[bucket_starts] >> 32,
        signatures=pack(keys.astype(np.uint32), bucket_sizes),
        entries=pack(np.where(is_unique, entries[entry_idx], _NO_ENTRY), bucket_sizes),
    )


def _count_shared_signatures(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each entry's signatures in one bucket that also occur in another slice.

    The buffer is deduplicated whenever it doubles in size, so memory use scales with the number of
    distinct signatures, regardless of how many slices emit the same one.
    """
    buffer, buffered_count, distinct_count = [], 0, 0
    for batch in batches:
        buffer.append(
            (unpack(batch["signatures"], "u4")[0], unpack(batch["entries"], "i8")[0])
        )
        buffered_count += len(buffer[-1][0])
        if buffered_count > 2 * distinct_count:
            distinct, shared_counts = _deduplicate_signatures(buffer)
            buffer = [distinct]
            buffered_count = len(distinct[0])
            distinct_count = len(distinct[0])
            yield shared_counts
    if len(buffer) > 1:
        yield _deduplicate_signatures(buffer)[1]


def _deduplicate_signatures(buffer: list[tuple]) -> tuple[tuple, pa.RecordBatch]:
    """Return the distinct signatures with their entries, and shared signature counts per entry.

    A signature keeps its entry only if it occurs once; otherwise it is marked ``_NO_ENTRY``.
    """
    signatures, entries = map(np.concatenate, zip(*buffer))
    sorted_keys = np.sort(
        signatures.astype(np.uint64) << 32 | np.arange(len(entries), dtype=np.uint64)
    )
    signatures = (sorted_keys >> 32).astype(np.uint32)
    entries = entries[sorted_keys & 0xFFFFFFFF]
    is_first = run_starts(signatures)
    is_unique = is_first & np.roll(is_first, -1)
    shared_entries, counts = np.unique(
        entries[~is_unique & (entries != _NO_ENTRY)], return_counts=True
    )
    distinct = signatures[is_first], np.where(is_unique, entries, _NO_ENTRY)[is_first]
    return distinct, to_batch(_SHARED_COUNT_SCHEMA, entry=shared_entries, shared=counts)
