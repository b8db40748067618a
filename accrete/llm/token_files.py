"""Binary token id files, compressed with a single Huffman code built from corpus-wide counts.

A dataset is a directory of ``.ids`` files and a Parquet ``manifest`` that lists each file with its
global token offset. Tasks write uniquely named files, and only files in the manifest belong to the
dataset, so failed or duplicate task attempts are safe. The file layout is little-endian:

    header        "HUFFIDS1", then uint64 counts of documents, code lengths, ids per block, blocks
                  and words
    documents     int64 ids, uint8 flags for null ids, and uint32 token counts
    code          one uint8 code length per token id, which defines the canonical Huffman code
    checkpoints   the uint64 bit offset of each block
    stream        the encoded ids in order, packed into big-endian 32-bit words

Tasks open the ``.ids`` files through PyArrow, which ignores the session's Hadoop configuration. On
an object store, the executor environment must therefore provide access to the directory.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from accrete.llm.batches import (
    offsets,
    pack,
    slice_record_batches,
    run_starts,
    to_batch,
    unpack,
)
from accrete.llm.huffman import HuffmanCode, code_lengths
from accrete.llm.word_cache import ID_TYPE
from accrete.operators.ordering import with_exclusive_prefix_sum
from accrete.operators.skew import shuffle_partition_count
from accrete.sources.folders import Folder, scratch

_MAGIC = b"HUFFIDS1"
_HEADER_FORMAT = "<8s5Q"
_ROW_NUMBER_BITS = 33
_WRITE_RESULT_SCHEMA = (
    "file string, place long, n_documents long, n_tokens long, n_bytes long"
)
_MANIFEST_SCHEMA = (
    "file string, n_documents long, n_tokens long, n_bytes long, start long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, ids binary"


def write_token_files(
    tokenized_df: DataFrame,
    path: str,
    max_bits: int = 18,
    block_ids: int = 1024,
    ids_per_file: int = 4_000_000,
) -> DataFrame:
    """Write ``doc_id`` and ``ids`` to token files in row order and return the manifest.

    Other columns are ignored. Null ``ids`` are treated as empty; null ``doc_id`` values and
    duplicate rows are preserved. Documents are never split across files, so ``ids_per_file`` is
    approximate. Empty input yields an empty manifest. An existing dataset is never overwritten.
    """
    spark = tokenized_df.sparkSession
    folder = Folder(spark, path)
    if folder.contains("manifest"):
        raise FileExistsError(path)
    folder.create()
    uri = folder.uri

    with scratch(spark) as materialize:
        documents_df = materialize(
            tokenized_df.select(
                monotonically_increasing_id().alias("place"),
                col("doc_id").cast("long").alias("doc_id"),
                coalesce("ids", lit(b"")).alias("ids"),
            )
        )
        lengths = code_lengths(count_ids(documents_df), max_bits)

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            code = HuffmanCode(lengths, block_ids)
            for batch in _batch_documents_by_file(batches, ids_per_file):
                yield _write_file(uri, batch, code)

        files_df = materialize(
            documents_df.mapInArrow(write_files, _WRITE_RESULT_SCHEMA)
        )
        partition_id = shiftright("place", _ROW_NUMBER_BITS)
        manifest_df = with_exclusive_prefix_sum(
            files_df, "start", col("n_tokens"), ["place"], partition_id
        )
        manifest_df.drop("place").write.parquet(f"{path}/manifest")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset's documents as ``doc_id``, ``start`` (global token offset) and ``ids``."""
    uri = Folder(spark, path).uri

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            file = TokenFile(f"{uri}/{entry['file']}")
            doc_offsets = offsets(file.token_counts)
            yield to_batch(
                _DOCUMENT_SCHEMA,
                doc_id=file.doc_ids,
                start=entry["start"] + doc_offsets[:-1],
                ids=pack(file.read(0, doc_offsets[-1]), file.token_counts),
            )

    files_df = read_manifest(spark, path).select("file", "start")
    return files_df.repartition(shuffle_partition_count(files_df)).mapInArrow(
        read_files, _DOCUMENT_SCHEMA
    )


def count_ids(tokenized_df: DataFrame) -> np.ndarray:
    """Count occurrences of each token id, pre-aggregating per partition to avoid hot keys."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in slice_record_batches(batches, "ids"):
            updated_counts = np.bincount(
                unpack(batch["ids"], ID_TYPE)[0], minlength=len(counts)
            )
            updated_counts[: len(counts)] += counts
            counts = updated_counts
        yield to_batch(
            "id long, uses long", id=np.flatnonzero(counts), uses=counts[counts > 0]
        )

    partial_df = tokenized_df.select("ids").mapInArrow(
        count_partition, "id long, uses long"
    )
    ids, frequencies = (
        column.to_numpy() for column in partial_df.groupBy("id").sum("uses").toArrow()
    )
    counts = np.zeros(ids.max(initial=-1) + 1, np.int64)
    counts[ids] = frequencies
    return counts


class TokenFile:
    """Random-access reader for a token file. Works without Spark, so training jobs can use it."""

    def __init__(self, uri: str):
        self._files, self._path = _resolve_filesystem(uri)
        with self._files.open_input_file(self._path) as source:
            header = source.read(struct.calcsize(_HEADER_FORMAT))
            magic, num_docs, num_codes, block_ids, num_blocks, num_words = (
                struct.unpack(_HEADER_FORMAT, header)
            )
            if magic != _MAGIC:
                raise ValueError(f"{uri} is not a token file")

            def read_array(dtype: str, count: int) -> np.ndarray:
                return np.frombuffer(
                    source.read(count * np.dtype(dtype).itemsize), dtype, count
                )

            self.doc_ids = pa.array(
                read_array("<i8", num_docs), mask=read_array("?", num_docs)
            )
            self.token_counts = read_array("<u4", num_docs)
            self._code = HuffmanCode(read_array("u1", num_codes), block_ids)
            self._checkpoints = np.append(read_array("<i8", num_blocks), 32 * num_words)
            self._stream_offset = source.tell()
            if source.size() != self._stream_offset + 4 * num_words:
                raise ValueError(f"{uri} is not as long as its header says")

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the ids at positions ``[start, stop)``, reading only the required blocks."""
        block_ids = self._code.block_ids
        stop = min(stop, int(self.token_counts.sum()))
        if start >= stop:
            return np.empty(0, ID_TYPE)
        checkpoints = self._checkpoints[
            start // block_ids : (stop - 1) // block_ids + 2
        ]
        first_word = int(checkpoints[0]) // 32
        end_word = (int(checkpoints[-1]) + 31) // 32
        with self._files.open_input_file(self._path) as source:
            data = source.read_at(
                4 * (end_word - first_word), self._stream_offset + 4 * first_word
            )
        blocks = self._code.decode(
            np.frombuffer(data, ">u4"), checkpoints[:-1] - 32 * first_word
        )
        return blocks.ravel()[start % block_ids :][: stop - start]


def _batch_documents_by_file(
    batches: Iterable[pa.RecordBatch], ids_per_file: int
) -> Iterator[pa.RecordBatch]:
    """Regroup a task's rows into roughly file-sized batches of consecutive documents."""
    target_bytes = ids_per_file * np.dtype(ID_TYPE).itemsize
    buffer, buffered_bytes, next_row_id = [], 0, None
    for batch in slice_record_batches(batches, "ids", max(target_bytes // 8, 1)):
        row_ids = batch["place"].to_numpy()
        starts = np.flatnonzero(run_starts(row_ids - np.arange(len(row_ids))))
        for start, end in zip(starts, [*starts[1:], len(row_ids)]):
            if buffer and (
                row_ids[start] != next_row_id or buffered_bytes >= target_bytes
            ):
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(batch[start:end])
            buffered_bytes += buffer[-1]["ids"].nbytes
            next_row_id = row_ids[end - 1] + 1
    if buffer:
        yield pa.concat_batches(buffer)


def _write_file(
    folder_uri: str, batch: pa.RecordBatch, code: HuffmanCode
) -> pa.RecordBatch:
    ids, counts = unpack(batch["ids"], ID_TYPE)
    words, checkpoints = code.encode(ids)
    sizes = (
        len(batch),
        len(code.lengths),
        code.block_ids,
        len(checkpoints),
        len(words),
    )
    first_row_id = batch["place"][0].as_py()
    filename = f"{first_row_id:016x}-{uuid.uuid4().hex}.ids"
    filesystem, path = _resolve_filesystem(f"{folder_uri}/{filename}")
    with filesystem.open_output_stream(path) as sink:
        sink.write(struct.pack(_HEADER_FORMAT, _MAGIC, *sizes))
        sink.write(batch["doc_id"].fill_null(0).to_numpy().astype("<i8"))
        sink.write(batch["doc_id"].is_null().to_numpy(zero_copy_only=False).view("u1"))
        for section in (
            counts.astype("<u4"),
            code.lengths,
            checkpoints.astype("<i8"),
            words,
        ):
            sink.write(section)
        n_bytes = sink.tell()
    return to_batch(
        _WRITE_RESULT_SCHEMA,
        file=[filename],
        place=[first_row_id],
        n_documents=[len(batch)],
        n_tokens=[len(ids)],
        n_bytes=[n_bytes],
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
