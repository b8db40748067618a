"""What the operators share for working on Arrow batches of texts inside a task.

Lists of uneven length, such as each text's words, are held as one flat array and the lengths.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_TYPE_NAMES = {"long": "int64", "int": "int32"}


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of the Arrow batches that go to Python, unless the session has a limit.

    Spark's default suits numbers. With texts, an executor and its workers would each hold several
    batches of tens of megabytes outside the heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 2 * SLICE_BYTES)


def slice_by_bytes(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of whole values of about ``size`` bytes, which bound a task's working memory."""
    number = offsets(pc.binary_length(values).to_numpy())[:-1] // size
    firsts = np.flatnonzero(run_starts(number)).tolist()
    return (slice(*bounds) for bounds in pairwise([*firsts, len(values)]))


def slice_record_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches cut into ``slices`` by a text or binary column without nulls."""
    for batch in batches:
        yield from (batch[part] for part in slice_by_bytes(batch[column], size))
    _release_unused_memory()


def to_batch(declared: str, **columns: np.ndarray | pa.Array | list) -> pa.RecordBatch:
    """A batch of the ``declared`` columns, such as "id long, text string"; null where not given."""
    rows = len(next(iter(columns.values())))
    arrays = {}
    for name, type_name in map(str.split, declared.split(",")):
        kind = pa.type_for_alias(_ARROW_TYPE_NAMES.get(type_name, type_name))
        arrays[name] = (
            pa.array(columns[name], kind) if name in columns else pa.nulls(rows, kind)
        )
    return pa.record_batch(arrays)


def sliced_udf(
    function: Callable[[pa.Array], pa.Array], result_type: str, size: int = SLICE_BYTES
) -> Callable[[Column], Column]:
    """A column function that gives ``function`` slices of a text or binary column without nulls."""

    def by_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for part in slice_by_bytes(values, size):
                yield function(values[part])
        _release_unused_memory()

    limit_arrow_batch_size(SparkSession.active())
    by_slices.__name__ = function.__name__
    return arrow_udf(by_slices, result_type)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each list starts in the flat array, followed by where the last one ends."""
    totals = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=totals[1:])
    return totals


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """The list that each element of the flat array belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, one range after the other."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def totals(
    values: np.ndarray, lengths: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each list of whole numbers."""
    running = np.zeros(len(values) + 1, dtype)
    np.cumsum(values, out=running[1:])
    return np.diff(running[offsets(lengths)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits, by the finalizer of SplitMix64."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    return values ^ values >> 31


def pack(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Each list as one binary value, which Spark moves far faster than an array of numbers."""
    bounds = pa.array(offsets(lengths) * values.itemsize, pa.int32())
    buffers = [None, bounds.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def unpack(packed: pa.Array, dtype: type | str) -> tuple[np.ndarray, np.ndarray]:
    """The flat values and the lengths of binary values or texts, without copying them."""
    packed = packed.cast(pa.large_binary())
    _, bounds, data = packed.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(packed) + 1, packed.offset * 8)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, np.diff(bounds) // values.itemsize


class Words:
    """The words of some texts: runs of anything but spaces and the controls from tab to return.

    ``codes`` are their places in ``vocabulary``, and ``counts`` tells how many each text has.
    """

    def __init__(self, texts: pa.Array):
        pieces = pc.ascii_split_whitespace(texts)
        coded = pieces.flatten().dictionary_encode()
        codes = coded.indices.to_numpy().astype(np.int64)
        # White space at either end of a text leaves an empty piece.
        is_word = codes != pc.index(coded.dictionary, "").as_py()
        self.vocabulary = coded.dictionary
        self.codes = codes[is_word]
        self.counts = totals(is_word, pieces.value_lengths().to_numpy())


def _release_unused_memory() -> None:
    """Workers outlive their tasks, and would otherwise keep the peak of every stage they ran."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
