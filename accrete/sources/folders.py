"""Folder access on any Hadoop-compatible file system, and scratch space for intermediate data."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from accrete.session import session_setting

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_TRANSIENT_FOLDER: ContextVar[str | None] = ContextVar("transient_folder", default=None)

# Evaluates a DataFrame once, writes it to storage and reads it back.
Materializer = Callable[[DataFrame], DataFrame]


class Folder:
    """Listing and small-file access through Hadoop, for local, HDFS and object store paths."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the path recursively. Use only on paths created by the current run."""
        self._files.delete(self._path, True)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        return self._files.getContentSummary(self._path).getLength()

    def contains(self, name: str) -> bool:
        return self._files.exists(self._new_path(self._path, name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._new_path(self._path, f".draft-{uuid.uuid4().hex}")
        target_path = self._new_path(self._path, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.contains(name) or not self._files.rename(temp_path, target_path):
            self._files.delete(temp_path, False)
            raise FileExistsError(target_path.toString())

    def settled(self, name: str, default: int) -> int:
        """Return a setting that the folder's data depends on, saving ``default`` on first use."""
        if not self.contains(f"_{name}"):
            self.publish_text(f"_{name}", str(default))
        return int(self.read_text(f"_{name}"))


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    return _temporary_folder()


def new_scratch_path(spark: SparkSession, prefix: str = "warehouse") -> str:
    """Return a unique path inside the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` to the checkpoint folder and read them back, so they are computed only once.

    The result has no lineage, survives executor loss, and gives the planner its actual size.
    """
    base_dir = _TRANSIENT_FOLDER.get() or get_checkpoint_folder(rows.sparkSession)
    return _materialize_to_parquet(
        rows, f"{base_dir}/rows-{uuid.uuid4().hex}", *partition_by
    )


@contextmanager
def transient(spark: SparkSession) -> Iterator[None]:
    """Delete on exit everything this thread materializes in the block, even in nested calls."""
    path = new_scratch_path(spark, "scratch")
    token = _TRANSIENT_FOLDER.set(path)
    try:
        yield
    finally:
        _TRANSIENT_FOLDER.reset(token)
        Folder(spark, path).remove()


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``materialize`` function for large intermediate results that are deleted on exit.

    Results are written to a folder dedicated to this block. Spark also removes each step's shuffle
    files once the step is written, so a job needs shuffle space only for its largest step.
    """
    path = new_scratch_path(spark, "scratch")
    folder = Folder(spark, path)
    folder.create()
    try:
        with session_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
            yield lambda rows: _materialize_to_parquet(
                rows, f"{path}/{uuid.uuid4().hex}"
            )
    finally:
        folder.remove()


def _materialize_to_parquet(
    rows: DataFrame, path: str, *partition_by: str
) -> DataFrame:
    rows.write.parquet(path, partitionBy=partition_by or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@cache
def _temporary_folder() -> str:
    folder = tempfile.mkdtemp(prefix="accrete-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file://{folder}"
