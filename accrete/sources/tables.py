"""Parquet tables with a declared schema, key validation and atomic loads.

Each load writes to a new directory and validates the key during the write. A small version file
then commits the directory to the table::

    players/write=3f9c.../current_season=2021/part-....parquet
    players/write=a71e.../current_season=2022/part-....parquet
    players/_versions/0000000002.json

Files are immutable, so a load can read the partition it overwrites, and a failed or interrupted
load leaves the table unchanged. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    substring_index,
)
from pyspark.sql.types import StructType

from accrete.functions.labels import require_label
from accrete.operators.quality import KeyAudit
from accrete.sources.folders import Folder, new_scratch_path
from accrete.sources.layouts import Layout, RangePartitioned
from accrete.sources.literals import literal_rows

# Spark's directory name for a null partition value. An unpartitioned table is treated as a single
# null partition.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Column holding a file's path relative to the table root.
FILE_COLUMN = "_file"

# Maps each partition name to its directories, relative to the table root. A partially replaced
# directory is represented by its remaining files.
_PartitionFolders = dict[str, list[str]]


class LoadValidationError(ValueError):
    """Raised when a load violates a table constraint or required data has not been loaded."""


@dataclass(frozen=True)
class TableSpec:
    """Schema, constraints and file layout of a table.

    The ``key`` columns must be non-null and unique in combination. Only the partitions a load
    writes are validated, so the key must determine the ``partition``. ``labels`` maps string
    columns to their allowed values. The default ``layout`` range-partitions by the key, if any.
    """

    name: str
    columns: str
    key: Sequence[str] = ()
    partition: str | None = None
    labels: Mapping[str, Sequence[str]] = field(default_factory=dict)
    layout: Layout | None = None

    @cached_property
    def files(self) -> Layout:
        sort_columns = [name for name in self.key if name != self.partition]
        return self.layout or (
            RangePartitioned(sort_columns) if sort_columns else Layout()
        )

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def conform(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the declared schema by column name and enforce the allowed labels."""
        checks = {
            name: require_label(col(name), allowed)
            for name, allowed in self.labels.items()
        }
        projected_df = df.withColumns(checks).select(*self.schema.names)
        # Casting rebuilds nested values element by element, even if only nullability differs.
        types_match = projected_df.schema.simpleString() == self.schema.simpleString()
        return projected_df if types_match else projected_df.to(self.schema)

    def open(self, spark: SparkSession, warehouse: str | None = None) -> Table:
        """Open the table in ``warehouse``, or in a new scratch directory if none is given."""
        return Table(spark, self, f"{warehouse or new_scratch_path(spark)}/{self.name}")

    def find(
        self, spark: SparkSession, warehouse: str | None, partition: object = None
    ) -> DataFrame | None:
        """Read the table or one partition. Return None if there is no warehouse or no table.

        Raises if the table is populated but the partition is missing. The raw input may then
        contain only the latest period, so it is not a safe fallback.
        """
        if warehouse is None:
            return None
        table = self.open(spark, warehouse)
        if partition is None:
            return table.read() if table.exists() else None
        if not table.partitions():
            return None
        table.require(partition)
        return table.read([partition])

    def require(
        self, spark: SparkSession, warehouse: str, partition: object = None
    ) -> DataFrame:
        """Like ``find``, but raise if the data is missing, for jobs that allow no fallback."""
        if (stored_df := self.find(spark, warehouse, partition)) is None:
            raise LoadValidationError(
                f"{self.name}: {partition or 'the table'} has not been loaded"
            )
        return stored_df


@dataclass(frozen=True)
class _Version:
    """A table snapshot: each partition's directories, and those written by this version's load."""

    number: int = 0
    mark: str | None = None
    folders: _PartitionFolders = field(default_factory=dict)
    written: _PartitionFolders = field(default_factory=dict)


class Table:
    """A versioned Parquet table, empty until its first load.

    A load can record a progress marker (``mark``), such as its date or micro-batch ID. The marker
    is committed atomically with the data, so a restarted job can safely resume from it.
    """

    def __init__(self, spark: SparkSession, spec: TableSpec, path: str):
        self.spark = spark
        self.spec = spec
        self.path = path
        self._versions = Folder(spark, f"{path}/_versions")
        self._seen: _Version | None = None
        self._own_folders: list[str] = []

    def exists(self) -> bool:
        return self._current().number > 0

    def mark(self) -> str | None:
        """Return the latest committed progress marker as a string."""
        return self._current().mark

    def has_partition(self, value: object) -> bool:
        """Return whether the partition has been loaded, even if it is empty."""
        return _partition_name(value) in self._current().folders

    def require(self, partition: object) -> None:
        if not self.has_partition(partition):
            raise LoadValidationError(
                f"{self.spec.name}: {partition} has not been loaded"
            )

    def partitions(self) -> list[str]:
        """Return the loaded non-null partition values as sorted strings."""
        return sorted(self._current().folders.keys() - {_NULL_PARTITION})

    def read_or_seed(
        self, partition: object, seed: Callable[[], DataFrame]
    ) -> DataFrame:
        """Read a required partition, bootstrapping it from ``seed`` only if the table is empty.

        Once the table is populated, the raw input may contain only the latest period, so
        rebuilding a partition from it would silently lose history.
        """
        if not self.partitions():
            self.overwrite(seed(), [partition])
        self.require(partition)
        return self.read_by_key([partition])

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read a snapshot of some or all partitions. Later loads do not affect the result."""
        return self._scan(self._entries(partitions))

    def read_by_key(self, partitions: Iterable | None = None) -> DataFrame:
        """Like ``read``, but preserve bucketing for joins and filters on the key."""
        return self._scan(self._entries(partitions), self.spec.files)

    def read_with_files(self, partitions: Iterable | None = None) -> DataFrame:
        """Like ``read``, but add each row's source file as ``FILE_COLUMN``."""
        return self.read_files(self._entries(partitions))

    def read_files(self, files: Sequence[str]) -> DataFrame:
        """Read the given files and add each row's source file as ``FILE_COLUMN``."""
        # The path is a URI, so escape plus signs to keep them from being decoded as spaces.
        path = expr(
            "url_decode(replace(_metadata.file_path, '+', '%2B'))" if files else "''"
        )
        return self._scan(files).withColumn(FILE_COLUMN, _relative_path(path))

    def files(self) -> DataFrame:
        """List the data files, with columns ``FILE_COLUMN``, ``bytes`` and string ``partition``."""
        if not (paths := self.paths()):
            return literal_rows(
                self.spark, [], f"{FILE_COLUMN} string, bytes bigint, partition string"
            )
        files_df = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        file = _relative_path(col("path"))
        partition = regexp_extract(file, "/[^/=]+=([^/]*)/", 1)
        return files_df.select(file, "length", partition).toDF(
            FILE_COLUMN, "bytes", "partition"
        )

    def latest_load(self) -> tuple[list[str], DataFrame]:
        """Return the names of the partitions the latest load wrote to, and the rows it wrote.

        Both are empty after ``replace_files``, which mixes rows from multiple loads.
        """
        written = self._current().written
        return list(written), self._scan(_flatten_folders(written))

    def appended_since(self, mark: str) -> DataFrame | None:
        """Return the rows appended since the last version with ``mark``, scanning only new files.

        Return None if the marker is unknown or data from that version has since been rewritten.
        """
        version_numbers = range(self._current().number, 0, -1)
        versions = (
            self._read_version(_version_file(number)) for number in version_numbers
        )
        if not (
            baseline := next(
                (version for version in versions if version.mark == mark), None
            )
        ):
            return None
        previous = set(_flatten_folders(baseline.folders))
        current = set(self._entries())
        return self._scan(sorted(current - previous)) if previous <= current else None

    def overwrite(
        self, df: DataFrame, partitions: Iterable | None = None, mark: object = None
    ) -> None:
        """Overwrite the given partitions or, by default, the whole table and its marker."""
        self.overwrite_in_parts([df], partitions, mark)

    def overwrite_in_parts(
        self,
        chunks: Iterable[DataFrame],
        partitions: Iterable | None = None,
        mark: object = None,
    ) -> None:
        """Like ``overwrite``, for data too large to sort in a single write.

        A partition must not span chunks. Chunks are written sequentially and committed atomically.
        """
        current, written = self._current(), {}
        for chunk_folders in map(self._write, chunks):
            if overlap := sorted(chunk_folders.keys() & written.keys()):
                raise LoadValidationError(
                    f"{self.spec.name}: partitions in several parts: {overlap}"
                )
            written |= chunk_folders
        if partitions is None:
            current = _Version(current.number)
            replaced = written
        else:
            replaced = {_partition_name(value): [] for value in partitions}
        if unexpected := sorted(written.keys() - replaced.keys()):
            raise LoadValidationError(
                f"{self.spec.name}: rows outside the loaded partitions: {unexpected}"
            )
        self._publish(current, current.folders | replaced | written, written, mark)

    def append(
        self, df: DataFrame, mark: object = None, dropping: Iterable = ()
    ) -> None:
        """Drop the partitions in ``dropping`` and append ``df`` in a single commit."""
        current = self._current()
        written = self._write(df)
        dropped = set(map(_partition_name, dropping))
        retained = {
            name: entries
            for name, entries in current.folders.items()
            if name not in dropped
        }
        if self.spec.key and (
            existing := _flatten_folders(
                {name: retained.get(name, []) for name in written}
            )
        ):
            key = list(self.spec.key)
            new_df = self._scan(_flatten_folders(written))
            existing_df = self._scan(existing, self.spec.files)
            if (
                duplicate := existing_df.join(new_df, key, "left_semi")
                .select(key)
                .first()
            ):
                raise LoadValidationError(
                    f"{self.spec.name}: holds keys such as {duplicate} already"
                )
        updated = {
            name: retained.get(name, []) + entries for name, entries in written.items()
        }
        self._publish(current, retained | updated, written, mark)

    def replace_files(
        self, files: Collection[str], df: DataFrame, mark: object = None
    ) -> None:
        """Atomically replace ``files`` with ``df``, whose keys must not exist in any other file."""
        current, replaced = self._current(), set(files)
        affected_dirs = {_parent_path(file) for file in files}
        written = self._write(df)

        def exclude_replaced(entries: list[str]) -> list[str]:
            expanded = (
                self._inside(entry) if entry in affected_dirs else [entry]
                for entry in entries
            )
            return [
                entry for group in expanded for entry in group if entry not in replaced
            ]

        folders = {
            name: exclude_replaced(current.folders.get(name, []))
            + written.get(name, [])
            for name in current.folders | written
        }
        self._publish(current, folders, {}, mark)

    def regrouped(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition column, for loads where each task would write to every partition.

        Spark splits large partitions, so the write produces few, evenly sized files.
        """
        return df.hint("rebalance", self.spec.partition)

    def paths(self) -> list[str]:
        """Return the current snapshot's directories and files, for plain Parquet readers."""
        return [f"{self.path}/{entry}" for entry in self._entries()]

    def unused_paths(self) -> list[str]:
        """List paths orphaned by replaced or failed loads, for retention cleanup between runs."""
        names = Folder(self.spark, self.path).names()
        return self._unused_in(name for name in names if name.startswith("write="))

    def free_own_replaced(self) -> None:
        """Delete files written by this instance that have since been replaced.

        DataFrames read before the replacement can no longer be evaluated.
        """
        for path in self._unused_in(self._own_folders):
            Folder(self.spark, path).remove()

    def _unused_in(self, load_dirs: Iterable[str]) -> list[str]:
        referenced = set(self._entries())
        ancestors = {
            str(parent)
            for entry in referenced
            for parent in PurePosixPath(entry).parents
        }

        def find_unreferenced(entries: Iterable[str]) -> Iterator[str]:
            for entry in entries:
                if entry in ancestors:
                    yield from find_unreferenced(self._inside(entry))
                elif entry not in referenced:
                    yield f"{self.path}/{entry}"

        return list(find_unreferenced(load_dirs))

    def _write(self, df: DataFrame) -> _PartitionFolders:
        spec = self.spec
        partition_columns = [self.spec.partition] if self.spec.partition else []
        # Match the files' sort order so that key validation needs no extra sort.
        audit = KeyAudit(spec.key, within=[*partition_columns, *spec.files.columns])
        output_df = audit.watch(spec.files.deal(spec.conform(df), partition_columns))
        folder = spec.files.write(output_df, self.path, partition_columns)
        self._own_folders.append(folder)
        if invalid_key := audit.broken_key():
            raise LoadValidationError(
                f"{spec.name}: null or repeated keys, such as {invalid_key}"
            )
        if not partition_columns:
            return {_NULL_PARTITION: [folder]}
        return {
            unquote(entry.rpartition("=")[2]): [entry] for entry in self._inside(folder)
        }

    def _inside(self, folder: str) -> list[str]:
        names = Folder(self.spark, f"{self.path}/{folder}").names()
        return [f"{folder}/{name}" for name in names if not name.startswith(("_", "."))]

    def _publish(
        self,
        current: _Version,
        folders: _PartitionFolders,
        written: _PartitionFolders,
        mark: object,
    ) -> None:
        mark = current.mark if mark is None else str(mark)
        version = _Version(current.number + 1, mark, folders, written)
        self._versions.publish_text(
            _version_file(version.number), json.dumps(asdict(version))
        )

    def _current(self) -> _Version:
        """Return the latest version. List the directory once, then probe by version number."""
        if self._seen is None:
            names = [name for name in self._versions.names() if name.endswith(".json")]
            self._seen = self._read_version(names[-1]) if names else _Version()
        while self._versions.contains(
            next_file := _version_file(self._seen.number + 1)
        ):
            self._seen = self._read_version(next_file)
        return self._seen

    def _read_version(self, name: str) -> _Version:
        return _Version(**json.loads(self._versions.read_text(name)))

    def _entries(self, partitions: Iterable | None = None) -> list[str]:
        folders = self._current().folders
        if partitions is not None:
            folders = {
                name: folders.get(name, []) for name in map(_partition_name, partitions)
            }
        return _flatten_folders(folders)

    def _scan(self, entries: Sequence[str], layout: Layout = Layout()) -> DataFrame:
        if not entries:
            return literal_rows(self.spark, [], self.spec.columns)
        df = layout.scan(self.spark, self.spec.columns, self.path, entries)
        return df.select(*self.spec.schema.names)


def _flatten_folders(folders: _PartitionFolders) -> list[str]:
    return [entry for entries in folders.values() for entry in entries]


def _parent_path(entry: str) -> str:
    return entry.rpartition("/")[0]


def _relative_path(path: Column) -> Column:
    return concat(lit("write="), substring_index(path, "/write=", -1))


def _partition_name(value: object) -> str:
    return _NULL_PARTITION if value is None else str(value)


def _version_file(number: int) -> str:
    return f"{number:010}.json"
