"""Exactly-once ingestion of raw batches whose rows have no key to deduplicate on."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, max_by, unix_millis

from accrete.sources.folders import Folder
from accrete.sources.inputs import SCHEMAS, input_path
from accrete.sources.literals import literal_rows
from accrete.sources.tables import LoadValidationError, Table, TableSpec

_ENTRY_SCHEMA = "name string, version string"
_LEDGER_SPEC = TableSpec("_ledger", f"{_ENTRY_SCHEMA}, load int", partition="load")
_PARTIAL_MARKER = "in part"


class Ledger:
    """A table's load history, stored in a separate table of ``name`` and ``version`` entries.

    Each load writes only its own entries, under a new load ID. The range of valid load IDs becomes
    the table's commit marker, which is committed atomically with the rows. Ledger and table thus
    stay consistent wherever a job fails, and the next load overwrites any uncommitted entries.
    """

    def __init__(self, table: Table):
        self._table, self._spark = table, table.spark
        self._receipts = _LEDGER_SPEC.open(table.spark, table.path)

    def loads(self) -> range:
        """Return the IDs of the committed loads that make up the table."""
        bounds = re.fullmatch(r"loads (\d+) to (\d+)", self._table.mark() or "")
        return range(int(bounds[1]), int(bounds[2]) + 1) if bounds else range(0)

    def taken(self) -> DataFrame:
        """Return all committed entries, each with its ``load`` ID."""
        if self._table.exists() and not self.loads():
            raise LoadValidationError(
                f"{self._table.spec.name}: it is not known what it was loaded from"
            )
        return self._receipts.read(self.loads())

    def receipt(
        self, entries: DataFrame | Mapping[str, str], afresh: bool = False
    ) -> str:
        """Stage a load's entries and return its commit marker. ``afresh`` excludes prior loads."""
        if not isinstance(entries, DataFrame):
            entries = literal_rows(
                self._spark, entries.items(), _ENTRY_SCHEMA
            ).coalesce(1)
        load_ids = self.loads()
        self._receipts.overwrite(
            entries.withColumn("load", lit(load_ids.stop)), [load_ids.stop]
        )
        return _format_load_marker(
            load_ids.stop if afresh else load_ids.start, load_ids.stop
        )

    def rows_after(self, load_id: int) -> DataFrame | None:
        """Return the rows appended after ``load_id``, or None if they can no longer be isolated."""
        return self._table.appended_since(
            _format_load_marker(self.loads().start, load_id)
        )


class IngestionLedger(Ledger):
    """A ledger that tracks files by path, size and modification time, and other batches by name.

    File listings are compared with the ledger in Spark, and only the paths to load are collected.
    """

    def new_files(
        self, data_dir: str, input_name: str, or_rewritten: bool = False
    ) -> dict[str, str]:
        """Return the path and version of each input file not yet ingested, for whole-file loads.

        New rows can't be identified in a rewritten or partially ingested file. Such a file raises
        an error, unless the caller tolerates duplicate rows and sets ``or_rewritten``.
        """
        files = self._lacking(data_dir, input_name).collect()
        if not or_rewritten and (
            conflicts := [file.name for file in files if file.taken_as]
        ):
            raise LoadValidationError(
                f"{self._table.spec.name}: holds other rows of {conflicts[0]} already"
            )
        return {file.name: file.version for file in files}

    def waiting_rows(
        self, data_dir: str, input_name: str, include_partial: bool = False
    ) -> DataFrame:
        """Read new or modified files, plus partially ingested ones if ``include_partial``."""
        files = self._lacking(data_dir, input_name)
        if not include_partial:
            files = files.where(~col("taken_as").eqNullSafe(_PARTIAL_MARKER))
        return self.read([file.name for file in files.collect()], data_dir, input_name)

    def everything(self, data_dir: str, input_name: str) -> tuple[DataFrame, str]:
        """Stage a full refresh from a raw input, returning all its rows and the commit marker."""
        files = dict(self._listing([input_path(data_dir, input_name)]).collect())
        return self.read(files, data_dir, input_name), self.receipt(files, afresh=True)

    def read(self, files: Collection[str], data_dir: str, input_name: str) -> DataFrame:
        """Read the given files of a raw input, including any partition columns in their paths."""
        if not files:
            return literal_rows(self._spark, [], SCHEMAS[input_name])
        reader = self._spark.read.schema(SCHEMAS[input_name]).option(
            "basePath", data_dir
        )
        return reader.parquet(*sorted(files))

    def take_once(self, batch_name: str, df: DataFrame) -> bool:
        """Append a named batch, such as a nightly load, unless it has already been ingested.

        Returns whether the batch is the table's latest load. Its source files are recorded as
        partially ingested, so that no row is loaded both by batch name and by file.
        """
        ingested = self.taken()
        if existing_entry := ingested.where(col("name") == batch_name).first():
            return existing_entry.load == self.loads()[-1]
        files = self._listing(list(map(unquote, df.inputFiles()))).select("name")
        if (
            loaded_file := ingested.where(col("version") != _PARTIAL_MARKER)
            .join(files, "name")
            .first()
        ):
            raise LoadValidationError(
                f"{self._table.spec.name}: {loaded_file.name} has been loaded as a whole"
            )
        entries = literal_rows(self._spark, [[batch_name]], "name string")
        entries = entries.union(files.join(ingested, "name", "left_anti")).hint(
            "rebalance"
        )
        self._table.append(
            df, mark=self.receipt(entries.withColumn("version", lit(_PARTIAL_MARKER)))
        )
        return True

    def _lacking(self, data_dir: str, input_name: str) -> DataFrame:
        """List files whose current version is unrecorded. ``taken_as`` is the last one recorded."""
        path = input_path(data_dir, input_name)
        ingested = self.taken()
        files = self._listing([path] if Folder(self._spark, path).exists() else [])
        latest = ingested.groupBy("name").agg(
            max_by("version", "load").alias("taken_as")
        )
        return files.join(ingested, ["name", "version"], "left_anti").join(
            latest, "name", "left"
        )

    def _listing(self, paths: list[str]) -> DataFrame:
        if not paths:
            return literal_rows(self._spark, [], _ENTRY_SCHEMA)
        version = concat_ws(" ", "length", unix_millis("modificationTime"))
        files = self._spark.read.format("binaryFile").load(paths)
        return files.select("path", version).toDF("name", "version")


def _format_load_marker(first_load_id: int, last_load_id: int) -> str:
    return f"loads {first_load_id} to {last_load_id}"
