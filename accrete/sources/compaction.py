"""Compaction of the small files left by repeated appends, without changing the table's data."""

from __future__ import annotations

from itertools import groupby
from math import inf

from pyspark.sql import Window
from pyspark.sql.functions import col, count

from accrete.sources.literals import literal_rows
from accrete.sources.tables import FILE_COLUMN, Table

DEFAULT_FILE_BYTES = 128 << 20


def compact(table: Table, target_bytes: int = DEFAULT_FILE_BYTES) -> None:
    """Compact the table until each partition has at most one file under half the target size.

    Small files are bin-packed to the target size, and one task writes each bin as one file. No
    other file is opened, so compaction is idempotent. Merged files are smaller than their combined
    inputs and may need another pass. Each pass commits atomically and preserves the commit marker.
    """
    if table.spec.files.columns:
        raise ValueError(f"{table.spec.name}: its layout decides the size of its files")
    previous_file_count = inf
    while (
        0
        < sum(map(len, bins := _bin_pack_files(table, target_bytes)))
        < previous_file_count
    ):
        assignments = [
            (file, bin_id) for bin_id, files in enumerate(bins) for file in files
        ]
        files, previous_file_count = [file for file, _ in assignments], len(assignments)
        file_bins = literal_rows(
            table.spark, assignments, f"{FILE_COLUMN} string, _bin int"
        )
        binned = (
            table.read_files(files)
            .join(file_bins, FILE_COLUMN)
            .repartitionById(len(bins), "_bin")
        )
        table.replace_files(files, binned)


def _bin_pack_files(table: Table, target_bytes: int) -> list[list[str]]:
    """Pack each partition's small files into bins of two or more files.

    All bins except the last in each partition are more than half full.
    """
    small_files = table.files().where(col("bytes") * 2 < target_bytes)
    with_counts = small_files.withColumn(
        "peers", count("*").over(Window.partitionBy("partition"))
    )
    candidates = (
        with_counts.where("peers > 1")
        .select("partition", "bytes", FILE_COLUMN)
        .collect()
    )
    bins = []
    for _, files in groupby(
        sorted(candidates, reverse=True), lambda file: file.partition
    ):
        remaining_bytes = -1
        for _, size, file in files:
            if size > remaining_bytes:
                bins.append([])
                remaining_bytes = target_bytes
            bins[-1].append(file)
            remaining_bytes -= size
    return [files for files in bins if len(files) > 1]
