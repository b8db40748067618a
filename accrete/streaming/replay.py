"""Replay raw inputs as streams and run streaming queries over all available data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager, ExitStack, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from accrete.session import session_setting
from accrete.sources.folders import Folder
from accrete.sources.inputs import input_path, read_input
from accrete.streaming.sinks import create_file_sink

DEFAULT_BATCHES = 3
MAX_BATCH_BYTES = 8 << 30

# A micro-batch has only a few files, which can be split across tasks only at row group boundaries.
_ROW_GROUP_ROWS = 50_000


def read_input_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Sequence[str],
    warehouse: str,
    batches: int,
) -> DataFrame:
    """Read ``columns`` of a raw input as a file stream, including late-arriving files.

    With ``batches=1`` the stream reads the input directly. A file source never splits a file across
    micro-batches, so with more, each run first stages new input as files of at most ``1/batches``
    of the input and streams those. The first run in a ``warehouse`` fixes which mode is used.
    No micro-batch exceeds ``MAX_BATCH_BYTES`` unless a single file does.
    """
    input_df = read_input(spark, data_dir, name).select(*columns)

    def read_stream(path: str, batch_bytes: int) -> DataFrame:
        # The default maxFileAge would skip files more than a week older than the newest one.
        options = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": "100000d"}
        return spark.readStream.schema(input_df.schema).options(**options).parquet(path)

    # Braces make the path a glob, so it can match either a single file or a directory.
    source_stream = read_stream(input_path(data_dir, f"{{{name}}}"), MAX_BATCH_BYTES)
    replay_path = f"{warehouse}/replay/{name}/{'-'.join(columns)}"
    if Folder(spark, replay_path).settled("batches", batches) == 1:
        return source_stream

    staging = Folder(spark, f"{replay_path}/pieces")
    staging.create()
    writer = create_file_sink(source_stream, f"{replay_path}/pieces")
    writer = writer.option("maxRecordsPerFile", math.ceil(input_df.count() / batches))
    # The file sink reads Parquet settings from the session config, not from writer options.
    row_group_override = session_setting(
        spark, "parquet.block.row.count.limit", _ROW_GROUP_ROWS
    )
    run_available_now(writer, while_starting=row_group_override)
    return read_stream(
        f"{replay_path}/pieces", min(staging.size() // batches + 1, MAX_BATCH_BYTES)
    )


def run_available_now(
    *writers: DataStreamWriter, while_starting: AbstractContextManager | None = None
) -> None:
    """Run streaming queries concurrently over all available input, then stop them.

    A query copies the session config at startup, so ``while_starting`` can apply overrides.
    """
    with ExitStack() as stack:
        queries = []
        with while_starting or nullcontext():
            for writer in writers:
                queries.append(writer.trigger(availableNow=True).start())
                stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()
