"""Jobs that normalize and search large collections of text lines without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from accrete.functions.text import first_match, normalize_line, word_prefix_pattern
from accrete.jobs import job
from accrete.operators.lines import search_lines
from accrete.sources.folders import new_scratch_path
from accrete.sources.inputs import read_input
from accrete.sources.textfiles import read_lines, write_lines

CAPITAL_S_WORD = word_prefix_pattern("S")


@job
def text_lines_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each line to uppercase and trim leading and trailing whitespace."""
    line = normalize_line(col("line_text")).alias("line")
    return read_input(spark, data_dir, "text_lines").select(
        "file_name", "line_no", line
    )


@job
def text_first_match(
    spark: SparkSession, data_dir: str, pattern: str = CAPITAL_S_WORD
) -> DataFrame:
    """Extract the first regex match from each line, or null if there is no match."""
    match = first_match(col("line_text"), pattern).alias("first_match")
    return read_input(spark, data_dir, "text_lines").select(
        "file_name", "line_no", match
    )


@job
def text_file_search(
    spark: SparkSession,
    data_dir: str,
    word: str = "Sherlock",
    folder: str | None = None,
    matches_folder: str | None = None,
) -> DataFrame:
    """Search the text files in ``folder`` for a word, and write the matching lines as text.

    Without a ``folder``, the ``text_lines`` table is exported as text files and those are searched.
    ``matches_folder`` must not exist yet.
    """
    if folder is None:
        folder = new_scratch_path(spark, "texts")
        write_lines(read_input(spark, data_dir, "text_lines"), "line_text", folder)
    matches_folder = matches_folder or new_scratch_path(spark, "matches")
    write_lines(search_lines(read_lines(spark, folder), word), "line", matches_folder)
    return read_lines(spark, matches_folder)
