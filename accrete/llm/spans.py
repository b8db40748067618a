"""Column expressions that find and replace spans of a text, in built-in functions alone.

A span has a ``start`` and an exclusive ``end``, in code points from 0. Nothing here rereads a text
or a list once per span, so a long text with very many spans stays cheap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    concat,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from accrete.functions.planning import let

_CHUNK_SIZE = 128
_MATCHES_TYPE = "array<struct<start: int, end: int, value: string>>"


def find_matches(text: Column, pattern: str) -> Column:
    """The leftmost matches that don't overlap, each with its ``start``, ``end`` and ``value``."""

    def located(values: Column) -> Column:
        steps = zip_with(
            split(text, pattern),
            values,
            lambda gap, value: F.length(gap) + F.length(value),
        )
        ends = prefix_scan(F.slice(steps, 1, size(values)), lambda a, b: a + b)
        return zip_with(
            values,
            ends,
            lambda value, end: struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(
        regexp_extract_all(text, lit(pattern), 0),
        lambda values: when(size(values) > 0, located(values)).otherwise(
            array().cast(_MATCHES_TYPE)
        ),
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals or maxima of integers from 0 up, in a logarithmic number of passes."""

    def double(so_far: Column, power: Column) -> Column:
        behind = array_repeat(lit(0), F.pow(2, power).cast("int"))
        shifted = F.slice(concat(behind, so_far), 1, size(so_far))
        return zip_with(so_far, shifted, lambda a, b: combine(a, b))

    def scan(start: Column) -> Column:
        powers = sequence(lit(0), log2(size(start) + 1).cast("int"))
        return aggregate(powers, start, double)

    return let(values.cast("array<int>"), scan)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """The text with one ``replacement`` for each run of spans that overlap or touch.

    ``spans`` are in order of their start. Without any, the text stays as it is.
    """

    def between(chunks: Column) -> Column:
        covered_to = concat(array(lit(0)), prefix_scan(spans["end"], greatest))
        next_start = concat(spans["start"], array(size(chunks) * _CHUNK_SIZE))
        gaps = zip_with(
            covered_to,
            next_start,
            lambda a, b: struct(a.alias("start"), b.alias("end")),
        )
        gaps = F.filter(
            gaps,
            lambda gap, n: (gap["end"] > gap["start"]) | (n == 0) | (n == size(spans)),
        )

        def spelled(gap: Column) -> Column:
            length = greatest(gap["end"] - gap["start"], lit(0))
            skipped = gap["start"] % _CHUNK_SIZE
            first, count = (
                (n / _CHUNK_SIZE).cast("int") + 1
                for n in (gap["start"], skipped + length)
            )
            return substring(
                array_join(F.slice(chunks, first, count), ""), skipped + 1, length
            )

        return array_join(transform(gaps, spelled), replacement)

    # Finding a code point means reading the text from its start, so it is cut up once.
    chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_SIZE}}}"), 0)
    return when(size(spans) > 0, let(chunks, between)).otherwise(text)
