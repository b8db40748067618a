"""Unicode-aware text normalization, pattern matching and character counting."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, btrim, coalesce, lit, regexp_substr, upper

# Unicode whitespace and the separators U+001C to U+001F. The highest code point is U+3000.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_WORD_CHARACTERS = r"\p{L}\p{N}_"
_CODE_POINT_BITS = 21
_CHARACTERS_PER_CHUNK = 1 << 18


def normalize_line(line: Column) -> Column:
    """Uppercase a line using full Unicode case mapping and trim surrounding whitespace."""
    return btrim(upper(line), lit(_WHITE_SPACE))


def has_marker(text: Column, marker: str) -> Column:
    """Check whether the text contains ``marker`` (case-sensitive). Returns false for null text."""
    return coalesce(text.contains(marker), lit(False))


def first_match(text: Column, pattern: str) -> Column:
    """Return the first match of a Java regular expression, or null if there is none."""
    return regexp_substr(text, lit(pattern))


def word_prefix_pattern(prefix: str) -> str:
    """Build a whole-word regex for ``prefix`` followed by one or more Unicode word characters."""
    escaped = "".join(f"\\x{{{ord(character):x}}}" for character in prefix)
    # Java lookbehind counts UTF-16 code units, so allow two to match a surrogate pair.
    return f"{escaped}(?<![{_WORD_CHARACTERS}]{{1,2}}{escaped})[{_WORD_CHARACTERS}]+"


def character_counts(text: Column) -> Column:
    """Return an array with the frequency of each distinct code point; null for null text.

    Counting happens map-side, since exploding to one row per character would greatly inflate the
    data and then shuffle it. The texts in a batch are concatenated, each code point is keyed by
    its row index, and the keys are counted in chunks to limit memory usage.
    """

    @arrow_udf("array<bigint>")
    def count_characters(texts: pa.Array) -> pa.Array:
        filled = texts.fill_null("")
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], filled), "")[
            0
        ].as_py()
        text_offsets = np.append(0, np.cumsum(pc.utf8_length(filled)))
        row_prefixes = np.arange(len(text_offsets)) << _CODE_POINT_BITS

        def count_chunk(start: int) -> tuple[np.ndarray, np.ndarray]:
            end = start + _CHARACTERS_PER_CHUNK
            code_points = np.frombuffer(
                joined[start:end].encode("utf-32-le"), np.uint32
            )
            keys = (
                np.repeat(row_prefixes[:-1], np.diff(text_offsets.clip(start, end)))
                + code_points
            )
            return np.unique(keys, return_counts=True)

        chunk_counts = map(
            count_chunk, range(0, len(joined) + 1, _CHARACTERS_PER_CHUNK)
        )
        keys, counts = map(np.concatenate, zip(*chunk_counts))
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        totals = np.bincount(inverse, counts).astype(np.int64)
        list_offsets = pa.array(np.searchsorted(unique_keys, row_prefixes), pa.int32())
        return pa.ListArray.from_arrays(list_offsets, totals, mask=texts.is_null())

    return count_characters(text)
