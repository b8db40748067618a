"""Byte-level BPE encoding and decoding from a rank file, run as SQL in each task's local DuckDB.

A rank file lists tokens as base64 bytes with their rank, which is also their id. Text is
pre-tokenized with a regex. Within each match, the adjacent token pair whose concatenation has the
lowest rank is merged, leftmost first, until no pair is in the vocabulary. There is no shuffle, and
the rank file is the only data shared between tasks.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Sequence
from functools import cache, partial
from itertools import chain, groupby, pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit

from accrete.llm.batches import (
    offsets,
    parent_indices,
    pack,
    sliced_udf,
    totals,
    unpack,
)
from accrete.llm.columns import sanitize_text
from accrete.llm.tokens import cache_per_worker
from accrete.llm.word_cache import ID_TYPE, Encoded, WordCache

# The pre-tokenization pattern that the rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CREATE_VOCABULARY_SQL = (
    "CREATE TABLE vocabulary AS SELECT token, hex(spelling) AS digits FROM listed"
)

# All token pairs whose concatenation is also a token.
CREATE_MERGES_SQL = """
CREATE TABLE merges AS
SELECT head.token AS head, tail.token AS tail, whole.token AS merged
FROM (SELECT *, unnest(range(2, length(digits), 2)) AS cut FROM vocabulary) whole
JOIN vocabulary head ON head.digits = left(whole.digits, cut)
JOIN vocabulary tail ON tail.digits = substr(whole.digits, cut + 1)
"""

# Each row is a token spanning the bytes from start to stop. Words already in the vocabulary skip
# merging. Each iteration merges the leftmost lowest-rank pair of every remaining word. A merge only
# creates pairs of higher rank, so later occurrences of the same pair would be next and are merged
# in the same iteration: a run of a million identical letters takes a few iterations instead of a
# million. Where occurrences overlap, every second one from the left is skipped.
APPLY_MERGES_SQL = """
WITH RECURSIVE known AS (
    SELECT word, start, token FROM words JOIN vocabulary ON digits = hex(spelling)
), tokens(word, start, stop, token, done) AS (
    SELECT stretch, start, start + 1, token, false FROM single_bytes ANTI JOIN known USING (word)
    UNION ALL (
        WITH pairs AS MATERIALIZED (
            SELECT this.*, following.stop AS pair_stop, merged
            FROM tokens this
            LEFT JOIN tokens following ON following.start = this.stop AND following.word = this.word
            LEFT JOIN merges ON head = this.token AND tail = following.token
            WHERE NOT this.done
        ), lowest AS MATERIALIZED (
            SELECT word, min(merged) AS merged FROM pairs GROUP BY word
        ), occurrences AS (
            SELECT start, stop, row_number() OVER along AS number, lag(stop) OVER along AS before
            FROM pairs SEMI JOIN lowest USING (word, merged)
            WINDOW along AS (ORDER BY start)
        ), contracted AS (
            SELECT start, stop FROM occurrences
            QUALIFY (number - max(if(before = start, 0, number)) OVER (ORDER BY start)) % 2 = 0
        ), roles AS (
            SELECT unnest([start, stop]) AS start, unnest([true, false]) AS grows FROM contracted
        )
        SELECT word, start, if(grows, pair_stop, stop), if(grows, pairs.merged, token),
            lowest.merged IS NULL
        FROM pairs JOIN lowest USING (word) LEFT JOIN roles USING (start)
        WHERE grows IS NOT FALSE
    )
)
SELECT start, token FROM tokens WHERE done
UNION ALL
SELECT start, token FROM known
ORDER BY start
"""

DECODE_TOKENS_SQL = """
SELECT document, unhex(string_agg(digits, '' ORDER BY place)) AS decoded, count(*) AS found
FROM encoded JOIN vocabulary USING (token)
GROUP BY document
"""


class BytePairCodec:
    """Column functions for BPE encoding and decoding using the ranks in ``rank_file``."""

    def __init__(self, spark: SparkSession, rank_file: Path):
        build_database = partial(
            _VocabularyDatabase, newer=_find_unsupported_characters()
        )
        self._database = cache_per_worker(
            spark, build_database, Path(rank_file).read_bytes()
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text without truncation or special tokens. Null or empty text yields no ids."""
        get_database = self._database

        def encode_byte_pairs(texts: pa.Array) -> pa.Array:
            return pack(*get_database().encode(texts))

        return sliced_udf(encode_byte_pairs, "binary")(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes: empty for null or empty input, null if any id is unknown."""
        get_database = self._database

        def decode_byte_pairs(packed_ids: pa.Array) -> pa.Array:
            return get_database().decode(*unpack(packed_ids, ID_TYPE))

        return sliced_udf(decode_byte_pairs, "binary")(coalesce(ids, lit(b"")))

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass into a struct of an ``ids`` array and ``decoded`` bytes."""
        get_database = self._database

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids, counts = get_database().encode(texts)
            id_lists = pa.ListArray.from_arrays(offsets(counts), ids.astype(np.int32))
            decoded = get_database().decode(ids, counts)
            return pa.StructArray.from_arrays([id_lists, decoded], ["ids", "decoded"])

        return_type = "struct<ids: array<int>, decoded: binary>"
        return sliced_udf(encode_and_decode, return_type)(sanitize_text(text))


@cache
def _find_unsupported_characters() -> frozenset[str]:
    """Return the letters and numbers added after the Unicode version that tiktoken supports."""
    all_chars = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    pattern = r"[\p{L}\p{N}]"
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    supported_chars = encoding.decode(encoding.encode_ordinary(all_chars))
    return frozenset(regex.findall(pattern, all_chars)).difference(supported_chars)


def _split_pattern_excluding(characters: frozenset[str]) -> regex.Pattern:
    """Compile the split pattern with ``characters`` excluded from the letter and number classes."""
    indexed_chars = enumerate(sorted(characters))
    runs = (
        list(run)
        for _, run in groupby(indexed_chars, lambda pair: ord(pair[1]) - pair[0])
    )
    char_ranges = "".join(f"{run[0][1]}-{run[-1][1]}" for run in runs)
    pattern = regex.sub(
        r"\\p\{[LN]\}", lambda match: f"[{match[0]}--[ {char_ranges}]]", SPLIT_PATTERN
    )
    return regex.compile(pattern, regex.VERSION1)


class _VocabularyDatabase:
    """An in-process DuckDB database holding the vocabulary and merge tables."""

    def __init__(self, rank_file: bytes, newer: frozenset[str]):
        entries = (line.split() for line in rank_file.splitlines() if line)
        ranks = {b64decode(token_b64): int(rank) for token_b64, rank in entries}
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], ID_TYPE
        )
        adjacent_pairs = {
            pair for token_bytes in ranks for pair in pairwise(token_bytes)
        }
        self._never_adjacent = np.ones((256, 256), bool)
        self._never_adjacent[tuple(zip(*adjacent_pairs))] = False
        self._newer = newer
        self._pinned = _split_pattern_excluding(newer)
        self._plain = regex.compile(SPLIT_PATTERN)
        self._connection = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        vocab_columns = {
            "spelling": list(ranks),
            "token": np.array(list(ranks.values()), ID_TYPE),
        }
        self._connection.register("listed", pa.table(vocab_columns))
        self._connection.execute(CREATE_VOCABULARY_SQL)
        self._connection.execute(CREATE_MERGES_SQL)
        self.encode = WordCache(self._encode_fragments)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        encoded = {
            "document": parent_indices(counts).astype(np.int32),
            "place": np.arange(len(ids), dtype=np.int32),
            "token": ids,
        }
        decoded = [None if count else b"" for count in counts]
        result = self._run(DECODE_TOKENS_SQL, encoded=encoded)
        for doc_index, value, matched_count in zip(*result.to_pydict().values()):
            if matched_count == counts[doc_index]:
                decoded[doc_index] = value
        return pa.array(decoded, pa.binary())

    def _encode_fragments(self, fragments: Sequence[str]) -> Encoded:
        # The unmodified pattern is faster, and equivalent when there are no unsupported characters.
        pattern = (
            self._plain if self._newer.isdisjoint("".join(fragments)) else self._pinned
        )
        matches = list(map(pattern.findall, fragments))
        words = pa.array(chain.from_iterable(matches), pa.binary())
        data, lengths = unpack(words, np.uint8)
        word_offsets = offsets(lengths)
        # No merge can span two bytes that are never adjacent in any token. Split at these
        # boundaries and merge each segment separately, so very long words need few iterations.
        is_boundary = self._never_adjacent[np.roll(data, 1), data]
        is_boundary[word_offsets[:-1]] = True
        tokens = self._run(
            APPLY_MERGES_SQL,
            words={
                "word": np.arange(len(words), dtype=np.int32),
                "start": word_offsets[:-1].astype(np.int32),
                "spelling": words,
            },
            single_bytes={
                "word": parent_indices(lengths).astype(np.int32),
                "stretch": np.cumsum(is_boundary, dtype=np.int32),
                "start": np.arange(len(data), dtype=np.int32),
                "token": self._byte_tokens[data],
            },
        )
        tokens_per_word = np.diff(
            np.searchsorted(tokens["start"].to_numpy(), word_offsets)
        )
        return tokens["token"].to_numpy(), totals(
            tokens_per_word, np.array(list(map(len, matches)))
        )

    def _run(self, statement: str, **tables: dict) -> pa.Table:
        for name, columns in tables.items():
            self._connection.register(name, pa.table(columns))
        return self._connection.sql(statement).to_arrow_table()
