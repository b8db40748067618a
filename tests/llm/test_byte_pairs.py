import random
import string
from base64 import b64decode
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pytest
import regex
import tiktoken
from pyspark.sql.functions import lit

from accrete.llm import jobs
from accrete.llm.byte_pairs import SPLIT_PATTERN, BytePairCodec
from accrete.llm.tokens import resolve_vocabulary_file
from accrete.sources.literals import literal_rows
from tests.llm.corpus import generate_fuzz_texts, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def ranks():
    entries = map(
        bytes.split, resolve_vocabulary_file(RANKS_FILE).read_bytes().splitlines()
    )
    return {b64decode(token_b64): int(rank) for token_b64, rank in entries}


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_encoding_matches_tiktoken_and_round_trips(spark, library):
    rng = random.Random(0)
    tokens = [
        token_bytes.decode(errors="ignore")
        for token_bytes in library.token_byte_values()
    ]
    texts = generate_fuzz_texts(2000)
    texts += [f"{token}{rng.choice(tokens).strip()}{token.strip()}" for token in tokens]
    texts += ["".join(rng.choices("aab", k=size)) for size in range(200)]
    texts += [
        unit * n for unit in ("a", "ha", "abc", "!", " ", "0", "中") for n in range(40)
    ]
    texts += ["z" * 200_001, "".join(rng.choices("acgt", k=20_000))]
    texts += ["".join(rng.choices(string.ascii_lowercase, k=300_000))]

    codec = BytePairCodec(spark, resolve_vocabulary_file(RANKS_FILE))
    texts_df = with_conflicting_columns(
        literal_rows(spark, zip(texts), "text string")
    ).coalesce(2)
    encoded_df = texts_df.withColumn("ids", codec.encode("text"))
    for text, ids, decoded in encoded_df.select(
        "text", "ids", codec.decode("ids")
    ).collect():
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(
            text
        ), repr(text)
        assert decoded == text.encode()


def test_merge_never_creates_lower_rank_pair(ranks):
    """Merging all occurrences of a pair in one step is exact only if merge ranks never decrease."""

    def find_merge_candidates(parts):
        pairs = enumerate(map(b"".join, pairwise(parts)))
        return [(ranks[pair], index) for index, pair in pairs if pair in ranks]

    for token_bytes in ranks:
        parts, merge_ranks = [bytes([byte]) for byte in token_bytes], []
        while candidates := find_merge_candidates(parts):
            rank, index = min(candidates)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
            merge_ranks.append(rank)
        assert merge_ranks == sorted(merge_ranks), token_bytes


def test_null_ids_decode_to_empty_bytes_and_unknown_ids_to_null(spark):
    codec = BytePairCodec(spark, resolve_vocabulary_file(RANKS_FILE))
    unknown_ids = lit(np.array([64, 99_999], "<u4").tobytes())
    decoded_df = spark.range(1).select(
        codec.decode(lit(None).cast("binary")), codec.decode(unknown_ids)
    )
    assert tuple(decoded_df.first()) == (b"", None)


def test_round_trip_job_returns_digests_without_shuffle(
    spark, library, odd_dir, odd_rows
):
    expected = []
    for doc_id, text, *_ in odd_rows:
        ids = library.encode_ordinary(text or "")
        ids_csv = ",".join(map(str, ids))
        digests = (sha256(part.encode()).hexdigest() for part in (ids_csv, text or ""))
        expected.append((doc_id, len(ids), *digests))
    result_df = jobs.byte_pair_round_trip(spark, odd_dir)
    assert_same_rows(result_df, expected)
    assert "Exchange" not in get_physical_plan(result_df)


def test_round_trip_job_returns_no_rows_for_empty_input(spark, empty_dir):
    assert jobs.byte_pair_round_trip(spark, empty_dir).collect() == []


def test_pretokenization_matches_tiktoken_for_all_assigned_code_points(spark, library):
    all_chars = "".join(map(chr, range(0x110000)))
    # After a letter or number, "'s" is split off as a contraction. Otherwise the apostrophe is
    # grouped with the preceding character.
    probes = [
        f"{char}'s " for char in regex.findall(r"[^\p{Cn}\p{Cs}\p{Co}]", all_chars)
    ]
    texts = [
        "".join(probes[start : start + 500]) for start in range(0, len(probes), 500)
    ]
    ids_col = BytePairCodec(spark, resolve_vocabulary_file(RANKS_FILE)).encode("text")
    texts_df = literal_rows(spark, zip(texts), "text string").coalesce(2)
    for text, packed_ids in texts_df.select("text", ids_col).collect():
        assert np.frombuffer(packed_ids, "<u4").tolist() == library.encode_ordinary(
            text
        )
