from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from accrete.llm import jobs
from accrete.llm.huffman import HuffmanCode, code_lengths
from accrete.llm.token_files import TokenFile, read_token_files, write_token_files
from accrete.sources.literals import literal_rows
from tests.llm.corpus import (
    make_document_rows,
    ids_crc32,
    reference_token_ids,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, write_inputs


@settings(deadline=None)
@given(st.lists(st.sampled_from([1, 1, 2, 3, 10, 200, 5000]), min_size=2, max_size=7))
def test_code_lengths_are_optimal_within_max_bits(counts):
    candidates = product([1, 2, 3], repeat=len(counts))
    decodable = (
        lengths for lengths in candidates if sum(2.0**-n for n in lengths) <= 1
    )
    actual = code_lengths(np.array(counts), max_bits=3).astype(int)
    assert actual.max() <= 3 and sum(2.0**-actual) == 1
    assert actual @ counts == min(np.dot(lengths, counts) for lengths in decodable)


def test_codes_are_canonical():
    code = HuffmanCode(code_lengths(np.array([1, 0, 8, 1, 2]), 8), block_ids=2)
    words, checkpoints = code.encode(np.array([2, 4, 0, 3]))
    assert f"{words[0]:032b}" == "0 10 110 111".replace(" ", "").ljust(32, "0")
    assert checkpoints.tolist() == [0, 3]


@pytest.mark.parametrize("kinds, count", [(1, 5), (2, 64), (3000, 150_001)])
def test_blocks_decode_independently(kinds, count):
    ids = np.random.default_rng(0).zipf(1.2, count) % kinds
    code = HuffmanCode(code_lengths(np.bincount(ids), 13), block_ids=100)
    words, checkpoints = code.encode(ids)
    reversed_blocks = code.decode(words, checkpoints[::-1])
    assert np.array_equal(reversed_blocks[::-1].ravel()[:count], ids)


def test_code_lengths_rejects_too_many_ids_for_max_bits():
    with pytest.raises(ValueError, match="9 ids"):
        code_lengths(np.ones(9, int), 3)


def test_token_files_round_trip_documents_in_id_order(spark, odd_dir, odd_rows):
    sorted_rows = sorted(odd_rows, key=lambda row: (row[0] is None, row[0] or 0))
    doc_tokens = [
        [*reference_token_ids("byte_bpe_50k.json", row[1]), 2] for row in sorted_rows
    ]
    offsets = accumulate(map(len, doc_tokens), initial=0)
    expected = [
        (row[0], start, len(ids), ids_crc32(ids))
        for row, start, ids in zip(sorted_rows, offsets, doc_tokens)
    ]
    assert_same_rows(jobs.stored_token_ids(spark, odd_dir), expected)


def test_documents_with_duplicate_ids_are_stored_in_deterministic_order(
    spark, tmp_path_factory
):
    rows = make_document_rows(
        ["first", "one text", "quite another text", None, "last"], [1, 2, 2, 2, 3]
    )
    results = []
    for input_rows in (rows, rows[::-1]):
        data_dir = write_inputs(tmp_path_factory.mktemp("ties"), documents=input_rows)
        results.append(
            jobs.stored_token_ids(spark, data_dir).orderBy("start").collect()
        )
    assert results[0] == results[1]
    assert [row.doc_id for row in results[0]] == [1, 2, 2, 2, 3]
    assert {row.ids_crc32 for row in results[0]} == {
        ids_crc32([*reference_token_ids("byte_bpe_50k.json", row[1]), 2])
        for row in rows
    }


def test_multi_file_dataset_is_compressed_and_supports_random_access(spark, tmp_path):
    rng = np.random.default_rng(1)
    output_dir = tmp_path / "token files"
    doc_tokens = [
        (rng.zipf(1.5, size) % 500).astype("<u4") for size in rng.integers(0, 900, 200)
    ]
    rows = [*enumerate(ids.tobytes() for ids in doc_tokens), (200, None)]
    tokenized_df = with_conflicting_columns(
        literal_rows(spark, rows, "doc_id long, ids binary")
    )
    manifest = write_token_files(
        tokenized_df, str(output_dir), block_ids=64, ids_per_file=5000
    ).collect()
    all_tokens = np.concatenate(doc_tokens)
    assert len(manifest) > 10
    assert sum(entry.n_bytes for entry in manifest) < len(all_tokens)

    largest_entry = max(manifest, key=lambda entry: entry.n_tokens)
    token_file = TokenFile((output_dir / largest_entry.file).as_uri())
    for start, stop in [(0, 1), (63, 65), (700, 1500), (4000, 10**6), (9, 9)]:
        expected = all_tokens[largest_entry.start :][: largest_entry.n_tokens][
            start:stop
        ]
        assert np.array_equal(token_file.read(start, stop), expected)

    # Simulate a truncated file left behind by a failed task.
    (output_dir / "stray.ids").write_bytes(
        (output_dir / largest_entry.file).read_bytes()[:-4]
    )
    with pytest.raises(ValueError, match="not as long"):
        TokenFile((output_dir / "stray.ids").as_uri())
    actual_df = read_token_files(spark, str(output_dir)).select("doc_id", "ids")
    assert_same_rows(actual_df, [*rows[:-1], (200, b"")])
    with pytest.raises(FileExistsError):
        write_token_files(tokenized_df, str(output_dir))


def test_empty_input_produces_empty_dataset(spark, empty_dir):
    assert jobs.stored_token_ids(spark, empty_dir).count() == 0
