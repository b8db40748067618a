"""Test the manifest against reference Merkle trees built in pure Python. All rows are synthetic."""

import zlib
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from accrete.llm import jobs
from accrete.llm.manifest import MerkleManifest, leaf_digest
from tests.llm.corpus import make_document_rows, documents, with_conflicting_columns
from tests.support import assert_same_rows, to_sorted_rows, write_inputs

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def sha256_hex(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(doc_id, text, lang, source, n_chars):
    values = (doc_id, source, lang, n_chars, text)
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def reference_merkle_tree(nodes, arity):
    """Return the Merkle root and the inclusion proof for each leaf."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for leaf_idx, proof in enumerate(proofs):
            group_idx, offset = divmod(leaf_idx // leaves_per_node, arity)
            proof.append(
                (
                    "".join(groups[group_idx][:offset]),
                    "".join(groups[group_idx][offset + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            sha256_hex(*group) for group in groups
        ], leaves_per_node * arity
    return nodes[0], proofs


def reference_manifest_entries(rows, arity):
    by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], reference_leaf_hash(*row))
    ):
        by_source[row[3]].append(row)
    sources = sorted(
        by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    trees = [
        reference_merkle_tree(
            [reference_leaf_hash(*row) for row in by_source[source]], arity
        )
        for source in sources
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], arity
    )
    for source, (subroot, proofs), subroot_proof in zip(sources, trees, subroot_proofs):
        for row, proof in zip(by_source[source], proofs):
            yield row, subroot, root, proof + subroot_proof


def leaves(spark, rows):
    return documents(spark, rows).withColumn("leaf", leaf_digest(*FIELDS))


def make_rows_by_source(sizes):
    return [
        row
        for source, size in sizes.items()
        for row in make_document_rows([f"Text {n}" for n in range(size)], source=source)
    ]


@pytest.mark.parametrize(
    "arity, sizes",
    [(2, {None: 1, "": 2, "a": 5}), (3, {"a": 10}), (16, {"a": 1})],
    ids=["binary", "one source", "one row"],
)
def test_entries_match_reference_merkle_tree(spark, arity, sizes):
    rows = make_rows_by_source(sizes)
    manifest = MerkleManifest.build(leaves(spark, rows), arity)
    expected = [
        (*row, reference_leaf_hash(*row), *rest)
        for row, *rest in reference_manifest_entries(rows, arity)
    ]
    assert_same_rows(manifest.entries, expected)
    assert_same_rows(manifest.subroots, {(row[3], row[6]) for row in expected})
    assert manifest.root == expected[0][7]
    assert to_sorted_rows(manifest.verify("leaf").select("verified").distinct()) == [
        (True,)
    ]


def test_job_matches_reference_on_edge_case_rows_and_skewed_source(
    spark, odd_rows, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    # The last two source names sort in opposite orders by UTF-8 bytes and UTF-16 code units.
    sizes = {
        "hot": 700,
        "16": 16,
        "17": 17,
        "257": 257,
        "": 2,
        "～": 1,
        "\U0001f600": 1,
    }
    rows = odd_rows + make_rows_by_source(sizes | dict.fromkeys("abcdefghijkl", 3))
    rows += make_document_rows(["Another text under a used id"], [3], source="hot")

    def build_expected_row(row, subroot, root, proof):
        doc_id, text, *metadata = row
        if text and doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0:
            text = text.encode().lower().decode()
        node_hash = reference_leaf_hash(doc_id, text, *metadata)
        for left, right in proof:
            node_hash = sha256_hex(left, node_hash, right)
        proof_hash = sha256_hex(*(siblings for step in proof for siblings in step))
        return (
            doc_id,
            reference_leaf_hash(*row),
            subroot,
            root,
            proof_hash,
            node_hash,
            node_hash == root,
        )

    expected = [
        build_expected_row(*entry) for entry in reference_manifest_entries(rows, 16)
    ]
    assert 100 < sum(not row[-1] for row in expected) < 300
    data_dir = write_inputs(tmp_path, documents=rows)
    assert_same_rows(jobs.document_manifest(spark, data_dir), expected)


def test_extra_columns_are_preserved_and_null_leaf_fails_verification(spark):
    input_df = with_conflicting_columns(leaves(spark, make_rows_by_source({"a": 3})))
    input_df = input_df.withColumns(
        dict.fromkeys(["tree", "index", "hash", "proof"], lit("extra"))
    )
    result_df = MerkleManifest.build(input_df).verify(
        when(col("doc_id") > 0, col("leaf"))
    )
    assert to_sorted_rows(
        result_df.select("doc_id", "verified", "tree", "row", F.size("proof"))
    ) == [(doc_id, doc_id > 0, "extra", "extra", 1) for doc_id in range(3)]


def test_empty_table_has_no_root(spark):
    manifest = MerkleManifest.build(leaves(spark, []))
    assert manifest.root is None and manifest.verify("leaf").isEmpty()
