import os
import random

import numpy as np

import corpus_pipeline
from accrete.sources.folders import materialize
from tests.llm.corpus import (
    make_document_rows,
    documents,
    reference_token_ids,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_sorted_rows, write_inputs


def test_each_stage_filters_or_redacts_only_targeted_documents(spark):
    rng = random.Random(0)
    clean = make_document_rows([*(prose(rng, 60) for _ in range(20)), prose(rng, 9000)])
    clean += [(None, prose(rng, 60), None, None, None)]
    prefix_text = prose(rng, 60)
    # This API key is a dummy value for the test.
    unredacted = make_document_rows([f"{prefix_text} api_key=Zq3xW8pLr5Tn2VbK"], [40])
    redacted = make_document_rows([f"{prefix_text} api_key=[SECRET]"], [40])
    duplicates = [
        *make_document_rows([clean[0][1], clean[1][1] + " kalo"], [50, 51]),
        clean[2],
    ]
    low_quality = make_document_rows(["kalo mira", "kalo mira netu " * 40], [60, 61])
    unknown_lang = make_document_rows(
        [None, "", "1 2 3 " * 30, "ไทย " * 30], range(70, 74), lang=None
    )

    input_df = with_conflicting_columns(
        documents(spark, clean + unredacted + duplicates + low_quality + unknown_lang)
    )
    expected_by_stage = [
        clean + unredacted + duplicates + low_quality,
        clean + unredacted + duplicates,
        clean + unredacted,
        clean + redacted,
    ]
    docs_df = input_df
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs_df = materialize(stage(spark, docs_df, ""))
        assert docs_df.dtypes == input_df.dtypes
        assert_same_rows(docs_df.select(docs_df.columns[:5]), expected)

    token_ids_by_doc = {}
    for segment in (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, "").orderBy("start").collect()
    ):
        token_ids_by_doc.setdefault(segment.doc_id, []).extend(
            np.frombuffer(segment.ids, "<u4")
        )
    assert token_ids_by_doc == {
        row[0]: [*reference_token_ids("word_bpe_49k.json", row[1]), 2]
        for row in clean + redacted
    }


def test_run_packs_retained_documents_and_deletes_intermediate_outputs(spark, tmp_path):
    rng = random.Random(1)
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    texts = [prose(rng, 60) for _ in range(20)]
    data_dir = write_inputs(
        tmp_path, documents=make_document_rows([*texts, texts[3], "kalo", None])
    )
    os.makedirs(checkpoint_dir, exist_ok=True)
    entries_before = set(os.listdir(checkpoint_dir))
    packed_df = corpus_pipeline.run(spark, data_dir)
    assert [
        name.split("-")[0] for name in set(os.listdir(checkpoint_dir)) - entries_before
    ] == ["packing"]
    assert to_sorted_rows(packed_df.select("doc_id", "length")) == [
        (n, len(reference_token_ids("word_bpe_49k.json", text)) + 1)
        for n, text in enumerate(texts)
    ]


def test_run_returns_no_rows_for_empty_input(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).count() == 0
