import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from accrete.llm import jobs, language
from accrete.llm.language import LanguageBloomFilters
from accrete.sources.inputs import read_input
from tests.llm.corpus import (
    SYLLABLES,
    make_document_rows,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, write_inputs


@pytest.fixture(scope="module")
def filters(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, prose(rng, 200, lang), lang, None, None)
        for count, lang in zip((30, 20, 10), SYLLABLES)
        for doc_id in range(count)
    ]
    return LanguageBloomFilters.fit(with_conflicting_columns(documents(spark, rows)))


def predict_languages(spark, filters, texts):
    predictions_df = filters.identify(
        with_conflicting_columns(documents(spark, make_document_rows(texts)))
    )
    return [
        (row.lang_pred, row.score) for row in predictions_df.orderBy("doc_id").collect()
    ]


def ngrams(text):
    padded_words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    char_ngrams = (
        word[start : start + size]
        for word in padded_words
        for size in range(1, 6)
        for start in range(len(word) - size + 1)
    )
    return [ngram for ngram in char_ngrams if ngram.strip()]


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    labels_df = read_input(spark, sample_dir, "documents").select("doc_id", "lang")
    rows = (
        jobs.document_languages(spark, sample_dir).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.97


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out_ids = [n for n in range(40) if zlib.crc32(str(n).encode()) % 4 == 2]
    rows = [
        (n, "kalo mira", "held" if n in held_out_ids else "aa", None, None)
        for n in range(40)
    ]
    predictions_df = jobs.document_languages(
        spark, write_inputs(tmp_path, documents=rows)
    )
    assert {row.lang_pred for row in predictions_df.collect()} == {"aa"}


def test_score_is_fraction_of_ngrams_seen_in_training(spark):
    training_text = "Kalo mira, netu"
    texts = ["kalo", "MIRATU kal-o 12", "netuß x"]
    filters = LanguageBloomFilters.fit(
        documents(spark, make_document_rows([training_text]))
    )
    expected = [
        np.mean([ngram in ngrams(training_text) for ngram in ngrams(text)])
        for text in texts
    ]
    assert [
        score for _, score in predict_languages(spark, filters, texts)
    ] == pytest.approx(expected)


def test_saturated_filter_false_positives_do_not_bias_prediction(spark, filters):
    noise = np.random.default_rng(0).random(filters.cells.shape) < 0.9
    saturated = LanguageBloomFilters(
        filters.languages, filters.cells | noise.astype(np.uint8) << 2
    )
    assert saturated.false_positive_rates()[2] > 0.7
    rng = random.Random(1)
    unseen_text = " ".join(
        "".join(rng.choices("αβγδεζηθικλμνξ", k=6)) for _ in range(300)
    )
    [(lang_pred, score)] = predict_languages(
        spark, saturated, [f"{prose(rng, 300)} {unseen_text}"]
    )
    assert lang_pred == "aa" and score < 0.7


def test_supports_more_languages_than_bits_in_a_byte(spark):
    texts = [chr(0x4E00 + n) * 3 for n in range(20)]
    rows = [(n, text, f"l{n}", None, None) for n, text in enumerate(texts)]
    predictions = predict_languages(
        spark, LanguageBloomFilters.fit(documents(spark, rows)), texts
    )
    assert [lang_pred for lang_pred, _ in predictions] == [row[2] for row in rows]


def test_handles_edge_case_texts(spark, filters):
    rng = random.Random(2)
    mixed_language_text = f"{prose(rng, 20_000)} {prose(rng, 200_000, 'cc')}"
    predictions = predict_languages(
        spark, filters, [None, "", " \n", "12 + 3 😀", "ไทย", mixed_language_text]
    )
    assert predictions[:5] == [("und", 0.0)] * 4 + [("aa", 0.0)]
    assert predictions[5][0] == "cc"


def test_keeps_only_rows_in_known_languages(spark, filters):
    rows = make_document_rows(
        ["kalo mira", "kalo mira", "ไทย", "12", None], [1, 1, 2, 3, 4], lang=None
    )
    input_df = with_conflicting_columns(documents(spark, rows))
    filtered_df = filters.keep_identified(input_df)
    assert filtered_df.dtypes == input_df.dtypes
    assert_same_rows(filtered_df.select("doc_id", "score"), [(1, "extra")] * 2)


def test_handles_unlabelled_and_empty_training_data(spark, empty_dir):
    unlabelled_df = documents(spark, make_document_rows(["kalo"])).withColumn(
        "lang", lit(None)
    )
    assert predict_languages(
        spark, LanguageBloomFilters.fit(unlabelled_df), ["kalo"]
    ) == [("und", 0.0)]
    assert jobs.document_languages(spark, empty_dir).collect() == []


def test_predictions_match_exact_ngram_lookup_with_small_chunks(spark, monkeypatch):
    monkeypatch.setattr(language, "_STRETCH", 3)
    training_texts = {"zz": "kalo mira", "aa": "kalo netu"}
    rows = make_document_rows(
        training_texts["zz"].split(), lang="zz"
    ) + make_document_rows([training_texts["aa"]])
    texts = ["kalo", "netuka lo", "miranet", "mi tu tu"]

    def reference_prediction(text):
        scores = {
            lang: np.mean([ngram in ngrams(training_text) for ngram in ngrams(text)])
            for lang, training_text in training_texts.items()
        }
        # Ties resolve to the first entry, which is the language with more documents.
        return max(scores, key=scores.get), pytest.approx(max(scores.values()))

    filters = LanguageBloomFilters.fit(documents(spark, rows))
    assert predict_languages(spark, filters, texts) == list(
        map(reference_prediction, texts)
    )


def test_peak_memory_is_bounded_for_very_long_word(filters):
    text = pa.array(["kalomira" * 2_500_000])
    tracemalloc.start()
    [prediction] = language._predict(
        text, filters.languages, filters.cells, np.zeros(3)
    ).to_pylist()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert prediction["lang_pred"] == "aa" and peak_bytes < 500 << 20
