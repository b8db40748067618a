import json
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from accrete.llm import word_cache
from accrete.llm.tokens import token_ids, resolve_vocabulary_file
from accrete.sources.literals import literal_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    prose,
    generate_fuzz_texts,
)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_tokenization_matches_full_text_tokenization(spark, name):
    texts = [*EDGE_CASE_TEXTS, *generate_fuzz_texts(3000)]
    ids_col = token_ids(spark, "text", resolve_vocabulary_file(name))
    rows = (
        literal_rows(spark, zip(texts), "text string")
        .coalesce(2)
        .select("text", ids_col)
        .collect()
    )
    for text, packed_ids in rows:
        assert np.frombuffer(packed_ids, "<u4").tolist() == reference_token_ids(
            name, text
        ), repr(text)


def test_tokenizer_with_prefix_space_encodes_full_text(spark, tmp_path):
    config = json.loads(resolve_vocabulary_file("byte_bpe_50k.json").read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "marked.json").write_text(json.dumps(config))
    text = "One, two.\nThree"
    ids_col = token_ids(spark, "text", tmp_path / "marked.json", end_id=7)
    packed_ids = (
        literal_rows(spark, [(text,)], "text string").select(ids_col).first()[0]
    )
    expected = Tokenizer.from_file(str(tmp_path / "marked.json")).encode(text).ids
    assert np.frombuffer(packed_ids, "<u4").tolist() == [*expected, 7]


def test_word_cache_returns_correct_ids_when_full(monkeypatch):
    monkeypatch.setattr(word_cache, "_MAX_WORDS", 100)
    monkeypatch.setattr(word_cache, "_WORDS_AT_ONCE", 50)

    def encode_code_points(words):
        return np.array(list(map(ord, "".join(words)))), np.array(list(map(len, words)))

    cache = word_cache.WordCache(encode_code_points)
    rng = random.Random(0)
    for size in (20, 20, 1000, 20):
        text = prose(rng, size)
        assert cache(pa.array([text]))[0].tolist() == list(map(ord, text))


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        resolve_vocabulary_file("any.json")
