"""Document tokenization.

Token ids are packed into one binary value per document as little-endian unsigned 32-bit integers.
Most words in a corpus repeat, so each Python worker encodes a word once and caches its ids.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from accrete.llm.batches import pack, sliced_udf
from accrete.llm.columns import sanitize_text
from accrete.llm.word_cache import ID_TYPE, Encoded, WordCache

ID_BYTES = np.dtype(ID_TYPE).itemsize

_PIECES_PER_CALL = 100
_PROBE_TEXT = "One, two;  it's 3.14!\n\nÉté  (x)\t中文 é. 'll\n end "


def resolve_vocabulary_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


def token_count(ids: Column | str) -> Column:
    return (octet_length(ids) / ID_BYTES).cast("long")


def token_ids(
    spark: SparkSession,
    text: Column | str,
    tokenizer_file: Path,
    end_id: int | None = None,
) -> Column:
    """Tokenize the full text with a ``tokenizers`` file, appending ``end_id`` if given.

    Null is treated as empty text. The tokenizer adds no special tokens, and any that appear in the
    input are encoded as plain text.
    """
    get_encoder = cache_per_worker(
        spark, _build_text_encoder, Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize(texts: pa.Array) -> pa.Array:
        ids, counts = get_encoder()(texts)
        if end_id is None:
            return pack(ids, counts)
        return pack(np.insert(ids, np.cumsum(counts), end_id), counts + 1)

    return sliced_udf(tokenize, "binary")(sanitize_text(text))


def cache_per_worker(
    spark: SparkSession, factory: Callable, vocabulary: str | bytes
) -> Callable:
    """Return a getter that evaluates ``factory(vocabulary)`` once per Python worker and caches it.

    Workers reuse a broadcast value across tasks and release it when the query finishes.
    """
    broadcast = spark.sparkContext.broadcast({"vocabulary": vocabulary})

    def get_or_create():
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["vocabulary"])
        return cache["built"]

    return get_or_create


def _build_text_encoder(definition: str) -> Callable[[pa.Array], Encoded]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_pieces(pieces: Sequence[str]) -> Encoded:
        ids, piece_indices = array("I"), []
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            batch = pieces[start : start + _PIECES_PER_CALL]
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.fromlist(encoding.ids)
            piece_indices.append(np.asarray(array("q", encoding.word_ids)) + start)
        return np.asarray(ids), np.bincount(
            np.concatenate(piece_indices), minlength=len(pieces)
        )

    word_cache = WordCache(encode_pieces)
    if np.array_equal(
        word_cache(pa.array([_PROBE_TEXT]))[0], encode_pieces([_PROBE_TEXT])[0]
    ):
        return word_cache
    # This tokenizer marks the start of a text or merges across words, so bypass the word cache.
    return lambda texts: encode_pieces(texts.to_pylist())
