"""Small synthetic text corpora for tests."""

import random
import zlib
from functools import cache

import numpy as np
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from accrete.llm.tokens import resolve_vocabulary_file
from accrete.sources.inputs import SCHEMAS
from accrete.sources.literals import literal_rows

SYLLABLES = {
    "aa": "ka lo mi ra ne tu sa vi po de".split(),
    "bb": "str ung keit sch ach ver ie ß pf ei".split(),
    "cc": "да по ми ра не ту са ви ко ль".split(),
}

# Texts that tokenizers and word splitters tend to get wrong.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "a",
    "'s",
    "  two  spaces   and a tail  ",
    "line\n\n\nbreaks \n mixed\r\nwith returns\n",
    "it's I'll we've 'D don't ''s",
    "non\xa0breaking spaces　   here\x85 and\x1c there\xa0 ",
    "İstanbul ẞ ΟΔΟΣ é ́x ﬁ ½ ≮",
    "中文没有空格，但是有标点。 😀👩‍👩‍👧 𝔘𝔫𝔦",
    "nul\x00inside \x00 a\x00",
    "<|endoftext|> and <|startoftext|>",
    '3.14159, 1,000,000!!! (a)b"c" x;y:z?',
    "averyveryverylongwordthatfitsnocachekey and averyveryverylongwordthatfitsnocachekeyeither",
]

CONFLICTING_COLUMN_NAMES = """row key id ids place identity text_key node leader block n_shingles component_id
    score lang_pred found signals n_words kept host base_failed spans start length offset rank
    sequence_id shard slot size count value vector leaf _bucket _group with.dot""".split()


def words(rng: random.Random, count: int, language: str = "aa") -> list[str]:
    syllables = SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def prose(rng: random.Random, word_count: int, language: str = "aa") -> str:
    return " ".join(words(rng, word_count, language))


def generate_fuzz_texts(count: int) -> list[str]:
    """Generate random texts that mix many character classes at word boundaries."""
    rng = random.Random(0)
    fragments = [
        *sorted(set("".join(EDGE_CASE_TEXTS[1:]))),
        *" \n" * 20,
        "'s",
        "'ll",
        "the",
        "The",
        "12",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(count)]


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_file(name)))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return _load_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def ids_crc32(token_ids) -> int:
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def make_document_rows(
    texts, doc_ids=None, lang="aa", source="example.org"
) -> list[tuple]:
    doc_ids = range(len(texts)) if doc_ids is None else doc_ids
    return [
        (doc_id, text, lang, source, None if text is None else len(text))
        for doc_id, text in zip(doc_ids, texts)
    ]


def documents(spark, rows):
    return literal_rows(spark, rows, SCHEMAS["documents"])


def with_conflicting_columns(df):
    """Add columns whose names collide with operators' output and intermediate columns."""
    extra_cols = (
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    )
    return df.select("*", *extra_cols, create_map(lit(1), lit(2)).alias("unordered"))
