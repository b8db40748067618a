"""Synthetic labelled strings for training the secret scanner without hand-labelled data.

Negative samples are identifiers built from corpus words and common programming terms, so that long
words in the corpus's languages are not flagged. Dates, versions and public ids are negatives too.
Positive samples are hash digests encoded in the alphabets commonly used for secret keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    explode,
    format_string,
    get,
    initcap,
    inline,
    left,
    lit,
    lower,
    md5,
    pmod,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    sequence,
    sha2,
    size,
    struct,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    year,
)

from accrete.functions.planning import evaluate_once
from accrete.llm.columns import sanitize_text
from accrete.llm.sampling import sample_by_hash

# Common words in identifiers, paths and settings.
_PROGRAMMING_TERMS = """
    abstract access account action adapter address api application array async attribute auth backup
    batch buffer build builder button cache callback category change check class click client column
    command component config connection content context controller count create current customer
    data database default delete description dialog directory display document download element
    enable error event exception execute export factory field file filter find format frame function
    get global group handler header helper http id image impl import index info init input instance
    interface internal item java json key label layout length level library list listener load local
    log main manager mapping max message method min mode model module name network node number
    object on option order output package page parameter parse path pool process product project
    property provider public query queue read record request resource response result row runtime
    schema search security select server service session set settings size source src start state
    static status storage stream string style system table target task template test text thread
    time timeout to type update url user utils validate value version view widget window with worker
    write xml zone
""".split()

# Characters that are repeated in separator lines and placeholder keys.
_FILLERS = list("-_+/xXA")

_PLAIN_WORD_PATTERN = r"(?<![^\s])([A-Za-z][a-z]{1,23})(?=[.,;:!?]?(?:\s|$))"
_TERM_DRAWS = 20_000


def generate_labelled_samples(
    documents: DataFrame, max_documents: int = 400, phrases_per_document: int = 50
) -> DataFrame:
    """Generate deterministic training samples with ``value`` and ``is_random`` columns.

    Samples up to ``phrases_per_document`` word triples from each of up to ``max_documents``
    documents. If the corpus is empty, only the programming terms are used.
    """
    texts_df = documents.select(sanitize_text("text").alias("text"))
    corpus_df = (
        sample_by_hash(texts_df, "text", max_documents)
        .select(
            xxhash64("text").alias("draw"),
            evaluate_once(regexp_extract_all("text", lit(_PLAIN_WORD_PATTERN))).alias(
                "words"
            ),
        )
        .where(size("words") > 0)
    )
    phrase_index = explode(sequence(lit(1), lit(phrases_per_document)))
    corpus_df = corpus_df.withColumn("turn", phrase_index)
    corpus_df = corpus_df.withColumn("draw", xxhash64("draw", "turn"))
    terms_df = documents.sparkSession.range(_TERM_DRAWS).select(
        col("id").alias("draw"), lit(_PROGRAMMING_TERMS).alias("words")
    )

    phrases_df = _build_phrases(corpus_df).unionByName(_build_phrases(terms_df))
    negatives = [*_generate_identifiers(), _generate_public_id()]
    labelled_samples = [
        struct(value.alias("value"), lit(is_random).alias("is_random"))
        for is_random, values in (
            (False, negatives),
            (True, _generate_random_strings()),
        )
        for value in values
    ]
    return phrases_df.select(inline(array(*labelled_samples)))


def _build_phrases(df: DataFrame) -> DataFrame:
    word_indices = (pmod(F.hash("draw", lit(i)), size("words")) for i in range(3))
    words = array(*(lower(get("words", index)) for index in word_indices))
    return df.select("draw", words.alias("words"))


def _generate_identifiers() -> list[Column]:
    first, second, third = (col("words")[i] for i in range(3))
    number = pmod(F.hash("draw"), lit(3000))
    separator = get(lit(["_", "-", "/", "_"]), number % 4)
    counters_and_years = array(number % 10, number % 100, 1990 + number % 45)
    suffix = get(counters_and_years, number % 3).cast("string")
    return [
        concat(first, second, third),
        concat(first, initcap(second), initcap(third)),
        concat(initcap(first), upper(left(second, lit(3))), initcap(third)),
        concat(first, separator, second, separator, third),
        upper(concat_ws("_", first, second, third)),
        when(number % 10 == 0, repeat(get(lit(_FILLERS), number % len(_FILLERS)), 12)),
        when(number % 5 == 0, concat(first, suffix, separator, second)).otherwise(
            concat(initcap(first), separator, second, separator, suffix)
        ),
    ]


def _generate_public_id() -> Column:
    """Generate a digit-heavy string that is not a secret: a date, version, CVE id or UUID."""
    word, seed = col("words")[0], col("draw")
    number = pmod(F.hash(seed), lit(100_000))
    since, until = (
        date_from_unix_date(number % 25_000 + days) for days in (0, number % 400)
    )
    digest = md5(seed.cast("string"))
    uuid = regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    variants = [
        concat_ws("/", since, until),
        format_string("%sT%02d-%02d", since.cast("string"), number % 24, number % 60),
        format_string("%s-v%d-%d-rc%d", word, number % 9, number % 31, number % 4),
        format_string("CVE-%d-%d-%s", year(since), number, word),
        uuid,
        when(number % 3 == 0, upper(uuid)).otherwise(uuid),
    ]
    return get(array(*variants), pmod(seed, lit(len(variants))).cast("int"))


def _generate_random_strings() -> list[Column]:
    digest = sha2(col("draw").cast("string"), 256)
    base64 = F.base64(unhex(digest))
    alphanumeric = translate(base64, "+/=", "")
    return [
        base64,
        translate(reverse(base64), "+/", "-_"),
        left(upper(alphanumeric), lit(12)),
        left(lower(alphanumeric), lit(12)),
        left(digest, lit(8)),
    ]
