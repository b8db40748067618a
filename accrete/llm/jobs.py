"""Jobs that run each operator on a full raw input with production settings.

Each job returns a compact report, with digests in place of the ids, bytes and spans that the
operators return.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    btrim,
    coalesce,
    col,
    concat_ws,
    crc32,
    least,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    size,
    to_json,
    transform,
    translate,
    trim,
    when,
    xxhash64,
)

from accrete.llm.byte_pairs import BytePairCodec
from accrete.llm.columns import sanitize_text
from accrete.llm.extraction import BlockLabeller
from accrete.llm.language import LanguageBloomFilters
from accrete.llm.lexical_search import BM25Search
from accrete.llm.manifest import MerkleManifest, leaf_digest, proof_digest
from accrete.llm.near_duplicates import JaccardJoin
from accrete.llm.packing import split_into_pieces, assign_pieces_to_sequences
from accrete.llm.page_samples import generate_labelled_pages
from accrete.llm.quality import (
    SIGNALS,
    QualityRules,
    extract_domain,
    with_quality_signals,
)
from accrete.llm.repeats import SubstringDedup
from accrete.llm.secret_samples import generate_labelled_samples
from accrete.llm.secret_scan import BASE_KINDS, SecretScanner
from accrete.llm.sharding import plan_shards
from accrete.llm.token_files import read_token_files, write_token_files
from accrete.llm.tokens import token_count, token_ids, resolve_vocabulary_file
from accrete.llm.vector_search import VectorIndex
from accrete.sources.folders import materialize, new_scratch_path
from accrete.sources.inputs import input_path, read_input

END_ID = 2
WINDOW = 4096
PAGE_COLUMNS = "page_id bigint, url string, html string"
BENCHMARK_COLUMNS = "item_id bigint, text string"

_RECORD_OVERHEAD_BYTES = 16


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components (Jaccard >= 0.75 on 5-word shingles)."""
    return JaccardJoin().components(read_input(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign each document a shard and slot, balancing by bytes and co-locating identical texts."""
    text = coalesce("text", lit(""))
    metadata_df = materialize(
        read_input(spark, data_dir, "documents").select(
            "doc_id",
            (octet_length(text).cast("long") + _RECORD_OVERHEAD_BYTES).alias("size"),
            crc32(text).alias("text_crc32"),
            xxhash64(text).alias("key"),
        )
    )
    plan = plan_shards(metadata_df, col("key"), col("size"), shards)
    assigned_df = plan.place(
        metadata_df.withColumn("law", lit("bytes")), col("key"), col("doc_id")
    )
    return assigned_df.drop("key").withColumn("grown_shard", lit(None).cast("int"))


def nearest_embeddings(
    spark: SparkSession, data_dir: str, neighbours: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the top inner products over all rows for each id divisible by ``query_every``."""
    embeddings_df = read_input(spark, data_dir, "embeddings")
    queries_df = embeddings_df.where(col("vec_id") % query_every == 0)
    return VectorIndex.build(embeddings_df).search(queries_df, neighbours)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack tokenized document pieces into 4096-token sequences and return their positions."""
    pieces_df = document_pieces(read_input(spark, data_dir, "documents"), tokenizer_dir)
    digests_df = pieces_df.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return assign_pieces_to_sequences(materialize(digests_df), WINDOW)


def document_pieces(
    documents_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize with end-of-word BPE, append ``END_ID`` and split to fit the context window."""
    tokenizer_path = resolve_vocabulary_file("word_bpe_49k.json", tokenizer_dir)
    ids = token_ids(documents_df.sparkSession, "text", tokenizer_path, END_ID)
    return split_into_pieces(documents_df.select("doc_id", ids.alias("ids")), WINDOW)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents_df = read_input(spark, data_dir, "documents").withColumn(
        "held_out", (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    )
    filters = LanguageBloomFilters.fit(documents_df.where("NOT held_out"))
    return filters.identify(documents_df.select("doc_id", "held_out", "text")).drop(
        "text"
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids to Huffman-coded files in ``doc_id`` order and summarize their contents.

    Null ids sort last. Rows with a duplicate ``doc_id`` are all stored, ordered by text hash.
    """
    folder = folder or new_scratch_path(spark, "tokens")
    ids = token_ids(
        spark,
        "text",
        resolve_vocabulary_file("byte_bpe_50k.json", tokenizer_dir),
        END_ID,
    )
    # Sort before tokenizing, because the texts are smaller than their token ids.
    sorted_df = read_input(spark, data_dir, "documents").orderBy(
        asc_nulls_last("doc_id"), xxhash64("text")
    )
    write_token_files(sorted_df.select("doc_id", ids.alias("ids")), folder)
    return read_token_files(spark, folder).select(
        "doc_id",
        "start",
        token_count("ids").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing menus, ads, comments and other boilerplate."""
    pages_df = spark.read.schema(PAGE_COLUMNS).parquet(input_path(data_dir, "pages"))
    labeller = BlockLabeller.fit(materialize(generate_labelled_pages(pages_df)))
    texts_df = pages_df.select(
        "page_id", "url", labeller.main_text("html").alias("text")
    )
    return texts_df.withColumn("n_chars", length("text").cast("long"))


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's multilingual BPE token ids and their decoded bytes."""
    codec = BytePairCodec(
        spark, resolve_vocabulary_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    documents_df = read_input(spark, data_dir, "documents")
    return documents_df.select("doc_id", codec.round_trip("text").alias("trip")).select(
        "doc_id",
        size("trip.ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("trip.ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality signals and check each document and its ``source`` host against the rules."""
    measured_df = with_quality_signals(
        read_input(spark, data_dir, "documents").select("doc_id", "source", "text")
    )
    signals_df = materialize(measured_df.select("doc_id", "source", *SIGNALS))
    return QualityRules().assess(signals_df, extract_domain("source")).drop("source")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents for secrets. Return all spans, plus counts and a digest for the base kinds."""
    documents_df = read_input(spark, data_dir, "documents").select("doc_id", "text")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(parts, ",")

    scanner = SecretScanner.fit(generate_labelled_samples(documents_df))
    return scanner.scan(documents_df).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans that also occur in an earlier document and summarize the result."""
    documents_df = read_input(spark, data_dir, "documents").select("doc_id", "text")
    # Most separators are already a single space, so only match the other whitespace.
    normalized_text = regexp_replace(
        sanitize_text("text"), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    deduplicated_df = (
        SubstringDedup().remove(documents_df).withColumn("kept", trim(normalized_text))
    )
    total_bytes = octet_length("kept")
    non_space_bytes = octet_length(replace("kept", lit(" ")))
    return deduplicated_df.select(
        "doc_id",
        (
            total_bytes
            - non_space_bytes
            + least(total_bytes, lit(1))
            + col("n_removed")
        ).alias("n_words"),
        "n_removed",
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_matches(
    spark: SparkSession, data_dir: str, results: int = 10
) -> DataFrame:
    """Return the top documents by BM25 for each benchmark item, to find possible contamination."""
    items_df = spark.read.schema(BENCHMARK_COLUMNS).parquet(
        input_path(data_dir, "benchmark")
    )
    return BM25Search(results).search(
        items_df, read_input(spark, data_dir, "documents")
    )


def document_manifest(
    spark: SparkSession, data_dir: str, tamper_every: int = 5
) -> DataFrame:
    """Build a Merkle manifest and verify each document's proof under simulated tampering.

    About one in ``tamper_every`` documents is checked with A-Z lowercased, and fails verification
    if that changed its text. The manifest itself is built from the unmodified documents.
    """
    should_tamper = crc32(col("doc_id").cast("string")) % tamper_every == 0
    fields = ("doc_id", "source", "lang", "n_chars")
    tampered_digest = leaf_digest(
        *fields, translate("text", ascii_uppercase, ascii_lowercase)
    )
    leaves_df = read_input(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        leaf_digest(*fields, "text").alias("leaf"),
        when(should_tamper, tampered_digest).alias("tampered"),
    )
    verification_df = MerkleManifest.build(leaves_df).verify(
        coalesce("tampered", "leaf")
    )
    return verification_df.select(
        *("doc_id", "leaf", "subroot", "root"),
        proof_digest("proof").alias("proof_sha256"),
        *("folded_root", "verified"),
    )
