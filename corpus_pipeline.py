"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the raw input directory. Any model
a stage uses is fitted on the documents it receives. All stages but the last preserve their input
columns, including extra ones, and every stage accepts an empty DataFrame.
Long texts are never truncated. Duplicate rows are either all kept or all dropped, except by
near-duplicate removal, which keeps one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from accrete.llm.jobs import WINDOW, document_pieces
from accrete.llm.language import LanguageBloomFilters
from accrete.llm.near_duplicates import JaccardJoin
from accrete.llm.packing import assign_pieces_to_sequences
from accrete.llm.quality import QualityRules, extract_domain
from accrete.llm.secret_samples import generate_labelled_samples
from accrete.llm.secret_scan import SecretScanner
from accrete.sources.folders import Folder, materialize, new_scratch_path, transient
from accrete.sources.inputs import read_input


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the labelled languages.

    A null ``lang`` alone does not drop a row. With no labelled rows to fit on, all rows are kept.
    """
    return LanguageBloomFilters.fit(docs).keep_identified(docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and all texts from a mostly low-quality ``source``."""
    return QualityRules().keep(docs, extract_domain("source"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep a single row, with the lowest ``doc_id``, per cluster of exact and near duplicates."""
    return JaccardJoin().deduplicate(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder, keeping all rows. Null and clean texts are unchanged."""
    return SecretScanner.fit(generate_labelled_samples(docs)).redact(
        docs, length_column="n_chars"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token ``ids`` and its position in a packed sequence.

    A null text yields only the end-of-document token. ``packing.assemble_sequences`` combines these
    rows into padded sequences.
    """
    packed_df = assign_pieces_to_sequences(materialize(document_pieces(docs)), WINDOW)
    return packed_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each output in the shared scratch directory.

    A stage's output is deleted once the next is written, so only the final result remains.
    """
    docs = read_input(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with transient(spark):
            output_df = stage(spark, docs, sf_dir)
            output_df.write.parquet(path)
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.schema(output_df.schema).parquet(path)
        previous_dir = Folder(spark, path)
    return docs
