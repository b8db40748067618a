"""Update feature scores incrementally from a stream of labelled samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from accrete.functions.numeric import rounded
from accrete.jobs import job
from accrete.operators.information import feature_counts, information_gain
from accrete.plans.mutations import FEATURES, labelled
from accrete.session import session_setting
from accrete.sources.folders import new_scratch_path
from accrete.sources.tables import TableSpec
from accrete.streaming.replay import (
    DEFAULT_BATCHES,
    read_input_stream,
    run_available_now,
)
from accrete.streaming.sinks import create_table_sink

# Kept low because each shuffle partition commits a state store per micro-batch, and the state is
# only a few hundred counts. Scan and partial aggregation parallelism are unaffected.
STATE_PARTITIONS = 4

FEATURE_GAINS = TableSpec(
    "feature_gains", "feature string, n_samples bigint, gain double"
)


def update_information_gain(samples: DataFrame, warehouse: str) -> DataStreamWriter:
    """Write each feature's information gain over all samples so far after every micro-batch.

    The streaming state is one count per feature, value and class, so no sample is read twice.
    """
    table = FEATURE_GAINS.open(samples.sparkSession, warehouse)

    def process_batch(counts: DataFrame, batch_id: int) -> None:
        gains = information_gain(counts, "label").select(
            "feature", "n_samples", rounded("gain")
        )
        table.overwrite(gains, mark=batch_id)

    running_counts = feature_counts(labelled(samples), FEATURES, "label")
    return create_table_sink(running_counts, table, process_batch).outputMode(
        "complete"
    )


@job
def stream_information_gain(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the samples and return each feature's final information gain."""
    warehouse = warehouse or new_scratch_path(spark)
    columns = ["sample_name", *FEATURES]
    samples = read_input_stream(
        spark, data_dir, "mutations", columns, warehouse, batches
    )
    shuffle_override = session_setting(
        spark, "spark.sql.shuffle.partitions", STATE_PARTITIONS
    )
    writer = update_information_gain(samples, warehouse)
    run_available_now(writer, while_starting=shuffle_override)
    return FEATURE_GAINS.open(spark, warehouse).read()
