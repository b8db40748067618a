"""Spark session builders with the settings that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Daily loads and tree levels repeat the same plans, so cache the code to avoid recompiling.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression costs more than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Single-machine batch jobs need GC throughput rather than short pauses.
LOCAL_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the master specified by ``spark-submit`` or ``settings``."""
    options = {**_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("accrete").config(map=options).getOrCreate()


def local_session(
    cores: int = 8, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session tuned to use all cores on inputs of a few megabytes."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.driver.extraJavaOptions": LOCAL_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.files.openCostInBytes": "512k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
            **(settings or {}),
        }
    )


@contextmanager
def session_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
