"""Stateless transformations and sinks for the price feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from accrete.functions.formatting import two_decimals
from accrete.functions.numeric import exact_square, is_finite
from accrete.jobs import job
from accrete.sources.folders import new_scratch_path
from accrete.streaming.replay import read_input_stream, run_available_now
from accrete.streaming.sinks import create_file_sink


def square_shares(ticks: DataFrame) -> DataFrame:
    return ticks.select("tick_id", exact_square(col("shares")).alias("square"))


def keep_even(squares: DataFrame) -> DataFrame:
    return squares.where(col("square") % 2 == 0)


def write_price_streams(
    ticks: DataFrame, log_path: str, prices_path: str
) -> list[DataStreamWriter]:
    """Write each finite price as a two-decimal text line, and every tick unrounded to Parquet.

    Each sink has its own checkpoint, so the two can stop and resume independently.
    """
    price = col("price")
    prices = ticks.select("tick_id", price, two_decimals(price).alias("line"))
    lines = prices.where(is_finite(price)).select("line")
    return [
        create_file_sink(lines, log_path, "text"),
        create_file_sink(prices, prices_path),
    ]


@job
def stream_even_squares(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, batches: int = 1
) -> DataFrame:
    """Square each tick's share count and append the even squares to a file sink."""
    warehouse = warehouse or new_scratch_path(spark)
    ticks = read_input_stream(
        spark, data_dir, "price_ticks", ["tick_id", "shares"], warehouse, batches
    )
    squares = ticks.transform(square_shares).transform(keep_even)
    output_path = f"{warehouse}/even_squares"
    run_available_now(create_file_sink(squares, output_path))
    return spark.read.schema(squares.schema).parquet(output_path)


@job
def price_stream_sink(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, batches: int = 1
) -> DataFrame:
    """Log the prices as text under ``price_log`` and return the ticks written to Parquet."""
    warehouse = warehouse or new_scratch_path(spark)
    ticks = read_input_stream(
        spark, data_dir, "price_ticks", ["tick_id", "price"], warehouse, batches
    )
    output_path = f"{warehouse}/prices"
    run_available_now(
        *write_price_streams(ticks, f"{warehouse}/price_log", output_path)
    )
    return spark.read.schema("tick_id bigint, price double, line string").parquet(
        output_path
    )
