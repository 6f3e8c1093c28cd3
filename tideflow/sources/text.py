"""Text inputs: lines of files, as a table or a stream, and a numbered sequence source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line of the files under ``path``: value."""
    return spark.read.text(path)


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text lines of files as they appear under ``path``, as a stream.

    Run with ``trigger(availableNow=True)`` the stream ends with its input.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def generate_sequence(spark: SparkSession, n: int, prefix: str = "Number:") -> DataFrame:
    """``prefix`` followed by 0 .. n-1, one row each, spread over the default parallelism."""
    return spark.range(n).select(F.concat(F.lit(prefix), F.col("id").cast("string")).alias("value"))


def stream_sequence(spark: SparkSession, rows_per_second: int, prefix: str = "Number:") -> DataFrame:
    """An endless rate-limited stream of ``prefix`` + counter from 0."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return rate.select(F.concat(F.lit(prefix), F.col("value").cast("string")).alias("value"))
