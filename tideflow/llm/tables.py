"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideflow.session import new_run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    Cuts the lineage, so that losing an executor later repeats only later work.
    """
    path = f"{new_run_dir(df.sparkSession, job)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(df: DataFrame) -> int:
    """The session's shuffle partition count, which the cluster sets to fit the data."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def text_key(text: Column) -> list[Column]:
    """A 96-bit identity of a text, for joins that must survive null and repeated row ids."""
    text = F.coalesce(text, F.lit(""))
    return [F.xxhash64(text).alias("text_hash"), F.hash(text).alias("text_hash2")]


def row_key() -> list[Column]:
    """A 96-bit identity of a document: its id and text together."""
    row = (F.coalesce(F.col("doc_id"), F.lit(-1)), F.coalesce(F.col("text"), F.lit("")))
    return [F.xxhash64(*row).alias("row_hash"), F.hash(*row).alias("row_hash2")]
