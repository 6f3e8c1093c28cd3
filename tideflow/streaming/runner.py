"""Stream sources, batch-versioned state and running a query to the end of its input."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tideflow.sources.tables import committed_versions, latest_version, table_path, write_version


def stream_path(path: str) -> str:
    """A path a file stream accepts: folders as they are, a single file as a one-match glob."""
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        return path[:-1] + f"[{path[-1]}]"
    return path


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(table_path(tables_dir, name)))


def run_to_end(writer: DataStreamWriter, checkpoint: str, available_now: bool = True):
    """Start a query on ``writer`` with its checkpoint and wait until the input is used up."""
    w = writer.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    query = w.start()
    query.awaitTermination()
    return query


class BatchTables:
    """Named tables with one committed version per micro-batch, under ``root``.

    ``previous`` gives the newest version before a batch, so a batch that runs
    again after a restart starts from the same state and writes the same rows;
    ``write`` skips a version that is already committed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def previous(self, name: str, batch_id: int, schema: StructType) -> DataFrame | None:
        got = latest_version(self.spark, self.path(name), below=batch_id)
        return None if got is None else self.spark.read.schema(schema).parquet(got[1])

    def write(self, name: str, batch_id: int, df: DataFrame) -> DataFrame:
        """Commit ``df`` as the batch's version (once) and return that version as stored."""
        path = write_version(df, self.path(name), batch_id)
        return self.spark.read.schema(df.schema).parquet(path)

    def appended(self, name: str, schema: StructType) -> DataFrame:
        """All committed versions together, for outputs that each batch appends to."""
        paths = list(committed_versions(self.spark, self.path(name)).values())
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)


def foreach_batch(fn: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Run ``fn`` on a cached micro-batch that has been read to its end.

    The several actions of ``fn`` then read the input once. A batch that runs again
    after a restart may find its tables written and skip them; reading it first still
    lets Spark commit the state of its aggregations.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.count()
            fn(batch, batch_id)
        finally:
            batch.unpersist()

    return run
