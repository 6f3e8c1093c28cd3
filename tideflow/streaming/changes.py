"""Tables kept current by a stream: each batch adds the rows it changed, readers take the latest of each key.

A batch writes as much as it changed, however large the table is. If a batch runs again
after a restart, it adds the same rows under the same number, which changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tideflow.streaming.runner import run_to_end

BATCH = "_batch"


def adding_to(path: str) -> Callable[[DataFrame, int], None]:
    """A batch writer that adds its rows, with the number of the batch, to the table at ``path``."""

    def write(rows: DataFrame, batch_id: int) -> None:
        rows.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    return write


def added_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows that batches have added at ``path``, with their batch numbers, each once."""
    schema = StructType([*schema.fields, StructField(BATCH, LongType())])
    # The folder is missing until the first batch has ended.
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path).distinct()


def latest_rows(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """The rows of ``keys`` as the last batch that changed them left them."""
    rows = added_rows(spark, path, schema)
    last = rows.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in schema.names if c not in keys]), BATCH).alias("_last"))
    return last.select(*keys, "_last.*").select(*schema.names)


def keep_current(groups: DataFrame, keys: Sequence[str], path: str, checkpoint: str, available_now: bool = True) -> DataFrame:
    """Run a streaming aggregation by ``keys`` and return its groups as they stand after the last batch."""
    writer = groups.writeStream.outputMode("update").foreachBatch(adding_to(path))
    run_to_end(writer, checkpoint, available_now)
    return latest_rows(groups.sparkSession, path, groups.schema, keys)
