"""Appending a table to a relational database through JDBC.

Spark writes each partition in its own transaction, in batches of
``batch_size`` rows; a failed task is rolled back and retried by Spark up to
``spark.task.maxFailures`` times, so each row is inserted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BATCH_ROWS = 1000


def write_jdbc(df: DataFrame, url: str, table: str, driver: str | None = None, batch_size: int = BATCH_ROWS,
               partitions: int | None = None, properties: dict[str, str] | None = None) -> None:
    """Append ``df`` to ``table``; ``partitions`` bounds the number of parallel connections."""
    out = df if partitions is None else df.coalesce(partitions)
    writer = out.write.format("jdbc").mode("append").option("url", url).option("dbtable", table) \
        .option("batchsize", batch_size).option("isolationLevel", "READ_COMMITTED")
    if driver:
        writer = writer.option("driver", driver)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def read_jdbc(spark: SparkSession, url: str, table: str, driver: str | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 1) -> DataFrame:
    """Read a table; with a numeric ``partition_column`` the scan is split into ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if driver:
        reader = reader.option("driver", driver)
    if partition_column is not None:
        reader = reader.option("partitionColumn", partition_column).option("lowerBound", lower) \
            .option("upperBound", upper).option("numPartitions", partitions)
    return reader.load()
