"""Message-topic records of the sensor feed, and Kafka readers and writers.

A record's key is the UTF-8 text before the first comma of a line (the whole
line when it has none) and its value the whole line; the line's ``seq``
travels as the record header ``seq`` so that readers can drop redeliveries,
since Spark's Kafka sink delivers at least once. The Kafka functions need the
``spark-sql-kafka`` connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def topic_records(lines: DataFrame) -> DataFrame:
    """One record per distinct seq: seq, key and value as UTF-8 bytes."""
    once = lines.distinct()
    return once.select(
        "seq",
        F.encode(F.substring_index(F.col("line"), ",", 1), "UTF-8").alias("key"),
        F.encode(F.col("line"), "UTF-8").alias("value"),
    )


def _kafka_shape(records: DataFrame) -> DataFrame:
    header = F.struct(F.lit("seq").alias("key"), F.encode(F.col("seq").cast("string"), "UTF-8").alias("value"))
    return records.select("key", "value", F.array(header).alias("headers"))


def write_topic(records: DataFrame, servers: str, topic: str) -> None:
    """Publish records to a Kafka topic (batch write)."""
    (_kafka_shape(records).write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).option("includeHeaders", "true").save())


def stream_to_topic(records: DataFrame, servers: str, topic: str, checkpoint: str):
    """Publish a record stream to a Kafka topic; returns the running query."""
    return (_kafka_shape(records).writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("topic", topic).option("includeHeaders", "true").option("checkpointLocation", checkpoint)
            .start())


def read_topic(spark: SparkSession, servers: str, topic: str, start: str = "latest",
               committed_only: bool = True) -> DataFrame:
    """Read a topic as a stream of (seq, line); redelivered seqs are dropped."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
           .option("startingOffsets", start).option("includeHeaders", "true")
           .option("kafka.isolation.level", "read_committed" if committed_only else "read_uncommitted").load())
    seq = F.expr("cast(decode(filter(headers, h -> h.key = 'seq')[0].value, 'UTF-8') as bigint)")
    return raw.select(seq.alias("seq"), F.decode(F.col("value"), "UTF-8").alias("line")).dropDuplicates(["seq"])
