"""Readings marked with how far the feed had got when they arrived.

Whether a reading is late depends on the event times that arrived before it, reading by
reading. Spark's watermark moves only between batches, so it can't tell. ``mark_arrivals``
therefore notes on every reading the highest event time before it, and writes the marked
readings to a table. Streams over that table judge lateness by the marks and leave the
rest to Spark: windows, joins and timers live in its state store and go with its
watermark, which stays ``SLACK`` behind so that it never drops a reading that the marks
keep.

Batches must come in ``seq`` order; the order within a batch is free.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from tideflow.operators.ordered import DEFAULT_ROWS_PER_BUCKET, bucket_of, running
from tideflow.operators.windows import with_event_time
from tideflow.sources.sensor import READING_SCHEMA, ingest_readings
from tideflow.streaming.changes import adding_to
from tideflow.streaming.runner import foreach_batch, run_to_end
from tideflow.streaming.sensor import distinct_lines

# Longer than any window and disorder used together.
SLACK = "30 seconds"

_HIGHS = StructType([StructField(name, TimestampType()) for name in ("before", "before_left", "before_right")])
# ``before`` is the highest earlier event time of all readings, the other two those of each side of a join.
# ``stream_seconds`` is the event time as the watermark sees it.
MARKED_SCHEMA = StructType([*READING_SCHEMA.fields, *_HIGHS.fields, StructField("stream_seconds", LongType())])

# Spark's watermark starts in 1970 and takes anything earlier as late, so it sees times moved
# on by this many seconds, about 3,170 years and a whole number of windows.
MOVED = 10**11
_LAST_SECOND = (2**63 - 1) // 10**6


def stream_seconds(time: Column) -> Column:
    return F.least(F.unix_seconds(time) + F.lit(MOVED), F.lit(_LAST_SECOND))


def from_stream_time(time: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(time) - F.lit(MOVED * 10**6))


def reached(high: str, time: Column, ms: int = 0) -> Column:
    """Whether the mark ``high`` is at least ``ms`` past ``time``; false while there is no mark."""
    return F.coalesce(F.unix_micros(high) >= F.unix_micros(time) + F.lit(ms * 1000), F.lit(False))


def both_reached(time: Column, ms: int = 0) -> Column:
    """Whether both sides of a join are at least ``ms`` past ``time``."""
    return reached("before_left", time, ms) & reached("before_right", time, ms)


def mark_arrivals(lines: DataFrame, root: str, checkpoint: str, outputs: dict[str, Column] | None = None,
                  rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, available_now: bool = True) -> None:
    """Write the marked readings and the rejects of a line stream to tables under ``root``.

    ``outputs`` names further tables and the condition that picks their readings, such as
    alerts; a reading goes to each table whose condition it meets. Readings whose time no
    timestamp holds are left out. Repeated lines count once.
    """
    spark = lines.sparkSession
    spark.createDataFrame([], MARKED_SCHEMA).write.mode("ignore").parquet(f"{root}/readings")

    def process(batch: DataFrame, batch_id: int) -> None:
        readings, rejects = ingest_readings(batch, dedupe=False)
        adding_to(f"{root}/rejects")(rejects, batch_id)
        readings = readings.where(F.col("event_time").isNotNull())
        time, feed = F.col("event_time"), F.col("feed")
        values = {"before": time, "before_left": F.when(feed == "primary", time), "before_right": F.when(feed == "secondary", time)}
        marked = running(readings, {name: ("max", value) for name, value in values.items()}, [], [F.col("seq")],
                         bucket_of(readings, F.col("seq"), rows_per_bucket), inclusive=False)
        highs = readings.agg(*[F.max(value).alias(name) for name, value in values.items()])
        if batch_id:
            # The batch before has ended, so its row is there; it may be there twice after a restart.
            earlier = spark.read.schema(_HIGHS).parquet(f"{root}/highs/{batch_id - 1}").first()
            higher = [F.greatest(name, F.lit(earlier[name]).cast("timestamp")).alias(name) for name in values]
            marked, highs = marked.withColumns(dict(zip(values, higher))), highs.select(*higher)
        highs.write.mode("append").parquet(f"{root}/highs/{batch_id}")
        marked = marked.withColumn("stream_seconds", stream_seconds(time)).select(*MARKED_SCHEMA.names).persist()
        for name, picked in (outputs or {}).items():
            adding_to(f"{root}/{name}")(marked.where(picked), batch_id)
        marked.write.mode("append").parquet(f"{root}/readings")
        marked.unpersist()

    run_to_end(distinct_lines(lines).writeStream.foreachBatch(foreach_batch(process)), checkpoint, available_now)


def end_of_feed(spark: SparkSession, root: str) -> None:
    """Close all windows once no line will ever come again: a row without a reading takes the watermark a day on."""
    last = spark.read.schema(MARKED_SCHEMA).parquet(f"{root}/readings").agg(F.max("stream_seconds").alias("t"))
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in MARKED_SCHEMA.fields[:-1]]
    last.where("t IS NOT NULL").select(*empty, (F.col("t") + 86400).alias("stream_seconds")).write.mode("append").parquet(f"{root}/readings")


def marked_readings(spark: SparkSession, root: str) -> DataFrame:
    """The marked readings as a stream with a watermark on ``stream_time``; those written twice by a repeated batch come once."""
    rows = with_event_time(spark.readStream.schema(MARKED_SCHEMA).parquet(f"{root}/readings"), "stream_seconds", SLACK, "stream_time")
    return rows.dropDuplicates(["seq", "stream_time"])
