"""Streaming jobs over the sensor line feed: relay, hourly text files, ingestion, arrival windows and running maxima.

The feed is read as a file stream of ``sensor_lines`` rows; redelivered copies
(same ``seq``) are dropped by Spark's streaming deduplication, whose state is
kept in the checkpoint, so a copy that arrives after a restart is dropped too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tideflow.functions.time import utc_hour_text
from tideflow.sources.sensor import READING_COLUMNS, READING_SCHEMA, ingest_readings, parse_lines
from tideflow.streaming.changes import adding_to, keep_current, latest_rows
from tideflow.streaming.runner import BatchTables, foreach_batch, run_to_end

# Roll hourly files at about 1 MiB of lines (a reading line is about 30 bytes).
LINES_PER_FILE = 32_000
ROLL_INTERVAL = "1 minute"
WRITERS_PER_HOUR = 4


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Drop redelivered lines (same seq) from a line stream, also across restarts."""
    return lines.dropDuplicates(["seq"])


def stream_readings(lines: DataFrame) -> DataFrame:
    """Typed readings from a line stream, one per distinct seq."""
    return parse_lines(distinct_lines(lines)).where("accepted").select(*READING_COLUMNS)


def relay_once(lines: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> None:
    """Copy the line stream into Parquet files at ``out_path``; every seq lands exactly once.

    The file sink commits each batch's files in its own log, and readers of the
    folder see only committed files, so stops and restarts neither lose nor
    double a line.
    """
    writer = distinct_lines(lines).writeStream.format("parquet").option("path", out_path)
    run_to_end(writer, checkpoint, available_now)


# A backslash and line breaks inside an id, and how the text files spell them.
_ESCAPES = (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r"))


def _escaped(value: Column) -> Column:
    for plain, written in _ESCAPES:
        value = F.replace(value, F.lit(plain), F.lit(written))
    return value


def _unescaped(line: Column) -> Column:
    parts = F.split(line, "\\\\\\\\", -1)  # pairs of backslashes first, as what stands between them is no part of them
    return F.array_join(F.transform(parts, _line_breaks), "\\")


def _line_breaks(part: Column) -> Column:
    for plain, written in _ESCAPES[1:]:
        part = F.replace(part, F.lit(written), F.lit(plain))
    return part


def write_hourly_files(lines: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> None:
    """Write readings as UTF-8 text, one folder per arrival hour ('yyyy-MM-dd HH', UTC).

    Each text line is ``seq<TAB>id,ts,vc``: the record id first so readers can
    drop redeliveries, then the reading line. At most ``WRITERS_PER_HOUR`` tasks of a batch
    write an hour. Files roll after ``LINES_PER_FILE`` lines, and a running query starts new files every ``ROLL_INTERVAL``.
    """
    readings = stream_readings(lines)
    out = readings.select(
        utc_hour_text(F.col("arrival_time")).alias("hour"),
        F.concat_ws("\t", F.col("seq").cast("string"),
                    F.concat_ws(",", _escaped(F.col("id")), F.col("ts").cast("string"), F.col("vc").cast("string"))).alias("value"),
    )
    # A few tasks write each hour, however many the batch has, so an hour gets as few files.
    out = out.repartition("hour", F.pmod(F.xxhash64("value"), F.lit(WRITERS_PER_HOUR)))
    writer = (out.writeStream.format("text").partitionBy("hour").option("path", out_path)
              .option("lineSep", "\n").option("maxRecordsPerFile", LINES_PER_FILE))
    if not available_now:
        writer = writer.trigger(processingTime=ROLL_INTERVAL)
    run_to_end(writer, checkpoint, available_now)


def read_hourly_files(spark: SparkSession, out_path: str) -> DataFrame:
    """Read the hourly folders back: hour, seq, line."""
    raw = spark.read.schema("value string, hour string").option("lineSep", "\n").text(out_path)
    return raw.select("hour", F.substring_index("value", "\t", 1).cast("long").alias("seq"),
                      _unescaped(F.expr("substr(value, instr(value, '\t') + 1)")).alias("line"))


def ingest_stream(lines: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> tuple[DataFrame, DataFrame]:
    """Parse a line stream into a readings table and a rejects table under ``root``.

    Each micro-batch appends one committed version to each table; a batch run
    again after a restart finds its versions committed and writes nothing.
    Returns ``(readings, rejects)`` as stored.
    """
    tables = BatchTables(lines.sparkSession, root)

    def process(batch: DataFrame, batch_id: int) -> None:
        readings, rejects = ingest_readings(batch, dedupe=False)
        tables.write("readings", batch_id, readings)
        tables.write("rejects", batch_id, rejects)

    run_to_end(distinct_lines(lines).writeStream.foreachBatch(foreach_batch(process)), checkpoint, available_now)
    reject_schema = StructType([StructField("seq", LongType()), StructField("line", StringType()),
                                StructField("reason", StringType())])
    return tables.appended("readings", READING_SCHEMA), tables.appended("rejects", reject_schema)


def stream_arrival_windows(lines: DataFrame, root: str, checkpoint: str, size: str = "10 seconds", available_now: bool = True) -> DataFrame:
    """Per sensor and window of arrival times: cnt, vc_sum and last_arrival, current after every batch.

    Every reading counts, however late it streams in, so windows stay in Spark's state store.
    """
    windows = stream_readings(lines).groupBy("id", F.window("arrival_time", size).alias("window")).agg(
        F.count(F.lit(1)).alias("cnt"), F.sum(F.col("vc").cast("long")).alias("vc_sum"), F.max("arrival_time").alias("last_arrival"))
    out = keep_current(windows, ["id", "window"], root, checkpoint, available_now)
    return out.select("id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "cnt", "vc_sum", "last_arrival")


_HOLDERS = "seq bigint, id string, page bigint, first struct<vc:int,seq:bigint>, last struct<vc:int,seq:bigint>"


def stream_running_max(lines: DataFrame, root: str, checkpoint: str, page: int = 4096, available_now: bool = True) -> DataFrame:
    """Per reading, its sensor's highest level so far and the first and latest reading with it, by ``seq``.

    Lines may come in any order and more than once. The feed is cut into pages of ``page`` seq
    numbers; Spark's state holds each sensor's readings by page, and a batch answers again only for
    the pages it adds to. Readers put the highest of the earlier pages on top, one row per sensor and page.
    """
    readings = parse_lines(lines).where("accepted").select("seq", "id", "vc", F.floor(F.col("seq") / page).alias("page"))
    pages = readings.groupBy("id", "page").agg(F.collect_set(F.struct("seq", "vc")).alias("readings"))

    def answer(changed: DataFrame, batch_id: int) -> None:
        so_far = Window.partitionBy("id", "page").orderBy("seq")
        rows = changed.select("id", "page", F.inline("readings"))
        # Among equal levels, the smallest seq is the first holder and the largest the latest.
        first = F.max(F.struct("vc", (-F.col("seq")).alias("seq"))).over(so_far)
        rows = rows.select("seq", "id", "page", first.alias("first"), F.max(F.struct("vc", "seq")).over(so_far).alias("last"))
        adding_to(root)(rows, batch_id)

    run_to_end(pages.writeStream.outputMode("update").foreachBatch(answer), checkpoint, available_now)
    rows = latest_rows(lines.sparkSession, root, StructType.fromDDL(_HOLDERS), ["seq"])
    earlier = Window.partitionBy("id").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("id", "page").agg(F.max("first").alias("first"), F.max("last").alias("last")).select(
        "id", "page", F.max("first").over(earlier).alias("first_before"), F.max("last").over(earlier).alias("last_before"))
    first, last = F.greatest("first", "first_before"), F.greatest("last", "last_before")
    return rows.join(before, ["id", "page"]).select(
        "seq", "id", first["vc"].alias("max_vc"), (-first["seq"]).alias("first_seq"), last["seq"].alias("last_seq"))
