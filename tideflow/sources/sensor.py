"""Sensor line feed: typed readings and a rejects table.

A line is ``id,ts,vc``: sensor name, event time in epoch seconds and water
level. Lines are split on commas with trailing empty fields dropped; nothing is
trimmed. A line is a reading when it has at least three fields, the second is
an optional sign and digits that fit a 64-bit integer and the third an optional
sign and digits that fit a 32-bit integer. Every other line is a reject with a
reason. The same parser serves batch and streaming inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from tideflow.functions.tokens import split_drop_trailing
from tideflow.sources.tables import read_table

LINE_SCHEMA = StructType([
    StructField("seq", LongType()),
    StructField("feed", StringType()),
    StructField("line", StringType()),
    StructField("arrival_time", TimestampType()),
])

READING_SCHEMA = StructType([
    StructField("seq", LongType()),
    StructField("feed", StringType()),
    StructField("id", StringType()),
    StructField("ts", LongType()),
    StructField("vc", IntegerType()),
    StructField("event_time", TimestampType()),
    StructField("arrival_time", TimestampType()),
])

READING_COLUMNS = [f.name for f in READING_SCHEMA.fields]
REJECT_COLUMNS = ["seq", "line", "reason"]

_SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"
# A line with a first field, two signed integer fields and anything after a
# further comma; the same lines the split rule accepts, checked in one pass.
_READING_LINE = r"\A[^,]*,[+-]?[0-9]+,[+-]?[0-9]+(?:,[\s\S]*)?\z"
# Largest epoch second that still fits a microsecond timestamp.
_MAX_EPOCH_SECONDS = 9_223_372_036_854


def _number(field: Column, to: str) -> Column:
    """Signed ASCII digits as a number of type ``to``; null when malformed or out of range."""
    return F.when(field.rlike(_SIGNED_DIGITS), field.try_cast(to))


def _event_time(ts: Column) -> Column:
    return F.when(ts.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), F.timestamp_seconds(ts))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse every line; adds the reading columns and ``accepted``.

    The shape test is one anchored pattern; the fields are then cut with
    ``substring_index`` and cast, so a line is read once per check.
    """
    line = F.col("line")
    rest = F.expr("substr(line, length(substring_index(line, ',', 1)) + 2)")
    d = lines.select(
        "seq", "feed", "line", "arrival_time",
        line.rlike(_READING_LINE).alias("_shape"),
        F.substring_index(line, ",", 1).alias("id"),
        F.substring_index(rest, ",", 1).try_cast("bigint").alias("_ts"),
        F.substring_index(F.substring_index(rest, ",", 2), ",", -1).try_cast("int").alias("_vc"),
    )
    accepted = F.coalesce(F.col("_shape"), F.lit(False)) & F.col("_ts").isNotNull() & F.col("_vc").isNotNull()
    return d.select(
        "seq", "feed", "line", "id",
        F.when(accepted, F.col("_ts")).alias("ts"),
        F.when(accepted, F.col("_vc")).alias("vc"),
        F.when(accepted, _event_time(F.col("_ts"))).alias("event_time"),
        "arrival_time", accepted.alias("accepted"),
    )


def reject_reason(line: Column) -> Column:
    """Why a line is not a reading, by the split rule: too_few_fields, bad_ts or bad_vc."""
    fields = split_drop_trailing(line, ",")
    ts = _number(F.try_element_at(fields, F.lit(2)), "bigint")
    return (
        F.when(line.isNull(), F.lit("null_line"))
        .when(F.size(fields) < 3, F.lit("too_few_fields"))
        .when(ts.isNull(), F.lit("bad_ts"))
        .otherwise(F.lit("bad_vc"))
    )


def ingest_readings(lines: DataFrame, dedupe: bool = True) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into ``(readings, rejects)``; every distinct seq lands in exactly one."""
    if dedupe:
        lines = lines.distinct()
    parsed = parse_lines(lines)
    readings = parsed.where("accepted").select(*READING_COLUMNS)
    rejects = parsed.where("NOT accepted").select("seq", "line", reject_reason(F.col("line")).alias("reason"))
    return readings, rejects


def read_lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_lines", LINE_SCHEMA)


def read_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_readings(read_lines_table(spark, tables_dir))[0]


def read_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_readings(read_lines_table(spark, tables_dir))[1]
