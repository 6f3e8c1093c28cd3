"""Event-time jobs over the marked readings of ``streaming.arrivals``: windows, joins, timers and the live monitor.

Each job first runs ``mark_arrivals`` over its line stream and then a stream over the
marked readings, which Spark's watermark, joins, windows and timers do the work of. Tables go
to ``root`` and checkpoints to ``checkpoint``; run a job again on the same folders to go on
where it stopped.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from tideflow.operators.windows import window_top_n, with_event_time
from tideflow.sources.sensor import READING_COLUMNS
from tideflow.streaming.arrivals import (
    MARKED_SCHEMA, both_reached, end_of_feed, from_stream_time, mark_arrivals, marked_readings, reached)
from tideflow.streaming.changes import added_rows, adding_to, keep_current
from tideflow.streaming.runner import run_to_end

WINDOW_SECONDS = 10
WINDOW = f"{WINDOW_SECONDS} seconds"
# Disorder that a window waits for before it closes, and the grace in which it still takes readings.
DISORDER_MS, GRACE_MS = 3000, 2000


def _window_start(time: str = "event_time") -> Column:
    return F.timestamp_seconds(F.unix_seconds(time) - F.pmod(F.unix_seconds(time), F.lit(WINDOW_SECONDS)))


def _window_end(time: str = "event_time") -> Column:
    return _window_start(time) + F.expr(f"INTERVAL {WINDOW_SECONDS} SECONDS")


def _bounds(window: str = "window") -> list[Column]:
    return [from_stream_time(F.col(f"{window}.start")).alias("window_start"), from_stream_time(F.col(f"{window}.end")).alias("window_end")]


def stream_top_n(lines: DataFrame, root: str, checkpoint: str, n: int = 2, finish: bool = False, available_now: bool = True) -> DataFrame:
    """The ``n`` most frequent levels per 10-second window sliding by 5 seconds: window_end, rank, vc, cnt.

    A window comes out once, after it has closed, and is never revised; readings that come
    after its close are left out. ``finish`` says that no more lines will ever come, which closes
    the last windows too.
    """
    spark = lines.sparkSession
    mark_arrivals(lines, root, f"{checkpoint}/arrivals", available_now=available_now)
    if finish:
        end_of_feed(spark, root)
    rows = marked_readings(spark, root).withColumn("window", F.window("stream_time", WINDOW, "5 seconds"))
    rows = rows.where(~reached("before", from_stream_time(F.col("window.end")), DISORDER_MS))
    counts = rows.groupBy("window", "vc").agg(F.count(F.lit(1)).alias("cnt"))

    def emit(closed: DataFrame, batch_id: int) -> None:
        # All levels of a window come in the batch that closes it.
        ends = closed.select(from_stream_time(F.col("window.end")).alias("window_end"), "vc", "cnt")
        top = window_top_n(ends, "window_end", "vc", "cnt", n)
        adding_to(f"{root}/top")(top.select("window_end", F.col("rank").cast("int").alias("rank"), "vc", "cnt"), batch_id)

    run_to_end(counts.writeStream.outputMode("append").foreachBatch(emit), f"{checkpoint}/top", available_now)
    return added_rows(spark, f"{root}/top", StructType.fromDDL("window_end timestamp, rank int, vc int, cnt bigint")).drop("_batch")


def _levels(*more: Column) -> list[Column]:
    """Sum and highest of the levels in a window."""
    return [F.sum(F.col("vc").cast("long")).alias("vc_sum"), F.max("vc").alias("vc_max"), *more]


def monitor(lines: DataFrame, root: str, checkpoint: str, limit: int = 10, available_now: bool = True) -> DataFrame:
    """Per sensor and 10-second event-time window: readings by lateness, their levels and the alerts.

    Readings are on time until the feed is 3 seconds past their window, late but accepted for
    2 seconds more, and dropped after that. Dropped readings count as dropped alone, and as alerts if
    their level is above ``limit``. One pass over the lines also writes the tables ``rejects``,
    ``alerts`` and ``dropped`` under ``root``.
    """
    spark = lines.sparkSession
    late = reached("before", _window_end(), DISORDER_MS)
    dropped = reached("before", _window_end(), DISORDER_MS + GRACE_MS)
    alert = F.col("vc") > limit
    mark_arrivals(lines, root, f"{checkpoint}/arrivals", {"alerts": alert, "dropped": dropped}, available_now=available_now)
    rows = marked_readings(spark, root).where(~dropped & F.col("seq").isNotNull())
    kept = rows.groupBy("id", F.window("stream_time", WINDOW).alias("window")).agg(
        F.count_if(~late).alias("on_time"), F.count_if(late).alias("late_accepted"), *_levels(F.count_if(alert).alias("alerts")))
    kept = keep_current(kept, ["id", "window"], f"{root}/windows", f"{checkpoint}/windows", available_now)
    kept = kept.select("id", *_bounds(), "on_time", "late_accepted", F.lit(0).cast("long").alias("dropped"), "vc_sum", "vc_max", "alerts")
    none = F.lit(None)
    gone = added_rows(spark, f"{root}/dropped", MARKED_SCHEMA).select(
        "id", _window_start().alias("window_start"), _window_end().alias("window_end"), F.lit(0).alias("on_time"), F.lit(0).alias("late_accepted"),
        F.lit(1).alias("dropped"), none.cast("long").alias("vc_sum"), none.cast("int").alias("vc_max"), alert.cast("long").alias("alerts"))
    sums = [F.sum(name).alias(name) for name in ("on_time", "late_accepted", "dropped", "vc_sum")]
    return kept.unionByName(gone).groupBy("id", "window_start", "window_end").agg(*sums, F.max("vc_max").alias("vc_max"), F.sum("alerts").alias("alerts"))


def stream_late_windows(lines: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> tuple[DataFrame, DataFrame]:
    """Count and level sum of the readings kept per sensor and window, and the readings dropped."""
    seen = monitor(lines, root, checkpoint, available_now=available_now)
    counts = seen.select("id", "window_start", "window_end", (F.col("on_time") + F.col("late_accepted")).alias("cnt"), "vc_sum")
    return counts.where("cnt > 0"), added_rows(lines.sparkSession, f"{root}/dropped", MARKED_SCHEMA).select(*READING_COLUMNS)


def _side(rows: DataFrame, feed: str, side: str, *keys: str) -> DataFrame:
    return rows.where(F.col("feed") == feed).select(*keys, *[F.col(c).alias(f"{side}_{c}") for c in ("seq", "vc", "stream_time")])


def pairs_within(left: DataFrame, right: DataFrame, seconds: int) -> DataFrame:
    """Pairs of a left and a right reading of one sensor at most ``seconds`` apart, each once.

    A left reading goes into the one or two spans of time that its partners can lie in, a right one into its own.
    """
    def span(time: str, shift: int = 0) -> Column:
        return F.floor((F.unix_seconds(time) + F.lit(shift)) / F.lit(max(1, 2 * seconds)))

    left = left.withColumn("span", F.explode(F.sequence(span("left_stream_time", -seconds), span("left_stream_time", seconds))))
    right = right.withColumn("right_span", span("right_stream_time"))
    apart = F.expr(f"right_stream_time BETWEEN left_stream_time - INTERVAL {seconds} SECONDS AND left_stream_time + INTERVAL {seconds} SECONDS")
    pairs = left.join(right, (F.col("id") == F.col("right_id")) & (F.col("span") == F.col("right_span")) & apart)
    return pairs.select("id", "left_seq", "right_seq", "left_vc", "right_vc")


def stream_interval_join(lines: DataFrame, root: str, checkpoint: str, seconds: int = 2, available_now: bool = True) -> tuple[DataFrame, DataFrame]:
    """Pairs of a primary and a secondary reading of one sensor at most ``seconds`` apart, and the late readings.

    A reading is late once both feeds have gone more than 3 seconds past it; it pairs with
    nothing and goes to a table of its own. Spark keeps each side's readings only until the
    other side's watermark has passed them. Sensors are joined by spans of time, so a reading
    is compared with those around it and not with all that its sensor has in the state.
    """
    spark = lines.sparkSession
    late = both_reached(F.col("event_time"), DISORDER_MS + 1)
    mark_arrivals(lines, root, f"{checkpoint}/arrivals", {"late": late}, available_now=available_now)
    left = _side(marked_readings(spark, root).where(~late), "primary", "left", "id")
    right = _side(marked_readings(spark, root).where(~late), "secondary", "right", F.col("id").alias("right_id"))
    pairs = pairs_within(left, right, seconds)
    run_to_end(pairs.writeStream.format("parquet").option("path", f"{root}/pairs"), f"{checkpoint}/pairs", available_now)
    sides = F.when(F.col("feed") == "primary", "left").otherwise("right").alias("side")
    return spark.read.schema(pairs.schema).parquet(f"{root}/pairs"), added_rows(spark, f"{root}/late", MARKED_SCHEMA).select("seq", sides, "id", "event_time")


def stream_window_join(lines: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> DataFrame:
    """Pairs of a primary and a secondary reading of one sensor in the same 10-second window.

    A window closes once both feeds have a reading past its end; readings that come later pair
    with nothing.
    """
    spark = lines.sparkSession
    mark_arrivals(lines, root, f"{checkpoint}/arrivals", available_now=available_now)

    def side(feed: str, name: str) -> DataFrame:
        rows = marked_readings(spark, root).where(~both_reached(_window_end()))
        return _side(rows.withColumn("window", F.window("stream_time", WINDOW)), feed, name, "id", "window")

    pairs = side("primary", "left").join(side("secondary", "right"), ["id", "window"]).select("id", _bounds()[0], "left_seq", "right_seq")
    run_to_end(pairs.writeStream.format("parquet").option("path", f"{root}/pairs"), f"{checkpoint}/pairs", available_now)
    return spark.read.schema(pairs.schema).parquet(f"{root}/pairs")


# The timers' clock shows this second when the deadline is reached.
_DUE = 2 * 10**9


def _fire_once(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Gives a key's first reading when its timer fires, which is at once if the clock has passed it."""
    first, fired = state.get if state.exists else (None, False)
    if not state.hasTimedOut:
        first = min([int(rows["seq"].min()) for rows in batches] + ([] if first is None else [first]))
    due = state.hasTimedOut or state.getCurrentWatermarkMs() >= _DUE * 1000
    state.update((first, fired or due))
    if due and not fired:
        yield pd.DataFrame({"id": [key[0]], "first_seq": [first]})
    elif not due:
        state.setTimeoutTimestamp(_DUE * 1000 - 1)


def stream_key_deadlines(lines: DataFrame, deadline: str, root: str, checkpoint: str, available_now: bool = True) -> DataFrame:
    """Per sensor, the reading at which its timer for ``deadline`` (UTC) fires: id, deadline, fire_seq.

    A sensor sets its timer with its first reading. The clock is 3 seconds and 1 ms behind the
    highest event time so far; timers fire at the reading that takes it to the deadline, and
    those set later fire at the sensor's first reading.
    """
    spark = lines.sparkSession
    at = F.to_timestamp(F.lit(deadline))
    passing = ~reached("before", at, DISORDER_MS + 1) & reached("event_time", at, DISORDER_MS + 1)
    mark_arrivals(lines, root, f"{checkpoint}/arrivals", {"passing": passing}, available_now=available_now)
    # The highest event time up to a reading never falls, so no reading is late by this clock.
    # It stops decades before and after the deadline, as pandas can't hold all times that Spark can.
    to_go = F.unix_seconds(F.greatest("event_time", "before")) - F.ceil(F.unix_millis(at) / 1000 + (DISORDER_MS + 1) / 1000)
    clock = F.lit(_DUE) + F.greatest(F.lit(-(10**9)), F.least(to_go, F.lit(10**9)))
    rows = spark.readStream.schema(MARKED_SCHEMA).parquet(f"{root}/readings").select("id", "seq", clock.alias("clock_seconds"))
    fired = with_event_time(rows, "clock_seconds", "0 seconds", "clock").groupBy("id").applyInPandasWithState(
        _fire_once, "id string, first_seq long", "first_seq long, fired boolean", "append", GroupStateTimeout.EventTimeTimeout)
    run_to_end(fired.writeStream.format("parquet").option("path", f"{root}/fired"), f"{checkpoint}/fired", available_now)
    passed = added_rows(spark, f"{root}/passing", MARKED_SCHEMA).agg(F.min("seq")).scalar()
    return spark.read.schema(fired.schema).parquet(f"{root}/fired").select("id", at.alias("deadline"), F.greatest("first_seq", passed).alias("fire_seq"))
