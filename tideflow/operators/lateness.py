"""Event-time audits of stored logs: watermarks, late rows and deadline timers.

A stream's watermark after a row is the highest event time seen so far minus
the allowed disorder minus 1 ms. For a stored log the same value is computed
per row, in arrival (``seq``) order, so that the audit is repeatable. The
running maximum over the whole log is bucketed by ``seq`` range
(``operators.ordered``), so it never runs on a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideflow.operators.ordered import DEFAULT_ROWS_PER_BUCKET, bucket_of, running


def _minus_ms(ts: Column, ms: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) - F.lit(ms * 1000))


def max_before(df: DataFrame, seq: str = "seq", time: str = "event_time", name: str = "max_before",
               rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, inclusive: bool = False, log: DataFrame | None = None) -> DataFrame:
    """Highest ``time`` among rows with a smaller ``seq`` (or up to and including, with ``inclusive``).

    ``log`` may give the stored table that the rows come from, to size buckets by.
    """
    bucket = bucket_of(df if log is None else log, F.col(seq), rows_per_bucket)
    return running(df, {name: ("max", F.col(time))}, [], [F.col(seq)], bucket, inclusive=inclusive)


def arrival_lag(df: DataFrame, delay_ms: int = 5000, seq: str = "seq", time: str = "event_time",
                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, log: DataFrame | None = None) -> DataFrame:
    """Per row: ``max_before``, ``lag_ms`` behind it and the watermark ``wm`` it implies."""
    d = max_before(df, seq, time, rows_per_bucket=rows_per_bucket, log=log)
    return d.select(
        seq, "max_before",
        (F.unix_millis("max_before") - F.unix_millis(time)).alias("lag_ms"),
        _minus_ms(F.col("max_before"), delay_ms + 1).alias("wm"),
        *[c for c in df.columns if c != seq],
    )


def late_classes(df: DataFrame, size: str = "10 seconds", delay_ms: int = 3000, grace_ms: int = 2000,
                 seq: str = "seq", time: str = "event_time",
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, long_ago: Column | None = None,
                 log: DataFrame | None = None) -> DataFrame:
    """Label each row ``on_time``, ``late_accepted`` or ``dropped`` for tumbling windows.

    A row is on time while the watermark before it is below its window's last
    instant (end - 1 ms), late but accepted while it is below that instant plus
    the grace, and dropped after that.

    A row whose time is null, as it is beyond what a timestamp holds, has null window
    bounds. It lies after every watermark and is on time, or before every watermark
    where ``long_ago`` is true, and is then dropped once there is one.
    """
    d = max_before(df, seq, time, rows_per_bucket=rows_per_bucket, log=log)
    d = d.withColumn("wm", _minus_ms(F.col("max_before"), delay_ms + 1))
    # F.window leaves out rows without a time, so they pass through it with another one.
    d = d.withColumn("_w", F.window(F.coalesce(F.col(time), F.timestamp_seconds(F.lit(0))), size))
    timed = F.col(time).isNotNull()
    d = d.withColumn("window_start", F.when(timed, F.col("_w.start"))).withColumn("window_end", F.when(timed, F.col("_w.end"))).drop("_w")
    last = F.unix_micros("window_end") - F.lit(1000)
    wm = F.unix_micros("wm")
    cls = (
        F.when(F.col("wm").isNull() | (wm < last), F.lit("on_time"))
        .when(~timed, F.when(F.lit(False) if long_ago is None else long_ago, F.lit("dropped")).otherwise(F.lit("on_time")))
        .when(wm < last + F.lit(grace_ms * 1000), F.lit("late_accepted"))
        .otherwise(F.lit("dropped"))
    )
    return d.withColumn("class", cls)


def late_join_rows(both: DataFrame, delay_ms: int = 3000, seq: str = "seq", time: str = "event_time",
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, log: DataFrame | None = None) -> DataFrame:
    """Rows of either join side that are behind the join's combined watermark.

    Each side's watermark before a row comes from that side's earlier rows; the
    join's watermark is the lower of the two and undefined until both sides have
    a row. ``both`` has the rows of both sides, told apart by ``side`` (left or right); a
    ``late`` flag is added.
    """
    bucket = bucket_of(both if log is None else log, F.col(seq), rows_per_bucket)
    d = running(
        both,
        {
            "_lmax": ("max", F.when(F.col("side") == "left", F.col(time))),
            "_rmax": ("max", F.when(F.col("side") == "right", F.col(time))),
        },
        [], [F.col(seq)], bucket, inclusive=False,
    )
    wm = F.when(
        F.col("_lmax").isNotNull() & F.col("_rmax").isNotNull(),
        F.least(F.unix_micros("_lmax"), F.unix_micros("_rmax")) - F.lit((delay_ms + 1) * 1000),
    )
    d = d.withColumn("_wm", wm)
    d = d.withColumn("late", F.coalesce(F.unix_micros(time) < F.col("_wm"), F.lit(False)))
    return d.drop("_lmax", "_rmax", "_wm")


def key_deadlines(df: DataFrame, deadline, key: str = "id", delay_ms: int = 3000, seq: str = "seq",
                  time: str = "event_time") -> DataFrame:
    """Per key, the arrival at which a timer for the absolute time ``deadline`` fires.

    A key registers the timer with its first row. The watermark after row f is
    ``max(time up to f) - delay - 1 ms``; it first reaches the deadline at the
    smallest seq of a row with ``time >= deadline + delay + 1 ms``. A key's timer
    fires at that arrival, or at its own first row when that comes later.
    """
    threshold = F.timestamp_micros(F.unix_micros(F.lit(deadline).cast("timestamp")) + F.lit((delay_ms + 1) * 1000))
    first_reach = df.where(F.col(time) >= threshold).agg(F.min(seq)).scalar()
    firsts = df.groupBy(key).agg(F.min(seq).alias("_first"))
    out = firsts.select(
        key,
        F.lit(deadline).cast("timestamp").alias("deadline"),
        F.greatest(F.col("_first"), first_reach).alias("fire_seq"),
    )
    return out.where(F.col("fire_seq").isNotNull() & first_reach.isNotNull())
