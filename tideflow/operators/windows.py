"""Time windows: tumbling and sliding aggregates, window contents and top-N per window.

Windows are epoch-aligned and half-open ``[start, end)``. The same plans run
on streaming inputs after ``withWatermark``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideflow.operators.ordered import running


def with_window(df: DataFrame, time: str, size: str, slide: str | None = None) -> DataFrame:
    """Add ``window_start`` and ``window_end``; a sliding window repeats each row per window."""
    w = F.window(F.col(time), size, slide) if slide else F.window(F.col(time), size)
    return df.withColumn("_w", w).withColumn("window_start", F.col("_w.start")).withColumn(
        "window_end", F.col("_w.end")
    ).drop("_w")


def window_aggregate(
    df: DataFrame, keys: Sequence[str], time: str, size: str, aggs: Sequence[Column], slide: str | None = None
) -> DataFrame:
    """Aggregates per key and window, labelled with the window bounds."""
    w = F.window(F.col(time), size, slide) if slide else F.window(F.col(time), size)
    out = df.groupBy(*keys, w.alias("_w")).agg(*aggs)
    return out.select(*keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                      *[c for c in out.columns if c not in (*keys, "_w")])


def sliding_count(df: DataFrame, key: str, time: str, size: str, slide: str) -> DataFrame:
    """Rows per key and sliding window, tagged with the window end."""
    out = df.groupBy(F.window(F.col(time), size, slide).alias("_w"), F.col(key)).agg(F.count(F.lit(1)).alias("cnt"))
    return out.select(F.col("_w.end").alias("window_end"), key, "cnt")


def window_contents(df: DataFrame, keys: Sequence[str], time: str, size: str, order: str, fields: Sequence[str]) -> DataFrame:
    """Bounds, row count and every row of each window, rows ordered by ``order``.

    The row list is one array per window; ``with_window`` gives the same content
    as rows when windows are too large for one value.
    """
    entry = F.struct(*[F.col(c) for c in [order, *[f for f in fields if f != order]]])
    return window_aggregate(
        df, keys, time, size,
        [F.count(F.lit(1)).alias("cnt"), F.sort_array(F.collect_list(entry)).alias("readings")],
    )


def top_n_per_group(df: DataFrame, group: Sequence[str], order_by: Sequence[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order_by``; Spark limits each group before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*order_by)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def window_top_n(counts: DataFrame, window: str, value: str, count: str, n: int) -> DataFrame:
    """Per window, the ``n`` values with the highest count; ties go to the lower value."""
    return top_n_per_group(counts, [window], [F.col(count).desc(), F.col(value).asc()], n)


def with_event_time(df: DataFrame, seconds_col: str, delay: str, name: str = "event_time") -> DataFrame:
    """Event time from an epoch-seconds column, with a watermark tolerating ``delay`` of disorder.

    ``delay`` of ``"0 seconds"`` suits ascending timestamps.
    """
    return df.withColumn(name, F.timestamp_seconds(F.col(seconds_col))).withWatermark(name, delay)


def runs_above(df: DataFrame, value: str, limit: int, bucket: Column | None = None, key: str = "id",
               time: str = "event_time", seq: str = "seq") -> DataFrame:
    """Per key, each unbroken run of rows with ``value`` above ``limit``, in the order of ``time`` and ``seq``.

    All rows of a run share the last calm row before them, and so does the calm row
    that ends it. That row therefore names the run, and one aggregate finds its bounds.
    ``bucket`` splits keys with many rows, as in ``operators.ordered``.
    """
    high = F.col(value) > limit
    place = F.struct(F.col(time).alias("time"), F.col(seq).alias("seq"))
    rows = running(df, {"_calm": ("max", F.when(~high, place))}, [key], [F.col(time), F.col(seq)], bucket, inclusive=False)
    runs = rows.groupBy(key, "_calm").agg(
        F.min(F.when(high, place)).alias("_first"), F.max(F.when(~high, F.col(time))).alias("ended_at"),
        F.count_if(high).alias("alerts"), F.max(F.when(high, F.col(value))).alias(f"{value}_max"))
    return runs.where("alerts > 0").select(
        F.col("_first.seq").alias("first_seq"), key, F.col("_first.time").alias("started_at"), "ended_at", "alerts", f"{value}_max")
