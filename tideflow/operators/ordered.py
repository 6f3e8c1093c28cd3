"""Running aggregates and ranks over ordered groups, split into buckets.

A window ``partitionBy(key).orderBy(t)`` puts a whole key on one task, and a
window with no partition puts the whole table there. Both break when one key
holds a large share of the rows. The helpers here split every group into
buckets of a column that rises along the order (a time or sequence range):

1. the running value inside each ``(key, bucket)`` with an ordinary window;
2. one summary row per ``(key, bucket)``, and the running value of earlier
   buckets over that small summary;
3. a join of the two on ``(key, bucket)`` and a combine.

The result equals the single-window form exactly, while no task holds more
than one bucket of one key.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BUCKET = 1 << 22

_BUCKET = "_bkt"

_AGGS = {"max": F.max, "min": F.min, "sum": F.sum}


def bucket_of(df: DataFrame, key: Column, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
              ties: Column | None = None) -> Column | None:
    """A long column that rises with ``key`` and holds about ``rows_per_bucket`` rows per value.

    Returns None when one bucket holds everything; the helpers below then use a
    plain window. ``key`` must be numeric (use ``unix_micros`` for timestamps).

    Bucket bounds are approximate quantiles of ``key`` (one job counts
    the rows of ``df``, a second finds the quantiles), so a burst of rows in a short
    key range gets as many buckets as its size needs. ``df`` is best the stored table that the
    rows come from: then the jobs read one column instead of running what derives the rows. A row finds its bucket by
    a binary search over the bounds inside the expression. Rows sharing one key value
    stay together unless ``ties`` orders them; a value with more rows than a bucket holds is then split by it.
    """
    k = df.select(key.cast("double").alias("k")).where(F.col("k").isNotNull())
    n = k.count()
    if n <= rows_per_bucket:
        return None
    # A grid fine enough for the buckets these rows need.
    grid = max(2, math.ceil(2.5 * n / rows_per_bucket))
    row = k.agg(F.percentile_approx("k", [i / grid for i in range(1, grid)], 10 * grid).alias("q")).first()
    # A quarter more buckets than the count needs keeps each within the bound.
    buckets = min(grid, math.ceil(1.25 * n / rows_per_bucket))
    picks = sorted({min(len(row["q"]) - 1, round(i * grid / buckets) - 1) for i in range(1, buckets)})
    bounds = sorted(set(row["q"][i] for i in picks if i >= 0))
    if not bounds:
        return None
    rank = _rank_in(F.lit(bounds), len(bounds), key.cast("double"))
    # A value that is several quantiles at once has more rows than lie between two of them.
    crowded = sorted(v for v, times in Counter(row["q"]).items() if times > 1)
    if ties is None or not crowded:
        return rank
    within = df.select(key.cast("double").alias("k"), ties.cast("double").alias("t")).where(F.col("k").isin(crowded)).groupBy("k")
    cuts = {k: sorted(set(q)) for k, q in within.agg(F.percentile_approx("t", [i / grid for i in range(1, grid)], 10 * grid)).collect()}
    most = max(map(len, cuts.values()))
    # A crowded value starts a bucket or lies inside one; lower values come before its parts, higher ones after.
    place = F.lit(0).cast("long")
    for n, value in enumerate(crowded):
        part = F.when(key.cast("double") > value, F.lit(most + 1)).when(
            key.cast("double") == value, _rank_in(F.lit(cuts[value]), len(cuts[value]), ties.cast("double")))
        place = place + F.coalesce(part, F.lit(0))
    return rank * F.lit((most + 2) * (len(crowded) + 1)) + place


def _rank_in(arr: Column, size: int, value: Column) -> Column:
    """Number of the ``size`` sorted bounds in ``arr`` that are <= ``value``, by binary search."""
    steps = max(1, math.ceil(math.log2(size + 1)))

    def step(acc: Column, _: Column) -> Column:
        lo, hi = acc["lo"], acc["hi"]
        mid = F.floor((lo + hi) / 2).cast("int")
        go_right = F.element_at(arr, mid + 1) <= value
        return (F.when(lo >= hi, acc)
                .when(go_right, F.struct((mid + 1).alias("lo"), hi.alias("hi")))
                .otherwise(F.struct(lo.alias("lo"), mid.alias("hi"))))

    start = F.struct(F.lit(0).alias("lo"), F.lit(size).alias("hi"))
    found = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step, lambda acc: acc["lo"])
    return found.cast("long")


def time_bucket(df: DataFrame, ts: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                descending: bool = False, ties: str | None = None) -> Column | None:
    """Buckets of a time column; ``ties`` names the column that orders rows of one instant, such as ``seq``."""
    micros, seq = F.unix_micros(F.col(ts)), None if ties is None else F.col(ties)
    if descending:
        micros, seq = -micros, None if seq is None else -seq
    return bucket_of(df, micros, rows_per_bucket, seq)


def _join_summary(d: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    renamed = summary
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_s_{k}")
    cond = [F.col(k).eqNullSafe(F.col(f"_s_{k}")) for k in keys]
    out = d.join(renamed, on=cond, how="left")
    return out.drop(*[f"_s_{k}" for k in keys])


def running(
    df: DataFrame,
    aggs: dict[str, tuple[str, Column]],
    partition_by: Sequence[str] = (),
    order_by: Sequence[Column] = (),
    bucket: Column | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Add running aggregates over each partition in ``order_by`` order.

    ``aggs`` maps an output name to ``(kind, value)`` with kind ``max``, ``min``
    or ``sum``. With ``inclusive`` the current row counts, otherwise only earlier
    rows do (a first row then gets null for max/min and 0 for sum). ``bucket``
    must not decrease along ``order_by`` within a partition; None means one bucket.
    """
    keys = list(partition_by)
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(
            Window.unboundedPreceding, Window.currentRow if inclusive else -1)
        d = df
        for name, (kind, value) in aggs.items():
            agg = _AGGS[kind](value).over(w)
            d = d.withColumn(name, F.coalesce(agg, F.lit(0)) if kind == "sum" else agg)
        return d
    d = df.withColumn(_BUCKET, bucket)
    for name, (_, value) in aggs.items():
        d = d.withColumn(f"_v_{name}", value)
    frame_end = Window.currentRow if inclusive else -1
    w = Window.partitionBy(*keys, _BUCKET).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, frame_end)
    summary = d.groupBy(*keys, _BUCKET).agg(
        *[_AGGS[kind](f"_v_{name}").alias(f"_t_{name}") for name, (kind, _) in aggs.items()]
    )
    ws = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *keys, _BUCKET,
        *[_AGGS[kind](f"_t_{name}").over(ws).alias(f"_e_{name}") for name, (kind, _) in aggs.items()],
    )
    for name, (kind, _) in aggs.items():
        d = d.withColumn(f"_l_{name}", _AGGS[kind](f"_v_{name}").over(w))
    d = _join_summary(d, summary, keys + [_BUCKET])
    for name, (kind, _) in aggs.items():
        local, earlier = F.col(f"_l_{name}"), F.col(f"_e_{name}")
        if kind == "sum":
            value = F.coalesce(local, F.lit(0)) + F.coalesce(earlier, F.lit(0))
        elif kind == "max":
            value = F.greatest(local, earlier)
        else:
            value = F.least(local, earlier)
        d = d.withColumn(name, value).drop(f"_v_{name}", f"_l_{name}", f"_e_{name}")
    return d.drop(_BUCKET)


def running_rank(
    df: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
    order_by: Sequence[Column] = (),
    bucket: Column | None = None,
) -> DataFrame:
    """Add ``row_number()`` over each partition in ``order_by`` order, bucket by bucket."""
    keys = list(partition_by)
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumn(name, F.row_number().over(w).cast("long"))
    d = df.withColumn(_BUCKET, bucket)
    w = Window.partitionBy(*keys, _BUCKET).orderBy(*order_by)
    summary = d.groupBy(*keys, _BUCKET).agg(F.count(F.lit(1)).alias("_t_n"))
    ws = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, _BUCKET, F.sum("_t_n").over(ws).alias("_e_n"))
    d = d.withColumn("_l_n", F.row_number().over(w))
    d = _join_summary(d, summary, keys + [_BUCKET])
    d = d.withColumn(name, (F.coalesce(F.col("_e_n"), F.lit(0)) + F.col("_l_n")).cast("long"))
    return d.drop("_l_n", "_e_n", _BUCKET)
