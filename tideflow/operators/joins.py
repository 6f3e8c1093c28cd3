"""Joins: window, interval and history joins, enrichment, lookup and flags.

Every join has an equality key. Range conditions (interval joins) add a time
bucket to the key, so a hot key never pairs all of its rows before filtering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def window_join(left: DataFrame, right: DataFrame, key: str, time: str, size: str) -> DataFrame:
    """All pairs with equal ``key`` in the same tumbling window; adds ``window_start``.

    Both inputs are expected to carry the same column names; the result keeps
    the left columns as ``l_*`` and the right ones as ``r_*``.
    """
    lw = left.withColumn("window_start", F.window(F.col(time), size).start)
    rw = right.withColumn("window_start", F.window(F.col(time), size).start)
    lw = lw.select(key, "window_start", *[F.col(c).alias(f"l_{c}") for c in left.columns if c != key])
    rw = rw.select(key, "window_start", *[F.col(c).alias(f"r_{c}") for c in right.columns if c != key])
    return lw.join(rw, on=[key, "window_start"], how="inner")


def interval_join(left: DataFrame, right: DataFrame, key: str, time: str,
                  lower_ms: int, upper_ms: int) -> DataFrame:
    """Pairs with equal ``key`` and ``left.time + lower <= right.time <= left.time + upper``.

    Right rows fall in one time bucket of width ``upper - lower``; left rows
    are repeated into the (at most two) buckets their range covers, and the join
    key is ``(key, bucket)``. Every qualifying pair meets exactly once.
    """
    width = max(1, (upper_ms - lower_ms)) * 1000
    lt = F.unix_micros(F.col(f"l_{time}"))
    l2 = left.select(key, *[F.col(c).alias(f"l_{c}") for c in left.columns if c != key])
    r2 = right.select(key, *[F.col(c).alias(f"r_{c}") for c in right.columns if c != key])
    lo = F.floor((lt + F.lit(lower_ms * 1000)) / F.lit(width))
    hi = F.floor((lt + F.lit(upper_ms * 1000)) / F.lit(width))
    l2 = l2.withColumn("_b", F.explode(F.sequence(lo, hi)))
    r2 = r2.withColumn("_b", F.floor(F.unix_micros(F.col(f"r_{time}")) / F.lit(width)))
    rt = F.unix_micros(F.col(f"r_{time}"))
    cond = (rt >= lt + F.lit(lower_ms * 1000)) & (rt <= lt + F.lit(upper_ms * 1000))
    return l2.join(r2, on=[key, "_b"], how="inner").where(cond).drop("_b")


def history_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Every pair of rows with equal ``key``, over all history (left as ``l_*``, right as ``r_*``)."""
    l2 = left.select(key, *[F.col(c).alias(f"l_{c}") for c in left.columns if c != key])
    r2 = right.select(key, *[F.col(c).alias(f"r_{c}") for c in right.columns if c != key])
    return l2.join(r2, on=key, how="inner")


def enrich(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, cols: Sequence[str]) -> DataFrame:
    """Left join ``cols`` of ``dim`` onto every fact; facts without a match keep nulls.

    ``dim`` must be unique on ``dim_key`` so no fact is doubled.
    """
    d = dim.select(F.col(dim_key).alias("_dk"), *cols)
    return facts.join(d, facts[fact_key] == d["_dk"], "left").drop("_dk")


def lookup(requests: DataFrame, table: DataFrame, req_key: str, key: str, cols: Sequence[str],
           found: str = "found") -> DataFrame:
    """Each request with the row for its key, or ``found = false`` and nulls."""
    t = table.select(F.col(key).alias("_lk"), F.lit(True).alias("_hit"), *cols)
    out = requests.join(t, requests[req_key] == t["_lk"], "left")
    return out.withColumn(found, F.coalesce(F.col("_hit"), F.lit(False))).drop("_lk", "_hit")


def flag_membership(pairs: DataFrame, relation: DataFrame, keys: Sequence[tuple[str, str]], flag: str,
                    anonymous: Column | None = None) -> DataFrame:
    """Flag whether each pair is in ``relation``; null where ``anonymous`` holds.

    ``keys`` pairs a column of ``pairs`` with one of ``relation``; the relation is
    made distinct on those columns first so no pair is doubled.
    """
    rel = relation.select(*[F.col(r).alias(f"_m{i}") for i, (_, r) in enumerate(keys)]).distinct()
    rel = rel.withColumn("_hit", F.lit(True))
    cond = [pairs[p] == rel[f"_m{i}"] for i, (p, _) in enumerate(keys)]
    out = pairs.join(rel, cond, "left")
    value = F.coalesce(F.col("_hit"), F.lit(False))
    if anonymous is not None:
        value = F.when(anonymous, F.lit(None).cast("boolean")).otherwise(value)
    return out.withColumn(flag, value).drop("_hit", *[f"_m{i}" for i in range(len(keys))])
