"""Flash-sale allocation, order ids and order storage.

Allocation is first come, first served: one unit per user and voucher while
stock lasts. As a set computation: a user's first in-period attempt on a
voucher is flagged, ``q`` counts the flagged attempts before each attempt on
that voucher, and then an attempt is ``sold_out`` when ``q >= stock``,
``accepted`` when flagged and ``duplicate`` otherwise. Because accepted units
never exceed stock and only grow, this equals replaying the attempts one by one.
The running count is bucketed by time, so a hot voucher is spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideflow.functions.time import utc_date
from tideflow.operators.ordered import DEFAULT_ROWS_PER_BUCKET, bucket_of, running, running_rank, time_bucket

# Epoch second from which order ids count (2023-01-01 00:00:00 UTC).
ORDER_ID_EPOCH = 1672531200
ORDER_ID_COUNTER_BITS = 32


def flash_sales(vouchers: DataFrame) -> DataFrame:
    """Sale rows of flash-sale vouchers: voucher_id, stock, begin_time, end_time."""
    return vouchers.where(F.col("type") == 1).select(
        F.col("id").alias("voucher_id"), "stock", "begin_time", "end_time")


def pre_checks(attempts: DataFrame, sales: DataFrame) -> DataFrame:
    """Adds the sale columns and ``pre``: unknown_voucher, not_started, ended, or null when in period."""
    s = sales.select("voucher_id", F.lit(True).alias("_sale"), "stock", "begin_time", "end_time")
    a = attempts.join(s, "voucher_id", "left")
    pre = (
        F.when(F.col("_sale").isNull(), F.lit("unknown_voucher"))
        .when(F.coalesce(F.col("ts") < F.col("begin_time"), F.lit(False)), F.lit("not_started"))
        .when(F.coalesce(F.col("ts") > F.col("end_time"), F.lit(False)), F.lit("ended"))
    )
    return a.withColumn("pre", pre).drop("_sale")


def allocate(attempts: DataFrame, sales: DataFrame, order: Sequence[str] = ("ts", "seq"),
             rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, accepted_before: DataFrame | None = None,
             units_before: DataFrame | None = None, bucket: Column | None = None) -> DataFrame:
    """Label every attempt (seq, ts, user_id, voucher_id) with its ``outcome``.

    ``order`` is the service order within a voucher. ``accepted_before``
    (voucher_id, user_id) and ``units_before`` (voucher_id, units) carry the
    state of earlier batches when attempts arrive in several batches.
    ``bucket`` may give bucket bounds on ``order[0]`` computed once from the
    raw log, sparing a pass over the derived rows.
    """
    checked = pre_checks(attempts, sales)
    eligible = checked.where(F.col("pre").isNull())
    if accepted_before is not None:
        eligible = eligible.join(
            accepted_before.select("voucher_id", "user_id", F.lit(True).alias("_had")), ["voucher_id", "user_id"], "left")
    else:
        eligible = eligible.withColumn("_had", F.lit(None).cast("boolean"))
    key = F.struct(*[F.col(c) for c in order])
    firsts = eligible.where(F.col("_had").isNull()).groupBy("voucher_id", "user_id").agg(
        F.min(key).alias("_first"))
    eligible = eligible.join(firsts, ["voucher_id", "user_id"], "left")
    eligible = eligible.withColumn("_flag", F.coalesce(key == F.col("_first"), F.lit(False)).cast("int"))
    if bucket is None:
        if order[0] == "ts":
            bucket = time_bucket(eligible, "ts", rows_per_bucket, ties="seq")
        else:
            bucket = bucket_of(eligible, F.col(order[0]), rows_per_bucket)
    counted = running(eligible, {"_q": ("sum", F.col("_flag"))}, ["voucher_id"], [F.col(c) for c in order],
                      bucket, inclusive=False)
    if units_before is not None:
        counted = counted.join(units_before.select("voucher_id", F.col("units").alias("_u0")), "voucher_id", "left")
        q = F.col("_q") + F.coalesce(F.col("_u0"), F.lit(0))
    else:
        q = F.col("_q")
    outcome = (
        F.when(q >= F.coalesce(F.col("stock"), F.lit(0)), F.lit("sold_out"))
        .when(F.col("_flag") == 1, F.lit("accepted"))
        .otherwise(F.lit("duplicate"))
    )
    labelled = counted.select("seq", "ts", "voucher_id", "user_id", outcome.alias("outcome"))
    refused = checked.where(F.col("pre").isNotNull()).select("seq", "ts", "voucher_id", "user_id",
                                                             F.col("pre").alias("outcome"))
    return labelled.unionByName(refused)


def order_id(ts: Column, counter: Column) -> Column:
    """64-bit id: seconds since the id epoch in the high bits, the day's counter in the low 32."""
    return (F.unix_seconds(ts) - F.lit(ORDER_ID_EPOCH)) * F.lit(1 << ORDER_ID_COUNTER_BITS) + counter


def assign_order_ids(accepted: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                     bucket: Column | None = None) -> DataFrame:
    """Adds ``order_id``; the counter restarts at 1 on each UTC day in (ts, seq) order."""
    dated = accepted.withColumn("_day", utc_date(F.col("ts")))
    if bucket is None:
        bucket = time_bucket(dated, "ts", rows_per_bucket, ties="seq")
    ranked = running_rank(dated, "_counter", ["_day"], [F.col("ts"), F.col("seq")], bucket)
    return ranked.withColumn("order_id", order_id(F.col("ts"), F.col("_counter"))).drop("_day", "_counter")


def store_orders(messages: DataFrame, existing_orders: DataFrame, sales: DataFrame,
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, bucket: Column | None = None) -> DataFrame:
    """Orders stored from queued messages (order_id, seq, ts, user_id, voucher_id).

    Redelivered messages count once; a message is skipped when the user already
    has an order for the voucher, and stored only while the voucher's stock
    minus the orders stored so far is positive.
    """
    once = messages.distinct()
    first = once.groupBy("voucher_id", "user_id").agg(F.min(F.struct("ts", "seq")).alias("_first"))
    once = once.join(first, ["voucher_id", "user_id"]).where(
        F.struct("ts", "seq") == F.col("_first")).drop("_first")
    fresh = once.join(existing_orders.select("voucher_id", "user_id").distinct(), ["voucher_id", "user_id"], "left_anti")
    if bucket is None:
        bucket = time_bucket(fresh, "ts", rows_per_bucket, ties="seq")
    ranked = running_rank(fresh, "_n", ["voucher_id"], [F.col("ts"), F.col("seq")], bucket)
    ranked = ranked.join(sales.select("voucher_id", "stock"), "voucher_id", "left")
    stored = ranked.where(F.col("_n") <= F.coalesce(F.col("stock"), F.lit(0)))
    return stored.select("order_id", "user_id", "voucher_id", F.lit(1).alias("status"), F.lit(1).alias("pay_type"),
                         F.col("ts").alias("create_time"))
