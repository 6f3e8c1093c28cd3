"""Stateful stream jobs: flash-sale allocation, catalog change capture, likes, follows, visitors.

Each job reads its log as a stream, drops redelivered rows (same ``seq``) with
Spark's streaming deduplication and keeps its state in Spark's state store: like parity, latest follow row, last
change of an item and visitor sketches are streaming aggregations, of which each
batch writes the groups that it changed (``streaming.changes``). Only the
flash sale, whose labels depend on all earlier buyers, has tables of its own
(``streaming.runner.BatchTables``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tideflow.functions.time import utc_date, utc_day_of_month, utc_month_text
from tideflow.operators.commerce import ORDER_ID_COUNTER_BITS, allocate, order_id
from tideflow.operators.ordered import DEFAULT_ROWS_PER_BUCKET
from tideflow.sources.tables import write_next_version
from tideflow.streaming.changes import added_rows, adding_to, keep_current
from tideflow.streaming.runner import BatchTables, foreach_batch, run_to_end

ACCEPTED_SCHEMA = StructType([StructField("voucher_id", LongType()), StructField("user_id", LongType())])
UNITS_SCHEMA = StructType([StructField("voucher_id", LongType()), StructField("units", LongType())])
LABEL_SCHEMA = StructType([StructField("seq", LongType()), StructField("ts", TimestampType()), StructField("voucher_id", LongType()),
                           StructField("user_id", LongType()), StructField("outcome", StringType())])


class FlashSaleStream:
    """Allocates flash-sale stock while attempts arrive, in arrival (seq) order per voucher.

    State: the accepted (voucher, user) pairs and the units sold per voucher;
    both stay as small as the total stock. Every batch appends its labels, and
    a label is never revised.
    """

    def __init__(self, spark: SparkSession, root: str, sales: DataFrame,
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET):
        self.tables = BatchTables(spark, root)
        self.sales = sales
        self.rows_per_bucket = rows_per_bucket

    def process(self, batch: DataFrame, batch_id: int) -> None:
        t = self.tables
        accepted_before = t.previous("accepted", batch_id, ACCEPTED_SCHEMA)
        units_before = t.previous("units", batch_id, UNITS_SCHEMA)
        labels = allocate(batch.select("seq", "ts", "user_id", "voucher_id"), self.sales, order=("seq",),
                          rows_per_bucket=self.rows_per_bucket, accepted_before=accepted_before,
                          units_before=units_before)
        stored = t.write("labels", batch_id, labels.select(*LABEL_SCHEMA.names))
        new = stored.where(F.col("outcome") == "accepted").select("voucher_id", "user_id")
        accepted = new if accepted_before is None else accepted_before.unionByName(new)
        accepted = t.write("accepted", batch_id, accepted)
        t.write("units", batch_id, accepted.groupBy("voucher_id").agg(F.count(F.lit(1)).alias("units")))

    def result(self) -> DataFrame:
        return self.tables.appended("labels", LABEL_SCHEMA).drop("ts")


def run_flash_sale(attempts: DataFrame, sales: DataFrame, root: str, checkpoint: str,
                   available_now: bool = True) -> DataFrame:
    """Run the allocation over an attempt stream; returns every label written so far."""
    job = FlashSaleStream(attempts.sparkSession, root, sales)
    writer = attempts.dropDuplicates(["seq"]).writeStream.foreachBatch(foreach_batch(job.process))
    run_to_end(writer, checkpoint, available_now)
    return job.result()


def run_order_store(attempts: DataFrame, sales: DataFrame, orders: DataFrame, root: str, checkpoint: str,
                    available_now: bool = True) -> DataFrame:
    """Orders stored from the accepted attempts of an attempt stream, once per user and voucher.

    Attempts by a user who has an order for the voucher in ``orders`` are skipped. Spark's state
    remembers every buyer, and an order's id follows from its attempt (the second in the high
    bits, the attempt's seq in the low ones), so a replay changes no row. Also writes ``sales`` under ``root``: the
    stock left per voucher.
    """
    spark = attempts.sparkSession
    run_flash_sale(attempts, sales, f"{root}/sale", f"{checkpoint}/sale", available_now)
    queue = spark.readStream.schema(LABEL_SCHEMA).parquet(f"{root}/sale/labels/*").where(F.col("outcome") == "accepted")
    fresh = queue.dropDuplicates(["voucher_id", "user_id"]).join(orders.select("voucher_id", "user_id").distinct(), ["voucher_id", "user_id"], "left_anti")
    number = F.pmod("seq", F.lit(1 << ORDER_ID_COUNTER_BITS))
    stored = fresh.select("seq", order_id(F.col("ts"), number).alias("order_id"), "user_id", "voucher_id",
                          F.lit(1).alias("status"), F.lit(1).alias("pay_type"), F.col("ts").alias("create_time"))
    run_to_end(stored.writeStream.format("parquet").option("path", f"{root}/orders"), f"{checkpoint}/orders", available_now)
    written = spark.read.schema(stored.schema).parquet(f"{root}/orders")
    sold = written.groupBy("voucher_id").agg(F.count(F.lit(1)).alias("sold"))
    left = F.col("stock") - F.coalesce("sold", F.lit(0))
    write_next_version(sales.join(sold, "voucher_id", "left").select("voucher_id", left.cast("int").alias("stock")), f"{root}/sales")
    return written


def run_catalog_changes(changes: DataFrame, initial: DataFrame, root: str, checkpoint: str,
                        available_now: bool = True, key: str = "id") -> DataFrame:
    """An item snapshot kept current from a change-log stream.

    Spark's state has the last change of each changed item by ``seq``, so a change that is
    delivered again or replayed late changes nothing. A batch writes the items it changed.
    """
    last = changes.groupBy(key).agg(F.max_by(F.struct("op", "after"), "seq").alias("last"))
    changed = keep_current(last, [key], f"{root}/changed", checkpoint, available_now)
    fields = [F.col(f"last.after.{c}").alias(c) for c in initial.columns if c != key]
    written = changed.where("last.op <> 'delete'").select(key, *fields)
    return initial.join(changed, key, "left_anti").unionByName(written)


def run_like_state(actions: DataFrame, posts: DataFrame, root: str, checkpoint: str,
                   available_now: bool = True) -> DataFrame:
    """Live likes kept current from an action stream; also writes the counter table ``post_likes`` under ``root``.

    Only the parity and the last toggle time of a (post, user) pair matter, so
    the pair state is a streaming count and max merged by Spark's state store.
    """
    pairs = _toggles(actions, posts).groupBy("post_id", "user_id").agg(F.count(F.lit(1)).alias("toggles"), F.max("ts").alias("liked_at"))
    out = keep_current(pairs, ["post_id", "user_id"], f"{root}/pairs", checkpoint, available_now)
    live = out.where(F.col("toggles") % 2 == 1).select("post_id", "user_id", "liked_at")
    write_next_version(live.groupBy("post_id").agg(F.count(F.lit(1)).alias("live_likes")), f"{root}/post_likes")
    return live


def _toggles(actions: DataFrame, posts: DataFrame) -> DataFrame:
    """Like actions of known members on known posts, each once: post_id, user_id, ts."""
    likes = actions.dropDuplicates(["seq"]).where((F.col("action") == "like") & F.col("user_id").isNotNull())
    return likes.select(F.col("target_id").alias("post_id"), "user_id", "ts").join(posts.select(F.col("id").alias("post_id")), "post_id", "left_semi")


# Members whose likes of a post share one state: a bit each.
_SLOT = 64


def _flip_likes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Flips one bit per toggle and gives the change in the number of bits set."""
    old = np.uint64(state.get[0] % 2**64) if state.exists else np.uint64(0)
    odd = sum(np.bincount(rows["bit"], minlength=_SLOT) for rows in batches) % 2
    new = old ^ np.bitwise_or.reduce(odd.astype(np.uint64) << np.arange(_SLOT, dtype=np.uint64))
    state.update((int(new.astype(np.int64)),))
    change = int(new).bit_count() - int(old).bit_count()
    if change:
        yield pd.DataFrame({"post_id": [key[0]], "change": [change]})


def run_like_counts(actions: DataFrame, posts: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> DataFrame:
    """Live likes of every liked post, from an action stream: post_id, live_likes.

    Each batch turns its toggles into likes gained and lost, and writes one change per post
    that it touched; the counts are the sums of the changes. A post's members are spread over
    many small states, so a post that everybody likes is no single piece of work.
    """
    bits = _toggles(actions, posts).select("post_id", F.floor(F.col("user_id") / _SLOT).alias("slot"), F.pmod("user_id", F.lit(_SLOT)).cast("int").alias("bit"))
    changes = bits.groupBy("post_id", "slot").applyInPandasWithState(
        _flip_likes, "post_id long, change long", "likes long", "append", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        adding_to(f"{root}/changes")(batch.groupBy("post_id").agg(F.sum("change").alias("change")), batch_id)

    run_to_end(changes.writeStream.foreachBatch(write), checkpoint, available_now)
    return added_rows(actions.sparkSession, f"{root}/changes", changes.schema).groupBy("post_id").agg(F.sum("change").alias("live_likes"))


def run_follow_state(actions: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> DataFrame:
    """Current follow edges kept from an action stream; a late row still wins by (ts, seq)."""
    rows = actions.dropDuplicates(["seq"]).where(
        F.col("action").isin("follow", "unfollow") & F.col("user_id").isNotNull() & F.col("target_id").isNotNull())
    last = rows.groupBy("user_id", "target_id").agg(F.max(F.struct("ts", "seq", "action")).alias("last"))

    out = keep_current(last, ["user_id", "target_id"], f"{root}/edges", checkpoint, available_now)
    return out.where(F.col("last.action") == "follow").select(
        "user_id", F.col("target_id").alias("follow_user_id"), F.col("last.ts").alias("since"))


def run_unique_visitors(actions: DataFrame, root: str, checkpoint: str, lg_k: int = 14,
                        available_now: bool = True) -> DataFrame:
    """Distinct visitors per UTC day from an action stream, as mergeable HLL sketches.

    A sketch ignores repeated members, so redelivered rows, batch boundaries
    and restarts do not change the estimate.
    """
    days = actions.where(F.col("user_id").isNotNull()).groupBy(utc_date(F.col("ts")).alias("day")).agg(
        F.hll_sketch_agg("user_id", lg_k).alias("sketch"))

    out = keep_current(days, ["day"], f"{root}/days", checkpoint, available_now)
    return out.select("day", F.hll_sketch_estimate("sketch").alias("uv"))



def run_checkin_bitmaps(actions: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> DataFrame:
    """Per member and month, the check-in bitmap merged from an action stream.

    ``bit_or`` ignores repeated days, so redelivered rows need no deduplication.
    """
    signs = actions.where((F.col("action") == "sign") & F.col("user_id").isNotNull()).select(
        "user_id", utc_month_text(F.col("ts")).alias("month"), utc_day_of_month(F.col("ts")).alias("day"))
    masks = signs.groupBy("user_id", "month").agg(F.bit_or(F.expr("shiftleft(1L, day - 1)")).alias("mask"))

    out = keep_current(masks, ["user_id", "month"], f"{root}/masks", checkpoint, available_now)
    return out.select("user_id", "month", "mask", F.bit_count("mask").cast("int").alias("days"))
