"""Social graph jobs over the app's request log: likes, follows, feeds and scrolling.

The request log is replayed as a whole: state that the app keeps per request
(a like set per post, a follow set per user, an inbox per follower) becomes a
grouped aggregate or a join, and order-dependent answers use the bucketed
prefixes of ``operators.ordered`` so no member's history lands on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideflow.operators.ordered import DEFAULT_ROWS_PER_BUCKET, running, running_rank, time_bucket


def like_toggles(actions: DataFrame, posts: DataFrame) -> DataFrame:
    """Like actions by a known member on an existing post: post_id, user_id, ts, seq."""
    likes = actions.where((F.col("action") == "like") & F.col("user_id").isNotNull() & F.col("target_id").isNotNull())
    likes = likes.join(posts.select(F.col("id").alias("target_id")), "target_id", "left_semi")
    return likes.select(F.col("target_id").alias("post_id"), "user_id", "ts", "seq")


def like_state(toggles: DataFrame) -> DataFrame:
    """Live likes: pairs with an odd number of toggles, stamped with the last toggle's time."""
    agg = toggles.groupBy("post_id", "user_id").agg(F.count(F.lit(1)).alias("_n"), F.max("ts").alias("liked_at"))
    return agg.where(F.col("_n") % 2 == 1).select("post_id", "user_id", "liked_at")


def like_counts(posts: DataFrame, live: DataFrame) -> DataFrame:
    """Per post: live likes, and the stored counter (opening value, null as 0, plus live likes)."""
    per_post = live.groupBy("post_id").agg(F.count(F.lit(1)).alias("_live"))
    p = posts.select(F.col("id").alias("post_id"), F.col("liked").alias("_opening"))
    out = p.join(per_post, "post_id", "left")
    live_likes = F.coalesce(F.col("_live"), F.lit(0)).cast("long")
    return out.select("post_id", live_likes.alias("live_likes"),
                      (F.coalesce(F.col("_opening"), F.lit(0)).cast("long") + live_likes).alias("liked"))


def liked_at_view(views: DataFrame, toggles: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                  log: DataFrame | None = None) -> DataFrame:
    """Per view (seq, user_id, post_id, ts): whether the viewer's like on the post was live then.

    A like is live when the pair has an odd number of toggles ordered before the
    view by (ts, seq); anonymous views give null. ``log`` may give the stored table that both
    come from, to size buckets by.
    """
    known = views.where(F.col("user_id").isNotNull())
    events = known.select("seq", "ts", "user_id", "post_id", F.lit(0).alias("_t"), F.lit(True).alias("_view")).unionByName(
        toggles.select("seq", "ts", "user_id", "post_id", F.lit(1).alias("_t"), F.lit(False).alias("_view")))
    bucket = time_bucket(events if log is None else log, "ts", rows_per_bucket, ties="seq")
    counted = running(events, {"_before": ("sum", F.col("_t"))}, ["post_id", "user_id"],
                      [F.col("ts"), F.col("seq"), F.col("_t")], bucket, inclusive=False)
    flags = counted.where("_view").select("seq", (F.col("_before") % 2 == 1).alias("is_liked"))
    return views.join(flags, "seq", "left").withColumn(
        "is_liked", F.when(F.col("user_id").isNull(), F.lit(None).cast("boolean")).otherwise(F.col("is_liked")))


def follow_state(log: DataFrame) -> DataFrame:
    """Current edges: per (user_id, target_id) the last follow or unfollow by (ts, seq) decides."""
    rows = log.where(F.col("action").isin("follow", "unfollow") & F.col("user_id").isNotNull()
                     & F.col("target_id").isNotNull())
    last = rows.groupBy("user_id", "target_id").agg(F.max(F.struct("ts", "seq", "action")).alias("_last"))
    return last.where(F.col("_last.action") == "follow").select(
        "user_id", F.col("target_id").alias("follow_user_id"), F.col("_last.ts").alias("since"))


def common_follows(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """For each (user_id, other_id) pair, the accounts both follow.

    Each pair is driven from the side with fewer follows, so a member who
    follows very many accounts costs only as much as the other side of the pair.
    """
    e = edges.select(F.col("user_id").alias("_src"), F.col("follow_user_id").alias("common_id"))
    deg = e.groupBy("_src").agg(F.count(F.lit(1)).alias("_deg"))
    p = pairs.join(deg.select(F.col("_src").alias("user_id"), F.col("_deg").alias("_du")), "user_id", "left")
    p = p.join(deg.select(F.col("_src").alias("other_id"), F.col("_deg").alias("_dv")), "other_id", "left")
    p = p.withColumn("_from_user", F.coalesce(F.col("_du"), F.lit(0)) <= F.coalesce(F.col("_dv"), F.lit(0)))
    p = p.select("user_id", "other_id", "_from_user")
    p = p.withColumn("_drive", F.when(F.col("_from_user"), F.col("user_id")).otherwise(F.col("other_id")))
    p = p.withColumn("_check", F.when(F.col("_from_user"), F.col("other_id")).otherwise(F.col("user_id")))
    cand = p.join(e.withColumnRenamed("_src", "_drive"), "_drive")
    both = cand.join(e.select(F.col("_src").alias("_check"), "common_id"), ["_check", "common_id"], "left_semi")
    return both.select("user_id", "other_id", "common_id")


def follow_intervals(log: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, stored: DataFrame | None = None) -> DataFrame:
    """Periods in which each follower -> author edge holds: ``[start, end)``, end null when open.

    ``stored`` may give the table that ``log`` was read from, to size buckets by.
    """
    rows = log.where(F.col("action").isin("follow", "unfollow") & F.col("user_id").isNotNull()
                     & F.col("target_id").isNotNull()).select("seq", "ts", "user_id", "target_id", "action")
    bucket = time_bucket(rows if stored is None else stored, "ts", rows_per_bucket, descending=True, ties="seq")
    nxt = running(rows, {"end": ("min", F.col("ts"))}, ["user_id", "target_id"],
                  [F.col("ts").desc(), F.col("seq").desc()], bucket, inclusive=False)
    return nxt.where(F.col("action") == "follow").select(
        F.col("user_id").alias("follower_id"), F.col("target_id").alias("author_id"), F.col("ts").alias("start"), "end")


def fan_out(posts: DataFrame, intervals: DataFrame) -> DataFrame:
    """One inbox row per post and follower whose edge holds at publish time."""
    p = posts.select(F.col("id").alias("post_id"), F.col("user_id").alias("author_id"),
                     F.col("create_time").alias("published_at"))
    j = p.join(intervals, "author_id")
    j = j.where((F.col("start") <= F.col("published_at"))
                & (F.col("end").isNull() | (F.col("published_at") < F.col("end"))))
    return j.select("follower_id", "post_id", "author_id", "published_at")


def scroll_pages(inbox: DataFrame, size: int = 2, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Cut each follower's inbox into pages, newest first, with the cursor of the next page.

    Rows are ordered by ``published_at`` descending, ties by the post id as text
    descending. ``next_max`` is the page's oldest time in epoch ms and
    ``next_offset`` the number of rows at that time on this page and on the
    directly preceding pages that share it, so a reader resuming at
    ``(next_max, next_offset)`` sees every row exactly once.
    """
    bucket = time_bucket(inbox, "published_at", rows_per_bucket, descending=True)
    ranked = running_rank(inbox, "_rank", ["follower_id"],
                          [F.col("published_at").desc(), F.col("post_id").cast("string").desc()], bucket)
    ranked = ranked.withColumn("page", (F.floor((F.col("_rank") - 1) / size) + 1).cast("int"))
    ranked = ranked.withColumn("pos", ((F.col("_rank") - 1) % size + 1).cast("int"))
    page_min = ranked.groupBy("follower_id", "page").agg(F.min("published_at").alias("_pmin"))
    ties = ranked.groupBy("follower_id", "published_at").agg(F.min("_rank").alias("_first"),
                                                              F.max("_rank").alias("_last"))
    cursors = page_min.join(ties.withColumnRenamed("published_at", "_pmin"), ["follower_id", "_pmin"])
    cursors = cursors.select(
        "follower_id", "page", F.unix_millis("_pmin").alias("next_max"),
        (F.least(F.col("_last"), F.col("page").cast("long") * size) - F.col("_first") + 1).cast("int").alias("next_offset"))
    out = ranked.join(cursors, ["follower_id", "page"])
    return out.select("follower_id", "page", "pos", "post_id", "next_max", "next_offset")


def first_positions(views: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, log: DataFrame | None = None) -> DataFrame:
    """Per user and listed id, the 1-based position of its first occurrence in the user's list.

    ``log`` may give the stored table that the views come from, to size buckets by.
    """
    bucket = time_bucket(views if log is None else log, "ts", rows_per_bucket, ties="seq")
    ranked = running_rank(views, "_pos", ["user_id"], [F.col("ts"), F.col("seq")], bucket)
    return ranked.groupBy("user_id", "post_id").agg(F.min("_pos").alias("pos"))
