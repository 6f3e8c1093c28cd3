"""Cache layout jobs: oversized entries and hash buckets built from the app tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.operators import social
from tideflow.operators.ordered import DEFAULT_ROWS_PER_BUCKET
from tideflow.plans.commerce import ALLOCATION_CTE_SQL, flash_sale_allocation
from tideflow.plans.members import signed_days
from tideflow.plans.social import (ACTION_FIELDS, EDGES_SQL, FOLLOW_ROWS_SQL, INBOX_SQL, LIKES_CTE_SQL, _posts, actions, feed_inbox,
                                   follow_state, like_state)
from tideflow.sources.tables import read_table, write_and_read_back

# Size limits of a healthy cache entry.
MAX_TEXT_BYTES = 10_240
MAX_COLLECTION_MEMBERS = 500


def cache_entry_sizes(spark: SparkSession, tables_dir: str,
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Every cache entry the app builds, with its kind and size (members or bytes)."""
    acts = actions(spark, tables_dir, "like", "follow", "unfollow", columns=ACTION_FIELDS)
    posts = _posts(spark, tables_dir)
    live = social.like_state(social.like_toggles(acts, posts))
    likers = live.groupBy("post_id").agg(F.count(F.lit(1)).alias("size")).select(
        F.concat(F.lit("blog:liked:"), F.col("post_id").cast("string")).alias("key"),
        F.lit("collection").alias("kind"), "size")
    follows = social.follow_state(acts).groupBy("user_id").agg(F.count(F.lit(1)).alias("size")).select(
        F.concat(F.lit("follows:"), F.col("user_id").cast("string")).alias("key"),
        F.lit("collection").alias("kind"), "size")
    inbox = social.fan_out(posts, social.follow_intervals(acts, rows_per_bucket))
    feeds = inbox.groupBy("follower_id").agg(F.count(F.lit(1)).alias("size")).select(
        F.concat(F.lit("feed:"), F.col("follower_id").cast("string")).alias("key"),
        F.lit("collection").alias("kind"), "size")
    texts = posts.select(F.concat(F.lit("blog:"), F.col("id").cast("string")).alias("key"),
                         F.lit("text").alias("kind"), F.octet_length("content").cast("long").alias("size"))
    return likers.unionByName(follows).unionByName(feeds).unionByName(texts)


def oversized_keys(spark: SparkSession, tables_dir: str,
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Entries over the limits: texts of at least 10,240 bytes, collections of at least 500 members."""
    sizes = cache_entry_sizes(spark, tables_dir, rows_per_bucket)
    limit = F.when(F.col("kind") == "text", F.lit(MAX_TEXT_BYTES)).otherwise(F.lit(MAX_COLLECTION_MEMBERS))
    return sizes.where(F.col("size") >= limit).select("key", "kind", F.col("size").cast("long").alias("size"))


OVERSIZED_KEYS_SQL = f"""WITH {LIKES_CTE_SQL},
{FOLLOW_ROWS_SQL},
{EDGES_SQL},
{INBOX_SQL},
sizes AS (
  SELECT 'blog:liked:' || post_id AS key, 'collection' AS kind, count(*) AS size FROM live GROUP BY post_id
  UNION ALL SELECT 'follows:' || user_id, 'collection', count(*) FROM edges GROUP BY user_id
  UNION ALL SELECT 'feed:' || follower_id, 'collection', count(*) FROM inbox GROUP BY follower_id
  UNION ALL SELECT 'blog:' || id, 'text', octet_length(encode(content)) FROM posts)
SELECT key, kind, CAST(size AS BIGINT) AS size FROM sizes
WHERE size >= CASE WHEN kind = 'text' THEN 10240 ELSE 500 END"""


def pack_buckets(spark: SparkSession, tables_dir: str, size: int = 100) -> DataFrame:
    """Member nicknames packed into hash buckets: bucket (id - 1) div 100, field id mod 100."""
    members = read_table(spark, tables_dir, "members")
    bucket = F.expr(f"(id - 1) div {size}")
    field = (F.col("id") % size).cast("string")
    return members.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).cast("int").alias("entries"),
        F.map_from_entries(F.collect_list(F.struct(field.alias("k"), F.col("nick_name").alias("v")))).alias("fields"))


PACK_BUCKETS_SQL = """SELECT (id - 1) // 100 AS bucket, CAST(count(*) AS INTEGER) AS entries,
       map_from_entries(list({'k': CAST(id % 100 AS VARCHAR), 'v': nick_name})) AS fields
FROM members GROUP BY 1"""


def _entries(rows: DataFrame, prefix: str, owner: Column, member: Column, score: Column | None = None) -> DataFrame:
    score = F.lit(None) if score is None else score
    return rows.select(F.concat(F.lit(prefix), owner.cast("string")).alias("key"), member.cast("string").alias("member"),
                       score.cast("long").alias("score"))


def cache_rebuild(spark: SparkSession, tables_dir: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The app's key-value entries, rebuilt from tables and logs after the store is lost: key, member, score.

    Likes, follows, inboxes, check-ins, and the buyers and stock left of each flash
    sale. Written as a snapshot and returned as stored.
    """
    col = F.col
    days = signed_days(spark, tables_dir)
    # Buyers serve twice, for their own entries and for the stock left.
    buyers = flash_sale_allocation(spark, tables_dir, rows_per_bucket).where("outcome = 'accepted'").select("voucher_id", "user_id")
    buyers = write_and_read_back(buyers, "sale_buyers")
    sold = buyers.groupBy("voucher_id").agg(F.count(F.lit(1)).alias("sold"))
    sales = read_table(spark, tables_dir, "vouchers").where("type = 1").select(col("id").alias("voucher_id"), "stock")
    left = sales.join(sold, "voucher_id", "left").withColumn("left", col("stock") - F.coalesce("sold", F.lit(0)))
    parts = [
        _entries(like_state(spark, tables_dir), "blog:liked:", col("post_id"), col("user_id"), F.unix_millis("liked_at")),
        _entries(follow_state(spark, tables_dir), "follows:", col("user_id"), col("follow_user_id")),
        _entries(feed_inbox(spark, tables_dir, rows_per_bucket), "feed:", col("follower_id"), col("post_id"), F.unix_millis("published_at")),
        _entries(days, "sign:", F.concat_ws(":", "user_id", "month"), col("day") - 1),
        _entries(buyers, "seckill:order:", col("voucher_id"), col("user_id")),
        _entries(left, "seckill:stock:", col("voucher_id"), F.lit(""), col("left")),
    ]
    entries = parts[0]
    for part in parts[1:]:
        entries = entries.unionByName(part)
    return write_and_read_back(entries, "cache_entries")


CACHE_REBUILD_SQL = f"""WITH {LIKES_CTE_SQL},
{FOLLOW_ROWS_SQL},
{EDGES_SQL},
{INBOX_SQL},
{ALLOCATION_CTE_SQL},
buyers AS (SELECT voucher_id, user_id FROM labelled WHERE outcome = 'accepted')
SELECT 'blog:liked:' || post_id AS key, CAST(user_id AS VARCHAR) AS member, epoch_ms(liked_at) AS score FROM live
UNION ALL SELECT 'follows:' || user_id, CAST(follow_user_id AS VARCHAR), NULL FROM edges
UNION ALL SELECT 'feed:' || follower_id, CAST(post_id AS VARCHAR), epoch_ms(published_at) FROM inbox
UNION ALL SELECT DISTINCT 'sign:' || user_id || ':' || strftime(ts, '%Y%m'), CAST(dayofmonth(ts) - 1 AS VARCHAR), NULL::BIGINT
          FROM actions WHERE action = 'sign' AND user_id IS NOT NULL
UNION ALL SELECT 'seckill:order:' || voucher_id, CAST(user_id AS VARCHAR), NULL FROM buyers
UNION ALL SELECT 'seckill:stock:' || id, '', stock - (SELECT count(*) FROM buyers WHERE voucher_id = sales.id) FROM sales"""
