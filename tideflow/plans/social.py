"""Jobs over the app's posts, likes and follow graph.

The request log ``member_actions`` is read once per job, one row per distinct
``seq``; its order is ``(ts, seq)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideflow.operators import joins, social
from tideflow.operators.ordered import DEFAULT_ROWS_PER_BUCKET, bucket_of, running_rank
from tideflow.session import new_run_dir
from tideflow.sources.tables import distinct_rows, read_table, write_and_read_back, write_next_version


ACTION_FIELDS = ["ts", "user_id", "action", "target_id"]


def actions(spark: SparkSession, tables_dir: str, *kinds: str, where: Column | None = None,
            columns: list[str] | None = None) -> DataFrame:
    """The request log, one row per distinct seq, optionally only the given actions and columns.

    Copies of a seq are identical rows, so the filter and the column choice
    run before copies are dropped: the filter reaches the Parquet scan, and only
    matching rows and the needed columns (always with ``seq``) are shuffled.
    """
    log = read_table(spark, tables_dir, "member_actions")
    if kinds:
        log = log.where(F.col("action").isin(*kinds))
    if where is not None:
        log = log.where(where)
    if columns is not None:
        log = log.select("seq", *[c for c in columns if c != "seq"])
    return distinct_rows(log)


def stored_actions(spark: SparkSession, tables_dir: str, *kinds: str) -> DataFrame:
    """The request log as stored, repeated rows included: what buckets are sized by."""
    return read_table(spark, tables_dir, "member_actions").where(F.col("action").isin(*kinds))


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "posts")


def _members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "members")


ACTIONS_CTE_SQL = "actions AS (SELECT DISTINCT * FROM member_actions)"

LIKES_CTE_SQL = ACTIONS_CTE_SQL + """,
toggles AS (
  SELECT target_id AS post_id, user_id, ts, seq FROM actions
  WHERE action = 'like' AND user_id IS NOT NULL AND target_id IN (SELECT id FROM posts)),
live AS (
  SELECT post_id, user_id, max(ts) AS liked_at FROM toggles GROUP BY post_id, user_id HAVING count(*) % 2 = 1)"""


def _live(spark: SparkSession, tables_dir: str) -> DataFrame:
    toggles = social.like_toggles(actions(spark, tables_dir, "like", columns=ACTION_FIELDS), _posts(spark, tables_dir))
    return social.like_state(toggles)


def like_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live likes after replaying every toggle: post_id, user_id, liked_at."""
    return _live(spark, tables_dir)


LIKE_STATE_SQL = f"WITH {LIKES_CTE_SQL}\nSELECT post_id, user_id, liked_at FROM live"


def post_like_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per post: live likes and the stored like counter after all toggles."""
    return social.like_counts(_posts(spark, tables_dir), _live(spark, tables_dir))


_COUNTS_CTE_SQL = LIKES_CTE_SQL + """,
counts AS (
  SELECT p.id AS post_id, CAST(coalesce(c.n, 0) AS BIGINT) AS live_likes,
         CAST(coalesce(p.liked, 0) + coalesce(c.n, 0) AS BIGINT) AS liked
  FROM posts p LEFT JOIN (SELECT post_id, count(*) AS n FROM live GROUP BY post_id) c ON c.post_id = p.id)"""

POST_LIKE_COUNTS_SQL = f"WITH {_COUNTS_CTE_SQL}\nSELECT post_id, live_likes, liked FROM counts"


def first_likers(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first five live likers of each post with their public profile."""
    live = _live(spark, tables_dir)
    w = Window.partitionBy("post_id").orderBy(F.col("liked_at").asc(), F.col("user_id").cast("string").asc())
    top = live.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    out = joins.enrich(top, _members(spark, tables_dir), "user_id", "id", ["nick_name", "icon"])
    return out.select("post_id", F.col("rank").cast("int").alias("rank"), "user_id", "nick_name", "icon")


FIRST_LIKERS_SQL = f"""WITH {LIKES_CTE_SQL},
ranked AS (
  SELECT post_id, user_id,
         CAST(row_number() OVER (PARTITION BY post_id ORDER BY liked_at, CAST(user_id AS VARCHAR)) AS INTEGER) AS rank
  FROM live)
SELECT r.post_id, r.rank, r.user_id, m.nick_name, m.icon
FROM ranked r LEFT JOIN members m ON m.id = r.user_id WHERE r.rank <= 5"""


def hot_posts(spark: SparkSession, tables_dir: str, viewer: int | None = 1, page_size: int = 10,
              rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """All posts ranked by like count into pages, with author profile and the viewer's like."""
    posts = _posts(spark, tables_dir)
    live = _live(spark, tables_dir)
    counts = social.like_counts(posts, live)
    by_id = bucket_of(posts.select(F.col("id").alias("post_id")), F.col("post_id"), rows_per_bucket)
    # A post comes after all posts with more likes, of which one row per like count tells, and those with smaller ids in its own count.
    higher = Window.orderBy(F.col("liked").desc()).rowsBetween(Window.unboundedPreceding, -1)
    above = counts.groupBy("liked").agg(F.count(F.lit(1)).alias("n")).select("liked", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("above"))
    ranked = running_rank(counts, "place", ["liked"], [F.col("post_id")], by_id).join(above, "liked")
    ranked = ranked.withColumn("rank", F.col("above") + F.col("place"))
    ranked = ranked.withColumn("page", F.floor((F.col("rank") - 1) / page_size).cast("long") + 1)
    authors = posts.select(F.col("id").alias("post_id"), "user_id")
    out = ranked.join(authors, "post_id")
    out = joins.enrich(out, _members(spark, tables_dir), "user_id", "id", ["nick_name", "icon"])
    if viewer is None:
        out = out.withColumn("is_liked", F.lit(None).cast("boolean"))
    else:
        mine = live.where(F.col("user_id") == F.lit(viewer)).select(F.col("post_id").alias("_pid"),
                                                                   F.lit(True).alias("_mine"))
        out = out.join(mine, out["post_id"] == mine["_pid"], "left").withColumn(
            "is_liked", F.coalesce(F.col("_mine"), F.lit(False))).drop("_pid", "_mine")
    return out.select("rank", "page", "post_id", "liked", "user_id", "nick_name", "icon", "is_liked")


HOT_POSTS_SQL = f"""WITH {_COUNTS_CTE_SQL},
ranked AS (SELECT *, row_number() OVER (ORDER BY liked DESC, post_id) AS rank FROM counts)
SELECT CAST(r.rank AS BIGINT) AS rank, CAST((r.rank - 1) // 10 + 1 AS BIGINT) AS page, r.post_id, r.liked,
       p.user_id, m.nick_name, m.icon,
       EXISTS (SELECT 1 FROM live l WHERE l.post_id = r.post_id AND l.user_id = 1) AS is_liked
FROM ranked r JOIN posts p ON p.id = r.post_id LEFT JOIN members m ON m.id = p.user_id"""


def post_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post with its author's nickname and icon (null when the author is missing)."""
    p = _posts(spark, tables_dir).select(F.col("id").alias("post_id"), "user_id", "title")
    return joins.enrich(p, _members(spark, tables_dir), "user_id", "id", ["nick_name", "icon"])


POST_ENRICH_SQL = """SELECT p.id AS post_id, p.user_id, p.title, m.nick_name, m.icon
FROM posts p LEFT JOIN members m ON m.id = p.user_id"""


def _views(acts: DataFrame) -> DataFrame:
    return acts.where((F.col("action") == "view_post") & F.col("target_id").isNotNull()).select(
        "seq", "ts", "user_id", F.col("target_id").alias("post_id"))


def like_flags(spark: SparkSession, tables_dir: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per post view: whether the viewer's like on that post was live at that moment."""
    acts = actions(spark, tables_dir, "like", "view_post", columns=ACTION_FIELDS)
    toggles = social.like_toggles(acts, _posts(spark, tables_dir))
    out = social.liked_at_view(_views(acts), toggles, rows_per_bucket, stored_actions(spark, tables_dir, "view_post", "like"))
    return out.select("seq", "user_id", "post_id", "is_liked")


_FLAGS_CTE_SQL = LIKES_CTE_SQL + """,
views AS (SELECT seq, ts, user_id, target_id AS post_id FROM actions WHERE action = 'view_post' AND target_id IS NOT NULL),
flags AS (
  SELECT v.seq, v.user_id, v.post_id,
         CASE WHEN v.user_id IS NULL THEN NULL ELSE
           (SELECT count(*) FROM toggles t WHERE t.post_id = v.post_id AND t.user_id = v.user_id
              AND (t.ts < v.ts OR (t.ts = v.ts AND t.seq < v.seq))) % 2 = 1 END AS is_liked
  FROM views v)"""

LIKE_FLAGS_SQL = f"WITH {_FLAGS_CTE_SQL}\nSELECT seq, user_id, post_id, is_liked FROM flags"


def post_detail_requests(spark: SparkSession, tables_dir: str,
                         rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Every post view answered with the post, its author's profile and the viewer's like then."""
    acts = actions(spark, tables_dir, "like", "view_post", columns=ACTION_FIELDS)
    posts = _posts(spark, tables_dir)
    toggles = social.like_toggles(acts, posts)
    flagged = social.liked_at_view(_views(acts), toggles, rows_per_bucket, stored_actions(spark, tables_dir, "view_post", "like"))
    p = posts.select(F.col("id").alias("_pid"), "title", F.col("user_id").alias("author_id"), F.lit(True).alias("_hit"))
    out = flagged.join(p, flagged["post_id"] == p["_pid"], "left")
    out = joins.enrich(out, _members(spark, tables_dir), "author_id", "id", ["nick_name", "icon"])
    found = F.coalesce(F.col("_hit"), F.lit(False))
    return out.select("seq", "post_id", found.alias("found"), "title", "author_id", "nick_name", "icon",
                      F.when(found, F.col("is_liked")).alias("is_liked"))


POST_DETAIL_REQUESTS_SQL = f"""WITH {_FLAGS_CTE_SQL}
SELECT f.seq, f.post_id, p.id IS NOT NULL AS found, p.title, p.user_id AS author_id, m.nick_name, m.icon,
       CASE WHEN p.id IS NULL THEN NULL ELSE f.is_liked END AS is_liked
FROM flags f LEFT JOIN posts p ON p.id = f.post_id LEFT JOIN members m ON m.id = p.user_id"""


def follow_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current follow edges: user_id, follow_user_id, since."""
    return social.follow_state(actions(spark, tables_dir, "follow", "unfollow", columns=ACTION_FIELDS))


FOLLOW_ROWS_SQL = """follow_rows AS (
  SELECT * FROM actions WHERE action IN ('follow', 'unfollow') AND user_id IS NOT NULL AND target_id IS NOT NULL)"""

EDGES_SQL = """last_rows AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, target_id ORDER BY ts DESC, seq DESC) AS rn FROM follow_rows),
edges AS (SELECT user_id, target_id AS follow_user_id, ts AS since FROM last_rows WHERE rn = 1 AND action = 'follow')"""

_FOLLOWS_CTE_SQL = f"{ACTIONS_CTE_SQL},\n{FOLLOW_ROWS_SQL},\n{EDGES_SQL}"

FOLLOW_STATE_SQL = f"WITH {_FOLLOWS_CTE_SQL}\nSELECT user_id, follow_user_id, since FROM edges"


def common_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each profile visit pair, the accounts followed by both members."""
    acts = actions(spark, tables_dir, "view_user", "follow", "unfollow", columns=ACTION_FIELDS)
    pairs = acts.where((F.col("action") == "view_user") & F.col("user_id").isNotNull() & F.col("target_id").isNotNull()
                       & (F.col("user_id") != F.col("target_id")))
    pairs = pairs.select("user_id", F.col("target_id").alias("other_id")).distinct()
    return social.common_follows(pairs, social.follow_state(acts))


COMMON_FOLLOWS_SQL = f"""WITH {_FOLLOWS_CTE_SQL},
pairs AS (
  SELECT DISTINCT user_id, target_id AS other_id FROM actions
  WHERE action = 'view_user' AND user_id IS NOT NULL AND target_id IS NOT NULL AND user_id <> target_id)
SELECT p.user_id, p.other_id, a.follow_user_id AS common_id
FROM pairs p JOIN edges a ON a.user_id = p.user_id JOIN edges b ON b.user_id = p.other_id
 AND b.follow_user_id = a.follow_user_id"""


def feed_inbox(spark: SparkSession, tables_dir: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each post for every member following its author at publish time (not written)."""
    follows = actions(spark, tables_dir, "follow", "unfollow", columns=ACTION_FIELDS)
    intervals = social.follow_intervals(follows, rows_per_bucket, stored_actions(spark, tables_dir, "follow", "unfollow"))
    return social.fan_out(_posts(spark, tables_dir), intervals)


def feed_fan_out(spark: SparkSession, tables_dir: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The inbox table, written and read back: each post for every member following its author at publish time."""
    return spark.read.parquet(feed_inbox_table(spark, tables_dir, new_run_dir(spark, "feed_inbox"), rows_per_bucket))


INBOX_SQL = """at_publish AS (
  SELECT p.id AS post_id, p.user_id AS author_id, p.create_time AS published_at, f.user_id AS follower_id, f.action,
         row_number() OVER (PARTITION BY p.id, f.user_id ORDER BY f.ts DESC, f.seq DESC) AS rn
  FROM posts p JOIN follow_rows f ON f.target_id = p.user_id AND f.ts <= p.create_time),
inbox AS (SELECT follower_id, post_id, author_id, published_at FROM at_publish WHERE rn = 1 AND action = 'follow')"""

_INBOX_CTE_SQL = f"{ACTIONS_CTE_SQL},\n{FOLLOW_ROWS_SQL},\n{INBOX_SQL}"

FEED_FAN_OUT_SQL = f"WITH {_INBOX_CTE_SQL}\nSELECT follower_id, post_id, author_id, published_at FROM inbox"


def feed_scroll_pages(spark: SparkSession, tables_dir: str, size: int = 2,
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each member's inbox cut into scroll pages of two with the next cursor."""
    return social.scroll_pages(feed_fan_out(spark, tables_dir, rows_per_bucket), size, rows_per_bucket)


FEED_SCROLL_PAGES_SQL = f"""WITH {_INBOX_CTE_SQL},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY follower_id ORDER BY published_at DESC, CAST(post_id AS VARCHAR) DESC) AS rk
  FROM inbox),
paged AS (SELECT *, CAST((rk - 1) // 2 + 1 AS INTEGER) AS page, CAST((rk - 1) % 2 + 1 AS INTEGER) AS pos FROM ranked),
pages AS (
  SELECT follower_id, page, min(published_at) AS pmin, count(*) FILTER (WHERE TRUE) AS n FROM paged GROUP BY 1, 2),
page_counts AS (
  SELECT g.follower_id, g.page, g.pmin,
         (SELECT count(*) FROM paged x WHERE x.follower_id = g.follower_id AND x.page = g.page
            AND x.published_at = g.pmin) AS here
  FROM pages g),
chained AS (
  SELECT *, sum(here) OVER (PARTITION BY follower_id, run ORDER BY page) AS off FROM (
    SELECT *, sum(CASE WHEN prev IS NULL OR prev <> pmin THEN 1 ELSE 0 END)
                OVER (PARTITION BY follower_id ORDER BY page) AS run
    FROM (SELECT *, lag(pmin) OVER (PARTITION BY follower_id ORDER BY page) AS prev FROM page_counts)))
SELECT p.follower_id, p.page, p.pos, p.post_id, epoch_ms(c.pmin) AS next_max, CAST(c.off AS INTEGER) AS next_offset
FROM paged p JOIN chained c ON c.follower_id = p.follower_id AND c.page = p.page"""


def posts_in_list_order(spark: SparkSession, tables_dir: str,
                        rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Posts of each member's viewed-id list, at the position of their first occurrence."""
    acts = actions(spark, tables_dir, "view_post", columns=ACTION_FIELDS)
    views = _views(acts).where(F.col("user_id").isNotNull())
    firsts = social.first_positions(views, rows_per_bucket, stored_actions(spark, tables_dir, "view_post"))
    posts = _posts(spark, tables_dir).select(F.col("id").alias("post_id"), "title")
    return firsts.join(posts, "post_id").select("user_id", "pos", "post_id", "title")


POSTS_IN_LIST_ORDER_SQL = f"""WITH {ACTIONS_CTE_SQL},
listed AS (
  SELECT user_id, target_id AS post_id, row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS pos
  FROM actions WHERE action = 'view_post' AND user_id IS NOT NULL AND target_id IS NOT NULL)
SELECT l.user_id, CAST(min(l.pos) AS BIGINT) AS pos, l.post_id, p.title
FROM listed l JOIN posts p ON p.id = l.post_id GROUP BY l.user_id, l.post_id, p.title"""


def feed_inbox_table(spark: SparkSession, tables_dir: str, out_dir: str,
                     rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> str:
    """Write the inbox of every follower as a new table version, partitioned by follower; returns its folder."""
    inbox = feed_inbox(spark, tables_dir, rows_per_bucket).repartition("follower_id")
    return write_next_version(inbox, out_dir)


def member_info_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member's info record: fans, followed accounts, posts, likes received and last activity.

    Writes the member info table and returns it as stored.
    """
    edges = follow_state(spark, tables_dir)
    posts = _posts(spark, tables_dir).select(F.col("id").alias("post_id"), "user_id")
    likes = _live(spark, tables_dir).groupBy("post_id").agg(F.count(F.lit(1)).alias("likes"))
    seen = read_table(spark, tables_dir, "member_actions").groupBy("user_id").agg(F.max("ts").alias("last_seen"))
    one = F.lit(1).cast("long")
    parts = [
        edges.select(F.col("follow_user_id").alias("user_id"), one.alias("fans")),
        edges.select("user_id", one.alias("followee")),
        posts.select("user_id", one.alias("posts")),
        posts.join(likes, "post_id").select("user_id", "likes"),
        seen,
    ]
    facts = parts[0]
    for part in parts[1:]:
        facts = facts.unionByName(part, allowMissingColumns=True)
    counts = ["fans", "followee", "posts", "likes"]
    facts = facts.groupBy("user_id").agg(*[F.sum(name).alias(name) for name in counts], F.max("last_seen").alias("last_seen"))
    info = _members(spark, tables_dir).select(F.col("id").alias("user_id")).join(facts, "user_id", "left")
    return write_and_read_back(
        info.select("user_id", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counts], "last_seen"), "member_info")


MEMBER_INFO_REFRESH_SQL = f"""WITH {LIKES_CTE_SQL},
{FOLLOW_ROWS_SQL},
{EDGES_SQL}
SELECT m.id AS user_id, (SELECT count(*) FROM edges e WHERE e.follow_user_id = m.id) AS fans,
       (SELECT count(*) FROM edges e WHERE e.user_id = m.id) AS followee,
       (SELECT count(*) FROM posts p WHERE p.user_id = m.id) AS posts,
       (SELECT count(*) FROM live l JOIN posts p ON p.id = l.post_id WHERE p.user_id = m.id) AS likes,
       (SELECT max(ts) FROM member_actions a WHERE a.user_id = m.id) AS last_seen
FROM members m"""
