"""Operators on small made-up inputs with hand-worked answers: ties, boundaries and late rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tideflow.operators import joins, lateness, social, tables, windows
from tideflow.operators.ordered import running

EPOCH = dt.datetime(2026, 3, 1)


def _ts(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


def test_sliding_top_two_by_window_end(spark):
    # Made-up readings (event second, level).
    rows = [(1, 1), (2, 1), (3, 2), (6, 2), (7, 2), (8, 3), (11, 3)]
    df = spark.createDataFrame([(i, _ts(s), v) for i, (s, v) in enumerate(rows)], "seq long, t timestamp, vc int")
    counts = windows.sliding_count(df, "vc", "t", "10 seconds", "5 seconds")
    top = windows.window_top_n(counts, "window_end", "vc", "cnt", 2)
    got = {}
    for r in top.collect():
        got.setdefault(int((r.window_end - EPOCH).total_seconds()), []).append((r.vc, r.cnt))
    assert got == {5: [(1, 2), (2, 1)], 10: [(2, 3), (1, 2)], 15: [(2, 2), (3, 2)], 20: [(3, 1)]}


def test_late_classes_with_grace(spark):
    # Made-up arrivals of one sensor at these event seconds, in this order.
    seconds = [1, 9, 12, 8, 13, 7, 15, 6]
    df = spark.createDataFrame([(i, "s", _ts(s)) for i, s in enumerate(seconds)], "seq long, id string, event_time timestamp")
    out = lateness.late_classes(df, "10 seconds", 3000, 2000)
    got = {int((r.event_time - EPOCH).total_seconds()): r["class"] for r in out.collect()}
    assert got[8] == "on_time" and got[7] == "late_accepted" and got[6] == "dropped"
    kept = out.where("class <> 'dropped' AND window_end = window_start + INTERVAL 10 SECONDS")
    first_window = kept.where(F.col("window_start") == F.lit(EPOCH)).count()
    assert first_window == 4


def test_interval_join_both_ends_included(spark):
    # Made-up sides: left at 5 s, right at 2, 3, 7 and 8 s.
    left = spark.createDataFrame([(1, "a", _ts(5))], "seq long, k string, t timestamp")
    right = spark.createDataFrame([(10 + s, "a", _ts(s)) for s in (2, 3, 7, 8)], "seq long, k string, t timestamp")
    got = sorted(r.r_seq for r in joins.interval_join(left, right, "k", "t", -2000, 2000).collect())
    assert got == [13, 17]


def test_running_max_ties(spark):
    # Made-up readings of one key with equal levels at seq 1 and 2.
    df = spark.createDataFrame([(1, "k", 5), (2, "k", 5)], "seq long, id string, vc int")
    first = running(df, {"b": ("max", F.struct(F.col("vc"), (-F.col("seq")).alias("t"), F.col("seq").alias("s")))},
                    ["id"], [F.col("seq")])
    last = running(df, {"b": ("max", F.struct(F.col("vc"), F.col("seq").alias("t"), F.col("seq").alias("s")))},
                   ["id"], [F.col("seq")])
    assert {r.seq: r.b.s for r in first.collect()} == {1: 1, 2: 1}
    assert {r.seq: r.b.s for r in last.collect()} == {1: 1, 2: 2}


def test_fan_out_delivers_only_while_following(spark):
    # Made-up log: post, follow, post, unfollow, post by author 2, follower 1.
    log = spark.createDataFrame([(2, _ts(20), 1, "follow", 2), (4, _ts(40), 1, "unfollow", 2)],
                                "seq long, ts timestamp, user_id long, action string, target_id long")
    posts = spark.createDataFrame([(100, 2, _ts(10)), (101, 2, _ts(30)), (102, 2, _ts(50))],
                                  "id long, user_id long, create_time timestamp")
    inbox = social.fan_out(posts, social.follow_intervals(log))
    assert [r.post_id for r in inbox.collect()] == [101]


def test_scroll_pages_do_not_repeat_on_equal_times(spark):
    # Made-up inbox: five posts published at the same instant.
    inbox = spark.createDataFrame([(1, p, 9, _ts(60)) for p in range(10, 15)],
                                  "follower_id long, post_id long, author_id long, published_at timestamp")
    pages = social.scroll_pages(inbox, 2).collect()
    sizes = {}
    for r in pages:
        sizes[r.page] = sizes.get(r.page, 0) + 1
    assert sizes == {1: 2, 2: 2, 3: 1}
    offsets = {r.page: r.next_offset for r in pages}
    assert offsets == {1: 2, 2: 4, 3: 5}


def test_last_change_wins(spark):
    # Made-up change log for one key: insert, update, delete, insert.
    after = "struct<name:string>"
    snap = spark.createDataFrame([], "id long, name string")
    changes = spark.createDataFrame(
        [(1, "insert", 7, ("a",)), (2, "update", 7, ("b",)), (3, "delete", 7, None), (4, "insert", 7, ("d",))],
        f"seq long, op string, id long, after {after}")
    assert [(r.id, r.name) for r in tables.apply_changes(snap, changes).collect()] == [(7, "d")]
