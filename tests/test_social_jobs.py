"""Social jobs against their reference SQL on the small and the odd tables."""

from __future__ import annotations

import pytest

from sqlcheck import assert_same
from tideflow.plans import social

CASES = [
    (social.like_state, social.LIKE_STATE_SQL),
    (social.post_like_counts, social.POST_LIKE_COUNTS_SQL),
    (social.first_likers, social.FIRST_LIKERS_SQL),
    (social.hot_posts, social.HOT_POSTS_SQL),
    (social.post_enrich, social.POST_ENRICH_SQL),
    (social.like_flags, social.LIKE_FLAGS_SQL),
    (social.post_detail_requests, social.POST_DETAIL_REQUESTS_SQL),
    (social.follow_state, social.FOLLOW_STATE_SQL),
    (social.common_follows, social.COMMON_FOLLOWS_SQL),
    (social.feed_fan_out, social.FEED_FAN_OUT_SQL),
    (social.feed_scroll_pages, social.FEED_SCROLL_PAGES_SQL),
    (social.posts_in_list_order, social.POSTS_IN_LIST_ORDER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), tables, sql)


BUCKETED = [
    (social.hot_posts, social.HOT_POSTS_SQL),
    (social.like_flags, social.LIKE_FLAGS_SQL),
    (social.feed_fan_out, social.FEED_FAN_OUT_SQL),
    (social.feed_scroll_pages, social.FEED_SCROLL_PAGES_SQL),
    (social.posts_in_list_order, social.POSTS_IN_LIST_ORDER_SQL),
]


@pytest.mark.parametrize("job,sql", BUCKETED, ids=[c[0].__name__ for c in BUCKETED])
def test_many_buckets_give_the_same_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir, rows_per_bucket=50), odd_dir, sql)


def test_inbox_table_is_written(spark, odd_dir, tmp_path):
    from sqlcheck import spark_rows

    path = social.feed_inbox_table(spark, odd_dir, str(tmp_path / "inbox"))
    assert spark_rows(spark.read.parquet(path)) == spark_rows(social.feed_fan_out(spark, odd_dir))
