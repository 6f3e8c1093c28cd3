"""Stream jobs: single-pass results against reference SQL, and multi-batch runs with a restart."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_same, spark_rows, sql_rows
from tideflow.operators.commerce import flash_sales
from tideflow.plans import catalog, sensor, social, streams
from tideflow.sources.sensor import LINE_SCHEMA
from tideflow.streaming import sensor as sensor_streams
from tideflow.streaming.runner import stream_path
from tideflow.streaming import event_time, stateful

CASES = [
    (streams.sensor_exactly_once_relay, streams.RELAY_SQL),
    (streams.sensor_hourly_files, streams.HOURLY_FILES_SQL),
    (streams.sensor_stream_top2, streams.STREAM_TOP2_SQL),
    (streams.sensor_topic_export, streams.TOPIC_EXPORT_SQL),
    (streams.flash_sale_stream, streams.FLASH_SALE_STREAM_SQL),
    (streams.catalog_cdc_stream, catalog.CATALOG_APPLY_CHANGES_SQL),
    (streams.like_state_stream, social.LIKE_STATE_SQL),
    (streams.follow_state_stream, social.FOLLOW_STATE_SQL),
    (streams.sensor_key_deadlines_stream, sensor.KEY_DEADLINES_SQL.replace("2026-03-04 00:00:00", "2026-03-01 00:05:00")),
    (streams.order_ingest_stream, streams.ORDER_INGEST_STREAM_SQL),
    (streams.post_like_counts_stream, social.POST_LIKE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_stream_job_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), tables, sql)


def test_unique_visitors_stream_within_error_bound(spark, odd_dir):
    _, exact = sql_rows(odd_dir, streams.UNIQUE_VISITORS_STREAM_EXACT_SQL)
    want = {day: uv for day, uv in exact}
    got = {r.day.isoformat(): r.uv for r in streams.unique_visitors_stream(spark, odd_dir).collect()}
    assert set(got) == set(want)
    for day, uv in got.items():
        assert abs(uv - want[day]) <= (2 if want[day] < 100 else 0.03 * want[day])


def _split_into_files(spark, src, dest, parts, order="seq"):
    """Writes ``src`` as ``parts`` Parquet files in ``order`` ranges, oldest file first."""
    df = spark.read.parquet(src)
    bounds = df.approxQuantile(order, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    os.makedirs(dest, exist_ok=True)
    files = []
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(order) > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(order) <= edges[i + 1])
        tmp = f"{dest}/_part{i}"
        part.coalesce(1).write.parquet(tmp)
        name = next(n for n in os.listdir(tmp) if n.endswith(".parquet"))
        files.append(f"{tmp}/{name}")
    return files


def _publish(files, upto, inbox):
    """Links the first ``upto`` files into ``inbox``, one after another."""
    for i, src in enumerate(files[:upto]):
        dst = f"{inbox}/part-{i:03d}.parquet"
        if not os.path.exists(dst):
            os.link(src, dst)
            time.sleep(0.05)


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_flash_sale_stream_across_batches_and_restart(spark, odd_dir, tmp_path):
    files = _split_into_files(spark, f"{odd_dir}/order_attempts.parquet", str(tmp_path / "src"), 4)
    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    schema = spark.read.parquet(f"{odd_dir}/order_attempts.parquet").schema
    sales = flash_sales(spark.read.parquet(f"{odd_dir}/vouchers.parquet"))
    _publish(files, 2, inbox)
    stateful.run_flash_sale(_stream(spark, inbox, schema), sales, str(tmp_path / "state"), str(tmp_path / "ck"))
    _publish(files, 4, inbox)
    got = stateful.run_flash_sale(_stream(spark, inbox, schema), sales, str(tmp_path / "state"),
                                  str(tmp_path / "ck"))
    assert_same(got, odd_dir, streams.FLASH_SALE_STREAM_SQL)


def test_catalog_changes_across_batches_and_restart(spark, odd_dir, tmp_path):
    files = _split_into_files(spark, f"{odd_dir}/item_changes.parquet", str(tmp_path / "src"), 3)
    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    schema = spark.read.parquet(f"{odd_dir}/item_changes.parquet").schema
    initial = spark.read.parquet(f"{odd_dir}/item_catalog.parquet")
    _publish(files, 1, inbox)
    stateful.run_catalog_changes(_stream(spark, inbox, schema), initial, str(tmp_path / "state"), str(tmp_path / "ck"))
    _publish(files, 3, inbox)
    got = stateful.run_catalog_changes(_stream(spark, inbox, schema), initial, str(tmp_path / "state"),
                                       str(tmp_path / "ck"))
    assert_same(got, odd_dir, catalog.CATALOG_APPLY_CHANGES_SQL)


def test_likes_and_follows_across_batches_and_restart(spark, odd_dir, tmp_path):
    files = _split_into_files(spark, f"{odd_dir}/member_actions.parquet", str(tmp_path / "src"), 3)
    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    schema = spark.read.parquet(f"{odd_dir}/member_actions.parquet").schema
    posts = spark.read.parquet(f"{odd_dir}/posts.parquet")
    for upto in (1, 3):
        _publish(files, upto, inbox)
        likes = stateful.run_like_state(_stream(spark, inbox, schema), posts, str(tmp_path / "ls"),
                                        str(tmp_path / "lck"))
        follows = stateful.run_follow_state(_stream(spark, inbox, schema), str(tmp_path / "fs"),
                                            str(tmp_path / "fck"))
    assert_same(likes, odd_dir, social.LIKE_STATE_SQL)
    assert_same(follows, odd_dir, social.FOLLOW_STATE_SQL)


def test_relay_and_top2_across_batches_and_restart(spark, odd_dir, tmp_path):
    files = _split_into_files(spark, f"{odd_dir}/sensor_lines.parquet", str(tmp_path / "src"), 3)
    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    for upto in (1, 3):
        _publish(files, upto, inbox)
        sensor_streams.relay_once(_stream(spark, inbox, LINE_SCHEMA), str(tmp_path / "out"), str(tmp_path / "rck"))
        top = event_time.stream_top_n(_stream(spark, inbox, LINE_SCHEMA), str(tmp_path / "top"),
                                      str(tmp_path / "tck"), finish=upto == 3)
    relayed = spark.read.schema(LINE_SCHEMA).parquet(str(tmp_path / "out"))
    assert_same(relayed.select("seq", "feed", "line", "arrival_time"), odd_dir, streams.RELAY_SQL)
    assert_same(top, odd_dir, streams.STREAM_TOP2_SQL)


def test_hourly_files_keep_every_reading_once(spark, odd_dir):
    back = streams.sensor_hourly_files(spark, odd_dir)
    assert back.count() == back.select("seq").distinct().count()
    assert spark_rows(back) == sql_rows(odd_dir, streams.HOURLY_FILES_SQL)[1]


def test_an_hour_gets_few_files(spark, odd_dir, tmp_path):
    lines = spark.readStream.schema(LINE_SCHEMA).parquet(stream_path(f"{odd_dir}/sensor_lines.parquet")).repartition(16)
    sensor_streams.write_hourly_files(lines, str(tmp_path / "out"), str(tmp_path / "ck"))
    hours = [list(hour.glob("part-*")) for hour in (tmp_path / "out").glob("hour=*")]
    assert hours and max(map(len, hours)) <= sensor_streams.WRITERS_PER_HOUR
