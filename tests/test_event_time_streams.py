"""Sensor streams over several batches with a restart in between, against the jobs' reference SQL."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_same, sql_rows
from test_stream_jobs import _publish, _split_into_files, _stream
from tideflow.plans import sensor, streams
from tideflow.sources.sensor import LINE_SCHEMA
from tideflow.streaming import event_time
from tideflow.streaming import sensor as sensor_streams

DEADLINE = "2026-03-01 00:05:00"
JOBS = {
    "late_windows": (lambda *a: event_time.stream_late_windows(*a)[0], sensor.WINDOWS_WITH_LATENESS_SQL),
    "monitor": (event_time.monitor, streams.MONITOR_STREAM_SQL),
    "interval_join": (lambda *a: event_time.stream_interval_join(*a)[0], sensor.INTERVAL_JOIN_SQL),
    "interval_join_late": (lambda *a: event_time.stream_interval_join(*a)[1], sensor.INTERVAL_LATE_ROWS_SQL),
    "window_join": (event_time.stream_window_join, streams.WINDOW_JOIN_STREAM_SQL),
    "deadlines": (lambda lines, *a: event_time.stream_key_deadlines(lines, DEADLINE, *a),
                  sensor.KEY_DEADLINES_SQL.replace("2026-03-04 00:00:00", DEADLINE)),
    "arrival_windows": (sensor_streams.stream_arrival_windows, streams.WINDOW_STREAM_SQL),
    "running_max": (sensor_streams.stream_running_max, streams.RUNNING_MAX_STREAM_SQL),
}


@pytest.fixture(scope="module")
def line_files(spark, odd_dir, tmp_path_factory):
    return _split_into_files(spark, f"{odd_dir}/sensor_lines.parquet", str(tmp_path_factory.mktemp("lines")), 3)


@pytest.mark.parametrize("name", JOBS)
def test_batches_and_a_restart_change_nothing(spark, odd_dir, tmp_path, line_files, name):
    job, sql = JOBS[name]
    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    for upto in (1, 3):
        _publish(line_files, upto, inbox)
        got = job(_stream(spark, inbox, LINE_SCHEMA), str(tmp_path / "tables"), str(tmp_path / "checkpoint"))
    assert_same(got, odd_dir, sql)


def test_side_tables_of_the_monitor(spark, odd_dir, tmp_path, line_files):
    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    _publish(line_files, 3, inbox)
    root = str(tmp_path / "tables")
    event_time.monitor(_stream(spark, inbox, LINE_SCHEMA), root, str(tmp_path / "checkpoint"))
    tables = {"rejects": sensor.REJECTS_SQL, "alerts": sensor.THRESHOLD_ALERTS_SQL, "dropped": sensor.DROPPED_READINGS_SQL}
    for name, sql in tables.items():
        columns, _ = sql_rows(odd_dir, sql)
        assert_same(spark.read.parquet(f"{root}/{name}").select(*columns), odd_dir, sql)


def test_running_maxima_of_shuffled_batches(spark, odd_dir, tmp_path, line_files):
    inbox, files = str(tmp_path / "inbox"), list(line_files)
    os.makedirs(inbox)
    random.Random(2).shuffle(files)
    assert files != line_files
    _publish(files, 3, inbox)
    got = sensor_streams.stream_running_max(_stream(spark, inbox, LINE_SCHEMA), str(tmp_path / "t"), str(tmp_path / "c"), page=1000)
    assert_same(got, odd_dir, streams.RUNNING_MAX_STREAM_SQL)


def test_times_before_1970_and_after_all_pandas_times(spark, tmp_path):
    # Made-up lines around the years 1950 and 5000.
    lines = [(1, "primary", "a,-600000000,1"), (2, "secondary", "a,-599999999,2"), (3, "primary", "b,95000000000,3"),
             (4, "secondary", "b,95000000001,4"), (5, "primary", "a,-599999998,5"), (6, "secondary", "c,99999999999999999,6")]
    spark.createDataFrame(lines, "seq long, feed string, line string").withColumn(
        "arrival_time", F.timestamp_seconds(F.lit(1_772_323_200))).coalesce(1).write.parquet(str(tmp_path / "in"))
    read = lambda: _stream(spark, str(tmp_path / "in"), LINE_SCHEMA)
    pairs, late = event_time.stream_interval_join(read(), str(tmp_path / "t"), str(tmp_path / "c"))
    assert sorted((r.left_seq, r.right_seq) for r in pairs.collect()) == [(1, 2), (3, 4)]
    assert [r.seq for r in late.collect()] == [5]
    fired = event_time.stream_key_deadlines(read(), DEADLINE, str(tmp_path / "t2"), str(tmp_path / "c2"))
    assert sorted((r.id, r.fire_seq) for r in fired.collect()) == [("a", 3), ("b", 3)]


def test_a_reading_is_joined_with_those_around_it_alone(spark):
    # Made-up readings of one sensor, one a second on each side.
    times = spark.range(300).select(F.lit("a").alias("id"), F.col("id").alias("seq"), F.lit(1).alias("vc"), F.timestamp_seconds(F.col("id") - 150).alias("t"))
    left, right = (times.select(F.col("id").alias(key), *[F.col(c).alias(f"{side}_{name}") for c, name in (("seq", "seq"), ("vc", "vc"), ("t", "stream_time"))])
                   for side, key in (("left", "id"), ("right", "right_id")))
    pairs = event_time.pairs_within(left, right, 2)
    assert sorted((r.left_seq, r.right_seq) for r in pairs.collect()) == [(a, b) for a in range(300) for b in range(max(0, a - 2), min(300, a + 3))]
    joined_by = pairs._jdf.queryExecution().sparkPlan().toString().split("Join [")[1].split("]")[0]
    assert "span" in joined_by, joined_by
