"""Sensor jobs against their reference SQL on the small and the odd tables."""

from __future__ import annotations

import pytest

from sqlcheck import assert_same
from tideflow.plans import sensor
from tideflow.sources.sensor import LINE_SCHEMA

CASES = [
    (sensor.ingest, sensor.INGEST_SQL),
    (sensor.filter_id, sensor.FILTER_ID_SQL),
    (sensor.expand_by_rule, sensor.EXPAND_BY_RULE_SQL),
    (sensor.route, sensor.ROUTE_SQL),
    (sensor.threshold_alerts, sensor.THRESHOLD_ALERTS_SQL),
    (sensor.incidents, sensor.INCIDENTS_SQL),
    (sensor.even_levels, sensor.EVEN_LEVELS_SQL),
    (sensor.feed_union, sensor.FEED_UNION_SQL),
    (sensor.tagged_merge, sensor.TAGGED_MERGE_SQL),
    (sensor.partition_modulo, sensor.PARTITION_MODULO_SQL),
    (sensor.partition_task_map, sensor.PARTITION_TASK_MAP_SQL),
    (sensor.running_max_first, sensor.RUNNING_MAX_FIRST_SQL),
    (sensor.running_max_last, sensor.RUNNING_MAX_LAST_SQL),
    (sensor.window_reduce, sensor.WINDOW_REDUCE_SQL),
    (sensor.window_sum, sensor.WINDOW_SUM_SQL),
    (sensor.window_contents, sensor.WINDOW_CONTENTS_SQL),
    (sensor.sliding_count, sensor.SLIDING_COUNT_SQL),
    (sensor.window_top2, sensor.WINDOW_TOP2_SQL),
    (sensor.arrival_lag, sensor.ARRIVAL_LAG_SQL),
    (sensor.late_classes, sensor.LATE_CLASSES_SQL),
    (sensor.windows_with_lateness, sensor.WINDOWS_WITH_LATENESS_SQL),
    (sensor.key_deadlines, sensor.KEY_DEADLINES_SQL),
    (sensor.window_join, sensor.WINDOW_JOIN_SQL),
    (sensor.interval_late_rows, sensor.INTERVAL_LATE_ROWS_SQL),
    (sensor.interval_join, sensor.INTERVAL_JOIN_SQL),
    (sensor.history_join, sensor.HISTORY_JOIN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), tables, sql)


BUCKETED = [
    (sensor.incidents, sensor.INCIDENTS_SQL),
    (sensor.running_max_first, sensor.RUNNING_MAX_FIRST_SQL),
    (sensor.running_max_last, sensor.RUNNING_MAX_LAST_SQL),
    (sensor.arrival_lag, sensor.ARRIVAL_LAG_SQL),
    (sensor.late_classes, sensor.LATE_CLASSES_SQL),
    (sensor.interval_join, sensor.INTERVAL_JOIN_SQL),
]


@pytest.mark.parametrize("job,sql", BUCKETED, ids=[c[0].__name__ for c in BUCKETED])
def test_many_buckets_give_the_same_rows(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir, rows_per_bucket=37), small_dir, sql)


def test_readings_beyond_any_timestamp_are_classed(spark, tmp_path):
    # Made-up lines: microseconds written as seconds, and their negative.
    seconds = [-1772582400000000, 1772582400, 1772582400000000, -1772582400000000, 1772582401]
    rows = [(i, "primary", f"s,{s},1", None) for i, s in enumerate(seconds)]
    spark.createDataFrame(rows, LINE_SCHEMA).write.parquet(str(tmp_path / "sensor_lines.parquet"))
    got = {r.seq: (r.window_end is None, r["class"]) for r in sensor.late_classes(spark, str(tmp_path)).collect()}
    assert got == {0: (True, "on_time"), 1: (False, "on_time"), 2: (True, "on_time"), 3: (True, "dropped"), 4: (False, "on_time")}
    assert [r.cnt for r in sensor.windows_with_lateness(spark, str(tmp_path)).collect()] == [2]


SIDE_OUTPUTS = [
    (sensor.rejects, sensor.REJECTS_SQL),
    (sensor.dropped_readings, sensor.DROPPED_READINGS_SQL),
]


@pytest.mark.parametrize("job,sql", SIDE_OUTPUTS, ids=[c[0].__name__ for c in SIDE_OUTPUTS])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_side_outputs_match_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), tables, sql)


def test_every_line_lands_once(spark, odd_dir):
    readings = sensor.ingest(spark, odd_dir).select("seq")
    bad = sensor.rejects(spark, odd_dir).select("seq")
    lines = spark.read.parquet(f"{odd_dir}/sensor_lines.parquet").select("seq").distinct()
    both = readings.unionByName(bad)
    assert both.count() == lines.count() == both.distinct().count()


def test_fixture_lines(spark):
    # Made-up lines: one good with an extra field, one short, one with letters in the time.
    from sources_helpers import lines_frame
    from tideflow.sources.sensor import ingest_readings

    readings, bad = ingest_readings(lines_frame(spark, ["s1,1,2,x", "s1,1", "s1,a,2", "s1,1,2\r", ",5,-3", "a,1,"]))
    assert {(r.id, r.ts, r.vc) for r in readings.collect()} == {("s1", 1, 2), ("", 5, -3)}
    assert {r.reason for r in bad.collect()} == {"too_few_fields", "bad_ts", "bad_vc"}


def test_routes_are_outputs_of_their_own(spark, odd_dir, tmp_path):
    outputs = sensor.route_outputs(spark, odd_dir, str(tmp_path / "out"))
    assert {p.name for p in (tmp_path / "out").iterdir() if p.is_dir()} == {"route=s1", "route=s2", "route=main"}
    for name, rows in outputs.items():
        assert_same(rows.select("seq", "id"), odd_dir, f"SELECT seq, id FROM ({sensor.ROUTE_SQL}) WHERE route = '{name}'")


def test_incidents_follow_event_time_and_may_be_open(spark, tmp_path):
    rows = [(1, 11, 30), (2, 12, 10), (3, 5, 20), (4, 20, 40), (5, 15, 10)]
    lines = [(seq, "a", f"s,{ts},{vc}", None) for seq, vc, ts in rows] + [(6, "a", f"s,{-2**63},99", None), (4, "a", "s,40,20", None)]
    spark.createDataFrame(lines, LINE_SCHEMA).write.parquet(f"{tmp_path}/sensor_lines.parquet")
    got = sensor.incidents(spark, str(tmp_path)).selectExpr("first_seq", "unix_seconds(started_at)", "unix_seconds(ended_at)", "alerts", "vc_max")
    assert sorted(tuple(r) for r in got.collect()) == [(1, 30, None, 2, 20), (2, 10, 20, 2, 15)]
