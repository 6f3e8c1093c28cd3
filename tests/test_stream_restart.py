"""Streams that stop after their tables are written and before the batch is recorded."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tideflow.plans.streams import _stream
from tideflow.sources.tables import read_table, write_next_version, read_latest
from tideflow.streaming import sensor, stateful


def _likes(spark, tables, state, checkpoint):
    return stateful.run_like_state(_stream(spark, tables, "member_actions"), read_table(spark, tables, "posts"), state, checkpoint)


def _follows(spark, tables, state, checkpoint):
    return stateful.run_follow_state(_stream(spark, tables, "member_actions"), state, checkpoint)


def _visitors(spark, tables, state, checkpoint):
    return stateful.run_unique_visitors(_stream(spark, tables, "member_actions"), state, checkpoint)


@pytest.mark.parametrize("job", [_likes, _follows, _visitors])
def test_restart_before_the_batch_is_recorded(spark, small_dir, tmp_path, job):
    state, checkpoint = str(tmp_path / "state"), tmp_path / "checkpoint"
    first = sorted(map(str, job(spark, small_dir, state, str(checkpoint)).collect()))
    last = max(int(f.name) for f in (checkpoint / "commits").iterdir() if f.name.isdigit())
    for name in (str(last), f".{last}.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)
    assert sorted(map(str, job(spark, small_dir, state, str(checkpoint)).collect())) == first


def test_line_breaks_in_ids_survive_hourly_files(spark):
    ids = ["a", "b\r", "c\nd", "e\\n", "\\\\r", "\\"]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    written = df.select("id", sensor._escaped(F.col("id")).alias("w"))
    assert written.where(F.col("w").rlike("[\\r\\n]")).count() == 0
    assert written.where(sensor._unescaped(F.col("w")) != F.col("id")).count() == 0


def test_a_second_write_is_a_new_version(spark, tmp_path):
    root = str(tmp_path / "table")
    for n in (3, 5):
        write_next_version(spark.range(n), root)
        assert read_latest(spark, root).count() == n
