"""Stream forms of ingestion, word counts and check-in bitmaps; text sources; partition placement."""

from __future__ import annotations

from pyspark.sql import functions as F

from sqlcheck import assert_same
from tideflow.plans import sensor, text
from tideflow.sources.sensor import LINE_SCHEMA
from tideflow.sources.text import generate_sequence, read_lines
from tideflow.streaming import event_time
from tideflow.streaming import sensor as sensor_streams
from tideflow.streaming import text as text_streams
from tideflow.streaming.runner import stream_path


def _stream(spark, path, schema):
    return spark.readStream.schema(schema).parquet(stream_path(path))


def test_ingest_stream_gives_readings_and_rejects(spark, odd_dir, tmp_path):
    lines = _stream(spark, f"{odd_dir}/sensor_lines.parquet", LINE_SCHEMA)
    readings, bad = sensor_streams.ingest_stream(lines, str(tmp_path / "t"), str(tmp_path / "ck"))
    assert_same(readings, odd_dir, sensor.INGEST_SQL)
    assert_same(bad, odd_dir, sensor.REJECTS_SQL)


def test_word_count_stream_ends_at_batch_counts(spark, odd_dir, tmp_path):
    schema = spark.read.parquet(f"{odd_dir}/posts.parquet").schema
    got = text_streams.run_word_counts(_stream(spark, f"{odd_dir}/posts.parquet", schema), str(tmp_path / "t"),
                                       str(tmp_path / "ck"))
    assert_same(got.select("word", "cnt"), odd_dir, text.WORD_COUNT_SQL)


def test_text_sources(spark, tmp_path):
    # Made-up text file for the reader.
    path = tmp_path / "words.txt"
    path.write_text("two boats\none harbour\nlate tide\n", encoding="utf-8")
    assert [r.value for r in read_lines(spark, str(path)).collect()] == ["two boats", "one harbour", "late tide"]
    assert [r.value for r in generate_sequence(spark, 3).orderBy("value").collect()] == [
        "Number:0", "Number:1", "Number:2"]


def test_rows_sit_in_the_partition_they_name(spark, odd_dir):
    out = sensor.partition_modulo(spark, odd_dir, n=4)
    assert out.rdd.getNumPartitions() == 4
    assert out.where(F.col("part") != F.spark_partition_id()).count() == 0


def test_equal_ids_share_a_partition(spark, odd_dir):
    out = sensor.partition_by_key(spark, odd_dir, n=6).select("id", F.spark_partition_id().alias("p"))
    assert out.groupBy("id").agg(F.countDistinct("p").alias("n")).where("n > 1").count() == 0


def test_spread_rows_are_even(spark, odd_dir):
    out = sensor.spread_rows(spark, odd_dir, n=8)
    sizes = [r["count"] for r in out.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    total = sum(sizes)
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 0.01 * total + 1


def test_late_windows_stream_equals_batch(spark, odd_dir, tmp_path):
    from test_stream_jobs import _publish, _split_into_files

    files = _split_into_files(spark, f"{odd_dir}/sensor_lines.parquet", str(tmp_path / "src"), 3)
    inbox = str(tmp_path / "inbox")
    import os

    os.makedirs(inbox)
    for upto in (1, 3):
        _publish(files, upto, inbox)
        lines = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(inbox)
        counts, dropped = event_time.stream_late_windows(lines, str(tmp_path / "t"), str(tmp_path / "ck"))
    assert_same(counts, odd_dir, sensor.WINDOWS_WITH_LATENESS_SQL)
    assert_same(dropped, odd_dir, sensor.DROPPED_READINGS_SQL)


def test_set_up_and_tear_down_once_per_task(spark, tmp_path):
    import pandas as pd

    from tideflow.operators.transforms import map_partitions

    log = tmp_path / "tasks.log"

    def setup():
        return {"rows": 0}

    def teardown(state):
        with open(log, "a", encoding="utf-8") as fh:
            fh.write(f"{state['rows']}\n")

    def add_one(state, batch: pd.DataFrame) -> pd.DataFrame:
        state["rows"] += len(batch)
        return pd.DataFrame({"v": batch["id"] + 1})

    df = spark.range(0, 1000, numPartitions=5)
    out = map_partitions(df, add_one, "v long", setup, teardown)
    assert sorted(r.v for r in out.collect()) == list(range(1, 1001))
    counts = [int(x) for x in log.read_text(encoding="utf-8").split()]
    assert len(counts) == 5 and sum(counts) == 1000


def test_stream_lines_ends_with_its_input(spark, tmp_path):
    from tideflow.sources.text import stream_lines
    from tideflow.streaming.runner import run_to_end

    # Made-up text files for the stream.
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a.txt").write_text("two boats\none harbour\n", encoding="utf-8")
    (folder / "b.txt").write_text("late tide\n", encoding="utf-8")
    out = tmp_path / "out"
    writer = stream_lines(spark, str(folder), max_files_per_trigger=1).writeStream.format("parquet").option(
        "path", str(out))
    run_to_end(writer, str(tmp_path / "ck"))
    assert sorted(r.value for r in spark.read.parquet(str(out)).collect()) == ["late tide", "one harbour", "two boats"]
