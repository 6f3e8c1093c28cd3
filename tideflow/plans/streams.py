"""Stream jobs run over a table folder: each reads its log as a stream to the end and returns the result.

Every run writes its checkpoint and outputs to a fresh folder under the
session's work root (``spark.checkpoint.dir``). Running a job again on the
same checkpoint resumes where it stopped.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.operators.commerce import flash_sales
from tideflow.plans.commerce import ALLOCATION_CTE_SQL
from tideflow.plans.sensor import _ARRIVAL_WINDOW_SQL, _CLASSES_SQL, _JOIN_WM_SQL, READINGS_CTE_SQL
from tideflow.session import new_run_dir
from tideflow.sources.sensor import LINE_SCHEMA
from tideflow.sources.tables import read_latest, read_table, write_next_version
from tideflow.sources.topics import topic_records
from tideflow.streaming import sensor as sensor_streams
from tideflow.streaming import event_time, stateful
from tideflow.streaming.runner import stream_table


def _schema(spark: SparkSession, tables_dir: str, name: str):
    return read_table(spark, tables_dir, name).schema


def _stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    schema = LINE_SCHEMA if name == "sensor_lines" else _schema(spark, tables_dir, name)
    return stream_table(spark, tables_dir, name, schema, max_files)


def sensor_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the line stream into a readings table and a rejects table; returns the readings as stored."""
    root = new_run_dir(spark, "sensor_ingest")
    return sensor_streams.ingest_stream(_stream(spark, tables_dir, "sensor_lines"), f"{root}/tables", f"{root}/checkpoint")[0]


def sensor_windows_with_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window counts from the line stream, revised for late readings; dropped readings go to a table of their own."""
    root = new_run_dir(spark, "sensor_late_windows")
    return event_time.stream_late_windows(_stream(spark, tables_dir, "sensor_lines"), f"{root}/tables", f"{root}/checkpoint")[0]


def sensor_monitor_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live monitor of the feed: per sensor and window, readings by lateness, their levels and the alerts.

    Also writes the rejected lines, the alerts and the dropped readings to tables of their own.
    """
    root = new_run_dir(spark, "sensor_monitor")
    return event_time.monitor(_stream(spark, tables_dir, "sensor_lines"), f"{root}/tables", f"{root}/checkpoint")


def sensor_window_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading count, level sum and latest arrival per sensor and arrival window, kept from the line stream."""
    root = new_run_dir(spark, "sensor_windows")
    return sensor_streams.stream_arrival_windows(_stream(spark, tables_dir, "sensor_lines"), f"{root}/windows", f"{root}/checkpoint")


def sensor_running_max_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's highest level at every reading, with its first and latest holder, kept from the line stream."""
    root = new_run_dir(spark, "sensor_running_max")
    return sensor_streams.stream_running_max(_stream(spark, tables_dir, "sensor_lines"), f"{root}/holders", f"{root}/checkpoint")


def sensor_interval_join_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary and secondary readings within 2 seconds, paired as they stream in; late ones go to a table of their own."""
    root = new_run_dir(spark, "sensor_interval_join")
    return event_time.stream_interval_join(_stream(spark, tables_dir, "sensor_lines"), f"{root}/tables", f"{root}/checkpoint")[0]


def sensor_window_join_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary and secondary readings of one window, paired as they stream in until both feeds have passed it."""
    root = new_run_dir(spark, "sensor_window_join")
    return event_time.stream_window_join(_stream(spark, tables_dir, "sensor_lines"), f"{root}/tables", f"{root}/checkpoint")


def sensor_key_deadlines_stream(spark: SparkSession, tables_dir: str, deadline: str = "2026-03-01 00:05:00") -> DataFrame:
    """One timer per sensor on the line stream, fired when event time passes ``deadline`` (UTC)."""
    root = new_run_dir(spark, "sensor_deadlines")
    return event_time.stream_key_deadlines(_stream(spark, tables_dir, "sensor_lines"), deadline, f"{root}/tables", f"{root}/checkpoint")


def sensor_exactly_once_relay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the sensor line stream to a folder exactly once; returns the folder read back."""
    root = new_run_dir(spark, "sensor_relay")
    sensor_streams.relay_once(_stream(spark, tables_dir, "sensor_lines"), f"{root}/out", f"{root}/checkpoint")
    return spark.read.schema(LINE_SCHEMA).parquet(f"{root}/out").select("seq", "feed", "line", "arrival_time")


def sensor_hourly_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write readings into hourly text folders; returns hour, seq, line read back."""
    root = new_run_dir(spark, "sensor_hourly")
    sensor_streams.write_hourly_files(_stream(spark, tables_dir, "sensor_lines"), f"{root}/out",
                                      f"{root}/checkpoint")
    return sensor_streams.read_hourly_files(spark, f"{root}/out")


def sensor_stream_top2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-2 levels per sliding window from the line stream, each window emitted once."""
    root = new_run_dir(spark, "sensor_top2")
    return event_time.stream_top_n(_stream(spark, tables_dir, "sensor_lines"), f"{root}/state",
                                   f"{root}/checkpoint", finish=True)


def sensor_topic_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records published for the sensor lines: seq, key and value bytes."""
    return topic_records(read_table(spark, tables_dir, "sensor_lines", LINE_SCHEMA))


def flash_sale_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flash-sale labels from the attempt stream, in arrival order per voucher."""
    root = new_run_dir(spark, "flash_sale_stream")
    sales = flash_sales(read_table(spark, tables_dir, "vouchers"))
    attempts = _stream(spark, tables_dir, "order_attempts")
    return stateful.run_flash_sale(attempts, sales, f"{root}/state", f"{root}/checkpoint")


def order_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders stored while the attempts stream in, once per user and voucher; also writes the stock left."""
    root = new_run_dir(spark, "order_ingest_stream")
    orders, sales = read_table(spark, tables_dir, "voucher_orders"), flash_sales(read_table(spark, tables_dir, "vouchers"))
    return stateful.run_order_store(_stream(spark, tables_dir, "order_attempts"), sales, orders, f"{root}/tables", f"{root}/checkpoint")


def catalog_cdc_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The item snapshot kept current from the change-log stream."""
    root = new_run_dir(spark, "catalog_cdc")
    initial = read_table(spark, tables_dir, "item_catalog")
    changes = _stream(spark, tables_dir, "item_changes")
    return stateful.run_catalog_changes(changes, initial, f"{root}/state", f"{root}/checkpoint")


def like_state_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live likes kept from the action stream."""
    root = new_run_dir(spark, "like_state_stream")
    posts = read_table(spark, tables_dir, "posts")
    return stateful.run_like_state(_stream(spark, tables_dir, "member_actions"), posts, f"{root}/state",
                                   f"{root}/checkpoint")


def post_like_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live likes and like counter of every post, kept from the action stream.

    The counter table that the like stream writes must agree; posts where it doesn't are
    written to a table of differences and logged.
    """
    root = new_run_dir(spark, "post_like_counts")
    posts = read_table(spark, tables_dir, "posts").select("id", "liked")
    stateful.run_like_state(_stream(spark, tables_dir, "member_actions"), posts, f"{root}/likes", f"{root}/likes_checkpoint")
    counts = stateful.run_like_counts(_stream(spark, tables_dir, "member_actions"), posts, f"{root}/counts", f"{root}/checkpoint")
    write_next_version(counts.where("live_likes <> 0"), f"{root}/live")
    counts = read_latest(spark, f"{root}/live")
    other = read_latest(spark, f"{root}/likes/post_likes").withColumnRenamed("live_likes", "counter")
    write_next_version(counts.join(other, "post_id", "full").where("NOT live_likes <=> counter"), f"{root}/differences")
    if not read_latest(spark, f"{root}/differences").isEmpty():
        logging.getLogger(__name__).warning("like counters differ, see %s/differences", root)
    live = F.coalesce("live_likes", F.lit(0)).cast("long")
    return posts.join(counts.withColumnRenamed("post_id", "id"), "id", "left").select(
        F.col("id").alias("post_id"), live.alias("live_likes"), (F.coalesce("liked", F.lit(0)) + live).cast("long").alias("liked"))


def follow_state_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow edges kept from the action stream."""
    root = new_run_dir(spark, "follow_state_stream")
    return stateful.run_follow_state(_stream(spark, tables_dir, "member_actions"), f"{root}/state",
                                     f"{root}/checkpoint")


def unique_visitors_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct visitors per UTC day, kept from the action stream."""
    root = new_run_dir(spark, "unique_visitors_stream")
    return stateful.run_unique_visitors(_stream(spark, tables_dir, "member_actions"), f"{root}/state",
                                        f"{root}/checkpoint")


RELAY_SQL = "SELECT DISTINCT seq, feed, line, arrival_time FROM sensor_lines"

TOPIC_EXPORT_SQL = """SELECT DISTINCT seq, encode(split_part(line, ',', 1)) AS key, encode(line) AS value
FROM sensor_lines"""

UNIQUE_VISITORS_STREAM_EXACT_SQL = """SELECT CAST(ts AS DATE) AS day, count(DISTINCT user_id) AS uv
FROM member_actions WHERE user_id IS NOT NULL GROUP BY 1"""

HOURLY_FILES_SQL = f"""WITH {READINGS_CTE_SQL.strip()}
SELECT strftime(arrival_time, '%Y-%m-%d %H') AS hour, seq, id || ',' || ts || ',' || vc AS line FROM readings"""

WINDOW_STREAM_SQL = f"""WITH {READINGS_CTE_SQL.strip()}
SELECT id, window_start, window_end, count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS vc_sum, max(arrival_time) AS last_arrival
FROM ({_ARRIVAL_WINDOW_SQL}) GROUP BY id, window_start, window_end"""

RUNNING_MAX_STREAM_SQL = f"""WITH {READINGS_CTE_SQL.strip()},
highest AS (
  SELECT seq, id, max({{'vc': vc, 'seq': -seq}}) OVER so_far AS f, max({{'vc': vc, 'seq': seq}}) OVER so_far AS l
  FROM readings WINDOW so_far AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT seq, id, f.vc AS max_vc, -f.seq AS first_seq, l.seq AS last_seq FROM highest"""

MONITOR_STREAM_SQL = f"""WITH {READINGS_CTE_SQL.strip()}{_CLASSES_SQL}
SELECT id, window_start, window_end, count(*) FILTER (class = 'on_time') AS on_time,
       count(*) FILTER (class = 'late_accepted') AS late_accepted, count(*) FILTER (class = 'dropped') AS dropped,
       CAST(sum(vc) FILTER (class <> 'dropped') AS BIGINT) AS vc_sum, max(vc) FILTER (class <> 'dropped') AS vc_max,
       count(*) FILTER (vc > 10) AS alerts
FROM labelled GROUP BY id, window_start, window_end"""

WINDOW_JOIN_STREAM_SQL = f"""WITH {READINGS_CTE_SQL.strip()}{_JOIN_WM_SQL},
open AS (
  SELECT *, to_timestamp(floor(ts / 10.0) * 10) AS window_start FROM judged
  WHERE NOT coalesce(least(epoch(lmax), epoch(rmax)) >= floor(ts / 10.0) * 10 + 10 AND lmax IS NOT NULL AND rmax IS NOT NULL, false))
SELECT l.id, l.window_start, l.seq AS left_seq, r.seq AS right_seq
FROM open l JOIN open r ON l.id = r.id AND l.window_start = r.window_start WHERE l.side = 'left' AND r.side = 'right'"""

STREAM_TOP2_SQL = f"""WITH {READINGS_CTE_SQL.strip()},
marked AS (
  SELECT *, epoch_ms(max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - 3001
            AS wm_ms
  FROM readings),
windows AS (
  SELECT vc, wm_ms, floor(ts / 5.0) * 5 + 5 AS end_s FROM marked
  UNION ALL SELECT vc, wm_ms, floor(ts / 5.0) * 5 + 10 FROM marked),
counts AS (
  SELECT to_timestamp(end_s) AS window_end, vc, count(*) AS cnt FROM windows
  WHERE wm_ms IS NULL OR end_s * 1000 - 1 > wm_ms GROUP BY end_s, vc)
SELECT window_end, rank, vc, cnt FROM (
  SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, vc) AS INTEGER) AS rank,
         vc, cnt FROM counts)
WHERE rank <= 2"""

FLASH_SALE_STREAM_SQL = "WITH " + ALLOCATION_CTE_SQL.replace("ORDER BY ts, seq", "ORDER BY seq") + \
    "\nSELECT seq, voucher_id, user_id, outcome FROM labelled"


ORDER_INGEST_STREAM_SQL = "WITH " + ALLOCATION_CTE_SQL.replace("ORDER BY ts, seq", "ORDER BY seq") + """
SELECT seq, CAST(floor(epoch(ts)) - 1672531200 AS BIGINT) * 4294967296 + seq AS order_id, user_id, voucher_id, 1 AS status, 1 AS pay_type,
       ts AS create_time
FROM labelled l WHERE outcome = 'accepted'
  AND NOT EXISTS (SELECT 1 FROM voucher_orders o WHERE o.user_id = l.user_id AND o.voucher_id = l.voucher_id)"""
