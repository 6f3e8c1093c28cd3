"""Jobs over the sensor line feed (``sensor_lines``).

All of them start from the typed readings of ``sources.sensor`` (one row per
distinct ``seq`` whose line parses) and keep the readings' ``seq`` so rows can
be traced back to the feed.
"""

from __future__ import annotations

import logging

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.operators import joins, lateness, transforms, windows
from tideflow.operators.ordered import DEFAULT_ROWS_PER_BUCKET, bucket_of, running
from tideflow.session import new_run_dir
from tideflow.sources.sensor import READING_COLUMNS, ingest_readings, parse_lines, read_lines_table, read_readings

# ---------------------------------------------------------------------------
# Readings and rejects


def ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings: seq, feed, id, ts, vc, event_time, arrival_time."""
    return read_readings(spark, tables_dir)


def rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that do not parse: seq, line, reason."""
    return ingest_readings(read_lines_table(spark, tables_dir))[1]


READINGS_CTE_SQL = """
sensor_lines_once AS (SELECT DISTINCT * FROM sensor_lines),
sensor_fields AS (
  SELECT seq, feed, line, arrival_time,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM sensor_lines_once),
readings AS (
  SELECT seq, feed, f[1] AS id, try_cast(f[2] AS BIGINT) AS ts, try_cast(f[3] AS INTEGER) AS vc,
         to_timestamp(try_cast(f[2] AS BIGINT)) AS event_time, arrival_time
  FROM sensor_fields
  WHERE len(f) >= 3
    AND regexp_full_match(f[2], '[+-]?[0-9]+') AND try_cast(f[2] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[3], '[+-]?[0-9]+') AND try_cast(f[3] AS INTEGER) IS NOT NULL)
"""


def _with_readings(body: str) -> str:
    return f"WITH {READINGS_CTE_SQL.strip()}\n{body}"


INGEST_SQL = _with_readings("SELECT seq, feed, id, ts, vc, event_time, arrival_time FROM readings")

REJECTS_SQL = _with_readings("""
SELECT seq, line,
       CASE WHEN len(f) < 3 THEN 'too_few_fields'
            WHEN NOT regexp_full_match(f[2], '[+-]?[0-9]+') OR try_cast(f[2] AS BIGINT) IS NULL THEN 'bad_ts'
            ELSE 'bad_vc' END AS reason
FROM sensor_fields WHERE seq NOT IN (SELECT seq FROM readings)""")

# ---------------------------------------------------------------------------
# Row operators


def filter_id(spark: SparkSession, tables_dir: str, id: str = "sensor_1") -> DataFrame:
    """Readings of one sensor id, compared exactly."""
    return transforms.filter_equals(ingest(spark, tables_dir), "id", id)


FILTER_ID_SQL = _with_readings(
    "SELECT seq, feed, id, ts, vc, event_time, arrival_time FROM readings WHERE id = 'sensor_1'")


def expand_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """sensor_1 gives its level; sensor_2 gives its time then its level; others nothing."""
    out = transforms.expand_by_rule(ingest(spark, tables_dir), "id", {"sensor_1": ["vc"], "sensor_2": ["ts", "vc"]})
    return out.select("seq", F.col("pos").cast("int").alias("pos"), "value")


EXPAND_BY_RULE_SQL = _with_readings("""
SELECT seq, 0 AS pos, CAST(vc AS BIGINT) AS value FROM readings WHERE id = 'sensor_1'
UNION ALL SELECT seq, 0, ts FROM readings WHERE id = 'sensor_2'
UNION ALL SELECT seq, 1, CAST(vc AS BIGINT) FROM readings WHERE id = 'sensor_2'""")


def routed(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = ingest(spark, tables_dir)
    return transforms.route(r, [("s1", F.col("id") == "sensor_1"), ("s2", F.col("id") == "sensor_2")], "main")


def route_outputs(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Write each route's readings to a folder of its own under ``out_dir``, in one pass, and read them back."""
    rows = routed(spark, tables_dir)
    rows.write.partitionBy("route").parquet(out_dir)
    return transforms.split_routes(spark.read.schema(rows.schema).parquet(out_dir), ["s1", "s2", "main"])


def route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with the route to whose output it was written: s1, s2 or main."""
    out_dir = f"{new_run_dir(spark, 'routes')}/readings"
    outputs = route_outputs(spark, tables_dir, out_dir)
    rows = [rows.select("seq", "id", F.lit(name).alias("route")) for name, rows in outputs.items()]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


ROUTE_SQL = _with_readings("""
SELECT seq, id, CASE WHEN id = 'sensor_1' THEN 's1' WHEN id = 'sensor_2' THEN 's2' ELSE 'main' END AS route
FROM readings""")


def threshold_alerts(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """Alerts for readings above the level limit (the main output is ``ingest``)."""
    _, alerts = transforms.threshold_alerts(ingest(spark, tables_dir), "vc", limit)
    return alerts.select("seq", "id", "vc")


THRESHOLD_ALERTS_SQL = _with_readings("SELECT seq, id, vc FROM readings WHERE vc > 10")


def incidents(spark: SparkSession, tables_dir: str, limit: int = 10,
              rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per sensor, each unbroken run of readings above the limit: first reading, start, end, alerts and peak.

    Readings count in event-time order, however late they arrive. A run that no
    calm reading follows is still open and has no end.
    """
    lines, bucket = read_lines_table(spark, tables_dir), None
    # Counting stored lines reads no column; only a long log is parsed to find bucket bounds.
    if lines.count() > rows_per_bucket:
        bucket = bucket_of(parse_lines(lines), F.unix_micros("event_time"), rows_per_bucket, F.col("seq"))
    readings = ingest(spark, tables_dir).where(F.col("event_time").isNotNull()).select("seq", "id", "vc", "event_time")
    return windows.runs_above(readings, "vc", limit, bucket)


INCIDENTS_SQL = _with_readings("""
, marked AS (
  SELECT *, vc > 10 AS high, lead(event_time) OVER w AS next_time,
         row_number() OVER w - row_number() OVER (PARTITION BY id, vc > 10 ORDER BY event_time, seq) AS run
  FROM readings WINDOW w AS (PARTITION BY id ORDER BY event_time, seq))
SELECT first(seq ORDER BY event_time, seq) AS first_seq, id, min(event_time) AS started_at,
       last(next_time ORDER BY event_time, seq) AS ended_at, count(*) AS alerts, max(vc) AS vc_max
FROM marked WHERE high GROUP BY id, run""")


def even_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The level of each reading, even values only, duplicates kept."""
    r = ingest(spark, tables_dir).select("seq", "vc")
    return r.where(F.pmod(F.col("vc"), F.lit(2)) == 0)


EVEN_LEVELS_SQL = _with_readings("SELECT seq, vc FROM readings WHERE vc % 2 = 0")


def feed_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings of both feeds in one table, duplicates kept.

    Both feeds lie in one table of lines, so one scan gives their union; ``transforms.union_all`` joins feeds that are apart.
    """
    return ingest(spark, tables_dir).where(F.col("feed").isin("primary", "secondary"))


FEED_UNION_SQL = _with_readings("""
SELECT seq, feed, id, ts, vc, event_time, arrival_time FROM readings WHERE feed = 'primary'
UNION ALL
SELECT seq, feed, id, ts, vc, event_time, arrival_time FROM readings WHERE feed = 'secondary'""")


def tagged_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings (level as text) and rejects (raw line) in one labelled text table."""
    parsed = parse_lines(read_lines_table(spark, tables_dir).distinct())
    return parsed.select(F.when(F.col("accepted"), "reading").otherwise("reject").alias("origin"), "seq",
                         F.when(F.col("accepted"), F.col("vc").cast("string")).otherwise(F.col("line")).alias("text"))


TAGGED_MERGE_SQL = _with_readings("""
SELECT 'reading' AS origin, seq, CAST(vc AS VARCHAR) AS text FROM readings
UNION ALL
SELECT 'reject', seq, line FROM sensor_lines_once WHERE seq NOT IN (SELECT seq FROM readings)""")


def partition_modulo(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """Each reading in output partition ``vc mod n``."""
    r = ingest(spark, tables_dir).select("seq", "vc")
    return transforms.partition_by_modulo(r, "vc", n)


PARTITION_MODULO_SQL = _with_readings("SELECT seq, vc, CAST(((vc % 4) + 4) % 4 AS INTEGER) AS part FROM readings")


def partition_by_key(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    """Readings hash-partitioned by sensor id."""
    return transforms.partition_by_key(ingest(spark, tables_dir), "id", n)


def spread_rows(spark: SparkSession, tables_dir: str, n: int = 8) -> DataFrame:
    """Readings spread round-robin over ``n`` partitions."""
    return transforms.spread_rows(ingest(spark, tables_dir), n)


def _task_setup():
    """Per-task resource: here a count of the task's rows."""
    ctx = TaskContext.get()
    return {"partition": ctx.partitionId() if ctx else -1, "rows": 0}


def _task_teardown(state) -> None:
    logging.getLogger(__name__).info("partition %d: %d rows", state["partition"], state["rows"])


def _add_one(state, batch: pd.DataFrame) -> pd.DataFrame:
    state["rows"] += len(batch)
    return pd.DataFrame({"seq": batch["seq"], "vc_plus_one": batch["vc"].astype("int64") + 1})


def partition_task_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level plus one, computed per partition with set-up and tear-down per task."""
    r = ingest(spark, tables_dir).select("seq", "vc")
    return transforms.map_partitions(r, _add_one, "seq long, vc_plus_one long", _task_setup, _task_teardown)


PARTITION_TASK_MAP_SQL = _with_readings("SELECT seq, CAST(vc AS BIGINT) + 1 AS vc_plus_one FROM readings")

# ---------------------------------------------------------------------------
# Running maximum per sensor


def _running_max(spark: SparkSession, tables_dir: str, earliest: bool, rows_per_bucket: int) -> DataFrame:
    r = ingest(spark, tables_dir)
    tie = -F.col("seq") if earliest else F.col("seq")
    best = F.struct(F.col("vc").alias("vc"), tie.alias("tie"), F.col("seq").alias("seq"), F.col("ts").alias("ts"))
    out = running(r, {"best": ("max", best)}, ["id"], [F.col("seq")],
                  bucket_of(read_lines_table(spark, tables_dir), F.col("seq"), rows_per_bucket))
    return out.select("seq", "id", F.col("best.seq").alias("best_seq"), F.col("best.ts").alias("best_ts"),
                      F.col("best.vc").alias("best_vc"))


def running_max_first(spark: SparkSession, tables_dir: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per reading, the sensor's highest reading so far; the earliest wins ties."""
    return _running_max(spark, tables_dir, True, rows_per_bucket)


def running_max_last(spark: SparkSession, tables_dir: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per reading, the sensor's highest reading so far; the latest wins ties."""
    return _running_max(spark, tables_dir, False, rows_per_bucket)


RUNNING_MAX_FIRST_SQL = _with_readings("""
SELECT seq, id, bst.seq AS best_seq, bst.ts AS best_ts, bst.vc AS best_vc FROM (
  SELECT seq, id, max({'vc': vc, 'tie': -seq, 'seq': seq, 'ts': ts}) OVER (
    PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bst
  FROM readings)""")

RUNNING_MAX_LAST_SQL = _with_readings("""
SELECT seq, id, bst.seq AS best_seq, bst.ts AS best_ts, bst.vc AS best_vc FROM (
  SELECT seq, id, max({'vc': vc, 'tie': seq, 'seq': seq, 'ts': ts}) OVER (
    PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bst
  FROM readings)""")

# ---------------------------------------------------------------------------
# Processing-time windows (on arrival_time)

_TEN_S = "10 seconds"


def window_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and 10 s arrival window: summed level, latest arrival and count."""
    r = ingest(spark, tables_dir)
    return windows.window_aggregate(r, ["id"], "arrival_time", _TEN_S, [
        F.sum(F.col("vc").cast("long")).alias("vc_sum"),
        F.max("arrival_time").alias("last_arrival"),
        F.count(F.lit(1)).alias("cnt"),
    ])


_ARRIVAL_WINDOW_SQL = """
SELECT *, to_timestamp(floor(epoch_us(arrival_time) / 10000000) * 10) AS window_start,
          to_timestamp(floor(epoch_us(arrival_time) / 10000000) * 10 + 10) AS window_end
FROM readings"""

WINDOW_REDUCE_SQL = _with_readings(f"""
SELECT id, window_start, window_end, CAST(sum(vc) AS BIGINT) AS vc_sum, max(arrival_time) AS last_arrival,
       count(*) AS cnt
FROM ({_ARRIVAL_WINDOW_SQL}) GROUP BY id, window_start, window_end""")


def window_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and 10 s arrival window: reading count and level sum with the bounds."""
    r = ingest(spark, tables_dir)
    return windows.window_aggregate(r, ["id"], "arrival_time", _TEN_S, [
        F.count(F.lit(1)).alias("cnt"), F.sum(F.col("vc").cast("long")).alias("vc_sum"),
    ])


WINDOW_SUM_SQL = _with_readings(f"""
SELECT id, window_start, window_end, count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM ({_ARRIVAL_WINDOW_SQL}) GROUP BY id, window_start, window_end""")


def window_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and 10 s arrival window: bounds, count and the readings ordered by seq."""
    r = ingest(spark, tables_dir)
    return windows.window_contents(r, ["id"], "arrival_time", _TEN_S, "seq", ["seq", "ts", "vc"])


WINDOW_CONTENTS_SQL = _with_readings(f"""
SELECT id, window_start, window_end, count(*) AS cnt,
       list({{'seq': seq, 'ts': ts, 'vc': vc}} ORDER BY seq) AS readings
FROM ({_ARRIVAL_WINDOW_SQL}) GROUP BY id, window_start, window_end""")

# ---------------------------------------------------------------------------
# Event-time sliding windows and top-2


def sliding_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per level in 10 s event-time windows sliding by 5 s, by window end."""
    r = ingest(spark, tables_dir)
    return windows.sliding_count(r, "vc", "event_time", _TEN_S, "5 seconds")


_SLIDING_SQL = """
, sliding AS (
  SELECT to_timestamp(floor(ts / 5.0) * 5 + 5) AS window_end, vc FROM readings
  UNION ALL
  SELECT to_timestamp(floor(ts / 5.0) * 5 + 10), vc FROM readings),
counts AS (SELECT window_end, vc, count(*) AS cnt FROM sliding GROUP BY window_end, vc)
"""

SLIDING_COUNT_SQL = _with_readings(_SLIDING_SQL + "SELECT window_end, vc, cnt FROM counts")


def window_top2(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """The two most frequent levels of each sliding window; ties go to the lower level."""
    counts = sliding_count(spark, tables_dir)
    top = windows.window_top_n(counts, "window_end", "vc", "cnt", n)
    return top.select("window_end", F.col("rank").cast("int").alias("rank"), "vc", "cnt")


WINDOW_TOP2_SQL = _with_readings(_SLIDING_SQL + """
SELECT window_end, rank, vc, cnt FROM (
  SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, vc) AS INTEGER) AS rank,
         vc, cnt FROM counts)
WHERE rank <= 2""")

# ---------------------------------------------------------------------------
# Watermark audits and late data


def arrival_lag(spark: SparkSession, tables_dir: str, delay_ms: int = 5000,
                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per reading: highest earlier event time, lag behind it and the implied watermark."""
    r = ingest(spark, tables_dir)
    return lateness.arrival_lag(r, delay_ms, rows_per_bucket=rows_per_bucket, log=read_lines_table(spark, tables_dir)).select("seq", "max_before", "lag_ms", "wm")


_MAX_BEFORE_SQL = """
, ordered AS (
  SELECT *, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM readings)
"""

ARRIVAL_LAG_SQL = _with_readings(_MAX_BEFORE_SQL + """
SELECT seq, max_before, epoch_ms(max_before) - epoch_ms(event_time) AS lag_ms,
       max_before - INTERVAL 5001 MILLISECOND AS wm
FROM ordered""")


def _classes(spark: SparkSession, tables_dir: str, rows_per_bucket: int) -> DataFrame:
    r = ingest(spark, tables_dir)
    return lateness.late_classes(r, _TEN_S, 3000, 2000, rows_per_bucket=rows_per_bucket, long_ago=F.col("ts") < 0,
                                 log=read_lines_table(spark, tables_dir))


def late_classes(spark: SparkSession, tables_dir: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each reading labelled on_time, late_accepted or dropped (10 s windows, 3 s disorder, 2 s grace)."""
    return _classes(spark, tables_dir, rows_per_bucket).select("seq", "id", "window_end", "class")


def dropped_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side output: the readings that arrive after their window has closed for good."""
    return _classes(spark, tables_dir, DEFAULT_ROWS_PER_BUCKET).where(F.col("class") == "dropped").select(*READING_COLUMNS)


_CLASSES_SQL = _MAX_BEFORE_SQL + """
, classed AS (
  SELECT *, epoch_ms(max_before) - 3001 AS wm_ms,
         to_timestamp(floor(ts / 10.0) * 10) AS window_start,
         to_timestamp(floor(ts / 10.0) * 10 + 10) AS window_end,
         (floor(ts / 10.0) * 10 + 10) * 1000 - 1 AS last_ms
  FROM ordered),
labelled AS (
  SELECT *, CASE WHEN wm_ms IS NULL OR wm_ms < last_ms THEN 'on_time'
                 WHEN wm_ms < last_ms + 2000 THEN 'late_accepted' ELSE 'dropped' END AS class
  FROM classed)
"""

LATE_CLASSES_SQL = _with_readings(_CLASSES_SQL + "SELECT seq, id, window_end, class FROM labelled")

DROPPED_READINGS_SQL = _with_readings(
    _CLASSES_SQL + "SELECT seq, feed, id, ts, vc, event_time, arrival_time FROM labelled WHERE class = 'dropped'")


def windows_with_lateness(spark: SparkSession, tables_dir: str,
                          rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per sensor and 10 s event window, count and level sum of the readings kept."""
    kept = _classes(spark, tables_dir, rows_per_bucket).where((F.col("class") != "dropped") & F.col("window_start").isNotNull())
    return kept.groupBy("id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum(F.col("vc").cast("long")).alias("vc_sum"))


WINDOWS_WITH_LATENESS_SQL = _with_readings(_CLASSES_SQL + """
SELECT id, window_start, window_end, count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM labelled WHERE class <> 'dropped' GROUP BY id, window_start, window_end""")


def key_deadlines(spark: SparkSession, tables_dir: str, deadline: str = "2026-03-04 00:00:00") -> DataFrame:
    """Per sensor, the arrival at which its event-time timer for ``deadline`` (UTC) fires."""
    r = ingest(spark, tables_dir)
    return lateness.key_deadlines(r, F.to_timestamp(F.lit(deadline + "Z"), "yyyy-MM-dd HH:mm:ssX"))


KEY_DEADLINES_SQL = _with_readings("""
, w AS (SELECT seq, id,
              max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                - INTERVAL 3001 MILLISECOND AS wm
       FROM readings),
firsts AS (SELECT id, min(seq) AS first_seq FROM readings GROUP BY id)
SELECT f.id, TIMESTAMPTZ '2026-03-04 00:00:00+00' AS deadline,
       (SELECT min(w.seq) FROM w WHERE w.seq >= f.first_seq AND w.wm >= TIMESTAMPTZ '2026-03-04 00:00:00+00') AS fire_seq
FROM firsts f
WHERE fire_seq IS NOT NULL""")

# ---------------------------------------------------------------------------
# Joins of the two feeds


def _sides(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    r = ingest(spark, tables_dir).select("seq", "id", "vc", "event_time", "feed")
    return r.where(F.col("feed") == "primary").drop("feed"), r.where(F.col("feed") == "secondary").drop("feed")


def window_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary and secondary readings of one sensor in the same 10 s event window."""
    left, right = _sides(spark, tables_dir)
    out = joins.window_join(left, right, "id", "event_time", _TEN_S)
    return out.select("id", "window_start", F.col("l_seq").alias("left_seq"), F.col("r_seq").alias("right_seq"))


WINDOW_JOIN_SQL = _with_readings("""
SELECT l.id, to_timestamp(floor(l.ts / 10.0) * 10) AS window_start, l.seq AS left_seq, r.seq AS right_seq
FROM readings l JOIN readings r
  ON l.id = r.id AND floor(l.ts / 10.0) = floor(r.ts / 10.0)
WHERE l.feed = 'primary' AND r.feed = 'secondary'""")


def _join_lateness(spark: SparkSession, tables_dir: str, rows_per_bucket: int) -> DataFrame:
    side = F.when(F.col("feed") == "primary", "left").when(F.col("feed") == "secondary", "right")
    both = ingest(spark, tables_dir).select("seq", "id", "vc", "event_time", side.alias("side")).where(F.col("side").isNotNull())
    return lateness.late_join_rows(both, 3000, rows_per_bucket=rows_per_bucket, log=read_lines_table(spark, tables_dir))


def interval_late_rows(spark: SparkSession, tables_dir: str,
                       rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Readings behind the interval join's combined watermark (its side output)."""
    d = _join_lateness(spark, tables_dir, rows_per_bucket)
    return d.where("late").select("seq", "side", "id", "event_time")


_JOIN_WM_SQL = """
, sided AS (SELECT *, CASE WHEN feed = 'primary' THEN 'left' ELSE 'right' END AS side FROM readings),
marks AS (
  SELECT *,
    max(CASE WHEN side = 'left' THEN event_time END) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lmax,
    max(CASE WHEN side = 'right' THEN event_time END) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS rmax
  FROM sided),
judged AS (
  SELECT *, CASE WHEN lmax IS NOT NULL AND rmax IS NOT NULL
                 THEN event_time < least(lmax, rmax) - INTERVAL 3001 MILLISECOND ELSE false END AS late
  FROM marks)
"""

INTERVAL_LATE_ROWS_SQL = _with_readings(_JOIN_WM_SQL + "SELECT seq, side, id, event_time FROM judged WHERE late")


def interval_join(spark: SparkSession, tables_dir: str, bound_ms: int = 2000,
                  rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Primary and secondary readings of one sensor within ±2 s, late readings left out."""
    d = _join_lateness(spark, tables_dir, rows_per_bucket).where(~F.col("late"))
    left = d.where(F.col("side") == "left").select("seq", "id", "vc", "event_time")
    right = d.where(F.col("side") == "right").select("seq", "id", "vc", "event_time")
    out = joins.interval_join(left, right, "id", "event_time", -bound_ms, bound_ms)
    return out.select("id", F.col("l_seq").alias("left_seq"), F.col("r_seq").alias("right_seq"),
                      F.col("l_vc").alias("left_vc"), F.col("r_vc").alias("right_vc"))


INTERVAL_JOIN_SQL = _with_readings(_JOIN_WM_SQL + """
SELECT l.id, l.seq AS left_seq, r.seq AS right_seq, l.vc AS left_vc, r.vc AS right_vc
FROM judged l JOIN judged r ON l.id = r.id
 AND r.event_time BETWEEN l.event_time - INTERVAL 2 SECOND AND l.event_time + INTERVAL 2 SECOND
WHERE l.side = 'left' AND r.side = 'right' AND NOT l.late AND NOT r.late""")


def history_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every primary/secondary pair of one sensor, over all history."""
    left, right = _sides(spark, tables_dir)
    out = joins.history_join(left.select("seq", "id"), right.select("seq", "id"), "id")
    return out.select("id", F.col("l_seq").alias("left_seq"), F.col("r_seq").alias("right_seq"))


HISTORY_JOIN_SQL = _with_readings("""
SELECT l.id, l.seq AS left_seq, r.seq AS right_seq
FROM readings l JOIN readings r ON l.id = r.id
WHERE l.feed = 'primary' AND r.feed = 'secondary'""")
