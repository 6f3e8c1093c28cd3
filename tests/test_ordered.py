"""Bucketed running aggregates and ranks equal plain windows, also on bursty keys."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tideflow.operators.ordered import bucket_of, running, running_rank


def _bursty(spark):
    # Made-up log: key 1 holds most rows, packed into a short burst of times.
    steady = spark.range(0, 3000).select(F.col("id").alias("seq"), (F.col("id") * 1000).alias("t"),
                                         (F.col("id") % 7).alias("k"), (F.col("id") * 37 % 101).alias("v"))
    burst = spark.range(3000, 9000).select(F.col("id").alias("seq"), (F.lit(1_500_000) + F.col("id") % 500).alias("t"),
                                           F.lit(1).cast("long").alias("k"), (F.col("id") * 13 % 97).alias("v"))
    return steady.unionByName(burst)


def test_bursts_are_split_into_bounded_buckets(spark):
    df = _bursty(spark)
    b = bucket_of(df, F.col("t"), rows_per_bucket=600)
    sizes = df.groupBy(b.alias("b")).count()
    assert sizes.agg(F.max("count")).first()[0] <= 600
    ordered = df.select("t", b.alias("b")).orderBy("t").collect()
    assert all(x.b <= y.b for x, y in zip(ordered, ordered[1:]))


def test_one_crowded_instant_is_split(spark):
    # Made-up rush: most rows share one time, and some lie shortly before and after it.
    rush = spark.range(20_000).select(F.col("id").alias("seq"), F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(9_999).alias("t"))
    b = bucket_of(rush, F.col("t"), rows_per_bucket=1000, ties=F.col("seq"))
    assert rush.groupBy(b.alias("b")).count().agg(F.max("count")).first()[0] <= 1500
    ordered = rush.select("t", "seq", b.alias("b")).orderBy("t", "seq").collect()
    assert all(x.b <= y.b for x, y in zip(ordered, ordered[1:]))
    got = running_rank(rush, "rank", [], [F.col("t"), F.col("seq")], b).orderBy("rank").select("t", "seq").collect()
    assert got == [(r.t, r.seq) for r in ordered]


def test_running_and_rank_equal_plain_windows(spark):
    df = _bursty(spark)
    b = bucket_of(df, F.col("t"), rows_per_bucket=600)
    got = running(df, {"mx": ("max", F.col("v")), "sm": ("sum", F.col("v"))}, ["k"], [F.col("t"), F.col("seq")], b,
                  inclusive=False)
    got = running_rank(got, "rk", ["k"], [F.col("t"), F.col("seq")], b)
    w = Window.partitionBy("k").orderBy("t", "seq")
    want = df.select(
        "seq", F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("mx"),
        F.coalesce(F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("sm"),
        F.row_number().over(w).cast("long").alias("rk"))
    assert sorted(got.select("seq", "mx", "sm", "rk").collect()) == sorted(want.collect())


def test_rows_made_by_an_explode_count(spark, tmp_path):
    # Made-up table: few stored bytes that become many rows.
    path = str(tmp_path / "few")
    spark.range(20).write.parquet(path)
    df = spark.read.parquet(path).select(F.explode(F.sequence(F.col("id") * 1000, F.col("id") * 1000 + 999)).alias("t"))
    b = bucket_of(df, F.col("t"), rows_per_bucket=2000)
    assert df.groupBy(b.alias("b")).count().agg(F.max("count")).first()[0] <= 2000
