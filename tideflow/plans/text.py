"""Text jobs over post contents: lines, word counts and running word counts.

Lines come from splitting on the newline character only. Words come from
splitting a line on single spaces with the JVM's ``String.split`` rule:
leading and inner empty tokens stay, trailing ones go, an empty line gives one
empty token and a line of spaces gives none. Tokens compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.functions.tokens import split_drop_trailing, split_keep_empty
from tideflow.operators.ordered import DEFAULT_ROWS_PER_BUCKET, bucket_of, running_rank
from tideflow.sources.tables import read_table


def lines_of(posts: DataFrame) -> DataFrame:
    """One row per text line: post_id, line_no (1-based), line."""
    exploded = posts.select(F.col("id").alias("post_id"),
                            F.posexplode(split_keep_empty(F.col("content"), "\n")).alias("_i", "line"))
    return exploded.select("post_id", (F.col("_i") + 1).cast("int").alias("line_no"), "line")


def tokens_of(lines: DataFrame) -> DataFrame:
    """One row per token: post_id, line_no, pos (0-based), word."""
    exploded = lines.select("post_id", "line_no",
                            F.posexplode(split_drop_trailing(F.col("line"), " ")).alias("pos", "word"))
    return exploded.withColumn("pos", F.col("pos").cast("int"))


def post_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post contents as one row per line, empty lines included."""
    return lines_of(read_table(spark, tables_dir, "posts"))


_LINES_CTE_SQL = """lines AS (
  SELECT id AS post_id, CAST(generate_subscripts(parts, 1) AS INTEGER) AS line_no, unnest(parts) AS line
  FROM (SELECT id, string_split(content, chr(10)) AS parts FROM posts)),
tokens AS (
  SELECT post_id, line_no, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS word
  FROM (SELECT post_id, line_no,
               CASE WHEN line = '' THEN ['']
                    WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(line, ' '), ' ') END AS toks
        FROM lines))"""

POST_LINES_SQL = f"WITH {_LINES_CTE_SQL}\nSELECT post_id, line_no, line FROM lines"


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every distinct token in all post lines."""
    tokens = tokens_of(post_lines(spark, tables_dir))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


WORD_COUNT_SQL = f"WITH {_LINES_CTE_SQL}\nSELECT word, count(*) AS cnt FROM tokens GROUP BY word"


def running_word_count(spark: SparkSession, tables_dir: str,
                       rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per token occurrence in (post, line, position) order, the word's count so far."""
    tokens = tokens_of(post_lines(spark, tables_dir))
    ranked = running_rank(tokens, "running_cnt", ["word"], [F.col("post_id"), F.col("line_no"), F.col("pos")],
                          bucket_of(tokens, F.col("post_id"), rows_per_bucket))
    return ranked.select("post_id", "line_no", "pos", "word", "running_cnt")


RUNNING_WORD_COUNT_SQL = f"""WITH {_LINES_CTE_SQL}
SELECT post_id, line_no, pos, word,
       row_number() OVER (PARTITION BY word ORDER BY post_id, line_no, pos) AS running_cnt
FROM tokens"""
