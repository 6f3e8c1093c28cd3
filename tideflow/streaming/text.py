"""Running word counts over a stream of posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideflow.plans.text import lines_of, tokens_of
from tideflow.streaming.changes import keep_current


def run_word_counts(posts: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> DataFrame:
    """Occurrences per word, updated as posts arrive; the stored table holds the latest count of each word.

    Posts are counted once per id, also when a post arrives again.
    """
    tokens = tokens_of(lines_of(posts.dropDuplicates(["id"])))
    counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    return keep_current(counts, ["word"], f"{root}/counts", checkpoint, available_now)
