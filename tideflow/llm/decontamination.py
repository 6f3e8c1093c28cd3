"""Benchmark passages inside training documents, found by winnowing.

Of every stretch of ``window`` words a document keeps the smallest hash of the word
groups in it, and so does every benchmark item. Equal stretches keep equal hashes, so
any shared passage of ``window`` words shares a fingerprint. Documents that share one
are then compared with the benchmark window by window, which gives the exact words.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideflow.llm.tables import stored, text_key

# Everything but digits, a to z and characters beyond ASCII parts words.
SEPARATORS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
# Benchmark rows up to which a join may copy them to every task (about 100 bytes each).
BROADCAST_ROWS = 500_000


def words_of(text: Column) -> Column:
    """The words of a text, A to Z lower-cased; a null text has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, SEPARATORS), "")


def _groups(words: Column, size: int | Column) -> Column:
    """Hash of each run of ``size`` words, by place."""
    last = F.size(words) - size + 1
    return F.when(last > 0, F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, size)))).otherwise(F.array().cast("array<long>"))


def fingerprints(words: Column, window: int) -> Column:
    """The smallest hash of each stretch of ``window`` words, without repeats."""
    size = max(1, window // 2)
    width = window - size + 1
    hashes = _groups(words, size)
    return F.transform(F.array(hashes), lambda h: F.when(F.size(h) >= width, F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.size(h) - width + 1), lambda i: F.array_min(F.slice(h, i, width))))).otherwise(F.array().cast("array<long>")))[0]


def _small(table: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(table) if rows <= BROADCAST_ROWS else table


def _places(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """Every run of as many words as one of ``lengths`` in each text: length, at and passage (its hash)."""
    places = docs.select(*text_key(F.col("text")), words_of(F.col("text")).alias("words"), F.explode(F.array(*map(F.lit, lengths))).alias("length"))
    return places.select("text_hash", "text_hash2", "length", F.posexplode(_groups(F.col("words"), F.col("length"))).alias("at", "passage"))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` and ``items``.

    ``n_hit`` counts the words of a document inside a passage of ``window`` words that
    a benchmark item has too; an item of fewer words counts as one passage. ``items``
    lists the ids of those items as sorted strings (a null id as an empty one). Null
    texts have no words, and items without words match nothing. Repeated documents are
    judged alike; input columns with the names of the new ones are replaced.
    """
    docs = docs.drop("n_words", "n_hit", "items", "text_hash", "text_hash2")
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words_of(F.col("text")).alias("words")).where("size(words) > 0")
    items = stored(items.withColumn("length", F.least(F.lit(window), F.size("words"))), "benchmark-words")
    lengths = [r.length for r in items.select("length").distinct().collect()]  # at most ``window`` numbers
    if not lengths:
        return docs.select("*", F.size(words_of(F.col("text"))).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    short = [length for length in lengths if length < window]

    marked = stored(docs.select(*text_key(F.col("text")), words_of(F.col("text")).alias("words"))
                    .select("text_hash", "text_hash2", F.size("words").alias("n_words"), fingerprints(F.col("words"), window).alias("prints")), "document-fingerprints")
    item_prints = items.select(F.explode(fingerprints(F.col("words"), window)).alias("print")).distinct()
    suspects = (marked.select("text_hash", "text_hash2", F.explode("prints").alias("print"))
                .join(_small(item_prints, item_prints.count()), "print", "left_semi").select("text_hash", "text_hash2"))
    passages = items.select("item", "length", F.explode(_groups(F.col("words"), F.col("length"))).alias("passage"))
    # Items that share a passage, such as a common prompt, are one row for it.
    passages = stored(passages.groupBy("length", "passage").agg(F.collect_set("item").alias("items")), "benchmark-passages")
    if short:
        # Shorter items have no fingerprint, so each is looked for as it is.
        whole = passages.where(F.col("length") < window).select("length", "passage")
        suspects = suspects.unionAll(_places(docs, short).join(_small(whole, whole.count()), ["length", "passage"], "left_semi").select("text_hash", "text_hash2"))
    suspects = suspects.distinct()

    texts = docs.select(*text_key(F.col("text")), "text").join(suspects, ["text_hash", "text_hash2"], "left_semi").dropDuplicates(["text_hash", "text_hash2"])
    hits = _places(texts, lengths).join(_small(passages, passages.count()), ["length", "passage"]).groupBy("text_hash", "text_hash2").agg(
        F.sort_array(F.collect_set(F.struct("at", (F.col("at") + F.col("length")).alias("end")))).alias("spans"), F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda a, s: F.struct(
        (a.n + F.greatest(F.lit(0), s.end - F.greatest(a.end, s.at))).alias("n"), F.greatest(a.end, s.end).alias("end"))).n
    hits = hits.select("text_hash", "text_hash2", covered.cast("long").alias("n_hit"), "items")
    found = marked.select("text_hash", "text_hash2", F.col("n_words").cast("long")).distinct().join(hits, ["text_hash", "text_hash2"], "left")
    return (docs.select("*", *text_key(F.col("text"))).join(found, ["text_hash", "text_hash2"], "left").drop("text_hash", "text_hash2")
            .withColumns({"n_hit": F.coalesce("n_hit", F.lit(0)).cast("long"), "items": F.coalesce("items", F.array().cast("array<string>"))}))
