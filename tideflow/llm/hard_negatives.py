"""Hard negatives for contrastive training: close rows that have another label than the anchor.

Scores are exact inner products of whole numbers, computed with float32 matrix products:
the components are taken modulo several small primes, each product of residues is small
enough to be exact in float32, and the Chinese remainder theorem puts the signed score
together again. Which rows come first therefore never depends on rounding or on the
order of a sum.

Anchors are scored against all rows in blocks. A block's anchors go to every task, as
many as ``anchors_per_pass``; each task keeps the few best rows per anchor of its own
rows, and Spark ranks what the tasks have kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideflow.llm.tables import stored
from tideflow.llm.vectors import usable, vector_length, whole_components

# Integers up to here are exact in float32.
FLOAT32_WHOLE = 1 << 24
# Scores computed at a time: rows of a tile times anchors of a tile.
TILE_ROWS, TILE_ANCHORS = 4096, 512
_NONE = np.iinfo(np.int64).min

_KEPT = "anchor long, window int, vec_id long, score long"


def primes_for(length: int, largest: int) -> list[int]:
    """Primes whose residue products of ``length`` terms are exact in float32, enough for scores up to ``largest``."""
    half = math.isqrt(FLOAT32_WHOLE // length)
    primes, product, p = [], 1, 2 * half + 1
    while product <= 2 * largest:
        while p > 2 and any(p % q == 0 for q in range(2, math.isqrt(p) + 1)):
            p -= 1
        if p < 3:
            raise ValueError(f"vectors of {length} components are too long for exact float32 products")
        primes.append(p)
        product *= p
        p -= 1
    return primes


def _residues(whole: np.ndarray, p: int) -> np.ndarray:
    """Residues around zero, as float32."""
    return ((whole + p // 2) % p - p // 2).astype(np.float32)


def exact_scores(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Inner products of whole-numbered rows and anchors, exact."""
    length = rows.shape[1]
    largest = length * int(np.abs(rows).max(initial=0)) * int(np.abs(anchors).max(initial=0))
    score, product = np.zeros((len(rows), len(anchors)), np.int64), 1
    for p in primes_for(length, largest):
        residue = (_residues(rows, p) @ _residues(anchors, p).T).astype(np.int64)
        # The next digit makes the score right modulo p and leaves it right for the primes before.
        score += (residue - score % p) * pow(product, -1, p) % p * product
        product *= p
    return np.where(score > product // 2, score - product, score)


def _best(keys: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest keys of each column."""
    return keys if len(keys) <= count else np.partition(keys, len(keys) - count, axis=0)[-count:]


def _tiles(batches: Iterator[pa.RecordBatch], anchors: dict, scale: int):
    """Exact scores of the task's rows, tile by tile: ids, labels, the slice of anchors and the scores.

    The rows of a tile are in order of their ids, so of equal scores the first row comes first.
    """
    length = anchors["vectors"].shape[1]
    for batch in batches:
        whole = whole_components(batch.column("embedding"), length, scale)
        ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
        order = np.argsort(ids, kind="stable")
        for start in range(0, len(ids), TILE_ROWS):
            rows = order[start:start + TILE_ROWS]
            for a in range(0, len(anchors["vectors"]), TILE_ANCHORS):
                part = slice(a, a + TILE_ANCHORS)
                yield ids[rows], labels[rows], part, exact_scores(whole[rows], anchors["vectors"][part])


class _Kept:
    """The best rows seen so far per anchor and window: higher scores first, ties by smaller id."""

    def __init__(self, anchors: int, windows: int, count: int):
        self.scores = np.full((windows, count, anchors), _NONE)
        self.ids = np.full((windows, count, anchors), np.iinfo(np.int64).max)

    def add(self, window: int, part: slice, ids: np.ndarray, scores: np.ndarray, fits: np.ndarray) -> None:
        count = self.scores.shape[1]
        n = len(ids)
        # Score and place in one number; later places are smaller, so ties go to smaller ids.
        keys = _best(np.where(fits, scores * n + (n - 1 - np.arange(n))[:, None], _NONE), count)
        got = keys != _NONE
        new = np.where(got, keys // n, _NONE)
        new_ids = np.where(got, ids[n - 1 - keys % n], np.iinfo(np.int64).max)
        scores = np.concatenate([self.scores[window][:, part], new])
        all_ids = np.concatenate([self.ids[window][:, part], new_ids])
        order = np.lexsort((all_ids, -(scores + 1)), axis=0)[:count]
        self.scores[window][:, part] = np.take_along_axis(scores, order, 0)
        self.ids[window][:, part] = np.take_along_axis(all_ids, order, 0)

    def batch(self) -> pa.RecordBatch:
        window, _, anchor = found = np.nonzero(self.scores != _NONE)
        return pa.RecordBatch.from_arrays(
            [pa.array(anchor), pa.array(window.astype(np.int32)), pa.array(self.ids[found]), pa.array(self.scores[found])],
            ["anchor", "window", "vec_id", "score"])


def _positives(anchors, count: int, scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a = anchors.value
        kept = _Kept(len(a["ids"]), 1, count)
        for ids, labels, part, scores in _tiles(batches, a, scale):
            kept.add(0, part, ids, scores, (labels[:, None] == a["labels"][part]) & (ids[:, None] != a["ids"][part]))
        yield kept.batch()

    return run


def _negatives(anchors, positives, count: int, low: int, high: int, scale: int):
    """``positives``: scores by rank and anchor; a missing one has the smallest long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, limits = anchors.value, positives.value
        kept = _Kept(len(a["ids"]), len(limits), count)
        for ids, labels, part, scores in _tiles(batches, a, scale):
            other = labels[:, None] != a["labels"][part]
            for window, limit in enumerate(limits[:, part]):
                there = limit != _NONE
                limit = np.where(there, limit, 0)
                fits = other & there & (low * limit <= 100 * scores) & (100 * scores <= high * limit)
                kept.add(window, part, ids, scores, fits)
        yield kept.batch()

    return run


def _ranked(kept: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id")
    return kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _id_ranges(chosen: DataFrame, size: int) -> list[tuple[int, int]]:
    """Ranges of ids that hold about ``size`` anchors each, and together all of them."""
    n, first, last = chosen.agg(F.count("vec_id"), F.min("vec_id"), F.max("vec_id")).first()
    if not n:
        return []
    parts = math.ceil(n / size)
    shares = F.array(*[F.lit(i / parts) for i in range(1, parts + 1)])
    ends = chosen.agg(F.percentile_approx("vec_id", shares, 100 * parts)).first()[0]
    ends = sorted({*ends[:-1], last})
    return list(zip([first, *[e + 1 for e in ends[:-1]]], ends))


def mine_hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50,
                        high: int = 95, scale: int = 256, anchors_per_pass: int = 16384) -> DataFrame:
    """Rows of other labels that score nearly as high as an anchor's own best rows.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding`` (other columns are ignored), and ``anchor`` picks the anchors. An anchor's
    positives are its ``positives`` highest-scoring other rows of the same label. For each
    of them, the ``negatives`` highest-scoring rows of other labels are returned whose
    scores are from ``low`` to ``high`` percent of the positive's: anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score. Ties go to the smaller id.

    Rows without id, label or usable vector (see ``vectors.usable``) take no part, nor do
    those whose vector is not as long as that with the smallest id. Repeated rows each
    count, but a row is never the positive of its own id. An empty table gives no rows.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable())
    length = vector_length(rows)
    rows = rows.where(F.size("embedding") == length)
    chosen = rows.where(anchor).select("vec_id", "label", "embedding")
    rows = rows.select("vec_id", "label", "embedding")
    context = vectors.sparkSession.sparkContext
    found = None
    for ids in _id_ranges(chosen, anchors_per_pass):
        block = chosen.where(F.col("vec_id").between(*ids)).orderBy("vec_id", "label", "embedding").toArrow()
        anchors = context.broadcast({
            "ids": block["vec_id"].to_numpy(), "labels": block["label"].to_numpy(),
            "vectors": whole_components(block["embedding"].combine_chunks(), length, scale)})
        best = stored(_ranked(rows.mapInArrow(_positives(anchors, positives, scale), _KEPT), positives), "positives")
        limits = np.full((positives, block.num_rows), _NONE)
        got = best.select("anchor", "rank", "score").toArrow()
        limits[got["rank"].to_numpy() - 1, got["anchor"].to_numpy()] = got["score"].to_numpy()
        hard = _ranked(rows.mapInArrow(_negatives(anchors, context.broadcast(limits), negatives, low, high, scale), _KEPT), negatives)
        hard = hard.select("anchor", (F.col("window") + 1).alias("place"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
        best = best.select("anchor", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
        names = vectors.sparkSession.createDataFrame(block.select(["vec_id"]).append_column("anchor", pa.array(range(block.num_rows), pa.int64())))
        mined = stored(hard.join(best, ["anchor", "place"]).join(names.withColumnRenamed("vec_id", "anchor_id"), "anchor").select(
            "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score"), "hard_negatives")
        found = mined if found is None else found.unionByName(mined)
    if found is None:
        return vectors.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return found
