"""Text quality learned from trusted good documents and unlabelled text.

Positive-unlabelled learning: good documents are marked, all other text is a mixture
of good and bad whose share of good documents (the class prior) is estimated from the
two alone: no document needs to be marked as bad. The fit
minimises the unbiased risk of that mixture and keeps its estimate of the risk on bad
text from turning negative, where it would only reward overfitting.

The model is additive: each of a few measures of form and repetition falls into one of
some quantile ranges, and each range has a weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideflow.llm.text_stats import count_bytes, repeated_neighbours, repeated_window_words
from tideflow.llm.words import chunks, text_bytes, word_hashes

CHUNK_BYTES = 4 << 20
# Documents drawn to fit the model, labelled or not; scoring covers every document.
FIT_ROWS = 40_000
RANGES = 12
# Share of the trusted texts that may score under an even chance.
TAIL = 0.005


def _table(wanted: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(wanted)] = True
    return out


_CHARS = [_table(x) for x in (b"#$%&*<>@[]^_`{|}~", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b".", b",;:", b"\n", bytes(range(128, 256)))]


def measures(texts: pa.Array) -> np.ndarray:
    """One row of measures per text: length, word length, repetition and shares of kinds of characters."""
    data, bounds = text_bytes(texts)
    words, counts = word_hashes(texts)
    size = np.maximum(np.diff(bounds), 1)
    n = np.maximum(counts, 1)
    return np.stack([
        np.log1p(counts), np.diff(bounds) / n,
        repeated_neighbours(words, counts) / n, repeated_window_words(words, counts, 3) / n, repeated_window_words(words, counts, 8) / n,
        *(count_bytes(data, bounds, kind) / size for kind in _CHARS)], 1)


class QualityModel(NamedTuple):
    """Range borders and range weights of each measure, and the constant term."""

    borders: list[list[float]]
    weights: list[list[float]]
    constant: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.constant)
        for column, borders, weights in zip(rows.T, self.borders, self.weights):
            total += np.asarray(weights)[np.searchsorted(borders, column, side="right")]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, good: np.ndarray, prior: float, steps: int = 800, rate: float = 0.05, shrink: float = 1e-5) -> QualityModel:
    """Minimise the non-negative risk: ``rows[good]`` are trusted, all ``rows`` are unlabelled text."""
    borders = [np.unique(np.quantile(c, np.linspace(0, 1, RANGES + 1)[1:-1])) if c.max() > c.min() else np.zeros(0) for c in rows.T]
    # Rare forms of bad text lie in the tails, which equal shares would blur.
    borders = [np.unique(np.append(b, np.quantile(c, [0.02, 0.05, 0.95, 0.98]))) if len(b) else b for b, c in zip(borders, rows.T)]
    sizes = [len(b) + 1 for b in borders]
    first = np.cumsum([0, *sizes])
    place = np.stack([np.searchsorted(b, c, side="right") + f for b, c, f in zip(borders, rows.T, first)], 1)
    weights = np.zeros(first[-1] + 1)  # the last is the constant
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    unlabelled = np.full(len(rows), 1 / len(rows))
    trusted = good / good.sum()
    for step in range(1, steps + 1):
        logit = weights[place].sum(1) + weights[-1]
        score = 1 / (1 + np.exp(-logit))
        # Logistic loss; its slope is score - 1 for a good text and score for a bad one.
        bad_risk = ((unlabelled - prior * trusted) * np.logaddexp(0, logit)).sum()
        bad_slope = (unlabelled - prior * trusted) * score
        slope = prior * trusted * (score - 1) + bad_slope if bad_risk >= 0 else -bad_slope
        slopes = np.append(np.bincount(place.ravel(), np.repeat(slope, place.shape[1]), first[-1]), slope.sum()) + shrink * weights
        # Steps scaled to each weight's own slopes (Adam), so that rare ranges learn as fast as common ones.
        mean += 0.1 * (slopes - mean)
        spread += 0.01 * (slopes**2 - spread)
        weights -= rate * mean / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    # The clamped risk leaves scores too high where trusted texts are absent. Only these texts are sure, so they set
    # the zero point: an even chance where all but TAIL of them score higher.
    weights[-1] -= max(0.0, np.quantile((weights[place].sum(1) + weights[-1])[good], TAIL))
    return QualityModel([b.tolist() for b in borders], [weights[a:b].tolist() for a, b in zip(first[:-1], first[1:])], float(weights[-1]))


def class_prior(rows: np.ndarray, good: np.ndarray, rounds: int = 3, steps: int = 200, doubt: float = 0.1) -> float:
    """Share of good texts among all ``rows``, of which only ``rows[good]`` are known to be good.

    Above a score that bad texts don't reach, unlabelled texts are as frequent as the good
    ones among them. The ratio of both frequencies is therefore at least the prior, and
    the score where it is lowest gives it. Half of the rows fit the scores, each time with the
    prior found before, and the other half is counted. ``doubt`` is the chance of error that the
    allowance for few texts above a score is made for.
    """
    order = np.argsort(good, kind="stable")
    fitted, counted = (order[::2], order[1::2]) if good.sum() > 1 else (order, order)
    prior = 0.5
    for _ in range(rounds):
        scores = fit(rows[fitted], good[fitted], prior, steps).score(rows[counted])
        everyone, trusted = np.sort(scores), np.sort(scores[good[counted]])
        above, trusted_above = (1 - np.searchsorted(some, np.unique(trusted)) / len(some) for some in (everyone, trusted))
        noise = sum(np.sqrt(np.log(4 / doubt) / 2 / len(some)) for some in (everyone, trusted))
        lowest = np.argmin((above + noise) / trusted_above)
        prior = min(1.0, float(above[lowest] / trusted_above[lowest]))
    return prior


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in chunks(batches, "text", CHUNK_BYTES):
        rows = measures(table.column("text"))
        yield from table.select(["doc_id"]).append_column("measures", pa.array(list(rows), pa.list_(pa.float64()))).to_batches()


def fit_quality_model(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> QualityModel:
    """Fit on about ``fit_rows`` of ``docs``, of which those with quality 1 in ``labels`` are trusted.

    No other label is used: the class prior comes from ``class_prior``. Rows without an
    id or text are not drawn. Without any good document all scores are 0.5.
    """
    share = min(1.0, fit_rows / max(docs.count(), 1))
    drawn = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull() & (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)))
    trusted = labels.where("quality = 1").select("doc_id", F.lit(True).alias("good")).distinct()
    rows = drawn.select("doc_id", "text").mapInArrow(_measure, "doc_id long, measures array<double>")
    rows = rows.join(trusted, "doc_id", "left").orderBy("doc_id", "measures").select("measures", F.coalesce("good", F.lit(False)).alias("good")).toArrow()
    good = rows.column("good").to_numpy()
    if not good.any():
        return QualityModel([], [], 0.0)
    matrix = rows.column("measures").combine_chunks().flatten().to_numpy().reshape(len(good), -1)
    return fit(matrix, good, class_prior(matrix, good))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, the estimated chance that the text is good.

    Only ``text`` is looked at; null counts as empty. An input column named ``score``
    is replaced.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in chunks(batches, "text", CHUNK_BYTES):
            yield from table.append_column("score", pa.array(model.score(measures(table.column("text"))))).to_batches()

    docs = docs.drop("score")
    return docs.mapInArrow(run, docs.select("*", F.lit(0.0).alias("score")).schema)
