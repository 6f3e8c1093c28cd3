"""Product codes for embeddings: every vector as one codebook entry number per part.

Vectors are cut into equal parts, and each part position has a codebook of its own that
is fitted by k-means on whole numbers. Most parts keep their entry from round to round,
so each part carries what spares it the search: its closest entries with a lower bound
on the distance to each, and one outer bound for all others. When entries move, the
bounds shrink by how far they moved. Only parts whose bounds no longer rule out another
entry are compared again, in exact integers: with the listed entries if the outer bound
still holds, with the whole codebook if not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideflow.llm.tables import stored
from tideflow.llm.vectors import usable, vector_length, whole_components

# Bounds are compared with this much to spare, which covers the rounding of square roots.
SLACK = 0.01
# Lists get as long as this share of a batch's parts needed in the round before.
LIST_SHARE = 0.95

_STATE = "vec_id long, label int, vector array<int>, near binary, bounds binary"
_SUMS = "part int, entry int, n long, total array<long>"


def _distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each entry."""
    out = np.zeros((len(points), len(entries)), np.int64)
    for i in range(points.shape[1]):
        gap = points[:, i, None] - entries[None, :, i]
        out += gap * gap
    return out


def _rounded_down(bounds: np.ndarray) -> np.ndarray:
    """Bounds in two bytes each, never larger than they were."""
    return np.clip(bounds * (1 - 2.0**-10), 0, 65504).astype(np.float16)


def search(points: np.ndarray, entries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` closest entries of each point, and the distances to them and to the next one.

    Ties go to the lower entry number. The last column of the distances is the outer
    bound: no entry that isn't listed is closer.
    """
    k = len(entries)
    keys = _distances(points, entries) * k + np.arange(k)
    if width < k:
        keys = np.partition(keys, width, axis=1)[:, :width + 1]
    keys = np.sort(keys, axis=1)
    far = np.sqrt((keys // k).astype(np.float64))
    if width >= k:
        far = np.hstack([far, np.full((len(points), 1), np.inf)])
    return (keys[:, :width] % k).astype(np.uint8), far


def search_again(points: np.ndarray, entries: np.ndarray, moved: np.ndarray, near: np.ndarray,
                 bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Closest entries after each entry has moved by ``moved``, by the bounds of the round before.

    Returns the lists, their bounds and how many listed entries each point had to be
    compared with; a point that needed the whole codebook counts one more than are listed.
    """
    n, width = near.shape
    k = len(entries)
    near = near.astype(np.int64)
    low = bounds.astype(np.float64)
    low[:, :width] -= moved[near]
    low[:, width] -= moved.max()
    gap = points - entries[near[:, 0]]
    own = (gap * gap).sum(axis=1)
    reach = np.sqrt(own.astype(np.float64)) + SLACK
    everywhere = low[:, width] <= reach
    # Exact distances to the listed entries that the bounds leave possible.
    open_ = low[:, :width] <= reach[:, None]
    open_[:, 0] = True
    open_[everywhere] = False
    row, place = np.nonzero(open_)
    gap = points[row] - entries[near[row, place]]
    exact = (gap * gap).sum(axis=1)
    keys = np.full((n, width), np.iinfo(np.int64).max)
    keys[row, place] = exact * k + near[row, place]
    low[row, place] = np.sqrt(exact.astype(np.float64))
    best = keys.argmin(axis=1)
    # The closest entry first, the others by their bounds.
    order = low[:, :width].copy()
    order[np.arange(n), best] = -np.inf
    order = np.argsort(order, axis=1, kind="stable")
    near = np.take_along_axis(near, order, 1).astype(np.uint8)
    low[:, :width] = np.take_along_axis(low[:, :width], order, 1)
    compared = open_.sum(axis=1)
    compared[everywhere] = width + 1
    if everywhere.any():
        near[everywhere], low[everywhere] = search(points[everywhere], entries, width)
    return near, low, compared


def _shortened(near: np.ndarray, low: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Lists cut to ``width`` entries; the outer bound then also holds for the ones cut."""
    if width >= near.shape[-1]:
        return near, low
    return near[..., :width], np.concatenate([low[..., :width], low[..., width:].min(axis=-1, keepdims=True)], axis=-1)


def _binary(rows: np.ndarray) -> pa.Array:
    """One binary value per row of a matrix."""
    rows = np.ascontiguousarray(rows)
    size = rows.nbytes // max(1, len(rows))
    return pa.array([rows[i].tobytes() for i in range(len(rows))] if size else [b""] * len(rows), pa.binary())


def _first_state(parts: int, length: int, width: int, scale: int, books: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = whole_components(batch.column("embedding"), length, scale)
            cut = whole.reshape(len(whole), parts, -1)
            found = [search(cut[:, p], books[p], width) for p in range(parts)]
            yield _state_batch(batch, whole, np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1))

    return run


def _state_batch(batch: pa.RecordBatch, whole: np.ndarray, near: np.ndarray, low: np.ndarray) -> pa.RecordBatch:
    n, length = whole.shape
    vectors = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * length, whole.astype(np.int32).ravel())
    return pa.RecordBatch.from_arrays(
        [batch.column("vec_id"), batch.column("label"), vectors, _binary(near.reshape(n, -1)), _binary(_rounded_down(low).reshape(n, -1))],
        ["vec_id", "label", "vector", "near", "bounds"])


def _unpacked(batch: pa.RecordBatch, parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of equal list width with their vectors in parts, lists and bounds."""
    sizes = pa.compute.binary_length(batch.column("near")).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        rows = batch.filter(pa.array(sizes == size))
        whole = rows.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(rows.num_rows, parts, -1)
        near = np.frombuffer(b"".join(rows.column("near").to_pylist()), np.uint8).reshape(rows.num_rows, parts, -1)
        bounds = np.frombuffer(b"".join(rows.column("bounds").to_pylist()), np.float16).reshape(rows.num_rows, parts, -1)
        yield rows, whole, near, bounds


def _next_state(parts: int, books: np.ndarray, moved: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, whole, near, bounds in _unpacked(batch, parts):
                found = [search_again(whole[:, p], books[p], moved[p], near[:, p], bounds[:, p]) for p in range(parts)]
                width = max(1, int(np.quantile(np.stack([f[2] for f in found]), LIST_SHARE)))
                near, low = _shortened(np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1), width)
                yield _state_batch(rows, whole.reshape(len(whole), -1), near, low)

    return run


def _codes(parts: int, books: np.ndarray, moved: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, whole, near, bounds in _unpacked(batch, parts):
                code = np.stack([search_again(whole[:, p], books[p], moved[p], near[:, p], bounds[:, p])[0][:, 0] for p in range(parts)], 1)
                gap = whole - books[np.arange(parts)[None, :], code]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("vec_id"), rows.column("label"), _binary(code), pa.array((gap * gap).sum(axis=(1, 2)))],
                    ["vec_id", "label", "code", "error"])

    return run


def _sums(parts: int, entries: int):
    """Per task, part and entry: the number of parts that chose the entry and the sum of their components."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        n = np.zeros(parts * entries, np.int64)
        for batch in batches:
            for _, whole, near, _ in _unpacked(batch, parts):
                slot = (near[:, :, 0].astype(np.int64) + np.arange(parts) * entries).ravel()
                flat = whole.reshape(len(slot), -1)
                total = np.zeros((len(n), flat.shape[1]), np.int64) if total is None else total
                n += np.bincount(slot, minlength=len(n))
                order = np.argsort(slot, kind="stable")
                starts = np.flatnonzero(np.diff(slot[order], prepend=-1))
                total[slot[order][starts]] += np.add.reduceat(flat[order], starts, axis=0)
        used = np.flatnonzero(n)
        if len(used):
            yield pa.RecordBatch.from_arrays(
                [pa.array((used // entries).astype(np.int32)), pa.array((used % entries).astype(np.int32)), pa.array(n[used]), pa.array(total[used].tolist(), pa.list_(pa.int64()))],
                ["part", "entry", "n", "total"])

    return run


def _moved_books(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry at the mean of its parts, rounded down; unused entries stay."""
    parts, entries, size = books.shape
    sums = state.select("vector", "near", "bounds").mapInArrow(_sums(parts, entries), _SUMS)
    rows = sums.groupBy("part", "entry").agg(
        F.sum("n").alias("n"), *[F.sum(F.col("total")[i]).alias(f"t{i}") for i in range(size)]).collect()
    new = books.copy()
    for row in rows:
        new[row["part"], row["entry"]] = [row[f"t{i}"] // row["n"] for i in range(size)]
    return new


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
                     width: int | None = None) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, position) they refer to.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Components count as
    ``floor(scale * x)``. Each codebook starts as the ``entries`` vectors with the smallest
    ids (at most 256; fewer if the table has fewer) and is fitted for ``rounds`` rounds. Returns vec_id, label, code
    (one byte per part) and error, the squared distance to what the code stands for.

    Left out are rows without a usable vector (see ``vectors.usable``), those whose vector
    is not as long as that with the smallest id, and all rows if that length can't be cut into
    ``parts``. Repeated rows each count; an empty table gives no rows and empty codebooks.
    """
    kept = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label"), "embedding").where(usable())
    length = vector_length(kept)
    if length == 0 or length % parts:
        nothing = vectors.sparkSession.createDataFrame([], "vec_id long, label int, code binary, error long")
        return nothing, np.zeros((parts, 0, 0), np.int64)
    kept = kept.where(F.size("embedding") == length)
    first = kept.orderBy("vec_id", "embedding").limit(entries).select("embedding").toArrow()["embedding"].combine_chunks()
    books = whole_components(first, length, scale).reshape(len(first), parts, -1).transpose(1, 0, 2)
    width = min(books.shape[1], width or max(2, entries // 8))
    state = stored(kept.mapInArrow(_first_state(parts, length, width, scale, books), _STATE), "vector_codes")
    for i in range(rounds):
        new = _moved_books(state, books)
        moved = np.sqrt(((new - books) ** 2).sum(axis=2).astype(np.float64))
        books = new
        if i + 1 < rounds:
            state = stored(state.mapInArrow(_next_state(parts, books, moved), _STATE), "vector_codes")
    if rounds == 0:
        moved = np.zeros(books.shape[:2])
    return state.mapInArrow(_codes(parts, books, moved), "vec_id long, label int, code binary, error long"), books
