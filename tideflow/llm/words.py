"""Words of Arrow text columns as 64-bit hashes, computed for whole batches at once.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return. Hashes are the same on every machine and in every
run, so that they can be compared across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEPARATORS = b" \t\n\v\f\r"
# Text bytes hashed at a time: bounds the scratch arrays, which take about 50 bytes per text byte.
SEGMENT_BYTES = 1 << 20

_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)
_POWER = _U(0xD6E8FEB86659FD95)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(n: int, base: np.uint64) -> np.ndarray:
    out = np.full(n, base, dtype=_U)
    out[0] = 1
    return np.multiply.accumulate(out)


_IS_SEPARATOR = np.zeros(256, dtype=bool)
_IS_SEPARATOR[list(SEPARATORS)] = True
_BYTE = mix(np.arange(1, 257, dtype=_U) * _STEP)
_BYTE[_IS_SEPARATOR] = 0
_LOW = _powers(1 << 12, _POWER)
_HIGH_BASE = (_LOW[-1:] * _POWER)[0]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row bounds (one more than rows); nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32, len(column) + 1, column.offset * (8 if wide else 4)).astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def _cuts(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Segments of about SEGMENT_BYTES that never split a word."""
    at = 0
    while at < len(data):
        end = at + SEGMENT_BYTES
        if end >= len(data):
            yield at, len(data)
            return
        row_end = bounds[np.searchsorted(bounds, end, side="right") - 1]
        if row_end > at:
            end = int(row_end)
        else:  # one long text: cut before a separator
            while end < len(data) and not _IS_SEPARATOR[data[end]]:
                ahead = np.flatnonzero(_IS_SEPARATOR[data[end:end + SEGMENT_BYTES]])
                end = end + (int(ahead[0]) if len(ahead) else SEGMENT_BYTES)
            end = min(end, int(bounds[np.searchsorted(bounds, at, side="right")]))
        yield at, end
        at = end


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column in order, and the number of words of each row."""
    data, bounds = text_bytes(column)
    hashes, starts_at = [], []
    row_starts = bounds[:-1][np.diff(bounds) > 0]
    for low, high in _cuts(data, bounds):
        part = data[low:high]
        gap = _IS_SEPARATOR[part]
        first = ~gap
        first[1:] &= gap[:-1]
        inside = row_starts[np.searchsorted(row_starts, low):np.searchsorted(row_starts, high)] - low
        first[inside] = ~gap[inside]
        starts = np.flatnonzero(first)
        if not len(starts):
            continue
        lengths = np.diff(np.append(starts, len(part)))
        place = np.arange(starts[0], len(part), dtype=np.int64) - np.repeat(starts, lengths)
        value = _BYTE[part[starts[0]:]] * _LOW[place & 0xFFF]
        if lengths.max() > 1 << 12:
            value *= _powers((int(lengths.max()) >> 12) + 1, _HIGH_BASE)[place >> 12]
        hashes.append(mix(np.add.reduceat(value, starts - starts[0])))
        starts_at.append(starts + low)
    if not hashes:
        return np.zeros(0, _U), np.zeros(len(bounds) - 1, np.int64)
    starts = np.concatenate(starts_at)
    return np.concatenate(hashes), np.diff(np.searchsorted(starts, bounds))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, row borders ignored."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, _U)
    out = np.zeros(n, _U)
    for k in range(size):
        out *= _POWER
        out += words[k:k + n]
    return mix(out + _U(size))


def window_starts(counts: np.ndarray, size: int) -> np.ndarray:
    """Which of the runs given by ``window_hashes`` lie within one row."""
    total = int(counts.sum())
    if total < size:
        return np.zeros(0, bool)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(total)
    return left[:total - size + 1] >= size


def chunks(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int) -> Iterator[pa.Table]:
    """Regroup Arrow batches into tables with about ``max_bytes`` of text, at least one row each."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        _, bounds = text_bytes(batch.column(batch.schema.get_field_index(text)))
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(bounds, bounds[at] + max(1, max_bytes - size), side="right")) - 1
            end = min(max(end, at + (not held)), batch.num_rows)
            if end > at:
                held.append(batch.slice(at, end - at))
                size += int(bounds[end] - bounds[at])
            if end < batch.num_rows or size >= max_bytes:
                yield pa.Table.from_batches(held)
                held, size = [], 0
            at = end
    if held:
        yield pa.Table.from_batches(held)
