"""Counts that describe the texts of an Arrow column, one array per count."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tideflow.llm.words import SEPARATORS, mix, text_bytes, window_hashes, window_starts, word_hashes

SYMBOLS = b"#*$%&|<>"

_SEPARATOR, _SYMBOL, _LETTER_START = (np.zeros(256, bool) for _ in range(3))
_SEPARATOR[list(SEPARATORS)] = True
_SYMBOL[list(SYMBOLS)] = True
_LETTER_START[:] = (np.arange(256) & 0xC0) != 0x80  # all but UTF-8 continuation bytes


def count_bytes(data: np.ndarray, bounds: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Per row, how many bytes the 256-entry table ``wanted`` marks."""
    out = np.zeros(len(bounds) - 1, np.int64)
    full = np.diff(bounds) > 0
    if full.any():
        out[full] = np.add.reduceat(wanted[data], bounds[:-1][full], dtype=np.int64)
    return out


def repeated_window_words(words: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Per row, the words that lie in a ``size``-word window found at least twice in that row."""
    covered = np.zeros(len(words) + 1, np.int32)
    at = np.flatnonzero(window_starts(counts, size))
    row = np.repeat(np.arange(len(counts)), counts)
    if len(at):
        keys = window_hashes(words, size)[at] ^ mix(row[at].astype(np.uint64) + np.uint64(1))
        ranked = np.sort(keys)
        twice = ranked[1:][ranked[1:] == ranked[:-1]]
        if len(twice):
            hit = at[twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys]
            np.add.at(covered, hit, 1)
            np.add.at(covered, hit + size, -1)
    return np.bincount(row[np.cumsum(covered[:-1]) > 0], minlength=len(counts))


def repeated_neighbours(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per row, the words that equal the word before them."""
    row = np.repeat(np.arange(len(counts)), counts)
    same = (words[1:] == words[:-1]) & (row[1:] == row[:-1])
    return np.bincount(row[1:][same], minlength=len(counts))


def duplicate_lines(texts: list[str | None]) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    out = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        lines = text.encode().split(b"\n") if text else ()
        if len(set(lines)) < len(lines):
            lines = [line for line in lines if line.split(None, 1)]
            out[i] = len(lines) - len(set(lines))
    return out


def word_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text; null counts as empty."""
    data, bounds = text_bytes(column)
    words, counts = word_hashes(column)
    return {
        "n_words": counts,
        "word_chars": count_bytes(data, bounds, _LETTER_START & ~_SEPARATOR),
        "n_symbols": count_bytes(data, bounds, _SYMBOL),
        "n_dup_lines": duplicate_lines(column.to_pylist()),
        "n_repeat_words": repeated_window_words(words, counts, 8),
    }
