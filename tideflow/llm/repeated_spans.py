"""Removal of long word sequences that occur more than once in a corpus.

Every run of ``window`` consecutive words is a window. A word goes when a window
covering it has the same words as another window anywhere in the corpus, the same
document included. All windows are judged on the input, so every copy of a
passage goes, the first one too.

How it runs: a task hashes the windows of a few megabytes of text, settles those
that repeat within that text, and sends one copy of each distinct window to the
partition that owns its hash. A window sent by two pieces of text is repeated, and
its places go back as a compact list. However often a passage occurs, a piece of
text sends it once, so no partition sees more than one entry per piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideflow.llm.tables import partitions, text_key
from tideflow.llm.words import SEPARATORS, chunks, text_bytes, window_hashes, window_starts, word_hashes

CHUNK_BYTES = 12 << 20
_SENT = "part int, piece long, key binary, place binary, header boolean"
_SPANS = "text_hash long, text_hash2 int, spans binary"


def _pack(places: np.ndarray) -> bytes:
    """Ascending numbers as small gaps: a width byte, then the gaps."""
    gaps = np.diff(places, prepend=0)
    width = 2 if not len(gaps) or gaps.max() < 1 << 16 else 4
    return bytes([width]) + gaps.astype(f"<u{width}").tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, f"<u{data[0]}", offset=1), dtype=np.int64)


def _send_windows(window: int, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for number, table in enumerate(chunks(batches, "text", CHUNK_BYTES)):
            words, counts = word_hashes(table.column("text"))
            hashes = window_hashes(words, window)
            places = np.flatnonzero(window_starts(counts, window))
            if not len(places):
                continue
            order = np.argsort(hashes[places], kind="stable")
            places = places[order]
            keys = hashes[places]
            new = np.append(True, keys[1:] != keys[:-1])
            again = ~new | np.append(~new[1:], False)
            repeated_here = np.zeros(len(words), bool)
            repeated_here[places[again]] = True
            keys, places = keys[new], places[new]
            owner = (keys >> np.uint64(32)) % np.uint64(parts)
            order = np.lexsort((places, owner))
            keys, places, owner = keys[order], places[order], owner[order]
            cuts = np.searchsorted(owner, np.arange(parts + 1))
            piece = task + number
            rows = [(p, piece, keys[a:b].tobytes(), _pack(places[a:b]), False)
                    for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
            ids = np.zeros(table.num_rows, [("h", "<i8"), ("h2", "<i4"), ("n", "<i8")])
            ids["h"], ids["h2"], ids["n"] = table.column("text_hash"), table.column("text_hash2"), counts
            rows.append((piece % parts, piece, ids.tobytes(), np.packbits(repeated_here).tobytes(), True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.bool_()))],
                ["part", "piece", "key", "place", "header"])

    return run


def _shared_windows(group: pa.Table) -> pa.Table:
    """Places of the windows that more than one piece of text has sent to this partition."""
    header = group.column("header").to_numpy()
    sent = group.filter(pa.array(~header))
    out = group.filter(pa.array(header)).drop_columns(["part"])
    if not sent.num_rows:
        return out
    keys = [np.frombuffer(k.as_buffer(), np.uint64) for k in sent.column("key")]
    sizes = [len(k) for k in keys]
    joined = np.concatenate(keys)
    ranked = np.sort(joined)
    shared = ranked[1:][ranked[1:] == ranked[:-1]]
    if not len(shared):
        return out
    found = np.minimum(np.searchsorted(shared, joined), len(shared) - 1)
    hits = np.split(shared[found] == joined, np.cumsum(sizes)[:-1])
    rows = [(piece, b"", _pack(_unpack(place)[hit]), False)
            for piece, place, hit in zip(sent.column("piece").to_pylist(), sent.column("place").to_pylist(), hits) if hit.any()]
    if not rows:
        return out
    back = pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), out.schema)], out.schema.names)
    return pa.concat_tables([out, back.cast(out.schema)])


def _spans_of_piece(window: int):
    schema = pa.schema([("text_hash", pa.int64()), ("text_hash2", pa.int32()), ("spans", pa.binary())])

    def run(group: pa.Table) -> pa.Table:
        header = group.column("header").to_numpy()
        head = group.filter(pa.array(header)).slice(0, 1).to_pylist()[0]
        ids = np.frombuffer(head["key"], [("h", "<i8"), ("h2", "<i4"), ("n", "<i8")])
        total = int(ids["n"].sum())
        repeated = np.unpackbits(np.frombuffer(head["place"], np.uint8), count=total).astype(bool)
        for place in group.filter(pa.array(~header)).column("place").to_pylist():
            repeated[_unpack(place)] = True
        starts = np.flatnonzero(repeated)
        if not len(starts):
            return schema.empty_table()
        first_word = np.cumsum(ids["n"]) - ids["n"]
        row = np.searchsorted(first_word, starts, side="right") - 1
        opens = np.append(True, (starts[1:] > starts[:-1] + window) | (row[1:] != row[:-1]))
        at = np.flatnonzero(opens)
        row = row[at]
        spans = np.stack([starts[at], starts[np.append(at[1:], len(starts)) - 1] + window], 1) - first_word[row][:, None]
        rows, at = np.unique(row, return_index=True)
        return pa.Table.from_arrays(
            [pa.array(ids["h"][rows]), pa.array(ids["h2"][rows]),
             pa.array([s.astype("<i8").tobytes() for s in np.split(spans, at[1:])], pa.binary())], schema=schema)

    return run


def repeated_spans(docs: DataFrame, window: int = 35) -> DataFrame:
    """Word ranges of each distinct text that repeated windows cover.

    Returns ``text_hash``, ``text_hash2`` and ``spans``: pairs of little-endian
    64-bit word numbers, first included, last excluded. Texts without any are left
    out. ``docs`` must be read from stored files, as a task that runs again has to
    see its rows in the same order.
    """
    parts = 2 * partitions(docs)
    sent = docs.select(*text_key(F.col("text")), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(_send_windows(window, parts), _SENT)
    shared = sent.groupBy("part").applyInArrow(_shared_windows, "piece long, key binary, place binary, header boolean")
    spans = shared.groupBy("piece").applyInArrow(_spans_of_piece(window), _SPANS)
    return spans.groupBy("text_hash", "text_hash2").agg(F.first("spans").alias("spans"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    gap = np.zeros(256, bool)
    gap[list(SEPARATORS)] = True
    for table in chunks(batches, "text", CHUNK_BYTES):
        texts = table.column("text").to_pylist()
        total, removed = [], []
        for i, spans in enumerate(table.column("spans").to_pylist()):
            if spans is None:
                total.append(len(texts[i].encode().split()) if texts[i] else 0)
                removed.append(0)
                continue
            data, _ = text_bytes(pa.array([texts[i]]))
            first = ~gap[data]
            first[1:] &= gap[data[:-1]]
            starts = np.append(np.flatnonzero(first), len(data))
            ranges = np.frombuffer(spans, "<i8").reshape(-1, 2)
            keep, at = [], 0
            for a, b in ranges.tolist():
                keep.append(data[at:starts[a]].tobytes())
                at = starts[b]
            keep.append(data[at:].tobytes())
            texts[i] = b"".join(keep).decode()
            total.append(len(starts) - 1)
            removed.append(int((ranges[:, 1] - ranges[:, 0]).sum()))
        table = table.drop_columns(["spans"])
        table = table.set_column(table.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
        yield from table.append_column("n_words", pa.array(total, pa.int64())).append_column("n_removed", pa.array(removed, pa.int64())).to_batches()


def remove_repeated_spans(docs: DataFrame, window: int = 35) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, plus ``n_words`` and ``n_removed``.

    ``n_words`` counts the words before the cut. What stands between kept words
    stays as it was. A null text stays null and has no words; texts shorter than
    ``window`` words are never cut; input columns with the names of the two new
    ones are replaced. Repeated rows are copies of each other like any others.
    """
    docs = docs.drop("n_words", "n_removed", "spans", "text_hash", "text_hash2")
    keys = text_key(F.col("text"))
    spans = repeated_spans(docs, window).hint("shuffle_hash")
    joined = docs.select("*", *keys).join(spans, ["text_hash", "text_hash2"], "left").drop("text_hash", "text_hash2")
    schema = docs.select("*", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")).schema
    return joined.mapInArrow(_cut, schema)
