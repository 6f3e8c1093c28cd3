"""Documents scored by an n-gram model of the corpus itself, with stupid backoff.

The score of a word is the share of its n-gram among the occurrences of the context.
An n-gram found fewer than ``min_count`` times is not in the model; its word then gets
the score of the next shorter n-gram, lowered by a fixed factor.

The count tables are partitioned by hash and never meet in one place. A task breaks a
few megabytes of text into n-grams and sends each different one once, with its number,
to the partition that owns it. The totals come back for the same n-grams, are joined to
their places in the text and summed per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideflow.llm.tables import partitions, stored
from tideflow.llm.words import chunks, window_hashes, window_starts, word_hashes

CHUNK_BYTES = 12 << 20
BACKOFF = 0.4
_ROW = pa.schema([("part", pa.int32()), ("piece", pa.int64()), ("header", pa.bool_()), ("keys", pa.binary()), ("counts", pa.binary())])
_SENT = "part int, piece long, header boolean, keys binary, counts binary"
_DOCS = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64())])
_SUMS = pa.schema([*_DOCS, ("log_sum", pa.float64()), ("n_single", pa.int64())])


def _packed(data: bytes) -> bytes:
    """Counts and word numbers are mostly small, which this codec stores in far less than shuffle files do."""
    return zstandard.compress(data)


def _unpacked(data: pa.BinaryScalar | bytes) -> bytes:
    return zstandard.decompress(data if isinstance(data, bytes) else data.as_py())


def _packed_keys(keys: np.ndarray) -> bytes:
    """Ascending keys as gaps, stored byte by byte: the upper bytes are then runs of zeros."""
    return _packed(np.diff(keys, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpacked_keys(data: pa.BinaryScalar) -> np.ndarray:
    planes = np.frombuffer(_unpacked(data), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").ravel(), dtype=np.uint64)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ROW)], schema=_ROW)


def _grams(words: np.ndarray, counts: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams of 1 to ``order`` words in ascending order, their numbers, and per length and last word which one it is (or -1)."""
    keys, places = [], []
    for n in range(1, order + 1):
        inside = np.flatnonzero(window_starts(counts, n))
        keys.append(window_hashes(words, n)[inside])
        places.append(inside + (n - 1) * (len(words) + 1))
    distinct, which, found = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    gram = np.full(order * len(words), -1, np.int64)
    gram[np.concatenate(places)] = which
    return distinct, found, gram.reshape(order, len(words))


def _send_counts(order: int, parts: int):
    borders = np.array([(p << 64) // parts for p in range(parts)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for number, table in enumerate(chunks(batches, "text", CHUNK_BYTES)):
            words, counts = word_hashes(table.column("text"))
            distinct, found, _ = _grams(words, counts, order)
            cuts = np.append(np.searchsorted(distinct, borders), len(distinct))
            piece = task + number
            rows = [(p, piece, False, _packed_keys(distinct[a:b]), _packed(found[a:b].astype("<u4").tobytes()))
                    for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
            # The words travel as numbers into a vocabulary, which shuffle files compress well.
            vocabulary, spelled = np.unique(words, return_inverse=True)
            docs = pa.RecordBatch.from_arrays([table.column("doc_id").combine_chunks(), pa.array(counts, pa.int64())], schema=_DOCS)
            text = np.int64(len(vocabulary)).tobytes() + vocabulary.tobytes() + spelled.astype("<u4").tobytes()
            yield _rows([*rows, (piece % parts, piece, True, docs.serialize().to_pybytes(), _packed(text))])

    return run


def _total_counts(group: pa.Table) -> pa.Table:
    """Replaces the counts that pieces of text sent to one partition by their totals."""
    header = group.column("header").to_numpy()
    sent = group.filter(pa.array(~header))
    out = group.filter(pa.array(header))
    if not sent.num_rows:
        return out
    keys = [_unpacked_keys(k) for k in sent.column("keys")]
    _, which = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([np.frombuffer(_unpacked(c), "<u4") for c in sent.column("counts")])
    totals = np.bincount(which, counts)[which].astype("<u8")
    rows = zip(sent.column("part").to_pylist(), sent.column("piece").to_pylist(), np.split(totals, np.cumsum([len(k) for k in keys])[:-1]))
    return pa.concat_tables([out, pa.Table.from_batches([_rows([(part, piece, False, b"", _packed(total.tobytes())) for part, piece, total in rows])]).cast(out.schema)])


def _sum_documents(order: int, min_count: int):
    def run(group: pa.Table) -> pa.Table:
        header = group.column("header").to_numpy()
        head = group.filter(pa.array(header)).slice(0, 1).to_pylist()[0]
        docs = pa.ipc.read_record_batch(head["keys"], _DOCS)
        text = _unpacked(head["counts"])
        size = int(np.frombuffer(text, "<i8", 1)[0])
        words = np.frombuffer(text, "<u8", size, 8)[np.frombuffer(text, "<u4", offset=8 * (size + 1))]
        counts = docs.column("n_words").to_numpy()
        _, _, gram = _grams(words, counts, order)
        sent = group.filter(pa.array(~header))
        packed = sent.column("counts").to_pylist()
        totals = [np.frombuffer(_unpacked(packed[i]), "<u8") for i in np.argsort(sent.column("part").to_numpy())]
        logs = np.log(np.append(np.concatenate([np.zeros(0), *totals]), 1.0))
        score = logs[gram[0]]
        single = np.ones(len(words), bool)
        for n in range(1, order):
            known = (gram[n] >= 0) & (logs[gram[n]] >= np.log(min_count))
            context = np.append(0.0, logs[gram[n - 1][:-1]]) if len(words) else score
            score = np.where(known, logs[gram[n]] - context, np.where(gram[n] >= 0, score + np.log(BACKOFF), score))
            single &= ~known
        row = np.repeat(np.arange(len(counts)), counts)
        sums = np.bincount(row, score, len(counts)), np.bincount(row, single, len(counts)).astype(np.int64)
        return pa.Table.from_arrays([*docs.columns, *map(pa.array, sums)], schema=_SUMS)

    return run


def score_documents(docs: DataFrame, order: int = 2, min_count: int = 2) -> DataFrame:
    """doc_id, n_words and ``score``, the mean natural logarithm of the word scores.

    Words are split at ASCII white space, and n-grams don't cross documents. The first
    words of a text have shorter n-grams, without a penalty. A text without words has a
    null score; rows with a null id are scored too, repeated rows each. ``docs`` must be
    read from stored files, as a task that runs again has to see its rows in the same
    order.
    """
    parts = 2 * partitions(docs)
    sent = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(_send_counts(order, parts), _SENT)
    totals = sent.groupBy("part").applyInArrow(_total_counts, _SENT)
    sums = stored(totals.groupBy("piece").applyInArrow(_sum_documents(order, min_count), "doc_id long, n_words long, log_sum double, n_single long"), "language-model")
    # Words scored alone are a share of all words of the corpus.
    corpus = sums.agg(F.sum("n_words")).first()[0] or 1
    return sums.select("doc_id", "n_words", F.when(F.col("n_words") > 0, (F.col("log_sum") - F.col("n_single") * float(np.log(corpus))) / F.col("n_words")).alias("score"))
