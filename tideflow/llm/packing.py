"""Best-fit packing of tokenized documents into training sequences of fixed length.

Documents longer than a sequence are cut: the first piece takes the remainder, the
others fill whole sequences. The rest is best fit in bulk: pieces and gaps are kept
in order of size, and a sweep from the longest pieces down gives all pieces of one
size at once to their successors among the gaps, the smallest gaps that hold them.
Ranks settle which piece takes which gap, the gaps shrink, and the sweep goes on.

Pieces of one size are alike, so the sweep needs only the number of pieces of each
size (at most ``length`` numbers, whatever the input) and yields runs of ranks. The
rows stay distributed: Spark ranks them within their size and joins them to the runs.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideflow.llm.tables import stored
from tideflow.llm.tokens import coder, default_ranks
from tideflow.llm.words import chunks

CHUNK_BYTES = 4 << 20
_PIECES = "doc_id long, piece int, start long, length long, ids binary, task int, place long"


def _cut_pieces(ranks: str, length: int, end_id: int):
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = coder(ranks).encode
        task = TaskContext.get().partitionId()
        seen = [0] * (length + 1)
        for table in chunks(batches, "text", CHUNK_BYTES):
            rows = []
            for doc_id, text in zip(table.column("doc_id").to_pylist(), table.column("text").to_pylist()):
                ids = encode(text) + end if text else end
                total = len(ids) // 4
                size = total % length or length
                start = 0
                for piece in range(-(-total // length)):
                    rows.append((doc_id, piece, start, size, ids[4 * start:4 * (start + size)], task, seen[size]))
                    seen[size] += 1
                    start, size = start + size, length
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             ["doc_id", "piece", "start", "length", "ids", "task", "place"])

    return run


def best_fit_runs(counts: dict[int, int], length: int) -> list[tuple[int, int, int, int]]:
    """Sweep piece sizes from ``length`` down over the gaps, smallest sufficient gap first.

    ``counts`` has the pieces of each size. Returns runs (size, first rank, first
    sequence, offset): consecutive ranks of a size go to consecutive sequences.
    """
    gaps: list[int] = []  # sizes of open gaps, ascending
    open_at: dict[int, list[tuple[int, int]]] = {}  # gap size -> runs of (first sequence, number)
    sequences = 0
    runs = []

    def leave(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in open_at:
                insort(gaps, gap)
            open_at.setdefault(gap, []).append((first, number))

    for size in sorted(counts, reverse=True):
        rank, left = 0, counts[size]
        while left:
            at = bisect_left(gaps, size)
            if at < len(gaps):
                gap = gaps[at]
                first, number = open_at[gap].pop()
                if not open_at[gap]:
                    del open_at[gap], gaps[at]
            else:
                gap, first, number = length, sequences, -(-left // (length // size))
                sequences += number
            each = min(gap // size, left)  # a gap takes pieces of this size until none fits
            used = min(number, left // each)
            for k in range(each):
                runs.append((size, rank, first, length - gap + k * size))
                rank += used
            left -= used * each
            leave(gap - each * size, first, used)
            leave(gap, first + used, number - used)
    return runs


def pack_documents(docs: DataFrame, length: int = 1024, end_id: int = 2, ranks: str | None = None) -> DataFrame:
    """Token pieces of all documents and their places in sequences of at most ``length`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns doc_id,
    piece, start, length, ids (packed little-endian 32-bit numbers), sequence_id and
    offset. A null or empty text is the end token alone. Repeated rows are packed each
    for itself. ``ranks`` is the tokenizer's rank file, by default the byte-level one
    in TOKENIZER_DIR.
    """
    pieces = stored(
        docs.select("doc_id", "text").mapInArrow(_cut_pieces(ranks or default_ranks(), length, end_id), _PIECES), "packing")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first_rank = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_rank"))
    counts = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = docs.sparkSession.createDataFrame(best_fit_runs(counts, length), "length long, first long, sequence long, offset long")
    runs = runs.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("first", "sequence", "offset"))).alias("runs"))
    ranked = first_rank.join(F.broadcast(runs), "length")  # one row per piece size
    run = F.element_at(F.filter("runs", lambda r: r.first <= F.col("rank")), -1)
    return (
        pieces.join(ranked, ["length", "task"])
        .withColumn("rank", F.col("first_rank") + F.col("place"))
        .withColumn("run", run)
        .select("doc_id", "piece", "start", "length", "ids",
                (F.col("run.sequence") + F.col("rank") - F.col("run.first")).alias("sequence_id"), F.col("run.offset").alias("offset"))
    )
