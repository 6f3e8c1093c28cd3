"""Quality rules as a short-circuit cascade.

A document must pass every rule. A sample tells what each rule costs a document and
which share it rejects; rules then run in order of rejection per cost, each only on
the documents that all rules before it have passed. The order changes the time, never
the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideflow.llm.text_stats import count_bytes, repeated_neighbours, word_counts
from tideflow.llm.words import chunks, text_bytes, word_hashes

CHUNK_BYTES = 4 << 20
# Documents from which cost and rejection of the rules are estimated.
SAMPLE_ROWS = 2000


class Rule(NamedTuple):
    """``rejects`` maps the counts and the texts of some documents to one boolean each."""

    name: str
    rejects: Callable[[dict[str, np.ndarray], pa.Array], np.ndarray]


def _byte_share(wanted: bytes, most: float):
    table = np.zeros(256, bool)
    table[list(wanted)] = True

    def rejects(counts, texts):
        return count_bytes(*text_bytes(texts), table) > most * counts["word_chars"]

    return rejects


def _stutters(most: float):
    def rejects(counts, texts):
        return repeated_neighbours(*word_hashes(texts)) > most * counts["n_words"]

    return rejects


CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
RULES = (
    Rule("symbols", lambda c, _: c["n_symbols"] > 0.25 * c["n_words"]),
    Rule("repeated_lines", lambda c, _: 4 * c["n_dup_lines"] > np.maximum(c["n_words"] // 8, 12)),
    Rule("word_length", lambda c, _: (c["word_chars"] < 2 * c["n_words"]) | (c["word_chars"] > 20 * c["n_words"])),
    Rule("capitals", _byte_share(CAPITALS, 0.4)),
    Rule("exclamations", _byte_share(b"!", 0.05)),
    Rule("stutter", _stutters(0.3)),
)


def base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Too short, or made of repeated passages."""
    return (counts["n_words"] < 20) | (100 * counts["n_repeat_words"] > 30 * counts["n_words"])


def _measure(rules: tuple[Rule, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in chunks(batches, "text", CHUNK_BYTES):
            texts = table.column("text").combine_chunks()
            counts = word_counts(texts)
            open_ = ~base_failed(counts)
            counts, texts = {k: v[open_] for k, v in counts.items()}, texts.filter(pa.array(open_))
            if not len(texts):
                continue
            rows = []
            for i, rule in enumerate(rules):
                began = time.perf_counter()
                rejected = int(rule.rejects(counts, texts).sum())
                rows.append((i, time.perf_counter() - began, rejected))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["rule", "seconds", "rejected"])

    return run


def cascade_order(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> tuple[Rule, ...]:
    """``rules`` by rejections per second on a sample of ``docs``, best first."""
    measured = docs.select("text").limit(sample_rows).mapInArrow(_measure(rules), "rule long, seconds double, rejected long")
    sums = {r.rule: r for r in measured.groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect()}
    gain = {i: sums[i].rejected / max(sums[i].seconds, 1e-9) for i in sums}
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: -gain.get(i, 0)))


def _judge(rules: tuple[Rule, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in chunks(batches, "text", CHUNK_BYTES):
            texts = table.column("text").combine_chunks()
            counts = word_counts(texts)
            failed = base_failed(counts)
            open_ = np.flatnonzero(~failed)
            for rule in rules:
                if not len(open_):
                    break
                rejected = rule.rejects({k: v[open_] for k, v in counts.items()}, texts.take(pa.array(open_)))
                open_ = open_[~rejected]
            kept = np.zeros(len(failed), bool)
            kept[open_] = True
            for name, values in (*counts.items(), ("base_failed", failed), ("kept", kept)):
                table = table.append_column(name, pa.array(values))
            yield from table.to_batches()

    return run


ADDED = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"


def apply_quality_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` with the counts of each text and the verdict ``kept``.

    Null and empty texts have no words and fail. Columns of ``docs`` that bear the
    name of an added one are replaced; repeated rows are judged alike.
    """
    ordered = cascade_order(docs, rules, sample_rows)
    docs = docs.drop(*(column.split()[0] for column in ADDED.split(", ")))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(_judge(ordered), f"{fields}, {ADDED}")
