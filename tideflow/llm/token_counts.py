"""Token counts that follow edits without encoding the whole text again.

A document is kept as a tree over segments of its text, cut where pre-tokens can't
cross. Each leaf has the tokens of its segment and each node the sum of its two
children. An edit encodes only the segments it touches, and a neighbour where it
removed the cut between them; then the sums above them are updated.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from tideflow.llm.tokens import coder, default_ranks
from tideflow.llm.words import chunks

CHUNK_BYTES = 4 << 20
# Characters of a segment, at least.
SEGMENT = 512

Edit = tuple[int, int, str]  # start, end and the new text between them


def _cut_between(left: str, right: str) -> bool:
    """Whether the texts encode to the same tokens apart and together."""
    return right[0] == " " and not left[-1].isspace()


def segments_of(text: str) -> list[str]:
    """``text`` in parts of SEGMENT characters or more that encode alone."""
    out, at = [], 0
    while at < len(text):
        end = text.find(" ", at + SEGMENT)
        while end > 0 and text[end - 1].isspace():
            end = text.find(" ", end + 1)
        end = end if end > 0 else len(text)
        out.append(text[at:end])
        at = end
    return out


class TokenTree:
    """The segments of one text and the sums of their tokens."""

    def __init__(self, segments: list[str], tokens: list[int]):
        self.segments = segments or [""]
        self._leaves = 1 << (len(self.segments) - 1).bit_length()
        self._sums = [0] * self._leaves + (tokens or [0])
        self._sums += [0] * (2 * self._leaves - len(self._sums))
        for node in range(self._leaves - 1, 0, -1):
            self._sums[node] = self._sums[2 * node] + self._sums[2 * node + 1]

    @property
    def total(self) -> int:
        return self._sums[1]

    @property
    def tokens(self) -> list[int]:
        return self._sums[self._leaves:self._leaves + len(self.segments)]

    def _neighbour(self, leaf: int, step: int) -> int | None:
        leaf += step
        while 0 <= leaf < len(self.segments):
            if self.segments[leaf]:
                return leaf
            leaf += step
        return None

    def apply(self, edits: list[Edit], count: Callable[[str], int]) -> int:
        """Make edits, which name places of the text as it is and don't overlap; returns the characters encoded."""
        starts = [0, *accumulate(map(len, self.segments))][:-1]
        changed = set()
        for start, end, new in sorted(edits, reverse=True):  # from the back, so that earlier places stay
            first = max(bisect_right(starts, start) - 1, 0)
            last = max(bisect_left(starts, end) - 1, first)
            text = self.segments[first][:start - starts[first]] + new + self.segments[last][end - starts[last]:]
            self.segments[first:last + 1] = [text] + [""] * (last - first)
            changed.update(range(first, last + 1))
        for leaf in sorted(changed):
            while self.segments[leaf]:
                before, after = self._neighbour(leaf, -1), self._neighbour(leaf, 1)
                if before is not None and not _cut_between(self.segments[before], self.segments[leaf]):
                    left, right = before, leaf
                elif after is not None and not _cut_between(self.segments[leaf], self.segments[after]):
                    left, right = leaf, after
                else:
                    break
                self.segments[left] += self.segments[right]
                self.segments[right] = ""
                changed |= {left, right}
                leaf = left
        for leaf in changed:
            node = self._leaves + leaf
            difference = count(self.segments[leaf]) - self._sums[node]
            while node:
                self._sums[node] += difference
                node //= 2
        return sum(len(self.segments[leaf]) for leaf in changed)


def token_trees(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """``docs`` with ``segments`` (their lengths) and ``tokens`` (of each segment), the leaves of each text's tree.

    Null and empty texts have no leaves. Input columns of these names are replaced.
    ``ranks`` is the tokenizer's rank file, by default the byte-level one in TOKENIZER_DIR.
    """
    ranks = ranks or default_ranks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = coder(ranks).count
        for table in chunks(batches, "text", CHUNK_BYTES):
            parts = [segments_of(text) if text else [] for text in table.column("text").to_pylist()]
            yield from (table.append_column("segments", pa.array([list(map(len, p)) for p in parts], pa.list_(pa.int32())))
                        .append_column("tokens", pa.array([list(map(count, p)) for p in parts], pa.list_(pa.int32()))).to_batches())

    docs = docs.drop("segments", "tokens")
    return docs.mapInArrow(run, f"{_fields(docs)}, segments array<int>, tokens array<int>")


def _fields(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def redact(trees: DataFrame, patterns: dict[str, str], ranks: str | None = None) -> DataFrame:
    """Replace what regular expressions find in ``text`` and bring the token trees up to date.

    ``patterns`` maps expressions to replacements; of finds that overlap the first counts.
    Adds ``n_edits``, ``n_before`` and ``n_after`` (tokens) and ``n_encoded``, the
    characters that had to be encoded again. Null texts stay null.
    """
    ranks = ranks or default_ranks()
    search = re.compile("|".join(f"({pattern})" for pattern in patterns))
    new = list(patterns.values())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = coder(ranks).count
        for table in chunks(batches, "text", CHUNK_BYTES):
            texts, lengths, tokens = (table.column(c).to_pylist() for c in ("text", "segments", "tokens"))
            sums = []
            for i, text in enumerate(texts):
                edits = [(m.start(), m.end(), new[m.lastindex - 1]) for m in search.finditer(text)] if text else []
                before, encoded = sum(tokens[i] or ()), 0
                if edits:
                    ends = list(accumulate(lengths[i]))
                    tree = TokenTree([text[a:b] for a, b in zip([0, *ends], ends)], tokens[i])
                    encoded = tree.apply(edits, count)
                    texts[i], lengths[i], tokens[i] = "".join(tree.segments), list(map(len, tree.segments)), tree.tokens
                sums.append((len(edits), before, sum(tokens[i] or ()), encoded))
            for name, values in (("text", texts), ("segments", lengths), ("tokens", tokens)):
                at = table.schema.get_field_index(name)
                table = table.set_column(at, name, pa.array(values, table.schema.field(at).type))
            for name, values in zip(("n_edits", "n_before", "n_after", "n_encoded"), zip(*sums)):
                table = table.append_column(name, pa.array(values, pa.int64()))
            yield from table.to_batches()

    trees = trees.drop("n_edits", "n_before", "n_after", "n_encoded")
    return trees.mapInArrow(run, f"{_fields(trees)}, n_edits long, n_before long, n_after long, n_encoded long")
