"""Documents linked by the Jaccard similarity of their word shingles, and their groups.

Equal sets are one class from the start. The other links come from index lists: each
list holds the classes that agree in some smallest hashes, so that sets of at least the
wanted similarity meet in a list with a chance that misses fewer than one pair in ten
million, while sets that only share a common passage rarely meet.

A list is never compared pair by pair. A few of its sets, the pivots, are compared with
the others, and then most of the rest needs no comparison:

* sets of one list that are already in one group need none at all, so only those outside
  the list's largest group become pivots;
* members that no open set of another group has can't be part of a new link, which leaves
  most copies edited beyond the limit without a possible partner; sizes rule out others;
* members that only a few open sets have lead straight to the pairs that share them. Those
  pairs are compared, so any other link must do without such members.

Pivots grow sixteenfold from round to round, so a list is done after few rounds whatever it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideflow.llm.tables import row_key, stored
from tideflow.llm.words import chunks, mix, window_hashes, window_starts, word_hashes

CHUNK_BYTES = 4 << 20
# Lists per set and smallest hashes that must agree in one: misses (1 - 0.8 ** 3) ** 24 = 3e-8 of links at 0.8.
LISTS, HASHES = 24, 3
_SEEDS = mix(np.arange(1, LISTS * HASHES + 1, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407)) | np.uint64(1)
# How many times more pivots each round takes: more rounds cost more jobs, fewer find fewer answers to reuse.
GROWTH = 16
# Open sets that may have a member for it to lead to pairs: each brings at most so many partners.
FEW = 16
PAIR = ("kind_a", "kind_b", "root_a", "root_b")
# Members hashed at a time, which bounds the scratch table of a very long text.
BLOCK = 1 << 13


def lower_case(texts: pa.Array) -> pa.Array:
    """A to Z lower-cased, everything else as it is."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    _, offsets, data = texts.buffers()
    if data is None:
        return texts
    letters = np.frombuffer(data, np.uint8).copy()
    letters[(letters >= 65) & (letters <= 90)] += 32
    return pa.StringArray.from_buffers(len(texts), offsets, pa.py_buffer(letters), texts.buffers()[0], texts.null_count, texts.offset)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the ``size``-word shingles of each text; a shorter text is one shingle."""
    words, counts = word_hashes(lower_case(texts))
    hashes, inside = window_hashes(words, size), window_starts(counts, size)
    sets, at = [], 0
    for n in counts.tolist():
        if n >= size:
            sets.append(np.unique(hashes[at:at + n - size + 1]))
        else:
            sets.append(window_hashes(words[at:at + n], n) if n else np.zeros(0, np.uint64))
        at += n
    assert inside.sum() == np.maximum(counts - size + 1, 0).sum()
    return sets


def _list_keys(members: np.ndarray) -> np.ndarray:
    """The index lists of one set."""
    blocks = [(members[at:at + BLOCK, None] * _SEEDS).min(0) for at in range(0, len(members), BLOCK)]
    lowest = np.min(blocks, 0).reshape(LISTS, HASHES)
    key = np.arange(1, LISTS + 1, dtype=np.uint64)
    for column in lowest.T:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) ^ column)
    return key


def _index(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in chunks(batches, "text", CHUNK_BYTES):
            sets = shingle_sets(table.column("text"), size)
            kind = [int(np.bitwise_xor.reduce(mix(s + np.uint64(7))) ^ mix(s).sum()) - (1 << 63) if len(s) else None for s in sets]
            out = table.drop_columns(["text"])
            for name, values, type_ in (
                    ("n_shingles", [len(s) for s in sets], pa.int64()), ("kind", kind, pa.int64()),
                    ("lists", [_list_keys(s).view(np.int64) if len(s) else [] for s in sets], pa.list_(pa.int64()))):
                out = out.append_column(name, pa.array(values, type_))
            yield from out.to_batches()

    return run


def _members(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in chunks(batches, "text", CHUNK_BYTES):
            sets = [s.view(np.int64) for s in shingle_sets(table.column("text"), size)]
            yield from table.select(["kind"]).append_column("members", pa.array(sets, pa.list_(pa.int64()))).to_batches()

    return run


def groups_of(links: DataFrame, job: str) -> DataFrame:
    """The smallest node that each node in ``links`` (a, b) reaches, as (kind, root)."""
    both = stored(links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), job)
    roots = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")).select(F.col("a").alias("kind"), "root")
    while True:
        roots = stored(roots, job)
        near = both.join(roots, both.b == roots.kind).groupBy(F.col("a").alias("kind")).agg(F.min("root").alias("near"))
        step = roots.join(near, "kind").select("kind", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        jump = roots.select(F.col("kind").alias("root"), F.col("root").alias("next"))
        step = stored(step.join(jump, "root").select("kind", "old", F.least("root", "next").alias("root")), job)
        if step.where("root <> old").isEmpty():
            return step.select("kind", "root")
        roots = step.select("kind", "root")


def _merged(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` (kind, root) after ``links`` (a, b) between whole groups, each named by its root."""
    moved = groups_of(links, "set-links").select(F.col("kind").alias("root"), F.col("root").alias("next"))
    return stored(roots.join(moved, "root", "left").select("kind", F.coalesce("next", "root").alias("root")), "set-groups")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The groups (a, b) of those pairs (kind_a, kind_b, root_a, root_b) that are linked."""
    a = sets.select(F.col("kind").alias("kind_a"), F.col("members").alias("_a"))
    b = sets.select(F.col("kind").alias("kind_b"), F.col("members").alias("_b"))
    shared = F.size(F.array_intersect("_a", "_b"))
    compared = pairs.join(b, "kind_b").join(a, "kind_a").select("root_a", "root_b", shared.alias("shared"), (F.size("_a") + F.size("_b")).alias("both"))
    return compared.where(100 * F.col("shared") >= percent * (F.col("both") - F.col("shared"))).select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))


def _may_link(common: tuple[str, str], size: tuple[str, str], percent: int) -> Column:
    """Whether two sets can be linked, by their sizes and how many members each can share."""
    shared = F.least(*common, *size)
    return 100 * shared >= percent * (F.col(size[0]) + F.col(size[1]) - shared)


def _common(open_: DataFrame, sets: DataFrame) -> DataFrame:
    """How many members of each open set at least one other open set has too, as (kind, common)."""
    members = sets.join(open_.select("kind").distinct(), "kind", "left_semi").select("kind", F.explode("members").alias("member"))
    alone = members.groupBy("member").agg(F.count("*").alias("n"), F.min("kind").alias("kind")).where("n = 1").groupBy("kind").agg(F.count("*").alias("alone"))
    return open_.select("kind", "size").distinct().join(alone, "kind", "left").select("kind", (F.col("size") - F.coalesce("alone", F.lit(0))).alias("common"))


def _common_between_groups(open_: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """What open sets share with other groups.

    Returns how many members of each set more than ``FEW`` open sets have, as (kind,
    common), and the pairs that share a rarer one and may be linked.
    """
    members = sets.join(open_.select("kind", "size", "root").distinct(), "kind").select("kind", "size", "root", F.explode("members").alias("member"))
    holders = members.groupBy("member").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    shared = stored(members.join(holders.select("member", "n"), "member"), "set-shared")
    counts = shared.groupBy("kind").agg(F.count("*").alias("any"), F.count_if(F.col("n") > FEW).alias("common"))
    rare = shared.where(F.col("n") <= FEW).join(counts, "kind").where(100 * F.col("any") >= percent * F.col("size"))
    a, b = (rare.select("member", *(F.col(c).alias(f"{c}_{side}") for c in ("kind", "size", "root", "any"))) for side in "ab")
    pairs = a.join(b, "member").where((F.col("kind_a") < F.col("kind_b")) & (F.col("root_a") != F.col("root_b")) & _may_link(("any_a", "any_b"), ("size_a", "size_b"), percent))
    return counts.select("kind", "common"), pairs.select(*PAIR)


def _with_partners(open_: DataFrame, percent: int) -> DataFrame:
    """The entries of ``open_`` that may have a partner in their list, with the list's largest group as ``main``."""
    open_ = open_.where(100 * F.col("common") >= percent * F.col("size"))
    # A partner of this set has at most so many members: percent * (size + partner - common) <= 100 * common.
    partner = F.col("common") * (100 + percent) / percent - F.col("size")
    low = open_.groupBy("list").agg(F.min("size").alias("smallest"))
    open_ = open_.join(low, "list").where(F.col("smallest") <= partner + 1e-6).drop("smallest")
    return open_.join(_mixed(open_), "list")


def _mixed(open_: DataFrame) -> DataFrame:
    """The lists that hold more than one group, and the largest group of each, as (list, main)."""
    groups = open_.groupBy("list", "root").agg(F.count("*").alias("n"))
    return groups.groupBy("list").agg(F.max(F.struct("n", "root")).alias("main"), F.count("*").alias("groups")).where("groups > 1").select("list", F.col("main.root").alias("main"))


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate group of each row of ``docs``.

    Two documents are linked when their sets share at least ``percent`` of their union.
    Returns doc_id, n_shingles, component_id (the smallest ``doc_id`` that links reach),
    ``component`` (a number of the group, null for a text without words, which has no
    links) and the row's hashes. Rows with a null id take part; their component_id is
    that of what they link to, null if nothing there has an id. Repeated rows are linked
    like any copies.
    """
    read = docs.select("doc_id", "text", *row_key()).mapInArrow(
        _index(size), "doc_id long, row_hash long, row_hash2 int, n_shingles long, kind long, lists array<long>")
    rows = stored(read, "shingle-sets")
    kinds = stored(rows.where("kind is not null").groupBy("kind").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("lists").alias("lists"), F.min(F.struct("row_hash", "row_hash2")).alias("row")), "set-classes")
    entries = kinds.select(F.explode("lists").alias("list"), "kind", "size")
    full = stored(entries.groupBy("list").agg(F.count("*").alias("n")).where("n > 1"), "set-list-sizes")
    # The original among edited copies meets more sets than they do, and as a pivot it links them all at once.
    central = entries.join(full, "list").groupBy("kind").agg(F.sum("n").alias("met"))
    open_ = stored(entries.join(full, "list").join(central, "kind").select("list", "kind", "met", "size", F.col("kind").alias("root")), "set-lists")
    # Only sets that meet others are needed whole; one document of each class gives them.
    met = kinds.join(open_.select("kind").distinct(), "kind", "left_semi").select("kind", "row.*")
    sets = docs.select("text", *row_key()).join(met.hint("shuffle_hash"), ["row_hash", "row_hash2"]).select("kind", "text").mapInArrow(_members(size), "kind long, members array<long>")
    sets = stored(sets.groupBy("kind").agg(F.first("members").alias("members")), "set-members")
    roots = kinds.select("kind", F.col("kind").alias("root"))
    # At first every set is a group of its own, and any may be a pivot.
    open_ = stored(_with_partners(open_.join(_common(open_, sets), "kind"), percent).withColumn("main", F.lit(None).cast("long")), "set-lists")
    rare, pivots = None, 1
    while not open_.isEmpty() or rare is not None and not rare.isEmpty():
        slot = F.pmod(F.xxhash64("kind", "list"), F.lit(pivots))
        outside = open_.where(~F.col("root").eqNullSafe(F.col("main")))
        chosen = outside.groupBy("list", slot.alias("slot")).agg(F.max(F.struct("met", "kind", "size", "common", "root")).alias("p"))
        chosen = stored(chosen.select("list", *(F.col(f"p.{c}").alias(f"pivot_{c}") for c in ("kind", "size", "common", "root"))), "set-pivots")
        met = open_.join(chosen, "list").where((F.col("root") != F.col("pivot_root")) & _may_link(("common", "pivot_common"), ("size", "pivot_size"), percent))
        # In the order of their kinds, so that a pair that meets in several lists is compared once.
        first = F.col("kind") < F.col("pivot_kind")
        pairs = met.select(*(F.when(first, x).otherwise(F.col(y)).alias(name) for name, x, y in zip(
            PAIR, map(F.col, ("kind", "pivot_kind", "root", "pivot_root")), ("pivot_kind", "kind", "pivot_root", "root"))))
        links = stored(_linked((pairs if rare is None else pairs.unionAll(rare)).distinct(), sets, percent), "set-answers")
        # Only groups that this round links are merged; the others keep their roots.
        if not links.isEmpty():
            roots = _merged(roots, links)
        # Pivots are done with their lists, and so is every list whose other members are all in one group.
        rest = open_.select("list", "kind", "met", "size").join(chosen.select("list", F.col("pivot_kind").alias("kind")), ["list", "kind"], "left_anti").join(roots, "kind")
        rest = stored(rest.join(_mixed(rest), "list", "left_semi"), "set-rest")
        common, rare = _common_between_groups(rest, sets, percent)
        open_ = stored(_with_partners(rest.join(common, "kind"), percent), "set-lists")
        pivots *= GROWTH
    lowest = kinds.join(roots, "kind").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = roots.join(lowest, "root").select("kind", F.col("root").alias("component"), "component_id")
    return rows.select("doc_id", "n_shingles", "kind", "row_hash", "row_hash2").join(found, "kind", "left").select(
        "doc_id", "n_shingles", F.when(F.col("kind").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"), "component", "row_hash", "row_hash2")


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that of the smallest ``doc_id``.

    Texts without words all stay, repeated rows of them once. A group whose ids are all
    null keeps one row too.
    """
    groups = similar_groups(docs, size, percent)
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "row_hash", "row_hash2")
    best = groups.groupBy(F.coalesce("component", "row_hash").alias("component")).agg(F.min(rank).alias("best")).select("best.row_hash", "best.row_hash2")
    rows = docs.select(F.struct("*").alias("row"), *row_key())
    return rows.join(best, ["row_hash", "row_hash2"], "left_semi").dropDuplicates(["row_hash", "row_hash2"]).select("row.*")
