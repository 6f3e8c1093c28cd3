"""Vector codes, hard negatives and web archives against plain loops over small made-up rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tideflow.llm import queries
from tideflow.llm.hard_negatives import exact_scores, mine_hard_negatives
from tideflow.llm.vector_codes import compress_vectors, search, search_again
from tideflow.llm.web_archives import archive_pages, read_archives, split_members, write_archives

VECTORS = "vec_id long, embedding array<float>, label int, vector string, near int, anchor string"
PAGES = "page_id long, url string, html string, payload string, sha1 string, refers_to string"


def _made_up_vectors() -> list[tuple]:
    """Clustered vectors with copies, ties, and rows without a usable vector."""
    rnd = random.Random(3)
    centres = [[rnd.uniform(-1, 1) for _ in range(8)] for _ in range(4)]
    rows = [(i, [c + rnd.gauss(0, 0.2) for c in centres[i % 4]], (i // 4) % 3, "clash", 1, "clash") for i in range(120)]
    rows += [(200 + i, rows[5][1], i % 3, None, None, None) for i in range(40)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.5] * 7 + [None], [0.5] * 7 + [nan], [0.5] * 7 + [-inf], [0.5] * 16]
    return rows + [(300 + i, v, 1, None, None, None) for i, v in enumerate(odd)] + [(400, rows[1][1], None, None, None, None)]


ROWS = _made_up_vectors()
WHOLE = {r[0]: np.floor(np.array(r[1], np.float32).astype(np.float64) * 256).astype(np.int64) for r in ROWS if r[0] < 300 or r[0] == 400}


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(ROWS, VECTORS).repartition(3).cache()


@pytest.mark.parametrize("rounds", [0, 1, 2, 5])
def test_codes_are_those_of_plain_k_means(vectors, rounds):
    ids = sorted(WHOLE)
    cut = np.stack([WHOLE[i] for i in ids]).reshape(len(ids), 4, 2)
    books = cut[:20].transpose(1, 0, 2).copy()
    closest = lambda: np.stack([((cut[:, p, None] - books[p]) ** 2).sum(-1).argmin(1) for p in range(4)], 1)
    for _ in range(rounds):
        chosen = closest()
        for p, entry in {(p, e) for row in chosen for p, e in enumerate(row)}:
            mine = cut[chosen[:, p] == entry, p]
            books[p, entry] = mine.sum(0) // len(mine)
    chosen = closest()
    error = ((cut - books[np.arange(4), chosen]) ** 2).sum((1, 2))
    codes, got_books = compress_vectors(vectors, parts=4, entries=20, rounds=rounds)
    assert np.array_equal(got_books, books)
    assert {r.vec_id: (list(r.code), r.error) for r in codes.collect()} == {i: (chosen[n].tolist(), error[n]) for n, i in enumerate(ids)}


def test_bounds_never_hide_a_closer_entry():
    rnd = np.random.default_rng(5)
    points, entries = rnd.integers(-300, 300, (500, 4)), rnd.integers(-300, 300, (64, 4))
    for width in (1, 3, 64):
        near, low = search(points, entries, width)
        old = entries
        for step in (0, 1, 10, 200):
            new = old + rnd.integers(-step, step + 1, old.shape)
            near, low, _ = search_again(points, new, np.sqrt(((new - old) ** 2).sum(1)), near, low)
            far = ((points[:, None] - new) ** 2).sum(-1)
            assert np.array_equal(near[:, 0], far.argmin(1))
            old = new


def test_codes_of_empty_and_uncuttable_tables(vectors):
    for rows, parts in ((vectors.where("false"), 4), (vectors, 3)):
        codes, books = compress_vectors(rows, parts=parts)
        assert codes.count() == 0 and books.size == 0


def test_residue_products_are_exact():
    rnd = np.random.default_rng(1)
    for length, size in ((1, 2**20), (64, 300), (64, 2**20), (1500, 2**20)):
        rows, anchors = rnd.integers(-size, size + 1, (30, length)), rnd.integers(-size, size + 1, (20, length))
        rows[0], anchors[0] = size, -size
        assert np.array_equal(exact_scores(rows, anchors), rows @ anchors.T)


def _expected_negatives(rows) -> list[tuple]:
    out = []
    for anchor, label in rows:
        if anchor % 10:
            continue
        score = {i: int(WHOLE[i] @ WHOLE[anchor]) for i, _ in rows}
        ordered = sorted(rows, key=lambda r: (-score[r[0]], r[0]))
        for positive in [i for i, l in ordered if l == label and i != anchor][:5]:
            fits = [i for i, l in ordered if l != label and 50 * score[positive] <= 100 * score[i] <= 95 * score[positive]]
            out += [(anchor, positive, n + 1, i, score[positive], score[i]) for n, i in enumerate(fits[:3])]
    return sorted(out)


@pytest.mark.parametrize("per_pass", [4, 1000])
def test_hard_negatives(vectors, per_pass):
    expected = _expected_negatives([(r[0], r[2]) for r in ROWS if r[0] in WHOLE and r[2] is not None])
    got = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, anchors_per_pass=per_pass)
    assert len(expected) > 50 and sorted(map(tuple, got.collect())) == expected


def test_no_anchors_and_no_rows(vectors):
    assert mine_hard_negatives(vectors, F.lit(False)).count() == 0
    assert mine_hard_negatives(vectors.where("false"), F.lit(True)).count() == 0


# Made-up pages: copies, empty and null ones, payloads that look like record ends, and a url with a line break.
HTML = ["<p>one</p>", "<p>two</p>", "<p>one</p>", None, "", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n", "é" * 300_000, "<p>one</p>"]
PAGE_ROWS = [(10 - i, f"http://a.example/{i}", h, "clash", "clash", "clash") for i, h in enumerate(HTML)] + [
    (None, None, "<p>two</p>", None, None, None), (None, "http://b.example/\r\nX: y", "<p>alone</p>", None, None, None)]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(PAGE_ROWS, PAGES).repartition(3).cache()


@pytest.mark.parametrize("least", [0, 11])
def test_pages_come_back_from_archives(pages, least):
    payloads = [(r[0], (r[2] or "").encode()) for r in PAGE_ROWS]
    expected = []
    for page, payload in payloads:
        first = min((i for i, p in payloads if p == payload and i is not None), default=page)
        revisit = first != page and len(payload) >= least
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page, None if revisit else payload, len(payload), digest, "revisit" if revisit else "response", first if revisit else None))
    got = archive_pages(pages, least).select("page_id", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert sorted(((r[0], r[1] and bytes(r[1]) if r[1] != b"" else b"", *r[2:]) for r in got), key=str) == sorted(expected, key=str)


def test_every_record_has_a_member_of_its_own(pages):
    whole = write_archives(pages, date="2026-03-01T00:00:00Z", max_bytes=400)
    index = split_members(whole)
    before = b"".join(sorted(gzip.open(r.archive).read() for r in whole.collect()))
    places = index.orderBy("archive", "offset").collect()
    assert len(places) == len(PAGE_ROWS) and whole.count() > 3
    files = {r.archive: open(r.archive, "rb").read() for r in places}
    for r in places:
        record = gzip.decompress(files[r.archive][r.offset:r.offset + r.length])
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n") and r.record_id.encode() in record
    assert b"".join(sorted(gzip.decompress(f) for f in files.values())) == before
    # Archives that already have a member per record stay as they are.
    assert read_archives(split_members(index.select("archive").distinct())).count() == len(PAGE_ROWS)


def test_no_pages_make_no_archive(pages):
    assert archive_pages(pages.where("false")).count() == 0


def test_columns_of_the_vector_and_archive_jobs(spark, tmp_path):
    spark.createDataFrame(ROWS, VECTORS).select("vec_id", F.concat("embedding", "embedding").alias("embedding"), "label").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = queries.vector_codes(spark, str(tmp_path)).collect()
    labels = {r[0]: r[2] for r in ROWS}
    total = {}
    for r in got:
        total[labels[r.vec_id]] = total.get(labels[r.vec_id], 0) + r.error
    assert len(got) == len(WHOLE) and None in total
    assert all(r.label_error == total[labels[r.vec_id]] and len(r.code) == 32 and len(r.codebooks_sha256) == 64 for r in got)
    spark.createDataFrame(PAGE_ROWS, PAGES).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.archived_pages(spark, str(tmp_path)).where("record_type = 'revisit'").count() == 4
