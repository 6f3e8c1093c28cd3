"""The registered text jobs and the stages of the corpus pipeline, against plain Python on small tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from tideflow.llm import queries

SPACES = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _made_up_tables() -> dict[str, tuple[list[tuple], str]]:
    """Random words: clean texts, copies, shared passages, benchmark passages, null and empty texts, a null id."""
    rnd = random.Random(3)
    words = lambda n: " ".join("".join(rnd.choice("abcdefgé") for _ in range(rnd.randint(2, 7))) for _ in range(n))
    texts = [f"{words(rnd.choice([5, 40, 90]))}\n{words(30)}" for _ in range(30)]
    passage, question, short = words(50), words(20), words(4)
    texts += [f"{words(60)} {passage}\t{words(9)}" for _ in range(3)] + [texts[1], texts[1], texts[2] + " end"]
    # Only ASCII letters have a case here.
    loud = re.sub("[a-z]", lambda m: m[0].upper(), question)
    texts += [f"{words(40)} {loud}, {words(5)}", f"{words(900)} {question}", f"{words(8)} {short} {words(8)}"]
    texts += [None, "", " \n", "one", "again and " * 60, words(3000), "<|endoftext|> # $5 | a\n\na\n a"]
    docs = [(i, text, "en", "made up", len(text or "")) for i, text in enumerate(texts)]
    urls = ["http://A.example.ORG/es/x?q", "https://www.example.org/en/12", "ftp://shop.com/fr/#a", "http://shop.com/de/", "none", None, "x://y.net/z"]
    return {
        "documents": (docs + [(None, texts[0], None, None, None)], "doc_id long, text string, lang string, source string, n_chars long"),
        "benchmark": ([("q1", question), ("q2", f"{question} more"), ("s", short), ("n", None), ("e", " ")], "item_id string, text string"),
        "labels": ([(i, int(i % 7 > 0), 0) for i in range(30)], "doc_id long, quality int, toxic int"),
        "pages": ([(i, url, f"<article><p>Text &amp; {i}é</article>") for i, url in enumerate(urls)], "page_id long, url string, html string"),
    }


TABLES = _made_up_tables()
TEXTS = {i: text or "" for i, text, *_ in TABLES["documents"][0]}


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    for name, (rows, schema) in TABLES.items():
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.fixture(scope="module")
def documents(spark, tables_dir):
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def _by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def test_packed_sequences_hold_the_ids_of_the_tokenizer(spark, tables_dir):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    pieces, places = defaultdict(list), defaultdict(list)
    for row in queries.packed_sequences(spark, tables_dir).collect():
        pieces[row.doc_id].append(row)
        places[row.sequence_id].append((row.offset, row.length))
    assert set(pieces) == set(TEXTS)
    for doc, rows in pieces.items():
        ids = np.array([*tokenizer.encode(TEXTS[doc], add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for n, row in enumerate(sorted(rows, key=lambda r: r.piece)):
            assert (row.piece, row.start, row.ids_crc32) == (n, at, zlib.crc32(ids[at:at + row.length].tobytes()))
            at += row.length
        assert at == len(ids) and len(rows) == -(-len(ids) // 1024)
    for row in places.values():
        end = 0
        for offset, length in sorted(row):
            assert offset == end
            end += length
        assert end <= 1024


def test_repeated_passages_by_all_windows(spark, tables_dir):
    words = {doc: SPACES.findall(text) for doc, text in TEXTS.items()}
    windows = Counter(tuple(w[i:i + 35]) for w in words.values() for i in range(len(w) - 34))
    got = _by_id(queries.repeated_passages(spark, tables_dir))
    assert set(got) == set(TEXTS)
    for doc, w in words.items():
        hit = {i + j for i in range(len(w) - 34) if windows[tuple(w[i:i + 35])] > 1 for j in range(35)}
        kept = " ".join(x for i, x in enumerate(w) if i not in hit)
        assert tuple(got[doc])[1:4] == (len(w), len(hit), hashlib.sha256(kept.encode()).hexdigest())


def test_benchmark_overlap_by_all_windows(spark, tables_dir):
    lower = lambda text: LETTERS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    items = {item: lower(text) for item, text in TABLES["benchmark"][0]}
    got = _by_id(queries.benchmark_overlap(spark, tables_dir))
    for doc, text in TEXTS.items():
        words, hit, found = lower(text), set(), set()
        for item, w in items.items():
            size = min(13, len(w))
            windows = {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if w else set()
            at = [i for i in range(len(words) - size + 1) if tuple(words[i:i + size]) in windows]
            hit |= {i + j for i in at for j in range(size)}
            found |= {item} if at else set()
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert tuple(got[doc])[1:6] == (len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words))


def test_quality_counts(spark, tables_dir):
    got = _by_id(queries.quality_verdicts(spark, tables_dir))
    for doc, text in TEXTS.items():
        words, row = SPACES.findall(text), got[doc]
        lines = [line for line in text.split("\n") if SPACES.search(line)]
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {i + j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_dup_lines, row.n_repeat_words, row.base_failed) == (len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and row.kept)


def test_url_parts_and_rules(spark, tables_dir):
    got = {i: tuple(row)[1:4] for i, row in _by_id(queries.url_verdicts(spark, tables_dir), "page_id").items()}
    assert got == {0: ("a.example.org", "/es/x", "example.org/es/"), 1: ("www.example.org", "/en/12", "example.org/en/1"),
                   2: ("shop.com", "/fr/", "com/fr/"), 3: ("shop.com", "/de/", "com/de/"), 4: ("", "", None), 5: ("", "", None), 6: ("y.net", "/z", None)}


def test_page_texts_and_held_out_labels(spark, tables_dir):
    assert {(r.text, r.n_chars) for r in queries.page_texts(spark, tables_dir).collect()} == {(f"Text & {i}é", 9) for i in range(7)}
    scored = _by_id(queries.document_quality(spark, tables_dir))
    assert set(scored) == set(TEXTS)
    for doc, row in scored.items():
        assert row.held_out == (doc is not None and zlib.crc32(str(doc).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)


def test_stages_keep_clean_documents_and_their_columns(spark, tables_dir, documents):
    clean = set(range(3, 30))
    copies = _by_id(corpus_pipeline.keep_one_of_each_group(spark, documents.where("doc_id is not null"), tables_dir))
    assert clean <= set(copies) and len({1, 33, 34} & set(copies)) == 1
    cut = _by_id(corpus_pipeline.cut_repeated_passages(spark, documents, tables_dir))
    assert set(cut) == set(TEXTS) and all(cut[i].text == TEXTS[i] for i in clean)
    assert all(row.n_chars == len(row.text or "") for row in cut.values() if row.text is not None)
    assert len(SPACES.findall(cut[30].text)) == 69
    safe = set(_by_id(corpus_pipeline.drop_contaminated(spark, documents, tables_dir)))
    # Document 37 holds the question too, but as less than a twentieth of its words.
    assert set(TEXTS) - safe == {36, 38}
    good = corpus_pipeline.keep_good_text(spark, documents, tables_dir)
    assert good.columns == documents.columns and good.exceptAll(documents).count() == 0


def test_pipeline_runs_on_small_and_empty_tables(spark, tables_dir, tmp_path):
    packed = corpus_pipeline.run(spark, tables_dir)
    assert packed.count() > 0 and packed.where("offset + length > 1024").count() == 0
    for name, (_, schema) in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
