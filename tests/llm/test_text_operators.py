"""Text corpus operators against plain loops over small made-up texts, odd rows included."""

from __future__ import annotations

import math
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tideflow.llm import similar_sets
from tideflow.llm.decontamination import contamination
from tideflow.llm.html_text import extract_text, page_blocks
from tideflow.llm.language_model import score_documents
from tideflow.llm.packing import best_fit_runs, pack_documents
from tideflow.llm.queries import PERSONAL_DATA
from tideflow.llm.quality_model import class_prior, fit, fit_quality_model, score_quality
from tideflow.llm.quality_rules import apply_quality_rules, cascade_order
from tideflow.llm.repeated_spans import remove_repeated_spans
from tideflow.llm.similar_sets import drop_near_duplicates, similar_groups
from tideflow.llm.tables import stored
from tideflow.llm.token_counts import TokenTree, redact, segments_of, token_trees
from tideflow.llm.tokens import coder, default_ranks
from tideflow.llm.url_reputation import UrlRule, judge_urls
from tideflow.llm.words import word_hashes

SCHEMA = "doc_id long, text string, n_words string, score string"


def _made_up_rows() -> list[tuple]:
    """Random words with copies, near copies, a shared passage, null and empty texts, null and repeated ids."""
    rnd = random.Random(7)
    word = lambda: "".join(rnd.choice("abcdeé") for _ in range(rnd.randint(1, 6)))
    texts = [" ".join(word() for _ in range(rnd.choice([3, 12, 60, 200]))) for _ in range(40)]
    passage = " ".join(word() for _ in range(45))
    texts += [f"{word()} {passage}\n{word()} {word()}" for _ in range(4)] + [texts[2], texts[3], texts[3]]
    for text in texts[:20]:
        words = text.split(" ")
        words[rnd.randrange(len(words))] = "Changed"
        texts.append(" ".join(words))
    texts += [None, "", " \n\t", "one", "x" * 5000, "stop " * 90]
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    return rows + [rows[2], (None, texts[5], None, None), (None, None, None, None), (7, "same id, other text", None, None)]


ROWS = _made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "rows")
    spark.createDataFrame(ROWS, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((x is None, x) for x in r))


def _words(text):
    return (text or "").encode().split()


def test_word_hashes_tell_words_apart():
    texts = [t for _, t, *_ in ROWS]
    hashes, counts = word_hashes(pa.array(texts))
    words = [w for t in texts for w in _words(t)]
    assert counts.tolist() == [len(_words(t)) for t in texts]
    assert len(set(zip(words, hashes.tolist()))) == len(set(words)) == len(set(hashes.tolist()))


def test_repeated_passages_go_everywhere(docs, empty):
    windows = Counter(tuple(w[i:i + 35]) for w in (_words(t) for _, t, *_ in ROWS) for i in range(len(w) - 34))
    expected = []
    for doc_id, text, *_ in ROWS:
        words, gone = _words(text), set()
        for i in range(len(words) - 34):
            if windows[tuple(words[i:i + 35])] > 1:
                gone.update(range(i, i + 35))
        expected.append((doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    got = [(r.doc_id, r.n_words, r.n_removed, b" ".join(_words(r.text)).decode()) for r in remove_repeated_spans(docs).collect()]
    assert _sorted(got) == _sorted(expected)
    assert remove_repeated_spans(empty).count() == 0


def test_near_duplicate_groups_match_all_pairs(docs, empty):
    sets = []
    for _, text, *_ in ROWS:
        words = _words((text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(ROWS)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    lowest = {g: min((r[0] for r, h in zip(ROWS, group) if h == g and r[0] is not None), default=None) for g in group}
    got = similar_groups(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert _sorted(got) == _sorted((r[0], len(s), lowest[g]) for r, s, g in zip(ROWS, sets, group))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.where(F.col("text").rlike("\\S")).count() == len({g for g, s in zip(group, sets) if s})
    assert similar_groups(empty).count() == 0


def test_chains_of_edits_are_one_group_and_rewrites_are_not(spark):
    """Made-up texts: each copy edits the one before; others share a passage or sit just beyond the limit."""
    rnd = random.Random(11)
    words = lambda n: [f"w{rnd.randrange(10 ** 6)}" for _ in range(n)]
    texts, passage = [], words(60)
    for chain in range(3):
        text = words(120)
        for _ in range(25):
            texts.append(" ".join(text))
            text = list(text)
            text[rnd.randrange(len(text))] = words(1)[0]
            text[rnd.randrange(len(text))] = words(1)[0]
    original = words(100)
    for edits in range(1, 9):
        text = list(original)
        for k in range(edits):
            text[5 + 11 * k] = f"edit{k}"
        texts.append(" ".join(text))
    texts += [" ".join(words(50) + passage + words(20)) for _ in range(30)]
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3))
    assert {r.doc_id: r.component_id for r in got.collect()} == dict(enumerate(group))


def test_a_large_group_of_edited_copies_takes_few_rounds(spark, monkeypatch):
    """Made-up texts: copies of one text, edited up to and beyond the limit."""
    rnd = random.Random(5)
    original, texts = [f"w{k}" for k in range(150)], []
    for copy in range(300):
        text = list(original)
        for at in rnd.sample(range(150), 1 + copy % 6):
            text[at] = f"edit{rnd.randrange(40)}"
        texts.append(" ".join(text))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if group[i] != group[j] and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    jobs = []
    monkeypatch.setattr(similar_sets, "stored", lambda df, job: jobs.append(job) or stored(df, job))
    got = similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in got.collect()} == dict(enumerate(group))
    assert len(set(group)) > 20
    assert jobs.count("set-pivots") <= 3


def test_ids_are_those_of_the_full_tokenizer():
    full = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rnd = random.Random(4)
    parts = ["<|endoftext|>", " ", "  ", "\n", "word", "it's", "é", "中文", "12", "!?", "<|end", "\t", " the"]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(0, 12))) for _ in range(3000)]
    for text in [*texts, " " * 2_000_000, "\n" * 700_000 + "x", "a" * 1_000_000]:
        ids = full.encode(text, add_special_tokens=False).ids
        assert coder(default_ranks()).encode(text) == np.array(ids, "<u4").tobytes(), text[:80]


def test_long_runs_without_an_address_are_fast(spark):
    texts = ["x" * 1_000_000, "a@" * 300_000, "write to ann.b+c@mail.example.org, now"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    edits = {r.doc_id: r.n_edits for r in redact(token_trees(docs), PERSONAL_DATA).collect()}
    assert edits == {0: 0, 1: 0, 2: 1}


def test_packing_is_gapless_and_loses_no_token(docs, empty):
    encode = coder(default_ranks()).whole
    got = pack_documents(docs, length=64).collect()
    texts = defaultdict(list)
    for r in sorted(got, key=lambda r: r.piece):
        texts[r.doc_id].append(bytes(r.ids))
    whole = {i: (encode(t) if t else b"") + (2).to_bytes(4, "little") for i, t, *_ in ROWS}
    assert all(b"".join(texts[i]) == whole[i] for i in range(3, 60) if i != 7)
    places = defaultdict(list)
    for r in got:
        places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert pack_documents(empty).count() == 0


def test_best_fit_uses_few_sequences():
    assert {run[2] for run in best_fit_runs({6: 2, 4: 2}, 10)} == {0}
    rnd = random.Random(1)
    counts = Counter(rnd.randint(1, 100) for _ in range(5000))
    filled = defaultdict(int)
    runs = sorted(best_fit_runs(counts, 100))
    for (size, rank, first, _), after in zip(runs, [*runs[1:], (0, 0, 0, 0)]):
        for k in range((after[1] if after[0] == size else counts[size]) - rank):
            filled[first + k] += size
    assert sum(filled.values()) == sum(k * n for k, n in counts.items()) and max(filled.values()) <= 100
    assert len(filled) <= 1.01 * sum(filled.values()) / 100 + 1


def test_token_trees_follow_edits(docs, empty):
    encoder, rnd = coder(default_ranks()), random.Random(3)
    for _ in range(60):
        text = "".join(rnd.choice("ab  \n1.é") for _ in range(rnd.randrange(2500)))
        tree = TokenTree(segments_of(text), list(map(encoder.count, segments_of(text))))
        cuts = sorted(rnd.sample(range(len(text) + 1), 2 * min(3, (len(text) + 1) // 2)))
        edits = [(a, b, rnd.choice(["", " ", "x", "\n"])) for a, b in zip(cuts[::2], cuts[1::2])]
        tree.apply(edits, encoder.count)
        for a, b, new in reversed(edits):
            text = text[:a] + new + text[b:]
        assert "".join(tree.segments) == text and tree.total == len(encoder.whole(text)) // 4
    got = redact(token_trees(docs), {"Changed": "<word>"}).select("doc_id", "text", "n_before", "n_after").collect()
    count = lambda t: len(encoder.whole(t)) // 4 if t else 0
    new = lambda t: t and t.replace("Changed", "<word>")
    assert _sorted(got) == _sorted((i, new(t), count(t), count(new(t))) for i, t, *_ in ROWS)
    assert redact(token_trees(empty), {"a": "b"}).count() == 0


@pytest.mark.parametrize("order", [1, 2, 3])
def test_language_model_scores(docs, empty, order):
    texts = [_words(t) for _, t, *_ in ROWS]
    found = Counter(tuple(w[i:i + n]) for w in texts for n in range(1, order + 1) for i in range(len(w) - n + 1))
    total = sum(map(len, texts))

    def word_score(words, i):
        n, factor = min(order, i + 1), 1.0
        while n > 1 and found[tuple(words[i - n + 1:i + 1])] < 2:
            n, factor = n - 1, 0.4 * factor
        return math.log(factor * found[tuple(words[i - n + 1:i + 1])] / (found[tuple(words[i - n + 1:i])] if n > 1 else total))

    expected = [(r[0], len(w), round(sum(word_score(w, i) for i in range(len(w))) / len(w), 5) if w else None) for r, w in zip(ROWS, texts)]
    got = [(r.doc_id, r.n_words, None if r.score is None else round(r.score, 5)) for r in score_documents(docs, order).collect()]
    for a, b in zip(_sorted(got), _sorted(expected)):
        assert a[:2] == b[:2] and a[2] == (b[2] if b[2] is None else pytest.approx(b[2], abs=2e-5))
    assert score_documents(empty, order).count() == 0


def test_contamination_matches_every_window(spark, docs, empty):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    passage = ROWS[40][1].split(" ", 1)[1]
    for items in ([(1, passage), (2, "none of it " * 9), (2, passage.upper()), (None, passage), (3, None), (4, "!?")], [(1, passage), (5, ROWS[1][1][:20])], []):
        windows = defaultdict(set)
        for item, text in items:
            words = split(text)
            for i in range(len(words) - min(13, len(words)) + 1 if words else 0):
                windows[tuple(words[i:i + 13])].add("" if item is None else str(item))
        expected = []
        for doc_id, text, *_ in ROWS:
            words, hit, found = split(text), set(), set()
            for size in {len(w) for w in windows}:
                for i in range(len(words) - size + 1):
                    if ids := windows.get(tuple(words[i:i + size])):
                        hit.update(range(i, i + size))
                        found |= ids
            expected.append((doc_id, len(words), len(hit), ",".join(sorted(found))))
        got = contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
        assert _sorted((r.doc_id, r.n_words, r.n_hit, ",".join(r["items"])) for r in got.collect()) == _sorted(expected)
    assert contamination(empty, spark.createDataFrame([(1, "a b")], "item_id long, text string")).count() == 0


def test_quality_rules_do_not_depend_on_order(docs, empty):
    got = apply_quality_rules(docs)
    assert got.where("text like 'stop stop%'").select("kept").distinct().collect() == [(False,)]
    assert got.where("(text is null or text = '') and kept").count() == 0
    assert got.where("n_words = 200 and not kept").count() == 0
    rules = cascade_order(docs)
    assert _sorted(apply_quality_rules(docs, rules[::-1]).select("doc_id", "kept").collect()) == _sorted(got.select("doc_id", "kept").collect())
    assert apply_quality_rules(empty).count() == 0


def test_positive_unlabelled_fit_separates_unseen_rows():
    rnd = np.random.default_rng(5)
    good = rnd.random(4000) < 0.8
    rows = rnd.normal(size=(4000, 3)) + np.where(good, 0, 4)[:, None]
    trusted = good & (rnd.random(4000) < 0.3)
    score = fit(rows[:2000], trusted[:2000], 0.8).score(rows[2000:])
    assert ((score >= 0.3) == good[2000:]).mean() > 0.95


@pytest.mark.parametrize("share", [0.3, 0.6, 0.9])
def test_share_of_good_rows_is_found_without_bad_labels(share):
    rnd = np.random.default_rng(6)
    good = rnd.random(8000) < share
    rows = rnd.normal(size=(8000, 3)) + np.where(good, 0, 3)[:, None]
    assert abs(class_prior(rows, good & (rnd.random(8000) < 0.4)) - share) < 0.06


def test_one_trusted_text_is_enough_to_fit():
    rows = np.random.default_rng(8).normal(size=(50, 3))
    assert 0 < class_prior(rows, np.arange(50) == 3) <= 1


def test_quality_on_held_out_labels(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = fit_quality_model(docs.where(~held), labels.where(~held & (F.col("quality") == 1)))
    got = score_quality(docs.where(held), model).join(labels, "doc_id").select((F.col("score") >= 0.3).cast("int").alias("p"), "quality").collect()
    assert sum(r.p == r.quality for r in got) / len(got) > 0.97
    bad = [r.p for r in got if r.quality == 0]
    assert bad.count(0) / len(bad) > 0.9


def test_quality_without_labels_or_rows(spark, docs, empty):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in score_quality(docs, fit_quality_model(docs, none)).collect()} == {0.5}
    assert score_quality(empty, fit_quality_model(empty, none)).count() == 0


def test_html_text(spark):
    page = ('<title>t</title><div class="cookie notice">n</div><nav>m</nav><article><h1>A &amp; B</h1><p>one <b>two</b>\n three<p>four'
            '<form>f</form><div id="comments"><p>c</p></div></article><footer>x</footer><script>if (a < b) "</article>"</script>')
    assert [text for text, _ in page_blocks(page)] == ["A & B", "one two three", "four"]
    template = "<article><p>Text {0}</p><div>Sign up today</div><p>Same line</p></article>"
    rows = [(i, "http://a.example.org/x", template.format(i)) for i in range(5)] + [(9, "http://b.example.org/", template.format(9)), (10, None, None), (11, "x", "")]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Text {i}\nSame line" for i in range(5)} | {9: "Text 9\nSign up today\nSame line", 10: "", 11: ""}


@pytest.mark.parametrize("page, texts", [
    ('<article><p class="promo">Buy<p>Real text.</p><p>More.</p></article>', ["Real text.", "More."]),
    ('<article><p class="promo">Buy<hr>Real text.</article>', ["Real text."]),
    ('<article><ul><li class="promo">Buy<ul><li>now</ul><li>One<li>Two</ul><p>More.</article>', ["One", "Two", "More."]),
    ('<article><table><tr><td class="promo">Buy<td>One<tr><td>Two</table></article>', ["One", "Two"]),
    ('<main><article>One<div class="promo">Buy<p>now</article><article>Two</article></main>', ["One", "Two"]),
    ('<article><p>One <span class="promo">Buy</p><p>Two</p></article>', ["One", "Two"]),
    ('<article><p>One <span class="promo">Buy <span>now</span> or never</span> two</p></article>', ["One two"]),
    ('<article><img class="promo" src="x"><p>One</p></article>', ["One"]),
    ('<article><div><table class="promo"><tr><td>Buy</div>now</table>One</div></article>', ["One"]),
])
def test_skipped_elements_end_where_html_ends_them(page, texts):
    assert [text for text, _ in page_blocks(page)] == texts


@pytest.mark.parametrize("page, texts", [
    ('<div class="layout has-sidebar"><article>One</article><div class="sidebar">Menu</div></div>', ["One"]),
    ('<div class="no-sidebar"><p>One</p></div>', ["One"]),
    ('<article class="post share-enabled"><p>One</p><div class="share-buttons">Send</div><p data-id="ad">Two</p></article>', ["One", "Two"]),
    ('<article class="promo">One</article><main class="widget">Two</main>', ["One", "Two"]),
    ('<div class="widget"><div id="social"><div class="ad">Buy</div><article>One</article></div></div>', ["One"]),
    ('<main><article>One</article><div class="widget"><article>Two</article></div></main>', ["One", "Two"]),
    ('<main><article>One</article><ol class="comment-list"><li><article>Nice</article></ol></main>', ["One"]),
    ('<main><div class="comment"><article>One</article></div><div class="comment"><article>Two</article></div></main>', ["One", "Two"]),
    ('<div class="widget"><nav><article>Menu</article></nav></div><article>One</article>', ["One"]),
])
def test_names_never_take_away_the_article(page, texts):
    assert [text for text, _ in page_blocks(page)] == texts


def test_html_template_of_one_section(spark):
    page = "<article><p>Text {0}</p><div>Sign up today</div></article>"
    rows = [(i, f"http://a.example.org/{('en', 'fr', 'de', 'es')[i % 4]}/{i}", page.format(i) if i % 4 == 0 else f"<article><p>Text {i}</p></article>") for i in range(80)]
    rows += [(80 + i, f"http://a.example.org/7/{i}", f"<article><div>One article</div><p>Form {i}</p></article>") for i in range(4)]
    rows += [(90 + i, f"http://b.example.org/{i // 12}/{i}", f"<p>Text {i}</p><p>{'Same line' if i < 12 else 'Other'}</p>") for i in range(36)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == ({i: f"Text {i}" for i in range(80)} | {80 + i: f"One article\nForm {i}" for i in range(4)}
                   | {90 + i: f"Text {i}\nSame line" if i < 12 else f"Text {i}" for i in range(36)})


def test_urls_by_rule_then_reputation(spark):
    rules = [UrlRule("block", "bad.example.org/x/"), UrlRule("allow", "org/x/")]
    rows = [(f"http://Bad.example.org/x/{i}",) for i in range(30)] + [(f"http://good.example.org/x/{i}",) for i in range(30)]
    rows += [("http://bad.example.org/other?a#b",), ("http://good.example.org/other",), (None,), ("no scheme",), ("http://new.example.com",)]
    got = judge_urls(spark.createDataFrame(rows, "url string"), rules).where("rule is null").collect()
    assert {r.url: (r.host, r.path, r.verdict) for r in got} == {
        "http://bad.example.org/other?a#b": ("bad.example.org", "/other", "block"), "http://good.example.org/other": ("good.example.org", "/other", "allow"),
        None: ("", "", "allow"), "no scheme": ("", "", "allow"), "http://new.example.com": ("new.example.com", "", "allow")}
    assert judge_urls(spark.createDataFrame([], "url string"), rules).count() == 0


@pytest.mark.parametrize("name", [
    "site-header", "ad-container", "ad-wrapper", "google-ad", "main-menu", "top-nav", "left-sidebar", "cookie-notice-container", "newsletter-signup",
    "user-comments"])
def test_page_parts_named_in_several_words_are_no_text(name):
    # Made-up pages, with and without an article.
    part = f'<div class="{name}"><p>gone</p></div>'
    for page in (f"<body>{part}<p>kept</p></body>", f"<body><article><p>kept</p>{part}</article></body>"):
        assert [text for text, _ in page_blocks(page)] == ["kept"]


def test_complementary_parts_and_site_headers_are_no_text():
    assert [t for t, _ in page_blocks('<article><div role="complementary">gone</div><p>kept</p><!-- a > b</article>')] == ["kept"]
    assert [t for t, _ in page_blocks('<div class="header">gone</div><article><div class="header">Title</div><p>kept</p></article>')] == ["Title", "kept"]


@pytest.mark.parametrize("page, blocks", [("<a " * 350_000, 1), ("<div>x" * 100_000, 100_000), ("<p>x" * 100_000, 100_000)], ids=["open tags", "nested", "paragraphs"])
def test_broken_pages_take_no_longer(page, blocks):
    start = time.monotonic()
    assert len(page_blocks(page)) == blocks
    assert time.monotonic() - start < 30


def test_input_columns_keep_their_names_and_values(spark):
    pages = spark.createDataFrame([(1, "http://a.example/x", "<p>text</p>", "mine", "yours")], "page_id long, url string, html string, _host string, _page string")
    assert [(r["_host"], r["_page"], r.text) for r in extract_text(pages).collect()] == [("mine", "yours", "text")]
    assert extract_text(pages.where("false")).count() == 0
    docs = spark.createDataFrame([(1, "a b c d e f", "mine"), (2, "a b c d e f", "yours")], "doc_id long, text string, row_hash string")
    assert [tuple(r) for r in drop_near_duplicates(docs).collect()] == [(1, "a b c d e f", "mine")]
