"""Main text of web pages, with site templates removed.

Elements whose tag or class tells their role (menus, adverts, forms and the like) are
skipped while a page is read, but no class takes away the page's article. What a site repeats without such marks is found by
counting: every container element is hashed with all it holds, and a container that
recurs on many pages of a host, or of one section of it, is part of its template, not
of the text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tideflow.llm.tables import stored
from tideflow.llm.url_reputation import host_of, path_of
from tideflow.llm.words import chunks

CHUNK_BYTES = 4 << 20
# Containers inside so many other elements count as part of those.
DEEPEST = 100
# A container is template from so many different pages of a host on, if they are at least this share of all.
TEMPLATE_PAGES, TEMPLATE_SHARE = 3, 0.5
# The same within a section (first part of the path). A few pages there may be one article in several forms, so it takes more of them.
SECTION_PAGES = 10

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math"}
SKIPPED = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "object", "audio", "video", "canvas"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
CONTAINERS = {"div", "section", "ul", "ol", "dl", "table", "figure", "header", "details", "blockquote", "center", "fieldset"}
# Start tags that end an open paragraph, and those that end an open element of their own kind.
ENDS_P = {
    "address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt", "fieldset", "figcaption", "figure",
    "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "li", "main", "menu", "nav", "ol", "p", "pre", "search", "section",
    "summary", "table", "ul"}
ITEMS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}}
ROWS = {"tr", "thead", "tbody", "tfoot"}
TABLE_PARTS = {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "caption"}} | dict.fromkeys(ROWS - {"tr"}, ROWS - {"tr"} | {"caption"})
# An end tag does not reach an element outside these.
CELLS = {"table", "td", "th", "caption"}
LIMITS = {"p": CELLS | {"button"}, "li": CELLS | {"ul", "ol"}} | dict.fromkeys(CELLS | ROWS, {"table"}) | dict.fromkeys(("article", "main", "body", "html"), set())
SKIPPED_NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "consent",
    "contentinfo", "cookie", "cookies", "footer", "header", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "popup", "promo", "related", "share", "sharing",
    "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget"}
# Words that leave a name's meaning as it is: "related-posts" is skipped like "related", but "has-sidebar" is not a sidebar.
NAME_FORMS = {
    "area", "articles", "bar", "block", "bottom", "box", "button", "buttons", "container", "form", "global", "google", "icons", "inner", "item", "items",
    "left", "link", "links", "list", "main", "outer", "page", "panel", "posts", "right", "section", "signup", "site", "slot", "text", "title", "top", "user",
    "wrap", "wrapper"}
# A header belongs to the site by these words; without them, one inside an article is the article's own.
SITE_NAMES = {"global", "main", "page", "site", "top"}
# What is named so holds articles too: comments, or teasers of other pages. It is skipped with them once the page's own article was found.
OF_OTHERS = {"comment", "comments", "related"}

_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([A-Za-z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*')*+)>|(/?)([A-Za-z][^\s/>]*)([^>]*)>)""", re.S)
_NAMES = re.compile(r"""(?<![\w:.-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_BREAK = re.compile(r"[-_\d]+")
_RAW_END = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in RAW}


def _marks(attributes: str) -> set[str]:
    """Words from names that as a whole mean something to skip."""
    marks = set()
    for found in _NAMES.findall(attributes):
        for name in found.strip("\"'").lower().split():
            words = set(_BREAK.split(name)) - {""}
            meant = words - NAME_FORMS
            if meant <= SKIPPED_NAMES:
                marks |= {"masthead"} if meant == {"header"} and words & SITE_NAMES else meant
    return marks


class _Page:
    """Blocks of text of one page, each with the containers around it."""

    def __init__(self) -> None:
        self.blocks: list[tuple[str, bool, tuple[int, ...]]] = []
        self.open: list[tuple[str, int, int]] = []  # tag, number if it is a container, and place in the source
        self.inside: list[int] = []  # numbers of the open containers
        self.tags: Counter[str] = Counter()  # of the open elements
        # Places among the open elements, from 1: the skipped one, the one skipped even with articles in it, and the one of others' texts.
        self.skipped = self.settled = self.of_others = 0
        self.holders: set[int] = set()  # places in the source of elements that hold an article
        self.own = False  # an article that is not of others was found
        self.parts: list[str] = []
        self.hashes: dict[int, list[str]] = {}  # what each container holds
        self.main = 0

    def end_block(self) -> None:
        if self.parts:
            text = " ".join(html.unescape("".join(self.parts)).split())
            self.parts.clear()
            if text:
                around = tuple(self.inside)
                self.blocks.append((text, self.main > 0, around))
                for number in around:
                    self.hashes[number].append(text)

    def start(self, tag: str, attributes: str, at: int) -> int | None:
        """Open an element, skipped or not.

        If an article starts in an element skipped for its name, that element is taken
        back, and its place in the source is returned to read on from there.
        """
        place, is_main = len(self.open) + 1, tag in ("article", "main")
        if not self.settled:
            marks = _marks(attributes) if attributes and tag not in ("html", "body", "main") else set()
            if self.main:
                marks.discard("header")
            of_others = not marks.isdisjoint(OF_OTHERS)
            if tag in SKIPPED or tag == "header" and not self.main or of_others and self.own:
                self.settled, self.skipped = place, self.skipped or place
            elif self.skipped:
                if is_main:
                    holders = [start for _, _, start in self.open[self.skipped - 1:]]
                    self.holders.update(holders)
                    self.close(self.skipped)
                    return holders[0]
            elif marks and not is_main and at not in self.holders:
                self.skipped = place
            else:
                self.of_others = self.of_others or of_others and place
                self.own |= tag == "article" and not self.of_others
        number = 0
        if tag in CONTAINERS and not self.skipped and place <= DEEPEST:
            number = len(self.hashes) + 1
            self.hashes[number] = [tag + attributes]
            self.inside.append(number)
        self.open.append((tag, number, at))
        self.tags[tag] += 1
        self.main += is_main
        return None

    def end(self, tag: str) -> None:
        """End the innermost element of this tag that an end tag reaches, with all in it."""
        if self.tags[tag]:
            limits = LIMITS.get(tag, CELLS)
            for place in range(len(self.open), 0, -1):
                name = self.open[place - 1][0]
                if name == tag:
                    return self.close(place)
                if name in limits:
                    return

    def end_before(self, tag: str) -> None:
        """End what the start of ``tag`` ends without an end tag."""
        if tag in ENDS_P:
            self.end("p")
        if ended := ITEMS.get(tag) or TABLE_PARTS.get(tag):
            for place in range(len(self.open), 0, -1):
                name = self.open[place - 1][0]
                if name in ended:
                    return self.close(place)
                if name == "table" or tag in ITEMS and name not in INLINE and name not in ("address", "div", "p"):
                    return

    def close(self, place: int) -> None:
        """End the open elements from ``place`` on; text before a skipped element in them ends with them."""
        if place <= self.skipped:
            skipped, self.skipped = self.skipped, 0
            if place < skipped:
                self.close(skipped)
                self.end_block()
        if place <= self.settled:
            self.settled = 0
        if place <= self.of_others:
            self.of_others = 0
        for name, number, _ in self.open[place - 1:]:
            if number:
                self.inside.pop()
            self.tags[name] -= 1
            self.main -= name in ("article", "main")
        del self.open[place - 1:]


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode("utf-8", "replace")) >> 1


def page_blocks(source: str) -> list[tuple[str, list[int]]]:
    """Texts of the main part's blocks in order, each with the hashes of the containers around it.

    The main part is what ``article`` and ``main`` elements hold. On a page without
    them it is the whole body, and each block counts as a container of its own, with a
    negative hash.
    """
    page, at = _Page(), 0
    # What has no ">" after it can't be a tag, however much it looks like one.
    last = source.rfind(">") + 1
    while found := _TAG.search(source, at, last):
        if not page.skipped and found.start() > at:
            page.parts.append(source[at:found.start()])
        at = found.end()
        slash, tag, attributes = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
        if not tag:
            if source.startswith("<!--", found.start()) and not found[0].endswith("-->"):
                at = len(source)
            continue
        tag = tag.lower()
        if not slash and tag in RAW:
            end = _RAW_END[tag].search(source, at)
            at = end.end() if end else len(source)
        elif tag in INLINE:
            if page.skipped:
                if tag == page.open[page.skipped - 1][0]:
                    page.end(tag) if slash else page.start(tag, attributes, found.start())
            elif tag == "br":
                page.parts.append(" ")
            elif not slash and tag != "a" and tag not in VOID and attributes and found.start() not in page.holders and _marks(attributes):
                page.start(tag, attributes, found.start())
        else:
            if not page.skipped:
                page.end_block()
            if slash:
                page.end(tag)
                continue
            page.end_before(tag)
            if tag not in VOID and (back := page.start(tag, attributes, found.start())) is not None:
                at = back
    if not page.skipped:
        page.parts.append(source[at:].partition("<!--")[0])
    page.end_block()
    signed = {number: _hash("\n".join(held)) for number, held in page.hashes.items()}
    if any(main for _, main, _ in page.blocks):
        return [(text, [signed[n] for n in around]) for text, main, around in page.blocks if main]
    return [(text, [signed[n] for n in around] + [~_hash(text)]) for text, _, around in page.blocks]


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in chunks(batches, "html", CHUNK_BYTES):
        pages = [page_blocks(source) if source else [] for source in table.column("html").to_pylist()]
        yield from (table.drop_columns(["html"])
                    .append_column("texts", pa.array([[text for text, _ in page] for page in pages], pa.list_(pa.string())))
                    .append_column("around", pa.array([[around for _, around in page] for page in pages], pa.list_(pa.list_(pa.int64())))).to_batches())


def _templates(parts: DataFrame, pages: DataFrame, site: list[str], least: int) -> DataFrame:
    """Containers on at least ``least`` different pages and the set share of all pages of a ``site``."""
    sizes = pages.select(*site, "_text_page").distinct().groupBy(*site).agg(F.count("*").alias("_pages"))
    found = parts.select(*site, "_text_page", "_part").distinct().groupBy(*site, "_part").agg(F.count("*").alias("_found"))
    return found.where(F.col("_found") >= least).join(sizes, site).where(F.col("_found") >= TEMPLATE_SHARE * F.col("_pages")).select(*site, "_part")


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the blocks of the main part joined by line feeds, in place of ``html``.

    A null or empty page has an empty text. Pages with the same text count once when
    templates are looked for, so copies of an article never make it a template. Input
    columns named ``text``, ``texts`` or ``around`` are dropped.
    """
    pages = pages.drop("text", "texts", "around")
    kept = [c for c in pages.columns if c != "html"]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema.fields if f.name != "html")
    read = stored(pages.mapInArrow(_read_pages, f"{fields}, texts array<string>, around array<array<bigint>>"), "page-blocks")

    plain = F.forall("around", lambda a: F.size(a) == 0)
    host, section, key = ["_text_host"], ["_text_host", "_text_section"], ["_text_host", "_text_section", "_text_page"]
    placed = read.withColumns({"_text_host": host_of(F.col("url")), "_text_section": F.regexp_extract(path_of(F.col("url")), "^/*([^/]*)", 1), "_text_page": F.xxhash64("texts")})
    held = placed.where(~plain)
    parts = held.select(*key, F.explode(F.array_distinct(F.flatten("around"))).alias("_part")).distinct()
    containers = parts.where("_part >= 0")
    removed = (parts.join(_templates(parts, placed, host, TEMPLATE_PAGES), [*host, "_part"]).select(*key, "_part")
               .unionAll(containers.join(_templates(containers, placed, section, SECTION_PAGES), [*section, "_part"]).select(*key, "_part"))
               .groupBy(*key).agg(F.collect_set("_part").alias("_removed")))
    blocks = F.filter(F.arrays_zip("texts", "around"), lambda b: F.col("_removed").isNull() | ~F.arrays_overlap(b["around"], "_removed"))
    cleaned = held.join(removed, key, "left").select(*kept, F.array_join(F.transform(blocks, lambda b: b["texts"]), "\n").alias("text"))
    return read.where(plain).select(*kept, F.array_join("texts", "\n").alias("text")).unionAll(cleaned)
