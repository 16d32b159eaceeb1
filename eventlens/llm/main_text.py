"""The main text of web pages, as the best-scoring run of words and tags.

Pages that mark their article are the labelled ones: over all of them, a kind
of word scores the share of its words that stand in articles, and a kind of
tag loses the share of its tags that stand outside. A linear scan of a page
then finds the contiguous run with the highest sum, whether the page marks its
article or not. The run is widened to the marked elements that it touches, or
to the other blocks of the element around it. Elements that never hold article
text (menus, forms, adverts, comments and so on) do not count and are left out.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|title)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>"
    r"|<[a-z/!?][^>]*(?:>|\Z)"
    r"|(?P<text>[^<]+|<)", re.I | re.S)
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
_NAMES = re.compile(r"[a-z]+")

ARTICLE = {"article", "main"}
#: Elements without article text; a header counts only outside the article.
ASIDE = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "header", "svg", "annotation",
         "annotation-xml"}
#: Words in classes, ids and roles that say the same.
ASIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "dialog", "disqus", "footer", "gdpr", "login",
    "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "promotion", "recommended",
    "related", "replies", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored",
    "subscribe", "subscription", "toolbar", "widget",
}
#: Words that keep an element whose other words speak against it, as in "content with-sidebar".
CONTENT_WORDS = {"article", "content", "main", "body", "entry", "story", "with", "no", "has"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Where these first start, the page's own text begins: a form or an element with such a class around them is a wrapper.
OPENINGS = ARTICLE | {"h1"}
#: Elements that group blocks.
BOXES = ARTICLE | {"div", "section", "td"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "math", "q", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
    "tt", "u", "var", "wbr",
}
#: Elements that may stand in a head; any other, and text, ends it.
HEAD = {"html", "head", "base", "basefont", "bgsound", "link", "meta", "noframes"}
CELLS = {"table", "caption", "td", "th", "object", "button"}
LISTS = CELLS | {"ul", "ol", "menu"}
#: Tags do not end an element beyond the innermost of these; ``CELLS`` holds for elements not named here.
LIMITS = {"li": LISTS, "dt": CELLS | {"dl"}, "dd": CELLS | {"dl"}, "table": set()} | dict.fromkeys(
    ("caption", "colgroup", "thead", "tbody", "tfoot", "tr", "td", "th"), {"table"})
_ROWS = ("caption", "colgroup", "tr")
#: Elements whose end tag may be left out before the start tag of another.
ENDED_BY = dict.fromkeys((
    "address", "article", "aside", "blockquote", "center", "details", "dir", "div", "dl", "fieldset", "figcaption",
    "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "main", "menu", "nav", "ol",
    "p", "pre", "search", "section", "summary", "table", "ul"), ("p", "svg")) | {
    "li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "td": ("td", "th"), "th": ("td", "th"), "tr": _ROWS,
} | dict.fromkeys(("thead", "tbody", "tfoot"), (*_ROWS, "thead", "tbody", "tfoot"))
#: Kinds of tags that have a weight of their own; all others share one.
TAGS = {"a", "article", "div", "h1", "h2", "h3", "li", "main", "p", "section", "span", "table", "td", "tr", "ul"}

#: Weights of kinds that no labelled page holds outside the elements left out.
PLAIN = {"word": 1.0, "link word": 0.2, "list word": 0.5, "other": -0.5} | dict.fromkeys(TAGS, -0.5) | {"a": -1.0, "div": -2.0}


class Token(NamedTuple):
    """A tag or a text between tags."""

    kind: str
    text: str | None  # None for a tag
    block: bool  # whether a new block starts here
    article: int  # the number of the marked element around it, from 1; 0 outside
    aside: bool
    depth: int  # how many boxes are open


def is_aside(name: str, rest: str, in_article: bool) -> bool:
    """Whether an element holds no article text."""
    if name in ASIDE and not (name == "header" and in_article):
        return True
    if not rest.strip() or name in ARTICLE or name in ("html", "body"):
        return False
    given = {key.lower(): a or b or c for key, a, b, c in _ATTRIBUTE.findall(rest)}
    if "hidden" in given or given.get("aria-hidden", "").lower() == "true" or _NOT_SHOWN.search(given.get("style", "")):
        return True
    if name in HEADINGS:  # their ids repeat their words
        return False
    words = {w for key in ("class", "id", "role") for w in _NAMES.findall(given.get(key, "").lower())}
    return not words.isdisjoint(ASIDE_WORDS) and words.isdisjoint(CONTENT_WORDS)


def is_inline(name: str) -> bool:
    """Whether an element stands within a line; elements of a page's own making do."""
    return name in INLINE or "-" in name


class Elements:
    """The elements open at one place of a page; end tags may be missing, as HTML allows."""

    def __init__(self):
        self.names: list[str | None] = []  # from the outermost; None for an inline element ended before its content
        self.places = defaultdict(list)  # of every name in ``names``
        self.blocks: list[int] = []
        self.boxes: list[int] = []
        self.articles: list[int] = []  # outside the elements left out
        self.article_count = 0
        self.asides: list[tuple[int, bool]] = []  # the elements left out, and whether they may prove to be wrappers
        self.opening = True  # whether the page's own text is still to come

    def find(self, name: str) -> int | None:
        """The place of the innermost element of a name that a tag can end here."""
        if not self.places[name]:
            return None
        place = self.places[name][-1]
        return None if any(p[-1] > place for n in LIMITS.get(name, CELLS) if (p := self.places[n])) else place

    def cut(self, place: int) -> None:
        """Ends the element at a place and all within it."""
        for name in self.names[place:]:
            if name:
                self.places[name].pop()
        del self.names[place:]
        for places in (self.blocks, self.boxes, self.articles):
            while places and places[-1] >= place:
                places.pop()
        while self.asides and self.asides[-1][0] >= place:
            self.asides.pop()

    def before(self, name: str) -> None:
        """Ends the elements that cannot go on before a start tag, or before text if the name is empty."""
        if self.places["head"] and name not in HEAD:
            self.cut(self.places["head"][-1])
        for ended in ENDED_BY.get(name, ()):
            if (place := self.find(ended)) is not None:
                self.cut(place)
        if self.opening and name in OPENINGS:
            self.asides = [a for a in self.asides if not a[1]]
            self.opening = bool(self.asides)

    def start(self, name: str) -> None:
        """Opens an element."""
        place = len(self.names)
        if not is_inline(name):
            self.blocks.append(place)
        if name in BOXES:
            self.boxes.append(place)
        if name in ARTICLE and not self.asides:
            self.article_count += not self.articles
            self.articles.append(place)
        self.places[name].append(place)
        self.names.append(name)

    def end(self, name: str) -> None:
        """Ends the element of an end tag, if one is open; an inline element leaves the blocks within it open."""
        place = self.find(name)
        if place is None:
            return
        if not is_inline(name) or not self.blocks or self.blocks[-1] < place:
            self.cut(place)
            return
        self.places[name].pop()
        self.names[place] = None
        self.asides = [a for a in self.asides if a[0] != place]


def tokens(html: str) -> Iterator[Token]:
    """The tags and texts of a page in order; comments, scripts, styles and broken tags are left out."""
    opened = Elements()

    def token(kind: str, text: str | None = None, block: bool = False) -> Token:
        return Token(kind, text, block, opened.article_count if opened.articles else 0, bool(opened.asides), len(opened.boxes))

    for m in _TOKEN.finditer(html):
        name = (m["name"] or "").lower()
        if m["text"] is not None:
            if not m["text"].isspace():
                opened.before("")
            yield token("link word" if opened.places["a"] else "list word" if opened.places["li"] else "word", m["text"])
            continue
        if name == "br":
            yield token("word", " ")
        if not name or name == "br":
            continue
        formula = name == "math" or bool(opened.places["math"])
        empty = name in VOID or (formula or name == "svg") and m["rest"].endswith("/")
        if not m["close"]:
            opened.before(name)
            if not empty and is_aside(name, m["rest"], bool(opened.articles)):
                opened.asides.append((len(opened.names), name == "form" or name not in ASIDE))
        yield token(name if name in TAGS else "other", block=not (formula or is_inline(name)))
        if m["close"]:
            opened.end(name)
        elif not empty:
            opened.start(name)


def best_run(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the highest sum, the first and longest among equals; (0, 0) if none is positive."""
    best, run, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total < 0:
            total, start = 0.0, i
        total += score
        if total > best or total == best and run[0] == start and best > 0:
            best, run = total, (start, i + 1)
    return run


def best_region(found: list[Token], weights: dict[str, float]) -> list[Token]:
    """The tokens of the article: the best run, and what belongs to it.

    On a page with marks, these are the marked elements that the run touches
    (all, if it touches none). On others, the run takes in the blocks beside it
    that stand in the same box, so a short heading or a closing list stays.
    """
    start, end = best_run([weights[t.kind] * (len(t.text.split()) if t.text is not None else 1) for t in found])
    marked = {t.article for t in found} - {0}
    if marked:
        touched = {t.article for t in found[start:end]} & marked or marked
        return [t for t in found if t.article in touched]
    depth = min((t.depth for t in found[start:end]), default=0)
    if not depth:
        return found[start:end]
    first, last = start, end
    while first and found[first - 1].depth >= depth:
        first -= 1
    while last < len(found) and found[last].depth >= depth:
        last += 1
    return [t for i, t in enumerate(found[first:last], first) if start <= i < end or t.depth == depth]


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """The blocks of a page's article, one on each line."""
    blocks, parts = [], []
    for t in best_region([t for t in tokens(html or "") if not t.aside], weights):
        if t.text is not None:
            parts.append(t.text)
        elif t.block:
            blocks.append(parts)
            parts = []
    lines = (" ".join(unescape("".join(parts)).split()) for parts in [*blocks, parts])
    return "\n".join(line for line in lines if line)


def learn_weights(pages: DataFrame, html_col: str = "html") -> dict[str, float]:
    """Weights of every kind of word and tag, from all pages that mark their article."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for html in batch.column("html"):
                found = list(tokens(html.as_py() or ""))
                if any(t.article for t in found):
                    for t in found:
                        seen[t.kind, t.article > 0 and not t.aside] += len(t.text.split()) if t.text is not None else 1
        yield pa.RecordBatch.from_pylist([{"kind": k, "inside": i, "n": n} for (k, i), n in seen.items()],
                                         pa.schema([("kind", pa.string()), ("inside", pa.bool_()), ("n", pa.int64())]))

    rows = (pages.select(F.col(html_col).alias("html")).mapInArrow(step, "kind string, inside boolean, n bigint")
            .groupBy("kind").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"))
            .collect())  # one row for each kind
    share = {r.kind: (r.inside + 1) / (r.n + 2) for r in rows}
    return {**PLAIN, **{k: s if k.endswith("word") else s - 1 for k, s in share.items()}}


def extract_main_text(pages: DataFrame, html_col: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of every page in ``into``; empty for null, empty and wordless pages.

    Character references are decoded and white space within a block becomes
    one space; blocks are joined by line breaks. Rows and other columns stay; a
    column named ``into`` is replaced, and an empty table gives no rows.
    """
    weights = learn_weights(pages, html_col)
    rows = pages.withColumn(into, F.lit(""))

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index(into)
            texts = [main_text(html.as_py(), weights) for html in batch.column(html_col)]
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, pa.string()))

    return rows.mapInArrow(step, rows.schema)
