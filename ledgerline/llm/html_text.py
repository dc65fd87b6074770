"""Extract the main text of web pages by the distribution of text over line blocks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterator
from html.parser import HTMLParser
from itertools import dropwhile, groupby
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.storage import text_batches

WINDOW = 3  # lines whose lengths are summed
SURGE = 0.05  # least sum of a window inside a stretch of text, as a share of the page's largest
SHORT_LINK = 20  # characters of a link in a menu, at most on average
TAG_START = re.compile(r"<[a-zA-Z/!?]")
LEGAL_LINE = re.compile(r"(©|\(c\)|copyright\b)|.*\ball rights reserved\b", re.IGNORECASE)

# Elements that never hold readable text.
SILENT_TAGS = frozenset("script style noscript template iframe svg canvas button select textarea head title".split())
BORDER_TAGS = frozenset(("nav", "header", "footer"))
# Elements whose content is not part of an article.
ASIDE_TAGS = BORDER_TAGS | SILENT_TAGS | frozenset("aside form menu dialog".split())
# Elements that start a new block of text.
BLOCK_TAGS = frozenset(
    "address article blockquote body dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li main ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
MAIN_TAGS = frozenset(("article", "main"))
# Elements that end when one of their kind starts, unless a new list or table holds it.
SIBLINGS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"}}
LISTS = frozenset("ul ol menu dl table".split())
CONTAINERS = frozenset("body div html section td".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# A class, id or role made of these words marks reader comments, which have texts and articles of their own.
COMMENT_NAMES = frozenset("comment comments disqus replies responses".split())
# Others mark menus and sidebars. They stand beside an article, not in it.
BORDER_NAMES = frozenset(
    "breadcrumb breadcrumbs colophon complementary contentinfo crumbs footer header masthead menu nav navbar navigation sidebar "
    "toolbar topbar".split()
)
# These mark notices, adverts and other inserts, which may interrupt an article.
INSERT_NAMES = frozenset(
    "ad ads advert advertisement banner cookie cookies gdpr hidden newsletter notice popup promo related search share sharing social "
    "sponsor sponsored subscribe".split()
)
MARKS = COMMENT_NAMES | BORDER_NAMES | INSERT_NAMES
# Words that may stand beside them in a name: "site-footer" is a footer, but "has-sidebar" is no sidebar.
QUALIFIERS = frozenset(
    "area bar bottom box buttons consent container form global left links list main page posts primary right secondary section site "
    "top widget wrapper".split()
)
NAME_PARTS = re.compile(r"[^\W_]+")


def _marks(attrs: list[tuple[str, str | None]]) -> set[str]:
    """The marking words of an element: of each class, id or role that has no other meaning, and whether it is hidden."""
    found = {"hidden" for key, _ in attrs if key == "hidden"}
    for name in " ".join(value for key, value in attrs if key in ("class", "id", "role") and value).lower().split():
        words = set(NAME_PARTS.findall(name))
        if words <= MARKS | QUALIFIERS:
            found |= words & MARKS
    return found


class _Element:
    """An element, with the articles in it and the lengths of its text: outside of links, and inside of an article."""

    __slots__ = ("articles", "border", "chars", "gone", "link", "main", "main_chars", "marked", "parent", "share", "tag", "within")

    def __init__(self, tag: str, parent: _Element | None, marks: set[str], comments: bool) -> None:
        self.tag, self.parent = tag, parent
        free = tag in ("html", "body", *MAIN_TAGS)
        self.border = tag in BORDER_TAGS or not free and not marks.isdisjoint(BORDER_NAMES | COMMENT_NAMES)
        self.marked = tag in ASIDE_TAGS or not free and bool(marks)
        self.gone = tag in SILENT_TAGS or not comments and not free and not marks.isdisjoint(COMMENT_NAMES)
        self.main, self.link, self.articles = tag in MAIN_TAGS, tag == "a", int(tag in MAIN_TAGS and not self.gone)
        if parent:
            self.gone, self.main, self.link = self.gone or parent.gone, self.main or parent.main, self.link or parent.link
        self.chars = self.main_chars = self.share = 0
        self.within = False

    def left_out(self, page: _Element) -> bool:
        """Whether a marked element is apart from the article, and not a wrapper around it or around most of the text."""
        beside = self.border or self.tag == "aside"
        wraps = self.articles > 0 and (not beside or 2 * self.main_chars > page.main_chars)
        return self.marked and not wraps and (self.tag in BORDER_TAGS or 2 * self.chars <= page.chars)


class _Line(NamedTuple):
    text: str
    holder: _Element
    main: bool = False
    heading: bool = False
    linked: int = 0
    links: int = 0

    @property
    def own(self) -> int:
        """Length of the text outside of links; punctuation between links is none."""
        return 0 if 4 * self.linked > 3 * len(self.text) else len(self.text) - self.linked


class _Page(HTMLParser):
    """Collects a page's elements, and its text in pieces; a piece without text ends a line."""

    def __init__(self, comments: bool) -> None:
        super().__init__(convert_charrefs=True)
        self.comments = comments
        self.elements = [_Element("", None, set(), comments)]
        self.open = self.elements[:]
        self.count: Counter[str] = Counter()
        self.pieces: list[tuple[_Element, str | None]] = []

    def close_to(self, tags: Container[str], limits: Container[str] = ()) -> None:
        """Close the innermost open element of these tags and all in it, unless one of ``limits`` stands between."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                self.count.subtract(e.tag for e in self.open[i:])
                del self.open[i:]
                return
            if self.open[i].tag in limits:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        block = tag in BLOCK_TAGS or tag in ASIDE_TAGS
        if block and tag not in SILENT_TAGS:
            for unclosed in ("head", "p"):
                if self.count[unclosed]:
                    self.close_to((unclosed,))
        if tag in SIBLINGS and any(self.count[t] for t in SIBLINGS[tag]):
            self.close_to(SIBLINGS[tag], LISTS)
        if tag == "br":
            self.pieces.append((self.open[-1], " "))
        if tag in VOID_TAGS:
            if block:
                self.pieces.append((self.open[-1], None))
            return
        element = _Element(tag, self.open[-1], _marks(attrs), self.comments)
        self.elements.append(element)
        self.open.append(element)
        self.count[tag] += 1
        if block or element.border:
            self.pieces.append((element, None))

    def handle_endtag(self, tag: str) -> None:
        if self.count[tag]:
            self.close_to((tag,), () if tag in MAIN_TAGS else MAIN_TAGS)
        if tag in BLOCK_TAGS or tag in ASIDE_TAGS:
            self.pieces.append((self.open[-1], None))

    def handle_data(self, data: str) -> None:
        element = self.open[-1]
        if not element.gone:
            self.pieces.append((element, data))
            size = len("".join(data.split()))
            element.chars += 0 if element.link else size
            element.main_chars += size if element.main else 0

    def lines(self) -> list[_Line]:
        """The page's blocks; menus and the like leave blank lines, so text on either side stands apart."""
        page = self.elements[0]
        for e in reversed(self.elements[1:]):
            e.parent.chars += e.chars
            e.parent.main_chars += e.main_chars
            e.parent.articles += e.articles
        for e in self.elements[1:]:
            e.gone = e.gone or e.parent.gone or e.left_out(page)
        lines: list[_Line] = []
        parts: list[tuple[_Element, str]] = []
        for element, data in [*self.pieces, (page, None)]:
            if data is not None:
                if not element.gone:
                    parts.append((element, data))
                continue
            text = " ".join("".join(x for _, x in parts).split())
            if text:
                holder = next(e for e, x in parts if x.strip())
                main, heading = holder.main, holder.tag in HEADINGS or holder.parent is not None and holder.parent.tag in HEADINGS
                while holder.parent and holder.tag not in BLOCK_TAGS:
                    holder = holder.parent
                if holder.parent and holder.tag not in CONTAINERS:
                    holder = holder.parent
                linked = sum(len(" ".join(x.split())) for e, x in parts if e.link)
                lines.append(_Line(text, holder, main, heading, linked, len({id(e) for e, x in parts if e.link and x.strip()})))
            parts.clear()
            if element.gone and element.border and not element.main and not element.parent.gone:
                lines += [_Line("", page)] * WINDOW
        return lines

    def article(self, stretches: list[list[_Line]]) -> list[list[_Line]]:
        """The stretch with the most text, and those that stand in the same element or are as dense with text.

        Short lines at the ends of a stretch go if they stand outside of that element: they belong to the page around it.
        """

        def density(stretch: list[_Line]) -> float:
            return sum(x.own for x in stretch) / len(stretch)

        longest = max(stretches, key=lambda s: sum(x.own for x in s))
        for x in longest:
            x.holder.share += x.own
        for e in reversed(self.elements[1:]):
            e.parent.share += e.share
        around = [e for e in self.elements if 2 * e.share > self.elements[0].share][-1]
        for e in self.elements:
            e.within = e is around or e.parent is not None and e.parent.within
        dense = density(longest)
        kept = [s for s in stretches if s is longest or any(x.holder.within for x in s) or 2 * density(s) >= dense]

        def outside(line: _Line) -> bool:
            return not line.holder.within and not line.heading and 4 * line.own < dense

        for s in kept:
            while len(s) > 1 and (outside(s[-1]) or LEGAL_LINE.match(s[-1].text) and 2 * s[-1].own < dense):
                s.pop()
            start = next((i for i, line in enumerate(s) if not outside(line)), 0)
            del s[:start]
        return kept


def _without_menus(lines: list[_Line]) -> list[_Line]:
    """Leave out rows of two or more short links without other text, such as tabs, tags and share buttons."""
    kept: list[_Line] = []
    for bare, group in groupby(lines, key=lambda x: x.links > 0 and x.own == 0):
        rows = list(group)
        links = sum(x.links for x in rows)
        if not bare or links < 2 or sum(x.linked for x in rows) > SHORT_LINK * links:
            kept += rows
    return kept


def _stretches(lines: list[_Line]) -> list[list[_Line]]:
    """Cut out the text between each surge and the next dive of the summed lengths.

    Lengths count text outside of links. A surge is where the sum over three lines reaches a twentieth of the page's
    largest; a dive is where it is back at zero, so short lines inside an article don't end it. Links at either end of
    a stretch are not part of it.
    """
    lengths = [line.own for line in lines]
    sums = [sum(lengths[i : i + WINDOW]) for i in range(len(lengths))]
    least = max(1, SURGE * max(sums, default=0))
    found: list[list[_Line]] = []
    for text, group in groupby(range(len(lines)), key=lambda i: sums[i] > 0):
        places = [i for i in dropwhile(lambda i: sums[i] < least, group) if lengths[i]]
        if text and places:
            found.append(lines[places[0] : places[-1] + 1])
    return found


def main_text(html: str | None) -> str:
    """The blocks of a page's article, joined by blank lines.

    Markup goes first, and each block becomes a line. The lengths of text outside of links are summed over a sliding
    window of three lines; the text between a surge of the sum and its next dive is a stretch. Menus consist of links,
    so they make a dive without being known by name. The stretch with the most text is the article, with those that
    share its parent element or its density of text: a menu may interrupt an article.

    Tags and names only help: elements that are known as menus, notices and the like are left out first, but never one
    that wraps the article or most of the page's text. Where a page marks its article, all lines in it count but rows
    of short links. Reader comments count only on a page that has no other text, and links on one that has nothing else.
    Markup that the page never closes is dropped. The time grows in line with the page's length.
    """
    html = html or ""
    tail = html.rfind(">") + 1
    unclosed = TAG_START.search(html, tail)
    html = html[: unclosed.start()] if unclosed else html
    return _main_text_of(html, comments=False) or _main_text_of(html, comments=True)


def _main_text_of(html: str, comments: bool) -> str:
    page = _Page(comments)
    page.feed(html)
    page.close()
    lines = page.lines()
    marked = [line for line in lines if line.main and line.text]
    if marked:
        return "\n\n".join(line.text for line in _without_menus(marked) or marked)
    stretches = _stretches(lines)
    kept = page.article(stretches) if stretches else [[line for line in lines if line.text]]
    return "\n\n".join(line.text for stretch in kept for line in _without_menus(stretch) if line.text)


@F.pandas_udf(T.StringType())
def _main_text(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in pages:
        yield pd.Series([main_text(html) for html in batch], dtype=object)


def extract_text(pages: DataFrame, html_col: str = "html", to: str = "text") -> DataFrame:
    """Add the main text of each page; character references are decoded and a page without text gives an empty one.

    Null pages count as empty. Pages are handled one by one, so repeated rows give repeated texts and an empty table
    stays empty. A column that already has the name ``to`` is replaced.
    """
    text_batches(pages.sparkSession)
    return pages.withColumn(to, _main_text(html_col))
