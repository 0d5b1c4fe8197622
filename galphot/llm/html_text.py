"""Main text of web pages, by two passes of block rules.

A page is cut into blocks at its block-level tags. The first pass decides each
block on its own: blocks in containers that hold no article text (menus, footers,
adverts, forms, comments and so on) are bad, blocks made of links are bad, long
blocks with many stop words are good, and the rest is left open. The second pass
gives an open block the label of the nearest decided block, first right within its own
section of the page, then in sections inside it, then within the sections around it. Text inside <article> or
<main> counts as decided if nothing near it is.

A class, id or role can name a container of no article text, but also describe the page
(`has-sidebar`). So it excludes no element that holds an <article> or <main>, or most of
the page's text, unless it names a container and there is article text outside it.

Where a page has hardly any known stop word, it is in another language, and long blocks
are decided by their length and links alone.

Elements and sections are numbered in page order, parents before children, so what holds for
an element is added up or handed down in one pass, however deeply a page is nested.

Defined results: a NULL or empty page, or one without article text, gives ''.
Unclosed tags, stray closing tags and unclosed comments are read as browsers do
as far as the standard library's tokeniser goes. Repeated rows give repeated results.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galphot.session import ship_package

#: Frequent words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his i in is it its not of on or she so that the their
they this to was we were which who will with you
aber als am auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für haben hat ich im
ist mit nach nicht noch nur oder sein sich sie sind so über um und von war was wie wird zu zum zur
au aux avec ce ces cette comme dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas
plus pour qui que sa se ses son sont sur un une vous
al con como de del el ella en entre es esta este fue ha la las lo los más no para pero por que se ser sin sobre
su sus un una y ya
""".split())

INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp
small span strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never article text.
EXCLUDED = frozenset("""nav footer aside header form script style noscript template head menu dialog iframe svg math
object applet canvas audio video select button textarea fieldset title""".split())
ARTICLE = frozenset(["article", "main"])
#: Elements that end an open paragraph of the same kind.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())
#: Elements that end an open paragraph, and those that don't end an open head.
ENDS_PARAGRAPH = frozenset("""address article aside blockquote center details dialog div dl fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hr main menu nav ol pre section table ul""".split())
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Words in class, id or role that mark a container as something else than the article.
OTHER_ROLES = frozenset("""ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments
complementary contentinfo cookie cookies consent disqus dialog footer form gdpr header login masthead menu menubar modal
nav navbar navigation newsletter notice notices notification outbrain pager pagination popup privacy promo promotion
related reply replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe taboola toolbar
widget widgets""".split())

LONG_WORDS, SHORT_WORDS, STOP_SHARE, LINK_SHARE = 25, 10, 0.2, 0.5
#: A page with a smaller share of stop words is in another language. Characters that count as a word there.
KNOWN_SHARE, WORD_LENGTH = 0.03, 6


class _Open(NamedTuple):
    """An open element: what holds for the text inside it."""

    tag: str
    section: int
    excluded: bool
    article: bool
    named: int  # the innermost element around it that a class, id or role may exclude, or -1
    headline: bool  # inside an <h1>


class _Block(NamedTuple):
    text: str
    linked: int  # characters inside links
    section: int
    excluded: bool
    article: bool
    named: int


class _Blocks(HTMLParser):
    """Collects the blocks of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Open("", 0, False, False, -1, False)]
        self.tags: Counter[str] = Counter()  # of the open elements
        self.parent = [-1]  # of each section
        self.links, self.linked, self.parts = 0, 0, []
        self.blocks: list[_Block] = []
        # Of each named element: the named element around it, whether a name starts with the
        # excluding word, and whether it holds an article.
        self.around: list[int] = []
        self.container: list[bool] = []
        self.wrapper: list[bool] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            last = self.open[-1]
            named = -1 if last.article and last.headline else last.named
            self.blocks.append(_Block(text, self.linked, last.section, last.excluded, last.article, named))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.links += 1
        if tag in INLINE and not attrs:
            return
        if tag == "br":
            self.parts.append("\n")
            return
        names = [re.split(r"[^a-z]+", name) for k, v in attrs if v and k in ("class", "id", "role") for name in v.lower().split()]
        if self.open[-1].article:  # an article's header holds its heading
            names = [[w for w in name if w != "header"] for name in names]
        other = any(not OTHER_ROLES.isdisjoint(name) for name in names) and tag not in ("html", "body", "article", "main")
        if self.open[-1].article and re.fullmatch("h[1-6]", tag):
            other = False
        container = any(name and name[0] in OTHER_ROLES for name in names)
        if tag in INLINE:
            if other:
                self.end_block()
                self.push(tag, False, other, container)
            return
        self.end_block()
        last = self.open[-1].tag
        if last == tag in SELF_ENDING or last == "p" and tag in ENDS_PARAGRAPH or last == "head" and tag not in IN_HEAD:
            self.close_from(len(self.open) - 1)
        if tag in VOID:
            return
        self.push(tag, tag in EXCLUDED and not (tag == "header" and self.open[-1].article), other, container)

    def push(self, tag: str, excluded: bool, other: bool, container: bool) -> None:
        _, section, above, article, named, headline = self.open[-1]
        if tag in ARTICLE and named >= 0:
            self.wrapper[named] = True
        if other:
            self.around.append(named)
            self.container.append(container)
            self.wrapper.append(False)
            named = len(self.around) - 1
        if tag not in SELF_ENDING and not re.fullmatch("h[1-6]", tag):
            self.parent.append(section)
            section = len(self.parent) - 1
        self.tags[tag] += 1
        self.open.append(_Open(tag, section, above or excluded, article or tag in ARTICLE, named, headline or tag == "h1"))

    def close_from(self, i: int) -> None:
        """End the open elements from number i on."""
        self.tags.subtract(x.tag for x in self.open[i:])
        del self.open[i:]

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag == "br":
            self.parts.append("\n")
            return
        for i in range(len(self.open) - 1, 0, -1) if self.tags[tag] else ():
            if self.open[i].tag == tag:
                self.end_block()
                self.close_from(i)
                return
            if tag in SELF_ENDING and self.open[i].tag not in SELF_ENDING and self.open[i].tag not in INLINE:
                break
        if tag not in INLINE:
            self.end_block()

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        if self.links:
            self.linked += len("".join(data.split()))


def _stop_words(words: list[str]) -> int:
    return sum(w.strip(".,;:!?\"'()").lower() in STOP_WORDS for w in words)


def _first_pass(text: str, linked: int, excluded: bool, article: bool, known: bool = True) -> bool | None:
    """True: article text; False: not; None: open. `known`: the page's language has stop words here."""
    words = text.split()
    if excluded or linked > LINK_SHARE * sum(map(len, words)):
        return False
    if not known:
        length = max(len(words), sum(map(len, words)) // WORD_LENGTH)  # some languages have no spaces
        return True if length >= (SHORT_WORDS if article else LONG_WORDS) else None
    stops = _stop_words(words) / len(words)
    if len(words) >= SHORT_WORDS and stops >= STOP_SHARE and (article or len(words) >= LONG_WORDS):
        return True
    return None if article or len(words) < LONG_WORDS or stops else False


def _excluded(parser: _Blocks) -> list[_Block]:
    """The parser's blocks, with what a class, id or role excludes marked as excluded."""
    around, wrapper = parser.around, parser.wrapper
    held, total = [0] * len(around), 0
    for block in parser.blocks:
        if not block.excluded and block.linked <= LINK_SHARE * len(block.text):
            total += len(block.text)
            if block.named >= 0:
                held[block.named] += len(block.text)
    for i in range(len(around) - 1, -1, -1):
        if around[i] >= 0:
            held[around[i]] += held[i]
            wrapper[around[i]] |= wrapper[i]
    # The innermost believed element around each named one, itself included. Entry -1 stands for none.
    believed = [-1] * (len(around) + 1)
    for i, outer in enumerate(around):
        believed[i] = believed[outer] if wrapper[i] else i
    inside: dict[int, list[_Block]] = {}
    for block in parser.blocks:
        inside.setdefault(believed[block.named], []).append(block)
    # Elements with most of the text lie in each other. From the outermost on, each is
    # believed only if there is article text outside it; what it held is outside from then on.
    dropped = {-1}
    article = text = False
    new = inside.get(-1, [])
    for i in [i for i in range(len(around)) if believed[i] == i and 2 * held[i] > total]:
        article = article or any(b.article and not b.excluded for b in new)
        text = text or any(_first_pass(b.text, b.linked, b.excluded, b.article) for b in new)
        if article or parser.container[i] and text:
            break
        dropped.add(i)
        new = inside.get(i, [])
    return [b._replace(excluded=b.excluded or believed[b.named] not in dropped) for b in parser.blocks]


def main_blocks(html: str | None) -> list[str]:
    """The article's blocks in page order."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    blocks = _excluded(parser)
    first = [_first_pass(b.text, b.linked, b.excluded, b.article) for b in blocks]
    if True not in first:
        words = [w for b in blocks if not b.excluded for w in b.text.split()]
        if _stop_words(words) < KNOWN_SHARE * len(words):
            first = [_first_pass(b.text, b.linked, b.excluded, b.article, False) for b in blocks]
    return [b.text for b, label in zip(blocks, _second_pass(blocks, first, parser.parent)) if label]


def _second_pass(blocks: list[_Block], first: list[bool | None], parent: list[int]) -> list[bool]:
    """The labels of all blocks: open ones take that of the nearest decided block."""
    decided = [i for i, (label, block) in enumerate(zip(first, blocks)) if label is not None and not block.excluded]
    own: dict[int, list[int]] = {}
    for i in decided:
        own.setdefault(blocks[i].section, []).append(i)
    # The decided blocks in a section or below it follow each other: they are decided[start:end].
    start, end = [len(decided)] * len(parent), [0] * len(parent)
    for at, i in enumerate(decided):
        section = blocks[i].section
        start[section], end[section] = min(start[section], at), at + 1
    for section in range(len(parent) - 1, 0, -1):
        outer = parent[section]
        start[outer], end[outer] = min(start[outer], start[section]), max(end[outer], end[section])
    # The innermost section around each one, itself included, that holds a decided block.
    home = [-1] * (len(parent) + 1)
    for section, outer in enumerate(parent):
        home[section] = section if end[section] else home[outer]
    labels = []
    for i, (label, block) in enumerate(zip(first, blocks)):
        if label is None:
            section = home[block.section]
            if section < 0:
                label = block.article
            elif section in own:
                label = _nearest(own[section], 0, len(own[section]), i, first)
            else:
                label = _nearest(decided, start[section], end[section], i, first)
        labels.append(label)
    return labels


def _nearest(decided: list[int], start: int, end: int, i: int, labels: list[bool | None]) -> bool:
    """The label of the block of decided[start:end] nearest to block i; good wins a tie."""
    at = bisect(decided, i, start, end)
    near = decided[max(start, at - 1):min(end, at + 1)]
    least = min(abs(j - i) for j in near)
    return any(labels[j] for j in near if abs(j - i) == least)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """`pages` without its html column, plus `text`."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [" ".join(main_blocks(h)) for h in batch.column("_html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pa.array(texts, pa.string())], kept + ["text"])

    ship_package(pages.sparkSession)
    kept = [c for c in pages.columns if c not in (html, "text")]
    rows = pages.select(*[F.col(f"`{c}`") for c in kept], F.col(html).cast("string").alias("_html"))
    return rows.mapInArrow(extract, rows.drop("_html").withColumn("text", F.lit("")).schema)
