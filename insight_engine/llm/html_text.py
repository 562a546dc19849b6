"""Main text of web pages: blocks judged first by themselves, then by their neighbours.

A page is cut into blocks at its block-level tags.  The first pass decides what it can: blocks inside
navigation, headers, footers, sidebars, forms, notices, adverts or comments, and blocks made of links,
are not main text; long blocks with a usual share of stop words are.  The second pass gives each
undecided block, most of them short, the label of the nearest decided neighbour in the same part of the page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STOP_WORDS = frozenset("""
a an and are as at be but by for from he in is it not of on or that the this to was we were which with you
als am auch auf aus bei das dem den der des die ein eine er für im ist mit nicht sich sie und von zu
au aux ce dans de des du elle en est et il la le les ne pas par pour que qui se sur un une
al como con de del el en es la las lo los más no para por que se su un una y
""".split())
"""Frequent words of English, German, French and Spanish."""

SKIPPED = frozenset("head title script style noscript template svg math iframe object canvas select textarea button".split())
"""Elements whose content is never text of the page."""

HEAD = frozenset("head title base link meta script style noscript template".split())
"""Elements that may stand in a page's head.  Any other one ends it, as the closing tag is optional."""

ASIDE = frozenset("nav header footer aside form menu dialog".split())
MAIN = frozenset("article main".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = ASIDE | MAIN | frozenset("""
address blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html legend li ol
p pre section summary table tbody td tfoot th thead tr ul
""".split())

ASIDE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|modal|nav\w*|newsletter|"
    r"notice|pager|pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|"
    r"widget|masthead|toolbar|alert|disclaimer|complementary|contentinfo|search)(?:$|[\s_-])", re.I)
"""Class names, ids and roles that mark an element as something beside the main text."""

OTHER_TEXTS = re.compile(r"comment|disqus|replies|respond|related|(?:^|[\s_-])ads?(?:$|[\s_-])|advert|promo|sponsor|sidebar", re.I)
"""Names of parts that may hold articles of their own beside the page's."""

UNFINISHED = re.compile(r"</?[a-zA-Z][^>]*")
"""A tag cut off by the end of the page, which is no text."""

LONG_CHARS = 70
MIN_STOP_SHARE = 0.15
MAX_LINK_SHARE = 0.5


@dataclass
class Block:
    pieces: list[str] = field(default_factory=list)
    link_chars: int = 0
    links: int = 0
    tag: str = ""
    aside: bool = False
    wrappers: tuple[int, ...] = ()
    in_main: bool = False
    text: str = ""
    main: bool | None = None


@dataclass
class Open:
    """An open element, with what it and those around it say of its content."""
    tag: str = ""
    skipped: bool = False
    aside: bool = False
    wrappers: tuple[int, ...] = ()
    main: bool = False


class _Blocks(HTMLParser):
    """Collects the text blocks of one page, with what is known of the elements around each.

    Forms and elements with the name of an aside are numbered wrappers.  One around the page's article is mere
    layout, such as ``has-sidebar``, and marks nothing as aside.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks = [Block()]
        self.open: list[Open] = []
        self.links = 0
        self.wrappers: list[tuple[bool, bool]] = []  # is a form, may hold other articles
        self.layout: set[int] = set()
        self.articles = 0

    def _start_block(self) -> None:
        around = self.open[-1] if self.open else Open()
        if self.blocks[-1].pieces:
            self.blocks.append(Block())
        block = self.blocks[-1]
        block.tag, block.aside, block.wrappers, block.in_main = around.tag, around.aside, around.wrappers, around.main

    def _leave_head(self, tag: str = "") -> None:
        if tag == "body" and [e.tag for e in self.open[-2:]] == ["head", "noscript"]:
            self.open.pop()
        if self.open and self.open[-1].tag == "head" and tag not in HEAD:
            self.open.pop()

    def _wrappers(self, tag: str, attrs: list[tuple[str, str | None]], around: tuple[int, ...]) -> tuple[int, ...]:
        names = [v for k, v in attrs if v and k in ("class", "id", "role") and ASIDE_NAME.search(v)]
        if tag == "form" or names and tag not in ("body", "html"):
            around = (*around, len(self.wrappers))
            self.wrappers.append((tag == "form", any(OTHER_TEXTS.search(v) for v in names)))
        if tag in MAIN:
            self.layout.update(w for w in around if tag == "main" or not self.articles or not self.wrappers[w][1])
            self.articles += tag == "article"
        return around

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._leave_head(tag)
        if tag == "a":
            self.links = 1
            self.blocks[-1].links += 1
        elif tag == "br":
            self.blocks[-1].pieces.append(" ")
        elif tag in BLOCKS or tag in SKIPPED:
            if tag == "p" and self.open and self.open[-1].tag == "p":
                self.open.pop()
            around = self.open[-1] if self.open else Open()
            hidden = any(k == "hidden" for k, _ in attrs)
            in_article = tag == "header" and around.main
            if tag != "hr":
                self.open.append(Open(tag, around.skipped or hidden or tag in SKIPPED,
                                      around.aside or (tag in ASIDE and tag != "form" and not in_article),
                                      self._wrappers(tag, attrs, around.wrappers), around.main or tag in MAIN))
            if tag in BLOCKS:
                self._start_block()

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in BLOCKS | SKIPPED:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        elif tag in BLOCKS or tag in SKIPPED:
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at].tag == tag:
                    del self.open[at:]
                    break
            if tag in BLOCKS:
                self._start_block()

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._leave_head()
        if not (self.open and self.open[-1].skipped):
            self.blocks[-1].pieces.append(data)
            self.blocks[-1].link_chars += self.links * len(data.strip())


def _lift_wrapper(blocks: list[Block], parser: _Blocks) -> None:
    """On a page without an article element, a wrapper with more text than all that is outside of asides is layout
    if it is a form or holds asides itself."""
    sizes, holds = Counter(), set()
    for block in blocks:
        outer = block.wrappers[0] if block.wrappers else None
        if outer is not None and (block.aside or len(block.wrappers) > 1):
            holds.add(outer)
        elif not block.aside:
            sizes[outer] += len(block.text)
    for wrapper, size in sizes.items():
        if wrapper is not None and size > sizes.get(None, 0) and (parser.wrappers[wrapper][0] or wrapper in holds):
            parser.layout.add(wrapper)


def _linked(block: Block) -> bool:
    return block.link_chars > MAX_LINK_SHARE * len(block.text)


def _keep_linked_text(blocks: list[Block]) -> None:
    """Inside an article, a heading or sentence that is one link is text.  Three or more such blocks of one kind in a
    row are a list of links, and so is a block of several."""
    for (linked, _), row in groupby(blocks, lambda b: (_linked(b), b.tag)):
        row = list(row)
        if linked and len(row) < 3:
            for block in row:
                sentence = len(block.text) >= LONG_CHARS or block.text.endswith((".", "!", "?", "…", ".\"", ".”"))
                if block.in_main and block.links <= 1 and (block.tag in HEADINGS or block.tag != "li" and sentence):
                    block.link_chars = 0


def _judge_alone(block: Block) -> bool | None:
    if block.aside or _linked(block):
        return False
    words = block.text.lower().split()
    common = sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words)
    if len(block.text) >= LONG_CHARS and common >= MIN_STOP_SHARE * len(words):
        return True
    return None


def _judge_by_neighbours(blocks: list[Block]) -> list[bool]:
    """Undecided blocks take the label of the nearest decided block in the same part of the page; between two
    equally near, main text wins.  In a part without decided main text, as in short pages and languages without
    stop words here, they are main text inside an article, and outside if no article has text."""
    in_article = any(b.main for b in blocks if b.in_main)
    anywhere = any(b.main or (b.in_main and b.main is None) for b in blocks)
    labels = []
    for part in (True, False):
        decided = [i for i, b in enumerate(blocks) if b.main is not None and b.in_main == part and not b.aside]
        before, after = [None] * len(blocks), [None] * len(blocks)
        for i in decided:
            before[i] = after[i] = i
        for i in range(1, len(blocks)):
            before[i] = before[i] if before[i] is not None else before[i - 1]
        for i in range(len(blocks) - 2, -1, -1):
            after[i] = after[i] if after[i] is not None else after[i + 1]
        labels.append((before, after))
    result = []
    for i, block in enumerate(blocks):
        if block.main is None and not (in_article if block.in_main else anywhere):
            result.append(True)
            continue
        before, after = labels[0 if block.in_main else 1]
        near = sorted((abs(i - j), not blocks[j].main) for j in (before[i], after[i]) if j is not None)
        result.append(block.main if block.main is not None else not near[0][1] if near else block.in_main)
    return result


def main_text(html: str | None) -> str:
    """The main text, one block to a line, white space inside blocks reduced to single spaces."""
    parser, html = _Blocks(), html or ""
    last = html.rfind("<")
    parser.feed(html[:last] if UNFINISHED.fullmatch(html, max(last, 0)) else html)
    parser.close()
    for block in parser.blocks:
        block.text = " ".join("".join(block.pieces).split())
    blocks = [b for b in parser.blocks if b.text]
    if not any(b.in_main for b in blocks):
        _lift_wrapper(blocks, parser)
    _keep_linked_text(blocks)
    for block in blocks:
        block.aside = block.aside or not parser.layout.issuperset(block.wrappers)
        block.main = _judge_alone(block)
    return "\n".join(b.text for b, main in zip(blocks, _judge_by_neighbours(blocks)) if main)


def extract_main_text(pages: DataFrame, html: str, **keep: Column) -> DataFrame:
    """The columns ``keep`` with ``text``, the main text of each whole page (empty for a null or empty page)."""
    rows = pages.select(*[c.alias(name) for name, c in keep.items()], F.col(html).alias("html"))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="html").assign(text=[main_text(h) for h in batch["html"]])

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema if f.name != "html")
    return rows.mapInPandas(extract, f"{kept}text string")
