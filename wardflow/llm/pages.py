"""Main text of web pages by block rules in two passes.

A page is cut into text blocks. Markup that is never part of an article (menus, footers, forms,
adverts, comments) rules its blocks out. The first pass judges the others by their length, their
share of stop words and their share of linked text, as good, bad or undecided; the second lets each
undecided block inherit the label of its nearest decided neighbour.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
the of and to in is that for it on with as are be this by was at or from an not have has but which
der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er sie
de la le et les des en un une du que est pour qui dans par sur pas plus au ne se ce il sont avec ou
el los y del las con por para su lo como más pero sus al este ya entre cuando muy sin sobre ser
""".split())

#: Elements whose content is no text of the page.
RAW_ELEMENTS = frozenset("script style noscript template textarea select svg math iframe object canvas audio video title".split())
#: Elements that hold no part of an article.
SIDE_ELEMENTS = frozenset("nav footer aside form button dialog menu head".split())
#: Names (class, id or role) that mark parts beside the article, alone or with ``PLAIN_WORDS``: "comment-list"
#: is such a name; "has-sidebar" and "share-prices" are not.
SIDE_WORDS = frozenset("""
ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion sidebar sidebars nav navbar navigation
menu menus breadcrumb breadcrumbs footer cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe
comment comments disqus replies respond share sharing social related recommended login signup search pagination pager widget
complementary contentinfo masthead toolbar copyright disclaimer hidden
""".split())
#: Those whose parts hold articles of their own, as each comment or each linked story may be one.
OTHER_ARTICLES = frozenset("""
ad ads advert adverts advertisement advertising sponsor sponsored promo promotion comment comments disqus replies respond related recommended
""".split())
#: Words in a name that only say what shape or place an element has.
PLAIN_WORDS = frozenset("""
area article articles bar block bottom box btn button buttons col column container div footer form global google gpt group header icon icons
inner item items left link links list main mobile news outer page panel post posts primary right row secondary section site slot sticky
stories story thread tools top unit user visually wrap wrapper x
""".split())
INLINE_ELEMENTS = frozenset("""
a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr
""".split())
VOID_ELEMENTS = frozenset("area base br col embed hr img input link meta param source track wbr".split())

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?][^>]*>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HEADING = re.compile("h[1-6]")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"""\shidden(?=[\s=/]|$)|display\s*:\s*none""", re.I)
_LETTERS = re.compile(r"[^\W\d_]+")

LONG_BLOCK = 70
LEAST_STOP_WORDS = 0.15
MOST_LINKED = 0.5
#: How an element stands to the article: part of it, beside it by its name unless it holds the article, or beside it.
TEXT, NAMED_SIDE, SIDE = range(3)


@dataclass
class Block:
    """Text between two block borders, where it stands, and how much of it is linked.

    ``wrapped`` is text of an article inside an element whose name marks it as beside the article.
    """

    side: bool
    main: bool
    wrapped: bool = False
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, without empty ones."""
    blocks: list[Block] = []
    open_: list[tuple[str, int, bool, bool]] = [("", TEXT, False, False)]  # element, beside the article, inside it, wrapped
    links, at, block = 0, 0, Block(False, False)
    muted: list[str] = []  # inline elements of one kind, of which the outermost is beside the article

    def border(side: int = TEXT) -> Block:
        if block.parts and block.text:
            blocks.append(block)
        return Block(bool(open_[-1][1] or side), *open_[-1][2:])

    def add(text: str) -> None:
        if muted:
            return
        block.parts.append(text)
        block.linked += len(text) if links else 0

    place = 0
    while tag := _TAG.search(page, place):
        if tag.start() > at:
            add(page[at: tag.start()])
        at = place = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        closing, attributes = tag[1] or tag[4], tag[3] or tag[6] or ""
        if name in RAW_ELEMENTS and not closing:
            if not attributes.endswith("/"):
                end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
                at = place = end.end() if end else len(page)
        elif name in INLINE_ELEMENTS and name not in VOID_ELEMENTS:
            if muted and name == muted[0]:
                muted.pop() if closing else muted.append(name)
            elif not muted and not closing and attributes and _side(name, attributes, True) == SIDE:
                muted.append(name)
            if name == "a":
                links = 0 if closing else 1
        elif name == "br":
            add(" ")
        elif name and name not in INLINE_ELEMENTS:
            muted.clear()
            if name == "li" and not closing:  # ends the item before it in the same list
                last = next((i for i in range(len(open_) - 1, 0, -1) if open_[i][0] in ("li", "ul", "ol")), 0)
                if open_[last][0] == "li":
                    del open_[last:]
            side = TEXT if closing else _side(name, attributes, open_[-1][2])
            if closing:
                depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i][0] == name), 0)
                if depth:
                    del open_[depth:]
            elif name not in VOID_ELEMENTS and name not in ("p", "html", "body"):
                _, around, main, wrapped = open_[-1]
                if name in ("article", "main"):
                    main, wrapped = True, wrapped or around == NAMED_SIDE
                    around = TEXT if around == NAMED_SIDE else around
                open_.append((name, max(around, side), main, wrapped))
            links = 0 if closing else links
            block = border(side)
    add(page[at:])
    border()
    return blocks


def _side(name: str, attributes: str, inside: bool) -> int:
    if name in SIDE_ELEMENTS or name == "header" and not inside or _HIDDEN.search(attributes):
        return SIDE
    if name in ("main", "body") or _HEADING.fullmatch(name):
        return TEXT
    found = TEXT
    for value in _NAMES.findall(attributes):
        for one in value.strip("\"'").split():
            words = {w.lower() for w in _NAME_WORDS.findall(one)}
            if words & SIDE_WORDS and words <= SIDE_WORDS | PLAIN_WORDS:
                found = max(found, SIDE if words & OTHER_ARTICLES else NAMED_SIDE)
    return TEXT if name == "article" and found == NAMED_SIDE else found


def judge(block: Block, declared: bool, known: bool = True) -> bool | None:
    """First pass: whether a block is article text; None if undecided.

    Text in an element that the page declares as its article is at worst undecided for want of stop words.
    On a page in a language whose stop words are not ``known``, length and links decide alone.
    """
    text = block.text
    if block.linked > MOST_LINKED * len(text):
        return False
    if len(text) < LONG_BLOCK:
        return None
    words = _LETTERS.findall(text.lower())
    if not known or sum(w in STOP_WORDS for w in words) >= LEAST_STOP_WORDS * max(1, len(words)):
        return True
    return None if declared else False


def _without_lesser(blocks: list[Block]) -> list[Block]:
    """Leaves out wrapped articles, or all else if they hold the page's running text and no other article does."""
    wrapped, free = [b for b in blocks if b.wrapped], [b for b in blocks if not b.wrapped]
    if not wrapped or any(b.main for b in free):
        return free
    running = [sum(len(b.text) for b in part if judge(b, True)) for part in (wrapped, free)]
    return wrapped if running[0] >= running[1] else free


def main_text(page: str | None) -> str:
    """The article text of a page: its blocks joined by one space; empty for null or if there is none.

    Character references are decoded and white space becomes one space. If the page has an ``article`` or
    ``main`` element with text, only blocks inside count, and a list of links there says nothing about its
    neighbours. Blocks that no decided neighbour helps are kept. If no block of the page has enough of the
    stop words, the page is taken to be in another language. A block as near to a good as to a bad neighbour is kept.
    """
    blocks = _without_lesser([b for b in page_blocks(page or "") if not b.side])
    declared = any(b.main for b in blocks)
    blocks = [b for b in blocks if b.main or not declared]
    labels = [judge(b, declared) for b in blocks]
    if not declared and True not in labels:
        labels = [judge(b, declared, known=False) for b in blocks]
    decided = [i for i, label in enumerate(labels) if label or label is False and not declared]
    kept, near = [], 0
    for i, block in enumerate(blocks):
        if (label := labels[i]) is None and decided:
            while near + 1 < len(decided) and abs(decided[near + 1] - i) < abs(decided[near] - i):
                near += 1
            tied = near + 1 < len(decided) and abs(decided[near + 1] - i) == abs(decided[near] - i)
            label = labels[decided[near]] or tied and labels[decided[near + 1]]
        if label is not False:
            kept.append(block.text)
    return " ".join(kept)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every row of ``pages`` (``page_id, url, html``); texts are never null."""
    return pages.select("page_id", "url", F.pandas_udf(lambda h: pd.Series(map(main_text, h), dtype=object), "string")("html").alias("text"))
