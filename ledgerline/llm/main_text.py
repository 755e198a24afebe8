"""Main text of web pages by two passes of block rules.

A page is cut into blocks.  The first pass decides what it can: elements for menus and the like,
links, length and the share of function words.  Names in the markup, such as a class ``sidebar``,
count too, unless nearly all of the page's running text is in the element.  The second pass gives each block
left open, mostly short ones, the label of its nearest decided neighbours.

Article markup is a hint.  Neighbours in the same article count before others.  An article with
little prose beside a longer text is a teaser, and so is a little prose beside a long article;
either needs longer blocks to count as main text.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from ledgerline.llm.frames import read_table

# Function words of the languages the rules know.
STOP_WORDS = frozenset("""
a an and are as at be but by for from has have he her his i if in into is it its not of on or she that the their
they this to was we were which will with you
aber als am an auch auf aus bei bin bis das dem den der des die durch ein eine einen einer es für hat ich im in ist
mit nach nicht noch oder sich sie sind so über um und von vor war was werden wie wird zu zum zur
au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas plus pour
qu que qui sa se ses son sont sur un une vous
al como con de del el ella en es esta este ha la las lo los más no o para pero por que se ser si sin sobre su sus un
una y ya
""".split())

LONG_WORDS = 12
STOP_SHARE = 0.2
LINK_SHARE = 0.5
# With a smaller share of listed function words in its long blocks, a page is in another language.
KNOWN_SHARE = 0.08
# A part of the page with less than this share of the longest part's prose is beside the text,
# and there only blocks of so many words are decided by their function words.
BESIDE_SHARE = 0.25
BESIDE_WORDS = 30

# What begins like a tag and never closes is text.  It ends where attributes would, so no part of a
# page is read twice.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|select|object)\b(?:[^<>"']|"[^"]*"|'[^']*')*+>
     .*?(?:</(?P=raw)\s*>|\Z)
    |<[!?][^>]*+>?
    |<(?P<end>/?)(?P<name>[a-z][^\s/<>]*+)(?P<attributes>(?:[^<>"']|"[^"]*"|'[^']*')*+)["']?>?""", re.S | re.I | re.X)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
# Words, and in scripts that don't part them, pairs of characters.
_WORD = re.compile(r"[\u3040-\u30ff\u3400-\u9fff]{1,2}|[^\W\d_\u3040-\u30ff\u3400-\u9fff]+")
_SENTENCE = re.compile(r"[.!?\u2026\u3002\uff01\uff1f\u0964\u061f](?:\s|$|[\"'\u201d\u00bb)])|[\u3002\uff01\uff1f]")

BLOCKS = frozenset("""address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul
""".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
AROUND = frozenset("aside button dialog footer form head header menu nav".split())
# Words in class, id or role that name a part of the page around its text.
AROUND_NAMES = frozenset("""ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
comments complementary consent contentinfo cookie cookies copyright disclaimer disqus footer form gdpr header legal login
masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promotion recommended
related reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar
widget""".split())


# Parts of a name that turn it from the page's own parts to the article's, or deny them.
OWN_NAMES = frozenset("article category content entry has main no page post story tag type with without wrap wrapper".split())


@dataclass
class Block:
    around: bool
    # Number of the innermost article, -1 in the main element outside articles, 0 elsewhere.
    article: int
    heading: bool
    # Number of the innermost element whose name says that it surrounds the text, 0 without one.
    named: int
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    label: bool | None = None


@dataclass
class Tag:
    name: str
    outside: bool
    article: int
    named: int


def _hidden(attributes: dict[str, str]) -> bool:
    return ("hidden" in attributes or attributes.get("aria-hidden") == "true"
            or bool(re.search(r"display\s*:\s*none", attributes.get("style", ""))))


def _names_surroundings(attributes: dict[str, str]) -> bool:
    """Whether a class, id or role names a part around the text, such as ``site-footer`` or ``comments``."""
    for key in ("class", "id", "role"):
        for name in attributes.get(key, "").split():
            words = [w for w in re.split(r"[^a-z]+", name) if w]
            if not AROUND_NAMES.isdisjoint(words) and OWN_NAMES.isdisjoint(words):
                return True
    return False


class Page:
    """A page's blocks of text in order, with what the markup says about them.

    ``inside`` has, for each element named as surroundings, the number of such an element around it.
    """

    def __init__(self, page: str) -> None:
        self.found: list[Block] = []
        self.inside = [0]
        self.tags: list[Tag] = []
        self.open: Counter[str] = Counter()
        self.block_tags: list[int] = []
        self.around = self.articles = 0
        self.current: Block | None = None
        last = 0
        for m in _TOKEN.finditer(page):
            self._text(page[last:m.start()])
            last = m.end()
            name = (m["name"] or "").lower()
            if not name:
                continue
            if page[last - 1] != ">":
                self._text(m[0])
                continue
            if name in BLOCKS:
                self.current = None
            elif name in ("br", "td", "th"):
                self._text(" ")
            if m["end"]:
                if self.open[name]:
                    self._close(name)
            elif name not in EMPTY:
                self._open(name, m["attributes"])
        self._text(page[last:])

    def _close(self, *names: str) -> None:
        """Close the innermost element of one of these names and all that is open in it."""
        while True:
            tag = self.tags.pop()
            self.open[tag.name] -= 1
            self.around -= tag.outside
            if tag.name in BLOCKS:
                self.block_tags.pop()
            if tag.name in names:
                return

    def _open(self, name: str, given: str) -> None:
        if name in BLOCKS and self.block_tags:
            above = self.tags[self.block_tags[-1]].name
            if above == "p" or above == name == "li":
                self._close(above)
        attributes = {k.lower(): v.strip("\"'").lower() for k, v in _ATTRIBUTE.findall(given)} if given else {}
        if name in ("article", "main"):
            # An article never lies in a menu or header; one of these was left open.
            while self.open["nav"] or self.open["header"]:
                self._close("nav", "header")
        top = self.tags[-1] if self.tags else Tag("", False, 0, 0)
        article, named = top.article, top.named
        if name == "article":
            self.articles += 1
            article = self.articles
        elif name == "main":
            article = article or -1
        heads_article = name == "header" and self.open["article"] > 0
        if name not in ("html", "body", "main") and not heads_article and _names_surroundings(attributes):
            self.inside.append(named)
            named = len(self.inside) - 1
        outside = name != "body" and _hidden(attributes) or name in AROUND and not heads_article
        if name in BLOCKS:
            self.block_tags.append(len(self.tags))
        self.tags.append(Tag(name, outside, article, named))
        self.open[name] += 1
        self.around += outside

    def _text(self, piece: str) -> None:
        if not piece:
            return
        if self.current is None:
            top = self.tags[-1] if self.tags else Tag("", False, 0, 0)
            self.current = Block(self.around > 0, top.article, any(self.open[h] for h in HEADINGS), top.named)
            self.found.append(self.current)
        piece = html.unescape(piece)
        self.current.parts.append(piece)
        if self.open["a"]:
            self.current.linked += len(piece.strip())


def _surroundings(page: Page, prose: Counter[int]) -> list[bool]:
    """For each element named as surroundings, whether it is: not if nearly all of the page's text is in it.

    ``prose`` has the words of running text directly in each such element, and at 0 those outside.
    Elements are judged in page order, from the outside in.
    """
    within = [prose[i] for i in range(len(page.inside))]
    for i in range(len(within) - 1, 0, -1):
        if page.inside[i]:
            within[page.inside[i]] += within[i]
    text, verdicts = prose[0], [False]
    for i in range(1, len(within)):
        verdicts.append(verdicts[page.inside[i]] or text >= BESIDE_SHARE * within[i])
        if not verdicts[i]:
            text += prose[i]
    return verdicts


def _nearest(decided: list[tuple[int, Block]], i: int) -> list[Block]:
    """The decided blocks next to place ``i`` on either side, the nearer one first, then the good one."""
    k = bisect_left(decided, i, key=lambda x: x[0])
    near = sorted(decided[max(0, k - 1):k + 1], key=lambda x: (abs(x[0] - i), x[1].label is not True))
    return [b for _, b in near]


def _is_prose(text: str, words: list[str], known_language: bool) -> bool:
    """Running text: long, with many function words, or in other languages with sentence marks."""
    if len(words) < LONG_WORDS:
        return False
    if known_language:
        return sum(w in STOP_WORDS for w in words) >= STOP_SHARE * len(words)
    return _SENTENCE.search(text) is not None


def labelled(page: Page) -> list[tuple[str, bool]]:
    """Text and verdict of each block that holds any."""
    rows = [(b, t) for b in page.found if (t := " ".join("".join(b.parts).split()))]
    words = [_WORD.findall(t.lower()) for _, t in rows]
    sizes = [len(w) for w in words]
    free = [not b.around and b.linked <= LINK_SHARE * len(t) for b, t in rows]
    long = [w for w, f in zip(words, free, strict=True) if f and len(w) >= LONG_WORDS]
    known = sum(x in STOP_WORDS for w in long for x in w) >= KNOWN_SHARE * sum(map(len, long))
    running = [f and _is_prose(t, w, known) for (_, t), w, f in zip(rows, words, free, strict=True)]
    by_name: Counter[int] = Counter()
    for (b, _), size, good in zip(rows, sizes, running, strict=True):
        by_name[b.named] += size * good
    surrounding = _surroundings(page, by_name)
    prose: Counter[int] = Counter()
    for (b, _), size, f, good in zip(rows, sizes, free, running, strict=True):
        b.around = b.around or surrounding[b.named]
        if b.around or not f:
            b.label = False
        elif good:
            b.label = True
            prose[b.article] += size
    least = BESIDE_SHARE * max(prose.values(), default=0)
    for (b, _), size in zip(rows, sizes, strict=True):
        # The main element and the articles in it are one text, however it is divided.
        if b.label and b.article >= 0 and prose[b.article] < least and size < BESIDE_WORDS:
            b.label = False
    decided = [(i, b) for i, (b, _) in enumerate(rows) if b.label is not None]
    any_prose = any(b.label for _, b in decided)
    # What surrounds an article says nothing about it.
    inside: defaultdict[int, list[tuple[int, Block]]] = defaultdict(list)
    for i, b in decided:
        if b.article and not b.around:
            inside[-1].append((i, b))
            if b.article > 0:
                inside[b.article].append((i, b))
    only_articles = not any_prose and any(b.article and b.label is None for b, _ in rows)
    out = []
    for i, (b, t) in enumerate(rows):
        if b.label is not None:
            good = b.label
        elif only_articles:
            good = b.article != 0
        elif b.article and (near := _nearest(inside[b.article], i)):
            good = near[0].label or b.heading and near[-1].label
        elif b.article > 0:
            good = False
        else:
            near = _nearest(decided, i)
            good = near[0].label if near and not (b.heading and near[-1].label) else True
        out.append((t, bool(good)))
    return out


def main_text(page: str | None) -> str:
    """The article of a page: one line per block, blank lines between; empty if there is none."""
    return "\n\n".join(t for t, good in labelled(Page(page or "")) if good)


@pandas_udf(StringType())
def main_text_udf(pages: pd.Series) -> pd.Series:
    return pages.map(main_text, na_action=None)


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars per row of ``pages``; a null page has an empty text."""
    return (pages.select("page_id", "url", main_text_udf("html").alias("text"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def extracted_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return page_texts(read_table(spark, folder, "pages"))
