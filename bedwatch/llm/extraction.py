"""Main text of web pages, found by tag-path ratios.

A page's blocks of text are grouped by the path of tags that leads to them.
Each path gets the text outside links and the punctuation per block; both are
smoothed over neighbouring blocks and multiplied, and paths above a share of
the best one are content. The main text is everything in the element that
holds the content (an ``article`` or ``main`` where the page has one), without
menus, page footers, sidebars, forms, comments, adverts, notices and lists of
links. Adverts, notices and comments are prose like the text, so an element whose
whole class, id or role names one goes. Any other name that sounds like something
else (``related``, ``share``) only makes a part suspect: it goes if its own paths
score low, too. A ``header`` inside the article holds its title and stays.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Part of the best path's score that makes a path content.
THRESHOLD = 0.1

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']+|"[^"]*"|'[^']*')*+|[^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile(r"[a-z]+")
_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
_RAW = frozenset("script style title textarea noscript iframe template svg math object".split())
_SKIPPED = frozenset("head nav footer aside form button select dialog menu".split())
_MAIN = frozenset("article main".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words in a class, id or role that hint at something else than the text.
_MARKS = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments complementary consent cookie cookies "
    "copyright disqus footer form login masthead menu modal nav navbar navigation newsletter notice notices notification popup promo promoted "
    "promotion related reply replies search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split()
)
#: Whole names of what is never the text, though it reads like it: readers' comments, adverts, notices and sign-ups.
_NEVER = re.compile(
    r"""(?:^|[\s"'])(?:(?:article|content|inline|page|post|site|story|text)[-_]+)?
    (?:comments?|replies|disqus|ads?|adverts?|advertisements?|advertising|advertorial|promos?|promotions?|promoted|sponsors?|sponsored
    |(?:cookies?|consent|gdpr|privacy|legal|site)[-_]*(?:alert|banner|bar|consent|message|notices?|popup)|notices?|newsletters?|subscribe|paywall)
    (?:[-_]+(?:area|banner|bar|block|body|box|container|content|form|inner|label|link|list|message|panel|post|section|signup|slot|text|thread|unit|widget|wrapper|\d+))*
    (?=$|[\s"'])""",
    re.I | re.X,
)
#: A start tag of the key closes an open element of the value.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class _Page:
    """The blocks of text of a page, and the elements that hold them.

    Elements are numbered in page order, 0 being the page; each knows its parent, so deep nesting costs no more than
    flat markup. ``blocks`` has (element, text, characters outside links); ``path`` numbers the tag path from the page
    to each element, ``main`` is its outermost ``article`` or ``main``, and ``suspect`` its outermost suspect one (or 0).
    """

    def __init__(self, page: str):
        self.blocks: list[tuple[int, str, int]] = []
        self.tags, self.parent, self.path, self.main, self.suspect = ["html"], [0], [0], [0], [0]
        self._skipped = [False]
        self._paths: dict[tuple[int, str], int] = {}
        self._text: list[str] = []
        self._linked = 0
        self._open, self._count = [0], Counter()
        self._read(page)

    def _close_block(self) -> None:
        if self._text:
            joined, element = " ".join(html.unescape("".join(self._text)).split()), self._open[-1]
            if joined and not self._skipped[element]:
                self.blocks.append((element, joined, max(0, len(joined) - self._linked)))
            self._text.clear()
        self._linked = 0

    def _leave(self) -> str:
        """Closes the innermost element and returns its tag."""
        tag = self.tags[self._open.pop()]
        self._count[tag] -= 1
        return tag

    def _enter(self, tag: str, attributes: str | None) -> None:
        above, number = self._open[-1], len(self.tags)
        named = _NAMES.findall(attributes) if attributes and tag not in _HEADINGS and tag not in _MAIN and tag != "body" else ()
        marks = {w for x in named for w in _WORD.findall(x.lower())}
        outside = not self.main[above]
        skipped = tag in _SKIPPED or tag == "header" and outside or any(map(_NEVER.search, named))
        suspect = not _MARKS.isdisjoint(marks) or "header" in marks and outside
        self.tags.append(tag)
        self.parent.append(above)
        self.path.append(self._paths.setdefault((self.path[above], tag), len(self._paths) + 1))
        self.main.append(self.main[above] or number * (tag in _MAIN))
        self.suspect.append(self.suspect[above] or number * suspect)
        self._skipped.append(self._skipped[above] or skipped)
        self._open.append(number)
        self._count[tag] += 1

    def _read(self, page: str) -> None:
        at, in_link = 0, False
        while at < len(page):
            m = _TOKEN.search(page, at)
            plain = page[at : m.start()] if m else page[at:]
            if plain:
                self._text.append(plain)
                self._linked += len(plain) * in_link
            if not m:
                break
            at = m.end()
            if not m[2]:
                continue
            tag = m[2].lower()
            if tag == "a":
                in_link = not m[1]
            if tag in _RAW and not m[1]:
                end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(page, at)
                at = end.end() if end else len(page)
            elif tag in _INLINE or tag in _RAW:
                continue
            elif tag in _VOID:
                self._text.append(" ")
                if tag == "hr":
                    self._close_block()
            elif m[1]:
                self._close_block()
                if self._count[tag]:
                    while self._leave() != tag:
                        pass
            elif tag != "html" and not (tag == "body" and self._count[tag]):
                self._close_block()
                innermost = self.tags[self._open[-1]]
                if innermost == "p" or innermost in _CLOSES.get(tag, ()):
                    self._leave()
                self._enter(tag, m[3])
        self._close_block()

    def within(self, content: list[int]) -> np.ndarray:
        """Whether each element is, or lies in, what holds the ``content`` blocks."""
        holders = {self.main[self.blocks[i][0]] for i in content} - {0}
        if holders:
            return np.isin(self.main, list(holders))
        weight = [0] * len(self.tags)
        for i in content:
            weight[self.blocks[i][0]] += max(1, self.blocks[i][2])
        for n in range(len(weight) - 1, 0, -1):
            weight[self.parent[n]] += weight[n]
        holder = max(n for n, w in enumerate(weight) if 10 * w >= 9 * weight[0])  # the deepest with most of the content
        inside = np.zeros(len(weight), bool)
        for n, above in enumerate(self.parent):
            inside[n] = n == holder or inside[above]
        return inside


def main_text(page: str | None) -> str:
    """The main text: blocks in page order with a blank line between them; empty for an empty page."""
    read = _Page(page or "")
    if not read.blocks:
        return ""
    element, texts, own = zip(*read.blocks)
    element, own, size = np.array(element), np.array(own), np.array([len(x) for x in texts])
    suspect = np.array(read.suspect)[element]
    path = np.unique(2 * np.array(read.path)[element] + (suspect > 0), return_inverse=True)[1]
    nodes = np.bincount(path)
    length = (np.bincount(path, own) / nodes)[path]
    points = (np.bincount(path, [len(_PUNCTUATION.findall(x)) for x in texts]) / nodes)[path]
    near = np.ones(3)
    around = np.convolve(np.ones(len(texts)), near)[1:-1]
    smooth = np.convolve(length, near)[1:-1] / around * (1 + np.convolve(points, near)[1:-1] / around)
    score = (np.bincount(path, smooth) / nodes)[path]
    sure = suspect == 0 if (suspect == 0).any() else suspect > 0
    content = np.flatnonzero(sure & (score >= THRESHOLD * score[sure].max()))

    plain = length * (1 + points)  # not smoothed, so that the text around a part does not speak for it
    high = plain >= THRESHOLD * plain[content].max()
    links = 2 * np.bincount(path, own)[path] < np.bincount(path, size)[path]
    heading = np.array([read.tags[n] in _HEADINGS for n in element.tolist()])
    keep = np.where(suspect > 0, 2 * np.bincount(suspect, own * high)[suspect] >= np.bincount(suspect, size)[suspect], high | heading | ~links)
    keep &= read.within(content.tolist())[element]
    return "\n\n".join(text for text, kept in zip(texts, keep.tolist()) if kept)


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    A null or empty page, or one without main text, has an empty text. A page that breaks off is read as far as it goes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py()) for x in batch.column(2)]
            columns = [*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
