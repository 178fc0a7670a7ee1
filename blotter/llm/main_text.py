"""The main text of web pages, by text-to-tag ratio.

The standard library's parser streams a page's events, from which come its
lines: the text of one block each, with the number of tags in it.  The ratio
of text to tags is high in running text and low in menus and link lists.
Smoothed over neighbouring lines, it is split into a high and a low cluster;
the smallest part of the page that holds all high lines is the article.  It is
returned whole, so short paragraphs in it stay, without the elements in it that
are marked as comments, adverts or notices, and those marked as menus and the
like that have little text for their tags.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import text_slices

#: Elements that never hold main text.
LEFT_OUT = frozenset("nav header footer aside script style noscript template iframe svg button select textarea head title dialog menu object canvas".split())
#: Elements inside a line of text; all others begin a new one.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class, id or role that mark menus and the like; they also name the layout around an article.
MARKED = re.compile(
    r"(?i)(?:^|[\s_-])(?:banner|subscribe|signup|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|header|masthead"
    r"|share|sharing|social|related|recommended|widget|pagination|search|login|toolbar)(?:$|[\s_-])"
)
#: Words that mark adverts, notices and comments, which go however much text they have.
FOREIGN = re.compile(
    r"(?i)(?:^|[_-])(?:ads?|adverts?|advertisement|sponsored|promo|cookies?|consent|gdpr|notice|popup|modal|newsletter|comments?|disqus|respond|replies)(?:$|[_-])"
)
#: With these words, a mark tells of what else the page has: ``has-comments``, ``ad-free``.
TELLING = re.compile(r"(?i)(?:^|[_-])(?:has|with|without|no|free|open|opened|closed|enabled|disabled|allowed|count)(?:$|[_-])")
#: Elements that close an open element of the same kind before them.
_CLOSES = {"p": {"p"}, "li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
#: Elements that hold one block of an article, never all of it.
TEXT_PARTS = INLINE | frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre figure figcaption".split())
_CUT_TAG = re.compile(r"<[a-zA-Z/!?][^<>]*\Z")
#: Spread of the smoothing, in lines.
SPREAD = 1.0


class _Lines(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = []  # tag, number, left out
        self.parents: list[int] = [-1]
        self.tags: list[str] = [""]
        self.held: Counter[str] = Counter()  # open elements by tag
        self.marked: list[int] = []  # forms, and elements whose class, id or role says that they are menus or the like
        self.foreign: set[int] = set()  # adverts, notices and comments
        self.sizes: list[int] = [1]  # tags that begin in each element itself, its own among them
        self.lines: list[tuple[str, int, int]] = []  # text, tags, element
        self.parts: list[str] = []
        self.count = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.count, self.open[-1][1] if self.open else 0))
            self.count = 0
        self.parts.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        left_out = bool(self.open) and self.open[-1][2]
        if tag == "br":
            self.parts.append(" ")
        elif tag not in INLINE:
            self.flush()
        self.count += 1
        if tag in EMPTY:
            self.sizes[self.open[-1][1] if self.open else 0] += 1
            return
        if tag in _CLOSES:
            while self.open and (self.open[-1][0] in INLINE and any(t in _CLOSES[tag] for t, _, _ in self.open[-8:]) or self.open[-1][0] in _CLOSES[tag]):
                self.held[self.open.pop()[0]] -= 1
            left_out = bool(self.open) and self.open[-1][2]
        marks = " ".join(value for name, value in attrs if value and name in ("class", "id", "role"))
        self.parents.append(self.open[-1][1] if self.open else 0)
        self.tags.append(tag)
        hidden = any(name == "hidden" for name, _ in attrs)
        self.sizes.append(1)
        around = tag in ("body", "html", "main", "article")
        if tag == "form" or marks and not around and MARKED.search(marks):
            self.marked.append(len(self.tags) - 1)
        if marks and not around and any(FOREIGN.search(mark) and not TELLING.search(mark) for mark in marks.split()):
            self.foreign.add(len(self.tags) - 1)
        self.held[tag] += 1
        self.open.append((tag, len(self.tags) - 1, left_out or tag in LEFT_OUT or hidden))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        while self.held[tag]:
            closed = self.open.pop()[0]
            self.held[closed] -= 1
            if closed == tag:
                break

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.parts.append(data)


def _threshold(values: np.ndarray) -> float:
    """Where the high cluster of the values begins."""
    threshold = values.mean()
    for _ in range(20):
        high = values >= threshold
        if high.all() or not high.any():
            break
        middle = (values[high].mean() + values[~high].mean()) / 2
        if abs(middle - threshold) < 1e-6:
            break
        threshold = middle
    return min(threshold, values.max())


def _ratios(lines: list[tuple[str, int, int]]) -> np.ndarray:
    return np.array([len(text) / max(1, tags) for text, tags, _ in lines])


def _dense(lines: list[tuple[str, int, int]]) -> np.ndarray:
    """Which lines lie in the cluster of high smoothed ratios."""
    ratios = _ratios(lines)
    reach = np.arange(-int(3 * SPREAD), int(3 * SPREAD) + 1)
    kernel = np.exp(-(reach**2) / (2 * SPREAD**2))
    smooth = np.convolve(ratios, kernel / kernel.sum(), "full")[len(reach) // 2 :][: len(ratios)]
    return smooth >= _threshold(smooth)


def _without_marked(parser: _Lines) -> list[tuple[str, int, int]]:
    """The lines outside foreign elements and outside marked ones whose ratio of text to tags is low."""
    if not parser.marked and not parser.foreign:
        return parser.lines
    text, tags = [0] * len(parser.tags), parser.sizes.copy()
    for line, _, element in parser.lines:
        text[element] += len(line)
    for element in range(len(tags) - 1, 0, -1):  # parts come after what they are in
        text[parser.parents[element]] += text[element]
        tags[parser.parents[element]] += tags[element] if text[element] else 0
    low = _threshold(_ratios(parser.lines))
    gone = [False] * len(tags)
    marked = parser.foreign | {element for element in parser.marked if text[element] < low * tags[element] and text[element] < text[0] / 2}
    for element in range(1, len(tags)):
        gone[element] = gone[parser.parents[element]] or element in marked
    return [line for line in parser.lines if not gone[line[2]]]


def main_text(html: str) -> str:
    """The article of one page, one line per block; empty if there is none."""
    parser = _Lines()
    parser.feed(_CUT_TAG.sub("", html))
    parser.close()
    parser.flush()
    lines = _without_marked(parser) if parser.lines else []
    if not lines:
        return ""
    weight = [0] * len(parser.tags)
    ratios = _ratios(lines)
    high = _dense(lines) | (ratios >= _threshold(ratios))  # smoothing lowers paragraphs beside short lines
    for (text, _, element), counts in zip(lines, high.tolist(), strict=True):
        if counts or parser.tags[element] == "h1":
            weight[element] += len(text)
    for element in range(len(weight) - 1, 0, -1):  # parts come after what they are in
        weight[parser.parents[element]] += weight[element]
    articles = [i for i, tag in enumerate(parser.tags) if tag in ("article", "main") and weight[i]]
    # Parts come after what they are in, so the last one with all high lines is the smallest.
    region = max(articles, key=lambda i: (weight[i], i)) if articles else max(i for i, held in enumerate(weight) if held == weight[0] and parser.tags[i] not in TEXT_PARTS)
    inside = [False] * len(parser.tags)
    inside[region] = True
    for element in range(region + 1, len(inside)):
        inside[element] = inside[parser.parents[element]]
    return "\n".join(text for text, _, element in lines if inside[element])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page's whole ``html``.

    Null and empty pages, and such without an article, give an empty text.
    Repeated rows each keep their result.
    """

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 2):
            texts = [main_text(html or "") for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(extracted, "page_id long, url string, text string")
