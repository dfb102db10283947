"""Main text of web pages: parser events, text-to-tag ratios, Gaussian smoothing and threshold clustering."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.slices import text_slices

#: Elements that end the block of text before them.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre section "
    "summary table tbody td tfoot th thead tr ul".split())
#: Elements without content, which never close.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never part of the main text.
BOILERPLATE = frozenset(
    "aside audio button canvas datalist dialog footer head iframe label menu nav noscript object script select "
    "style svg template textarea title video".split())
#: Words in class, id and role attributes that suggest such parts in other elements.
MARKS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus disclaimer footer gdpr hidden masthead menu modal nav navbar navigation "
    "newsletter notice notices notification overlay pager pagination popup promo promotion related replies reply "
    "respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Words that may stand beside them in one name.  Any other makes it a name of its own, as in no-sidebar or related-work.
PLACES = frozenset(
    "area articles bar block blocks body bottom box buttons container content fixed form global group header icons inner "
    "items left links list main media message outer page panel posts primary right secondary section site slot sticky "
    "stories thread top unit wrap wrapper".split())
#: A start tag in the key closes open elements of the value, up to the nearest container.
IMPLIED = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("article main div section body td blockquote".split())
GAPS = re.compile(r"\s+")


@dataclass
class Block:
    text: str
    tags: int
    linked: int


@dataclass
class Element:
    """An element and which blocks it holds: those from ``first`` up to ``end``."""

    tag: str
    suspect: bool
    first: int
    end: int = -1


class PageParser(HTMLParser):
    """Turns parser events into blocks of text with their tag counts, and notes which containers hold which blocks.

    Elements that can't be content give no blocks.  Forms and elements with a telling name do, and are suspects.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.elements: list[Element] = []
        self._open: list[tuple[str, bool, Element | None]] = []
        self._count: Counter[str] = Counter()
        self._text: list[str] = []
        self._tags = self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_block()
            if any(self._count[name] for name in IMPLIED.get(tag, ())):
                for place in range(len(self._open) - 1, -1, -1):
                    name = self._open[place][0]
                    if name in IMPLIED[tag]:
                        self._close_from(place)
                        break
                    if name in ("ul", "ol", "dl", "table", "select", "div"):
                        break
        elif tag == "br":
            self.handle_data(" ")
        skipped = self._skipping()
        self._tags += not skipped
        if tag in EMPTY:
            return
        inside = self._count["article"] or self._count["main"]
        named = tag not in NEVER_NAMED and any(is_marked(name, value) for name, value in attrs)
        skipped = skipped or tag in BOILERPLATE or tag == "header" and not inside or named and tag not in BLOCKS
        element = None
        if not skipped and (tag in CONTAINERS or tag == "form" or named):
            element = Element(tag, named or tag == "form", len(self.blocks))
            self.elements.append(element)
        self._open.append((tag, skipped, element))
        self._count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._tags += not self._skipping()
        if tag in BLOCKS:
            self._end_block()
        if not self._count[tag]:
            return
        for place in range(len(self._open) - 1, -1, -1):
            if self._open[place][0] == tag:
                self._close_from(place)
                return
            # A stray end tag of an inline element or paragraph never closes what surrounds it.
            if tag not in CONTAINERS and self._open[place][0] in CONTAINERS and tag not in BOILERPLATE:
                return

    def handle_data(self, data: str) -> None:
        if not self._skipping():
            self._text.append(data)
            self._linked += sum(map(len, data.split())) if self._count["a"] else 0

    def close(self) -> None:
        super().close()
        self._end_block()
        self._close_from(0)

    def _close_from(self, place: int) -> None:
        for tag, _, element in self._open[place:]:
            self._count[tag] -= 1
            if element:
                element.end = len(self.blocks)
        del self._open[place:]

    def _skipping(self) -> bool:
        return bool(self._open) and self._open[-1][1]

    def _end_block(self) -> None:
        text = GAPS.sub(" ", "".join(self._text)).strip()
        if text:
            self.blocks.append(Block(text, self._tags, self._linked))
            self._tags = 0
        self._linked = 0
        self._text.clear()


#: The page and its text, and headings, whose ids name their subject.
NEVER_NAMED = frozenset("html body article main h1 h2 h3 h4 h5 h6".split())


def is_marked(name: str, value: str | None) -> bool:
    """Whether an attribute names an element as boilerplate: ``hidden``, or a name of nothing but telling words."""
    if name not in ("class", "id", "role"):
        return name == "hidden"
    for label in re.findall(r"[^\s]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", value or "")):
        words = set(re.findall("[a-z]+", label.lower()))
        if words & MARKS and words <= MARKS | PLACES:
            return True
    return False


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Gaussian smoothing over neighbouring blocks; the ends repeat."""
    reach = max(1, round(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(values, reach, mode="edge"), kernel / kernel.sum(), mode="valid")


def main_text(html: str | None, sigma: float = 1.0) -> str:
    """The main text of one page, a block a line.

    Each block's characters per tag are smoothed over its neighbours.  Blocks at or above half the mean ratio form
    clusters, and the clusters choose the text.  A suspect element (a form, or one named as a menu, advert, comments and
    so on) is boilerplate unless it holds nearly all clustered text: then it is only a wrapper.  Of the rest, article
    and main elements with at least half of the clustered text are the content, each as a whole; else it is the smallest
    container around all clusters, less its blocks of links with a low ratio of their own.  All other blocks there are returned,
    short ones too.  A null or empty page, and one with nothing but boilerplate, gives an empty text.  Elements left
    open and stray end tags do no harm, and time grows with the page's length only.
    """
    parser = PageParser()
    parser.feed(html or "")
    parser.close()
    blocks = parser.blocks
    if not blocks:
        return ""
    sizes = np.array([len(b.text) for b in blocks], float)
    own = sizes / np.array([max(1, b.tags) for b in blocks])
    ratios = smooth(own, sigma)
    bar = ratios.mean() / 2
    clustered = ratios >= bar
    weight = np.concatenate([[0], np.cumsum(sizes * clustered)])
    held = lambda e: weight[e.end] - weight[e.first]
    dropped = covered(len(blocks), [e for e in parser.elements if e.suspect and
                                    not (held(e) >= WRAPPER * weight[-1] and e.end - e.first >= 3)])
    inside = covered(len(blocks), [e for e in parser.elements if e.tag in ("article", "main") and not e.suspect]) & ~dropped
    clustered &= ~dropped
    if not inside.any() or sizes[clustered & inside].sum() < sizes[clustered].sum() / 2:
        if not clustered.any():
            clustered = ~dropped
        places = np.flatnonzero(clustered)
        if not len(places):
            return ""
        around = [e for e in parser.elements if e.tag in CONTAINERS and e.first <= places[0] and e.end > places[-1]]
        region = min(around, key=lambda e: e.end - e.first, default=Element("html", False, 0, len(blocks)))
        links = np.array([b.linked >= 0.8 * sum(map(len, b.text.split())) for b in blocks]) & (own < bar)
        inside = covered(len(blocks), [region]) & ~dropped & ~links
    return "\n".join(b.text for b, within in zip(blocks, inside) if within)


#: The share of a page's clustered text from which a suspect element is a wrapper.
WRAPPER = 0.9


def covered(size: int, elements: list[Element]) -> np.ndarray:
    """Which of ``size`` blocks lie in any of the elements."""
    steps = np.zeros(size + 1, int)
    np.add.at(steps, [e.first for e in elements], 1)
    np.add.at(steps, [e.end for e in elements], -1)
    return np.cumsum(steps)[:-1] > 0


def extract_pages(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url"), html: str = "html") -> DataFrame:
    """The main text of every page: columns ``keep``, text and n_chars (its code points).  Rows are never merged."""
    slim = pages.select(*[F.col(c).alias(f"k{i}") for i, c in enumerate(keep)], F.col(html).alias("html"))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in slim.schema.fields[:-1])
    texts = slim.mapInArrow(_extract, f"{kinds}, text string")
    return texts.select(*[F.col(f"k{i}").alias(c) for i, c in enumerate(keep)], "text",
                        F.length("text").cast("long").alias("n_chars"))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "html"):
        texts = [main_text(page) for page in part.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())],
                                         [*part.schema.names[:-1], "text"])
