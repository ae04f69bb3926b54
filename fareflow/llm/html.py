"""Main text of web pages by text-to-tag ratios.

The standard library's parser streams events; they are folded into lines, one
for each block of the page.  A line's ratio of text to tags, smoothed over its
neighbours with a Gaussian, is high in running text and low in menus and
forms.  Lines above the threshold mark the content regions, and each region is
returned whole, so its headings and short paragraphs stay.  Elements that say
what they are (navigation, adverts, reader comments and the like) never count as
content.  A form or a mere word in a class can also belong to a wrapper around
the article; those that hold much of the page's text are left to the ratios.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that end a line before and after them.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose text never belongs to the article.
ASIDE = frozenset(
    "aside audio button canvas dialog footer head iframe menu nav noscript object script select style svg template "
    "textarea title video".split()
)
#: Words of a class, id or role that mark the same in a general element, as a
#: form does, unless it is a wrapper.
ASIDE_WORDS = frozenset(
    "ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs byline comment comments consent cookie "
    "cookies copyright disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice overlay "
    "pager pagination popup promo promoted promotion recommended related replies reply respond search share sharing sidebar "
    "signup social sponsor sponsored subscribe subscription toolbar widget widgets".split()
)
#: Elements that hold a content region.
REGIONS = frozenset(("article", "main", "body", "html"))
HOLDERS = frozenset(("div", "section", "td", "table"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Elements whose end tag may be missing: a start tag ends the open elements of
#: the first set, looking no further out than the second.
_CELLS, _TABLE = frozenset(("td", "th", "caption")), frozenset(("table",))
_ROWS = _CELLS | {"tr"}
ENDS = {
    "li": (frozenset(("li",)), frozenset(("ul", "ol", "menu", "table"))),
    **dict.fromkeys(("dt", "dd"), (frozenset(("dt", "dd")), frozenset(("dl", "table")))),
    **dict.fromkeys(("td", "th"), (_CELLS, _TABLE)),
    "tr": (_ROWS, _TABLE),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (_ROWS | {"thead", "tbody", "tfoot"}, _TABLE)),
}
#: Any other block ends an open paragraph.
PARAGRAPH = (frozenset(("p",)), _CELLS | _TABLE)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

SIGMA = 2.0
#: Share of the mean smoothed ratio above which a line marks its region.
THRESHOLD = 0.5
#: Share of the text from which equally marked elements are wrappers.
WRAPPED = 1 / 3
#: Share of a page's text from which its article elements hold the article.
IN_ARTICLES = 1 / 4

_PARTS = re.compile(r"[^a-z0-9]+")


class Element(NamedTuple):
    """An open element, with what holds for the text in it."""

    name: str = ""
    left_out: bool = False
    region: int = 0
    #: Marks of the element and those around it: listed words, or "form".
    marks: frozenset[frozenset[str]] = frozenset()
    in_article: bool = False


class LineReader(HTMLParser):
    """Collects the pieces of text, tags and region of every line."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.pieces: list[tuple[list[tuple[str, Element]], int, int]] = []
        self.text: list[tuple[str, Element]] = []
        self.tags = 0
        #: Open elements that matter.
        self.open: list[Element] = []
        self.regions = 0

    def _line(self) -> None:
        if self.text or self.tags:
            self.pieces.append((self.text, self.tags, self.open[-1].region if self.open else 0))
        self.text, self.tags = [], 0

    def _left_out(self, tag: str) -> bool:
        return tag in ASIDE or tag == "header" and not any(e.name in ("article", "main") for e in self.open)

    def _asides(self) -> set[frozenset[str]]:
        """The marks of elements that stand beside the article, not around it."""
        total = inside = 0
        held: Counter[frozenset[str]] = Counter()
        held_inside: Counter[frozenset[str]] = Counter()
        for pieces, _, _ in self.pieces:
            for text, element in pieces:
                size = len("".join(text.split()))
                total += size
                held.update(dict.fromkeys(element.marks, size))
                if element.in_article:
                    inside += size
                    held_inside.update(dict.fromkeys(element.marks, size))
        if inside >= IN_ARTICLES * total:
            total, held = inside, Counter({mark: held_inside[mark] for mark in held})
        return {mark for mark, size in held.items() if size < WRAPPED * total}

    def lines(self) -> list[tuple[str, int, int]]:
        """(text, tags, region) of every line, without the text of asides."""
        asides, out = self._asides(), []
        for pieces, tags, region in self.pieces:
            text = " ".join("".join(t for t, element in pieces if asides.isdisjoint(element.marks)).split())
            if text or tags:
                out.append((text, tags, region))
        return out

    def _end_open(self, names: frozenset[str], within: frozenset[str]) -> None:
        """Closes the open elements called ``names`` inside the nearest of ``within``."""
        last = None
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].name in within:
                break
            if self.open[i].name in names:
                last = i
        if last is not None:
            del self.open[last:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            while self.open and self.open[-1].name in ("head", "title"):
                self.open.pop()
        if tag in BLOCKS:
            self._line()
            self._end_open(*PARAGRAPH)
            if tag in ENDS:
                self._end_open(*ENDS[tag])
        self.tags += 1
        around = self.open[-1] if self.open else Element()
        if tag == "br":
            self.text.append((" ", around))
        if tag in VOID:
            return
        left_out, mark = self._left_out(tag), frozenset[str]()
        named = " ".join(v.lower() for k, v in attrs if v and k in ("class", "id", "role"))
        if named and tag not in HEADINGS:
            mark = ASIDE_WORDS.intersection(_PARTS.split(named))
        # Comments and teasers can be article elements too.
        in_article = around.in_article or tag in ("article", "main") and not mark
        if tag == "form":
            mark = frozenset(("form",))
        elif tag in REGIONS or tag == "header":
            mark = frozenset()
        if tag == "p" and not mark:
            return
        region = around.region
        if tag in REGIONS or tag in HOLDERS and not any(e.name in ("article", "main") for e in self.open):
            self.regions += 1
            region = self.regions
        if left_out or mark or tag in BLOCKS:
            marks = around.marks | {mark} if mark else around.marks
            self.open.append(Element(tag, around.left_out or left_out, region, marks, in_article))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._line()
        self.tags += 1
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].name == tag:
                del self.open[i:]
                break
            if self.open[i].name in REGIONS:
                break

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        before = len(self.open)
        self.handle_starttag(tag, attrs)
        if tag == "svg":
            del self.open[before:]

    def handle_data(self, data: str) -> None:
        around = self.open[-1] if self.open else Element()
        if not around.left_out:
            self.text.append((data, around))

    def close(self) -> None:
        super().close()
        self._line()


def smoothed(ratios: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    """Gaussian mean of each value and its neighbours, weighted anew at the ends."""
    reach = int(3 * sigma)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    part = slice(reach, reach + len(ratios))
    return np.convolve(ratios, weights)[part] / np.convolve(np.ones(len(ratios)), weights)[part]


def main_text(html: str) -> str:
    """The article of ``html``: its lines in page order, joined by line breaks,
    white space inside a line as one space.  Empty if the page has no text."""
    reader = LineReader()
    reader.feed(html)
    reader.close()
    lines = reader.lines()
    if not any(text for text, _, _ in lines):
        return ""
    ratios = smoothed(np.array([len(text) / max(1, tags) for text, tags, _ in lines]))
    limit = THRESHOLD * ratios.mean()
    chosen = {r for (text, _, r), ratio in zip(lines, ratios, strict=True) if text and ratio >= limit}
    return "\n".join(text for text, _, r in lines if text and (r in chosen or not chosen))


def extracted(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every row of ``pages`` (page_id, url, html).
    Null and empty pages give empty text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html) for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
