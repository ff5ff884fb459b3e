"""Extracting the main text of web pages by text-to-tag ratio.

A parser streams a page's tags and text, and every block element starts a new line. Lines of an
article have much text and few tags; menus, teasers and link lists have the reverse. The ratio of
the two, smoothed over neighbouring lines so that a short paragraph counts with those around it, is
split by a threshold into two clusters. The element that holds most text of the upper cluster is the
content region; article elements are it where they hold most of that text together. All its lines
belong to the main text but for those in elements that declare themselves to be something else:
navigation, forms, adverts, reader comments and the like. Such a declaration does not count where the
element wraps the page's text, as a form around the whole body does.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debtscope.sources.tables import read_table

# Elements that start a new block of text.
BLOCKS = frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)
# Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is not part of what a page says.
UNREAD = frozenset("button canvas datalist iframe object script select style svg template textarea title".split())
# Elements whose text does not belong to an article, unless they wrap the page.
OUTSIDE = frozenset("aside dialog footer form head menu nav noscript".split())
# Parts of class names, ids and roles that tell the same.
LABELS = frozenset(
    """ad ads advert advertisement advertisements adverts alert alertdialog banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies discussion disqus footer gdpr masthead menu modal nav
    navbar navigation newsletter notice notices popup promo promoted promotion recommended related replies responses
    search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
# What an opening tag closes if it is still open: paragraphs end at any block, items at the next one.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",), "option": ("option",)}
# Tags and labels of what stands beside an article, however long it is; they wrap a page only if it has no other text.
BESIDE = frozenset("aside comment comments discussion disqus footer menu nav related replies responses".split())
SECTIONS = frozenset("article body div html main section table tbody td tr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup header".split())
SMOOTHING = 1.5  # standard deviation of the Gaussian, in lines


class Lines(HTMLParser):
    """A page as lines of text: for each its text, tags, share of link text, and the elements it is in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements: list[tuple[str, int, bool]] = [("", -1, False)]  # tag, parent, whether declared outside the article
        self.beside: set[int] = set()  # those of them that say what they are by one of BESIDE
        self._unread = [False]
        self.open = [0]
        self.lines: list[tuple[int, str, int, float]] = []
        self._text: list[str] = []
        self._tags, self._linked, self._links = 0, 0, 0

    def end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text and not self._unread[self.open[-1]]:
            self.lines.append((self.open[-1], text, max(1, self._tags), self._linked / max(1, sum(map(len, self._text)))))
            self._tags = 0
        self._text, self._linked = [], 0

    def _close(self, at: int) -> None:
        for element in self.open[at:]:
            self._links -= self.elements[element][0] == "a"
        del self.open[at:]

    def _latest(self, tags: tuple[str, ...], within: frozenset[str] = frozenset()) -> int | None:
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.elements[self.open[at]][0]
            if tag in tags:
                return at
            if tag in within:
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag in BLOCKS:
            self.end_line()
            paragraph = self._latest(("p",), BLOCKS - {"p"})
            if paragraph:
                self._close(paragraph)
        elif tag == "br":
            self._text.append("\n")
        if tag in CLOSES:
            item = self._latest(CLOSES[tag], frozenset(("ul", "ol", "dl", "table", "select")))
            if item:
                self._close(item)
        if tag in VOID:
            return
        parent = self.open[-1]
        label = self._label(tag, dict(attrs))
        outside = tag in OUTSIDE or label is not None
        if tag == "header":  # an article's own header has its title
            outside = outside or self._latest(("article", "main")) is None
        if tag in BESIDE or label in BESIDE:
            self.beside.add(len(self.elements))
        self.elements.append((tag, parent, outside))
        self._unread.append(self._unread[parent] or tag in UNREAD)
        self.open.append(len(self.elements) - 1)
        self._links += tag == "a"

    @staticmethod
    def _label(tag: str, attrs: dict[str, str | None]) -> str | None:
        """The word that declares an element to be outside the article, if there is one."""
        if tag in ("html", "body", "main"):
            return None
        if "hidden" in attrs:
            return "hidden"
        for name in " ".join(attrs.get(a) or "" for a in ("class", "id", "role")).split():
            parts = re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)
            if parts and parts[0].lower() not in ("has", "with", "no", "is"):
                label = next((p.lower() for p in parts if p.lower() in LABELS), None)
                if label:
                    return label
        return None

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash does not close an HTML element

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in BLOCKS:
            self.end_line()
        at = self._latest((tag,))
        if at:
            self._close(at)

    def handle_data(self, data: str) -> None:
        self._text.append(data)
        if self._links:
            self._linked += len(data)


def smoothed(ratios: np.ndarray, deviation: float = SMOOTHING) -> np.ndarray:
    """Each value averaged with its neighbours under a Gaussian; the ends repeat outwards."""
    reach = int(3 * deviation)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / deviation) ** 2)
    return np.convolve(np.pad(ratios, reach, mode="edge"), weights / weights.sum(), mode="valid")


def threshold(values: np.ndarray) -> float:
    """The limit between two clusters: half way between their means, found by moving it until it stays."""
    limit = float(values.mean())
    for _ in range(100):
        upper, lower = values[values >= limit], values[values < limit]
        if not len(lower):
            break
        moved = float(upper.mean() + lower.mean()) / 2
        if moved == limit:
            break
        limit = moved
    return limit


def summed(page: Lines, amounts: np.ndarray) -> np.ndarray:
    """For each element the total of ``amounts``, one for each line, over the lines in it."""
    total = np.zeros(len(page.elements))
    np.add.at(total, np.array([line[0] for line in page.lines]), amounts)
    for element in range(len(page.elements) - 1, 0, -1):  # parents come before their children
        total[page.elements[element][1]] += total[element]
    return total


def outside_article(page: Lines) -> np.ndarray:
    """For each element whether it, or one around it, is declared outside the article and does not wrap the page.

    An element wraps the page if it has most of the text, links aside, and next to none is left without it.
    """
    plain = np.array([len(text) * (1 - min(1.0, linked)) for _, text, _, linked in page.lines])
    amount = summed(page, plain)
    declared = [outside for _, _, outside in page.elements]
    while True:
        outside = np.array(declared)
        tops = []
        for element, (_, parent, _) in enumerate(page.elements):
            if parent >= 0 and outside[parent]:
                outside[element] = True
            elif declared[element]:
                tops.append(element)
        widest = max(tops, key=lambda e: amount[e], default=0)
        left = amount[0] - sum(amount[e] for e in tops)
        allowed = 0 if widest in page.beside else 0.1 * amount[widest]
        if not tops or amount[widest] <= amount[0] / 2 or left > allowed + 1e-6:
            return outside
        declared[widest] = False


def content_region(page: Lines, sizes: np.ndarray, density: np.ndarray) -> tuple[list[int], bool]:
    """The elements that hold the main text, and whether their tags say so.

    A story may be spread over sibling articles: those at least half as dense as the heaviest belong to it.
    """
    weight = summed(page, np.where(density >= threshold(density), sizes, 0))
    length = summed(page, sizes)
    articles = [e for e, (tag, _, _) in enumerate(page.elements) if tag == "article" and length[e]]
    if articles:
        mean = summed(page, sizes * density) / np.maximum(length, 1)
        heaviest = max(articles, key=lambda e: weight[e])
        parts = [e for e in articles if page.elements[e][1] == page.elements[heaviest][1] and mean[e] >= mean[heaviest] / 2]
        if sum(weight[e] for e in parts) > weight[0] / 2:
            return parts, True
    mains = [e for e, (tag, _, _) in enumerate(page.elements) if tag == "main" and weight[e] > weight[0] / 2]
    if mains:
        return mains[:1], True
    return [max(e for e, (tag, _, _) in enumerate(page.elements) if (tag in SECTIONS or e == 0) and weight[e] >= 0.8 * weight[0])], False


def main_text(html: str | None) -> str:
    """The main text of a page, its blocks joined by an empty line; empty if it has none."""
    page = Lines()
    page.feed(html or "")
    page.close()
    page.end_line()
    if not page.lines:
        return ""
    outside, lines, passed = outside_article(page), [], 0
    for place, text, tags, linked in page.lines:
        passed += tags
        if not outside[place]:  # the tags of what is left out count for the next line
            lines.append((place, text, passed, linked))
            passed = 0
    page.lines = lines
    if not lines:
        return ""
    places, texts, tags, linked = zip(*lines)
    sizes = np.fromiter(map(len, texts), float)
    density = smoothed(sizes / np.array(tags))
    dense = density >= threshold(density)
    regions, named = content_region(page, sizes, density)

    inside = np.zeros(len(page.elements), bool)
    heading = np.zeros(len(page.elements), bool)
    inside[regions] = True
    for element, (tag, parent, _) in enumerate(page.elements):
        inside[element] |= parent >= 0 and inside[parent]
        heading[element] = tag in HEADINGS or (parent >= 0 and heading[parent])
    chosen = inside[list(places)]
    if not named:  # no element says where the article is, so lists of links have to go by their ratio
        chosen &= dense | (np.array(linked) < 0.5)
        first = int(np.argmax(chosen))
        while first > 0 and heading[places[first - 1]]:  # the title may stand before the region
            first -= 1
            chosen[first] = True
    return "\n\n".join(text for text, keep in zip(texts, chosen) if keep)


def extract_text(pages: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """Add the main text of each page as column ``name``; null pages have an empty one."""
    schema = pages.drop(name).withColumn(name, F.lit("")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [c for c in batch.schema.names if c != name]
            texts = pa.array([main_text(page.as_py()) for page in batch[html]], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), texts], [*kept, name])

    return pages.mapInArrow(run, schema)


def text_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page: page_id, url, text, and n_chars, its length."""
    pages = extract_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
