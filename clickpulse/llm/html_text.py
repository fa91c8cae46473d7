"""Main text of web pages from parser events, text-to-tag ratios and smoothing.

The standard library's parser streams a page's events into blocks: the text between two block
tags, with the number of tags met on the way. Menus, forms and other furniture are left out by
element and by class or id. The text-to-tag ratios of the remaining blocks, links not counted as
text, are smoothed with a Gaussian, and a threshold splits them in two clusters. The regions that
hold the high cluster are the content: every block in them is kept, so short paragraphs survive.

``<article>`` and ``<main>`` are regions of their own, and their blocks weigh more than those
around them. They decide nothing alone: a teaser in an ``<article>`` loses against a story in a ``<div>``.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickpulse.llm.rows import with_computed

#: Elements whose text is never part of an article.
FURNITURE = {"nav", "header", "footer", "aside", "form", "script", "style", "noscript", "template", "head", "title",
             "button", "select", "textarea", "iframe", "object", "svg", "canvas", "dialog", "menu"}
#: Words in a class, id or role that mark furniture.
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsored|promo|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|"
    r"comments?|disqus|respond|replies|sidebar|side-bar|nav|navbar|navigation|menu|breadcrumbs?|header|masthead|footer|share|"
    r"sharing|social|related|recommended|widget|pagination|pager|search|login|signup|complementary|contentinfo)(?:$|[\s_-])", re.I)
#: Elements that are never judged by their class or id: a heading called "related-work" is text.
NEVER_BY_NAME = {"html", "body", "main", "article", "p", "h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that begin and end a block of text.
BLOCKS = {"address", "article", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
          "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "legend", "li", "main", "ol", "p", "pre", "section",
          "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"} | FURNITURE
#: Elements that group the blocks of one part of a page.
CONTAINERS = {"article", "main", "section", "div", "body", "td"}
#: Text per tag from which a block is plainly a paragraph; longer ones do not outweigh it.
FULL_RATIO = 60.0
#: Weight of blocks outside every ``<article>`` and ``<main>``, on pages that have one.
OUTSIDE = 0.3
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
SPACE = re.compile(r"\s+")


class _Blocks(HTMLParser):
    """Collects (text, characters of it outside links per tag, container) of each block outside furniture."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, bool, int, bool]] = [("", False, 0, False)]  # element, in furniture, container, in a link
        self.blocks: list[tuple[str, float, int]] = []
        self.parts: list[str] = []
        self.tags = self.linked = 0
        self.regions = [0]  # of each container: the innermost article or main around it, itself a container
        self.around = {0: 0}  # of each region: the next one around it

    def end_block(self) -> None:
        if self.parts:
            text = SPACE.sub(" ", "".join(self.parts)).strip()
            if text:
                self.blocks.append((text, max(len(text) - self.linked, 0) / (self.tags + 1), self.stack[-1][2]))
                self.tags = 0
            self.parts = []
            self.linked = 0

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag in BLOCKS:
            self.end_block()
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        if tag == "p" or tag == "li":
            self.close_open(tag)
        _, hidden, container, linked = self.stack[-1]
        if not hidden:
            hidden = tag in FURNITURE or tag not in NEVER_BY_NAME and any(
                k in ("class", "id", "role") and v and FURNITURE_NAMES.search(v) or k == "hidden" for k, v in attrs)
            if tag in CONTAINERS:
                region = self.regions[container]
                container = len(self.regions)
                if tag in ("article", "main"):
                    self.around[container] = region
                    region = container
                self.regions.append(region)
        self.stack.append((tag, hidden, container, linked or tag == "a"))

    def close_open(self, tag):
        """An open paragraph or list item ends where the next one begins."""
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                return
            if self.stack[i][0] in BLOCKS:
                return

    def handle_endtag(self, tag):
        self.tags += 1
        if tag in BLOCKS:
            self.end_block()
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                return
            if self.stack[i][0] in CONTAINERS and tag not in BLOCKS:
                return

    def handle_data(self, data):
        if not self.stack[-1][1]:
            self.parts.append(data)
            if self.stack[-1][3]:
                self.linked += len(data)

    def close(self):
        super().close()
        self.end_block()


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Gaussian average over neighbours, with the weights scaled to one at the ends."""
    reach = int(3 * sigma) + 1
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    total = np.convolve(np.ones(len(values)), weights)[reach:reach + len(values)]
    return np.convolve(values, weights)[reach:reach + len(values)] / total


def threshold(values: np.ndarray) -> float:
    """The border between a low and a high cluster: the midpoint of two means at rest."""
    at = float(values.mean())
    for _ in range(20):
        high = values > at
        if high.all() or not high.any():
            break
        new = (values[high].mean() + values[~high].mean()) / 2
        if abs(new - at) < 1e-6:
            break
        at = float(new)
    return at


def content_blocks(ratios: np.ndarray, containers: np.ndarray, regions: np.ndarray, around: dict[int, int], sigma: float) -> np.ndarray:
    """Which blocks are content, by the clusters of their smoothed ratios.

    An article with a block of the high cluster is content, and so are the blocks directly in the
    articles around it. Elsewhere the containers of the high cluster are, and blocks that
    adjoin it in the page and reach half the threshold, like a closing line in a ``<div>`` of its own.
    """
    smoothed = np.empty(len(ratios))
    order = np.argsort(regions, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(regions[order])) + 1):  # no text ratio leaks out of an article
        weight = 1.0 if regions[part[0]] else OUTSIDE
        smoothed[part] = smooth(np.minimum(ratios[part], FULL_RATIO), sigma) * weight
    border = min(threshold(smoothed), smoothed.max())
    high = smoothed >= border
    articles: set[int] = set()
    for region in set(regions[high].tolist()):
        while region and region not in articles:
            articles.add(region)
            region = around[region]
    outside = regions == 0
    near = outside & (smoothed >= border / 2)
    run = np.cumsum(~near)
    return (np.isin(regions, list(articles)) | outside & np.isin(containers, containers[outside & high])
            | near & np.isin(run, run[outside & high]))


def main_text(html: str | None, sigma: float = 1.0) -> str:
    """The article of a page, its blocks joined by an empty line; empty for null, empty or textless pages."""
    if not html:
        return ""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    if not parser.blocks:
        return ""
    texts, ratios, containers = zip(*parser.blocks)
    containers = np.array(containers)
    kept = content_blocks(np.array(ratios), containers, np.array(parser.regions)[containers], parser.around, sigma)
    return "\n\n".join(t for t, keep in zip(texts, kept) if keep)


def extract_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the main text of each page's HTML; a column already called ``text`` is replaced."""
    def start():
        return lambda block: [pa.array([main_text(h) for h in block.column(html).to_pylist()], pa.string())]

    return with_computed(pages, html, f"`{text}` string", start)
