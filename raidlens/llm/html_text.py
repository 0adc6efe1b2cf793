"""The main text of web pages.

The standard library's parser streams a page's events into lines, one per block of text, each
with its ratio of text to tags. The ratios are smoothed with a Gaussian over neighbouring lines
and cut at their standard deviation; the regions that hold lines above it are the article. Parts
that pages mark as something else (menus, adverts, comments and the like) never become lines.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose text is never part of an article.
SKIPPED = frozenset(
    "script style title noscript template iframe object svg canvas audio video nav footer aside form button select textarea dialog menu".split()
)
# Words in a class, id or role that mark such a part.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo sidebar menu nav navbar navigation "
    "breadcrumb breadcrumbs header footer contentinfo complementary cookie cookies consent notice alert popup modal overlay "
    "newsletter subscribe share sharing social related recommended comment comments disqus reply replies discussion".split()
)
# Words that open a class, id or role of an article element that is a reader's comment or a card for another page.
CARDS = frozenset("ad ads advert comment comments disqus discussion promo recommended related replies reply sponsored teaser".split())
REGIONS = frozenset(("article", "main"))
UNMARKED = REGIONS | {"html", "body", "h1", "h2", "h3", "h4", "h5", "h6"}
BREAKS = frozenset(
    "address article blockquote body br caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "header hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that group blocks of text.
BOXES = frozenset("article aside body div main section td".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


class Lines(HTMLParser):
    """Collects (text, tags, region, box) per block.

    Region 0 is the page outside any article. The box numbers the element that groups the block with others; it is
    negative if the block holds a link.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int]] = []
        self.text: list[str] = []
        self.tags = 0
        self.skipping: str | None = None
        self.depth = 0
        # Articles inside a skipped part: what was skipped, how deep, and how many regions were open.
        self.within: list[tuple[str, int, int]] = []
        self.nested: int | None = None  # the first line of such an article
        self.regions = [0]
        self.boxes = [("", 1)]
        self.links = 0
        self.seen = 1

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, self.regions[-1], -self.boxes[-1][1] if self.links else self.boxes[-1][1]))
            self.tags = self.links = 0
        self.text = []

    def marked(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in SKIPPED or tag == "header" and self.regions[-1] == 0:
            return True
        if tag == "article":
            return any(
                name in ("class", "id", "role") and re.split(r"[^a-z]+", word)[0] in CARDS
                for name, value in attrs
                for word in (value or "").lower().split()
            )
        if tag in UNMARKED:
            return False
        for name, value in attrs:
            if name == "hidden" or name in ("class", "id", "role") and not MARKS.isdisjoint(re.split(r"[^a-z]+", (value or "").lower())):
                return True
        return False

    def handle_starttag(self, tag, attrs):
        if self.skipping:
            if tag not in REGIONS or tag == self.skipping or self.marked(tag, attrs):
                self.depth += tag == self.skipping
                return
            # Read it for now: it is dropped if the part around it ends after it, and kept if that was never closed.
            self.end_line()
            self.within.append((self.skipping, self.depth, len(self.regions)))
            self.nested = len(self.lines) if self.nested is None else self.nested
            self.skipping = None
        if tag in BREAKS or tag in SKIPPED:
            self.end_line()
        self.tags += 1
        self.links += tag == "a"
        if tag not in VOID and self.marked(tag, attrs):
            self.skipping, self.depth = tag, 1
        elif tag in BOXES:
            self.seen += 1
            self.boxes.append((tag, self.seen))
            if tag in REGIONS:
                self.regions.append(self.seen)

    def handle_startendtag(self, tag, attrs):
        if not self.skipping and tag in BREAKS:
            self.end_line()

    def handle_endtag(self, tag):
        if self.skipping:
            self.depth -= tag == self.skipping
            if not self.depth:
                self.skipping = None
                if self.nested is not None and not self.within:
                    del self.lines[self.nested :]
                    self.nested = None
            return
        if tag in BREAKS:
            self.end_line()
        self.tags += 1
        if len(self.boxes) > 1 and self.boxes[-1][0] == tag:
            self.boxes.pop()
        if tag in REGIONS and len(self.regions) > 1:
            self.regions.pop()
            if self.within and len(self.regions) == self.within[-1][2]:
                self.skipping, self.depth, _ = self.within.pop()

    def handle_data(self, data):
        if not self.skipping:
            self.text.append(data)


def smoothed(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Gaussian average over neighbouring lines; lines beyond the page's ends don't count."""
    reach = max(1, math.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    weighed = np.convolve(ratios, kernel)[reach : reach + len(ratios)]
    return weighed / np.convolve(np.ones(len(ratios)), kernel)[reach : reach + len(ratios)]


def main_text(html: str | None, sigma: float = 1.0) -> str:
    """The article of a page as one line of text; empty if there is none.

    Lines whose smoothed ratio of text to tags reaches the page's standard deviation are dense. An
    article element that holds one is taken whole, so short paragraphs stay. Where more dense text stands outside
    such elements than in them, everything outside from the first dense line to the last is taken too, with the
    lines before and after that share its element and hold no link.
    """
    parser = Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    lines = parser.lines
    if not lines:
        return ""
    own = np.array([len(text) / max(1, tags) for text, tags, *_ in lines])
    ratio = smoothed(own, sigma)
    least = min(ratio.std(), ratio.max())
    dense = ratio >= least
    # A short line beside a long one is dense by its neighbour alone and chooses nothing.
    choosing = dense & (own >= least)
    held: Counter[int] = Counter()
    for (text, _, region, _), chooses in zip(lines, choosing):
        if chooses:
            held[region] += len(text)
    outside = held.pop(0, 0)
    taken = np.array([region in held for _, _, region, _ in lines])
    if outside > held.total():
        page = np.array([region == 0 for _, _, region, _ in lines])
        first, last = np.flatnonzero(dense & page)[[0, -1]]
        top, bottom = abs(lines[first][3]), abs(lines[last][3])
        while first and lines[first - 1][3] == top:
            first -= 1
        while last + 1 < len(lines) and lines[last + 1][3] == bottom:
            last += 1
        taken[first : last + 1] |= page[first : last + 1]
    return " ".join(text for (text, *_), t in zip(lines, taken) if t)


def extracted(pages: DataFrame) -> DataFrame:
    """page_id, url, ``text`` and ``n_chars`` (code points) of every page. A null page has an empty text; repeated rows stay."""

    @F.pandas_udf("text string, n_chars long")
    def read(html: pd.Series) -> pd.DataFrame:
        text = [main_text(h) for h in html]
        return pd.DataFrame({"text": pd.Series(text, dtype=object), "n_chars": [len(t) for t in text]})

    return pages.select("page_id", "url", read("html").alias("found")).select("page_id", "url", "found.*")
