"""Main text of web pages by text-to-tag ratio.

Parser events are turned into lines, one for each block of a page. Each line's ratio of
text to tags is smoothed with a Gaussian over its neighbours, the ratios are split into
two clusters, and the regions that hold lines of the upper cluster are the content.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.session import ship_library

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo cite code data dfn em font i ins kbd mark q rp rt ruby s samp small span "
             "strike strong sub sup time tt u var wbr img".split())
#: Elements that never hold article text.
FURNITURE = set("aside button datalist dialog footer head iframe menu nav noscript object option script "
                "select style svg template textarea title".split())
#: Words in class, id and role that name parts outside an article, and words for the part's form or place.
PARTS = set("ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs complementary consent "
            "contentinfo cookie cookies footer header menu modal nav navbar navigation newsletter notice pagination "
            "popup promo related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
COMMENTS = set("comment comments commentlist disqus replies reply respond".split())
FORMS = set("area bar block bottom box buttons container form inner left list links main outer page post posts primary "
            "right section secondary site thread top user wrap wrapper".split())
#: Their ids name a topic, not a kind of part.
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
ARTICLE = ("article", "main")


class Hint:
    """An element that may be no part of the article; what it holds decides.

    Kinds: ``part`` and ``comments`` by name, ``neutral`` for elements that often wrap whole pages,
    ``inner`` for articles within another one, which are mostly reader comments or teasers.
    """

    def __init__(self, kind: str):
        self.kind, self.chars, self.article = kind, 0, False


def named_kind(names: list[str], in_article: bool = False) -> str | None:
    """What names say about an element; a name counts if all of its words name a part, a form or a place.

    What is called a header within an article holds its headline.
    """
    kinds = set()
    for name in names:
        words = set(re.split(r"[-_]+|(?<=[a-z])(?=[A-Z])", name))
        words = {w.lower() for w in words if w and not w.isdigit()}
        if words <= PARTS | COMMENTS | FORMS and not (in_article and "header" in words):
            kinds |= {"comments"} if words & COMMENTS else {"part"} if words & PARTS else set()
    return "comments" if "comments" in kinds else "part" if kinds else None


class PageLines(HTMLParser):
    """Collects ``(text, tags, region, in article)`` for every block outside the page furniture.

    Lines of one article share a region; elsewhere furniture separates regions.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, Hint | None]] = []   # tag, is furniture, hint
        self.hidden = self.articles = self.tags = self.chars = 0
        self.headers = self.headings = 0                      # open headers of articles, and headings
        self.hints: tuple[Hint, ...] = ()
        self.parts: list[str] = []
        self.found: list[tuple[str, int, bool, tuple[Hint, ...]]] = []
        self.breaks: list[tuple[int, Hint | None]] = []       # line before which a region begins, if the hint holds

    def _end_line(self):
        text = " ".join("".join(self.parts).split())
        if text:
            self.found.append((text, max(1, self.tags), self.articles > 0, self.hints))
            self.chars += len(text)
            for hint in self.hints:
                hint.chars += len(text)
        self.parts, self.tags = [], 0

    def _is_furniture(self, tag, attrs):
        return tag in FURNITURE or tag not in ("html", "body", *ARTICLE) and ("hidden", None) in attrs

    def _kind(self, tag, attrs) -> str | None:
        if tag == "article" and self.articles:
            outer = "inner"
        else:
            outer = "neutral" if tag == "form" or tag == "header" and not self.articles else None
        if tag in HEADINGS or tag in ("html", "body") or tag in ARTICLE and not self.articles:
            return outer
        names = {k: v.split() for k, v in attrs if v and k in ("class", "id", "role")}
        kind = named_kind([name for own in names.values() for name in own], self.articles > 0)
        if tag == "section" and kind == "part":
            kind = named_kind([name for k, own in names.items() if k != "id" for name in own],
                              self.articles > 0)
        return kind or outer

    def _break(self, hint=None):
        if not self.articles:
            self.breaks.append((len(self.found), hint))

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag not in INLINE:
            self._end_line()
        if tag in VOID:
            return
        furniture, hint = self._is_furniture(tag, attrs), None
        kind = None if furniture else self._kind(tag, attrs)
        if kind:
            hint = Hint(kind)
        if furniture or hint:
            self._end_line()
            self._break(hint)
        self.open.append((tag, furniture, hint))
        self.hidden += furniture
        self.headers += tag == "header" and self.articles > 0
        self.headings += tag in HEADINGS
        if tag in ARTICLE and not furniture:
            if kind in (None, "inner") and not self.hidden and not any(h.kind == "comments" for h in self.hints):
                for outer in self.hints:
                    outer.article = True
            self._break()
            self.articles += 1
        if hint:
            self.hints += (hint,)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.tags += 1
        if tag not in INLINE:
            self._end_line()
        if not any(tag == t for t, *_ in reversed(self.open)):
            return
        while self.open:
            closed, furniture, hint = self.open.pop()
            if hint:
                self._end_line()
                self.hints = self.hints[:-1]
            self.hidden -= furniture
            self.headers -= closed == "header" and self.articles > 0
            self.headings -= closed in HEADINGS
            if closed in ARTICLE and not furniture:
                self.articles -= 1
                self._break()
            if closed == tag:
                return

    def handle_data(self, data):
        if not self.hidden and (self.headings or not self.headers):
            self.parts.append(data)

    def lines(self) -> list[tuple[str, int, int, bool]]:
        """Lines outside hinted parts, or all lines if nothing else is left.

        A part that holds the page's article stays. So does a neutral one with most of the page's text, and
        an article within another one that is at least half as long as the longest text of its kind.
        """
        inner = [hint for *_, hints in self.found for hint in hints if hint.kind == "inner"]
        outside = sum(len(text) for text, _, in_article, hints in self.found if in_article and not hints)
        longest = max([outside, *[hint.chars for hint in inner]])

        def hides(hint):
            if hint.kind == "inner":
                return 2 * hint.chars < longest
            return not hint.article and not (hint.kind == "neutral" and 2 * hint.chars > self.chars)

        hidden = [any(map(hides, hints)) for *_, hints in self.found]
        if all(hidden):
            hidden = [False] * len(hidden)
        starts = [at for at, hint in self.breaks if hint is None or hides(hint)]
        regions = np.searchsorted(starts, np.arange(len(self.found)), "right").tolist()
        return [(text, tags, region, in_article) for (text, tags, in_article, _), region, gone
                in zip(self.found, regions, hidden) if not gone]


def smoothed(ratios: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    reach = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    padded = np.pad(ratios, reach, mode="edge")
    return np.convolve(padded, kernel / kernel.sum(), "valid")


def cluster_threshold(values: np.ndarray) -> float:
    """Middle between the means of two clusters; at most the largest value."""
    threshold = float(values.mean())
    for _ in range(20):
        upper = values >= threshold
        if upper.all():
            break
        moved = float(values[upper].mean() + values[~upper].mean()) / 2
        if moved == threshold:
            break
        threshold = moved
    return min(threshold, float(values.max()))


def main_text(html: str | None) -> str:
    """The article text of one page: blocks in page order, joined by single spaces."""
    if not html:
        return ""
    page = PageLines()
    page.feed(html)
    page.close()
    page._end_line()
    lines = page.lines()
    if any(in_article for *_, in_article in lines):
        lines = [line for line in lines if line[3]]
    if not lines:
        return ""
    ratio = smoothed(np.array([len(text) / tags for text, tags, *_ in lines]))
    high = ratio >= cluster_threshold(ratio)
    kept: list[str] = []
    regions = np.array([line[2] for line in lines])
    for region in dict.fromkeys(regions.tolist()):
        own = np.flatnonzero(regions == region)
        if high[own].any():
            kept += [lines[i][0] for i in own]
    return " ".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``. Returns these ids with ``text`` (empty
    if there is none) and ``n_chars``, its code points. Null pages are empty pages;
    unclosed and stray tags are accepted; repeated rows are read one by one.
    """
    ship_library(pages.sparkSession)

    @F.pandas_udf("string")
    def text_of(html):  # a series of pages
        return html.map(main_text)

    return (pages.select("page_id", "url", F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
            .select("page_id", "url", text_of("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
