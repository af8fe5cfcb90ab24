"""Main text of web pages by composite text density.

Every element of a page gets a density: its characters per tag, lowered by the share of
characters that stand in links. An element's density sum adds up its children. The densest
region is the subtree with the largest sum. Its path to the body gives the smallest share of
plain text per tag that other regions need to be taken whole; the rest of the page is searched
for single paragraphs, and for headings of what is taken. A page that marks its articles is
taken at its word: nothing outside them counts.
Elements that are never article text (menus, forms, adverts, reader comments ...) are taken
out first, and inline markup counts as part of its block. A class or id alone takes no element
out that holds an article or most of the text: "has-sidebar" names the layout around both.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.session import ship_package
from eventflow.sources.tables import read_table

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
BOILERPLATE = {"applet", "aside", "audio", "button", "canvas", "datalist", "dialog", "footer", "form", "head", "iframe",
               "menu", "nav", "noscript", "object", "script", "select", "style", "svg", "template", "textarea", "title",
               "video"}
ROLES = {"alert", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "navigation", "search"}
#: Words of a class or id that name page furniture.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|"
    r"menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|related|replies|share|sharing|"
    r"sidebar|site-header|social|sponsor(?:ed)?|subscribe|toolbar|widget)(?:$|[\s_-])", re.IGNORECASE)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Characters from which a text with few links is a paragraph, even if it does not end a sentence.
PARAGRAPH = 80
SENTENCE = re.compile(r"""[.!?…。！？]["'”’»)\]]*\s*$""")
#: Those whose own articles are not the page's.
OTHERS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|related|replies|promo|sponsor(?:ed)?)(?:$|[\s_-])", re.IGNORECASE)
#: Open elements that a new element of the same family closes.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
#: Elements beyond which an unclosed one is not closed.
SCOPES = {"table", "ul", "ol", "dl", "body", "article", "section", "div", "blockquote"}


def furniture_name(tag: str, attrs: dict) -> str:
    """The class and id of an element if they name page furniture."""
    names = [attrs.get(k) or "" for k in ("class", "id")]
    return " ".join(names) if tag not in ("html", "body", "article", "main") and any(map(FURNITURE.search, names)) else ""


class Marks(HTMLParser):
    """The tags and texts of a page in order: (kind, tag or text, attributes)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, str, dict | None]] = []
        # An empty comment ends a tag or a comment that was cut off, which is otherwise searched again and again.
        self.feed(html + "<!---->")
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.found.append(("start", tag, dict(attrs)))

    def handle_endtag(self, tag: str) -> None:
        self.found.append(("end", tag, None))

    def handle_data(self, data: str) -> None:
        self.found.append(("text", data, None))


class Page:
    """Elements in page order (parent, tag and counts of each) and the text runs between their borders."""

    def __init__(self, marks: list[tuple[str, str, dict | None]], layout: set[int] | None = None):
        """``layout`` has the numbers of start tags whose class or id takes nothing out; None: all."""
        self.layout, self.number, self.size = layout, 0, 0
        self.spans: list[list] = []  # first and last tag number, tag, furniture name and text size of some elements
        self.open_spans: list[tuple[int, list]] = []
        self.parent, self.tag, self.last = [-1], ["#root"], [0]
        self.chars, self.link_chars, self.tags, self.link_tags = [0], [0], [0], [0]
        self.runs: list[tuple[int, str]] = []
        self.open: list[tuple[str, int]] = [("#root", 0)]  # name, and its element or the one it belongs to
        # Depths in ``open`` by name, and those of all SCOPES, so that nothing is searched for.
        self.depths: defaultdict[str, list[int]] = defaultdict(list)
        self.scopes = [0]
        self.skipped = self.links = 0  # open boilerplate elements and links
        for kind, value, attrs in marks:
            if kind == "text":
                self.add_text(value)
            elif kind == "end":
                self.end(value)
            else:
                self.start(value, attrs)
        self._close_to(1)
        self.own_chars, self.own_links = self.chars[:], self.link_chars[:]
        for node in range(len(self.parent) - 1, 0, -1):
            up = self.parent[node]
            self.last[up] = max(self.last[up], self.last[node])
            for counts in (self.chars, self.link_chars, self.tags, self.link_tags):
                counts[up] += counts[node]

    def _push(self, tag: str, node: int, skipped: bool = False) -> None:
        self.depths[tag].append(len(self.open))
        if tag in SCOPES:
            self.scopes.append(len(self.open))
        self.open.append(("!" + tag if skipped else tag, node))

    def start(self, tag: str, attrs: dict) -> None:
        here = self.open[-1][1]
        self.number += 1
        if tag == "br" or tag == "hr":
            self.add_text(" ")
        if tag in VOID:
            self.tags[here] += not self.skipped
            return
        if tag not in INLINE and tag != "a":
            self._close_implied(tag)
            here = self.open[-1][1]
        if self.skipped or self._is_boilerplate(tag, attrs):
            self.skipped += 1
            self._push(tag, here, skipped=True)
            return
        if self.layout is None:
            name = furniture_name(tag, attrs)
            if name or tag in ("article", "main", "h1"):
                self.spans.append([self.number, self.number, tag, name, -self.size])
                self.open_spans.append((len(self.open), self.spans[-1]))
        self.tags[here] += 1
        if tag == "a":
            self.links += 1
            self.link_tags[here] += 1
        elif tag not in INLINE:
            here = len(self.parent)
            self.parent.append(self.open[-1][1])
            self.tag.append(tag)
            self.last.append(here)
            for counts in (self.chars, self.link_chars, self.tags, self.link_tags):
                counts.append(0)
        self._push(tag, here)

    def _is_boilerplate(self, tag: str, attrs: dict) -> bool:
        if tag in BOILERPLATE or attrs.get("role") in ROLES or "hidden" in attrs:
            return True
        if tag == "header":  # a page's header; that of an article holds its title
            return not (self.depths["article"] or self.depths["main"])
        return self.layout is not None and self.number not in self.layout and bool(furniture_name(tag, attrs))

    def _close_implied(self, tag: str) -> None:
        """Close what a new element ends within its scope, such as the paragraph before it."""
        scope, first = self.scopes[-1], len(self.open)
        for name in CLOSES.get(tag, set()) | {"p"}:
            depths = self.depths[name]
            if depths and depths[-1] > scope:
                first = min(first, depths[bisect_right(depths, scope)])
        self._close_to(first)

    def _close_to(self, depth: int) -> None:
        for name, _ in self.open[depth:]:
            self.skipped -= name[0] == "!"
            self.links -= name == "a"
            self.depths[name.lstrip("!")].pop()
        while self.scopes[-1] >= depth:
            self.scopes.pop()
        del self.open[depth:]
        while self.open_spans and self.open_spans[-1][0] >= depth:
            span = self.open_spans.pop()[1]
            span[1], span[4] = self.number, span[4] + self.size

    def end(self, tag: str) -> None:
        depths = self.depths[tag]
        if depths and (tag not in INLINE or depths[-1] > self.scopes[-1]):
            self._close_to(depths[-1])

    def add_text(self, data: str) -> None:
        if not self.skipped:
            node = self.open[-1][1]
            self.runs.append((node, data))
            size = len(data) - data.count(" ")
            self.size += size
            self.chars[node] += size
            self.link_chars[node] += size * bool(self.links)

    def densities(self) -> list[float]:
        """Characters per tag of each element, scaled down the more of them stand in links."""
        page_share = self.link_chars[0] / max(1, self.chars[0])
        found = []
        for chars, linked, tags, links in zip(self.chars, self.link_chars, self.tags, self.link_tags):
            tags = max(1, tags)
            ratio = max(1.0, chars / max(1, linked) * tags / max(1, links))
            base = math.log(chars * linked / max(1, chars - linked) + page_share * chars + math.e)
            # Without links the base is 1, whose logarithm is 0.
            found.append(chars / tags * math.log(ratio) / max(math.log(base), 0.1))
        return found

    def regions(self) -> list[int]:
        """The elements that hold the main text, the densest first."""
        density = self.densities()
        total = [0.0] * len(density)
        for node in range(1, len(density)):
            total[self.parent[node]] += density[node]
        # A leaf stands for itself.
        total = [t if self.last[node] > node else density[node] for node, t in enumerate(total)]
        # The largest sum within each subtree; of equal ones, the outermost.
        top = list(range(len(total)))
        for node in range(len(total) - 1, 0, -1):
            up = self.parent[node]
            if total[top[node]] > total[top[up]] or top[up] != up and total[top[node]] == total[top[up]]:
                top[up] = top[node]
        best = top[0]
        # Unlike the density, this share does not grow with the region, so small ones compare with large ones.
        plain = [(chars - linked) / max(1, tags) for chars, linked, tags in zip(self.chars, self.link_chars, self.tags)]
        threshold, node = plain[best], best
        while node > 0 and self.tag[node] != "body":
            node = self.parent[node]
            threshold = min(threshold, plain[node])
        found, node = {best}, 0
        while node < len(total):
            if plain[node] and plain[node] >= threshold:
                found.add(top[node])
            # The rest of a region is searched further.
            node = self.last[node] + 1 if node in found else node + 1
        return sorted(found, key=lambda node: (node != best, node))

    def paragraphs(self, kept: list[bool]) -> None:
        """Add to ``kept`` the single paragraphs outside the regions, and the headings of kept text."""
        texts: dict[int, list[str]] = {}
        for node, data in self.runs:
            if not kept[node]:
                texts.setdefault(node, []).append(data)
        for node, parts in texts.items():
            size = self.own_chars[node]
            if self.tag[node] not in HEADINGS and 4 * self.own_links[node] < size:
                kept[node] = size >= PARAGRAPH or bool(SENTENCE.search("".join(parts)))
        follows = False
        for node, data in reversed(self.runs):
            if data.strip():
                kept[node] = follows = kept[node] or (
                    follows and self.tag[node] in HEADINGS and 2 * self.own_links[node] <= self.own_chars[node])

    def main_text(self) -> str:
        kept = [False] * len(self.parent)
        marked = [-1] * len(self.parent)  # the outermost article that each element is in
        for node in range(1, len(marked)):
            up = marked[self.parent[node]]
            marked[node] = node if up < 0 and self.tag[node] in ("article", "main") else up
        best, *others = self.regions()
        for node in (best, *others):
            if marked[best] >= 0 and marked[node] < 0:
                continue
            node = marked[node] if marked[node] >= 0 else node  # an article is taken whole, with its title
            kept[node:self.last[node] + 1] = [True] * (self.last[node] + 1 - node)
        if marked[best] < 0:
            self.paragraphs(kept)
        blocks: list[list[str]] = []
        before = -1
        for node, data in self.runs:
            if kept[node]:
                if node != before:
                    blocks.append([])
                blocks[-1].append(data)
            before = node
        return " ".join(filter(None, (" ".join("".join(b).split()) for b in blocks)))


def layout_tags(page: Page) -> set[int]:
    """Numbers of the start tags named as furniture that hold an article or most of its text.

    On a page without articles, it is most of the page's text.
    """
    articles = [s for s in page.spans if s[2] in ("article", "main")]
    # The page's own article, or else its title, is never among comments or related pages.
    own = max(articles, key=lambda s: s[4], default=next((s for s in page.spans if s[2] == "h1"), None))
    starts = [s[0] for s in articles]
    found = set()
    for first, last, _, name, size in page.spans:
        others = OTHERS.search(name)
        holds_article = bisect_right(starts, last) > bisect_right(starts, first)
        inside = not articles or own[0] < first <= own[1]
        whole = own[4] if articles else page.size
        if name and (own and first < own[0] <= last or holds_article and not others
                     or inside and size > (0.9 if others else 0.5) * whole):
            found.add(first)
    return found


def main_text(html: str | None) -> str:
    """The article text of one page; empty for null, empty or text-free pages."""
    if not html:
        return ""
    marks = Marks(html).found
    return Page(marks, layout_tags(Page(marks))).main_text()


def extract_text(spark: SparkSession, html: Column) -> Column:
    """The main text of each page."""
    ship_package(spark)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(h) for h in pages], dtype="object")

    return extract(html)


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's main text: page_id, url, text, n_chars (code points). Repeated rows are kept."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", extract_text(spark, F.col("html")).alias("text"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
