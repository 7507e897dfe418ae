"""Main text of web pages by composite text density.

A page is read into a tree without scripts, menus, adverts, forms, comments and other parts
that their tag or class name marks as no article.  Every node then gets a text density:
characters per tag, raised where few of them are in links.  The node whose children's densities
sum highest holds the article.  Its ancestors belong to it as long as their density is no
lower than that of the page's body.  So do blocks beside it that are at least half as dense as its own parts or
as the nodes above it, with what stands between them and the headings before them.  Lists of links
before and after its text go.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerline.sources.tables import read_table

# Blocks beside the article belong to it if they have this share of the density of its parts.
SIBLING_SHARE = 0.5
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)([^>"']*+(?:(?:"[^"]*+"|'[^']*+')[^>"']*+)*+)>|<[!?/][^>]*+>""", re.S)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_RAW = {"script", "style", "textarea", "title", "iframe", "noscript", "template"}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt",
           "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li",
           "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
# Elements that end when one of the same kind starts, and what contains such a run.
_SIBLINGS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
             "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
_NO_ARTICLE = {"aside", "button", "dialog", "fieldset", "footer", "form", "head", "menu", "nav", "select", "svg"}
_NO_ARTICLE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|footer|menu|modal|nav(?:bar|box|igation|links?|menu)?|"
    r"newsletter|notices?|pagination|popup|promo\w*|related|repl(?:y|ies)|respond|share|sharing|sidebar|social|sponsor\w*|"
    r"subscribe|toolbar|widgets?)(?:$|[\s_-])", re.I)
# In an article, names are often made from its titles ("related-work").  There a listed word tells only
# alone or with endings that name a part of a layout ("comments-area", "related-posts").
_PARTS = r"(?:area|bar|block|body|box|buttons?|container|content|footer|form|header|icons?|inner|items?|links?|list|main|panel|posts?|" \
         r"respond|section|sign-?up|stories|thread|title|widget|wrap(?:per)?|[0-9]+)"
_NO_ARTICLE_PARTS = re.compile(_NO_ARTICLE_NAMES.pattern.replace(r"(?:^|[\s_-])", r"(?:^|\s)", 1).replace(
    r"(?:$|[\s_-])", rf"(?:[_-]+{_PARTS})*(?:$|\s)"), re.I)
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_HEADER_NAMES = re.compile(r"(?:^|[\s_-])(?:header|masthead)(?:$|[\s_-])", re.I)


class Page:
    """The nodes of a page in document order, each with the counts that densities need."""

    def __init__(self, html: str):
        self.tag, self.parent, self.last = ["html"], [-1], [0]
        self.skipped, self.linked = [False], [False]
        # Characters, tags, characters in links and link tags of each node's whole subtree.
        self.chars, self.tags, self.link_chars, self.link_tags, self.own = [0], [0], [0], [0], [0]
        self.pieces: list[tuple[int, int, str]] = []  # node, block, text
        self.block, self.open = 0, [0]
        at = 0
        while found := _TAG.search(html, at):
            self._text(html[at:found.start()])
            at, name = found.end(), (found[2] or "").lower()
            if found[1]:
                self._end(name)
            elif name:
                self._start(name, found[3])
                if name in _RAW:
                    close = re.compile(f"</{name}", re.I).search(html, at)
                    at = close.start() if close else len(html)
        self._text(html[at:])
        while self.open:
            self.last[self.open.pop()] = len(self.tag) - 1
        for i in range(len(self.tag) - 1, 0, -1):
            if not self.skipped[i]:
                up = self.parent[i]
                self.chars[up] += self.chars[i]
                self.tags[up] += self.tags[i] + 1
                self.link_chars[up] += self.link_chars[i]
                self.link_tags[up] += self.link_tags[i] + (self.tag[i] == "a")

    def _text(self, text: str) -> None:
        node = self.open[-1]
        if not text or self.skipped[node]:
            return
        text = unescape(text) if "&" in text else text
        self.pieces.append((node, self.block, text))
        size = len(text.strip())
        self.chars[node] += size
        self.own[node] += size
        if self.linked[node]:
            self.link_chars[node] += size

    def _close(self, names: set[str], within: set[str]) -> None:
        """Close the nearest open element of ``names`` and all in it, unless one of ``within`` comes first."""
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tag[self.open[depth]]
            if tag in names:
                self.block += any(self.tag[i] in _BLOCKS for i in self.open[depth:])
                for i in self.open[depth:]:
                    self.last[i] = len(self.tag) - 1
                del self.open[depth:]
                return
            if tag in within:
                return

    def _end(self, name: str) -> None:
        self._close({name}, set() if name in _BLOCKS else _BLOCKS)

    def _start(self, name: str, attributes: str) -> None:
        if name in _BLOCKS:
            self._close({"p"}, _BLOCKS - {"p"})
            self.block += 1
        if name in _SIBLINGS:
            self._close(*_SIBLINGS[name])
        up = self.open[-1]
        if name in _EMPTY:
            if not self.skipped[up]:
                self.tags[up] += 1
                self.pieces.append((up, self.block, " "))
            return
        inside = any(self.tag[i] in ("article", "main") for i in self.open)
        heading = name in _HEADINGS
        names = " ".join(next(filter(None, m[1:]), "") for m in _NAMES.findall(attributes)
                         if not heading or m[0].lower() != "id") if attributes else ""
        self.tag.append(name)
        self.parent.append(up)
        self.last.append(0)
        self.linked.append(self.linked[up] or name == "a")
        self.skipped.append(
            self.skipped[up] or name in _NO_ARTICLE or name in _RAW or "hidden" in attributes.lower().split()
            or (name not in ("html", "body", "article", "main") and bool((_NO_ARTICLE_PARTS if inside or heading else _NO_ARTICLE_NAMES).search(names)))
            or (not inside and (name == "header" or bool(_HEADER_NAMES.search(names)))))
        for counts in (self.chars, self.tags, self.link_chars, self.link_tags, self.own):
            counts.append(0)
        self.open.append(len(self.tag) - 1)

    def density(self, i: int, link_share: float) -> float:
        """Characters per tag, adjusted for links; ``link_share`` is the share of link characters in the page."""
        chars, links = self.chars[i], self.link_chars[i]
        if not chars:
            return 0.0
        tags = max(1, self.tags[i])
        base = log(chars / max(1, chars - links) * links + link_share * chars + e)
        return chars / tags * max(0.0, log(max(1.0, chars / max(1, links) * tags / max(1, self.link_tags[i])))) / max(1.0, base)

    def _with_siblings(self, best: int, body: int, density: list[float], least: float) -> tuple[int, int]:
        """The first and last node of the article in ``best`` and the blocks beside it or above that belong to it."""
        first, last = best, self.last[best]
        while best > body:
            up = self.parent[best]
            beside = [i for i in range(up + 1, self.last[up] + 1) if self.parent[i] == up and not self.skipped[i]]
            dense = [i for i in beside if i == best or self.tag[i] in _BLOCKS and density[i] >= SIBLING_SHARE * least]
            start = beside.index(dense[0])
            if len(dense) > 1 or up == body:
                while start and self.tag[beside[start - 1]] in _HEADINGS:
                    start -= 1
            first, last = min(first, beside[start]), max(last, self.last[dense[-1]])
            best = up
        return first, last

    def main_text(self) -> str:
        share = self.link_chars[0] / max(1, self.chars[0])
        density = [0.0 if self.skipped[i] else self.density(i, share) for i in range(len(self.tag))]
        sums = [own * log(own + 1.0) / max(1.0, log(share * own + e)) if own else 0.0 for own in self.own]
        for i in range(1, len(self.tag)):
            sums[self.parent[i]] += density[i]
        best = max(range(len(sums)), key=sums.__getitem__)
        body = next((i for i, tag in enumerate(self.tag) if tag == "body"), 0)
        parts = [density[i] for i in range(best + 1, self.last[best] + 1) if self.parent[i] == best and density[i]]
        least, up = sum(parts) / len(parts) if parts else density[best], best
        while up > body:
            least, up = min(least, density[up]), self.parent[up]
        while best not in (0, body) and self.parent[best] not in (0, body) and density[self.parent[best]] >= density[body]:
            best = self.parent[best]
        while self.tag[best] not in _BLOCKS:
            best = self.parent[best]
        first, last = self._with_siblings(best, body, density, least)
        dropped = {i for i in range(first, last + 1) if i != best
                   and self.tag[i] in ("ul", "ol", "div", "section", "table") and self.link_tags[i] > 1
                   and self.link_chars[i] * 2 > self.chars[i]}
        inside = [i for i, (node, _, _) in enumerate(self.pieces) if first <= node <= last]
        pieces = self.pieces[inside[0]:inside[-1] + 1] if inside else []
        kept = []
        for place, (node, _, text) in enumerate(pieces):
            while dropped and node > first and node not in dropped:
                node = self.parent[node]
            if node not in dropped and text.strip():
                kept.append(place)
        # Lists of links end an article or lead to it; one between its paragraphs is a part of it.
        blocks: dict[int, list[str]] = {}
        for _, block, text in pieces[kept[0]:kept[-1] + 1] if kept else ():
            blocks.setdefault(block, []).append(text)
        texts = (" ".join("".join(parts).split()) for parts in blocks.values())
        return "\n\n".join(filter(None, texts))


def main_text(html: str | None) -> str:
    """The article of one page, its blocks parted by an empty line; empty for a null page or one without text."""
    return Page(html).main_text() if html else ""


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages``.

    Pages that are null, empty or without an article have an empty text.  Repeated rows and null ids or urls
    are returned as they come; other columns are left out.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(each, f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
