"""Main text of web pages by composite text density.

A page is read as a tree of blocks. Elements that never hold the article (menus, form controls,
scripts, adverts, comments and the like, by tag or class) are left out first. Some pages wrap all
they show in one form, so a form is left out only if the article is not in it. Every other node gets a
density: its characters per tag, lowered by the share of its text that is in links. The node
whose children's densities have the largest sum is the article. The lowest density on the way
from it up to the body is the threshold by which other parts of the page belong to it as well: of
every node that reaches it, the part with the largest sum is kept. Headings and other short blocks
never reach it; they are kept where they lie between kept parts of the article or open it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from leadforge.llm.shared import text_slices
from leadforge.session import read_table

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>", re.S
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

RAW_TEXT = {"script", "style", "title", "textarea", "noscript", "iframe", "template", "xmp", "noframes"}
LEFT_OUT = {
    "head", "nav", "header", "footer", "aside", "button", "select", "menu", "dialog", "svg", "canvas",
    "object", "audio", "video", "map", "datalist", "label", "output",
}
LEFT_OUT_NAMES = {
    "ad", "ads", "adsense", "adsbygoogle", "advert", "adverts", "advertisement", "alert", "banner", "breadcrumb",
    "breadcrumbs", "comment", "comments", "complementary", "contentinfo", "cookie", "cookies", "consent", "disqus",
    "footer", "header", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup",
    "promo", "related", "respond", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored",
    "subscribe", "toolbar", "widget",
}
BLOCKS = {
    "address", "article", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
    "figure", "form", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "legend", "li", "main", "ol", "p", "pre", "section",
    "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul", "caption",
} | LEFT_OUT
NEVER_CLOSED = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr",
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Blocks that end where another one of these begins, without an end tag.
ENDED_BY_SIBLING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}

RESULT = "page_id long, url string, text string, n_chars long"


class PageTree:
    """Blocks of a page with their text, and per block the counts that densities need.

    ``forms`` names the forms to read by their place in ``html``; by default all are read.
    """

    def __init__(self, html: str, forms: set[int] | None = None):
        self.parents, self.names, self.tags, self.links = [-1], [""], [1], [0]
        self.chars, self.link_chars = [0], [0]
        self.texts: list[tuple[int, str]] = []
        self.forms: dict[int, int] = {}
        self._read(html, forms)
        for node in range(len(self.parents) - 1, 0, -1):
            for counts in (self.tags, self.links, self.chars, self.link_chars):
                counts[self.parents[node]] += counts[node]

    def _read(self, html: str, forms: set[int] | None) -> None:
        open_tags: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, its block, left out
        words: list[str] = []
        in_link = at = 0

        def end_block() -> None:
            text = " ".join(unescape("".join(words)).split())
            words.clear()
            if text:
                node = open_tags[-1][1]
                self.texts.append((node, text))
                self.chars[node] += len(text)

        while at < len(html):
            markup = MARKUP.search(html, at)
            text = html[at : markup.start() if markup else len(html)]
            if not open_tags[-1][2]:
                words.append(text)
                if in_link:
                    self.link_chars[open_tags[-1][1]] += len(text.strip())
            if not markup:
                break
            at = markup.end()
            closing, tag, attributes = markup[1], (markup[2] or "").lower(), markup[3]
            if not tag:
                continue
            if closing:
                place = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == tag), 0)
                if tag in BLOCKS and not open_tags[-1][2]:
                    end_block()
                if place and (tag in BLOCKS or not any(t in BLOCKS for t, _, _ in open_tags[place:])):
                    del open_tags[place:]
                if tag == "a":
                    in_link = 0
                continue
            if tag in RAW_TEXT:
                end = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
                continue
            _, block, left_out = open_tags[-1]
            if tag in BLOCKS and not left_out:
                end_block()
                if tag not in NEVER_CLOSED:
                    self._close_implied(open_tags, tag)
                    _, block, left_out = open_tags[-1]
            if not left_out:
                self.tags[block] += 1
                self.links[block] += tag == "a"
                in_link = 1 if tag == "a" else in_link
            if tag == "br":
                words.append(" ")
            if tag in NEVER_CLOSED or attributes.endswith("/") and tag not in BLOCKS:
                continue
            left_out = left_out or tag in LEFT_OUT or self._is_left_out(attributes)
            left_out = left_out or tag == "form" and forms is not None and markup.start() not in forms
            if tag in BLOCKS and not left_out:
                self.parents.append(block)
                self.names.append(tag)
                for counts, first in ((self.tags, 0), (self.links, 0), (self.chars, 0), (self.link_chars, 0)):
                    counts.append(first)
                block = len(self.parents) - 1
                if tag == "form":
                    self.forms[block] = markup.start()
            elif left_out and not open_tags[-1][2]:
                words.append(" ")
            open_tags.append((tag, block, left_out))
        end_block()

    @staticmethod
    def _close_implied(open_tags: list[tuple[str, int, bool]], tag: str) -> None:
        """End an open paragraph, list item or table cell that ``tag`` cannot be inside."""
        for i in range(len(open_tags) - 1, 0, -1):
            name = open_tags[i][0]
            if name == "p" or tag in ENDED_BY_SIBLING.get(name, ()):
                del open_tags[i:]
                return
            if name in BLOCKS:
                return

    @staticmethod
    def _is_left_out(attributes: str) -> bool:
        return any(
            name.lower() in LEFT_OUT_NAMES
            for found in NAMES.findall(attributes) for value in found for name in value.split()
        )

    def densities(self) -> list[float]:
        """Composite text density of every block (the base of the logarithm is kept at e or above)."""
        found = []
        page_links = self.link_chars[0] / max(self.chars[0], 1)
        for chars, tags, link_chars, links in zip(self.chars, self.tags, self.link_chars, self.links):
            if not chars:
                found.append(0.0)
                continue
            tags = max(tags, 1)
            plain = max(chars - link_chars, 1)
            base = e - 1 + log(chars / plain * link_chars + page_links * chars + e)
            spread = chars / max(link_chars, 1) * tags / max(links, 1)
            found.append(chars / tags * max(log(max(spread, 1)), 0.01) / log(base))
        return found

    def density_sums(self, densities: list[float]) -> list[float]:
        """Per block the densities of its children, or its own if it holds text and that is more."""
        sums = [0.0] * len(densities)
        for node in range(len(densities) - 1, 0, -1):
            sums[self.parents[node]] += densities[node]
        own = {node for node, _ in self.texts}
        for node in own:
            sums[node] = max(sums[node], densities[node])
        return sums

    def forms_around_article(self) -> set[int]:
        """Places of the forms that hold the node with the largest density sum."""
        sums = self.density_sums(self.densities())
        node, around = max(range(len(sums)), key=lambda n: (sums[n], -n)), set()
        while node > 0:
            if node in self.forms:
                around.add(self.forms[node])
            node = self.parents[node]
        return around

    def main_text(self) -> str:
        """Blocks of the article in page order, joined by an empty line."""
        densities = self.densities()
        sums = self.density_sums(densities)
        best = max(range(len(sums)), key=lambda n: (sums[n], -n))
        threshold, node = densities[best], best
        while node > 0:
            node = self.parents[node]
            threshold = min(threshold, densities[node])
        largest = list(range(len(sums)))
        for node in range(len(sums) - 1, 0, -1):
            parent = self.parents[node]
            largest[parent] = max(largest[parent], largest[node], key=lambda n: (sums[n], -n))
        inside = [False] * len(sums)
        for node in range(len(sums)):
            if densities[node] >= threshold:
                inside[largest[node]] = True
        for node in range(1, len(sums)):
            inside[node] = inside[node] or inside[self.parents[node]]
        kept = [inside[node] for node, _ in self.texts]
        self._keep_short_blocks(kept, best)
        return "\n\n".join(text for (_, text), keep in zip(self.texts, kept) if keep)

    def _keep_short_blocks(self, kept: list[bool], best: int) -> None:
        """Keep what lies between kept texts of the article around ``best``, and its heading.

        The article is the outermost element marked as one, or else the parent of ``best``. Blocks
        that are mostly links stay out.
        """
        article, node = max(self.parents[best], 0), best
        while node > 0:
            if self.names[node] in ("article", "main"):
                article = node
            node = self.parents[node]
        within = [node == article for node in range(len(self.parents))]
        for node in range(article + 1, len(within)):
            within[node] = within[self.parents[node]]
        places = [i for i, (node, _) in enumerate(self.texts) if within[node]]
        found = [i for i in places if kept[i]]
        if not found:
            return
        around, node = set(), self.texts[found[0]][0]
        while node >= 0:
            around.add(node)
            node = self.parents[node]
        opening = (
            i for i in places
            if i < found[0] and self.names[self.texts[i][0]] in HEADINGS and self.parents[self.texts[i][0]] in around
        )
        first = next(opening, found[0])
        for i in places:
            node = self.texts[i][0]
            if first <= i <= found[-1] and 2 * self.link_chars[node] <= self.chars[node]:
                kept[i] = True


def main_text(html: str | None) -> str:
    """Main text of a page; empty if there is none."""
    if not html:
        return ""
    page = PageTree(html)
    if page.forms:
        page = PageTree(html, page.forms_around_article())
    return page.main_text()


def page_texts(pages: DataFrame) -> DataFrame:
    """One row per page row: page_id, url, text and n_chars (code points).

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. NULL and empty
    pages, and pages without text, give an empty text. Repeated rows give equal results.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id").cast(pa.int64()), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    return pages.select("page_id", "url", "html").mapInArrow(extract, RESULT)


def page_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return page_texts(read_table(spark, data_dir, "pages"))
