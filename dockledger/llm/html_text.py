"""The main text of web pages.

A page is read as a stream of parser events and cut into blocks of text.  Main text has many
characters per tag, menus and lists of links have few.  The ratios are smoothed over neighbouring
blocks, and those above a threshold show where the content lies.  The part of the page that holds
them is returned whole, so its headings and short paragraphs stay.  Elements marked as side matter are
left out, unless they turn out to be wrapped around the content.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockledger.llm.batches import slices

# Elements that hold other blocks; the tree of these decides what belongs together.
CONTAINERS = {"html", "body", "article", "main", "section", "div", "table", "tbody", "tr", "td", "ul", "ol", "dl", "blockquote", "figure", "center"}
# Elements that begin and end a block of text.
BLOCKS = CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "th", "thead", "tfoot", "caption", "figcaption", "hr",
                       "address", "details", "summary", "header", "footer", "nav", "aside", "form", "fieldset"}
# Elements that are not main text.
SKIPPED = {"head", "script", "style", "noscript", "template", "nav", "aside", "footer", "form", "button", "select", "textarea", "iframe", "svg", "dialog", "object", "canvas"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Words in a class, id or role that mark an element as something beside the main text.
SIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion", "cookie", "cookies", "consent",
              "gdpr", "notice", "notices", "popup", "modal", "newsletter", "subscribe", "signup", "share", "sharing", "social", "sidebar", "menu", "nav", "navbar",
              "navigation", "breadcrumb", "breadcrumbs", "footer", "comment", "comments", "disqus", "respond", "related", "widget", "pagination", "login", "complementary"}
# Words that say nothing about the content when they stand beside others in a class name.
PLAIN_WORDS = {"area", "bar", "block", "box", "button", "buttons", "container", "content", "inner", "item", "items", "left", "links", "list", "outer", "panel", "right",
               "section", "site", "slot", "top", "unit", "wrap", "wrapper"}
# Reader comments, which are often articles themselves.
COMMENT_WORDS = {"comment", "comments", "disqus", "respond"}
# Elements that are side matter by their name, even if they hold most of a page's text.
SIDE_TAGS = {"nav", "aside", "footer", "dialog"}
# These mark side matter only outside an article.
PAGE_HEAD_WORDS = {"header", "masthead", "banner", "topbar"}


def marks(attrs: list[tuple[str, str | None]]) -> set[str]:
    """The words by which an element's class, id and role mark it as side matter or as the head of the page.

    A name counts only if all its words do, so ``ad-slot`` is an advert, but ``share-price`` no button for sharing.
    """
    found = set()
    for name in " ".join(v or "" for k, v in attrs if k in {"class", "id", "role"}).lower().split():
        words = {word for word in re.split(r"[^a-z0-9]+", name) if word and not word[0].isdigit()}
        if words <= SIDE_WORDS | PAGE_HEAD_WORDS | PLAIN_WORDS:
            found |= words - PLAIN_WORDS
    return found


class PageBlocks(HTMLParser):
    """Collects the page's text blocks: text, number of tags and container.

    Blocks of side matter have -1, -2, ... in place of the container, for the first, second, ... element of
    ``sides``.  Elements that start at one of the positions ``wrappers`` are not side matter.
    """

    def __init__(self, wrappers: frozenset[tuple[int, int]] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int]] = []
        self.parents, self.names, self.last = [-1], ["page"], [0]  # of each container, in page order; last: its last descendant
        self.in_article = [False]  # whether each container is, or lies in, an article or main element
        self.open = [0]
        self.open_names = Counter()
        self.skipping: list[str] = []  # the element that is skipped, once for each level of its own name
        self.text: list[str] = []
        self.tags = 0
        self.wrappers = wrappers
        self.sides: list[tuple[tuple[int, int], str, bool, set[str]]] = []  # position, name, whether it holds comments, articles and mains inside
        self.side_text: list[str] = []
        self.side_tags = 0
        self.mute = ""  # the element inside side matter whose text is never shown as text

    def flush(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.blocks.append((text, self.tags, self.open[-1]))
            self.tags = 0
        self.text = []

    def flush_side(self) -> None:
        if text := " ".join("".join(self.side_text).split()):
            self.blocks.append((text, self.side_tags, -len(self.sides)))
            self.side_tags = 0
        self.side_text = []

    def is_side_matter(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in SKIPPED:
            return True
        if tag in {"html", "body", "article", "main"}:
            return False
        words = marks(attrs)
        return bool(words & SIDE_WORDS) or not self.in_article[self.open[-1]] and (tag == "header" or bool(words & PAGE_HEAD_WORDS))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.skipping:
            if tag in {"article", "main"} and self.skipping[0] in {"nav", "head", "header"}:
                self.flush_side()
                self.skipping = []  # its end tag is missing
            else:
                if tag == self.skipping[0]:
                    self.skipping.append(tag)
                self.side_tags += 1
                if tag in BLOCKS:
                    self.flush_side()
                if tag in {"article", "main"}:
                    self.sides[-1][3].add(tag)
                elif tag in SKIPPED - SIDE_TAGS - {"form"} and not self.mute:
                    self.mute = tag
                return
        self.tags += 1
        if tag in BLOCKS:
            self.flush()
        elif tag == "br":
            self.text.append(" ")
        if tag not in VOID and self.getpos() not in self.wrappers and self.is_side_matter(tag, attrs):
            self.flush()
            self.skipping, self.side_tags = [tag], 1
            self.sides.append((self.getpos(), tag, bool(marks(attrs) & COMMENT_WORDS), set()))
            self.mute = tag if tag in SKIPPED - SIDE_TAGS - {"form"} else ""
        elif tag in CONTAINERS:
            self.parents.append(self.open[-1])
            self.names.append(tag)
            self.in_article.append(tag in {"article", "main"} or self.in_article[self.open[-1]])
            self.last.append(len(self.last))
            self.open.append(len(self.parents) - 1)
            self.open_names[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID or tag not in SKIPPED:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.skipping:
            self.side_tags += 1
            if tag in BLOCKS or tag == self.skipping[0]:
                self.flush_side()
            if tag == self.mute:
                self.mute = ""
            if tag == self.skipping[0]:
                self.skipping.pop()
            return
        self.tags += 1
        if tag in BLOCKS:
            self.flush()
        if self.open_names[tag]:
            while self.names[self.open[-1]] != tag:
                self.leave()
            self.leave()

    def leave(self) -> None:
        node = self.open.pop()
        self.last[node] = len(self.parents) - 1
        self.open_names[self.names[node]] -= 1

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.text.append(data)
        elif not self.mute:
            self.side_text.append(data)

    def close(self) -> None:
        super().close()
        self.flush()
        self.flush_side()
        while self.open:
            self.leave()


def content_blocks(blocks: list[tuple[str, int, int]], spread: float = 1.0) -> np.ndarray:
    """Which blocks have a high ratio of characters to tags, both themselves and after Gaussian smoothing over their neighbours."""
    ratios = np.array([len(text) / max(1, tags) for text, tags, _ in blocks])
    reach = np.arange(-3, 4)
    weights = np.exp(-(reach / spread) ** 2 / 2)
    near = np.convolve(np.pad(ratios, 3), weights, "valid") / np.convolve(np.pad(np.ones(len(ratios)), 3), weights, "valid")
    chosen = (near >= near.std()) & (ratios >= near.std())
    return chosen if chosen.any() else near >= near.max()


def wrappers(page: PageBlocks) -> set[tuple[int, int]]:
    """Where elements start that are marked as side matter but are wrapped around the main text.

    They hold a ``main`` element, or an article and more content than lies outside of side matter, or nearly
    all content of a page.  Comments are wrappers only if there is no other content.
    """
    in_article = any(node >= 0 and page.in_article[node] for _, _, node in page.blocks)
    if in_article or not page.sides:
        return {position for position, _, _, inside in page.sides if "main" in inside}
    content = Counter()
    for (text, _, node), chosen in zip(page.blocks, content_blocks(page.blocks) if page.blocks else ()):
        content[min(node, 0)] += len(text) * int(chosen)
    found = set()
    for i, (position, tag, comments, inside) in enumerate(page.sides, 1):
        size = content[-i]
        most = size > 0.75 * content.total() and tag not in SIDE_TAGS
        if "main" in inside or (most and not content[0] if comments else most or "article" in inside and size > content[0]):
            found.add(position)
    return found


def main_text(html: str | None) -> str:
    """The main text: blocks in page order, joined by an empty line; empty if the page has none.

    Articles that hold content are returned whole.  Without any, it is the ``main`` element or else
    the smallest container around all content.
    """
    opened: frozenset[tuple[int, int]] = frozenset()
    while True:
        page = PageBlocks(opened)
        page.feed(html or "")
        page.close()
        if not (found := wrappers(page)):
            break
        opened |= found
    blocks = [block for block in page.blocks if block[2] >= 0]
    if not blocks:
        return ""
    nodes = np.array([node for _, _, node in blocks])
    chosen = nodes[content_blocks(blocks)]
    for name in ("article", "main"):
        spans = [(i, page.last[i]) for i, n in enumerate(page.names) if n == name]
        filled = [(a, b) for a, b in spans if ((nodes >= a) & (nodes <= b)).any()]
        if filled:
            regions = [(a, b) for a, b in filled if ((chosen >= a) & (chosen <= b)).any()] or filled
            break
    else:
        top = int(chosen.min())
        while page.last[top] < chosen.max():
            top = page.parents[top]
        regions = [(top, page.last[top])]
    inside = np.zeros(len(nodes), bool)
    for a, b in regions:
        inside |= (nodes >= a) & (nodes <= b)
    return "\n\n".join(text for (text, _, _), keep in zip(blocks, inside) if keep)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points of the text) of every row of ``pages`` (page_id, url, html).

    Null and empty pages, and pages without main text, have an empty text.  Damaged markup is read as far
    as it goes.  Repeated rows are kept; further columns are left out.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [main_text(html.as_py()) for html in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    schema = T.StructType([pages.schema["page_id"], pages.schema["url"], T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])
    return pages.select("page_id", "url", F.col("html").cast("string").alias("html")).mapInArrow(run, schema)
