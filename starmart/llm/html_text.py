"""Main text of web pages by scoring the tree of their elements.

Each paragraph gives points for its length and commas to the elements around it, fewer to those
further out. An element's points count less the more of its text is links. The best element is the
article; neighbours with enough points of their own belong to it, with the headings before and what stands between them.

Names such as ``sidebar`` or ``comments`` mark page furniture. A marked element is left out unless it turns out to wrap
the article: pages also name their outermost element after what is in it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements that are never part of an article.
SKIPPED = frozenset("script style noscript template iframe object svg canvas button select textarea input nav aside footer dialog menu head title".split())
#: Words of a class, id or role that mark page furniture, and those of them that never name what is around an article.
FURNITURE = re.compile(r"(?:^|[^a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|gdpr|masthead|menu|modal|nav\w*|newsletter|notice|pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar)(?:[^a-z]|$)|^widget(?:[^a-z]|$)", re.I)
NEVER_AROUND = re.compile(r"(?:^|[^a-z])ads?(?:[^a-z]|$)|advert|comment|consent|cookie|disqus|gdpr|newsletter|promo|replies|respond|sponsor|subscribe", re.I)
#: Names that tell what an element has beside it or in it, not what it is.
ABOUT = re.compile(r"(?:has|is|no|with|without)[-_]", re.I)
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Share of a paragraph's points below which elements further out get none.
LEAST_SHARE = 0.01
#: Elements that begin a new block of text.
BLOCKS = frozenset("address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open one of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
HOLDERS = frozenset("html body article section div main table ul ol dl td th blockquote".split())


class Element:
    """An element with its text and child elements in page order."""

    __slots__ = ("children", "inside", "kept", "linked", "marked", "parent", "points", "size", "tag", "wraps")

    def __init__(self, tag: str, parent: Element | None, kept: bool, marked: str = ""):
        self.tag, self.parent, self.kept, self.marked, self.points = tag, parent, kept, marked, 0.0
        self.inside = tag in ("article", "main") or parent is not None and parent.inside
        self.size = self.linked = 0
        self.wraps = False
        self.children: list[Element | str] = []


class Tree(HTMLParser):
    """Builds the elements of a page and leaves furniture out."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.open = Element("html", None, True)
        self.elements, self.opened = [self.root], Counter()
        self.feed(html)
        self.close()
        self.measure()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip a section such as ``<![if ...]>`` up to its end, whatever it holds."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def unknown_decl(self, data: str) -> None:
        """Sections of unknown kinds have no text."""

    def back_to(self, element: Element) -> None:
        """Close all that is open below ``element``."""
        while self.open is not element:
            self.opened[self.open.tag] -= 1
            self.open = self.open.parent

    def leave(self, tags: set[str] | frozenset[str]) -> None:
        """Close the innermost open element of ``tags``, unless a holder stands between."""
        if not any(self.opened[tag] for tag in tags):
            return
        at = self.open
        while at.parent and at.tag not in tags:
            if at.tag in HOLDERS:
                return
            at = at.parent
        if at.parent:
            self.back_to(at.parent)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag in BLOCKS:
            self.leave({"p"})
        if tag in ENDS:
            self.leave(ENDS[tag])
        inside = self.open.inside
        names = [n for k, v in attrs if k in ("class", "id", "role") for n in (v or "").split() if FURNITURE.search(n) and not ABOUT.match(n)]
        own = tag in ("article", "main") and not (tag == "article" and inside) or tag == "p" and inside
        marked = "" if own else " ".join(names) or "form" * (tag == "form")
        kept = self.open.kept and tag not in SKIPPED and not (tag == "header" and not inside) and not any(k == "hidden" for k, _ in attrs)
        element = Element(tag, self.open, kept, marked)
        if kept or tag not in EMPTY:
            self.open.children.append(element)
            self.elements.append(element)
        if tag not in EMPTY:
            self.open = element
            self.opened[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.opened[tag]:
            at = self.open
            while at.tag != tag:
                at = at.parent
            self.back_to(at.parent)

    def handle_data(self, data: str) -> None:
        if self.open.kept:
            self.open.children.append(data)
            self.open.size += len(data.strip())

    def measure(self) -> None:
        """Sum up sizes from the leaves, then drop marked elements that don't wrap the article."""
        for element in reversed(self.elements):
            if element.tag == "a":
                element.linked = element.size
            if element.parent and element.kept:
                element.parent.size += element.size
                element.parent.linked += element.linked
                element.parent.wraps |= element.wraps or element.tag in ("article", "main") and not element.marked
        for element in self.elements:
            most = 2 * element.size > self.root.size and 2 * element.linked < element.size and not NEVER_AROUND.search(element.marked)
            if element.marked and not element.wraps and (self.root.wraps or not most):
                element.kept = False


def in_order(top: Element) -> Iterator[tuple[Element | str, bool, bool]]:
    """Everything kept below ``top`` with whether an element begins (or ends), and whether it is within a link."""
    stack: list[tuple[Element | str, bool, bool]] = [(top, True, False)]
    while stack:
        node, begins, linked = stack.pop()
        yield node, begins, linked
        if isinstance(node, Element) and begins and node.kept:
            linked = linked or node.tag == "a"
            stack.append((node, False, linked))
            stack += [(child, True, linked) for child in reversed(node.children)]


def blocks(top: Element) -> Iterator[tuple[str, Element, int]]:
    """Text of each block with white space made single spaces, the block's element, and how many of
    its characters are links."""
    text, linked, owner, open_blocks = [], 0, top, [top]
    for node, begins, in_link in in_order(top):
        if isinstance(node, str):
            text.append(node)
            linked += len(node) * in_link
        elif node.tag in BLOCKS:
            if line := " ".join("".join(text).split()):
                yield line, owner, linked
            text, linked = [], 0
            if begins and node.kept:
                open_blocks.append(node)
            elif not begins:
                open_blocks.pop()
            owner = open_blocks[-1] if open_blocks else top
        elif node.tag == "br":
            text.append(" ")
    if line := " ".join("".join(text).split()):
        yield line, owner, linked


def main_text(html: str | None) -> str:
    """The article's blocks, one a line; empty if the page has none."""
    if not html:
        return ""
    root, scored = Tree(html).root, {}
    for line, owner, _ in blocks(root):
        points = 1 + line.count(",") + min(len(line) / 100, 3) if owner.tag not in HEADINGS else 0
        around, share = owner if owner.tag in HOLDERS else owner.parent or owner, 1.0
        while around and share > LEAST_SHARE:
            around.points += points * share
            scored[around] = None
            around, share = around.parent, share / 2 if share == 1 else share * 2 / 3
    if not scored:
        return ""
    score = {e: e.points * (1 - min(e.linked / max(e.size, 1), 1)) for e in scored}
    best = max(score, key=score.get)
    at = best if best.inside else None
    while at and at.tag not in ("article", "main"):
        at = at.parent
    best = at or best
    chosen = [best]
    if best.parent:
        beside = [e for e in best.parent.children if isinstance(e, Element) and e.kept]
        enough = max(3.0, 0.2 * score.get(best, 0.0))
        good = [i for i, e in enumerate(beside) if e is best or score.get(e, 0.0) >= enough]
        first, last = good[0], good[-1]
        while first and beside[first - 1].tag in HEADINGS:
            first -= 1
        chosen = [e for i, e in enumerate(beside) if i in good or first <= i <= last and 2 * e.linked <= e.size]
    return "\n".join(line for element in chosen for line, _, _ in blocks(element))


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id, url and the main ``text`` of each page's whole html; empty for a null or empty page or one
    without an article. Other columns are ignored."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                texts = pa.array([main_text(html) for html in some.column("html").to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([some.column("page_id"), some.column("url"), texts], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(task, "page_id long, url string, text string")


def corpus_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return page_texts(spark.read.parquet(f"{folder}/pages.parquet")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
