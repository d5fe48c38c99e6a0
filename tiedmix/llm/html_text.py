"""The main text of web pages, without what the site repeats around it.

Every element is hashed with all it contains, Spark counts beside how many different stories of each host a
hash occurs, and elements that recur beside many are the site's template and deleted. What other hosts have too, such as a
paragraph that several sites print, is no site's template and stays. The story of a page is
its longest block of text, where blocks that few pages of the host have weigh more. Copies of an article are
one story, so they do not turn it into template, even if menus and adverts around them differ. If a page marks
its article with ``article`` or ``main``, the text is what is left inside, otherwise what is left of the body. Menus, headers, footers, side bars, notices, adverts, forms, scripts, styles and reader comments
go on every page, by their tags, roles or class names.
A class name counts as a whole: ``site-footer`` names a footer, ``no-sidebar`` and ``comments-open`` describe a page. No
class name removes ``main``, the first article, or what contains them. Later parts and those inside an article may hold
articles of their own, such as reader comments, and go by their class name.

White space inside a block becomes one space, and blocks are joined in page order by one space. Null and
empty pages have an empty text. Cut-off and badly nested markup is read as far as it goes. Repeated rows
count as one page and each get their text. Pages without a URL form one host.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiedmix.llm.common import batches, small, stored, table

#: An element is template if it recurs beside so many stories of a host, and beside this share of them.
MIN_STORIES = 5
MIN_SHARE = 0.1
#: Weight of a character that all pages of a host have; one that only every n-th page has weighs log(n) more.
COMMON_WEIGHT = 0.1

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time tt u var wbr".split())
REMOVED = frozenset("head script style noscript template nav footer aside form button select textarea iframe object svg dialog menu".split())
REMOVED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert".split())
_PARTS = (
    r"(?:ads?|advert[^\W_]*|sponsor[^\W_]*|promo[^\W_]*|banner|nav[^\W_]*|menu|breadcrumbs?|sidebar|side|footer|cookies?|consent|notice|"
    r"newsletter|subscribe|popup|modal|comments?|replies|respond|disqus[^\W_]*|share|social|related|login)"
)
_BESIDE = (
    r"(?:site|page|main|top|bottom|left|right|primary|secondary|global|mobile|desktop|sticky|container|wrapper|wrap|inner|outer|box|bar|area|"
    r"block|section|slot|unit|widgets?|lists?|items?|links?|buttons?|icons?|form|header|title|text|body|posts?|articles?|stories|signup|policy|thread|\d+)"
)
#: Whole class names of template: a listed part, alone or with words that tell its place or shape.
REMOVED_NAMES = re.compile(rf"(?:{_BESIDE}[_-]+)*{_PARTS}(?:[_-]+(?:{_PARTS}|{_BESIDE}))*", re.I)


class _Open(NamedTuple):
    """An element whose end has not been read, with the first piece, block, element and range of the main text inside it."""

    tag: str
    piece: int
    block: int
    element: int
    main: int
    seen: tuple[int, int]  # article and main elements before it
    removed: bool
    named: bool  # removed at its end, unless the page's article is in it
    inside: bool  # is or stands in an article


class _Page(HTMLParser):
    """Collects text pieces, hashed blocks of text with their lengths, and hashed elements as ranges of pieces."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.pieces: list[str] = []
        self.block_start = 0
        self.blocks: list[tuple[int, int]] = []
        self.main: list[tuple[int, int]] = []
        self.elements: list[tuple[int, int, int]] = []
        self.open: list[_Open] = []
        self.articles = self.mains = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end_block()
        if tag in VOID:
            return
        named = False
        removed, inside = (self.open[-1].removed, self.open[-1].inside) if self.open else (False, False)
        if not removed and tag not in ("html", "body"):
            removed = tag in REMOVED or (tag == "header" and not inside) or dict(attrs).get("role") in REMOVED_ROLES
            names = " ".join(v for k, v in attrs if k in ("class", "id") and v).split()
            named = not removed and any(REMOVED_NAMES.fullmatch(n) for n in names)
            if named and any(o.tag == "article" for o in self.open):
                removed, named = True, False
        article = tag in ("article", "main") and not removed
        seen = self.articles, self.mains
        self.open.append(_Open(tag, len(self.pieces), len(self.blocks), len(self.elements), len(self.main), seen, removed, named and not article, inside or article))
        self.articles += article and tag == "article"
        self.mains += article and tag == "main"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        if any(o.tag == tag for o in reversed(self.open)):
            while self._leave() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1].removed):
            self.pieces.append(data)

    def _end_block(self) -> None:
        text = _joined(self.pieces[self.block_start :])
        if text:
            self.blocks.append((_digest(text), len(text)))
        self.pieces.append(" ")
        self.block_start = len(self.pieces)

    def _leave(self) -> str:
        left = self.open.pop()
        if left.tag not in INLINE and self.block_start < len(self.pieces):
            self._end_block()
        if left.named and self.mains == left.seen[1] and (left.seen[0] or not self.articles):
            del self.blocks[left.block :], self.elements[left.element :], self.main[left.main :]
            self.pieces[left.piece :] = [" "]
            self.block_start = len(self.pieces)
            return left.tag
        if left.inside and not (self.open and self.open[-1].inside):
            self.main.append((left.piece, len(self.pieces)))
        if not left.removed and left.tag not in INLINE and left.tag not in ("html", "body") and len(self.blocks) > left.block:
            self.elements.append((_digest(f"{left.tag} {[b[0] for b in self.blocks[left.block :]]}"), left.piece, len(self.pieces)))
        return left.tag

    def finish(self, html: str) -> _Page:
        self.feed(html)
        self.close()
        self._end_block()
        while self.open:
            self._leave()
        return self


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def _joined(pieces: list[str]) -> str:
    return " ".join("".join(pieces).split())


def main_text(html: str | None, template: frozenset[int] = frozenset()) -> str:
    """The main text of a page, given the hashes of its host's template elements."""
    page = _Page().finish(html or "")
    for mark, first, last in page.elements:
        if mark in template:
            page.pieces[first:last] = [" "] * (last - first)
    if page.main:
        return _joined([p for first, last in page.main for p in (*page.pieces[first:last], " ")])
    return _joined(page.pieces)


def _list_elements(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Elements of every page, with a null length, and its blocks of text with theirs."""
    schema = pa.schema([("host", pa.string()), ("page", pa.int64()), ("mark", pa.int64()), ("length", pa.int64())])

    def rows() -> Iterator[tuple]:
        for batch in parts:
            for host, key, html in zip(*(batch.column(c).to_pylist() for c in ("host", "page", "html")), strict=True):
                page = _Page().finish(html or "")
                yield from ((host, key, mark, None) for mark in {e[0] for e in page.elements})
                yield from ((host, key, mark, length) for mark, length in set(page.blocks))

    yield from batches(rows(), schema)


def _extract(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in parts:
        found = [main_text(h, frozenset(t or ())) for h, t in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(found, pa.string())], names=["page_id", "url", "text"])


def _stories(blocks: DataFrame) -> DataFrame:
    """``host``, ``page`` and ``story`` of every page with text: the block with most characters, weighted by how few pages have it."""
    sizes = small(stored(blocks.select("host", "page").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("pages")), "host-sizes"))
    shared = blocks.groupBy("host", "mark").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = small(stored(shared, "shared-blocks"))
    weight = F.col("length") * (F.log(F.col("pages") / F.coalesce("n", F.lit(1))) + COMMON_WEIGHT)
    weighed = blocks.join(sizes, "host").join(shared, ["host", "mark"], "left").select("host", "page", "mark", weight.alias("weight"))
    return stored(weighed.groupBy("host", "page").agg(F.max_by("mark", F.struct("weight", "mark")).alias("story")), "page-stories")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of a table with ``page_id``, ``url`` and ``html``."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    pages = pages.select("page_id", "url", "html", host.alias("host"), F.xxhash64(host, "html").alias("page"))
    marks = stored(pages.mapInArrow(_list_elements, "host string, page long, mark long, length long").distinct(), "page-elements")
    elements = marks.filter("length is null").select("host", "page", "mark")
    stories = _stories(marks.filter("length is not null"))
    sizes = stories.select("host", "story").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("stories"))
    beside = elements.join(stories.select("page", "story"), "page").select("host", "mark", "story").distinct()
    recurring = beside.groupBy("host", "mark").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= MIN_STORIES)
    recurring = recurring.join(sizes, "host").filter(F.col("n") >= MIN_SHARE * F.col("stories")).select("host", "mark")
    recurring = stored(recurring, "recurring-elements")
    hosts = elements.join(small(recurring.select("mark").distinct()), "mark").groupBy("mark").agg(F.min("host").alias("first"), F.max("host").alias("last"))
    recurring = small(stored(recurring.join(hosts.filter("first = last"), "mark").select("host", "mark"), "site-templates"))
    deleted = stored(elements.join(recurring, ["host", "mark"]).select("page", "mark"), "page-templates")
    grouped = deleted.groupBy("page").agg(F.collect_list("mark").alias("template"))
    if small(deleted) is not deleted:
        grouped = F.broadcast(grouped)
    return pages.join(grouped, "page", "left").select("page_id", "url", "html", "template").mapInArrow(
        _extract, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    return extract_main_text(table(spark, sf_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
