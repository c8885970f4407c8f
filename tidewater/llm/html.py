"""Main text of web pages, without the template of their site.

A page is cut into blocks, each with the hashes of the element subtrees it lies
in. Spark counts every subtree per host; those that recur on many different
pages of a host are template and go. Elements whose tag, role or whole name says that they
are menus, forms or the like go at once, unless they are wrappers of the main content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import words as w
from tidewater.llm.tables import stored

# A subtree on so many pages of a host is template.
TEMPLATE_PAGES = 10
# On a page that doesn't mark its main content, an element with this share of the text is a wrapper, whatever its name.
WRAPPER_SHARE = 0.75

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_DROPPED = frozenset("head script style noscript template nav footer aside form button select textarea iframe object svg canvas dialog menu".split())
_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar toolbar form".split())
# Words of class names and ids that tell what an element is for, and words that may stand beside them.
_PURPOSES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb breadcrumbs "
    "footer sidebar cookie cookies consent gdpr notice notices notification alert newsletter subscribe subscription share sharing social "
    "comment comments disqus replies related recommended popup modal overlay pagination pager login signup masthead".split()
)
_PLACES = frozenset(
    "site page global top bottom left right header bar box block list item items link links wrapper wrap container content inner outer area widget "
    "button buttons icons user users reader readers section panel slot unit text body title group row post posts main primary secondary".split()
)
_CONTENT = frozenset(("article", "main"))
# Never shown, whatever they hold.
_UNSEEN = frozenset(("script", "style", "template"))
# An opening tag ends these elements if they are still open.
_ENDS = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",),
} | {tag: ("p",) for tag in _BLOCKS - {"li", "dt", "dd", "tr", "td", "th", "body", "html", "tbody", "thead", "tfoot", "caption"}}
# Parts of an article that hold its text and stay even if other pages repeat them.
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table tbody thead tr td th figcaption caption article main".split())


def _tells_purpose(name: str) -> bool:
    """Whether a class name or id is about such a purpose as a whole: "share-buttons" is, "market-share" isn't."""
    parts = {part for part in re.split(r"[^a-z]+", name) if part}
    return not _PURPOSES.isdisjoint(parts) and parts <= _PURPOSES | _PLACES


class _Page(HTMLParser):
    """Blocks of text, each with the numbers of its subtrees, and the hash of each subtree that may be template.

    Elements are numbered in page order; those in `wrappers` are never dropped.
    """

    def __init__(self, wrappers: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.wrappers = wrappers
        self.elements = self.size = 0  # elements and characters of text so far, dropped ones included
        self.dropped_sizes: list[tuple[int, int]] = []  # number and characters of each element in a dropped one
        self.around_content: set[int] = set()  # dropped elements around an article or main element
        self.open: list[tuple[str, int, int, int, int]] = []  # tag, first block, number of the subtree or -1, element, size before it
        self.dropped = self.content = 0  # depth at which a dropped or a content element opened
        self.text: list[str] = []
        self.blocks: list[tuple[str, bool, tuple[int, ...]]] = []
        self.hashes: list[int] = []

    def cut(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            self.blocks.append((text, bool(self.content), tuple(x[2] for x in self.open if x[2] >= 0)))

    def handle_data(self, data: str) -> None:
        if not self.open or self.open[-1][0] not in _UNSEEN:
            self.size += len(data.strip())
        if not self.dropped:
            self.text.append(data)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID:
            if not self.dropped:
                self.text.append(" " if tag == "br" else "")
                if tag == "hr":
                    self.cut()
            return
        ended = _ENDS.get(tag, ())
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] in ended:
                self.close_from(k)
                break
            if self.open[k][0] in _BLOCKS:
                break
        self.elements += 1
        if self.dropped:
            if tag in _CONTENT and not self.unwanted(tag, dict(attrs)) and not any(x[0] in _UNSEEN for x in self.open):
                self.around_content.update(x[3] for x in self.open[self.dropped - 1 :])
            self.open.append((tag, 0, -1, self.elements, self.size))
            return
        if tag in _BLOCKS:
            self.cut()
        if self.elements not in self.wrappers and self.unwanted(tag, dict(attrs)):
            self.open.append((tag, 0, -1, self.elements, self.size))
            self.cut()
            self.dropped = len(self.open)
            return
        number = -1
        if tag in _BLOCKS and tag not in ("html", "body") and not (self.content and tag in _PROSE) and tag not in _CONTENT:
            number = len(self.hashes)
            self.hashes.append(0)
        self.open.append((tag, len(self.blocks), number, self.elements, self.size))
        if tag in _CONTENT and not self.content:
            self.content = len(self.open)

    def unwanted(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag in _DROPPED or tag == "header" and not self.content or "hidden" in attrs or attrs.get("role") in _ROLES:
            return True
        names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower()
        return tag not in ("html", "body", "main") and any(map(_tells_purpose, names.split()))

    def handle_endtag(self, tag: str) -> None:
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                self.close_from(k)
                return

    def close_from(self, k: int) -> None:
        while len(self.open) > k:
            tag, first, number, element, size = self.open[-1]
            if self.dropped and tag not in _UNSEEN:
                self.dropped_sizes.append((element, self.size - size))
            if not self.dropped and tag in _BLOCKS:
                self.cut()
            if number >= 0:
                texts = "\n".join(text for text, _, _ in self.blocks[first:])
                self.hashes[number] = xxhash.xxh64_intdigest(f"{tag}\n{texts}") - (1 << 63)
            self.open.pop()
            self.dropped = self.dropped if self.dropped <= len(self.open) else 0
            self.content = self.content if self.content <= len(self.open) else 0


def _parsed(html: str, wrappers: frozenset[int]) -> _Page:
    page = _Page(wrappers)
    page.feed(html)
    page.close()
    page.close_from(0)
    page.cut()
    return page


def page_blocks(html: str) -> list[tuple[str, list[int]]]:
    """Blocks of text in page order, with the hashes of the subtrees around them that may be template.

    If the page marks its main content, only blocks in there count. An element
    around that content, or around most text of a page without such a mark, is
    never dropped for its name; such a page is read again with it.
    """
    page = _parsed(html, frozenset())
    wrappers = page.around_content
    if not wrappers and not any(content for _, content, _ in page.blocks):
        wrappers = {element for element, size in page.dropped_sizes if size and size >= WRAPPER_SHARE * page.size}
    if wrappers:
        page = _parsed(html, frozenset(wrappers))
    marked = any(content for _, content, _ in page.blocks)
    return [(text, [page.hashes[k] for k in around]) for text, content, around in page.blocks if content or not marked]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("text", pa.string()), ("around", pa.list_(pa.int64()))]))
    for batch in w.sliced(batches, "html"):
        found = [[{"text": text, "around": around} for text, around in page_blocks(html or "")] for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(found, kind)], ["id", "url", "blocks"])


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in w.sliced(batches, "html"):
        rows = []
        for k, html in enumerate(batch.column("html").to_pylist()):
            blocks = page_blocks(html or "")
            whole = xxhash.xxh64_intdigest("\n".join(text for text, _ in blocks)) - (1 << 63)
            rows += [(k, whole, subtree) for subtree in {x for _, around in blocks for x in around}]
        of, whole, subtree = zip(*rows, strict=True) if rows else ((), (), ())
        of = pa.array(of, pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("id").take(of), batch.column("url").take(of), pa.array(whole, pa.int64()), pa.array(subtree, pa.int64())], ["id", "url", "page", "subtree"])


def main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Per row of `pages`: id, url, `text` and its length `n_chars`.

    White space within a block becomes one space, and blocks are parted by an
    empty line. Null and empty pages have the empty text; pages without a host
    form a host of their own. Copies of one page don't make its text template.
    """
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    kind = dict(rows.dtypes)["id"]
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^/?#]*//([^/?#]*)", 1))
    subtrees = rows.mapInArrow(_subtrees, f"id {kind}, url string, page long, subtree long").withColumn("host", host)
    subtrees = stored(subtrees.drop("url"), "main-text")
    template = subtrees.groupBy("host", "subtree").agg(F.count("*").alias("n"), F.min("page").alias("low"), F.max("page").alias("high"))
    template = template.where(f"n >= {TEMPLATE_PAGES} and low != high")
    drop = subtrees.join(template, ["host", "subtree"], "left_semi").groupBy("id").agg(F.collect_set("subtree").alias("drop"))
    blocks = rows.mapInArrow(_blocks, f"id {kind}, url string, blocks array<struct<text: string, around: array<long>>>")
    kept = F.filter("blocks", lambda block: ~F.arrays_overlap(block["around"], F.coalesce("drop", F.array().cast("array<long>"))))
    text = F.array_join(F.transform(kept, lambda block: block["text"]), "\n\n")
    found = blocks.join(drop, "id", "left").select(F.col("id").alias(id_column), F.col("url").alias(url_column), text.alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def run_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return main_text(spark.read.parquet(f"{root}/pages.parquet"))
