"""The main text of web pages, without what a site repeats around it.

Sites build pages from templates. Every element outside a page's article is
hashed with all it contains, and the hashes are counted per host: a subtree
that recurs across many different pages of a host is part of its template and
is deleted. The hash of an element around an article covers the article too, so
a page's frame is no template because of its menus. Elements whose tag, role or class says that they are no article
text (menus, adverts, forms, comments and so on) are deleted as well, which
also covers hosts with few pages. A class, role or id says so as a whole name:
``site-footer`` does, ``has-sidebar`` and ``related-work`` do not. Articles in an
element with such a class are kept, unless it holds comments; when a page has
other articles, those are its text. Articles may quote the same passage, so
inside an article only boxes at its very end are taken for a template, and only
if most of the host's pages end with them.

A page with an ``article`` or ``main`` element has its text there; for other
pages all that is left is the text. A ``main`` element without an article is one
itself; what stands beside an article in it is text unless it is a template's.
Pages with the same text count once, and what is only on pages of one title is
no template on a host with several, so that copies of a page keep their text.

Defined results: NULL, empty and textless pages have empty text. A page
without a host belongs to a host of its own. Every row gets its own result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.scratch import checkpointed
from carelake.operators.joins import bounded_broadcast

# A subtree is a template's if it is on this many pages of a host, and on this
# share of them.
LEAST_PAGES = 5
LEAST_SHARE = 0.005
# The same for what articles end with.
LEAST_ENDING_SHARE = 0.5

# Elements that never hold article text; then those that hold none outside of
# an article; then words in a role, class or id that say so.
NO_TEXT = {"head", "title", "script", "style", "noscript", "template", "nav", "footer", "aside", "form", "button",
           "select", "textarea", "iframe", "object", "svg", "dialog", "menu"}
NO_TEXT_OUTSIDE = {"header"}
NO_TEXT_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs",
                 "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus",
                 "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related",
                 "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget"}
# Any of these in a name tells readers' comments, unless the name only says whether there are some.
COMMENT_WORDS = {"comment", "commentlist", "comments", "disqus"}
FLAG_WORDS = {"has", "is", "no", "not", "with", "without"}
# Words for places and boxes, which leave a name's meaning as it is.
BOX_WORDS = {"area", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "content", "fixed",
             "form", "global", "inner", "item", "items", "left", "link", "links", "list", "main", "outer", "page",
             "panel", "posts", "primary", "right", "secondary", "section", "site", "slot", "top", "wrap", "wrapper"}
# Elements whose ids are mostly targets of links to the text below.
ANCHORS = {"h1", "h2", "h3", "h4", "h5", "h6", "section"}
WHOLE_PAGE = {"html", "body", "main"}
ARTICLE = {"article", "main"}
BOXES = {"div", "dl", "ol", "section", "table", "ul"}
# Elements that end where another starts: which ones, and the elements that they don't end through.
_CELLS, _GROUPS = {"td", "th"}, {"tbody", "tfoot", "thead"}
IMPLIED_ENDS = ({"li": ({"li"}, {"ol", "ul", "menu"}), "option": ({"option"}, {"select", "datalist"}),
                 "tr": ({"tr"}, {"table"})}
                | dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"}))
                | dict.fromkeys(_CELLS, (_CELLS, {"tr", "table"}))
                | dict.fromkeys(_GROUPS, (_GROUPS, {"table"})))
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub",
          "sup", "time", "tt", "u", "var", "wbr", "br"}


# Why an element's text is dropped: for its class, which spares articles in it, or for good.
BY_CLASS, FOR_GOOD = 1, 2


@lru_cache(1 << 16)
def _meaning(name: str) -> int:
    """What a class, role or id says of its element's text."""
    words = set(re.split(r"[\W\d_]+", name.lower())) - {""} - BOX_WORDS
    if words & COMMENT_WORDS and not words & FLAG_WORDS:
        return FOR_GOOD
    return BY_CLASS if words and words <= NO_TEXT_WORDS else 0


def _named(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> int:
    """What an element's names say of its text."""
    found = 0
    for name, value in attrs:
        if value and name in ("itemprop", "itemtype"):
            if value.lower().rsplit("/", 1)[-1] in ("comment", "usercomments"):
                found = FOR_GOOD
        elif value and name in ("class", "role"):
            found = max(found, *map(_meaning, value.split()), 0)
        elif value and name == "id":
            meaning = _meaning(value)
            if meaning == FOR_GOOD and tag not in ANCHORS - {"section"} or not in_article and tag not in ANCHORS:
                found = max(found, meaning)
    return found if tag not in ARTICLE or found == FOR_GOOD else 0


class _Element:
    __slots__ = ("tag", "dropped", "inside", "spared", "first", "first_inside", "parts", "article", "main", "holds",
                 "found", "text_at", "ending")

    def __init__(self, tag, dropped, inside, spared, first, first_inside):
        self.tag, self.dropped, self.inside, self.spared = tag, dropped, inside, spared
        self.first, self.first_inside = first, first_inside
        self.parts = [tag]  # of what its hash covers: all that is in it
        self.article = False  # it is or is in an article
        self.main = None  # the main element around it, if no article is between them
        self.holds = False  # of a main element: it has an article
        self.found = []  # of a main element: hashes in it and their blocks, until it is known whether it has an article
        self.text_at = 0  # pieces of the current block before it
        self.ending = []  # in an article: the boxes that end it, as (hash, first block, end, their own ending)


class Page(HTMLParser):
    """Parses one page into ``blocks`` of text, ``subtrees``, the hashes of the
    elements outside of articles, and ``endings``, those of the boxes that end
    an article (their complement, to tell them from the same element elsewhere)."""

    def __init__(self, html: str, templates: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.templates = templates
        self.blocks: list[str] = []
        self.article_blocks: list[str] = []
        self.subtrees: set[int] = set()
        self.endings: set[int] = set()
        self.title = ""
        self.text: list[str] = []
        self.running = False  # the current block has text outside of inline elements
        self.repeated: list[slice] = []  # pieces of the current block that are a template's inline elements
        self.open = [_Element("", 0, False, False, 0, 0)]
        self.feed(html)
        self.close()
        self._close_to(0)
        self._end_block()

    def _end_block(self) -> None:
        if self.text:
            if not self.running:  # a row of links, say; sentences stay whole
                for pieces in reversed(self.repeated):
                    self.text[pieces] = [" "] * len(self.text[pieces])
            block = " ".join("".join(self.text).split())
            self.text, self.running, self.repeated = [], False, []
            if block:
                element = self.open[-1]
                (self.article_blocks if element.inside and not element.spared else self.blocks).append(block)

    def _close_to(self, depth: int) -> None:
        while len(self.open) > max(1, depth):
            element = self.open[-1]
            if element.tag not in INLINE:
                self._end_block()
            self.open.pop()
            if len(element.parts) > 1 and element.parts is not self.open[-1].parts:
                digest = xxhash.xxh64_intdigest("\0".join(element.parts)) - (1 << 63)
                self.open[-1].parts.append(str(digest))
                parent = self.open[-1]
                if element.article and not parent.article:
                    self._end_article(element.ending)
                elif element.article and element.inside:
                    parent.ending.append((~digest, element.first_inside, len(self.article_blocks), element.ending))
                if element.tag == "main":
                    self._end_main(element)
                elif element.article or element.tag in WHOLE_PAGE:
                    continue
                elif element.main:
                    element.main.found.append((digest, element.first, element.first_inside, len(self.blocks),
                                               len(self.article_blocks)))
                else:
                    self.subtrees.add(digest)
                    if digest in self.templates and element.tag in INLINE:
                        self.repeated.append(slice(element.text_at, len(self.text)))
                    elif digest in self.templates:
                        del self.blocks[element.first:], self.article_blocks[element.first_inside:]

    def _end_article(self, ending: list[tuple]) -> None:
        """Look for a template's boxes at the end of an article."""
        boxes = list(ending)
        while boxes:
            digest, _, _, inner = boxes.pop()
            self.endings.add(digest)
            boxes += inner
        while ending:
            digest, first, end, inner = ending.pop()
            if digest in self.templates:
                del self.article_blocks[first:end]
            else:
                ending = inner

    def _end_main(self, main: _Element) -> None:
        """Look for templates beside the articles of a main element that has some."""
        if main.holds:
            self.subtrees.update(found[0] for found in main.found)
            last = len(self.blocks), len(self.article_blocks)
            for digest, first, first_inside, end, end_inside in reversed(main.found):
                if digest in self.templates and (first < last[0] or first_inside < last[1]):
                    # Of elements within each other the outer one comes first here.
                    del self.blocks[first:end], self.article_blocks[first_inside:end_inside]
                    last = first, first_inside

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self._end_block()
            if self.open[-1].tag == "p" or tag == "p":
                for depth in range(len(self.open) - 1, 0, -1):  # a paragraph ends where the next block starts
                    if self.open[depth].tag == "p":
                        self._close_to(depth)
                        break
                    if self.open[depth].tag not in INLINE:
                        break
            if tag in IMPLIED_ENDS:
                ended, around = IMPLIED_ENDS[tag]
                for depth in range(len(self.open) - 1, 0, -1):
                    if self.open[depth].tag in ended:
                        self._close_to(depth)
                        break
                    if self.open[depth].tag in around:
                        break
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        parent = self.open[-1]
        dropped = parent.dropped
        if (tag in NO_TEXT or (tag in NO_TEXT_OUTSIDE and not parent.inside) or any(name == "hidden" for name, _ in attrs)):
            dropped = FOR_GOOD
        elif attrs and tag not in WHOLE_PAGE and parent.tag not in ("pre", "code"):  # code has comments of its own
            dropped = max(dropped, _named(tag, attrs, parent.inside))
        spared = parent.spared
        if dropped == BY_CLASS and tag in ARTICLE:
            dropped, spared = 0, True
        if tag not in INLINE or dropped != parent.dropped:
            self._end_block()
        element = _Element(tag, dropped, not dropped and (parent.inside or tag in ARTICLE), spared,
                           len(self.blocks), len(self.article_blocks))
        element.text_at = len(self.text)
        element.article = parent.article or (tag == "article" and not dropped)
        around = parent if parent.tag == "main" else parent.main
        if not element.article:
            element.main = around
        elif not parent.article:
            while around:
                around.holds, around = True, around.main
        if parent.article and element.inside and (tag not in BOXES or element.spared):  # hashed with what is around it
            parent.parts.append(tag)
            element.parts, element.ending = parent.parts, parent.ending
        self.open.append(element)

    def handle_endtag(self, tag):
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                self._close_to(depth)
                return
        if tag not in INLINE:
            self._end_block()

    def handle_data(self, data):
        element = self.open[-1]
        if element.tag == "title" and not self.title:
            self.title = data
        if element.tag in ("script", "style"):
            return
        if not element.dropped:
            self.text.append(data)
            self.running |= element.tag not in INLINE and not data.isspace()
            if element.ending and not data.isspace():
                element.ending.clear()  # text follows the boxes
        if not data.isspace():
            element.parts.append(data)

    def main_text(self) -> str:
        return "\n".join(self.article_blocks or self.blocks)


def _describe(pages: DataFrame) -> DataFrame:
    """Rows ``(host, page, title, content, ending, subtree)`` for all elements
    outside of articles and those that end one."""

    @F.arrow_udf("title bigint, content bigint, endings int, subtrees array<bigint>")
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parsed = [Page(t.as_py()) for t in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([xxhash.xxh64_intdigest(p.title or p.main_text()) - (1 << 63) for p in parsed], pa.int64()),
                 pa.array([xxhash.xxh64_intdigest(p.main_text()) - (1 << 63) for p in parsed], pa.int64()),
                 pa.array([len(p.endings) for p in parsed], pa.int32()),
                 pa.array([[*p.endings, *p.subtrees] for p in parsed], pa.list_(pa.int64()))],
                ["title", "content", "endings", "subtrees"])

    return (pages.select("host", "page", describe("html").alias("d"))
            .select("host", "page", "d.title", "d.content", "d.endings", F.posexplode("d.subtrees").alias("at", "subtree"))
            .select("host", "page", "title", "content", (F.col("at") < F.col("endings")).alias("ending"), "subtree"))


def template_subtrees(elements: DataFrame, least_pages: int = LEAST_PAGES, least_share: float = LEAST_SHARE,
                      least_ending_share: float = LEAST_ENDING_SHARE) -> DataFrame:
    """Rows ``(host, subtree)`` that recur across many pages of the host."""
    several = F.min("title") < F.max("title")
    hosts = elements.groupBy("host").agg(F.count_distinct("content").alias("all_pages"), several.alias("titles_differ"))
    share = F.when(F.col("ending"), least_ending_share).otherwise(least_share)
    counts = elements.groupBy("host", "ending", "subtree").agg(F.count_distinct("content").alias("pages"), several.alias("several"))
    return (counts.where(F.col("pages") >= least_pages).join(hosts, "host")
            .where((F.col("pages") >= share * F.col("all_pages")) & (F.col("several") | ~F.col("titles_differ")))
            .select("host", "subtree"))


def main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", output_col: str = "text") -> DataFrame:
    """``pages`` with their main text, blocks in page order and one to a line.
    An input column of that name is replaced."""
    html = F.coalesce(F.col(html_col), F.lit(""))
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^[^/]*//([^/?#]*)", 1)), F.lit(""))
    keyed = pages.select(F.struct("*").alias("row"), html.alias("html"), host.alias("host"),
                         F.xxhash64(host, html).alias("page"))
    elements = checkpointed(_describe(keyed.select("host", "page", "html")))
    repeated = (elements.join(template_subtrees(elements), ["host", "subtree"])
                .groupBy("page").agg(F.collect_set("subtree").alias("templates")))

    @F.arrow_udf("string")
    def extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, templates in batches:
            yield pa.array((Page(t.as_py(), frozenset(found.as_py() or ())).main_text()
                            for t, found in zip(texts, templates)), pa.string())

    return (keyed.join(bounded_broadcast(repeated, max_rows=200_000), "page", "left")
            .select("row.*", extract("html", "templates").alias("main text"))
            .withColumn(output_col, F.col("main text")).drop("main text"))
