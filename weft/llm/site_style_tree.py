"""Main text of web pages, found by comparing the pages of a site.

The elements of all pages of a host are merged by their path of tags and classes into a style tree.
Two things are counted at each node: which sequences of child tags occur below it (presentation) and
which texts (content). The entropy of these counts gives the node's importance, whatever the size of
the site: an article differs from page to page, a menu is the same everywhere. Branches of low
importance against the site as a whole are removed from every page, but not from within articles. Elements whose tag or class
names them as menu, advert, comment and the like are removed in any case, since a small site has too
few pages to tell. A name counts only as a whole, and not on an element that holds the main content.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.llm.batches import in_small_batches
from weft.session import bounded_broadcast, cut_lineage

# A branch is removed if it is this many times less important than the whole pages of its site,
# provided it was seen this often.
IMPORTANCE_RATIO = 0.2
LEAST_SEEN = 20

BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure "
                   "footer form h1 h2 h3 h4 h5 h6 header html li main menu nav ol p pre section summary table tbody td "
                   "tfoot th thead tr ul".split())
ENDS_PARAGRAPH = BLOCKS - frozenset("body html li dd dt tbody td tfoot th thead tr".split())
# Elements that end where the next of their kind starts, up to the element that holds them.
REPEATED = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr"}, "th": {"tr"}}
SILENT = frozenset("button canvas head iframe noscript object option script select style svg template textarea title".split())
# Where a page has no article, the innermost of these elements with this share of its text takes the place of one.
CONTAINERS, CONTENT_SHARE = frozenset("center div section td".split()), 0.8
# What such an element keeps although it recurs; a list or a box in it may still be a menu.
TEXT_PARTS = frozenset("blockquote dd dt h1 h2 h3 h4 h5 h6 p pre td th tr".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices popup promo "
    "promoted related replies share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# Words that only say where or how such a part is laid out, as in "comment-list" or "sidebar-right".
LAYOUT_WORDS = frozenset(
    "area bar block body bottom box column container inner item items left list main page panel post posts right section site "
    "slot small thread top unit wrap wrapper".split())
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@lru_cache(maxsize=100_000)
def names_boilerplate(name: str) -> bool:
    """Whether a class or id is such a name, alone or with words of layout: ``comment-list``, but not ``no-sidebar``."""
    parts = {part.lower() for part in NAME_PART.findall(name)}
    return bool(parts & BOILERPLATE_NAMES) and parts <= BOILERPLATE_NAMES | LAYOUT_WORDS


@dataclass
class Element:
    """An element that starts a block; ``first`` and ``last`` say which blocks of the page it holds.

    ``named`` says whether its name is that of boilerplate, ``headed`` whether it holds a main heading or an article.
    """

    tag: str
    path: str
    main: bool
    above: Element | None
    named: bool
    boilerplate: bool
    first: int
    last: int = 0
    headed: bool = False
    children: list[str] = field(default_factory=list)


class Page(HTMLParser):
    """Blocks of text of a page, in order, and the elements around them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, list[Element]]] = []
        self.elements: list[Element] = []
        self.open: list[Element] = []
        self.silent: list[str] = []
        self.parts: list[str] = []
        last = html.rfind("<")
        cut_off = last >= 0 and html[last + 1:last + 2].isalpha() and html.find(">", last) < 0
        self.feed(html[:last] if cut_off else html)
        self.close()
        self._end(0)
        self._judge_names()

    def _judge_names(self) -> None:
        """Mark elements named as boilerplate and all below them, but none that holds most of the text and its heading."""
        before = [0, *accumulate(0 if around and around[-1].boilerplate else len(text) for text, around in self.blocks)]
        for e in self.elements:
            holds_main = e.headed and 2 * (before[e.last] - before[e.first]) > before[-1]
            e.boilerplate |= e.named and not holds_main or bool(e.above and e.above.boilerplate)

    def _flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text:
            self.blocks.append((text, self.open[:]))

    def _end(self, depth: int) -> None:
        """Close all elements from ``depth`` on."""
        self._flush()
        for element in self.open[depth:]:
            element.last = len(self.blocks)
        del self.open[depth:]

    def _close_last(self, tags: set[str], within: set[str] | frozenset[str] = frozenset()) -> None:
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth].tag in tags:
                return self._end(depth)
            if self.open[depth].tag in within:
                return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self.silent = []
        if self.silent or tag in SILENT:
            if tag in SILENT:
                self.silent.append(tag)
            return
        if tag == "br":
            self.parts.append(" ")
        if tag not in BLOCKS:
            return
        self._flush()
        if tag in ENDS_PARAGRAPH:
            self._close_last({"p"}, BLOCKS - {"p"})
        if tag in REPEATED:
            self._close_last({"td", "th"} if tag in ("td", "th") else {"dt", "dd"} if tag in ("dt", "dd") else {tag},
                             REPEATED[tag])
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        above = self.open[-1] if self.open else None
        main = tag in ("article", "main")
        own = tag in BOILERPLATE_TAGS or tag == "header" and not (above and above.main)
        # Some sites put a whole page into one form, so a form is judged by what it holds, like a name.
        named = tag == "form" or tag not in ("html", "body", "main") and any(map(names_boilerplate, names.split()))
        if tag in ("h1", "main") or tag == "article" and not named:
            for e in self.open:
                e.headed = True
        label = tag + "".join(f".{c}" for k, v in attrs if k == "class" and v for c in v.split())
        if above:
            above.children.append(label)
        element = Element(tag, f"{above.path}/{label}" if above else label, main or bool(above and above.main),
                          above, named, own or bool(above and above.boilerplate), len(self.blocks))
        self.elements.append(element)
        self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in SILENT:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in self.silent:
            del self.silent[self.silent.index(tag):]
        elif tag in BLOCKS and not self.silent:
            self._close_last({tag})

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)

    def _content(self, blocks: list[tuple[str, list[Element]]], removed: frozenset[str]) -> Element | None:
        """The innermost container with most of the text that isn't below a removed path."""
        sizes: Counter[int] = Counter()
        total = 0
        for text, around in blocks:
            if not any(e.path in removed for e in around):
                total += len(text)
                for e in around:
                    sizes[id(e)] += len(text)
        large = [e for e in self.elements if e.tag in CONTAINERS and sizes[id(e)] >= CONTENT_SHARE * total > 0]
        return large[-1] if large else None

    @staticmethod
    def _is_removed(around: list[Element], removed: frozenset[str], content: Element | None) -> bool:
        inside = False
        for e in around:
            if e.path in removed and not (inside and e.tag in TEXT_PARTS):
                return True
            if e.tag == "article":
                return False
            inside = inside or e is content
        return False

    def text(self, removed: frozenset[str] = frozenset()) -> str:
        """The blocks that are neither boilerplate nor below a removed path; only articles if there are any."""
        kept = [(text, around) for text, around in self.blocks if not (around and around[-1].boilerplate)]
        if removed:
            content = self._content(kept, removed)
            kept = [(text, around) for text, around in kept if not self._is_removed(around, removed, content)]
        in_main = [text for text, around in kept if around and around[-1].main]
        return "\n\n".join(in_main or [text for text, _ in kept])

    def features(self) -> Iterator[tuple[str, int, int]]:
        """For each element its path, a hash of its child tags and a hash of its text."""
        for e in self.elements:
            if not e.boilerplate:
                content = xxhash.xxh64("\n".join(text for text, _ in self.blocks[e.first:e.last]).encode("utf-8", "replace"))
                yield e.path, xxhash.xxh64_intdigest(" ".join(e.children)) >> 1, content.intdigest() >> 1


def url_host(url: Column) -> Column:
    """Host of a URL with A-Z lower-cased: what follows the first ``://`` up to ``/``, ``?`` or ``#``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def style_tree(pages: DataFrame) -> DataFrame:
    """``host, path, n, importance`` of each node of each site, from ``host, html``.

    ``importance`` is 0 if the same was seen below the node all ``n`` times, and 1 - 1/k for k equally
    common variants. It is the larger one of two: for its sequences of child tags and for its texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(host, *f) for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist())
                    for f in Page(html).features()]
            columns = list(zip(*rows)) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                columns, (pa.string(), pa.string(), pa.int64(), pa.int64()))], ["host", "path", "tags", "content"])

    seen = pages.mapInArrow(run, "host string, path string, tags long, content long")
    each = (seen.select("host", "path", F.explode(F.array(
        F.struct(F.lit("tags").alias("kind"), F.col("tags").alias("value")),
        F.struct(F.lit("content").alias("kind"), F.col("content").alias("value")))).alias("f"))
        .groupBy("host", "path", "f.kind", "f.value").count())
    n, c = F.sum("count"), F.col("count")
    entropy = F.log(n) - F.sum(c * F.log(c)) / n
    varied = F.round(1 - F.exp(-entropy), 9)
    return (each.groupBy("host", "path", "kind").agg(n.alias("n"), F.when(n > 1, varied).otherwise(1.0).alias("e"))
            .groupBy("host", "path").agg(F.max("n").alias("n"), F.max("e").alias("importance")))


def removed_branches(tree: DataFrame, ratio: float = IMPORTANCE_RATIO, least_seen: int = LEAST_SEEN) -> DataFrame:
    """``host, removed`` with the paths to remove, for hosts that have any."""
    whole = tree.where("instr(path, '/') = 0").groupBy("host").agg(F.max("importance").alias("whole"))
    return (tree.where(F.col("n") >= least_seen).join(whole, "host")
            .where(F.col("importance") < ratio * F.col("whole"))
            .groupBy("host").agg(F.sort_array(F.collect_set("path")).alias("removed")))


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in ``text_col``, an empty string if it has none.

    Character references are decoded, white space within a block becomes one blank, and blocks are
    joined by an empty line. A page with articles gives only their text. Null pages are empty; pages
    without a host count as one site. Repeated rows and all other columns stay.
    """
    sites = in_small_batches(pages).select(url_host(F.col(url_col)).alias("host"), F.col(html_col).alias("html")).dropna()
    removed = bounded_broadcast(cut_lineage(removed_branches(style_tree(sites))), 100_000)

    @F.pandas_udf("string")
    def run(html, removed_paths):
        return html.combine(removed_paths, lambda h, r: Page(h or "").text(frozenset(() if r is None else r)))

    return (pages.withColumn("_host", url_host(F.col(url_col)))
            .join(removed.withColumnsRenamed({"host": "_host", "removed": "_removed"}), "_host", "left")
            .withColumn(text_col, run(html_col, "_removed")).drop("_host", "_removed"))
