"""Take the main text out of web pages: the article without the site's menus, notices, adverts and comments.

Pages of one site share a template. Each page is compared with the page whose address is nearest to its own
on the same host: their lines of text are aligned by a longest common subsequence, and shared lines are
deleted. Where a page marks its article, or marks parts as something else, its marks come first, since
menus and adverts can differ from page to page and two pages can hold copies of one article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from footreach.llm.url_filter import host_and_path
from footreach.session import cut_lineage

#: What is known of a line: part of a marked article, unmarked, or marked as something else.
ARTICLE, UNMARKED, OTHER = range(3)

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements within a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)

#: Elements whose text isn't shown as text, and those that a page's head may hold.
SILENT = frozenset("button canvas datalist head iframe math noscript object script select style svg template textarea title".split())
IN_HEAD = frozenset("base link meta noscript script style template title".split())

#: Elements beside the article; an article within one of the first four isn't the page's own.
APART = frozenset("nav aside footer dialog form menu header".split())
NEVER = frozenset("nav aside footer dialog".split())

#: Words in classes, ids and roles that mark parts beside the article.
APART_WORDS = frozenset(
    """ad ads advert advertisement advertising adsense banner promo promotion sponsor sponsored
    menu nav navbar navigation breadcrumb breadcrumbs pagination pager toolbar
    footer sidebar masthead topbar widget complementary contentinfo
    cookie cookies consent gdpr notice popup modal overlay newsletter subscribe subscription paywall alert dialog
    login signup search share sharing social related recommended""".split()
)
COMMENT_WORDS = frozenset("comment comments respond reply replies disqus".split())
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


#: A tag's name, and the rest of the tag; only a quote after an equals sign can hide a ``>``.
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>""")
NAMING = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)

#: Elements whose content has no tags, up to their own end tag.
RAW = {tag: re.compile(f"</{tag}", re.IGNORECASE) for tag in ("iframe", "noscript", "script", "style", "textarea", "title")}


def _tokens(html: str) -> Iterator[tuple[str, str, str]]:
    """Tags as ``("<" or "</", name, attributes)`` and text as ``("", text, "")``. Unfinished markup ends the page."""
    at = start = 0
    while True:
        at = html.find("<", at)
        following = html[at + 1 : at + 2]
        if at >= 0 and not (following.isascii() and following.isalpha() or following in ("/", "!", "?")):
            at += 1
            continue
        text = html[start:] if at < 0 else html[start:at]
        if text:
            yield "", unescape(text), ""
        if at < 0:
            return
        tag = TAG.match(html, at)
        if tag:
            name = tag[2].lower()
            yield "<" + tag[1], name, tag[3]
            at = tag.end()
            if name in RAW and not tag[1]:
                end = RAW[name].search(html, at)
                at = end.start() if end else -1
        elif html.startswith("<!--", at):
            end = html.find("-->", at + 2)
            at = end + 3 if end >= 0 else -1
        else:
            at = html.find(">", at) + 1 or -1
        if at < 0:
            return
        start = at


class _Lines:
    """Collects a page's lines of text, each with what is known of it."""

    def __init__(self):
        self.lines: list[tuple[int, str]] = []
        self.parts: dict[int, list[str]] = {}
        self.open: list[tuple[str, int | None, bool]] = []
        self.counts: Counter = Counter()

    def state(self) -> tuple[int | None, bool]:
        return self.open[-1][1:] if self.open else (UNMARKED, False)

    def end_line(self) -> None:
        for mark, parts in self.parts.items():
            text = " ".join("".join(parts).split())
            if text:
                self.lines.append((mark, text))
        self.parts = {}

    def close_until(self, tag: str) -> None:
        while self.counts[tag]:
            last = self.open.pop()[0]
            self.counts[last] -= 1
            if last == tag:
                break

    def start(self, tag: str, attributes: str) -> None:
        if tag not in INLINE:
            self.end_line()
            self.close_until("p")
            if tag not in IN_HEAD:
                self.close_until("head")
        if tag in VOID:
            if tag == "br":
                self.add(" ")
            return
        mark, final = self.state()
        if tag in SILENT:
            mark, final = None, True
        elif not final:
            words = {w.lower() for value in NAMING.findall(attributes) for w in WORD.findall(value)}
            if words & COMMENT_WORDS and tag not in ("html", "body", "main"):
                mark, final = OTHER, True
            elif tag in ("article", "main"):
                mark = ARTICLE
            elif tag in APART and not (tag == "header" and mark == ARTICLE):
                mark, final = OTHER, tag in NEVER
            elif words & APART_WORDS and tag not in ("html", "body"):
                mark = OTHER
        self.open.append((tag, mark, final))
        self.counts[tag] += 1

    def end(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
            self.close_until(tag)
        while self.counts[tag] and self.open[-1][0] in INLINE:
            last = self.open.pop()[0]
            self.counts[last] -= 1
            if last == tag:
                break

    def add(self, text: str) -> None:
        mark, _ = self.state()
        if mark is not None:
            self.parts.setdefault(mark, []).append(text)


def page_lines(html: str) -> list[tuple[int, str]]:
    """A page's lines of text in order, white space made single, each with ARTICLE, UNMARKED or OTHER."""
    found = _Lines()
    for kind, value, attributes in _tokens(html):
        if kind == "<":
            found.start(value, attributes)
        elif kind:
            found.end(value)
        else:
            found.add(value)
    found.end_line()
    return found.lines


def _common_lengths(a: list[int], b: list[int]) -> np.ndarray:
    """Lengths of the longest common subsequences of ``a`` with each start of ``b``, 64 places at a time."""
    places: dict[int, int] = {}
    for i, value in enumerate(b):
        places[value] = places.get(value, 0) | 1 << i
    every = (1 << len(b)) - 1
    row = every
    for value in a:
        hit = row & places.get(value, 0)
        row = (row + hit | row - hit) & every
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")[: len(b)]
    return np.concatenate([[0], np.cumsum(1 - bits.astype(np.int64))])


def aligned(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Places in ``a`` and ``b`` of one longest common subsequence, in linear memory (Hirschberg, 1975)."""
    found, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        i, j, k, m = todo.pop()
        while i < j and k < m and a[i] == b[k]:
            found.append((i, k))
            i, k = i + 1, k + 1
        while i < j and k < m and a[j - 1] == b[m - 1]:
            j, m = j - 1, m - 1
            found.append((j, m))
        if i == j or k == m:
            continue
        if j - i == 1:
            if a[i] in b[k:m]:
                found.append((i, b.index(a[i], k, m)))
            continue
        half = (i + j) // 2
        ahead = _common_lengths(a[i:half], b[k:m])
        behind = _common_lengths(a[half:j][::-1], b[k:m][::-1])[::-1]
        cut = k + int((ahead + behind).argmax())
        todo += [(i, half, k, cut), (half, j, cut, m)]
    return sorted(found)


def _outside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of each page's lines outside its article; the lowest bit says that a line is unmarked."""
    for batch in batches:
        hashes = []
        for html in batch.column(3):
            lines = page_lines(html.as_py() or "")
            whole = not any(mark == ARTICLE for mark, _ in lines)
            of = (xxhash.xxh64_intdigest(text) >> 1 & ~1 | (whole and mark == UNMARKED) for mark, text in lines if mark != ARTICLE)
            hashes.append(list(of))
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(hashes, pa.list_(pa.int64()))], names=["host", "path", "page", "lines"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For both pages of each pair, which of its unmarked lines the other has, and how near their paths are.

    If the other has all of them, the pages are copies, which say nothing about the template.
    """
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            pairs = aligned(row["lines"], row["other_lines"])
            paths = zip(row["path"], row["other_path"])
            near = next((i for i, (x, y) in enumerate(paths) if x != y), min(len(row["path"]), len(row["other_path"])))
            for side, page, lines in ((0, row["page"], row["lines"]), (1, row["other_page"], row["other_lines"])):
                unmarked = {place: i for i, place in enumerate(p for p, line in enumerate(lines) if line & 1)}
                shared = [unmarked[pair[side]] for pair in pairs if pair[side] in unmarked]
                copy = bool(shared) and len(shared) == len(unmarked)
                out.append({"host": row["host"], "page": page, "near": -1 if copy else near, "shared": [] if copy else shared})
        yield pa.RecordBatch.from_pylist(out, SHARED)


SHARED = pa.schema([("host", pa.string()), ("page", pa.int64()), ("near", pa.int32()), ("shared", pa.list_(pa.int32()))])


def template_lines(pages: DataFrame) -> DataFrame:
    """``host``, ``page`` and ``shared``: places, among a page's unmarked lines, of those that its neighbour has.

    ``pages`` has ``host``, ``path``, ``page`` (a hash of the page) and ``html``. Pages are put in the order of
    their addresses and numbered, and each is compared with the one before and the one after, so that a
    host's pages are spread over all tasks. The nearer of the two counts.
    """
    read = pages.select("host", "path", "page", "html").mapInArrow(_outside, "host string, path string, page bigint, lines array<bigint>")
    once = cut_lineage(read.groupBy("host", "page").agg(F.min(F.struct("path", "lines")).alias("at")).select("host", "page", "at.*"))
    ordered = cut_lineage(once.orderBy("host", "path", "page").withColumn("id", F.monotonically_increasing_id()))
    # An id is the number of a task and, in the lower 33 bits, a row's place in it.
    task, place = F.shiftright("id", 33), F.col("id").bitwiseAND((1 << 33) - 1)
    sizes = {task: size for task, size in ordered.groupBy(task).count().orderBy(task).collect()}
    before = np.cumsum([0, *sizes.values()])
    starts = pages.sparkSession.createDataFrame([(t, int(n)) for t, n in zip(sizes, before)], "task bigint, before bigint")
    ranked = ordered.join(F.broadcast(starts), F.col("task") == task).select((F.col("before") + place).alias("rank"), "host", "path", "page", "lines")
    following = ranked.select((F.col("rank") - 1).alias("rank"), *(F.col(c).alias(f"other_{c}") for c in ("host", "path", "page", "lines")))
    pairs = ranked.join(following, "rank").where("host = other_host")
    shared = pairs.mapInArrow(_compared, "host string, page bigint, near int, shared array<int>")
    nearest = shared.groupBy("host", "page").agg(F.max(F.struct("near", "shared")).alias("best"))
    return nearest.select("host", "page", "best.shared").where(F.size("shared") > 0)


@F.arrow_udf(StringType())
def _main_text(html: pa.Array, shared: pa.Array) -> pa.Array:
    texts = []
    for page, places in zip(html, shared):
        lines = page_lines(page.as_py() or "")
        kept = [text for mark, text in lines if mark == ARTICLE]
        if not kept:
            template = set(places.as_py() or ())
            kept = [text for i, text in enumerate(text for mark, text in lines if mark == UNMARKED) if i not in template]
        texts.append("\n\n".join(kept))
    return pa.array(texts, pa.string())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` to pages (``url``, ``html``): the lines of the article, with an empty line between two.

    A page's marked article is taken whole. Without one, its unmarked lines are, but for those it shares with
    the page of the nearest address on its host; if it shares them all, the two are copies and nothing is
    deleted. Character references are decoded. Null html gives an empty text; pages without an address count
    as one host. Repeated pages each get their text; a column ``text`` of the input is replaced.
    """
    host, path = host_and_path(F.col("url"))
    known = {"_host": host, "_path": path, "_page": F.xxhash64(F.coalesce("html", F.lit("")))}
    marked = pages.withColumns(known)
    template = cut_lineage(template_lines(marked.select(F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("_page").alias("page"), "html")))
    template = template.select(F.col("host").alias("_host"), F.col("page").alias("_page"), F.col("shared").alias("_shared"))
    joined = marked.join(template, ["_host", "_page"], "left")
    return joined.withColumn("text", _main_text("html", "_shared")).drop(*known, "_shared")
