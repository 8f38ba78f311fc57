"""Main text of web pages, by comparing each page with its nearest neighbours.

Pages of one host share menus, notices and other furniture.  Pages are ordered
by host and URL path, and each is aligned with the nearest different pages before
and after it: the lines in their longest common subsequence belong to the site,
not to the page, and are deleted.  Copies and near copies of a page share its own
text too, so they are passed over, however many there are.  What a page itself declares settles the rest: elements such as
``nav`` or a ``sidebar`` class are furniture, and lines inside ``article`` or
``main`` stay even where a neighbour declares the same text as its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from stratum.llm.blocks import any_names, stage
from stratum.operators.keys import dense_keys

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
# Elements that start and end a block of text.
BLOCKS = frozenset("address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul caption".split())
# Elements whose content no reader sees as text, or that take input.
UNSEEN = frozenset("head script style noscript template iframe object svg math canvas audio video select button textarea title datalist".split())
RAW = frozenset("script style textarea title iframe noscript".split())
FURNITURE = frozenset("nav footer aside form menu dialog search".split())
FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split())
FURNITURE_NAMES = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE_LINE, OPEN_LINE, MAIN_LINE = 0, 1, 2
NEIGHBOURS = 512
# Pages that share this much of their lines, and of the text in them, are copies of one page.
SAME = 0.8
# Places of the pages that stand for those before and after a stretch.
BEFORE, AFTER = -1, 1 << 62
PAGE = "at bigint, _page bigint, host string, lines binary, sizes binary, kinds binary"


def _kind(name: str, attributes: str, inside_main: bool) -> int | None:
    """What an element says about the text in it; None if nothing."""
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)} if attributes else {}
    role = found.get("role", "").lower()
    names = set(re.split(r"[^a-z]+", f"{found.get('class', '')} {found.get('id', '')}".lower())) if found else set()
    if name in UNSEEN or name in FURNITURE or role in FURNITURE_ROLES or "hidden" in found or re.search(r"(?:^|\s)hidden(?:\s|$)", attributes):
        return FURNITURE_LINE
    if name in ("article", "main") or role in ("main", "article") or found.get("itemprop") == "articleBody":
        return MAIN_LINE
    if name in ("body", "html") or name[0] == "h" and name[1:].isdigit() or name == "header" and inside_main:
        return None
    if inside_main:  # a div named entry-header holds the title, like a header element there
        names.discard("header")
    return FURNITURE_LINE if name == "header" or names & FURNITURE_NAMES else None


def text_lines(html: str | None) -> list[tuple[int, str]]:
    """The blocks of text of a page in order, each with what the page says about it."""
    html = html or ""
    lines, parts, stack, kind, at = [], [], [], OPEN_LINE, 0

    def close():
        if parts:
            if line := " ".join(unescape("".join(parts)).split()):
                lines.append((kind, line))
            parts.clear()

    while tag := TAG.search(html, at):
        if tag.start() > at and kind != FURNITURE_LINE:
            parts.append(html[at : tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name == "br":
            parts.append(" ")
            continue
        if name in BLOCKS or name in UNSEEN:
            close()
        if tag[1]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == name:
                    close()
                    kind = stack[depth][1]
                    del stack[depth:]
                    break
        elif name not in VOID and not tag[3].endswith("/"):
            if name in RAW:  # its content isn't markup
                end = re.compile(rf"</{name}\s*>|\Z", re.I).search(html, at)
                at = end.end()
            elif (said := _kind(name, tag[3], kind == MAIN_LINE)) is not None or name in ("div", "section", "header", "span", "ul", "ol", "table"):
                stack.append((name, kind))
                if said is not None and kind != FURNITURE_LINE and said != kind:
                    close()
                    kind = said
    if kind != FURNITURE_LINE:
        parts.append(html[at:])
    close()
    return lines


def common_lines(a: Sequence, b: Sequence) -> list[tuple[int, int]]:
    """Places of a longest common subsequence, with memory in proportion to the input.

    Rows of the length table are bit vectors, and halves are solved one by one.
    """
    shared = set(a) & set(b)
    ai, bi = [i for i, x in enumerate(a) if x in shared], [i for i, x in enumerate(b) if x in shared]
    return [(ai[i], bi[j]) for i, j in _align([a[i] for i in ai], [b[j] for j in bi])]


def _align(a: list, b: list) -> list[tuple[int, int]]:
    head = 0
    while head < min(len(a), len(b)) and a[head] == b[head]:
        head += 1
    out, a, b = [(i, i) for i in range(head)], a[head:], b[head:]
    if not a or not b:
        return out
    if len(a) == 1:
        return [*out, (head, head + b.index(a[0]))] if a[0] in b else out
    half = len(a) // 2
    before, after = _lengths(a[:half], b), _lengths(a[half:][::-1], b[::-1])[::-1]
    cut = int(np.argmax(before + after))
    out += [(head + i, head + j) for i, j in _align(a[:half], b[:cut])]
    return out + [(head + half + i, head + cut + j) for i, j in _align(a[half:], b[cut:])]


def _lengths(a: list, b: list) -> np.ndarray:
    """Length of the longest common subsequence of ``a`` and each prefix of ``b``."""
    places: dict = {}
    for j, x in enumerate(b):
        places[x] = places.get(x, 0) | 1 << j
    full = (1 << len(b)) - 1
    row = full
    for x in a:
        hits = row & places.get(x, 0)
        row = (row + hits | row - hits) & full
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")[: len(b)]
    return np.concatenate([[0], np.cumsum(bits == 0)])


def site_lines(page: np.ndarray, kinds: np.ndarray, other: np.ndarray, other_kinds: np.ndarray) -> list[int]:
    """Lines of a page that another one has too, but for those both declare as their own text."""
    return [i for i, j in common_lines(page.tolist(), other.tolist()) if min(kinds[i], other_kinds[j]) < MAIN_LINE]


class Stretch:
    """Pages in URL order, and which of them differ."""

    def __init__(self, table: pa.Table):
        self.rows = sorted(table.to_pylist(), key=lambda r: r["at"])
        self.hosts = np.unique([r["host"] for r in self.rows], return_inverse=True)[1]
        self.lines = [np.frombuffer(r["lines"], np.uint64) for r in self.rows]
        self.kinds = [np.frombuffer(r["kinds"], np.uint8) for r in self.rows]
        # Each page's distinct lines, numbered over the stretch.
        firsts = [np.unique(x, return_index=True)[1] for x in self.lines]
        self.bounds = np.cumsum([0, *map(len, firsts)])
        self.owner = np.repeat(np.arange(len(firsts)), np.diff(self.bounds))
        self.line = np.unique(np.concatenate([x[f] for x, f in zip(self.lines, firsts)]), return_inverse=True)[1]
        self.size = np.concatenate([np.frombuffer(r["sizes"], np.uint32)[f] for r, f in zip(self.rows, firsts)]).astype(float)
        self.count, self.total = np.diff(self.bounds), np.bincount(self.owner, self.size)

    def different(self, i: int) -> np.ndarray:
        """The pages of the same host that aren't copies or near copies of page ``i``, in order."""
        own = np.zeros(self.line.max() + 1, bool)
        own[self.line[self.bounds[i] : self.bounds[i + 1]]] = True
        shared = own[self.line]
        lines = np.bincount(self.owner, shared) / np.maximum(self.count, self.count[i])
        text = np.bincount(self.owner, self.size * shared) / np.maximum(self.total, self.total[i])
        return np.flatnonzero((self.hosts == self.hosts[i]) & (np.minimum(lines, text) < SAME))

    def nearest(self, i: int) -> tuple[int | None, int | None]:
        """The nearest different pages before and after page ``i``."""
        found = self.different(i)
        k = int(np.searchsorted(found, i))
        return int(found[k - 1]) if k else None, int(found[k]) if k < len(found) else None


def _place(url: str | None) -> tuple[str | None, str]:
    """Host and path of a URL, without its query."""
    m = re.match(r"(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#]+)([^?#]*)", url or "")
    return (m[1].lower(), m[2].rstrip("/")) if m else (None, "")


def _digests(url_col: str, html_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for page, url, html in zip(batch.column("_page").to_pylist(), batch.column(url_col), batch.column(html_col)):
                host, path = _place(url.as_py())
                lines = text_lines(html.as_py()) if host else []
                if lines:
                    hashes, sizes = np.array([xxhash.xxh64_intdigest(x) for _, x in lines], np.uint64), np.array([len(x) for _, x in lines], np.uint32)
                    rows.append((page, host, path, hashes.tobytes(), sizes.tobytes(), bytes(k for k, _ in lines)))
            if rows:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.string(), pa.string(), pa.binary(), pa.binary(), pa.binary()))], names=["_page", "host", "path", "lines", "sizes", "kinds"])

    return run


def _compare(table: pa.Table) -> pa.Table:
    """The lines that each page of a stretch shares with the nearest different pages."""
    stretch, found = Stretch(table), []
    for i, row in enumerate(stretch.rows):
        if BEFORE < row["at"] < AFTER:
            for j in stretch.nearest(i):
                if j is not None and (site := site_lines(stretch.lines[i], stretch.kinds[i], stretch.lines[j], stretch.kinds[j])):
                    found.append((row["_page"], site))
    pages, site = zip(*found) if found else ((), ())
    return pa.table([pa.array(pages, pa.int64()), pa.array(site, pa.list_(pa.int32()))], names=["_page", "site"])


def _rows(rows: list[dict], names: list[str]) -> pa.Table:
    kinds = {"stretch": pa.int64(), "at": pa.int64(), "_page": pa.int64(), "host": pa.string()}
    return pa.table([pa.array([r[n] for r in rows], kinds.get(n, pa.binary())) for n in names], names=names)


def _ends(table: pa.Table) -> pa.Table:
    """The first and the last page of a stretch, and the nearest page to each that differs from it."""
    stretch = Stretch(table)
    last = len(stretch.rows) - 1
    chosen = (0, stretch.nearest(0)[1], stretch.nearest(last)[0], last)
    at = 4 * table["stretch"][0].as_py()
    return _rows([stretch.rows[i] | {"at": at + k} for k, i in enumerate(chosen) if i is not None], table.column_names[1:])


def _beyond(table: pa.Table) -> pa.Table:
    """For the first and the last page of each shorter stretch, the nearest different page outside of it."""
    stretch, found = Stretch(table), []
    for i, row in enumerate(stretch.rows):
        if BEFORE < row["at"] < AFTER and row["at"] % 4 in (0, 3):
            side = row["at"] % 4 // 3
            if (j := stretch.nearest(i)[side]) is not None:
                found.append(stretch.rows[j] | {"stretch": row["at"] // 4, "at": (BEFORE, AFTER)[side]})
    return _rows(found, table.column_names)


def _stretches(pages: DataFrame, n: int) -> DataFrame:
    """Pages with places below ``n`` by stretch, each with a different page from before and after it.

    The ends of all stretches are searched the same way, so a different page is
    found however many copies lie between.
    """
    own = pages.select(F.floor(F.col("at") / NEIGHBOURS).alias("stretch"), *pages.columns)
    if n <= NEIGHBOURS:
        return own
    ends = stage(own.groupBy("stretch").applyInArrow(_ends, PAGE), "stretch-ends")
    outside = _stretches(ends, 4 * (n // NEIGHBOURS + 1)).groupBy("stretch").applyInArrow(_beyond, f"stretch bigint, {PAGE}")
    return own.union(outside)


@any_names
def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", result_col: str = "main_text") -> DataFrame:
    """Add the main text of each page: its blocks joined by line feeds, empty if there are none.

    If a page declares an article, its text is that article's; otherwise all
    lines that are neither furniture nor shared with a neighbour.  Pages without
    a URL, and hosts with one page or only near copies of one, have no neighbours.  A null html has no text.
    Rows with equal URL and html get equal texts.  A column named ``result_col``
    is replaced.
    """
    pages = pages.drop(result_col)
    keyed = pages.withColumn("_page", F.xxhash64(F.col(url_col), F.col(html_col)))
    digests = keyed.select("_page", url_col, html_col).mapInArrow(_digests(url_col, html_col), "_page bigint, host string, path string, lines binary, sizes binary, kinds binary")
    ordered = dense_keys(digests.dropDuplicates(["_page"]), ["host", "path", "_page"], "at").drop("path")
    n = (ordered.agg(F.max("at")).first()[0] or 0) + 1
    site = stage(_stretches(ordered, n).groupBy("stretch").applyInArrow(_compare, "_page bigint, site array<int>"), "site-lines")
    site = site.groupBy("_page").agg(F.array_distinct(F.flatten(F.collect_list("site"))).alias("_site"))
    names = pages.columns
    schema = T.StructType([*pages.schema.fields, T.StructField(result_col, T.StringType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, site in zip(batch.column(html_col), batch.column("_site")):
                gone = set(site.as_py() or ())
                lines = [(kind, line) for i, (kind, line) in enumerate(text_lines(html.as_py())) if i not in gone]
                most = max((kind for kind, _ in lines), default=OPEN_LINE)
                texts.append("\n".join(line for kind, line in lines if kind == most))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in names], pa.array(texts, pa.string())], schema=arrow)

    return keyed.join(site, "_page", "left").mapInArrow(run, schema)
