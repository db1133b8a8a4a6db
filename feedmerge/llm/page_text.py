"""Main text of web pages, by markup and by what neighbouring pages of a site share.

A page is read as lines: the text between two block borders. Every page is aligned
line by line with the pages of its host whose URL paths lie next to its own. What
stands in both is the site's, not the page's: single lines on pages without an article
element, and whole article elements, such as teasers, on pages with several. An article
with lines of its own stays whole, as reprinted passages and licence lines belong to it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A comment, an element whose content isn't markup, or a tag (slash, name, attributes). What is never closed runs to the end.
MARKUP = re.compile(
    r"""<!--(?:.*?-->|.*)|<(?P<raw>script|style|title|textarea|iframe|noscript)\b(?:.*?</(?P=raw)\b[^<>]*>?|.*)"""
    r"""|<(/?)([a-z][^\s/<>]*)((?:[^<>"']++|"[^"]*"|'[^']*')*+)>|<[!?/][^<>]*>""",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"""([^\s=/"'<>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'<>]+))?""")
# Elements that begin and end a line of text.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary "
    "table tbody td tfoot th thead title tr ul".split()
)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
# Elements, roles and words in class names or ids that mark what is not a page's own text.
UNREAD = set("aside button canvas datalist dialog footer form iframe menu nav noscript object script search select style svg template textarea title".split())
ROLES = set("alert banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
NAMES = set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr "
    "masthead menu modal nav navbar navigation newsletter notice notices popup promo related share sharing sidebar social sponsor sponsored subscribe widget".split()
)
HEADERS = set("header page-header pageheader site-header siteheader top-header".split())
OUTSIDE, MAIN, ARTICLE = range(3)  # places of lines; further article elements of a page have the numbers after ARTICLE
REACH = 4  # pages on either side that a page may be compared with
COPY = 0.8  # share of text from which on a neighbour is the same page at another address
SLICE_ROWS = 20_000


def _is_unread(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element's name, role, class or id says that it isn't the page's own text."""
    if tag in ("html", "body", "main"):
        return False
    found = {name.lower(): value.strip("\"'").lower() for name, value in ATTRIBUTE.findall(attributes)} if attributes else {}
    names = f"{found.get('class', '')} {found.get('id', '')}"
    words = set(re.findall("[a-z]+", names))
    if tag == "article":
        return bool(words & {"comment", "comments"})
    if tag == "header" or HEADERS & set(names.split()):
        return not in_article
    return tag in UNREAD or found.get("role") in ROLES or "hidden" in found or bool(words & NAMES)


class PageLines:
    """``lines`` of a page as (place, text); unread elements are left out."""

    def __init__(self, html: str):
        self.lines, self.text = [], []
        self.open = Counter()  # elements around the current place
        self.articles = 0  # article elements so far, without those inside another
        self.unread, self.inner = None, Counter()  # the unread element it lies in, and the elements open within that
        at = 0
        for token in MARKUP.finditer(html):
            if not self.unread:
                self.text.append(html[at : token.start()])
            at = token.end()
            if token[2]:
                self.end(token[3].lower())
            elif token[3]:
                self.start(token[3].lower(), token[4].strip())
        if not self.unread:
            self.text.append(html[at:])
        self.end_line()

    def end_line(self) -> None:
        text = " ".join(unescape("".join(self.text)).split())
        if text:
            place = ARTICLE + self.articles - 1 if self.open["article"] else MAIN if self.open["main"] else OUTSIDE
            self.lines.append((place, text))
        self.text = []

    def start(self, tag: str, attributes: str) -> None:
        if self.unread:
            ended = (self.unread == "p" and tag in BLOCKS) or (self.unread == "li" == tag and not self.inner["ul"] + self.inner["ol"])
            whole_page = self.unread == "form" and tag in ("article", "main")
            if not (ended or whole_page):
                if tag not in VOID:
                    self.inner[tag] += 1
                return
            self.unread = None
        if tag in BLOCKS:
            self.end_line()
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        if _is_unread(tag, attributes, self.open["article"] + self.open["main"] > 0):
            self.unread, self.inner = tag, Counter({tag: 1})
        else:
            self.articles += tag == "article" and not self.open[tag]
            self.open[tag] += 1

    def end(self, tag: str) -> None:
        if self.unread:
            if self.inner[tag]:
                self.inner[tag] -= 1
                if tag == self.unread and not self.inner[tag]:
                    self.unread = None
                return
            if not self.open[tag] or tag not in BLOCKS:
                return
            self.unread = None  # never closed itself, but an element around it is
        if tag in BLOCKS:
            self.end_line()
        self.open[tag] = max(0, self.open[tag] - 1)


def shared_lines(a: list, b: list) -> list[int]:
    """The places in ``a`` of a longest common subsequence with ``b``.

    A row of the usual table is one integer: bit j is 0 where b's line j makes the subsequence longer.
    Equal beginnings and lines that only one of them has are left out of it.
    """
    start = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    both = set(a[start:]) & set(b[start:])
    places = [i for i in range(start, len(a)) if a[i] in both]
    a, b = [a[i] for i in places], [line for line in b[start:] if line in both]
    where = dict.fromkeys(a, 0)
    for j, line in enumerate(b):
        where[line] |= 1 << j
    full = (1 << len(b)) - 1
    rows = [full]
    for line in a:
        match = rows[-1] & where[line]
        rows.append(((rows[-1] + match) | (rows[-1] - match)) & full)
    out, i, j = [], len(a), len(b)
    while i and j:
        if rows[i] >> (j - 1) & 1:
            j -= 1
        elif not rows[i - 1] >> (j - 1) & 1:
            i -= 1
        else:
            i, j = i - 1, j - 1
            out.append(places[i])
    return [*range(start), *out[::-1]]


def site_lines(places: list[int], shared: list[int]) -> list[int]:
    """Which of the lines that a page shares with another are the site's, by the places of all its lines."""
    if max(places) == OUTSIDE:
        return shared
    own = set(np.delete(places, shared).tolist())
    return [i for i in shared if places[i] >= ARTICLE and places[i] not in own]


def hash_line(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes, lengths and places of each page's lines; a line inside an article equals none outside of one."""
    for batch in batches:
        found = []
        for html in batch["html"]:
            lines = PageLines(html.as_py() or "").lines
            hashes = [hash_line(f"{place >= ARTICLE:d}{text}") for place, text in lines]
            sizes, places = [len(text) for _, text in lines], [place for place, _ in lines]
            found.append((np.array(hashes, np.int64).tobytes(), np.array(sizes, np.int32).tobytes(), np.array(places, np.int32).tobytes()))
        columns = zip(*found, strict=True) if found else [()] * 3
        keys = ["host", "path", "page_id", "digest"]
        columns = [pa.array(c, pa.binary()) for c in columns]
        yield pa.RecordBatch.from_arrays([*(batch[k] for k in keys), *columns], names=[*keys, "hashes", "sizes", "places"])


def _with_borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows of a slice; its first and last few are also given to the slices beside it."""
    part, first, last = TaskContext.get().partitionId(), REACH, None

    def given(rows, to: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*rows.columns, pa.array([to] * len(rows), pa.int32()), pa.array([to == part] * len(rows))], names=[*rows.schema.names, "slice", "own"])

    for batch in batches:
        yield given(batch, part)
        if first and len(batch):
            yield given(batch.slice(0, first), part - 1)
            first -= min(first, len(batch))
        joined = pa.Table.from_batches([*(last or []), batch])
        last = joined.slice(max(0, len(joined) - REACH)).to_batches()
    for rows in last or []:
        yield given(rows, part + 1)


def _compared(rows: pa.Table) -> pa.Table:
    """Which lines of each page are the site's, by the nearest different page on either side."""
    rows = rows.sort_by([(k, "ascending") for k in ("host", "path", "page_id", "digest")]).to_pylist()
    lines = [np.frombuffer(r["hashes"], np.int64).tolist() for r in rows]
    out = []
    for i, row in enumerate(rows):
        if not row["own"] or not lines[i]:
            continue
        sizes, gone = np.frombuffer(row["sizes"], np.int32), set()
        places = np.frombuffer(row["places"], np.int32).tolist()
        for side in (range(i - 1, max(-1, i - REACH - 1), -1), range(i + 1, min(len(rows), i + REACH + 1))):
            for other in side:
                if rows[other]["host"] != row["host"]:
                    break
                shared = shared_lines(lines[i], lines[other])
                if sizes[shared].sum() < COPY * sizes.sum():
                    gone.update(site_lines(places, shared))
                    break
        if gone and len(gone) != sum(place >= ARTICLE for place in places):  # an only article is the page's
            out.append((row["page_id"], row["digest"], sorted(gone)))
    columns = zip(*out, strict=True) if out else [()] * 3
    kinds = (pa.int64(), pa.int64(), pa.list_(pa.int32()))
    return pa.table({n: pa.array(c, k) for n, c, k in zip(("page_id", "digest", "shared"), columns, kinds, strict=True)})


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html, shared in zip(batch["html"], batch["shared"], strict=True):
            lines = PageLines(html.as_py() or "").lines
            place, gone = min(ARTICLE, max((p for p, _ in lines), default=OUTSIDE)), set(shared.as_py() or ())
            texts.append("\n\n".join(text for i, (p, text) in enumerate(lines) if min(p, ARTICLE) == place and i not in gone))
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of each row of ``pages`` (``page_id``, ``url``, ``html``).

    Character references are decoded, white space inside a line becomes one space, and
    lines are joined by an empty line. A page without main text, or with NULL ``html``,
    has an empty one. Neighbours that hold nearly the same text are the same page at
    another address and delete nothing from each other, so repeated rows change nothing.
    (Of more than REACH such addresses in a row, those in the middle keep what they share.) Pages without a URL form one site. An empty table gives an empty result.
    """
    url = F.coalesce("url", F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long"),
        "url",
        "html",
        F.lower(F.regexp_extract(url, r"^[^/?#]*//([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(url, r"^(?:[^/?#]*//[^/?#]*)?([^?#]*)", 1).alias("path"),
        F.xxhash64("page_id", "url", "html").alias("digest"),
    )
    keys = "host string, path string, page_id long, digest long"
    columns = f"{keys}, hashes binary, sizes binary, places binary"
    hashed = rows.mapInArrow(_hashed, columns).dropDuplicates(["page_id", "digest"])
    slices = hashed.repartitionByRange(1 + pages.count() // SLICE_ROWS, "host", "path", "page_id", "digest")
    slices = slices.sortWithinPartitions("host", "path", "page_id", "digest")
    slices = slices.mapInArrow(_with_borders, f"{columns}, slice int, own boolean")
    shared = slices.groupBy("slice").applyInArrow(_compared, "page_id long, digest long, shared array<int>")
    return rows.join(shared, ["page_id", "digest"], "left").select("page_id", "url", "html", "shared").mapInArrow(_texts, "page_id long, url string, text string")


def main_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """The main text of every page, and its length."""
    return page_texts(spark.read.parquet(f"{input_dir}/pages.parquet")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
