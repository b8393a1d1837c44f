"""Extract the main text of web pages.

Each page is compared with the page of the same host whose URL path is
nearest. Lines that both have in the same order, found as their longest common
subsequence, belong to the site and are deleted, unless the page marks them as
its article. Markup then rules out what is left of menus, forms and the like.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.sources.tables import read_table

#: Elements that end a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup option p pre search section summary table tbody "
    "td tfoot th thead title tr ul".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never part of an article.
DROPPED = frozenset(
    "aside audio button canvas datalist dialog footer form head iframe input label math menu meter nav noembed noframes noscript "
    "object progress script search select style svg template textarea title video".split())
#: Words in the class, id or role of an element that mark its text as no part of an article.
MARKS = frozenset(
    "ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disqus footer masthead menu menubar modal nav navbar navigation "
    "newsletter notice notices notification popup promo promotion related respond search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split())
#: These end when another of their kind begins beside them.
REPEATED = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that an end tag from inside doesn't reach beyond.
CONTAINERS = frozenset("article aside body dialog div dl footer form header html main nav ol section table ul".split())
#: Pages that share more of their unmarked text than this are copies of one article, not of one frame.
COPY_SHARE = 0.8

ARTICLE, PLAIN, FRAME = range(3)


class PageLines(HTMLParser):
    """The text lines of a page, each with its kind: in an article, plain, or in the page's frame."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int]] = []
        self._open: list[tuple[str, int]] = []
        self._text: list[str] = []
        self.feed(html)
        self.close()
        self._end_line()

    def _kind(self) -> int:
        return self._open[-1][1] if self._open else PLAIN

    def _end_line(self) -> None:
        line = " ".join("".join(self._text).split())
        self._text.clear()
        if line:
            self.lines.append((line, self._kind()))

    def _close(self, tags: set[str] | frozenset[str], beyond: bool = False) -> None:
        """Close the innermost of ``tags`` and what is open in it; only ``beyond`` passes containers."""
        for at in range(len(self._open) - 1, -1, -1):
            if self._open[at][0] in tags:
                del self._open[at:]
                return
            if self._open[at][0] in CONTAINERS and not beyond:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_line()
            self._close({"p"})
        if tag == "body":
            self._close({"head"}, beyond=True)
        if tag in REPEATED:
            self._close(REPEATED[tag])
        if tag in VOID:
            if tag == "br":
                self._text.append(" ")
            return
        kind, values = self._kind(), dict(attrs)
        named = re.split(r"[^a-z0-9]+", " ".join(values.get(a) or "" for a in ("class", "id", "role")).lower())
        if tag in DROPPED or "hidden" in values or (tag not in ("html", "body") and not MARKS.isdisjoint(named)):
            kind = FRAME
        elif tag == "header" and kind == PLAIN:
            kind = FRAME
        elif (tag in ("article", "main") or values.get("role") in ("article", "main")) and kind == PLAIN:
            kind = ARTICLE
        if kind != self._kind():
            self._end_line()
        self._open.append((tag, kind))

    def handle_endtag(self, tag: str) -> None:
        before = self._kind()
        if tag in BLOCKS or before == FRAME:
            self._end_line()
        self._close({tag}, beyond=tag in CONTAINERS)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_data(self, data: str) -> None:
        self._text.append(data)


def common_lines(one: list[str], other: list[str]) -> list[int]:
    """Positions in ``one`` of a longest common subsequence with ``other``."""
    places = defaultdict(list)
    for at, line in enumerate(other):
        places[line].append(at)
    ends: list[int] = []  # the least place in other where a subsequence of each length ends
    chain: list[tuple] = []
    for at, line in enumerate(one):
        for place in reversed(places.get(line, ())):
            length = bisect_left(ends, place)
            link = (at, chain[length - 1] if length else None)
            ends[length : length + 1], chain[length : length + 1] = [place], [link]
    found, link = [], chain[-1] if chain else None
    while link:
        found.append(link[0])
        link = link[1]
    return found[::-1]


def main_text(lines: list[tuple[str, int]], nearest: list[tuple[str, int]] | None) -> str:
    """A page's text without its frame; ``nearest`` has the lines of the page to compare it with."""
    outside = [(line, kind) for line, kind in lines if kind != ARTICLE]
    shared: set[int] = set()
    if nearest:
        shared = {*common_lines([line for line, _ in outside], [line for line, kind in nearest if kind != ARTICLE])}
        size = sum(len(line) for line, kind in outside if kind == PLAIN)
        if sum(len(outside[i][0]) for i in shared if outside[i][1] == PLAIN) > COPY_SHARE * size:
            shared = set()
    plain = [line for i, (line, kind) in enumerate(outside) if kind == PLAIN and i not in shared]
    article = [line for line, kind in lines if kind == ARTICLE]
    return "\n".join(article or plain)


def path_likeness(one: str | None, other: str | None) -> int:
    """Leading characters that two paths have in common."""
    one, other = one or "", other or ""
    return next((i for i, (a, b) in enumerate(zip(one, other)) if a != b), min(len(one), len(other)))


def extract_pages(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for each row of ``pages``.

    Pages are sorted by host and path over all tasks, and each is compared with
    the nearer of its neighbours, so no task holds a whole host. A page that is
    alone, or has no host, is judged by its markup only. A null page is empty.
    """
    host, path = (F.try_parse_url(F.col(url_column), F.lit(part)) for part in ("HOST", "PATH"))
    keyed = pages.select(
        F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"), F.lower(host).alias("host"), path.alias("path"),
        F.col(html_column).alias("html"))
    keys = ["host", "path", "page_id"]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, page = None, None

        def text(after: dict | None) -> str:
            near = [p for p in (before, after) if p and p["host"] and p["host"] == page["host"]]
            best = max(near, key=lambda p: path_likeness(p["path"], page["path"]), default=None)
            return main_text(page["lines"], best and best["lines"])

        def rows(done: list[tuple]) -> pa.RecordBatch:
            ids, urls, texts = zip(*done, strict=True) if done else ((), (), ())
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, "int64"), pa.array(urls, "string"), pa.array(texts, "string"), pa.array(map(len, texts), "int64")],
                ["page_id", "url", "text", "n_chars"])

        for batch in batches:
            for part in (batch.slice(i, 200) for i in range(0, batch.num_rows, 200)):
                done = []
                for after in part.to_pylist():
                    after["lines"] = PageLines(after.pop("html") or "").lines
                    if page:
                        done.append((page["page_id"], page["url"], text(after)))
                    before, page = page, after
                yield rows(done)
        if page:
            yield rows([(page["page_id"], page["url"], text(None))])

    return keyed.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_pages(read_table(spark, sf_dir, "pages"))
