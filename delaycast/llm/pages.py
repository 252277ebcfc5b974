"""Extract the main text of web pages by comparing pages with near addresses.

Pages of one host whose paths are neighbours share their template. Their text
lines are aligned by longest common subsequence, and the lines that both have are
taken for the template's. The part of the page with the most text of its own is its
content. Markup settles what neighbours can't: menus, adverts and the like go even if
no neighbour has them, and an article wins where no part has more of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that end a line of text, and those that never have content.
BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary table tbody td "
    "tfoot th thead title tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text, and words of a class, id or role that say the same.
CHROME = frozenset(
    "head title script style noscript template nav footer aside form button select textarea iframe object svg canvas "
    "menu dialog".split())
CHROME_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent "
    "contentinfo cookie cookies disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter "
    "notice notices overlay pagination popup promo promotion related respond search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget widgets".split())
MAIN_WORDS = frozenset("article articlebody content entry main post story".split())

OTHER, MAIN, ARTICLE, TEMPLATE = range(4)


class _Lines(HTMLParser):
    """Collects a page's text lines with the kind of region that each stands in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int]] = []
        self.parts: list[str] = []
        self.regions: list[list] = []  # tag, kind, and how many elements of that tag are open in it

    def _kind(self) -> int:
        return self.regions[-1][1] if self.regions else OTHER

    def end_line(self) -> None:
        if self.parts:
            if line := " ".join("".join(self.parts).split()):
                self.lines.append((line, self._kind()))
            self.parts = []

    def _region(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        now = self._kind()
        if now == TEMPLATE or tag in CHROME or tag == "header" and now == OTHER:
            return TEMPLATE
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop")).lower() if attrs else ""
        words = set(named.replace("-", " ").replace("_", " ").split())
        if tag not in ("html", "body", "article", "main") and words & CHROME_WORDS or tag == "article" and "comment" in words:
            return TEMPLATE
        if tag == "article":
            return ARTICLE
        return max(now, MAIN) if tag == "main" or words & MAIN_WORDS and tag not in ("html", "body") else now

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
        if tag in VOID:
            return
        if (kind := self._region(tag, attrs)) != self._kind():
            self.end_line()
            self.regions.append([tag, kind, 1])
        elif self.regions and self.regions[-1][0] == tag:
            self.regions[-1][2] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        for depth in range(len(self.regions) - 1, -1, -1):
            if self.regions[depth][0] == tag:
                self.regions[depth][2] -= 1
                if not self.regions[depth][2]:
                    self.end_line()
                    del self.regions[depth:]
                return

    def handle_data(self, data: str) -> None:
        self.parts.append(data)


def text_lines(html: str | None) -> list[tuple[str, int]]:
    """The page's lines of text in order, each with its kind of region."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    return parser.lines


def common_lines(one: list[str], other: list[str]) -> set[int]:
    """Places in ``one`` of a longest common subsequence of both.

    A number with a bit for each line of ``other`` stands for a row of the usual
    table: a bit is 0 where the common subsequence with the lines so far grows. Only
    some rows are kept, and those between them are computed again on the way back,
    so pages of many thousand equal lines take little time and memory.
    """
    both = set(one) & set(other)
    rows = [i for i, line in enumerate(one) if line in both]
    masks: dict[str, int] = dict.fromkeys(both, 0)
    column = 0
    for line in other:
        if line in both:
            masks[line] |= 1 << column
            column += 1
    full = (1 << column) - 1

    def after(state: int, row: int) -> int:
        hits = state & masks[one[row]]
        return (state + hits | state - hits) & full

    step, state, kept = isqrt(len(rows)) + 1, full, []
    for number, row in enumerate(rows):
        if number % step == 0:
            kept.append(state)
        state = after(state, row)
    found: set[int] = set()
    for block in range(len(kept) - 1, -1, -1):
        part, states = rows[block * step : (block + 1) * step], [kept[block]]
        for row in part:
            states.append(after(states[-1], row))
        number = len(part)
        while number and column:
            if states[number] >> (column - 1) & 1:
                column -= 1
                continue
            number -= 1
            if states[number] >> (column - 1) & 1:
                found.add(part[number])
                column -= 1
    return found


def main_text(lines: list[tuple[str, int]], neighbours: list[list[tuple[str, int]]]) -> str:
    """The lines that belong to the page itself, joined by spaces.

    Of the parts that markup doesn't rule out, the content is the one with the most
    text that no neighbour has: a marked article, another main region, or the rest of the page.
    An article that its neighbours show too is therefore a teaser or notice if other
    text is the page's own. If parts have equally much of their own, as on
    a page without neighbours, the marked one wins. A marked part stays whole; of the
    rest of a page, shared lines are deleted.
    """
    texts = [line for line, _ in lines]
    shared: set[int] = set()
    for neighbour in neighbours:
        shared |= common_lines(texts, [line for line, _ in neighbour])
    own = dict.fromkeys((kind for _, kind in lines if kind != TEMPLATE), 0)
    for i, (line, kind) in enumerate(lines):
        if neighbours and kind != TEMPLATE and i not in shared:
            own[kind] += len(line)
    content = max(own, key=lambda kind: (own[kind], kind), default=OTHER)
    return " ".join(
        line for i, (line, kind) in enumerate(lines) if kind == content and (kind != OTHER or i not in shared))


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One row per page: ``key``, ``url``, ``text`` and ``n_chars``.

    Pages are sorted by host and path across the cluster, and each is compared with
    the nearest different page before and after it on the same host, as far as its part of the
    order holds them; no host has to fit into one task. Null pages are empty. Pages
    without a readable host are compared with none. Repeated pages are kept.
    """
    host = F.lower(F.regexp_extract(F.col(url), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    path = F.regexp_extract(F.col(url), r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    rows = pages.select(
        F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).alias("html"),
        F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    ordered = rows.repartitionByRange("host", "path", "key").sortWithinPartitions("host", "path", "key")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # copies that stand together are one page: its host, lines, and the key and address of each
        before = now = kind = None

        def finished(after: tuple | None) -> Iterator[pa.RecordBatch]:
            text = main_text(now[1], [page[1] for page in (before, after) if page and page[0] and page[0] == now[0]])
            for at in range(0, len(now[2]), 256):
                keys, urls = zip(*now[2][at : at + 256])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, kind), pa.array(urls, pa.string()), pa.array([text] * len(keys), pa.string())],
                    ["key", "url", "text"])

        for batch in batches:
            kind = batch.column("key").type
            for identity, address, page, site in zip(*(batch.column(c).to_pylist() for c in ("key", "url", "html", "host"))):
                lines = text_lines(page)
                if now and now[:2] == (site, lines):
                    now[2].append((identity, address))
                    continue
                after = site, lines, [(identity, address)]
                if now:
                    yield from finished(after)
                before, now = now, after
        if now:
            yield from finished(None)

    found = ordered.mapInArrow(extract, f"key {rows.schema['key'].dataType.simpleString()}, url string, text string")
    return found.select(F.col("key").alias(key), F.col("url").alias(url), "text",
                        F.length("text").cast("bigint").alias("n_chars"))
