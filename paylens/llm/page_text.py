"""Extract the main text of web pages with a wrapper learned for each host.

A page becomes a stream of text blocks, each known by the elements around it. The
streams of a host's pages are aligned one after the other into a union-free regular
expression: runs of equal blocks become repeats, blocks that only some pages have
become optional. Every page adds to its host's wrapper; tasks merge their own pages
first. Each block of a page falls into a slot of the wrapper. A text that fills the
same slot on a large share of a host's pages is part of its template, not of an article.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterable, Iterator
from difflib import SequenceMatcher
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.text import cut_lineage
from paylens.session import ship_by_value

ship_by_value(__name__)

#: Elements that belong to the line of text they stand in.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text.
OUTSIDE = set("head script style noscript template iframe svg canvas object nav header footer aside form button select textarea dialog menu".split())
#: Words in an element's class, id or role that mark something other than the article.
OUTSIDE_WORDS = set(
    "ad ads advert adverts advertisement banner sponsor sponsored promo nav navbar navigation menu breadcrumb breadcrumbs header masthead footer "
    "sidebar aside widget related recommended cookie cookies consent gdpr notice popup modal overlay newsletter subscribe signup login share sharing "
    "social comment comments replies disqus respond pagination pager toolbar search complementary contentinfo".split()
)
MAIN = {"article", "main"}
#: Such a word says nothing about an element that holds more than this share of the page's text.
MOST_OF_PAGE = 0.8
#: Closing tags that HTML lets authors leave out: an opening tag ends the open element.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDS_PARAGRAPH = set("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
SCOPES = set("ul ol dl table div article section main body".split())
#: A text is template when this share of a host's different pages have it in one slot,
TEMPLATE_SHARE = 0.5
#: and at least so many pages; more where the page's author marked the slot as article.
TEMPLATE_PAGES = 3
TEMPLATE_PAGES_IN_ARTICLE = 10
#: Hosts whose wrappers are broadcast (a few KB each); more are joined by a shuffle.
BROADCAST_HOSTS = 5_000
MAX_TASK_HOSTS = 5_000


class Blocks(HTMLParser):
    """Collects the text blocks of a page as [path, text, doubtful elements]. A path is names
    joined by ``/``; doubtful are the elements that only a word in their class marks as
    something other than the article."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str]] = []
        self.doubtful: list[list[int]] = []  # [depth, characters] of each that is open
        self.blocks: list[list] = []
        self.fresh = True

    def _end(self, names: set[str], scopes: set[str]) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in names:
                del self.open[i:]
                while self.doubtful and self.doubtful[-1][0] >= i:
                    self.doubtful.pop()
                return
            if self.open[i][0] in scopes:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in INLINE:
            if tag in ("br", "wbr", "img"):
                self._add(" " if tag == "br" else "")
                return
        else:
            self.fresh = True
            if tag in ENDS_PARAGRAPH:
                self._end({"p"}, SCOPES)
            if tag in ENDS:
                self._end(ENDS[tag], SCOPES)
        if tag not in VOID:
            words = {w for k, v in attrs if k in ("class", "id", "role") and v for w in re.split(r"[^a-z0-9]+", v.lower())}
            named = bool(words & OUTSIDE_WORDS) and tag not in ("html", "body")
            if named and tag not in OUTSIDE:
                self.doubtful.append([len(self.open), 0])
            marks = "!" if tag in OUTSIDE else "?" if named else "*" if tag in MAIN or "main" in words else ""
            self.open.append((tag, tag + marks))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in INLINE:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.fresh |= tag not in INLINE
        self._end({tag}, set())

    def handle_data(self, data: str) -> None:
        self._add(data)

    def _add(self, data: str) -> None:
        path = "/".join(name for tag, name in self.open if tag not in INLINE or name != tag)
        if self.fresh or not self.blocks or self.blocks[-1][0] != path:
            if not data.strip():
                return
            self.blocks.append([path, "", [*self.doubtful] if "?" in path else []])
            self.fresh = False
        self.blocks[-1][1] += data
        for element in self.blocks[-1][2]:
            element[1] += len(data)


def page_blocks(html: str) -> list[tuple[str, str]]:
    """(path, text) of each text block in page order, white space collapsed."""
    parser = Blocks()
    parser.feed(html)
    parser.close()
    all_text = sum(len(text) for path, text, _ in parser.blocks if "!" not in path)

    def settled(path: str, doubtful: list[list[int]]) -> str:
        for _, size in doubtful:
            path = path.replace("?", "" if size > MOST_OF_PAGE * all_text else "!", 1)
        return path

    return [(settled(p, d), t) for p, text, d in parser.blocks if (t := " ".join(text.split()))]


def page_pattern(blocks: list[tuple[str, str]]) -> list[list]:
    """A page's blocks as items [path, repeated, optional]."""
    return folded([path, False, False] for path, _ in blocks)


def folded(items: Iterable[list]) -> list[list]:
    """``items`` with runs of one path as their first item and one repeated group for the rest."""
    out: list[list] = []
    for item in items:
        if len(out) > 1 and out[-1][0] == out[-2][0] == item[0]:
            out[-1] = [item[0], True, out[-1][2] and item[2]]
        else:
            out.append(item)
    return out


def aligned(a: list[list], b: list[list]) -> Iterator[tuple[list | None, list | None]]:
    """Items of two patterns side by side, matched by path; None where one has no counterpart."""
    matcher = SequenceMatcher(None, [i[0] for i in a], [i[0] for i in b], autojunk=False)
    for kind, a0, a1, b0, b1 in matcher.get_opcodes():
        if kind == "equal":
            yield from zip(a[a0:a1], b[b0:b1], strict=True)
        else:
            yield from ((i, None) for i in a[a0:a1])
            yield from ((None, i) for i in b[b0:b1])


def merge_patterns(a: list[list], b: list[list]) -> list[list]:
    """The smallest pattern of this form that matches what ``a`` or ``b`` matches, in page order."""
    if [i[0] for i in a] == [i[0] for i in b]:
        return [[x[0], x[1] or y[1], x[2] or y[2]] for x, y in zip(a, b, strict=True)]
    merged = []
    for x, y in aligned(a, b):
        if x and y:
            merged.append([x[0], x[1] or y[1], x[2] or y[2]])
        else:
            path, repeated, _ = x or y
            merged.append([path, repeated, True])
    return folded(merged)


def hashed(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def slot_texts(blocks: list[tuple[str, str]], wrapper: list[list]) -> list[int]:
    """For each block, a hash of its text and of the wrapper's slot that it falls into.

    Neighbouring items of one path are one slot, so an entry counts at any place of a list.
    """
    runs: list[list] = []
    for i, (path, _) in enumerate(blocks):
        if not runs or runs[-1][0] != path:
            runs.append([path, i])
    slots = [[item[0], i] for i, item in enumerate(wrapper) if not i or wrapper[i - 1][0] != item[0]]
    places = {y[1]: x[1] for x, y in aligned(slots, runs) if x and y}
    keys, place = [], -1
    for i, (path, text) in enumerate(blocks):
        if not i or blocks[i - 1][0] != path:
            place = places.get(i, -1)
        keys.append(hashed(f"{place} {path}\n{text}"))
    return keys


def main_text(blocks: list[tuple[str, str]], wrapper: list[list], template: set[int]) -> str:
    """The page's blocks that fall into article slots of its host's wrapper, joined by empty lines.

    ``template`` has the slot texts of the host's template. Of the other blocks, those
    inside an article or main element are taken if the page has one.
    """
    marked = any("*" in p and "!" not in p for p, _ in blocks)
    keys = slot_texts(blocks, wrapper) if template else [0] * len(blocks)
    return "\n\n".join(t for (p, t), k in zip(blocks, keys, strict=True) if "!" not in p and ("*" in p or not marked) and k not in template)


def _partial_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[str, list] = {}

    def out() -> pa.RecordBatch:
        columns = [pa.array(list(found), pa.string()), pa.array([json.dumps(w) for w in found.values()], pa.string())]
        found.clear()
        return pa.RecordBatch.from_arrays(columns, ["host", "wrapper"])

    for batch in batches:
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            pattern = page_pattern(page_blocks(html.as_py() or ""))
            old = found.get(host)
            found[host] = merge_patterns(old, pattern) if old else pattern
            if len(found) > MAX_TASK_HOSTS:
                yield out()
    yield out()


def _whole_wrapper(rows: pa.Table) -> pa.Table:
    """One host's wrapper from those of the tasks, merged in a fixed order."""
    wrapper = None
    for part in sorted(rows.column("wrapper").to_pylist()):
        wrapper = merge_patterns(wrapper, json.loads(part)) if wrapper is not None else json.loads(part)
    return pa.table([rows.column("host")[:1], pa.array([json.dumps(wrapper)])], names=["host", "wrapper"])


def _page_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, slot_text, marked, page) for each block that may be article text.

    ``page`` is a hash of all such text of the page, so copies of a page count once.
    A row without ``slot_text`` stands for the page.
    """
    wrappers: dict[str, list] = {}
    for batch in batches:
        rows = []
        for host, html, wrapper in zip(batch.column("host").to_pylist(), batch.column("html"), batch.column("wrapper"), strict=True):
            blocks = page_blocks(html.as_py() or "")
            texts = [t for p, t in blocks if "!" not in p]
            if not texts:
                continue
            page = hashed("\n".join(texts))
            seen = {k: "*" in p for k, (p, _) in zip(slot_texts(blocks, _loaded(wrapper.as_py(), wrappers)), blocks, strict=True) if "!" not in p}
            rows += [(host, None, False, page), *((host, k, marked, page) for k, marked in seen.items())]
        types = {"host": pa.string(), "slot_text": pa.int64(), "marked": pa.bool_(), "page": pa.int64()}
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types.values())], list(types))


def _loaded(wrapper: str | None, known: dict[str, list]) -> list:
    key = wrapper or "[]"
    if key not in known:
        if len(known) > MAX_TASK_HOSTS:
            known.clear()
        known[key] = json.loads(key)
    return known[key]


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    wrappers: dict[str, list] = {}
    for batch in batches:
        texts = []
        for html, wrapper, template in zip(batch.column("html"), batch.column("wrapper"), batch.column("template"), strict=True):
            texts.append(main_text(page_blocks(html.as_py() or ""), _loaded(wrapper.as_py(), wrappers), set(template.as_py() or ())))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])


def host_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper): each host's wrapper as JSON."""
    parts = pages.select("host", "html").mapInArrow(_partial_wrappers, "host string, wrapper string")
    return parts.groupBy("host").applyInArrow(_whole_wrapper, "host string, wrapper string")


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, template): slot texts of each host's template, from (host, html, wrapper).

    Pages without text do not count. There are few per host, as each is on a large
    share of its pages.
    """
    found = pages.select("host", "html", "wrapper").mapInArrow(_page_slots, "host string, slot_text long, marked boolean, page long")
    counts = cut_lineage(found.distinct().groupBy("host", "slot_text", "marked").agg(F.count("*").alias("n")))
    totals = counts.where("slot_text is null").select("host", F.col("n").alias("total"))
    least = F.when(F.col("marked"), TEMPLATE_PAGES_IN_ARTICLE).otherwise(TEMPLATE_PAGES)
    often = counts.where(F.col("slot_text").isNotNull() & (F.col("n") >= least)).join(totals, "host").where(F.col("n") >= TEMPLATE_SHARE * F.col("total"))
    return often.groupBy("host").agg(F.sort_array(F.collect_set("slot_text")).alias("template"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    A null or empty page has an empty text. Pages without a readable host share
    one wrapper. Repeated rows are extracted each time.
    """
    rows = pages.select("page_id", "url", "html", F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1), F.lit(""))).alias("host"))
    wrappers = cut_lineage(host_wrappers(rows))
    few = wrappers.count() <= BROADCAST_HOSTS
    templates = host_templates(rows.join(F.broadcast(wrappers) if few else wrappers, "host"))
    wrappers = cut_lineage(wrappers.join(templates, "host", "left"))
    return rows.join(F.broadcast(wrappers) if few else wrappers, "host", "left").select("page_id", "url", "html", "wrapper", "template").mapInArrow(_extract, "page_id long, url string, text string, n_chars long")
