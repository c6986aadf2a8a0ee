"""Extract the main text of web pages with wrappers inferred per host.

Pages of one host mostly come from one template. A wrapper describes it as a
union-free regular expression over elements and text slots. It starts as the first
page and is aligned with one page after the other: where they differ, an element
that one side lacks becomes optional, one that comes again becomes repeated, and a
text that changes becomes a slot. The main region is the innermost element that
holds all slots, or the ``article`` or ``main`` around it; what is the same on all
pages of a host is its frame, not its content. A host with a single page, or only equal
copies of it, has no slots: there the ``article`` or ``main`` counts, else the whole page.

Each task aligns the pages it reads, and only those small partial wrappers are sent
on, so a host may hold any share of all pages.

Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts and
styles are left out by the names of their elements, ids and classes. Classes and ids
are only a hint: an element that holds the article or the host's main region stays,
whatever its name. Blocks keep
their order, one per line, with white space inside them reduced to single blanks.
NULL html has no text, pages without a url share the empty host, repeated pages give
equal results, and an empty table gives an empty result.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from itertools import groupby
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitledger.llm.rows import settled, url_host

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|noscript|textarea|title|iframe|template)\b.*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>
      | <[!?][^>]*>
      | (?P<text>[^<]+|<)""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Elements inside a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base col embed hr input link meta param source track".split())
LEFT_OUT = frozenset("head nav footer aside button select dialog menu svg canvas object audio video".split())
#: Classes such as with-sidebar or tag-advertising tell the layout or topic of what may well be content.
NOT_CONTENT = re.compile(
    r"(?!(?:with|without|has|no|tag|category|topic)[-_])(?:.*[-_])?(?:ads?|advert\w*|sponsor\w*|promo|banner|menu|nav|navbar|navigation|breadcrumbs?|sidebar|footer|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|sharing|social|related|comments?|disqus|search|complementary|contentinfo)(?:[-_].*)?"
)
MAIN = ("article", "main")
#: Elements nested deeper than this count as part of the one at this depth.
DEEPEST = 100
#: Starts the label of an element that is left out unless it holds the main region.
DOUBTFUL = "~"


class Element:
    """An open element: its label, whether it is left out, and whether its name speaks against content."""

    __slots__ = ("doubtful", "holds_main", "label", "out", "tag")

    def __init__(self, tag: str, label: str, out: bool, doubtful: bool):
        self.tag, self.label, self.out, self.doubtful, self.holds_main = tag, label, out, doubtful, False


def blocks(html: str | None) -> list[tuple[tuple[str, ...], str]]:
    """(elements around it, text) of every block of text that may be content, in page order."""
    around: list[Element] = []
    found: list[tuple[list[Element], str]] = []
    hidden, pieces, clear_main = 0, [], False

    def block() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            found.append((around.copy(), text))

    for token in TOKEN.finditer(html or ""):
        tag = (token["tag"] or "").lower()
        if token["text"]:
            if not hidden:
                pieces.append(token["text"])
        elif tag == "br":
            pieces.append(" ")
        elif not tag or tag in INLINE:
            continue
        else:
            block()
            if tag in VOID:
                continue
            depth = next((i for i in range(len(around) - 1, -1, -1) if around[i].tag == tag), None)
            if token["close"]:
                closed = len(around) if depth is None else depth
            else:
                again = around and (around[-1].tag == "p" or around[-1].tag == tag and tag in ("li", "dt", "dd", "tr", "td", "th"))
                closed = len(around) - bool(again)
            hidden -= sum(e.out for e in around[closed:])
            del around[closed:]
            if not token["close"]:
                names = " ".join(filter(None, (x for found in NAMES.findall(token["attributes"]) for x in found))).lower()
                in_main = any(e.tag in MAIN for e in around)
                out = tag in LEFT_OUT or tag == "header" and not in_main
                doubtful = tag == "form" or any(map(NOT_CONTENT.fullmatch, names.split()))
                if tag in MAIN and not doubtful and not hidden:
                    clear_main |= not any(e.doubtful for e in around)
                    for e in around:
                        e.holds_main = True
                around.append(Element(tag, f"{tag}.{names}" if names and not re.search(r"\d", names) else tag, out, doubtful and tag not in ("html", "body", *MAIN)))
                hidden += out
    block()

    def labels(path: list[Element]) -> tuple[str, ...]:
        doubts = [e.doubtful and (clear_main or not e.holds_main) for e in path]
        own = [DOUBTFUL * doubt + e.label for e, doubt in zip(path[:DEEPEST], doubts, strict=False)]
        return (*own, *[DOUBTFUL] * any(doubts[DEEPEST:]))

    return [(labels(path), text) for path, text in found]


class Group:
    """An element of a wrapper with what it holds, or a text: fixed (its checksum) or a slot (0), and its characters on all pages."""

    __slots__ = ("fixed", "label", "optional", "parts", "repeated", "size")

    def __init__(self, label: str, optional: bool = False, repeated: bool = False, fixed: int = 0, size: int = 0, parts: Iterable = ()):
        self.label, self.optional, self.repeated, self.fixed, self.size = label, optional, repeated, fixed, size
        self.parts = [Group(*p) for p in parts]

    def plain(self) -> list:
        return [self.label, self.optional, self.repeated, self.fixed, self.size, [p.plain() for p in self.parts]]

    def part(self, label: str, at: int) -> tuple["Group", int]:
        """The part with this label, added at a place if there is none, and the place after it."""
        for i, part in enumerate(self.parts):
            if part.label == label:
                if i < at:
                    for again in self.parts[i:at]:
                        again.repeated = True
                return part, i + 1
        self.parts.insert(at, Group(label, fixed=-1))
        return self.parts[at], at + 1

    def align(self, other: "Group") -> None:
        """Take in another wrapper of the same element: differences become options, repeats and slots."""
        self.optional |= other.optional
        self.repeated |= other.repeated
        self.size += other.size
        if self.fixed != other.fixed:
            self.fixed = 0
        at, missing = 0, {p.label for p in self.parts}
        for theirs in other.parts:
            known = theirs.label in missing
            missing.discard(theirs.label)
            if known:
                mine, at = self.part(theirs.label, at)
                mine.align(theirs)
            else:
                theirs.optional = True
                self.parts.insert(at, theirs)
                at += 1
        for part in self.parts:
            part.optional |= part.label in missing

    def __str__(self) -> str:
        inner = "".join(map(str, self.parts))
        own = ("#" if not self.fixed else "text") if self.label == "#" else f"<{self.label}>{inner}</>"
        mark = {(True, True): "*", (True, False): "?", (False, True): "+"}.get((self.optional, self.repeated), "")
        return f"({own}){mark}" if mark else own


def page_wrapper(html: str | None) -> Group:
    """The wrapper that one page makes: its elements in order, repeats folded."""
    page = Group("page")
    places: list[tuple[Group, int]] = [(page, 0)]  # open groups and the next place in each
    last: tuple[str, ...] = ()
    for path, text in blocks(html):
        same = next((i for i, (a, b) in enumerate(zip(path, last, strict=False)) if a != b), min(len(path), len(last)))
        if same == len(path) == len(last) and same:
            same -= 1  # a second block in equal elements: the innermost comes again
        del places[same + 1 :]
        for label in (*path[same:], "#"):
            group, at = places[-1]
            found, after = group.part(label, at)
            places[-1] = group, after
            places.append((found, 0))
        text_group = places.pop()[0]
        text_group.size += len(text)
        text_group.fixed = crc32(text.encode(), max(text_group.fixed, 0)) or 1  # of all texts in its place, in order
        last = path
    return page


def doubtful(path: tuple[str, ...]) -> bool:
    return any(label.startswith(DOUBTFUL) for label in path)


def main_region(wrapper: Group) -> str:
    """Labels from the page down to its main region, separated by line breaks."""

    def texts(group: Group) -> list[tuple[tuple[str, ...], Group]]:
        if group.label == "#":
            return [((), group)]
        return [((part.label, *rest), text) for part in group.parts for rest, text in texts(part)]

    every = texts(wrapper)
    sure = [(path, text) for path, text in every if not doubtful(path)]
    found = [path for path, text in sure if not text.fixed]
    if not found:  # what changes lies in an element with a doubtful name, unless that is only a small part of the pages
        inside: defaultdict[tuple[str, ...], list[tuple[tuple[str, ...], Group]]] = defaultdict(list)
        for path, text in every:
            if doubtful(path) and (not text.fixed or not sure):
                inside[path[: next(i for i, label in enumerate(path) if label.startswith(DOUBTFUL)) + 1]].append((path, text))
        largest = max(inside.values(), key=lambda held: sum(text.size for _, text in held), default=[])
        found = [path for path, _ in max(sure, largest, key=lambda held: sum(text.size for _, text in held))]
        if all(text.fixed for _, text in every):  # a single page, or equal copies: nothing tells its frame apart
            found = [path for path in found if any(label.split(".")[0] in MAIN for label in path)] or found
    shared: list[str] = []
    for labels in zip(*(path[:-2] for path in found), strict=False):  # not the slot and not the line of text around it
        if len(set(labels)) > 1:
            break
        shared.append(labels[0])
    whole = next((i for i, label in enumerate(shared) if label.split(".")[0] in MAIN), len(shared))
    return "\n".join(shared[: whole + 1])


def region_text(html: str | None, region: str) -> str:
    """The blocks inside the region; a page that lacks it is read by its own wrapper."""
    found = blocks(html)
    for labels in (region, None):
        path = tuple(filter(None, (main_region(page_wrapper(html)) if labels is None else labels).split("\n")))
        inside = [text for around, text in found if around[: len(path)] == path and not doubtful(around[len(path) :])]
        if inside:
            return "\n".join(inside)
    return ""


def host_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper, region): the template of every host and where its content lies."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Group] = {}
        for batch in batches:
            for host, html in zip(batch["host"].to_pylist(), batch["html"], strict=True):
                page = page_wrapper(html.as_py())
                if host in known:
                    known[host].align(page)
                else:
                    known[host] = page
        yield pa.RecordBatch.from_pydict({"host": pa.array(known, pa.string()), "partial": pa.array([json.dumps(w.plain()) for w in known.values()], pa.string())})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((host, partial) for b in batches for host, partial in zip(b["host"].to_pylist(), b["partial"].to_pylist(), strict=True))
        for host, partials in groupby(rows, lambda row: row[0]):
            wrapper = Group(*json.loads(next(partials)[1]))
            for _, partial in partials:
                wrapper.align(Group(*json.loads(partial)))
            yield pa.RecordBatch.from_pydict({"host": [host], "wrapper": [str(wrapper)], "region": [main_region(wrapper)]})

    partial = pages.select(url_host(F.col("url")).alias("host"), F.col("html").cast("string").alias("html")).mapInArrow(align, "host string, partial string")
    return partial.repartition("host").sortWithinPartitions("host", "partial").mapInArrow(merge, "host string, wrapper string, region string")


def main_text(pages: DataFrame) -> DataFrame:
    """Every page as ``row``, with its main ``text``.

    Most hosts agree on where content lies. That region is passed on as it is, and
    only the other hosts are looked up.
    """
    regions = settled(host_wrappers(pages).select("host", "region"))
    usual = (regions.groupBy("region").count().orderBy(F.desc("count"), "region").first() or [""])[0]
    others = settled(regions.where(F.col("region") != usual))

    @F.arrow_udf("string")
    def extracted(html: pa.Array, region: pa.Array) -> pa.Array:
        return pa.array([region_text(h.as_py(), r.as_py()) for h, r in zip(html, region, strict=True)], pa.string())

    packed: Column = F.struct("*").alias("row")
    found = pages.select(packed, url_host(F.col("url")).alias("host")).join(others, "host", "left")
    return found.select("row", extracted(F.col("row.html").cast("string"), F.coalesce("region", F.lit(usual))).alias("text"))
