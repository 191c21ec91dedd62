"""Main text of web pages by wrappers inferred for each host.

A wrapper is a regular expression over a host's page markup without alternatives:
elements and text slots in order, some optional, some repeated, alone or as a
group.  It starts as the markup of one page and is aligned with the next; what
only one side has becomes optional, neighbours of the same kind become a repeat,
and texts that differ become a slot.  Wrappers align with each other in the same
way, so every task infers its own and a host's partial wrappers are then merged.

A page is read along its host's wrapper.  The main text is in the
slots under an article element, or in all slots of a page without one; template text
(equal on all pages of the host, of which two or more differ) is left out.  Menus, headers, footers, sidebars, notices, adverts,
forms, scripts and comments are left out, known by element or by class and id, unless
they hold the page's only article or, known by class and id alone, its only text.

Broken markup is read as browsers do: open paragraphs and list items are closed by
the next one.  A null page has empty text.  Pages with a null address share a host.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections.abc import Callable, Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from operator import add

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farestream.llm.tables import stored
from farestream.llm.url_filter import host

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(script|style|noscript|template|svg|iframe|textarea|title|select|canvas|object|audio|video)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z][^>]*>",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label link map mark meta "
    "nobr q ruby rb rp rt s samp small source span strike strong sub sup time track tt u var wbr".split()
)
VOID = {"hr", "area", "base", "col", "embed", "param"}
# An element on the left ends an open one on the right.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
    "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
}
ASIDE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "head"}
# Words in a class, id or role that mark what is not the article.
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer form header masthead menu modal nav navbar navigation newsletter notice notices "
    "notification pager pagination popup promo promoted promotion related replies search share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)
# A name that begins or ends with one of these tells what a page or element has, not what it is: "has-sidebar".
STATES = set("has with without no is hide show open closed enabled disabled".split())
# "Related" tells of such a box only with one of these, or alone: "related-work" is the article's own.
BESIDE_RELATED = set("articles block box content items links list news pages posts products reading stories topics widget".split())
# Never marked by a class or id.
WHOLE = {"html", "body", "article", "main"}
# An element, or a word in its class, id or role, that marks the article.
ARTICLE = {"article", "main"}
# Elements nested deeper than this are read as if they lay side by side.
DEEPEST = 100
# Optional items that a wrapper keeps at one place.
MOST_OPTIONAL = 50
TEXT = "#"


def _marks_aside(name: list[str]) -> bool:
    """Whether the words of a class, id or role name something beside the article."""
    telling = ASIDE_WORDS.intersection(name)
    if telling == {"related"} and len(name) > 1 and BESIDE_RELATED.isdisjoint(name):
        return False
    return bool(telling) and name[0] not in STATES and name[-1] not in STATES


def _signature(tag: str, attributes: str) -> str:
    """The tag, ``!`` if it is not part of an article, and its class and id words without digits."""
    names = [re.findall("[a-z]+", n) for m in ATTRIBUTE.finditer(attributes) for n in "".join(x or "" for x in m.groups()[1:]).lower().split()]
    words = [w for name in names for w in name]
    marked = tag not in WHOLE and any(map(_marks_aside, names))
    aside = "!" if tag in ASIDE_TAGS or marked else ""
    return " ".join([tag + aside, *sorted(set(words))])


def parse(page: str, inline_asides: bool = False) -> list:
    """The page's blocks as a tree: an element is [signature, children], a text a string.

    Parts of a line that do not belong to the article, such as a link for sharing it, are
    left out without ending the block, or kept as text with ``inline_asides``."""
    root: list = ["", []]
    stack, names, text, at = [root], [""], [], 0
    # The part of a line left out: its tag, where its text begins, how many of its tag are open, and its depth.
    hidden: list | None = None

    def end_text() -> None:
        if hidden:
            del text[hidden[1] :]
            hidden[1] = 0
        found = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if found:
            stack[-1][1].append(found)

    def close(to: int) -> None:
        nonlocal hidden
        end_text()
        del stack[to:], names[to:]
        if hidden and to < hidden[3]:  # never closed itself, it ends with the block
            hidden = None

    for m in MARKUP.finditer(page):
        text.append(page[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        signature = _signature(tag, m[4]) if m[4] and not m[2] else tag + ("!" if tag in ASIDE_TAGS else "")
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            elif hidden and tag == hidden[0]:
                hidden[2] += -1 if m[2] else 1
                if not hidden[2]:
                    del text[hidden[1] :]
                    hidden = None
            elif "!" in signature and not (hidden or m[2] or inline_asides or tag in ("img", "input", "link", "meta", "source", "track", "wbr")):
                hidden = [tag, len(text), 1, len(names)]
        elif m[2]:
            if tag in names:
                close(len(names) - 1 - names[::-1].index(tag))
            else:
                end_text()
        elif tag not in VOID:
            while names[-1] == "p" or names[-1] in ENDS.get(tag, ()):
                close(len(names) - 1)
            end_text()
            element: list = [signature, []]
            if len(stack) < DEEPEST:
                stack[-1][1].append(element)
            elif "!" not in signature:
                element = stack[-1]
            stack.append(element)
            names.append(tag)
        else:
            end_text()
    text.append(page[at:])
    end_text()
    return root[1]


# A wrapper is a list of items [kind, times, body].  ``times`` is "", "?", "+" or "*".  ``kind`` is an
# element's signature (body: its items), "#" for text (body: the checksum of a text and on how many pages
# it was seen; null for a slot, where texts differ), or "(...)" for a group (body: its items).
# A site is [pages, checksum, wrapper]; the checksum is null once two of its pages differ.


def _times(a: str, b: str, repeated: bool = False) -> str:
    optional = a in ("?", "*") or b in ("?", "*")
    repeated |= a in ("+", "*") or b in ("+", "*")
    return ("*" if optional else "+") if repeated else ("?" if optional else "")


def _merge_item(a: list, b: list, repeated: bool = False, pages: Callable[[int, int], int] = max) -> list:
    """``pages`` joins the numbers of pages: their sum, or the larger one if both sides may be on one page."""
    if a[0] == TEXT:
        body = [a[2][0], pages(a[2][1], b[2][1])] if a[2] and b[2] and a[2][0] == b[2][0] else None
    elif a[0][:1] == "(":
        body = [_merge_item(x, y, pages=pages) for x, y in zip(a[2], b[2])]
    else:
        body = align(a[2], b[2], pages)
    return [a[0], _times(a[1], b[1], repeated), body]


def _group_kind(items: list) -> str:
    return "(" + ",".join(x[0] for x in items) + ")"


def _fold(items: list, longest: int = 3) -> list:
    """Neighbours of one kind become a repeated item, and repeated runs a repeated group."""
    found: list = []
    for item in items:
        found.append(item)
        if len(found) > 1 and found[-2][0] == item[0]:
            found[-2:] = [_merge_item(found[-2], item, repeated=True)]
        for n in range(2, longest + 1):
            last, kind = found[-n:], _group_kind(found[-n:])
            if len(found) > n and found[-n - 1][0] == kind:
                found[-n - 1 :] = [_merge_item(found[-n - 1], [kind, "", last], repeated=True)]
            elif len(found) >= 2 * n and _group_kind(found[-2 * n : -n]) == kind and "(" not in kind[1:]:
                found[-2 * n :] = [_merge_item([kind, "", found[-2 * n : -n]], [kind, "", last], repeated=True)]
    return found


def _as_groups(items: list, other: list) -> list:
    """Runs in ``items`` that ``other`` has as a group become that group."""
    for kind, n in {(x[0], len(x[2])) for x in other if x[0][:1] == "("} - {(x[0], len(x[2])) for x in items if x[0][:1] == "("}:
        at = next((i for i in range(len(items) - n + 1) if _group_kind(items[i : i + n]) == kind), None)
        if at is not None:
            items = [*items[:at], [kind, "", items[at : at + n]], *items[at + n :]]
    return items


def align(a: list, b: list, pages: Callable[[int, int], int] = add) -> list:
    """The wrapper of what either of two wrappers describes."""
    a, b = _as_groups(a, b), _as_groups(b, a)
    kinds = [x[0] for x in a], [x[0] for x in b]
    if kinds[0] == kinds[1]:
        return [_merge_item(x, y, pages=pages) for x, y in zip(a, b)]
    found, i, j = [], 0, 0
    maybe = lambda items: [[x[0], _times(x[1], "?"), x[2]] for x in items]
    for m in SequenceMatcher(None, *kinds, autojunk=False).get_matching_blocks():
        found += [*maybe(a[i : m.a]), *maybe(b[j : m.b])]
        found += [_merge_item(x, y, pages=pages) for x, y in zip(a[m.a : m.a + m.size], b[m.b : m.b + m.size])]
        i, j = m.a + m.size, m.b + m.size
    return _bounded(_fold(found))


def _bounded(items: list) -> list:
    """The items without the optional ones beyond MOST_OPTIONAL.  What some page lacks is no
    template text anyway, so this bounds the wrapper of a varied host and changes no result."""
    seen, kept = 0, []
    for x in items:
        seen += x[1] in ("?", "*")
        if x[1] not in ("?", "*") or seen <= MOST_OPTIONAL:
            kept.append(x)
    return kept


def wrapper(tree: list) -> list:
    """The wrapper of a single page."""
    return _fold([[TEXT, "", [zlib.crc32(x.encode()), 1]] if isinstance(x, str) else [x[0], "", wrapper(x[1])] for x in tree])


def site_of(page: str | None) -> list:
    tree = parse(page or "")
    return [1, zlib.crc32(repr(tree).encode()), wrapper(tree)]


def merged_sites(a: list, b: list) -> list:
    return [a[0] + b[0], a[1] if a[1] == b[1] else None, align(a[2], b[2])]


def _flat(items: list) -> list:
    return [y for x in items for y in (_flat(x[2]) if x[0][:1] == "(" else [x])]


def _holds_article(x: list | str) -> bool:
    return not isinstance(x, str) and (x[0].split(" ")[0] in ARTICLE or any(map(_holds_article, x[1])))


def _marked_by_name(x: list) -> bool:
    return x[0].split("!")[0] not in ASIDE_TAGS


def read_along(tree: list, items: list, pages: int, opened: Callable[[list], bool], inside: bool = False) -> Iterator[tuple[str, bool, bool]]:
    """Each text that may be part of an article: the text, whether it lies under an article
    element, and whether it is template text: the same on all ``pages``.
    What is not part of an article is left out unless ``opened``."""
    items, at = _flat(items), 0
    for x in tree:
        kind = TEXT if isinstance(x, str) else x[0]
        ahead = [*range(at, len(items)), *range(at)]
        at = next((i for i in ahead if items[i][0] == kind), at)
        body = items[at][2] if at < len(items) and items[at][0] == kind else None
        if isinstance(x, str):
            yield x, inside, body is not None and body == [zlib.crc32(x.encode()), pages]
        elif "!" not in kind.split(" ")[0] or opened(x):
            yield from read_along(x[1], body or [], pages, opened, inside or not ARTICLE.isdisjoint(kind.split(" ")))


def main_text(page: str | None, site: list) -> str:
    pages, checksum, items = site
    tree = parse(page or "")
    # Pages that are all the same tell nothing about the template.
    read = lambda opened: list(read_along(tree, items, pages if checksum is None else 0, opened))
    texts = read(lambda x: False)
    # An element around the only article is part of it, and a name alone never leaves a page without text.
    if not any(inside for _, inside, _ in texts) and any(map(_holds_article, tree)):
        texts = read(_holds_article)
    texts = texts or read(_marked_by_name)
    if not texts:
        tree = parse(page or "", inline_asides=True)
        texts = read(lambda x: False) or read(_marked_by_name)
    texts = [x for x in texts if x[1]] or texts
    # Where all texts of a page recur, nothing tells the template from the article.
    return "\n\n".join([x for x, _, template in texts if not template] or [x for x, _, _ in texts])


def infer(pages: DataFrame, hosts_held: int = 2_000) -> DataFrame:
    """The ``wrapper`` (JSON) of each ``site``.  A task keeps one wrapper for each of at most
    ``hosts_held`` hosts; partial wrappers of a host are then merged one by one."""

    def rows(held: dict[str, list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"site": list(held), "wrapper": [json.dumps(w, separators=(",", ":")) for w in held.values()]})

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}
        for batch in batches:
            for site, page in zip(batch["site"], batch["html"]):
                new, site = site_of(page.as_py()), site.as_py()
                held[site] = merged_sites(held[site], new) if site in held else new
                if len(held) > hosts_held:
                    yield rows(held)
                    held = {}
        yield rows(held)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, known = None, []
        for batch in batches:
            for site, text in zip(batch["site"].to_pylist(), batch["wrapper"].to_pylist()):
                new = json.loads(text)
                if site != now and now is not None:
                    yield rows({now: known})
                now, known = site, merged_sites(known, new) if site == now else new
        if now is not None:
            yield rows({now: known})

    sites = pages.where("html is not null").select(host(F.col("url")).alias("site"), "html")
    partial = sites.mapInArrow(own, "site string, wrapper string")
    return partial.repartition("site").sortWithinPartitions("site", "wrapper").mapInArrow(merged, "site string, wrapper string")


@lru_cache(maxsize=256)
def _loaded(text: str) -> list:
    return json.loads(text)


def _extracted(page: Column, wrapper_json: Column) -> Column:
    @F.arrow_udf("string")
    def run(pages: pa.Array, wrappers: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py(), _loaded(w.as_py() or "[0,0,[]]")) for p, w in zip(pages, wrappers)], pa.string())

    return run(page, wrapper_json)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page."""
    wrappers = stored(infer(pages), "wrappers")
    joined = pages.select("page_id", "url", "html", host(F.col("url")).alias("site")).join(wrappers, "site", "left")
    return joined.select("page_id", "url", _extracted(F.col("html"), F.col("wrapper")).alias("text"))
