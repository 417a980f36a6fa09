"""Main text of web pages by minimum-cut labelling.

A page is cut into blocks of text. A small classifier says what it costs to
call a block content and what it costs to call it boilerplate; those costs are
the capacities from the source and to the sink. Blocks that follow each other,
or that lie close in the document tree, are joined by edges, which a cut
between them must pay. The minimum cut is the labelling with the least total
cost, so a short paragraph goes with the article around it.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sifter.llm.stored import with_columns_of

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)(?:>|\Z)|<[/!?a-z][^>]*+(?:>|\Z)", re.I | re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meta link q "
                    "s samp small span strike strong sub sup time tt u var wbr br".split())
_VOID = frozenset("area base col embed hr input source track param".split())
_ENDS_PARAGRAPH = frozenset("p li dt dd tr td th option".split())
_BOILERPLATE_TAGS = frozenset("nav footer aside form head menu dialog button fieldset".split())
_CONTENT_TAGS = frozenset("article main".split())
_PAGE_TAGS = frozenset("html body article main".split())
#: Words of class, id and role values that mark a part as something other than the article.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disclaimer discussion disqus dialog footer form gdpr header login "
    "masthead menu modal nav navbar navigation newsletter notice notices notification pager pagination popup promo "
    "promoted promotion recommended related replies reply respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe subscription toolbar widget widgets".split())
#: Those of them that mark what readers wrote.
_READER_NAMES = frozenset("comment comments discussion disqus replies reply respond".split())
_WORD = re.compile(r"[a-z]+")
_SURE = 50.0
_NAMED = 3.0
_LONG = 60
_FAR = 50


@dataclass
class Element:
    """A block element; ``parent`` is its number, -1 for none. ``text`` counts the characters in it."""

    parent: int
    depth: int
    tag: str
    names: frozenset[str]
    text: int = 0


@dataclass
class Block:
    """A stretch of text without a block element inside; ``element`` is the number of the one around it."""

    element: int
    text: str
    linked: int


def blocks(page: str) -> tuple[list[Block], list[Element]]:
    """Blocks of a page in order, with references decoded and white space runs as one space, and its elements."""
    out: list[Block] = []
    elements: list[Element] = []
    parts: list[str] = []
    opened = Counter()
    inner, linked, in_link, at = -1, 0, False, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append(Block(inner, text, linked))
        parts.clear()
        linked = 0

    def leave() -> str:
        nonlocal inner
        tag = elements[inner].tag
        opened[tag] -= 1
        inner = elements[inner].parent
        return tag

    def say(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if in_link:
            linked += len(text)

    for m in _MARKUP.finditer(page):
        if m.start() > at:
            say(page[at:m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag, ends = m[3].lower(), bool(m[2])
        if tag in _INLINE:
            if tag == "a":
                in_link = not ends
            elif tag == "br":
                parts.append(" ")
            continue
        close()
        if ends:
            if opened[tag]:
                while leave() != tag:
                    pass
        elif tag not in _VOID:
            if inner >= 0 and (elements[inner].tag == "p" or tag in _ENDS_PARAGRAPH and elements[inner].tag == tag):
                leave()
            names = " ".join(filter(None, (x for found in _NAMES.findall(m[4]) for x in found))).lower()
            marks = frozenset() if tag in _PAGE_TAGS else _BOILERPLATE_NAMES.intersection(_WORD.findall(names))
            elements.append(Element(inner, elements[inner].depth + 1 if inner >= 0 else 0, tag, marks))
            opened[tag] += 1
            inner = len(elements) - 1
    say(page[at:])
    close()
    for b in out:
        if b.element >= 0:
            elements[b.element].text += len(b.text)
    for e in reversed(elements):
        if e.parent >= 0:
            elements[e.parent].text += e.text
    return out, elements


def article_start(found: list[Block], elements: list[Element]) -> int:
    """The number of the block that the article surely has: its headline or first long text; -1 if there is none.

    Elements around this block are wrappers, whatever their names say. Parts
    that readers wrote are no candidates, nor are menus, forms and the like
    unless the page marks its content inside them.
    """
    reader, aside, content = [], [], []
    for e in elements:
        up = e.parent
        reader.append(bool(e.names & _READER_NAMES) or up >= 0 and reader[up])
        content.append(e.tag in _CONTENT_TAGS or up >= 0 and content[up])
        aside.append(e.tag not in _CONTENT_TAGS and (e.tag in _BOILERPLATE_TAGS or e.tag == "header" and not content[-1] or up >= 0 and aside[up]))

    def rank(i: int) -> tuple:
        at, long = found[i].element, len(found[i].text) >= _LONG and 2 * found[i].linked <= len(found[i].text)
        if at < 0:
            return False, True, not long, i
        return reader[at] or aside[at], not content[at], not long and elements[at].tag not in ("h1", "h2"), i

    return min(range(len(found)), key=rank, default=-1)


def costs(found: list[Block], elements: list[Element]) -> list[tuple[float, float]]:
    """What it costs to call each block boilerplate, and to call it content.

    The elements around a block decide most. Menus, forms, adverts and what
    readers wrote are boilerplate with all that is in them, articles too, unless
    the article starts there. If the page doesn't mark its content by an
    element, other telling names only add a cost, the less the more of the
    page's text the element holds. Long texts with few links, paragraphs and
    headlines look like content. Length is counted in characters, as not every
    script puts spaces between words.
    """
    start, total = article_start(found, elements), sum(len(b.text) for b in found)
    wrappers, e = set(), found[start].element if start >= 0 else -1
    while e >= 0:
        wrappers.add(e)
        e = elements[e].parent
    told = any(e.tag in _CONTENT_TAGS and e.text for e in elements)
    state: list[tuple[bool, bool, float]] = []  # surely boilerplate, in an article, further cost
    for i, e in enumerate(elements):
        out, inside, extra = state[e.parent] if e.parent >= 0 else (False, False, 0.0)
        if i not in wrappers:
            out |= e.tag in _BOILERPLATE_TAGS or e.tag == "header" and not inside or bool(e.names & _READER_NAMES) or told and bool(e.names)
            extra = max(extra, _NAMED * (1 - e.text / total)) if e.names and total else extra
        state.append((out, inside or e.tag in _CONTENT_TAGS, extra))
    result = []
    for b in found:
        out, inside, extra = state[b.element] if b.element >= 0 else (False, False, 0.0)
        tag, share = elements[b.element].tag if b.element >= 0 else "", min(b.linked / len(b.text), 1.0)
        if out:
            result.append((0.0, _SURE))
        elif inside:
            result.append((6.0, 0.5 + extra))
        else:
            looks = min(len(b.text) / _LONG, 4.0) + (1.5 if tag in ("h1", "h2", "h3") else 1.1 if tag == "p" else 0)
            result.append((looks * (1 - share), 1.0 + 3.0 * share + extra))
    return result


def _closeness(a: int, b: int, elements: list[Element]) -> float:
    """Weight of an edge: 1 for blocks of one parent, less the more elements lie between them."""
    if a < 0 or b < 0:
        return 0.5
    a, b, between = elements[a].parent, elements[b].parent, 0
    while a != b and between < _FAR:
        if b < 0 or a >= 0 and elements[a].depth >= elements[b].depth:
            a = elements[a].parent
        else:
            b = elements[b].parent
        between += 1
    return 1 / (1 + between)


def minimum_cut(unary: list[tuple[float, float]], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Whether each node stays on the source's side of a minimum cut.

    ``unary``: capacity from the source and to the sink. ``edges``: capacities
    in both directions. Flow straight through a node is taken off first; the
    rest runs along shortest augmenting paths.
    """
    rest = [a - b for a, b in unary]
    room: list[dict[int, float]] = [{} for _ in unary]
    for (a, b), w in edges.items():
        room[a][b] = room[a].get(b, 0.0) + w
        room[b][a] = room[b].get(a, 0.0) + w
    while True:
        came = {i: -1 for i, r in enumerate(rest) if r > 1e-9}
        queue, end = deque(came), -1
        while queue:
            a = queue.popleft()
            if rest[a] < -1e-9:
                end = a
                break
            for b, w in room[a].items():
                if w > 1e-9 and b not in came:
                    came[b] = a
                    queue.append(b)
        if end < 0:
            return [i in came for i in range(len(unary))]
        path = [end]
        while came[path[-1]] >= 0:
            path.append(came[path[-1]])
        path.reverse()
        amount = min(rest[path[0]], -rest[end], *(room[a][b] for a, b in zip(path, path[1:])))
        rest[path[0]] -= amount
        rest[end] += amount
        for a, b in zip(path, path[1:]):
            room[a][b] -= amount
            room[b][a] += amount


def main_text(page: str | None) -> str:
    """Content blocks of a page in order, with an empty line between them."""
    found, elements = blocks(page) if page else ([], [])
    edges: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for i, b in enumerate(found):
        near = {i - 1} if i else set()
        parent = elements[b.element].parent if b.element >= 0 else -1
        near |= {last[parent]} if parent in last else set()
        for j in near:
            edges[j, i] = _closeness(found[j].element, b.element, elements)
        last[parent] = i
    keep = minimum_cut(costs(found, elements), edges)
    return "\n\n".join(b.text for b, k in zip(found, keep) if k)


def extract(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """All columns of ``pages`` and ``text``, the main text of the page.

    A null or empty page, or one without content, has an empty text. Cut-off
    pages are read as far as they go. A column ``text`` is replaced; the page
    itself is left out of the result.
    """
    rows = with_columns_of(pages, ["text"] if html_col.lower() != "text" else [])
    place = rows.columns.index(html_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(p.as_py()) for p in batch.column(place)], pa.string())
            others = [i for i in range(batch.num_columns) if i != place]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in others), texts],
                                             [*(batch.schema.names[i] for i in others), "text"])

    fields = [f for i, f in enumerate(rows.schema.fields) if i != place]
    return rows.mapInArrow(run, T.StructType([*fields, T.StructField("text", T.StringType())]))
