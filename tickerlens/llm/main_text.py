"""The main text of web pages, found by a minimum cut.

A page is a row of text blocks. What each block's tags, names and links say for
or against its being content becomes an edge to the source or the sink; edges
between neighbours, in the text and under one parent element, make splitting
them cost. The minimum cut labels all blocks at once.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The end of a tag's attributes if it closes itself; a slash that ends an
#: unquoted value belongs to the value.
SELF_CLOSED = r"(?:[^>]*[\s\"'])?[^\s\"'=>]*/"
#: A comment, a script or style sheet, a declaration, or a tag.
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style)(?=[\s/>])(?!{SELF_CLOSED}>).*?(?:</\1(?=[\s/>])[^>]*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)|<(/?)([a-z][^\s/>]*)((?:[^>\"'=]++|=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>]*)|\"[^\"]*\"|'[^']*'|[\"'])*+)(?:>|\Z)",
    re.I | re.S,
)
CLOSED = re.compile(SELF_CLOSED)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
WORDS = re.compile(r"[a-z]+")
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is not part of the text. A head has no other text than
#: its title, and needs no end tag.
HIDDEN = frozenset("button iframe noscript select svg template textarea title script style".split())
#: Elements that hold one block each; a new one ends the one before.
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr pre figcaption caption".split())
CONTENT = frozenset("article main".split())
BOILERPLATE = frozenset("nav header footer aside form menu dialog fieldset".split())
#: Words in class, id and role that name what is not the article.
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright
    disclaimer disqus footer form gdpr login masthead menu modal nav navbar navigation newsletter notice notification pagination
    pager popup promo promoted promotion recommended related replies search share sharing sidebar signup social sponsor sponsored
    sponsors subscribe subscription toolbar widget""".split()
)
CONTENT_NAMES = frozenset("article content entry main post story".split())

#: What a block's signs weigh, for content (+) or against it (-), and what it
#: costs to split neighbours in the text and blocks under one parent.
IN_CONTENT, IN_BOILERPLATE, PER_LENGTH, LINKED, NEXT_TO, SAME_PARENT = 4.0, -9.0, 0.5, -4.0, 0.5, 0.5


class Element:
    """An open element and what it and those around it say about their text.

    Tags and whole names are sure signs of boilerplate. A form, or a name with
    such a word in it, may also be what is around the article: it is if most of
    the page's text is inside with an element for content, or a tenth with the
    main heading.
    """

    __slots__ = ("_bad", "good", "holds", "length", "name", "parent", "sign")

    def __init__(self, name: str, attributes: str, parent: Element | None) -> None:
        self.name, self.parent = name, parent
        self.good, self.length, self.holds, self._bad = parent is not None and parent.good, 0, 0, None
        whole = "".join("".join(filter(None, m.groups())).lower() + " " for m in NAMES.finditer(attributes)).split() if attributes else ()
        named = {w for one in whole for w in WORDS.findall(one)}
        inside = self.good and name == "header"  # an article's own heading
        content = name in CONTENT or not CONTENT_NAMES.isdisjoint(named)
        self.sign = None
        if name not in ("html", "body"):
            if (name in BOILERPLATE and name != "form" and not inside) or not BOILERPLATE_NAMES.isdisjoint(whole):
                self.sign = "sure"
            elif name == "form" or not BOILERPLATE_NAMES.isdisjoint(named):
                self.sign = "likely"
        self.good = self.good or content
        if name == "h1" or (content and (self.sign is None or name in CONTENT or not CONTENT_NAMES.isdisjoint(whole))):
            above, part = self, 10 if name == "h1" else 2
            while above is not None and above.holds < part:
                above.holds, above = part, above.parent

    def bad(self, page_length: int) -> bool:
        if self._bad is None:
            around = self.holds * self.length > page_length
            self._bad = self.sign == "sure" or (self.sign == "likely" and not around) or (self.parent is not None and self.parent.bad(page_length))
        return self._bad


def hidden_ends(tags: list[re.Match[str]]) -> dict[int, int]:
    """Where hidden elements end, by the number of their start tag. One that
    closes itself or has no end tag of its own is left out: it hides nothing."""
    ends: dict[int, int] = {}
    waiting: dict[str, list[int]] = {}
    for i, m in enumerate(tags):
        name = m[3] and m[3].lower()
        if name in HIDDEN:
            if not m[2]:
                if not CLOSED.fullmatch(m[4]):
                    waiting.setdefault(name, []).append(i)
            elif waiting.get(name):
                ends[waiting[name].pop()] = m.end()
    return ends


def blocks_of(html: str) -> list[tuple[str, int, Element]]:
    """Text, characters inside links, and parent element of every block."""
    blocks: list[tuple[str, int, Element]] = []
    root = Element("html", "", None)
    stack, text, linked, in_link = [root], [], 0, False

    def close() -> None:
        nonlocal linked
        if text:
            words = " ".join(unescape("".join(text)).split())
            if words:
                blocks.append((words, linked, stack[-1]))
                above = stack[-1]
                while above is not None:
                    above.length, above = above.length + len(words), above.parent
            text.clear()
        linked = 0

    at = 0
    tags = list(MARKUP.finditer(html))
    ends = hidden_ends(tags)
    for i, m in enumerate(tags):
        if m.start() < at:
            continue
        if m.start() > at:
            text.append(html[at : m.start()])
            linked += in_link * (m.start() - at)
        at = m.end()
        name = m[3]
        if name is None:
            continue
        name = name.lower()
        if name in HIDDEN:
            at = ends.get(i, at)
        elif name in INLINE:
            if name == "a":
                in_link = not m[2]
        elif name == "br":
            text.append(" ")
        else:
            close()
            if name in EMPTY or name == "head":
                continue
            if m[2]:
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth].name == name:
                        del stack[depth:]
                        break
            else:
                if name in LEAVES and stack[-1].name == name:
                    stack.pop()
                stack.append(Element(name, m[4], stack[-1] if stack else root))
    text.append(html[at:])
    close()
    return blocks


def cost_of(text: str, linked: int, parent: Element, page_length: int) -> float:
    score = PER_LENGTH * (math.log2(1 + len(text)) - 3) + LINKED * min(1.0, linked / len(text))
    return score + IN_CONTENT * parent.good + IN_BOILERPLATE * parent.bad(page_length)


def minimum_cut(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source. Positive costs are edges from the
    source, negative ones edges to the sink. Flow goes along shortest paths
    until none is left."""
    n = len(costs)
    source, sink = n, n + 1
    rest: list[dict[int, float]] = [{} for _ in range(n + 2)]
    for i, c in enumerate(costs):
        if c > 0:
            rest[source][i], rest[i][source] = c, 0.0
        else:
            rest[i][sink], rest[sink][i] = -c, 0.0
    for i, j, w in edges:
        rest[i][j] = rest[i].get(j, 0.0) + w
        rest[j][i] = rest[j].get(i, 0.0) + w
    while True:
        came = {source: source}
        queue = deque([source])
        while queue and sink not in came:
            i = queue.popleft()
            for j, w in rest[i].items():
                if w > 1e-9 and j not in came:
                    came[j] = i
                    queue.append(j)
        if sink not in came:
            return [i in came for i in range(n)]
        path, j = [], sink
        while j != source:
            path.append((came[j], j))
            j = came[j]
        flow = min(rest[i][j] for i, j in path)
        for i, j in path:
            rest[i][j] -= flow
            rest[j][i] += flow


def labels(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """The labels of a minimum cut. A node whose own cost outweighs all its
    edges keeps its side in one; that settles most nodes, and only those that
    are left need a flow."""
    costs, near = list(costs), [{} for _ in costs]
    for i, j, w in edges:
        near[i][j] = near[j][i] = near[i].get(j, 0.0) + w
    settled: list[bool | None] = [None] * len(costs)
    waiting = list(range(len(costs)))
    while waiting:
        i = waiting.pop()
        if settled[i] is None and abs(costs[i]) >= sum(near[i].values()):
            settled[i] = costs[i] > 0
            for j, w in near[i].items():
                del near[j][i]
                costs[j] += w if settled[i] else -w
                waiting.append(j)
    left = [i for i, label in enumerate(settled) if label is None]
    if left:
        place = {i: k for k, i in enumerate(left)}
        links = [(place[i], place[j], w) for i in left for j, w in near[i].items() if i < j]
        for i, label in zip(left, minimum_cut([costs[i] for i in left], links)):
            settled[i] = label
    return settled


def main_text(html: str | None) -> str:
    blocks = blocks_of(html or "")
    page_length = sum(len(text) for text, _, _ in blocks)
    costs = [cost_of(*b, page_length) for b in blocks]
    edges, latest = [], {}
    for i, (_, _, parent) in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEXT_TO))
        around = parent.parent or parent
        if around in latest:
            edges.append((latest[around], i, SAME_PARENT))
        latest[around] = i
    return " ".join(b[0] for b, kept in zip(blocks, labels(costs, edges)) if kept)


def extract(pages: DataFrame, id_column: str = "page_id", html_column: str = "html", *keep: str) -> DataFrame:
    """The main text of every page, and the columns named in `keep`.

    A null or empty page, or one without content, has an empty text. Repeated
    rows give repeated results; other columns are dropped.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(html=[main_text(h) for h in batch["html"]]).rename(columns={"html": "text"})

    kept = {f"kept_{i}": c for i, c in enumerate((id_column, *keep))}
    types = {k: pages.schema[c].dataType.simpleString() for k, c in kept.items()}
    rows = pages.select(*(F.col(c).cast("string").alias(k) for k, c in kept.items()), F.col(html_column).alias("html"))
    out = rows.mapInPandas(run, ", ".join(f"{k} string" for k in kept) + ", text string")
    return out.select(*(F.col(k).cast(t).alias(kept[k]) for k, t in types.items()), "text")
