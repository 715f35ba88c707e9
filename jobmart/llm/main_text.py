"""Main text of web pages by a minimum cut between content and boilerplate.

A page is cut into blocks of text. Each block's classifier cost says how much
speaks for content or for boilerplate: its place in the page, the names given to
the elements around it, its links and its length. These costs are capacities to
the two terminals. Neighbouring blocks, and blocks under one parent, are joined
by edges that cost something to cut, more the closer they are in the document
tree. The minimum cut labels all blocks of a page together.

Layouts name wrappers after their parts ("has-sidebar"), so a name says nothing
against an article that the wrapper holds.
"""

from __future__ import annotations

import html
import math
import re
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from .batches import with_fields

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr"
    " math semantics mrow mi mn mo ms mtext mspace mfrac msqrt mroot mstyle merror mpadded mphantom menclose msub msup msubsup munder mover"
    " munderover mmultiscripts mtable mtr mtd".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose contents are never text of the page. Those of the first kind hold no tags, so without an end tag they reach to the page's end.
RAW = frozenset(("script", "style"))
SKIPPED = RAW | frozenset("noscript template svg iframe object head select textarea audio video canvas title annotation annotation-xml".split())
BOILERPLATE = frozenset("nav footer aside form button dialog menu".split())
CONTENT = frozenset(("article", "main"))
BOILERPLATE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert form menu menubar".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads adbox adslot advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice"
    " notices disclaimer alert sidebar sidebars menu nav navbar navigation breadcrumb breadcrumbs footer masthead comment comments reply replies"
    " disqus respond related recommended recommendations share sharing social subscribe subscription newsletter signup login popup modal overlay"
    " pagination pager widget toolbar tags".split()
)
#: Words that say where or what kind of box an element is, so that with them a name like "site-nav-list" is still the name of a menu.
NAME_FILLERS = frozenset(
    "area bar block bottom box btn button buttons container content desktop field first float form global group header heading holder icon icons"
    " id in inner item items js l last layout left level link links list lists lower main mobile module new nd outer page pages panel posts"
    " post primary region right row secondary section site small st sticky sub tabs text title top unit upper ul wrap wrapper wp".split()
)
CONTENT_NAMES = frozenset("article content story entry post body text main".split())

#: What speaks for content (positive) or boilerplate (negative).
IN_CONTENT, OUTSIDE_CONTENT, IN_BOILERPLATE, CONTENT_NAME = 3.0, -2.5, -9.0, 1.0
MOSTLY_LINKS, LONG_TEXT, SENTENCE, HEADING, SHORT_TEXT = -3.0, 1.0, 0.5, 0.5, -0.75
SENTENCE_ENDS = ".!?…\"”»"
#: What it costs to part neighbours under one parent, other neighbours, and a parent's next blocks further on;
#: and the share of that which holds where the elements around two blocks speak differently.
SIBLINGS, NEIGHBOURS, SAME_PARENT, UNLIKE = 0.8, 0.3, 0.3, 0.1

#: Comments, tags, tags with stray quotes, declarations. Nothing here can be tried in more than one way, and a tag has
#: at most 2000 characters and quoted values, so the time for a page follows its length however broken it is.
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([a-zA-Z][^\s/><\"']*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+'){0,2000}+)>"
    r"|<(/?)([a-zA-Z][^\s/><\"']*+)([^<>]*+)>"
    r"|<[!?][^<>]*+>",
    re.S,
)
#: Comments and raw elements whole, and the tags of other skipped elements.
_SKIPPED_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)(?=[\s/>])[^<>]*+(?<!/)>.*?(?:</\1\s*>|\Z)|<(/?)(" + "|".join(sorted(SKIPPED - RAW)) + r")(?=[\s/>])[^<>]*+>", re.S | re.I
)
_RAW_END = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in RAW}
_NAMES = re.compile(r"\b(class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _evidence(tag: str, attributes: str, inside: bool) -> tuple[float, bool, bool]:
    """What an element says about all text in it, whether it is a content element, and whether it may yet wrap the article.

    An article may have a header of its own. A form, or an element that only its names speak against, can hold a whole page.
    """
    if tag in ("html", "body"):
        return 0.0, False, False
    if tag in BOILERPLATE or tag == "header" and not inside:
        return IN_BOILERPLATE, False, tag == "form"
    words: set[str] = set()
    against = False
    content = tag in CONTENT
    if attributes:
        if _HIDDEN.search(attributes):
            return IN_BOILERPLATE, False, False
        for kind, *values in _NAMES.findall(attributes):
            value = "".join(values)
            if kind.lower() == "role":
                if value.lower() in BOILERPLATE_ROLES:
                    return IN_BOILERPLATE, False, value.lower() == "form"
                content |= value.lower() in ("main", "article")
                continue
            for name in value.split():
                own = {w.lower() for w in _WORD.findall(name)}
                words |= own
                # "menu-planning" is no menu: a word that says more than place or kind makes it another thing.
                against |= bool(own & BOILERPLATE_NAMES) and own <= BOILERPLATE_NAMES | NAME_FILLERS
            content |= "articleBody" in value
    if content:
        return IN_CONTENT, True, False
    if against:
        return IN_BOILERPLATE, False, True
    return (CONTENT_NAME if words & CONTENT_NAMES else 0.0), False, False


class Wrappers:
    """The elements around a place that speak against it; ``number`` is the innermost one's."""

    __slots__ = ("above", "count", "number")

    def __init__(self, number: int, count: float, above: Wrappers | None):
        self.number, self.count, self.above = number, count, above


NO_WRAPPERS = Wrappers(0, 0, None)


class Block:
    __slots__ = ("evidence", "heading", "in_content", "linked", "parent", "text", "wrappers")

    def __init__(self, text: str, linked: int, parent: int, evidence: float, in_content: bool, heading: bool, wrappers: Wrappers | None):
        self.text, self.linked, self.parent = text, linked, parent
        self.evidence, self.in_content, self.heading = evidence, in_content, heading
        #: What speaks against the content element around it, for text that nothing inside that element speaks against.
        self.wrappers = wrappers


def article_wrappers(blocks: list[Block]) -> set[int]:
    """Elements that speak against the page's article although they hold it.

    Comments and teasers can be articles too, in wrappers of their own. The
    page's article is the one with the fewest wrappers that has sentences.
    """
    articles = [b for b in blocks if b.wrappers and b.wrappers.count < math.inf]
    if not articles:
        return set()
    wrapper = min(articles, key=lambda b: (b.text[-1] not in SENTENCE_ENDS, b.wrappers.count)).wrappers
    found = set()
    while wrapper.above:
        found.add(wrapper.number)
        wrapper = wrapper.above
    return found


def blocks_of(page: str) -> list[Block]:
    """The text blocks of a page in order, with character references decoded and white space made single."""
    blocks = _blocks(page, set())
    ignored = article_wrappers(blocks)
    return _blocks(page, ignored) if ignored else blocks


def skipped_ends(page: str) -> dict[int, int]:
    """Where each skipped element that has an end tag begins and ends. An end tag belongs to the last open one of its kind."""
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = {}
    for match in _SKIPPED_TAG.finditer(page):
        if not match[3]:
            continue
        begins = opened.setdefault(match[3].lower(), [])
        if not match[2]:
            if not match[0].endswith("/>"):
                begins.append(match.start())
        elif begins:
            ends[begins.pop()] = match.end()
    return ends


def _blocks(page: str, ignored: set[int]) -> list[Block]:
    """The blocks when the elements with the numbers ``ignored`` say nothing about their text."""
    blocks: list[Block] = []
    # tag, number, evidence of it and all above it, wrappers of the content element around it, wrappers of its own
    stack: list[tuple[str, int, float, Wrappers | None, Wrappers]] = [("", 0, 0.0, None, NO_WRAPPERS)]
    opened: dict[str, int] = {}
    parts: list[str] = []
    linked: list[str] = []
    number = at = 0
    links = 0
    ends = skipped_ends(page)

    def close_block() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                tag, parent, _, inside, _ = next(s for s in reversed(stack) if s[0] not in INLINE)
                own = stack[-2][1] if len(stack) > 1 and tag == stack[-1][0] else parent
                heading = tag in ("h1", "h2", "h3", "h4", "h5", "h6")
                wrappers = inside if inside is stack[-1][4] else None
                blocks.append(Block(text, len("".join(linked)), own, stack[-1][2], inside is not None, heading, wrappers))
            parts.clear()
            linked.clear()

    def close(tag: str) -> None:
        nonlocal links
        while True:
            name = stack.pop()[0]
            opened[name] -= 1
            links -= name == "a"
            if name == tag:
                return

    for match in _TAG.finditer(page):
        if match.start() < at:
            continue
        if match.start() > at:
            text = page[at : match.start()]
            parts.append(text)
            if links:
                linked.append(text)
        at = match.end()
        ending, tag, attributes = match.group(1, 2, 3) if match.group(2) else match.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag in SKIPPED:
            if not ending and not attributes.endswith("/"):
                if tag in RAW:
                    end = _RAW_END[tag].search(page, at)
                    at = end.end() if end else len(page)
                else:
                    at = ends.get(match.start(), at)
            parts.append(" ")
            continue
        if tag not in INLINE:
            if tag == "br":
                parts.append(" ")
                continue
            close_block()
        if ending:
            if opened.get(tag):
                close(tag)
        elif tag not in VOID:
            if opened.get("p") and tag not in INLINE:
                close("p")
            if tag == "li" and stack[-1][0] == "li":
                close("li")
            _, _, above, inside, wrappers = stack[-1]
            evidence, content, may_wrap = _evidence(tag, attributes, inside is not None)
            number += 1
            if number in ignored:
                evidence = 0.0
            elif evidence < 0:
                wrappers = Wrappers(number, wrappers.count + (1 if may_wrap else math.inf), wrappers)
            evidence = min(above, 0.0) + evidence if above < 0 else max(above, evidence) if evidence >= 0 else evidence
            stack.append((tag, number, evidence, wrappers if content else inside, wrappers))
            opened[tag] = opened.get(tag, 0) + 1
            links += tag == "a"
    if at < len(page):
        parts.append(page[at:])
    close_block()
    return blocks


def costs(blocks: list[Block]) -> list[float]:
    """How much speaks for content, by block."""
    marked = any(b.in_content for b in blocks)
    out = []
    for b in blocks:
        n, value = len(b.text), b.evidence
        if marked and not b.in_content:
            value += OUTSIDE_CONTENT
        if 2 * b.linked > n:
            value += MOSTLY_LINKS
        value += LONG_TEXT if n >= 120 else 0.0
        value += SENTENCE if b.text[-1] in SENTENCE_ENDS else 0.0
        out.append(value + (HEADING if b.heading else SHORT_TEXT if n < 40 else 0.0))
    return out


def neighbours(blocks: list[Block]) -> list[dict[int, float]]:
    """Edges between blocks that follow each other, in the page or under one parent."""
    edges: list[dict[int, float]] = [{} for _ in blocks]
    last: dict[int, int] = {}

    def join(i: int, j: int, weight: float) -> None:
        edges[i][j] = edges[j][i] = weight if blocks[i].evidence == blocks[j].evidence else UNLIKE * weight

    for i, b in enumerate(blocks):
        before = last.get(b.parent)
        if i:
            join(i, i - 1, SIBLINGS if before == i - 1 else NEIGHBOURS)
        if before is not None and before != i - 1:
            join(i, before, SAME_PARENT)
        last[b.parent] = i
    return edges


def minimum_cut(weights: list[float], edges: list[dict[int, float]]) -> list[bool]:
    """Which nodes stay with the source when ``weights`` (above 0: source) and ``edges`` are cut at least cost.

    A node whose own weight exceeds all its edges keeps its side in every
    minimum cut; it leaves the graph and its edges become weight of its
    neighbours. Augmenting paths settle what remains.
    """
    weights, edges = list(weights), [dict(e) for e in edges]
    side: list[bool | None] = [None] * len(weights)
    queue = deque(range(len(weights)))
    while queue:
        i = queue.popleft()
        if side[i] is None and abs(weights[i]) > sum(edges[i].values()):
            side[i] = weights[i] > 0
            for j, w in edges[i].items():
                weights[j] += w if side[i] else -w
                del edges[j][i]
                queue.append(j)
            edges[i] = {}
    rest = [i for i, s in enumerate(side) if s is None]
    source = {i: weights[i] for i in rest if weights[i] > 0}
    sink = {i: -weights[i] for i in rest if weights[i] < 0}
    while True:
        reached: dict[int, int] = {i: -1 for i, w in source.items() if w > 1e-9}
        queue, end = deque(reached), None
        while queue:
            i = queue.popleft()
            if sink.get(i, 0) > 1e-9:
                end = i
                break
            for j, w in edges[i].items():
                if w > 1e-9 and j not in reached:
                    reached[j] = i
                    queue.append(j)
        if end is None:
            break
        path = [end]
        while reached[path[-1]] >= 0:
            path.append(reached[path[-1]])
        flow = min(sink[end], source[path[-1]], *(edges[b][a] for a, b in zip(path, path[1:], strict=False)))
        sink[end] -= flow
        source[path[-1]] -= flow
        for a, b in zip(path, path[1:], strict=False):
            edges[b][a] -= flow
            edges[a][b] = edges[a].get(b, 0.0) + flow
    for i in rest:
        side[i] = i in reached
    return [bool(s) for s in side]


def main_text(page: str | None) -> str:
    """The article of an HTML page, one block a line; empty without one."""
    blocks = blocks_of(page or "")
    kept = minimum_cut(costs(blocks), neighbours(blocks))
    return "\n".join(b.text for b, k in zip(blocks, kept, strict=True) if k)


def extract_main_text(pages: DataFrame, html_col: str, keep: list[str]) -> DataFrame:
    """One row per page: the columns ``keep``, ``text`` and ``n_chars`` (its code points).

    Null and empty pages, and pages of boilerplate only, have an empty text.
    Broken markup is read as far as it goes. Repeated pages stay repeated.
    """

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p.as_py()) for p in batch.column(len(keep))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keep)], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], [*keep, "text", "n_chars"]
            )

    chosen = pages.select(*keep, F.col(html_col).alias("_page"))
    return chosen.mapInArrow(extract, with_fields(chosen.drop("_page").schema, text=StringType(), n_chars=LongType()))
