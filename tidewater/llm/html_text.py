"""Main text of web pages, by a minimum cut between content and boilerplate.

The graph of a page has a node for every text block and one for every part
whose element or name says what it is for, such as an article or a menu. How a
block reads and what a part is called are the capacities to the two terminals.
Edges join neighbours on the page, blocks with the part they stand in, and parts
with the part around them, and make different labels dear. The minimum cut is
the cheapest labelling, so a text that reads like an article still goes with its
advert, and a section called "related-work" stays with its article.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Comments, elements whose content is not page text, then single tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe|select|object)\b(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[/!?][^>]*(?:>|\Z)|<[a-z][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
#: Elements that stand inside a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br button cite code data del dfn em font i img ins kbd label mark nobr q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opened element of the first kind ends an open one of the second.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements and roles of parts that hold no article text, and names that pages give to such parts.
BOILERPLATE = frozenset("nav footer aside menu dialog head".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form menu".split())
NAMES = frozenset(
    """ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus
    footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices notification overlay pager pagination
    popup promo promotion related replies reply respond share sharing sidebar signup skip social sponsor sponsored subscribe
    toolbar widget widgets""".split()
)
#: Words that say how a part looks, not what it is about: "ad-slot" is an advert, "share-prices" are prices.
LAYOUT = frozenset(
    """area articles bar block body box button buttons column content form group holder icons inner items left link links list main
    news outer panel posts right row section slot stories thread top unit""".split()
)
#: Words in the names of elements around a page's content, and parts whose article elements are comments or teasers.
AROUND = frozenset("wrap wrapper container layout has with no without".split())
COMPANIONS = frozenset("comment comments disqus related replies reply respond sidebar widget widgets".split())
#: One attribute and its value; a value is read whole, so nothing inside it passes for a name.
ATTRIBUTE = re.compile(r"""([^\s"'<>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
#: The line that closes a page.
RIGHTS = re.compile(r"\W*(?:copyright\W*)?(?:\u00a9|\(c\)|copyright \d{4})|.{0,200}all rights reserved\W*$", re.IGNORECASE | re.DOTALL)

# Costs of a wrong label. For each block of a part: the part is plainly an article or boilerplate, or its name only hints at it.
PLAIN, HINT = 10.0, 3.0
# For a block: it is a link, a button, or the line that closes a page.
LINKED, CONTROL, CLOSING = 4.0, 12.0, 6.0
# Costs of different labels: block and its part, part and the part around it (for each block), next block, next block of the same element.
WITHIN, NESTED, NEXT, SIBLING = 7.0, 3.0, 0.5, 0.5


@dataclass
class Block:
    text: str
    tag: str
    parent: int
    part: int  # the part it stands in; 0 is the page
    linked: float  # share of characters inside links
    control: float  # share of characters inside buttons


@dataclass
class Part:
    leaning: float  # towards content, for each block
    outer: int
    around: bool = False  # may wrap the page: boilerplate only as far as it holds little of the page's text
    teasers: bool = False  # articles in it are comments or teasers
    blocks: int = 0
    prose: float = 0.0


def _name_leaning(name: str, tag: str, is_id: bool) -> tuple[float, bool, bool]:
    """What a class or id says: leaning, whether it may wrap the page, whether its articles are teasers."""
    words = [w for w in re.split(r"[^a-z]+", name) if w]
    if NAMES.isdisjoint(words):
        return 0.0, False, False
    subject = [w for w in words if w not in LAYOUT and w not in AROUND]
    if subject[-1] not in NAMES:
        return -HINT, False, False
    if subject[0] in COMPANIONS and words[0] == subject[0]:
        return -PLAIN, False, True
    if not AROUND.isdisjoint(words):
        return -PLAIN, True, False
    return (-HINT if is_id and tag == "section" else -PLAIN), False, False  # a section's id names its subject


def _new_part(tag: str, attributes: str, outer: int, parts: list[Part], in_article: bool) -> Part | None:
    """The part that an element opens, if its kind or names say anything."""
    if tag in ("html", "body") or tag in HEADINGS:
        return None
    if tag in ("article", "main"):
        return None if in_article or parts[outer].teasers else Part(PLAIN, outer)
    found = []
    if tag in BOILERPLATE or (tag == "header" and not in_article):
        found.append((-PLAIN, False, tag in ("nav", "aside", "footer")))
    elif tag in ("form", "fieldset"):
        found.append((-PLAIN, True, False))
    for name, value in ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "role" and value in ROLES):
            found.append((-PLAIN, False, False))
        elif name in ("class", "id"):
            found += [_name_leaning(own, tag, name == "id") for own in value.split()]
    leaning, around, teasers = min(found, default=(0.0, False, False), key=lambda f: (f[0], f[1], not f[2]))
    return Part(leaning, outer, around, teasers or parts[outer].teasers) if leaning else None


def page_blocks(page: str) -> tuple[list[Block], list[Part]]:
    """The page's runs of text between block elements, in page order, and the parts they stand in."""
    blocks: list[Block] = []
    parts = [Part(0.0, 0)]
    stack: list[tuple[str, int, int, bool, bool]] = [("", 0, 0, False, False)]  # tag, number, part, within an article, within a button
    number = at = linked = control = links = 0
    pieces: list[str] = []

    def flush() -> None:
        nonlocal linked, control
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            inner = next(x for x in reversed(stack) if x[0] not in INLINE)
            outer = next((x for x in reversed(stack) if x[0] not in INLINE and x is not inner), inner)
            blocks.append(Block(text, inner[0], outer[1], stack[-1][2], min(1.0, linked / len(text)), min(1.0, control / len(text))))
        pieces.clear()
        linked = control = 0

    for found in MARKUP.finditer(page):
        if found.start() > at:
            pieces.append(page[at : found.start()])
            linked += (found.start() - at) * bool(links)
            control += (found.start() - at) * stack[-1][4]
        at = found.end()
        if found[3] is None:
            continue
        tag = found[3].lower()
        if tag == "br":
            pieces.append(" ")
        if tag not in INLINE:
            flush()
        if tag in VOID:
            continue
        if found[2]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
            if depth:
                links = 0 if tag == "a" or tag not in INLINE else links
                del stack[depth:]
            continue
        if tag not in INLINE:  # an open paragraph ends at the next block element
            ends = {"p"} | CLOSES.get(tag, set())
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] not in INLINE), 0)
            if depth and stack[depth][0] in ends:
                del stack[depth:]
        links = 1 if tag == "a" else links
        number += 1
        _, _, part, article, button = stack[-1]
        new = None if tag in INLINE else _new_part(tag, found[4], part, parts, article)
        if new:
            parts.append(new)
            part = len(parts) - 1
        stack.append((tag, number, part, article or tag in ("article", "main"), button or tag == "button"))
    pieces.append(page[at:])
    flush()
    return blocks, parts


def _weigh_parts(blocks: list[Block], parts: list[Part]) -> None:
    """Count what each part holds, and spare those that hold most of the page's own text."""
    for block in blocks:
        parts[block.part].blocks += 1
        parts[block.part].prose += len(block.text) * (1 - max(block.linked, block.control))
    for part in reversed(parts[1:]):  # a part opens after the one around it
        parts[part.outer].blocks += part.blocks
        if part.around or part.leaning > -PLAIN:
            parts[part.outer].prose += part.prose
    for part in parts[1:]:
        if part.around or part.leaning == -HINT:
            part.leaning *= max(0.0, 1 - 2 * part.prose / max(parts[0].prose, 1.0))


def content_leaning(block: Block) -> float:
    """How much dearer the label boilerplate is than the label content, from the block alone."""
    words = block.text.count(" ") + 1
    score = 0.5 + min(2.5, math.log2(words + 1) / 2) - LINKED * block.linked - CONTROL * block.control**2
    score += {"p": 1.0, "blockquote": 1.0, "pre": 1.0, "h1": 1.5, "h2": 1.0, "h3": 1.0, "li": -0.5}.get(block.tag, 0.0)
    return score - CLOSING * bool(RIGHTS.match(block.text))


def page_graph(blocks: list[Block], parts: list[Part]) -> tuple[list[float], dict[tuple[int, int], float]]:
    """Terminal capacities of all blocks, then all parts, and the edges between them."""
    _weigh_parts(blocks, parts)
    edges: dict[tuple[int, int], float] = defaultdict(float)
    sibling: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if i:
            edges[i - 1, i] += NEXT
        if block.parent in sibling:
            edges[sibling[block.parent], i] += SIBLING
        sibling[block.parent] = i
        if block.part:
            edges[i, len(blocks) + block.part] += WITHIN
    for k, part in enumerate(parts):
        if part.outer:
            edges[len(blocks) + part.outer, len(blocks) + k] += NESTED * part.blocks
    return [content_leaning(b) for b in blocks] + [p.leaning * p.blocks for p in parts], edges


def minimum_cut(leaning: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes fall on the content side of the cheapest cut.

    `leaning` is the capacity from the content terminal, or, where negative, to
    the other one. Flow goes in phases along ever longer shortest paths.
    """
    room: list[dict[int, float]] = [{} for _ in leaning]
    for (i, j), capacity in edges.items():
        room[i][j], room[j][i] = room[i].get(j, 0) + capacity, room[j].get(i, 0) + capacity
    # A node whose own capacity exceeds all its edges keeps its side; its edges then weigh on its neighbours alone.
    left, around = list(leaning), [sum(r.values()) for r in room]
    settled: list[bool | None] = [None] * len(left)
    waiting = list(range(len(left)))
    while waiting:
        i = waiting.pop()
        if settled[i] is None and abs(left[i]) > around[i] + 1e-9:
            settled[i] = left[i] > 0
            for j, capacity in room[i].items():
                if settled[j] is None:
                    left[j] += capacity if settled[i] else -capacity
                    around[j] -= capacity
                    waiting.append(j)
    free = [i for i, side in enumerate(settled) if side is None]
    for i in free:
        room[i] = {j: c for j, c in room[i].items() if settled[j] is None}
    while True:
        level = {i: 0 for i in free if left[i] > 1e-9}
        starts = list(level)
        queue = list(level)
        for i in queue:
            for j, capacity in room[i].items():
                if capacity > 1e-9 and j not in level:
                    level[j] = level[i] + 1
                    queue.append(j)
        if not any(left[i] < -1e-9 for i in queue):
            return [i in level if side is None else side for i, side in enumerate(settled)]
        onward = {i: iter(list(room[i])) for i in queue}
        ahead = {i: next(onward[i], None) for i in queue}
        for start in starts:
            path = [start]
            while path and left[start] > 1e-9:
                i = path[-1]
                if left[i] < -1e-9:
                    steps = list(zip(path, path[1:], strict=False))
                    flow = min(left[start], -left[i], *(room[a][b] for a, b in steps))
                    left[start] -= flow
                    left[i] += flow
                    for a, b in steps:
                        room[a][b] -= flow
                        room[b][a] += flow
                    full = next((k for k, (a, b) in enumerate(steps) if room[a][b] <= 1e-9), len(steps))
                    del path[full + 1 :]
                    continue
                j = ahead[i]
                if j is None:
                    path.pop()
                    if path:
                        ahead[path[-1]] = next(onward[path[-1]], None)
                elif room[i][j] > 1e-9 and level.get(j) == level[i] + 1:
                    path.append(j)
                else:
                    ahead[i] = next(onward[i], None)


def main_text(page: str) -> str:
    """The article on a page, one line for each of its blocks."""
    blocks, parts = page_blocks(page)
    kept = minimum_cut(*page_graph(blocks, parts))
    return "\n".join(b.text for b, keep in zip(blocks, kept, strict=False) if keep)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page or "") for page in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page and its length in code points.

    Character references are decoded and white space inside a block becomes one
    space. A null, empty or textless page has an empty text. Very long pages are
    read whole, in time that grows with their length. Rows may repeat;
    other columns are ignored, and an empty table gives an empty result.
    """
    return pages.select(F.col(id_col).cast("long"), F.col(url_col), F.col(html_col)).mapInArrow(_extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page of the `pages` table."""
    return extract_text(spark.read.parquet(f"{root}/pages.parquet"))
