"""Main text of web pages with a tree-structured graphical model.

Every block element of a page is a node that either belongs to the main text or
does not. Its own signs (tag, words of its class and id, length, share of links)
speak for one or the other, and so do its parent and children, as both states
tend to run down the tree. Sum-product messages, first up from the leaves and
then down from the root, give each node's exact marginal. All potentials are
counted from labelled pages, ``labelled_pages.html``.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from importlib import resources

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gantry.llm.common import map_column

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"  # comments
    r"|<(?:script|style|noscript|template|title|textarea|select|svg|iframe)\b.*?"
    r"(?:</(?:script|style|noscript|template|title|textarea|select|svg|iframe)\s*>|\Z)"  # no text of the page
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>=]|=\s*+(?:\"[^\"]*\"|'[^']*')?)*+)>"  # a quote opens a value after = only
    r"|<[!?][^>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
NAME_WORD = re.compile(r"[a-z]+")
# Elements that do not interrupt a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
# Block elements without content or end tag.
EMPTY = frozenset("area base col embed hr link meta param source track".split())
# Elements that lay out a page; the others hold text and mostly go with their parent.
LAYOUT = frozenset("article aside body div footer form header html main nav section".split())
PAGE = frozenset("html head body".split())
# Elements whose own text is a paragraph without a tag.
HOLDERS = LAYOUT | {"", "center", "td"}
DEEPEST = 512  # levels; what is nested deeper counts as part of the last one
# Opening one of these ends an open element of the listed kinds, up to the element that holds them.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}


@dataclass(slots=True)
class Node:
    tag: str
    names: str
    parent: int
    chars: int = 0
    link_chars: int = 0
    parted: bool = False  # into layout elements


def parse(html: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """The page's block elements, parents first, and its text blocks in order, each with the node that holds it."""
    nodes, blocks = [Node("", "", -1), Node("body", "", 0)], []  # a page has a body whether it says so or not
    at, depth, links, begin, run = 1, 0, 0, 0, []
    linked = 0  # characters of the run that are links
    opened, ignored = Counter(), Counter()  # by tag: open elements, and those nested too deep

    def text(piece: str) -> None:
        nonlocal linked
        run.append(unescape(piece) if "&" in piece else piece)
        if links:
            linked += len(piece)

    def close_block() -> None:
        nonlocal linked
        joined = " ".join("".join(run).split())
        run.clear()
        if joined:
            node = at
            if nodes[at].tag in HOLDERS:
                nodes.append(Node("p", "", at))
                node = len(nodes) - 1
            nodes[node].chars += len(joined)
            nodes[node].link_chars += linked
            blocks.append((node, joined))
        linked = 0

    def leave(tags: Container[str], holders: Container[str] = ()) -> None:
        """Close elements up to the outermost of ``tags`` inside the next of ``holders``; the first one if there are none."""
        nonlocal at, depth
        up = at
        while up > 1 and nodes[up].tag not in holders:
            parent = nodes[up].parent
            if nodes[up].tag in tags:
                while at != parent:
                    opened[nodes[at].tag] -= 1
                    at, depth = nodes[at].parent, depth - 1
                if not holders:
                    return
            up = parent

    for found in MARKUP.finditer(html):
        start = found.start()
        if start > begin:
            text(html[begin:start])
        begin = found.end()
        tag = found[2]
        if tag is None:
            continue
        tag, closing = tag.lower(), found[1]
        if tag in INLINE:
            if tag == "a":
                links = 0 if closing else 1
            elif tag == "br":
                run.append("\n")
            continue
        close_block()
        if closing:
            if ignored[tag]:
                ignored[tag] -= 1
            elif opened[tag]:  # a stray end tag closes nothing
                leave({tag})
                links = 0
            continue
        if tag in EMPTY:
            continue
        names = " ".join(a or b or c for a, b, c in NAMES.findall(found[3])).lower()
        if tag in PAGE:
            if tag == "body":
                nodes[1].names = names
            continue
        ended, holders = ENDS.get(tag, (None, None))
        if ended is None:
            if nodes[at].tag == "p":  # a paragraph holds no blocks
                leave({"p"})
        elif any(opened[t] for t in ended):
            leave(ended, holders)
        if depth == DEEPEST:
            ignored[tag] += 1
            continue
        nodes.append(Node(tag, names, at))
        nodes[at].parted |= tag in LAYOUT
        at, depth = len(nodes) - 1, depth + 1
        opened[tag] += 1
    text(html[begin:])
    close_block()
    return nodes, blocks


def signs(node: Node) -> list[tuple]:
    """What speaks for or against a node on its own."""
    found = [("name", word) for word in set(NAME_WORD.findall(node.names))]
    if node.tag in LAYOUT and node.tag != "div":  # a div is anything
        found.append(("tag", node.tag, node.tag == "body" and node.parted))
    if node.chars:
        length = sum(node.chars >= least for least in (40, 160))
        found.append(("text", length, min(2, 3 * node.link_chars // node.chars)))
    return found


@dataclass(frozen=True)
class PageModel:
    """``odds`` of each sign for main text, and ``steps[layout][parent][child]`` probabilities of states."""

    odds: dict[tuple, float]
    steps: list[list[list[float]]]

    def marginals(self, nodes: list[Node]) -> list[float]:
        """The probability of each node to belong to the main text, by sum-product messages."""
        odds = self.odds
        steps = [self.steps[n.tag in LAYOUT] for n in nodes]
        # Messages from below: likelihood of a node's subtree in either state, scaled to sum to 1.
        up = [(1.0, math.exp(max(-30.0, min(30.0, sum(odds.get(s, 0.0) for s in signs(n)))))) for n in nodes]
        sent = [(1.0, 1.0)] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            off, on = up[i]
            total = off + on
            off, on = off / total, on / total
            up[i] = (off, on)
            (s00, s01), (s10, s11) = steps[i]
            sent[i] = (s00 * off + s01 * on, s10 * off + s11 * on)
            parent = nodes[i].parent
            a, b = up[parent]
            a, b = a * sent[i][0], b * sent[i][1]
            up[parent] = (a / (a + b), b / (a + b))
        # Then from above; the page as a whole is not main text.
        beliefs = [0.0] * len(nodes)
        for i in range(1, len(nodes)):
            above = beliefs[nodes[i].parent]
            # Without what this node itself told its parent.
            a, b = (1 - above) / sent[i][0], above / sent[i][1]
            (s00, s01), (s10, s11) = steps[i]
            off, on = (a * s00 + b * s10) * up[i][0], (a * s01 + b * s11) * up[i][1]
            beliefs[i] = on / (off + on)
        return beliefs

    def main_text(self, html: str | None) -> str:
        """The main text blocks in page order with an empty line between; empty if there are none."""
        if not html:
            return ""
        nodes, blocks = parse(html)
        beliefs = self.marginals(nodes)
        return "\n\n".join(block for at, block in blocks if beliefs[at] > 0.5)


def train_page_model(pages: list[str], smoothing: float = 0.3) -> PageModel:
    """Count the potentials from pages whose main parts carry ``data-main``.

    Adverts, forms and the like inside a main part do not belong to it.
    """
    marked = re.compile(r"<([a-z]+)([^>]*) data-main>")
    apart = {"ad", "ads", "aside", "form", "header", "footer", "menu", "nav", "notice", "share", "sidebar", "comments"}
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    steps = [[[smoothing, smoothing], [smoothing, smoothing]] for _ in range(2)]
    totals = [0, 0]
    for page in pages:
        nodes, _ = parse(marked.sub(r'<\1\2 role="data-main">', page))
        states = [0] * len(nodes)
        for i, node in enumerate(nodes[1:], 1):
            main = "data-main" in node.names
            node.names = node.names.replace("data-main", "")
            own = {node.tag, *NAME_WORD.findall(node.names)}
            states[i] = int((main or states[node.parent]) and not own & apart)
            steps[node.tag in LAYOUT][states[node.parent]][states[i]] += 1
            totals[states[i]] += 1
            seen[states[i]].update(signs(node))
    odds = {}
    for sign in seen[0] | seen[1]:
        on, off = ((seen[s][sign] + smoothing) / (totals[s] + 2 * smoothing) for s in (1, 0))
        odds[sign] = math.log(on / off)
    return PageModel(odds, [[[x / sum(row) for x in row] for row in kind] for kind in steps])


@lru_cache(maxsize=1)
def standard_model() -> PageModel:
    """The model trained on the labelled pages of this package."""
    labelled = resources.files("gantry.llm").joinpath("labelled_pages.html").read_text(encoding="utf-8")
    return train_page_model(labelled.split("<!-- page -->")[1:])


def extract_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page; a null page has an empty text."""
    model = model or standard_model()
    rows = pages.select("page_id", "url", "html")
    texts = map_column(rows, "html", {"text": StringType()}, lambda: lambda html: [(model.main_text(h),) for h in html])
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
