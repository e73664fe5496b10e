"""Main text of HTML pages by composite text density.

Running text has many characters per tag and few of them in links. Every element gets such a
density; the element whose children have the largest sum holds the article. Elements on the way
from it to the body set a threshold, and what lies beside that way and is as dense belongs to the
article too. Within it, whatever is less dense than the threshold and consists of links goes. An
element that says by its name that it is furniture (a menu, form, advert, comment) counts with a
small part of its density, so it rarely passes; but a name alone removes nothing, and a form around a whole page does no harm.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from html import unescape
from math import e, log

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

TOKEN = re.compile(
    r"""<!--.*?(?:--!?>|\Z)|<[!?][^>]*>"""
    r"""|<(script|style|noscript|template|textarea|svg|iframe|title|button|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>""",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Words in a class, id or role that mark an element as furniture.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|gdpr"
    r"|header|masthead|menu|modal|nav\w*|newsletter|notices?|popup|promo\w*|related|replies|search|share|sharing|sidebar|signup"
    r"|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
FURNITURE_TAGS = frozenset("nav header footer aside form menu dialog".split())
#: What a name of furniture leaves of an element's density.
NAMED_SHARE = 0.02
#: Class words such as has-sidebar speak of a page, not of the element.
ABOUT_PAGE = re.compile(r"\b(?:has|no|with|without|show|hide|is)[_-]\S+", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5"
    " h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Stands for the edge of a block until the text is put together.
BREAK = "\0"
#: What the start of an element ends, if it is open, and the elements beyond which it doesn't look.
CLOSES = {
    "li": (["li"], ("ul", "ol")), "dt": (["dt", "dd"], ("dl",)), "dd": (["dt", "dd"], ("dl",)), "option": (["option"], ("select",)),
    "tr": (["tr"], ("table",)), "td": (["td", "th"], ("tr", "table")), "th": (["td", "th"], ("tr", "table")),
}


class Element:
    """An element with the sums of its subtree: characters, tags, and both within links."""

    __slots__ = ("name", "parent", "children", "parts", "chars", "tags", "link_chars", "link_tags", "density", "named")

    def __init__(self, name: str, parent: Element | None, named: bool = False):
        self.name, self.parent, self.named = name, parent, named
        self.children: list[Element] = []
        self.parts: list[str | Element] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0


def main_text(html: Column) -> Column:
    """The article of a page: its blocks in order, one per line, with single blanks.

    A NULL or empty page, or one without text, gives an empty string. Broken markup is read as
    far as it goes: unclosed elements end with their parent.
    """
    return _extracted(html)


@F.pandas_udf(StringType())
def _extracted(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in pages:
        yield batch.fillna("").map(article_text)


def article_text(html: str) -> str:
    """The main text of one page."""
    root, order = _parsed(html)
    for node in order:  # children before parents
        node.tags += 1
        if node.name == "a":
            node.link_chars, node.link_tags = node.chars, node.tags
        if node.parent:
            for name in ("chars", "tags", "link_chars", "link_tags"):
                setattr(node.parent, name, getattr(node.parent, name) + getattr(node, name))
    if not root.chars:
        return ""
    share = root.link_chars / root.chars
    for node in order:
        node.density = _density(node, share)
    weight = {id(root): 1.0}
    for node in reversed(order[:-1]):  # parents before children
        weight[id(node)] = weight[id(node.parent)] * (NAMED_SHARE if node.named else 1.0)
    parents = [node for node in order if any(child.name in BLOCKS for child in node.children)]
    sums = lambda node: weight[id(node)] * sum(child.density * (NAMED_SHARE if child.named else 1.0) for child in node.children if child.name in BLOCKS)
    best = max(parents, key=sums, default=root)
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    return _text(root, {id(node) for node in path}, best, min(node.density for node in path))


def _density(node: Element, share: float) -> float:
    """Characters per tag; characters in links weigh less, the more of them the page has."""
    if not node.chars:
        return 0.0
    links, rest = max(node.link_chars, 1), max(node.chars - node.link_chars, 1)
    base = log(node.chars * links / rest + share * node.chars + e)
    return max(0.0, node.chars / node.tags * log(node.chars / links * node.tags / max(node.link_tags, 1) + 1) / base)


def _parsed(html: str) -> tuple[Element, list[Element]]:
    """The tree of a page, and its elements, children first."""
    root = Element("html", None)
    node, order, end = root, [], 0
    is_open: Counter[str] = Counter()

    def close(names: Sequence[str], bounds: Sequence[str] = ()) -> None:
        """End the innermost open element of these names, and all within it."""
        nonlocal node
        last = node if any(is_open[name] for name in names) else root
        while last.parent and last.name not in names and last.name not in bounds:
            last = last.parent
        while last.parent and last.name in names and node is not last.parent:
            leave()

    def leave() -> None:
        nonlocal node
        order.append(node)
        is_open[node.name] -= 1
        node = node.parent

    def add(text: str) -> None:
        if text:
            text = unescape(text).replace(BREAK, " ")
            node.parts.append(text)
            node.chars += len(text.strip())

    for token in TOKEN.finditer(html):
        add(html[end : token.start()])
        end = token.end()
        name = (token[3] or "html").lower()
        if name in ("html", "body"):
            continue
        if token[2]:
            close([name])
            continue
        if name in CLOSES:
            close(*CLOSES[name])
        elif name in BLOCKS:
            close(["p"], ["td", "th", "li", "div", "section", "article", "table"])
        if name in VOID:
            node.parts.append(BREAK if name == "hr" else " ")
            node.tags += 1
            continue
        child = Element(name, node, _is_furniture(name, token[4], is_open))
        node.children.append(child)
        node.parts.append(child)
        is_open[name] += 1
        node = child
    add(html[end:])
    while node:
        leave()
    return root, order


def _is_furniture(name: str, attributes: str, is_open: Counter[str]) -> bool:
    named = " ".join(next(filter(None, m.groups()), "") for m in NAMES.finditer(attributes)) if attributes else ""
    marks = {m.strip(" \t\r\n_-").lower() for m in FURNITURE.findall(ABOUT_PAGE.sub("", named))} if named else set()
    marks |= FURNITURE_TAGS & {name}
    if is_open["article"] or is_open["main"]:
        marks.discard("header")  # an article's own header holds its title
    return bool(marks)


def _text(root: Element, path: set[int], best: Element, threshold: float) -> str:
    """Text on the way to ``best``, and of all within it or beside the way that passes the threshold; blocks are lines."""
    out: list[str] = []
    stack: list[tuple[str | Element, bool]] = [(root, root is best)]
    while stack:
        part, inside = stack.pop()
        if isinstance(part, str):
            out.append(part)
            continue
        if id(part) not in path:
            dense = part.density * (NAMED_SHARE if part.named else 1.0) >= threshold
            if not dense and (not inside or part.named or part.name in BLOCKS and 2 * part.link_chars > part.chars):
                continue
            inside = True
        inside = inside or part is best
        edge = [(BREAK, inside)] if part.name in BLOCKS else []
        stack += [*edge, *[(x, inside) for x in reversed(part.parts)], *edge]
    lines = (" ".join(line.split()) for line in "".join(out).split(BREAK))
    return "\n".join(line for line in lines if line)
