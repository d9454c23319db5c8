"""Extract the main text of web pages by composite text density.

Every node of a page gets a density: its characters per tag, lowered the more of
them stand in links.  The node whose children's densities add up to the most
holds the article.  An article or main element around it is taken as a whole.
The lowest density on the way up to the body is the threshold for neighbouring
nodes that belong to it too.  A title beside it is kept, and so is plain prose if the page
marks no article.  Parts that name
themselves as menus, adverts, comments and the like are left out beforehand, unless
they are wrapped around the article.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])(?:\"[^\"]*+\"|'[^']*+'|[^'\">])*+(?<=/)>"
    r"|<(?P<raw>script|style|noscript|template|textarea|select|svg|iframe|object|title)(?=[\s/>])[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:\"[^\"]*+\"|'[^']*+'|[^'\">])*+)(?:>|\Z)"
    r"|<[/!?][^>]*+(?:>|\Z)", re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
#: Elements that end an open element of the same group, as their end tags may be left out.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}}
LISTS = frozenset("ul ol dl table".split())
BOILERPLATE_TAGS = frozenset("nav footer aside form button menu dialog".split())
#: Words in a class, id or role that mark a part of the page as no part of the article.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer form header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related reply replies search share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split())
#: Words that stand beside these in the id of such a part.  Other ids are mostly made from a heading's words.
PLACE_NAMES = frozenset(
    "area articles bar bottom box button buttons container content group inner left links list main outer page panel "
    "posts right section site slot top wrap wrapper".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Paragraphs outside an article element belong to the article if they have about this many characters outside links.
PROSE = 50
#: Names of a discussion, which can be longer than the article.
DISCUSSION = frozenset("comment comments disqus replies reply".split())
ARTICLE = frozenset("html body main article".split())


class Node:
    """An element with the counts that its density needs."""

    __slots__ = ("tag", "parent", "children", "out", "chars", "tags", "link_chars", "link_tags", "density",
                 "suspect", "core", "holds", "paragraphs", "prose")

    def __init__(self, tag: str, parent: Node | None, out: bool = False, suspect: bool = False):
        self.tag, self.parent, self.out, self.suspect = tag, parent, out, suspect
        self.core, self.holds = 0, False
        self.paragraphs = self.prose = 0
        self.children: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0


def boilerplate(tag: str, attributes: str, parent: Node) -> tuple[bool, bool]:
    """Whether an element is no part of the article, and whether it only looks so, as it may be wrapped around it."""
    if tag in ARTICLE or tag in HEADINGS:
        return False, False
    if tag == "header":  # an article's own header holds its title
        while parent and parent.tag not in ("article", "main"):
            parent = parent.parent
        return parent is None, False
    found = [(m[1].lower(), "".join(filter(None, m.groups()[1:])).lower()) for m in NAMES.finditer(attributes)]
    names = [name for _, name in found]
    sure = tag in BOILERPLATE_TAGS and tag != "form" or any(not DISCUSSION.isdisjoint(n.split()) for n in names)
    words = [(kind, set(re.findall("[a-z]+", name))) for kind, name in found]
    return sure, not sure and (tag == "form" or any(
        not BOILERPLATE_NAMES.isdisjoint(w) and (kind != "id" or w <= BOILERPLATE_NAMES | PLACE_NAMES) for kind, w in words))


def without_boilerplate(nodes: list[Node]) -> list[Node]:
    """``nodes`` without suspects, except those that hold the article or most of the text outside links."""
    while any(n.suspect for n in nodes):
        for node in nodes:
            node.core, node.holds = sum(len(c.strip()) for c in node.children if isinstance(c, str)), False
        for node in reversed(nodes):
            if node.tag == "a":
                node.core = 0
            node.holds |= node.tag in ("article", "main") and node.core > 0
            if node.parent and not node.suspect:
                node.parent.core += node.core
                node.parent.holds |= node.holds
        # the article as far as it is in the open, or else the page
        clear: set[int] = set()
        for node in nodes:
            if not node.suspect and (node.parent is None or id(node.parent) in clear):
                clear.add(id(node))
        open_nodes = [n for n in nodes if id(n) in clear and n.core]
        scope = next((max(found, key=lambda n: n.core) for tag in ("article", "main")
                      if (found := [n for n in open_nodes if n.tag == tag])), nodes[0])
        within, suspects = {id(scope)}, []
        for node in nodes:
            if id(node.parent) in within:
                within.add(id(node))
                if node.suspect:
                    suspects.append(node)
        wrapper = max(suspects, key=lambda n: (n.holds, n.core), default=None)
        if not wrapper or not (wrapper.core > scope.core or wrapper.holds and scope.tag != "article"):
            break
        while wrapper:
            wrapper.suspect, wrapper = False, wrapper.parent
    kept = []
    for node in nodes:
        node.out = node.suspect or node.parent is not None and node.parent.out
        if not node.out:
            kept.append(node)
            node.children = [c for c in node.children if isinstance(c, str) or not c.suspect]
    return kept


def parse(page: str) -> tuple[Node, list[Node]]:
    """The page's tree and its nodes, parents first.  Missing and stray end tags are put up with."""
    root = here = Node("html", None)
    nodes, at = [root], 0

    def add(text: str) -> None:
        if text and not here.out:
            here.children.append(html.unescape(text))

    for token in TOKEN.finditer(page):
        add(page[at:token.start()])
        at, tag = token.end(), (token["tag"] or "").lower()
        if not tag:
            continue
        if token["end"]:
            node = here
            while node and node.tag != tag:
                node = node.parent
            if node and node.parent:
                here = node.parent
            continue
        ends = SIBLINGS.get(tag, set()) if tag in SIBLINGS else set() if tag in INLINE or "-" in tag else {"p"}
        node = here
        while ends and node and node.tag not in ends and node.tag not in ARTICLE and not (tag in SIBLINGS and node.tag in LISTS):
            node = node.parent
        if node and node.tag in ends:
            here = node.parent
        out, suspect = boilerplate(tag, token["attributes"], here)
        node = Node(tag, here, here.out or out, suspect)
        if not node.out:
            here.children.append(node)
            nodes.append(node)
        if tag not in VOID:
            here = node
    add(page[at:])
    return root, without_boilerplate(nodes)


def measure(nodes: list[Node]) -> None:
    """Count characters, tags and links from the leaves up, and derive every node's density."""
    for node in reversed(nodes):
        node.chars += sum(len(c.strip()) for c in node.children if isinstance(c, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        elif node.tag == "p":
            node.paragraphs, node.prose = node.paragraphs + 1, node.prose + node.chars - node.link_chars
        if node.parent:
            node.parent.chars += node.chars
            node.parent.tags += node.tags + 1
            node.parent.link_chars += node.link_chars
            node.parent.link_tags += node.link_tags
            node.parent.paragraphs += node.paragraphs
            node.parent.prose += node.prose
    page = nodes[0]
    linked_share = page.link_chars / max(page.chars, 1)
    for node in nodes:
        c, t, lc, lt = node.chars, max(node.tags, 1), node.link_chars, node.link_tags
        if c:
            base = math.log(c / max(c - lc, 1) * lc + linked_share * c + math.e)
            node.density = c / t * max(math.log(c / max(lc, 1) * t / max(lt, 1)), 0.0) / math.log(base + 1)


def article_nodes(root: Node, nodes: list[Node]) -> set[int]:
    """Identities of the topmost nodes that make up the article."""
    blocks = [n for n in nodes if n.tag not in INLINE]
    sums = dict.fromkeys(map(id, blocks), 0.0)
    for node in blocks:  # bold or linked words are part of their block, not blocks to choose from
        if id(node.parent) in sums:
            sums[id(node.parent)] += node.density
    best = max(blocks, key=lambda n: sums[id(n)])
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    # an article belongs together, however thin some of its parts are
    whole = next((n for tag in ("article", "main") for n in reversed(path) if n.tag == tag), None)
    threshold = min((n.density for n in path if n.tag not in ("html", "body")), default=0.0)

    def belongs(node: Node) -> bool:
        prose = not whole and node.prose >= PROSE * max(node.paragraphs, 1) and node.link_chars * 5 <= node.chars
        return node.density >= threshold > 0 or prose or node.tag == "h1" and node.chars > node.link_chars
    chosen = {id(whole or best)}
    for parent in path[1:]:
        chosen.update(id(c) for c in parent.children if isinstance(c, Node) and c not in path and belongs(c))
    return chosen


def main_text(page: str | None) -> str:
    """The article's blocks, joined by line breaks.  Null and empty pages give an empty text."""
    if not page:
        return ""
    root, nodes = parse(page)
    measure(nodes)
    chosen = article_nodes(root, nodes)
    lines: list[list[str]] = [[]]
    todo: list[tuple[Node | str | None, bool]] = [(root, False)]
    while todo:  # a stack instead of recursion, as pages can nest very deeply
        item, inside = todo.pop()
        if item is None:
            lines.append([])
        elif isinstance(item, str):
            if inside:
                lines[-1].append(item)
        else:
            inside = inside or id(item) in chosen
            # an empty element of the page's own, such as an icon, doesn't break a line
            block = item.tag not in INLINE and (item.chars > 0 or "-" not in item.tag)
            if item.tag == "br":
                lines[-1].append(" ")
            if block:
                lines.append([])
                todo.append((None, inside))
            todo.extend((c, inside) for c in reversed(item.children))
    texts = (" ".join("".join(line).split()) for line in lines)
    return "\n".join(t for t in texts if t)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add the main text of every whole page in ``text_col``, which is replaced; it is empty where there is none."""
    def extract(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in parts:
            yield column.map(main_text, na_action=None).astype(object)

    return pages.withColumn(text_col, F.pandas_udf(extract, "string")(F.col(html_col)))
