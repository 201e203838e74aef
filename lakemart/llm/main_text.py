"""Main text of web pages, found by composite text density."""

from __future__ import annotations

import re
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.texts import ship_code

# Comments, declarations, tags with their attributes, or a stray "<" (group 1 is empty for all but tags).
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?[A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S)
LABELS = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr".split())
# Elements that never hold the article, and words in classes and ids of those that seldom do.
AROUND = set("nav footer aside button select dialog menu head".split())
AROUND_LABELS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "complementary contentinfo cookie cookies disqus footer form login menu menubar nav navbar "
    "navigation newsletter notice notices popup promo promoted related search share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split())
# Of these, words that also name parts of articles when joined to others ("related-work").
DOUBTFUL_LABELS = set(
    "complementary form notice notices related search share sharing social widget".split())
TEXT_ELEMENTS = set("p h1 h2 h3 h4 h5 h6 li dt dd td th blockquote pre figcaption".split())
# How many times denser than the rest of the page a labelled element has to be to hold the article.
CLEARLY = 2
# A start tag that ends an open element, and the elements that keep it open.
CLOSES = {
    **dict.fromkeys(
        "address article aside blockquote center details dialog div dl fieldset figcaption figure "
        "footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split(), {"p"}),
    "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
    "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"},
}
BARRIERS = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}}


class Node:
    """An element: its children and texts in order, and counts over its subtree."""

    __slots__ = ("tag", "parent", "content", "chars", "tags", "link_chars", "density", "children_density",
                 "around", "doubtful")

    def __init__(self, tag: str, parent: Node | None, around: bool = False, doubtful: bool = False) -> None:
        self.tag, self.parent, self.content = tag, parent, []
        self.around, self.doubtful = around, doubtful
        self.clear()

    def clear(self) -> None:
        self.chars = self.link_chars = self.tags = 0
        self.density = self.children_density = 0.0


def _may_be_around(tag: str, attributes: str) -> tuple[bool, bool]:
    """Whether an element is a form or labelled as something other than the article, and
    whether that is in doubt, as its label only contains such a word."""
    if tag == "form":
        return True, False
    if tag in ("html", "body", "article", "main") or "=" not in attributes:
        return False, False
    labels = " ".join("".join(x) for x in LABELS.findall(attributes)).lower()
    if not AROUND_LABELS.isdisjoint(labels.split()):
        return True, False
    words = AROUND_LABELS.intersection(re.split(r"[^a-z]+", labels))
    doubtful = bool(words) and words <= DOUBTFUL_LABELS
    return bool(words) and not (doubtful and tag in TEXT_ELEMENTS), doubtful


def parse(html: str) -> list[Node]:
    """All nodes in document order, the root first, without elements that never hold articles.

    End tags that nothing opened are ignored. Elements left open end with their
    parent, and paragraphs, list items and table cells where the next one begins.
    """
    root = Node("", None)
    nodes, at, node = [root], 0, root
    skipped: list[str] = []
    end = len(html)
    while at < end:
        found = MARKUP.search(html, at)
        text = html[at : found.start() if found else end]
        if text and not skipped:
            node.content.append(unescape(text) if "&" in text else text)
        if not found:
            break
        at = found.end()
        if not found[1]:
            continue
        tag, attributes = found[1].lower(), found[2]
        if tag[0] == "/":
            tag = tag[1:]
            if skipped:
                if tag in skipped:
                    del skipped[len(skipped) - 1 - skipped[::-1].index(tag) :]
                continue
            above = node
            while above.parent and above.tag != tag:
                above = above.parent
            node = above.parent or node
            continue
        if tag in RAW:
            close = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
            at = close.end() if close else end
            continue
        if skipped:
            if tag not in VOID:
                skipped.append(tag)
            continue
        if tag in CLOSES:
            above, ended = node, None
            barriers = BARRIERS.get(tag, ())
            while above.parent and above.tag not in barriers and (
                    above.tag in INLINE or above.tag in CLOSES[tag] or tag in BARRIERS):
                ended = above if above.tag in CLOSES[tag] else ended
                above = above.parent
            node = ended.parent if ended else node
        open_tags, above = set(), node
        while tag == "header" and above.parent:
            open_tags.add(above.tag)
            above = above.parent
        if tag in AROUND or tag == "header" and not open_tags & {"article", "main"}:
            skipped.append(tag)
            continue
        child = Node(tag, node, *(_may_be_around(tag, attributes) if tag not in VOID else ()))
        node.content.append(child)
        nodes.append(child)
        if tag not in VOID and not attributes.endswith("/"):
            node = child
    return nodes


def _measure(nodes: list[Node]) -> None:
    """Characters for each tag in every subtree, less those in links; sums over children."""
    for node in reversed(nodes):
        node.chars += sum(len(x.strip()) for x in node.content if isinstance(x, str))
        if node.tag == "a":
            node.link_chars = node.chars
        node.density = (node.chars - node.link_chars) / (node.tags or 1)
        if node.parent:
            above = node.parent
            above.chars += node.chars
            above.link_chars += node.link_chars
            above.tags += node.tags + 1
            above.children_density += 0 if node.around else node.density


def _without_surroundings(nodes: list[Node]) -> list[Node]:
    """The nodes less the forms and labelled elements that do not hold the densest text.

    Such an element holds the article only if its own text is clearly denser than
    that outside: long comments do not replace the article above them.
    """
    if not any(x.around for x in nodes):
        return nodes
    _measure(nodes)
    for x in nodes:
        # Running text speaks for the article, links and scraps for its surroundings.
        if x.doubtful and CLEARLY * x.density >= nodes[0].density and CLEARLY * x.link_chars < x.chars:
            x.around = False
    for x in nodes:
        x.clear()
    _measure(nodes)
    region: dict[Node, Node] = {}
    densest: dict[Node, float] = {}
    for x in nodes:
        region[x] = top = x if x.around or not x.parent else region[x.parent]
        densest[top] = max(densest.get(top, 0.0), x.children_density)
    holder = max(densest, key=lambda x: densest[x] if x.around else CLEARLY * densest[x])
    holding = set()
    while holder:
        holding.add(holder)
        holder = holder.parent
    left: dict[Node, None] = {}
    for x in nodes:
        if (not x.parent or x.parent in left) and (not x.around or x in holding):
            left[x] = None
    for x in left:
        x.content = [y for y in x.content if isinstance(y, str) or y in left]
        x.around = False
        x.clear()
    return list(left)


def _article(nodes: list[Node]) -> Node:
    """The subtree of the page's main text.

    The node whose children have the greatest sum of densities lies in the article.
    The path from the body down to it gives the threshold: the article begins at the
    highest node on that path that is denser than the body as a whole. Its siblings of
    like density are further parts of the same article.
    """
    body = next((x for x in nodes if x.tag == "body"), nodes[0])
    best = max(nodes, key=lambda x: x.children_density)
    path = [best]
    while path[-1].parent and path[-1] is not body:
        path.append(path[-1].parent)
    inside = [x for x in reversed(path) if x is not path[-1] and x.density > path[-1].density]
    if not inside or inside[0].tag in INLINE | {"p"}:
        return path[-1]
    top = inside[0]
    article = Node("div", None)
    article.content = [x for x in top.parent.content if x is top or isinstance(x, Node) and (
        x.tag not in INLINE and CLEARLY * x.density >= top.density and CLEARLY * x.link_chars < x.chars)]
    return article


def main_text(html: str | None) -> str:
    """The article of a page: a line for each of its blocks, in page order."""
    if not html:
        return ""
    nodes = _without_surroundings(parse(html))
    _measure(nodes)
    lines: list[str] = []
    words: list[str] = []

    def close() -> None:
        if line := " ".join("".join(words).split()):
            lines.append(line)
        words.clear()

    stack = [iter([_article(nodes)])]
    blocks = [False]
    while stack:
        x = next(stack[-1], None)
        if x is None:
            stack.pop()
            if blocks.pop():
                close()
        elif isinstance(x, str):
            words.append(x)
        elif x.tag in ("br", "wbr"):
            words.append(" " if x.tag == "br" else "")
        else:
            block = x.tag not in INLINE
            if block:
                close()
            stack.append(iter(x.content))
            blocks.append(block)
    close()
    return "\n".join(lines)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text``, the article of each page, and ``n_chars``, its length.

    Every element is rated by its characters for each tag, without those in links.
    Menus, footers, adverts and the like are dense in links and tags; they are also
    left out by their element names, and by their labels unless these hold the densest text. The subtree whose children have the
    highest sum of densities leads to the article.

    All of the article is returned, one line for each block, with character
    references decoded and runs of white space as one space. Null and empty pages,
    and pages without text, have an empty text. Other columns pass through, without
    the html; input columns named ``text`` or ``n_chars`` are replaced.
    """
    own = [c for c in pages.columns if c.lower() not in (html.lower(), "text", "n_chars")]

    def texts(column: pd.Series) -> pd.Series:
        return column.map(main_text)

    extract = F.pandas_udf(texts, "string")
    ship_code(pages.sparkSession)
    return pages.select(*(pages[f"`{c}`"] for c in own), extract(
        F.coalesce(F.col(html).cast("string"), F.lit(""))).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
