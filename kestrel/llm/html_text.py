"""Main text of web pages by minimum-cut labelling.

A page becomes a row of text blocks. A small linear classifier prices each block as content
or boilerplate; those prices are its edges to the two terminals. Edges between neighbouring
blocks, and between blocks that follow each other in one container, make it costly to label
them differently. The minimum cut gives the labelling of lowest total cost.

Null and empty pages give an empty text.
"""

import re
from collections import deque
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""",
    re.S)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is no text of the page, and void elements among them.
DROPPED = {"script", "style", "noscript", "template", "title", "textarea", "select", "button", "svg", "math", "iframe",
           "object", "canvas", "audio", "video"}
BLOCK_TAGS = {"address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "div", "dl", "dt",
              "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header",
              "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "tfoot",
              "thead", "tr", "ul"}
SPACING_TAGS = {"br", "td", "th"}
VOID_TAGS = {"hr", "br"}
#: Elements that end when one of the same kind begins.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr"}

ARTICLE_TAGS = {"article", "main"}
#: Boilerplate wherever it stands, and boilerplate unless an article lies further inside.
BOILERPLATE_TAGS, OUTER_TAGS = {"nav", "footer", "aside", "menu", "dialog"}, {"form", "header"}
BOILERPLATE_NAMES = {"comment", "comments", "disqus", "reply", "replies", "respond", "ad", "ads", "advert", "advertisement",
                     "sponsor", "sponsored", "promo", "cookie", "cookies", "consent", "notice", "newsletter", "related",
                     "share", "social", "breadcrumb", "breadcrumbs", "pagination", "popup", "modal"}
OUTER_NAMES = {"nav", "navigation", "navbar", "menu", "footer", "sidebar", "side", "widget", "banner", "header", "masthead",
               "login", "search", "subscribe", "toolbar", "copyright", "complementary", "contentinfo"}
#: Inside an article these are the article's own, and these only say how a page is laid out.
OWN_NAMES, LAYOUT_WORDS = {"header", "masthead", "side"}, {"with", "has", "no", "without"}
ARTICLE_NAMES = {"article", "content", "post", "entry", "story"}

#: Prices, in hundredths.
BOILERPLATE_PRICE, ARTICLE_PRICE, NAME_PRICE, LINK_PRICE, LENGTH_PRICE, BIAS = 900, 400, 150, 300, 60, -150
SAME_PARENT, NEIGHBOUR, SAME_CONTAINER = 80, 30, 40


@dataclass
class Element:
    tag: str
    parent: "Element | None"
    boilerplate: bool = False
    outer: bool = False
    #: Elements named as boilerplate: around the nearest article, and from there down to this one.
    named_around: int = 0
    named: int = 0
    #: The nearest article or main element.
    article: "Element | None" = None
    named_article: bool = False
    last_block: int = -1
    #: Characters outside links that belong to this element more than to any inside it.
    own_chars: int = 0


@dataclass
class Block:
    element: Element
    pieces: list[str] = field(default_factory=list)
    chars: int = 0
    linked: int = 0
    text: str = ""


def open_element(tag: str, attributes: str, above: Element) -> Element:
    """An element with what its tag and names, and those of the elements around it, say."""
    names = {w.lower() for m in NAMES.finditer(attributes) for w in WORDS.findall(m[1])} if tag != "body" else set()
    starts_article = tag in ARTICLE_TAGS
    if starts_article:  # its class often lists topics, such as "category-social"
        whole = {w.lower() for m in NAMES.finditer(attributes) for w in m[1].strip("\"'").split()}
        about = {"named_around": above.named_around + above.named}
    else:
        is_named = bool(names & BOILERPLATE_NAMES)
        if above.article and not names & LAYOUT_WORDS:  # an article's own menus, forms and the like
            is_named = is_named or tag == "form" or bool(names & OUTER_NAMES - OWN_NAMES)
        whole, about = set(), {"named_around": above.named_around, "named": above.named + is_named}
    element = Element(
        tag, above, **about,
        boilerplate=above.boilerplate or tag in BOILERPLATE_TAGS or bool(whole & BOILERPLATE_NAMES),
        # A form or wrapper around a whole article doesn't make it boilerplate.
        outer=not starts_article and (above.outer or not above.article and (tag in OUTER_TAGS or bool(names & OUTER_NAMES))),
        article=above.article,
        named_article=above.named_article or bool(names & ARTICLE_NAMES))
    if starts_article:
        element.article = element
    return element


def split_blocks(html: str) -> list[Block]:
    """Text blocks in page order. Character references are decoded, white space is one
    space, and blocks without text are left out."""
    root = Element("", None)
    current, links, blocks = root, 0, []
    block = Block(root)
    at = 0

    def end_block() -> None:
        nonlocal block
        if block.pieces and (text := " ".join("".join(block.pieces).split())):
            block.text = text
            blocks.append(block)
        block = Block(current)

    # No tag is complete after the last ">": an unfinished one at the end is dropped.
    tags_end = html.rfind(">") + 1
    if unfinished := re.compile("<[a-zA-Z/!?]").search(html, tags_end):
        html = html[:unfinished.start()]
    while at < len(html):
        tag = TAG.search(html, at, tags_end)
        raw = html[at:tag.start() if tag else len(html)]
        if raw:
            piece = unescape(raw)
            block.pieces.append(piece)
            block.chars += len(piece)
            block.linked += len(piece) * bool(links)
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        closing, attributes = tag[1] or tag[4], tag[3] or tag[6] or ""
        if name in DROPPED:
            if not closing and not attributes.endswith("/"):
                end = re.compile(f"</{name}[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
        elif name == "a":
            links = 0 if closing else 1
        elif name in SPACING_TAGS:
            block.pieces.append(" ")
        elif name in BLOCK_TAGS:
            if closing:
                found = current
                while found.parent and found.tag != name:
                    found = found.parent
                current = found.parent or current
            elif name not in VOID_TAGS:
                if name in SELF_CLOSING and current.tag == name:
                    current = current.parent
                current = open_element(name, attributes, current)
            end_block()
    end_block()
    return blocks


def names_around_longest(blocks: list[Block]) -> int:
    """How many elements named as boilerplate stand around the article with the most text; 0 if
    more text stands together outside articles. Such names speak of the page, not of the
    article: comments and related articles have more of them around them, or less text."""
    longest = None
    for block in blocks:
        element = block.element
        if not (element.boilerplate or element.outer or element.named):
            holder = element.article or element.parent or element
            holder.own_chars += block.chars - block.linked
            if longest is None or holder.own_chars > longest.own_chars:
                longest = holder
    return longest.named_around if longest else 0


def content_price(block: Block, names_around: int) -> int:
    """What it costs to call a block boilerplate; negative if it looks like boilerplate. Up to
    ``names_around`` elements named as boilerplate may stand around its article."""
    element = block.element
    price = BIAS - LINK_PRICE * block.linked // max(block.chars, 1)
    price += LENGTH_PRICE * min(len(block.text).bit_length(), 9)
    if element.article:
        price += ARTICLE_PRICE
    if element.named_article:
        price += NAME_PRICE
    named = element.named > 0 or element.named_around > names_around
    return price - BOILERPLATE_PRICE * (element.boilerplate or element.outer or named)


def source_side(prices: list[int], edges: dict[tuple[int, int], int]) -> list[bool]:
    """Which nodes lie on the source's side of a minimum cut. A positive price is the capacity
    from the source, a negative one that to the sink; ``edges`` go both ways. Shortest
    augmenting paths are found level by level."""
    n = len(prices)
    source, sink = n, n + 1
    capacity: list[int] = []
    target: list[int] = []
    leaving: list[list[int]] = [[] for _ in range(n + 2)]

    def connect(a: int, b: int, there: int, back: int) -> None:
        for x, y, c in ((a, b, there), (b, a, back)):
            leaving[x].append(len(target))
            target.append(y)
            capacity.append(c)

    for i, price in enumerate(prices):
        connect(*((source, i) if price > 0 else (i, sink)), abs(price), 0)
    for (a, b), c in edges.items():
        connect(a, b, c, c)
    while True:
        level = [-1] * (n + 2)
        level[source] = 0
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for e in leaving[a]:
                if capacity[e] and level[target[e]] < 0:
                    level[target[e]] = level[a] + 1
                    queue.append(target[e])
        if level[sink] < 0:
            return [x >= 0 for x in level[:n]]
        tried = [0] * (n + 2)
        path: list[int] = []
        while True:
            a = target[path[-1]] if path else source
            if a == sink:
                flow = min(capacity[e] for e in path)
                for e in path:
                    capacity[e] -= flow
                    capacity[e ^ 1] += flow
                path = path[:next(k for k, e in enumerate(path) if not capacity[e])]
            elif tried[a] < len(leaving[a]):
                e = leaving[a][tried[a]]
                if capacity[e] and level[target[e]] == level[a] + 1:
                    path.append(e)
                else:
                    tried[a] += 1
            elif path:
                path.pop()
                tried[target[path[-1]] if path else source] += 1
            else:
                break


def main_text(html: str | None) -> str:
    """The article of a page: its content blocks, one a line."""
    blocks = split_blocks(html or "")
    edges: dict[tuple[int, int], int] = {}
    for i, block in enumerate(blocks):
        if i:
            near = blocks[i - 1].element.parent is block.element.parent
            edges[i - 1, i] = SAME_PARENT if near else NEIGHBOUR
        container = block.element.parent or block.element
        if 0 <= container.last_block < i - 1:
            edges[container.last_block, i] = SAME_CONTAINER
        container.last_block = i
    names_around = names_around_longest(blocks)
    content = source_side([content_price(b, names_around) for b in blocks], edges)
    return "\n".join(b.text for b, kept in zip(blocks, content) if kept)


def main_text_column(html: Column) -> Column:
    """The main text of each page."""

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array((main_text(p.as_py()) for p in pages), pa.string())

    return extract.asNondeterministic()(html)  # else Spark may run it once per use
