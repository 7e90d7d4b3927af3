"""Main text of web pages by composite text density.

Every element gets a density: its characters per tag, lowered when much of the
text stands in links. An element whose children are dense, such as the body of
an article, has the largest sum of child densities and is taken as the content. Lists
of links within it are far less dense than its text, which tells menus apart.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td"
    " tfoot th thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that never hold article text.
DROPPED = frozenset(
    "annotation annotation-xml aside audio button canvas datalist dialog footer form head iframe input label map menu"
    " nav noscript object script select style svg template textarea title video".split()
)
# Elements that can be a menu without saying so, if they hold this many links or more.
LISTS = frozenset("center div dl ol section table ul".split())
MENU_LINKS = 3
# Browsers nest elements no deeper than this; further ones become siblings.
DEEPEST = 512
# Words in a class, id or role that mark page furniture.
WORDS = (
    r"(?:ad|ads|advert|adverts|advertisement|alert|banner|breadcrumbs?|comments?|complementary|consent"
    r"|contentinfo|cookies?|disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination"
    r"|popup|promo|promoted|related|replies|search|share|sharing|sidebar|signup|skip|social|sponsor|sponsored"
    r"|subscribe|toolbar|widget)"
)
FURNITURE = re.compile(rf"(?:^|[\s_-]){WORDS}(?:$|[\s_-])", re.IGNORECASE)
# Words that only say which or what kind of box it is, as in "related-posts" or "site-footer".
BESIDE = (
    r"(?:area|articles?|bar|block|bottom|box|buttons?|container|form|gdpr|global|icons?|inner|items?|left|links?|list|main"
    r"|page|panel|posts?|primary|right|secondary|section|site|top|wrap|wrapper|\d+)"
)
# A single class, id or role that names furniture as a whole, unlike "related-work".
ONLY_FURNITURE = re.compile(rf"(?:{BESIDE}[_-]+)*{WORDS}(?:[_-]+(?:{WORDS}|{BESIDE}))*", re.IGNORECASE)
# A start tag that ends open elements of these kinds, up to the nearest boundary.
IMPLIED_ENDS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "tr": ("tr", "td", "th"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "option": ("option",),
}
BOUNDARIES = frozenset("table ul ol dl article section main body div".split())


class Element:
    __slots__ = (
        "tag", "parent", "depth", "in_article", "dropped", "parts", "chars", "tags", "link_chars", "link_tags", "density", "total"
    )

    def __init__(self, tag: str, parent: Element | None, dropped: bool):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.depth = parent.depth + 1 if parent else 0
        self.in_article = tag == "article" or parent is not None and parent.in_article
        self.parts: list[Element | str] = []
        self.chars = self.link_chars = self.link_tags = 0
        self.tags, self.density, self.total = 1, 0.0, 0.0


def is_furniture(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    """Whether the class, id or role of an element marks it as page furniture.

    An id is often made from a title, so it counts only as a whole, and never for a
    heading. Within an article this holds for classes too.
    """
    for name, value in attrs:
        if not value or name not in ("class", "id", "role") or name == "id" and tag in HEADINGS:
            continue
        if name == "class" and not in_article:
            if FURNITURE.search(value):
                return True
        elif any(ONLY_FURNITURE.fullmatch(mark) for mark in value.split()):
            return True
    return False


class PageTree(HTMLParser):
    """Builds the element tree of a page, closing unclosed elements as browsers do."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.here = Element("html", None, False)
        self.elements = [self.here]

    def close_up_to(self, tags: tuple[str, ...], boundaries: frozenset[str]) -> None:
        found, at = None, self.here
        while at.parent is not None and at.tag not in boundaries - set(tags):
            if at.tag in tags:
                found = at
            at = at.parent
        if found is not None:
            self.here = found.parent

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body") and any(e.tag == tag for e in self.elements[1:3]):
            return
        if tag in BLOCKS:
            self.close_up_to(("p",), BLOCKS)
        if tag in IMPLIED_ENDS:
            self.close_up_to(IMPLIED_ENDS[tag], BOUNDARIES)
        in_article = self.here.in_article
        dropped = self.here.dropped or tag in DROPPED or tag == "header" and not in_article
        if not dropped and tag not in ("html", "body", "article", "main") and attrs:
            dropped = is_furniture(tag, attrs, in_article)
        if self.here.depth >= DEEPEST:
            self.here = self.here.parent
        element = Element(tag, self.here, dropped)
        self.here.parts.append(element)
        self.elements.append(element)
        if tag not in VOID:
            self.here = element

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.here.tag == tag:
            self.here = self.here.parent

    def handle_endtag(self, tag):
        at = self.here
        while at.parent is not None and at.tag != tag:
            at = at.parent
        if at.parent is not None:
            self.here = at.parent

    def handle_data(self, data):
        if not self.here.dropped:
            self.here.parts.append(data)


def measure(elements: list[Element], body: Element) -> None:
    """Fill in the density of every element and the sum over its children.

    Children come after their parents in ``elements``, so one backward pass adds
    the counts up.
    """
    for e in reversed(elements):
        if e.dropped:
            continue
        e.chars += sum(len("".join(p.split())) for p in e.parts if isinstance(p, str))
        if e.tag == "a":
            e.link_chars, e.link_tags = e.chars, e.link_tags + 1
        if e.parent is not None:
            up = e.parent
            up.chars += e.chars
            up.tags += e.tags
            up.link_chars += e.link_chars
            up.link_tags += e.link_tags
    page_links = body.link_chars / max(body.chars, 1)
    for e in elements:
        if e.dropped or not e.chars:
            continue
        plain = max(e.chars - e.link_chars, 1)
        base = math.log(e.chars / plain * e.link_chars + page_links * e.chars + math.e)
        ratio = e.chars / max(e.link_chars, 1) * e.tags / max(e.link_tags, 1)
        e.density = e.chars / e.tags * math.log(max(ratio, 1.0)) / max(math.log(base), 1.0)
        if e.parent is not None:
            e.parent.total += e.density


def mostly_links(part: Element | str) -> bool:
    return isinstance(part, Element) and not part.dropped and 2 * part.link_chars > part.chars


def drop_menus(elements: list[Element], threshold: float) -> None:
    """Drop the lists of links that are less dense than the threshold."""
    for e in elements:
        if e.tag in LISTS and e.link_tags >= MENU_LINKS and e.density < threshold and mostly_links(e):
            e.dropped = True


def article_parts(up: Element, at: Element, threshold: float) -> list[Element | str]:
    """The parts of ``up`` that belong to the text in its part ``at``.

    These are all dense parts and what stands between them, except lists of links,
    and the headings that lead to the first one.
    """
    parts = up.parts
    dense = [
        i for i, p in enumerate(parts) if p is at or isinstance(p, Element) and not p.dropped and p.density >= threshold
    ]
    first = dense[0]
    for i in range(first - 1, -1, -1):
        if mostly_links(parts[i]):
            break
        if isinstance(parts[i], Element) and parts[i].tag in HEADINGS:
            first = i
    return [p for i, p in enumerate(parts[first : dense[-1] + 1], first) if i in dense or not mostly_links(p)]


def content_roots(elements: list[Element], body: Element) -> list[Element]:
    """The subtrees that hold the main text, in page order.

    The lowest density between the body and the element with the largest sum is
    the threshold: the topmost elements that reach it each give their own
    largest-sum subtree, with the dense parts and headings beside it. A subtree
    within an article element stands for the whole article, so that its heading
    and short paragraphs stay; beside an article only other articles count.
    """
    best = max((e for e in elements if not e.dropped), key=lambda e: e.total)
    if best is body or not best.total:  # the page has no parts, or its parts stand directly in the body
        drop_menus([e for e in elements if e is not body], body.density)
        return [body]
    threshold, at = best.density, best
    while at is not None and at is not body:
        threshold, at = min(threshold, at.density), at.parent
    drop_menus(elements, threshold)
    top: dict[int, Element] = {}  # by element: the topmost dense element above it
    largest: dict[int, Element] = {}
    for e in elements:
        if e.dropped or not e.chars:
            continue
        owner = top.get(id(e.parent)) or (e if e is not body and e.parent is not None and e.density >= threshold else None)
        if owner is not None:
            top[id(e)] = owner
            if id(owner) not in largest or e.total > largest[id(owner)].total:
                largest[id(owner)] = e
    roots: dict[int, Element] = {}
    for owner, e in ((top[id(e)], e) for e in largest.values()):
        at, article = e, None
        while at is not None:
            article = at if at.tag == "article" else article
            at = at.parent
        at = article or e
        below = at
        while below is not None and below is not owner:
            below = below.parent
        if below is None:  # the article holds the whole dense element
            roots[id(at)] = at
            continue
        while at is not owner:
            up = at.parent
            if article is None:
                up.parts = article_parts(up, at, threshold)
            else:
                up.parts = [
                    p for p in up.parts
                    if p is at or isinstance(p, Element) and p.tag == "article" and not p.dropped and p.density >= threshold
                ]
            at = up
        if article is None and owner.parent is not None:
            for part in article_parts(owner.parent, owner, math.inf):
                if isinstance(part, Element) and part.tag in HEADINGS:
                    roots[id(part)] = part
        roots[id(owner)] = owner
    return list(roots.values())


def text_blocks(root: Element) -> Iterator[str]:
    """The text of a subtree, one string per block, white space collapsed."""
    held: list[str] = []
    todo: list[Element | str | None] = [root]  # None: the end of a block
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            held.append(part)
            continue
        if part is None or part.tag in BLOCKS:
            if line := " ".join("".join(held).split()):
                yield line
            held = []
        if part is None or part.dropped:
            continue
        if part.tag == "br":
            held.append(" ")
        if part.tag in BLOCKS:
            todo.append(None)
        todo.extend(reversed(part.parts))
    if line := " ".join("".join(held).split()):
        yield line


def main_text(html: str | None) -> str:
    """The main text of one page: its blocks joined by line feeds, empty if there is none."""
    if not html:
        return ""
    tree = PageTree()
    tree.feed(html)
    tree.close()
    body = next((e for e in tree.elements if e.tag == "body"), tree.elements[0])
    measure(tree.elements, body)
    if not body.chars:
        return ""
    return "\n".join(line for root in content_roots(tree.elements, body) for line in text_blocks(root))


def extract_main_text(pages: DataFrame, html: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep`` of every page, its main text and that text's length in code points.

    A null or empty page, or one without article text, gives an empty text.
    Repeated rows give repeated results; other columns are left out.
    """
    schema = ", ".join(f"`{c}` {t}" for c, t in pages.select(*keep).dtypes)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page) for page in batch.pop("_html")]
            yield batch.assign(text=texts, n_chars=[len(t) for t in texts])

    rows = pages.select(*keep, pages[html].alias("_html"))
    return rows.mapInPandas(extract, f"{schema}, text string, n_chars bigint")
