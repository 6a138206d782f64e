"""Main text of web pages: paragraphs score their ancestors, and the best container is kept."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.text import whole_text
from ledgerlens.sources.tables import read_table

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small "
             "span strike strong sub sup time tt u var wbr".split())
SPACES = {"br", "img", "input", "hr"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
NEVER_TEXT = set("head title script style noscript template nav footer aside button select textarea iframe object "
                 "svg math dialog menu canvas audio video".split())
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "alertdialog", "menu"}
# Words that mark a part beside the main text wherever they stand in a class or id.
OUTSIDE = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|sponsor\w*|cookies?|gdpr|newsletter|signup|nav|navbar|navigation|breadcrumbs?|sidebar|footer|"
    r"masthead|disqus|popup|modal|toolbar|pagination|pager|skip-link)(?![a-z])")
# Words that do so only if all others of the name are about layout: "share-buttons", but not "share-price".
TOPICS = re.compile(
    r"promo\w*|banner|consent|notices?|subscri\w+|login|menu|comments?|replies|respond|share|sharing|social|related|recommend\w*|overlay|widget")
LAYOUT = re.compile(
    r"articles?|area|bar|block|body|bottom|box|buttons?|cards?|col\w*|contain\w*|form|group|head\w*|icons?|inner|items?|large|left|links?|"
    r"list|main|media|mini|more|outer|page|panel|posts?|right|row|section|site|small|stories|text|threads?|title|tools?|top|users?|wrap\w*|"
    r"[a-z]{0,2}\d*")
PAGE_PARTS = {"html", "body", "main", "article"}
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
             "option": {"option"}}
ENDS_PARAGRAPH = set("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
                     "main nav ol p pre section table ul".split())
SCOPES = {"ul", "ol", "dl", "table", "article", "section", "div", "body"}

LINK_LIMIT = 0.5
SIBLING_SHARE = 0.1
OUTSIDE_SHARE = 0.5
# The share of an element's score that the one around it gets.
PASSED_ON = 0.5
PARAGRAPHS = {"p", "pre", "blockquote", "h1", "h2", "h3", "h4"}


def _beside(name: str) -> bool:
    """Whether a class or id speaks for a part beside the main text."""
    words = re.split("[-_]+", name)
    return bool(OUTSIDE.search(name)) or any(map(TOPICS.fullmatch, words)) and all(TOPICS.fullmatch(w) or LAYOUT.fullmatch(w) for w in words)


class Node:
    """An element: its name, the element around it, whether it can hold main text, and its score.

    ``outside`` tells whether its names speak for a part beside the main text, and ``marked`` tells whether it is, or lies in, an ``article`` or ``main`` element.
    ``points``, ``letters`` and ``linked`` are sums over all text inside it.
    """

    __slots__ = ("name", "parent", "kept", "outside", "marked", "score", "points", "letters", "linked")

    def __init__(self, name: str, parent: Node | None, kept: bool, outside: bool = False):
        self.name, self.parent, self.kept, self.outside = name, parent, kept, outside
        self.marked = name in ("article", "main") or parent is not None and parent.marked
        self.score, self.points, self.letters, self.linked = 0.0, 0.0, 0, 0

    def ancestors(self) -> Iterator[Node]:
        node = self
        while node is not None:
            yield node
            node = node.parent


Block = tuple[Node, str, int]


class Page(HTMLParser):
    """Collects the elements of a page, outer ones first, and its blocks as (element, text, letters inside links)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.node = self.root = Node("", None, True)
        self.nodes = [self.root]
        self.open: Counter[str] = Counter()
        self.blocks: list[Block] = []
        self.pieces: list[str] = []
        self.links = self.linked = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append((self.node, text, min(self.linked, len(text))))
        self.pieces, self.linked, self.links = [], 0, 0

    def _close(self, names: set[str], within: set[str]) -> None:
        """Close the nearest open element of these names, unless one of ``within`` is nearer."""
        if not any(self.open[name] for name in names):
            return
        node = self.node
        while node.parent is not None and node.name not in names:
            if node.name in within:
                return
            node = node.parent
        if node.parent is not None:
            self._end_block()
            while self.node is not node.parent:
                self.open[self.node.name] -= 1
                self.node = self.node.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.links += tag == "a"
            return
        if tag in SPACES:
            self.pieces.append(" ")
            return
        if tag in EMPTY:
            return
        self._end_block()
        if tag in ENDS_PARAGRAPH:
            self._close({"p"}, SCOPES)
        if tag in CLOSED_BY:
            self._close(CLOSED_BY[tag], SCOPES - {"div", "section"})
        named = dict(attrs)
        self.node = Node(tag, self.node, self.node.kept and self._may_hold_text(tag, named), self._seems_outside(tag, named))
        self.nodes.append(self.node)
        self.open[tag] += 1

    def _may_hold_text(self, tag: str, attrs: dict[str, str | None]) -> bool:
        inside = self.node.marked
        if tag in NEVER_TEXT or tag == "header" and not inside:
            return False
        if "hidden" in attrs or attrs.get("aria-hidden") == "true" or (attrs.get("role") or "").lower() in ROLES:
            return False
        return not re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", attrs.get("style") or "")

    def _seems_outside(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag == "form" or (attrs.get("role") or "").lower() == "form":
            return True
        names = re.sub(r"([a-z])([A-Z])", r"\1-\2", f"{attrs.get('class') or ''} {attrs.get('id') or ''}").lower().split()
        outside = any(_beside(n) and not n.startswith(("has-", "with-", "no-")) for n in names)
        return outside and (tag not in PAGE_PARTS or tag == "article" and self.node.marked)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
        elif tag == "br":
            self.pieces.append(" ")
        elif tag not in EMPTY:
            self._close({tag}, PAGE_PARTS - {tag} if tag in ("p", "li") else set())

    def handle_data(self, data: str) -> None:
        if self.node.kept:
            self.pieces.append(data)
            self.linked += len(data) if self.links else 0

    def close(self) -> None:
        if self.rawdata.startswith("<!--"):
            self.rawdata = ""
        super().close()
        self._end_block()


def complete_part(html: str) -> str:
    """The page without a tag that its end cuts off."""
    tag = html.rfind("<")
    return html[:tag] if tag >= 0 and html.find(">", tag) < 0 and re.match(r"[A-Za-z/!?]|$", html[tag + 1:tag + 2]) else html


def _points(text: str, linked: int) -> float:
    """A block's points for length and commas, less the more it links."""
    return (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked / len(text))


def _score(nodes: list[Node], blocks: list[Block]) -> None:
    """Give each block's points to the element that holds it, and pass them outwards, less at every step."""
    for node in nodes:
        node.score, node.points, node.letters, node.linked = 0.0, 0.0, 0, 0
    for node, text, linked in blocks:
        points = _points(text, linked)
        holder = node.parent if node.name in ("p", "pre", "blockquote", "td", "li") and node.parent else node
        holder.score += points
        node.points += points
        node.letters += len(text)
        node.linked += linked
    for node in reversed(nodes[1:]):
        around = node.parent
        around.score += PASSED_ON * node.score
        around.points += node.points
        around.letters += node.letters
        around.linked += node.linked
    for node in nodes:
        node.score *= OUTSIDE_SHARE if node.outside else 1


def _within(nodes: list[Node], tops: set[Node]) -> set[Node]:
    """The given elements and all inside them."""
    found: set[Node] = set()
    for node in nodes:
        if node in tops or node.parent in found:
            found.add(node)
    return found


def _inside(nodes: list[Node], blocks: list[Block]) -> list[Block]:
    """The blocks without those in parts that seem outside the main text.

    A part stays if it holds an ``article`` or ``main`` element with a tenth of the
    points of the best one or, on pages without such elements, most of all points.
    """
    if not any(n.outside for n in nodes):
        return blocks
    _score(nodes, blocks)
    parts = [n for n in nodes if n.name in ("article", "main") and not n.outside and n.letters]
    saved: set[Node] = set()
    if parts:
        most = max(n.points for n in parts)
        for around in (n.parent for n in parts if n.points >= SIBLING_SHARE * most):
            while around is not None and around not in saved:
                saved.add(around)
                around = around.parent
    else:
        saved = {n for n in nodes if n.points > nodes[0].points / 2}
    dropped = _within(nodes, {n for n in nodes if n.outside and n not in saved})
    return [b for b in blocks if b[0] not in dropped]


def _good(part: Node, best: Node) -> bool:
    """Whether a part beside the best container belongs to the main text too."""
    return part.linked <= LINK_LIMIT * part.letters and (part.score >= SIBLING_SHARE * best.score or part.name in PARAGRAPHS)


def _shared_by(best: Node, parts: dict[Node, list[Node]]) -> set[Node]:
    """The elements around the best container over which the main text is spread.

    They reach outwards until one holds other parts of which none is good.
    """
    around: set[Node] = set()
    node = best
    while node.parent is not None and node.name not in PAGE_PARTS:
        others = [n for n in parts[node.parent] if n is not node]
        if others and not any(_good(n, best) for n in others):
            break
        node = node.parent
        around.add(node)
    return around


def main_text(html: str) -> str:
    """The article's text, its blocks joined by one space; empty if the page has none.

    Menus, headers and footers of the page, sidebars, notices, adverts, forms,
    comments and hidden parts are left out by their element, role or class,
    unless a class or form encloses the main text itself. Of the rest, the
    container with the highest score is kept, or the whole ``article`` or ``main``
    element that it lies in. What stands beside it is kept too, for an article
    anywhere in its ``main`` element and for other containers in all elements over
    which the text is spread, if it scores a tenth of it or is a plain paragraph or
    heading, unless it consists mostly of links.
    """
    page = Page()
    page.feed(complete_part(html))
    page.close()
    nodes, blocks = page.nodes, _inside(page.nodes, page.blocks)
    if not blocks:
        return ""
    _score(nodes, blocks)
    holders = [n for n in nodes if n.letters]
    parts: dict[Node, list[Node]] = defaultdict(list)
    for node in holders[1:]:
        parts[node.parent].append(node)
    best = max(reversed(holders), key=lambda n: n.score)
    marked = [n for n in best.ancestors() if n.name in ("article", "main")]
    articles = [n for n in marked if n.name == "article"]
    chosen = (articles or marked or [best])[-1]
    if articles:
        above = list(chosen.parent.ancestors())
        mains = [i for i, n in enumerate(above) if n.name == "main"]
        around = set(above[:mains[0] + 1] if mains else above[:1])
    else:
        around = set() if marked else _shared_by(best, parts)
    kept = _within(nodes, {chosen} | {n for a in around for n in parts[a] if n not in around and _good(n, best)})
    return " ".join(text for node, text, linked in blocks if node in kept or node in around and linked <= LINK_LIMIT * len(text))


def extract_main_text(html: Column | str) -> Column:
    """The main text of a page; null counts as an empty page."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text).astype(object)

    return extract(whole_text(html))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = read_table(spark, folder, "pages").select("page_id", "url", extract_main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
