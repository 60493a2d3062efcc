"""Main text of web pages by composite text density.

Every node of the page's tree gets a density: its characters per tag, lowered where much of the
text is links. The node whose children's densities have the largest sum is the centre of the article.
Inside it, and inside an article or main element around it, everything stays. Beside such an element its
neighbours stay unless they are mostly links, and what stands further out if it is as dense as the path to
the centre. On pages without one the body stays, but outside the centre neither blocks that are mostly links nor
boxes with far less text per tag than the path to the centre has, such as side columns and closing lines. Elements
that are never article text (menus, forms, scripts, adverts, comments and the like) are left out first;
a form, or an element only marked as such content by its names, stays where it holds the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kibble.sources.tables import read_table

#: Elements whose content is never part of an article.
LEFT_OUT = frozenset("head title script style noscript template nav aside footer button select textarea dialog menu iframe object svg canvas audio video".split())
#: Names in class, id or role that mark such content in other elements, alone or with a word for its place or shape.
MARKED = re.compile(
    r"(?:(?:site|page|main|post|top|bottom)[_-])?(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer"
    r"|site-header|masthead|comments?|disqus|repl(?:y|ies)|share|sharing|social|related|newsletter|subscribe|popup|modal|complementary|contentinfo)"
    r"(?:[_-](?:\d+|ads?|banner|bar|block|box|buttons?|container|form|icons?|links?|list|menu|notice|posts?|articles?|section|signup|slot|thread|unit|widget|wrap|wrapper|area))*",
    re.IGNORECASE,
)
COMMENTS = re.compile(r"(?:(?:page|post)[_-])?(?:comments?|disqus|repl(?:y|ies))(?:[_-](?:\d+|area|block|body|box|container|form|list|section|thread|wrap|wrapper))*", re.IGNORECASE)
#: Elements that begin and end a block of text, those without content, and those that an element of the same group ends.
BLOCKS = frozenset(
    "html body main article section header footer aside nav div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th"
    " blockquote pre figure figcaption address details summary hr form fieldset legend hgroup center".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
HEADLINES = frozenset("h1 h2 h3 h4 h5 h6".split())
HOLDERS = frozenset("ul ol dl table body article section div".split())
#: Elements that may be a box beside the article, and the part of the path's lowest density that such a box needs to stay.
BOXES = frozenset("div section ul ol dl table center details".split())
SPARSE = 0.5


class _Tree(HTMLParser):
    """Nodes in page order with their own characters, and the text pieces of each; -1 stands for no node."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tag, self.parent, self.out = ["#page"], [-1], [False]
        self.chars, self.link_chars = [0], [0]
        #: Nodes that are left out unless they hold the article, and those of them that are comments.
        self.marked: set[int] = set()
        self.comments: set[int] = set()
        self.open = [0]
        #: How many open elements have each name, so that ends of elements that aren't open cost no search.
        self.names = Counter(self.tag)
        self.pieces: list[tuple[int, str]] = []
        self.links = 0

    def _close(self, depth: int) -> None:
        for node in self.open[depth:]:
            self.links -= self.tag[node] == "a"
            self.names[self.tag[node]] -= 1
        del self.open[depth:]

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.pieces.append((-1, ""))
            ends = SIBLINGS.get(tag, set()) | {"p"}
            for depth in range(len(self.open) - 1, 0, -1) if any(self.names[e] for e in ends) else ():
                name = self.tag[self.open[depth]]
                if name in ends:
                    self._close(depth)
                    break
                if name in HOLDERS:
                    break
        if tag in EMPTY:
            if tag == "br":
                self.pieces.append((self.open[-1], " "))
            return
        above = self.open[-1]
        out = self.out[above] or tag in LEFT_OUT
        if not out and tag == "header":
            out = not self.names["article"] and not self.names["main"]
        if not out and tag == "form":
            self.marked.add(len(self.tag))
        if not out and attributes and tag not in ("html", "body", "main"):
            values = dict(attributes)
            out = "hidden" in values
            names = " ".join(values.get(k) or "" for k in ("class", "id", "role")).split()
            if any(map(COMMENTS.fullmatch, names)):
                self.comments.add(len(self.tag))
            elif tag != "article" and any(map(MARKED.fullmatch, names)):
                self.marked.add(len(self.tag))
        self.open.append(len(self.tag))
        self.names[tag] += 1
        self.tag.append(tag)
        self.parent.append(above)
        self.out.append(out)
        self.chars.append(0)
        self.link_chars.append(0)
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.pieces.append((-1, ""))
        for depth in range(len(self.open) - 1, 0, -1) if self.names[tag] else ():
            if self.tag[self.open[depth]] == tag:
                self._close(depth)
                return

    def handle_data(self, data: str) -> None:
        node = self.open[-1]
        if not self.out[node]:
            self.pieces.append((node, data))
            size = len(data.strip())
            self.chars[node] += size
            self.link_chars[node] += size if self.links else 0


def _leave_out_marked(tree: _Tree) -> None:
    """Leave out comments and marked elements, but none that holds the article.

    That is the article or main element with the most text outside links. A marked element also
    stays if it has most of such text on the page; comments don't, as they often outweigh the article.
    """
    if not tree.marked and not tree.comments:
        return

    def sizes() -> list[int]:
        total = [c - linked for c, linked in zip(tree.chars, tree.link_chars)]
        for node in range(len(total) - 1, 0, -1):
            if not tree.out[node]:
                total[tree.parent[node]] += total[node]
        return total

    size = sizes()
    articles = [n for n, tag in enumerate(tree.tag) if tag in ("article", "main") and not tree.out[n] and n not in tree.comments]
    above, holders = max(articles, key=lambda n: (size[n], -n), default=-1), set()
    while above >= 0:
        holders.add(above)
        above = tree.parent[above]
    for node in tree.comments - holders:
        tree.out[node] = True
    size = sizes()
    for node in tree.marked - holders:
        tree.out[node] = tree.out[node] or 2 * size[node] <= size[0]
    for node in range(1, len(size)):
        tree.out[node] = tree.out[node] or tree.out[tree.parent[node]]


def _densities(tree: _Tree) -> tuple[list[float], list[float], list[bool]]:
    """Composite density of each node, the sum of its children's densities, and whether it is mostly links."""
    count = len(tree.tag)
    chars, link_chars = tree.chars.copy(), tree.link_chars.copy()
    tags, link_tags = [1] * count, [int(t == "a") for t in tree.tag]
    for node in range(count - 1, 0, -1):
        if not tree.out[node]:
            above = tree.parent[node]
            for totals in (chars, link_chars, tags, link_tags):
                totals[above] += totals[node]
    density, sums = [0.0] * count, [0.0] * count
    share = link_chars[0] / max(1, chars[0])
    for node in range(count - 1, -1, -1):
        if tree.out[node] or not chars[node]:
            continue
        size, linked = chars[node], link_chars[node]
        base = log(size / max(1, size - linked) * linked + share * size + e)
        penalty = log(max(1.0, size / max(1, linked) * tags[node] / max(1, link_tags[node])) + 1e-9) / max(1e-9, log(max(base, 1.0 + 1e-9)) or 1.0) if linked else 1.0
        density[node] = size / tags[node] * min(1.0, max(0.0, penalty))
        if node:
            sums[tree.parent[node]] += density[node]
    return density, sums, [2 * linked > size for linked, size in zip(link_chars, chars)]


def _around_article(tree: _Tree, density: list[float], links: list[bool], path: list[int], whole: int) -> list[bool]:
    """Nodes to keep where the element ``whole`` is the article; ``path`` leads from the centre to the page."""
    threshold = min(density[n] for n in path if tree.tag[n] not in ("#page", "html", "body"))
    keep, beside = [False] * len(density), set(path[path.index(whole) + 1 :])
    for node in range(len(density)):
        above = tree.parent[node]
        near = above in beside and node not in beside and (density[node] >= threshold > 0 or above == tree.parent[path[0]] and not links[node])
        keep[node] = not tree.out[node] and (node == whole or near or above >= 0 and keep[above])
    return keep


def _around_centre(tree: _Tree, density: list[float], links: list[bool], path: list[int]) -> list[bool]:
    """Nodes to keep on a page without an article element: all but blocks of links and sparse boxes outside the centre.

    Headlines stay, as they often link to their own page, and so do boxes that hold the page's title. Links that
    stand in no block of their own are a block of links where nothing but links is around them.
    """
    threshold = SPARSE * min((density[n] for n in path if tree.tag[n] not in ("#page", "html", "body")), default=0)
    titled = [tag == "h1" for tag in tree.tag]
    for node in range(len(titled) - 1, 0, -1):
        titled[tree.parent[node]] |= titled[node]
    keep, inside, around = [True] * len(links), [False] * len(links), set(path)
    for node in range(1, len(links)):
        above = tree.parent[node]
        inside[node] = node == path[0] or inside[above]
        aside = node not in around and not inside[node]
        block = tree.tag[node] in BLOCKS or above in around and not tree.chars[above]
        menu = links[node] and block and tree.tag[node] not in HEADLINES
        sparse = above in around and tree.tag[node] in BOXES and density[node] < threshold and not titled[node]
        keep[node] = keep[above] and not tree.out[node] and not (aside and (menu or sparse))
    return keep


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one on each line; white space inside a block is one space."""
    if not html:
        return ""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    _leave_out_marked(tree)
    density, sums, links = _densities(tree)
    centre = max(range(len(sums)), key=lambda n: (sums[n] or density[n] * 1e-6, -n))
    path = [centre]
    while tree.parent[path[-1]] >= 0:
        path.append(tree.parent[path[-1]])
    whole = next((n for n in reversed(path) if tree.tag[n] in ("article", "main")), -1)
    keep = _around_article(tree, density, links, path, whole) if whole >= 0 else _around_centre(tree, density, links, path)
    blocks, parts = [], []
    for node, text in [*tree.pieces, (-1, "")]:
        if node < 0:
            if line := " ".join("".join(parts).split()):
                blocks.append(line)
            parts = []
        elif keep[node]:
            parts.append(text)
    return "\n".join(blocks)


def with_main_text(pages: DataFrame, html_col: str = "html", name: str = "text") -> DataFrame:
    """``pages`` without its html, and the main text in a last column ``name``: empty where there is none."""
    keep = [c for c in pages.columns if c != html_col]
    narrow = pages.select(*keep, html_col)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in narrow.schema.fields[:-1])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch.column(batch.num_columns - 1)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*keep, name])

    return narrow.mapInArrow(run, f"{schema}{', ' if keep else ''}`{name}` string")


def main_text_job(spark: SparkSession, base: str) -> DataFrame:
    """The article text of every page, and its length in characters."""
    pages = read_table(spark, base, "pages").select("page_id", "url", "html")
    return with_main_text(pages).selectExpr("page_id", "url", "text", "cast(char_length(text) as bigint) as n_chars")
