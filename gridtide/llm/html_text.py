"""Main content extraction from web pages using composite text density (Sun, Song and Liao 2011)."""

import itertools
import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame

from gridtide.llm.batches import map_column
from gridtide.llm.documents import text_or_empty
from gridtide.llm.html_tree import TEXT, Node, parse_page

# Elements that can contain an article. Paragraphs, lists and quotations always belong to their enclosing container.
CONTAINERS = frozenset(
    {"body", "main", "article", "section", "div", "center", "form", "td"}
)
LIST_LIKE = frozenset({"ul", "ol", "div", "section", "table"})

# An element with multiple links is treated as a menu if they make up at least this fraction of its text.
MENU_LINK_SHARE = 0.8

_COOKIE_NOTICE = re.compile(
    r"\s*(we use|(this|our) (web)?site uses) cookies\b", re.IGNORECASE
)


def _composite_density(node: Node, page_link_ratio: float) -> float:
    """Compute characters per tag, weighted by the link density of the node and of the whole page."""
    chars, tags = node.chars, max(node.tags, 1)
    if chars == node.link_chars:
        return 0.0
    link_chars = max(node.link_chars, 1)
    link_tags = max(node.link_tags, 1)
    base = math.log(
        chars / (chars - node.link_chars) * link_chars
        + page_link_ratio * chars
        + math.e
    )
    return chars / tags * math.log(chars / link_chars * tags / link_tags, base)


def _compute_node_metrics(nodes: list[Node]) -> None:
    """Populate each node's counts, density, density sum and densest container, bottom-up.

    Boilerplate nodes contribute to their ancestors' tag counts but not to their character counts.
    """
    for node in reversed(nodes[1:]):
        parent = nodes[node.parent]
        parent.tags += node.tags + (node.tag != TEXT)
        if not node.is_furniture:
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.link_tags += node.link_tags + node.is_link
    page_link_ratio = nodes[0].link_chars / max(nodes[0].chars, 1)
    for index in reversed(range(len(nodes))):
        node = nodes[index]
        node.density = _composite_density(node, page_link_ratio)
        if node.tag in CONTAINERS and node.density_sum >= node.best_sum:
            node.best_sum, node.best = node.density_sum, index
        if index and not node.is_furniture:
            parent = nodes[node.parent]
            parent.density_sum += node.density
            if node.best_sum >= parent.best_sum:
                parent.best_sum, parent.best = node.best_sum, node.best


def _path_to_body(nodes: list[Node], index: int) -> list[int]:
    path = [index]
    while path[-1]:
        path.append(nodes[path[-1]].parent)
    return path


def _find_cookie_notices(nodes: list[Node]) -> set[int]:
    """Find elements whose only non-link text is a cookie notice. These are boilerplate even without markup hints."""
    notices = set()
    for node in nodes:
        if not node.is_furniture and _COOKIE_NOTICE.match(node.text):
            index = node.parent
            while (
                index not in notices
                and nodes[index].chars - nodes[index].link_chars == node.chars
            ):
                notices.add(index)
                index = nodes[index].parent
    return notices


def _find_content_roots(nodes: list[Node]) -> set[int]:
    """Find the subtree with the highest density sum and the best container of each node that meets the threshold.

    The threshold is the minimum density on the path from that subtree to the body. If the subtree is inside an
    ``<article>``, the whole article is included; otherwise the preceding headline is added.
    """
    body = nodes[0]
    path = _path_to_body(nodes, body.best)
    threshold = min(nodes[index].density for index in path)
    roots, notices, index = {body.best}, _find_cookie_notices(nodes), 0
    while index < len(nodes):
        node = nodes[index]
        is_candidate = node.density >= threshold and not node.is_furniture
        has_container = node.best_sum >= 0
        if is_candidate and has_container and node.best not in notices:
            roots.add(node.best)
        index = index + 1 if is_candidate else node.end
    articles = (index for index in path if nodes[index].tag == "article")
    reversed_indices = reversed(range(nodes[body.best].end))
    headlines = (
        index
        for index in reversed_indices
        if nodes[index].tag == "h1" and not nodes[index].is_furniture
    )
    return roots | {next(itertools.chain(articles, headlines), body.best)}


def _is_menu(node: Node) -> bool:
    return (
        node.tag in LIST_LIKE
        and node.link_tags > 1
        and node.link_chars >= MENU_LINK_SHARE * node.chars
    )


def extract_main_text(html: str) -> str:
    """Extract a page's main content in document order, one text block per line, with whitespace normalized."""
    nodes = parse_page(html)
    _compute_node_metrics(nodes)
    roots = _find_content_roots(nodes)
    text_nodes, content_end, index = [], 0, 0
    while index < len(nodes):
        node = nodes[index]
        if index in roots:
            content_end = max(content_end, node.end)
        if node.tag == TEXT and index < content_end:
            text_nodes.append(node)
        index = (
            node.end
            if node.is_furniture or (index < content_end and _is_menu(node))
            else index + 1
        )
    groups = itertools.groupby(text_nodes, lambda node: node.block)
    blocks = ("".join(node.text for node in group).split() for _, group in groups)
    return "\n".join(" ".join(words) for words in blocks if words)


def _extract_main_texts(pages: pa.Array) -> pa.Array:
    return pa.array(
        [extract_main_text(html) for html in pages.to_pylist()], pa.string()
    )


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the main content of the full ``html``, without markup, menus, ads, forms or comments.

    Null, empty and boilerplate-only pages yield an empty string. Extraction takes linear time, even for malformed,
    truncated, very long or deeply nested pages. Density ties resolve to the outermost, earliest subtree. No shuffle
    is required.
    """
    return pages.withColumn(
        "text",
        map_column(
            pages.sparkSession, _extract_main_texts, text_or_empty("html"), "string"
        ),
    )
