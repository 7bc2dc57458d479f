"""A lenient HTML parser that produces a flat list of nodes and flags boilerplate."""

import functools
import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

TEXT = "#text"


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Element categories based on the HTML standard: void elements have no end tag; block elements delimit text blocks.
VOID_TAGS = _word_set("area base br col embed hr img input link meta source track wbr")
BLOCK_TAGS = _word_set(
    "address article aside blockquote br caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul"
)
# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop it from closing them.
IMPLIED_END_TAGS = {
    "a": (["a"], ["table"]),
    "li": (["li"], ["ul", "ol", "menu"]),
    **dict.fromkeys(["dd", "dt"], (["dd", "dt"], ["dl"])),
    **dict.fromkeys(["td", "th"], (["td", "th"], ["table"])),
    "tr": (["tr"], ["table"]),
}

# Boilerplate indicators: tag names, and keywords in a class, id or role attribute.
BOILERPLATE_TAGS = _word_set(
    "aside audio button canvas dialog footer form label menu nav object select svg template video"
)
BOILERPLATE_WORDS = _word_set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies share sidebar social sponsor sponsored subscribe"
)
# Keywords that distinguish an article header, such as "post-header", from a site header.
ARTICLE_WORDS = _word_set("article entry post section story")

_MARKUP = re.compile(
    r"""<(?: !-- (?: -?> | .*? (?: --!?> | \Z ) )
           | (?P<raw> script|style|title|textarea|iframe|noscript|noframes ) (?= [\s/>] )
             (?: [^<>]*+ (?<=/) > | .*? (?: </(?P=raw) \b [^>]*+ >? | \Z ) )
           | (?P<closing> /? ) (?P<tag> [a-z][^\s/>]*+ )
             (?P<attributes> (?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+ ) >?
           | [!?/] [^>]*+ >? )""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# A numeric character reference outside the Unicode range, which may exceed Python's integer conversion limit.
# It decodes to U+FFFD, as "&#0;" does.
_HUGE_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Node:
    """An element or text node. Its subtree spans from its own index to ``end`` (exclusive)."""

    tag: str
    parent: int
    end: int
    is_link: bool = False
    is_furniture: bool = False
    text: str = ""
    block: int = 0
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    best: int = 0
    best_sum: float = -1.0


@functools.lru_cache(maxsize=1024)
def _parse_attribute_hints(attributes: str) -> tuple[frozenset[str], bool]:
    """Return the words in an element's class, id and role attributes, and whether the element is hidden."""
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    is_hidden = "hidden" in values or "display:none" in values.get(
        "style", ""
    ).lower().replace(" ", "")
    return (
        frozenset(map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", names))),
        is_hidden,
    )


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node("body", parent=0, end=1)]
        self.stack = [0]
        self.open_by_tag = defaultdict(list)
        self.block = 0

    def _innermost(self, tags: list[str]) -> int:
        return max((self.open_by_tag[tag] or [0])[-1] for tag in tags)

    def _close_from(self, index: int) -> None:
        while self.stack[-1] >= index:
            node = self.nodes[self.stack.pop()]
            node.end = len(self.nodes)
            self.open_by_tag[node.tag].pop()

    def _is_furniture(self, tag: str, attributes: str) -> bool:
        words, is_hidden = _parse_attribute_hints(attributes)
        is_header = tag == "header" or (tag == "div" and "header" in words)
        if (
            is_header
            and ARTICLE_WORDS.isdisjoint(words)
            and not self._innermost(["article", "main"])
        ):
            return True
        return (
            is_hidden
            or tag in BOILERPLATE_TAGS
            or (tag in BLOCK_TAGS and not BOILERPLATE_WORDS.isdisjoint(words))
        )

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS and tag != "br" and self.open_by_tag["p"]:
            self.end("p")
        if tag in IMPLIED_END_TAGS:
            open_index, scope_index = map(self._innermost, IMPLIED_END_TAGS[tag])
            if open_index > scope_index:
                self._close_from(open_index)
        index = len(self.nodes)
        is_link = tag == "a" and "href" in attributes.lower()
        self.nodes.append(
            Node(
                tag,
                self.stack[-1],
                index + 1,
                is_link,
                self._is_furniture(tag, attributes),
            )
        )
        if tag not in VOID_TAGS and (
            tag in BLOCK_TAGS or is_link or not attributes.endswith("/")
        ):
            self.stack.append(index)
            self.open_by_tag[tag].append(index)

    def end(self, tag: str) -> None:
        if self.open_by_tag[tag]:
            self._close_from(self.open_by_tag[tag][-1])

    def text(self, raw_text: str) -> None:
        text, open_anchors = (
            unescape(_HUGE_REFERENCE.sub("&#0;", raw_text)),
            self.open_by_tag["a"],
        )
        node = Node(
            TEXT,
            self.stack[-1],
            len(self.nodes) + 1,
            text=text,
            block=self.block,
            chars=len(text.strip()),
        )
        node.link_chars = (
            node.chars if open_anchors and self.nodes[open_anchors[-1]].is_link else 0
        )
        self.nodes.append(node)

    def finish(self) -> list[Node]:
        self._close_from(1)
        self.nodes[0].end = len(self.nodes)
        return self.nodes


def _unmark_content_wrappers(nodes: list[Node]) -> None:
    """Clear the boilerplate flag on content wrappers, such as a page-wide form or ``class="with-sidebar"``.

    A wrapper is or contains ``<main>``, or contains a headline and most of the page's text. The flag is also
    propagated to all descendants of the remaining boilerplate nodes.
    """
    chars_before = [0]
    headlines_before = [0]
    mains_before = [0]
    for node in nodes:
        chars_before.append(chars_before[-1] + node.chars - node.link_chars)
        headlines_before.append(headlines_before[-1] + (node.tag == "h1"))
        mains_before.append(mains_before[-1] + (node.tag == "main"))
    for index, node in enumerate(nodes):
        if node.is_furniture and node.tag in (
            "div",
            "section",
            "form",
            "main",
            "article",
        ):
            has_most_text = (
                2 * (chars_before[node.end] - chars_before[index]) > chars_before[-1]
            )
            has_headline = headlines_before[node.end] > headlines_before[index]
            node.is_furniture = not (
                mains_before[node.end] > mains_before[index]
                or (has_most_text and has_headline)
            )
        node.is_furniture |= nodes[node.parent].is_furniture


def parse_page(html: str) -> list[Node]:
    """Parse a page into nodes in document order, rooted at a single body node at index 0.

    Scripts, styles, the title and comments are dropped. Missing end tags are inferred and unmatched ones are ignored.
    Text nodes with the same ``block`` belong to the same line.
    """
    builder = _TreeBuilder()
    position = int(html.startswith("\N{ZERO WIDTH NO-BREAK SPACE}"))
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            builder.text(html[position : match.start()])
        position = match.end()
        tag = (match["tag"] or "").lower()
        if tag in ("", "html", "head", "body"):
            continue
        builder.block += tag in BLOCK_TAGS
        if match["closing"]:
            builder.end(tag)
        else:
            builder.start(tag, match["attributes"])
    builder.text(html[position:])
    nodes = builder.finish()
    _unmark_content_wrappers(nodes)
    return nodes
