"""Parse possibly malformed HTML into a flat list of nodes in document order, in linear time."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape
from itertools import groupby
from operator import attrgetter

# Block-level elements break the text flow; void elements never have content.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS.union(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
      | [!?][^>]*+>?
      | (?P<unseen>script|style|title|textarea|noscript|iframe|template)(?=[\s/>])
        (?:[^>]*+(?<=/)>|.*?(?:</(?P=unseen)(?=[\s/>])[^>]*+>?|\Z))
      | (?P<slash>/)?(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_CLASS = re.compile(r"""(?<![\w-])class\s*=\s*("[^"]*|'[^']*|\S*)""", re.IGNORECASE)
_TITLE = re.compile(r"<title\b[^<>]*+>([^<]*+)", re.IGNORECASE)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, repr=False)
class Node:
    """An element, or a text node if ``tag`` is empty. Its subtree is ``nodes[index:end]``."""

    index: int
    tag: str
    parent: "Node | None"
    attributes: str = ""
    text: str = ""
    # Text nodes with the same line number belong to the same block.
    line: int = 0
    end: int = 0
    # The nearest enclosing block element, which may be this node.
    block: "Node | None" = None
    children: list["Node"] = field(default_factory=list)

    # Subtree statistics. Inline formatting is part of the text, so only blocks and links count
    # as tags.
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    links: int = 0
    has_landmark: bool = False
    density: float = 0.0
    density_sum: float = 0.0
    # Flags inherited from ancestors.
    in_article: bool = False
    is_linked: bool = False
    is_furniture: bool = False

    @property
    def plain_chars(self) -> int:
        """The number of characters outside links."""
        return self.chars - self.link_chars

    @property
    def classes(self) -> list[str]:
        """The raw class attribute, if present."""
        return _CLASS.findall(self.attributes)

    def contains(self, other: "Node") -> bool:
        """Return whether ``other`` is this node or one of its descendants."""
        return self.index <= other.index < self.end


def parse_html(html: str) -> list[Node]:
    """Return the body and its descendants, without comments, scripts, styles or unrendered text."""
    builder = _TreeBuilder()
    position = 0
    for markup in _MARKUP.finditer(html):
        builder.add_text(html[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if tag in ("", "html", "head", "body"):
            continue
        if markup["slash"]:
            builder.close(tag)
        else:
            builder.open(tag, markup["attributes"])
    builder.add_text(html[position:])
    builder.close("body")
    for node in builder.nodes[1:]:
        node.parent.children.append(node)
    for node in reversed(builder.nodes[1:]):
        node.chars += len(node.text.strip())
        node.has_landmark |= node.tag in ("h1", "main")
        node.parent.chars += node.chars
        node.parent.tags += node.tags + (node.tag in BLOCK_TAGS or node.tag == "a")
        node.parent.has_landmark |= node.has_landmark
    return builder.nodes


def page_title(html: str) -> str:
    """Return the text of the title element, or an empty string if there is none."""
    match = _TITLE.search(html)
    return " ".join(_decode_entities(match[1]).split()) if match else ""


def text_blocks(nodes: Iterable[Node]) -> list[str]:
    """Join text nodes into blocks, trimming and collapsing whitespace."""
    lines = groupby((node for node in nodes if node.text), attrgetter("line"))
    blocks = (
        " ".join("".join(node.text for node in group).split()) for _, group in lines
    )
    return [block for block in blocks if block]


def _decode_entities(raw: str) -> str:
    return unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", raw)) if "&" in raw else raw


class _TreeBuilder:
    def __init__(self) -> None:
        self._current = body = Node(0, "body", None)
        body.block = body
        self.nodes = [body]
        self._open: dict[str, list[Node]] = defaultdict(list, body=[body])
        self._line = 0

    def add_text(self, raw: str) -> None:
        if raw:
            index = len(self.nodes)
            text = _decode_entities(raw)
            self.nodes.append(
                Node(index, "", self._current, "", text, self._line, index + 1)
            )

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._line += 1
            while tag != "br" and (open_tag := self._current.block.tag) in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.close(open_tag)
        elif tag == "a":
            self.close("a")
        node = Node(len(self.nodes), tag, self._current, attributes)
        node.block = node if tag in BLOCK_TAGS else self._current.block
        self.nodes.append(node)
        self._open[tag].append(node)
        self._current = node
        if tag in _VOID_TAGS or (
            tag not in BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            self.close(tag)

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        self._line += tag in BLOCK_TAGS
        if not self._open[tag]:
            return
        parent = self._open[tag][-1].parent
        while self._current is not parent:
            self._open[self._current.tag].pop().end = len(self.nodes)
            self._current = self._current.parent
