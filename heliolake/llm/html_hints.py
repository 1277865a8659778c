"""Markup heuristics for detecting boilerplate and identifying a page's headline."""

import re

from heliolake.llm.html_tree import HEADING_TAGS, Node, text_blocks

# Tags, class/id/role keywords and headings that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer label menu nav select svg".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disqus footer form masthead
    menu modal nav navbar navigation newsletter notice pagination popup promo related replies
    reply search share sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
_BOILERPLATE_HEADING = re.compile(
    r"(\d+ )?(readers?'? |user )?(comments?|replies|responses)( \(\d+\))?|leave a (reply|comment)"
    r"|related( articles| posts| stories)?|advertisement",
    re.IGNORECASE,
)
_CONTENT_TAGS = ("article", "main")
_NAME_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*|'[^']*|\S*)""", re.IGNORECASE
)
# Classes like "has-sidebar" or "tag-social" describe an element's layout or topic, not its role.
_QUALIFIER = re.compile(r"\b(?:has|with|without|no|category|tag)[-_][\w-]+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN = re.compile(
    r"""^(?:[^"']|"[^"]*"|'[^']*')*?\shidden(?![\w-])|display:\s*none|aria-hidden=["']?true""",
    re.IGNORECASE,
)


def find_title_heading(nodes: list[Node], title: str) -> Node | None:
    """Return the longest heading contained in the title that covers over a third of it.

    Ties go to the highest heading level.
    """
    candidates = []
    for node in nodes:
        if (
            node.tag in HEADING_TAGS
            and node.chars <= len(title)
            and node.tags - node.links <= 2
        ):
            text = " ".join(text_blocks(nodes[node.index : node.end]))
            if 3 * len(text) > len(title) and text in title:
                candidates.append((-len(text), node.tag, -node.index))
    return nodes[-min(candidates)[-1]] if candidates else None


def find_top_heading(nodes: list[Node]) -> Node | None:
    """Return the longest non-boilerplate ``h1``, skipping link-only ones (usually site logos)."""
    candidates = (node for node in nodes if node.tag == "h1" and node.plain_chars)
    return max(candidates, key=lambda node: node.chars, default=None)


def annotate_nodes(nodes: list[Node], title_heading: Node | None) -> None:
    """Flag the nodes that are inside an article element, a link or boilerplate."""
    for node in nodes[1:]:
        node.in_article = node.parent.in_article or node.tag == "article"
        node.is_linked = node.parent.is_linked or node.tag == "a"
        node.is_furniture = node.parent.is_furniture or _is_boilerplate(
            node, nodes[0], title_heading
        )


def _is_boilerplate(node: Node, body: Node, title_heading: Node | None) -> bool:
    if not node.tag:
        return False
    if _HIDDEN.search(node.attributes):
        return True
    attribute_text = _QUALIFIER.sub(
        "", " ".join(_NAME_ATTRIBUTE.findall(node.attributes))
    )
    names = {node.tag, *(word.lower() for word in _NAME_WORD.findall(attribute_text))}
    has_title = title_heading is not None and node.contains(title_heading)
    # The article may be nested in a form, a misleadingly named element or an unclosed menu.
    if (has_title or node.has_landmark) and (
        2 * node.chars > body.chars or node.tag in _CONTENT_TAGS
    ):
        return False
    if "header" in names:
        is_article_header = node.parent.tag == "main" or (
            has_title and node.parent is not body
        )
        return not (node.in_article or is_article_header)
    if node.tag in _BOILERPLATE_TAGS:
        return True
    return not has_title and (
        bool(names & _BOILERPLATE_NAMES) or _has_boilerplate_heading(node)
    )


def _has_boilerplate_heading(node: Node) -> bool:
    """Return whether the node starts with a boilerplate heading such as "3 comments"."""
    first_child = next((child for child in node.children if child.chars), None)
    if (
        first_child is None
        or first_child.tag not in HEADING_TAGS
        or first_child.tag == "h1"
    ):
        return False
    return bool(
        _BOILERPLATE_HEADING.fullmatch(
            "".join(child.text for child in first_child.children).strip()
        )
    )
