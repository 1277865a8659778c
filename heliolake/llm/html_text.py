"""Extract the main text of web pages using composite text density.

Articles have many characters per tag and few links, while boilerplate has the opposite. Each node
is scored with its own density and the sum of its children's densities. The subtree with the
highest sum is the main container. The lowest density on the path from there to the body is the
threshold for including siblings in the article and for pruning link clusters from it.
See Sun, Song and Liao, "DOM based content extraction via text density" (2011).

Density alone cannot distinguish article text from user comments or cookie notices, so text marked
up as boilerplate counts as link text, and density sums near the headline get a higher weight.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from heliolake.llm.batches import map_texts
from heliolake.llm.frames import read_corpus, with_fields
from heliolake.llm.html_hints import (
    annotate_nodes,
    find_title_heading,
    find_top_heading,
)
from heliolake.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    Node,
    page_title,
    parse_html,
    text_blocks,
)

# Factor applied to a node's density sum for each hint for or against it being the article.
_HINT_WEIGHT = 4.0
# Minimum fraction of the main container's density sum or text needed to continue or replace it.
_FAIR_SHARE = 0.2
# A headline container with at most this many characters may be only the article header.
_MAX_HEAD_CHARS = 400
_PARAGRAPH_TAGS = HEADING_TAGS | {"p", "pre"}


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article from ``html`` as ``text``, with its code point count as ``n_chars``.

    HTML entities are decoded, whitespace within a block is collapsed, and blocks are trimmed and
    joined with newlines; ``<br>`` ends a block. Null, empty and boilerplate-only pages produce an
    empty string, and malformed HTML is parsed on a best-effort basis. Each row is processed
    independently and without truncation.
    """
    return with_fields(
        pages, map_texts(_extract_text_batch, "text string, n_chars long", "html")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from every page in the corpus."""
    extracted = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def extract_article_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    nodes = parse_html(html)
    title_heading = find_title_heading(nodes, page_title(html))
    annotate_nodes(nodes, title_heading)
    _compute_densities(nodes)
    headline = (
        title_heading
        if title_heading and not title_heading.is_furniture
        else find_top_heading(nodes)
    )
    return "\n".join(text_blocks(_select_article_nodes(nodes, headline)))


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, body_link_ratio: float
) -> float:
    """Compute characters per tag, penalized for links.

    ``body_link_ratio`` is the fraction of characters in the whole body that are link text.
    """
    if not chars:
        return 0.0
    tags = max(tags, 1)
    noise = chars / max(chars - link_chars, 1) * link_chars + body_link_ratio * chars
    inverse_link_ratio = chars / max(link_chars, 1) * tags / max(links, 1)
    return (
        chars / tags * math.log(inverse_link_ratio) / math.log(math.log(noise + math.e))
    )


def _extract_text_batch(pages: list[bytes]) -> dict[str, Sequence]:
    texts = [
        extract_article_text(page.decode("utf-8-sig", errors="replace"))
        for page in pages
    ]
    return {"text": texts, "n_chars": [len(text) for text in texts]}


def _compute_densities(nodes: list[Node]) -> None:
    for node in reversed(nodes[1:]):
        if node.is_linked or node.is_furniture:
            node.link_chars, node.links = node.chars, node.tags
        node.parent.link_chars += node.link_chars
        node.parent.links += node.links + (node.tag == "a")
    body_link_ratio = max(nodes[0].link_chars, 1) / max(nodes[0].chars, 1)
    for node in nodes:
        node.density = composite_density(
            node.chars, node.tags, node.link_chars, node.links, body_link_ratio
        )
        if node.parent:
            node.parent.density_sum += node.density


def _select_article_nodes(nodes: list[Node], headline: Node | None) -> Iterator[Node]:
    """Yield nodes from the headline to the article's end, except boilerplate and link clusters."""
    main_container = _find_main_container(
        nodes, _find_headline_container(headline) if headline else nodes[0]
    )
    path = [main_container]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(node.density for node in path)

    sections = [next((node for node in path if node.tag == "article"), main_container)]
    if not main_container.in_article:
        for path_node in path[:-1]:
            candidates = (
                node for node in path_node.parent.children if node.density >= threshold
            )
            sections += [
                node
                for node in candidates
                if _is_continuation(node, path_node, main_container)
            ]
    position = min(section.index for section in sections)
    end = max(section.end for section in sections)
    if headline and not sections[0].has_landmark:
        position = min(position, headline.index)
    while position < end:
        node = nodes[position]
        if node.is_furniture or _is_link_cluster(node, threshold):
            position = node.end
        else:
            yield node
            position += 1


def _find_main_container(nodes: list[Node], headline_container: Node) -> Node:
    """Find the container with the highest weighted density sum."""

    def is_candidate(node: Node) -> bool:
        has_blocks = node.tags > node.links and node.block.tag not in _PARAGRAPH_TAGS
        return (
            has_blocks or node.tag in ("body", "main", "article")
        ) and not node.is_furniture

    def score_node(node: Node) -> float:
        hint_score = (
            node.in_article
            + headline_container.contains(node)
            - _has_only_containers(node)
        )
        return _HINT_WEIGHT**hint_score * node.density_sum

    best = max(filter(is_candidate, nodes), key=score_node)
    # A wrapper around the headline container has its score inflated by its other children.
    is_wrapper = best.contains(headline_container) and not _count_paragraphs(best)
    return (
        headline_container
        if is_wrapper
        and headline_container.plain_chars >= _FAIR_SHARE * best.plain_chars
        else best
    )


def _find_headline_container(headline: Node) -> Node:
    """Find the smallest container holding both the headline and the body text that follows it."""
    container = headline
    while container.parent and container.chars == headline.chars:
        container = container.parent
    if (
        not container.parent
        or container.chars > _MAX_HEAD_CHARS
        or container.tag == "article"
    ):
        return container
    next_siblings = (
        node
        for node in container.parent.children
        if node.index > container.index and node.plain_chars
    )
    prose = takewhile(
        lambda node: node.tags - node.links <= max(_count_paragraphs(node), 1),
        next_siblings,
    )
    return (
        container.parent
        if sum(node.plain_chars for node in prose) > container.chars
        else container
    )


def _count_paragraphs(node: Node) -> int:
    return sum(
        child.tag in ("p", "") and child.plain_chars > 0 for child in node.children
    )


def _has_only_containers(node: Node) -> bool:
    """Return whether every non-heading child with plain text is a multi-block container.

    This is typical of comments and teasers, whereas articles contain paragraphs directly.
    """
    children = [
        child
        for child in node.children
        if child.plain_chars and child.tag not in HEADING_TAGS
    ]
    return all(
        child.tags > child.links and len(child.children) > 1 for child in children
    )


def _is_continuation(node: Node, sibling: Node, main_container: Node) -> bool:
    """Return whether the node is structured like its sibling on the path to the main container."""
    if node is sibling or (node.tag, node.classes) != (sibling.tag, sibling.classes):
        return False
    if node.classes or node.tag == "section":
        return True
    is_prose = 2 <= _count_paragraphs(node) >= node.tags - node.links - 1
    is_substantial = node.density_sum >= _FAIR_SHARE * main_container.density_sum
    return is_prose and is_substantial and not sibling.has_landmark


def _is_link_cluster(node: Node, threshold: float) -> bool:
    is_container = node.tag in BLOCK_TAGS and node.tag not in _PARAGRAPH_TAGS
    mostly_links = node.links >= 2 and node.link_chars > node.plain_chars
    return (
        is_container
        and mostly_links
        and (node.density < threshold or not node.plain_chars)
    )
