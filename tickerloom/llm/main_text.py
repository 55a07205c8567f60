"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

A node's density is its characters per tag, penalised for links. The node with the highest sum of
child densities is the core of the article. The minimum density on the path from the body to the
core is the threshold: adjacent sections must meet it to be included, and link lists inside the
core are dropped if they fall below it.

The sums are weighted by each node's boilerplate classification, but any sufficiently dense subtree
can become the core. Down-weighted nodes on the path to it are then treated as misclassified.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from tickerloom.llm.batches import apply_kernel
from tickerloom.llm.dom import (
    DOUBTFUL,
    FRAME,
    FURNITURE,
    HEADINGS,
    TEXT_TAGS,
    Node,
    aggregate_subtree_counts,
    parse,
)
from tickerloom.llm.texts import sanitise_text

# Score multiplier for the text under the headline, so that a short article outranks its comments.
LEAD_WEIGHT = 4.0

# Minimum non-link characters for a boilerplate node to be the article, even on an otherwise empty page.
MIN_MISLABELLED_CHARS = 400

_LINK_LIST_TAGS = frozenset(
    {"center", "div", "dl", "ol", "section", "table", "td", "ul"}
)


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add the :func:`main_text` of each row's ``html`` as ``text``, replacing any such column.

    Null, empty and contentless pages produce an empty string. Rows are processed independently with
    no shuffle, so duplicate rows and nulls in other columns have no effect. There is no limit on
    page length or nesting depth. Empty input returns an empty result.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(main_text, html_batch.to_pylist()), pa.string())

    return pages.withColumn(
        "text", apply_kernel(sanitise_text("html"), lambda: extract_batch, "string")
    )


def main_text(html: str) -> str:
    """Extract the article's text blocks in document order, one per line, collapsing whitespace.

    If several subtrees tie for the highest density sum, the first one is used.
    """
    nodes = parse(html)
    core = densest_subtree(nodes)
    return (
        "\n".join(_Article(nodes, _get_enclosing_section(core)).blocks())
        if core
        else ""
    )


def composite_density(node: Node, body: Node) -> float:
    """Return characters per tag, scaled by a logarithmic factor that penalises link-heavy nodes."""
    chars, tags = node.chars, max(node.tags, 1)
    if chars <= node.link_chars:
        return 0.0
    weighted_link_chars = chars / (chars - node.link_chars) * node.link_chars
    expected_link_chars = max(body.link_chars, 1) / body.chars * chars
    base = math.log(max(weighted_link_chars + expected_link_chars, 1) + math.e)
    inverse_link_ratio = chars / max(node.link_chars, 1) * tags / max(node.link_tags, 1)
    return chars / tags * math.log(max(inverse_link_ratio, 2), base)


def densest_subtree(nodes: list[Node]) -> Node | None:
    """Return the node with the highest weighted sum of child densities, or None if all are zero."""
    body, weights = nodes[0], {None: 1.0}
    for node in nodes:
        weights[node] = weights[node.parent] * node.weight
    lead = _find_lead_section(nodes, weights)

    def density_sum(node: Node) -> float:
        if (
            weights[node] <= FURNITURE
            and node.chars - node.link_chars < MIN_MISLABELLED_CHARS
        ):
            return 0.0
        children = (child for child in node.children if child.weight > FURNITURE)
        total = sum(
            weights[child] * composite_density(child, body) for child in children
        )
        return total * LEAD_WEIGHT if node is lead else total

    core = max(nodes, key=density_sum)
    return core if density_sum(core) > 0 else None


def _find_lead_section(
    nodes: list[Node], weights: dict[Node | None, float]
) -> Node | None:
    """Find the section containing the first body text after the last highest-weighted ``h1``."""
    headings = [
        node
        for node in reversed(nodes)
        if node.tag == "h1" and weights[node] > FURNITURE
    ]
    headline = max(headings, key=weights.get, default=None)
    for node in nodes[nodes.index(headline) :] if headline else ():
        is_prose = node.text and node.chars > 2 * node.link_chars
        if (
            is_prose
            and node.parent.tag not in HEADINGS
            and weights[node] > weights[headline] * FRAME
        ):
            return _get_enclosing_section(node)
    return None


class _Article:
    """Builds an article from its core node, using the page's density threshold and headline."""

    def __init__(self, nodes: list[Node], core: Node) -> None:
        self._body, self._path = nodes[0], core.path()
        if any(node.weight < 1 for node in self._path):
            for node in self._path:
                node.weight = 1.0
            aggregate_subtree_counts(nodes)
        self._content = list(_iter_content_nodes([self._body]))
        self._threshold = min(map(self._density, self._path))
        self._element = next(
            (node for node in self._path if node.tag == "article"), None
        )
        self._headline = self._find_headline()
        self._titled = set(self._headline.path() if self._headline else ())

    def blocks(self) -> list[str]:
        """Return the text of each block in the article."""
        link_excess = Counter()
        for node in reversed(self._content):
            link_excess[node] += 2 * node.link_chars - node.chars if node.text else 0
            link_excess[node.parent] += link_excess[node]

        def is_noise(node: Node) -> bool:
            if node.tag in _LINK_LIST_TAGS and link_excess[node] > 0:
                return self._density(node) < self._threshold
            is_low_confidence = node.weight < 1 and not _get_opening_heading_tag(node)
            return is_low_confidence and self._density(node) < self._threshold * (
                1 - node.weight
            )

        return [
            node.text
            for node in _iter_content_nodes(self._parts(), is_noise)
            if node.text
        ]

    def _density(self, node: Node) -> float:
        return composite_density(node, self._body) if node.weight >= DOUBTFUL else 0.0

    def _find_headline(self) -> Node | None:
        """Return the top-level heading of the enclosing ``article``, or the page's last ``h1``."""
        if self._element:
            headings = (
                node
                for node in _iter_content_nodes([self._element])
                if node.tag in HEADINGS
            )
            return min(headings, key=lambda node: node.tag, default=None)
        return next(
            (node for node in reversed(self._content) if node.tag == "h1"), None
        )

    def _parts(self) -> list[Node]:
        """Expand the core with adjacent content, up to its headline or enclosing ``article``."""
        parts = self._path[:1]
        for child, parent in pairwise(self._path):
            if child is self._element or (child in self._titled and not self._element):
                break
            siblings, child_idx = parent.children, parent.children.index(child)
            included = [
                i
                for i, node in enumerate(siblings)
                if self._continues(node, child, i < child_idx)
            ]
            first = min([child_idx, *included])
            last = max([child_idx, *included])
            while first and siblings[first - 1].tag in HEADINGS:
                first -= 1
            parts = (
                siblings[first:child_idx] + parts + siblings[child_idx + 1 : last + 1]
            )
            if self._titled.intersection(siblings[:first]) and self._lacks_headline(
                parts
            ):
                parts.insert(0, self._headline)
        return parts

    def _lacks_headline(self, parts: list[Node]) -> bool:
        """Return whether the headline should be prepended to ``parts``.

        Outside an ``article``, an opening heading that is unique at its level serves as the title.
        """
        opening_tag = _get_opening_heading_tag(*parts)
        tag_count = (
            sum(node.tag == opening_tag for node in _iter_content_nodes(parts))
            if opening_tag
            else 0
        )
        return self._element is not None or tag_count != 1

    def _continues(self, sibling: Node, part: Node, is_preceding: bool) -> bool:
        """Return whether ``sibling`` continues ``part``, as dense text or a similar section.

        Under the headline, a similar section may be short if it contains only body text. Inside an
        ``article``, short paragraphs and any plain text preceding ``part`` also qualify.
        """
        if sibling.weight < DOUBTFUL or sibling.chars <= sibling.link_chars:
            return False
        is_dense = self._density(sibling) >= self._threshold
        is_nested = sibling.parent is not self._body
        is_flat = all(
            child.tag in TEXT_TAGS or child.text for child in sibling.children
        )
        if self._element and (
            sibling.tag in TEXT_TAGS or sibling.text or (is_preceding and is_flat)
        ):
            return sibling.chars > 2 * sibling.link_chars
        if sibling.tag != part.tag:
            return is_dense and is_nested and sibling.tag in TEXT_TAGS
        heading = _get_opening_heading_tag(sibling) if is_flat and is_nested else ""
        if heading and heading == _get_opening_heading_tag(part):
            return True
        if sibling.css_class != part.css_class and not (
            part.tag == "section" and is_flat
        ):
            return False
        has_section_markup = part.css_class != "" or part.tag == "section"
        return (is_dense and has_section_markup) or (
            is_flat and is_nested and sibling.parent in self._titled
        )


def _iter_content_nodes(
    roots: Sequence[Node], should_skip: Callable[[Node], bool] | None = None
) -> Iterator[Node]:
    """Yield nodes in document order, pruning boilerplate, empty and ``should_skip`` subtrees."""
    stack = list(reversed(roots))
    while stack:
        node = stack.pop()
        if (
            node.chars
            and node.weight >= DOUBTFUL
            and not (should_skip and should_skip(node))
        ):
            yield node
            stack += reversed(node.children)


def _get_opening_heading_tag(*roots: Node) -> str:
    """Return the tag of the heading that opens the subtrees, or an empty string if there is none."""
    tag = next(
        (node.parent.tag for node in _iter_content_nodes(roots) if node.text), ""
    )
    return tag if tag in HEADINGS else ""


def _get_enclosing_section(node: Node) -> Node:
    """Return the nearest container of a paragraph, list or similar node, else the node itself."""
    while not node.tag or node.tag in TEXT_TAGS or node.tag == "header":
        node = node.parent
    return node
