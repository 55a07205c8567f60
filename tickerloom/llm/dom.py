"""A lenient HTML parser that builds a tree of block elements, weighted by their labels.

Boilerplate is the content around an article: menus, footers, adverts, comments and so on. Labels
(role, class and id) are an unreliable signal for it, so they only down-weight an element's text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass, field
from html import unescape


def _parse_name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


HEADINGS = _parse_name_set("h1 h2 h3 h4 h5 h6")

# Block elements, grouped into text, layout and boilerplate.
TEXT_TAGS = HEADINGS | _parse_name_set(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary table tbody ul"
)
_LAYOUT_TAGS = _parse_name_set(
    "article center details div fieldset hgroup legend main section td tfoot th thead tr"
)
_BOILERPLATE_TAGS = _parse_name_set("aside dialog footer menu nav search")
_BLOCK_TAGS = TEXT_TAGS | _LAYOUT_TAGS | _BOILERPLATE_TAGS | {"form", "header"}

# Elements whose content is not rendered as page text.
_NON_TEXT_TAGS = _parse_name_set(
    "audio button canvas datalist iframe noembed noframes noscript object select svg template video"
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea")
} | {"title": re.compile(r"</title\b|</head\b|<body\b|\Z", re.IGNORECASE)}

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z)) | <[!?][^>]*>?
    | <(?P<closes>/?) (?P<tag>[A-Za-z][^\s/>]*)
      (?P<inside>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) >?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")

# Weights for elements clearly labelled as boilerplate, for layout containers that may also wrap
# whole articles, and for elements whose name only contains a boilerplate keyword.
FURNITURE, FRAME, DOUBTFUL = 0.01, 0.25, 0.5

# Keywords in roles, classes and ids: boilerplate words, layout words, ambiguous words that indicate
# boilerplate only on their own, and generic words that carry no signal.
_BOILERPLATE_WORDS = _parse_name_set(
    """ad ads adsense advert advertisement advertising adverts alertdialog breadcrumb breadcrumbs
    comment commentlist comments complementary consent contentinfo cookie cookies disqus footer gdpr
    masthead menubar nav navbar newsletter pagination popup promo signup sponsor sponsored subscribe
    toolbar topbar topnav"""
)
_LAYOUT_WORDS = _parse_name_set("form side sidebar widget")
_AMBIGUOUS_WORDS = _parse_name_set(
    """alert banner copyright dialog disclaimer discussion foot menu modal navigation notice pager
    recommended related replies reply respond search share sharing social trending"""
)
_GENERIC_WORDS = _parse_name_set(
    """area article articles bar block bottom box buttons container content icons inner item left
    links list main outer page panel post posts reader right section site slot stories top user wrap
    wrapper"""
)
_BOILERPLATE_HINT_WORDS = _BOILERPLATE_WORDS | _LAYOUT_WORDS | _AMBIGUOUS_WORDS
_HEADER_WORDS = _parse_name_set("head header")
_ARTICLE_WORDS = _parse_name_set("article entry post story")

_LABEL_ATTRIBUTES = _parse_name_set("role class id")

# Classes such as "has-sidebar", "tag-cookies" or the generated "x3ad9f" do not indicate purpose.
_IGNORED_LABEL_PATTERN = re.compile(
    r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*|\b[a-z]*\d+[a-z]\w*"
)
_LABEL_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, repr=False, slots=True)
class Node:
    """A block element, or a text node (empty ``tag``) between two block boundaries.

    Inline elements are merged into ``text``, and of those only links count as tags. Counts cover
    the node's subtree after :func:`aggregate_subtree_counts`. Hidden elements have zero ``weight``.
    """

    tag: str
    parent: Node | None = None
    css_class: str = ""
    labels: frozenset[str] = frozenset()
    weight: float = 1.0
    children: list[Node] = field(default_factory=list)
    text: str = ""
    chars: int = 0
    link_chars: float = 0
    tags: int = 0
    link_tags: int = 0

    def path(self) -> list[Node]:
        """Return this node and its ancestors, up to the body."""
        nodes = [self]
        while nodes[-1].parent:
            nodes.append(nodes[-1].parent)
        return nodes


def parse(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, body first. Accepts any input and nesting depth."""
    builder = _TreeBuilder()
    builder.read(html.removeprefix("\N{BYTE ORDER MARK}"))
    _adjust_weights_by_content(builder.nodes)
    aggregate_subtree_counts(builder.nodes)
    return builder.nodes


def aggregate_subtree_counts(nodes: list[Node]) -> None:
    """Aggregate counts bottom-up. Text discounted by a child's weight is its parent's link text."""
    for node in reversed(nodes):
        if node.tag:
            node.chars = node.link_chars = node.tags = node.link_tags = 0
        for child in node.children:
            node.chars += child.chars
            node.link_chars += child.chars - child.weight * (
                child.chars - child.link_chars
            )
            node.tags += child.tags + bool(child.tag)
            node.link_tags += child.link_tags


def _adjust_weights_by_content(nodes: list[Node]) -> None:
    """Restore full weight to clear article wrappers, and down-weight the page header."""

    def find_nodes_containing(tags: Container[str]) -> set[Node]:
        found = set()
        for node in reversed(nodes):
            if node.tag in tags or node in found:
                found.update((node, node.parent))
        return found

    plain_chars = Counter()
    for node in reversed(nodes):
        plain_chars[node] = (
            0
            if node.tag in HEADINGS
            else plain_chars[node] + node.chars - node.link_chars
        )
        plain_chars[node.parent] += plain_chars[node]
    wrappers = {
        node
        for node in find_nodes_containing({"h1"})
        if 2 * plain_chars[node] > plain_chars[nodes[0]]
    }
    wrappers |= find_nodes_containing({"main"}) | (
        find_nodes_containing({"article"}) & find_nodes_containing({"h1"})
    )
    nodes_with_heading = find_nodes_containing(HEADINGS)
    article_nodes = set()
    for node in nodes[1:]:
        is_article = node.tag in ("article", "main") or node.labels & _ARTICLE_WORDS
        if is_article or node.parent in article_nodes:
            article_nodes.add(node)
        is_header = node.tag == "header" or (
            node.tag == "div" and node.labels & _HEADER_WORDS
        )
        if is_header and (node not in nodes_with_heading or node not in article_nodes):
            node.weight = min(node.weight, FURNITURE)
        if node.weight and node in wrappers:
            node.weight = 1.0


class _TreeBuilder:
    # Open elements that each start tag implicitly closes, where HTML makes end tags optional.
    _IMPLIED_ENDS = {
        "li": {"li"},
        "dd": {"dd", "dt"},
        "dt": {"dd", "dt"},
        "td": {"td", "th"},
        "th": {"td", "th"},
        "tr": {"td", "th", "tr"},
        "tbody": {"td", "th", "tr", "thead", "tbody"},
    }

    def __init__(self) -> None:
        self.nodes = [Node("body")]
        self._current = self.nodes[0]
        self._open = Counter()
        self._open_unseen = Counter()
        self._unseen_root = ""
        self._pieces = []
        self._linked = []
        self._links = 0
        self._in_link = self._after_break = False

    def read(self, html: str) -> None:
        """Parse a page and append its nodes. Runs in linear time, even on malformed HTML."""
        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            raw_attributes = markup["inside"]
            if markup["closes"]:
                self._end_tag(tag)
            elif tag in _RAW_TEXT_END_PATTERNS and not raw_attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            elif tag and not (tag in _NON_TEXT_TAGS and raw_attributes.endswith("/")):
                pairs = _ATTRIBUTE_PATTERN.findall(raw_attributes)
                self._start_tag(
                    tag, {name.lower(): "".join(value) for name, *value in pairs}
                )
        self._add_text(html[position:])
        self._end_text()

    def _start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        if self._unseen_root:
            self._open_unseen[tag] += 1
        elif tag in _BLOCK_TAGS:
            self._begin_block(tag, attributes)
        elif tag == "hr" or (tag == "br" and self._after_break):
            self._end_text()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif tag in _NON_TEXT_TAGS or (tag in ("a", "span") and _is_hidden(attributes)):
            self._unseen_root, self._open_unseen = tag, Counter([tag])
        elif tag == "a":
            self._in_link = "href" in attributes
            self._links += self._in_link

    def _end_tag(self, tag: str) -> None:
        if self._unseen_root and self._open_unseen[tag]:
            self._open_unseen[tag] -= 1
            if not self._open_unseen[self._unseen_root]:
                self._unseen_root = ""
        elif tag == "a":
            self._in_link = False
        elif self._open[tag]:
            self._unseen_root = ""
            while self._end_block() != tag:
                pass
        elif tag in HEADINGS and self._current.tag in HEADINGS:
            self._end_block()

    def _add_text(self, raw_text: str) -> None:
        if raw_text and not self._unseen_root:
            text = unescape(
                _OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", raw_text)
            )
            self._pieces.append(text)
            self._after_break &= text.isspace()
            if self._in_link:
                self._linked.append(text)

    def _add(self, node: Node) -> Node:
        self._current.children.append(node)
        self.nodes.append(node)
        return node

    def _end_text(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            node = self._add(Node("", self._current, text=text, chars=len(text)))
            node.link_chars = min(
                len(" ".join(" ".join(self._linked).split())), len(text)
            )
            node.tags = node.link_tags = self._links
            # An unclosed link ends with its text node; a link that wraps whole blocks stays open.
            self._in_link &= not self._links
        self._pieces, self._linked, self._links = [], [], 0

    def _begin_block(self, tag: str, attributes: dict[str, str]) -> None:
        self._end_text()
        while self._current.tag == "p" or self._current.tag in self._IMPLIED_ENDS.get(
            tag, ()
        ):
            self._end_block()
        node = Node(tag, self._current, attributes.get("class", ""))
        node.labels, node.weight = _labels_and_weight(tag, attributes)
        self._current = self._add(node)
        self._open[tag] += 1

    def _end_block(self) -> str:
        self._end_text()
        closed_node, self._current = self._current, self._current.parent
        self._open[closed_node.tag] -= 1
        return closed_node.tag


def _labels_and_weight(
    tag: str, attributes: dict[str, str]
) -> tuple[frozenset[str], float]:
    """Return the words in an element's role, classes and id, along with its weight.

    Heading ids are ignored because they only repeat the heading text.
    """
    labels = set()
    weight = FURNITURE if tag in _BOILERPLATE_TAGS else FRAME if tag == "form" else 1.0
    for key in attributes.keys() & (
        {"role", "class"} if tag in HEADINGS else _LABEL_ATTRIBUTES
    ):
        for name in _IGNORED_LABEL_PATTERN.sub("", attributes[key]).split():
            words = set(map(str.lower, _LABEL_WORD_PATTERN.findall(name)))
            labels |= words
            weight = min(weight, _compute_label_weight(words, may_be_topic=key == "id"))
    return frozenset(labels), 0.0 if _is_hidden(attributes) else weight


def _compute_label_weight(words: set[str], may_be_topic: bool) -> float:
    if not words & _BOILERPLATE_HINT_WORDS:
        return 1.0
    if words <= _LAYOUT_WORDS | _GENERIC_WORDS:
        return FRAME
    if words <= _BOILERPLATE_HINT_WORDS | _GENERIC_WORDS or (
        words & _BOILERPLATE_WORDS and not may_be_topic
    ):
        return FURNITURE
    return DOUBTFUL


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
