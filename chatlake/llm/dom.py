"""Parse HTML into a tree of block elements and text runs, and extract features for each node."""

import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

from chatlake.llm.markup import BLOCK_TAGS, parse_attributes, clean_text, tokenize_html

# Keywords that commonly identify page sections in tag names, classes, ids and roles. Each entry maps to one bit
# of a node's hint bitmask; the first entry marks the main content.
HINT_WORDS = (
    "article articlebody content entry main post story",
    "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination skip tabs toolbar",
    "banner header masthead topbar",
    "colophon contentinfo copyright foot footer legal",
    "aside complementary rail side sidebar widget widgets",
    "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "ad ads adsbygoogle advert advertisement advertising adverts promo promoted sponsor sponsored",
    "button fieldset form label login newsletter search select signup subscribe",
    "comment comments discussion disqus feedback replies reply respond responses",
    "byline meta popular recommended related share sharing social tags teaser trending",
    "hidden",
)
CONTENT = 1
TEXT = "#text"

_HINT_BITS = {
    word: 1 << bit for bit, words in enumerate(HINT_WORDS) for word in words.split()
}
_STANDALONE_HINT_MASK = _HINT_BITS["ad"] | _HINT_BITS["hidden"]
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Modifier classes such as ``has-sidebar`` or ``tag-ads`` describe the page's state or topic, not the element's role.
_MODIFIER = re.compile(
    r"(?<!\S)(?:(?:has|with|no|is|tag|category)[-_]\S*|\S+[-_](?:open|enabled|disabled|free)(?!\S))"
)
# Prefixes and suffixes commonly attached to a hint keyword, as in ``topnav`` or ``commentlist``.
_AFFIX = re.compile(
    r"\A(?:top|bottom|left|right|main|sub|site|page|user)"
    r"|(?:area|banner|bar|block|box|container|links|list|panel|posts|section|slot|space|unit|wrap|wrapper)\Z"
)
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
_HINT_ATTRIBUTE_PATTERN = re.compile(
    "|".join([*_NAMING_ATTRIBUTES, "hidden", "style"]), re.IGNORECASE
)

_HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))
_PARAGRAPH_TAGS = frozenset({"p", "pre", "blockquote", "figure", "figcaption"})
_LIST_TAGS = frozenset({"ul", "ol", "li", "dl", "dt", "dd"})
_TABLE_TAGS = frozenset(
    {"table", "caption", "thead", "tbody", "tfoot", "tr", "td", "th"}
)
_PROSE_TAGS = _HEADING_TAGS | _PARAGRAPH_TAGS | _LIST_TAGS
_LANDMARK_TAGS = frozenset({"article", "main"})
_BOILERPLATE_TAGS = frozenset({"nav", "header", "footer", "aside"})
# Void elements never have content. Fallback content is rendered only by browsers that do not support the element.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FALLBACK_TAGS = frozenset(
    {"audio", "canvas", "datalist", "noembed", "noframes", "object", "video"}
)
# Open elements that each start tag implicitly closes, in addition to ``p``.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}


@dataclass(eq=False)
class Node:
    """A block element or a run of inline text. Counts are aggregated over its subtree."""

    tag: str
    parent: "Node | None" = field(repr=False)
    hints: int = 0
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    tags: int = 1
    runs: int = 0
    titles: int = 0
    landmarks: int = 0
    children: int = 0
    largest_child: int = 0


def parse_page(html: str) -> list[Node]:
    """Parse HTML and return the nodes that contain text in pre-order, starting with the root."""
    builder = _TreeBuilder()
    for name, attributes, text in tokenize_html(html):
        if name:
            builder.tag(name, attributes)
        if text:
            builder.text(text)
    builder.end_run()
    for node in reversed(builder.nodes):
        if node.chars and (parent := node.parent):
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.tags += node.tags
            parent.runs += node.runs
            parent.titles += node.titles
            parent.landmarks += node.landmarks
            parent.children += 1
            parent.largest_child = max(parent.largest_child, node.chars)
    return [node for node in builder.nodes if node.chars]


def extract_node_features(nodes: list[Node]) -> list[tuple]:
    """Return each node's features: type, hints, text and link densities, sibling stats and relative position."""
    if not nodes:
        return []
    root = nodes[0]
    contexts = _build_node_contexts(nodes)
    densest = _find_densest_container(nodes, contexts)
    title_block = _find_title_container(nodes, contexts)
    densest_start = contexts[densest].start
    title_block_start = contexts[title_block].start
    features = []
    for node in nodes:
        (
            depth,
            start,
            sibling_idx,
            hints,
            in_landmark,
            in_boilerplate_tag,
            boilerplate,
            content_depth,
        ) = contexts[node]
        parent = node.parent or node
        end = start + node.chars
        element = parent if node.tag == TEXT else node
        tag = element.tag
        container = element.parent or element
        features.append(
            (
                node is not element,
                tag == "h1",
                tag in _HEADING_TAGS,
                tag in _PARAGRAPH_TAGS,
                tag in _LIST_TAGS,
                tag in _TABLE_TAGS,
                depth,
                element.hints & CONTENT,
                element.hints > CONTENT,
                *[hints >> bit & 1 for bit in range(len(HINT_WORDS))],
                in_landmark,
                in_boilerplate_tag,
                root.landmarks > 0,
                node.landmarks > 0,
                node.titles > 0,
                boilerplate.chars / root.chars if boilerplate else -1,
                boilerplate.titles > 0 if boilerplate else -1,
                content_depth > contexts[boilerplate].depth if boilerplate else -1,
                node.chars,
                node.chars / root.chars,
                node.chars / node.tags,
                node.chars / node.runs,
                node.link_chars / node.chars,
                container.link_chars / container.chars,
                container.chars / container.runs,
                parent.children,
                sibling_idx / parent.children,
                node.chars / parent.largest_child,
                _classify_span_relation(
                    start, end, densest_start, densest_start + densest.chars
                ),
                (
                    _classify_span_relation(
                        start,
                        end,
                        title_block_start,
                        title_block_start + title_block.chars,
                    )
                    if title_block.titles
                    else -1
                ),
                depth - (node is not element) - contexts[densest].depth,
                depth - (node is not element) - contexts[title_block].depth,
            )
        )
    return features


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node("#page", None)]
        self._current = self.nodes[0]
        self._open = Counter()
        # Defer creating nodes for inline elements until they have content, so empty icons do not split a text run.
        self._waiting: list[tuple[str, str]] = []
        self._run = []
        self._link_chars = 0
        self._inline_tags = 0
        self._in_link = False

    def tag(self, name: str, attributes: str) -> None:
        if name in BLOCK_TAGS:
            self._start_waiting()
            self._start(name, attributes)
        elif name in ("br", "/br"):
            self._run.append(" ")
        elif name[0] == "/":
            self._end(name[1:])
        elif (
            self._open[name]
            or self._is_waiting(name)
            or _is_standalone_element(name, attributes)
        ):
            self._waiting.append((name, attributes))
        else:
            self._inline_tags += 1
        self._in_link = name == "a" or self._in_link and name != "/a"

    def text(self, raw_text: str) -> None:
        if self._waiting and not raw_text.isspace():
            self._start_waiting()
        self._run.append(raw_text)
        self._link_chars += self._in_link and len(raw_text.strip())

    def end_run(self) -> None:
        if self._run and (text := clean_text("".join(self._run))):
            link_chars = min(self._link_chars, len(text))
            self.nodes.append(
                Node(
                    TEXT,
                    self._current,
                    0,
                    text,
                    len(text),
                    link_chars,
                    self._inline_tags + 1,
                    runs=1,
                )
            )
        self._run, self._link_chars, self._inline_tags = [], 0, 0

    def _is_waiting(self, name: str) -> bool:
        return bool(self._waiting) and self._waiting[-1][0] == name

    def _start_waiting(self) -> None:
        for name, attributes in self._waiting:
            self._start(name, attributes)
        self._waiting.clear()

    def _end(self, name: str) -> None:
        if self._is_waiting(name):
            self._waiting.pop()
        elif name in BLOCK_TAGS or self._open[name]:
            self._waiting.clear()
            self.end_run()
            while self._open[name] and self._close() != name:
                pass

    def _start(self, name: str, attributes: str) -> None:
        self.end_run()
        while name in BLOCK_TAGS and self._current.tag in (
            "p",
            *_IMPLIED_END_TAGS.get(name, ()),
        ):
            self._close()
        if name != "hr":
            hints = 0 if name == "body" else _get_element_hints(name, attributes)
            self._current = Node(
                name,
                self._current,
                hints,
                titles=name == "h1",
                landmarks=name in _LANDMARK_TAGS,
            )
            self.nodes.append(self._current)
            self._open[name] += 1

    def _close(self) -> str:
        closed, self._current = self._current, self._current.parent
        self._open[closed.tag] -= 1
        return closed.tag


class _NodeContext(NamedTuple):
    """A node's position and inherited state. ``marked`` is the nearest ancestor-or-self with a boilerplate hint."""

    depth: int = 0
    start: int = 0
    number: int = 0
    hints: int = 0
    in_landmark: bool = False
    in_frame: bool = False
    marked: Node | None = None
    content_depth: int = 0


def _is_standalone_element(name: str, attributes: str) -> bool:
    """Return whether an inline element needs its own node: an ad, a hidden element or a custom element with hints."""
    if name in _VOID_TAGS or attributes.endswith("/"):
        return False
    hints = _get_element_hints(name, attributes)
    return bool(hints if "-" in name else hints & _STANDALONE_HINT_MASK)


def _get_element_hints(name: str, attributes: str) -> int:
    hints = (
        _get_name_hints(name)
        if "-" in name
        else _HINT_BITS.get("hidden" if name in _FALLBACK_TAGS else name, 0)
    )
    if attributes and _HINT_ATTRIBUTE_PATTERN.search(attributes):
        attrs = parse_attributes(attributes)
        hints |= _get_name_hints(
            " ".join(attrs.get(key, "") for key in _NAMING_ATTRIBUTES)
        )
        if (
            "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or _INVISIBLE.search(attrs.get("style", ""))
        ):
            hints |= _HINT_BITS["hidden"]
    return hints


def _get_name_hints(names: str) -> int:
    hints = 0
    for word in map(str.lower, _WORD.findall(_MODIFIER.sub("", names))):
        hints |= _HINT_BITS.get(word) or _HINT_BITS.get(_AFFIX.sub("", word), 0)
    return hints


def _build_node_contexts(nodes: list[Node]) -> dict[Node, _NodeContext]:
    contexts = {nodes[0]: _NodeContext()}
    child_counts = Counter()
    offset = 0
    for node in nodes[1:]:
        (
            depth,
            _,
            _,
            hints,
            in_landmark,
            in_boilerplate_tag,
            boilerplate,
            content_depth,
        ) = contexts[node.parent]
        contexts[node] = _NodeContext(
            depth + 1,
            offset,
            child_counts[node.parent],
            hints | node.hints,
            in_landmark or node.tag in _LANDMARK_TAGS,
            in_boilerplate_tag or node.tag in _BOILERPLATE_TAGS,
            node if node.hints > CONTENT else boilerplate,
            depth + 1 if node.hints == CONTENT else content_depth,
        )
        child_counts[node.parent] += 1
        offset += len(node.text)
    return contexts


def _find_densest_container(
    nodes: list[Node], contexts: dict[Node, _NodeContext]
) -> Node:
    """Return the element whose own paragraphs contain the most non-link text, down-weighting likely boilerplate."""
    containers, scores = {}, Counter()
    for node in nodes:
        containers[node] = (
            containers[node.parent]
            if node.tag == TEXT or node.tag in _PROSE_TAGS
            else node
        )
        if node.tag == TEXT:
            boilerplate = contexts[node].marked
            is_likely_boilerplate = (
                contexts[node].in_frame or boilerplate and not boilerplate.titles
            )
            scores[containers[node]] += (node.chars - node.link_chars) * (
                0.001 if is_likely_boilerplate else 1
            )
    return max(scores, key=scores.get)


def _find_title_container(
    nodes: list[Node], contexts: dict[Node, _NodeContext]
) -> Node:
    """Return the smallest element containing the most likely title plus other text, or the root if there is no h1."""
    titles = [node for node in reversed(nodes) if node.tag == "h1"] or nodes[:1]
    title = node = min(
        titles,
        key=lambda n: (not contexts[n].in_landmark, contexts[n].marked is not None),
    )
    while node.parent and (node.chars == title.chars or node.tag in _BOILERPLATE_TAGS):
        node = node.parent
    return node


def _classify_span_relation(
    start: int, end: int, other_start: int, other_end: int
) -> int:
    """Classify a text span as before (0), after (1), enclosing (2) or within (3) another span."""
    if end <= other_start or start >= other_end:
        return int(start >= other_end)
    return 3 if other_start <= start and end <= other_end else 2
