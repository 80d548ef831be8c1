"""Parse a web page into text blocks and a tree of layout boxes.

A box is a container element, or any block element with a class or id. Plain paragraphs, headings
and list items are text blocks of their enclosing box. Adjacent sibling boxes with the same
structure are merged into one node, so articles of any length share a layout.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from itertools import groupby
from typing import NamedTuple

# Tokenizes HTML into text followed by a tag's (slash, name, attributes). Comments and non-prose
# elements match as a single token with no name. Unclosed markup extends to the end of the input.
MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|template|iframe|select|button|svg)
          (?=[\s>])[^>]*+(?<!/)>.*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
        | [!?][^>]*+>? )""",
    re.I | re.S | re.X,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

CONTAINER_TAGS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form header main menu nav "
    "ol section table td th ul".split()
)
TEXT_BLOCK_TAGS = frozenset(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary tr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and words in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies share sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)
COMMENT_WORDS = frozenset("comment comments replies".split())
STATE_CLASS_PATTERN = re.compile(r"\b(?:has|with|without|no|is|tag|category)[-_]\S+")
LINK_DENSITY_THRESHOLD = 0.7

# Boilerplate confidence levels. A class, id or role is only a hint, because sites also name boxes
# after their neighbours and features. Boilerplate tags count as DECLARED, as do boxes named as
# comment sections that contain no headline.
UNMARKED, HINTED, DECLARED = range(3)


class Node(NamedTuple):
    """A layout node. ``label`` is the box's tag and first class, id or role, ``headline`` is
    whether it contains an h1, and ``furniture`` is its boilerplate confidence level."""

    parent: int
    label: str
    headline: bool
    furniture: int = UNMARKED


@dataclass(slots=True)
class Box:
    label: str
    parent: "Box | None"
    in_article: bool = False
    hidden: bool = False
    furniture: int = UNMARKED
    headline: bool = False
    has_prose: bool = False
    has_text: bool = False
    shape: int = 0
    node: int | None = None
    children: list["Box"] = field(default_factory=list)


def outline(html: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Return a page's layout nodes, parents first, and its (node, text) blocks in document order.

    Only hidden elements and link-only boxes are dropped, never a box because of its tag or name.
    """
    parser = _PageParser()
    parts = [*MARKUP_PATTERN.split(html), None, "/", "html", ""]
    for text, slash, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            parser.add_text(text)
        if tag:
            parser.add_tag(tag.lower(), attributes, is_end=bool(slash))
    blocks = [
        (box, text)
        for box, text, is_link_heavy in parser.blocks
        if box.has_prose or not is_link_heavy
    ]
    _prune_empty_boxes(parser.boxes, blocks)
    layout = _build_layout(parser.boxes)
    return layout, [(box.node, text) for box, text in blocks if box.node is not None]


class _PageParser:
    """Collects a page's boxes, and its text blocks as (box, text, is_link_heavy) tuples."""

    def __init__(self):
        self.boxes, self.blocks = [Box("", None)], []
        self.stack = [("", self.boxes[0])]
        self.open_tags = Counter()
        self.pieces = []
        self.link_chars = 0
        self.links = 0
        self.in_link = False

    def add_text(self, text: str) -> None:
        self.pieces.append(unescape(text))
        self.link_chars += len(text) * self.in_link

    def add_tag(self, tag: str, attributes: str, is_end: bool) -> None:
        if tag == "a":
            self.in_link = not is_end and "href" in attributes.lower()
            self.links += self.in_link
        elif tag == "br":
            self.pieces.append(" ")
        elif tag in ("hr", "body", "html"):
            self._end_block()
        elif tag in TEXT_BLOCK_TAGS or tag in CONTAINER_TAGS:
            self._end_block()
            if is_end:
                self._close(tag)
            else:
                self._open(tag, attributes)

    def _end_block(self) -> None:
        tag, box = self.stack[-1]
        if block := " ".join("".join(self.pieces).split()):
            is_link_heavy = (
                self.link_chars >= LINK_DENSITY_THRESHOLD * len(block) and tag != "h1"
            )
            is_menu = (
                self.links > 1
                and 2 * self.link_chars >= len(block)
                and tag not in TEXT_BLOCK_TAGS
            )
            box.has_prose |= not is_link_heavy or box.label == "article"
            box.headline |= tag == "h1"
            if not is_menu and not box.hidden:
                self.blocks.append((box, block, is_link_heavy))
        self.pieces, self.link_chars, self.links = [], 0, 0

    def _open(self, tag: str, attributes: str) -> None:
        while (
            current_tag := self.stack[-1][0]
        ) == "p" or current_tag in IMPLIED_END_TAGS.get(tag, ()):
            self._close(current_tag)
        parent = self.stack[-1][1]
        if child := (attributes or tag in CONTAINER_TAGS) and _create_box(
            tag, attributes, parent
        ):
            self.boxes.append(child)
        self.stack.append((tag, child or parent))
        self.open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        closed_tag, self.in_link = None, False
        while closed_tag != tag and self.open_tags[tag]:
            closed_tag, _ = self.stack.pop()
            self.open_tags[closed_tag] -= 1


def _prune_empty_boxes(boxes: list[Box], blocks: list[tuple[Box, str]]) -> None:
    """Build the tree bottom-up, assigning shape ids and attaching only boxes that contain text."""
    for box, _ in blocks:
        box.has_text = True
    shape_ids = {}
    for box in reversed(boxes):
        box.children.reverse()
        if box.headline and box.label.partition(" ")[0] not in BOILERPLATE_TAGS:
            box.furniture = min(box.furniture, HINTED)
        child_shapes = [
            shape for shape, _ in groupby(child.shape for child in box.children)
        ]
        box.shape = shape_ids.setdefault(
            (box.label, box.headline, box.furniture, *child_shapes), len(shape_ids)
        )
        if (parent := box.parent) and box.has_text:
            parent.children.append(box)
            parent.has_text, parent.headline = True, parent.headline or box.headline


def _build_layout(boxes: list[Box]) -> list[Node]:
    """Build the layout from the pruned tree and set each remaining box's node index."""
    layout = [Node(-1, "", boxes[0].headline)]
    node_ids = {}
    boxes[0].node = 0
    for box in (box for box in boxes if box.node is not None):
        for run_index, (_, siblings) in enumerate(
            groupby(box.children, lambda child: child.shape)
        ):
            for child in siblings:
                child.node = node_ids.setdefault((box.node, run_index), len(layout))
            if child.node == len(layout):
                layout.append(
                    Node(box.node, child.label, child.headline, child.furniture)
                )
    return layout


def _create_box(tag: str, attributes: str, parent: Box) -> Box | None:
    parsed_attrs = {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(parsed_attrs.get(name, "") for name in ("class", "id", "role"))
    hidden = "hidden" in parsed_attrs or "display:none" in parsed_attrs.get(
        "style", ""
    ).replace(" ", "")
    if tag not in CONTAINER_TAGS and not hidden and not names.strip():
        return None
    label = " ".join([tag, *re.sub(r"\d+", "", names).split()[:1]])
    if tag == "article" or parsed_attrs.get("role") == "article":
        label = "article"
    elif tag == "main" or parsed_attrs.get("role") == "main":
        label = "main"
    words = {
        word.lower()
        for word in re.findall(
            "[A-Z]?[a-z]+|[A-Z]+", STATE_CLASS_PATTERN.sub("", names)
        )
    }
    is_article_header = tag == "header" and parent.in_article
    if label == "main":
        boilerplate_level = UNMARKED
    elif tag in BOILERPLATE_TAGS and not is_article_header or words & COMMENT_WORDS:
        boilerplate_level = DECLARED
    else:
        boilerplate_level = (
            HINTED
            if is_article_header or tag == "form" or words & BOILERPLATE_WORDS
            else UNMARKED
        )
    in_article = parent.in_article or label in ("article", "main")
    return Box(label, parent, in_article, parent.hidden or hidden, boilerplate_level)


def build_child_lists(layout: list[Node]) -> list[list[int]]:
    children = [[] for _ in layout]
    for index, node in enumerate(layout[1:], 1):
        children[node.parent].append(index)
    return children
