"""Parse the visible text of an HTML page into blocks, each linked to its enclosing elements.

The parser makes a single linear-time pass and is as lenient as a browser: it tolerates missing or
unmatched end tags and arbitrarily deep nesting.
"""

import html
import re
from collections import defaultdict
from typing import NamedTuple

# HTML tags, grouped by how they affect the text around and inside them.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)
_LINE_BREAK_TAGS = frozenset("body br head hr html".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)

# The open block elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
    **dict.fromkeys(["p", *HEADING_TAGS], HEADING_TAGS),
}

_MARKUP_RE = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*>?",
    re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*+=\s*("[^"]*"|'[^']*'|\S*))?""")
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_RE = re.compile(r"&#[0-9]{100,};?")


class Element(NamedTuple):
    """A block element. Element 0 is the page root, and parents precede their children."""

    parent: int
    tag: str
    # Space-separated class, id and role attribute values.
    names: str


class TextBlock(NamedTuple):
    """Text between two rendered line breaks, with whitespace collapsed and entities decoded."""

    element: int
    text: str
    link_characters: int


def parse_blocks(page: str) -> tuple[list[Element], list[TextBlock]]:
    """Return a page's block elements and non-empty text blocks, both in document order."""
    parser, position = _BlockParser(), 0
    while match := _MARKUP_RE.search(page, position):
        if match.start() > position:
            parser.add_text(page[position : match.start()])
        position = match.end()
        slash, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in _LINE_BREAK_TAGS:
            parser.end_block()
        elif slash:
            parser.close(tag)
        elif tag in _END_TAG_PATTERNS and not attributes.endswith("/"):
            position = _END_TAG_PATTERNS[tag].search(page, position).end()
        elif tag in _BLOCK_TAGS or (
            tag and tag not in _VOID_TAGS and not _is_self_closed(attributes)
        ):
            parser.open(tag, attributes)
    parser.add_text(page[position:])
    parser.end_block()
    return parser.elements, parser.blocks


def _is_self_closed(attributes: str) -> bool:
    """Check for a self-closing tag. A slash that ends an unquoted value is part of that value."""
    return attributes == "/" or attributes.endswith((" /", '"/', "'/"))


class _OpenElement(NamedTuple):
    tag: str
    # Index of the nearest block element.
    element: int
    is_hidden: bool


class _BlockParser:
    def __init__(self):
        self.elements = [Element(0, "body", "")]
        self.blocks: list[TextBlock] = []
        self._stack = [_OpenElement("body", 0, False)]
        # Stack positions of the open elements, keyed by tag.
        self._depths: dict[str, list[int]] = defaultdict(list)
        # Stack depth when the current link was opened; 0 outside a link.
        self._link_depth = 0
        self._parts: list[str] = []
        self._link_characters = 0

    def add_text(self, text: str) -> None:
        if self._stack[-1].is_hidden:
            return
        if "&" in text:
            text = html.unescape(
                _OVERLONG_CHARREF_RE.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self._parts.append(text)
        if self._link_depth:
            self._link_characters += len(" ".join(text.split()))

    def end_block(self) -> None:
        if self._parts and not self._stack[-1].is_hidden:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    TextBlock(self._stack[-1].element, text, self._link_characters)
                )
            self._parts, self._link_characters = [], 0

    def open(self, tag: str, attribute_text: str) -> None:
        attribute_pairs = _ATTRIBUTE_RE.findall(attribute_text)
        attributes = {
            name.lower(): value.strip("\"'") for name, value in attribute_pairs
        }
        if tag == "a":
            self.close(tag)
            self._link_depth = len(self._stack) if "href" in attributes else 0
        elif tag in _BLOCK_TAGS:
            self.end_block()
            while (
                open_tag := self._open_block()
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(open_tag)
        _, element_id, is_hidden = self._stack[-1]
        if tag in _BLOCK_TAGS:
            names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
            self.elements.append(Element(element_id, tag, names))
            element_id = len(self.elements) - 1
        self._depths[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(
                tag, element_id, is_hidden or _is_hidden_element(tag, attributes)
            )
        )

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        elif tag == "a":
            self._link_depth = 0
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        # Closing an inline formatting tag does not close the block elements still open inside it.
        has_open_blocks = self._stack[depth].element != self._stack[-1].element
        if (
            has_open_blocks
            and tag not in _BLOCK_TAGS
            and not self._stack[depth].is_hidden
        ):
            return
        while len(self._stack) > depth:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self.end_block()
            self._depths[self._stack.pop().tag].pop()
        if depth < self._link_depth:
            self._link_depth = 0

    def _open_block(self) -> str:
        return self.elements[self._stack[-1].element].tag


def _is_hidden_element(tag: str, attributes: dict[str, str]) -> bool:
    return (
        tag in _INVISIBLE_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_RE.search(attributes.get("style", "")) is not None
    )
