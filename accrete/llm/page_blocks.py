"""Parse a web page into a sequence of leaf blocks: the runs of text between block-level tags."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# In labelled pages, this attribute is "1" for main content and "0" otherwise. Children inherit it.
LABEL_ATTRIBUTE = "data-main"

# Inline elements, void elements (no end tag), and elements skipped as non-text content.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big br button cite code data del dfn em font i img input ins kbd
    label mark nobr noscript picture q rp rt ruby s samp script small source span strike strong
    style sub sup svg template time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
}

_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False)
class Element:
    """A parsed HTML element.

    ``names`` holds its tag and its class, id and role tokens. ``prose`` is its non-link text length.
    """

    tag: str
    names: list[str]
    parent: Element | None = None
    container: Element | None = None
    depth: int = 0
    in_link: bool = False
    is_unread: bool = False
    is_main: bool = False
    inline_names: frozenset[str] = frozenset()
    has_headline: bool = False
    prose: int = 0


@dataclass
class Block:
    """A run of text, with its containing element and the number of characters inside links.

    ``shared_depth`` is the depth of its lowest common ancestor with the previous block.
    ``inline_names`` come from the nearest named inline element, if it encloses all the text.
    """

    text: str
    element: Element
    linked: int
    shared_depth: int
    is_main: bool
    inline_names: frozenset[str]


def read_page(html: str) -> tuple[list[Element], list[Block]]:
    """Parse HTML into block-level elements (parents first) and blocks, tolerating bad markup."""
    parser = _BlockParser()
    parser.feed(html)
    # Any input still buffered is either text or markup truncated by the end of the page.
    if not parser.rawdata.startswith("<"):
        parser.close()
    parser.end_block()
    for element in reversed(parser.elements[1:]):
        element.parent.prose += element.prose
        element.parent.has_headline |= element.has_headline or element.tag == "h1"
    return parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [Element("", [])]
        self.blocks: list[Block] = []
        self._open = self.elements[:]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = self._shared_depth = 0
        self._is_main = False
        self._inline_names: frozenset[str] | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag not in _INLINE_TAGS and not self._open[-1].is_unread
        if is_block:
            self.end_block()
            while (
                open_tag := self._container().tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return

        enclosing = self._open[-1]
        parent = self._container()
        element = Element(
            tag,
            [f"<{tag}>"],
            parent,
            None if is_block else parent,
            parent.depth + 1,
            enclosing.in_link or tag == "a",
            enclosing.is_unread or tag in _SKIPPED_TAGS,
            enclosing.is_main,
        )
        for name, value in attrs:
            if name in ("class", "id", "role", "itemprop"):
                element.names += map(str.lower, _NAME_WORD_PATTERN.findall(value or ""))
            elif (
                name == "hidden"
                or name == "style"
                and _HIDDEN_STYLE_PATTERN.search(value or "")
            ):
                element.names.append("hidden")
                element.is_unread |= not is_block
            elif name == LABEL_ATTRIBUTE:
                element.is_main = value == "1"
        self._open.append(element)
        self._open_tags[tag] += 1
        if is_block:
            self.elements.append(element)
        else:
            element.inline_names = (
                frozenset(element.names[1:]) or enclosing.inline_names
            )

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            element = self._open[-1]
            if element.container is None:
                self.end_block()
                self._shared_depth = min(self._shared_depth, element.depth - 1)
            self._open_tags[self._open.pop().tag] -= 1
            if element.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_unread:
            self._pieces.append(data)
            self._linked += element.in_link * len(data)
            if not data.isspace():
                self._is_main, names = element.is_main, element.inline_names
                common_names = self._inline_names
                self._inline_names = (
                    names if common_names is None else names & common_names
                )

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip "<![...>" as browsers do, where the base class would raise an error."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            element = self._container()
            link_chars = min(self._linked, len(text))
            metadata = self._shared_depth, self._is_main, self._inline_names
            self.blocks.append(Block(text, element, link_chars, *metadata))
            element.prose += len(text) - link_chars
            self._shared_depth = element.depth
        self._pieces, self._linked, self._inline_names = [], 0, None

    def _container(self) -> Element:
        """Return the innermost open block-level element."""
        return self._open[-1].container or self._open[-1]
