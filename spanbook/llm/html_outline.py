"""A lenient HTML parser that produces text fragments and the elements that span them."""

import html
import re
from collections import Counter
from collections.abc import Callable, Iterable
from itertools import accumulate, groupby

import xxhash

# HTML tag names, grouped by parsing and layout behaviour.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?:[\s/][^>]*+)?>|\Z", re.I)
    for tag in "iframe noscript script style textarea title".split()
}
# The open blocks that each start tag implicitly closes. Any block closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    **dict.fromkeys(["p", *HEADINGS], {"p", *HEADINGS}),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z)) | [!?][^>]*+>?
          | (/?) ([A-Za-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >? )""",
    re.S | re.X,
)


class Element:
    """An HTML element that spans ``pieces[start:end]`` of its outline.

    ``parent`` is the enclosing block. A block with text has a ``digest`` of its subtree's block
    tags and words, ignoring attributes and inline markup.
    """

    def __init__(
        self, tag: str, attributes: str, start: int, parent: "Element | None"
    ) -> None:
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.start = self.end = start
        self.is_block = tag in BLOCK_TAGS
        self.is_leaf = True
        self.digest: int | None = None
        self.content: list[str] = []

    def holds(self, other: "Element") -> bool:
        """Return whether ``other`` is this element or one of its descendants."""
        return self.start <= other.start and other.end <= self.end


def with_ancestors(elements: Iterable[Element]) -> set[Element]:
    """Return the given elements and all their ancestor blocks."""
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


class Outline:
    """A parsed page: its ``elements`` and decoded text ``pieces``, with None between blocks.

    Scripts, styles and comments are skipped, and unbalanced tags are repaired. The representation
    is flat, so it supports any nesting depth.
    """

    def __init__(self, source: str) -> None:
        self.pieces: list[str | None] = []
        self.elements: list[Element] = []
        self.root = self._block = Element("body", "", 0, None)
        self._open = [self.root]
        self._open_blocks: Counter[str] = Counter()

        position = 0
        while markup := _MARKUP_PATTERN.search(source, position):
            if markup.start() > position:
                self._add_text(source[position : markup.start()])
            position = markup.end()
            slash, tag, attributes = markup.groups()
            if not tag or (tag := tag.lower()) in _DOCUMENT_TAGS:
                continue
            if slash:
                self._end_tag(tag)
            elif tag in _RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(source, position).end()
            else:
                self._start_tag(tag, attributes)
        self._add_text(source[position:])
        while len(self._open) > 1:
            self._close()
        self.root.end = len(self.pieces)

    def delete(self, predicate: Callable[[Element], bool]) -> None:
        """Remove the elements that match ``predicate``, including their text and descendants."""
        remaining, deleted_until = [], 0
        for element in self.elements:
            if element.start < deleted_until:
                continue
            if predicate(element):
                start, deleted_until = element.start, element.end
                placeholder = None if element.is_block else ""
                self.pieces[start:deleted_until] = [placeholder] * (
                    deleted_until - start
                )
            else:
                remaining.append(element)
        self.elements = remaining

    def sizes(self) -> Callable[[Element], int]:
        """Return a function that gives an element's character count as of this call."""
        prefix_sums = [
            0,
            *accumulate(len(piece.strip()) if piece else 0 for piece in self.pieces),
        ]
        return lambda element: prefix_sums[element.end] - prefix_sums[element.start]

    def text(self, element: Element) -> str:
        """Return an element's text, one block per line, with whitespace collapsed."""
        runs = groupby(
            self.pieces[element.start : element.end], lambda piece: piece is not None
        )
        blocks = (" ".join("".join(run).split()) for is_text, run in runs if is_text)
        return "\n".join(filter(None, blocks))

    def _add_text(self, raw_text: str) -> None:
        try:
            text = html.unescape(raw_text)
        except ValueError:
            # Numeric references with thousands of digits exceed Python's int conversion limit.
            text = html.unescape(re.sub(r"&#[0-9]{99,};?", "\ufffd", raw_text))
        self.pieces.append(text)
        self._block.content.append(text)

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and tag not in BLOCK_TAGS and tag != "a"
        ):
            if tag in BLOCK_TAGS:
                self.pieces.append(None)
            return
        if tag in BLOCK_TAGS:
            while self._block.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close()
        element = Element(tag, attributes, len(self.pieces), self._block)
        self.elements.append(element)
        self._open.append(element)
        self.pieces.append(None if element.is_block else "")
        if element.is_block:
            self._block.is_leaf, self._block = False, element
            self._open_blocks[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if tag not in BLOCK_TAGS:
            # An inline end tag can only match the last few open elements in the current block.
            stack_top = self._open[-8:]
            is_open = any(e.tag == tag and e.parent is self._block for e in stack_top)
        elif not (is_open := self._open_blocks[tag] > 0):
            self.pieces.append(None)
        while is_open:
            is_open = self._close().tag != tag

    def _close(self) -> Element:
        element = self._open.pop()
        if element.is_block:
            self.pieces.append(None)
            self._open_blocks[element.tag] -= 1
            self._block = element.parent
            if words := "".join(element.content).encode().split():
                subtree = b" ".join([element.tag.encode(), *words])
                element.digest = xxhash.xxh3_64_intdigest(subtree) >> 1
                self._block.content.append(f" <{element.digest}> ")
        element.end = len(self.pieces)
        return element
