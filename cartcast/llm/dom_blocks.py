"""Parse an HTML page into leaf blocks: the runs of visible text between block-level tags, each with
its position in the element tree.

The parser accepts malformed markup and runs in linear time. Optional end tags are implied, unmatched
end tags are ignored, and any elements still open are closed at the end of the page.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

from cartcast.llm.html_text import unescape_html

# HTML block-level elements and void elements.
_BLOCK_LEVEL_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre search section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# These wrap every page, so they carry no information about individual blocks.
_DOCUMENT_TAGS = frozenset({"body", "head", "html"})

# Elements whose content is not rendered as text. Raw text content is not parsed as markup either.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE)
    for name in "iframe noembed noframes noscript script style textarea title".split()
}

# The open blocks that each start tag implicitly closes. Other block-level tags only close a <p>.
_CELL_TAGS = {"p", "td", "th", "caption"}
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    **dict.fromkeys(["dd", "dt"], {"p", "dd", "dt"}),
    **dict.fromkeys(["td", "th"], _CELL_TAGS),
    "tr": {*_CELL_TAGS, "tr"},
    **dict.fromkeys(["tbody", "tfoot"], {*_CELL_TAGS, "tr", "tbody", "thead"}),
}

# Every alternative also matches at the end of input, so unclosed markup is scanned only once.
_MARKUP = re.compile(
    r"""<(?: (/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
           | !--(?:-?>|.*?(?:--!?>|\Z))
           | [/!?][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Element:
    """A DOM element. ``names`` concatenates its id, classes and role, ``number`` is its index in
    document order, and ``block_depth`` is the depth of its nearest block-level ancestor or itself.
    """

    tag: str
    names: str
    parent: int
    number: int
    depth: int
    block_depth: int
    is_link: bool
    is_hidden: bool


class Block(NamedTuple):
    """A line of text and its enclosing block-level element. ``holder`` is the outermost element that
    holds its words, which is an inline element if one wraps them all."""

    text: str
    linked_chars: int
    element: Element
    holder: Element


@dataclass
class Dom:
    """A page's title, leaf blocks and elements. The first element is the document root."""

    title: str = ""
    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)

    @classmethod
    def parse(cls, html: str) -> Dom:
        """Parse HTML, decoding character references and collapsing whitespace. A single ``<br>``
        counts as whitespace; two in a row end a block."""
        builder = _DomBuilder()
        position = int(html.startswith("\ufeff"))
        while markup := _MARKUP.search(html, position):
            start, end = markup.span()
            if position < start:
                builder.add_text(html[position:start])
            position = end
            is_end_tag, tag, attributes = markup.groups()
            if not tag or (tag := tag.lower()) in _DOCUMENT_TAGS:
                continue
            if is_end_tag:
                builder.close(tag)
            elif tag not in _RAW_TEXT_END_PATTERNS:
                builder.open(tag, attributes)
            elif not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, end).start()
                if tag == "title" and not builder.dom.title:
                    builder.dom.title = " ".join(
                        unescape_html(html[end:position]).split()
                    )
        builder.add_text(html[position:])
        builder.end_block()
        return builder.dom


class _DomBuilder:
    def __init__(self) -> None:
        self._path = [Element("body", "", 0, 0, 0, 0, False, False)]
        self.dom = Dom(elements=self._path.copy())
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._runs: list[str] = []
        self._holder: Element | None = None
        self._linked_chars, self._after_break = 0, False

    def add_text(self, text: str) -> None:
        element = self._path[-1]
        if element.is_hidden:
            return
        text = unescape_html(text)
        if text and not text.isspace():
            self._after_break = False
            if element.is_link:
                self._linked_chars += len(text.strip())
            if self._holder is None or element.depth < self._holder.depth:
                self._holder = element
            elif self._path[self._holder.depth] is not self._holder:
                self._holder = self._path[element.block_depth]
        if self._holder:
            self._runs.append(text)

    def end_block(self) -> None:
        if self._holder:
            text = "".join(self._runs).strip()
            if "  " in text or not text.isprintable():
                text = " ".join(text.split())
            linked_chars = min(self._linked_chars, len(text))
            element = self._nearest_block()
            self.dom.blocks.append(Block(text, linked_chars, element, self._holder))
            self._runs, self._holder, self._linked_chars = [], None, 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            if tag == "hr" or tag == "br" and self._after_break:
                self.end_block()
            elif tag == "br":
                self.add_text(" ")
                self._after_break = True
            return
        if tag in _NON_TEXT_TAGS and attributes.endswith("/"):
            return
        if is_block := tag in _BLOCK_LEVEL_TAGS:
            self.end_block()
            while (block := self._nearest_block()).tag in _IMPLIED_END_TAGS.get(
                tag, ("p",)
            ):
                self._close_from(block.depth)
        elif tag == "a":
            self.close(tag)
        names, has_href, is_hidden = _parse_attributes(attributes)
        parent, depth = self._path[-1], len(self._path)
        element = Element(
            tag,
            f"{tag} {names}" if "-" in tag else names,
            parent.number,
            len(self.dom.elements),
            depth,
            depth if is_block else parent.block_depth,
            parent.is_link or has_href,
            parent.is_hidden or is_hidden or tag in _NON_TEXT_TAGS,
        )
        self._path.append(element)
        self._depths[tag].append(depth)
        self.dom.elements.append(element)

    def close(self, tag: str) -> None:
        if depths := self._depths.get(tag):
            depth, block = depths[-1], self._nearest_block()
            if depth > block.depth:
                self._close_from(depth)
            elif (
                tag in _BLOCK_LEVEL_TAGS
                or self._path[depth].is_hidden
                or self._path[depth].is_link
            ):
                self.end_block()
                self._close_from(depth)

    def _nearest_block(self) -> Element:
        return self._path[self._path[-1].block_depth]

    def _close_from(self, depth: int) -> None:
        while len(self._path) > depth:
            self._depths[self._path.pop().tag].pop()


@lru_cache(maxsize=256)
def _parse_attributes(attributes: str) -> tuple[str, bool, bool]:
    """Return an element's names, whether it has an ``href``, and whether it is hidden."""
    values = {
        name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(filter(None, map(values.get, ("id", "class", "role", "itemprop"))))
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return names, "href" in values, is_hidden
