"""Parse the visible text of a web page into blocks, each linked to its containing element.

Parsing is as lenient as a browser's: tags may be unclosed, misplaced or truncated.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from enum import Enum, auto
from functools import lru_cache
from typing import NamedTuple

# HTML tags grouped by how they are parsed: inline, void, raw text, or ignored as non-text.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q "
    "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tag names and class, id or role keywords that identify page sections.
ADVERT_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
BOILERPLATE_NAMES = ADVERT_NAMES | frozenset(
    "aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies copyright dialog discussion foot footer form masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup related replies reply share sidebar "
    "signup social subscribe toolbar topbar widget".split()
)
MAIN_CONTENT_NAMES = frozenset("article content entry main post story".split())

_MARKUP_RE = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
# int() rejects thousands of digits, so truncate long references; eight is still out of range.
_LONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Role(Enum):
    """An element's role, inferred from its own tag and attributes. ``FURNITURE`` is boilerplate."""

    NONE = auto()
    HIDDEN = auto()
    FURNITURE = auto()
    HEADER = auto()
    MAIN = auto()
    ARTICLE = auto()


@dataclass(eq=False, slots=True)
class Element:
    """A node in the page's DOM tree."""

    tag: str
    role: Role
    parent: Element | None
    depth: int
    is_hidden: bool = False
    is_link: bool = False
    #: The nearest block-level ancestor of an inline element; ``None`` for block-level elements.
    host: Element | None = None


class Block(NamedTuple):
    """A run of text between block-level tags, with whitespace collapsed."""

    text: str
    link_share: float
    element: Element


def parse_blocks(page: str) -> tuple[list[Block], list[Element]]:
    """Return a page's text blocks and block-level elements, both in document order."""
    builder = _TreeBuilder()
    for text, is_end_tag, tag, attributes in _iter_tags(page):
        if text:
            builder.add_text(text)
        if tag == "br":
            builder.add_text(" ")
        elif is_end_tag:
            builder.close(tag)
        elif tag:
            builder.open(tag, attributes)
    builder.end_block()
    return builder.blocks, builder.elements


def _iter_tags(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(preceding_text, is_end_tag, tag, attributes)`` for each tag.

    Comments have an empty tag name, and the content of raw text elements is skipped.
    """
    position = 0
    while match := _MARKUP_RE.search(page, position):
        slash, name, attributes = match.groups("")
        text = page[position : match.start()]
        position = match.end()
        tag = name.lower()
        if tag in RAW_TEXT_TAGS and not slash:
            if not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(page, position).end()
            tag = ""
        yield text, bool(slash), tag, attributes
    yield page[position:], False, "", ""


class _TreeBuilder:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.elements = [Element("", Role.NONE, None, 0)]
        self._open = self.elements[:]
        self._open_by_tag: dict[str, list[Element]] = defaultdict(list)
        self._texts: list[str] = []
        self._linked = 0

    def add_text(self, text: str) -> None:
        if not self._open[-1].is_hidden:
            text = (
                html.unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._texts.append(text)
            self._linked += self._open[-1].is_link and len(text.strip())

    def end_block(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            element = self._open[-1].host or self._open[-1]
            self.blocks.append(Block(text, min(self._linked / len(text), 1), element))
        self._texts, self._linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        role = _infer_role(tag, attributes)
        is_inline = tag in IGNORED_TAGS or (
            tag in INLINE_TAGS and role is not Role.FURNITURE
        )
        # Descendants of a hidden inline element, such as an SVG or a button, never split a block.
        is_inline |= self._open[-1].is_hidden and self._open[-1].host is not None
        if not is_inline:
            self.end_block()
            tags_to_close = (
                ("p", *IMPLIED_END_TAGS.get(tag, ())) if tag not in INLINE_TAGS else ()
            )
            while (
                current := self._open[-1].host or self._open[-1]
            ).tag in tags_to_close:
                self._pop_to(current)
        if tag in VOID_TAGS or (role is Role.HIDDEN and attributes.endswith("/")):
            return
        enclosing = self._open[-1]
        element = Element(tag, role, enclosing.host or enclosing, depth=len(self._open))
        element.is_hidden = enclosing.is_hidden or role is Role.HIDDEN
        element.is_link = enclosing.is_link or tag == "a"
        element.host = element.parent if is_inline else None
        self._open.append(element)
        self._open_by_tag[tag].append(element)
        if not is_inline:
            self.elements.append(element)

    def close(self, tag: str) -> None:
        if tag == "p" and not self._open_by_tag[tag]:
            self.end_block()
        for element in self._open_by_tag[tag][-1:]:
            if element.host is None:
                self.end_block()
            # Closing an inline element does not close block-level elements opened inside it.
            if (
                element.host in (None, self._open[-1].host)
                or element.role is Role.HIDDEN
            ):
                self._pop_to(element)

    def _pop_to(self, element: Element) -> None:
        while len(self._open) > element.depth:
            self._open_by_tag[self._open.pop().tag].pop()


def _infer_role(tag: str, attributes: str) -> Role:
    if not attributes:
        return _infer_role_from_names(tag, "")
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_RE.findall(attributes)
    }
    style = attrs.get("style", "").replace(" ", "").lower()
    is_hidden = (
        "hidden" in attrs or "display:none" in style or "visibility:hidden" in style
    )
    if is_hidden and tag not in ("html", "body"):
        return Role.HIDDEN
    return _infer_role_from_names(
        tag, " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    )


@lru_cache(4096)
def _infer_role_from_names(tag: str, labels: str) -> Role:
    names = {tag, *map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", labels))}
    if tag in IGNORED_TAGS:
        return Role.HIDDEN
    if tag in ("html", "body"):
        return Role.NONE
    if names & (ADVERT_NAMES if tag in INLINE_TAGS else BOILERPLATE_NAMES):
        return Role.FURNITURE
    if "header" in names:
        return Role.HEADER
    if tag == "article":
        return Role.ARTICLE
    return Role.MAIN if names & MAIN_CONTENT_NAMES else Role.NONE
