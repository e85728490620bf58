"""Parse an HTML page into block elements, each with its text and a hash of its subtree.

Tags are matched by a single regex, in linear time and without recursion, so malformed or deeply
nested markup costs no more to parse.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b
from html import unescape

# HTML element categories: void (no content), raw text (content is not markup) and inline.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup svg time tt u var".split()
)
# Maps a start tag to the open elements it implicitly closes, whose end tags are optional.
IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "option": ("option",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*(?:>|\Z))",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}


class Element:
    """An HTML element whose text is the page's `pieces[first:end]`."""

    __slots__ = ("tag", "attributes", "parent", "first", "end", "parts", "digest")

    def __init__(
        self, tag: str, attributes: str, parent: Element | None, start_index: int
    ) -> None:
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.first = self.end = start_index
        self.parts: list[str] = []
        self.digest: int | None = None


class Page:
    """A parsed HTML page.

    `elements` is in document order, starting with the root. `pieces` contains the text fragments,
    and `holders` contains the parent element of each fragment.

    An element's digest covers the tags and words in its subtree. Attributes are excluded because
    they vary between pages that share a template. Elements without text have no digest.
    """

    def __init__(self, html: str) -> None:
        self.elements = [Element("", "", None, 0)]
        self.pieces: list[str] = []
        self.holders: list[Element] = []
        self._open = list(self.elements)
        self._open_tags = Counter()
        self._blocks, self._gap = list(self.elements), ""
        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            self._text(html[position : markup.start()])
            position = markup.end()
            closing_slash, tag, attributes = markup.groups("")
            tag = tag.lower()
            if closing_slash:
                self._end(tag)
            elif tag in RAW_TEXT_TAGS and not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
            elif tag and tag != "head":
                self._start(tag, attributes)
        self._text(html[position:])
        while self._open:
            self._close()

    def _text(self, text: str) -> None:
        text = unescape(text)
        if text.isspace():
            self._gap = " "
        elif text:
            normalized = " ".join(text.split())
            self.pieces.append((" " if text[0].isspace() else self._gap) + normalized)
            self.holders.append(self._open[-1])
            self._open[-1].parts.append(normalized)
            self._gap = " " if text[-1].isspace() else ""

    def _start(self, tag: str, attributes: str) -> None:
        if (
            tag in VOID_TAGS
            or attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        ):
            if tag in ("br", "hr") or tag not in VOID_TAGS | INLINE_TAGS:
                self._gap = " "
            return
        if tag not in INLINE_TAGS:
            self._gap = " "
            while self._blocks[-1].tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                self._close()
        element = Element(tag, attributes, self._open[-1], len(self.pieces))
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag not in INLINE_TAGS:
            self._blocks.append(element)

    def _end(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self._gap = " "
        if self._open_tags[tag]:
            while self._close().tag != tag:
                pass

    def _close(self) -> Element:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        element.end = len(self.pieces)
        if element.tag not in INLINE_TAGS:
            self._blocks.pop()
            self._gap = " "
        if element.parts:
            content = "\0".join([element.tag, *element.parts]).encode()
            digest = blake2b(content, digest_size=8).digest()
            element.digest = int.from_bytes(digest, "big", signed=True)
            if element.parent:
                element.parent.parts.append(digest.hex())
        return element
