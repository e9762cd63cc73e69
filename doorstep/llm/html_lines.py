"""Parse an HTML page into lines of text, each with flags derived from its enclosing markup.

The parser is lenient: unclosed and unmatched tags are handled mostly as a browser would handle them.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Set
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Bit flags for Line.marks. FURNITURE denotes boilerplate, such as navigation, ads and footers.
(
    IN_ARTICLE,
    IN_MAIN,
    PROSE,
    FURNITURE,
    LINKS_ONLY,
    TITLE,
    _HEADING,
    _IN_HEADER,
    MOSTLY_LINKS,
) = (1 << bit for bit in range(9))

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | ([^<]+|<)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_NAME_ATTRIBUTES = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
_HIDDEN = re.compile(
    r"""display\s*:\s*none|aria-hidden\s*=\s*["']?true|\shidden(?=\s*(?:[=/]|$|[\w-]+\s*=))"""
)
# Numeric character references outside the Unicode range, which would overflow when decoded.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{32,};?")

# Tags grouped by layout role.
_VOID = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE = _HEADINGS | set("blockquote caption dd dt figcaption li p pre td th".split())
_BLOCKS = _PROSE | set(
    """address article aside body br center details dialog div dl fieldset figure footer form header hr html legend main
    menu nav ol section summary table tbody tfoot thead tr ul""".split()
)
_CONTAINERS = set("center div section td".split())
_WRAPPERS = _CONTAINERS | {"article", "form", "table"}
_CLOSED_BY_SIBLING = set("dd dt li option td th tr".split())
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)

# Words in class names, ids and roles that indicate boilerplate, and words that indicate a name only describes layout.
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment commentlist comments
    complementary consent contentinfo cookie cookies copyright disqus foot footer gdpr login masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo recommended related replies reply respond share sharing
    sidebar signup social sponsor sponsored subscribe toolbar topbar""".split()
)
_LAYOUT_WORDS = set("category closed has is layout no open tag with without".split())

# Layout analysis ignores deeper nesting to keep the work per element constant. Deeper text is still extracted.
_LAYOUT_DEPTH = 40


class Line(NamedTuple):
    """A text block. ``container`` is the nearest container's id; ``path`` has a 4-character hash per enclosing one."""

    text: str
    marks: int
    container: int
    path: str


class _Element(NamedTuple):
    """An open element, with the flags for its content and those of the nearest block element."""

    tag: str
    marks: int
    block_marks: int
    container: int
    path: str
    number: int


def extract_lines(html: str | None) -> list[Line]:
    """Return the non-empty text blocks in document order, with character references decoded and whitespace collapsed.

    Scripts, styles, comments and the title element are skipped. A line break ends a block. If all paragraphs are
    boilerplate, parsing is retried with the ancestors of the last ``h1`` treated as wrappers, such as a page-wide form.
    """
    tokens = _TOKEN.findall(html or "")
    parser = _LineParser(tokens)
    if parser.around_title and not parser.found_paragraph():
        fallback_parser = _LineParser(tokens, wrappers=parser.around_title)
        parser = fallback_parser if fallback_parser.found_paragraph() else parser
    return parser.lines


class _LineParser:
    def __init__(
        self, tokens: list[tuple[str, ...]], wrappers: Set[int] = frozenset()
    ) -> None:
        self.lines: list[Line] = []
        self.around_title: Set[int] = frozenset()
        self._wrappers = wrappers
        self._stack = [_Element("", 0, 0, 0, "", 0)]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        # Character counts for the current line: [non-link text, link text].
        self._lengths = [0, 0]
        for token_index, (_, closing_slash, tag, attributes, text) in enumerate(
            tokens, start=1
        ):
            if text:
                self.add(text)
            elif closing_slash:
                self.close(tag.lower())
            elif tag:
                self.open(tag.lower(), attributes, token_index)
        self.end_line()

    def found_paragraph(self) -> bool:
        return any(
            line.marks & (PROSE | _HEADING | FURNITURE | LINKS_ONLY) == PROSE
            for line in self.lines
        )

    def add(self, text: str) -> None:
        if not self._stack[-1].marks & ~self._stack[-1].block_marks & FURNITURE:
            self._parts.append(
                unescape(_OVERLONG_CHAR_REFERENCE.sub("�", text))
                if "&" in text
                else text
            )
            if any(map(str.isalnum, self._parts[-1])):
                self._lengths[self._open["a"] > 0] += len(self._parts[-1].strip())

    def open(self, tag: str, attributes: str, token_index: int) -> None:
        if is_block := tag in _BLOCKS:
            self.end_line()
            if tag != "br" and self._open["p"]:
                self.close("p")
        if tag in _CLOSED_BY_SIBLING and self._stack[-1].tag == tag:
            self.close(tag)
        if tag not in _VOID and not (attributes.endswith("/") and tag != "a"):
            _, outer, block_flags, container, path, _ = self._stack[-1]
            flags = _element_flags(outer, tag, attributes)
            if token_index in self._wrappers and tag in _WRAPPERS:
                flags = flags & ~FURNITURE | outer & FURNITURE
            if tag == "h1":
                self.around_title = {
                    element.number for element in self._stack[:_LAYOUT_DEPTH]
                }
            if tag in _CONTAINERS:
                container = token_index
                path = (path + _container_signature(tag, attributes))[
                    : 4 * _LAYOUT_DEPTH
                ]
            self._stack.append(
                _Element(
                    tag,
                    flags,
                    flags if is_block else block_flags,
                    container,
                    path,
                    token_index,
                )
            )
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.end_line()
        depth = self._open[tag]
        while depth and self._open[tag] == depth:
            if self._stack[-1].tag in _BLOCKS:
                self.end_line()
            self._open[self._stack.pop().tag] -= 1

    def end_line(self) -> None:
        if self._parts:
            _, _, flags, container, path, _ = self._stack[-1]
            if flags & _IN_HEADER and not (
                flags & _HEADING and flags & (IN_ARTICLE | IN_MAIN)
            ):
                flags |= FURNITURE
            if text := " ".join("".join(self._parts).split()):
                plain_length, link_length = self._lengths
                if link_length > plain_length:
                    flags |= MOSTLY_LINKS | LINKS_ONLY * (not plain_length)
                self.lines.append(Line(text, flags, container, path))
            self._parts, self._lengths = [], [0, 0]


def _attribute_tokens(attributes: str) -> list[str]:
    return [
        name
        for value in _NAME_ATTRIBUTES.findall(attributes.lower())
        for name in value.strip("\"'").split()
    ]


@lru_cache(maxsize=1024)
def _container_signature(tag: str, attributes: str) -> str:
    """Return a short hash of a container's tag and attribute tokens, ignoring digits. All sections share one hash."""
    signature = (
        tag
        if tag == "section"
        else re.sub("[0-9]", "", " ".join([tag, *_attribute_tokens(attributes)]))
    )
    return f"{zlib.crc32(signature.encode()) & 0xFFFF:04x}"


@lru_cache(maxsize=1024)
def _element_flags(outer: int, tag: str, attributes: str) -> int:
    """Return an element's flags. The boilerplate flag is inherited, except by ``main`` inside a page-wide wrapper."""
    if tag in ("html", "body"):
        return outer
    names = _attribute_tokens(attributes)
    split_names = [re.findall("[a-z]+", name) for name in names]
    words = {
        word
        for parts in split_names
        if _LAYOUT_WORDS.isdisjoint(parts)
        for word in parts
    }
    if tag == "main" or (
        "main" in names and not words & _BOILERPLATE_WORDS and not outer & FURNITURE
    ):
        outer = outer & ~FURNITURE | IN_MAIN
    elif words & _BOILERPLATE_WORDS and tag not in _HEADINGS:
        outer |= FURNITURE
    return (
        outer
        | IN_ARTICLE * (tag == "article" or "articlebody" in names)
        | FURNITURE
        * (tag in _BOILERPLATE_TAGS or bool(_HIDDEN.search(attributes.lower())))
        | PROSE * (tag in _PROSE)
        | TITLE * (tag == "h1")
        | _HEADING * (tag in _HEADINGS)
        | _IN_HEADER * (tag == "header" or "header" in words)
    )
