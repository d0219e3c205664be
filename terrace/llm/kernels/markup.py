"""A lenient, single-pass parser that splits HTML into text blocks."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Element kinds inferred from markup: unclassified, article, possible article container, header, boilerplate.
PLAIN, ARTICLE, CONTAINER, HEADER, FURNITURE = range(5)

# Elements that don't end a block of text.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q "
    "rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements with no readable text. Raw text elements don't contain markup, so the parser jumps to their end tag.
_SKIPPED_TAGS = frozenset(
    "audio button canvas noscript object select svg template video".split()
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}\b|\Z", re.I)
    for name in "iframe script style textarea title".split()
}
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_KIND_BY_TAG = {
    "article": ARTICLE,
    "main": CONTAINER,
    "header": HEADER,
    **dict.fromkeys("aside dialog footer form menu nav".split(), FURNITURE),
}
# Keywords in the class, id, role or itemprop attribute that indicate each kind. The first matching kind wins.
_KEYWORDS_BY_KIND = {
    FURNITURE: frozenset(
        "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary "
        "consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter "
        "notice pagination popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
    ),
    HEADER: frozenset(["header"]),
    ARTICLE: frozenset(["articlebody"]),
    CONTAINER: frozenset("article content entry main post story".split()),
}

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.S,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Classes such as "has-sidebar" or "tag-cookies" don't describe the element itself.
_IGNORED_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")


class Block(NamedTuple):
    """A text block, with the tags seen since the previous block and its count of link text characters."""

    tags: str
    text: str
    n_linked: int


class Region(NamedTuple):
    """A classified element that spans the blocks in ``[start, end)``."""

    kind: int
    has_headline: bool
    start: int
    end: int


class _OpenElement(NamedTuple):
    name: str
    kind: int
    unread: bool
    start: int
    headlines_before: int


class ParsedPage:
    """An HTML page parsed into ``blocks`` (in document order) and ``regions`` (innermost first).

    Unclosed elements are closed with their parent, and unmatched end tags are ignored.
    """

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.regions: list[Region] = []
        self._stack: list[_OpenElement] = []
        self._n_open: Counter[str] = Counter()
        self._tags: list[str] = []
        self._texts: list[str] = []
        self._n_linked = self._n_headlines = 0

        pos = 0
        while match := _MARKUP_PATTERN.search(html, pos):
            self._read(html[pos : match.start()])
            pos, name = match.end(), (match[2] or "").lower()
            if name in _RAW_TEXT_END_PATTERNS:
                pos = (
                    pos
                    if match[1]
                    else _RAW_TEXT_END_PATTERNS[name].search(html, pos).start()
                )
            elif match[1]:
                self._end(name)
            elif name:
                self._start(name, match[3])
        self._read(html[pos:])
        while self._stack:
            self._close()
        self._flush()

    def _is_unread(self) -> bool:
        return bool(self._stack) and self._stack[-1].unread

    def _read(self, text: str) -> None:
        if text and not self._is_unread():
            self._texts.append(unescape(text))
            self._n_linked += len(self._texts[-1].strip()) if self._n_open["a"] else 0

    def _start(self, name: str, attributes: str) -> None:
        kind, hidden = _classify_element(name, attributes)
        skipped = (
            self._is_unread()
            or hidden
            or name in _SKIPPED_TAGS
            or (name in _INLINE_TAGS and kind == FURNITURE)
        )
        if name not in _INLINE_TAGS and not skipped:
            if name != "br" and self._n_open["p"]:
                self._end("p")
            while self._stack and self._stack[-1].name in _IMPLIED_END_TAGS.get(
                name, ()
            ):
                self._close()
            self._flush()
            self._tags.append(f"<{name}>")
        if name not in _VOID_TAGS and not (skipped and attributes.endswith("/")):
            self._stack.append(
                _OpenElement(name, kind, skipped, len(self.blocks), self._n_headlines)
            )
            self._n_open[name] += 1
            self._n_headlines += name == "h1"

    def _end(self, name: str) -> None:
        n_open = self._n_open[name]
        while n_open and self._n_open[name] == n_open:
            self._close()

    def _close(self) -> None:
        element = self._stack.pop()
        self._n_open[element.name] -= 1
        if element.name not in _INLINE_TAGS and not element.unread:
            self._flush()
            self._tags.append(f"</{element.name}>")
            has_headline = (
                self._n_headlines > element.headlines_before and element.name != "h1"
            )
            if (element.kind != PLAIN or has_headline) and element.start < len(
                self.blocks
            ):
                self.regions.append(
                    Region(element.kind, has_headline, element.start, len(self.blocks))
                )

    def _flush(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self.blocks.append(
                Block(" ".join(self._tags), text, min(self._n_linked, len(text)))
            )
            self._tags.clear()
        self._texts.clear()
        self._n_linked = 0


def _classify_element(name: str, attributes: str) -> tuple[int, bool]:
    """Return an element's kind and whether it is hidden."""
    kind = _KIND_BY_TAG.get(name, PLAIN)
    if not attributes or name in ("html", "body"):
        return kind, False
    attr_values = dict(_ATTRIBUTE_PATTERN.findall(attributes.lower()))
    hidden = "hidden" in attr_values or "display:none" in attr_values.get(
        "style", ""
    ).replace(" ", "")
    labels = " ".join(
        attr_values[key]
        for key in ("class", "id", "role", "itemprop")
        if key in attr_values
    )
    if labels and kind != FURNITURE:
        words = re.findall("[a-z]+", _IGNORED_CLASS_PATTERN.sub("", labels))
        attr_kind = next(
            (
                k
                for k, keywords in _KEYWORDS_BY_KIND.items()
                if not keywords.isdisjoint(words)
            ),
            PLAIN,
        )
        kind = attr_kind if attr_kind == FURNITURE or kind == PLAIN else kind
    return kind, hidden
