"""Parse HTML into visible text blocks and a tree of block-level elements."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Class name keywords that identify ads, including inline ones.
ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsored".split()
)

# HTML tag categories: block-level (start a new line), void (no end tag) and non-content.
_BLOCK_LEVEL_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup html legend li main menu nav ol p pre search "
    "section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
} | dict.fromkeys(HEADINGS | {"p"}, HEADINGS)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integer strings with thousands of digits; valid code points have at most seven.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# Closes any unterminated comment, quote or tag. Without it, the parser would rescan the rest of
# the page from every subsequent "<".
_EOF_SENTINEL = """<!--"'-->"""


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    parent: Element | None = None
    classes: str = ""
    id: str = ""
    role: str = ""


class Block(NamedTuple):
    """Whitespace-normalised text between two line breaks, with its link statistics."""

    element: Element
    text: str
    link_chars: int
    links: int


def split_name_words(name: str) -> set[str]:
    """Split a class name or id into lowercase words, e.g. "topMenu-2" into "top" and "menu"."""
    return {word.lower() for word in _NAME_WORD.findall(name)}


def parse(html: str) -> tuple[list[Element], list[Block]]:
    """Return the elements (root first) and non-empty blocks in document order. Accepts any string."""
    parser = _BlockParser()
    # Browsers treat "<![" as the start of a comment, but Python's parser may fail on it.
    parser.feed(
        _OVERLONG_REFERENCE.sub(r"&#\1", html).replace("<![", "<!_[") + _EOF_SENTINEL
    )
    parser.close()
    return parser.elements, parser.blocks


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    unseen: bool
    in_link: bool


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [Element("")]
        self.blocks: list[Block] = []
        self._open = [_OpenElement("", self.elements[0], False, False)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = self._links = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not self._open[-1].unseen:
                self._end_block()
            return
        is_block = (
            tag in _BLOCK_LEVEL_TAGS or "-" in tag
        ) and not self._in_embedded_content()
        if is_block:
            self._end_block()
            while (
                open_tag := self._open[-1].element.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        _, element, is_hidden, in_link = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        if is_block:
            attribute_values = (
                attributes.get(name, "").strip() for name in ("class", "id", "role")
            )
            element = Element(tag, element, *attribute_values)
            self.elements.append(element)
        elif "class" in attributes and tag in ("a", "ins", "span"):
            is_hidden = is_hidden or not ADVERT_WORDS.isdisjoint(
                split_name_words(attributes["class"])
            )
        is_hidden = (
            is_hidden
            or tag in _NON_CONTENT_TAGS
            or bool(attributes)
            and _is_hidden(attributes)
        )
        # A fragment link in a heading is an in-page anchor, so it does not count as a link.
        is_anchor = element.tag in HEADINGS and attributes.get("href", "").startswith(
            "#"
        )
        is_link = (
            tag == "a" and "href" in attributes and not is_anchor and not is_hidden
        )
        self._links += is_link
        self._open.append(_OpenElement(tag, element, is_hidden, in_link or is_link))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            if self._open[-1].element is not self._open[-2].element:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            if self._open[-1].in_link:
                self._link_chars += len(" ".join(data.split()))

    def close(self) -> None:
        super().close()
        self._end_block()

    def _in_embedded_content(self) -> bool:
        return self._open[-1].unseen and any(
            self._open_tags[tag] for tag in _NON_CONTENT_TAGS
        )

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                element = self._open[-1].element
                self.blocks.append(Block(element, text, self._link_chars, self._links))
            self._parts = []
        self._link_chars = self._links = 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
    )
