"""Parse a possibly malformed HTML page into text blocks and their enclosing block-level elements."""

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tag categories.
CONTAINER_TAGS = set("article center div form main section td".split())
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = {
    *CONTAINER_TAGS,
    *HEADING_TAGS,
    *"address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer header hgroup".split(),
    *"legend li menu nav ol p pre search summary table th tr ul".split(),
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set(
    """audio button canvas datalist iframe label noembed noframes noscript object script select style svg template
    textarea title video""".split()
)

# The open elements that each start tag implicitly closes, innermost first. Every block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ["li"],
    "dt": ["dt", "dd"],
    "dd": ["dt", "dd"],
    "td": ["td", "th"],
    "th": ["td", "th"],
}
_IMPLIED_END_TAGS["tr"] = ["td", "th", "tr"]

# Keywords in tag names, roles, classes or ids that indicate boilerplate. Only the first set (ads and share buttons)
# also applies in the middle of a text block, where an element such as a ``search-link`` is part of the sentence.
_AD_WIDGET_WORDS = set(
    """ad ads adsbygoogle adslot advert advertisement advertising adverts banner popup promo share sharing sponsor
    sponsored""".split()
)
BOILERPLATE_WORDS = _AD_WIDGET_WORDS | set(
    """alertdialog aside breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie
    cookies copyright dialog discussion disqus foot footer form gdpr login masthead menu menubar modal nav navbar
    navigation newsletter notice pager pagination rail related replies reply respond responses search side sidebar
    signup skip social subscribe toolbar topbar widget widgets""".split()
)

# Classes that describe a state or topic rather than the element's purpose. Those matching the second pattern are
# ignored only if the element has another class.
_INCIDENTAL_CLASS = re.compile(
    r"(?:has|is|no|with|without|tag|category|author|lang)[-_]"
)
_STATE_CLASS = re.compile(r"[-_](?:open|closed|enabled|disabled|on|off)$")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Block(NamedTuple):
    text: str
    tag: str
    links: int
    link_chars: int


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element containing the blocks from ``start`` (inclusive) to ``end`` (exclusive).

    ``role`` is its ARIA role, falling back to its tag. ``step`` is its DOM path segment: the tag plus its normalized
    classes. ``words`` are the keywords from its tag, role, classes and id.
    """

    tag: str
    role: str
    step: str
    words: frozenset[str]
    parent: "Element | None"
    start: int
    end: int = 0


def parse_page(html: str) -> tuple[list[Block], list[Element]]:
    """Return the visible text blocks and the elements in document order. The first element is the page root.

    As in a browser, an unterminated tag or comment at the end of the page is dropped.
    """
    parser = _PageParser()
    # The newline terminates a trailing character reference. Overlong numeric references would fail integer conversion.
    parser.feed(
        re.sub(
            r"&#\d{100,};?",
            "\N{REPLACEMENT CHARACTER}",
            html.removeprefix("\N{BYTE ORDER MARK}"),
        )
        + "\n"
    )
    parser.finish()
    return parser.blocks, parser.elements


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    is_block: bool
    unseen: bool = False
    in_link: bool = False


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.elements = [Element("body", "body", "body", frozenset(), None, 0)]
        self._stack = [_OpenElement("body", self.elements[0], is_block=True)]
        self._open_by_tag: dict[str, list[_OpenElement]] = defaultdict(list)
        self._texts: list[str] = []
        self._links = self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr") and not self._stack[-1].unseen:
            self._end_block()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        is_block = tag in _BLOCK_TAGS
        for implied_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())) if is_block else ():
            if (
                self._stack[-1].element.tag == implied_tag
                and self._stack[-1].tag not in _SKIPPED_TAGS
            ):
                self.handle_endtag(implied_tag)
        if tag == self._stack[-1].tag == "a":
            self._close_innermost()

        # Ignore the id of an inline element: it is an anchor and often just repeats the text.
        attributes = dict(attrs) if is_block else {**dict(attrs), "id": None}
        path_segment, keywords = _describe_element(
            tag,
            *(
                attributes.get(name) or ""
                for name in ("class", "id", "role", "itemprop")
            ),
        )
        _, element, _, is_excluded, in_link = self._stack[-1]
        if is_block:
            self._end_block()
            element = Element(
                tag,
                attributes.get("role") or tag,
                path_segment,
                keywords,
                element,
                len(self.blocks),
            )
            self.elements.append(element)
        is_hidden = (
            tag in _SKIPPED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        in_code = self._open_by_tag["pre"] or self._open_by_tag["code"]
        is_inline_boilerplate = (
            not is_block
            and not in_code
            and keywords & (_AD_WIDGET_WORDS if self._texts else BOILERPLATE_WORDS)
        )
        is_decorative = not is_block and attributes.get("aria-hidden") == "true"
        is_link = tag == "a" and "href" in attributes
        is_excluded = bool(
            is_excluded or is_hidden or is_inline_boilerplate or is_decorative
        )
        self._stack.append(
            _OpenElement(tag, element, is_block, is_excluded, in_link or is_link)
        )
        self._open_by_tag[tag].append(self._stack[-1])
        self._links += is_link

    def handle_endtag(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its descendants.

        Unmatched end tags are ignored, as are formatting end tags, such as ``</font>``, inside a block opened later.
        """
        if not self._open_by_tag[tag]:
            return
        target = self._open_by_tag[tag][-1]
        is_formatting = not (target.is_block or target.unseen or target.in_link)
        if is_formatting and target.element is not self._stack[-1].element:
            return
        while self._stack[-1] is not target:
            self._close_innermost()
        self._close_innermost()

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen and (self._texts or data.strip()):
            self._texts.append(data)
            self._link_chars += len(data.strip()) if self._stack[-1].in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment. HTML has no marked sections, and the base class may raise on them."""
        return self.parse_bogus_comment(i, report)

    def finish(self) -> None:
        while len(self._stack) > 1:
            self._close_innermost()
        self._end_block()
        self.elements[0].end = len(self.blocks)

    def _close_innermost(self) -> None:
        if self._stack[-1].is_block:
            self._end_block()
            self._stack[-1].element.end = len(self.blocks)
        self._open_by_tag[self._stack.pop().tag].pop()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self.blocks.append(
                Block(
                    text,
                    self._stack[-1].element.tag,
                    self._links,
                    min(self._link_chars, len(text)),
                )
            )
        self._texts, self._links, self._link_chars = [], 0, 0


@lru_cache(maxsize=4096)
def _describe_element(
    tag: str, classes: str, identifier: str, role: str, itemprop: str
) -> tuple[str, frozenset[str]]:
    """Return an element's DOM path segment, omitting name parts with digits, and keywords that hint at its purpose."""
    class_names = [
        name for name in classes.split() if not _INCIDENTAL_CLASS.match(name)
    ]
    class_names = [
        name for name in class_names if not _STATE_CLASS.search(name)
    ] or class_names
    normalized_names = (
        "-".join(filter(str.isalpha, re.split("[-_]", name)))
        for name in class_names or identifier.split()
    )
    keywords = re.findall(
        "[A-Z]?[a-z]+|[A-Z]+", " ".join([*class_names, identifier, role, itemprop])
    )
    return ".".join([tag, *sorted(set(normalized_names) - {""})]), frozenset(
        [*tag.split("-"), *map(str.lower, keywords)]
    )
