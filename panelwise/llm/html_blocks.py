"""Extract a page's visible text as blocks, each annotated with a slot and zone derived from the markup."""

import re
import zlib
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Zones, from least to most likely to be main text. FURNITURE is boilerplate such as menus, ads and comments.
HIDDEN, FURNITURE, UNMARKED, MAIN, ARTICLE = range(5)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# Keywords in a class, id or role attribute that commonly indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies search share sharing sidebar social sponsor sponsored subscribe toolbar
    widget""".split()
)
# Modifier classes, such as ``has-sidebar``, describe an element's topic or context rather than the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S*"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Maps elements with optional end tags to the start tags that close them. Any block element closes a paragraph.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

_MENU_LINK_DENSITY = 0.7


class Block(NamedTuple):
    """Whitespace-normalized text. ``slot`` is a hash of the tags and classes of its enclosing block elements."""

    text: str
    slot: int
    zone: int
    is_headline: bool


def page_blocks(html: str) -> list[Block]:
    """Parse a page into text blocks in document order, tolerating malformed HTML."""
    parser = _BlockParser()
    # Browsers treat marked sections as comments, but the standard library parser raises on unknown ones.
    parser.feed(html.replace("<![", "<!x["))
    parser.close()
    parser.end_block()
    return parser.blocks


class _Element(NamedTuple):
    tag: str
    slot: int
    zone: int
    block_depth: int


class _BlockParser(HTMLParser):
    """HTML parser that tracks the stack of open elements and buffers text until the next block boundary."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open = [_Element("", 0, UNMARKED, 0)]
        self._n_open = Counter()
        self._pieces: list[str] = []
        self._linked_characters = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._enclosing_block().tag, ()):
                self.handle_endtag(self._enclosing_block().tag)
        if tag in _VOID_TAGS:
            return
        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        slot = parent.slot
        block_depth = parent.block_depth
        if is_block:
            signature = " ".join(
                [tag, *_NAME_WORD_PATTERN.findall(attributes.get("class", ""))]
            )
            slot = zlib.crc32(signature.encode(), slot)
            block_depth = len(self._open)
        self._open.append(
            _Element(tag, slot, self._zone(tag, attributes, parent.zone), block_depth)
        )
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._n_open[tag]:
            return
        # An inline end tag cannot close an element outside the current block.
        if (
            tag not in _BLOCK_TAGS
            and tag not in _HIDDEN_TAGS
            and self._open[-1].tag in _BLOCK_TAGS
        ):
            return
        while True:
            if self._open[-1].tag in _BLOCK_TAGS:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        zone = self._open[-1].zone
        if zone != HIDDEN and zone >= self._enclosing_block().zone:
            self._pieces.append(data)
            if self._n_open["a"]:
                self._linked_characters += len(data)

    def end_block(self) -> None:
        """Flush any buffered text into a new block."""
        if text := " ".join("".join(self._pieces).split()):
            element = self._enclosing_block()
            is_menu = (
                self._linked_characters
                and element.zone < ARTICLE
                and self._is_mostly_links(text)
            )
            self.blocks.append(
                Block(
                    text,
                    element.slot,
                    FURNITURE if is_menu else element.zone,
                    element.tag == "h1",
                )
            )
        self._pieces, self._linked_characters = [], 0

    def _is_mostly_links(self, text: str) -> bool:
        return self._linked_characters >= _MENU_LINK_DENSITY * sum(
            map(str.isalnum, text)
        )

    def _enclosing_block(self) -> _Element:
        return self._open[self._open[-1].block_depth]

    def _zone(self, tag: str, attributes: dict[str, str], parent_zone: int) -> int:
        if parent_zone == HIDDEN or tag in _HIDDEN_TAGS:
            return HIDDEN
        if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        ):
            return HIDDEN
        if tag == "main" or attributes.get("role") == "main":
            return max(parent_zone, MAIN)
        if (
            parent_zone == FURNITURE
            or tag in ("html", "body")
            or self._n_open["pre"]
            or self._n_open["code"]
        ):
            return parent_zone
        attribute_text = _MODIFIER_CLASS_PATTERN.sub(
            "", " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        )
        boilerplate_markers = _BOILERPLATE_KEYWORDS.intersection(
            map(str.lower, _NAME_WORD_PATTERN.findall(attribute_text))
        ) | (_BOILERPLATE_TAGS & {tag})
        # A header inside an article contains the headline, so it is not boilerplate.
        if boilerplate_markers - ({"header"} if parent_zone == ARTICLE else set()):
            return FURNITURE
        return (
            ARTICLE
            if tag == "article" or attributes.get("itemprop") == "articleBody"
            else parent_zone
        )
