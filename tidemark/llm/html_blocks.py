"""Parse a web page into a flat list of text blocks with features for boilerplate classification."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

# HTML tags grouped by layout behavior.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "p blockquote pre ul ol li dl dt dd figure figcaption caption".split()
)
_TABLE_TAGS = frozenset("table thead tbody tfoot tr td th".split())
_CONTAINER_TAGS = "html body main article section div center nav header footer aside form fieldset address details summary"
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _TABLE_TAGS
    | {*_CONTAINER_TAGS.split(), "dialog", "menu", "hgroup", "legend", "br", "hr"}
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "title script style noscript template svg iframe object canvas audio video select textarea button".split()
)

# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_TERMS, _CELLS = ("dt", "dd"), ("td", "th")
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": _TERMS,
    "dd": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": (*_CELLS, "tr"),
}

# Content zones, inferred from an element's tag, role, class or id. FURNITURE marks boilerplate.
FURNITURE, UNMARKED, MAIN, ARTICLE = -1, 0, 1, 2
_BOILERPLATE_TAGS = frozenset("nav aside footer dialog menu".split())
_HEADER_WORDS = frozenset("header head hd".split())
_BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination toolbar topbar masthead banner
    footer foot ft contentinfo copyright legal disclaimer
    sidebar side aside complementary widget related recommended popular trending share sharing social
    cookie cookies consent gdpr notice alert dialog modal popup overlay
    ad ads advert adverts advertisement advertising sponsor sponsored promo promotion
    form search login signup subscribe newsletter
    comment comments reply replies responses discussion""".split()
)
_ARTICLE_WORDS = frozenset("article articlebody post entry story".split())
_MAIN_WORDS = frozenset("main content".split())
# Class names that describe the page's state or topic, such as has-sidebar or tag-social.
_IGNORED_NAME = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_GENERATED_NAME = re.compile(r"\b[^\W_]*\d[a-zA-Z][^\W_]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_BODY_WORDS = 15


class BlockFeatures(NamedTuple):
    """Text features of a block and its neighbors, followed by structural features from the surrounding markup.

    The ``box`` features describe the block's container: the nearest enclosing layout element with more than one block.
    The section runs from the page's headline to the end of the smallest container enclosing both the headline and the
    first body paragraph. Without a headline, it is the container with the most text, or its parent container if the
    former is a ``section`` element.
    """

    words: int
    link_density: float
    previous_words: int
    previous_link_density: float
    next_words: int
    next_link_density: float
    zone: int
    zone_below_best: int
    is_heading: bool
    is_prose: bool
    is_cell: bool
    box_share_of_blocks: float
    box_size_against_largest: float
    box_link_density: float
    box_prose_share: float
    has_headline: bool
    boxes_below_section: int  # -1 outside the section


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element spanning the block indices ``[first, end)``."""

    tag: str
    names: frozenset[str] = frozenset()
    parent: "_Element | None" = None
    block: "_Element | None" = None
    box: "_Element | None" = None
    is_link: bool = False
    is_unread: bool = False
    first: int = 0
    end: int = 0
    zone: int = UNMARKED
    depth: int = 0


class _Block(NamedTuple):
    text: str
    words: int
    link_density: float
    element: _Element


def extract_text_blocks(html: str) -> list[tuple[str, BlockFeatures]]:
    """Return visible blocks and their features in order, with character references decoded and whitespace collapsed."""
    page = _PageParser(html)
    blocks = page.blocks
    cumulative_non_link_words = [
        0,
        *accumulate(block.words * (1 - block.link_density) for block in blocks),
    ]
    _mark_zones_and_containers(page, cumulative_non_link_words)
    best_zone = max((block.element.zone for block in blocks), default=UNMARKED)
    block_counts = Counter()
    prose_counts = Counter()
    word_counts = Counter()
    non_link_word_counts = Counter()
    for _, num_words, link_density, element in blocks:
        container_key = element.box, element.zone == FURNITURE
        block_counts[container_key] += 1
        prose_counts[container_key] += element.block.tag in _PROSE_TAGS
        word_counts[container_key] += num_words
        non_link_word_counts[container_key] += num_words * (1 - link_density)
    container_sizes = {
        container: num_words
        for (container, is_boilerplate), num_words in non_link_word_counts.items()
        if not is_boilerplate
    }
    largest = max(container_sizes, key=container_sizes.get, default=page.elements[0])
    headline_section = _find_headline_section(blocks, cumulative_non_link_words)
    body = largest.parent.box if largest.tag == "section" else largest
    section_start, section = headline_section or (body.first, body)

    def build_features(index: int, element: _Element) -> BlockFeatures:
        container_key = element.box, element.zone == FURNITURE
        return BlockFeatures(
            *text_features[index + 1],
            *text_features[index],
            *text_features[index + 2],
            element.zone,
            best_zone - element.zone,
            element.block.tag in _HEADING_TAGS,
            element.block.tag in _PROSE_TAGS,
            element.block.tag in _TABLE_TAGS,
            (element.box.end - element.box.first) / len(blocks),
            (
                0
                if element.zone == FURNITURE
                else container_sizes[element.box] / max(container_sizes[largest], 1)
            ),
            1 - non_link_word_counts[container_key] / word_counts[container_key],
            prose_counts[container_key] / block_counts[container_key],
            headline_section is not None,
            (
                element.depth - section.depth
                if section_start <= index < section.end and element.zone != FURNITURE
                else -1
            ),
        )

    text_features = [
        (0, 0.0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0.0),
    ]
    return [
        (block.text, build_features(index, block.element))
        for index, block in enumerate(blocks)
    ]


class _PageParser(HTMLParser):
    """Collects elements and text blocks, auto-closing unclosed elements and ignoring unmatched end tags."""

    def __init__(self, html: str):
        super().__init__()
        self._current = root = _Element("html")
        root.block = root.box = root
        self.elements, self.blocks = [root], []
        self._open_tags = Counter()
        self._parts = []
        self._characters = 0
        self._link_characters = 0
        self._holder = None
        # Browsers treat marked sections ("<![") as comments, but older HTMLParser versions reject most of them.
        self.feed(html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<!-["))
        self.close()
        self._end_block()
        while self._current is not root:
            self._close_current()
        root.end = len(self.blocks)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._current.is_unread:
            self._end_block()
        if tag in _VOID_TAGS:
            return
        if tag == "a":
            self.handle_endtag("a")
        elif tag in _BLOCK_TAGS:
            while self._current.block.tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self.handle_endtag(self._current.block.tag)
        parent, attributes = self._current, dict(attrs)
        element = _Element(tag, parent=parent, first=len(self.blocks))
        element.is_link = parent.is_link or (tag == "a" and "href" in attributes)
        element.is_unread = parent.is_unread or tag in _SKIPPED_TAGS
        element.block = (
            element if tag in _BLOCK_TAGS or tag in _SKIPPED_TAGS else parent.block
        )
        if attributes and tag not in ("html", "body"):
            element.names = _tokenize_names(
                *map(attributes.get, ("class", "id", "role", "itemprop"))
            )
            element.is_unread |= "hidden" in attributes or bool(
                _HIDDEN_STYLE.search(attributes.get("style") or "")
            )
        self.elements.append(element)
        self._open_tags[tag] += 1
        self._current = element

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._current.is_unread:
            self._end_block()
        if self._open_tags[tag]:
            while self._close_current() != tag:
                pass

    def handle_data(self, data: str) -> None:
        element = self._current
        if element.is_unread:
            return
        self._parts.append(data)
        if num_chars := len(data.strip()):
            self._characters += num_chars
            self._link_characters += num_chars * element.is_link
            self._holder = element if self._holder in (None, element) else element.block

    def _close_current(self) -> str:
        element = self._current
        if element.tag in _BLOCK_TAGS and not element.is_unread:
            self._end_block()
        element.end, self._current = len(self.blocks), element.parent
        self._open_tags[element.tag] -= 1
        return element.tag

    def _end_block(self) -> None:
        if self._holder:
            words = "".join(self._parts).split()
            # Estimate the word count from the character count for scripts written without spaces.
            num_words = max(len(words), self._characters // 12)
            self.blocks.append(
                _Block(
                    " ".join(words),
                    num_words,
                    self._link_characters / self._characters,
                    self._holder,
                )
            )
        self._parts, self._characters, self._link_characters, self._holder = (
            [],
            0,
            0,
            None,
        )


@lru_cache(maxsize=4096)
def _tokenize_names(*names: str | None) -> frozenset[str]:
    cleaned = _GENERATED_NAME.sub(
        "", _IGNORED_NAME.sub("", " ".join(filter(None, names)))
    )
    return frozenset(map(str.lower, _NAME_WORD.findall(cleaned)))


def _mark_zones_and_containers(
    page: _PageParser, cumulative_non_link_words: list[float]
) -> None:
    cumulative_h1_counts = [
        0,
        *accumulate(block.element.block.tag == "h1" for block in page.blocks),
    ]
    for element in page.elements[1:]:
        parent = element.parent
        names = element.names | {element.tag}
        is_container = (
            element.block is element
            and element.tag not in _PROSE_TAGS
            and element.end - element.first > 1
        )
        element.box, element.depth = (
            element if is_container else parent.box
        ), parent.depth + is_container
        if not _BOILERPLATE_WORDS.isdisjoint(names) or (
            parent.zone == UNMARKED and not _HEADER_WORDS.isdisjoint(names)
        ):
            # A form or content-sidebar container with an h1 and most of the text is a page wrapper, not boilerplate.
            has_most_text = (
                2
                * (
                    cumulative_non_link_words[element.end]
                    - cumulative_non_link_words[element.first]
                )
                > cumulative_non_link_words[-1]
            )
            is_wrapper = (
                has_most_text
                and cumulative_h1_counts[element.end]
                > cumulative_h1_counts[element.first]
                and element.tag not in _BOILERPLATE_TAGS
            )
            element.zone = parent.zone if is_wrapper else FURNITURE
        elif parent.zone == FURNITURE:
            element.zone = FURNITURE
        elif not _ARTICLE_WORDS.isdisjoint(names):
            element.zone = ARTICLE
        else:
            element.zone = (
                parent.zone if _MAIN_WORDS.isdisjoint(names) else max(parent.zone, MAIN)
            )


def _find_headline_section(
    blocks: list[_Block], cumulative_non_link_words: list[float]
) -> tuple[int, _Element] | None:
    """Return the headline's block index and its section container, or None if there is no headline.

    The headline is the ``h1`` followed by the most non-link text, falling back to ``h2`` if there is no ``h1``.
    """
    content_blocks = [
        (index, block)
        for index, block in enumerate(blocks)
        if block.element.zone != FURNITURE
    ]
    for heading_tag in ("h1", "h2"):
        if heading_indices := [
            index
            for index, block in content_blocks
            if block.element.block.tag == heading_tag
        ]:
            spans = zip(
                heading_indices, [*heading_indices[1:], len(blocks)], strict=True
            )
            headline_index = max(
                spans,
                key=lambda span: cumulative_non_link_words[span[1]]
                - cumulative_non_link_words[span[0]],
            )[0]
            break
    else:
        return None
    body_candidates = (
        (index, block)
        for index, block in content_blocks
        if index > headline_index and block.link_density < 0.5
    )
    paragraph_indices = (
        index
        for index, block in body_candidates
        if block.element.block.tag == "p" or block.words >= _BODY_WORDS
    )
    section = _find_common_container(
        blocks[headline_index].element.box, next(paragraph_indices, headline_index)
    )
    is_lead_only = next(paragraph_indices, None) == section.end and _starts_body(
        blocks, section.end, section.zone
    )
    return headline_index, (
        _find_common_container(section, section.end) if is_lead_only else section
    )


def _find_common_container(container: _Element, index: int) -> _Element:
    """Return the smallest container enclosing ``container`` and the block at ``index``, which must not precede it."""
    while container.end <= index:
        container = container.parent.box
    return container


def _starts_body(blocks: list[_Block], index: int, min_zone: int) -> bool:
    """Return whether block ``index`` is a paragraph with a later sibling paragraph and a zone >= ``min_zone``."""
    first, *rest = (block.element.block for block in blocks[index:])
    return first.zone >= min_zone and any(
        first.tag == other.tag == "p" and first.parent is other.parent for other in rest
    )
