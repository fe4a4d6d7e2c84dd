"""Split a web page into text blocks and compute shallow features for each block."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

FEATURES = (
    "zone",
    "link_density",
    "words",
    "is_headline",
    "near_headline",
    "container_share",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
)

# A block's zone according to the markup: unmarked, boilerplate, or outside or inside the article.
UNMARKED, FURNITURE, OUTSIDE, INSIDE = range(4)

# HTML tags grouped by their role in text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = {
    *"article body center div main section td".split(),
    *_BOILERPLATE_TAGS,
}
_AUTO_CLOSING_TAGS = set("dd dt li td th tr".split())
_BLOCK_TAGS = {
    *"address blockquote caption details dl fieldset figcaption figure h1 h2 h3 h4 h5 h6".split(),
    *"hr ol p pre summary table ul".split(),
    *_CONTAINER_TAGS,
    *_AUTO_CLOSING_TAGS,
}

# Tokens in a class, id or role that indicate boilerplate, the article, or the main content area.
_BOILERPLATE_NAMES = set(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog disclaimer discussion foot footer"
    " gdpr header login masthead menu modal nav navbar navigation newsletter notice pager"
    " pagination popup promo related replies reply share side sidebar signup social sponsor"
    " sponsored subscribe teaser toolbar topbar widget".split()
)
_ARTICLE_NAMES = set("article articlebody entry post story".split())
_MAIN_CONTENT_NAMES = set("content main".split())

# A class such as "has-sidebar" or "tag-menu" describes the page, not the element.
_MODIFIER_CLASS = re.compile(r"\S*\b(?:has|with|no|tag|category)[-_]\S*")
_TAG_START = re.compile(r"<[A-Za-z/!?]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Python's int() raises an error on strings with thousands of digits.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


class _ElementContext(NamedTuple):
    """The properties that text inherits from an open element and its ancestors.

    ``rank`` is 2 in an article, 1 in the main content area and 0 otherwise. ``container`` is the id
    of the element that groups a paragraph with its siblings, and ``outer_container`` is the id of
    the parent container.
    """

    tag: str = ""
    unseen: bool = False
    linked: bool = False
    furniture: bool = False
    rank: int = 0
    container: int = 0
    outer_container: int = 0
    headline: bool = False
    labelled_main: bool = False


@dataclass(slots=True)
class Block:
    """The text between two block-level tags, with whitespace collapsed to single spaces."""

    text: str
    words: int
    link_density: float
    setting: _ElementContext


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_ElementContext()]
        self._open_tags = Counter()
        self._containers = 0
        self._parts = []
        self._linked = 0
        self._setting = _ElementContext()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            self.handle_endtag("p")
            if tag in _AUTO_CLOSING_TAGS and self._open[-1].tag == tag:
                self.handle_endtag(tag)
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            self._open.append(self._enter(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        context = self._open[-1]
        if context.unseen:
            return
        if context.furniture != self._setting.furniture:
            self.end_block()
        if not self._parts:
            self._setting = context
        self._parts.append(data)
        if context.linked:
            self._linked += len(data.split())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` sections as browsers do. The inherited method fails on most of them."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if words := "".join(self._parts).split():
            link_density = min(self._linked / len(words), 1)
            self.blocks.append(
                Block(" ".join(words), len(words), link_density, self._setting)
            )
        self._parts, self._linked = [], 0

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> _ElementContext:
        parent, names = self._open[-1], frozenset()
        if attributes and tag not in ("html", "body"):
            names = _tokenize_names(
                *map(attributes.get, ("class", "id", "role", "itemprop"))
            )
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style") or ""
        )
        is_boilerplate = tag in _BOILERPLATE_TAGS or bool(names & _BOILERPLATE_NAMES)
        # Boilerplate tags can wrap content: a form around a page, or a header around a headline.
        overrides_boilerplate = tag == "main" or (tag == "h1" and parent.rank == 2)
        rank = 2 if tag == "article" or names & _ARTICLE_NAMES else 0
        rank = rank or int(tag == "main" or bool(names & _MAIN_CONTENT_NAMES))
        self._containers += tag in _CONTAINER_TAGS
        return _ElementContext(
            tag,
            unseen=parent.unseen or tag in _NON_TEXT_TAGS or bool(is_hidden),
            linked=parent.linked or (tag == "a" and "href" in attributes),
            furniture=(parent.furniture or is_boilerplate)
            and not overrides_boilerplate,
            rank=max(parent.rank, rank if tag in _CONTAINER_TAGS else 0),
            container=self._containers if tag in _CONTAINER_TAGS else parent.container,
            outer_container=(
                parent.container if tag in _CONTAINER_TAGS else parent.outer_container
            ),
            headline=parent.headline or tag == "h1",
            labelled_main=parent.labelled_main or "data-main" in attributes,
        )


def extract_text_blocks(html: str) -> list[Block]:
    """Return a page's visible blocks in order, with character references decoded."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REF.sub("\ufffd", html))
    # Buffered input is either text that may end in a character reference, or a truncated tag.
    # Flush only the text.
    if not _TAG_START.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.blocks


def compute_block_features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """Compute ``FEATURES`` for each block of a page.

    For the neighbour features, both ends are padded with an empty block of link density 1.
    """
    prose = [
        block
        for block in blocks
        if not block.setting.furniture and block.link_density < 0.5
    ]
    headline = next((block.setting for block in prose if block.setting.headline), None)
    article_rank = _article_rank(prose, headline)
    block_counts = Counter(block.setting.container for block in blocks)

    def get_container(context: _ElementContext) -> int:
        is_paragraph = context.tag != "td" and block_counts[context.container] == 1
        return context.outer_container if is_paragraph else context.container

    word_counts = Counter()
    for block in prose:
        word_counts[get_container(block.setting)] += block.words
    max_words = max(word_counts.values(), default=1)
    headline_container = headline and get_container(headline)
    padded_stats = [
        (0, 1),
        *((block.words, block.link_density) for block in blocks),
        (0, 1),
    ]
    return [
        (
            _classify_zone(block.setting, article_rank),
            block.link_density,
            block.words,
            block.setting.headline,
            get_container(block.setting) == headline_container,
            word_counts[get_container(block.setting)] / max_words,
            *prev_stats,
            *next_stats,
        )
        for prev_stats, block, next_stats in zip(padded_stats, blocks, padded_stats[2:])
    ]


def _article_rank(prose: list[Block], headline: _ElementContext | None) -> int:
    """Return the highest rank that covers the headline or at least 25% of the prose, or 0."""
    word_counts = Counter()
    for block in prose:
        word_counts[block.setting.rank] += 0 if block.setting.headline else block.words
    for rank in (2, 1):
        covered = sum(count for level, count in word_counts.items() if level >= rank)
        if covered and (
            4 * covered >= word_counts.total() or (headline and headline.rank >= rank)
        ):
            return rank
    return 0


def _classify_zone(context: _ElementContext, article_rank: int) -> int:
    if context.furniture:
        return FURNITURE
    if not article_rank:
        return UNMARKED
    return INSIDE if context.rank >= article_rank else OUTSIDE


@lru_cache(maxsize=2**12)
def _tokenize_names(*values: str | None) -> frozenset[str]:
    without_modifiers = _MODIFIER_CLASS.sub("", " ".join(filter(None, values)))
    return frozenset(word.lower() for word in _NAME_WORD.findall(without_modifiers))
