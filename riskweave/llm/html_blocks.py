"""Parse HTML into text blocks, each classified by its surrounding markup."""

import re
import zlib
from enum import IntEnum
from html import unescape
from itertools import accumulate
from typing import NamedTuple


class Zone(IntEnum):
    """Page region of a block, ordered from boilerplate (`FURNITURE`) to explicit article content."""

    FURNITURE = 0
    UNMARKED = 1
    MAIN = 2
    ARTICLE = 3


class Block(NamedTuple):
    """A block of `text` with its `zone` and the `tags` seen since the previous block.

    `common_depth` is the number of ancestors shared with the previous block. `path` is a hash of
    the tags and classes of this block's ancestors.
    """

    tags: str
    text: str
    zone: int
    common_depth: int
    path: int

    @property
    def is_headline(self) -> bool:
        return self.tags.endswith("<h1>")


# HTML elements grouped by layout and purpose.
_BLOCK_TAGS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu "
    "nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_NON_TEXT_TAGS = set(
    "audio button canvas datalist iframe noembed noframes noscript object select svg template "
    "video".split()
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
_BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
# Maps each element with an optional end tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies footer masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies share sidebar "
    "social sponsor sponsored subscribe".split()
)
# Names like has-sidebar or tag-cookies describe the article and do not indicate boilerplate.
_MODIFIER_PREFIX = re.compile(r"\b(?:has|with|no|tag|category)[-_]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_HOME_PAGE = re.compile(r"(?:(?:https?:)?//[^/]*)?/?")
_MAX_LINK_DENSITY = 0.8

_MARKUP = re.compile(
    r"""<!--(?:-?> | .*?(?:--!?>|\Z)) | <[!?][^>]*>?
    | <(?P<closes>/?)(?P<tag>[A-Za-z][^\s/>]*)
      (?P<attributes>(?:=\s*"[^"]*"? | =\s*'[^']*'? | [^>])*+)>?""",
    re.DOTALL | re.VERBOSE,
)
# A character reference far outside the Unicode range, which may exceed Python's int digit limit.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


def read_blocks(html: str) -> list[Block]:
    """Return visible text blocks in page order, with entities decoded and whitespace collapsed.

    As in a browser, unclosed markup extends to the end of the page. Runs in linear time on any input.

    Some sites wrap the whole page in a form or an element with a boilerplate name. If the wrapper
    holds an article with a headline and more text than the rest, parsing restarts at that article.
    """
    blocks, wrapped_start = _parse_blocks_from(html, 0)
    if wrapped_start and all(block.zone < Zone.MAIN for block in blocks):
        unwrapped, _ = _parse_blocks_from(html, wrapped_start)
        if _count_zone_chars(unwrapped, Zone.ARTICLE) > _count_zone_chars(
            blocks, Zone.UNMARKED
        ):
            return unwrapped
    return _mark_teasers_as_boilerplate(blocks)


def select_near_headline(blocks: list[Block], candidates: list[int]) -> list[int]:
    """Filter candidate block indexes to those that belong with the headline.

    Keeps blocks under the headline's nearest ancestor that holds at least half of the candidate body
    text, plus blocks with the same path as one of those. Keeps all candidates if there is no headline.
    """
    headline_idx = next((i for i in candidates if blocks[i].is_headline), None)
    if headline_idx is None:
        return candidates
    depths = [block.common_depth for block in blocks]
    depths_before = [*accumulate(depths[headline_idx:0:-1], min)][::-1]
    shared_depths = [
        *depths_before,
        max(depths),
        *accumulate(depths[headline_idx + 1 :], min),
    ]
    body = sorted(
        (i for i in candidates if i != headline_idx), key=lambda i: -shared_depths[i]
    )
    cum_sizes = list(accumulate(len(blocks[i].text) for i in body))
    min_depth = next(
        (
            shared_depths[i]
            for i, size in zip(body, cum_sizes)
            if 2 * size >= cum_sizes[-1]
        ),
        0,
    )
    paths = {blocks[i].path for i in candidates if shared_depths[i] >= min_depth}
    return [i for i in candidates if blocks[i].path in paths]


def _parse_blocks_from(html: str, pos: int) -> tuple[list[Block], int]:
    """Return the blocks and the offset of the first headlined article inside boilerplate (or 0)."""
    parser = _BlockParser()
    article_start = 0
    wrapped_start = 0
    while markup := _MARKUP.search(html, pos):
        parser.text(html[pos : markup.start()])
        pos = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["closes"]:
            parser.close(tag)
        elif tag in _RAW_TEXT_END:
            pos = _RAW_TEXT_END[tag].search(html, pos).start()
        elif tag:
            parser.open(tag, markup["attributes"])
            if tag == "article":
                article_start = markup.start()
            elif tag == "h1" and parser.is_in_wrapped_article():
                wrapped_start = wrapped_start or article_start
    parser.text(html[pos:])
    parser.end_block()
    return parser.blocks, wrapped_start


def _count_zone_chars(blocks: list[Block], zone: Zone) -> int:
    return sum(len(block.text) for block in blocks if block.zone == zone)


def _mark_teasers_as_boilerplate(blocks: list[Block]) -> list[Block]:
    """Mark declared articles as boilerplate teasers if none holds the headline or its body text."""
    headline_zones = {block.zone for block in blocks if block.is_headline}
    if Zone.ARTICLE in headline_zones or not _count_zone_chars(blocks, Zone.ARTICLE):
        return blocks
    content_indexes = [
        i for i, block in enumerate(blocks) if block.zone > Zone.FURNITURE
    ]
    if any(
        blocks[i].zone == Zone.ARTICLE
        for i in select_near_headline(blocks, content_indexes)
    ):
        return blocks
    return [
        block._replace(zone=Zone.FURNITURE) if block.zone == Zone.ARTICLE else block
        for block in blocks
    ]


class _Element(NamedTuple):
    tag: str
    zone: Zone = Zone.UNMARKED
    block_tag: str = ""
    is_unseen: bool = False
    is_link: bool = False
    depth: int = 0
    path: int = 0

    def child(self, tag: str, attributes: dict[str, str]) -> "_Element":
        zone = self._zone_of(tag, attributes)
        is_hidden = (
            self.is_unseen
            or tag in _NON_TEXT_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
            or (tag not in _BLOCK_TAGS and zone < self.zone)
        )
        is_link = self.is_link or (
            tag == "a" and self._leads_away(attributes.get("href"))
        )
        if tag not in _BLOCK_TAGS:
            return _Element(
                tag, zone, self.block_tag, is_hidden, is_link, self.depth, self.path
            )
        # Sections and the children of a declared article add no depth, so they stay grouped.
        depth = self.depth + (self.zone != Zone.ARTICLE and tag != "section")
        path = zlib.crc32(f"{tag}.{attributes.get('class')}".encode(), self.path)
        return _Element(tag, zone, tag, is_hidden, is_link, depth, path)

    def may_be_menu(self) -> bool:
        """Return whether a block with high link density in this element counts as navigation."""
        return self.zone < Zone.MAIN or self.block_tag in ("div", "li")

    def _leads_away(self, href: str | None) -> bool:
        """Return whether a link leaves the page; in a headline, only a home page link does."""
        return href is not None and (
            self.block_tag != "h1" or bool(_HOME_PAGE.fullmatch(href))
        )

    def _zone_of(self, tag: str, attributes: dict[str, str]) -> Zone:
        role = attributes.get("role")
        if "main" in (tag, role):
            return max(self.zone, Zone.MAIN)
        # In a code block, classes such as "comment" are only syntax highlighting.
        should_check_names = (
            attributes and tag not in ("html", "body") and self.block_tag != "pre"
        )
        names = _name_words(tag, attributes) if should_check_names else set()
        is_page_header = self.zone < Zone.MAIN and (
            tag == "header" or "header" in names
        )
        if self.zone == Zone.FURNITURE or tag in _BOILERPLATE_TAGS or is_page_header:
            return Zone.FURNITURE
        if not names.isdisjoint(_BOILERPLATE_KEYWORDS):
            return Zone.FURNITURE
        return Zone.ARTICLE if "article" in (tag, role) else self.zone


def _name_words(tag: str, attributes: dict[str, str]) -> set[str]:
    # A heading's id, such as social-policy, is usually just a slug of its text.
    is_slug = tag in _HEADING_TAGS and attributes.get("id") not in _BOILERPLATE_KEYWORDS
    attribute_keys = ("class", "role") if is_slug else ("class", "id", "role")
    names = " ".join(attributes.get(key, "") for key in attribute_keys).split()
    relevant_names = " ".join(
        name for name in names if not _MODIFIER_PREFIX.search(name)
    )
    return set(map(str.lower, _NAME_WORD.findall(relevant_names)))


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self._open = [_Element("")]
        self._open_count: dict[str, int] = {}
        self._tags: list[str] = []
        self._parts: list[str] = []
        self._link_chars = 0
        self._owner = self._open[0]
        self._common_depth = 0

    def open(self, tag: str, attributes: str) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block_tag, ()):
            self.close(self._open[-1].block_tag)
        self._pass_tag(tag, tag)
        if tag in _VOID_TAGS:
            return
        pairs = _ATTRIBUTE.findall(attributes)
        # A trailing slash makes the tag self-closing, unless it is part of an unquoted value.
        if not attributes.endswith("/") or (pairs and pairs[-1][1].endswith("/")):
            values = {name.lower(): value.strip("\"'") for name, value in pairs}
            self._open.append(self._open[-1].child(tag, values))
            self._open_count[tag] = self._open_count.get(tag, 0) + 1

    def close(self, tag: str) -> None:
        closed_tag = None
        while self._open_count.get(tag) and closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_count[closed_tag] -= 1
        self._pass_tag(tag, f"/{tag}")
        self._common_depth = min(self._common_depth, self._open[-1].depth)

    def text(self, data: str) -> None:
        element = self._open[-1]
        if data and not element.is_unseen:
            self._parts.append(unescape(_OVERSIZED_CHAR_REF.sub("&#xFFFD;", data)))
            self._owner = element
            self._link_chars += len(data.strip()) if element.is_link else 0

    def is_in_wrapped_article(self) -> bool:
        """Return whether this is a visible article marked as boilerplate only by a form or name."""
        element = self._open[-1]
        is_open = self._open_count.get
        is_wrapped = element.zone == Zone.FURNITURE and not any(
            map(is_open, _BOILERPLATE_TAGS - {"form"})
        )
        return is_wrapped and not element.is_unseen and bool(is_open("article"))

    def end_block(self) -> None:
        """Flush any buffered text as a new block."""
        if text := " ".join("".join(self._parts).split()):
            owner = self._owner
            is_menu = (
                owner.may_be_menu() and self._link_chars > _MAX_LINK_DENSITY * len(text)
            )
            zone = Zone.FURNITURE if is_menu else owner.zone
            tags = " ".join(self._tags)
            self.blocks.append(Block(tags, text, zone, self._common_depth, owner.path))
            self._tags, self._common_depth = [], owner.depth
        self._parts, self._link_chars = [], 0

    def _pass_tag(self, tag: str, tag_token: str) -> None:
        if tag == "br":
            self.text(" ")
        elif tag in _BLOCK_TAGS and not self._open[-1].is_unseen:
            self.end_block()
            self._tags.append(f"<{tag_token}>")
