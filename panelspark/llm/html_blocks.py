"""Parse an HTML page into text blocks annotated with markup features for boilerplate detection."""

import enum
import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by function.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul
    """.split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SIBLING_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
_CONTAINER_TAGS = frozenset("article body div main section td".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)

# Keywords in class names and ids: embedded widgets, page layout, and neutral terms that can apply to any element.
_WIDGET_KEYWORDS = frozenset("""
    ad ads adsbygoogle advert advertisement advertising adverts comment commentform commentlist comments consent cookie
    cookies disqus modal newsletter popup promo replies reply respond sponsor sponsored
    """.split())
_LAYOUT_KEYWORDS = frozenset("""
    alert banner breadcrumb breadcrumbs dialog footer header masthead menu nav navbar navigation notice pagination
    related share sharing sidebar social subscribe widget
    """.split())
_NEUTRAL_KEYWORDS = frozenset("""
    area article articles bar block body bottom box button buttons col column container content entry form global icons
    inner item items js left link links list main outer page panel post posts primary reader right secondary section
    signup site slot stories thread tools top user wrap wrapper
    """.split())
# Comment sections can be longer than the article, so these mark boilerplate regardless of their share of the page.
_COMMENT_KEYWORDS = frozenset("commentlist comments disqus".split())
# Keywords that can also describe a content topic, as in "market-share" or "cookie-recipe".
_AMBIGUOUS_KEYWORDS = frozenset("""
    advertising alert banner cookie cookies dialog header menu modal navigation notice related replies reply respond
    share sharing social sponsor widget
    """.split())
# A class such as "has-sidebar", "tag-social" or "comments-open" describes the page, not the element.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:^|[-_])(?:has|with|without|no|tag|category)[-_]|-(?:hoc|open|closed|enabled)\b"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class BoilerplateLevel(enum.IntEnum):
    """How strongly the markup indicates that an element is boilerplate. In a ``HEADER``, only headings are content."""

    NONE = 0
    SLIGHT = 1
    HEADER = 2
    STRONG = 3
    CERTAIN = 4


class BoilerplateCandidate(NamedTuple):
    """An element that may be boilerplate. ``outer`` is the index of the enclosing candidate; 0 is the page itself."""

    doubt: BoilerplateLevel = BoilerplateLevel.NONE
    outer: int = 0
    is_by_name: bool = False


class TextBlock(NamedTuple):
    """A run of text between block-level tags.

    ``parent``, ``article`` and ``main`` identify its container and its outermost article and main elements. ``suspect``
    is the index of its innermost boilerplate candidate. Each is 0 if there is none.
    """

    text: str
    link_density: float
    tag: str
    parent: int
    article: int
    main: int
    suspect: int


class _OpenElement(NamedTuple):
    """An element on the parser stack, with the context inherited by its text."""

    tag: str = ""
    is_block: bool = False
    block_tag: str = ""
    container: int = 0
    article: int = 0
    main: int = 0
    suspect: int = 0
    is_textless: bool = False
    in_link: bool = False


def _classify_class_or_id(name: str, is_section_id: bool) -> BoilerplateLevel:
    """Classify a class name or id. It scores lower if it has other tokens or is a section id, which may name a topic."""
    tokens = {
        token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)
    } - _NEUTRAL_KEYWORDS
    keywords = (tokens & _WIDGET_KEYWORDS) | (tokens & _LAYOUT_KEYWORDS)
    if not keywords or _MODIFIER_CLASS_PATTERN.search(name):
        return BoilerplateLevel.NONE
    if is_section_id and (keywords != tokens or name.lower() in _AMBIGUOUS_KEYWORDS):
        return BoilerplateLevel.SLIGHT
    if keywords == tokens or keywords & _COMMENT_KEYWORDS:
        return (
            BoilerplateLevel.HEADER
            if tokens == {"header"}
            else (
                BoilerplateLevel.CERTAIN
                if tokens & _WIDGET_KEYWORDS
                else BoilerplateLevel.STRONG
            )
        )
    return (
        BoilerplateLevel.SLIGHT
        if keywords <= _AMBIGUOUS_KEYWORDS
        else BoilerplateLevel.STRONG
    )


def _classify_element(
    tag: str, attributes: dict[str, str | None]
) -> tuple[BoilerplateLevel, bool]:
    """Return a block-level element's boilerplate level and whether it is based only on naming heuristics.

    Heading ids are ignored because they just repeat the heading text.
    """
    if tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES:
        return BoilerplateLevel.CERTAIN, False
    levels = [
        {"form": BoilerplateLevel.STRONG, "header": BoilerplateLevel.HEADER}.get(
            tag, BoilerplateLevel.NONE
        )
    ]
    if attributes and tag not in ("html", "body", "main"):
        levels += [
            _classify_class_or_id(name, False)
            for name in (attributes.get("class") or "").split()
        ]
        levels += (
            []
            if tag in HEADING_TAGS
            else [_classify_class_or_id(attributes.get("id") or "", tag == "section")]
        )
    is_table_header = (
        tag in ("td", "th", "thead", "tr") and max(levels) == BoilerplateLevel.HEADER
    )
    return BoilerplateLevel.NONE if is_table_header else max(levels), True


class Page(HTMLParser):
    """Parse a page into visible text ``blocks`` in document order and boilerplate candidates (``suspects``).

    Candidates are listed after their ancestors. Unclosed elements are closed roughly as a browser would close them.
    A single ``<br>`` becomes a space; two in a row end the block.
    """

    def __init__(self, html: str):
        super().__init__()
        self.blocks: list[TextBlock] = []
        self.suspects = [BoilerplateCandidate()]
        self._open = [_OpenElement()]
        self._open_counts: Counter[str] = Counter()
        self._elements = 0
        self._parts: list[str] = []
        self._linked = 0
        self._after_break = False
        self.feed(html.removeprefix("﻿"))
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            current = self._open[-1]
            ancestor_ids = (
                current.container,
                current.article,
                current.main,
                current.suspect,
            )
            self.blocks.append(
                TextBlock(
                    text, self._linked / len(text), current.block_tag, *ancestor_ids
                )
            )
        self._parts, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # Ignore classes and ids on inline elements, since dropping one would remove part of a sentence.
        may_be_boilerplate = (
            tag in _BLOCK_TAGS or "-" in tag
        ) and tag not in _VOID_TAGS
        level, is_by_name = (
            _classify_element(tag, dict(attrs))
            if may_be_boilerplate
            else (BoilerplateLevel.NONE, False)
        )
        is_block = tag in _BLOCK_TAGS or level >= BoilerplateLevel.HEADER
        if is_block or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        if tag in _BLOCK_TAGS and self._open[-1].block_tag == "p":
            self.handle_endtag("p")
        if tag in _SIBLING_CLOSED_TAGS and tag in (
            self._open[-1].tag,
            self._open[-1].block_tag,
        ):
            self.handle_endtag(tag)
        if tag not in _VOID_TAGS:
            element = self._opened(tag, dict(attrs), is_block)
            if is_block and level:
                self.suspects.append(
                    BoilerplateCandidate(level, element.suspect, is_by_name)
                )
                element = element._replace(suspect=len(self.suspects) - 1)
            self._open.append(element)
            self._open_counts[tag] += 1

    def _opened(
        self, tag: str, attributes: dict[str, str | None], is_block: bool
    ) -> _OpenElement:
        parent = self._open[-1]
        role = attributes.get("role")
        self._elements += 1
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        is_heading_anchor = parent.block_tag in HEADING_TAGS and (
            attributes.get("href") or ""
        ).startswith("#")
        return _OpenElement(
            tag=tag,
            is_block=is_block,
            block_tag=tag if tag in _BLOCK_TAGS else parent.block_tag,
            container=self._elements if tag in _CONTAINER_TAGS else parent.container,
            article=parent.article
            or (self._elements if "article" in (tag, role) else 0),
            main=parent.main or (self._elements if "main" in (tag, role) else 0),
            # The main element does not inherit boilerplate status from its ancestors or earlier unclosed elements.
            suspect=0 if "main" in (tag, role) else parent.suspect,
            is_textless=(parent.is_textless and tag != "main")
            or is_hidden
            or tag in _NON_TEXT_TAGS,
            in_link=parent.in_link
            or (tag == "a" and "href" in attributes and not is_heading_anchor),
        )

    def handle_endtag(self, tag: str) -> None:
        # An inline end tag cannot close a block that was opened inside it.
        closes_blocks = (
            tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS or tag == "a" or "-" in tag
        )
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._open_counts[tag] and (closes_blocks or not self._open[-1].is_block):
            if self._open[-1].is_block:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_counts[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not (current := self._open[-1]).is_textless:
            self._parts.append(data)
            self._after_break &= data.isspace()
            if current.in_link:
                self._linked += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)
