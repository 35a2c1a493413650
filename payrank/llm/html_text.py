"""Extract the main text of web pages by scoring their DOM trees.

Each paragraph is scored by length and comma count, and the score propagates to its ancestors with a weight
that decays with distance. Paragraphs and containers are penalised by link density. The top-scoring container
is kept, along with siblings that score high enough or look like article paragraphs.
"""

import re
from collections import Counter
from collections.abc import Iterator, Set
from enum import IntEnum
from html.parser import HTMLParser
from itertools import pairwise, takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from payrank.llm.batches import apply_text_kernel

# Void elements, block-level elements, and the block-level elements treated as paragraphs.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "caption dd dt figcaption li p pre summary".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr"},
}

# Tags, ARIA roles and class/id keywords that indicate boilerplate, followed by keywords that indicate content.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer iframe label menu nav noscript object script select style svg
    template textarea title video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist comments
    consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies reply share sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | frozenset("body content main text".split())
# Keywords in class/id names that describe layout or topic rather than role, e.g. has-sidebar, category-social.
_LAYOUT_WORDS = frozenset("category has no tag with without".split())
_LANDMARK_TAGS = frozenset({"article", "main"})

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# The fraction of a paragraph's score propagated to its parent, grandparent and so on.
_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_FULL_PARAGRAPH_CHARS = 25
_CONTENT_BONUS = 25
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 2
_MAX_LINK_DENSITY = 0.5

# The line and column of a start tag.
_SourcePosition = tuple[int, int]


class _BoilerplateLevel(IntEnum):
    """Confidence that an element is boilerplate."""

    NO = 0
    PERHAPS = 1
    LIKELY = 2
    SURELY = 3


class _OpenBoilerplateElement(NamedTuple):
    """An open boilerplate element, with the highest boilerplate level among it and its ancestors."""

    level: int
    place: _SourcePosition
    strongest: _BoilerplateLevel


def extract_main_text(html: Column | str) -> Column:
    """Return each page's main text as a single line, or an empty string if the page is null or has none."""
    return apply_text_kernel(
        lambda pages: pa.array(map(extract, pages.to_pylist()), pa.string()),
        html,
        "string",
    )


def extract_pages(pages: DataFrame) -> DataFrame:
    """Replace `html` with the extracted `text`, overwriting any existing `text`. Keep all rows and other columns."""
    return pages.withColumn("text", extract_main_text("html")).drop("html")


def extract(html: str) -> str:
    """Extract one page's main text, with character references decoded and blocks trimmed and joined by spaces.

    Malformed markup is parsed on a best-effort basis. Ties between containers are broken by document order.
    Forms, and elements named like a sidebar or a menu, are excluded unless they wrap the page's only content.
    """
    page = _PageParser(html)
    if page.wrappers and not any(node.is_content and node.chars for node in page.nodes):
        page = _PageParser(html, page.wrappers)
    for block_node, text, link_chars in page.blocks:
        score = (
            min(len(text) / _FULL_PARAGRAPH_CHARS, 1)
            + text.count(",")
            + min(len(text) // 100, 3)
        )
        for weight, container in zip(
            _ANCESTOR_SCORE_WEIGHTS, block_node.containers(), strict=False
        ):
            container.points += weight * score * (1 - link_chars / len(text))

    best = max(
        (node for node in page.nodes if node.points), key=_Node.score, default=None
    )
    if best is None:
        return ""
    best = next((node for node in best.containers() if node.tag == "article"), best)
    while (
        best.tag not in _LANDMARK_TAGS
        and best.parent
        and best.parent.chars == best.chars
    ):
        best = best.parent
    for node in page.nodes:
        is_inside = node is best or (node.parent is not None and node.parent.is_kept)
        node.is_kept = is_inside or (
            node.parent is best.parent and _should_merge_sibling(node, best)
        )
    return " ".join(
        block[1]
        for block in page.blocks
        if block[0].is_kept and not _is_in_link_list(*block)
    )


class _Node:
    """A block-level element, with total and link character counts for its subtree."""

    def __init__(self, tag: str, parent: "_Node | None", is_content: bool = False):
        self.tag = tag
        self.parent = parent
        self.is_content = is_content
        self.points = 0.0
        self.chars = 0
        self.link_chars = 0
        self.is_kept = False
        self.has_headline = tag == "h1"

    def containers(self) -> Iterator["_Node"]:
        """Yield this element and its ancestors, nearest first, skipping paragraph elements."""
        node = self
        while node is not None:
            if node.tag not in _PARAGRAPH_TAGS:
                yield node
            node = node.parent

    def link_density(self) -> float:
        return self.link_chars / self.chars if self.chars else 0.0

    def score(self) -> float:
        return (self.points + _CONTENT_BONUS * self.is_content) * (
            1 - self.link_density()
        )


def _is_in_link_list(block_node: _Node, text: str, link_chars: int) -> bool:
    return (
        link_chars > _MAX_LINK_DENSITY * len(text)
        and next(block_node.containers()).link_density() > _MAX_LINK_DENSITY
    )


def _should_merge_sibling(sibling: _Node, best: _Node) -> bool:
    """Return whether a sibling of the best container is part of the same article.

    Landmarks define their own boundaries, so they only merge with an <h1> or a sibling with the same tag.
    """
    if best.tag in _LANDMARK_TAGS and sibling.tag not in (best.tag, "h1"):
        return False
    if sibling.tag in _PARAGRAPH_TAGS or (sibling.is_content and sibling.has_headline):
        return sibling.link_density() < _MAX_LINK_DENSITY / 2
    min_score = max(_MIN_SIBLING_SCORE, _SIBLING_SCORE_RATIO * best.points)
    is_prose = sibling.link_density() < _MAX_LINK_DENSITY
    return is_prose and sibling.points * (1 - sibling.link_density()) >= min_score


class _PageParser(HTMLParser):
    """Parse a page into block-level elements and text blocks in document order, skipping boilerplate.

    `wrappers` holds the source positions of elements that were classified as boilerplate but contain content.
    Elements at `exempt_positions` are not treated as boilerplate.
    """

    def __init__(self, html: str, exempt_positions: Set[_SourcePosition] = frozenset()):
        super().__init__(convert_charrefs=True)
        self._pardoned = exempt_positions
        self.wrappers: set[_SourcePosition] = set()
        self._open_chrome: list[_OpenBoilerplateElement] = []
        self.nodes = [_Node("", None)]
        self.blocks: list[tuple[_Node, str, int]] = []
        # Stack of open tags, each with the block node that owns its text, or None inside boilerplate.
        self._open: list[tuple[str, _Node | None]] = [("", self.nodes[0])]
        self._depth: Counter[str] = Counter()
        self._holder = self.nodes[0]
        self._pending: list[str] = []
        self._pending_link_chars = 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._end_implied(tag)
        if tag in _VOID_TAGS:
            return
        block_node = self._open[-1][1]
        ancestor_level = (
            self._open_chrome[-1].strongest
            if self._open_chrome
            else _BoilerplateLevel.NO
        )
        if ancestor_level < _BoilerplateLevel.SURELY:
            boilerplate_level, is_content = self._classify(tag, dict(attrs))
            if ancestor_level and self._shows_wrapper(
                tag, ancestor_level, is_content and not boilerplate_level
            ):
                new_wrappers = takewhile(
                    lambda ancestor: ancestor.place not in self.wrappers,
                    reversed(self._open_chrome),
                )
                self.wrappers.update(ancestor.place for ancestor in new_wrappers)
            if boilerplate_level and self.getpos() not in self._pardoned:
                block_node = None
                self._open_chrome.append(
                    _OpenBoilerplateElement(
                        len(self._open),
                        self.getpos(),
                        max(boilerplate_level, ancestor_level),
                    )
                )
            elif block_node is not None and tag in _BLOCK_TAGS:
                block_node = _Node(tag, block_node, is_content)
                self.nodes.append(block_node)
        self._open.append((tag, block_node))
        self._depth[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        elif (
            self._open[-1][0] in _BLOCK_TAGS
            and self._open[-1][1] is not None
            and tag != "a"
        ):
            return
        depth = self._depth[tag]
        while depth and self._depth[tag] == depth:
            if self._open[-1][0] in _BLOCK_TAGS:
                self._end_block()
            self._depth[self._open.pop()[0]] -= 1
            if self._open_chrome and self._open_chrome[-1].level == len(self._open):
                self._open_chrome.pop()

    def handle_data(self, data: str) -> None:
        if self._open[-1][1] is not None:
            self._holder = self._open[-1][1]
            self._pending.append(data)
            self._pending_link_chars += len(data) if self._depth["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do; the inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()
        for block_node, text, link_chars in self.blocks:
            block_node.chars += len(text)
            block_node.link_chars += link_chars
        for node in reversed(self.nodes[1:]):
            node.parent.chars += node.chars
            node.parent.link_chars += node.link_chars
            node.parent.has_headline |= node.has_headline

    def _classify(
        self, tag: str, attrs: dict[str, str | None]
    ) -> tuple[_BoilerplateLevel, bool]:
        """Return an element's boilerplate level and whether it is marked as content."""
        # Ignore heading ids, which repeat the heading text, and syntax-highlighting classes inside code.
        names = f"{attrs.get('class') or ''} {'' if tag in _HEADING_TAGS else attrs.get('id') or ''}".split()
        if tag not in _BLOCK_TAGS and (self._depth["pre"] or self._depth["code"]):
            names = []
        word_lists = [
            [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
            for name in names
        ]
        semantic_word_lists = (
            parts for parts in word_lists if _LAYOUT_WORDS.isdisjoint(parts)
        )
        words = {
            word
            for parts in semantic_word_lists
            for word in (*parts, *map("".join, pairwise(parts)))
        }
        is_content = (
            tag in _LANDMARK_TAGS
            or attrs.get("role") == "main"
            or not words.isdisjoint(_CONTENT_WORDS)
        )

        if tag in ("html", "body", "main"):
            return _BoilerplateLevel.NO, is_content
        is_hidden = "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(
            attrs.get("style") or ""
        )
        if (
            tag in _BOILERPLATE_TAGS
            or attrs.get("role") in _BOILERPLATE_ROLES
            or is_hidden
        ):
            return _BoilerplateLevel.SURELY, is_content
        is_in_article = (
            self._depth["article"]
            or self._depth["main"]
            or not words.isdisjoint(_ARTICLE_WORDS)
        )
        if (tag == "header" or "header" in words) and not is_in_article:
            return _BoilerplateLevel.LIKELY, is_content
        if not words.isdisjoint(_BOILERPLATE_WORDS):
            return (
                _BoilerplateLevel.PERHAPS if is_content else _BoilerplateLevel.LIKELY
            ), is_content
        return (
            _BoilerplateLevel.PERHAPS if tag == "form" else _BoilerplateLevel.NO
        ), is_content

    def _shows_wrapper(
        self, tag: str, ancestor_level: _BoilerplateLevel, is_content: bool
    ) -> bool:
        """Return whether this element indicates that its boilerplate ancestors actually wrap the page content."""
        if tag == "main" or (tag == "h1" and self._depth["article"]):
            return True
        return ancestor_level == _BoilerplateLevel.PERHAPS and (
            is_content or (tag == "nav" and self._depth["form"] > 0)
        )

    def _end_implied(self, tag: str) -> None:
        if self._depth["p"] and tag != "br":
            self.handle_endtag("p")
        if tag == "tr":
            self._end_implied("td")
        if self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
            self.handle_endtag(self._open[-1][0])

    def _end_block(self) -> None:
        text = " ".join("".join(self._pending).split())
        if text:
            self.blocks.append(
                (self._holder, text, min(self._pending_link_chars, len(text)))
            )
        self._pending, self._pending_link_chars = [], 0
