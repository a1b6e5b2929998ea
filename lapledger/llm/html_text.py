"""Extract the main text of web pages by scoring the DOM tree.

Each paragraph is scored by length and comma count, and its score propagates to its nearest ancestors. Container
scores are penalized by link density. The highest-scoring container is kept, along with any siblings that appear
to belong to the same article. Pages are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.llm.blocks import TextBlock
from lapledger.llm.corpus import make_text_udf


def _names(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags grouped by layout role.
_VOID_TAGS = _names(
    "area base br col embed hr img input link meta param source track wbr"
)
_HEADING_TAGS = _names("h1 h2 h3 h4 h5 h6")
_PARAGRAPH_TAGS = _HEADING_TAGS | _names(
    "p pre li dt dd caption figcaption address summary"
)
_CONTAINER_TAGS = _names(
    "article aside blockquote center details dialog div dl fieldset figure footer form header hgroup"
)
_CONTAINER_TAGS |= _names(
    "main menu nav ol section table tbody td tfoot th thead tr ul"
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _CONTAINER_TAGS
_ARTICLE_CONTENT_TAGS = _PARAGRAPH_TAGS | _names(
    "blockquote dl figure hgroup ol table ul"
)
_NON_CONTENT_TAGS = _names(
    "aside audio button canvas datalist dialog footer iframe label menu nav noscript object script"
)
_NON_CONTENT_TAGS |= _names("select style svg template textarea title video")
# Maps a start tag to the open elements it implicitly closes, as long as they are innermost.
_IMPLIED_END_TAGS = {
    "li": _names("li"),
    "dt": _names("dt dd"),
    "dd": _names("dt dd"),
    "td": _names("td th"),
    "th": _names("td th"),
    "tr": _names("td th tr"),
}
# Keywords in a class, id or role that identify boilerplate and article content, respectively.
_BOILERPLATE_KEYWORDS = _names(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog disqus foot footer gdpr masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo recommended related replies reply share sharing
    side sidebar signup social sponsor sponsored subscribe toolbar widget"""
)
_ARTICLE_KEYWORDS = _names(
    "article articlebody body content entry main post story text"
)

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LAYOUT_MODIFIER_PATTERN = re.compile(
    r"(?:\S*[-_])?(?:has|with|no|without|tag|category)[-_]\S+"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_COMMAS = ",،、，"

# Fraction of a paragraph's score added to its container and to each successive ancestor.
_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_ARTICLE_SCORE_BONUS = 25
_SIBLING_SCORE_RATIO = 0.2
_MAX_LINK_DENSITY = 0.5


def extract_main_text(pages_df: DataFrame, html: str = "html") -> DataFrame:
    """Replace the ``html`` column with ``text`` (the article text) and ``n_chars`` (its length in code points).

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and user comments are removed.
    Character references are decoded, whitespace is collapsed within each block, and blocks are joined with
    newlines in document order. Null pages and pages without an article produce an empty string. Each input row
    produces one output row with its other columns preserved; existing ``text`` and ``n_chars`` are overwritten.
    """

    def extract(block: TextBlock) -> pa.Array:
        raw_bytes = block.data.tobytes()
        html_pages = (
            raw_bytes[start:end].decode(errors="replace")
            for start, end in pairwise(block.offsets.tolist())
        )
        return pa.array(map(main_text, html_pages), pa.string())

    text_col = make_text_udf(pages_df.sparkSession, extract, "string")(
        F.col(html).cast("string")
    )
    return (
        pages_df.withColumn("text", text_col)
        .drop(*{html} - {"text"})
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def main_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    page = _Page(html)
    best = _find_best_container(page)
    if best is None:
        return ""
    min_score = _SIBLING_SCORE_RATIO * best.score
    for element in page.elements:
        if (
            element is best
            or element.parent is best.parent
            and _is_article_continuation(best, element, min_score)
        ):
            element.kept = True
        elif element.parent and element.parent.kept:
            element.kept = not element.is_link_list and element.tag != "form"
    return "\n".join(text for element, text in page.blocks if element.kept)


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: _Element | None
    is_furniture: bool = False
    is_marked: bool = False
    is_invisible: bool = False
    article: _Element | None = None
    form: _Element | None = None
    chars: int = 0
    link_chars: int = 0
    chars_in_link_lists: int = 0
    link_chars_in_link_lists: int = 0
    points: float = 0.0
    kept: bool = False

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def is_link_list(self) -> bool:
        """Whether this container is mostly link text after excluding nested link lists."""
        link_chars = self.link_chars - self.link_chars_in_link_lists
        total_chars = self.chars - self.chars_in_link_lists
        return (
            self.tag in _CONTAINER_TAGS and link_chars > _MAX_LINK_DENSITY * total_chars
        )

    @property
    def score(self) -> float:
        return (
            (self.points + _ARTICLE_SCORE_BONUS * self.is_marked)
            * (1 - self.link_density)
            if self.points
            else 0.0
        )

    def acquit(self) -> None:
        """Clear the boilerplate flag on visible wrappers of the main content, even those named like ``sidebar-left``."""
        element = self
        while element.is_furniture and not element.is_invisible:
            element.is_furniture, element = False, element.parent


def _find_best_container(page: _Page) -> _Element | None:
    root = page.elements[0]
    for element in reversed(page.elements[1:]):
        parent = element.parent
        is_link_list = element.is_link_list
        parent.chars += element.chars
        parent.link_chars += element.link_chars
        parent.chars_in_link_lists += (
            element.chars if is_link_list else element.chars_in_link_lists
        )
        parent.link_chars_in_link_lists += (
            element.link_chars if is_link_list else element.link_chars_in_link_lists
        )
    for element, text in page.blocks:
        # Skip forms unless they hold most of the text, since some sites wrap the whole page in one.
        if element.form and 2 * element.form.chars <= root.chars:
            continue
        block_score = 1 + sum(map(text.count, _COMMAS)) + min(len(text) / 100, 3)
        container = element.parent if element.tag in _PARAGRAPH_TAGS else element
        for weight in _ANCESTOR_SCORE_WEIGHTS:
            container.points += weight * block_score
            if not (container := container.parent):
                break
    best = max(page.elements, key=lambda element: element.score)
    if best.score <= 0:
        return None
    if best.article and best.article.link_density <= _MAX_LINK_DENSITY:
        return best.article
    # Move up through wrappers that add no text, so that their siblings are considered.
    while (
        best.parent and best.parent.chars == best.chars and "form" != best.tag != "main"
    ):
        best.parent.points, best.parent.is_marked, best = (
            best.points,
            best.is_marked,
            best.parent,
        )
    return best


def _is_article_continuation(
    best: _Element, sibling: _Element, min_score: float
) -> bool:
    """Return whether a sibling of the best container belongs to the same article."""
    if best.tag in ("article", "main") and sibling.tag != best.tag:
        return (
            sibling.tag == "h1"
            and best.parent.parent is not None
            and not sibling.link_chars
        )
    if sibling.tag in _ARTICLE_CONTENT_TAGS:
        return sibling.link_density < _MAX_LINK_DENSITY / 2
    # A sibling <article> is usually a teaser, so subtract its article bonus.
    score = sibling.score - _ARTICLE_SCORE_BONUS * (sibling.tag == "article")
    return (
        sibling.tag != "form"
        and sibling.link_density <= _MAX_LINK_DENSITY
        and score >= min_score
    )


class _Page(HTMLParser):
    """Parse a page into block elements (in pre-order) and text blocks. Parsing is iterative, so any depth is safe."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.elements = [_Element("body", None)]
        self.blocks: list[tuple[_Element, str]] = []
        self._current = self.elements[0]
        self._open: list[tuple[str, _Element]] = []
        self._open_counts: Counter[str] = Counter()
        self._parts: list[str] = []
        self._parts_owner = self._current
        self._link_chars = 0
        # Browsers treat marked sections as comments, whereas HTMLParser rejects unknown ones.
        self.feed(html.removeprefix("\ufeff").replace("<![", "<! ["))
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self._end_block()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag == "a":
            self.handle_endtag("a")
        if tag in _BLOCK_TAGS:
            self._end_block()
            self.handle_endtag("p")
            while self._current.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(self._current.tag)
        parent = self._current
        if tag == "main" or tag == "h1" and parent.article:
            parent.acquit()
        self._open.append((tag, parent))
        self._open_counts[tag] += 1
        is_hidden, is_boilerplate, has_article_hint = (
            _classify_attributes(dict(attrs)) if attrs else (False, False, False)
        )
        is_invisible = is_hidden or tag in _NON_CONTENT_TAGS
        # Treat a <header> outside any article as the site header, and a nested <article> as a user comment.
        is_boilerplate = (
            is_boilerplate
            or is_invisible
            or tag == ("article" if parent.article else "header")
        )
        if tag in _BLOCK_TAGS or is_boilerplate:
            has_article_hint = has_article_hint or tag in ("article", "main")
            self._current = _Element(
                tag, parent, is_boilerplate or parent.is_furniture, has_article_hint
            )
            self._current.is_invisible = is_invisible or parent.is_invisible
            self._current.article = (
                self._current if tag == "article" else parent.article
            )
            self._current.form = self._current if tag == "form" else parent.form
            self.elements.append(self._current)

    def handle_endtag(self, tag: str) -> None:
        if not self._open_counts[tag]:
            return
        while True:
            open_tag, parent = self._open[-1]
            if open_tag in _BLOCK_TAGS:
                # A misnested inline formatting tag must not close block elements opened inside it.
                if (
                    tag not in _BLOCK_TAGS
                    and tag not in _NON_CONTENT_TAGS
                    and tag != "a"
                ):
                    return
                self._end_block()
            self._open.pop()
            self._open_counts[open_tag] -= 1
            self._current = parent
            if open_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._current.is_furniture:
            self._parts.append(data)
            self._parts_owner = self._current
            if self._open_counts["a"]:
                self._link_chars += len(data.strip())

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.blocks.append((self._parts_owner, text))
            self._parts_owner.chars += len(text)
            self._parts_owner.link_chars += min(self._link_chars, len(text))
        self._parts.clear()
        self._link_chars = 0


def _classify_attributes(attributes: dict[str, str | None]) -> tuple[bool, bool, bool]:
    """Return ``(is_hidden, is_boilerplate, has_article_hint)`` based on an element's attributes."""
    names = " ".join(
        filter(None, map(attributes.get, ("class", "id", "role", "itemprop")))
    ).split()
    tokens = {
        token.lower()
        for name in names
        if not _LAYOUT_MODIFIER_PATTERN.fullmatch(name)
        for token in _NAME_TOKEN_PATTERN.findall(name)
    }
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    is_hidden = is_hidden or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
    return (
        is_hidden,
        not tokens.isdisjoint(_BOILERPLATE_KEYWORDS),
        not tokens.isdisjoint(_ARTICLE_KEYWORDS),
    )
