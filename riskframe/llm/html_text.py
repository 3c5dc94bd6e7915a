"""Main content extraction for web pages, based on line-block text density.

1. Strip the markup so that each text block becomes one line. Layout tags leave blank lines, as does
   recognizable boilerplate: scripts, menus, forms, ads, comments and link lists. If no article markers
   remain, parse again, including any form or boilerplate-named element that wraps an article.
2. Sum the text length over a sliding window of lines. Each run of nonzero density is a *region*, which
   corresponds to a passage of prose.
3. Select the region with the most text as the main region, weighting it higher if it is inside an
   `<article>` or contains the title. Keep all text from the first to the last structurally related region,
   however short those are, so that an image, ad or new section does not truncate the article.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Set
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from riskframe.columns import require_columns
from riskframe.llm.batches import make_text_udf, find_true_runs

WINDOW_LINES = 3

_SLICE_BYTES = 2**22
_MARKED_WEIGHT = 4

# HTML tags, grouped by how they affect line splitting.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_ARTICLE_TAGS = frozenset(["article", "main"])
_LAYOUT_TAGS = (
    frozenset("aside body center div footer form header nav section table td".split())
    | _ARTICLE_TAGS
)
_SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
_PROSE_TAGS = frozenset("blockquote h1 p pre".split()) | _SUBHEADING_TAGS
_ITEM_TAGS = frozenset("dd dt li td th tr".split())
_BLOCK_TAGS = (
    _LAYOUT_TAGS
    | _PROSE_TAGS
    | _ITEM_TAGS
    | set("address br caption details dl figcaption figure hr ol summary ul".split())
)
_NON_CONTENT_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe menu nav noscript object script select style svg template "
    "textarea title video".split()
)

# Keywords in a class, id or role that indicate boilerplate, and modifiers that show the name describes
# the page layout instead, as in "has-sidebar".
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer footer gdpr masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_LAYOUT_WORDS = frozenset(["has", "no", "with", "without"])


@dataclass(eq=False, slots=True)
class _Container:
    """A layout element spanning lines `start` to `stop` (exclusive). Defaults to the whole page.

    `place` is a hash of the signatures (`_get_element_signature`) of this container and its ancestors.
    `follows_menu` is true if navigation precedes this container within its `parent`.
    """

    tag: str = "body"
    parent: "_Container | None" = None
    start: int = 0
    stop: float = math.inf
    place: int = 0
    is_section: bool = False
    follows_menu: bool = False


class _Element(NamedTuple):
    """An open element and the state that applies to its text, including state inherited from ancestors.

    `container` is the enclosing `article` or `main` at any depth, falling back to the nearest layout element.
    `marked_by` is the nearest `article` or `main` tag. `number` is the 1-based index in document order.
    """

    tag: str = ""
    number: int = 0
    block: str = ""
    container: _Container = _Container()
    marked_by: str = ""
    in_link: bool = False
    is_hidden: bool = False


class _Line(NamedTuple):
    text: str = ""
    element: _Element = _Element()


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a `text` column with the `main_text` of `html`, or an empty string if it is null or has no content.

    Each row is processed independently and in full, regardless of its other columns. Empty input returns
    an empty result.
    """
    require_columns(pages, ["html"], "The page table")
    return pages.withColumn(
        "text",
        make_text_udf(_extract_main_text_batch, "string", _SLICE_BYTES)(
            make_valid_utf8("html")
        ),
    )


def main_text(html: str) -> str:
    """Return a page's article text in document order, with HTML entities decoded and whitespace collapsed."""
    lines = _LineReader.lines_of(html)
    regions = _find_dense_regions(lines)
    if not regions:
        return ""
    main_region = lines[max(regions, key=lambda region: _score_region(lines[region]))]
    is_continuation = _make_continuation_predicate(main_region)
    article_indices = [
        i for i, region in enumerate(regions) if is_continuation(lines[region])
    ]
    article_lines = lines[
        regions[article_indices[0]].start : regions[article_indices[-1]].stop
    ]
    preceding_lines = (
        lines[regions[article_indices[0] - 1]] if article_indices[0] else []
    )
    if _has_title(preceding_lines) and not _has_title(article_lines):
        article_lines = preceding_lines + article_lines
    return " ".join(line.text for line in article_lines if line.text)


def _extract_main_text_batch(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(html or "") for html in pages.to_pylist()], pa.string())


def _find_dense_regions(lines: list[_Line]) -> list[slice]:
    """Return a slice of `lines` for each run of nonzero sliding-window text density."""
    density = np.convolve(
        [len(line.text) for line in lines], np.ones(WINDOW_LINES, np.int64)
    )
    return [
        slice(start, end - WINDOW_LINES + 1)
        for start, end in zip(*find_true_runs(density > 0))
    ]


def _score_region(region: list[_Line]) -> tuple[bool, int]:
    markers = {line.element.marked_by for line in region}
    has_title = _has_title(region)
    return "article" in markers and has_title, _total_text_length(
        region
    ) * _MARKED_WEIGHT ** (any(markers) + has_title)


def _has_title(lines: list[_Line]) -> bool:
    return any(line.element.block == "h1" for line in lines)


def _total_text_length(region: list[_Line]) -> int:
    return sum(len(line.text) for line in region)


def _make_continuation_predicate(
    main_region: list[_Line],
) -> Callable[[list[_Line]], bool]:
    """Return a predicate that checks whether a region of any length is in the same article as `main_region`.

    If the main container is an `article` or `main` element, only regions inside it match. Otherwise, regions
    match if they are under its parent or in a container with the same signature path. A page-level parent
    (the body, a table or the element containing the menu) also holds other layout columns, so sharing it is
    not enough and the path must match. Plain containers directly under the body all share a path, so they
    match only if each paragraph has its own container, or if they continue the article under a subheading.
    """
    main_container = max(main_region, key=lambda line: len(line.text)).element.container
    parent = main_container.parent or main_container
    scope = (
        main_container
        if parent.tag in ("body", "table") or main_container.follows_menu
        else parent
    )
    path_hashes = (
        {main_container.place, parent.place}
        if parent.tag == "section"
        else {main_container.place}
    )
    is_single_paragraph = (
        sum(
            1
            for text, element in main_region
            if text and element.container is main_container
        )
        == 1
    )
    match_by_path = (
        main_container.is_section or parent.tag != "body" or is_single_paragraph
    )

    def is_in_article(element: _Element) -> bool:
        node = element.container
        if main_container.tag in _ARTICLE_TAGS:
            return node is main_container
        is_subsection = (
            element.block in _SUBHEADING_TAGS and node.start > main_container.start
        )
        return scope.start <= node.start < scope.stop or (
            node.place in path_hashes and (match_by_path or is_subsection)
        )

    return lambda region: any(
        is_in_article(element) for text, element in region if text
    )


def _get_element_signature(
    tag: str, attributes: dict[str, str | None]
) -> tuple[str, str]:
    """Return the signature used to match containers of the same article.

    Sections match on tag alone. Other elements match on tag and class, falling back to the id without digits.
    """
    return tag, (
        ""
        if tag == "section"
        else attributes.get("class") or re.sub(r"\d+", "", attributes.get("id") or "")
    )


class _HiddenWrapperFinder:
    """Numbers elements and records the hidden ones that wrap article content.

    An element qualifies if it contains a `main`, or a title plus either an `article` or two paragraphs.
    """

    def __init__(self):
        self.found: set[int] = set()
        self._count, self._latest = 0, Counter()
        self._previous_paragraph = 0

    def open(self, tag: str) -> int:
        """Register a start tag and return its element number."""
        if tag == "p":
            self._previous_paragraph = self._latest["p"]
        self._count += 1
        self._latest[tag] = self._count
        return self._count

    def close(self, element: _Element) -> None:
        """Record a closing element if it is a hidden wrapper. All elements opened after it are its descendants."""
        if element.is_hidden:
            content_number = max(self._latest["article"], self._previous_paragraph)
            if element.number <= max(
                self._latest["main"], min(self._latest["h1"], content_number)
            ):
                self.found.add(element.number)


class _LineReader(HTMLParser):
    """Parses one page into text lines, implicitly closing unclosed elements and ignoring unmatched end tags."""

    def __init__(self, wrappers: Set[int]):
        super().__init__()
        self._wrappers = wrappers
        self._finder = _HiddenWrapperFinder()
        self._lines = [_Line()]
        self._stack, self._open = [_Element()], Counter()
        self._pieces, self._link_chars = [], 0
        self._menu_at = -1

    @classmethod
    def lines_of(cls, html: str) -> list[_Line]:
        reader = cls._after_reading(html, frozenset())
        if reader._finder.found and not any(
            element.marked_by or element.block == "h1" for _, element in reader._lines
        ):
            reader = cls._after_reading(html, reader._finder.found)
        return reader._lines

    @classmethod
    def _after_reading(cls, html: str, wrappers: Set[int]) -> "_LineReader":
        reader = cls(wrappers)
        # Browsers treat "<![" as a comment, but HTMLParser would reject the page.
        reader.feed(html.replace("<![", "<!-["))
        reader.close()
        reader._end_line()
        for element in reader._stack:
            reader._finder.close(element)
        return reader

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            unclosed = self._stack[-1].block
            if tag not in _VOID_TAGS and (
                unclosed == "p" or unclosed == tag in _ITEM_TAGS
            ):
                self.handle_endtag(unclosed)
            self._end_line(tag)
        if tag in _VOID_TAGS:
            return
        parent = self._stack[-1]
        attributes = dict(attrs)
        number = self._finder.open(tag)
        container = parent.container
        if (
            tag in _LAYOUT_TAGS
            and container.tag != "article"
            and (container.tag != "main" or tag == "article")
        ):
            container = _Container(
                tag,
                parent=container,
                start=len(self._lines),
                place=hash((container.place, _get_element_signature(tag, attributes))),
                is_section=tag == "section" or "class" in attributes,
                follows_menu=self._menu_at >= container.start,
            )
        if tag == "nav":
            self._menu_at = len(self._lines)
        element = _Element(
            tag,
            number,
            block=tag if tag in _BLOCK_TAGS else parent.block,
            container=container,
            marked_by=tag if tag in _ARTICLE_TAGS else parent.marked_by,
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
            is_hidden=parent.is_hidden
            or self._is_boilerplate(tag, attributes, number in self._wrappers),
        )
        self._stack.append(element)
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line(tag)
        target_depth = self._open[tag] - 1
        while self._open[tag] > max(target_depth, 0):
            if self._stack[-1].tag in _BLOCK_TAGS:
                self._end_line()
            element = self._stack.pop()
            self._finder.close(element)
            self._open[element.tag] -= 1
            if element.container is not self._stack[-1].container:
                element.container.stop = len(self._lines)

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if not element.is_hidden:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if element.in_link else 0

    def _end_line(self, tag: str = "") -> None:
        """Flush the buffered text as a line, then append blank lines if `tag` is a layout tag."""
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            element = self._stack[-1]
            is_menu = 2 * self._link_chars > len(text) and not (
                element.marked_by and element.block in _PROSE_TAGS
            )
            if text:
                self._menu_at = len(self._lines) if is_menu else self._menu_at
                self._lines.append(_Line() if is_menu else _Line(text, element))
            self._pieces, self._link_chars = [], 0
        if tag in _LAYOUT_TAGS:
            self._lines += [_Line()] * (
                WINDOW_LINES if tag in _ARTICLE_TAGS else WINDOW_LINES - 1
            )

    def _is_boilerplate(
        self, tag: str, attributes: dict[str, str | None], is_wrapper: bool
    ) -> bool:
        """Return whether an element is boilerplate.

        A header inside an article holds its title, so it is content. A nested article is treated as a user comment.
        """
        in_article = self._open["article"] > 0
        if (
            tag in _NON_CONTENT_TAGS
            or tag == ("article" if in_article else "header")
            or (tag == "form" and not is_wrapper)
        ):
            return True
        if not attributes or tag in ("html", "body", "main"):
            return False
        if "hidden" in attributes or re.search(
            r"display\s*:\s*none", attributes.get("style") or ""
        ):
            return True
        names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
        words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", names)}
        has_boilerplate_name = not words.isdisjoint(_BOILERPLATE_WORDS) or (
            "header" in words and not in_article
        )
        return (
            has_boilerplate_name and words.isdisjoint(_LAYOUT_WORDS) and not is_wrapper
        )
