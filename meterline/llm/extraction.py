"""Main text extraction from web pages using tag-path ratios.

An article's paragraphs share the same tag path from the root, and that path has high text and
punctuation density per container (based on Wu et al., "Web news extraction via path ratios",
2013). For each page:

1. Filter out link menus and blocks inside elements marked as boilerplate.
2. Sum text length and punctuation per path, and divide by the path's container count.
3. Smooth each ratio with the dominant path's ratio, weighted by the distance between the paths.
   This boosts the article's headings, lists and tables, but not the surrounding containers.
4. Combine the two ratios by geometric mean, and keep the paths that meet the threshold.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from meterline.llm.batches import BatchTextUDF
from meterline.llm.markup import (
    ADVERT_WORDS,
    HEADINGS,
    Block,
    Element,
    split_name_words,
    parse,
)

THRESHOLD = 0.5

# Weight of the dominant path in a smoothed ratio. Halves with each unit of distance.
_SMOOTHING = 0.6
# Score multiplier used when selecting the dominant path. Applies inside a main or article
# element, and applies twice directly after a headline.
_LANDMARK_BONUS = 4
# Maximum block count and typical length of the byline and date between a headline and its body.
_MAX_HEADLINE_DISTANCE = 4
_BYLINE_CHARS = 100

# Sentence punctuation.
_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؟।]")
# Tags that structure article content rather than page layout.
_PROSE_TAGS = HEADINGS | frozenset(
    "blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary table tbody "
    "td tfoot th thead tr ul".split()
)
# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    "alert banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright "
    "disclaimer discussion foot footer gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo recommended related replies reply share "
    "sharing side sidebar signup social sponsor subscribe toolbar topbar widget".split()
)
# Keywords in names that describe the page ("has-sidebar") or part of the article ("post-header").
_QUALIFIERS = frozenset(
    "category closed disabled enabled has no open tag with without".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_PART_WORDS = _ARTICLE_WORDS | {"content", "section"}


def extract_main_text(
    pages: DataFrame, threshold: float = THRESHOLD, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the article's blocks in document order, joined by newlines.

    Character references are decoded and whitespace within a block is collapsed. Pages are parsed
    in full, even if long, deeply nested or malformed. Null, empty and boilerplate-only pages yield
    an empty string. Ties for the dominant path go to the first one. Duplicate rows are preserved,
    other columns may contain nulls, an existing ``text`` column is overwritten, and empty input
    returns an empty DataFrame. Does not shuffle.
    """
    extract_udf = BatchTextUDF(
        lambda batch: [
            [extract_page_text(html, threshold) for html in batch.to_pylist()]
        ],
        text=pa.string(),
    )
    return extract_udf.add_to(pages, html_col)


@dataclass(slots=True, eq=False)
class _DomPath:
    tag: str
    parent: _DomPath | None
    classes: str = ""
    is_prose: bool = False
    in_main: bool = False
    in_article: bool = False
    chars: int = 0
    link_chars: int = 0
    marks: int = 0
    containers: set[Element] = field(default_factory=set)
    # Container path of the first block, the preceding headline, and its proximity (0 to 1).
    home: _DomPath | None = None
    headline: _DomPath | None = None
    nearness: float = 0

    def ratios(self) -> tuple[float, float]:
        num_containers = len(self.containers)
        return (
            1 + (self.chars - self.link_chars) / num_containers,
            1 + self.marks / num_containers,
        )

    def standing(self) -> float:
        return _LANDMARK_BONUS ** (self.in_main + self.in_article + 2 * self.nearness)

    def is_link_list(self) -> bool:
        return 2 * self.link_chars > self.chars and self.tag != "h1"

    def lineage(self) -> Iterator[_DomPath]:
        path = self
        while path:
            yield path
            path = path.parent


def extract_page_text(html: str, threshold: float = THRESHOLD) -> str:
    """Extract the main text from a single HTML page."""
    elements, all_blocks = parse(html)
    boilerplate = _find_boilerplate(elements, all_blocks)
    blocks = [
        block
        for block in all_blocks
        if block.element not in boilerplate and not _is_menu(block)
    ]
    path_by_element = _compute_path_stats(elements, blocks)
    _assign_headlines(blocks, path_by_element)
    all_paths = list(dict.fromkeys(path_by_element.values()))
    candidate_paths = [
        path for path in all_paths if path.chars and not path.is_link_list()
    ]
    if not candidate_paths:
        return ""

    dominant = max(
        candidate_paths,
        key=lambda path: math.sqrt(math.prod(path.ratios())) * path.standing(),
    )
    distances = _compute_article_distances(dominant, all_paths)

    def score_path(path: _DomPath) -> float:
        # The more landmarks identify the article, the more heavily distant paths are penalised.
        scale = 1 if distances[path] < 2 else 1 / dominant.standing()
        smoothed = (
            (1 - _SMOOTHING) * min(scale * ratio / dominant_ratio, 1)
            + _SMOOTHING * 0.5 ** distances[path]
            for ratio, dominant_ratio in zip(path.ratios(), dominant.ratios())
        )
        return math.sqrt(math.prod(smoothed))

    selected_paths = {path for path in candidate_paths if score_path(path) >= threshold}
    if dominant.headline and dominant.headline.in_article:
        selected_paths.add(dominant.headline)
    content_blocks = [
        block for block in blocks if path_by_element[block.element] in selected_paths
    ]
    empty_sections = _find_enclosing_sections(all_blocks) - _find_enclosing_sections(
        content_blocks
    )
    return "\n".join(
        block.text
        for block in content_blocks
        if block.element.parent not in empty_sections
        or block is content_blocks[0]
        or block.element.tag == "h1"
    )


def _is_menu(block: Block) -> bool:
    """Return whether the block consists of three or more links with only separators between them."""
    is_link_row = (
        block.links >= 3 and len(block.text) - block.link_chars <= 3 * block.links
    )
    return is_link_row and not _PUNCTUATION.search(block.text)


def _find_enclosing_sections(blocks: Iterable[Block]) -> set[Element]:
    """Return the section elements that contain any of the given blocks, ignoring headings."""
    ancestors = set()
    for element in (
        block.element for block in blocks if block.element.tag not in HEADINGS
    ):
        while element and element not in ancestors:
            ancestors.add(element)
            element = element.parent
    return {element for element in ancestors if element.tag == "section"}


def _find_boilerplate(elements: list[Element], blocks: list[Block]) -> set[Element]:
    """Return the boilerplate elements and their descendants.

    Forms and elements with boilerplate-like names are exempt if they are page wrappers, meaning
    they contain the headline or main landmark and more text than is found outside all boilerplate.
    """
    in_article = set()
    explicit = set()
    suspected = set()
    for element in elements:
        if element.parent in in_article or _is_article_container(element):
            in_article.add(element)
        is_site_header = element.tag == "header" and element not in in_article
        if (
            is_site_header
            or element.tag in _BOILERPLATE_TAGS
            or element.role in _BOILERPLATE_ROLES
        ):
            explicit.add(element)
        elif element.tag not in ("html", "body", "main"):
            names = element.classes.split()
            # A heading's id is often a slug of its text, e.g. "side-effects".
            if (
                element.tag not in HEADINGS
                or split_name_words(element.id) <= _BOILERPLATE_WORDS
            ):
                names += element.id.split()
            if element.tag == "form" or any(map(_is_boilerplate_name, names)):
                suspected.add(element)

    content_chars: Counter[Element] = Counter()
    for block in blocks:
        content_chars[block.element] += len(block.text) - block.link_chars
    landmarks = {element for element in elements if element.tag in ("h1", "main")}
    for element in elements[:0:-1]:
        if element in landmarks and element not in explicit:
            landmarks.add(element.parent)
        if element not in explicit and element not in suspected and element.tag != "h1":
            content_chars[element.parent] += content_chars[element]
    wrappers = set()
    for element in elements[:0:-1]:
        is_page_wrapper = (
            element in landmarks and content_chars[element] > content_chars[elements[0]]
        )
        if is_page_wrapper or element in wrappers:
            wrappers |= {element, element.parent}

    boilerplate = explicit | suspected - wrappers
    for element in elements:
        if element.parent in boilerplate:
            boilerplate.add(element)
    return boilerplate


def _is_article_container(element: Element) -> bool:
    """Return whether a header inside this element is an article header rather than a site header."""
    if element.tag in ("article", "main", "section") or element.role in (
        "article",
        "main",
    ):
        return True
    is_named_div = element.tag == "div" and bool(element.classes or element.id)
    return is_named_div and bool(
        split_name_words(f"{element.classes} {element.id}") & _ARTICLE_WORDS
    )


def _is_boilerplate_name(name: str) -> bool:
    words = split_name_words(name)
    if words & _PART_WORDS:
        words.discard("header")
    return bool(words & _BOILERPLATE_WORDS) and not words & _QUALIFIERS


def _compute_path_stats(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, _DomPath]:
    """Map elements to paths, parents first, and aggregate statistics over each path's own blocks."""
    block_counts = Counter(block.element for block in blocks)
    for element in elements[:0:-1]:
        block_counts[element.parent] += block_counts[element]

    root = elements[0]
    path_by_element = {root: _DomPath("", None)}
    container_by_element = {root: root}
    path_by_key = {}
    for element in filter(block_counts.get, elements[1:]):
        parent = path_by_element[element.parent]
        tag = element.tag
        is_container = block_counts[element] > 1
        is_prose = tag in _PROSE_TAGS and not (tag == "td" and is_container)
        # Containers and lists share a path only if they have the same non-empty class.
        needs_unique_path = (
            is_container
            and not element.classes
            and (not is_prose or tag in ("ul", "ol"))
        )
        classes = "" if tag == "p" else element.classes
        key = (
            parent,
            tag,
            classes,
            element if needs_unique_path else element.id if is_container else "",
        )
        if key not in path_by_key:
            in_main = parent.in_main or "main" in (tag, element.role)
            in_article = parent.in_article or tag == "article"
            path_by_key[key] = _DomPath(
                tag, parent, classes, is_prose, in_main, in_article
            )
        path_by_element[element] = path_by_key[key]
        container_by_element[element] = (
            element if is_container else container_by_element[element.parent]
        )

    for block in blocks:
        path = path_by_element[block.element]
        container = container_by_element[block.element]
        path.home = path.home or path_by_element[container]
        path.chars += len(block.text)
        path.link_chars += block.link_chars
        path.marks += len(_PUNCTUATION.findall(block.text))
        path.containers.add(container)
    return path_by_element


def _score_headlines(blocks: list[Block]) -> dict[int, float]:
    """Score each h1 and the first h2 as headline candidates, keyed by block index.

    A linked h1 may be the site name and an h2 alongside an unlinked h1 may be a subheading, so
    both score lower.
    """
    tags = [block.element.tag for block in blocks]
    scores = {
        idx: 0.5 if blocks[idx].link_chars else 1
        for idx, tag in enumerate(tags)
        if tag == "h1"
    }
    if "h2" in tags:
        scores[tags.index("h2")] = 0.5 if 1 in scores.values() else 1
    return scores


def _assign_headlines(
    blocks: list[Block], path_by_element: dict[Element, _DomPath]
) -> None:
    """Assign each path the headline, if any, that closely precedes its first block."""
    first_idx_by_path = {
        path_by_element[block.element]: idx
        for idx, block in reversed(list(enumerate(blocks)))
    }
    for headline_idx, likelihood in _score_headlines(blocks).items():
        gap_chars = 0
        for idx, block in enumerate(
            blocks[headline_idx + 1 : headline_idx + 1 + _MAX_HEADLINE_DISTANCE],
            headline_idx + 1,
        ):
            path = path_by_element[block.element]
            proximity = likelihood / (1 + (gap_chars / _BYLINE_CHARS) ** 2)
            if first_idx_by_path[path] == idx and proximity > path.nearness:
                path.headline, path.nearness = (
                    path_by_element[blocks[headline_idx].element],
                    proximity,
                )
            gap_chars += len(block.text) - block.link_chars


def _compute_article_distances(
    dominant: _DomPath, paths: list[_DomPath]
) -> dict[_DomPath, float]:
    """Compute each path's tree distance from the article, in container boundaries crossed.

    The article is the dominant path's container, expanded to include its headline or article element.
    """
    ancestors = list(dominant.lineage())
    article = next(path for path in dominant.home.lineage() if not path.is_prose)
    h1_containers = {
        path.home for path in paths if path.tag == "h1" and not path.link_chars
    }
    enclosing_paths = [
        path for path in ancestors if path.tag == "article" or path in h1_containers
    ][:1]
    if dominant.headline:
        headline_ancestors = set(dominant.headline.lineage())
        enclosing_paths.append(
            next(path for path in ancestors if path in headline_ancestors)
        )
    enclosing_paths = [
        path for path in enclosing_paths if path.tag not in ("", "html", "body")
    ]
    article_height = max(map(ancestors.index, [article, *enclosing_paths]))

    distances = {
        path: max(height - article_height, 0) for height, path in enumerate(ancestors)
    }
    outer_ancestors = set(ancestors[article_height + 1 :])
    ancestor_keys = {(path.parent, path.tag, path.classes) for path in ancestors}

    def get_edge_cost(path: _DomPath) -> float:
        if path.parent in outer_ancestors:
            return 1
        if path.is_prose or path.tag in ("section", "header"):
            return 0
        # A sibling with the same tag and classes as an article container may continue the article.
        return 0.5 if (path.parent, path.tag, path.classes) in ancestor_keys else 1

    for path in paths:
        if path not in distances:
            distances[path] = distances[path.parent] + get_edge_cost(path)
            # A wrapper around an article's table, code block, quote or figure adds no distance.
            if distances[path] <= 1 and path.tag in (
                "table",
                "pre",
                "blockquote",
                "figure",
            ):
                distances[path] = 0
    if dominant.headline:
        distances[dominant.headline] = 0
    return distances
