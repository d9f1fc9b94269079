"""Extract the main text of web pages using line-block text density.

Once markup is stripped, the text length in a sliding window of lines rises sharply where an article
begins and drops to zero where it ends. The text between those two points is extracted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import DataFrame

from feedmart.llm.html_lines import IN_MAIN, UNMARKED, Line, parse_page_lines
from feedmart.llm.rows import make_text_udf, with_struct_fields

WINDOW_LINES = 3
SURGE_THRESHOLD_CHARS = 80
# A region not linked to the article by markup needs this fraction of the top weight to be included.
MIN_SHARE = 0.5
# Reader comments are often longer than the article, so text under a headline is weighted higher.
HEADLINE_FACTOR = 3


class TextRegion(NamedTuple):
    """The non-empty lines in a contiguous run of nonzero text density, and its peak density."""

    lines: list[Line]
    peak: int

    @property
    def weight(self) -> int:
        factor = (
            HEADLINE_FACTOR if any(line.is_headline for line in self.lines[:-1]) else 1
        )
        return factor * sum(len(line.text) for line in self.lines)


def extract_main_text(
    pages: DataFrame,
    html_col: str = "html",
    window: int = WINDOW_LINES,
    surge: int = SURGE_THRESHOLD_CHARS,
) -> DataFrame:
    """Add each page's article ``text``, along with ``n_chars`` and ``n_blocks``.

    Character references are decoded, whitespace is collapsed, and blocks are joined by a space.
    Each row is parsed independently and in full, without a shuffle, so duplicate rows get identical
    results. Null, empty and non-article pages give an empty string. Empty input gives empty output.
    """

    def extract(html_pages: list[str]) -> Iterator[tuple[str, int, int]]:
        for page in html_pages:
            blocks = main_blocks(page, window, surge)
            text = " ".join(blocks)
            yield text, len(text), len(blocks)

    extract_udf = make_text_udf(extract, "text string, n_chars long, n_blocks long")
    return with_struct_fields(pages, extract_udf(html_col))


def main_blocks(
    page: str, window: int = WINDOW_LINES, surge: int = SURGE_THRESHOLD_CHARS
) -> list[str]:
    """Return the text blocks of a page's article in document order.

    If the markup identifies an article or main element, that is the container. Otherwise it is the
    nearest common ancestor of the highest-weight region (the first on ties), its headline and
    another dense region, meaning one with at least ``surge`` characters in ``window`` lines.

    The top region, its headline, elements of its class, dense regions that are in the container or
    look like another section, and the prose in between are kept regardless of weight. Other dense
    regions could be comments or notices, so they need at least ``MIN_SHARE`` of the top weight.
    """
    regions = list(_find_text_regions(parse_page_lines(page, gap=window), window))
    if not regions:
        return []
    return [
        line.text
        for i in sorted(_select_article_regions(regions, surge))
        for line in regions[i].lines
    ]


def _select_article_regions(regions: list[TextRegion], surge: int) -> set[int]:
    """Return the indices of the regions that make up the article."""
    marking = max(region.lines[0].marking for region in regions)
    candidates = {
        i: region
        for i, region in enumerate(regions)
        if region.lines[0].marking == marking
    }
    top_idx = max(candidates, key=lambda i: regions[i].weight)
    last_line = regions[top_idx].lines[-1]
    min_weight = MIN_SHARE * regions[top_idx].weight
    dense_indices = {i for i, region in candidates.items() if region.peak >= surge}
    headline_idx = _find_headline_region(regions, top_idx, min(marking, IN_MAIN))
    related = (
        _find_container_regions(regions, top_idx, headline_idx, dense_indices)
        if marking == UNMARKED
        else {*candidates}
    )
    related |= {i for i, region in candidates.items() if _is_section(region, last_line)}
    selected = {top_idx, headline_idx} | {
        i for i in dense_indices if i in related or regions[i].weight >= min_weight
    }
    selected |= {
        i
        for i in candidates
        if last_line.box and regions[i].lines[0].box == last_line.box
    }
    article_range = range(min(selected), max(selected))
    return selected | {
        i
        for i in article_range
        if i in related or regions[i].lines[0].marking != UNMARKED
    }


def _find_headline_region(
    regions: list[TextRegion], top_idx: int, min_marking: int
) -> int:
    """Return the last index up to ``top_idx`` whose headline meets ``min_marking``, else ``top_idx``."""
    for i in range(top_idx, -1, -1):
        if any(
            line.is_headline and line.marking >= min_marking
            for line in regions[i].lines
        ):
            return i
    return top_idx


def _find_container_regions(
    regions: list[TextRegion], top_idx: int, headline_idx: int, dense_indices: set[int]
) -> set[int]:
    """Find other regions in the nearest container of the top, headline and another dense region."""
    boundary_depths = [min(line.shared for line in region.lines) for region in regions]
    shared_depths = dict(
        enumerate(accumulate(boundary_depths[top_idx + 1 :], min), top_idx + 1)
    )
    shared_depths.update(
        zip(
            reversed(range(top_idx)),
            accumulate(boundary_depths[top_idx:0:-1], min),
            strict=True,
        )
    )
    nearest_depth = max(
        (shared_depths[i] for i in dense_indices - {top_idx, headline_idx}), default=1
    )
    container_depth = max(
        min(nearest_depth, shared_depths.get(headline_idx, nearest_depth)), 1
    )
    return {i for i in shared_depths if shared_depths[i] >= container_depth}


def _is_section(region: TextRegion, reference_line: Line) -> bool:
    """Check for a leading heading, or prose whose class and depth fit ``reference_line``."""
    return region.lines[0].is_heading or any(
        line.is_prose
        and line.depth <= reference_line.depth
        and line.box in ("", reference_line.box)
        for line in region.lines
    )


def _find_text_regions(lines: list[Line], window: int) -> Iterator[TextRegion]:
    lengths = [len(line.text) for line in lines]
    window_sums = [sum(lengths[start : start + window]) for start in range(len(lines))]
    for has_text, group in groupby(
        zip(window_sums, lines, strict=True), key=lambda pair: pair[0] > 0
    ):
        if has_text:
            densities, region_lines = zip(*group, strict=True)
            yield TextRegion(
                [line for line in region_lines if line.text], max(densities)
            )
