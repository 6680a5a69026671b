"""Extract the main text of a web page using line-level text density.

With the markup stripped, a page is a sequence of lines, blank where there was only layout or links.
Text density over a sliding window of lines rises sharply where a text region starts and drops to
zero where it ends, which gives the article's boundaries. Based on Chen Xin, "General Web Page Text
Extraction Based on the Line-Block Distribution Function". No shuffle is required.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Sequence
from itertools import accumulate, groupby, pairwise, takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.frames import apply_arrow_batches, sanitise_text, with_fields
from tillhouse.llm.markup import Line, extract_text_lines

WINDOW_LINES = 3
DENSITY_THRESHOLD_CHARS = 80

_HEADLINE_WEIGHT = 4
# A site name is followed by a tagline at most, so a headline whose section has this multiple of
# the density threshold in text is treated as an article headline.
_STORY_THRESHOLD_FACTOR = 3


class TextRegion(NamedTuple):
    """The line range `[surge, dive)` and its `peak` character count in any one window."""

    surge: int
    dive: int
    peak: int


def extract_main_text(
    pages: DataFrame,
    window: int = WINDOW_LINES,
    density_threshold: int = DENSITY_THRESHOLD_CHARS,
) -> DataFrame:
    """Extract the article from each full `html` page as `text`, one block per line, with `n_chars`.

    Character references are decoded and whitespace within a block is collapsed. Null or
    boilerplate-only pages produce empty text; malformed HTML is parsed on a best-effort basis.
    If two sections have the same score, the first is chosen. Rows are processed independently, and
    existing columns with the output names are overwritten.
    """

    def extract_batch(htmls: pa.Array) -> tuple:
        texts = [
            main_text(html, window, density_threshold) for html in htmls.to_pylist()
        ]
        return texts, [len(text) for text in texts]

    return with_fields(
        pages,
        apply_arrow_batches(
            extract_batch, "text string, n_chars long", sanitise_text("html")
        ),
    )


def main_text(
    html: str,
    window: int = WINDOW_LINES,
    density_threshold: int = DENSITY_THRESHOLD_CHARS,
) -> str:
    """Return the text spanning the candidate regions of the page's highest-scoring section.

    A region is a candidate if one of its windows has at least `density_threshold` characters, if it
    contains or follows a headline, or if it is marked as content. Other regions are used only when
    there are no candidates. If the result is at most a headline, extraction is retried with forms
    and layout wrappers included.
    """
    article = _select_article_lines(extract_text_lines(html), window, density_threshold)
    if all(line.is_headline for line in article):
        article = _select_article_lines(
            extract_text_lines(html, open_frames=True), window, density_threshold
        )
    return "\n".join(line.text for line in article)


def _select_article_lines(
    lines: list[Line], window: int, density_threshold: int
) -> list[Line]:
    padded_lines = _insert_layout_breaks(_select_marked_content(lines) or lines, window)
    lengths = [
        len(line.text) if line and not line.is_link else 0 for line in padded_lines
    ]
    text_indices = [i for i, length in enumerate(lengths) if length]
    lead_indices = {j for i, j in pairwise(text_indices) if padded_lines[i].is_headline}

    def has_headline(region: TextRegion) -> bool:
        return not lead_indices.isdisjoint(range(region.surge, region.dive))

    def is_candidate(region: TextRegion) -> bool:
        return (
            region.peak >= density_threshold
            or has_headline(region)
            or padded_lines[region.surge].in_content
        )

    def score_section(regions: list[TextRegion]) -> tuple[bool, bool, int]:
        any_headline = any(map(has_headline, regions))
        n_chars = sum(sum(lengths[region.surge : region.dive]) for region in regions)
        first_line = padded_lines[regions[0].surge]
        is_story = (
            first_line.container.holds_headline
            and n_chars >= _STORY_THRESHOLD_FACTOR * density_threshold
        )
        is_article = any_headline and (
            is_story or first_line.container.tag == "article"
        )
        return (
            is_article,
            any(map(is_candidate, regions)),
            n_chars * (_HEADLINE_WEIGHT if any_headline else 1),
        )

    def is_text(i: int) -> bool:
        """Check for a text line. A link counts only if it is a paragraph between two text lines."""
        is_paragraph = padded_lines[i] and padded_lines[i].is_prose
        return bool(lengths[i] or is_paragraph and lengths[i - 1] and lengths[i + 1])

    sections = defaultdict(list)
    for region in find_text_regions(lengths, window):
        sections[_section_key(padded_lines[region.surge])].append(region)
    if not sections:
        return []
    best_section = max(sections.values(), key=score_section)
    article_regions = list(filter(is_candidate, best_section)) or best_section
    start = article_regions[0].surge
    end = article_regions[-1].dive
    article_lines = [padded_lines[i] for i in range(start, end) if is_text(i)]
    if not any(line.is_headline for line in article_lines):
        preceding_lines = takewhile(lambda line: line is not article_lines[0], lines)
        article_lines[:0] = [line for line in preceding_lines if line.is_headline][-1:]
    return article_lines


def _select_marked_content(lines: list[Line]) -> list[Line]:
    """Return the lines marked as content, or none if they are only teasers for other articles."""
    content_lines = [line for line in lines if line.in_content]
    articles = {
        line.container for line in content_lines if line.container.tag == "article"
    }
    headline_content_flags = {line.in_content for line in lines if line.is_headline}
    return (
        [] if len(articles) > 1 and headline_content_flags == {False} else content_lines
    )


def find_text_regions(lengths: Sequence[int], window: int) -> list[TextRegion]:
    """Find the regions where the rolling sum of `lengths` over `window` lines is non-zero."""
    prefix_sums = list(accumulate([*[0] * window, *lengths, *[0] * window]))
    window_sums = [
        upper - lower for upper, lower in zip(prefix_sums[window:], prefix_sums)
    ]
    regions, start = [], 0
    for has_text, run in groupby(window_sums, bool):
        densities = list(run)
        if has_text:
            regions.append(
                TextRegion(start, start + len(densities) - window + 1, max(densities))
            )
        start += len(densities)
    return regions


def _insert_layout_breaks(lines: list[Line], window: int) -> list[Line | None]:
    """Insert blank lines between sections so that minified and indented pages behave the same."""
    return [
        line
        for _, run in groupby(lines, _section_key)
        for line in (*run, *[None] * window)
    ]


def _section_key(line: Line) -> Hashable:
    """Return a line's section key. Sibling sections or containers of the same class share a key."""
    container = line.container
    merge_siblings = (
        container.tag == "section" or container.classes and container.tag != "article"
    )
    return (
        (container.parent, container.tag, container.classes)
        if merge_siblings
        else container
    )
