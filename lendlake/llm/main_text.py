"""Main text extraction from web pages using line-block text density.

Each page is stripped of markup and converted to a sequence of lines: one per text block, with blank lines
at container boundaries. Text density is the sum of text lengths over a sliding window of lines.
The article starts where the density reaches a threshold and ends where it drops to zero.

Markup hints only adjust line weights: higher inside a declared article, lower in elements named like adverts
or comments, and zero for link-only lines. A misleading element name therefore cannot discard a whole page.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from itertools import accumulate, groupby, pairwise
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from lendlake.llm.html_blocks import Block, Element, extract_text_blocks
from lendlake.llm.tasks import make_sliced_udf, sanitize_text

WINDOW_LINES = 3
DENSITY_THRESHOLD_CHARS = 200
TITLE_FACTOR = 4
ARTICLE_FACTOR = 4

# Maximum ancestor levels to compare when checking whether two containers belong to the same layout column.
_MAX_ANCESTOR_LEVELS = 4

type Line = Block | None


class TextRegion(NamedTuple):
    """The line range ``[start, dive)``. ``surges`` holds the index of the highest-weight line in each dense window."""

    start: int
    surges: list[int]
    dive: int


def extract_main_text(
    pages: DataFrame,
    html_column: str = "html",
    window_size: int = WINDOW_LINES,
    surge: int = DENSITY_THRESHOLD_CHARS,
) -> DataFrame:
    """Add a ``text`` column by applying :func:`main_text` to each page.

    Null, empty and boilerplate-only pages yield an empty string; truncated pages yield the available text.
    All rows are preserved, including duplicates, and empty input gives empty output. An existing ``text``
    column is overwritten. Long pages are parsed in full, using a few hundred bytes of memory per tag.
    """
    if window_size < 1 or surge < 1:
        raise ValueError("the window and the surge must be at least 1")

    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, window_size, surge) for html in batch.to_pylist()],
            pa.string(),
        )

    return pages.withColumn(
        "text",
        make_sliced_udf(pages.sparkSession, extract, "string")(
            sanitize_text(html_column)
        ),
    )


def main_text(
    html: str, window_size: int = WINDOW_LINES, surge: int = DENSITY_THRESHOLD_CHARS
) -> str:
    """Return the article text, one block per line.

    Selects the highest-scoring region that reaches the density threshold ``surge``, boosting regions with a title
    and taking the first on a tie. Inline adverts and menus also split regions, so surrounding regions are merged
    in if they continue the selected one. Returns an empty string if the best region is short boilerplate.
    """
    lines = _blocks_to_lines(extract_text_blocks(html), window_size)
    spans = list(
        find_text_regions([_line_weight(line) for line in lines], window_size, surge)
    )
    regions = [_trim_region(lines, span) for span in spans]
    best = max(
        (i for i, span in enumerate(spans) if span.surges),
        key=lambda i: _score_blocks(regions[i]),
        default=None,
    )
    if best is None or (
        regions[best][0].holder.suspect
        and _score_blocks(regions[best]) * TITLE_FACTOR < surge
    ):
        return ""
    selected = deque([regions[best]])
    for region in reversed(regions[:best]):
        if _is_continuation(region[-1], selected[0][0]):
            selected.appendleft(region)
    for region in regions[best + 1 :]:
        if _is_continuation(selected[-1][-1], region[0]):
            selected.append(region)
    return "\n".join(block.text for region in selected for block in region)


def find_text_regions(
    weights: list[int], window_size: int, surge: int
) -> Iterator[TextRegion]:
    """Yield regions of consecutive lines whose sliding-window sum is positive.

    A window is dense if its sum reaches the threshold ``surge``, or the page maximum if that is lower.
    """
    prefix_sums = [0, *accumulate(weights)]
    windows = [
        range(line, min(line + window_size, len(weights)))
        for line in range(len(weights))
    ]
    densities = [
        prefix_sums[window.stop] - prefix_sums[window.start] for window in windows
    ]
    threshold = min(surge, max(densities, default=0))
    for has_text, group in groupby(
        range(len(densities)), key=lambda line: densities[line] > 0
    ):
        if has_text:
            lines = list(group)
            peaks = [
                max(windows[line], key=weights.__getitem__)
                for line in lines
                if densities[line] >= threshold
            ]
            yield TextRegion(lines[0], peaks, lines[-1] + 1)


def _line_weight(line: Line) -> int:
    """Return a line's weight. Link-only lines are navigation (0), except headings and declared article paragraphs."""
    if not line:
        return 0
    element = line.element
    weight = ceil(
        line.plain_chars
        * line.holder.trust
        * (ARTICLE_FACTOR if element.article else 1)
    )
    return weight or int(
        bool(element.heading or (element.article and element.tag == "p"))
    )


def _trim_region(lines: list[Line], region: TextRegion) -> list[Block]:
    """Return a region's blocks, dropping low-density leading and trailing text separated by blank lines."""
    start, end = (
        (region.surges[0], region.surges[-1])
        if region.surges
        else (region.start, region.dive)
    )
    while start > region.start and lines[start - 1]:
        start -= 1
    while end < region.dive and lines[end]:
        end += 1
    return list(filter(_line_weight, lines[start:end]))


def _score_blocks(blocks: list[Block]) -> int:
    has_title = any(block.element.heading == "h1" for block in blocks)
    return sum(map(_line_weight, blocks)) * (TITLE_FACTOR if has_title else 1)


def _blocks_to_lines(blocks: list[Block], window_size: int) -> list[Line]:
    """Insert blank lines between blocks: ``window_size - 1`` for one container boundary, ``window_size`` for more."""
    lines: list[Line] = [*blocks[:1]]
    for prev, curr in pairwise(blocks):
        is_boilerplate_boundary = prev.holder.suspect is not curr.holder.suspect
        distance = (
            2
            if is_boilerplate_boundary
            else _containers_crossed(prev.element, curr.element)
        )
        lines += [None] * (0, window_size - 1, window_size)[distance] + [curr]
    return lines


def _containers_crossed(prev: Element, curr: Element) -> int:
    """Count container boundaries, capped at 2. A declared article is one container; headings attach to what follows."""
    if prev.heading == "h1" and curr.heading != "h1":
        return 0
    if prev.article is not curr.article:
        return 2
    if prev.container is curr.container or (
        prev.article and prev.article.tag != "main"
    ):
        return 0
    first = _enclosing_container(prev)
    second = _enclosing_container(curr)
    distance = 0
    tolerance = bool(prev.heading)
    while first is not second and distance < 2 + tolerance:
        if first.depth < second.depth:
            first, second = second, first
        first = first.parent.container
        distance = distance + 1
    return max(distance - tolerance, 0)


def _enclosing_container(element: Element) -> Element:
    """Return a block's enclosing container. A container that holds text directly is treated as a paragraph."""
    return (element.parent or element).container


def _is_continuation(prev: Block, curr: Block) -> bool:
    """Check if two blocks are contiguous apart from intervening content, or in matching parts of one layout column."""
    if prev.holder.suspect is not curr.holder.suspect:
        return False
    if not _containers_crossed(prev.element, curr.element):
        return True
    first = prev.element.container
    second = curr.element.container
    is_named = False
    for _ in range(
        _MAX_ANCESTOR_LEVELS if prev.element.article is curr.element.article else 0
    ):
        if (first.tag, first.depth, first.names.split()[:1]) != (
            second.tag,
            second.depth,
            second.names.split()[:1],
        ):
            break
        is_named |= bool(first.names) or first.tag == "section"
        if (first := first.parent.container) is (second := second.parent.container):
            return is_named
    return False
