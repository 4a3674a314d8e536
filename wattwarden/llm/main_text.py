"""Main content extraction from web pages, based on text density across lines.

Line lengths (see `extract_page_lines`) are summed over a sliding window. The sum rises sharply where an article
starts and drops to zero where it ends, and the text in between is kept. Markup only provides hints: it adds
blank lines between containers, upweights articles marked by a tag or headline, and identifies gaps within them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from wattwarden.llm.page_lines import (
    HEADING_TAGS,
    LayoutContainer,
    span_coverage_mask,
    extract_page_lines,
)
from wattwarden.llm.tasks import make_arrow_udf, sanitize_text

# Length multiplier for lines in an article, applied again for lines in a headline's container.
HINT_WEIGHT = 2


def extract_main_text(
    pages: DataFrame,
    *,
    html: str = "html",
    window: int = 3,
    min_peak: int = 80,
    min_share: float = 0.2,
) -> DataFrame:
    """Add or replace ``text`` with each page's main content blocks, one per line in document order.

    A text span ends at ``window`` consecutive zero-length lines. The span with the most text counts as content,
    as does any span with ``min_share`` of that length and ``min_peak`` characters in one window. All spans from
    the first content span to the last are kept, plus any others in the same article, however short. If the largest
    span is in an article marked by a tag or headline, others count only if they are explicitly marked as articles too.

    Character references are decoded and whitespace is collapsed. A page that is null, empty or all
    boilerplate yields an empty string. Malformed markup is parsed leniently, in time linear in the page length.
    Rows are processed independently, so there is no shuffle, duplicates are kept and empty input gives empty output.
    """
    if window < 1:
        raise ValueError("The window must span at least one line")

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                main_text(page, window, min_peak, min_share)
                for page in batch.to_pylist()
            ],
            pa.string(),
        )

    return pages.withColumn(
        "text",
        make_arrow_udf(pages.sparkSession, extract_batch, "string")(
            sanitize_text(html)
        ),
    )


def main_text(
    html: str, window: int = 3, min_peak: int = 80, min_share: float = 0.2
) -> str:
    """Extract the main text of a single page. See `extract_main_text`."""
    lines, boxes = extract_page_lines(html)
    in_article = span_coverage_mask(
        len(lines), (box.lines for box in boxes if box.name == "article")
    )
    in_headline_box = span_coverage_mask(
        len(lines),
        _innermost_ranges(
            box for box in boxes if box.has_headline and len(box.lines) > 1
        ),
    )
    lengths = [
        line.length * HINT_WEIGHT ** sum(hints)
        for line, *hints in zip(lines, in_article, in_headline_box)
    ]
    boundaries = {
        boundary for box in boxes for boundary in (box.lines.start, box.lines.stop)
    }
    # Keep a heading with the text that follows it, unless an article ends there.
    boundaries -= {
        i + 1
        for i, line in enumerate(lines)
        if line.block in HEADING_TAGS and line.length
    }
    boundaries |= {box.lines.stop for box in boxes if box.name == "article"}
    if not (spans := find_text_spans(lengths, boundaries, window)):
        return ""

    largest = max(spans, key=lambda span: span.total)
    content_spans = [
        span
        for span in spans
        if span.peak >= min(min_peak, largest.peak)
        and span.total >= min_share * largest.total
    ]
    if _is_article(_find_container(largest, boxes)):
        content_spans = [
            span
            for span in content_spans
            if span is largest or in_article[span.start] and in_article[largest.start]
        ]
    start = min(
        content_spans[0].start, _find_container(content_spans[0], boxes).lines.start
    )
    end = max(
        content_spans[-1].end, _find_container(content_spans[-1], boxes).lines.stop
    )
    line_ranges = [
        range(span.start, span.end)
        for span in spans
        if span.end > start and span.start < end
    ]
    has_text = span_coverage_mask(len(lines), line_ranges)
    content_range = range(line_ranges[0].start, line_ranges[-1].stop)
    return "\n".join(
        lines[i].text for i in content_range if has_text[i] or in_article[i]
    )


class TextSpan(NamedTuple):
    """The line range ``[start, end)``, with its peak window sum and total text length."""

    start: int
    end: int
    peak: int
    total: int


def find_text_spans(
    lengths: list[int], boundaries: set[int], window: int
) -> list[TextSpan]:
    """Split lines into spans wherever the rolling sum of the last ``window`` line lengths drops to zero.

    A full window of blank padding is inserted before each line whose index is in ``boundaries``.
    """
    padded_indices = [
        index
        for i in range(len(lengths))
        for index in [None] * window * (i in boundaries) + [i]
    ]
    prefix_sums = [
        0,
        *accumulate(
            0 if i is None else lengths[i] for i in padded_indices + [None] * window
        ),
    ]
    window_sums = [
        prefix_sums[end] - prefix_sums[max(0, end - window)]
        for end in range(1, len(prefix_sums))
    ]
    spans, start = [], 0
    for has_text, run in groupby(window_sums, key=bool):
        run_sums = list(run)
        if has_text:
            end = start + len(run_sums) - (window - 1)
            spans.append(
                TextSpan(
                    padded_indices[start],
                    padded_indices[end - 1] + 1,
                    max(run_sums),
                    prefix_sums[end] - prefix_sums[start],
                )
            )
        start += len(run_sums)
    return spans


def _is_article(box: LayoutContainer) -> bool:
    return box.has_headline or box.name in ("article", "main")


def _find_container(span: TextSpan, boxes: list[LayoutContainer]) -> LayoutContainer:
    """Return the innermost article containing the span's last line.

    Falls back to the innermost non-section container, then to a container covering only the span.
    """
    enclosing = [box for box in boxes if span.end - 1 in box.lines]
    articles = (box for box in enclosing if box.name == "article")
    non_sections = (box for box in enclosing if box.name != "section")
    return next(
        chain(articles, filter(_is_article, enclosing), non_sections),
        LayoutContainer("", range(span.start, span.end), False),
    )


def _innermost_ranges(boxes: Iterable[LayoutContainer]) -> Iterator[range]:
    """Yield the line ranges of containers that do not enclose an earlier container."""
    end = 0
    for box in boxes:
        if box.lines.start >= end:
            yield box.lines
            end = box.lines.stop
