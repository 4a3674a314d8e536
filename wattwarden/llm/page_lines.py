"""Strip a page's markup, producing one line per block and the layout containers that hold those lines.

Elements that the page labels as menus or adverts are removed like scripts, but only after the whole page is parsed,
so that a label never overrides the prose a container turns out to hold. Link-heavy lines count as zero length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum
from itertools import accumulate
from typing import NamedTuple

from wattwarden.llm.markup import parse_attributes, decode_references, tokenize_html

# HTML elements grouped by role.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
LAYOUT_TAGS = frozenset(
    "article aside center dialog div footer form header main menu nav section".split()
)
# Elements with optional end tags, mapped to the open elements that their start tag implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = LAYOUT_TAGS.union(
    IMPLIED_END_TAGS,
    HEADING_TAGS,
    "address blockquote body caption details dl fieldset figcaption figure hr ol p pre summary table ul".split(),
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())

# Words in a class, id or role that indicate boilerplate around an article.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright foot footer gdpr header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sidebar signup social sponsor sponsored "
    "subscribe topbar".split()
)
# Words that say nothing about a container's subject. A label with any other word, like "market-share", may be a topic.
NEUTRAL_NAMES = frozenset(
    "area article articles bar block body bottom box button buttons col container content entry form global inline "
    "inner item items left links list main outer page panel post posts primary reader right section secondary site "
    "slot stories text thread top unit user widget wrap wrapper".split()
)
ARTICLE_NAMES = frozenset("article entry post story".split())
MAX_LINK_DENSITY = 0.6
MIN_PROSE_LENGTH = 80
# A container with a headline and at least this share of the page's text is content, regardless of its labels.
MIN_HEADLINED_SHARE = 0.3

_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MODIFIER_CLASS = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\w+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Line(NamedTuple):
    """A block's text, its effective length for scoring, and its tag name."""

    text: str
    length: int
    block: str


class LayoutContainer(NamedTuple):
    """A layout element, its range of line indices, and whether those lines include a headline."""

    name: str
    lines: range
    has_headline: bool


def extract_page_lines(html: str) -> tuple[list[Line], list[LayoutContainer]]:
    """Return a page's lines with boilerplate removed, and its layout containers, children before parents."""
    page = _ParsedPage(html)
    content_mask = _content_mask(page.lines, page.suspects)
    lines = [line for line, is_content in zip(page.lines, content_mask) if is_content]
    new_index = _PrefixSums(content_mask).before
    headlines = _PrefixSums(line.block == "h1" and line.length > 0 for line in lines)
    containers = (
        (name, range(new_index[span.start], new_index[span.stop]))
        for name, span in page.boxes
    )
    return lines, [
        LayoutContainer(name, span, headlines.over(span) > 0)
        for name, span in containers
        if span
    ]


def span_coverage_mask(num_lines: int, spans: Iterable[range]) -> list[bool]:
    """Return, for each of ``num_lines`` lines, whether any span covers it."""
    deltas = [0] * (num_lines + 1)
    for span in spans:
        deltas[span.start] += 1
        deltas[span.stop] -= 1
    return [depth > 0 for depth in accumulate(deltas[:-1])]


class _PrefixSums:
    """Prefix sums of per-line values, for constant-time range sums."""

    def __init__(self, values: Iterable[int]) -> None:
        self.before = [0, *accumulate(values)]

    def over(self, span: range) -> int:
        return self.before[span.stop] - self.before[span.start]


class _BoilerplateReason(Enum):
    """The reason a block was flagged as possible boilerplate."""

    ELEMENT = "it is an element that never holds the content"
    NAME = "it is called furniture and nothing else"
    WORD = "a word in one of its names is one for furniture"


def _content_mask(
    lines: list[Line], flagged_spans: list[tuple[range, _BoilerplateReason]]
) -> list[bool]:
    boilerplate_mask = span_coverage_mask(
        len(lines),
        (
            span
            for span, reason in flagged_spans
            if reason is _BoilerplateReason.ELEMENT
        ),
    )
    flagged_mask = span_coverage_mask(len(lines), (span for span, _ in flagged_spans))
    lines = [
        Line("", 0, "") if is_boilerplate else line
        for line, is_boilerplate in zip(lines, boilerplate_mask)
    ]
    lengths = _PrefixSums(line.length for line in lines)
    char_counts = _PrefixSums(len(line.text) for line in lines)
    prose = _PrefixSums(line.length >= MIN_PROSE_LENGTH for line in lines)
    headings, headlines = (
        _PrefixSums(line.block in tags for line in lines)
        for tags in (HEADING_TAGS, ["h1"])
    )
    has_article = any(
        line.block == "h1" and not any(flagged_mask[i : i + 2])
        for i, line in enumerate(lines[:-1])
    )

    def is_content(span: range, reason: _BoilerplateReason) -> bool:
        share = lengths.over(span) / max(1, lengths.before[-1])
        if (
            headlines.over(span)
            and share >= MIN_HEADLINED_SHARE
            or prose.over(span)
            and share > 0.5
            and not has_article
        ):
            return True
        is_text = (
            prose.over(span)
            or headings.over(span)
            and 2 * lengths.over(span) > char_counts.over(span)
        )
        return reason is _BoilerplateReason.WORD and bool(is_text)

    return [
        not covered
        for covered in span_coverage_mask(
            len(lines),
            (span for span, reason in flagged_spans if not is_content(span, reason)),
        )
    ]


@dataclass(slots=True)
class _Element:
    """An open element, including the state inherited from its ancestors."""

    name: str = ""
    role: str = ""
    block: str = ""
    first_line: int = 0
    mains_before: int = 0
    suspicion: _BoilerplateReason | None = None
    is_declared: bool = False
    is_unseen: bool = False
    is_link: bool = False
    is_in_box: bool = False
    has_blocks: bool = False


class _ParsedPage:
    """A page parsed into ``lines`` in a single pass.

    ``boxes`` holds the line ranges of layout containers, and ``suspects`` those of possible boilerplate.
    """

    def __init__(self, html: str) -> None:
        self.lines: list[Line] = []
        self.boxes: list[tuple[str, range]] = []
        self.suspects: list[tuple[range, _BoilerplateReason]] = []
        self._stack, self._open = [_Element()], Counter()
        self._parts: list[str] = []
        self._link_chars = self._mains = 0
        for tag, is_end, attribute_text, text in tokenize_html(html):
            if tag in BLOCK_TAGS or tag == "br":
                self._end_line()
            if is_end:
                self._close(tag)
            elif tag:
                self._start(tag, attribute_text)
            if text and not self._stack[-1].is_unseen:
                self._parts.append(text := decode_references(text))
                self._link_chars += len(text.strip()) * self._stack[-1].is_link
        self._end_line()
        while len(self._stack) > 1:
            self._close(self._stack[-1].name)

    def _start(self, tag: str, attribute_text: str) -> None:
        if tag in BLOCK_TAGS:
            self._close("p")
        if tag == "a":
            self._close(tag)
        while self._stack[-1].block in IMPLIED_END_TAGS.get(tag, ()):
            self._close(self._stack[-1].block)
        if tag in VOID_TAGS or tag != "a" and attribute_text.endswith("/"):
            return
        parent = self._stack[-1]
        parent.has_blocks |= tag in BLOCK_TAGS
        attrs = (
            parse_attributes(attribute_text)
            if attribute_text and tag not in ("html", "body")
            else {}
        )
        role = (
            attrs["role"]
            if attrs.get("role") in ("main", "article") and tag in BLOCK_TAGS
            else tag
        )
        is_hidden = (
            "hidden" in attrs
            or "style" in attrs
            and bool(_HIDDEN_STYLE.search(attrs["style"]))
        )
        element = _Element(
            tag,
            role,
            block=tag if tag in BLOCK_TAGS else parent.block,
            first_line=len(self.lines),
            mains_before=self._mains,
            suspicion=self._suspicion(tag, attrs) if tag in BLOCK_TAGS else None,
            is_declared=parent.is_declared or role in ("main", "article"),
            is_unseen=parent.is_unseen or tag in NON_TEXT_TAGS or is_hidden,
            is_link=parent.is_link or tag == "a" and "href" in attrs,
            is_in_box=parent.is_in_box or tag in LAYOUT_TAGS or tag == "table",
        )
        self._mains += role == "main"
        self._stack.append(element)
        self._open[tag] += 1

    def _suspicion(self, tag: str, attrs: dict[str, str]) -> _BoilerplateReason | None:
        # By convention a nested article is a comment. Some sites wrap the whole page in a form.
        if tag in BOILERPLATE_TAGS or tag == "article" and self._open["article"]:
            return (
                _BoilerplateReason.NAME
                if tag in ("form", "article")
                else _BoilerplateReason.ELEMENT
            )
        # Avoid false positives: heading ids derive from their text, and syntax highlighters use a class for comments.
        if tag in HEADING_TAGS or self._open["pre"] or self._open["code"]:
            return None
        labels = _MODIFIER_CLASS.sub(
            "", " ".join(attrs[key] for key in ("class", "id", "role") if key in attrs)
        )
        word_sets = [
            {tag},
            *(
                {*map(str.lower, _NAME_WORDS.findall(label))}
                for label in labels.split()
            ),
        ]
        if self._stack[-1].is_declared or any(
            words & ARTICLE_NAMES for words in word_sets
        ):
            word_sets = [words - {"header"} for words in word_sets]
        extra_words = [
            words - BOILERPLATE_NAMES - NEUTRAL_NAMES
            for words in word_sets
            if words & BOILERPLATE_NAMES
        ]
        if not extra_words:
            return None
        return _BoilerplateReason.WORD if all(extra_words) else _BoilerplateReason.NAME

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        remaining = self._open[tag] - 1
        while 0 <= remaining < self._open[tag]:
            if self._stack[-1].name in BLOCK_TAGS:
                self._end_line()
            element = self._stack.pop()
            parent = self._stack[-1]
            self._open[element.name] -= 1
            span = range(element.first_line, len(self.lines))
            if element.suspicion and element.mains_before == self._mains:
                self.suspects.append((span, element.suspicion))
            # A nested container or table cell holding only plain text is treated as a paragraph.
            is_standalone = (
                element.has_blocks
                or len(span) > 1
                or not parent.is_in_box
                or element.role == "article"
            )
            if (element.role in LAYOUT_TAGS or element.name == "td") and is_standalone:
                self.boxes.append((element.role, span))

    def _end_line(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            element = self._stack[-1]
            is_prose = element.is_declared and (
                element.block == "p" or element.block in HEADING_TAGS
            )
            length = (
                len(text)
                if is_prose or self._link_chars <= MAX_LINK_DENSITY * len(text)
                else 0
            )
            self.lines.append(Line(text, length, element.block))
        self._parts, self._link_chars = [], 0
