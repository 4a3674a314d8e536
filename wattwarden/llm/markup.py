"""A single-pass, linear-time HTML tokenizer that tolerates malformed markup."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))                                               # comment
      | (script|style|textarea|title)(?=[\s>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)     # content that is never shown as text
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z) # tag
      | [!?/][^>]*+(?:>|\Z)                                                      # declaration
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_LONG_NUMBER = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def tokenize_html(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each tag's lowercase name, whether it is an end tag, its raw attributes, and the text that follows it.

    The start of the page, comments, declarations, scripts and styles are emitted as tags with an empty name.
    """
    parts = _MARKUP.split(page)
    yield "", False, "", parts[0]
    for slash, name, attribute_text, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        yield (name or "").lower(), bool(slash), attribute_text or "", text


def parse_attributes(attribute_text: str) -> dict[str, str]:
    """Return a tag's undecoded attribute values keyed by lowercase name, keeping the first of any duplicates."""
    matches = reversed(_ATTRIBUTE.findall(attribute_text))
    return {
        name.lower(): double_quoted or single_quoted or unquoted
        for name, double_quoted, single_quoted, unquoted in matches
    }


def decode_references(text: str) -> str:
    """Decode character references. Long numeric ones are truncated first to stay within Python's integer digit limit."""
    return html.unescape(_LONG_NUMBER.sub(r"&#\1", text)) if "&" in text else text
