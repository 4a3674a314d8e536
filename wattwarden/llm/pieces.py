"""Pre-tokenize text into the pieces that byte-level BPE encodes independently.

Which characters count as letters or numbers depends on the regex engine's Unicode version, and the ``regex``
module recognizes thousands of characters that tiktoken treats as punctuation. Models are served with tiktoken's
ids, so its classification takes precedence: where the two disagree, the character is replaced for matching by
a placeholder from the class that tiktoken assigns it.
"""

from __future__ import annotations

import re
import sys
from functools import cache

import regex
import tiktoken

# Placeholders for letters, numbers and everything else. Each has the same class in every Unicode version.
CLASS_PLACEHOLDERS = {r"\p{L}+": "\u4e00", r"\p{N}+": "\u0660"}
OTHER_PLACEHOLDER = "\ue000"

_SURROGATES = range(0xD800, 0xE000)


@cache
def disputed_characters() -> dict[int, str]:
    """Map each code point that ``regex`` and the installed tiktoken classify differently to a placeholder."""
    all_chars = "".join(
        map(
            chr,
            [*range(_SURROGATES.start), *range(_SURROGATES.stop, sys.maxunicode + 1)],
        )
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    unknown, reclassified = {}, {}
    for pattern, placeholder in CLASS_PLACEHOLDERS.items():
        # An encoding drops whatever its pattern doesn't match, so a round trip returns only the class's members.
        probe = tiktoken.Encoding(
            "probe", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        tiktoken_chars = set(probe.decode(probe.encode_ordinary(all_chars)))
        regex_chars = set("".join(regex.findall(pattern, all_chars)))
        unknown |= dict.fromkeys(regex_chars - tiktoken_chars, OTHER_PLACEHOLDER)
        reclassified |= dict.fromkeys(tiktoken_chars - regex_chars, placeholder)
    return str.maketrans(unknown | reclassified)


class Splitter:
    """Regex pre-tokenizer using the placeholders from `disputed_characters`. Can be serialized to workers."""

    def __init__(self, pattern: str, placeholders: dict[int, str]) -> None:
        self._pattern = regex.compile(pattern)
        self._stand_ins = placeholders
        # A single range for all supplementary planes keeps this search to one table lookup per character.
        bmp_chars = re.escape(
            "".join(
                chr(code_point)
                for code_point in self._stand_ins
                if code_point <= 0xFFFF
            )
        )
        self._maybe_disputed = re.compile(f"[{bmp_chars}\U00010000-\U0010ffff]")

    def split(self, text: str) -> list[str]:
        """Split the text into pieces, in order."""
        if self._is_undisputed(text):
            return self._pattern.findall(text, concurrent=False)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(text.translate(self._stand_ins))
        ]

    def is_one_piece(self, text: str) -> bool:
        """Return whether the text is guaranteed to be a single piece."""
        return self._pattern.match(text).end() == len(text) and self._is_undisputed(
            text
        )

    def _is_undisputed(self, text: str) -> bool:
        return text.isascii() or not self._maybe_disputed.search(text)
