"""Tokenise and hash batches of text with NumPy. Words are delimited by ASCII whitespace."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20

_WHITESPACE_PATTERN = re.compile(rb"[\x20\x09-\x0D]")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def salt_hashes(hashes: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Combine hashes with a small integer ``salt``, so that equal hashes with different salts no longer match."""
    return hashes + np.atleast_1d(salt).astype(np.uint64) * _HASH_MULTIPLIER


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of ``width`` hashes."""
    windows = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        windows *= _HASH_MULTIPLIER
        windows += hashes[offset : offset + len(windows)]
    return windows


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert an Arrow array of non-null strings to a list of UTF-8 byte strings."""
    return texts.cast(pa.large_binary()).to_pylist()


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class WordSpans:
    """Byte offsets of the words in ``data``, a buffer of UTF-8 texts with a space on either side of each."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
        is_whitespace = (self.data == 0x20) | (
            (self.data >= 0x09) & (self.data <= 0x0D)
        )
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.counts = np.diff(
            np.searchsorted(
                self.starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
            )
        )
        self.text_numbers = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.span_hashes(self.starts, self.ends)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each span of ``data``, reading eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = ends - starts
        hashes = mix64(
            salt_hashes(
                uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)], lengths
            )
        )
        long_spans = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_spans] - 1) // 8
        span_idx = np.repeat(long_spans, extra_chunk_counts)
        offset = 8 * concat_ranges(1, extra_chunk_counts)
        chunks = (
            uint64_view[starts[span_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offset, 8)]
        )
        np.add.at(hashes, span_idx, mix64(salt_hashes(mix64(chunks), offset)))
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and text index of each shingle of ``width`` words, in order.

        A text with fewer words produces one shingle of all its words, and a text without words produces none.
        """
        padding = width - 1
        padded_hashes = np.zeros(
            len(self.starts) + padding * (len(self.counts) + 1), np.uint64
        )
        padded_hashes[np.arange(len(self.starts)) + padding * self.text_numbers] = (
            self.hashes()
        )
        windows = window_hashes(padded_hashes, width)
        num_shingles = np.maximum(self.counts - padding, np.minimum(self.counts, 1))
        offsets = np.cumsum(self.counts + padding) - (self.counts + padding)
        return mix64(windows[concat_ranges(offsets, num_shingles)]), np.repeat(
            np.arange(len(num_shingles)), num_shingles
        )


def iter_word_chunks(texts: Sequence[bytes]) -> Iterator[tuple[np.ndarray, WordSpans]]:
    """Yield chunks of about `PIECE_BYTES`, in order, as each piece's source text index and the chunk's `WordSpans`.

    Long texts are split at word boundaries, so the arrays stay small regardless of text length.
    """
    text_indices, buffer, buffer_bytes = [], [], 0
    for text_idx, text in enumerate(texts):
        for piece in _pieces(text):
            if buffer_bytes >= PIECE_BYTES:
                yield np.array(text_indices), WordSpans(buffer)
                text_indices, buffer, buffer_bytes = [], [], 0
            text_indices.append(text_idx)
            buffer.append(piece)
            buffer_bytes += len(piece)
    yield np.array(text_indices, np.int64), WordSpans(buffer)


def _pieces(text: bytes) -> Iterator[bytes]:
    start = 0
    while boundary := _WHITESPACE_PATTERN.search(text, start + PIECE_BYTES):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def shingle_sets(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle hash, text index) pairs as two arrays, sorted by hash."""
    shingles, text_indices = WordSpans(to_utf8_bytes(texts)).shingles(width)
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    text_indices = text_indices[order]
    is_new = np.append(
        True, (shingles[1:] != shingles[:-1]) | (text_indices[1:] != text_indices[:-1])
    )
    return shingles[is_new], text_indices[is_new]
