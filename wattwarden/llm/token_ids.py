"""Encode text to token ids with the ``tokenizers`` library, caching the result for each distinct word."""

from __future__ import annotations

import json
import os
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tokenizers

ID_TYPE = np.dtype("<u4")
REMEMBERED_WORDS = 600_000
MAX_CACHED_WORD_BYTES = 48
# Texts are processed in chunks of this size, so a very long text needs little more memory than its token ids.
STRETCH_BYTES = 2 << 20
WORDS_PER_CALL = 256

# The ideographic space (U+3000) is the highest whitespace code point in Unicode.
_WHITE_SPACE = [char.encode() for char in map(chr, range(0x3001)) if char.isspace()]
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


class Encoder:
    """Encodes texts without added special tokens, truncation or padding.

    A plain byte-level tokenizer never merges a word with the whitespace, period or comma that follows it, so each
    word can be encoded independently along with its leading whitespace. Other tokenizers encode whole texts.
    """

    def __init__(self, content: bytes) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = tokenizers.Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()
        self._by_words = _is_plain_byte_level(json.loads(content))
        self._known: dict[bytes, bytes] = {}
        # A byte-level vocabulary stores each byte as one character; added tokens are stored verbatim.
        sizes = {
            token_id: len(token) for token, token_id in self._model.get_vocab().items()
        }
        sizes |= {
            token_id: len(str(token).encode())
            for token_id, token in self._model.get_added_tokens_decoder().items()
        }
        self._token_bytes = np.array(
            [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
        )
        self._ends_in_space = np.zeros((256, 256), bool)
        for space in _WHITE_SPACE:
            self._ends_in_space[
                space[-2] if len(space) > 1 else slice(None), space[-1]
            ] = True

    def token_texts(self) -> list[str]:
        """Return the decoded text of every token id."""
        return [
            self._model.decode([token_id]) for token_id in range(len(self._token_bytes))
        ]

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the UTF-8 texts and each text's end offset in that array."""
        if not self._by_words:
            encoded = [
                self._model.encode(text.decode(), add_special_tokens=False).ids
                for text in texts
            ]
            return np.concatenate(
                [np.array(ids, ID_TYPE) for ids in encoded]
            ), np.cumsum([*map(len, encoded)])
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_ends = np.cumsum([*map(len, texts)])
        chunks = [np.empty(0, ID_TYPE)]
        end_offsets = np.zeros(len(texts), np.int64)
        start = 0
        for low in range(0, len(data), STRETCH_BYTES):
            boundaries = np.concatenate(
                [[start], self._word_ends(data, text_ends, low, low + STRETCH_BYTES)]
            )
            ids, token_offsets = self._encode_words(data, boundaries)
            end_offsets += token_offsets[
                np.searchsorted(boundaries, text_ends).clip(max=len(boundaries) - 1)
            ]
            chunks.append(ids)
            start = boundaries[-1]
        return np.concatenate(chunks), end_offsets

    def _word_ends(
        self, data: np.ndarray, text_ends: np.ndarray, low: int, high: int
    ) -> np.ndarray:
        """Return the byte offsets in ``(low, high]`` that are text ends or guaranteed word boundaries."""
        next_bytes = data[low + 1 : high + 1]
        spaces = (
            np.flatnonzero((next_bytes == ord(" ")) | (next_bytes == ord("\n")))
            + low
            + 1
        )
        punctuation = (
            np.flatnonzero((next_bytes == ord(".")) | (next_bytes == ord(",")))
            + low
            + 1
        )
        is_end = np.zeros(len(next_bytes) + 2, bool)
        is_end[spaces - low] = ~self._ends_in_space[data[spaces - 2], data[spaces - 1]]
        is_end[punctuation - low] = _IS_LETTER[data[punctuation - 1]]
        is_end[text_ends[(low < text_ends) & (text_ends <= high)] - low] = True
        return np.flatnonzero(is_end) + low

    def _encode_words(
        self, data: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the words between ``boundaries`` and the token offset of each boundary."""
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        packed = pa.array(
            self._packed_ids(words.dictionary.to_numpy(False).tolist()),
            pa.large_binary(),
        )
        _, byte_offsets, ids = packed.take(words.indices).buffers()
        token_offsets = (
            np.frombuffer(byte_offsets, np.int64, len(boundaries)) // ID_TYPE.itemsize
        )
        return np.frombuffer(ids, ID_TYPE, token_offsets[-1]), token_offsets

    def _packed_ids(self, words: list[bytes]) -> list[bytes]:
        packed = list(map(self._known.get, words))
        miss_indices = [idx for idx, ids in enumerate(packed) if ids is None]
        # Evict the newer half of a full cache, since frequent words tend to appear early.
        if len(self._known) + len(miss_indices) > REMEMBERED_WORDS:
            while len(self._known) > REMEMBERED_WORDS // 2:
                self._known.popitem()
        for batch_start in range(0, len(miss_indices), WORDS_PER_CALL):
            batch_indices = miss_indices[batch_start : batch_start + WORDS_PER_CALL]
            for idx, ids in zip(
                batch_indices, self._ask_library([words[idx] for idx in batch_indices])
            ):
                packed[idx] = ids
                if len(words[idx]) <= MAX_CACHED_WORD_BYTES:
                    self._known[words[idx]] = ids
        return packed

    def _ask_library(self, words: list[bytes]) -> list[bytes]:
        texts = list(map(bytes.decode, words))
        (encoded,) = self._model.encode_batch_fast(
            [texts], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoded.ids, ID_TYPE)
        ends = np.searchsorted(
            self._token_bytes[ids].cumsum(), np.cumsum([*map(len, words)]), "right"
        )
        packed = ids.tobytes()
        return [
            packed[start:end]
            for start, end in pairwise([0, *(ends * ID_TYPE.itemsize).tolist()])
        ]


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            byte in model["vocab"]
            for byte in tokenizers.pre_tokenizers.ByteLevel.alphabet()
        )
        and not any(
            token["rstrip"] or re.search(r"[\s.,]", token["content"])
            for token in config["added_tokens"]
        )
    )
