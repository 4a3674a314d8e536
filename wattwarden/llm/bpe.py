"""Byte-level BPE as a monoid: encode each half recursively, then re-encode around the boundary.

Two encodings are joined by re-encoding a window around their boundary and widening it until both of its ends
are unchanged. This guarantees that everything outside the window is correct, at both levels of the recursion:

* Tokens within a piece (a match of the split pattern). A token sequence is the BPE of its bytes if and only if
  each adjacent pair is the BPE of the pair's bytes, because the first merge across any boundary would also
  happen in that pair alone. If a window keeps its first and last token, every adjacent pair of the result
  lies within the left encoding, the window or the right encoding, and so satisfies that condition.
* Pieces within a text. The split pattern has no lookbehind, and its lookahead is limited to the next two
  pieces. So only the left half's last two pieces can change, and once a piece starts at the same offset as one
  of the right half, at least two pieces before the window's end, all later pieces match the right half.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwarden.llm.pieces import Splitter, disputed_characters
from wattwarden.llm.tasks import (
    BoundedCache,
    make_arrow_udf,
    broadcast_lazy_object,
    read_tokenizer,
    sanitize_text,
    with_struct_fields,
)

# Contractions, then words, numbers and punctuation with a leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

LEAF_CHARS = 2048
LEAF_BYTES = 16
LEAF_IDS = 2048
PIECE_CACHE_SIZE = 340_000
WINDOW_CACHE_SIZE = 100_000


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    *,
    text: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add ``ids``, the token ids of each full text under a ``.tiktoken`` rank file, without special tokens.

    A null or empty text yields no ids. Every row, including duplicates, is encoded within its partition, so there
    is no shuffle. An existing ``ids`` column is replaced. A custom ``pattern`` must match every character and
    respect the lookaround limits in the module docstring. Empty input produces empty output.
    """
    get_encoder = _encoder_per_worker(docs.sparkSession, ranks_path, pattern)

    def encode(texts: pa.Array) -> pa.Array:
        return _unpack_ids(
            [b"".join(get_encoder().encode(doc)) for doc in texts.to_pylist()]
        )

    return docs.withColumn(
        "ids",
        make_arrow_udf(docs.sparkSession, encode, "array<int>")(sanitize_text(text)),
    )


def decode_ids(df: DataFrame, ranks_path: str, *, ids: str = "ids") -> DataFrame:
    """Add or replace ``decoded``, the bytes decoded from the token ids.

    An empty list decodes to empty bytes. The result is null if the list is null or contains a null or unknown id.
    """
    get_tokens = broadcast_lazy_object(
        df.sparkSession, _build_token_lookup, read_ranks(ranks_path)
    )

    def decode_row(id_list: pa.ListScalar) -> bytes | None:
        try:
            return (
                concat_token_bytes(id_list.values, get_tokens())
                if id_list.is_valid
                else None
            )
        except IndexError:
            return None

    def decode(id_lists: pa.Array) -> pa.Array:
        return pa.array(map(decode_row, id_lists), pa.binary())

    decoded = make_arrow_udf(df.sparkSession, decode, "binary")(
        F.col(ids).cast("array<int>")
    )
    return df.withColumn("decoded", decoded)


def round_trip(
    docs: DataFrame,
    ranks_path: str,
    *,
    text: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Encode and decode like `encode_texts` followed by `decode_ids`, in one Python worker rather than two.

    Also adds or replaces ``packed_ids``, the ids as little-endian 32-bit integers, as stored in training files.
    """
    get_encoder = _encoder_per_worker(docs.sparkSession, ranks_path, pattern)
    fields = ["ids", "packed_ids", "decoded"]

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        packed = [b"".join(get_encoder().encode(doc)) for doc in texts.to_pylist()]
        ids = _unpack_ids(packed)
        decoded = [
            concat_token_bytes(id_list.values, get_encoder().token_table)
            for id_list in ids
        ]
        return pa.StructArray.from_arrays(
            [ids, pa.array(packed, pa.binary()), pa.array(decoded, pa.binary())], fields
        )

    udf = make_arrow_udf(
        docs.sparkSession,
        encode_and_decode,
        "ids array<int>, packed_ids binary, decoded binary",
    )
    return with_struct_fields(docs, udf(sanitize_text(text)), fields)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a file of ``<base64> <rank>`` lines into a token-to-rank mapping. A token's rank is also its id."""
    lines = (line.split(b" ") for line in read_tokenizer(path).splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} is no byte-level vocabulary: it lacks single bytes")
    return ranks


def concat_token_bytes(ids: pa.Array, tokens: pa.BinaryArray) -> bytes:
    """Recursively decode each half of ``ids`` and concatenate the bytes. Raises `IndexError` for an unknown id."""
    if len(ids) <= LEAF_IDS:
        leaf = tokens.take(ids)
        if leaf.null_count:
            raise IndexError("An id has no token")
        return leaf.buffers()[2].to_pybytes()[: leaf.total_values_length]
    mid = len(ids) // 2
    return concat_token_bytes(ids[:mid], tokens) + concat_token_bytes(ids[mid:], tokens)


def join(
    left: Sequence,
    right: Sequence,
    reencode: Callable[[Sequence], Sequence],
    margin: int,
) -> Sequence:
    """Join two adjacent encodings, widening the boundary window until ``margin`` items at each end are unchanged."""
    left_width = right_width = margin
    while True:
        window = left[-left_width:] + right[:right_width]
        reencoded = reencode(window)
        left_stable = left_width >= len(left) or reencoded[:margin] == window[:margin]
        right_stable = (
            right_width >= len(right) or reencoded[-margin:] == window[-margin:]
        )
        if left_stable and right_stable:
            return left[:-left_width] + reencoded + right[right_width:]
        left_width *= 1 if left_stable else 2
        right_width *= 1 if right_stable else 2


class Encoder:
    """Encodes a text as a list with one entry per piece: the piece's token ids, packed as 32-bit integers."""

    def __init__(
        self,
        ranks: dict[bytes, int],
        splitter: Splitter,
        leaf_chars: int = LEAF_CHARS,
        leaf_bytes: int = LEAF_BYTES,
    ) -> None:
        self.token_table = _build_token_lookup(ranks)
        self._splitter = splitter
        self._leaf_chars = leaf_chars
        # The caches form no reference cycles, so a worker frees them as soon as it releases the encoder.
        self._within_pieces = _PieceEncoder(
            ranks, self.token_table.to_pylist(), leaf_bytes
        )
        self._pieces = BoundedCache(self._within_pieces.encode, PIECE_CACHE_SIZE)

    def encode(self, text: str) -> list[bytes]:
        """Encode a text of any length."""
        if len(text) <= self._leaf_chars or self._splitter.is_one_piece(text):
            return self._encode_leaf(text)
        mid = len(text) // 2
        return join(
            self.encode(text[:mid]),
            self.encode(text[mid:]),
            self._split_again,
            margin=2,
        )

    def _encode_leaf(self, text: str) -> list[bytes]:
        return list(map(self._pieces.__getitem__, self._splitter.split(text)))

    def _split_again(self, pieces: list[bytes]) -> list[bytes]:
        return self._encode_leaf(
            self._within_pieces.bytes_of(array("i", b"".join(pieces))).decode()
        )


class _PieceEncoder:
    """Encodes a single piece as packed token ids. This is the lower level of the recursion."""

    def __init__(
        self, ranks: dict[bytes, int], tokens: list[bytes], leaf_bytes: int
    ) -> None:
        self._ranks = ranks
        self._tokens = tokens
        self._leaf_bytes = leaf_bytes
        self._merged = BoundedCache(partial(_bpe_merge, ranks), WINDOW_CACHE_SIZE)

    def encode(self, piece: str) -> bytes:
        data = piece.encode()
        return array(
            "i",
            (self._ranks[data],) if data in self._ranks else self._encode_bytes(data),
        ).tobytes()

    def _encode_bytes(self, data: bytes) -> tuple[int, ...]:
        if len(data) <= self._leaf_bytes:
            return _bpe_merge(self._ranks, data)
        # Runs of a repeated character merge pairwise, so splitting at a power of two rarely shifts their tokens.
        mid = 1 << (len(data) - 1).bit_length() - 1
        return join(
            self._encode_bytes(data[:mid]),
            self._encode_bytes(data[mid:]),
            self._merge_again,
            margin=1,
        )

    def _merge_again(self, ids: tuple[int, ...]) -> tuple[int, ...]:
        return self._merged[self.bytes_of(ids)]

    def bytes_of(self, ids: Sequence[int]) -> bytes:
        return b"".join(map(self._tokens.__getitem__, ids))


def _bpe_merge(ranks: dict[bytes, int], data: bytes) -> tuple[int, ...]:
    """Apply standard BPE to a leaf or window: merge the lowest-ranked pair, leftmost on ties, until none remains."""
    get_rank, size = ranks.get, len(data)
    # Token boundaries form a doubly linked list. A boundary removed by a merge has no successor.
    next_boundary = list(range(1, size + 2))
    prev_boundary = list(range(-1, size))
    heap = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(data[start : start + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, boundary, end = heapq.heappop(heap)
        if next_boundary[start] != boundary or next_boundary[boundary] != end:
            continue
        next_boundary[start], next_boundary[boundary], prev_boundary[end] = (
            end,
            None,
            start,
        )
        if start and (rank := get_rank(data[prev_boundary[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_boundary[start], start, end))
        if (
            end < size
            and (rank := get_rank(data[start : next_boundary[end]])) is not None
        ):
            heapq.heappush(heap, (rank, start, end, next_boundary[end]))
    return tuple(
        [
            get_rank(data[start:end])
            for start, end in enumerate(next_boundary[:size])
            if end
        ]
    )


def _encoder_per_worker(
    spark: SparkSession, ranks_path: str, pattern: str
) -> Callable[[], Encoder]:
    return broadcast_lazy_object(
        spark, Encoder, read_ranks(ranks_path), Splitter(pattern, disputed_characters())
    )


def _unpack_ids(packed: list[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), np.frombuffer(b"".join(packed), "<i4")
    )


def _build_token_lookup(ranks: dict[bytes, int]) -> pa.BinaryArray:
    token_by_id = {rank: token for token, rank in ranks.items()}
    return pa.array(map(token_by_id.get, range(max(token_by_id) + 1)), pa.binary())
