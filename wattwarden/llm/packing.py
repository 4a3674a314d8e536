"""Pack documents, in order, into training sequences that end on document or sentence boundaries.

The corpus is range-partitioned by id, which is its only shuffle. Each task reads its shard in chunks of a few
megabytes, tokenizes each chunk and splits it at the optimal cuts from `window_cuts`. A chunk ends on a document
boundary and holds hundreds of sequences, so the one forced cut per chunk adds less than 0.1% padding.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwarden.llm.ranges import choose_splitters, sorted_shards
from wattwarden.llm.tasks import (
    make_arrow_udf,
    limit_arrow_batch_size,
    broadcast_lazy_object,
    read_tokenizer,
    sanitize_text,
)
from wattwarden.llm.token_ids import ID_TYPE, Encoder
from wattwarden.llm.window_cuts import (
    WindowCosts,
    find_allowed_cuts,
    find_min_cost_cuts,
)
from wattwarden.session import materialize

SHARD_BYTES = 4 << 20
# Limits the size of the broadcast splitters (17 bytes each). Larger shards are simply processed in more chunks.
MAX_SHARDS = 1 << 17
SEQUENCE_IDS_PER_SHARD = 1 << 40

PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, packed_ids binary"

_ENDS_LINE = re.compile(r"[\n。！？]\Z")
_ENDS_CLAUSE = re.compile(r"""[.!?…]["')\]»”’]*\Z""")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    costs: WindowCosts = WindowCosts(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack documents into sequences and return one row per piece (the part of one document in one sequence).

    Each text is encoded with a ``tokenizers`` file and followed by ``end_id``, giving ``doc_tokens`` tokens. A piece
    holds ``length`` tokens from index ``start``, stored in ``packed_ids`` as little-endian 32-bit integers, and
    begins at ``offset`` in its sequence. Every token is in exactly one piece. Sequence ids increase with
    ``doc_id``, with gaps between shards, and don't depend on how the input is partitioned.

    A null or empty text produces only ``end_id``. A long text spans many sequences and needs under 10x its size in
    memory, as well as 100x the size of its longest run without whitespace. Null ids sort first; rows with
    duplicate ids are all packed, ordered by a hash of their text. Other columns are ignored, and empty input gives
    no pieces. ``docs`` is read twice, so it should be persisted.
    """
    spark = docs.sparkSession
    input_df = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), sanitize_text(text).alias("text")
    )
    input_df = input_df.withColumn("key", _sort_key())
    sizes_df = materialize(
        input_df.select("key", (F.octet_length("text") + 1).alias("bytes"))
    )
    splitters = choose_splitters(sizes_df, "key", "bytes", shard_bytes, MAX_SHARDS)
    get_packer = broadcast_lazy_object(
        spark, _Packer, read_tokenizer(tokenizer_path), end_id, costs
    )

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = 0
        for chunk in _rebatch_by_bytes(batches, 2 * shard_bytes):
            pieces = get_packer().pack(
                chunk, max(next_id, chunk["shard"][0].as_py() * SEQUENCE_IDS_PER_SHARD)
            )
            next_id = pieces["sequence_id"][-1].as_py() + 1
            yield from pieces.to_batches(max_chunksize=1024)

    limit_arrow_batch_size(spark)
    return sorted_shards(input_df, "key", splitters).mapInArrow(
        pack_shard, PIECES_SCHEMA
    )


def padded_sequences(
    pieces: DataFrame, pad_id: int, costs: WindowCosts = WindowCosts()
) -> DataFrame:
    """Assemble the output of `pack_documents` into one row per sequence.

    Each row has the padded ``ids``, plus the ``doc_ids`` and ``lengths`` of its pieces for masking.
    """

    def unpack(sequences: pa.Array) -> pa.Array:
        unpadded = (
            np.frombuffer(b"".join(parts), ID_TYPE) for parts in sequences.to_pylist()
        )
        return pa.array(
            [pad(ids).astype(np.int32) for ids in unpadded], pa.list_(pa.int32())
        )

    def pad(ids: np.ndarray) -> np.ndarray:
        pad_length = (
            0 if len(ids) in costs.unpadded_lengths else costs.length - len(ids)
        )
        return np.pad(ids, (0, pad_length), constant_values=pad_id)

    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "packed_ids"))
    ).alias("pieces")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            make_arrow_udf(pieces.sparkSession, unpack, "array<int>")(
                F.col("pieces.packed_ids")
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _sort_key() -> Column:
    """Build a binary key that sorts by ``doc_id``, nulls first, and then by a hash of the text."""
    unsigned_id = F.col("doc_id").bitwiseXOR(F.lit(-(1 << 63)))
    id_prefix = F.coalesce(
        F.concat(F.lit("01"), F.lpad(F.hex(unsigned_id), 16, "0")), F.lit("00")
    )
    return F.unhex(F.concat(id_prefix, F.lpad(F.hex(F.xxhash64("text")), 16, "0")))


def _rebatch_by_bytes(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.Table]:
    """Yield chunks of consecutive rows, each ending once its text reaches ``chunk_bytes``, regardless of batching."""
    buffered, size = [], 0
    for batch in batches:
        start = 0
        for end, length in enumerate(pc.binary_length(batch["text"]).to_pylist(), 1):
            size += length + 1
            if size >= chunk_bytes:
                yield pa.Table.from_batches([*buffered, batch[start:end]])
                buffered, size, start = [], 0, end
        buffered.append(batch[start:])
    if size:
        yield pa.Table.from_batches(buffered)


class _Packer:
    """Per-worker packer holding the tokenizer and per-token lookup tables for sentence boundary detection."""

    def __init__(self, tokenizer: bytes, end_id: int, costs: WindowCosts) -> None:
        self._encoder = Encoder(tokenizer)
        self._end_id = end_id
        self._costs = costs
        tokens = self._encoder.token_texts()
        self._ends_line = np.array([bool(_ENDS_LINE.search(token)) for token in tokens])
        self._may_end = (
            np.array([bool(_ENDS_CLAUSE.search(token)) for token in tokens])
            | self._ends_line
        )
        self._starts_word = np.array([token.startswith(" ") for token in tokens])

    def pack(self, chunk: pa.Table, first_sequence_id: int) -> pa.Table:
        ids, text_ends = self._encoder.encode(
            chunk["text"].cast(pa.large_binary()).to_pylist()
        )
        doc_bounds = np.concatenate([[0], text_ends + np.arange(1, len(text_ends) + 1)])
        sentence_ends = self._sentence_ends(ids)
        sentence_ends += np.searchsorted(text_ends, sentence_ends, "right")
        window_bounds = find_min_cost_cuts(
            *find_allowed_cuts(doc_bounds[1:], sentence_ends, self._costs), self._costs
        )

        piece_bounds = np.union1d(doc_bounds, window_bounds)
        starts = piece_bounds[:-1]
        doc_index, window_index = (
            np.searchsorted(bounds, starts, "right") - 1
            for bounds in (doc_bounds, window_bounds)
        )
        buffers = [
            None,
            *map(
                pa.py_buffer,
                (
                    piece_bounds * ID_TYPE.itemsize,
                    np.insert(ids, text_ends, self._end_id),
                ),
            ),
        ]
        return pa.table(
            {
                "doc_id": chunk["doc_id"].take(doc_index),
                "start": starts - doc_bounds[doc_index],
                "length": np.diff(piece_bounds),
                "doc_tokens": np.diff(doc_bounds)[doc_index],
                "sequence_id": window_index + first_sequence_id,
                "offset": starts - window_bounds[window_index],
                "packed_ids": pa.Array.from_buffers(
                    pa.large_binary(), len(starts), buffers
                ).cast(pa.binary()),
            }
        )

    def _sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        """Return the token offsets after line endings and after sentence-ending punctuation followed by a space."""
        candidates = np.flatnonzero(self._may_end[ids[:-1]])
        return (
            candidates[
                self._ends_line[ids[candidates]]
                | self._starts_word[ids[candidates + 1]]
            ]
            + 1
        )
