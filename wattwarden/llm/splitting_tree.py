"""Assign blocks from many sources to shards as a uniform random shuffle would, without a global shuffle.

The root of a binary tree over the shards holds each source's quota of blocks. Each node uses one multivariate
hypergeometric sample to give its left child exactly as many blocks as that child's shards hold; the right
child gets the rest. Quotas are therefore met exactly, and shard sizes differ by at most one block. Each leaf
gets a range of sample indices per source, which a keyed permutation maps to blocks unique to that leaf.
Sampling is seeded per node, so task retries are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wattwarden.llm.words import salt_hashes, mix64
from wattwarden.session import materialize

# NumPy's sampler requires fewer than 10^9 items.
MAX_BLOCKS = 10**9 - 1
LEVELS_PER_STAGE = 7

_DRAW_BATCH_SIZE = 1 << 16
_FEISTEL_STEPS = 6
_NODE_SCHEMA = "first_shard long, shards long, sources array<long>, starts array<long>, counts array<long>"


class Node(NamedTuple):
    """A contiguous range of shards, with a range of sample indices for each source that contributes blocks."""

    first_shard: int
    shards: int
    sources: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    def descend(self, levels: int, seed: int) -> Iterator[Node]:
        """Yield the descendants ``levels`` levels down and any leaves reached earlier, skipping empty nodes."""
        if not len(self.sources):
            return
        if self.shards == 1 or not levels:
            yield self
            return
        half = self.shards // 2
        rng = np.random.default_rng([seed, self.first_shard, self.shards])
        left_counts = rng.multivariate_hypergeometric(
            self.counts, int(self.counts.sum()) * half // self.shards
        )
        for first_shard, n_shards, starts, counts in (
            (self.first_shard, half, self.starts, left_counts),
            (
                self.first_shard + half,
                self.shards - half,
                self.starts + left_counts,
                self.counts - left_counts,
            ),
        ):
            mask = counts > 0
            yield from Node(
                first_shard, n_shards, self.sources[mask], starts[mask], counts[mask]
            ).descend(levels - 1, seed)


def assign_blocks_to_shards(
    spark: SparkSession, quotas: list[int], n_shards: int, seed: int
) -> DataFrame:
    """Return ``source_no, block, shard`` for blocks ``0 .. quota - 1`` of each source, indexed as in ``quotas``."""
    sizes = np.array(quotas, np.int64)

    def expand_root(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sources = np.flatnonzero(sizes)
        for _ in batches:
            root = Node(0, n_shards, sources, np.zeros_like(sources), sizes[sources])
            yield from map(_node_to_batch, root.descend(LEVELS_PER_STAGE, seed))

    def expand_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node in _iter_nodes(batches):
            yield from map(_node_to_batch, node.descend(LEVELS_PER_STAGE, seed))

    def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for leaf in _iter_nodes(batches):
            ends = np.cumsum(leaf.counts)
            for batch_start in range(0, ends[-1], _DRAW_BATCH_SIZE):
                positions = np.arange(
                    batch_start, min(batch_start + _DRAW_BATCH_SIZE, ends[-1])
                )
                source_idx = ends.searchsorted(positions, "right")
                sources = leaf.sources[source_idx]
                sample_indices = (
                    positions + (leaf.starts + leaf.counts - ends)[source_idx]
                )
                blocks = permute(
                    sample_indices,
                    sizes[sources],
                    mix64(salt_hashes(sources.astype(np.uint64), seed)),
                )
                shard_ids = np.full(len(positions), leaf.first_shard)
                yield pa.record_batch(
                    {"source_no": sources, "block": blocks, "shard": shard_ids}
                )

    nodes_df = spark.range(0, 1, numPartitions=1).mapInArrow(expand_root, _NODE_SCHEMA)
    for _ in range(1, math.ceil((n_shards - 1).bit_length() / LEVELS_PER_STAGE)):
        nodes_df = nodes_df.repartition("first_shard").mapInArrow(
            expand_nodes, _NODE_SCHEMA
        )
    # Leaf rows are small but expensive to process, so Spark must not coalesce their partitions by size.
    n_partitions = min(n_shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    blocks_df = nodes_df.repartition(n_partitions, "first_shard").mapInArrow(
        emit_blocks, "source_no long, block long, shard long"
    )
    # The plan starts from one row, so without materializing Spark would estimate it as small enough to broadcast.
    return materialize(blocks_df)


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the permutation of ``0 .. size - 1`` selected by its key.

    Uses a Feistel network over the next power of four, cycle-walking until the result is in range.
    """
    permuted = indices.astype(np.uint64)
    half_bits = ((np.frexp(sizes - 1)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        high = permuted[pending] >> bits
        low = permuted[pending] & mask
        for round_idx in range(_FEISTEL_STEPS):
            high, low = low, high ^ (
                mix64(salt_hashes(low + keys[pending], round_idx + 1)) & mask
            )
        permuted[pending] = high << bits | low
        pending = pending[permuted[pending] >= sizes[pending].astype(np.uint64)]
    return permuted.astype(np.int64)


def _node_to_batch(node: Node) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([node._asdict()])


def _iter_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[Node]:
    for batch in batches:
        for first_shard, n_shards, *arrays in zip(*batch.columns):
            yield Node(
                first_shard.as_py(),
                n_shards.as_py(),
                *(array.values.to_numpy() for array in arrays),
            )
