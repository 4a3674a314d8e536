"""Candidate generation for a Jaccard join, using an LSH forest of sorted MinHash tries.

A text's path in a tree is a sequence of MinHash values. Sorting the paths flattens the trie, so texts under
the same node are adjacent. Two texts with similarity ``s`` share a prefix of length ``d`` with probability
``s ** d``. The search starts at the leaves and greedily shortens the matched prefix in whichever tree is
cheapest for the corpus, until a pair at the threshold collides with the target probability. A tree that
happens to hash a very common passage therefore keeps a long prefix, and the other trees compensate.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwarden.llm.tasks import make_arrow_udf
from wattwarden.llm.words import WordSpans, salt_hashes, mix64, to_utf8_bytes
from wattwarden.session import materialize

# A path is stored as one hash of the prefix that must always match (the trunk), plus a short label per deeper level.
BRANCH_LEVELS = 3
LABEL_BITS = 10
MAX_TRUNK_DEPTH = 12


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings, including the minimum recall for pairs exactly at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999999
    trees: int = 40
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.shingle_words > 0
        ):
            raise ValueError(f"{self} is out of range")
        if self.recall_at([1] * self.trees) < self.recall:
            raise ValueError(
                f"{self.trees} trees can't reach a recall of {self.recall} at {self.threshold}"
            )

    def recall_at(self, depths: list[int]) -> float:
        """Return the probability that a pair at the threshold shares a prefix, given each tree's matched depth."""
        return 1 - math.prod(1 - self.threshold**depth for depth in depths)

    @property
    def trunk_depth(self) -> int:
        """The maximum depth that meets the target recall when used for every tree."""
        depths = range(1, MAX_TRUNK_DEPTH + 1)
        return max(
            depth
            for depth in depths
            if self.recall_at([depth] * self.trees) >= self.recall
        )


def minhash_signature(
    spark: SparkSession, text: Column, config: SimilarityConfig
) -> Column:
    """Return a struct of the text's ``shingles`` count and its ``trunks`` and ``branches``, one of each per tree."""
    num_trees = config.trees
    trunk_depth = config.trunk_depth
    shape = trunk_depth + BRANCH_LEVELS, num_trees
    multipliers = np.random.default_rng(config.seed).integers(
        1 << 32, size=shape, dtype=np.uint32
    ) | np.uint32(1)

    def compute_signatures(texts: pa.Array) -> pa.Array:
        shingles, text_idx = WordSpans(to_utf8_bytes(texts)).shingles(
            config.shingle_words
        )
        shingle_counts = np.bincount(text_idx, minlength=len(texts))
        starts = (np.cumsum(shingle_counts) - shingle_counts)[shingle_counts > 0]
        hashes = shingles.astype(np.uint32)
        trunks = np.tile(np.arange(num_trees, dtype=np.uint64), (len(starts), 1))
        branches = np.zeros(trunks.shape, np.int32)
        for depth, level_multipliers in enumerate(multipliers):
            # The shingles are already well-mixed hashes, so an odd multiplier acts as a random permutation.
            min_hashes = np.stack(
                [
                    np.minimum.reduceat(hashes * multiplier, starts)
                    for multiplier in level_multipliers
                ],
                axis=1,
            )
            if depth < trunk_depth:
                trunks = mix64(salt_hashes(trunks, min_hashes))
            else:
                branches = branches << LABEL_BITS | (
                    min_hashes % (1 << LABEL_BITS)
                ).astype(np.int32)
        offsets = pa.array(
            np.append(0, np.cumsum(shingle_counts > 0)) * num_trees, pa.int32()
        )
        paths = [
            pa.ListArray.from_arrays(offsets, part.ravel())
            for part in (trunks.view(np.int64), branches)
        ]
        return pa.StructArray.from_arrays(
            [pa.array(shingle_counts), *paths], ["shingles", "trunks", "branches"]
        )

    return make_arrow_udf(
        spark,
        compute_signatures,
        "shingles long, trunks array<long>, branches array<int>",
    )(text)


def matched_nodes(signatures: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Map signatures ``(tag, trunks, branches)`` to ``tag, tree, node`` rows. Texts that share a node are candidates.

    Most paths with a unique trunk are filtered out.
    """
    paths = signatures.select("tag", F.posexplode(F.arrays_zip("trunks", "branches")))
    paths = paths.select("col.trunks", "col.branches", "tag", "pos").toDF(
        "trunk", "branch", "tag", "tree"
    )
    # Range partitions can split a node, so even a skewed node holding a third of all texts is spread across tasks.
    sorted_paths = paths.repartitionByRange(
        "trunk", "branch", "tag"
    ).sortWithinPartitions("trunk", "branch")
    shared_paths = materialize(
        sorted_paths.mapInArrow(_filter_shared_trunks, sorted_paths.schema)
    )

    def hash_prefix(levels: Column) -> Column:
        return F.xxhash64(
            "trunk",
            F.call_function(
                "shiftright", "branch", (BRANCH_LEVELS - levels) * LABEL_BITS
            ),
        )

    by_level = shared_paths.withColumn(
        "levels", F.explode(F.sequence(F.lit(0), F.lit(BRANCH_LEVELS)))
    )
    node_sizes = by_level.groupBy("tree", "levels", hash_prefix(F.col("levels"))).agg(
        F.count("*").cast("double").alias("texts")
    )
    pair_counts = (
        node_sizes.groupBy("tree", "levels")
        .agg(F.expr("sum(texts * (texts - 1) / 2)"))
        .collect()
    )
    levels = choose_prefix_depths(
        Counter({(tree, depth): count for tree, depth, count in pair_counts}), config
    )
    return shared_paths.select(
        "tag", "tree", hash_prefix(F.lit(levels)[F.col("tree")]).alias("node")
    )


def choose_prefix_depths(
    pair_counts: Counter[tuple[int, int]], config: SimilarityConfig
) -> list[int]:
    """Choose how many levels below the trunk each tree must match, given candidate ``pair_counts`` by (tree, levels)."""
    trunk_depth = config.trunk_depth
    levels = [BRANCH_LEVELS] * config.trees

    def cost_per_gain(tree: int) -> float:
        miss_prob, next_miss_prob = (
            1 - config.threshold ** (trunk_depth + levels[tree] - step)
            for step in (0, 1)
        )
        return (
            pair_counts[tree, levels[tree] - 1] - pair_counts[tree, levels[tree]] + 1
        ) / math.log(miss_prob / next_miss_prob)

    while config.recall_at([trunk_depth + depth for depth in levels]) < config.recall:
        levels[
            min((tree for tree, depth in enumerate(levels) if depth), key=cost_per_gain)
        ] -= 1
    return levels


def _filter_shared_trunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep sorted paths that share a trunk with an adjacent row, or that might because they are at a batch boundary."""
    for batch in batches:
        trunks = batch["trunk"].to_numpy()
        same_trunk = np.pad(trunks[1:] == trunks[:-1], 1, constant_values=True)
        yield batch.filter(same_trunk[:-1] | same_trunk[1:])
