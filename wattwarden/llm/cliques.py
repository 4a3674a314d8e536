"""Count similarity links within a group of near-duplicates without pairwise comparison.

Jaccard distance satisfies the triangle inequality, so texts within half the maximum distance of a reference
shingle set, the *pivot*, are all similar to each other. They form a clique, whose size determines the link count.
A candidate group's pivot is the set of shingles found in most texts of its first block; for templated pages
that is the template. A poor pivot shrinks the clique but never makes it incorrect.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwarden.llm.minhash_forest import SimilarityConfig
from wattwarden.llm.words import shingle_sets
from wattwarden.operators.skew import salted_lookup_join
from wattwarden.session import materialize

_MEMBER_COLUMNS = ["key", "copies", "leader", "blocks"]


def find_cliques(blocks: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each clique member's ``key``, ``root`` (the minimum key), and counts of other ``texts`` and ``links``.

    ``blocks`` is the output of `CandidateGroups.large_blocks`. A text near several pivots is assigned to the
    largest group's clique.
    """

    def compute_pivot(block: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            shingle_sets(block["text"], similarity.shingle_words)[0], return_counts=True
        )
        pivot = pa.array([shingles[2 * counts > len(block)].tobytes()])
        return block.select(["leader", "blocks"])[:1].append_column("pivot", pivot)

    def filter_near_pivot(block: pa.Table, pivots: pa.Table) -> pa.Table:
        if not len(block) or not len(pivots):
            return block.select(_MEMBER_COLUMNS)[:0]
        pivot = np.frombuffer(pivots["pivot"][0].as_py(), np.uint64)
        shingles, row_indices = shingle_sets(block["text"], similarity.shingle_words)
        overlap = np.bincount(
            row_indices[np.isin(shingles, pivot)], minlength=len(block)
        )
        jaccard = overlap / (np.bincount(row_indices) + len(pivot) - overlap)
        return block.select(_MEMBER_COLUMNS).filter(
            jaccard > (1 + similarity.threshold) / 2
        )

    blocks = materialize(blocks.select(*_MEMBER_COLUMNS, "block", "text"))
    pivots = (
        blocks.where("block = 0")
        .groupBy("leader")
        .applyInArrow(compute_pivot, "leader long, blocks long, pivot binary")
    )
    pivots = materialize(pivots).withColumn(
        "block", F.explode(F.expr("sequence(0, blocks - 1)"))
    )
    cogrouped = blocks.groupBy("leader", "block").cogroup(
        pivots.groupBy("leader", "block")
    )
    matches = cogrouped.applyInArrow(
        filter_near_pivot, blocks.select(_MEMBER_COLUMNS).schema
    )

    largest_group_leader = F.max(F.struct("blocks", "leader"))["leader"].alias("leader")
    members = materialize(matches.groupBy("key", "copies").agg(largest_group_leader))
    totals = members.groupBy("leader").agg(
        F.min("key").alias("root"),
        F.sum("copies").alias("all_copies"),
        F.count("*").alias("all_texts"),
    )
    with_totals = salted_lookup_join(members, totals, "leader", spread_by="key")
    return materialize(
        with_totals.selectExpr(
            "key", "root", "all_copies - copies AS links", "all_texts - 1 AS texts"
        )
    )
