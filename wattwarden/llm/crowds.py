"""Partition candidate groups of any size into bounded tiles for pairwise comparison.

A *candidate group* is all texts that share a leader. It is hash-partitioned into blocks, and a tile holds the rows
of two blocks, ``low`` and ``high``, which may be the same. Finding every link requires a tile for each pair of
blocks, except among the texts of a clique, whose links are already known.
Finding connected components requires far fewer: a spanning tree over the blocks connects a group of
near-duplicates, after which only texts outside its largest component need to be compared with the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwarden.llm.joins import broadcast_or_salted_join
from wattwarden.session import materialize

TILE_KEYS = ("leader", "low", "high")
# Up to this many blocks, the spanning tree covers every tile, so no layout is cheaper than comparing all pairs.
SMALL_GROUP_BLOCKS = 2


class CandidateGroups:
    """Builds tiles by adding ``block, low, high`` to ``members``, which has one row per ``key`` and ``leader``.

    ``loads`` lists the same pairs and is cheap to scan. Its ``load`` is the fraction of a block that a row occupies.
    """

    def __init__(self, members: DataFrame, loads: DataFrame) -> None:
        self._followers, self._loads = members, loads
        sizes = loads.groupBy("leader").agg(F.ceil(F.sum("load")).alias("blocks"))
        self._sizes = materialize(sizes.where("blocks > 1"))
        self._large = self._sizes.where(F.col("blocks") > SMALL_GROUP_BLOCKS)

    def all_tiles(self) -> DataFrame:
        """Return tiles that cover every pair of texts in a group exactly once."""
        return _replicate_to_tiles(self._in_blocks(), _block_range(F.col("blocks")))

    def spanning_tiles(self) -> DataFrame:
        """Pair each block with itself and its parent in a binary tree, producing at most four rows per member."""
        neighbours = F.expr(
            "array_distinct(array(block, (block - 1) div 2, 2 * block + 1, 2 * block + 2))"
        )
        return _replicate_to_tiles(
            self._in_blocks(),
            F.filter(neighbours, lambda block: block < F.col("blocks")),
        )

    def remaining_tiles(self, roots: DataFrame) -> DataFrame | None:
        """Return tiles for all pairs that could still merge two components from `spanning_tiles`, or None if none can.

        ``roots`` maps each non-root ``key`` to its ``root``.
        """

        def join_roots(df: DataFrame, groups: DataFrame) -> DataFrame:
            matched = broadcast_or_salted_join(
                df, groups, "leader", spread_by="key", how="inner"
            )
            return matched.join(roots, "key", "left").withColumn(
                "root", F.nvl("root", "key")
            )

        if self._large.isEmpty():
            return None
        components = (
            join_roots(self._loads, self._large)
            .groupBy("leader", "root")
            .agg(F.sum("load").alias("load"))
        )
        layouts = components.groupBy("leader").agg(
            F.max_by("root", "load").alias("largest"),
            F.ceil(F.max("load")).alias("inner"),
            F.ceil(F.sum("load") - F.max("load")).alias("outer"),
        )
        layouts = materialize(layouts.where(F.col("outer") > 0))
        if layouts.isEmpty():
            return None
        in_largest = F.col("root") == F.col("largest")
        inner_blocks = F.col("inner")
        outer_blocks = F.col("outer")
        block = F.when(
            in_largest, outer_blocks + _assign_block(inner_blocks)
        ).otherwise(_assign_block(outer_blocks))
        paired_blocks = _block_range(
            F.when(in_largest, outer_blocks).otherwise(outer_blocks + inner_blocks)
        )
        return _replicate_to_tiles(
            join_roots(self._followers, layouts).withColumn("block", block),
            paired_blocks,
        )

    def large_blocks(self) -> DataFrame | None:
        """Return members of groups over `SMALL_GROUP_BLOCKS` ``blocks`` with their ``block``, or None if none exist."""
        if self._large.isEmpty():
            return None
        members = broadcast_or_salted_join(
            self._followers, self._large, "leader", spread_by="key", how="inner"
        )
        return members.withColumn("block", _assign_block(F.col("blocks")))

    def tiles_between(self, cliques: DataFrame) -> DataFrame:
        """Return tiles that cover every cross-clique pair in a group exactly once, with a ``clique`` column added.

        ``cliques`` maps a ``key`` to the ``root`` that identifies its clique. Any other text is a singleton clique.
        """
        small_groups = (
            self._in_blocks()
            .where(F.col("blocks") <= SMALL_GROUP_BLOCKS)
            .join(cliques, "key", "left")
        )
        tiles = _replicate_to_tiles(small_groups, _block_range(F.col("blocks")))
        if (large_group_tiles := self.remaining_tiles(cliques)) is not None:
            tiles = tiles.unionByName(large_group_tiles, allowMissingColumns=True)
        return tiles.withColumn("clique", F.nvl("root", "key"))

    def _in_blocks(self) -> DataFrame:
        members = broadcast_or_salted_join(
            self._followers, self._sizes, "leader", spread_by="key"
        ).fillna(1, ["blocks"])
        return members.withColumn("block", _assign_block(F.col("blocks")))


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.hash("key"), num_blocks)


def _block_range(num_blocks: Column) -> Column:
    return F.sequence(F.lit(0), num_blocks - 1)


def _replicate_to_tiles(members: DataFrame, paired_blocks: Column) -> DataFrame:
    """Replicate each member row once per block in ``paired_blocks``."""
    exploded = members.withColumn("other", F.explode(paired_blocks))
    return exploded.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    ).drop("other")
