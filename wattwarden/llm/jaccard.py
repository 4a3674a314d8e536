"""Jaccard similarity self-join on word shingles, and near-duplicate removal based on it.

Exact duplicates are removed first. `minhash_forest` then generates candidates, and every candidate pair is
verified on its full shingle sets. Candidate pairs are never materialized as rows. The leader of a forest node is
its text with the smallest hash; a text is shuffled once per distinct leader, and a pair is verified under the
leader of the first tree in which it collides. `crowds` distributes each leader's candidate group across tasks,
and `cliques` resolves the pairs in a large group that are provably similar.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwarden.llm.cliques import find_cliques
from wattwarden.llm.components import connected_components, find_component_roots
from wattwarden.llm.crowds import TILE_KEYS, CandidateGroups
from wattwarden.llm.joins import deduplicate_by_key
from wattwarden.llm.minhash_forest import (
    SimilarityConfig,
    matched_nodes,
    minhash_signature,
)
from wattwarden.llm.tasks import digest, sanitize_text
from wattwarden.llm.words import concat_ranges, shingle_sets
from wattwarden.operators.skew import salted_lookup_join
from wattwarden.session import materialize

BLOCK_TEXTS = 1024
BLOCK_SHINGLES = 500_000

_SPARSE_PAIR_THRESHOLD = 16
_SHINGLES_PER_CHUNK = 2048


@dataclass(frozen=True)
class JaccardJoin:
    """Candidate matches for a corpus, ready for verification. See `jaccard_join`."""

    rows: DataFrame
    texts: DataFrame
    crowds: CandidateGroups
    similarity: SimilarityConfig

    def classes(self) -> DataFrame:
        """Return ``doc_id, class_id, n_links, n_similar_texts, text_digest, class_digest`` for each input row.

        A class is a connected component of the similarity graph, identified by the id and text digest of its first
        row, ordered by id (nulls last) and then digest. ``n_links`` counts the other similar rows, including exact
        duplicates. ``n_similar_texts`` counts the distinct texts among them, excluding the row's own text.
        Edges within a clique are counted from its size, so a group of nearly identical texts takes linear time.
        """
        if (large_blocks := self.crowds.large_blocks()) is None:
            links = self._linked(self.crowds.all_tiles())
        else:
            cliques = find_cliques(large_blocks, self.similarity)
            links = self._linked(
                self.crowds.tiles_between(cliques.select("key", "root"))
            ).unionByName(cliques)
        return self._classes(links, _component_roots(links))

    def memberships(self) -> DataFrame:
        """Return the result of `classes` without the two count columns.

        Texts already known to be connected need no comparison, so a group of near duplicates takes linear time.
        """
        links = self._linked(self.crowds.spanning_tiles())
        roots = _component_roots(links)
        if (tiles := self.crowds.remaining_tiles(roots)) is not None:
            new_links = self._linked(tiles)
            links = links.union(new_links)
            roots = _component_roots(roots.union(new_links.select(roots.columns)))
        return self._classes(links, roots).drop("n_links", "n_similar_texts")

    def pairs(self) -> DataFrame:
        """Return each similar pair of distinct texts once as ``digest_a, digest_b, jaccard``, smaller digest first.

        Use `classes` to map digests to rows. Unlike `classes`, the output is quadratic in the size of a class.
        """
        matches = self._verified(
            self.crowds.all_tiles(), _list_pairs, "a binary, b binary, jaccard double"
        )
        return matches.select(
            F.least("a", "b").alias("digest_a"),
            F.greatest("a", "b").alias("digest_b"),
            "jaccard",
        )

    def _classes(self, links: DataFrame, roots: DataFrame) -> DataFrame:
        totals = links.groupBy("key").agg(
            F.sum("links").alias("links"), F.sum("texts").alias("texts")
        )
        members = self.texts.join(totals, "key").join(roots, "key", "left")
        members = materialize(
            members.select(
                "key", "first_id", "links", "texts", F.nvl("root", "key").alias("root")
            )
        )
        first_rows = members.groupBy("root").agg(
            F.min(F.struct(F.isnull("first_id"), "first_id", "key")).alias("first")
        )
        labelled = salted_lookup_join(
            members, first_rows, "root", spread_by="key"
        ).select("key", "first", "links", "texts")

        has_words = F.col("shingles") > 0
        return salted_lookup_join(
            self.rows,
            self.texts.join(labelled, "key", "left"),
            "key",
            spread_by="doc_id",
        ).select(
            "doc_id",
            F.when(has_words, F.nvl("first.first_id", "first_id"))
            .otherwise(F.col("doc_id"))
            .alias("class_id"),
            F.when(has_words, F.col("copies") - 1 + F.zeroifnull("links"))
            .otherwise(0)
            .alias("n_links"),
            F.zeroifnull("texts").alias("n_similar_texts"),
            F.col("key").alias("text_digest"),
            F.nvl("first.key", "key").alias("class_digest"),
        )

    def _linked(self, tiles: DataFrame) -> DataFrame:
        return materialize(
            self._verified(
                tiles,
                _summarise_links,
                "key binary, root binary, links long, texts long",
            )
        )

    def _verified(
        self, tiles: DataFrame, build_result: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        config = self.similarity

        def verify_tile(tile: pa.Table) -> pa.Table:
            return build_result(tile, *_find_similar_pairs(tile, config))

        projected = tiles.select(
            *TILE_KEYS,
            "block",
            "key",
            "text",
            "copies",
            "seats",
            *{"clique"} & {*tiles.columns},
        )
        return projected.groupBy(*TILE_KEYS).applyInArrow(verify_tile, schema)


def jaccard_join(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    block_texts: int = BLOCK_TEXTS,
) -> JaccardJoin:
    """Match rows whose full texts meet the similarity threshold. Node sizes, matches and candidates are never capped.

    Words are case-sensitive and split on ASCII whitespace, and shingles are compared by 64-bit hash.
    A text shorter than a shingle counts as one shingle. A null text, or one without words, matches nothing.
    Matching depends only on the text, so a row with a null or duplicate id still gets the result for its own
    text, and a repeated row is an exact duplicate. Empty input gives empty output, and other columns are ignored.
    """
    sanitized = docs.select(
        F.col(doc_id).alias("doc_id"), sanitize_text(text).alias("text")
    )
    key = digest(F.col("text"))
    signatures = sanitized.withColumns(
        {
            "key": key,
            "paths": minhash_signature(docs.sparkSession, F.col("text"), config),
        }
    )
    signatures = materialize(signatures.select("doc_id", "key", "paths.*"))
    texts = signatures.groupBy("key", "shingles").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    tag = F.xxhash64("key").alias("tag")

    nodes = matched_nodes(
        signatures.dropDuplicates(["key"]).select(tag, "trunks", "branches"), config
    )
    leaders = (
        nodes.groupBy("node")
        .agg(F.min("tag").alias("leader"), F.count("*").alias("texts"))
        .where("texts > 1")
    )
    assignments = salted_lookup_join(
        nodes, leaders, "node", spread_by="tag", how="inner"
    )
    assignments = assignments.groupBy("tag").agg(
        F.collect_list(F.struct("tree", "leader")).alias("seats")
    )
    texts = materialize(texts.select("*", tag).join(assignments, "tag", "left"))

    candidates = texts.where("seats IS NOT NULL")
    leader = F.explode(F.array_distinct("seats.leader")).alias("leader")
    load = F.least(
        F.greatest(F.col("shingles") / BLOCK_SHINGLES, F.lit(1 / block_texts)),
        F.lit(0.5),
    )
    candidate_texts = deduplicate_by_key(
        sanitized.select("text"), key, texts.withColumn("wanted", F.isnotnull("seats"))
    )
    members = candidate_texts.join(candidates, "key").select(
        "key", "row.text", "copies", "seats", leader
    )
    groups = CandidateGroups(
        members, candidates.select("key", leader, load.alias("load"))
    )
    return JaccardJoin(
        signatures.select("doc_id", "key"), texts.drop("seats"), groups, config
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the first row of each `jaccard_join` class, with all its columns.

    Ties between rows with the same id and text are broken arbitrarily. Most retained rows are not shuffled.
    """

    def build_row_key(id_col: str, text_digest: Column) -> Column:
        return digest(
            F.to_json(F.struct(F.col(id_col).alias("id"), text_digest.alias("text")))
        )

    classes = jaccard_join(docs, config, doc_id=doc_id, text=text).memberships()
    key_stats = classes.groupBy(
        build_row_key("doc_id", F.col("text_digest")).alias("key")
    ).agg(
        F.count("*").alias("copies"),
        F.expr("bool_or(doc_id <=> class_id AND text_digest = class_digest)").alias(
            "wanted"
        ),
    )
    return deduplicate_by_key(
        docs, build_row_key(doc_id, digest(sanitize_text(text))), materialize(key_stats)
    ).select("row.*")


def _component_roots(links: DataFrame) -> DataFrame:
    return connected_components(links.select("key", "root")).withColumnRenamed(
        "node", "key"
    )


def _find_similar_pairs(
    tile: pa.Table, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the similar pairs assigned to this tile as two arrays of row indices and their Jaccard similarities."""
    leader, low, high = (tile[name][0].as_py() for name in ("leader", "low", "high"))
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
    )
    should_verify = _is_first_shared_node(
        tile["seats"].combine_chunks(), left, right, leader, config.trees
    )
    if "clique" in tile.column_names:
        cliques = tile["clique"].combine_chunks().dictionary_encode().indices.to_numpy()
        should_verify &= cliques[left, None] != cliques[None, right]
    left_idx, right_idx = np.nonzero(
        np.triu(should_verify, 1) if low == high else should_verify
    )
    if not len(left_idx):
        return left_idx, right_idx, np.zeros(0)

    (left, left_idx), (right, right_idx) = (
        np.unique(rows, return_inverse=True)
        for rows in (left[left_idx], right[right_idx])
    )
    shingles = [
        shingle_sets(tile["text"].take(rows), config.shingle_words)
        for rows in (left, right)
    ]
    left_sizes, right_sizes = (np.bincount(text_idx) for _, text_idx in shingles)
    overlap = _count_shared_shingles(
        *shingles[0], *shingles[1], (len(left), len(right))
    )[left_idx, right_idx]
    jaccard = overlap / (left_sizes[left_idx] + right_sizes[right_idx] - overlap)
    is_similar = jaccard >= config.threshold
    return left[left_idx[is_similar]], right[right_idx[is_similar]], jaccard[is_similar]


def _is_first_shared_node(
    assignments: pa.ListArray,
    left: np.ndarray,
    right: np.ndarray,
    leader: int,
    num_trees: int,
) -> np.ndarray:
    """Return a mask of the (left, right) text pairs whose first shared node belongs to ``leader``."""
    rows = assignments.value_parent_indices().to_numpy()
    flattened = assignments.flatten()
    leaders, leader_idx = np.unique(
        flattened.field("leader").to_numpy(), return_inverse=True
    )
    # Default to a unique negative sentinel per text, so it matches no other text in trees where it shares no node.
    leader_by_tree = np.tile(
        -1 - np.arange(len(assignments), dtype=np.int32)[:, None], num_trees
    )
    leader_by_tree[rows, flattened.field("tree").to_numpy()] = leader_idx
    collisions = leader_by_tree[left, None, :] == leader_by_tree[None, right, :]
    return collisions.any(axis=2) & (
        leader_by_tree[left[:, None], collisions.argmax(axis=2)]
        == leaders.searchsorted(leader)
    )


def _count_shared_shingles(
    left: np.ndarray,
    left_text_idx: np.ndarray,
    right: np.ndarray,
    right_text_idx: np.ndarray,
    shape: tuple[int, int],
) -> np.ndarray:
    """Count shared shingles per (left, right) text pair: rare shingles by merge join, the rest by matrix product."""
    match_starts = right.searchsorted(left)
    match_counts = right.searchsorted(left, "right") - match_starts
    sparse_counts = np.where(match_counts <= _SPARSE_PAIR_THRESHOLD, match_counts, 0)
    flat_idx = (
        np.repeat(left_text_idx * shape[1], sparse_counts)
        + right_text_idx[concat_ranges(match_starts, sparse_counts)]
    )
    overlap = np.bincount(flat_idx, minlength=shape[0] * shape[1]).reshape(shape)

    def build_incidence(
        shingles: np.ndarray, text_idx: np.ndarray, num_texts: int, chunk: np.ndarray
    ) -> np.ndarray:
        starts = shingles.searchsorted(chunk)
        counts = shingles.searchsorted(chunk, "right") - starts
        matrix = np.zeros((num_texts, len(chunk)), np.float32)
        matrix[
            text_idx[concat_ranges(starts, counts)],
            np.repeat(np.arange(len(chunk)), counts),
        ] = 1
        return matrix

    frequent_shingles = np.unique(left[match_counts > _SPARSE_PAIR_THRESHOLD])
    for start in range(0, len(frequent_shingles), _SHINGLES_PER_CHUNK):
        chunk = frequent_shingles[start : start + _SHINGLES_PER_CHUNK]
        product = (
            build_incidence(left, left_text_idx, shape[0], chunk)
            @ build_incidence(right, right_text_idx, shape[1], chunk).T
        )
        overlap += product.astype(np.int64)
    return overlap


def _summarise_links(
    tile: pa.Table, ones: np.ndarray, others: np.ndarray, _: np.ndarray
) -> pa.Table:
    """Return one row per matched text, with its component root and link counts within the tile."""
    src = np.append(ones, others)
    dst = np.append(others, ones)
    degrees = np.bincount(src, minlength=len(tile))
    link_counts = np.bincount(
        src, tile["copies"].to_numpy()[dst], minlength=len(tile)
    ).astype(np.int64)
    roots = tile["key"].take(find_component_roots(len(tile), ones, others))
    return pa.table(
        {"key": tile["key"], "root": roots, "links": link_counts, "texts": degrees}
    ).take(np.flatnonzero(degrees))


def _list_pairs(
    tile: pa.Table, ones: np.ndarray, others: np.ndarray, jaccard: np.ndarray
) -> pa.Table:
    return pa.table(
        {"a": tile["key"].take(ones), "b": tile["key"].take(others), "jaccard": jaccard}
    )
