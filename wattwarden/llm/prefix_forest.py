"""Approximate maximum inner product search using a forest of hash prefix trees.

Each tree is a sorted array of long hashes, one bit per random hyperplane. A query descends to the longest
prefix that it shares with any vector, then ascends all trees together and scores the vectors that come
into range (LSH Forest; Bawa, Condie and Ganesan, 2005). The number of candidates is adaptive: the ascent
stops once a vector better than the current k-th result would have been found with the target probability.
An extra coordinate maps the vectors onto a sphere, which turns inner products into angles.

`prefix_routes` partitions the vectors into cells by hash prefix. A cell is one shard, or several if it is large,
and each shard's trees are sorted once and materialized. A task loads one shard and processes one block of queries,
so its memory is bounded regardless of data skew. A query probes its own cell first, then a wider range of cells in
each wave. Its k-th best score so far is a threshold (``floor``): it probes only the cells that are likely to hold
a better match, stops ascending their trees earlier, and returns only results that meet the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattwarden.llm.prefix_routes import (
    HashRanges,
    to_matrix,
    compute_norms_and_margins,
    row_norms,
    margins_to_hashes,
)
from wattwarden.llm.ranges import choose_splitters
from wattwarden.llm.tasks import (
    make_arrow_udf,
    broadcast_lazy_object,
    with_struct_fields,
)
from wattwarden.llm.words import concat_ranges
from wattwarden.session import materialize

HASH_BITS = 48
ROW_BITS = 16
MAX_CELLS = 1 << 18
WAVE_GROWTH = 16
# Share of the miss budget (1 - recall) spent on pruning cells; the rest goes to the tree search within a shard.
ROUTING_MISS_SHARE = 0.4

_HASH_BATCH_SIZE = 512
_SHARD_KEYS = ("cell", "part", "length")
_RESULT_ARROW_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class ForestSettings:
    """``recall`` is the minimum probability of finding a true neighbour; the other settings only affect cost."""

    recall: float = 0.95
    trees: int = 96
    shard_rows: int = 32_768
    block_rows: int = 32_768
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.recall <= 1
            and 0 < self.trees < 1 << 15
            and min(self.shard_rows, self.block_rows) > 0
        ):
            raise ValueError(f"{self} is out of range")
        if 2 * self.shard_rows > 1 << ROW_BITS:
            raise ValueError(
                f"Shards vary in size, and their rows are numbered in {ROW_BITS} bits"
            )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k`` vectors, or all if there are fewer: ``query_id, rank, vec_id, score``.

    Both tables have an integer ``vec_id`` and a ``vector``; other columns are ignored. The score is the inner
    product in double precision, and ties go to the smaller id. A query never matches its own id or vectors
    of a different dimension. Rows are dropped if their id is null or their vector is null, all zero or has a null
    or non-finite component. Rows are deduplicated by id, keeping the vector that sorts first.
    If either table is empty, so is the result.
    """
    index = build_index(vectors, k, settings, vec_id=vec_id, vector=vector)
    return index.search(queries, vec_id=vec_id, vector=vector)


def build_index(
    vectors: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> ForestIndex:
    """Build and materialize a reusable index for top-``k`` searches. See `nearest_neighbours`."""
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession

    def compute_routing(batch: pa.Array) -> pa.Array:
        norms, margins = compute_norms_and_margins(batch, settings.seed)
        return pa.StructArray.from_arrays(
            [norms, margins_to_hashes(margins)], ["norm", "route"]
        )

    def build_trees(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        entries = Forest(to_matrix(shard["vector"].combine_chunks()), settings).entries
        return shard.append_column(
            "entries", pa.array([row_entries.tobytes() for row_entries in entries.T])
        )

    # Ties go to the smaller id, so among duplicate vectors only the first k other than the query can be returned.
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    candidates_df = (
        _clean_vectors(vectors, vec_id, vector)
        .withColumn("copy", duplicate_rank)
        .where(F.col("copy") <= k + 1)
    )
    routing = make_arrow_udf(spark, compute_routing, "norm double, route long")(
        "vector"
    )
    routed_df = materialize(
        with_struct_fields(candidates_df, routing, ["norm", "route"])
    ).withColumn("weight", F.lit(1))

    splitters = choose_splitters(
        routed_df, "route", "weight", math.ceil(settings.shard_rows / 2), MAX_CELLS
    )
    get_cells = broadcast_lazy_object(spark, HashRanges, splitters)
    cell = make_arrow_udf(
        spark, lambda routes: pa.array(get_cells().holding(routes.to_numpy())), "long"
    )("route")
    with_cell_df = routed_df.withColumn("cell", cell)
    shard_counts_df = materialize(
        with_cell_df.groupBy("cell").agg(
            F.ceil(F.count("*") / settings.shard_rows).alias("parts")
        )
    )
    sharded_df = with_cell_df.join(F.broadcast(shard_counts_df), "cell").withColumn(
        "part", _assign_bucket("parts")
    )
    sharded_df = sharded_df.select(*_SHARD_KEYS, "id", "vector")
    indexed_df = sharded_df.groupBy(*_SHARD_KEYS).applyInArrow(
        build_trees, sharded_df.withColumn("entries", F.lit(None).cast("binary")).schema
    )
    radius = routed_df.agg(F.max("norm")).first()[0] or 1.0
    return ForestIndex(
        materialize(indexed_df),
        shard_counts_df,
        get_cells,
        len(splitters) + 1,
        radius,
        k,
        settings,
    )


@dataclass(frozen=True)
class ForestIndex:
    """A materialized LSH forest. Ordered by id, a shard's n-th row stores each tree's n-th entry in ``entries``.

    ``sizes`` holds the number of shards per cell, and ``radius`` is the maximum vector norm.
    """

    shards: DataFrame
    sizes: DataFrame
    cells: Callable[[], HashRanges]
    cell_count: int
    radius: float
    k: int
    settings: ForestSettings

    def search(
        self, queries: DataFrame, *, vec_id: str = "vec_id", vector: str = "embedding"
    ) -> DataFrame:
        """Return the top ``k`` neighbours of each query. See `nearest_neighbours`."""
        queries_df = _clean_vectors(queries, vec_id, vector)
        top_k_df = _rank_top_k(
            self._answers(
                self.visits(queries_df.withColumn("floor", F.lit(-math.inf)), 0, 1)
            ),
            self.k,
        )
        width = 1
        while width < self.cell_count:
            top_k_df = materialize(top_k_df)
            thresholds_df = (
                top_k_df.where(F.col("rank") == self.k)
                .select("query_id", "score")
                .toDF("id", "floor")
            )
            matches_df = self._answers(
                self.visits(
                    queries_df.join(thresholds_df, "id", "left"),
                    width,
                    width * WAVE_GROWTH,
                )
            )
            top_k_df = _rank_top_k(
                matches_df.unionByName(top_k_df.drop("rank")), self.k
            )
            width = width * WAVE_GROWTH
        return top_k_df

    def visits(
        self, queries_df: DataFrame, searched_width: int, width: int
    ) -> DataFrame:
        """Add a ``cells`` column listing the cells to probe, given each query's ``vector`` and ``floor``.

        Cells come from the range of ``width`` cells that contains the query's own cell, excluding the range of
        ``searched_width`` cells that was already searched.
        """
        get_cells = self.cells
        radius = self.radius
        seed = self.settings.seed
        miss_budget = ROUTING_MISS_SHARE * (1 - self.settings.recall)

        def select_cells(
            norm: float, margins: np.ndarray, threshold: float
        ) -> list[int]:
            query_cell = get_cells().holding(margins_to_hashes(margins))
            if not searched_width:
                return [int(query_cell)]
            candidates = get_cells().likely(
                margins, threshold / norm / radius, miss_budget
            )
            return candidates[
                (candidates // width == query_cell // width)
                & (candidates // searched_width != query_cell // searched_width)
            ].tolist()

        def route_queries(queries: pa.Array) -> pa.Array:
            thresholds = queries.field("floor").fill_null(-math.inf).to_numpy()
            return pa.array(
                map(
                    select_cells,
                    *compute_norms_and_margins(queries.field("vector"), seed),
                    thresholds,
                ),
                pa.list_(pa.int64()),
            )

        route_udf = make_arrow_udf(
            queries_df.sparkSession, route_queries, "array<long>"
        )
        return queries_df.withColumn("cells", route_udf(F.struct("vector", "floor")))

    def _answers(self, probes_df: DataFrame) -> DataFrame:
        """Co-locate each probed shard with blocks of its queries and search it. Other shards are not shuffled."""
        k, settings = self.k, self.settings

        def search_tile(tile: pa.Table) -> pa.Table:
            return _search_tile(tile, k, settings)

        queries_df = (
            materialize(probes_df).withColumn("cell", F.explode("cells")).drop("cells")
        )
        cores_per_cell = F.lit(
            probes_df.sparkSession.sparkContext.defaultParallelism / self.cell_count
        )
        num_blocks = F.ceil(
            F.greatest(F.count("*") / settings.block_rows, cores_per_cell)
        ).alias("blocks")
        tiling_df = F.broadcast(
            materialize(
                queries_df.groupBy("cell").agg(num_blocks).join(self.sizes, "cell")
            )
        )
        num_tiles = tiling_df.agg(F.expr("sum(parts * blocks)")).first()[0] or 1

        shards_df = self.shards.join(tiling_df, "cell").withColumn(
            "block", _explode_buckets("blocks")
        )
        queries_df = (
            queries_df.join(tiling_df, "cell")
            .withColumn("part", _explode_buckets("parts"))
            .withColumn("block", _assign_bucket("blocks"))
        )
        tiled_df = shards_df.unionByName(
            queries_df, allowMissingColumns=True
        ).repartition(3 * num_tiles, "cell", "part", "block")
        return tiled_df.groupBy(*_SHARD_KEYS, "block").applyInArrow(
            search_tile, _RESULT_SCHEMA
        )


class Forest:
    """The trees of one shard as a single sorted array; each key is the tree number followed by the hash.

    ``entries`` is the stored form of the trees: each tree's sorted hashes, with the row number in the low bits.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        settings: ForestSettings,
        entries: np.ndarray | None = None,
    ) -> None:
        self._vectors, self._settings = vectors, settings
        shape = vectors.shape[1] + 1, settings.trees * HASH_BITS
        self._planes = np.random.default_rng(settings.seed).standard_normal(
            shape, np.float32
        )
        self._trees = np.arange(1, settings.trees + 1, dtype=np.uint64) << np.uint64(
            HASH_BITS
        )
        norms = row_norms(vectors)
        self._radius = norms.max()
        if entries is None:
            hashes = self._hash(
                np.column_stack(
                    [vectors / self._radius, np.sqrt(1 - (norms / self._radius) ** 2)]
                )
            ).T
            entries = np.sort(
                hashes << np.uint64(ROW_BITS)
                | np.arange(len(vectors), dtype=np.uint64),
                axis=1,
            )
        self.entries = entries
        # Pad both ends with sentinel keys that belong to no tree, so every range has a neighbour on both sides.
        sentinels = np.uint64(0), np.uint64(1 << 63)
        self._keys = np.pad(
            (self._trees[:, None] | entries >> np.uint64(ROW_BITS)).ravel(),
            1,
            constant_values=sentinels,
        )
        self._rows = np.pad(entries.astype(np.uint16).ravel(), 1)

    def paths(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's key in each tree."""
        directions = queries / row_norms(queries)[:, None]
        return self._trees | self._hash(
            np.column_stack([directions, np.zeros(len(queries))])
        )

    def search(
        self,
        query: np.ndarray,
        path: np.ndarray,
        k: int,
        unseen: np.ndarray,
        threshold: float = -math.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ``unseen`` rows that score at least ``threshold``, and their scores.

        Scored rows are cleared from the ``unseen`` mask in place.
        """
        rows, scores = np.zeros(0, np.int64), np.zeros(0)
        max_score = self._radius * math.hypot(*query)
        low = high = self._keys.searchsorted(path)
        while True:
            # The longest unvisited prefix belongs to a key adjacent to one of the visited ranges.
            suffix_bits = int(
                np.minimum(self._keys[low - 1] ^ path, self._keys[high] ^ path).min()
            ).bit_length()
            if suffix_bits > HASH_BITS:
                return rows, scores
            # Exact hash matches are always scored, as they may tie with the threshold and have smaller ids.
            if (
                suffix_bits
                and threshold > -math.inf
                and self._is_sure(threshold / max_score, HASH_BITS - suffix_bits + 1)
            ):
                return rows, scores
            suffix_mask = np.uint64((1 << suffix_bits) - 1)
            new_low = self._keys.searchsorted(path & ~suffix_mask)
            new_high = self._keys.searchsorted(path | suffix_mask, "right")
            in_range = np.zeros(len(unseen), bool)
            in_range[
                self._rows[
                    concat_ranges(
                        np.append(new_low, high),
                        np.append(low - new_low, new_high - high),
                    )
                ]
            ] = True
            new_rows = np.flatnonzero(in_range & unseen)
            unseen[new_rows] = False
            # Unlike a matrix product, einsum gives identical vectors identical scores regardless of row position.
            new_scores = np.einsum(
                "ij,j->i", self._vectors.take(new_rows, axis=0), query
            )
            is_candidate = new_scores >= threshold
            rows, scores = _top_k(
                np.append(rows, new_rows[is_candidate]),
                np.append(scores, new_scores[is_candidate]),
                k,
            )
            low = new_low
            high = new_high
            threshold = scores[-1] if len(rows) == k else threshold

    def _is_sure(self, cosine: float, depth: int) -> bool:
        """Return whether a vector with this cosine similarity would be found within the miss budget.

        A vector is found if it shares a ``depth``-bit prefix with the query in at least one tree.
        """
        bit_collision_prob = 1 - math.acos(max(-1.0, min(1.0, cosine))) / math.pi
        return (1 - bit_collision_prob**depth) ** self._settings.trees <= (
            1 - ROUTING_MISS_SHARE
        ) * (1 - self._settings.recall)

    def _hash(self, points: np.ndarray) -> np.ndarray:
        num_trees = self._settings.trees
        packed = np.zeros((len(points), num_trees, 8), np.uint8)
        for start in range(0, len(points), _HASH_BATCH_SIZE):
            batch = slice(start, start + _HASH_BATCH_SIZE)
            signs = points[batch].astype(np.float32) @ self._planes > 0
            packed[batch, :, : HASH_BITS // 8] = np.packbits(signs).reshape(
                -1, num_trees, HASH_BITS // 8
            )
        return packed.view("<u8")[:, :, 0]


def _clean_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    selected_df = df.select(
        F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    valid_df = selected_df.where(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return (
        valid_df.groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("length", F.size("vector"))
    )


def _assign_bucket(count_col: str) -> Column:
    return F.pmod(F.xxhash64("id"), count_col)


def _explode_buckets(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))


def _rank_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _search_tile(tile: pa.Table, k: int, settings: ForestSettings) -> pa.Table:
    is_query = tile["entries"].is_null().to_numpy()
    if is_query.all() or not is_query.any():
        return _RESULT_ARROW_SCHEMA.empty_table()
    shard_table = tile.filter(~is_query).sort_by("id")
    query_table = tile.filter(is_query)
    (ids, vectors), (query_ids, queries) = _as_arrays(shard_table), _as_arrays(
        query_table
    )
    entries = (
        np.frombuffer(b"".join(shard_table["entries"].to_pylist()), np.uint64)
        .reshape(len(shard_table), -1)
        .T
    )
    forest = Forest(vectors, settings, entries)
    search_args = zip(
        query_ids,
        queries,
        forest.paths(queries),
        query_table["floor"].fill_null(-math.inf).to_numpy(),
    )
    rows, scores = zip(
        *(
            forest.search(query, path, k, ids != query_id, threshold)
            for query_id, query, path, threshold in search_args
        )
    )
    columns = (
        np.repeat(query_ids, list(map(len, rows))),
        ids[np.concatenate(rows)],
        np.concatenate(scores),
    )
    return pa.table(list(columns), _RESULT_ARROW_SCHEMA)


def _as_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["id"].to_numpy(), to_matrix(table["vector"].combine_chunks())


def _top_k(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(rows) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k]
        rows = rows[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort((rows, -scores))[:k]
    return rows[order], scores[order]
