"""Tests for prefix forest recall against brute-force search, and for handling of edge-case vectors."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import stored, table, with_extra_columns
from tests.tables import collect_sorted_rows
from tests.work import measured
from wattwarden.llm.prefix_forest import (
    Forest,
    ForestSettings,
    build_index,
    nearest_neighbours,
)
from wattwarden.llm.prefix_routes import ROUTE_BITS, HashRanges, margins_to_hashes
from wattwarden.llm.queries import embedding_neighbours

VECTORS = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})


def make_vectors_df(spark, rows):
    return with_extra_columns(
        spark.createDataFrame(table(VECTORS, rows)),
        "id",
        "score",
        "rank",
        "shard",
        "vector",
    )


def validate_and_compute_recall(result, ids, matrix, k):
    """Return recall@k, asserting that every query has ``k`` ranked rows with exact scores."""
    ids = np.array(ids)
    rows = collect_sorted_rows(result)
    hits = 0
    for start in range(0, len(rows), k):
        (query_id, *_), ranks, neighbours, scores = zip(*rows[start : start + k])
        dot_products = dict(zip(ids, (matrix * matrix[ids == query_id]).sum(axis=1)))
        assert ranks == tuple(range(1, k + 1)) and query_id not in neighbours
        assert scores == pytest.approx(
            [dot_products[vec_id] for vec_id in neighbours], rel=1e-12, abs=1e-12
        )
        assert list(scores) == sorted(scores, reverse=True)
        hits += len(
            {
                *sorted(
                    ids[ids != query_id],
                    key=lambda vec_id: (-dot_products[vec_id], vec_id),
                )[:k]
            }
            & {*neighbours}
        )
    return hits / len(rows)


def test_recall_on_sample_data(spark, sample_dir):
    rows = stored(sample_dir, "embeddings")
    result = embedding_neighbours(spark, sample_dir).cache()
    ids = [row["vec_id"] for row in rows]
    assert {query_id for (query_id,) in collect_sorted_rows(result, "query_id")} == {
        vec_id for vec_id in ids if vec_id % 20 == 0
    }
    assert (
        validate_and_compute_recall(
            result, ids, np.array([row["embedding"] for row in rows]), 20
        )
        >= 0.93
    )


@pytest.mark.parametrize("shard_rows", [800, 170])
def test_recall_across_shards_with_varying_norms_and_skew(spark, shard_rows):
    rng = np.random.default_rng(1)
    matrix = (rng.standard_normal((3_000, 16)) * rng.lognormal(size=(3_000, 1))).astype(
        np.float32
    )
    matrix[::3] = 3 * matrix[0]
    vectors = make_vectors_df(spark, enumerate(matrix.tolist()))
    settings = ForestSettings(shard_rows=shard_rows, block_rows=50)
    result = nearest_neighbours(vectors, vectors.where("vec_id < 100"), 10, settings)
    assert (
        validate_and_compute_recall(result, range(3_000), matrix.astype(float), 10)
        >= 0.93
    )


def test_clustered_vectors_need_few_candidates():
    rng = np.random.default_rng(2)
    matrix = np.repeat(
        rng.standard_normal((200, 32)), 25, axis=0
    ) + 0.1 * rng.standard_normal((5_000, 32))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    forest = Forest(matrix, ForestSettings())
    unvisited = np.ones(5_000, bool)
    rows, _ = forest.search(matrix[0], forest.paths(matrix[:1])[0], 10, unvisited)
    assert set(rows) <= set(range(25)) and (~unvisited).sum() <= 50


def test_query_on_clustered_data_probes_few_index_cells(spark, tmp_path):
    rng = np.random.default_rng(4)
    matrix = np.repeat(
        rng.standard_normal((300, 32)), 20, axis=0
    ) + 0.1 * rng.standard_normal((6_000, 32))
    matrix = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)
    vectors = make_vectors_df(spark, enumerate(matrix.tolist()))
    index = build_index(vectors, 5, ForestSettings(shard_rows=200))
    result = index.search(vectors.where("vec_id % 100 = 0")).cache()
    assert (
        result.count() == 60 * 5
        and validate_and_compute_recall(result, range(6_000), matrix.astype(float), 5)
        >= 0.95
    )

    queries = (
        result.where("rank = 5")
        .selectExpr("query_id AS vec_id", "score AS floor")
        .join(vectors, "vec_id")
    )
    probes = index.visits(
        queries.selectExpr("embedding AS vector", "floor"), 1, index.cell_count
    )
    assert (
        index.cell_count > 30
        and np.mean([len(cells) for (cells,) in collect_sorted_rows(probes, "cells")])
        < 4
    )
    with measured(spark, tmp_path) as metrics:
        assert index.search(vectors.where("vec_id = 0")).count() == 5
    assert metrics.rows_shuffled < len(matrix) / 4


@pytest.mark.parametrize("cosine", [0.3, 0.9, 0.99])
def test_probed_cells_meet_target_miss_rate(cosine):
    rng = np.random.default_rng(5)
    cells = HashRanges(sorted(rng.integers(1 << ROUTE_BITS, size=999)))
    hit_rates = []
    for margins in rng.standard_normal((50, ROUTE_BITS)):
        neighbour_margins = cosine * margins + math.sqrt(
            1 - cosine**2
        ) * rng.standard_normal((400, ROUTE_BITS))
        hit_rates.append(
            np.isin(
                cells.holding(margins_to_hashes(neighbour_margins)),
                cells.likely(margins, cosine, 0.05),
            ).mean()
        )
    assert 0.945 <= np.mean(hit_rates) < 0.99


def test_restored_forest_returns_same_results_as_original():
    matrix = np.random.default_rng(6).standard_normal((500, 8))
    original = Forest(matrix, ForestSettings())
    results = [
        forest.search(matrix[0], forest.paths(matrix[:1])[0], 10, np.ones(500, bool))[
            0
        ].tolist()
        for forest in (original, Forest(matrix, ForestSettings(), original.entries))
    ]
    assert results[0] == results[1] and len(results[0]) == 10


def test_min_score_prunes_search_in_shard_without_close_vectors():
    matrix = np.random.default_rng(3).standard_normal((5_001, 32))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    forest = Forest(matrix[1:], ForestSettings())
    result_counts = []
    scored_counts = []
    for min_score in (-math.inf, 0.9):
        unvisited = np.ones(5_000, bool)
        result_counts.append(
            len(
                forest.search(
                    matrix[0], forest.paths(matrix[:1])[0], 10, unvisited, min_score
                )[0]
            )
        )
        scored_counts.append((~unvisited).sum())
    assert result_counts == [10, 0] and 20 * scored_counts[1] < scored_counts[0]


def test_query_with_fewer_than_k_neighbours_merges_all_search_rounds(spark):
    vectors = make_vectors_df(
        spark,
        [(vec_id, [1.0, -vec_id]) for vec_id in range(10)] + [(9, [2, 0, 0])] * 10,
    )
    result = nearest_neighbours(
        vectors, vectors.where("vec_id = 9"), 20, ForestSettings(shard_rows=3)
    )
    assert collect_sorted_rows(result) == [
        (9, 9 - vec_id, vec_id, 1.0 + 9 * vec_id) for vec_id in reversed(range(9))
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [-math.inf, 1]]
    rows = [
        *enumerate(invalid_vectors, 10),
        (None, [9, 9]),
        (1, [1, 0]),
        (1, [1, 0]),
        (1, [5, 5]),
        (3, [2, 0]),
        (2, [2, 7]),
    ]
    vectors = make_vectors_df(spark, [*rows, (4, [-1, 0]), (5, [1, 1, 1])])
    result = nearest_neighbours(
        vectors, vectors.where("vec_id IS NULL OR vec_id NOT IN (2, 3, 4)"), 20
    )
    assert collect_sorted_rows(result) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]


@pytest.mark.parametrize("shard_rows", [100, 15])
def test_breaks_ties_between_duplicates_by_lowest_id(spark, shard_rows):
    vectors = make_vectors_df(
        spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(300)]
    )
    result = nearest_neighbours(
        vectors,
        vectors.where("vec_id IN (1, 299)"),
        2,
        ForestSettings(shard_rows=shard_rows),
    )
    assert collect_sorted_rows(result, "query_id", "vec_id") == [
        (1, 0),
        (1, 2),
        (299, 0),
        (299, 1),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [-1.0])]])
def test_returns_no_rows_when_no_neighbours_exist(spark, rows):
    assert not nearest_neighbours(
        make_vectors_df(spark, rows), make_vectors_df(spark, rows), 3
    ).collect()
