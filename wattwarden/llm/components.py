"""Distributed connected components for graphs of any size and topology.

Two steps alternate until every component is a star rooted at its minimum node (after Kiveris et al., 2014).
First, each edge's smaller endpoint is replaced by that endpoint's minimum neighbour, using a join that salts
high-degree nodes. Then the edges are partitioned by their larger endpoint and contracted in bounded chunks.
Neither step adds edges, and even a path graph converges in a logarithmic number of iterations.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwarden.operators.skew import salted_lookup_join
from wattwarden.session import materialize_steps

CHUNK_EDGES = 500_000


def connected_components(edges: DataFrame, chunk_edges: int = CHUNK_EDGES) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the minimum node of its component.

    ``edges`` has two numeric, string or binary columns. Self-loops, duplicate edges and edges with a null endpoint
    are ignored. Each iteration's scratch table is removed as soon as the next is written.
    """

    def contract(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            lambda batches: _contract_chunks(batches, chunk_edges), df.schema
        )

    def shuffle_and_contract(df: DataFrame) -> DataFrame:
        return contract(df.repartition("node").sortWithinPartitions("node"))

    def propagate_roots(df: DataFrame) -> DataFrame:
        parents = df.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("above")
        )
        with_parents = salted_lookup_join(df, parents, "root", spread_by="node")
        return shuffle_and_contract(
            with_parents.select("node", F.coalesce("above", "root").alias("root"))
        )

    links = edges.toDF("one", "other").where("one != other")
    links = links.select(
        F.greatest("one", "other").alias("node"), F.least("one", "other").alias("root")
    )
    # After an initial map-side contraction, a high-degree node is the larger endpoint of at most one edge per chunk.
    return materialize_steps(
        contract(links),
        chain([shuffle_and_contract], repeat(propagate_roots)),
        until=_is_star_forest,
    )


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node of each node's component, for an in-memory graph with nodes ``0 .. num_nodes - 1``."""
    roots = np.arange(num_nodes)
    while len(unmerged := np.flatnonzero(roots[src] != roots[dst])):
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    if edges.isEmpty():
        return True
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (name, is_leaf)")
    node_stats = endpoints.groupBy("name").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("edges")
    )
    return not node_stats.where("is_leaf = 1 AND edges > 1").count()


def _contract_chunks(
    batches: Iterator[pa.RecordBatch], chunk_edges: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= chunk_edges:
            contracted = _contract_edges(pa.concat_batches(buffer))
            # Carry over the last edge, since the largest node's edges may continue in the next chunk.
            buffer = [contracted[-1:]]
            yield contracted[:-1]
    if buffer:
        yield _contract_edges(pa.concat_batches(buffer))


def _contract_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes = pa.concat_arrays(edges.columns).unique().sort()
    roots = find_component_roots(
        len(nodes),
        *(pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns),
    )
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(leaves), nodes.take(roots[leaves])], schema=edges.schema
    )
