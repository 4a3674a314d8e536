"""NumPy kernels that run inside Spark tasks, each on a single tile of bounded size."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle these functions by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Relative tolerance for rounding error in distances computed by matrix multiplication.
TOLERANCE = 1e-9
_QUERY_BLOCK_ROWS = 256
_PAIR_BLOCK_ROWS = 8192
_K_MEANS_ITERATIONS = 5
_CLIP_LIMIT = 1e100


def merge_touching_cells(stride, tile):
    """Label each grid cell in a tile with the minimum ``part`` of its connected component."""
    tile = tile.sort_by("cell")
    cells = tile["cell"].to_numpy()
    labels, label_idx = np.unique(tile["part"].to_numpy(), return_inverse=True)
    neighbours = cells[:, None] + np.array([1, stride - 1, stride, stride + 1])
    neighbour_idx = np.minimum(np.searchsorted(cells, neighbours), len(cells) - 1)
    cell_idx, direction = np.nonzero(cells[neighbour_idx] == neighbours)
    left = label_idx[cell_idx]
    right = label_idx[neighbour_idx[cell_idx, direction]]
    root = np.arange(len(labels))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return pa.table(
        {"cell": cells, "part": tile["part"], "merged": labels[root[label_idx]]}
    )


def as_matrix(vectors):
    """Convert an Arrow column of equal-length lists to a 2D array."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def squared_distances(queries, candidates):
    """Compute squared Euclidean distances with one matrix product. Fast, but only accurate enough to prefilter."""
    squared = queries @ (-2.0 * candidates.T)
    squared += _squared_norms(candidates)
    squared += _squared_norms(queries)[:, None]
    return squared


def find_nearest_pairs(queries, candidates, k):
    """Return the query index, candidate index and exact distance of each query's ``k`` nearest candidates.

    The result is ordered by query, then distance; ties go to the earlier candidate.
    """
    k = min(k, len(candidates))
    results = []
    for block_idx, block in enumerate(iter_blocks(queries)):
        approx_distances = squared_distances(block, candidates)
        threshold = np.partition(approx_distances, k - 1, axis=1)[:, k - 1]
        threshold += TOLERANCE * (np.abs(threshold) + _squared_norms(block))
        query_idx, candidate_idx = np.nonzero(~(approx_distances > threshold[:, None]))
        pairs = zip(
            iter_blocks(query_idx, _PAIR_BLOCK_ROWS),
            iter_blocks(candidate_idx, _PAIR_BLOCK_ROWS),
        )
        distances = np.sqrt(
            np.concatenate([_squared_norms(block[i] - candidates[j]) for i, j in pairs])
        )
        rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        top_k = np.lexsort((candidate_idx, distances, query_idx))[rank < k]
        results.append(
            (
                query_idx[top_k] + block_idx * _QUERY_BLOCK_ROWS,
                candidate_idx[top_k],
                distances[top_k],
            )
        )
    return tuple(map(np.concatenate, zip(*results)))


def search_tile(k, queries, candidates):
    """Return the ``k`` nearest candidate IDs in a tile for each query site, limited to the site's radius."""
    if not queries.num_rows or not candidates.num_rows:
        return pa.schema(
            {"site": pa.string(), "neighbour": pa.string(), "distance": pa.float64()}
        ).empty_table()
    ids = pc.list_flatten(candidates["ids"])
    id_order = pc.sort_indices(ids)
    parent_idx = (
        pc.list_parent_indices(candidates["ids"].combine_chunks())
        .take(id_order)
        .to_numpy()
    )
    query_idx, candidate_idx, distances = find_nearest_pairs(
        as_matrix(queries["vector"]), as_matrix(candidates["vector"])[parent_idx], k
    )
    within_radius = distances <= queries["radius"].to_numpy()[query_idx]
    return pa.table(
        {
            "site": queries["site"].take(query_idx[within_radius]),
            "neighbour": ids.take(id_order).take(candidate_idx[within_radius]),
            "distance": distances[within_radius],
        }
    )


def split_cell(sample):
    """Run a few k-means iterations on a sample of one cell and return at most ``children`` centroids."""
    sample = sample.sort_by("site")
    vectors = clip_vectors(sample["vector"])
    centroids = vectors[: sample["children"][0].as_py()]
    for _ in range(_K_MEANS_ITERATIONS):
        nearest = _squared_distances_to_centres(vectors, centroids).argmin(axis=1)
        centroids = np.array(
            [
                vectors[nearest == cluster_id].mean(axis=0)
                for cluster_id in np.unique(nearest)
            ]
        )
    cluster_ids = np.arange(len(centroids))
    return pa.table(
        {
            "cell": sample["cell"].take(cluster_ids),
            "number": cluster_ids,
            "vector": list(centroids),
        }
    )


def assign_to_child_cells(sites, children):
    """Assign each site in a cell to the child cell with the nearest centroid."""
    children = children.sort_by("child")
    result = sites.select(["site", "vector", "ids"])
    if not sites.num_rows:
        return result.append_column("cell", sites["cell"])
    nearest = _squared_distances_to_centres(
        clip_vectors(sites["vector"]), clip_vectors(children["vector"])
    ).argmin(axis=1)
    return result.append_column("cell", children["child"].take(nearest))


def find_nearest_children(k, queries, children):
    """Return the ``k`` nearest child cells, with squared centroid distances, for each query routed to a cell."""
    children, shape = children.sort_by("child"), (queries.num_rows, children.num_rows)
    distances = (
        _squared_distances_to_centres(
            clip_vectors(queries["vector"]), clip_vectors(children["vector"])
        )
        if all(shape)
        else np.zeros(shape)
    )
    nearest = np.argsort(distances, axis=1, kind="stable")[:, :k]
    query_idx = np.repeat(np.arange(len(nearest)), nearest.shape[1])
    child_idx = nearest.ravel()
    probes = (
        queries.select(["site", "needed"])
        .take(query_idx)
        .append_column("cell", children["child"].take(child_idx))
    )
    return probes.append_column("distance", [distances[query_idx, child_idx]])


def find_trial_neighbours(k, trial_ids, trial_vectors, batches):
    """Yield, per batch, the cells and distances of the ``k`` sites nearest to each trial vector."""
    for batch in batches:
        trial_idx, site_idx, distances = find_nearest_pairs(
            trial_vectors, as_matrix(batch["vector"]), k
        )
        columns = {
            "site": pa.array(trial_ids).take(trial_idx),
            "cell": batch["cell"].take(site_idx),
            "distance": distances,
        }
        yield pa.record_batch(columns)


def clip_vectors(vectors):
    """Clip extreme values so that their squares stay finite. Use the result only for choosing cells."""
    return as_matrix(vectors).clip(-_CLIP_LIMIT, _CLIP_LIMIT)


def _squared_distances_to_centres(vectors, centroids):
    """Compute squared distances, centring on the centroids' median so that rounding can't hide small differences."""
    origin = np.median(centroids, axis=0)
    return squared_distances(vectors - origin, centroids - origin)


def iter_blocks(values, block_size=_QUERY_BLOCK_ROWS):
    """Iterate over an array or table in blocks, to keep the distance matrix against a whole tile small."""
    return (
        values[start : start + block_size]
        for start in range(0, len(values), block_size)
    )


def _squared_norms(vectors):
    return np.einsum("ij,ij->i", vectors, vectors)
