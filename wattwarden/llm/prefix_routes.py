"""Routing tree that partitions an LSH prefix forest across a cluster and selects the partitions to probe.

Vectors are range-partitioned into *cells* by a separate routing hash, so vectors in a cell share a prefix and
similar vectors tend to share a cell. A query's margins to the routing hyperplanes give the probability that a
vector at a given angle has any particular prefix (multi-probe LSH, Lv et al., 2007). The search descends the tree
and prunes unlikely branches, so its cost scales with the number of cells visited rather than the total.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ROUTE_BITS = 48

_SHIFTS = np.arange(ROUTE_BITS)[::-1]
# Lower bound on the sine of the angle, because rounding can flip a hash bit even for identical vectors.
_LEAST_SINE = 1e-3


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Compute the Euclidean norm of each row without intermediate overflow."""
    return np.hypot.reduce(matrix, axis=1, initial=0)


def compute_norms_and_margins(
    vectors: pa.ListArray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's norm and the signed margins of its unit vector to the routing hyperplanes."""
    dims = pc.list_value_length(vectors).to_numpy()
    norms = np.zeros(len(vectors))
    margins = np.zeros((len(vectors), ROUTE_BITS))
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        matrix = to_matrix(vectors.take(indices))
        hyperplanes = np.random.default_rng([seed, dim]).standard_normal(
            (dim, ROUTE_BITS)
        )
        norms[indices] = row_norms(matrix)
        margins[indices] = matrix / norms[indices, None] @ hyperplanes
    return norms, margins


def margins_to_hashes(margins: np.ndarray) -> np.ndarray:
    """Pack the signs of the margins into integer routing hashes."""
    return (margins > 0) @ (1 << _SHIFTS)


class HashRanges:
    """Contiguous ranges of routing hashes. Splitter *n* is the inclusive upper bound of cell *n*."""

    def __init__(self, splitters: list[int]) -> None:
        self._bounds = np.array([-1, *splitters, (1 << ROUTE_BITS) - 1])

    def holding(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of the cell containing each hash."""
        return self._bounds.searchsorted(hashes) - 1

    def likely(
        self, margins: np.ndarray, cosine: float, miss_prob: float
    ) -> np.ndarray:
        """Return the cells to probe to find a vector at the given cosine similarity with probability ``1 - miss_prob``."""
        num_cells = len(self._bounds) - 1
        if not (cosine > 0 and miss_prob):
            return np.arange(num_cells)
        cosine = min(cosine, 1.0)
        scale = cosine / max(math.sqrt(1 - cosine**2), _LEAST_SINE) / math.sqrt(2)
        bit_probs = np.array([math.erfc(-margin * scale) / 2 for margin in margins])
        starts = np.zeros(1, np.int64)
        num_levels = (num_cells - 1).bit_length()
        for level in range(1, num_levels + 1):
            width = 1 << (num_levels - level)
            starts = np.append(starts, starts[starts + width < num_cells] + width)
            probs = self._chance_before(
                np.minimum(starts + width, num_cells), bit_probs
            ) - self._chance_before(starts, bit_probs)
            order = np.argsort(-probs, kind="stable")
            covered_mass = np.cumsum(probs[order]) - probs[order]
            starts = starts[order[covered_mass < 1 - miss_prob * level / num_levels]]
        return starts

    def _chance_before(self, cells: np.ndarray, bit_probs: np.ndarray) -> np.ndarray:
        """Return the probability that a hash sorts before each cell, given each bit's probability of being set."""
        bits = (self._bounds[cells, None] >> _SHIFTS & 1).astype(bool)
        prefix_probs = np.cumprod(np.where(bits, bit_probs, 1 - bit_probs), axis=1)
        parent_probs = np.column_stack([np.ones(len(cells)), prefix_probs[:, :-1]])
        return np.where(
            cells > 0,
            (parent_probs * bits * (1 - bit_probs)).sum(axis=1) + prefix_probs[:, -1],
            0,
        )
