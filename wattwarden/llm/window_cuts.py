"""Split a token sequence into windows using dynamic programming over the allowed cut positions."""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class WindowCosts:
    """Cost model for sequence packing, measured in padding tokens.

    A window is padded to ``length`` unless its size is in ``unpadded_lengths``, as when training with batches
    of several sequence lengths. A cut at a document boundary is free, and a cut at a sentence boundary within
    a document costs ``sentence_penalty``. A sentence longer than a window may be cut every ``forced_step``
    tokens, at a cost of ``forced_penalty``.
    """

    length: int = 2048
    unpadded_lengths: tuple[int, ...] = ()
    sentence_penalty: int = 16
    forced_penalty: int = 128
    forced_step: int = 16

    def __post_init__(self) -> None:
        if not all(
            1 <= size <= self.length
            for size in (self.forced_step, *self.unpadded_lengths)
        ):
            raise ValueError(
                "The forced step and all unpadded lengths must lie between 1 and the window length"
            )


def find_allowed_cuts(
    document_ends: np.ndarray, sentence_ends: np.ndarray, costs: WindowCosts
) -> tuple[np.ndarray, ...]:
    """Return the allowed cut positions, ascending from 0 to the end of the last document, and their penalties."""
    penalty_at = np.full(document_ends[-1] + 1, -1, np.int32)
    penalty_at[sentence_ends] = costs.sentence_penalty
    penalty_at[0] = penalty_at[document_ends] = 0
    boundaries = np.flatnonzero(penalty_at >= 0)
    for sentence_idx in np.flatnonzero(np.diff(boundaries) > costs.length):
        start, end = boundaries[sentence_idx : sentence_idx + 2]
        penalty_at[start + costs.forced_step : end : costs.forced_step] = (
            costs.forced_penalty
        )
    positions = np.flatnonzero(penalty_at >= 0)
    return positions, penalty_at[positions]


def find_min_cost_cuts(
    positions: np.ndarray, penalties: np.ndarray, costs: WindowCosts
) -> np.ndarray:
    """Select the cuts from `find_allowed_cuts` that minimise padding plus penalties, keeping the first and last.

    A window from cut *i* to cut *j* has ``length - positions[j] + positions[i]`` padding tokens, so the best
    start for *j* is the one within a window length that minimises ``min_cost[i] + positions[i]``. A monotonic
    queue finds it in amortised constant time. Ties go to the earliest start.
    """
    offsets = positions.tolist()
    min_cost = [0]
    backpointers = [0]
    queue = deque([(0, 0)])
    exact_fits = iter(_find_unpadded_windows(positions, costs))
    fit_end, fit_start = next(exact_fits)
    for end, penalty in enumerate(penalties[1:].tolist(), 1):
        min_offset = offsets[end] - costs.length
        while offsets[queue[0][1]] < min_offset:
            queue.popleft()
        total, start = queue[0]
        cost = total - min_offset
        while fit_end == end:
            cost, start = min((cost, start), (min_cost[fit_start], fit_start))
            fit_end, fit_start = next(exact_fits)
        min_cost.append(cost + penalty)
        backpointers.append(start)
        total = cost + penalty + offsets[end]
        while queue and queue[-1][0] > total:
            queue.pop()
        queue.append((total, end))
    cut_indices = [len(offsets) - 1]
    while cut_indices[-1]:
        cut_indices.append(backpointers[cut_indices[-1]])
    return positions[cut_indices[::-1]]


def _find_unpadded_windows(
    positions: np.ndarray, costs: WindowCosts
) -> list[tuple[int, int]]:
    """Return sorted (end, start) cut indices of the windows with an unpadded length, followed by a sentinel."""
    is_allowed_cut = np.zeros(positions[-1] + costs.length + 1, bool)
    is_allowed_cut[positions] = True
    exact_fits = []
    for size in costs.unpadded_lengths:
        starts = np.flatnonzero(is_allowed_cut[positions + size])
        exact_fits += zip(
            np.searchsorted(positions, positions[starts] + size).tolist(),
            starts.tolist(),
        )
    return [*sorted(exact_fits), (len(positions), 0)]
