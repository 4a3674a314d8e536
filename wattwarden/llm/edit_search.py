"""Find the minimum-cost edits that make a conversation's roles alternate, using iterative-deepening A* (IDA*).

The search follows Korf, "Depth-first iterative-deepening" (1985), with the transposition table of Reinefeld and
Marsland, "Enhanced iterative-deepening search" (1994).

It operates only on a *shape*, one symbol per row: `MUST_DELETE` if the row must be deleted, otherwise ``s``, ``u``,
``a`` or ``o`` for a system, user, assistant or other role, in upper case if the text is truncated. A *state* is the
initial of the last role emitted, or `START`. The final role sequence must match ``(s?(ua)+)?``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

MUST_DELETE = "x"
START, END = "^", "$"
STATES = START + "sua"
DELETE_COST = 3
INSERT_COST = 2
REROLE_COST = 2
TRUNCATED_COST = 1

# Per state: the required next role, and the roles still required before the conversation can end.
_NEXT_ROLE = {START: "u", "s": "u", "u": "a", "a": "u"}
_CLOSING_ROLES = {START: "", "s": "ua", "u": "a", "a": ""}
_VALID_TRANSITIONS = ("su", "ua", "au")
# The minimum that any edit adds to a row's unavoidable cost. Deleting a truncated row adds exactly this much.
_MIN_EDIT_COST = min(INSERT_COST, REROLE_COST, DELETE_COST - TRUNCATED_COST)


class Path(NamedTuple):
    """A sequence of edits as initials (Delete, Insert, Keep, Rerole), the state after each, and the total cost."""

    audit: str
    states: str
    cost: int


def find_min_cost_path(shape: str, entry: str = START, goal: str = END) -> Path | None:
    """Return the minimum-cost path from state ``entry`` to ``goal``, or None if unreachable. Ties break in ASCII order.

    Each iteration searches depth first, in ASCII order, within a cost bound. The next raises the bound to the
    lowest cost that was pruned, so the first path found is optimal. A failed state is cached in the transposition
    table with its updated lower bound, and is not searched again with a smaller budget.
    """
    heuristic, cached_bounds, path_edits = _lower_bounds(shape), {}, []
    if goal in (START, "s"):
        # No transition returns to the opening states, so every row except one system turn must be deleted.
        heuristic = [
            DELETE_COST * max(0, len(shape) - row - (goal == "s"))
            for row in range(len(shape) + 1)
        ]
        cached_bounds = dict.fromkeys(
            product(range(len(shape) + 1), STATES.partition(goal)[2]), math.inf
        )

    def search(row: int, state: str, budget: float) -> float:
        """Return the remaining cost if it is within ``budget``, otherwise a lower bound that exceeds the budget."""
        lower_bound = cached_bounds.get((row, state), heuristic[row])
        if lower_bound > budget:
            return lower_bound
        lower_bound = math.inf
        for edit in (
            _CANDIDATE_EDITS[state, shape[row]]
            if row < len(shape)
            else _final_edits(state, goal)
        ):
            cost = edit.cost + (
                search(row + 1, edit.states[-1], budget - edit.cost)
                if row < len(shape)
                else 0
            )
            if cost <= budget:
                path_edits.append(edit)
                return cost
            lower_bound = min(lower_bound, cost)
        cached_bounds[row, state] = lower_bound
        return lower_bound

    bound = heuristic[0]
    while not path_edits and bound < math.inf:
        bound = search(0, entry, bound)
    if not path_edits:
        return None
    audits, states, _ = zip(*reversed(path_edits))
    return Path("".join(audits), "".join(states), bound)


def crossings(shape: str) -> list[tuple[str, str, int]]:
    """Return ``(entry, goal, cost)`` for each feasible transition across a segment, in ASCII order of its edits."""
    paths = (
        (find_min_cost_path(shape, entry, goal), entry, goal)
        for entry in STATES
        for goal in STATES
    )
    return [
        (entry, goal, path.cost)
        for path, entry, goal in sorted(result for result in paths if result[0])
    ]


def route(segments: Sequence[Sequence[tuple[str, str, int]]]) -> list[str]:
    """Return each segment's entry and goal state on the optimal path, given the `crossings` of consecutive segments.

    No transition's edits are a prefix of another's, so full paths are ordered by their first differing transition.
    """
    cost_to_go = {state: _final_edits(state, END)[0].cost for state in STATES}
    goals = []
    for transitions in reversed(segments):
        best: dict[str, tuple[int, str]] = {}
        for entry, goal, cost in transitions:
            if entry not in best or cost + cost_to_go[goal] < best[entry][0]:
                best[entry] = cost + cost_to_go[goal], goal
        cost_to_go = {state: best[state][0] for state in STATES}
        goals.append("".join(best[state][1] for state in STATES))
    states = [START]
    for goal_by_entry in reversed(goals):
        states.append(goal_by_entry[STATES.index(states[-1])])
    return [entry + goal for entry, goal in zip(states, [*states[1:-1], END])]


def _candidate_edits(state: str, symbol: str) -> list[Path]:
    """Return the candidate edits for one row, in ASCII order.

    An optimal path never has two consecutive insertions before a row, which only add cost, or an insertion
    before a deletion, since the reverse order sorts first.
    """
    edits = [Path("D", state, DELETE_COST)]
    if symbol == MUST_DELETE:
        return edits
    role = symbol.lower()
    penalty = TRUNCATED_COST * symbol.isupper()
    for prefix, prev in (
        (Path("I", _NEXT_ROLE[state], INSERT_COST), _NEXT_ROLE[state]),
        (Path("", "", 0), state),
    ):
        if role == _NEXT_ROLE[prev] or (prev, role) == (START, "s"):
            edits.append(
                Path(prefix.audit + "K", prefix.states + role, prefix.cost + penalty)
            )
        if role != _NEXT_ROLE[prev]:
            edits.append(
                Path(
                    prefix.audit + "R",
                    prefix.states + _NEXT_ROLE[prev],
                    prefix.cost + REROLE_COST + penalty,
                )
            )
    return edits


_CANDIDATE_EDITS = {
    (state, row): _candidate_edits(state, row)
    for state in STATES
    for row in "suaoSUAO" + MUST_DELETE
}


def _final_edits(state: str, goal: str) -> list[Path]:
    if goal == END:
        return [
            Path(
                "I" * len(_CLOSING_ROLES[state]),
                _CLOSING_ROLES[state],
                INSERT_COST * len(_CLOSING_ROLES[state]),
            )
        ]
    return [Path("", "", 0)] if state == goal else []


def _lower_bounds(shape: str) -> list[int]:
    """Return a lower bound on the cost from each row onwards, valid in any state (an admissible heuristic).

    On top of the unavoidable deletion and truncation costs, every row with an unknown role needs an edit, as does
    every invalid pair of adjacent roles. Only non-overlapping pairs are counted, since one edit may fix two.
    """
    bounds, unpaired_role = [0], ""
    for symbol in reversed(shape):
        role = symbol.lower()
        if symbol == MUST_DELETE:
            bounds.append(bounds[-1] + DELETE_COST)
            continue
        needs_edit = (
            role == "o"
            or bool(unpaired_role)
            and role + unpaired_role not in _VALID_TRANSITIONS
        )
        bounds.append(
            bounds[-1] + TRUNCATED_COST * symbol.isupper() + _MIN_EDIT_COST * needs_edit
        )
        unpaired_role = "" if needs_edit else role
    return bounds[::-1]
