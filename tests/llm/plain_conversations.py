"""Pure-Python reference implementations of conversation repair and the prefix trie."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from itertools import pairwise

NEXT_ROLES = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLE_NAMES = {"u": "user", "a": "assistant"}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def group_by_conversation(rows: list[tuple]) -> dict[int, list[tuple]]:
    """Return sorted ``(turn, role, text)`` rows per conversation, replacing null roles and texts with empty strings."""
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn, role or "", text or ""))
    return {
        key: sorted(turns, key=lambda row: (row[0] is not None, *row))
        for key, turns in grouped.items()
    }


def detect_faults(rows: list[tuple]) -> list[str | None]:
    faults, seen = [], set()
    for _, role, text in rows:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        checks = {
            "blank": not non_whitespace,
            "duplicate": (role, text) in seen,
            "truncated": "".join(non_whitespace[-1:]) not in ".!?",
        }
        faults.append(next(filter(checks.get, checks), None))
        seen.add((role, text))
    return faults


def find_best_repair(
    rows: list[tuple], faults: list[str | None]
) -> tuple[int, str, list[tuple]]:
    """Return the cheapest repair's ``(cost, audit, turns)``, by backward dynamic programming over states and edits."""
    best = {"": (0, "", []), "a": (0, "", [])}
    for index in range(len(rows), -1, -1):
        if index < len(rows):
            (_, role, text), fault, suffix_best = rows[index], faults[index], best
            best = {
                state: (3 + cost, "D" + audit, turns)
                for state, (cost, audit, turns) in suffix_best.items()
            }
            edits = (
                [("K", role, 0), ("R", "user", 2), ("R", "assistant", 2)]
                if fault in (None, "truncated")
                else []
            )
            for state, (op_code, new_role, edit_cost) in (
                (state, edit) for state in NEXT_ROLES for edit in edits
            ):
                if new_role and new_role[0] in NEXT_ROLES[state]:
                    cost, audit, turns = suffix_best[new_role[0]]
                    candidate = (
                        edit_cost + bool(fault) + cost,
                        op_code + audit,
                        [(new_role, text), *turns],
                    )
                    best[state] = min(best[state], candidate)
        for state, next_state in [("u", "a"), ("a", "u"), ("s", "u"), ("", "u")] * 2:
            cost, audit, turns = best[next_state]
            candidate = cost + 2, "I" + audit, [(ROLE_NAMES[next_state], ""), *turns]
            best[state] = min(best.get(state, candidate), candidate)
    return best[""]


def build_repair_report(rows: list[tuple]) -> tuple:
    """Return ``gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256`` for one conversation."""
    faults = detect_faults(rows)
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    cost, audit, turns = find_best_repair(rows, faults)
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(rows)
    )
    fault_counts = map(faults.count, ("blank", "duplicate", "truncated"))
    return (
        gaps,
        *fault_counts,
        illegal_transitions,
        cost,
        audit,
        sha256("\n".join(map(":".join, turns))),
    )


def build_reference_trie(conversations: dict[int, list[tuple]]) -> list[tuple]:
    """Build a prefix trie over the conversations' ``(role, text)`` turns and return its nodes, sorted."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    leaf_counts = defaultdict(int)
    saved_chars = defaultdict(int)
    nodes = []
    for node, ids in ids_by_prefix.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not children[node]
            saved_chars[node[:depth]] += (
                (len(ids) - 1) * len(node[-1][1]) if node else 0
            )
    for node, ids in ids_by_prefix.items():
        terminal_digest = sha256(
            ",".join(
                str(conv_id)
                for conv_id in ids
                if len(conversations[conv_id]) == len(node)
            )
        )
        parent = ids_by_prefix[node[:-1]][0] if node else None
        nodes.append(
            (
                ids[0],
                len(node),
                parent,
                len(ids),
                len(children[node]),
                leaf_counts[node],
                saved_chars[node],
                terminal_digest,
            )
        )
    return sorted(nodes)
