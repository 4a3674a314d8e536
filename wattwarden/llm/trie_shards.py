"""Build one shard of a prefix trie in a single pass over its sorted paths.

A path is a sequence of `STEP_BYTES`-byte steps, each a digest followed by a four-byte integer. The first step
identifies the root, and its integer is the path's depth band. Each later step is a conversation turn, and its
integer is the length of the turn's text.

The paths through a node are contiguous in sort order. If they span shards, they include the splitter between
those shards, so the node is in the splitter trie (the *skeleton*). All other nodes are fully aggregated here.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import chain

DIGEST_BYTES, STEP_BYTES = 16, 20

# Traversal input columns and output schema. Every shard that visits a skeleton node emits a partial aggregate for it.
PATH_COLUMNS = (
    "shard",
    "path",
    "conv_id",
    "n_convs",
    "children_below",
    "leaves_below",
    "saved_below",
)
SHARD_NODE_SCHEMA = (
    "band long, level long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ending binary, skeleton_id long, parent_skeleton_id long, parent_conv_id long"
)

_VIRTUAL_ROOT = -1


class SplitterTrie:
    """A trie of the splitter paths, stored as a mapping from ``(node id, step)`` to child node id."""

    def __init__(self, splitters: list[bytes]) -> None:
        self.splitters, self.edges = splitters, {}
        for path in splitters:
            node_id = _VIRTUAL_ROOT
            for step in _split_path(path):
                node_id = self.edges.setdefault((node_id, step), len(self.edges))


@dataclass(slots=True)
class _Node:
    """An open node with its running totals. Finished child rows are buffered until its minimum ``conv_id`` is known."""

    step: bytes
    skeleton_id: int | None
    length: int = 0
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ending: bytes | None = None
    waiting: list[tuple] = field(default_factory=list)


def traverse_shard(
    splitter_trie: SplitterTrie, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield `SHARD_NODE_SCHEMA` rows from a shard's `PATH_COLUMNS` rows, which must be distinct and in ascending order.

    The traversal starts from the previous shard's last path (its splitter). Only the shard with a node's first
    path therefore counts it as a child and its text as stored once, so partial aggregates can simply be summed.
    """
    if (first_row := next(rows, None)) is None:
        return
    shard = first_row[0]
    stack = [_Node(b"", _VIRTUAL_ROOT)]
    for step in _split_path(splitter_trie.splitters[shard - 1] if shard else b""):
        _open(stack, step, splitter_trie)
    for _, path, conv_id, n_convs, children_below, leaves_below, saved_below in chain(
        [first_row], rows
    ):
        steps, prefix_len = _split_path(path), 0
        while (
            prefix_len + 1 < len(stack)
            and stack[prefix_len + 1].step == steps[prefix_len]
        ):
            prefix_len += 1
        # The end of each path is counted as a leaf; undo that if the next path extends it.
        stack[-1].n_leaves -= prefix_len + 1 == len(stack)
        while len(stack) > prefix_len + 1:
            yield from _close(stack)
        for step in steps[prefix_len:]:
            stack[-1].n_children += 1
            node = _open(stack, step, splitter_trie)
            node.saved_tokens = -node.length
        node.conv_id, node.n_convs, node.ending = (
            conv_id,
            n_convs,
            sha256(path).digest()[:DIGEST_BYTES],
        )
        node.n_children, node.n_leaves = children_below, 1 + leaves_below
        node.saved_tokens += saved_below
    while len(stack) > 1:
        yield from _close(stack)


def _split_path(path: bytes) -> list[bytes]:
    return [
        path[start : start + STEP_BYTES] for start in range(0, len(path), STEP_BYTES)
    ]


def _open(stack: list[_Node], step: bytes, splitter_trie: SplitterTrie) -> _Node:
    length = int.from_bytes(step[DIGEST_BYTES:]) if len(stack) > 1 else 0
    stack.append(
        _Node(step, splitter_trie.edges.get((stack[-1].skeleton_id, step)), length)
    )
    return stack[-1]


def _close(stack: list[_Node]) -> Iterable[tuple]:
    """Pop the top node, merge its totals into its parent and return the rows that are now final for this shard."""
    band = int.from_bytes(stack[1].step[DIGEST_BYTES:])
    node = stack.pop()
    parent = stack[-1]
    if not node.n_convs:
        return ()
    node.saved_tokens += node.n_convs * node.length
    parent.conv_id = (
        node.conv_id if parent.conv_id is None else min(parent.conv_id, node.conv_id)
    )
    parent.n_convs += node.n_convs
    parent.n_leaves += node.n_leaves
    parent.saved_tokens += node.saved_tokens
    aggregates = (
        node.conv_id,
        node.n_convs,
        node.n_children,
        node.n_leaves,
        node.saved_tokens,
    )
    row = (
        band,
        len(stack) - 1,
        *aggregates,
        node.ending,
        node.skeleton_id,
        parent.skeleton_id,
    )
    child_rows = [(*child, node.conv_id) for child in node.waiting]
    if parent.skeleton_id is not None:
        return [*child_rows, (*row, None)]
    parent.waiting.append(row)
    return child_rows
