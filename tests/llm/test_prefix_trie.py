"""Tests for the prefix trie against a dict-based reference implementation. All turns are synthetic."""

import random

import pytest

from tests.llm.corpus import TURNS, table, with_extra_columns
from tests.llm.plain_conversations import (
    group_by_conversation,
    sha256,
    build_reference_trie,
)
from tests.tables import largest_task_share, collect_sorted_rows
from wattwarden.llm import prefix_trie
from wattwarden.llm.prefix_trie import NODE_COLUMNS, build_trie
from wattwarden.llm.queries import build_trie_with_digests
from wattwarden.llm.ranges import sorted_shards

SAMPLE_TURNS = [
    ("user", "Hi."),
    ("use", "rHi."),
    ("assistant", "é😀"),
    (None, None),
    ("", ""),
    ("user", "Long. " * 500),
]


def turns(spark, rows):
    return with_extra_columns(
        spark.createDataFrame(table(TURNS, rows)),
        "depth",
        "path",
        "step",
        "band",
        "shard",
    )


def random_rows(seed, count):
    """Return IDs and turn rows for random conversations that each branch off an earlier one."""
    rng, conversations = random.Random(seed), [[]]
    while len(conversations) < count:
        parent = rng.choice(conversations)
        messages = parent[: rng.randint(0, len(parent) + 3)] + rng.choices(
            SAMPLE_TURNS, k=rng.choice([0, 0, 1, 2, 5])
        )
        conversations.append(messages)
    ids = rng.sample(range(-count, 10_000), count)
    indexed = zip(ids, map(enumerate, conversations))
    return ids, [
        (conv_id, 3 * index or None, *message)
        for conv_id, messages in indexed
        for index, message in messages
    ]


def expected_nodes(ids, rows):
    grouped = group_by_conversation(rows)
    return build_reference_trie(
        {conv_id: [turn[1:] for turn in grouped.get(conv_id, [])] for conv_id in ids}
    )


def make_conv_ids_df(spark, ids):
    return spark.createDataFrame(table(TURNS, [(conv_id,) for conv_id in ids]))


def test_builds_expected_trie_for_small_example(spark):
    conversations = {
        10: ["Hello", "Yes"],
        9: ["Hello", "No"],
        3: ["Hello"],
        2: ["Hello", "Yes"],
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]
    assert collect_sorted_rows(
        build_trie_with_digests(
            turns(spark, rows), make_conv_ids_df(spark, [1, 1, None])
        )
    ) == [
        (1, 0, None, 5, 1, 2, 18, sha256("1")),
        (2, 1, 1, 4, 2, 2, 18, sha256("3")),
        (2, 2, 2, 2, 0, 1, 3, sha256("2,10")),
        (9, 2, 2, 1, 0, 1, 0, sha256("9")),
    ]


@pytest.mark.parametrize(("band_turns", "shard_turns"), [(64, 60), (3, 100)])
def test_trie_is_independent_of_shard_and_band_size(
    spark, no_broadcasts, band_turns, shard_turns
):
    ids, rows = random_rows(band_turns, 400)
    trie = build_trie(
        turns(spark, rows),
        make_conv_ids_df(spark, ids),
        band_turns=band_turns,
        shard_turns=shard_turns,
    )
    assert collect_sorted_rows(trie.nodes, *NODE_COLUMNS) == [
        node[:-1] for node in expected_nodes(ids, rows)
    ]
    terminal_nodes = trie.ends.join(trie.nodes.drop("conv_id"), "ending")
    lengths = {
        conv_id: len(group_by_conversation(rows).get(conv_id, []))
        for conv_id in ids[:40]
    }
    assert len(
        depths := dict(collect_sorted_rows(terminal_nodes, "conv_id", "depth"))
    ) == len(ids)
    assert lengths.items() <= depths.items()


def test_handles_long_and_heavily_duplicated_conversations(spark):
    ids, rows = random_rows(1, 50)
    for conv_id, size in [(20_000, 300), (20_001, 128), (20_002, 200)]:
        rows += [
            (conv_id, turn, "user", f"{turn if turn < 150 else conv_id}")
            for turn in range(size)
        ]
    rows += [(conv_id, 0, "user", "Hi.") for conv_id in range(30_000, 40_000)]
    ids = {*ids, *(row[0] for row in rows)}
    assert collect_sorted_rows(
        build_trie_with_digests(turns(spark, rows), make_conv_ids_df(spark, ids))
    ) == expected_nodes(ids, rows)


def test_skewed_prefix_is_distributed_across_shards(spark, monkeypatch):
    sharded_dfs = []
    monkeypatch.setattr(
        prefix_trie,
        "sorted_shards",
        lambda *args: sharded_dfs.append(sorted_shards(*args)) or sharded_dfs[-1],
    )
    rows = [
        (conv_id, turn, "user", f"{conv_id * turn}")
        for conv_id in range(3000)
        for turn in range(2)
    ]
    nodes = build_trie(turns(spark, rows), shard_turns=900).nodes
    assert collect_sorted_rows(nodes.where("depth = 1"), *NODE_COLUMNS) == [
        (0, 1, 0, 3000, 3000, 3000, 2999)
    ]
    assert largest_task_share(sharded_dfs[0]) < 0.25


def test_handles_tied_turns_duplicates_and_null_conv_ids(spark):
    tied = [(0, "user", "a"), (0, "user", "b"), (0, "user", "b")]
    rows = (
        [(1, *row) for row in tied]
        + [(2, *row) for row in reversed(tied)]
        + [(None, 0, "user", "c")]
    )
    assert collect_sorted_rows(
        build_trie(turns(spark, rows)).nodes, "depth", "n_convs"
    ) == [(depth, 2) for depth in range(4)]


def test_handles_empty_input(spark):
    assert not build_trie_with_digests(turns(spark, []), turns(spark, [])).collect()
