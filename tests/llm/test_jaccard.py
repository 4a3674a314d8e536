"""Tests for the Jaccard similarity join against a brute-force, all-pairs reference."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, generate_text, stored
from tests.tables import collect_sorted_rows
from tests.work import measured
from wattwarden.llm.jaccard import drop_near_duplicates, jaccard_join
from wattwarden.llm.minhash_forest import (
    BRANCH_LEVELS,
    SimilarityConfig,
    choose_prefix_depths,
    minhash_signature,
)
from wattwarden.llm.queries import similar_document_classes


def brute_force_jaccard(rows):
    """Return the expected ``(doc_id, class_id, n_links)`` rows and the Jaccard similarity of each linked id pair."""
    shingles = {}
    for doc_id, text in rows:
        words = text.split()
        shingles[doc_id] = {
            tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
        }
    links, neighbors = {}, defaultdict(list)
    for left, right in combinations(sorted(shingles), 2):
        intersection_size = len(shingles[left] & shingles[right])
        if 5 * intersection_size >= 4 * (
            union_size := len(shingles[left]) + len(shingles[right]) - intersection_size
        ):
            links[left, right] = intersection_size / union_size
            neighbors[left].append(right)
            neighbors[right].append(left)
    class_ids = {}
    for root in sorted(shingles):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in class_ids:
                class_ids[doc_id] = root
                stack += neighbors[doc_id]
    return (
        sorted(
            (doc_id, class_ids[doc_id], len(neighbors[doc_id])) for doc_id in shingles
        ),
        links,
    )


def mutate_text(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_sample_data_matches_brute_force(spark, small_dir):
    expected, _ = brute_force_jaccard(
        (doc["doc_id"], doc["text"]) for doc in stored(small_dir, "documents")
    )
    assert collect_sorted_rows(similar_document_classes(spark, small_dir)) == expected


def test_finds_all_links_in_dense_groups_chains_and_at_threshold(spark, no_broadcasts):
    words = [f"w{i}" for i in range(500)]
    texts = [mutate_text(generate_text(1, 150), seed, seed % 4) for seed in range(200)]
    texts += [" ".join(words[start : start + 94]) for start in range(0, 400, 10)]
    texts += [
        f"{generate_text(2, 60)} {generate_text(seed, 40)}" for seed in range(100, 200)
    ]
    rows = list(enumerate(random.Random(0).sample(texts, len(texts))))
    expected, links = brute_force_jaccard(rows)
    assert 0.8 in links.values()

    join_result = jaccard_join(documents(spark, rows), block_texts=40)
    class_rows = collect_sorted_rows(
        join_result.classes(), "doc_id", "class_id", "n_links", "text_digest"
    )
    assert [row[:3] for row in class_rows] == expected
    digest_links = {
        (*sorted(class_rows[doc_id][3] for doc_id in pair), similarity)
        for pair, similarity in links.items()
    }
    assert collect_sorted_rows(join_result.pairs()) == sorted(
        link for link in digest_links if link[0] != link[1]
    )


def test_memberships_include_texts_with_single_link_to_cluster(spark, no_broadcasts):
    cluster_texts = [
        f"{generate_text(1, 100)} {generate_text(seed, 6)}" for seed in range(100, 300)
    ]
    single_link_texts = [
        f"{text} {generate_text(seed, 20)}"
        for seed, text in enumerate(cluster_texts[:15], 300)
    ]
    unmatched_texts = [
        f"{generate_text(1, 100)} {generate_text(seed, 26)}" for seed in range(400, 405)
    ]
    rows = list(enumerate(cluster_texts + single_link_texts + unmatched_texts))
    expected, _ = brute_force_jaccard(rows)
    assert [row[1:] for row in expected[200:]] == [(0, 1)] * 15 + [
        (doc_id, 0) for doc_id in range(215, 220)
    ]
    memberships_df = jaccard_join(documents(spark, rows), block_texts=12).memberships()
    assert collect_sorted_rows(memberships_df, "doc_id", "class_id") == [
        row[:2] for row in expected
    ]


def test_link_count_shuffle_scales_linearly_for_templated_texts(spark, tmp_path):
    shuffle_bytes_per_doc = []
    for size in (200, 800, 3_200):
        docs = documents(
            spark,
            [
                (seed, mutate_text(generate_text(1, 150), seed, 1))
                for seed in range(size)
            ],
        )
        with measured(spark, tmp_path) as metrics:
            actual = collect_sorted_rows(
                jaccard_join(docs, block_texts=20).classes(),
                "doc_id",
                "class_id",
                "n_links",
            )
        assert actual == [(doc_id, 0, size - 1) for doc_id in range(size)]
        shuffle_bytes_per_doc.append(metrics.bytes_shuffled / size)
    assert max(shuffle_bytes_per_doc) < 1.5 * shuffle_bytes_per_doc[0]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(3, 120_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "two words"),
        (6, "two\twords "),
        (7, "two words more"),
    ]
    rows += [
        (8, long_text),
        (9, mutate_text(long_text, 0, 50)),
        (10, long_text[:200_000]),
        *[(11, generate_text(4))] * 3,
        (11, generate_text(5)),
    ]
    rows += [(None, generate_text(4)), (None, generate_text(6))]
    docs = documents(spark, rows, "key", "class_id", "row", "s", "tag")
    assert collect_sorted_rows(
        jaccard_join(docs).classes().drop("text_digest", "class_digest")
    ) == [
        *[
            (None, None, 0, 0),
            (None, 11, 3, 0),
            (1, 1, 0, 0),
            (2, 2, 0, 0),
            (3, 3, 0, 0),
            (4, 4, 0, 0),
        ],
        *[
            (5, 5, 1, 1),
            (6, 5, 1, 1),
            (7, 7, 0, 0),
            (8, 8, 1, 1),
            (9, 8, 1, 1),
            (10, 10, 0, 0),
            (11, 11, 0, 0),
        ],
        *[(11, 11, 3, 0)] * 3,
    ]
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduped_df, "doc_id")] == [
        None,
        1,
        2,
        3,
        4,
        5,
        7,
        8,
        10,
        11,
        11,
    ]


def test_keeps_one_row_per_cluster_when_ids_tie(spark):
    rows = [
        (doc_id, generate_text(seed) + suffix)
        for doc_id, seed in ((None, 1), (5, 2))
        for suffix in ("", " a", " b")
    ]
    assert collect_sorted_rows(
        drop_near_duplicates(documents(spark, rows)), "doc_id"
    ) == [(None,), (5,)]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_and_null_text_pass_through(spark, rows):
    assert (
        collect_sorted_rows(
            drop_near_duplicates(documents(spark, rows)), "doc_id", "text"
        )
        == rows
    )


def test_minhash_prefix_collision_rate_matches_recall_model(spark):
    word_lists = [[f"{pair}-{i}" for i in range(104)] for pair in range(300)]
    rows = enumerate(
        " ".join(part) for words in word_lists for part in (words[:94], words[10:])
    )
    signatures_df = documents(spark, rows).select(
        "doc_id", minhash_signature(spark, F.col("text"), SimilarityConfig()).trunks
    )
    prefix_hashes = np.array(
        [hashes for _, hashes in collect_sorted_rows(signatures_df)]
    )
    assert np.mean(prefix_hashes[::2] == prefix_hashes[1::2]) == pytest.approx(
        0.8 ** SimilarityConfig().trunk_depth, abs=0.015
    )


def test_prefix_depths_stay_maximal_for_skewed_trees_and_meet_recall_target():
    config = SimilarityConfig()
    skewed_counts = Counter(
        {
            (tree, level): 10 ** (9 - level)
            for tree in (3, 17)
            for level in range(BRANCH_LEVELS + 1)
        }
    )
    levels = choose_prefix_depths(skewed_counts, config)
    assert levels[3] == levels[17] == BRANCH_LEVELS > max(levels[:3])
    assert (
        config.recall_at([config.trunk_depth + level for level in levels])
        >= config.recall
    )
    assert (
        choose_prefix_depths(Counter(), SimilarityConfig(threshold=1.0))
        == [BRANCH_LEVELS] * config.trees
    )
    with pytest.raises(ValueError, match="can't reach"):
        SimilarityConfig(threshold=0.1)
