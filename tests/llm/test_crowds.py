"""Tests for pair coverage and row counts when candidate groups are split into comparison tiles."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.tables import collect_sorted_rows
from wattwarden.llm.crowds import CandidateGroups


def make_candidate_group(spark, members):
    """Build a single candidate group split into blocks of about 16 members."""
    members_df = spark.range(members).select(
        F.col("id").alias("key"), F.lit(0).alias("leader")
    )
    return CandidateGroups(members_df, members_df.withColumn("load", F.lit(1 / 16)))


def make_single_component(spark, members):
    return spark.range(1, members).select(
        F.col("id").alias("key"), F.lit(0).cast("long").alias("root")
    )


def count_pair_comparisons(tiles_df):
    members_by_tile = defaultdict(list)
    for low, high, key, block in collect_sorted_rows(
        tiles_df, "low", "high", "key", "block"
    ):
        members_by_tile[low, high].append((key, block))
    return Counter(
        (left, right)
        for (low, high), members in members_by_tile.items()
        for (left, left_block), (right, right_block) in combinations(members, 2)
        if low == high or left_block != right_block
    )


def test_all_tiles_compare_each_pair_once(spark):
    assert count_pair_comparisons(
        make_candidate_group(spark, 100).all_tiles()
    ) == Counter(combinations(range(100), 2))


@pytest.mark.parametrize("members", [1, 32])
def test_spanning_tiles_cover_all_pairs_in_small_group(spark, members):
    small_group = make_candidate_group(spark, members)
    assert count_pair_comparisons(small_group.spanning_tiles()) == Counter(
        combinations(range(members), 2)
    )
    assert small_group.remaining_tiles(make_single_component(spark, 1)) is None


def test_members_outside_largest_component_are_compared_with_all_others(spark):
    tiles_df = make_candidate_group(spark, 100).remaining_tiles(
        make_single_component(spark, 70)
    )
    assert count_pair_comparisons(tiles_df) == Counter(
        pair for pair in combinations(range(100), 2) if max(pair) >= 70
    )


@pytest.mark.parametrize(("members", "in_clique"), [(20, 12), (100, 70), (100, 100)])
def test_cross_clique_pairs_are_compared_once(spark, members, in_clique):
    tiles_df = make_candidate_group(spark, members).tiles_between(
        make_single_component(spark, in_clique)
    )
    cliques = dict(collect_sorted_rows(tiles_df, "key", "clique"))
    pair_counts = {
        (left, right): count
        for (left, right), count in count_pair_comparisons(tiles_df).items()
        if cliques[left] != cliques[right]
    }
    assert pair_counts == {
        pair: 1 for pair in combinations(range(members), 2) if max(pair) >= in_clique
    }


def test_tile_row_count_is_linear_for_connected_group(spark):
    large_group = make_candidate_group(spark, 20_000)
    assert large_group.spanning_tiles().count() <= 4 * 20_000
    assert (
        large_group.remaining_tiles(make_single_component(spark, 19_999)).count()
        <= 2 * 20_000
    )
    assert large_group.remaining_tiles(make_single_component(spark, 20_000)) is None
