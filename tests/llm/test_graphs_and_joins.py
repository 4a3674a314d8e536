"""Tests for connected components, Bloom filtering and salted joins."""

import random

import pytest
from pyspark.sql import functions as F

from tests.tables import get_physical_plan, collect_sorted_rows
from wattwarden.llm import joins
from wattwarden.llm.components import connected_components


def test_finds_chain_and_star_components_with_small_batches(
    spark, no_broadcasts, tmp_path, monkeypatch
):
    scratch_calls = []
    monkeypatch.setattr(
        "wattwarden.session._shared_root",
        lambda session: scratch_calls.append(session) or str(tmp_path),
    )
    chain = random.Random(0).sample(range(600), 600)
    edges = [*zip(chain, chain[1:]), *((2_000, leaf) for leaf in range(1_000, 1_300))]
    edges += [(7, 7), (None, 5), (3_000, 3_001)]
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(conf_key, 50)
    try:
        actual = collect_sorted_rows(
            connected_components(
                spark.createDataFrame(edges + edges[:50], "a long, b long"), 100
            )
        )
    finally:
        spark.conf.unset(conf_key)
    expected_star = [(node, 1_000) for node in (*range(1_001, 1_300), 2_000)]
    assert actual == [
        *((node, 0) for node in range(1, 600)),
        *expected_star,
        (3_001, 3_000),
    ]
    assert (
        len(scratch_calls) > len(list(tmp_path.iterdir())) == 1
    ), "only the last turn's scratch table stays"


def test_graph_with_only_self_loop_returns_no_rows(spark):
    assert not connected_components(
        spark.createDataFrame([("a", "a")], "node string, root string")
    ).collect()


@pytest.mark.parametrize("filter_words", [1, joins.MAX_FILTER_WORDS])
def test_saturated_bloom_filter_does_not_affect_deduplication(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", filter_words)
    df = spark.range(900).select(
        F.least("id", F.lit(600)).alias("n"), F.lit("mine").alias("key")
    )
    counts_df = df.groupBy(F.col("n").alias("key")).agg(F.count("*").alias("copies"))
    deduped_df = joins.deduplicate_by_key(
        df, F.col("n"), counts_df.withColumn("wanted", F.col("key") % 7 != 0)
    )
    assert collect_sorted_rows(deduped_df.select("row.*")) == [
        (i, "mine") for i in range(601) if i % 7
    ]


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(10_000).toDF("key")
    keys_df = spark.range(0, 10_000, 10).toDF("key")
    retained_keys = {
        key for (key,) in collect_sorted_rows(joins.bloom_filter_by_keys(df, keys_df))
    }
    assert retained_keys >= set(range(0, 10_000, 10)) and len(retained_keys) < 1_200


def test_groups_above_limit_are_not_broadcast(spark, monkeypatch, no_broadcasts):
    monkeypatch.setattr(joins, "MAX_BROADCAST_GROUPS", 2)
    df = spark.range(300).withColumn("group", F.least("id", F.lit(9)))
    groups_df = spark.range(10).select(
        F.col("id").alias("group"), (F.col("id") * 2).alias("twice")
    )
    joined_df = joins.broadcast_or_salted_join(df, groups_df, "group", spread_by="id")
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df, "id", "twice") == [
        (i, 2 * min(i, 9)) for i in range(300)
    ]
