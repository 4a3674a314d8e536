"""Tests comparing skew-resistant windows, salted joins, quantiles and stratified splits with reference results."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.tables import largest_task_share, collect_sorted_rows
from wattwarden.operators import ordered
from wattwarden.operators.holdout import build_stratified_split
from wattwarden.operators.quantiles import compute_exact_quantiles
from wattwarden.operators.skew import salted_lookup_join


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with a hot key in half the rows, null keys in a quarter and null sort values in about half."""
    return spark.range(0, 20_000, numPartitions=5).selectExpr(
        "id",
        "CASE WHEN id % 4 < 2 THEN 'hot' WHEN id % 4 = 2 THEN string(id % 101) END AS key",
        "CASE WHEN pmod(hash(id, 1), 2) = 0 THEN pmod(hash(id, 2), 50) END AS tick",
        "pmod(hash(id, 3), 19) - 9 AS amount",
        "CASE WHEN pmod(hash(id, 4), 1500) = 0 THEN hash(id, 5) END AS rare",
    )


@pytest.mark.parametrize("by", [["key"], [], ["key", "amount"], ["id"]])
def test_window_measures_match_native_windows(skewed, by):
    amount = F.col("amount")
    sparse_value = F.col("rare")
    row_id = F.col("id")
    actual_df = ordered.with_window_measures(
        skewed,
        by,
        [F.col("tick"), row_id.cast("string")],
        {
            "place": ordered.position(),
            "so_far": ordered.running_sum(amount),
            "total": ordered.group_total(amount),
            "before": ordered.previous(sparse_value),
            "after": ordered.lead_value(row_id),
        },
        {
            "peak": ordered.running_max(
                F.when(sparse_value.isNotNull(), F.col("so_far"))
            )
        },
    )
    window = Window.partitionBy(*by).orderBy("tick", row_id.cast("string"))
    expected_df = skewed.withColumns(
        {
            "place": F.row_number().over(window),
            "so_far": F.sum(amount).over(window),
            "total": F.sum(amount).over(Window.partitionBy(*by)),
            "before": F.last(sparse_value, ignorenulls=True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "after": F.lead(row_id).over(window),
        }
    ).withColumn(
        "peak", F.max(F.when(sparse_value.isNotNull(), F.col("so_far"))).over(window)
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_unrepresentative_sample_does_not_affect_results(skewed):
    def get_row_numbers(sample_df):
        measures = {"place": ordered.position()}
        return collect_sorted_rows(
            ordered.with_window_measures(
                skewed, ["key"], [F.col("id")], measures, sample_of=sample_df
            )
        )

    assert (
        get_row_numbers(skewed.where("key = '7' OR id < 9"))
        == get_row_numbers(skewed.limit(0))
        == get_row_numbers(None)
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, no_broadcasts, how):
    dimension_df = spark.createDataFrame(
        [("hot", 1), ("6", 2), ("unused", 3), (None, 4)], "key string, detail int"
    )
    salted_df = salted_lookup_join(skewed, dimension_df, "key", spread_by="id", how=how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed.join(dimension_df, "key", how)
    )


def test_salted_join_reduces_skew_from_hot_and_null_keys(skewed, no_broadcasts):
    dimension_df = skewed.groupBy("key").count()
    assert largest_task_share(skewed.join(dimension_df, "key", "left")) > 1 / 2
    assert (
        largest_task_share(
            salted_lookup_join(skewed, dimension_df, "key", spread_by="id")
        )
        < 1 / 3
    )


def test_exact_quantiles_match_numpy(skewed):
    values_df = skewed.selectExpr(
        "key", "CASE WHEN id % 3 = 0 THEN 0.0D ELSE tick * amount / 7 END AS value"
    )
    probabilities = {
        "least": 0.0,
        "q1": 0.25,
        "median": 0.5,
        "p90": 0.9,
        "greatest": 1.0,
    }
    values_by_key = {}
    for key, value in collect_sorted_rows(values_df.where("value IS NOT NULL")):
        values_by_key.setdefault(key, []).append(value)
    actual = collect_sorted_rows(
        compute_exact_quantiles(values_df, ["key"], "value", probabilities)
    )
    assert len(actual) == len(values_by_key)
    for key, *quantiles in actual:
        assert quantiles == pytest.approx(
            np.quantile(values_by_key[key], list(probabilities.values()))
        )


def test_stratified_split_has_exact_class_counts_and_ignores_partitioning(spark):
    labels_df = spark.range(1011).selectExpr(
        "string(id) AS name", "CASE WHEN id < 2 THEN 2 ELSE int(id < 125) END AS label"
    )

    def collect_test_split(df, seed):
        return collect_sorted_rows(
            df.where(build_stratified_split(df, "name", "label", seed=seed) == "test")
        )

    test_split = collect_test_split(labels_df, 42)
    assert [
        sum(label == target_label for _, label in test_split)
        for target_label in range(3)
    ] == [177, 25, 0]
    assert 400 < np.mean([int(name) for name, _ in test_split]) < 600
    assert test_split == collect_test_split(
        labels_df.repartition(3).sortWithinPartitions(F.desc("name")), 42
    )
    assert test_split != collect_test_split(labels_df, 43)
