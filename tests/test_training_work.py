"""Tests that training and scoring avoid unnecessary parsing and materialization without changing results."""

import pytest

from tests.tables import collect_sorted_rows
from tests.work import measured
from wattwarden.plans.consumption.features import with_features
from wattwarden.plans.models import preprocessing
from wattwarden.sources.exports import load_export
from wattwarden.streaming import scoring


def test_zero_test_share_skips_ranking(spark, small_dir, tmp_path):
    labels_df = load_export(spark, small_dir).labels()
    with measured(spark, tmp_path) as metrics:
        split = preprocessing.split_name(labels_df, test_share=0.0)
    assert metrics.rows_read == 0 and collect_sorted_rows(
        labels_df.select(split).distinct()
    ) == [("train",)]


def test_zero_day_count_includes_negative_zero(spark):
    series_df = spark.createDataFrame(
        [([0.0, -0.0, None, 2.0],), ([None],)], "kwh array<double>"
    )
    assert collect_sorted_rows(
        with_features(series_df), "zero_day_count", "missing_day_count"
    ) == [(0, 1), (2, 1)]
