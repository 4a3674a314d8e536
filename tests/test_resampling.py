"""Tests for the invariants of theft variants, SMOTE and approximate aggregates."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tests.tables import load_consumption_matrix, collect_sorted_rows
from wattwarden.plans.consumption import distribution, features
from wattwarden.plans.feed import health
from wattwarden.plans.feed.readings import attributable
from wattwarden.session import materialize
from wattwarden.sources.exports import FEATURES, load_export
from wattwarden.sources.tables import READINGS

MIDDLE_FACTORS = {
    "Normal": 1.0,
    "Partial_Bypass": 0.65,
    "Total_Bypass": 0.1,
    "Price_Shifting": 0.95,
}


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(estimate, values, probability):
    values, count = np.sort(values), len(values)
    min_rank = np.floor((probability - 0.001) * count - 1)
    max_rank = np.ceil((probability + 0.001) * count + 1)
    assert (
        values[int(max(min_rank, 1)) - 1]
        <= estimate
        <= values[int(min(max_rank, count)) - 1]
    )


def validate_and_compute_neighbour_rate(spark, data_dir, synthetic_rows):
    """Validate SMOTE rows against the export and return the fraction that use one of the five nearest neighbours."""
    consumer_ids, labels, matrix = load_consumption_matrix(spark, data_dir)
    minority = {
        cons_no: vector
        for cons_no, label, vector in zip(consumer_ids, labels, matrix)
        if label == 1
    }
    knn_radius = {
        cons_no: np.sort(np.linalg.norm(matrix[labels == 1] - vector, axis=1))[5]
        for cons_no, vector in minority.items()
    }
    assert sorted(int(row[0]) for row in synthetic_rows) == list(
        range(1, len(consumer_ids) - 2 * len(minority) + 1)
    )
    knn_hits = 0
    for _, label, base_id, neighbour_id, gap, kwh in synthetic_rows:
        assert label == 1 and base_id != neighbour_id and 0 <= gap < 1
        assert kwh == list(
            minority[base_id] + gap * (minority[neighbour_id] - minority[base_id])
        )
        knn_hits += (
            np.linalg.norm(minority[base_id] - minority[neighbour_id])
            <= knn_radius[base_id] + 1e-9
        )
    assert len({row[2] for row in synthetic_rows}) > len(minority) / 2
    assert np.mean([row[4] for row in synthetic_rows]) == pytest.approx(0.5, abs=0.15)
    return knn_hits / len(synthetic_rows)


def test_approx_consumption_quantiles(spark, data_dir):
    _, labels, matrix = load_consumption_matrix(spark, data_dir, fill=np.nan)
    populations = {
        "all": matrix,
        "normal": matrix[labels == 0],
        "theft": matrix[labels == 1],
    }
    rows = collect_sorted_rows(
        distribution.approx_consumption_quantiles(spark, data_dir)
    )
    assert [row[:2] for row in rows] == [
        (name, percentile)
        for name in populations
        for percentile in distribution.PERCENTILES
    ]
    for population, percentile, value_count, kwh in rows:
        values = populations[population][~np.isnan(populations[population])]
        assert value_count == len(values)
        assert_near_rank(kwh, values, percentile / 100)


def test_approx_feature_quartiles(spark, data_dir):
    features_pdf = (
        features.with_features(load_export(spark, data_dir).series())
        .toArrow()
        .to_pandas()
    )
    rows = collect_sorted_rows(distribution.approx_feature_quartiles(spark, data_dir))
    assert len(rows) == 2 * len(FEATURES)
    for label, feature, value_count, *quartiles in rows:
        values = features_pdf[features_pdf.label == label][feature].dropna()
        assert value_count == len(values)
        for estimate, probability in zip(quartiles, features.QUARTILES.values()):
            assert_near_rank(estimate, values, probability)


def test_approx_active_meters(spark, data_dir):
    active_meters = defaultdict(set)
    theft_meters = defaultdict(set)
    for meter, ts, status in collect_sorted_rows(
        attributable(READINGS.load(spark, data_dir)), "meter_id", "ts", "status"
    ):
        active_meters[ts.date()].add(meter)
        if status == "Theft":
            theft_meters[ts.date()].add(meter)
    rows = collect_sorted_rows(health.approx_active_meters(spark, data_dir))
    assert [row[0] for row in rows] == sorted(active_meters)
    for day, *estimates in rows:
        weekly_active_meters = set().union(
            *(active_meters[day - timedelta(days_ago)] for days_ago in range(7))
        )
        for estimate, meters in zip(
            estimates, (active_meters[day], theft_meters[day], weekly_active_meters)
        ):
            assert estimate == pytest.approx(
                len(meters), rel=0.05, abs=2 if meters else 0
            )
