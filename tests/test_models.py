"""Tests for scalers and classifiers, using exact expected values where possible and holdout metrics otherwise."""

import logging

import numpy as np
import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from tests.tables import at, make_df, load_consumption_matrix, collect_sorted_rows
from wattwarden.plans.models import preprocessing, reading_status, statement_risk
from wattwarden.sources.outputs import Output
from wattwarden.sources.tables import LOGS, READINGS, STATEMENTS


def to_pandas(df):
    return df.toArrow().to_pandas()


def assert_separates_held_out_theft(scores):
    assert scores.cons_no.is_unique and scores.theft_probability.between(0, 1).all()
    test_pdf = scores[scores.split_name == "test"]
    assert (
        test_pdf.groupby("label").size().to_dict()
        == (scores.groupby("label").size() / 5).round().to_dict()
    )
    theft_ranks = test_pdf.theft_probability.rank()[test_pdf.label == 1]
    area_under_roc = (theft_ranks.mean() - (len(theft_ranks) + 1) / 2) / (
        test_pdf.label == 0
    ).sum()
    assert area_under_roc > 0.85


def test_standard_scaling_is_fit_on_train_split_only(spark, awkward_dir):
    matrix = load_consumption_matrix(spark, awkward_dir)[2]
    _, _, splits, scaled = zip(
        *collect_sorted_rows(preprocessing.standard_scaling(spark, awkward_dir))
    )
    train = matrix[np.array(splits) == "train"]
    stddevs = np.where(train.std(axis=0) == 0, 1, train.std(axis=0))
    assert np.allclose(
        scaled, (matrix - train.mean(axis=0)) / stddevs, rtol=0, atol=1e-9
    )
    assert list(splits) == [
        row[2]
        for row in collect_sorted_rows(
            preprocessing.stratified_split(spark, awkward_dir)
        )
    ]


def test_reading_status_classifier_is_accurate_on_temporal_holdout(spark, sample_dir):
    predictions_df = reading_status.reading_status_classifier(spark, sample_dir)
    pdf = to_pandas(
        predictions_df.join(
            READINGS.load(spark, sample_dir).select("reading_id", "ts").distinct(),
            "reading_id",
        )
    )
    dates = pdf.ts.dt.date.groupby(pdf.split_name).unique()
    assert pdf.reading_id.is_unique and pdf.ml_confidence.between(33, 100).all()
    assert max(dates["train"]) < min(dates["test"])
    assert len(dates["test"]) == np.ceil((len(dates["train"]) + len(dates["test"])) / 5)
    test_pdf = pdf[pdf.split_name == "test"]
    is_correct = test_pdf.status == test_pdf.predicted_status
    assert (
        is_correct.mean() > 0.88
        and (is_correct.groupby(test_pdf.status).mean() > 0.65).all()
    )


def test_missing_statement_risk_ratings_are_imputed(spark, sample_dir):
    rated_df = statement_risk.statement_risk_rating(spark, sample_dir)
    stored_df = STATEMENTS.load(spark, sample_dir)
    pdf = to_pandas(rated_df).merge(
        to_pandas(stored_df), on="usage_id", suffixes=("", "_stored"), validate="1:1"
    )
    assert len(pdf) == stored_df.count() and pdf.high_probability.between(0, 1).all()
    assert (
        (pdf.split_name == "unrated") != pdf.theft_risk_stored.isin(["High", "Low"])
    ).all()
    assert (
        pdf[pdf.split_name != "unrated"].groupby("meter_id").split_name.nunique() == 1
    ).all()
    test_pdf = pdf[pdf.split_name == "test"]
    ranks = test_pdf.high_probability.rank()[test_pdf.theft_risk == "High"]
    assert (ranks.mean() - (len(ranks) + 1) / 2) / (len(test_pdf) - len(ranks)) >= 0.85
    imputed_pdf = pdf[pdf.filled]
    unchanged_pdf = pdf[~pdf.filled]
    assert (
        imputed_pdf.theft_risk_stored.isna().all()
        and (unchanged_pdf.theft_risk == unchanged_pdf.theft_risk_stored).all()
    )
    assert (
        (imputed_pdf.theft_risk == "High") == (imputed_pdf.high_probability > 0.5)
    ).all()
    assert np.allclose(
        imputed_pdf.confidence,
        50 + 100 * (imputed_pdf.high_probability - 0.5).abs(),
        rtol=0,
        atol=0.5,
    )
    assert unchanged_pdf.confidence.equals(unchanged_pdf.confidence_stored)


def test_risk_features_use_only_strictly_earlier_statements_as_history(spark):
    history = [
        (at(), 2),
        (at(days=31), None),
        (at(days=62), 4),
        (at(days=62), 1),
        (at(days=93), 3),
        (None, 9),
    ]
    rows = [
        {
            "usage_id": usage_id,
            "meter_id": "m",
            "ts": ts,
            "units": log_units and np.expm1(log_units),
        }
        for usage_id, (ts, log_units) in enumerate(history)
    ]
    features = [
        row[1]
        for row in collect_sorted_rows(
            statement_risk.with_risk_features(make_df(spark, STATEMENTS, rows)),
            "usage_id",
            "signs",
        )
    ]
    missing = [statement_risk.MISSING_SENTINEL]
    expected = [
        [5, 2] + missing * 3,
        [6] + missing * 4,
        [7, 4, 2, 2, 2],
        [7, 1, -1, -1, -1],
        [8, 3, -1, -1, 0],
    ]
    assert np.allclose(features, [*expected, missing + [9] + missing * 3])
